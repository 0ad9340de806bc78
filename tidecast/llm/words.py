"""Split text into the words that a lower-casing BPE vocabulary with word ends merges within."""

from __future__ import annotations

import json
import re
import sys
import unicodedata

# White space that separates words, beyond the ASCII one.
_SPACE = " \t\n\r\x0b\x0c\x85\xa0  -     　"
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"


def _ranges(kind: str) -> str:
    """A character class body with every code point of one general category group (``L`` or ``N``)."""
    parts, first = [], None
    for code in range(sys.maxunicode + 2):
        inside = code <= sys.maxunicode and unicodedata.category(chr(code))[0] == kind
        if inside and first is None:
            first = code
        elif not inside and first is not None:
            parts.append(f"\\U{first:08x}-\\U{code - 1:08x}")
            first = None
    return "".join(parts)


def _byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_SYMBOLS = _byte_symbols()


class Vocabulary:
    """Tokens, merges and special tokens of a tokenizer file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            spec = json.load(source)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != "</w>":
            raise ValueError("expected a BPE vocabulary whose words end in </w>")
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}

    def tokens(self) -> list[str]:
        """Every token's string by id."""
        table = {i: t for t, i in (self.ids | self.special).items()}
        return [table.get(i, "") for i in range(max(table) + 1)]


class WordSplitter:
    """Normalises text (composed form, lower case) and splits it into pieces, and pieces into words.

    A piece has no white space inside, and a word never crosses pieces, so the encodings of whole pieces can be
    kept. A special token's string is a piece of its own.
    """

    def __init__(self, special: list[str]):
        self.marks = special
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        letters, numbers = _ranges("L"), _ranges("N")
        self.ascii = re.compile(rf"[a-z]+|{_CONTRACTIONS}|[0-9]|[^ \t\n\r\x0b\x0ca-z0-9]+").findall
        self.all = re.compile(rf"[{letters}]+|{_CONTRACTIONS}|[{numbers}]|[^{_SPACE}{letters}{numbers}]+").findall
        self.separators = re.compile("[\x1c-\x1f]").search

    def words(self, piece: str) -> list[str]:
        if piece.isalpha():
            return [piece]
        return self.ascii(piece) if piece.isascii() else self.all(piece)

    def pieces(self, text: str) -> list[str]:
        if any(m in text for m in self.marks):
            out = []
            for i, part in enumerate(self.special.split(text)):
                out += [part] if i % 2 else self._plain(part)
            return out
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if text.isascii():
            text = text.lower()
        else:
            # Lower-casing is per character: a capital sigma has one small form wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # Python splits at these control characters, the vocabulary does not.
        return self.words(text) if self.separators(text) else text.split()
