"""BPE encoding by backtracking over longest token matches, and decoding through an offset table.

A word is cut into the longest tokens that an Aho-Corasick automaton finds. Two neighbouring tokens
are compatible when merging their joined text gives exactly these two; a cut whose neighbours are all
compatible is the encoding that rank-ordered merging gives. Where a pair is not compatible, the encoder
steps back to the next shorter token, and never tries a dead position twice. Words recur, so each
Python worker keeps the encodings of recent pieces of text.

Token ids travel as one binary value per text: unsigned 32-bit little-endian integers.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidecast.llm.words import BYTE_SYMBOLS, Vocabulary, WordSplitter

# Pieces of text whose encodings a Python worker keeps; all are dropped when there are more.
KEPT_PIECES = 120_000
# Longer pieces are not kept, so that the kept ones have a bounded size.
_LONGEST_KEPT = 100
# Pairs of tokens whose compatibility a Python worker keeps.
_KEPT_PAIRS = 200_000
# Ids decoded at once, so that a very long text needs little memory beside its own.
DECODE_BLOCK = 1 << 17
# The last symbol of a word is another symbol than the same byte inside a word.
_WORD_END = 0x400


def default_tokenizer_path() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class BacktrackingEncoder:
    """Encodes single words exactly as merging by rank does."""

    def __init__(self, vocabulary: Vocabulary):
        self.inside = {b: s for b, s in BYTE_SYMBOLS.items()}
        self.last = {b: chr(ord(s) + _WORD_END) for b, s in BYTE_SYMBOLS.items()}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        own = {self._own(t): i for t, i in vocabulary.ids.items()}
        # Tokens are numbered by the order of their merges; single symbols come first.
        names = [t for t in own if len(t) == 1]
        for left, right in vocabulary.merges:
            names.append(self._own(left) + self._own(right))
        self.number = {t: n for n, t in enumerate(names)}
        self.packed = [own[t].to_bytes(4, "little") for t in names]
        self.length = [len(t) for t in names]
        self.symbols = names
        for rank, (left, right) in enumerate(vocabulary.merges):
            a, b = self._own(left), self._own(right)
            self.merges[self.number[a], self.number[b]] = (rank, self.number[a + b])
        self.shorter = [self._longest_proper_prefix(t) for t in names]
        self.automaton = ahocorasick.Automaton()
        for t, n in self.number.items():
            self.automaton.add_word(t, n)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _own(token: str) -> str:
        return token[:-5] + chr(ord(token[-5]) + _WORD_END) if token.endswith("</w>") and len(token) > 4 else token

    def _longest_proper_prefix(self, token: str) -> int:
        return next((self.number[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in self.number), -1)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens by rank gives back these two."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= _KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(self.symbols[left] + self.symbols[right]) == [left, right]
        return known

    def merge(self, text: str) -> list[int]:
        """The tokens left of a text's single symbols when the earliest merge is made as long as there is one."""
        tokens = [self.number[symbol] for symbol in text]
        while True:
            possible = [(self.merges[pair], i) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
            if not possible:
                return tokens
            (_, merged), i = min(possible)
            tokens[i:i + 2] = [merged]

    def encode(self, word: str) -> bytes:
        """The packed ids of one word."""
        raw = word.encode()
        text = raw[:-1].decode("latin-1").translate(self.inside) + self.last[raw[-1]]
        cut = [n for _, n in self.automaton.iter_long(text)]
        known = self.pairs
        for i, pair in enumerate(zip(cut, cut[1:])):
            if not (known[pair] if pair in known else self.compatible(*pair)):
                cut = self._backtrack(text, cut[:i + 1], cut[i + 1])
                break
        return b"".join([self.packed[n] for n in cut])

    def _backtrack(self, text: str, cut: list[int], token: int) -> list[int]:
        """Finish a cut whose next longest token, ``token``, does not go with the last one."""
        length, shorter, known, longest = self.length, self.shorter, self.pairs, self.automaton.iter_long
        at, whole = sum([length[n] for n in cut]), len(text)
        dead = set()
        while True:
            end = at + length[token]
            if end not in dead:
                pair = (cut[-1], token) if cut else None
                if pair is None or (known[pair] if pair in known else self.compatible(*pair)):
                    cut.append(token)
                    if end == whole:
                        return cut
                    at = end
                    token = next(longest(text, at))[1]
                    continue
            token = shorter[token]
            while token < 0:
                dead.add(at)
                last = cut.pop()
                at -= length[last]
                token = shorter[last]


class PieceIds(dict):
    """Packed ids by piece of text; the words of an unknown piece go through ``encode`` when first asked for.

    All are dropped when there are more than ``kept``.
    """

    def __init__(self, vocabulary: Vocabulary, encode: Callable[[str], bytes], kept: int = KEPT_PIECES):
        self.splitter = WordSplitter(list(vocabulary.special))
        self.words = self.splitter.words
        self.encode = encode
        self.kept = kept
        self.special = {mark: i.to_bytes(4, "little") for mark, i in vocabulary.special.items()}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.kept:
            self.clear()
        packed = self.special.get(piece)
        if packed is None:
            words = self.words(piece)
            packed = self.encode(piece) if words == [piece] else b"".join([self[w] for w in words])
        if len(piece) <= _LONGEST_KEPT:
            self[piece] = packed
        return packed

    def encode_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.splitter.pieces(text)))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[str], bytes]:
    """This worker's function from a text to its packed ids."""
    vocabulary = Vocabulary(path)
    return PieceIds(vocabulary, BacktrackingEncoder(vocabulary).encode).encode_text


@lru_cache(maxsize=2)
def offset_table(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes, each followed by a space, and where each token starts."""
    tokens = [t.encode() + b" " for t in Vocabulary(path).tokens()]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), offsets


def decode_ids(path: str, packed: bytes) -> str:
    """Token strings joined by spaces, as a tokenizer without a decoder writes them."""
    letters, offsets = offset_table(path)
    ids = np.frombuffer(packed, dtype="<u4")
    out = []
    for k in range(0, len(ids), DECODE_BLOCK):
        block = ids[k:k + DECODE_BLOCK]
        starts = offsets[block]
        sizes = offsets[block + np.uint32(1)] - starts
        ends = np.cumsum(sizes)
        out.append(letters[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
    return b"".join(out)[:-1].decode()


def encode_text(text: Column, path: str | None = None) -> Column:
    """Packed token ids of each text; a null or empty text has none (an empty value)."""
    where = path or default_tokenizer_path()

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = text_encoder(where)
        return pa.array([encode(t.as_py()) for t in texts], pa.binary())

    return encoded(F.coalesce(text, F.lit("")))


def decode_text(ids: Column, path: str | None = None) -> Column:
    """The text of packed token ids; null or no ids give an empty text."""
    where = path or default_tokenizer_path()

    @F.arrow_udf("string")
    def decoded(values: pa.Array) -> pa.Array:
        return pa.array([decode_ids(where, v.as_py()) for v in values], pa.string())

    return decoded(F.coalesce(ids, F.lit(b"")))


def encode_and_decode(text: Column, path: str | None = None) -> Column:
    """(ids, decoded) of each text in one pass: packed token ids, and the text that they decode to."""
    where = path or default_tokenizer_path()

    @F.arrow_udf("ids binary, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        encode = text_encoder(where)
        ids = [encode(t.as_py()) for t in texts]
        decoded = pa.array([decode_ids(where, i) for i in ids], pa.string())
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

    return both(F.coalesce(text, F.lit("")))


def n_ids(ids: Column) -> Column:
    """How many token ids a packed value holds."""
    return (F.octet_length(ids) / 4).cast("long")
