"""Every byte that lies in a long string which also starts elsewhere in the corpus.

Sorting all suffixes of a corpus moves many times its size, although only their first ``length`` bytes decide.
This operator sorts those fixed-length prefixes by their hashes and compares neighbours, and only where a repeat
is possible:

1. Of each stretch of ``length`` bytes a text samples the 64-byte gram with the smallest hash. Equal strings
   sample equal grams, so a string that occurs once more lies around a gram that occurs once more.
2. Texts with such grams are put into blocks of bounded size. A block names the strings around these grams
   by 64-bit hashes and deals the sorted names out by their leading bits.
3. Each range of names is sorted; equal neighbours are repeats. One bit per name goes back to its block, which
   marks the covered bytes.

Exact copies are told by a hash of the text and take part once, so a text with a million copies costs no more
than one. Strings never cross texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.rolling import running_sums, span_hashes
from tidecast.session import scratch_path

REPEAT_BYTES = 400
GRAM_BYTES = 64
# Text handled as one block; a longer text is a block of its own.
BLOCK_BYTES = 12 << 20


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, in time that does not depend on the width."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def _sampled_grams(sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every gram, and for every string of ``length`` bytes the hash that it samples."""
    at = np.arange(len(sums) - GRAM_BYTES)
    grams = span_hashes(sums, at, at + GRAM_BYTES)
    return grams, _window_minima(grams, length - GRAM_BYTES + 1)


def sample_text(text: bytes, length: int = REPEAT_BYTES) -> np.ndarray:
    """A text's sampled hashes; one whose gram stands at several places in the text is listed twice."""
    if len(text) < length:
        return np.zeros(0, dtype=np.int64)
    grams, sampled = _sampled_grams(running_sums(text), length)
    kept = np.unique(sampled)
    at = np.minimum(np.searchsorted(kept, grams), len(kept) - 1)
    places = np.bincount(at[kept[at] == grams], minlength=len(kept))
    return np.repeat(kept, np.minimum(places, 2)).view(np.int64)


def _samples(text: Column, length: int) -> Column:
    @F.arrow_udf("array<long>")
    def sampled(texts: pa.Array) -> pa.Array:
        return pa.array([sample_text(t.as_py(), length) for t in texts.cast(pa.binary())], pa.list_(pa.int64()))

    return sampled(text)


def _block_names(texts: list[bytes], wanted: list[list[int]], length: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """All names of a block in text order, and for each text where its named strings start."""
    names, starts = [], []
    for text, grams in zip(texts, wanted):
        sums = running_sums(text)
        sampled = _sampled_grams(sums, length)[1]
        known = np.sort(np.array(grams, dtype=np.int64).view(np.uint64))
        at = np.flatnonzero(known[np.minimum(np.searchsorted(known, sampled), len(known) - 1)] == sampled)
        starts.append(at)
        names.append(span_hashes(sums, at, at + length))
    return (np.concatenate(names) if names else np.zeros(0, dtype=np.uint64)), starts


def _ranges(names: np.ndarray, n_ranges: int) -> np.ndarray:
    """The range of each name by its leading bits; sorted names have sorted ranges."""
    return (names >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)


def _removed(text: bytes, starts: np.ndarray, length: int) -> dict:
    """What is removed and kept when every string that starts at ``starts`` goes."""
    spans: list[list[int]] = []
    if len(starts):
        cuts = np.flatnonzero(np.diff(starts) > length)
        first = starts[np.concatenate([[0], cuts + 1])]
        last = starts[np.concatenate([cuts, [len(starts) - 1]])] + length
        spans = list(zip(first.tolist(), last.tolist()))
    kept = b"".join(text[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(text)]))
    return {"n_removed": len(text) - len(kept), "n_spans": len(spans), "kept_sha256": hashlib.sha256(kept).hexdigest()}


def _repeats_by_block(texts: DataFrame, n_blocks: int, length: int) -> DataFrame:
    """For texts (``block``, ``text_key``, ``text``, ``grams``): what is removed from each."""

    def name(key: tuple, table: pa.Table) -> pa.Table:
        names, _ = _block_names(table["text"].to_pylist(), table["grams"].to_pylist(), length)
        names, n = np.unique(names, return_counts=True)
        ranges = _ranges(names, n_blocks)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(ranges)) + 1, [len(names)]])
        rows = [
            {"part": int(ranges[a]), "block": key[0].as_py(), "names": names[a:b].tobytes(), "twice": np.packbits(n[a:b] > 1).tobytes()}
            for a, b in zip(cuts[:-1], cuts[1:]) if b > a
        ]
        return pa.Table.from_pylist(rows, pa.schema([("part", pa.int64()), ("block", pa.int64()), ("names", pa.binary()), ("twice", pa.binary())]))

    def compare(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in table["names"]]
        twice = [np.unpackbits(np.frombuffer(v.as_buffer(), dtype=np.uint8), count=len(x)).astype(bool) for v, x in zip(table["twice"], lists)]
        ordered = np.sort(np.concatenate(lists))
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        marks = []
        for names, own in zip(lists, twice):
            if len(shared):
                own = own | (shared[np.minimum(np.searchsorted(shared, names), len(shared) - 1)] == names)
            marks.append(np.packbits(own).tobytes())
        return pa.table({"block": table["block"], "part": table["part"], "marks": pa.array(marks, pa.binary()), "n": pa.array([len(x) for x in lists], pa.int64())})

    def cut(texts_of_block: pa.Table, marks: pa.Table) -> pa.Table:
        texts = texts_of_block["text"].to_pylist()
        names, starts = _block_names(texts, texts_of_block["grams"].to_pylist(), length)
        marks = marks.sort_by("part")
        bits = [np.unpackbits(np.frombuffer(m.as_buffer(), dtype=np.uint8), count=n.as_py()) for m, n in zip(marks["marks"], marks["n"])]
        distinct, which = np.unique(names, return_inverse=True)
        repeated = np.concatenate([np.zeros(0, dtype=np.uint8), *bits]).astype(bool)[which]
        ends = np.cumsum([len(s) for s in starts])
        rows = [_removed(t, s[repeated[e - len(s):e]], length) for t, s, e in zip(texts, starts, ends)]
        return pa.Table.from_pylist([{"text_key": k, **row} for k, row in zip(texts_of_block["text_key"].to_pylist(), rows)], _CUT)

    named = texts.groupBy("block").applyInArrow(name, "part long, block long, names binary, twice binary")
    marks = named.groupBy("part").applyInArrow(compare, "block long, part long, marks binary, n long")
    return texts.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(cut, "text_key long, n_removed long, n_spans long, kept_sha256 string")


_CUT = pa.schema([("text_key", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = REPEAT_BYTES) -> DataFrame:
    """One row per input row: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    A byte is removed when a string of ``length`` bytes around it starts at another place too, in the same text
    or another one. Null texts count as empty. ``n_spans`` counts the runs of removed bytes, and ``kept_sha256``
    is the checksum of the bytes that stay. Other columns are ignored.
    """
    spark = docs.sparkSession
    root = scratch_path(spark, "repeats")
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    docs.select("id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha256"),
                _samples(F.col("text").cast("string"), length).alias("grams")).write.parquet(f"{root}/profiles")
    profiles = spark.read.parquet(f"{root}/profiles")

    # One row speaks for all copies of a text.
    distinct = profiles.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.first("grams").alias("grams"))
    grams = distinct.select("text_key", "id", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram")
    wanted = grams.join(shared, "gram").groupBy("text_key", "id").agg(F.collect_set("gram").alias("grams"))
    keyed = docs.withColumnsRenamed({"id": "of", "text_key": "of_key"})
    texts = wanted.join(keyed, (F.col("text_key") == F.col("of_key")) & F.col("id").eqNullSafe(F.col("of")))
    texts.select("text_key", "text", "grams").write.parquet(f"{root}/texts")
    texts = spark.read.parquet(f"{root}/texts").dropDuplicates(["text_key"])
    n_blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).head()[0] or 0) // BLOCK_BYTES
    texts = texts.withColumn("block", F.pmod("text_key", F.lit(n_blocks)))
    cut = _repeats_by_block(texts, n_blocks, length)

    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    copies = profiles.groupBy("text_key").agg(F.count("*").alias("copies")).join(cut, "text_key", "left")
    return profiles.join(copies, "text_key").select(
        "id", "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "whole_sha256")).alias("kept_sha256"))
