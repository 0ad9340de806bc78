"""Passages of a benchmark in training text, found by winnowing.

Of every run of consecutive k-gram hashes, a text keeps the smallest. Two texts that share a span as long as
such a run keep the same hash there, so joining the kept hashes finds every shared window. The items found for
a text are then compared with it word by word, which extends each hit to whole windows and drops chance hits.

Words are lower-cased runs of letters and digits, and of any characters beyond ASCII.
"""

from __future__ import annotations

import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.rolling import running_sums, span_hashes
from tidecast.session import scratch_path

# A window is this many consecutive words of an item; an item with fewer words is one window.
WINDOW_WORDS = 13
GRAM_WORDS = 5
# A text is contaminated when benchmark windows cover at least this share of its words.
MIN_HIT_PERCENT = 5

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def text_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def winnowed(text: bytes, lengths: list[int]) -> np.ndarray:
    """The kept hashes for shared spans of each of these lengths in words."""
    words = text_words(text)
    joined = b" ".join(words)
    ends = np.array(list(accumulate([len(w) + 1 for w in words])), dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    sums = running_sums(joined + b" ")
    kept = [np.zeros(0, dtype=np.uint64)]
    for length in lengths:
        if length <= len(words):
            gram = min(GRAM_WORDS, length)
            hashes = span_hashes(sums, starts[:len(words) - gram + 1], ends[gram - 1:])
            kept.append(sliding_window_view(hashes, length - gram + 1).min(axis=1))
    return np.unique(np.concatenate(kept)).view(np.int64)


def fingerprints(text: Column, lengths: Column) -> Column:
    """Winnowed hashes of each text as an array of longs."""

    @F.arrow_udf("array<long>")
    def kept(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        return pa.array([winnowed(t.as_py(), n) for t, n in zip(texts.cast(pa.binary()), wanted.to_pylist())], pa.list_(pa.int64()))

    return kept(F.coalesce(text, F.lit("")), lengths)


def covered_words(text: bytes, items: list[dict]) -> tuple[int, int, list[str]]:
    """The text's words, how many of them lie in windows of the items, and the ids of items with such windows."""
    words = text_words(text)
    windows: dict[int, dict[tuple, list[str]]] = {}
    for item in items:
        own = text_words(item["text"].encode())
        size = min(WINDOW_WORDS, len(own))
        for k in range(len(own) - size + 1):
            windows.setdefault(size, {}).setdefault(tuple(own[k:k + size]), []).append(item["id"])
    marks = np.zeros(len(words) + 1, dtype=np.int64)
    found: set[str] = set()
    for size, known in windows.items():
        for k, window in enumerate(zip(*(words[i:] for i in range(size)))):
            if window in known:
                found.update(known[window])
                marks[k] += 1
                marks[k + size] -= 1
    return len(words), int((np.cumsum(marks[:-1]) > 0).sum()), sorted(found - {None})


_HITS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))])


def compare_with_items(text: Column, items: Column) -> Column:
    """(n_words, n_hit, items) of each text against its own array of (id, text) items."""

    @F.arrow_udf("n_words long, n_hit long, items array<string>")
    def compared(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = [covered_words(t.as_py(), i or []) for t, i in zip(texts.cast(pa.binary()), found.to_pylist())]
        return pa.array([dict(zip(("n_words", "n_hit", "items"), row)) for row in rows], _HITS)

    return compared(F.coalesce(text, F.lit("")), items)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """Add ``contamination``: (n_words, n_hit, items), the words that benchmark windows cover, and the items' ids.

    ``items`` are the ids as strings in string order; an item without an id covers words but is not listed.
    Null and empty texts have no words. All rows and columns stay; an input column named ``contamination`` is
    replaced. An empty benchmark covers nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).filter("text is not null")
    items = items.distinct().withColumn("item", F.xxhash64("id", "text"))
    n_words = F.size(F.split(F.trim(F.regexp_replace("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")), " +"))
    items = items.withColumn("length", F.least(n_words, F.lit(WINDOW_WORDS)))
    # At most WINDOW_WORDS different lengths.
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    path = os.path.join(scratch_path(spark, "contamination"), "items")
    # Written first, so that the planner knows the size of this side of the join.
    items.select("item", F.explode(fingerprints(F.col("text"), F.array("length"))).alias("hash")).write.parquet(path)
    known = spark.read.parquet(path)

    docs = docs.drop("contamination")
    # Copies of a text share one key, so a text is compared once per item however many copies it has.
    key = F.xxhash64(text_col)
    wanted = F.array(*[F.lit(n) for n in lengths]).cast("array<int>")
    hashes = docs.select(key.alias("key"), F.explode(fingerprints(F.col(text_col), wanted)).alias("hash"))
    pairs = hashes.join(known, "hash").select("key", "item").distinct()
    found = os.path.join(os.path.dirname(path), "found")
    (pairs.join(items, "item").groupBy("key").agg(F.collect_list(F.struct("id", "text")).alias("found"))).write.parquet(found)
    joined = docs.select(F.struct("*").alias("row"), key.alias("key")).join(spark.read.parquet(found), "key", "left")
    return joined.select("row.*", compare_with_items(F.col("row")[text_col], F.col("found")).alias("contamination"))


def is_contaminated(contamination: Column) -> Column:
    return (contamination["n_hit"] > 0) & (100 * contamination["n_hit"] >= MIN_HIT_PERCENT * contamination["n_words"])
