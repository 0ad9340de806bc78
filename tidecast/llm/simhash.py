"""SimHash near-duplicate groups through an inverted index over the bytes of the fingerprints.

A fingerprint is eight bytes at fixed positions. Two fingerprints that differ in at most two bits
agree in at least six positional bytes. The index therefore posts each distinct fingerprint under every
choice of six positions with the bytes found there; two fingerprints that meet in a posting have reached
the guaranteed minimum of shared bytes, and their remaining sixteen bits are compared exactly. A posting
holds at most 65,536 distinct fingerprints whatever the size of the input, and one fingerprint has at
most 2,080 neighbours, so the work grows in proportion to the distinct fingerprints. Copies share one
fingerprint and are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.session import cut_lineage

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
# Shingles whose bits are counted at once.
_BLOCK = 1 << 14


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text in UTF-8: each bit by majority over the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate([len(w) + 1 for w in words]))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in zip([0, *ends], ends[size - 1:])], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), _BLOCK):
        part = hashes[k:k + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column of a text column; null, empty and blank texts have fingerprint zero."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.binary())], pa.int64())

    return fingerprints(F.coalesce(text, F.lit("")))


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of ``fingerprint`` that differ in 1 to ``max_bits`` bits.

    ``max_bits`` is 1 or 2. A link may be listed more than once.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    pairs = list(combinations(range(8), 2))
    free = [(0xFF << 8 * i) | (0xFF << 8 * j) for i, j in pairs]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in free]
    postings = (
        prints.select("fingerprint").distinct()
        .select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in signed])).alias("choice", "free"))
        .groupBy("choice", F.col("fingerprint").bitwiseAND(F.bitwise_not("free")).alias("bytes"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    flips = [1 << b for b in range(16)] + [(1 << a) | (1 << b) for a, b in combinations(range(16), 2)] * (max_bits == 2)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.array([8 * i for i, _ in pairs], dtype=np.uint64)
        high = np.array([8 * j for _, j in pairs], dtype=np.uint64)
        byte = np.uint64(0xFF)
        for batch in batches:
            members = batch.column("members")
            value = members.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            posting = np.repeat(np.arange(len(members)), np.diff(members.offsets.to_numpy()))
            choice = batch.column("choice").to_numpy()[posting]
            rest = ((value >> low[choice]) & byte) | (((value >> high[choice]) & byte) << np.uint64(8))
            key = (posting.astype(np.int64) << 16) | rest.astype(np.int64)
            order = np.argsort(key)
            key, value = key[order], value[order].view(np.int64)
            for flip in flips:
                other = key ^ flip
                at = np.minimum(np.searchsorted(key, other), len(key) - 1)
                hit = (key[at] == other) & (other > key)
                if hit.any():
                    yield pa.RecordBatch.from_arrays([pa.array(value[hit]), pa.array(value[at[hit]])], ["a", "b"])

    return postings.select("choice", "members").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: ``id``, ``text_key``, ``fingerprint``, ``root`` and ``group``.

    Texts belong together when a chain of fingerprints, each at most ``max_bits`` bits from the next,
    joins them. ``root`` is the smallest fingerprint of the group and ``group`` its smallest id; ``text_key``
    is a hash of the text. Texts without words share fingerprint zero. Rows with a null id keep their row;
    a group of such rows alone has a null ``group``. Other columns are ignored.
    """
    text = F.col(text_col)
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"),
                                     fingerprint(text, shingle_words).alias("fingerprint")))
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    linked = connected_components(near_fingerprints(prints, max_bits))
    rooted = first.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("group"))
    named = cut_lineage(rooted.join(groups, "root").select("fingerprint", "root", "group"))
    return prints.join(named, "fingerprint").select("id", "text_key", "fingerprint", "root", "group")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The row with the smallest id of each near-duplicate group, with all its columns.

    Rows with an id go before rows without one. Of repeated rows one stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("first"))
    kept = first.select(F.col("first.id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")), "left_semi")
    return rows.dropDuplicates(["id", "text_key"]).select("row.*")
