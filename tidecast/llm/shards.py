"""Shards of nearly equal size, with equal texts kept in one shard.

Best-fit-decreasing packing: indivisible groups, largest first, enter the shard with the least room that
still holds them. Packing single texts one after another would pass the whole corpus through one process, so
Spark first sums the sizes of hash groups of texts: equal texts share a hash and stay together, and the number
of groups is fixed by the number of shards, whatever the size of the input. Only their sizes reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.session import cut_lineage

# Hash groups per shard: a shard's size is off by about one group at most.
GROUPS_PER_SHARD = 1024
# Rows that are numbered together within a shard.
ROWS_PER_CELL = 50_000


def best_fit_decreasing(sizes: dict[int, int], capacity: int) -> tuple[dict[int, int], int]:
    """Shard by group for shards of one capacity, and how many shards that takes.

    The shards' free room stands in an ordered list that is searched by bisection. A group larger than the
    capacity gets a shard of its own.
    """
    shard_of, free, n_shards = {}, [], 0
    for group, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        at = bisect_left(free, (size, -1))
        if at == len(free):
            room, shard, n_shards = max(capacity, size), n_shards, n_shards + 1
        else:
            room, shard = free.pop(at)
        insort(free, (room - size, shard))
        shard_of[group] = shard
    return shard_of, n_shards


def balanced_packing(sizes: dict[int, int], n_shards: int) -> dict[int, int]:
    """Shard by group with the smallest capacity that best fit decreasing brings into ``n_shards`` shards.

    Groups above their fair share take a shard alone; the others share the rest evenly.
    """
    rest, alone = dict(sizes), []
    while len(alone) < n_shards - 1 and rest:
        largest = max(rest, key=lambda g: (rest[g], -g))
        if rest[largest] * (n_shards - len(alone)) <= sum(rest.values()):
            break
        alone.append(largest)
        del rest[largest]
    shares = n_shards - len(alone)
    low = -(-sum(rest.values()) // shares)
    high = 2 * low + max(rest.values(), default=0)
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(rest, middle)[1] <= shares:
            high = middle
        else:
            low = middle + 1
    packed, _ = best_fit_decreasing(rest, low)
    return packed | {group: shares + i for i, group in enumerate(alone)}


def pack_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's bytes in UTF-8 plus one; a null text counts as an empty one. ``slot`` numbers the
    rows of a shard from 0 without gaps, in a fixed order for distinct ids. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(n_shards * GROUPS_PER_SHARD)).alias("group")))
    sizes = {r["group"]: r["size"] for r in rows.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    packed = balanced_packing(sizes, n_shards)
    spark = docs.sparkSession
    shards = spark.createDataFrame(list(packed.items()), "group long, shard int")
    # At most n_shards * GROUPS_PER_SHARD rows, so it may always be broadcast.
    placed = rows.join(F.broadcast(shards), "group").drop("group")
    cells = 1 + rows.count() // (n_shards * ROWS_PER_CELL)
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(cells)))
    counts = placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("shard", "cell").orderBy("id", "text_crc32", "size")
    numbered = placed.withColumn("at", F.row_number().over(within) - 1)
    return numbered.join(bases, ["shard", "cell"]).select("id", "size", "text_crc32", "shard", (F.col("base") + F.col("at")).alias("slot"))
