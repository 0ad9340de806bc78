"""A ledger of how each day's sales change as order versions arrive.

Spark keeps, for every order, when its versions were made and on which day each of them counts the order. Each
micro-batch writes the histories that it changed to its own folder, so that a replayed batch rewrites rather than
repeats them. The moves of an order between days follow from its latest history, and are thus the same in whatever order
and in however many batches the versions arrive. Amounts come from the order lines afterwards, so the state stays small.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import norm_status

# ``day`` is null where a version counts nowhere.
HISTORIES = "order_id long, versions array<struct<at: timestamp_ntz, posted_on: date, day: date>>, batch long"


def order_histories(feed: DataFrame) -> DataFrame:
    """Every order's distinct versions, from a stream of them. A cancelled or undated version counts nowhere."""
    counts = F.coalesce(norm_status("order_status") != F.lit("cancelled"), F.lit(False))
    version = F.struct(
        F.col("updated_at").alias("at"), F.to_date("updated_at").alias("posted_on"),
        F.when(counts, F.to_date("order_ts")).alias("day"))
    return feed.where("updated_at is not null").groupBy("order_id").agg(F.collect_set(version).alias("versions"))


def start_ledger_stream(feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Write the changed histories to ``sink``. A restart from the same ``checkpoint`` loses and repeats none."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch={batch_id}"))

    writer = order_histories(feed).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def moves_between_days(histories: DataFrame) -> DataFrame:
    """(order_id, posted_on, day, sign): where an order's versions add it to a day (1) or take it away (-1).

    Histories only grow, so the one of an order's latest batch holds all its versions.
    """
    latest = histories.groupBy("order_id").agg(F.array_sort(F.max_by("versions", "batch")).alias("v"))
    steps = F.transform("v", lambda x, i: F.struct(
        x["posted_on"].alias("posted_on"), x["day"].alias("day"), F.when(i > 0, F.get("v", i - 1)["day"]).alias("before")))
    moved = latest.select("order_id", F.inline(steps)).where(~F.col("day").eqNullSafe(F.col("before")))
    signed = F.array(F.struct("day", F.lit(1).alias("sign")), F.struct(F.col("before").alias("day"), F.lit(-1).alias("sign")))
    return moved.select("order_id", "posted_on", F.inline(signed)).where("day is not null")


def ledger(histories: DataFrame, totals: DataFrame) -> DataFrame:
    """Orders and amounts added to and removed from each day, by the date of the versions that did so.

    ``totals`` has revenue and cost per order; orders without a row there do not count.
    """
    sign = F.col("sign")
    sums = moves_between_days(histories).join(totals, "order_id").groupBy("posted_on", "day").agg(
        F.count_if(sign > 0).alias("orders_added"), F.count_if(sign < 0).alias("orders_removed"),
        F.sum(sign * F.col("revenue")).cast("double").alias("Revenue"), F.sum(sign * F.col("cost")).cast("double").alias("COGS"))
    return sums.withColumnRenamed("day", "date")
