"""Current-state orders from the change feed, merged batch by batch.

Merging keeps, per order, the version with the greatest ``updated_at``: the result does not depend on arrival
order or batch boundaries, and applying a batch twice changes nothing. A batch reads its own span of the feed and
writes only the orders it touches. Readers merge the few folders that are live; now and then these are compacted
into one.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidecast.operators.orders import ORDER_COLUMNS, current_orders

# Live folders that are merged into one.
COMPACT_AFTER = 8
_LOG = "step int, start date, folders array<string>"


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of order versions into a current-orders table (latest version wins)."""
    raw = batch.select(*ORDER_COLUMNS)
    return current_orders(raw if current is None else current.select(*ORDER_COLUMNS).unionByName(raw))


def period_bounds(feed: DataFrame, period: str = "day") -> list[tuple[int, dt.date, dt.date]]:
    """Number, first date and end date (exclusive) of each calendar ``period`` of updated_at that has rows.

    Only the list of periods reaches the driver.
    """
    if period not in ("day", "month", "year"):
        raise ValueError("period must be day, month or year")
    start = F.date_trunc(period, F.col("updated_at")).cast("date")
    end = (F.col("start") + F.expr(f"interval 1 {period}")).cast("date")
    rows = feed.where(F.col("updated_at").isNotNull()).select(start.alias("start")).distinct().select("start", end).orderBy("start").collect()
    return [(n, *row) for n, row in enumerate(rows)]


def feed_between(feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Versions from ``start`` up to before ``end``, as a range that the scan itself can skip by."""
    kind = feed.schema["updated_at"].dataType
    at = F.col("updated_at")
    return feed.where((at >= F.lit(start.isoformat()).cast(kind)) & (at < F.lit(end.isoformat()).cast(kind)))


def upsert_batches(spark: SparkSession, root: str, feed: DataFrame, bounds: Iterable[tuple[int, dt.date, dt.date]],
                   compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Apply spans of the feed in order to the current-orders table under ``root``.

    A restarted run takes up the last committed span again, since more of its rows may have arrived, and skips those
    that start before it. Returns the table after the last batch.
    """
    step, done, live = _last_commit(spark, root)
    own: set[str] = set()

    def commit(start: dt.date, rows: DataFrame, others: list[str]) -> None:
        nonlocal step, done, live
        folder = f"orders-{uuid.uuid4().hex}"
        rows.write.parquet(os.path.join(root, folder))
        own.add(folder)
        step, done, live = step + 1, start, [*others, folder]
        spark.createDataFrame([(step, done, live)], _LOG).coalesce(1).write.mode("append").json(os.path.join(root, "_commits"))

    resumed = done
    for _, start, end in bounds:
        if resumed and start < resumed:
            continue
        commit(start, current_orders(feed_between(feed, start, end)), live)
        if len(live) > compact_after:
            merged = list(live)
            commit(start, current_orders(_read(spark, root, merged)), [])
            # Folders of an earlier run may still be read elsewhere; only those of this run go.
            _delete(spark, [os.path.join(root, f) for f in merged if f in own])
    if not live:
        raise ValueError("no batch was applied")
    return current_orders(_read(spark, root, live))


def _last_commit(spark: SparkSession, root: str) -> tuple[int, dt.date | None, list[str]]:
    try:
        row = spark.read.schema(_LOG).json(os.path.join(root, "_commits")).orderBy(F.desc("step")).head()
    except AnalysisException:
        row = None
    return (row["step"], row["start"], row["folders"]) if row else (-1, None, [])


def _read(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    return spark.read.parquet(*[os.path.join(root, f) for f in folders])


def _delete(spark: SparkSession, folders: list[str]) -> None:
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
