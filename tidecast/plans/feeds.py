"""Jobs over the order feed as it arrives: validation, current-state merge,
incremental refresh of the daily series, and streaming versions of the daily jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.ingest import rejection_counts, write_ingest
from tidecast.session import scratch_path
from tidecast.sources.files import write_parquet
from tidecast.sources.tables import Tables, read_stream
from tidecast.streaming import ledger as sl
from tidecast.streaming import orders as so
from tidecast.streaming import refresh
from tidecast.streaming import sales as ss
from tidecast.streaming import traffic as st


def order_feed_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the clean and the quarantine tables; return the rejected rows per table and reason.

    Without ``output`` the tables go to a new folder under the session's shared root.
    """
    t = Tables(spark, folder)
    write_ingest(t.shop_orders, t.order_lines, t.products, output or scratch_path(spark, "order-feed"))
    return rejection_counts(t.shop_orders, t.order_lines, t.products)


def current_orders_upsert(spark: SparkSession, folder: str, period: str = "year", state: str | None = None) -> DataFrame:
    """Merge the order change feed, one batch per ``period`` of updated_at, into the current orders table."""
    feed = Tables(spark, folder).shop_orders
    root = state or scratch_path(spark, "current-orders")
    return so.upsert_batches(spark, root, feed, so.period_bounds(feed, period))


def daily_sales_incremental_refresh(spark: SparkSession, folder: str, until: dt.date | None = None,
                                    state: str | None = None) -> DataFrame:
    """Series D kept current with one commit per calendar date of updated_at, up to ``until`` if given; restartable."""
    t = Tables(spark, folder)
    root = state or scratch_path(spark, "daily-refresh")
    refresh.apply_waiting_dates(spark, root, t.shop_orders, t.order_lines, t.products, until)
    return refresh.stored_series(spark, root)


def streaming_traffic_metrics(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Daily traffic measures from the session stream, repeated deliveries counted once."""
    root = state or scratch_path(spark, "traffic-stream")
    sink, checkpoint = os.path.join(root, "sink"), os.path.join(root, "checkpoint")
    for q in st.start_traffic_streams(read_stream(spark, folder, "web_sessions"), sink, checkpoint):
        q.awaitTermination()
    return st.final_traffic_table(spark, sink)


def streaming_daily_sales(spark: SparkSession, folder: str, delay_days: int = 45, state: str | None = None) -> DataFrame:
    """Series D from the order and line streams, versions later than ``delay_days`` after the order ignored."""
    root = state or scratch_path(spark, "sales-stream")
    data, checkpoint = os.path.join(root, "data"), os.path.join(root, "checkpoint")
    queries = ss.start_sales_streams(
        read_stream(spark, folder, "shop_orders"), read_stream(spark, folder, "order_lines"), data, checkpoint, delay_days
    )
    for q in queries:
        q.awaitTermination()
    return ss.landed_series(spark, data, Tables(spark, folder).products)


def late_versions(spark: SparkSession, root: str) -> DataFrame:
    """The side table of late order versions written by the sales stream under ``root``."""
    return spark.read.parquet(os.path.join(root, "data", "late_versions")).drop("batch")


def sales_revision_ledger(spark: SparkSession, folder: str, state: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """How each day's sales figures changed as order versions arrived, from the order feed read as a stream.

    With a kept ``state`` folder, each call takes up the files that arrived since. The ledger is written there too.
    """
    root = state or scratch_path(spark, "sales-ledger")
    histories = os.path.join(root, "histories")
    feed = read_stream(spark, folder, "shop_orders", files_per_trigger)
    sl.start_ledger_stream(feed, histories, os.path.join(root, "checkpoint")).awaitTermination()
    t = Tables(spark, folder)
    entries = sl.ledger(spark.read.schema(sl.HISTORIES).parquet(histories), refresh.order_totals(t.order_lines, t.products))
    write_parquet(entries, os.path.join(root, "ledger"))
    return spark.read.parquet(os.path.join(root, "ledger"))
