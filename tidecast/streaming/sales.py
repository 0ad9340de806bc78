"""The daily sales series from the order feed and order lines read as streams.

A version is late when its ``updated_at`` is more than the allowed delay after
its ``order_ts``: for a feed arriving in ``updated_at`` order these are the
versions that fall behind a watermark of that delay on ``order_ts``. The rule
is applied per row, so the outcome does not depend on arrival order or
micro-batch boundaries. Late versions go to a side table; the others and the
lines land in checkpointed tables (each micro-batch in its own folder, so a
replayed batch rewrites rather than duplicates). The final series is the
daily rollup over what landed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_late(delay_days: int = 45):
    return F.col("updated_at") > F.col("order_ts") + F.expr(f"INTERVAL {int(delay_days)} DAYS")


def start_sales_streams(orders: DataFrame, lines: DataFrame, root: str, checkpoint: str,
                        delay_days: int = 45, available_now: bool = True):
    """Start the landing streams for orders (split into on-time and late) and lines."""
    late = is_late(delay_days)

    def land_orders(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_late", F.coalesce(late, F.lit(False)))
        flagged.where(~F.col("_late")).drop("_late").write.mode("overwrite").parquet(
            os.path.join(root, "orders", f"batch={batch_id}"))
        flagged.where(F.col("_late")).drop("_late").write.mode("overwrite").parquet(
            os.path.join(root, "late_versions", f"batch={batch_id}"))

    def land_lines(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["order_id", "line_no"]).write.mode("overwrite").parquet(
            os.path.join(root, "lines", f"batch={batch_id}"))

    queries = []
    for name, df, fn in (("orders", orders, land_orders), ("lines", lines, land_lines)):
        w = df.writeStream.foreachBatch(fn).option("checkpointLocation", os.path.join(checkpoint, name))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    return queries


def landed_series(spark: SparkSession, root: str, products: DataFrame) -> DataFrame:
    """Daily Revenue and COGS over the landed on-time versions and lines."""
    from tidecast.operators.orders import valid_lines
    from tidecast.operators.rollup import daily_sales
    from tidecast.sources.tables import SCHEMAS

    orders = spark.read.schema(SCHEMAS["shop_orders"]).parquet(os.path.join(root, "orders"))
    lines = spark.read.schema(SCHEMAS["order_lines"]).parquet(os.path.join(root, "lines"))
    return daily_sales(valid_lines(orders, lines, products))
