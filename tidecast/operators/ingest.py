"""Validation of the raw order feed and order lines: accept, quarantine with a reason, count.

Exact repeats of a row are kept once; each extra copy counts under
'repeated'. The remaining rows are judged in a fixed order of rules and the
first failing rule is the row's reason. Lookups against the catalogue and the
order feed are joins on distinct keys, so no side is gathered to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import config
from tidecast.functions.columns import norm_status
from tidecast.operators.joins import join_small


def _repeats(df: DataFrame, table: str) -> DataFrame:
    """(table_name, 'repeated', extra copies) of exact repeated rows, as one row."""
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return counted.agg(F.sum(F.col("_n") - 1).alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit("repeated").alias("reason"), F.col("rows").cast("bigint")
    )


def judge_orders(orders: DataFrame) -> DataFrame:
    """Distinct order rows with ``reason`` (null when accepted)."""
    d = orders.dropDuplicates()
    reason = (F.when(F.col("order_ts").isNull(), "null_order_ts")
              .when(~F.coalesce(norm_status("order_status").isin(list(config.ORDER_STATUSES)), F.lit(False)), "bad_status"))
    return d.withColumn("reason", reason)


def judge_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct line rows with ``reason`` (null when accepted)."""
    d = lines.dropDuplicates()
    known_products = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    known_orders = orders.select("order_id").distinct().withColumn("_o", F.lit(True))
    j = join_small(d, known_products, "product_id", "left").join(known_orders, "order_id", "left")
    reason = (F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
              .when(F.col("unit_price").isNull(), "null_unit_price")
              .when(F.col("_p").isNull(), "unknown_product")
              .when(F.col("_o").isNull(), "unknown_order"))
    return j.withColumn("reason", reason).drop("_p", "_o").select(*lines.columns, "reason")


def rejection_counts(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """(table_name, reason, rows) for every reason with at least one rejected row."""
    parts = [
        _repeats(orders, "shop_orders"),
        _repeats(lines, "order_lines"),
        judge_orders(orders).where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count("*").alias("rows"))
        .select(F.lit("shop_orders").alias("table_name"), "reason", "rows"),
        judge_lines(lines, orders, products).where(F.col("reason").isNotNull()).groupBy("reason")
        .agg(F.count("*").alias("rows")).select(F.lit("order_lines").alias("table_name"), "reason", "rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > 0)


def write_ingest(orders: DataFrame, lines: DataFrame, products: DataFrame, output: str) -> None:
    """Write clean orders and lines (one copy of each repeated row) and the quarantine table."""
    import os

    o = judge_orders(orders)
    ln = judge_lines(lines, orders, products)
    o.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(os.path.join(output, "shop_orders"))
    ln.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(os.path.join(output, "order_lines"))
    quarantine = o.where(F.col("reason").isNotNull()).select(
        F.lit("shop_orders").alias("table_name"), "reason", F.to_json(F.struct(*orders.columns)).alias("row")
    ).unionByName(ln.where(F.col("reason").isNotNull()).select(
        F.lit("order_lines").alias("table_name"), "reason", F.to_json(F.struct(*lines.columns)).alias("row")
    ))
    quarantine.write.mode("overwrite").partitionBy("table_name").parquet(os.path.join(output, "quarantine"))
