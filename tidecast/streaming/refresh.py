"""The daily sales series kept current from the order feed, one commit per calendar date of updated_at.

A version of an order counts from its own date until the order's next version. Each version therefore adds
its sales to the day the order was placed on and takes away what the version before had added there. One
aggregate gives these changes for all waiting dates; the table after any date is the sum of the changes up
to it. Money is summed as decimals and lines are counted, so a day whose orders were all cancelled vanishes
exactly.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidecast.functions.columns import norm_status
from tidecast.operators.orders import distinct_lines
from tidecast.operators.rollup import zero_fill

_MONEY = "decimal(38,6)"
_LOG = "date date, run string"


def order_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: revenue, cost and number of its valid lines (distinct, positive quantity, priced, known product)."""
    good = distinct_lines(
        lines.where((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
        .select("order_id", "line_no", "product_id", "quantity", "unit_price", "discount_amount")
    )
    revenue = F.col("quantity") * F.col("unit_price") - F.coalesce("discount_amount", F.lit(0.0))
    cost = F.col("quantity") * F.coalesce("cogs", F.lit(0.0))
    return good.join(products.select("product_id", "cogs"), "product_id").groupBy("order_id").agg(
        F.sum(revenue.cast("decimal(28,6)")).alias("revenue"), F.sum(cost.cast("decimal(28,6)")).alias("cost"),
        F.count("*").alias("lines"))


def signed_days(feed: DataFrame) -> DataFrame:
    """(order_id, batch, day, sign): where each date's versions add an order's sales, or take them away."""
    counts = F.coalesce(norm_status("order_status") != F.lit("cancelled"), F.lit(False))
    day = F.when(counts, F.to_date("order_ts"))
    latest = (
        feed.where(F.col("updated_at").isNotNull())
        .groupBy("order_id", F.to_date("updated_at").alias("batch"))
        .agg(F.max_by(day, "updated_at").alias("day"))
    )
    before = F.lag("day").over(Window.partitionBy("order_id").orderBy("batch"))
    moved = latest.withColumn("before", before).where(~F.col("day").eqNullSafe(F.col("before")))
    signed = F.array(F.struct(F.col("day"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("day"), F.lit(-1).alias("sign")))
    return moved.select("order_id", "batch", F.inline(signed)).where(F.col("day").isNotNull())


def committed_dates(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """Each committed date of the feed, and the run that holds its changes."""
    try:
        rows = spark.read.schema(_LOG).json(f"{root}/commits").groupBy("date").agg(F.min("run").alias("run")).collect()
    except AnalysisException:
        return {}
    return {r["date"]: r["run"] for r in rows}


def apply_waiting_dates(spark: SparkSession, root: str, feed: DataFrame, lines: DataFrame, products: DataFrame,
                        until: dt.date | None = None) -> None:
    """Commit every date of ``feed`` after the last committed one, up to ``until`` if given.

    The changes are written first and then named in the log, one entry per date. A run that stops in between
    leaves no entry, and the next one takes up the same dates again.
    """
    done = committed_dates(spark, root)
    waiting = F.col("batch") > F.lit(max(done)) if done else F.col("batch").isNotNull()
    if until:
        waiting &= F.col("batch") <= F.lit(until)
    # One row per calendar date.
    dates = feed.select(F.to_date("updated_at").alias("batch")).where(waiting).distinct().orderBy("batch").collect()
    if not dates:
        return
    run = f"run-{uuid.uuid4().hex}"
    up = F.col("sign") > 0
    changes = signed_days(feed).where(waiting).join(order_totals(lines, products), "order_id").groupBy("batch", "day").agg(
        F.sum(F.when(up, F.col("revenue")).otherwise(-F.col("revenue"))).cast(_MONEY).alias("revenue"),
        F.sum(F.when(up, F.col("cost")).otherwise(-F.col("cost"))).cast(_MONEY).alias("cost"),
        F.sum(F.col("sign") * F.col("lines")).alias("lines"))
    changes.write.parquet(f"{root}/changes/{run}")
    spark.createDataFrame([(r["batch"], run) for r in dates], _LOG).coalesce(1).write.mode("append").json(f"{root}/commits")


def stored_series(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily Revenue and COGS after the last committed date, or after ``as_of``; days without sales in between are 0."""
    done = committed_dates(spark, root)
    if not done:
        raise ValueError("no date was committed")
    runs = spark.createDataFrame(list(done.items()), "batch date, of_run string")
    paths = [f"{root}/changes/{run}" for run in sorted(set(done.values()))]
    changes = spark.read.parquet(*paths).withColumn("run", F.regexp_extract(F.input_file_name(), "/changes/(run-[0-9a-f]+)/[^/]*$", 1))
    # A date that two runs worked out at the same time counts once.
    changes = changes.join(runs, (changes["batch"] == runs["batch"]) & (F.col("run") == F.col("of_run"))).drop(runs["batch"])
    if as_of:
        changes = changes.where(F.col("batch") <= F.lit(as_of))
    daily = changes.groupBy(F.col("day").alias("date")).agg(
        F.sum("revenue").cast("double").alias("Revenue"), F.sum("cost").cast("double").alias("COGS"), F.sum("lines").alias("lines"))
    return zero_fill(daily.where(F.col("lines") > 0).drop("lines"), ["Revenue", "COGS"])
