"""Reports on the shop's daily sales and on each product category's, side by side.

The series are told apart by ``level`` ('shop' or 'category') and ``category`` ('' for the shop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.columns import safe_div
from tidecast.operators import intervals
from tidecast.operators.breaks import break_months, complete_months
from tidecast.operators.orders import distinct_lines, latest_values, placed_orders
from tidecast.operators.joins import join_small
from tidecast.operators.rollup import zero_fill
from tidecast.plans.sales import sales_lines
from tidecast.session import cut_lineage, scratch_path
from tidecast.sources.files import write_parquet
from tidecast.sources.tables import Tables

LEVEL = ["level", "category"]


def at_both_levels(rows: DataFrame) -> DataFrame:
    """Each row of a category twice: for the shop, and for its category."""
    shop = F.struct(F.lit("shop").alias("level"), F.lit("").alias("of"))
    own = F.struct(F.lit("category").alias("level"), F.col("category").alias("of"))
    both = rows.select("*", F.explode(F.array(shop, own)).alias("series")).drop("category")
    return both.select("series.level", F.col("series.of").alias("category"), *[c for c in both.columns if c != "series"])


def sales_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Daily Revenue and COGS of the shop and of each category, each zero-filled over its own span."""
    lines = sales_lines(spark, folder, ("category",))
    by_category = lines.groupBy("category", F.col("day").alias("date")).agg(F.sum("revenue").alias("Revenue"), F.sum("cost").alias("COGS"))
    daily = at_both_levels(by_category).groupBy(*LEVEL, "date").agg(F.sum("Revenue").alias("Revenue"), F.sum("COGS").alias("COGS"))
    return zero_fill(daily, ["Revenue", "COGS"], LEVEL)


def regime_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The month in which the revenue level of the shop and of each category shifted most."""
    daily = cut_lineage(sales_levels(spark, folder))
    found = break_months(complete_months(daily, LEVEL), LEVEL)
    return daily.select(*LEVEL).distinct().join(found, LEVEL, "left").na.fill(0, ["months"])


def forecast_intervals(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Daily forecasts with a range that held four times in five before, for the shop and each category.

    Issue 2022 covers the horizon. Issue 2020 covers 2021 and 2022, to see how often the range holds; that share is
    written to ``coverage``, and the forecasts to ``intervals``, under ``output`` or a new folder under the shared root.
    """
    daily = cut_lineage(sales_levels(spark, folder))
    issued = intervals.issued_forecasts(daily, LEVEL, range(2013, 2023))
    root = output or scratch_path(spark, "forecast-intervals")
    write_parquet(intervals.with_ranges(cut_lineage(issued), daily, LEVEL, (2020, 2022)), f"{root}/intervals")
    ranges = spark.read.parquet(f"{root}/intervals")
    write_parquet(intervals.coverage(ranges, LEVEL).coalesce(1), f"{root}/coverage")
    return ranges.select(*LEVEL, "target", "issue", "date", "forecast", "lower", "upper", "actual")


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-order month order again in every later month; guests are left out.

    Orders are grouped to one row per customer and month before anything else, so a busy customer costs no more.
    """
    placed = placed_orders(Tables(spark, folder).shop_orders, ("customer_id",)).where("customer_id is not null")
    active = placed.select("customer_id", F.trunc("day", "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counted = cut_lineage(cohorts.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", since).agg(
        F.count("*").alias("active_customers"), F.max("month").alias("month")))
    sizes = counted.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    latest = counted.agg(F.max("month").alias("latest"))
    months = F.months_between("latest", "cohort_month").cast("int")
    # One row holds the latest month.
    grid = sizes.join(F.broadcast(latest)).select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), months)).alias("months_since"))
    active_customers = F.coalesce("active_customers", F.lit(0))
    return grid.join(counted.drop("month"), ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", active_customers.alias("active_customers"),
        (active_customers / F.col("cohort_size")).alias("retention"))


def revenue_change_drivers(spark: SparkSession, folder: str, first_year: int = 2014, last_year: int = 2022) -> DataFrame:
    """Each year's change in revenue, split into customers, order frequency, basket size, prices and discounts.

    Revenue is the product of these five factors. Each takes the part of the change that its logarithm has in
    Revenue's, so the parts add up. Orders are summed before they are counted, one row per order and category.
    """
    t = Tables(spark, folder)
    good = distinct_lines(t.order_lines.where("quantity > 0 and unit_price is not null").select(
        "order_id", "line_no", "product_id", "quantity", "unit_price", "discount_amount"))
    orders = placed_orders(t.shop_orders, ("customer_id",)).select("order_id", "customer_id", F.year("day").alias("year"))
    gross = F.col("quantity") * F.col("unit_price")
    baskets = join_small(good.join(orders, "order_id"), t.products.select("product_id", "category"), "product_id").groupBy(
        "category", "order_id", "customer_id", "year").agg(
        F.sum("quantity").alias("quantity"), F.sum(gross).alias("gross"), F.sum(gross - F.coalesce("discount_amount", F.lit(0.0))).alias("Revenue"))
    by_customer = at_both_levels(baskets).groupBy(*LEVEL, "year", "customer_id", "order_id").agg(
        *[F.sum(c).alias(c) for c in ("quantity", "gross", "Revenue")]).groupBy(*LEVEL, "year", "customer_id").agg(
        F.count("*").alias("orders"), *[F.sum(c).alias(c) for c in ("quantity", "gross", "Revenue")])
    yearly = cut_lineage(by_customer.groupBy(*LEVEL, "year").agg(
        F.count("customer_id").alias("customers"), *[F.sum(c).alias(c) for c in ("orders", "quantity", "gross", "Revenue")]))
    old = yearly.select(*LEVEL, (F.col("year") + 1).alias("year"), *[F.col(c).alias(f"old_{c}") for c in yearly.columns[3:]])
    pairs = yearly.join(old, [*LEVEL, "year"]).where(F.col("year").between(first_year, last_year))
    change = F.col("Revenue") - F.col("old_Revenue")
    usable = F.least("customers", "old_customers", "gross", "old_gross", "Revenue", "old_Revenue") > 0

    def growth(c: str):
        return F.ln(safe_div(F.col(c).cast("double"), F.col(f"old_{c}").cast("double")))

    unit = F.when(growth("Revenue") == 0, F.col("Revenue")).otherwise(safe_div(change, growth("Revenue")))
    factors = {"customers": growth("customers"), "frequency": growth("orders") - growth("customers"), "basket": growth("quantity") - growth("orders"),
               "prices": growth("gross") - growth("quantity"), "discounts": growth("Revenue") - growth("gross")}
    return pairs.select(*LEVEL, "year", "Revenue", change.alias("change"), *[F.when(usable, unit * f).alias(f"from_{name}") for name, f in factors.items()])


def payment_reconciliation(spark: SparkSession, folder: str, tolerance: float = 0.5) -> DataFrame:
    """Orders whose recorded payment disagrees with their lines and shipping fee, with the first reason that holds."""
    t = Tables(spark, folder)
    awaits = F.lower(F.trim("order_status")) == "created"
    orders = latest_values(t.shop_orders, {"payment_value": F.col("payment_value"), "shipping_fee": F.col("shipping_fee"), "awaits": awaits})
    lines = distinct_lines(t.order_lines.select("order_id", "line_no", "quantity", "unit_price", "discount_amount"))
    amount = F.col("quantity") * F.col("unit_price") - F.coalesce("discount_amount", F.lit(0.0))
    sums = lines.groupBy("order_id").agg(
        F.sum(amount).alias("amount"), F.bool_and(F.col("unit_price").isNotNull() & F.coalesce(F.col("quantity") > 0, F.lit(False))).alias("whole"))
    both = orders.withColumn("known", F.lit(True)).join(sums, "order_id", "full")
    expected = F.col("amount") + F.col("shipping_fee")
    off = F.col("payment_value") - expected
    reason = (
        F.when(F.col("known").isNull(), "unknown_order")
        .when(F.col("payment_value").isNull(), F.when(~F.col("awaits"), "no_payment"))
        .when(F.col("whole").isNull(), "no_lines")
        .when(F.col("shipping_fee").isNull() | ~F.col("whole"), "incomplete")
        .when(off > tolerance, "overpaid").when(off < -tolerance, "underpaid"))
    return both.select("order_id", reason.alias("reason"), "payment_value", expected.alias("expected")).where("reason is not null").select(
        "order_id", "reason", "payment_value", F.when(F.col("reason").isin("overpaid", "underpaid"), F.col("expected")).alias("expected"))
