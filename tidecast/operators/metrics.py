"""Daily operational measures from each raw table, one row per day.

Each measure set is one grouped aggregate (partial aggregation on the map
side, then a shuffle on the day), so the work grows with the input while the
output stays one row per day. Category breakdowns are conditional counts in
the same aggregate rather than one pivot per field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast import config
from tidecast.functions.columns import count_if, norm_status, safe_name
from tidecast.operators.joins import join_small
from tidecast.operators.orders import distinct_lines, latest_values, latest_versions, value_code


def breakdown_counts(value: Column, prefix: str, values: Sequence[str]) -> list[Column]:
    """One count column ``<prefix><value>`` per listed value (exact match; nulls count nowhere)."""
    return [count_if(value == F.lit(v)).alias(f"{prefix}{safe_name(v)}") for v in values]


def breakdown_sums(value: Column, measure: Column, prefix: str, values: Sequence[str]) -> list[Column]:
    """One sum column ``<prefix><value>`` per listed value, 0 when nothing matches."""
    return [
        F.coalesce(F.sum(F.when(value == F.lit(v), measure)), F.lit(0)).cast("bigint").alias(f"{prefix}{safe_name(v)}")
        for v in values
    ]


def _delivery_days() -> Column:
    micros = F.expr("timestampdiff(MICROSECOND, order_ts, delivered_at)")
    return micros / F.lit(86_400_000_000.0)


def daily_order_metrics(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Same-day order measures of current, dated, not-cancelled orders and their lines."""
    cur = latest_versions(orders, (
        "customer_id", "order_ts", "order_status", "zip_code", "installments", "payment_value",
        "shipping_fee", "delivered_at",
    )).where(F.col("order_ts").isNotNull() & (F.col("order_status") != "cancelled"))
    per_order = (
        distinct_lines(lines.where(F.col("quantity") > 0).select("order_id", "line_no", "quantity", "discount_amount"))
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("_qty"), F.sum(F.coalesce("discount_amount", F.lit(0.0))).alias("_disc"))
    )
    j = cur.join(per_order, "order_id", "left")
    return j.groupBy(F.to_date("order_ts").alias("date")).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("zip_code").alias("unique_zips"),
        F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("_disc"), F.lit(0.0)).alias("total_discount"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("total_payment_value"),
        F.coalesce(F.sum("shipping_fee"), F.lit(0.0)).alias("total_shipping_fee"),
        F.avg("installments").alias("avg_installments"),
        F.avg(F.when(F.col("delivered_at").isNotNull(), _delivery_days())).alias("avg_delivery_days"),
    )


def daily_breakdown_pivot(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per day: order counts per status, device, source, payment and region value, and
    line quantities per product category and segment value. Every column is 0 when nothing matches.

    The category fields of each order's latest version are carried as small
    integer codes, so the latest-version aggregate stays hash-based."""
    fields = (
        ("order_status", norm_status("order_status"), "orders_status_", config.STATUS_VALUES),
        ("device_type", F.col("device_type"), "orders_device_", config.DEVICE_VALUES),
        ("order_source", F.col("order_source"), "orders_source_", config.SOURCE_VALUES),
        ("payment_method", F.col("payment_method"), "orders_payment_", config.PAYMENT_VALUES),
        ("ship_region", F.col("ship_region"), "orders_region_", config.REGION_VALUES),
    )
    cancelled = config.STATUS_VALUES.index("cancelled") + 1
    cur = latest_values(orders, {
        "order_ts": F.col("order_ts"), **{name: value_code(expr, values) for name, expr, _, values in fields}
    }).where(F.col("order_ts").isNotNull()).withColumn("date", F.to_date("order_ts"))
    counts = cur.groupBy("date").agg(*[
        count_if(F.col(name) == i + 1).alias(f"{prefix}{safe_name(v)}")
        for name, _, prefix, values in fields for i, v in enumerate(values)
    ])
    kept = cur.where(F.col("order_status") != F.lit(cancelled)).select("order_id", "date")
    good = distinct_lines(lines.where(F.col("quantity") > 0).select("order_id", "line_no", "product_id", "quantity"))
    cats = products.select("product_id", "category", "segment")
    qty_lines = join_small(good.join(kept, "order_id"), cats, "product_id")
    qty = qty_lines.groupBy("date").agg(
        *breakdown_sums(F.col("category"), F.col("quantity"), "qty_category_", config.CATEGORY_VALUES),
        *breakdown_sums(F.col("segment"), F.col("quantity"), "qty_segment_", config.SEGMENT_VALUES),
    )
    qty_cols = [c for c in qty.columns if c != "date"]
    out = counts.join(qty, "date", "left")
    return out.select(
        *counts.columns, *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in qty_cols]
    )


def daily_returns_metrics(returns: DataFrame) -> DataFrame:
    """Per return date: returned quantity, refund amount and returns per reason."""
    return returns.groupBy(F.col("return_date").alias("date")).agg(
        F.sum("return_quantity").cast("bigint").alias("return_quantity"),
        F.coalesce(F.sum("refund_amount"), F.lit(0.0)).alias("refund_amount"),
        *breakdown_counts(F.col("return_reason"), "returns_reason_", config.RETURN_REASONS),
    )


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with repeated deliveries counted once (rows equal in session_id are copies)."""
    return sessions.dropDuplicates(["session_id"])


def session_measures() -> list[Column]:
    """Per-day session measures other than distinct visitors (all are streaming-safe aggregates)."""
    source = F.lower(F.trim(F.col("traffic_source")))
    return [
        F.count("*").alias("total_sessions"),
        F.coalesce(F.sum("page_views"), F.lit(0)).cast("bigint").alias("total_page_views"),
        F.avg("duration_sec").alias("avg_session_duration_sec"),
        F.avg(F.col("bounced").cast("double")).alias("avg_bounce_rate"),
        *breakdown_counts(source, "traffic_sessions_", config.SOURCE_VALUES),
    ]


def daily_traffic_metrics(sessions: DataFrame) -> DataFrame:
    """Per day of ``started_at``: sessions, distinct visitors, page views, mean duration,
    bounce share and sessions per traffic source."""
    s = distinct_sessions(sessions).withColumn("date", F.to_date("started_at"))
    out = s.groupBy("date").agg(F.count_distinct("visitor_id").alias("total_unique_visitors"), *session_measures())
    return out.select("date", "total_sessions", "total_unique_visitors", *[
        c for c in out.columns if c not in ("date", "total_sessions", "total_unique_visitors")
    ])


def approx_daily_unique_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog estimate of distinct visitors (1% standard error) and exact row count."""
    return sessions.groupBy(F.to_date("started_at").alias("date")).agg(
        F.approx_count_distinct("visitor_id", rsd).cast("double").alias("unique_visitors_est"),
        F.count("*").alias("sessions"),
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month of ``order_ts``: order count and approximate 0.5, 0.9 and 0.99 quantiles of
    payment value over current, dated, not-cancelled orders (rank error at most 1/accuracy)."""
    cur = latest_values(orders, {
        "order_ts": F.col("order_ts"), "payment_value": F.col("payment_value"),
        "_kept": F.coalesce(norm_status("order_status") != F.lit("cancelled"), F.lit(False)),
    }).where(F.col("order_ts").isNotNull() & F.col("payment_value").isNotNull() & F.col("_kept"))
    q = cur.groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month")).agg(
        F.count("*").alias("orders"),
        F.percentile_approx("payment_value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def daily_customer_acquisition(customers: DataFrame) -> DataFrame:
    """Per signup date: new customers, and counts by acquisition channel, age group and gender."""
    return customers.groupBy(F.col("signup_date").alias("date")).agg(
        F.count("*").alias("new_customers_count"),
        *breakdown_counts(F.col("acquisition_channel"), "new_cust_acq_", config.SOURCE_VALUES),
        *breakdown_counts(F.col("age_group"), "new_cust_age_", config.AGE_GROUPS),
        *breakdown_counts(F.col("gender"), "new_cust_gen_", config.GENDERS),
    )


def daily_review_metrics(reviews: DataFrame) -> DataFrame:
    """Per review date: number of reviews and mean of the non-null ratings."""
    return reviews.groupBy(F.col("review_date").alias("date")).agg(
        F.count("*").alias("total_reviews"), F.avg("rating").alias("avg_rating")
    )


def daily_promotion_calendar(promotions: DataFrame, start=config.HISTORY_START,
                             end=config.HISTORY_END) -> DataFrame:
    """For each date from ``start`` to ``end``: measures of the promotions active that day.

    A promotion is active on every date from its start to its end date; the
    range condition is turned into an equi-join by expanding each promotion
    to its active dates inside the calendar span.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    active = promotions.where((F.col("end_date") >= lo) & (F.col("start_date") <= hi)).select(
        "*", F.explode(F.sequence(F.greatest("start_date", lo), F.least("end_date", hi), F.expr("interval 1 day"))).alias("date")
    )
    per_day = active.groupBy("date").agg(
        F.count("*").alias("active_promos_count"),
        F.count_distinct("applicable_category").alias("promo_categories_covered"),
        *breakdown_counts(F.col("promo_type"), "promo_type_", config.PROMO_TYPES),
        F.max(F.col("stackable_flag").cast("int")).alias("has_stackable"),
        F.avg("min_order_value").alias("avg_min_order_value"),
        F.max("discount_value").alias("max_discount_value"),
        *breakdown_counts(F.col("promo_channel"), "promo_channel_", config.PROMO_CHANNELS),
    )
    from tidecast.operators.rollup import date_spine

    spine = date_spine(start, end)
    j = spine.join(per_day, "date", "left")
    zero = ("avg_min_order_value", "max_discount_value")
    return j.select(
        "date",
        *[F.col(c) if c in zero else F.coalesce(F.col(c), F.lit(0).cast(per_day.schema[c].dataType)).alias(c)
          for c in per_day.columns if c != "date"],
    )


def daily_inventory_metrics(snapshots: DataFrame) -> DataFrame:
    """Per snapshot date: stock totals, flagged item counts and mean rates over distinct snapshots."""
    s = snapshots.dropDuplicates(["snapshot_date", "warehouse_id", "product_id"])
    return s.groupBy("snapshot_date").agg(
        F.sum("stock_on_hand").cast("bigint").alias("total_stock_on_hand"),
        F.sum("units_received").cast("bigint").alias("total_units_received"),
        count_if(F.col("stockout_flag")).alias("items_stockout"),
        count_if(F.col("overstock_flag")).alias("items_overstock"),
        count_if(F.col("reorder_flag")).alias("items_reorder"),
        F.avg("sell_through_rate").alias("avg_sell_through_rate"),
        F.avg("days_of_supply").alias("avg_days_of_supply"),
        F.avg("stockout_days").alias("avg_stockout_days"),
        F.avg("fill_rate").alias("avg_fill_rate"),
    )


def stock_as_of(dates: DataFrame, inventory: DataFrame) -> DataFrame:
    """For each of ``dates``, the stock measures of the latest snapshot on or before it; null before the first.

    Both tables have one row per date.
    """
    measures = [c for c in inventory.columns if c != "snapshot_date"]
    snapshots = inventory.select(F.col("snapshot_date").alias("date"), F.struct(*measures).alias("stock"))
    both = dates.select("date", F.lit(True).alias("wanted")).join(snapshots, "date", "full")
    latest = F.last("stock", ignorenulls=True).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return both.select("date", "wanted", latest.alias("stock")).where("wanted").select("date", "stock.*")
