"""Jobs that compute the daily operational measures from the raw shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast import config
from tidecast.operators import metrics as m
from tidecast.operators.interpolate import interpolate_linear
from tidecast.sources.tables import Tables


def daily_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day order measures per day of placed orders."""
    t = Tables(spark, folder)
    return m.daily_order_metrics(t.shop_orders, t.order_lines)


def daily_breakdown_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day order counts and line quantities by category value."""
    t = Tables(spark, folder)
    return m.daily_breakdown_pivot(t.shop_orders, t.order_lines, t.products)


def daily_returns_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day returned quantity, refunds and returns by reason."""
    return m.daily_returns_metrics(Tables(spark, folder).order_returns)


def daily_traffic_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day web traffic measures over distinct sessions."""
    return m.daily_traffic_metrics(Tables(spark, folder).web_sessions)


def approx_daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day estimated distinct visitors and exact session rows."""
    return m.approx_daily_unique_visitors(Tables(spark, folder).web_sessions)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-month approximate median, p90 and p99 of order value."""
    return m.approx_order_value_quantiles(Tables(spark, folder).shop_orders)


def daily_customer_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day new customers by channel, age group and gender."""
    return m.daily_customer_acquisition(Tables(spark, folder).customers)


def daily_review_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day review count and mean rating."""
    return m.daily_review_metrics(Tables(spark, folder).product_reviews)


def daily_promotion_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day measures of active promotions over the trading history."""
    return m.daily_promotion_calendar(Tables(spark, folder).promotions)


def daily_inventory_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-snapshot-date stock measures over all warehouses and products."""
    return m.daily_inventory_metrics(Tables(spark, folder).inventory_snapshots)


def interpolate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean rating over the review span, gaps filled by linear interpolation."""
    daily = m.daily_review_metrics(Tables(spark, folder).product_reviews)
    span = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))
    rows = spine.join(daily.select("date", "avg_rating"), "date", "left")
    return interpolate_linear(rows, "avg_rating", "date", out="avg_rating_filled").select(
        "date", "avg_rating", "avg_rating_filled"
    )


def daily_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per date of series D with every daily source joined on the date.

    Counts and sums of a source are 0 on days it has no row; means and the largest discount stay null.
    Stock is counted at month end, so a day has the stock of the latest snapshot.
    """
    from tidecast.plans.sales import series_d

    t = Tables(spark, folder)
    d = series_d(spark, folder)
    sources = [
        m.daily_order_metrics(t.shop_orders, t.order_lines),
        m.daily_breakdown_pivot(t.shop_orders, t.order_lines, t.products),
        m.daily_returns_metrics(t.order_returns),
        m.daily_traffic_metrics(t.web_sessions),
        m.daily_customer_acquisition(t.customers),
        m.daily_review_metrics(t.product_reviews),
        m.daily_promotion_calendar(t.promotions),
    ]
    out = d
    means = []
    for s in sources:
        out = out.join(s, "date", "left")
        means += [c for c in s.columns if c.startswith("avg_")]
    fill = {c: 0 for c in out.columns if c not in ("date", "Revenue", "COGS", "max_discount_value") and c not in means}
    stock = m.stock_as_of(d, m.daily_inventory_metrics(t.inventory_snapshots))
    return out.na.fill(fill).join(stock, "date", "left")


def operational_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The operational measures of every date of series D, 0 where a source has no row, stock as last counted."""
    from tidecast.plans.sales import series_d

    t = Tables(spark, folder)
    out = dates = series_d(spark, folder).select("date")
    for source in (m.daily_order_metrics(t.shop_orders, t.order_lines), m.daily_traffic_metrics(t.web_sessions),
                   m.daily_customer_acquisition(t.customers), m.daily_returns_metrics(t.order_returns),
                   m.daily_review_metrics(t.product_reviews)):
        own = [c for c in config.OPERATIONAL_COLUMNS if c in source.columns]
        out = out.join(source.select("date", *own), "date", "left").na.fill(0, own)
    stock = m.stock_as_of(dates, m.daily_inventory_metrics(t.inventory_snapshots))
    return out.join(stock, "date", "left").select("date", *config.OPERATIONAL_COLUMNS)


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and month: quantity sold on valid lines, quantity returned, refunds and return rate.

    Sales count in the month of the order's day, returns in the month of their
    return date; either side may be absent (0). ``return_rate`` is returned over
    sold quantity, null when nothing sold that month. Both sides are grouped
    before the join, so a hot product is one row per month on each side.
    """
    from tidecast.plans.sales import sales_lines

    sold = sales_lines(spark, folder).groupBy("product_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("quantity").cast("bigint").alias("sold_quantity")
    )
    returns = Tables(spark, folder).order_returns.groupBy(
        "product_id", F.trunc("return_date", "month").alias("month")
    ).agg(
        F.sum("return_quantity").cast("bigint").alias("returned_quantity"),
        F.coalesce(F.sum("refund_amount"), F.lit(0.0)).alias("refund_amount"),
    )
    j = sold.join(returns, ["product_id", "month"], "full")
    sold_q = F.coalesce("sold_quantity", F.lit(0).cast("bigint"))
    ret_q = F.coalesce("returned_quantity", F.lit(0).cast("bigint"))
    return j.select(
        "product_id", "month", sold_q.alias("sold_quantity"), ret_q.alias("returned_quantity"),
        F.coalesce("refund_amount", F.lit(0.0)).alias("refund_amount"),
        F.try_divide(ret_q.cast("double"), F.when(sold_q > 0, sold_q.cast("double"))).alias("return_rate"),
    )


def promotion_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per promotion type and channel: revenue lift on days with such a promotion active.

    Promotion days are the dates of series D on which at least one promotion of
    that type and channel is active. Their mean Revenue is compared with the
    expected Revenue of the same weekdays on days without any active promotion:
    ``expected`` weights each weekday's promotion-free mean by that weekday's
    number of promotion days, and ``lift = revenue_mean / expected - 1`` (null
    when nothing is expected). The date range of each promotion becomes an
    equi-join by expanding it to its dates.
    """
    from tidecast.plans.sales import series_d

    d = series_d(spark, folder).select("date", "Revenue", F.weekday("date").alias("weekday"))
    promos = Tables(spark, folder).promotions
    active = promos.select(
        "promo_type", "promo_channel",
        F.explode(F.sequence("start_date", "end_date", F.expr("interval 1 day"))).alias("date"),
    )
    promo_days = active.select("date", "promo_type", "promo_channel").distinct().join(d, "date")
    free = d.join(active.select("date").distinct(), "date", "left_anti")
    base = free.groupBy("weekday").agg(F.avg("Revenue").alias("base_mean"), F.count("*").alias("base_days"))
    per_day = promo_days.groupBy("promo_type", "promo_channel", "weekday").agg(
        F.count("*").alias("n"), F.sum("Revenue").alias("revenue")
    ).join(base, "weekday", "left")
    out = per_day.groupBy("promo_type", "promo_channel").agg(
        F.sum("n").alias("promo_days"),
        (F.sum("revenue") / F.sum("n")).alias("revenue_mean"),
        F.try_divide(F.sum(F.col("n") * F.col("base_mean")), F.sum(F.when(F.col("base_mean").isNotNull(), F.col("n")))).alias("expected"),
    )
    return out.select(
        "promo_type", "promo_channel", "promo_days", "revenue_mean", "expected",
        (F.try_divide(F.col("revenue_mean"), F.when(F.col("expected") != 0, F.col("expected"))) - 1).alias("lift"),
    )
