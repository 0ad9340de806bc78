"""The month in which the level of a series shifted most."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import safe_div

# Fewest months on each side of a break.
MIN_MONTHS = 12


def complete_months(daily: DataFrame, keys: Sequence[str], value: str = "Revenue") -> DataFrame:
    """(keys, month, value): each month's daily mean, for the months whose every day is in the series."""
    month = F.trunc("date", "month").alias("month")
    monthly = daily.groupBy(*keys, month).agg(F.count("*").alias("days"), F.avg(value).alias("value"))
    return monthly.where(F.col("days") == F.dayofmonth(F.last_day("month"))).select(*keys, "month", "value")


def break_months(monthly: DataFrame, keys: Sequence[str], min_months: int = MIN_MONTHS) -> DataFrame:
    """Per series of consecutive months: the break with the least squared deviation from the means of its two sides.

    ``break_month`` is the first later month, the earliest of equally good ones. ``change`` is the later mean over the
    earlier one, less 1, and ``explained`` the share of the squared deviation from the overall mean that the break takes
    away. They are null with fewer than twice ``min_months`` months, or if all months are equal. Every split is scored
    from running sums, so a series is sorted once.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    # Deviations from the overall mean keep the sums of squares small.
    centred = monthly.select(*keys, "month", "value", (F.col("value") - F.avg("value").over(whole)).alias("off"), F.count("*").over(whole).alias("months"),
                             (F.max("value").over(whole) > F.min("value").over(whole)).alias("moves"))
    split = centred.select(
        "*", F.count("*").over(before).alias("n"), F.sum("off").over(before).alias("off_before"),
        F.avg("value").over(before).alias("mean_before"),
        F.avg("value").over(whole.orderBy("month").rowsBetween(0, Window.unboundedFollowing)).alias("mean_after"),
        F.sum(F.col("off") * F.col("off")).over(whole).alias("total"))
    rest = F.col("months") - F.col("n")
    # The two sides' deviations cancel, so one sum gives what the split explains.
    gain = F.col("off_before") * F.col("off_before") * (safe_div(F.lit(1.0), "n") + safe_div(F.lit(1.0), rest))
    allowed = F.col("moves") & (F.col("n") >= min_months) & (rest >= min_months)
    found = F.when(allowed, F.struct(
        # Equal splits differ by rounding alone.
        F.round(safe_div(gain, "total"), 12).alias("rank"), (-F.datediff("month", F.lit("1970-01-01"))).alias("early"), gain.alias("gain"),
        "month", "mean_before", "mean_after", "total"))
    return split.groupBy(*keys).agg(F.count("*").alias("months"), F.max(found).alias("best")).select(
        *keys, "months", F.col("best.month").alias("break_month"), "best.mean_before", "best.mean_after",
        (safe_div("best.mean_after", "best.mean_before") - 1).alias("change"), safe_div("best.gain", "best.total").alias("explained"))
