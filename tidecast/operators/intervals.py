"""Ranges around baseline forecasts, from how far earlier forecasts of the same kind were off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import config
from tidecast.functions.columns import count_if, safe_div
from tidecast.operators import baseline as bl

LOWER, UPPER = 0.1, 0.9


def issued_forecasts(daily: DataFrame, keys: Sequence[str], issues: Sequence[int], years_ahead: int = 2,
                     end=config.HORIZON_END) -> DataFrame:
    """(keys, issue, date, target, forecast): the seasonal baseline as it would have been issued at each year's end.

    Issue Y is fitted on the series up to the end of year Y, and forecasts the next ``years_ahead`` years up to ``end``.
    All issues are fitted in one plan, as series of their own.
    """
    by = [*keys, "issue"]
    known = daily.withColumn("issue", F.explode(F.array(*[F.lit(y) for y in issues]))).where(F.year("date") <= F.col("issue"))
    params, index = bl.fit_seasonal(known, by, config.FIRST_COMPLETE_YEAR, max(issues), F.col("issue"))
    first, last = F.make_date(F.col("issue") + 1, F.lit(1), F.lit(1)), F.make_date(F.col("issue") + years_ahead, F.lit(12), F.lit(31))
    dates = known.select(*by).distinct().select(*by, F.explode(F.sequence(first, F.least(last, F.lit(end)), F.expr("interval 1 day"))).alias("date"))
    forecasts = bl.seasonal_predict(dates, params, index, by, F.col("issue"))
    return forecasts.unpivot([*by, "date"], list(config.TARGETS), "target", "forecast")


def with_ranges(forecasts: DataFrame, daily: DataFrame, keys: Sequence[str], issues: Sequence[int]) -> DataFrame:
    """The forecasts of ``issues`` with ``lower`` and ``upper`` bounds and the ``actual`` value.

    A bound is the forecast times a quantile of earlier ratios of actual value to forecast: those of the same series
    and target, as many calendar years ahead, of dates that were known when the forecast was issued. Forecasts of 0
    give no ratio. Without ratios the bounds are null.
    """
    by = [*keys, "target"]
    actual = daily.unpivot([*keys, "date"], list(config.TARGETS), "target", "actual")
    ahead = (F.year("date") - F.col("issue")).alias("ahead")
    scored = forecasts.join(actual, [*by, "date"], "left").select("*", ahead)
    past = scored.where("actual is not null").select(*by, "ahead", F.year("date").alias("year"), safe_div("actual", "forecast").alias("ratio"))
    seen = past.withColumn("issue", F.explode(F.array(*[F.lit(y) for y in issues]))).where(F.col("year") <= F.col("issue"))
    bounds = seen.groupBy(*by, "issue", "ahead").agg(F.percentile("ratio", F.array(F.lit(LOWER), F.lit(UPPER))).alias("bounds"))
    return scored.where(F.col("issue").isin(list(issues))).join(bounds, [*by, "issue", "ahead"], "left").select(
        *by, "issue", "date", "forecast", (F.col("forecast") * F.get("bounds", F.lit(0))).alias("lower"),
        (F.col("forecast") * F.get("bounds", F.lit(1))).alias("upper"), "actual")


def coverage(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series, target and issue: days with an actual value, and the share of them within the bounds."""
    inside = F.col("actual").between(F.col("lower"), F.col("upper"))
    return ranges.where("actual is not null").groupBy(*keys, "target", "issue").agg(
        F.count("*").alias("days"), safe_div(count_if(inside).cast("double"), F.count("lower")).alias("share_within"))
