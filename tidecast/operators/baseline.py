"""Seasonal-growth baseline: level x growth^(years ahead) x seasonal index.

Per series (``keys``), the method takes

* annual totals and their year-on-year change over the complete years,
* the geometric-mean growth factor of those changes,
* a scale-free seasonal index: each day over its year's daily mean, averaged
  by month and day of month across years,
* a base level: the base year's total over a fixed number of days (365 even in
  a leap year),

and predicts ``level * growth ** (year - base_year) * index`` for any date. All
parameter tables hold one row per series (or per series and day of year), so
they are joined back, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast import config
from tidecast.functions.columns import round2, safe_div
from tidecast.operators.series import drop_internal, with_keys

_TARGETS = (("Revenue", "revenue"), ("COGS", "cogs"))


def annual_totals(daily: DataFrame, keys: Sequence[str] = (),
                  first_complete: int = config.FIRST_COMPLETE_YEAR,
                  last_complete: int = config.LAST_COMPLETE_YEAR) -> DataFrame:
    """Per series and year: sums of Revenue and COGS, day count and year-on-year change.

    The change is ``total / previous year's total - 1`` for years after the
    first complete year up to the last one; null otherwise, when the previous
    year is absent, or when its total is 0.
    """
    keys = list(keys)
    annual = daily.groupBy(*keys, F.year("date").alias("year")).agg(
        F.sum("Revenue").alias("Revenue"), F.sum("COGS").alias("COGS"), F.count("*").alias("days")
    )
    w = Window.partitionBy(*keys).orderBy("year")
    prev_year = F.lag("year").over(w)
    in_range = (F.col("year") > first_complete) & (F.col("year") <= last_complete) & (prev_year == F.col("year") - 1)
    out = annual.select(
        *keys, "year", "Revenue", "COGS", "days",
        *[F.when(in_range, safe_div(F.col(t), F.lag(t).over(w)) - 1).alias(f"{s}_change") for t, s in _TARGETS],
    )
    return out


def _growth(change: str):
    n = F.count(change)
    return F.when(n > 0, F.pow(F.product(F.lit(1.0) + F.col(change)), F.lit(1.0) / n))


def annual_growth(annual: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per series and target: number of changes and their geometric-mean growth factor."""
    keys = list(keys)
    parts = [
        annual.groupBy(*keys).agg(
            F.lit(t).alias("target"), F.count(f"{s}_change").alias("changes"), _growth(f"{s}_change").alias("growth")
        )
        for t, s in _TARGETS
    ]
    return parts[0].unionByName(parts[1])


def seasonal_index(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per series, month and day: mean of each value over its calendar year's daily mean."""
    keys = list(keys)
    by_year = Window.partitionBy(*keys, F.year("date"))
    norm = daily.select(
        *keys, F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        safe_div("Revenue", F.avg("Revenue").over(by_year)).alias("rev_norm"),
        safe_div("COGS", F.avg("COGS").over(by_year)).alias("cogs_norm"),
    )
    return norm.groupBy(*keys, "month", "day").agg(
        F.avg("rev_norm").alias("rev_norm"), F.avg("cogs_norm").alias("cogs_norm")
    )


def seasonal_params(annual: DataFrame, keys: Sequence[str], base_year: int = config.BASE_YEAR,
                    base_days: int = config.BASE_DAYS) -> DataFrame:
    """One row per series: base level and growth factor of each target.

    The level is the base year's total over ``base_days`` (0 when the base
    year is absent); the growth is 1 when no change exists.
    """
    keys = list(keys)
    return annual.groupBy(*keys).agg(
        *[
            (F.coalesce(F.sum(F.when(F.col("year") == base_year, F.col(t))), F.lit(0.0)) / F.lit(float(base_days)))
            .alias(f"{s}_level")
            for t, s in _TARGETS
        ],
        *[F.coalesce(_growth(f"{s}_change"), F.lit(1.0)).alias(f"{s}_growth") for t, s in _TARGETS],
    )


def seasonal_predict(dates: DataFrame, params: DataFrame, index: DataFrame, keys: Sequence[str],
                     base_year: int = config.BASE_YEAR) -> DataFrame:
    """Unrounded predictions for each (series, date) row of ``dates``.

    A (month, day) absent from the index, or with a null index, takes 1.0.
    """
    keys = list(keys)
    d = dates.select(*keys, "date", F.month("date").alias("month"), F.dayofmonth("date").alias("day"))
    j = d.join(params, keys, "left").join(index, [*keys, "month", "day"], "left")
    ahead = (F.year("date") - F.lit(base_year)).cast("double")
    return j.select(
        *keys, "date",
        (F.col("revenue_level") * F.pow(F.col("revenue_growth"), ahead) * F.coalesce("rev_norm", F.lit(1.0))).alias("Revenue"),
        (F.col("cogs_level") * F.pow(F.col("cogs_growth"), ahead) * F.coalesce("cogs_norm", F.lit(1.0))).alias("COGS"),
    )


def fit_seasonal(daily: DataFrame, keys: Sequence[str], first_complete: int, last_complete: int,
                 base_year: int, base_days: int = config.BASE_DAYS) -> tuple[DataFrame, DataFrame]:
    """Parameters and seasonal index of the baseline, fitted on all rows of ``daily``."""
    annual = annual_totals(daily, keys, first_complete, last_complete)
    return seasonal_params(annual, keys, base_year, base_days), seasonal_index(daily, keys)


def horizon_for(daily: DataFrame, keys: Sequence[str], start=config.HORIZON_START,
                end=config.HORIZON_END) -> DataFrame:
    """One row per series of ``daily`` and per horizon date."""
    keys = list(keys)
    series = daily.select(*keys).distinct()
    return series.select(
        *keys, F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )


def seasonal_forecast_values(daily: DataFrame, keys: Sequence[str] = (),
                             start=config.HORIZON_START, end=config.HORIZON_END,
                             first_complete: int = config.FIRST_COMPLETE_YEAR,
                             last_complete: int = config.LAST_COMPLETE_YEAR,
                             base_year: int = config.BASE_YEAR,
                             base_days: int = config.BASE_DAYS) -> DataFrame:
    """Unrounded baseline forecast per series and horizon date."""
    daily, k = with_keys(daily, keys)
    params, index = fit_seasonal(daily, k, first_complete, last_complete, base_year, base_days)
    pred = seasonal_predict(horizon_for(daily, k, start, end), params, index, k, base_year)
    return drop_internal(pred)


def seasonal_forecast(daily: DataFrame, keys: Sequence[str] = (), **kw) -> DataFrame:
    """Baseline forecast rounded to 2 places (half to even), per series and horizon date."""
    pred = seasonal_forecast_values(daily, keys, **kw)
    return pred.select(*keys, "date", round2("Revenue").alias("Revenue"), round2("COGS").alias("COGS"))


def forecast_file_rows(forecast: DataFrame) -> DataFrame:
    """The forecast as exported: ``Date`` text 'yyyy-MM-dd', Revenue, COGS."""
    return forecast.select(F.date_format("date", "yyyy-MM-dd").alias("Date"), "Revenue", "COGS")


def mape_column(actual: str, pred: str):
    """100 x mean of |actual - prediction| / actual, days with a zero actual left out."""
    return F.lit(100.0) * F.avg(safe_div(F.abs(F.col(actual) - F.col(pred)), F.col(actual)))


def _score_long(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stack actual and predicted pairs into (keys, target, actual, pred) rows."""
    keys = list(keys)
    return scored.select(
        *keys,
        F.explode(F.array(
            F.struct(F.lit("Revenue").alias("target"), F.col("a_Revenue").alias("actual"), F.col("Revenue").alias("pred")),
            F.struct(F.lit("COGS").alias("target"), F.col("a_COGS").alias("actual"), F.col("COGS").alias("pred")),
        )).alias("p"),
    ).select(*keys, "p.target", "p.actual", "p.pred")


def seasonal_backtest(daily: DataFrame, keys: Sequence[str] = (), years: Sequence[int] = (2021, 2022),
                      first_complete: int = config.FIRST_COMPLETE_YEAR,
                      last_complete: int = config.LAST_COMPLETE_YEAR,
                      base_year: int = config.BASE_YEAR) -> DataFrame:
    """MAPE of the baseline, fitted on all history, on the history days of ``years``."""
    daily, k = with_keys(daily, keys)
    params, index = fit_seasonal(daily, k, first_complete, last_complete, base_year)
    scored = _scored_days(daily, k, params, index, years, base_year)
    out = _score_long(scored, k).groupBy(*k, "target").agg(
        F.count("*").alias("days"),
        F.count(F.when(F.col("actual") == 0, 1)).alias("zero_actual_days"),
        mape_column("actual", "pred").alias("mape"),
    )
    return drop_internal(out) if keys else _with_every_target(drop_internal(out))


def _with_every_target(scores: DataFrame) -> DataFrame:
    """``scores`` of a single series with a row for each target: counts of 0 and null errors where no day was scored."""
    targets = scores.sparkSession.range(1).select(F.explode(F.array(*[F.lit(t) for t in config.TARGETS])).alias("target"))
    counts = [c for c, kind in scores.dtypes if kind == "bigint"]
    return targets.join(scores, "target", "left").na.fill(0, counts)


def _scored_days(daily: DataFrame, keys: list[str], params: DataFrame, index: DataFrame,
                 years: Sequence[int], base_year: int) -> DataFrame:
    actual = daily.where(F.year("date").isin(list(years))).select(
        *keys, "date", F.col("Revenue").alias("a_Revenue"), F.col("COGS").alias("a_COGS")
    )
    pred = seasonal_predict(actual.select(*keys, "date"), params, index, keys, base_year)
    return actual.join(pred, [*keys, "date"])


def regression_metric_columns(actual: str = "actual", pred: str = "pred") -> list:
    """RMSE, MAE and R^2 (1 - MSE / population variance; null when that variance is 0)."""
    err = F.col(pred) - F.col(actual)
    mse = F.avg(err * err)
    return [
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - safe_div(mse, F.when(F.var_pop(actual) != 0, F.var_pop(actual)))).alias("r2"),
    ]


def baseline_holdout(daily: DataFrame, keys: Sequence[str] = (), last_fit_year: int = 2020,
                     score_years: Sequence[int] = (2021, 2022),
                     first_complete: int = config.FIRST_COMPLETE_YEAR) -> DataFrame:
    """Fit on history up to ``last_fit_year`` and score RMSE, MAE, R^2 and MAPE on ``score_years``."""
    daily, k = with_keys(daily, keys)
    fit_rows = daily.where(F.year("date") <= last_fit_year)
    params, index = fit_seasonal(fit_rows, k, first_complete, last_fit_year, last_fit_year)
    scored = _scored_days(daily, k, params, index, score_years, last_fit_year)
    out = _score_long(scored, k).groupBy(*k, "target").agg(
        F.count("*").alias("days"), *regression_metric_columns(), mape_column("actual", "pred").alias("mape"),
    )
    return drop_internal(out) if keys else _with_every_target(drop_internal(out))


def forecast_summary(forecast_values: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean, minimum and maximum per target and the mean daily margin, before rounding."""
    keys = list(keys)
    return forecast_values.groupBy(*keys).agg(
        F.avg("Revenue").alias("revenue_mean"), F.min("Revenue").alias("revenue_min"),
        F.max("Revenue").alias("revenue_max"), F.avg("COGS").alias("cogs_mean"),
        F.min("COGS").alias("cogs_min"), F.max("COGS").alias("cogs_max"),
        F.avg(F.col("Revenue") - F.col("COGS")).alias("margin_mean"),
    )
