"""Jobs that build the engineered feature tables of series D and their helpers.

The engineered table is series D with calendar, lag, rolling, ratio and
operational history columns. It is built wide in a few ``select`` layers over
one window specification; the long (date, feature, value) form is an unpivot
of it. The model training table adds the same-day order measures and
breakdowns, left-joined on the date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast import config
from tidecast.functions.columns import safe_corr
from tidecast.operators import features as fx
from tidecast.operators import metrics as m
from tidecast.operators.calendar import calendar_columns
from tidecast.operators.horizon import future_feature_rows
from tidecast.plans.sales import product_daily_sales, series_d
from tidecast.sources.tables import Tables

RATIO_FEATURES = [
    f"{s}_{name}" for s in ("revenue", "cogs")
    for name in ("momentum_7_30", "momentum_7_14", "dev_from_7d", "dev_from_30d", "diff_1d_7d", "diff_1d_30d")
] + ["rev_cogs_ratio_lag1", "revenue_cv_7d"]


def engineered_wide(spark: SparkSession, folder: str, fill_zero: bool = True, ops: DataFrame | None = None) -> DataFrame:
    """The wide engineered table of series D (73 feature columns plus date).

    ``ops`` are the daily order measures, when the caller already has them.
    """
    if ops is None:
        t = Tables(spark, folder)
        ops = m.daily_order_metrics(t.shop_orders, t.order_lines)
    return fx.history_features(series_d(spark, folder), ops, fill_zero=fill_zero)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar, cyclical and trend columns for every date of series D."""
    return series_d(spark, folder).select("date", *calendar_columns("date"))


def target_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and COGS lags of 1, 2, 3, 7, 14, 30 and 365 rows."""
    return series_d(spark, folder).select("date", *fx.target_lag_columns())


def rolling_target_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling means and deviations of past Revenue and COGS, and expanding means."""
    return series_d(spark, folder).select("date", *fx.rolling_target_columns())


def target_ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Momentum, deviation, difference and ratio features, nothing filled."""
    return engineered_wide(spark, folder, fill_zero=False).select("date", *RATIO_FEATURES)


def operational_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lags and rolling means of daily order measures on the dates of series D."""
    t = Tables(spark, folder)
    ops = m.daily_order_metrics(t.shop_orders, t.order_lines)
    aligned = fx.align_operational(series_d(spark, folder), ops)
    return aligned.select("date", *fx.operational_lag_columns(fx.OPERATIONAL_LAGGED))


def operational_history_lags(spark: SparkSession, folder: str) -> DataFrame:
    """All daily operational measures of series D's dates, one and seven days earlier."""
    from tidecast.plans.metrics import operational_measures

    return fx.lagged(operational_measures(spark, folder), config.OPERATIONAL_COLUMNS)


def engineered_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The engineered training table in long form: (date, feature, value), nulls as 0.

    The wide table (one column per feature) is written as Parquet to ``output``, or to a new folder under the
    shared root.
    """
    from tidecast.session import scratch_path
    from tidecast.sources.files import write_parquet

    path = output or scratch_path(spark, "engineered-features")
    write_parquet(engineered_wide(spark, folder), path)
    wide = spark.read.parquet(path)
    return fx.to_long(wide, fx.feature_names(wide))


def model_table(spark: SparkSession, folder: str, fill_zero: bool = True) -> DataFrame:
    """Series D's dates with the engineered table, order measures and breakdowns joined on date."""
    t = Tables(spark, folder)
    ops = m.daily_order_metrics(t.shop_orders, t.order_lines)
    same_day = [c for c in ops.columns if c != "date"]
    with_ops = series_d(spark, folder).join(ops, "date", "left")
    wide = fx.history_features(with_ops, None, carry=same_day)
    pivot = m.daily_breakdown_pivot(t.shop_orders, t.order_lines, t.products)
    out = wide.join(pivot, "date", "left")
    if fill_zero:
        out = out.na.fill(0, [c for c in out.columns if c != "date"])
    return out


def _selection_rows(spark: SparkSession, columns: list[str]) -> DataFrame:
    rows = [(name, i) for i, name in enumerate(fx.select_features(columns))]
    return spark.createDataFrame(rows, "feature string, position int")


def selected_features(spark: SparkSession, folder: str) -> list[str]:
    """Model feature names in position order, from the training table's schema."""
    return fx.select_features([c for c in model_table(spark, folder, fill_zero=False).columns if c != "date"])


def feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """(feature, position) of the model features chosen by the name rules."""
    return _selection_rows(spark, [c for c in model_table(spark, folder, fill_zero=False).columns if c != "date"])


def manual_prune(spark: SparkSession, folder: str) -> DataFrame:
    """The selected features without the fixed redundant list, positions renumbered."""
    kept = [f for f in selected_features(spark, folder) if f not in set(config.PRUNE_LIST)]
    return spark.createDataFrame([(f, i) for i, f in enumerate(kept)], "feature string, position int")


def weak_feature_filter(spark: SparkSession, folder: str,
                        threshold: float = config.WEAK_CORRELATION) -> DataFrame:
    """Per selected feature: correlation with each target and whether it clears ``threshold``."""
    table = model_table(spark, folder, fill_zero=False)
    feats = fx.select_features([c for c in table.columns if c != "date"])
    long = _long_with_targets(table, feats)
    corr = long.groupBy("feature").agg(
        safe_corr("value", "Revenue").alias("corr_revenue"), safe_corr("value", "COGS").alias("corr_cogs")
    )
    best = F.greatest(F.abs("corr_revenue"), F.abs("corr_cogs"))
    return corr.select(
        "feature", "corr_revenue", "corr_cogs", best.alias("max_abs_corr"),
        F.coalesce(best >= F.lit(threshold), F.lit(True)).alias("keep"),
    )


def _long_with_targets(table: DataFrame, feats: list[str]) -> DataFrame:
    cast = table.select("date", "Revenue", "COGS", *[F.col(f).cast("double").alias(f) for f in feats])
    return cast.unpivot(["date", "Revenue", "COGS"], feats, "feature", "value")


def recency_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Sample weight per date, decaying with years before the latest year."""
    d = series_d(spark, folder)
    latest = F.max(F.year("date")).over(Window.partitionBy())
    return d.select("date", fx.recency_weight(F.year("date"), latest).alias("weight"))


def time_series_folds(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Expanding-window folds over series D: (fold, date, role)."""
    return fx.time_series_folds(series_d(spark, folder), k)


def product_daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product daily revenue with lags 1 and 7 and a 7-row rolling mean of past days."""
    p = product_daily_sales(spark, folder)
    w = Window.partitionBy("product_id").orderBy("date")
    return p.select(
        "product_id", "date", "revenue",
        F.lag("revenue", 1).over(w).alias("revenue_lag_1d"),
        F.lag("revenue", 7).over(w).alias("revenue_lag_7d"),
        F.avg("revenue").over(w.rowsBetween(-7, -1)).alias("revenue_rmean_7d"),
    )


def seasonal_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean Revenue and COGS per month and day of month across the years of series D."""
    d = series_d(spark, folder)
    return d.groupBy(F.month("date").alias("month"), F.dayofmonth("date").alias("day_of_month")).agg(
        F.avg("Revenue").alias("Revenue"), F.avg("COGS").alias("COGS")
    )


def future_features(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form features of the horizon dates: own calendar values, seasonal means of the rest."""
    wide = engineered_wide(spark, folder)
    feats = [c for c in fx.feature_names(wide) if c not in config.TARGETS]
    return future_feature_rows(wide, feats)
