"""Data-quality, drift and correlation reports over an engineered daily table.

Each report is its own plan over the wide table (date, Revenue, COGS and
feature columns). Correlations run in long form, one grouped aggregate for all
features, and return null instead of failing on a constant column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.columns import count_if, safe_corr, safe_div
from tidecast.operators.ranking import top_k_per_group

FIRST_NONZERO_CANDIDATES = (
    "order_count_lag_1d",
    "total_quantity_lag_1d",
    "total_sessions_lag_1d",
    "unique_customers_lag_1d",
    "total_payment_value_lag_1d",
)

# Name-defined feature groups: (group name, test on the feature name).
CALENDAR_GROUP = ("day_of_week", "day_of_month", "month", "is_weekend", "is_tet_window", "is_mega_sale", "is_payday")
FEATURE_GROUPS = (
    ("lag_1d", lambda f: f.endswith("_lag_1d")),
    ("lag_7d", lambda f: f.endswith("_lag_7d")),
    ("lag_30d", lambda f: f.endswith("_lag_30d")),
    ("lag_365d", lambda f: "lag_365d" in f),
    ("rolling_mean", lambda f: "rmean" in f),
    ("rolling_std", lambda f: "rstd" in f),
    ("calendar", lambda f: f in CALENDAR_GROUP),
    ("promo", lambda f: "promo" in f or "discount" in f),
    ("wow/mom", lambda f: "wow" in f or "mom" in f),
)


def table_features(e: DataFrame) -> list[str]:
    """Feature columns of an engineered table: everything but date and the targets."""
    return [c for c in e.columns if c not in ("date", "Revenue", "COGS")]


def _years(e: DataFrame, first: int, last: int) -> DataFrame:
    return e.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("year"))


def yearly_trend(e: DataFrame, first: int = 2012, last: int = 2022) -> DataFrame:
    """Per year: mean Revenue and COGS and the number of dates (0 when none)."""
    agg = e.groupBy(F.year("date").alias("year")).agg(
        F.avg("Revenue").alias("revenue_mean"), F.avg("COGS").alias("cogs_mean"), F.count("*").alias("rows")
    )
    j = _years(e, first, last).join(agg, "year", "left")
    return j.select("year", "revenue_mean", "cogs_mean", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def lag_audit(e: DataFrame) -> DataFrame:
    """Per target: gaps between the stored lag-1 column and lag 1 recomputed from the target."""
    w = Window.orderBy("date")
    parts = []
    for target, stem in (("Revenue", "revenue"), ("COGS", "cogs")):
        gap = F.abs(F.col(f"{stem}_lag_1d") - F.lag(target, 1).over(w))
        g = e.select(gap.alias("gap")).where(F.col("gap").isNotNull())
        parts.append(g.agg(F.lit(stem).alias("target"), F.count("*").alias("pairs"),
                           F.avg("gap").alias("mean_gap"), F.max("gap").alias("max_gap")))
    return parts[0].unionByName(parts[1])


def first_nonzero(e: DataFrame, candidates: Sequence[str] = FIRST_NONZERO_CANDIDATES) -> DataFrame:
    """Per present candidate column: position and date of its first value above 0 (null if none)."""
    present = [c for c in candidates if c in e.columns]
    numbered = e.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("_row"), *present)
    long = numbered.select("date", "_row", *[F.col(c).cast("double").alias(c) for c in present]).unpivot(
        ["date", "_row"], present, "column_name", "v"
    )
    return long.groupBy("column_name").agg(
        F.min(F.when(F.col("v") > 0, F.col("_row"))).cast("bigint").alias("first_row"),
        F.min(F.when(F.col("v") > 0, F.col("date"))).alias("first_date"),
    )


def yearly_coverage(e: DataFrame, column: str = "order_count_lag_1d", first: int = 2012, last: int = 2022) -> DataFrame:
    """Per year: dates, mean of ``column`` and dates where it is above 0."""
    agg = e.groupBy(F.year("date").alias("year")).agg(
        F.count("*").alias("rows"), F.avg(column).alias(f"{column}_mean"), count_if(F.col(column) > 0).alias("nonzero")
    )
    j = _years(e, first, last).join(agg, "year", "left")
    return j.select(
        "year", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), f"{column}_mean",
        F.coalesce("nonzero", F.lit(0)).cast("bigint").alias("nonzero"),
    )


def yearly_volatility(e: DataFrame, first: int = 2012, last: int = 2022) -> DataFrame:
    """Per year: mean, sample deviation and coefficient of variation of Revenue."""
    agg = e.groupBy(F.year("date").alias("year")).agg(
        F.avg("Revenue").alias("revenue_mean"), F.stddev_samp("Revenue").alias("revenue_std")
    )
    j = _years(e, first, last).join(agg, "year", "left")
    return j.select("year", "revenue_mean", "revenue_std", safe_div("revenue_std", "revenue_mean").alias("revenue_cv"))


def long_with_targets(e: DataFrame, features: Sequence[str]) -> DataFrame:
    """(date, Revenue, COGS, feature, value) rows, one per date and feature."""
    cast = e.select("date", "Revenue", "COGS", *[F.col(f"`{f}`").cast("double").alias(f) for f in features])
    return cast.unpivot(["date", "Revenue", "COGS"], list(features), "feature", "value")


def target_correlation(e: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Per feature: Pearson correlation with Revenue and with COGS over complete pairs."""
    feats = list(features) if features is not None else table_features(e)
    return long_with_targets(e, feats).groupBy("feature").agg(
        safe_corr("value", "Revenue").alias("corr_revenue"), safe_corr("value", "COGS").alias("corr_cogs")
    )


def group_membership(features: Sequence[str]) -> list[tuple[str, str]]:
    """(group, feature) pairs of the name-defined groups; groups may overlap."""
    return [(g, f) for g, test in FEATURE_GROUPS for f in features if test(f)]


def group_correlation(corr: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per non-empty group: member count and mean absolute Revenue correlation."""
    spark = corr.sparkSession
    members = spark.createDataFrame(group_membership(features), "group_name string, feature string")
    j = members.join(corr.select("feature", "corr_revenue"), "feature", "left")
    return j.groupBy("group_name").agg(
        F.count("*").alias("n_features"), F.avg(F.abs("corr_revenue")).alias("mean_abs_corr")
    )


def zero_period_split(e: DataFrame, column: str = "order_count_lag_1d") -> DataFrame:
    """Rows whose ``column`` equals 0 against all others (a null counts as other)."""
    seg = F.when(F.col(column).eqNullSafe(F.lit(0)), "zero").otherwise("nonzero")
    agg = e.groupBy(seg.alias("segment")).agg(
        F.count("*").alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.avg("Revenue").alias("revenue_mean"), F.stddev_samp("Revenue").alias("revenue_std"),
    )
    segments = e.sparkSession.createDataFrame([("zero",), ("nonzero",)], "segment string")
    j = segments.join(agg, "segment", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    all_rows = F.sum(rows).over(Window.partitionBy())
    return j.select(
        "segment", rows.alias("rows"), safe_div(rows.cast("double"), all_rows).alias("share"),
        "first_date", "last_date", "revenue_mean", "revenue_std",
    )


def top_correlated(corr: DataFrame, k: int = 20) -> DataFrame:
    """Per target, the ``k`` features with the largest absolute correlation.

    Correlations equal to 12 decimals are ties, ordered by name: they differ only by rounding.
    """
    long = corr.select(
        "feature",
        F.explode(F.array(
            F.struct(F.lit("Revenue").alias("target"), F.col("corr_revenue").alias("corr")),
            F.struct(F.lit("COGS").alias("target"), F.col("corr_cogs").alias("corr")),
        )).alias("p"),
    ).select("p.target", "feature", "p.corr").where(F.col("corr").isNotNull())
    long = long.withColumn("abs_corr", F.abs("corr"))
    top = top_k_per_group(long, ["target"], [F.round("abs_corr", 12).desc(), F.asc("feature")], k)
    return top.select("target", F.col("rank").cast("int"), "feature", "corr", "abs_corr")


def collinear_pairs(e: DataFrame, ranked: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most collinear pairs among ``ranked`` features (better-ranked first).

    The correlation matrix of the ranked features comes from MLlib's
    ``Correlation.corr``, a distributed tree aggregate of the Gramian over the
    rows; only the small matrix (ranked x ranked) reaches the driver. The table
    is expected to be complete (the engineered table is zero-filled); an
    undefined correlation, such as one with a constant feature, drops its pair.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    ranked = list(ranked)
    spark = e.sparkSession
    schema = "rank int, feature_1 string, feature_2 string, abs_corr double"
    if len(ranked) < 2:
        return spark.createDataFrame([], schema)
    vec = VectorAssembler(inputCols=ranked, outputCol="_v", handleInvalid="keep").transform(
        e.select(*[F.col(f"`{f}`").cast("double").alias(f) for f in ranked])
    ).select("_v")
    matrix = Correlation.corr(vec, "_v").head()[0].toArray()
    pairs = []
    for i in range(len(ranked)):
        for j in range(i + 1, len(ranked)):
            v = float(matrix[i, j])
            if math.isfinite(v):
                pairs.append((ranked[i], ranked[j], abs(v)))
    pairs.sort(key=lambda p: (-p[2], p[0], p[1]))
    return spark.createDataFrame([(n + 1, a, b, c) for n, (a, b, c) in enumerate(pairs[:k])], schema)


def trend_check(e: DataFrame) -> DataFrame:
    """Sorted distinct year_trend values and their correlation with Revenue."""
    return e.agg(
        F.sort_array(F.collect_set(F.col("year_trend").cast("int"))).alias("year_trend_values"),
        safe_corr("year_trend", "Revenue").alias("corr_with_revenue"),
    )
