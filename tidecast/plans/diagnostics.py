"""Diagnostic reports over the engineered table of series D (zero-filled, wide)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import diagnostics as dg
from tidecast.plans.features import engineered_wide
from tidecast.session import cut_lineage, scratch_path
from tidecast.sources.files import write_csv


def _e(spark: SparkSession, folder: str) -> DataFrame:
    return engineered_wide(spark, folder)


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily Revenue and COGS and day count per year 2012-2022."""
    return dg.yearly_trend(_e(spark, folder))


def lag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lag-1 columns against lag 1 recomputed from the targets."""
    return dg.lag_audit(_e(spark, folder))


def first_nonzero(spark: SparkSession, folder: str) -> DataFrame:
    """First row and date where each lagged operational column is above 0."""
    return dg.first_nonzero(_e(spark, folder))


def yearly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: rows, mean and nonzero count of the lagged order count."""
    return dg.yearly_coverage(_e(spark, folder))


def yearly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: Revenue mean, sample deviation and coefficient of variation."""
    return dg.yearly_volatility(_e(spark, folder))


def target_correlation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Pearson correlation of every feature with Revenue and COGS.

    The table is written as one headed CSV file to ``output``, or to a new folder under the shared root.
    """
    corr = dg.target_correlation(_e(spark, folder))
    path = output or scratch_path(spark, "target-correlation")
    write_csv(corr.orderBy("feature"), path, single_file=True)
    return spark.read.schema(corr.schema).option("header", True).csv(path)


def group_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute Revenue correlation of nine name-defined feature groups."""
    e = _e(spark, folder)
    return dg.group_correlation(dg.target_correlation(e), dg.table_features(e))


def zero_period_split(spark: SparkSession, folder: str) -> DataFrame:
    """Days with a zero lagged order count against the rest."""
    return dg.zero_period_split(_e(spark, folder))


def top_correlated_features(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` features most correlated with each target."""
    return dg.top_correlated(dg.target_correlation(_e(spark, folder)), k)


def collinear_pairs(spark: SparkSession, folder: str, top: int = 20, k: int = 10) -> DataFrame:
    """The ``k`` most collinear pairs among the ``top`` features most correlated with Revenue.

    Only the ``top`` feature names reach the driver; the pair correlations are
    one aggregate over the table. The engineered table is read twice (ranking,
    then pairs), so it is checkpointed once first.
    """
    e = cut_lineage(_e(spark, folder))
    ranked_rows = (
        dg.top_correlated(dg.target_correlation(e), top).where(F.col("target") == "Revenue").orderBy("rank")
        .select("feature").collect()
    )
    return dg.collinear_pairs(e, [r.feature for r in ranked_rows], k)


def trend_check(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct year_trend values and their correlation with Revenue."""
    return dg.trend_check(_e(spark, folder))
