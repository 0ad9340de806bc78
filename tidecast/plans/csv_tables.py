"""From a finished daily table in CSV files to its engineered training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast import config
from tidecast.operators import features as fx
from tidecast.operators.calendar import calendar_columns
from tidecast.session import scratch_path
from tidecast.sources.files import write_csv


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV table with a ``date`` column; every other column is a number, and empty where it is missing.

    The schema comes from the header, so the files may hold any measures in any order. All files of a table have the
    same header; the job stops at one that differs.
    """
    names = spark.read.option("header", True).csv(path).columns
    missing = {"date", *config.TARGETS} - set(names)
    if missing:
        raise ValueError(f"the table has no column {', '.join(sorted(missing))}")
    schema = ", ".join(f"`{n.replace('`', '``')}` {'date' if n == 'date' else 'double'}" for n in names)
    return spark.read.option("header", True).option("enforceSchema", False).option("dateFormat", "yyyy-MM-dd").schema(schema).csv(path)


def engineer_daily_table(daily: DataFrame) -> DataFrame:
    """One row per date: the measures of ``daily``, and the calendar, lag, rolling and ratio features that it allows.

    Revenue and COGS give lags, rolling statistics and ratios. Of the operational measures, those present give their
    value one and seven rows earlier; other measures give nothing further. A measure named like one of these features
    gives way to it. Every null becomes 0 at the end, so ratios of missing values count as missing first.
    """
    lagged = [c for c in config.OPERATIONAL_COLUMNS if c in daily.columns]
    by_date = Window.orderBy("date")
    made = daily.select(
        "date", *config.TARGETS, *calendar_columns("date"), *fx.target_lag_columns(), *fx.rolling_target_columns(),
        *[F.lag(c, n).over(by_date).alias(f"{c}_lag_{n}d") for c in lagged for n in (1, 7)])
    made = made.select("*", *fx.target_ratio_columns())
    own = [c for c in daily.columns if c not in made.columns]
    # Joined back by date: window functions over the features need not carry the other measures along.
    table = made.join(daily.select("date", *[F.col(_quoted(c)) for c in own]), "date") if own else made
    return table.na.fill(0.0)


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def csv_features(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Engineer the daily table in the CSV files under ``path``: (date, feature, value).

    The wide table is written as headed CSV to ``output``, or to a new folder under the shared root.
    """
    table = engineer_daily_table(read_daily_table(spark, path))
    target = output or scratch_path(spark, "engineered-csv")
    write_csv(table.orderBy("date"), target)
    return fx.to_long(spark.read.schema(table.schema).option("header", True).csv(target), fx.feature_names(table))
