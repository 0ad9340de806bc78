"""Calendar, cyclical and trend columns of a date."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import config


def calendar_columns(date_col: str = "date", origin_year: int = config.ORIGIN_YEAR) -> list:
    """The 13 calendar columns as expressions over ``date_col``.

    ``day_of_week`` counts Monday as 0; ``week_of_year`` is the ISO week;
    ``dow_x_month`` is ``day_of_week * 12 + month``; ``year_trend`` counts
    years from ``origin_year``.
    """
    d = F.col(date_col)
    dow = F.weekday(d)
    month = F.month(d)
    trend = F.year(d) - F.lit(origin_year)
    two_pi = 2 * math.pi
    return [
        F.year(d).alias("year"),
        month.alias("month"),
        dow.alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.when(dow >= 5, 1).otherwise(0).alias("is_weekend"),
        F.sin(F.lit(two_pi) * month / F.lit(12.0)).alias("month_sin"),
        F.cos(F.lit(two_pi) * month / F.lit(12.0)).alias("month_cos"),
        F.sin(F.lit(two_pi) * dow / F.lit(7.0)).alias("dow_sin"),
        (dow * 12 + month).alias("dow_x_month"),
        trend.alias("year_trend"),
        (trend * trend).alias("trend_sq"),
    ]


def add_calendar(df: DataFrame, date_col: str = "date", origin_year: int = config.ORIGIN_YEAR) -> DataFrame:
    """``df`` with the 13 calendar columns appended (existing ones replaced)."""
    cols = calendar_columns(date_col, origin_year)
    names = set(config.CALENDAR_COLUMNS)
    return df.select(*[c for c in df.columns if c not in names], *cols)


def horizon_dates(start=config.HORIZON_START, end=config.HORIZON_END, date_col: str = "date") -> DataFrame:
    """One row per date of the forecast horizon, both ends included."""
    from tidecast.operators.rollup import date_spine

    return date_spine(start, end, date_col=date_col)
