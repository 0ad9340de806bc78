"""Row filters by calendar period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_filter(df: DataFrame, year: int | None = None, years: Sequence[int] | None = None,
                  between: tuple[int, int] | None = None, date_col: str = "date") -> DataFrame:
    """Rows whose calendar year is ``year``, is in ``years``, or lies in the inclusive ``between`` range.

    The condition is on the date column itself, so it reaches the Parquet scan
    when ``df`` is a plain read of a date-typed column.
    """
    y = F.year(F.col(date_col))
    cond = F.lit(True)
    if year is not None:
        cond = cond & (y == year)
    if years is not None:
        cond = cond & y.isin(list(years))
    if between is not None:
        lo, hi = between
        cond = cond & F.col(date_col).between(F.lit(f"{lo}-01-01").cast("date"), F.lit(f"{hi}-12-31").cast("date"))
    return df.where(cond)
