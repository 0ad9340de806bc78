"""Linear interpolation of gaps by row position, with edge fill.

For each row the previous and next known values (and their positions) come
from two running windows, one ascending and one descending, so the cost is
one sort per series rather than a frame that reaches to the end of the series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interpolate_linear(df: DataFrame, value: str, order: str, keys: Sequence[str] = (),
                       out: str | None = None) -> DataFrame:
    """Add ``out`` (default ``value``): ``value`` with nulls filled.

    A null between two known values is interpolated linearly by row position
    within its series; leading nulls take the first known value and trailing
    nulls the last. Example: null, 10, null, null, 40, null gives
    10, 10, 20, 30, 40, 40. Stays null only when the series has no value.
    """
    keys = list(keys)
    out = out or value
    pos = "_pos"
    w_pos = Window.partitionBy(*keys).orderBy(order)
    up = w_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known_pos = F.when(F.col(value).isNotNull(), F.col(pos))
    staged = df.withColumn(pos, F.row_number().over(w_pos))
    staged = staged.select(
        "*",
        F.last(F.col(value), ignorenulls=True).over(up).alias("_pv"),
        F.last(known_pos, ignorenulls=True).over(up).alias("_pp"),
        F.last(F.col(value), ignorenulls=True).over(down).alias("_nv"),
        F.last(known_pos, ignorenulls=True).over(down).alias("_np"),
    )
    frac = (F.col(pos) - F.col("_pp")).cast("double") / (F.col("_np") - F.col("_pp")).cast("double")
    linear = F.when(F.col("_np") > F.col("_pp"), F.col("_pv") + (F.col("_nv") - F.col("_pv")) * frac)
    filled = F.coalesce(F.col(value), linear, F.col("_nv"), F.col("_pv"))
    cols = [c for c in df.columns if c != out]
    return staged.select(*cols, filled.alias(out))
