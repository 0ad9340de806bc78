"""Series keys: every operator takes a list of key columns, empty for one series.

For a single series an internal constant key is added so that per-series
parameter tables are joined with an ordinary equi-join on one row per key,
never a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SINGLE = "_series"


def with_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``df`` and the key list to use inside an operator."""
    keys = list(keys)
    if keys:
        return df, keys
    return df.withColumn(SINGLE, F.lit(0)), [SINGLE]


def drop_internal(df: DataFrame) -> DataFrame:
    """Remove the internal single-series key, if present."""
    return df.drop(SINGLE) if SINGLE in df.columns else df
