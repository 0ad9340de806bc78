"""Joins in which a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.joins import BROADCAST_ROW_LIMIT, is_small

# Keys with more than one in so many rows are common; there are never more of them than this.
COMMON_PART = 1000


def join_by_key(rows: DataFrame, values: DataFrame, key: str, count_col: str, few: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner join of many ``rows`` to ``values``, which has one row per ``key`` and how many rows hold it.

    Up to ``few`` values go to every task. Of many, only the common ones do, and the rows that hold them stay where they are; other
    rows are shuffled by key. So no task gets one key's many rows. ``count_col`` is not in the result, and rows
    with a null key are not either.
    """
    found = values.drop(count_col)
    if is_small(values, few):
        return rows.join(F.broadcast(found), key)
    total = values.agg(F.sum(count_col)).head()[0]
    is_common = F.col(count_col) * COMMON_PART > total
    common = F.broadcast(values.filter(is_common).drop(count_col))
    others = rows.join(common.select(key), key, "left_anti").join(values.filter(~is_common).drop(count_col), key)
    return rows.join(common, key).unionByName(others)
