"""Join helpers: broadcast a side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension side may have to be broadcast.
BROADCAST_ROW_LIMIT = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Runs a bounded job: it stops counting after ``max_rows + 1`` rows.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when its size is proven bounded.

    Beyond the limit the join is left to the planner (sort-merge with adaptive
    skew handling), so correctness never depends on the size check.
    """
    if is_small(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
