"""Ranking helpers: top-k per group and pandas-style average ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    Rows are first cut to each group's top ``k`` within every partition by
    the window's rank limit, which Spark pushes below the shuffle, so a large
    group never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def average_rank_desc(df: DataFrame, score: str, group: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Descending rank of ``score`` within ``group``; ties share their mean rank, truncated to int.

    Scores 9, 5, 5, 1, 0, 0, 0 rank 1, 2, 2, 4, 6, 6, 6.
    """
    group = list(group)
    w = Window.partitionBy(*group).orderBy(F.desc(score))
    ties = Window.partitionBy(*group, score)
    r = F.rank().over(w) + (F.count("*").over(ties) - 1) / 2.0
    return df.withColumn(out, F.floor(r).cast("int"))


def head_tail(df: DataFrame, n: int, first: bool = True, order_col: str = "date") -> DataFrame:
    """The first (or last) ``n`` rows by ``order_col``; Spark runs it as a top-k, not a full sort."""
    order = F.col(order_col).asc() if first else F.col(order_col).desc()
    return df.orderBy(order).limit(n)
