"""Daily rollups: transactions to one row per day (per series), zero-filled.

The daily table is small (one row per day and series) however large the
transaction tables are, so the heavy work is one partial + final aggregation
per rollup; the date spine and later window functions run on the rolled-up
rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_spine(start, end, keys: DataFrame | None = None, date_col: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, per key row of ``keys`` if given.

    ``start`` and ``end`` are dates or date columns of ``keys``.
    """
    s = F.lit(start) if not isinstance(start, Column) else start
    e = F.lit(end) if not isinstance(end, Column) else end
    seq = F.explode(F.sequence(s.cast("date"), e.cast("date"), F.expr("interval 1 day"))).alias(date_col)
    if keys is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        return spark.range(1).select(seq)
    return keys.select(*keys.columns, seq)


def zero_fill(daily: DataFrame, measures: Sequence[str], keys: Sequence[str] = (),
              date_col: str = "date") -> DataFrame:
    """Extend ``daily`` to every date between each series' first and last date, with 0 measures.

    Each row is expanded to itself plus the empty days before the series'
    next row (``lead`` over the date), so the rolled-up rows are read once and
    no separate span aggregate re-reads the inputs.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(date_col)
    with_next = daily.select(*keys, date_col, *measures, F.lead(F.col(date_col)).over(w).alias("_next"))
    last = F.coalesce(F.date_sub(F.col("_next"), 1), F.col(date_col))
    staged = with_next.select(
        *keys, F.col(date_col).alias("_own"), *measures,
        F.explode(F.sequence(F.col(date_col), last, F.expr("interval 1 day"))).alias(date_col),
    )
    own = F.col(date_col) == F.col("_own")
    return staged.select(
        *keys, date_col,
        *[F.when(own, F.coalesce(F.col(m), F.lit(0).cast(daily.schema[m].dataType)))
          .otherwise(F.lit(0).cast(daily.schema[m].dataType)).alias(m) for m in measures],
    )


def daily_sales(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Revenue and COGS per day (and key) from valid lines, zero-filled between first and last day."""
    keys = list(keys)
    daily = lines.groupBy(*keys, F.col("day").alias("date")).agg(
        F.sum("revenue").alias("Revenue"), F.sum("cost").alias("COGS")
    )
    return zero_fill(daily, ["Revenue", "COGS"], keys)


def product_daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per product and day, zero-filled within each product's own span.

    The hot product (a tenth of all lines) is aggregated map-side first, so
    its series is one row per day like any other product's.
    """
    daily = lines.groupBy("product_id", F.col("day").alias("date")).agg(F.sum("revenue").alias("revenue"))
    return zero_fill(daily, ["revenue"], ["product_id"])
