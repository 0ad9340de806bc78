"""Forecasts of parts, scaled to add up to the forecast of the whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import config


def reconcile_parts(whole: DataFrame, parts: DataFrame, keys: Sequence[str], values: Sequence[str] = config.TARGETS) -> DataFrame:
    """``parts`` with each date's ``values`` multiplied by one factor per column, so that they add up to ``whole``.

    ``whole`` has one row per date, ``parts`` one per date and ``keys``. Where the parts add up to 0 or less, each gets an
    equal share. The values before come back as ``base_<name>``. Dates missing from either side are left out.
    """
    sums = parts.groupBy("date").agg(F.count("*").alias("n"), *[F.sum(v).alias(f"sum_{v}") for v in values])
    totals = whole.select("date", *[F.col(v).alias(f"whole_{v}") for v in values]).join(sums, "date")

    def scaled(v: str):
        own, total, whole_value = F.col(v), F.col(f"sum_{v}"), F.col(f"whole_{v}")
        # Parts that add up already keep their very values.
        factor = F.when(total == whole_value, F.lit(1.0)).otherwise(whole_value / total)
        return F.when(total > 0, own * factor).otherwise(whole_value / F.col("n"))

    return parts.join(totals, "date").select(
        *keys, "date", *[F.col(v).alias(f"base_{v.lower()}") for v in values], *[scaled(v).alias(v) for v in values])
