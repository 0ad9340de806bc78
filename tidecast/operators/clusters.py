"""Groups of features that carry nearly the same values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import safe_corr

NEAR_COPY = 0.95
_SCHEMA = "feature string, representative string, members bigint, corr_revenue double, keep boolean"


def linked_groups(linked: np.ndarray) -> list[list[int]]:
    """The connected groups of a symmetric matrix of links, each in ascending order."""
    left, groups = set(range(len(linked))), []
    while left:
        group, waiting = set(), [min(left)]
        while waiting:
            i = waiting.pop()
            if i in left:
                left.remove(i)
                group.add(i)
                waiting += np.flatnonzero(linked[i]).tolist()
        groups.append(sorted(group))
    return groups


def feature_clusters(table: DataFrame, features: Sequence[str], target: str = "Revenue", threshold: float = NEAR_COPY) -> DataFrame:
    """One row per feature: its cluster's ``representative``, how many ``members`` it has, and whether to ``keep`` it.

    Features whose correlation is above ``threshold`` or below its negative belong together, directly or through others.
    The one to keep correlates best with the target; correlations equal to nine places are ties, which go to the
    first name. A constant feature is a cluster of its own. ``table`` has no nulls in these columns. Spark sums over the
    rows; only the matrix of features by features reaches the driver.
    """
    values = table.select(F.col(target).cast("double").alias("target"), *[F.col(f"`{f}`").cast("double").alias(f"v{i}") for i, f in enumerate(features)])
    columns = values.columns[1:]
    stats = values.agg(*[F.avg(c).alias(c) for c in columns], *[(F.min(c) < F.max(c)).alias(f"{c}_varies") for c in columns],
                       *[safe_corr(c, "target").alias(f"{c}_target") for c in columns]).head()
    varying = [i for i, c in enumerate(columns) if stats[f"{c}_varies"]]
    linked = np.zeros((len(columns), len(columns)), dtype=bool)
    if len(varying) > 1:
        # Centred first, or large values would lose the digits that differ.
        centred = values.select(*[(F.col(columns[i]) - F.lit(stats[columns[i]])).alias(columns[i]) for i in varying])
        vectors = VectorAssembler(inputCols=centred.columns, outputCol="values").transform(centred).select("values")
        linked[np.ix_(varying, varying)] = np.abs(Correlation.corr(vectors, "values").head()[0].toArray()) > threshold
    rows = []
    for group in linked_groups(linked):
        with_target = {i: stats[f"{columns[i]}_target"] if i in varying else None for i in group}
        best = min(group, key=lambda i: (with_target[i] is None, -round(abs(with_target[i] or 0.0), 9), features[i]))
        rows += [(features[i], features[best], len(group), with_target[i], i == best) for i in group]
    return table.sparkSession.createDataFrame(rows, _SCHEMA)
