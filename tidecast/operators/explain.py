"""Explanations of fitted forests: split importance and exact Shapley values.

A model is saved as a table with one row per tree node. Importance is a grouped
aggregate over that table. Shapley values are path-dependent, as TreeSHAP
defines them: a feature outside the coalition sends a row down both branches,
in proportion to the training weight that went there.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.forest import Forest
from tidecast.session import scratch_path
from tidecast.sources.files import write_parquet


def node_table(spark: SparkSession, model: Forest, path: str | None = None) -> DataFrame:
    """One row per tree node: tree, node id, children, split feature and threshold, leaf value,
    cover (total sample weight reaching the node) and gain per unit weight.

    The model is saved in this form to ``path``, or to a new folder under the shared root; ``Forest(tree_arrays(...))``
    of the saved table is the model again.
    """
    path = path or os.path.join(scratch_path(spark, "model"), "forest")
    nodes = pd.concat([pd.DataFrame(t).rename_axis("node").reset_index().assign(treeID=i) for i, t in enumerate(model.arrays)])
    columns = ["treeID", "node", "left", "right", "feature_index", "threshold", "value", "cover", "gain"]
    write_parquet(spark.createDataFrame(pa.Table.from_pandas(nodes[columns], preserve_index=False)).coalesce(1), path)
    return spark.read.parquet(path)


def tree_importance(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: split count (weight), mean total loss reduction (gain) and mean cover.

    A split's total loss reduction is its gain per unit weight times its cover.
    Features never split on get 0 in all three.
    """
    spark = nodes.sparkSession
    names = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "feature_index int, feature string")
    splits = nodes.where(F.col("left") >= 0).groupBy("feature_index").agg(
        F.count("*").alias("weight"),
        F.avg(F.col("gain") * F.col("cover")).alias("gain"),
        F.avg("cover").alias("cover"),
    )
    j = names.join(splits, "feature_index", "left")
    return j.select("feature", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("weight", "gain", "cover")])


def tree_arrays(nodes: DataFrame) -> list[dict]:
    """The trees as NumPy arrays indexed by node id.

    The node count is bounded by trees x 2^(depth + 1), whatever the data: 100
    trees of depth 10 have at most 204,800 nodes, about 10 MB.
    """
    trees = []
    for _, g in nodes.toArrow().to_pandas().sort_values(["treeID", "node"]).groupby("treeID", sort=True):
        whole = {c: g[c].fillna(-1).to_numpy(dtype=np.int64) for c in ("left", "right", "feature_index")}
        trees.append(whole | {c: g[c].fillna(0.0).to_numpy(dtype=float) for c in ("threshold", "value", "cover", "gain")})
    return trees


def expected_value(tree: dict) -> float:
    """Mean of the tree's leaf values by the training weight that reached them."""
    leaf = tree["left"] < 0
    return float(np.average(tree["value"][leaf], weights=tree["cover"][leaf]))


def leaf_paths(tree: dict, x: np.ndarray) -> Iterator[tuple[float, dict]]:
    """Each leaf's value and, per feature on its path, the share of training weight that
    passed the feature's splits and which rows of ``x`` pass them all."""
    waiting = [(0, {})]
    while waiting:
        node, path = waiting.pop()
        if tree["left"][node] < 0:
            yield tree["value"][node], path
            continue
        f = int(tree["feature_index"][node])
        share, passed = path.get(f, (1.0, True))
        goes_left = x[:, f] <= tree["threshold"][node]
        for child, goes in ((tree["left"][node], goes_left), (tree["right"][node], ~goes_left)):
            part = tree["cover"][child] / tree["cover"][node]
            waiting.append((child, {**path, f: (share * part, passed & goes)}))


def tree_shap(tree: dict, x: np.ndarray) -> np.ndarray:
    """Path-dependent Shapley values of one tree for every row of ``x`` (rows x features).

    A leaf with d features on its path pays feature i its value times
    (passed_i - share_i) times the Shapley-weighted sum, over coalitions of the
    other features, of the product of their passed and share terms. That sum is
    the integral over t in [0, 1] of the product of t * passed_j + (1 - t) *
    share_j, a polynomial of degree d - 1, which Gauss-Legendre quadrature with
    d / 2 points, rounded up, integrates exactly. Every share is positive,
    since each node holds training rows.
    """
    phi = np.zeros(x.shape[::-1])
    for value, path in leaf_paths(tree, x):
        if not path:
            continue
        share = np.array([s for s, _ in path.values()])[:, None, None]
        passed = np.array([p for _, p in path.values()], dtype=float)[:, None, :]
        points, weights = np.polynomial.legendre.leggauss((len(path) + 1) // 2)
        t = ((points + 1) / 2)[:, None]
        terms = t * passed + (1 - t) * share
        others = np.einsum("q,dqn->dn", weights / 2, terms.prod(axis=0) / terms)
        phi[list(path)] += value * (passed - share)[:, 0] * others
    return phi.T


def shapley_values(scored: DataFrame, trees: list[dict], features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys, date, feature, contribution, base_value, prediction) for every row and feature.

    ``scored`` holds the vector ``features`` and the forest's output ``z``. Its
    rows are spread over the cluster; each Arrow batch goes through every tree.
    """
    # Ship this module's code with the task, so executors need no installed copy of it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = scored.sparkSession
    shared = spark.sparkContext.broadcast(trees)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = shared.value
        base = sum(expected_value(t) for t in forest) / len(forest)
        for rows in batches:
            if len(rows):
                x = np.stack(rows.pop("x").to_numpy())
                total = sum(tree_shap(t, x) for t in forest) / len(forest)
                yield rows.assign(contributions=list(total), base_value=base)

    ids = scored.select(*keys, "date", F.col("z").alias("prediction"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ids.schema)
    rows = scored.select(*keys, "date", F.col("z").alias("prediction"), vector_to_array("features").alias("x"))
    explained = rows.repartition(spark.sparkContext.defaultParallelism, *keys, "date").mapInPandas(
        explain, f"{fields}, contributions array<double>, base_value double"
    )
    names = F.array(*[F.lit(f) for f in features])
    return explained.select(
        *keys, "date", "base_value", "prediction", F.posexplode("contributions").alias("position", "contribution")
    ).select(*keys, "date", F.get(names, "position").alias("feature"), "contribution", "base_value", "prediction")
