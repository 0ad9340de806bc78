"""Random forests for daily targets, and the time-ordered splits that score them.

A training table has one row per series and day, so it stays small however
many orders lie behind it: a century of days is 36,525 rows a series. It is
therefore broadcast in sorted order, and the work is spread by trees: each task
grows some trees of a forest, or all trees of one of many forests to be scored.
No sums of nodes are shuffled, and every tree follows from the seed and its number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast import config
from tidecast.functions.columns import inverse_target, log_target
from tidecast.operators import trees as tr
from tidecast.operators.baseline import regression_metric_columns
from tidecast.operators.features import time_series_folds

# Ship the code that grows trees with the tasks, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(tr)

MOST_BINS = 16


@dataclass(frozen=True)
class ForestParams:
    """Shape of a forest's trees.

    ``subsample`` is the share of rows each tree sees, ``feature_fraction`` the
    share of features tried at each node, and ``min_child_weight`` the fewest
    training rows a node may hold.
    """

    max_depth: int = 8
    subsample: float = 0.8
    feature_fraction: float = 0.6
    min_child_weight: int = 5


def draw_candidates(trials: int, seed: int = config.SEED) -> list[ForestParams]:
    """``trials`` seeded settings: depth 4-10, subsample 0.6-0.95, features 0.4-0.9, node rows 3-30."""
    rng = np.random.default_rng(seed)
    return [
        ForestParams(
            max_depth=int(rng.integers(4, 11)),
            subsample=float(rng.uniform(0.6, 0.95)),
            feature_fraction=float(rng.uniform(0.4, 0.9)),
            min_child_weight=int(rng.integers(3, 31)),
        )
        for _ in range(trials)
    ]


def assemble(table: DataFrame, features: Sequence[str], target: str | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, date, features) rows and, with ``target``, its label log(1 + target), weight and actual value.

    Features are cut to single precision: sums of doubles differ in their last
    bits from run to run, and a split on such a bit would change the forest.
    """
    training = [] if target is None else [
        log_target(target).alias("label"), F.col("weight").cast("double").alias("weight"),
        F.col(target).cast("double").alias("actual"),
    ]
    base = table.select(
        *keys, "date", *training, *[F.col(f"`{f}`").cast("float").cast("double").alias(f"f_{f}") for f in features]
    )
    vector = VectorAssembler(inputCols=[f"f_{f}" for f in features], outputCol="features")
    return vector.transform(base).drop(*vector.getInputCols())


def one_partition(frame: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``frame`` sorted by date and series in a single cached partition, as the fits read it."""
    return frame.repartition(1).sortWithinPartitions("date", *keys).cache()


class Forest:
    """Grown trees whose mean is the output ``z``. Its members are named as those of MLlib's models."""

    def __init__(self, arrays: Sequence[dict]):
        self.arrays = list(arrays)

    @property
    def trees(self) -> list[Forest]:
        return [Forest([tree]) for tree in self.arrays]

    @property
    def numNodes(self) -> int:
        return sum(len(tree["left"]) for tree in self.arrays)

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the output for their vector ``features``."""
        shared = rows.sparkSession.sparkContext.broadcast(self.arrays)

        @F.pandas_udf("double")
        def output(x: pd.Series) -> pd.Series:
            return pd.Series(tr.forest_values(shared.value, np.stack(x.to_numpy())) if len(x) else [], dtype=float)

        return rows.withColumn("z", output(vector_to_array("features")))


def training_arrays(frame: DataFrame) -> dict[str, np.ndarray]:
    """The rows of an assembled frame, one per series and date, as arrays."""
    table = frame.select("date", "label", "weight", "actual", vector_to_array("features", "float32").alias("x")).toArrow()
    arrays = {c: table[c].to_numpy() for c in ("date", "label", "weight", "actual")}
    return arrays | {"x": table["x"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)}


def fit(frame: DataFrame | dict, params: ForestParams, trees: int, seed: int = config.SEED, max_bins: int = MOST_BINS) -> Forest:
    """A forest of ``trees`` trees on the rows of an assembled frame (or its ``training_arrays``) that have a label."""
    rows = frame if isinstance(frame, dict) else training_arrays(frame)
    spark = SparkSession.active()
    shared, shape = spark.sparkContext.broadcast(rows), astuple(params)

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, tree in zip(batch["id"], tr.grow_trees(shared.value, batch["id"], shape, seed, max_bins)):
                yield pd.DataFrame({"tree": number} | {c: [v] for c, v in tree.items()})

    whole, parts = ("left", "right", "feature_index"), ("threshold", "value", "cover", "gain")
    schema = ", ".join(["tree long", *[f"`{c}` array<long>" for c in whole], *[f"`{c}` array<double>" for c in parts]])
    tasks = min(trees, 2 * spark.sparkContext.defaultParallelism)
    grown = spark.range(0, trees, 1, tasks).mapInPandas(grow, schema).toArrow().to_pandas().sort_values("tree")
    shared.unpersist()
    return Forest(grown.drop(columns="tree").to_dict("records"))


@dataclass(frozen=True)
class HeldOutFit:
    """A forest to be trained on one span of dates and judged on a later one; both include their ends."""

    target: str
    params: ForestParams
    train: tuple[dt.date, dt.date]
    held_out: tuple[dt.date, dt.date]
    weighted: bool = True


def held_out_errors(frames: dict[str, DataFrame], fits: Sequence[HeldOutFit], trees: int, seed: int, floor_zero: bool) -> list[dict]:
    """RMSE, MAE and R^2 of each fit on its held-out dates, unweighted and on the original scale.

    ``frames`` has the assembled frame of every target. Each fit is one task; only its held-out outputs leave it.
    """
    if not fits:
        return []
    spark = SparkSession.active()
    jobs = [(f.target, astuple(f.params), np.array([f.train, f.held_out], dtype="datetime64[D]"), f.weighted) for f in fits]
    shared = spark.sparkContext.broadcast(({t: training_arrays(f) for t, f in frames.items()}, jobs))
    most_bins = MOST_BINS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables, jobs = shared.value
        for number in (n for batch in batches for n in batch["id"]):
            target, shape, spans, weighted = jobs[number]
            table = tables[target]
            train, held_out = ({c: v[(table["date"] >= a) & (table["date"] <= z)] for c, v in table.items()} for a, z in spans)
            if not weighted:
                train["weight"] = np.ones(len(train["label"]))
            z = tr.forest_values(tr.grow_trees(train, range(trees), shape, seed, most_bins), held_out["x"].astype(float))
            yield pd.DataFrame({"fit": number, "actual": held_out["actual"], "z": z})

    outputs = spark.range(0, len(fits), 1, len(fits)).mapInPandas(run, "fit long, actual double, z double")
    scored = outputs.select("fit", "actual", inverse_target("z", floor_zero).alias("pred"))
    rows = [r.asDict() for r in scored.groupBy("fit").agg(*regression_metric_columns()).collect()]
    errors = {r.pop("fit"): r for r in rows}
    shared.unpersist()
    return [errors[i] for i in range(len(fits))]


def fold_bounds(dates: DataFrame, k: int) -> list[tuple]:
    """(fold, first and last validation date, training dates, validation dates) of ``k`` time-ordered folds."""
    role = F.col("role") == "validation"
    rows = time_series_folds(dates, k).groupBy("fold").agg(
        F.min(F.when(role, F.col("date"))).alias("first"), F.max(F.when(role, F.col("date"))).alias("last"),
        F.count(F.when(~role, 1)).alias("train"), F.count(F.when(role, 1)).alias("validation"),
    ).where(F.col("first").isNotNull() & (F.col("train") > 0))
    return sorted(tuple(r) for r in rows.collect())


def score(model: Forest, rows: DataFrame, floor_zero: bool) -> dict:
    """RMSE, MAE and R^2 of the model on ``rows``, unweighted and on the original scale."""
    scored = model.transform(rows).select("actual", inverse_target("z", floor_zero).alias("pred"))
    return scored.agg(*regression_metric_columns()).head().asDict()


def run_together(fn: Callable, items: Iterable, parallelism: int) -> list:
    """``fn`` of every item, in order, with up to ``parallelism`` of their Spark jobs at a time."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(fn, items))
