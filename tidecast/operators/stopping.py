"""How many trees a forest needs: its error on later dates for every number of trees."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tidecast import config
from tidecast.operators import forest as fo
from tidecast.operators.trees import tree_values

PATIENCE = 150
MOST_TREES = 5000


def stopping_point(losses: Sequence[float], patience: int = PATIENCE, most: int = MOST_TREES) -> tuple[int, int] | None:
    """(best, last): the number of trees with the lowest loss, and the one after which growing ends.

    Growing ends once ``patience`` more trees brought no lower loss, or at ``most`` trees. None while neither is reached.
    """
    best, lowest = 0, np.inf
    for n, loss in enumerate(losses[:most], 1):
        if loss < lowest:
            best, lowest = n, loss
        elif n - best >= patience:
            return best, n
    return (best, most) if len(losses) >= most else None


def error_curve(grow: Callable[[int], list[dict]], x: np.ndarray, label: np.ndarray, patience: int = PATIENCE,
                most: int = MOST_TREES) -> tuple[int, list[float]]:
    """The best number of trees, and the RMSE of the first 1, 2, ... trees on held-out rows up to the end of growing.

    ``grow`` gives the trees of one block after the other. Every tree is read once: a forest's output is the mean of
    its trees, so running sums give the output for each number of trees.
    """
    total, losses, block = np.zeros(len(x)), [], 0
    while (end := stopping_point(losses, patience, most)) is None:
        for tree in grow(block):
            total += tree_values(tree, x)
            losses.append(float(np.sqrt(np.mean((total / (len(losses) + 1) - label) ** 2))))
        block += 1
    return end[0], losses[:end[1]]


def held_out_curve(training: DataFrame, held_out: DataFrame, params: fo.ForestParams, block: int, seed: int = config.SEED,
                   patience: int = PATIENCE, most: int = MOST_TREES) -> tuple[int, list[float]]:
    """``error_curve`` of forests trained on one part of an assembled frame and judged on another.

    Trees are grown ``block`` at a time, each block from its own seed. The held-out rows, one per date and series, are
    read into the driver.
    """
    rows = held_out.where("label is not null").select(vector_to_array("features").alias("x"), "label").toPandas()
    if rows.empty:
        return 0, []

    known = fo.training_arrays(training)

    def grow(number: int) -> list[dict]:
        return fo.fit(known, params, block, seed + number).arrays

    return error_curve(grow, np.stack(rows["x"]), rows["label"].to_numpy(), patience, most)
