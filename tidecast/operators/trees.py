"""Regression trees as NumPy arrays: growing one on binned features, and reading rows through it.

A tree is a dict of arrays indexed by node id, the root being 0: ``left`` and ``right`` children (-1 in leaves),
``feature_index`` and ``threshold`` of the split, ``value``, ``cover`` (total row weight) and ``gain`` per unit weight.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def split_points(x: np.ndarray, most: int) -> np.ndarray:
    """Thresholds that cut the values of one feature into at most ``most`` bins of about equal size."""
    values, counts = np.unique(x, return_counts=True)
    ends = np.arange(len(values))
    if len(values) > most:
        ends = np.unique(np.searchsorted(np.cumsum(counts) / len(x), np.arange(1, most) / most))
    ends = ends[ends < len(values) - 1]
    return (values[ends] + values[ends + 1]) / 2


def binned(x: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every value of ``x`` (rows x features), and each feature's thresholds, padded with infinity."""
    points = [split_points(column, most) for column in x.T]
    padded = np.full((x.shape[1], max(map(len, points), default=0) + 1), np.inf)
    for own, found in zip(padded, points):
        own[:len(found)] = found
    return np.stack([np.searchsorted(found, column) for column, found in zip(x.T, points)], axis=1), padded


def grow_tree(bins: np.ndarray, points: np.ndarray, label: np.ndarray, weight: np.ndarray, depth: int, subsample: float,
              feature_fraction: float, fewest: int, rng: np.random.Generator) -> dict:
    """A tree on a random share of the rows, all nodes of a level split at once by the largest drop in squared error.

    Each node tries its own random share of the features and keeps at least ``fewest`` rows on either side.
    """
    chosen = rng.random(len(label)) < subsample
    if not chosen.any():
        chosen[:] = True
    w, centre = weight[chosen], np.average(label[chosen], weights=weight[chosen])
    s, (n_features, n_bins) = w * (label[chosen] - centre), points.shape
    cells = bins[chosen] + np.arange(n_features) * n_bins
    at, nodes, levels, first = np.zeros(len(w), dtype=np.intp), 1, [], 0
    tries = int(np.ceil(feature_fraction * n_features))
    for level in range(depth + 1):
        count, cover, total = (np.bincount(at, v, nodes) for v in (None, w, s))
        tree = {c: np.full(nodes, -1) for c in ("left", "right", "feature_index")}
        tree |= {"threshold": np.zeros(nodes), "value": centre + total / cover, "cover": cover, "gain": np.zeros(nodes)}
        levels.append(tree)
        first += nodes
        wide = np.flatnonzero(count >= 2 * fewest)
        if level == depth or not len(wide):
            break

        def keep(places):
            slot = np.full(nodes, -1)
            slot[places] = np.arange(len(places))
            inside = slot[at] >= 0
            return slot[at[inside]], cells[inside], w[inside], s[inside]

        at, cells, w, s = keep(wide)
        keys = (cells + at[:, None] * (n_features * n_bins)).ravel()
        shape = (len(wide), n_features, n_bins)
        left_n, left_w, left_s = (
            np.bincount(keys, None if v is None else np.repeat(v, n_features), np.prod(shape)).reshape(shape).cumsum(axis=2)
            for v in (None, w, s))
        all_n, all_w, all_s = (v[wide, None, None] for v in (count, cover, total))
        tried = rng.random(shape[:2]).argsort(axis=1).argsort(axis=1) < tries
        allowed = (left_n >= fewest) & (all_n - left_n >= fewest) & tried[:, :, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            drop = left_s ** 2 / left_w + (all_s - left_s) ** 2 / (all_w - left_w) - all_s ** 2 / all_w
        drop = np.where(allowed, drop, 0.0).reshape(len(wide), -1)
        best = drop.argmax(axis=1)
        gain = drop[np.arange(len(wide)), best] / cover[wide]
        # A smaller gain is rounding.
        split = np.flatnonzero(gain > 1e-12)
        if not len(split):
            break
        feature, end = np.divmod(best[split], n_bins)
        own = wide[split]
        tree["left"][own] = first + 2 * np.arange(len(split))
        tree["right"][own] = tree["left"][own] + 1
        tree["feature_index"][own], tree["threshold"][own], tree["gain"][own] = feature, points[feature, end], gain[split]
        nodes = len(wide)
        at, cells, w, s = keep(split)
        at = 2 * at + (cells[np.arange(len(at)), feature[at]] > best[split][at])
        nodes = 2 * len(split)
    return {c: np.concatenate([t[c] for t in levels]) for c in levels[0]}


def grow_trees(rows: dict, numbers: Sequence[int], params: Sequence, seed: int, most_bins: int) -> list[dict]:
    """The trees with these numbers of a seeded forest on ``rows`` (arrays ``x``, ``label`` and ``weight``)."""
    known = ~np.isnan(rows["label"])
    bins, points = binned(rows["x"][known].astype(float), most_bins)
    return [grow_tree(bins, points, rows["label"][known], rows["weight"][known], *params, np.random.default_rng([seed, n]))
            for n in numbers]


def tree_values(tree: dict, x: np.ndarray) -> np.ndarray:
    """The leaf value that each row of ``x`` reaches; all rows go down one level at a time."""
    at = np.zeros(len(x), dtype=np.int64)
    rows = np.arange(len(x))
    while True:
        inner = tree["left"][at] >= 0
        if not inner.any():
            return tree["value"][at]
        left = x[rows, tree["feature_index"][at]] <= tree["threshold"][at]
        at = np.where(inner, np.where(left, tree["left"][at], tree["right"][at]), at)


def forest_values(trees: Sequence[dict], x: np.ndarray) -> np.ndarray:
    """The mean of the trees' values for each row of ``x``."""
    return sum(tree_values(t, x) for t in trees) / len(trees)
