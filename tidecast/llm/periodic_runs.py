"""Periodic runs: stretches of text that repeat the same words over and over, and the text without the repeats.

Positions whose texts share many words are united in order of falling shared length, as Kruskal's method takes
edges. Each class keeps its positions in order. When two classes meet, positions that become neighbours at a
distance within the shared length repeat at that distance, and the shared length tells exactly where the run
ends. A run of the asked length always shares a known number of words with itself, so classes that share fewer
are never formed, and text that repeats nothing that long is done after one look at its word windows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Run(NamedTuple):
    """A stretch of ``length`` words from word ``start`` whose words recur every ``period`` words."""

    start: int
    length: int
    period: int


def _repeats_window(words: list[bytes], size: int) -> bool:
    """Whether a window of ``size`` words may occur twice; never False when one does."""
    if len(words) <= size:
        return False
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    width = 1
    while width < size:
        # Windows of up to twice the width, from two that overlap or touch.
        step = min(width, size - width)
        left = codes[:len(codes) - step]
        codes = (left ^ (left >> np.uint64(31))) * _SPREAD + codes[step:]
        width += step
    return len(np.unique(codes)) < len(codes)


def sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions in order of the text that follows them, and how many words each shares with the next one."""
    n = len(ids)
    ranks, width = [np.unique(ids, return_inverse=True)[1].astype(np.int64)], 1
    while width < n and ranks[-1].max() < n - 1:
        after = np.zeros(n, dtype=np.int64)
        after[:n - width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
        width *= 2
    order = np.argsort(ranks[-1], kind="stable")
    shared = np.zeros(n - 1, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = order[:-1] + shared, order[1:] + shared
        inside = np.maximum(a, b) + (1 << level) <= n
        same = np.zeros(n - 1, dtype=bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        shared[same] += 1 << level
    return order, shared


def _seeds(order: np.ndarray, shared: np.ndarray, least: int) -> dict[tuple[int, int], int]:
    """Earliest start of each repetition by its end and distance."""
    starts: dict[tuple[int, int], int] = {}
    home: dict[int, list[int]] = {}
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    for a, b, common in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        large, small = home.setdefault(a, [a]), home.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        for x in small:
            at = bisect_left(large, x)
            for i, j in ((large[at - 1] if at else x, x), (x, large[at] if at < len(large) else x)):
                if 0 < j - i <= common and i < starts.get((j + common, j - i), j):
                    starts[j + common, j - i] = i
        for x in small:
            insort(large, x)
            home[x] = large
    return starts


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """All maximal runs of ``min_words`` words and ``min_repeats`` (at least 2) periods, by start and period."""
    # A run of period p shares its length less p words with itself; this is the least that can be.
    least = min_words - min_words // min_repeats
    if not _repeats_window(words, least):
        return []
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
    runs, at_end = [], {}
    for (end, period), start in sorted(_seeds(*sorted_suffixes(ids), least).items()):
        # A run also repeats at multiples of its period.
        shorter = at_end.setdefault(end, [])
        if any(period % p == 0 and s <= start for s, p in shorter):
            continue
        shorter.append((start, period))
        if end - start >= max(min_words, min_repeats * period):
            runs.append(Run(start, end - start, period))
    return sorted(runs, key=lambda r: (r.start, r.period))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run repeats: each run keeps its first period."""
    if not runs:
        return words
    marks = np.zeros(len(words) + 1, dtype=np.int64)
    for run in runs:
        marks[run.start + run.period] += 1
        marks[run.start + run.length] -= 1
    return [w for w, inside in zip(words, np.cumsum(marks).tolist()) if not inside]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(text: Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """(runs, strongest, collapsed) of each text.

    ``runs`` lists start, length and period of each run in words, by start and then period. ``strongest`` is the run
    with most repeats of its period, the first of several; null without runs. ``collapsed`` is the text without
    the repeats, its words joined by single spaces. Words are separated by ASCII white space. Null, empty and
    blank texts have no runs and an empty ``collapsed``.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least 2 periods")
    run = "struct<start: long, length: long, period: long>"

    @F.arrow_udf(f"runs array<{run}>, strongest {run}, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        all_runs, strongest, collapsed = [], [], []
        for value in texts.cast(pa.binary()):
            words = value.as_py().split()
            runs = find_runs(words, min_words, min_repeats)
            all_runs.append([r._asdict() for r in runs])
            best = max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None)
            strongest.append(best and best._asdict())
            collapsed.append(b" ".join(collapse(words, runs)))
        columns = [pa.array(all_runs, pa.list_(_RUN)), pa.array(strongest, _RUN), pa.array(collapsed, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["runs", "strongest", "collapsed"])

    return found(F.coalesce(text, F.lit("")))
