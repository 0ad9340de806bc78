"""Spelling variants: words one letter apart, each led back to its most usual form.

Candidates come from an index of letter pairs. All pairs are ranked, rare ones first. A word's gram prefix is its
three rarest pairs, and its pivots are two of these that share no letter, chosen for least frequency. One edit
spoils one pivot at most, so of two near words, the one whose prefix ends earlier in the ranking has a pivot that
is also in the other's prefix. The edit lies on one side of that pivot: on the other side, both words are equal up to
their start or their end. The index therefore holds each pair with all the letters on one of its sides, which keeps
common pairs apart. Words that meet there and use nearly the same letters are compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import cut_lineage

MIN_LETTERS = 6
MIN_COUNT = 5
# A form occurs at least so many times as often as its variant.
MIN_RATIO = 5
# Latin letters; with capitals A to Z as small ones, 90 are left, so there are at most 8,100 pairs of them.
_LETTER = "[A-Za-zÀ-ÿ]"
_EDITS = 1
_GRAM = 2
# Different words that a worker counts before it hands their counts on.
_KEPT_WORDS = 200_000


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n``: how often each word of ``min_letters`` letters or more occurs. Only A to Z lose their case."""
    find = re.compile(_LETTER + "+").findall

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            long = {w: n for w, n in counts.items() if len(w) >= min_letters}
            words = pa.array([w.encode().lower() for w in long], pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(find(text.as_py()))
                if len(counts) > _KEPT_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    texts = docs.select(F.col(text_col).alias("text")).filter("text is not null")
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def choose_pivots(prefix: list[tuple[int, int]], cost: dict[int, int], count: int = _EDITS + 1) -> list[tuple[int, int]]:
    """``count`` pairs of letters from (rank, place) entries that share no letter, with least total cost.

    Entry by entry in order of place, the best choice of k pairs either leaves the entry out or adds it to the best
    choice of k - 1 pairs that end before it.
    """
    entries = sorted(prefix, key=lambda e: e[1])
    best: list[list[tuple[int, list] | None]] = [[(0, [])] + [None] * count]
    for i, (rank, place) in enumerate(entries):
        before = sum(e[1] + _GRAM <= place for e in entries[:i])
        row = list(best[-1])
        for k in range(1, count + 1):
            rest = best[before][k - 1]
            if rest is not None and (row[k] is None or rest[0] + cost[rank] < row[k][0]):
                row[k] = (rest[0] + cost[rank], [*rest[1], (rank, place)])
        best.append(row)
    return best[-1][count][1]


def _gram_index(words: DataFrame) -> DataFrame:
    """Index entries of each word's pivots and of its gram prefix.

    ``key`` is a pair with the letters on one of its sides, ``last`` the rank at which the prefix ends, and
    ``letters`` has a bit for each letter of the word.
    """
    starts = F.sequence(F.lit(1), F.length("word") - 1)
    pairs = words.select(F.explode(F.transform(starts, lambda i: F.substr("word", i, F.lit(_GRAM)))).alias("pair"))
    usual = sorted((n, pair) for pair, n in pairs.groupBy("pair").count().collect())
    rank = {pair: i for i, (_, pair) in enumerate(usual)}
    cost = {i: n for i, (n, _) in enumerate(usual)}

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column(0).to_pylist():
                grams = sorted((rank[word[i:i + _GRAM]], i) for i in range(len(word) - 1))
                last = grams[_EDITS * _GRAM][0]
                prefix = [g for g in grams if g[0] <= last]
                letters = sum({1 << ord(letter) % 63 for letter in word})
                for pivot, entries in ((False, prefix), (True, choose_pivots(prefix, cost))):
                    for _, i in entries:
                        rows += [(word, letters, pivot, last, "<" + word[:i + _GRAM]), (word, letters, pivot, last, ">" + word[i:])]
            columns = [list(c) for c in zip(*rows)] or [[]] * 5
            types = [pa.string(), pa.int64(), pa.bool_(), pa.int32(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "letters", "pivot", "last", "key"])

    return words.select("word").mapInArrow(indexed, "word string, letters long, pivot boolean, last int, key string")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words that one inserted, deleted or replaced letter parts, in both directions: ``word``, ``near``.

    ``words`` has a column ``word`` of different words from ``count_words``, of four letters at least.
    """
    index = cut_lineage(_gram_index(words))
    pivots = index.filter("pivot").select(F.col("word").alias("a"), F.col("last").alias("a_last"), F.col("letters").alias("a_letters"), "key")
    prefixes = index.filter("not pivot").select(F.col("word").alias("b"), F.col("last").alias("b_last"), F.col("letters").alias("b_letters"), "key")
    # An edit takes one letter out of use and another one into use at most.
    met = pivots.join(prefixes, "key").filter("a_last <= b_last and bit_count(a_letters ^ b_letters) <= 2 and a != b")
    pairs = met.filter(F.levenshtein("a", "b", _EDITS) == _EDITS).select(F.least("a", "b").alias("word"), F.greatest("a", "b").alias("near")).distinct()
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return pairs.select(F.inline(both))


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form when forms are followed; each round doubles the steps that a word has gone."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")))
        roots = moved.select("word", "root")
        if not moved.filter("moved").head(1):
            return roots


def group_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   min_ratio: int = MIN_RATIO) -> DataFrame:
    """One row per word of ``min_letters`` letters and ``min_count`` occurrences: its usual form, and that form's own.

    ``n`` is how often it occurs and ``n_near`` how many such words are one edit away. ``form`` is the one of these
    that occurs most often, the first in code point order of several, if it occurs ``min_ratio`` times as often as
    the word itself; ``form_n`` is how often it does. ``root`` is reached from the word through forms of forms, and is
    the word itself where it has no form. Null texts have no words; no words give an empty table.
    """
    if min_letters < 4 or min_ratio < 2:
        raise ValueError("words need 4 letters, and forms must be twice as usual as their variants")
    words = cut_lineage(count_words(docs, text_col, min_letters).filter(F.col("n") >= min_count))
    usual = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = cut_lineage(near_words(words).join(usual, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    rated = words.join(near, "word", "left").withColumn("best", F.when(F.col("best.form_n") >= min_ratio * F.col("n"), F.col("best")))
    roots = _follow(rated.select("word", "best.form").filter("form is not null"))
    return rated.join(roots, "word", "left").select(
        "word", "best.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.form_n")
