import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.llm import similar_texts
from tidecast.llm.similar_texts import group_similar_texts


def groups_by_comparing_all(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))

    def root(i):
        return i if group[i] == i else root(group[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {(i, len(s), root(i)) for i, s in enumerate(sets)}


def near_copies(rng, words, n, changes):
    out = []
    for _ in range(n):
        copy = list(words)
        for _ in range(rng.randint(0, changes)):
            copy[rng.randrange(len(copy))] = str(rng.random())
        out.append(" ".join(copy[:len(copy) - rng.randint(0, changes)]))
    return out


def some_texts():
    rng = random.Random(7)
    texts = [None, "", " \n", "one", "One", "two words", "é É", "é é", " ".join(["same"] * 400)]
    shared = [str(rng.random()) for _ in range(40)]
    for size in (8, 30, 120, 400):
        for _ in range(4):
            base = [rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(size)]
            texts += near_copies(rng, base, 9, max(1, size // 40)) + near_copies(rng, shared + base[:60], 3, 3)
    # A chain: each text is similar to the next one alone.
    long = [str(rng.random()) for _ in range(300)]
    texts += [" ".join(long[i:i + 100]) for i in range(0, 200, 10)] + texts[20:40]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size, percent, group_sets", [(5, 80, 256), (5, 80, 3), (1, 60, 4)])
def test_groups_equal_those_of_comparing_all_texts(documents, monkeypatch, size, percent, group_sets):
    monkeypatch.setattr(similar_texts, "GROUP_SETS", group_sets)
    texts = some_texts()
    docs = documents(texts).withColumn("key", F.lit("clash")).withColumn("n", F.lit(None).cast("int")).repartition(5)
    found = [tuple(r) for r in group_similar_texts(docs, shingle_words=size, min_percent=percent).collect()]
    assert len(found) == len(texts) and set(found) == groups_by_comparing_all(texts, size, percent)


def test_no_texts_and_rows_without_an_id(spark, documents):
    assert group_similar_texts(documents([])).collect() == []
    rows = [(None, "a b"), (None, "a b"), (3, "x"), (2, "X"), (3, "x"), (None, None)]
    found = group_similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 1, None)] * 2 + [(3, 1, 2)] * 2 + [(2, 1, 2), (None, 0, None)], key=str)


def test_versions_that_differ_too_much_do_not_query_each_other(spark):
    rng = np.random.default_rng(3)
    base, rows = rng.integers(0, 1 << 63, 150, dtype=np.uint64), []
    # Made-up sets: each shares 85 percent with the base, so any two are below 80 percent.
    for key in range(200):
        own = np.sort(np.concatenate([rng.choice(base, 128, replace=False), rng.integers(0, 1 << 63, 22, dtype=np.uint64)]))
        rows.append((key, f"{1:018d}:{key}", key // 20, bytearray(own.tobytes())))
    members = spark.createDataFrame(rows, "key long, class string, group long, shingles binary")
    assert similar_texts._questions(members, 80).count() == 0
