import random

import pytest
from pyspark.sql import functions as F

from tidecast.llm.periodic_runs import collapse, find_runs, periodic_runs


def every_run(words, min_words, min_repeats):
    """All runs by trying every period, shortest first."""
    n, runs = len(words), []
    for period in range(1, n // min_repeats + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i:
                start, length = i, j + period - i
                multiple = any(period % p == 0 and s <= start and start + length <= s + size for s, size, p in runs)
                if length >= 2 * period and not multiple:
                    runs.append((start, length, period))
            i = j + 1
    return sorted((r for r in runs if r[1] >= max(min_words, min_repeats * r[2])), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (6, 2), (4, 2), (9, 4)])
def test_runs_equal_those_of_trying_every_period(min_words, min_repeats):
    rng = random.Random(5)
    for _ in range(400):
        letters = b"abc"[:rng.randint(1, 3)]
        words = [bytes([rng.choice(letters)]) for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 2)):
            unit = [bytes([rng.choice(letters)]) for _ in range(rng.randint(1, 9))]
            size = rng.randint(1, 45)
            words += (unit * size)[:size]
        assert [tuple(r) for r in find_runs(words, min_words, min_repeats)] == every_run(words, min_words, min_repeats), words


def test_each_run_keeps_its_first_period():
    words = b"a b c".split() * 10 + b"x y".split() + [b"z"] * 30
    runs = find_runs(words)
    assert [tuple(r) for r in runs] == [(0, 30, 3), (32, 30, 1)]
    assert collapse(words, runs) == b"a b c x y z".split()


def test_a_long_text_of_one_word_and_odd_texts(spark, documents):
    texts = [None, "", " \n\t ", "one", "la " * 50_000, "é è\x0bù " * 9, "no word here " + " ".join(map(str, range(60)))]
    docs = documents(texts).withColumn("runs", F.lit("clash"))
    rows = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).orderBy("doc_id").collect()
    found = [r.found for r in rows]
    assert [f.collapsed for f in found[:4]] == ["", "", "", "one"] and all(f.runs == [] and f.strongest is None for f in found[:4])
    assert tuple(found[4].strongest) == (0, 50_000, 1) and found[4].collapsed == "la"
    assert tuple(found[5].strongest) == (0, 27, 3) and found[5].collapsed == "é è ù"
    assert found[6].runs == [] and found[6].collapsed == " ".join(texts[6].split(" "))


def test_ties_go_to_the_earliest_run(documents):
    text = " ".join(["a b"] * 15 + ["x"] + ["c d"] * 15)
    row = documents([text, text]).select(periodic_runs(F.col("text")).alias("found")).distinct().collect()
    assert len(row) == 1 and tuple(row[0].found.strongest) == (0, 30, 2) and len(row[0].found.runs) == 2


def test_no_documents(documents):
    assert documents([]).select(periodic_runs(F.col("text")).alias("found")).collect() == []
