import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tidecast.llm.spelling import choose_pivots, group_variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def variants_by_comparing_all(texts, min_letters, min_count, min_ratio):
    words = Counter(w.encode().lower().decode() for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in words.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, around in near.items():
        best = min(around, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= min_ratio * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return out


def test_variants_equal_those_of_comparing_all_words(documents):
    rng = random.Random(3)
    stems = ["".join(rng.choice("aabcé") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        word = stem
        for n in (60, 9, 2, 1):
            words += [word] * n
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1:]])
    rng.shuffle(words)
    texts = [" ".join(words[i::7]) for i in range(7)] + [None, "", "1 2 3", "aaaaaa aaaaaaa AAAAAA " * 3]
    docs = documents(texts).withColumn("word", F.lit("clash")).withColumn("n", F.lit(0))
    for limits in [(4, 1, 2), (5, 2, 5)]:
        found = [tuple(r) for r in group_variants(docs, "text", *limits).collect()]
        assert set(found) == variants_by_comparing_all(texts, *limits) and len(found) == len(set(found))


def test_only_plain_capitals_lose_their_case(documents):
    texts = ["ÉCOLES écoles " * 5]
    assert {(r.word, r.form, r.n) for r in group_variants(documents(texts)).collect()} == {("Écoles", None, 5), ("écoles", None, 5)}


def test_no_words(documents):
    assert group_variants(documents([])).collect() == [] and group_variants(documents([None, "", "a b"])).collect() == []


def test_pivots_are_the_rarest_pairs_without_a_shared_letter():
    cost = {0: 1, 1: 2, 2: 9, 3: 9}
    assert choose_pivots([(0, 3), (1, 4), (2, 5)], cost) == [(0, 3), (2, 5)]
    assert choose_pivots([(0, 3), (1, 6), (2, 0)], cost) == [(0, 3), (1, 6)]
    assert choose_pivots([(0, 0), (1, 1), (2, 2), (3, 3)], cost) == [(0, 0), (2, 2)]
