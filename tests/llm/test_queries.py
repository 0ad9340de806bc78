"""Queries over whole tables against plain Python over the same rows."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tidecast.llm import queries


@pytest.fixture(scope="module")
def texts(spark, sample_folder):
    return spark.read.parquet(f"{sample_folder}/documents.parquet").collect()


def test_token_totals_equal_a_recount(spark, sample_folder, tokenizer_path, texts):
    toxic = {r.doc_id for r in spark.read.parquet(f"{sample_folder}/labels.parquet").collect() if r.toxic == 1}
    tokenizer = Tokenizer.from_file(tokenizer_path)
    totals = defaultdict(Counter)
    for r in texts:
        if r.doc_id not in toxic:
            n = len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
            totals[r.source, r.lang].update(documents=1, tokens=n)
    found = queries.token_counts(spark, sample_folder).collect()
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in found} == {k: (v["documents"], v["tokens"]) for k, v in totals.items()}


def test_encodings_equal_those_of_the_library(spark, sample_folder, tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    found = {r.doc_id: r for r in queries.encoded_texts(spark, sample_folder).collect()}
    assert len(found) == len(texts)
    for r in texts:
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(found[r.doc_id]) == (r.doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded.encode()).hexdigest())


def test_groups_of_similar_texts_equal_those_of_comparing_all(spark, sample_folder, texts):
    sets = {}
    for r in texts:
        words = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, s in sets.items():
            for b, t in sets.items():
                if group[a] < group[b] and s and 100 * len(s & t) >= 80 * len(s | t):
                    group[b] = group[a]
                    changed = True
    found = queries.similar_text_groups(spark, sample_folder).collect()
    assert {tuple(r) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()} and len(found) == len(texts)
