"""BPE encoding and decoding, token files and token totals against the tokenizers library and plain sums."""

import uuid
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidecast.llm import bpe, token_files, token_totals
from tidecast.session import scratch_path

TEXTS = [
    "", " ", None, "Hello, world!", "don't we'll I'VE 'sx !'s", "<|endoftext|>x <|startoftext|>", "<|endoftext|", "ΣΑΣ ẞ x²½ ٣٤",
    "a\x1cb\x85c\xa0d​e﻿", "日本語テキスト😀😀", "a" * 3000, "ab" * 2000, "\x00\x01 \x7f", "H̱ ẖ", "word " * 5000,
    "Hello, world!",
]


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_encoding_and_decoding_match_the_library(documents, library):
    docs = documents(TEXTS).withColumn("ids", bpe.encode_text(F.col("text")))
    rows = docs.withColumn("decoded", bpe.decode_text(F.col("ids"))).withColumn("n", bpe.n_ids(F.col("ids"))).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert bytes(row["ids"]) == packed(ids)
        assert row["n"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(max_codepoint=0x24F), max_size=40))
def test_both_encoders_match_the_library_on_any_text(text, tokenizer_path, library):
    ids = packed(library.encode(text, add_special_tokens=False).ids)
    assert bpe.text_encoder(tokenizer_path)(text) == ids
    assert token_files.library_encoder(tokenizer_path)(text) == ids


def test_token_files_hold_all_ids_in_order(spark, documents, library):
    docs = documents(TEXTS).select((F.col("doc_id") * 7 % 16).alias("doc_id"), "text", F.lit(1).alias("ids"))
    root = scratch_path(spark, "token-files")
    parts = token_files.write_token_files(docs, root, end_id=2, vocabulary_size=49408)
    found = {r["id"]: r for r in token_files.read_token_files(root, parts).collect()}
    start = 0
    for row in sorted(docs.collect()):
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        assert tuple(found[row["doc_id"]])[1:] == (start, len(ids), zlib.crc32(packed(ids)))
        start += len(ids)
    assert len(found) == len(TEXTS)


def test_token_files_take_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    for rows in ([(None, "a"), (None, "b"), (3, None)], []):
        root = scratch_path(spark, "token-files")
        parts = token_files.write_token_files(spark.createDataFrame(rows, schema), root, end_id=2, vocabulary_size=1 << 20)
        found = token_files.read_token_files(root, parts).collect()
        assert sorted((r["id"] is not None, r["n_ids"]) for r in found) == sorted((i is not None, 1 + bool(t)) for i, t in rows)


CHANGES = "change string, source string, lang string, tokenizer string, n_tokens long, old_n_tokens long"


def totals(spark, store):
    return {tuple(r)[:3]: tuple(r)[3:] for r in token_totals.read_totals(spark, store).collect()}


def test_totals_follow_inserts_deletes_and_revisions(spark):
    store = scratch_path(spark, f"totals-{uuid.uuid4().hex}")
    assert totals(spark, store) == {}
    first = spark.createDataFrame(
        [("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None), ("insert", "b", None, "v1", None, None)], CHANGES)
    assert token_totals.apply_batch(first, store, "one")
    assert totals(spark, store) == {("a", "en", "v1"): (2, 15), ("b", None, "v1"): (1, 0)}
    second = spark.createDataFrame([("delete", "a", "en", "v1", 10, None), ("revise", "a", "en", "v1", 7, 5), ("delete", "b", None, "v1", 0, None)], CHANGES)
    assert token_totals.apply_batch(second, store, "two")
    assert totals(spark, store) == {("a", "en", "v1"): (1, 7)}


def test_a_batch_counts_once(spark):
    store = scratch_path(spark, f"totals-{uuid.uuid4().hex}")
    batch = spark.createDataFrame([("insert", "a", "en", "v1", 10, None)], CHANGES)
    assert token_totals.apply_batch(batch, store, "one")
    assert not token_totals.apply_batch(batch, store, "one")
    # Two jobs that applied the same batch at the same time leave two lines in the log.
    token_totals.signed_totals(batch).write.parquet(f"{store}/sums-other")
    spark.createDataFrame([("one", "sums-other")], "batch string, folder string").write.mode("append").json(f"{store}/log")
    assert totals(spark, store) == {("a", "en", "v1"): (1, 10)}


def test_an_unknown_change_stops_the_batch(spark):
    store = scratch_path(spark, f"totals-{uuid.uuid4().hex}")
    with pytest.raises(Exception, match="unknown change"):
        token_totals.apply_batch(spark.createDataFrame([("moved", "a", "en", "v1", 1, 1)], CHANGES), store, "one")
    assert totals(spark, store) == {}
