"""Queries that apply each text operator to a whole table and return its result in a compact form.

Each takes the session and the folder of the tables. Texts, spans and files are summed up as counts and
checksums, so that two runs, or another implementation, are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import bpe, decontamination, lines, perplexity, pii, repeats, shards, similar_texts, simhash, token_files, token_totals
from tidecast.llm.batches import in_small_batches
from tidecast.session import cut_lineage, scratch_path

N_SHARDS = 16
# Letters of a token, about, for counts before a text is encoded.
CHARS_PER_TOKEN = 4
# The id that ends each document in token files.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return in_small_batches(spark.read.parquet(f"{folder}/{name}.parquet"))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text by backtracking BPE, and the text decoded from them, as checksums."""
    docs = _table(spark, folder, "documents").select("doc_id", bpe.encode_and_decode(F.col("text")).alias("tokens"))
    ids, decoded = F.col("tokens.ids"), F.col("tokens.decoded")
    return docs.select("doc_id", bpe.n_ids(ids).alias("n_tokens"), _sha256(ids).alias("ids_sha256"), _sha256(decoded).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every text: counts of the base kinds, a checksum of their spans, and all spans."""
    found = pii.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = [k.name for k in pii.BASE_KINDS]
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, _sha256(listed(of(*base))).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals by source, language and tokenizer version, after toxic documents were withdrawn.

    Documents come in with a count estimated from their length, which is revised once they are encoded. Those that the
    labels call toxic are then deleted; that batch is delivered twice and counts once.
    """
    docs = _table(spark, folder, "documents")
    estimate = F.coalesce(F.ceil(F.length("text") / CHARS_PER_TOKEN), F.lit(0)).cast("long")
    counts = cut_lineage(docs.select(
        "doc_id", "source", "lang", F.lit("word_bpe_49k").alias("tokenizer"), estimate.alias("old_n_tokens"),
        bpe.n_ids(bpe.encode_text(F.col("text"))).alias("n_tokens")))
    toxic = _table(spark, folder, "labels").filter("toxic = 1").select("doc_id")
    store = scratch_path(spark, "token-totals")
    arrived = counts.withColumn("n_tokens", F.col("old_n_tokens"))
    withdrawn = counts.join(toxic, "doc_id", "left_semi").withColumn("change", F.lit("delete"))
    token_totals.apply_batch(arrived.withColumn("change", F.lit("insert")), store, "arrived")
    token_totals.apply_batch(counts.withColumn("change", F.lit("revise")), store, "encoded")
    for _ in range(2):
        token_totals.apply_batch(withdrawn, store, "withdrawn")
    return token_totals.read_totals(spark, store)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("group").alias("component_id"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages: what was dropped and what is left."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return lines.drop_boilerplate(docs, "source").select(
        "doc_id", "source", "n_dropped_lines", F.length("text").cast("long").alias("n_chars_left"), _sha256(F.col("text")).alias("text_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 16 nearly equal ones by bytes, and its place in it; equal texts stay together."""
    packed = shards.pack_shards(_table(spark, folder, "documents"), N_SHARDS)
    return packed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures, cross-entropy and verdict."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    return perplexity.rate_quality(docs, keep=["doc_id"]).select("doc_id", "quality.*")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every text's token ids to flat files, and read each document's place and checksum from them."""
    root = scratch_path(spark, "token-files")
    parts = token_files.write_token_files(_table(spark, folder, "documents"), root, END_ID, vocabulary_size=1 << 16)
    return token_files.read_token_files(root, parts).select(
        F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of strings of 400 bytes that occur again: counts, and a checksum of the rest."""
    return repeats.find_repeats(_table(spark, folder, "documents"), length=400).withColumnRenamed("id", "doc_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside benchmark windows, and the benchmark items that they come from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, _table(spark, folder, "benchmark")).select("doc_id", "contamination")
    c = F.col("contamination")
    return found.select("doc_id", c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"), F.size(c["items"]).cast("long").alias("n_items"),
                        _sha256(F.array_join(c["items"], ",")).alias("items_sha256"), decontamination.is_contaminated(c).alias("contaminated"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of five-word shingles, and its group of texts that share 80 percent of them."""
    groups = similar_texts.group_similar_texts(_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"))
