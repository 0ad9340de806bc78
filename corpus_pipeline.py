"""From raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

``STAGES`` names the stages in order. Each takes the session, the documents that its predecessor kept and the
folder of the tables; all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import bpe, decontamination, lines, perplexity, simhash
from tidecast.llm.batches import in_small_batches
from tidecast.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the repetition rules or their language's perplexity band reject."""
    return perplexity.rate_quality(in_small_batches(docs)).filter("quality.kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many different documents of a source share, and count the characters anew."""
    cleaned = lines.drop_boilerplate(docs, "source", near_copies_once=True)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(in_small_batches(docs), shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_contamination(in_small_batches(docs), benchmark)
    return found.filter(~decontamination.is_contaminated(F.col("contamination"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    tokens = in_small_batches(docs).select("doc_id", "source", "lang", bpe.encode_and_decode(F.col("text")).alias("tokens"))
    return tokens.select("doc_id", "source", "lang", bpe.n_ids(F.col("tokens.ids")).alias("n_tokens"), "tokens.ids", "tokens.decoded")


STAGES = [
    ("quality_rules", keep_good_text),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents; each stage's result is written and read again."""
    root = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
