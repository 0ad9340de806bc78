"""Token totals by source, language and tokenizer version, kept current by batches of changes.

A batch is summed to signed totals before it is stored, so a store grows by a few rows per batch and no batch
is ever read again in full. A batch counts once however often it is applied: its sums go to a folder of their
own, and one line in the log names the folder that counts. Of several lines for one batch, from a job that was
started twice, the first by name counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

KEYS = ("source", "lang", "tokenizer")
_LOG = "batch string, folder string"


def signed_totals(changes: DataFrame) -> DataFrame:
    """Sum changes to ``documents`` and ``tokens`` per source, language and tokenizer.

    ``change`` is ``insert`` (adds ``n_tokens``), ``delete`` (takes ``n_tokens`` away) or ``revise`` (adds
    ``n_tokens`` less ``old_n_tokens``). A null count counts as 0, a null key is a key of its own, and any other
    ``change`` stops the job. Other columns are ignored.
    """
    new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_n_tokens", F.lit(0))
    kind = F.col("change")
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null"))))
    signed = changes.select(
        *KEYS,
        F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0).otherwise(unknown.cast("int")).alias("documents"),
        F.when(kind == "insert", new).when(kind == "delete", -new).otherwise(new - old).alias("tokens"),
    )
    return signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def committed(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that counts for each batch applied so far."""
    try:
        log = spark.read.schema(_LOG).json(f"{store}/log")
        return {r["batch"]: r["folder"] for r in log.groupBy("batch").agg(F.min("folder").alias("folder")).collect()}
    except AnalysisException:
        return {}


def apply_batch(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch of changes to the totals; False if a batch of this name was applied before."""
    spark = changes.sparkSession
    if batch in committed(spark, store):
        return False
    folder = f"sums-{uuid.uuid4().hex}"
    signed_totals(changes).write.parquet(f"{store}/{folder}")
    spark.createDataFrame([(batch, folder)], _LOG).coalesce(1).write.mode("append").json(f"{store}/log")
    return True


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` by source, language and tokenizer; emptied keys are left out."""
    folders = committed(spark, store).values()
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    sums = spark.read.schema(schema).parquet(*[f"{store}/{f}" for f in folders]) if folders else spark.createDataFrame([], schema)
    totals = sums.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.filter("documents != 0 or tokens != 0")
