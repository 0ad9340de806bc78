"""Batch sizes for texts that go to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Texts are much longer than the values that Spark's defaults are made for.
_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500", "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs`` as it is, in a session that hands Python at most 500 rows or 2 MB at a time from now on."""
    for name, value in _SETTINGS.items():
        docs.sparkSession.conf.set(name, value)
    return docs
