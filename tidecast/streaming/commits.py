"""A commit log of applied batches, kept as a small Spark-written table in a shared folder.

Each committed batch appends one row after its outputs are written; a restart
reads the log and resumes after the last committed batch. Outputs of batch
``n`` live in their own ``v=<n>`` folders, so re-running a batch after a crash
rewrites the same folders and never applies anything twice.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "_commits")

    def last(self) -> int | None:
        """The last committed batch number, or None."""
        try:
            row = self.spark.read.schema("batch long").json(self.path).agg(F.max("batch")).head()
        except AnalysisException:
            return None
        return None if row is None else row[0]

    def commit(self, batch: int) -> None:
        self.spark.createDataFrame([(int(batch),)], "batch long").coalesce(1).write.mode("append").json(self.path)


def version_path(root: str, table: str, batch: int) -> str:
    return os.path.join(root, table, f"v={batch}")
