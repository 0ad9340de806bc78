"""Daily traffic measures from web sessions read as a stream.

Repeated deliveries of a session are dropped by Spark's stateful
deduplication on ``session_id`` (kept in the checkpointed state store, so
repeats arriving in any later micro-batch count once, and a restart neither
loses nor double-counts a session). Two queries run over the stream: one
aggregates the deduplicated sessions per day, the other counts distinct
visitors per day through a second deduplication on (day, visitor). Both run
in update mode; each micro-batch writes the days it changed to its own
folder of the sink, and the final table takes each day's row from the latest
micro-batch that touched it. No session is dropped as late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.operators.metrics import session_measures


def _sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    return write


def start_traffic_streams(sessions: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start the two streaming queries over a session stream; returns them."""
    with_day = sessions.withColumn("date", F.to_date("started_at"))
    measures = with_day.dropDuplicates(["session_id"]).groupBy("date").agg(*session_measures())
    visitors = with_day.select("date", "visitor_id").dropDuplicates(["date", "visitor_id"]).groupBy("date").agg(
        F.count("*").alias("total_unique_visitors")
    )
    queries = []
    for name, df in (("measures", measures), ("visitors", visitors)):
        w = df.writeStream.outputMode("update").foreachBatch(_sink(os.path.join(sink, name))).option(
            "checkpointLocation", os.path.join(checkpoint, name)
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    return queries


def latest_rows(spark: SparkSession, path: str, key: str = "date") -> DataFrame:
    """Each key's row from the latest micro-batch that wrote it."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(key).orderBy(F.desc("batch"))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


def final_traffic_table(spark: SparkSession, sink: str) -> DataFrame:
    """The per-day traffic table after the streams have processed their input."""
    m = latest_rows(spark, os.path.join(sink, "measures"))
    v = latest_rows(spark, os.path.join(sink, "visitors"))
    cols = ["date", "total_sessions", "total_unique_visitors", "total_page_views", "avg_session_duration_sec",
            "avg_bounce_rate"] + [c for c in m.columns if c.startswith("traffic_sessions_")]
    return m.join(v, "date", "left").select(*cols)
