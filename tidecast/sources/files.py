"""CSV files: headed reads with a declared schema, and headed writes.

A written table is a folder of part files, as Spark writes it; ``single_file``
coalesces to one part for small reports such as a forecast file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, single_file: bool = False, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as headed CSV to ``path``, replacing what is there."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             date_col: str | None = None) -> DataFrame:
    """Read a headed CSV; with no schema, infer types. ``date_col`` is parsed as a date.

    NaN values in double columns become null, so that averages skip them.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    if date_col:
        df = df.withColumn(date_col, F.to_date(F.col(date_col)))
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, replacing what is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
