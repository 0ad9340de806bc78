"""Declared schemas of the shop's raw tables and a scan that applies them.

Reading with a declared schema keeps types stable whatever the files hold and
lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("order_ts", _TS), ("order_status", _S),
        ("zip_code", _S), ("ship_region", _S), ("device_type", _S), ("order_source", _S),
        ("payment_method", _S), ("installments", _I), ("payment_value", _D), ("shipping_fee", _D),
        ("shipped_at", _TS), ("delivered_at", _TS), ("updated_at", _TS),
    ),
    "order_lines": _schema(
        ("order_id", _L), ("line_no", _I), ("product_id", _L), ("quantity", _I),
        ("unit_price", _D), ("discount_amount", _D), ("promo_id", _S),
    ),
    "products": _schema(
        ("product_id", _L), ("product_name", _S), ("category", _S), ("segment", _S), ("size", _S),
        ("color", _S), ("price", _D), ("cogs", _D), ("launched_on", _DATE),
    ),
    "customers": _schema(
        ("customer_id", _L), ("zip_code", _S), ("city", _S), ("signup_date", _DATE), ("gender", _S),
        ("age_group", _S), ("acquisition_channel", _S), ("email", _S),
    ),
    "promotions": _schema(
        ("promo_id", _S), ("promo_name", _S), ("promo_type", _S), ("discount_value", _D),
        ("start_date", _DATE), ("end_date", _DATE), ("applicable_category", _S),
        ("promo_channel", _S), ("stackable_flag", _B), ("min_order_value", _D),
    ),
    "order_returns": _schema(
        ("return_id", _L), ("order_id", _L), ("product_id", _L), ("return_date", _DATE),
        ("return_reason", _S), ("return_quantity", _I), ("refund_amount", _D),
    ),
    "product_reviews": _schema(
        ("review_id", _L), ("order_id", _L), ("product_id", _L), ("customer_id", _L),
        ("review_date", _DATE), ("rating", _I), ("review_title", _S), ("review_text", _S),
    ),
    "web_sessions": _schema(
        ("session_id", _L), ("visitor_id", _L), ("started_at", _TS), ("traffic_source", _S),
        ("device_type", _S), ("landing_path", _S), ("page_views", _I), ("duration_sec", _I),
        ("bounced", _B),
    ),
    "inventory_snapshots": _schema(
        ("snapshot_date", _DATE), ("warehouse_id", _L), ("product_id", _L), ("stock_on_hand", _I),
        ("units_received", _I), ("units_sold", _I), ("stockout_days", _I), ("days_of_supply", _D),
        ("fill_rate", _D), ("sell_through_rate", _D), ("stockout_flag", _B), ("overstock_flag", _B),
        ("reorder_flag", _B),
    ),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one raw table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the raw tables of one data folder: ``Tables(spark, path).shop_orders``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def read_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream with its declared schema.

    The table's files are matched by a pattern inside ``folder``, so a
    single-file table and a folder of arriving part files both work.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(folder, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
