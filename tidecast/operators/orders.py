"""Order feed handling: current versions of orders and the valid order lines.

The order table is a change feed with one row per order version. The current
version of an order is its row with the greatest ``updated_at``; versions equal
in ``order_id`` and ``updated_at`` are identical copies. The current version is
taken with a grouped ``max_by``. Large tables are dealt out by order in parts of
a fixed size first, so that a task's memory does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.columns import norm_status

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_ts", "order_status", "zip_code", "ship_region",
    "device_type", "order_source", "payment_method", "installments", "payment_value",
    "shipping_fee", "shipped_at", "delivered_at", "updated_at",
)

ROWS_PER_PART = 500_000


def by_order(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by ``order_id``; more rows than the session's shuffle partitions should hold get more parts."""
    parts = rows.count() // ROWS_PER_PART
    if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(parts, "order_id")
    return rows.repartition("order_id")


def latest_versions(orders: DataFrame, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """One row per ``order_id``: the listed columns of its latest version.

    ``columns`` defaults to every column of ``orders``. The status, when kept,
    is trimmed and lower-cased. Nulls are those of the latest version; a
    value is never filled from an older one.
    """
    keep = [c for c in (columns or orders.columns) if c not in ("order_id",)]
    if "updated_at" not in keep:
        keep_with_version = keep + ["updated_at"]
    else:
        keep_with_version = keep
    packed = F.struct(*[F.col(c) for c in keep_with_version])
    latest = (
        by_order(orders.where(F.col("updated_at").isNotNull()))
        .groupBy("order_id")
        .agg(F.max_by(packed, F.col("updated_at")).alias("v"))
    )
    out = latest.select("order_id", *[F.col(f"v.{c}").alias(c) for c in keep])
    if "order_status" in keep:
        out = out.withColumn("order_status", norm_status("order_status"))
    return out


def latest_values(orders: DataFrame, values: dict) -> DataFrame:
    """One row per ``order_id`` with each named expression taken from the latest version.

    Intended for fixed-width expressions (timestamps, numbers, flags, small
    integer codes): Spark then keeps the aggregate in a hash table with
    map-side partial aggregation instead of sorting the feed. Versions equal in
    ``order_id`` and ``updated_at`` are identical, so column-wise picks agree.
    """
    return (
        by_order(orders.where(F.col("updated_at").isNotNull()))
        .groupBy("order_id")
        .agg(*[F.max_by(expr, F.col("updated_at")).alias(name) for name, expr in values.items()])
    )


def value_code(value, values) -> "F.Column":
    """1-based position of ``value`` among ``values``; 0 for any other value, null for null."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), value).cast("int")


def current_orders(orders: DataFrame) -> DataFrame:
    """The current-state orders table: every column of each order's latest version."""
    return latest_versions(orders, ORDER_COLUMNS).select(*ORDER_COLUMNS)


def placed_orders(orders: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Current orders with a known ``order_ts`` and a status other than cancelled.

    Adds ``day``, the calendar date of ``order_ts``. With no extra columns the
    latest version is taken column by column with fixed-width values (the
    order time and a kept flag), which Spark aggregates in a hash table with
    map-side partial aggregation; extra columns fall back to the packed form.
    """
    if columns:
        need = tuple(dict.fromkeys(("order_ts", "order_status", *columns)))
        cur = latest_versions(orders, need)
        kept = cur.where(F.col("order_ts").isNotNull() & (F.col("order_status") != F.lit("cancelled")))
        return kept.withColumn("day", F.to_date("order_ts"))
    keep_status = norm_status("order_status") != F.lit("cancelled")
    cur = latest_values(orders, {"order_ts": F.col("order_ts"), "_kept": F.coalesce(keep_status, F.lit(False))})
    return (
        cur.where(F.col("order_ts").isNotNull() & F.col("_kept"))
        .select("order_id", "order_ts", F.to_date("order_ts").alias("day"))
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats counted once (rows equal in order and line number are copies).

    The lines are dealt out by order, so that a join or sum by order needs no second shuffle.
    """
    return by_order(lines).dropDuplicates(["order_id", "line_no"])


def valid_lines(orders: DataFrame, lines: DataFrame, products: DataFrame,
                product_columns: tuple[str, ...] = ()) -> DataFrame:
    """Lines that count as sales, with their day, revenue and cost.

    A valid line is a distinct line of a placed (current, dated, not cancelled)
    order, whose product is in the catalogue, with quantity above 0 and a known
    unit price. ``revenue`` is quantity x unit price minus the discount (null
    as 0); ``cost`` is quantity x the product's unit cost (null as 0).
    The catalogue is joined with a broadcast hint only after its size is
    checked, so a hot product never skews a shuffle.
    """
    from tidecast.operators.joins import join_small

    good = distinct_lines(
        lines.where((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
        .select("order_id", "line_no", "product_id", "quantity", "unit_price", "discount_amount")
    )
    placed = placed_orders(orders).select("order_id", "day")
    catalogue = products.select("product_id", "cogs", *product_columns)
    joined = good.join(placed, "order_id")
    joined = join_small(joined, catalogue, "product_id")
    return joined.select(
        "order_id", "line_no", "product_id", "day", "quantity", *product_columns,
        (F.col("quantity") * F.col("unit_price") - F.coalesce(F.col("discount_amount"), F.lit(0.0))).alias("revenue"),
        (F.col("quantity") * F.coalesce(F.col("cogs"), F.lit(0.0))).alias("cost"),
    )
