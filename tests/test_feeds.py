"""Change-feed merge, incremental refresh and streaming jobs: order, repeats and restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import assert_same
from tidecast.operators import orders
from tidecast.operators.orders import ORDER_COLUMNS, current_orders, valid_lines
from tidecast.operators.rollup import daily_sales
from tidecast.plans import feeds as fd
from tidecast.sources.tables import SCHEMAS, Tables
from tidecast.streaming import ledger as sl
from tidecast.streaming import orders as so
from tidecast.streaming import traffic as st

T0 = dt.datetime(2022, 3, 1, 10, 0)


def _order(oid, ts, status, updated, value=100.0):
    return (oid, 7, ts, status, "01234", "East", "mobile", "direct", "cod", None, value, 10.0, None, None, updated)


def _feed(spark):
    # Made-up order versions for the test: a late cancellation, padded status text,
    # an exact repeat, a null order time and a version that arrives out of order.
    rows = [
        _order(1, T0, "created", T0),
        _order(1, T0, "Delivered ", T0 + dt.timedelta(days=3)),
        _order(1, T0, "cancelled", T0 + dt.timedelta(days=60)),
        _order(2, T0 + dt.timedelta(days=1), "paid", T0 + dt.timedelta(days=1)),
        _order(2, T0 + dt.timedelta(days=1), "paid", T0 + dt.timedelta(days=1)),
        _order(2, T0 + dt.timedelta(days=1), "SHIPPED", T0 + dt.timedelta(days=4)),
        _order(3, None, "created", T0 + dt.timedelta(days=2)),
        _order(4, T0 + dt.timedelta(days=2), "paid", T0 + dt.timedelta(days=5)),
        _order(4, T0 + dt.timedelta(days=2), "created", T0 + dt.timedelta(days=2)),
    ]
    return spark.createDataFrame(rows, SCHEMAS["shop_orders"])


def _lines_products(spark):
    lines = spark.createDataFrame([
        (1, 1, 10, 2, 50.0, None, None), (2, 1, 10, 1, 50.0, 5.0, "PRM-00001"), (2, 1, 10, 1, 50.0, 5.0, "PRM-00001"),
        (2, 2, 11, 3, 20.0, 0.0, None), (3, 1, 10, 1, 50.0, None, None), (4, 1, 99, 1, 50.0, None, None),
        (4, 2, 11, 0, 20.0, None, None), (4, 3, 11, 1, None, None, None), (4, 4, 10, 4, 50.0, None, None),
    ], SCHEMAS["order_lines"])
    products = spark.createDataFrame([
        (10, "Tee", "Casual", "Premium", "M", "navy", 60.0, 30.0, dt.date(2020, 1, 1)),
        (11, "Cap", "GenZ", "Trendy", None, "red", 25.0, None, dt.date(2020, 1, 1)),
    ], SCHEMAS["products"])
    return lines, products


def _by_day(feed):
    key = F.to_date("updated_at")
    days = sorted(r[0] for r in feed.select(key).distinct().collect())
    return [(i, feed.where(key == F.lit(d))) for i, d in enumerate(days)]


def test_merge_ignores_order_and_repeats(spark):
    feed = _feed(spark)
    want = current_orders(feed).toPandas()
    batches = _by_day(feed)
    cur = None
    for _, b in reversed(batches):
        cur = so.merge_latest(cur, b)
    assert_same(cur.toPandas(), want)
    again = so.merge_latest(cur, batches[0][1])
    assert_same(again.toPandas(), want)
    assert set(want.columns) == set(ORDER_COLUMNS)
    statuses = dict(zip(want.order_id, want.order_status))
    assert statuses == {1: "cancelled", 2: "shipped", 3: "created", 4: "paid"}


def test_late_cancellation_moves_its_order_day(spark):
    feed = _feed(spark)
    lines, products = _lines_products(spark)
    d = {r.date: r.Revenue for r in daily_sales(valid_lines(feed, lines, products)).collect()}
    assert T0.date() not in d or d[T0.date()] == 0.0


def test_streaming_traffic_restart_counts_each_session_once(spark):
    root = tempfile.mkdtemp(prefix="tidecast-stream-")
    src = os.path.join(root, "in")
    t = dt.datetime(2022, 5, 1, 9, 0)
    # Made-up sessions for the test: session 2 is delivered again in the second file.
    first = [(1, 100, t, "Direct", "mobile", "/", 3, 30, False), (2, 101, t, None, "desktop", "/a", 1, None, True)]
    second = [(2, 101, t, None, "desktop", "/a", 1, None, True), (3, 100, t + dt.timedelta(days=1), "email_campaign ",
                                                                   "tablet", "/b", 2, 10, False)]
    spark.createDataFrame(first, SCHEMAS["web_sessions"]).write.parquet(os.path.join(src, "part1"))

    def stream():
        return spark.readStream.schema(SCHEMAS["web_sessions"]).parquet(os.path.join(src, "*"))

    sink, ck = os.path.join(root, "sink"), os.path.join(root, "ck")
    for q in st.start_traffic_streams(stream(), sink, ck):
        q.awaitTermination()
    spark.createDataFrame(second, SCHEMAS["web_sessions"]).write.parquet(os.path.join(src, "part2"))
    for q in st.start_traffic_streams(stream(), sink, ck):
        q.awaitTermination()
    out = {r.date: r for r in st.final_traffic_table(spark, sink).collect()}
    day1, day2 = out[t.date()], out[t.date() + dt.timedelta(days=1)]
    assert (day1.total_sessions, day1.total_unique_visitors, day1.traffic_sessions_direct) == (2, 2, 1)
    assert day1.avg_bounce_rate == 0.5 and day1.avg_session_duration_sec == 30.0
    assert (day2.total_sessions, day2.traffic_sessions_email_campaign) == (1, 1)


def test_streaming_sales_restart_and_late_versions(spark):
    from tidecast.streaming import sales as ss

    feed = _feed(spark)
    lines, products = _lines_products(spark)
    root = tempfile.mkdtemp(prefix="tidecast-sales-stream-")
    src_o, src_l = os.path.join(root, "orders_in"), os.path.join(root, "lines_in")
    early = feed.where(F.col("updated_at") < F.lit(T0 + dt.timedelta(days=3)))
    later = feed.where(F.col("updated_at") >= F.lit(T0 + dt.timedelta(days=3)))
    early.write.parquet(os.path.join(src_o, "p1"))
    lines.write.parquet(os.path.join(src_l, "p1"))
    data, ck = os.path.join(root, "data"), os.path.join(root, "ck")

    def run():
        o = spark.readStream.schema(SCHEMAS["shop_orders"]).parquet(os.path.join(src_o, "*"))
        ln = spark.readStream.schema(SCHEMAS["order_lines"]).parquet(os.path.join(src_l, "*"))
        for q in ss.start_sales_streams(o, ln, data, ck, 45):
            q.awaitTermination()

    run()
    later.write.parquet(os.path.join(src_o, "p2"))
    run()
    got = ss.landed_series(spark, data, products)
    on_time = feed.where(~F.coalesce(F.col("updated_at") > F.col("order_ts") + F.expr("INTERVAL 45 DAYS"), F.lit(False)))
    assert_same(got.toPandas(), daily_sales(valid_lines(on_time, lines, products)).toPandas())
    late = spark.read.parquet(os.path.join(data, "late_versions"))
    assert late.count() == 1 and late.head().order_id == 1


def test_ingest_writes_clean_and_quarantine_tables(spark, small_folder, tmp_path):
    from tidecast.plans.feeds import order_feed_ingest
    from tidecast.sources.tables import Tables

    out = str(tmp_path / "ingest")
    counts = {(r.table_name, r.reason): r.rows for r in order_feed_ingest(spark, small_folder, output=out).collect()}
    t = Tables(spark, small_folder)
    clean_o = spark.read.parquet(os.path.join(out, "shop_orders"))
    clean_l = spark.read.parquet(os.path.join(out, "order_lines"))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    rejected = {(r.table_name, r.reason): r["count"] for r in quarantine.groupBy("table_name", "reason").count().collect()}
    assert rejected == {k: v for k, v in counts.items() if k[1] != "repeated"}
    n_o = t.shop_orders.count() - counts.get(("shop_orders", "repeated"), 0)
    n_l = t.order_lines.count() - counts.get(("order_lines", "repeated"), 0)
    assert clean_o.count() + sum(v for k, v in rejected.items() if k[0] == "shop_orders") == n_o
    assert clean_l.count() + sum(v for k, v in rejected.items() if k[0] == "order_lines") == n_l
    assert clean_o.count() == clean_o.distinct().count()


def test_ledger_is_the_same_for_any_batches_order_and_restart(spark, tmp_path):
    # Each file is a batch; the later versions of orders come first, and some rows twice.
    folder = tmp_path / "tables"
    arriving = folder / "shop_orders.parquet"
    lines, products = _lines_products(spark)
    lines.write.parquet(str(folder / "order_lines.parquet"))
    products.write.parquet(str(folder / "products.parquet"))
    days = [batch for _, batch in _by_day(_feed(spark))]
    for part in (days[3:], days[1:4], days[:3]):
        for batch in part:
            batch.coalesce(1).write.mode("append").parquet(str(arriving))
        got = fd.sales_revision_ledger(spark, str(folder), str(tmp_path / "state"), files_per_trigger=1).toPandas()
        want = fd.sales_revision_ledger(spark, str(folder)).toPandas()
        assert_same(got, want)
    daily = got.groupby("date")[["Revenue", "COGS"]].sum()
    series = daily_sales(valid_lines(_feed(spark), lines, products)).toPandas().set_index("date")
    assert all(abs(daily.loc[d, t] - series.loc[d, t]) < 1e-6 for d in series.index for t in daily if d in daily.index)
    assert set(series.index[series.Revenue != 0]) <= set(daily.index)


def test_moves_follow_from_an_orders_latest_history(spark):
    # Made-up histories: a version that came late changes what the first batch said, and order 2 is cancelled.
    first, second = dt.date(2022, 3, 1), dt.date(2022, 3, 5)
    old, new = (T0, first, first), (T0 + dt.timedelta(days=4), second, second)
    histories = spark.createDataFrame(
        [(1, [new], 0), (1, [new, old], 1), (2, [(new[0], second, None), old], 1)], sl.HISTORIES)
    moves = sorted(tuple(r) for r in sl.moves_between_days(histories).collect())
    assert moves == [(1, first, first, 1), (1, second, first, -1), (1, second, second, 1), (2, first, first, 1), (2, second, first, -1)]


def test_the_ledgers_stream_needs_no_python_per_order(spark, small_folder):
    plan = sl.order_histories(Tables(spark, small_folder).shop_orders)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_more_orders_are_dealt_out_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(orders, "ROWS_PER_PART", 10)
    feed = spark.range(400).selectExpr("id % 200 AS order_id", "id AS line_no")
    parts = orders.distinct_lines(feed)
    assert parts.count() == 400 and parts.rdd.getNumPartitions() == 40
