"""Merging the order feed batch by batch, and the daily series kept current from it, with stops and restarts."""

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import assert_same
from tests.test_feeds import _feed, _lines_products
from tidecast.operators.orders import current_orders, valid_lines
from tidecast.operators.rollup import daily_sales
from tidecast.streaming import orders as so
from tidecast.streaming import refresh


def _dates(feed):
    return sorted(r[0] for r in feed.select(F.to_date("updated_at")).distinct().collect())


def test_series_equals_a_rebuild_after_a_stop_at_any_date(spark):
    feed = _feed(spark)
    lines, products = _lines_products(spark)
    dates = _dates(feed)
    for stop in dates:
        root = tempfile.mkdtemp(prefix="tidecast-refresh-")
        refresh.apply_waiting_dates(spark, root, feed, lines, products, until=stop)
        seen = feed.where(F.to_date("updated_at") <= F.lit(stop))
        assert_same(refresh.stored_series(spark, root).toPandas(), daily_sales(valid_lines(seen, lines, products)).toPandas())
        refresh.apply_waiting_dates(spark, root, feed, lines, products)
        refresh.apply_waiting_dates(spark, root, feed, lines, products)
        want = daily_sales(valid_lines(feed, lines, products)).toPandas()
        assert_same(refresh.stored_series(spark, root).toPandas(), want)
        log = spark.read.json(os.path.join(root, "commits")).collect()
        assert sorted(r["date"] for r in log) == [d.isoformat() for d in dates]


def test_a_run_without_log_entries_changes_nothing(spark):
    feed = _feed(spark)
    lines, products = _lines_products(spark)
    root = tempfile.mkdtemp(prefix="tidecast-refresh-")
    refresh.apply_waiting_dates(spark, root, feed, lines, products)
    want = refresh.stored_series(spark, root).toPandas()
    run = next(iter(refresh.committed_dates(spark, root).values()))
    spark.read.parquet(f"{root}/changes/{run}").write.parquet(f"{root}/changes/run-0")
    assert_same(refresh.stored_series(spark, root).toPandas(), want)


def test_upsert_resumes_compacts_and_matches_the_latest_versions(spark):
    feed = _feed(spark)
    root = tempfile.mkdtemp(prefix="tidecast-upsert-")
    want = current_orders(feed).toPandas()
    bounds = so.period_bounds(feed, "day")
    assert len(bounds) == len(_dates(feed))
    so.upsert_batches(spark, root, feed, bounds[:3], compact_after=2)
    assert_same(so.upsert_batches(spark, root, feed, bounds, compact_after=2).toPandas(), want)
    assert_same(so.upsert_batches(spark, root, feed, bounds, compact_after=2).toPandas(), want)
    kept = [name for name in os.listdir(root) if name.startswith("orders-")]
    assert len(kept) <= 4


def test_upsert_stopped_within_a_period_takes_up_the_rest_of_it(spark):
    feed = _feed(spark)
    root = tempfile.mkdtemp(prefix="tidecast-upsert-")
    arrived = feed.where(F.col("updated_at") < F.lit(_dates(feed)[1]))
    so.upsert_batches(spark, root, arrived, so.period_bounds(arrived, "year"))
    assert_same(so.upsert_batches(spark, root, feed, so.period_bounds(feed, "year")).toPandas(), current_orders(feed).toPandas())


def test_a_state_folder_may_have_a_name_like_a_run(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="tidecast-refresh-"), "run-abc123-state")
    refresh.apply_waiting_dates(spark, root, _feed(spark), *_lines_products(spark))
    assert not refresh.stored_series(spark, root).isEmpty()


def test_a_batch_reads_only_its_own_rows(spark, small_folder):
    feed = spark.read.parquet(f"{small_folder}/shop_orders.parquet")
    _, start, end = so.period_bounds(feed, "year")[2]
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        so.feed_between(feed, start, end).explain("formatted")
    pushed = next(line for line in text.getvalue().splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(updated_at" in pushed and "LessThan(updated_at" in pushed
