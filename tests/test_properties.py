"""Laws of the jobs: no look-ahead, order and partitioning independence, keyed runs."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import assert_same
from tidecast.operators import baseline as bl
from tidecast.operators import features as fx
from tidecast.plans import features as pf
from tidecast.plans import sales as sl


def test_today_target_never_changes_today_history(spark, small_folder):
    d = sl.series_d(spark, small_folder).cache()
    day = d.orderBy("date").collect()[400].date
    bumped = d.withColumn("Revenue", F.when(F.col("date") == F.lit(day), F.col("Revenue") + 12345.0).otherwise(F.col("Revenue")))
    cols = [c for c in fx.history_features(d, fill_zero=False).columns if c not in ("date", "Revenue", "COGS")]
    a = fx.history_features(d, fill_zero=False).where(F.col("date") == F.lit(day)).select(cols).toPandas()
    b = fx.history_features(bumped, fill_zero=False).where(F.col("date") == F.lit(day)).select(cols).toPandas()
    assert_same(a, b)


def test_features_do_not_depend_on_row_order(spark, small_folder):
    d = sl.series_d(spark, small_folder)
    shuffled = d.repartition(7).orderBy(F.rand(3))
    assert_same(fx.history_features(d).toPandas(), fx.history_features(shuffled).toPandas())


def test_first_row_has_null_lags(spark, small_folder):
    first = pf.target_lag_features(spark, small_folder).orderBy("date").head()
    assert all(first[c] is None for c in first.asDict() if c != "date")


def test_keyed_forecast_equals_separate_runs(spark, small_folder):
    keyed = sl.category_seasonal_forecast(spark, small_folder)
    daily = sl.category_daily_sales(spark, small_folder)
    for cat in [r.category for r in daily.select("category").distinct().collect()]:
        alone = bl.seasonal_forecast(daily.where(F.col("category") == cat).drop("category"))
        mine = keyed.where(F.col("category") == cat).drop("category")
        assert_same(mine.toPandas(), alone.toPandas())


def test_category_sales_sum_to_series_d(spark, small_folder):
    cats = sl.category_daily_sales(spark, small_folder).groupBy("date").agg(F.sum("Revenue").alias("r"))
    d = sl.series_d(spark, small_folder)
    j = d.join(cats, "date", "left").select(F.abs(F.col("Revenue") - F.coalesce("r", F.lit(0.0))).alias("gap"))
    assert j.agg(F.max("gap")).head()[0] < 1e-6


def test_training_dates_precede_validation(spark, small_folder):
    folds = pf.time_series_folds(spark, small_folder)
    bounds = folds.groupBy("fold").agg(
        F.max(F.when(F.col("role") == "train", F.col("date"))).alias("last_train"),
        F.min(F.when(F.col("role") == "validation", F.col("date"))).alias("first_valid"),
    ).collect()
    assert len(bounds) == 5 and all(r.last_train < r.first_valid for r in bounds)


def test_engineered_table_has_no_nulls(spark, small_folder):
    e = pf.engineered_features(spark, small_folder)
    assert e.where(F.col("value").isNull()).count() == 0
    assert e.select("feature").distinct().count() == 73


def test_future_features_never_null_and_true_calendar(spark, small_folder):
    f = pf.future_features(spark, small_folder)
    assert f.where(F.col("value").isNull()).count() == 0
    assert f.select("date").distinct().count() == 548
    leap = f.where((F.col("date") == F.lit(dt.date(2024, 2, 29))) & (F.col("feature") == "day_of_month")).head()
    assert leap.value == 29.0


def test_approximate_visitors_within_five_percent(spark, small_folder):
    from tidecast.plans.metrics import approx_daily_unique_visitors, daily_traffic_metrics
    from tidecast.sources.tables import Tables

    est = approx_daily_unique_visitors(spark, small_folder)
    exact = Tables(spark, small_folder).web_sessions.groupBy(F.to_date("started_at").alias("date")).agg(
        F.count_distinct("visitor_id").alias("n"), F.count("*").alias("rows"))
    j = est.join(exact, "date")
    assert j.where(F.abs(F.col("unique_visitors_est") - F.col("n")) > 0.05 * F.col("n")).count() == 0
    assert j.where(F.col("sessions") != F.col("rows")).count() == 0
    assert est.count() == daily_traffic_metrics(spark, small_folder).count()


def test_order_value_quantiles_are_ranked_values(spark, small_folder):
    from tidecast.plans.metrics import approx_order_value_quantiles

    q = approx_order_value_quantiles(spark, small_folder).collect()
    assert q and all(r.p50 <= r.p90 <= r.p99 for r in q)


def test_manual_prune_renumbers(spark, small_folder):
    rows = pf.manual_prune(spark, small_folder).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    assert "is_weekend" not in {r.feature for r in rows}


def test_weak_filter_keeps_undefined(spark, small_folder):
    rows = pf.weak_feature_filter(spark, small_folder).collect()
    assert len(rows) == pf.feature_selection(spark, small_folder).count()
    for r in rows:
        if r.max_abs_corr is None:
            assert r.keep
        else:
            assert r.keep == (r.max_abs_corr >= 0.05)


def test_category_holdout_equals_separate_runs(spark, small_folder):
    keyed = sl.category_baseline_holdout_accuracy(spark, small_folder)
    daily = sl.category_daily_sales(spark, small_folder)
    cat = daily.select("category").orderBy("category").head().category
    alone = bl.baseline_holdout(daily.where(F.col("category") == cat).drop("category"))
    assert_same(keyed.where(F.col("category") == cat).drop("category").toPandas(), alone.toPandas())


def test_order_value_quantiles_rank_error(spark, small_folder):
    import math

    from tidecast.operators.orders import current_orders
    from tidecast.plans.metrics import approx_order_value_quantiles
    from tidecast.sources.tables import Tables

    cur = current_orders(Tables(spark, small_folder).shop_orders).where(
        F.col("order_ts").isNotNull() & F.col("payment_value").isNotNull() & (F.col("order_status") != "cancelled")
    ).select(F.trunc(F.to_date("order_ts"), "month").alias("month"), "payment_value").toPandas()
    got = approx_order_value_quantiles(spark, small_folder).toPandas()
    for _, r in got.iterrows():
        values = sorted(cur[cur.month == r.month].payment_value)
        n = len(values)
        assert n == r.orders
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_written_tables_round_trip(spark, small_folder, tmp_path):
    from tidecast.sources.files import read_csv

    d = sl.daily_sales_rollup(spark, small_folder, output=str(tmp_path / "d"))
    assert_same(spark.read.parquet(str(tmp_path / "d")).toPandas(), d.toPandas())
    c = sl.category_daily_sales(spark, small_folder, output=str(tmp_path / "c"))
    back = spark.read.parquet(str(tmp_path / "c")).select(*c.columns)
    assert_same(back.toPandas(), c.toPandas())
    f = sl.seasonal_forecast(spark, small_folder, output=str(tmp_path / "f"))
    csv = read_csv(spark, str(tmp_path / "f"), "Date string, Revenue double, COGS double")
    assert_same(csv.toPandas(), f.toPandas())
    header = open(next((tmp_path / "f").glob("part-*.csv"))).readline().strip()
    assert header == "Date,Revenue,COGS"
    pf.engineered_features(spark, small_folder, output=str(tmp_path / "e"))
    assert len(spark.read.parquet(str(tmp_path / "e")).columns) == 74
