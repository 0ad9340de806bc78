"""Hand-made cases: warm-up rows, zero divisors, ties, leap days, gaps and rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.columns import inverse_target, round2, safe_corr
from tidecast.operators import baseline as bl
from tidecast.operators import diagnostics as dg
from tidecast.operators import features as fx
from tidecast.operators.calendar import calendar_columns, horizon_dates
from tidecast.operators.interpolate import interpolate_linear
from tidecast.operators.ranking import average_rank_desc


def _series(spark, values, start=dt.date(2020, 1, 1), col="Revenue"):
    rows = [(start + dt.timedelta(days=i), float(v), float(v) * 0.5) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "date date, Revenue double, COGS double")


def test_window_features_before_filling(spark):
    d = _series(spark, [10, 20, 0, 0, 0, 30])
    out = d.select(
        "date", F.lag("Revenue", 1).over(fx._window([])).alias("lag1"),
        *fx.rolling_target_columns(windows=(3,), targets=("Revenue",)),
    ).orderBy("date").collect()
    lag = [r.lag1 for r in out]
    rmean = [r.revenue_rmean_3d for r in out]
    rstd = [r.revenue_rstd_3d for r in out]
    exp = [r.revenue_exp_mean for r in out]
    assert lag == [None, 10, 20, 0, 0, 0]
    assert rmean[0] is None and rmean[1:] == pytest.approx([10, 15, 10, 6.666667, 0], abs=1e-6)
    assert rstd[:2] == [None, None] and rstd[2:] == pytest.approx([7.071068, 10, 11.547005, 0], abs=1e-6)
    assert exp[0] is None and exp[1:] == pytest.approx([10, 15, 10, 7.5, 6], abs=1e-6)


def test_deviation_ratio_zero_divisor(spark):
    d = _series(spark, [10, 20, 0, 0, 0, 30])
    lag = F.lag("Revenue", 1).over(fx._window([]))
    rm = F.avg("Revenue").over(fx._window([]).rowsBetween(-3, -1))
    out = d.select("date", F.try_divide(lag, rm).alias("dev")).orderBy("date").collect()
    assert out[0].dev is None and out[5].dev is None
    assert [r.dev for r in out[1:5]] == pytest.approx([1, 1.333333, 0, 0], abs=1e-6)


def test_calendar_examples(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2024, 2, 29),)], "date date")
    r = {row.date: row for row in df.select("date", *calendar_columns("date", 2012)).collect()}
    a, b = r[dt.date(2023, 1, 1)], r[dt.date(2024, 2, 29)]
    assert (a.day_of_week, a.week_of_year, a.is_weekend, a.dow_x_month, a.year_trend, a.trend_sq) == (6, 52, 1, 73, 11, 121)
    assert (b.day_of_week, b.day_of_year, b.week_of_year, b.dow_x_month) == (3, 60, 9, 38)


def test_inverse_target(spark):
    df = spark.createDataFrame([(25.0,), (-1.0,), (None,)], "z double")
    got = [r.y for r in df.select(inverse_target("z").alias("y")).collect()]
    assert got[0] == pytest.approx(485165194.41, rel=1e-9)
    assert got[1] == 0.0 and got[2] is None


def test_horizon_has_548_days_with_leap_day(spark):
    h = horizon_dates()
    assert h.count() == 548
    assert h.where(F.col("date") == F.lit(dt.date(2024, 2, 29))).count() == 1


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "x double")
    assert [r.y for r in df.select(round2("x").alias("y")).collect()] == [0.12, 1.01, 2.68]


def test_recency_weights(spark):
    df = spark.createDataFrame([(2012,), (2021,), (2022,)], "year int")
    got = [r.w for r in df.select(fx.recency_weight(F.col("year"), F.lit(2022)).alias("w")).collect()]
    assert got == pytest.approx([0.223130, 0.860708, 1.0], abs=1e-6)


def test_growth_from_annual_totals(spark):
    rows = []
    for year, total in ((2013, 100.0), (2014, 110.0), (2015, 99.0)):
        rows.append((dt.date(year, 6, 1), total, total))
    annual = bl.annual_totals(spark.createDataFrame(rows, "date date, Revenue double, COGS double"), [], 2013, 2015)
    changes = {r.year: r.revenue_change for r in annual.collect()}
    assert changes[2013] is None and changes[2014] == pytest.approx(0.1) and changes[2015] == pytest.approx(-0.1)
    growth = {r.target: r.growth for r in bl.annual_growth(annual).collect()}
    assert growth["Revenue"] == pytest.approx(0.994987, abs=1e-6)


def test_interpolation(spark):
    vals = [None, 10.0, None, None, 40.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "pos int, v double")
    out = interpolate_linear(df, "v", "pos", out="f").orderBy("pos").collect()
    assert [r.f for r in out] == pytest.approx([10, 10, 20, 30, 40, 40])
    empty = spark.createDataFrame([(0, None), (1, None)], "pos int, v double")
    assert [r.f for r in interpolate_linear(empty, "v", "pos", out="f").collect()] == [None, None]


def test_average_rank_ties(spark):
    scores = [9, 5, 5, 1, 0, 0, 0]
    df = spark.createDataFrame([(f"f{i}", float(s)) for i, s in enumerate(scores)], "feature string, s double")
    got = {r.feature: r.rank for r in average_rank_desc(df, "s").collect()}
    assert [got[f"f{i}"] for i in range(7)] == [1, 2, 2, 4, 6, 6, 6]


def test_rank_of_many_zeros(spark):
    rows = [(f"p{i}", float(100 - i)) for i in range(66)] + [(f"z{i}", 0.0) for i in range(63)]
    df = spark.createDataFrame(rows, "feature string, s double")
    zeros = {r.rank for r in average_rank_desc(df, "s").collect() if r.feature.startswith("z")}
    assert zeros == {98}


def test_time_series_folds(spark):
    d = _series(spark, list(range(14)))
    folds = fx.time_series_folds(d, 3).collect()
    start = dt.date(2020, 1, 1)

    def pos(r):
        return (r.date - start).days

    for fold, lo in ((0, 5), (1, 8), (2, 11)):
        val = sorted(pos(r) for r in folds if r.fold == fold and r.role == "validation")
        train = sorted(pos(r) for r in folds if r.fold == fold and r.role == "train")
        assert val == [lo, lo + 1, lo + 2]
        assert train == list(range(lo))


def test_metrics(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (300.0, 330.0)], "actual double, pred double")
    r = df.agg(*bl.regression_metric_columns(), bl.mape_column("actual", "pred").alias("mape")).head()
    assert r.rmse == pytest.approx(19.148542, abs=1e-6)
    assert r.mae == pytest.approx(16.666667, abs=1e-6)
    assert r.r2 == pytest.approx(0.945, abs=1e-9)
    assert r.mape == pytest.approx(8.333333, abs=1e-6)


def test_missing_leap_day_index_is_one(spark):
    hist = _series(spark, [5, 10, 15, 20] * 100, start=dt.date(2021, 1, 1))
    hist = hist.where(F.year("date") <= 2022)
    params, index = bl.fit_seasonal(hist.withColumn("_series", F.lit(0)), ["_series"], 2021, 2022, 2022)
    dates = spark.createDataFrame([(0, dt.date(2024, 2, 29))], "_series int, date date")
    pred = bl.seasonal_predict(dates, params, index, ["_series"], 2022).head()
    level = params.head()
    assert pred.Revenue == pytest.approx(level.revenue_level * level.revenue_growth ** 2)


def test_constant_feature_correlation_is_null(spark):
    rows = [(dt.date(2020, 1, i + 1), float(i), float(i) * 2, 3.0) for i in range(10)]
    e = spark.createDataFrame(rows, "date date, Revenue double, COGS double, constant double")
    r = dg.target_correlation(e).head()
    assert r.corr_revenue is None and r.corr_cogs is None
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert single.agg(safe_corr("x", "y").alias("c")).head().c is None


def test_zero_period_split_counts_null_outside(spark):
    rows = [(dt.date(2020, 1, 1), 1.0, 1.0, 0.0), (dt.date(2020, 1, 2), 2.0, 1.0, None), (dt.date(2020, 1, 3), 3.0, 1.0, 5.0)]
    e = spark.createDataFrame(rows, "date date, Revenue double, COGS double, order_count_lag_1d double")
    got = {r.segment: r.rows for r in dg.zero_period_split(e).collect()}
    assert got == {"zero": 1, "nonzero": 2}


def test_select_features_rules():
    cols = ["date", "year", "Revenue", "COGS", "month", "avg_unit_price", "orders_status_paid", "qty_segment_Trendy",
            "max_discount_value", "revenue_lag_1d", "Orders_status_x"]
    assert fx.select_features(cols) == ["month", "revenue_lag_1d", "Orders_status_x"]


def test_schema_types_of_daily_table(spark, small_folder):
    from tidecast.plans.sales import daily_sales_rollup

    s = daily_sales_rollup(spark, small_folder).schema
    assert [(f.name, f.dataType) for f in s.fields] == [
        ("date", T.DateType()), ("Revenue", T.DoubleType()), ("COGS", T.DoubleType())
    ]


def test_period_filter_and_head_tail(spark):
    from tidecast.operators.filters import period_filter
    from tidecast.operators.ranking import head_tail

    d = _series(spark, list(range(800)), start=dt.date(2020, 12, 1))
    assert period_filter(d, year=2021).count() == 365
    assert period_filter(d, years=[2020, 2022]).count() == 31 + 365
    assert period_filter(d, between=(2021, 2022)).count() == 365 + 365
    assert [r.Revenue for r in head_tail(d, 3).collect()] == [0.0, 1.0, 2.0]
    assert [r.Revenue for r in head_tail(d, 2, first=False).collect()] == [799.0, 798.0]


def test_csv_round_trip(spark, tmp_path):
    from tidecast.sources.files import read_csv, write_csv

    df = spark.createDataFrame(
        [(dt.date(2023, 1, 1), 1.5, None), (dt.date(2023, 1, 2), float("nan"), 2.0)], "date date, a double, b double"
    )
    path = str(tmp_path / "t")
    write_csv(df, path, single_file=True)
    back = read_csv(spark, path, "date string, a double, b double", date_col="date").orderBy("date").collect()
    assert back[0].date == dt.date(2023, 1, 1) and back[0].a == 1.5 and back[0].b is None
    assert back[1].a is None and back[1].b == 2.0


def test_same_day_drop_option():
    cols = ["revenue_lag_1d", "order_count", "total_payment_value", "order_count_lag_1d"]
    assert fx.select_features(cols) == cols
    assert fx.select_features(cols, same_day="drop") == ["revenue_lag_1d", "order_count_lag_1d"]
