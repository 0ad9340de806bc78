"""Stock as last counted and lags of the operational measures, on hand-made days."""

import datetime as dt

from tidecast import config
from tidecast.operators import features as fx
from tidecast.operators import metrics as m
from tidecast.plans import features, metrics, sales

D = [dt.date(2022, 1, 30) + dt.timedelta(days=i) for i in range(4)]


def test_stock_is_that_of_the_latest_snapshot(spark):
    dates = spark.createDataFrame([(d,) for d in D], "date date")
    counts = spark.createDataFrame([(D[1], 10), (D[3], None)], "snapshot_date date, total_stock_on_hand long")
    assert {tuple(r) for r in m.stock_as_of(dates, counts).collect()} == {(D[0], None), (D[1], 10), (D[2], 10), (D[3], None)}
    earlier = spark.createDataFrame([(dt.date(2021, 12, 31), 7)], "snapshot_date date, total_stock_on_hand long")
    assert {r[1] for r in m.stock_as_of(dates, earlier).collect()} == {7}


def test_lags_never_use_the_same_day(spark):
    rows = [(d, i) for i, d in enumerate(D)]
    got = fx.lagged(spark.createDataFrame(rows, "date date, x int"), ["x"], (1, 2)).orderBy("date").collect()
    assert [tuple(r)[1:] for r in got] == [(None, None), (0, None), (1, 0), (2, 1)]


def test_all_measures_are_lagged_and_no_stock_is_invented(spark, small_folder):
    lags = features.operational_history_lags(spark, small_folder)
    assert lags.columns == ["date", *(f"{c}_lag_{n}d" for c in config.OPERATIONAL_COLUMNS for n in (1, 7))]
    table = metrics.daily_feature_table(spark, small_folder)
    assert lags.count() == table.count() == sales.series_d(spark, small_folder).count()
    stocked = table.where("total_stock_on_hand > 0").count()
    assert stocked > 0.9 * table.count()
