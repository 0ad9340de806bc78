"""Backtest scores and correlation ranks in edge cases, and how order lines are dealt out."""

import datetime as dt

from tidecast.operators import baseline as bl
from tidecast.operators import diagnostics as dg
from tidecast.operators.orders import distinct_lines
from tidecast.plans import diagnostics


def test_backtests_have_a_row_for_each_target_without_days_to_score(spark):
    days = [(dt.date(2019, 1, 1) + dt.timedelta(days=i), 10.0 + i, 5.0 + i) for i in range(5)]
    for rows in (days, []):
        daily = spark.createDataFrame(rows, "date date, Revenue double, COGS double")
        got = {tuple(r) for r in bl.seasonal_backtest(daily).collect()}
        assert got == {("Revenue", 0, 0, None), ("COGS", 0, 0, None)}
        got = {tuple(r) for r in bl.baseline_holdout(daily).collect()}
        assert got == {("Revenue", 0, None, None, None, None), ("COGS", 0, None, None, None, None)}


def test_correlations_that_differ_by_rounding_only_are_ranked_by_name(spark):
    corr = spark.createDataFrame(
        [("b", 0.5000000000000001, 0.1), ("a", 0.5, 0.2), ("c", -0.7, None)], "feature string, corr_revenue double, corr_cogs double")
    got = [(r.target, r["rank"], r.feature) for r in dg.top_correlated(corr).orderBy("target", "rank").collect()]
    assert got == [("COGS", 1, "a"), ("COGS", 2, "b"), ("Revenue", 1, "c"), ("Revenue", 2, "a"), ("Revenue", 3, "b")]


def test_lines_are_shuffled_once_for_repeats_and_sums_by_order(spark):
    lines = spark.createDataFrame([(1, 1, 2), (1, 1, 2), (1, 2, 5), (None, 1, 1)], "order_id long, line_no int, quantity int")
    sums = distinct_lines(lines).groupBy("order_id").sum("quantity")
    assert {tuple(r) for r in sums.collect()} == {(1, 7), (None, 1)}
    planned = distinct_lines(lines).groupBy("order_id").sum("quantity")._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange hashpartitioning") == 1


def test_correlations_are_written_and_read_back(spark, small_folder, tmp_path):
    path = str(tmp_path / "correlations")
    got = diagnostics.target_correlation(spark, small_folder, path)
    assert got.columns == ["feature", "corr_revenue", "corr_cogs"]
    assert got.count() == spark.read.option("header", True).csv(path).count() > 0
