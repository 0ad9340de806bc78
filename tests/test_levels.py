"""Breaks, forecast ranges, feature clusters and CSV tables against plain Python."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from tidecast import config
from tidecast.operators.breaks import break_months
from tidecast.operators.clusters import feature_clusters
from tidecast.operators.reconcile import reconcile_parts
from tidecast.plans import csv_tables as ct
from tidecast.plans import features as pf
from tidecast.plans import levels as lv


def test_the_earliest_of_equal_breaks_and_series_without_one(spark):
    months = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(36)]
    values = {"step": [5.0] * 14 + [9.0] * 22, "flat": [3.0] * 36, "short": [1.0, 2.0] * 11, "zero": [0.0] * 12 + [4.0] * 12,
              "tie": [1.0] * 12 + [2.0] * 6 + [1.0] * 12}
    rows = [(k, m, v) for k, vs in values.items() for m, v in zip(months, vs)]
    found = {r.k: r for r in break_months(spark.createDataFrame(rows, "k string, month date, value double"), ["k"]).collect()}
    assert (found["step"].break_month, found["step"].change, found["step"].explained) == (months[14], pytest.approx(0.8), pytest.approx(1))
    assert found["flat"].break_month is None and found["short"].break_month is None and found["short"].months == 22
    assert found["zero"].break_month == months[12] and found["zero"].change is None
    assert found["tie"].break_month == months[12]


def _baseline(days, issue, date, target):
    """The seasonal baseline of one series by its definition, fitted up to the end of ``issue``."""
    known = {d: v[target] for d, v in days.items() if d.year <= issue}
    totals, by_year = {}, {}
    for d, v in known.items():
        by_year.setdefault(d.year, []).append(v)
    totals = {y: sum(v) for y, v in by_year.items()}
    changes = [totals[y] / totals[y - 1] for y in totals if 2014 <= y <= issue and totals.get(y - 1)]
    growth = math.prod(changes) ** (1 / len(changes)) if changes else 1.0
    norms = [v / (totals[d.year] / len(by_year[d.year])) for d, v in known.items() if (d.month, d.day) == (date.month, date.day) and totals[d.year]]
    return totals.get(issue, 0) / 365 * growth ** (date.year - issue) * (sum(norms) / len(norms) if norms else 1.0)


def test_forecast_ranges_follow_their_definition(spark, small_folder, tmp_path):
    out = lv.forecast_intervals(spark, small_folder, str(tmp_path / "run")).toPandas()
    series = {}
    for r in lv.sales_levels(spark, small_folder).collect():
        series.setdefault((r.level, r.category), {})[r.date] = r
    assert len(out) == len(series) * 2 * (730 + 548)
    rng = random.Random(1)
    for row in rng.sample(list(out.itertuples()), 6):
        days = series[row.level, row.category]
        assert row.forecast == pytest.approx(_baseline(days, row.issue, row.date, row.target))
        ahead, ratios = row.date.year - row.issue, []
        for issue in range(2013, row.issue - ahead + 1):
            for d, v in days.items():
                if d.year == issue + ahead:
                    forecast = _baseline(days, issue, d, row.target)
                    ratios += [v[row.target] / forecast] if forecast else []
        assert [row.lower, row.upper] == pytest.approx(list(row.forecast * np.quantile(ratios, [0.1, 0.9])))
    shares = spark.read.parquet(str(tmp_path / "run" / "coverage")).toPandas()
    held = out[(out.issue == 2020) & out.actual.notna() & (out.level == "shop") & (out.target == "COGS")]
    share = shares[(shares.level == "shop") & (shares.target == "COGS")].share_within.iloc[0]
    assert share == pytest.approx(((held.actual >= held.lower) & (held.actual <= held.upper)).mean())


def test_clusters_join_chains_and_leave_constants_alone(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=400)
    b = a + rng.normal(size=400) * 0.25
    c = b + rng.normal(size=400) * 0.25
    other = rng.normal(size=400)
    data = {"a": a, "b": 1e9 + b, "c": -c, "d.e": other, "same": np.full(400, 0.1), "Revenue": -c * 3 + 1}
    assert abs(np.corrcoef(a, c)[0, 1]) < 0.95 < min(np.corrcoef(a, b)[0, 1], np.corrcoef(b, c)[0, 1])
    table = spark.createDataFrame([tuple(map(float, r)) for r in zip(*data.values())], ", ".join(f"`{k}` double" for k in data))
    found = {r.feature: r for r in feature_clusters(table, ["a", "b", "c", "d.e", "same"]).collect()}
    assert {f for f, r in found.items() if r.representative == "c"} == {"a", "b", "c"} and found["a"].members == 3
    assert [f for f, r in found.items() if r.keep] == ["c", "d.e", "same"] and found["same"].corr_revenue is None
    assert found["c"].corr_revenue == pytest.approx(1)


def _csv(path, names, rows):
    path.mkdir()
    for part in range(2):
        lines = [",".join(names)] + [",".join("" if r[n] is None else str(r[n]) for n in names) for r in rows[part::2]]
        (path / f"{part}.csv").write_text("\n".join(lines) + "\n")
    return str(path)


def test_a_csv_table_keeps_its_features_in_any_order_and_with_more_columns(spark, tmp_path):
    rng = random.Random(4)
    days = [dt.date(2019, 12, 1) + dt.timedelta(i) for i in range(420)]
    rows = [{"date": d, "Revenue": rng.randint(0, 99), "COGS": rng.randint(0, 50) or None, "total_sessions": rng.choice([None, 5, 7]),
             "price.index": rng.random(), "year": -1} for d in days]
    plain = _csv(tmp_path / "plain", ["date", "Revenue", "COGS", "total_sessions"], rows)
    mixed = _csv(tmp_path / "mixed", ["price.index", "COGS", "total_sessions", "year", "date", "Revenue"], rng.sample(rows, len(rows)))
    a = {(r.date, r.feature): r.value for r in ct.csv_features(spark, plain, str(tmp_path / "out")).collect()}
    b = {(r.date, r.feature): r.value for r in ct.csv_features(spark, mixed).collect()}
    assert len(a) == 420 * (3 + 13 + 14 + 14 + 14 + 2) and None not in a.values()
    assert a == {k: v for k, v in b.items() if k[1] != "price.index"} and len(b) == len(a) + 420
    assert a[days[9], "total_sessions_lag_7d"] == (rows[2]["total_sessions"] or 0) and a[days[400], "revenue_lag_365d"] == rows[35]["Revenue"]
    assert (tmp_path / "out").exists()
    with pytest.raises(ValueError, match="COGS"):
        ct.csv_features(spark, _csv(tmp_path / "less", ["date", "Revenue"], rows))


def test_the_csv_table_of_the_shop_equals_its_own_features(spark, small_folder, tmp_path):
    daily = pf.series_d(spark, small_folder)
    daily.write.option("header", True).csv(str(tmp_path / "daily"))
    got = {(r.date, r.feature): r.value for r in ct.csv_features(spark, str(tmp_path / "daily")).collect()}
    expected = pf.engineered_features(spark, small_folder).where("feature not rlike '^(order_count|total_)'").collect()
    assert len(got) == len(expected) and set(config.CALENDAR_COLUMNS) <= {f for _, f in got}
    for r in expected:
        assert got[r.date, r.feature] == pytest.approx(r.value, rel=1e-9, abs=1e-6), r


def test_parts_add_up_to_the_whole(spark):
    whole = spark.createDataFrame([(1, 10.0, 3.0), (2, 9.0, 0.0), (3, 7.0, 4.0)], "date int, Revenue double, COGS double")
    parts = spark.createDataFrame([(1, "a", 1.0, 1.0), (1, "b", 4.0, 2.0), (2, "a", 0.0, 5.0), (2, "b", 0.0, 5.0)],
                                  "date int, category string, Revenue double, COGS double")
    found = {(r.date, r.category): (r.base_revenue, r.Revenue, r.COGS) for r in reconcile_parts(whole, parts, ["category"]).collect()}
    assert found == {(1, "a"): (1.0, 2.0, 1.0), (1, "b"): (4.0, 8.0, 2.0), (2, "a"): (0.0, 4.5, 0.0), (2, "b"): (0.0, 4.5, 0.0)}
