"""Forests and their explanations on a planted series with a strong signal."""

import datetime as dt
import itertools
import math
import os
import shutil
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.operators import explain as ex
from tidecast.operators import features as fx
from tidecast.operators import forest as fo
from tidecast.operators import stopping as sp
from tidecast.operators import trees as tr
from tidecast.plans import forests as pf


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up series for the test: growth, a yearly wave and a weekend lift, plus hashed noise.
    rows = []
    start = dt.date(2019, 1, 1)
    for series, level in (("a", 1000.0), ("b", 400.0)):
        for i in range(4 * 365):
            d = start + dt.timedelta(days=i)
            years = i / 365.0
            rev = level * 1.1 ** years * (1 + 0.3 * math.sin(2 * math.pi * d.timetuple().tm_yday / 365)) * (
                1.4 if d.weekday() >= 5 else 1.0)
            h = (zlib.crc32(f"{series}-{i}".encode()) % 1000) / 1000.0
            rows.append((series, d, rev, 0.8 * rev, int(h * 50), h, 7.0))
    df = spark.createDataFrame(rows, "series string, date date, Revenue double, COGS double, order_count long, "
                                     "noise double, constant double")
    hist = fx.history_features(df.select("series", "date", "Revenue", "COGS"), None, keys=["series"])
    hist = hist.join(df.select("series", "date", "noise", "constant"), ["series", "date"])
    feats = fx.select_features([c for c in hist.columns if c not in ("date", "series")])
    return pf.TrainingTable(pf.with_weights(hist, ["series"]).cache(), feats, ["series"])


def test_forest_beats_training_mean(planted):
    frame = planted.frame("Revenue")
    cut = dt.date(2022, 1, 1)
    train, test = frame.where(F.col("date") < cut), frame.where(F.col("date") >= cut)
    mean = train.agg(F.avg("actual")).head()[0]
    base = test.agg(F.sqrt(F.avg((F.col("actual") - F.lit(mean)) ** 2))).head()[0]
    assert fo.score(fo.fit(train, fo.ForestParams(), 100), test, floor_zero=True)["rmse"] < base / 2


def test_rows_without_a_label_do_not_train(spark):
    rows = [(dt.date(2020, 1, d), float(d), 1.0, -1.0 if d % 2 else 10.0) for d in range(1, 29)]
    table = spark.createDataFrame(rows, "date date, x double, weight double, Revenue double")
    frame = fo.assemble(table, ["x"], "Revenue")
    z = fo.fit(frame, fo.ForestParams(min_child_weight=3), 5).transform(frame).select("z").collect()
    assert [r.z for r in z] == pytest.approx([math.log(11.0)] * 28)


@pytest.fixture(scope="module")
def explained(spark, planted, tmp_path_factory):
    params = fo.ForestParams(max_depth=4, min_child_weight=3)
    models = pf.train_final(planted, params, pf.ForestSettings(trees=8))
    values, ranking = pf.explain(planted, models, str(tmp_path_factory.mktemp("explained")))
    return models, values.cache(), ranking.toPandas()


def test_importance_laws(planted, explained):
    models, _, ranking = explained
    for target, stem in (("Revenue", "revenue"), ("COGS", "cogs")):
        mine = ranking[ranking.target == stem].set_index("feature")
        assert sorted(mine.index) == sorted(planted.features)
        assert mine.weight.sum() == sum(t.numNodes // 2 for t in models[target].trees)
        assert tuple(mine.loc["constant", ["weight", "gain", "cover", "mean_abs_shap"]]) == (0, 0, 0, 0)
        assert (mine[["gain", "cover", "mean_abs_shap"]] >= 0).all(axis=None)
        assert list(mine.gain_rank) == list(np.floor(mine.gain.rank(ascending=False)).astype(int))


def test_contributions_add_up_to_the_prediction(planted, explained):
    models, values, _ = explained
    sums = values.groupBy("target", "series", "date").agg(
        F.sum("contribution").alias("s"), F.first("base_value").alias("b"), F.first("prediction").alias("p"), F.count("*").alias("n"))
    worst = sums.agg(F.max(F.abs(F.expr("s + b - p")) / F.abs("p")), F.count("*"), F.min("n")).head()
    assert worst[0] < 1e-6
    assert worst[1] == 2 * planted.table.count() and worst[2] == len(planted.features)
    assert values.groupBy("target").agg(F.countDistinct("base_value").alias("n")).where("n <> 1").isEmpty()
    assert values.where("feature = 'constant' and contribution <> 0").isEmpty()


def test_tree_shap_equals_brute_force():
    rng = np.random.default_rng(7)
    nodes = []

    def build(depth, cover):
        i = len(nodes)
        nodes.append(None)
        if depth == 0:
            nodes[i] = (-1, -1, -1, 0.0, float(rng.normal()), cover)
            return i
        f, t, frac = int(rng.integers(0, 3)), float(rng.normal()), float(rng.uniform(0.2, 0.8))
        nodes[i] = [None, None, f, t, 0.0, cover]
        nodes[i][0] = build(depth - 1, cover * frac)
        nodes[i][1] = build(depth - 1, cover * (1 - frac))
        return i

    build(3, 50.0)
    arr = np.array([list(n) for n in nodes], dtype=float)
    tree = {"left": arr[:, 0].astype(int), "right": arr[:, 1].astype(int),
            "feature_index": arr[:, 2].astype(int), "threshold": arr[:, 3], "value": arr[:, 4], "cover": arr[:, 5]}

    def cond(x, s, j=0):
        left, right, f, t, v, _ = nodes[j]
        if left < 0:
            return v
        if f in s:
            return cond(x, s, left if x[f] <= t else right)
        return (nodes[left][5] * cond(x, s, left) + nodes[right][5] * cond(x, s, right)) / nodes[j][5]

    x = rng.normal(size=(5, 3))
    fast = ex.tree_shap(tree, x)
    for r in range(5):
        for i in range(3):
            others = [k for k in range(3) if k != i]
            exact = 0.0
            for size in range(3):
                for s in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(3 - size - 1) / math.factorial(3)
                    exact += w * (cond(x[r], set(s) | {i}) - cond(x[r], set(s)))
            assert fast[r, i] == pytest.approx(exact, abs=1e-12)


def test_seeded_candidates_in_range():
    a = fo.draw_candidates(30, 42)
    assert a == fo.draw_candidates(30, 42) and len(a) == 30
    for c in a:
        assert 4 <= c.max_depth <= 10 and 0.6 <= c.subsample <= 0.95
        assert 0.4 <= c.feature_fraction <= 0.9 and 3 <= c.min_child_weight <= 30


def test_search_marks_one_best_trial_and_follows_the_data(planted):
    settings = pf.ForestSettings(trials=3, trees=5)
    first = pf.searched(planted, settings).orderBy("trial").collect()
    assert [r.trial for r in first] == [0, 1, 2] and all(r.trees == 5 for r in first)
    assert [r.trial for r in first if r.is_best] == [min(first, key=lambda r: (r.score, r.trial)).trial]
    assert pf.search(planted, settings).orderBy("trial").collect() == first
    doubled = pf.TrainingTable(planted.table.withColumn("Revenue", F.col("Revenue") * 2), planted.features, planted.keys)
    assert [r.score for r in pf.searched(doubled, settings).orderBy("trial").collect()] != [r.score for r in first]


def test_table_too_short_for_folds(spark):
    rows = [(dt.date(2020, 1, 1), 1.0, 1.0, 5.0, 4.0)]
    data = pf.TrainingTable(spark.createDataFrame(rows, "date date, x double, weight double, Revenue double, COGS double"), ["x"])
    trials = pf.search(data, pf.ForestSettings(trials=2)).orderBy("trial").collect()
    assert [(r.score, r.is_best) for r in trials] == [(None, True), (None, False)]
    assert pf.backtest(data, fo.ForestParams()).isEmpty()


def test_whole_job_writes_its_files_and_follows_the_folder(spark, small_folder, tmp_path):
    quick = pf.ForestSettings(trials=1, trees=5)
    folder = tmp_path / "tables"
    folder.mkdir()
    for file in os.listdir(small_folder):
        # Contents alone: the source may be read-only.
        shutil.copyfile(os.path.join(small_folder, file), folder / file)
    folder = str(folder)
    first = pf.forest_forecast(spark, folder, quick, str(tmp_path / "run")).orderBy("Date").collect()
    assert len(first) == 548 and first[0].Date == "2023-01-01" and first[-1].Date == "2024-07-01"
    assert all(math.isfinite(v) and v >= 0 for r in first for v in (r.Revenue, r.COGS))
    for name in ("engineered_features", "search", "backtest", "models/revenue", "models/cogs", "feature_importance_revenue",
                 "shapley_importance_cogs", "feature_ranking_revenue", "forecast", "forecast_summary"):
        assert (tmp_path / "run" / name).exists(), name
    duckdb.sql(f"COPY (SELECT * REPLACE ((quantity * 3)::INTEGER AS quantity) FROM '{small_folder}/order_lines.parquet') "
               f"TO '{folder}/order_lines.parquet' (FORMAT parquet)")
    again = pf.forest_forecast(spark, folder, quick, str(tmp_path / "again")).orderBy("Date").collect()
    assert sum(r.Revenue for r in again) > 2 * sum(r.Revenue for r in first)


def test_best_forecast_of_each_category(spark, small_folder, tmp_path):
    from tests.helpers import assert_same
    from tidecast.plans.sales import category_seasonal_forecast

    out = pf.category_best_forecast(spark, small_folder, pf.ForestSettings(trees=5), output=str(tmp_path)).toPandas()
    errors = spark.read.parquet(str(tmp_path / "holdout_errors")).toPandas().set_index(["category", "target"])
    seasonal = category_seasonal_forecast(spark, small_folder).toPandas()
    assert (out.groupby("category").size() == 548).all()
    for target in ("Revenue", "COGS"):
        method = out.groupby("category")[f"{target.lower()}_method"].agg(set)
        for category, used in method.items():
            e = errors.loc[(category, target)]
            assert used == {"forest" if e.forest_rmse < e.seasonal_rmse else "seasonal"}
        kept = out[out[f"{target.lower()}_method"] == "seasonal"][["category", "date", target]]
        assert_same(kept, seasonal.merge(kept[["category"]].drop_duplicates())[["category", "date", target]])
        assert np.isfinite(out[target]).all() and (out[target] >= 0).all()


def test_growing_stops_after_trees_that_bring_nothing():
    assert sp.stopping_point([5, 4, 4, 3, 3, 3], patience=2, most=10) == (4, 6)
    assert sp.stopping_point([5, 4, 4, 4, 1], patience=2, most=10) == (2, 4)
    assert sp.stopping_point([5, 4, 3], patience=2, most=10) is None and sp.stopping_point([5, 4, 3], patience=2, most=3) == (3, 3)


def test_error_curve_equals_forests_of_each_size(planted):
    frame = planted.frame("Revenue").select("date", "features", "label", "weight", "actual")
    cut = dt.date(2022, 6, 1)
    training, later = frame.where(F.col("date") < cut), frame.where(F.col("date") >= cut)
    params = fo.ForestParams(max_depth=4)
    best, losses = sp.held_out_curve(training, later, params, block=4, patience=3, most=8)
    assert len(losses) == min(best + 3, 8) and losses[best - 1] == min(losses)
    model = fo.fit(training, params, 4)
    rmse = model.transform(later).agg(F.sqrt(F.avg((F.col("z") - F.col("label")) ** 2))).head()[0]
    first_tree = model.trees[0].transform(later.select("features", "label")).agg(F.sqrt(F.avg((F.col("z") - F.col("label")) ** 2))).head()[0]
    assert losses[3] == pytest.approx(rmse) and losses[0] == pytest.approx(first_tree)


def test_training_windows_are_compared_on_the_same_days(spark, small_folder):
    out = pf.training_window_comparison(spark, small_folder, pf.ForestSettings(trials=1, trees=5)).toPandas()
    assert len(out) and not out.isna().any().any() and (out.mae <= out.rmse).all()


def test_categories_add_up_to_the_shop_and_trees_are_counted(spark, small_folder, tmp_path):
    quick = pf.ForestSettings(trials=1, trees=5)
    out = pf.reconciled_forecast(spark, small_folder, quick, str(tmp_path / "run")).toPandas()
    shop, parts = out[out.level == "shop"].set_index("date"), out[out.level == "category"].groupby("date")
    assert len(shop) == 548 and (shop.Revenue == shop.base_revenue).all()
    for t in ("Revenue", "COGS"):
        assert parts[t].sum().to_numpy() == pytest.approx(shop[t].sort_index().to_numpy())
    curves = pf.forest_early_stopping(spark, small_folder, quick, patience=4, most=30).toPandas()
    for _, c in curves.groupby("target"):
        best = c.best_trees.iloc[0]
        assert c.trees.tolist() == list(range(1, min(best + 4, 30) + 1)) and c.loss.idxmin() == c.index[best - 1]


def test_fits_scored_in_their_tasks_equal_single_forests(planted):
    frames = {"Revenue": planted.frame("Revenue")}
    params, cut = fo.ForestParams(max_depth=5), dt.date(2022, 1, 1)
    spans = (dt.date(2020, 1, 1), dt.date(2021, 12, 31)), (cut, dt.date(2022, 12, 30))
    got = fo.held_out_errors(frames, [fo.HeldOutFit("Revenue", params, *spans)] * 2, 6, 42, floor_zero=True)
    train = frames["Revenue"].where(F.col("date").between(*spans[0]))
    want = fo.score(fo.fit(train, params, 6, 42), frames["Revenue"].where(F.col("date").between(*spans[1])), floor_zero=True)
    assert got[0] == got[1] and got[0]["rmse"] == pytest.approx(want["rmse"]) and got[0]["r2"] == pytest.approx(want["r2"])


def test_a_tree_splits_its_rows_by_value():
    x = np.repeat(np.arange(16.0), 5)[:, None]
    rows = {"x": x, "label": np.where(x[:, 0] < 6, 1.0, 3.0), "weight": np.ones(80)}
    tree = tr.grow_trees(rows, [0], (6, 1.0, 1.0, 5), 42, 16)[0]
    assert (tree["threshold"][0], list(tree["left"]), list(tree["cover"])) == (5.5, [1, -1, -1], [80, 30, 50])
    assert tr.tree_values(tree, x) == pytest.approx(rows["label"])
