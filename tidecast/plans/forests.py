"""Forest forecasts of daily Revenue and COGS: search, backtest, forecast and explanations.

The training table holds, for each date of series D, the engineered features,
the same-day order measures and breakdowns, and the lags of all operational
measures, with nulls as 0. Rows are weighted by recency. Every forest is grown
in full on the label log(1 + target).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast import config
from tidecast.functions.columns import inverse_target, round2
from tidecast.operators import baseline as bl
from tidecast.operators import explain as ex
from tidecast.operators import features as fx
from tidecast.operators import forest as fo
from tidecast.operators import stopping
from tidecast.operators.clusters import feature_clusters
from tidecast.operators.horizon import future_feature_rows, to_wide
from tidecast.operators.ranking import average_rank_desc
from tidecast.operators.reconcile import reconcile_parts
from tidecast.plans import features as pf
from tidecast.plans.sales import category_daily_sales, category_seasonal_forecast
from tidecast.session import checkpoint_root, cut_lineage, scratch_path
from tidecast.sources.files import write_csv, write_parquet

TRIALS_SCHEMA = ("trial int, max_depth int, subsample double, feature_fraction double, min_child_weight int, "
                 "trees int, score double, is_best boolean")
METRICS_SCHEMA = "target string, fold int, train_rows bigint, validation_rows bigint, rmse double, mae double, r2 double"


@dataclass(frozen=True)
class ForestSettings:
    """Budget of the forest jobs; ``parallelism`` is the number of fits run at once."""

    trials: int = 30
    trees: int = 100
    search_folds: int = 3
    backtest_folds: int = 5
    parallelism: int = 8
    seed: int = config.SEED


DEFAULT = ForestSettings()


@dataclass
class TrainingTable:
    """A checkpointed table of (keys, date, targets, features, weight) and its model features."""

    table: DataFrame
    features: list[str]
    keys: Sequence[str] = ()

    def frame(self, target: str) -> DataFrame:
        """Assembled training rows of ``target``, sorted and cached."""
        return fo.one_partition(fo.assemble(self.table, self.features, target, self.keys), self.keys)


def with_weights(table: DataFrame, keys: Sequence[str] = (), rate: float = config.RECENCY_DECAY) -> DataFrame:
    """``table`` with ``weight``: recency decay from each series' latest year."""
    latest = F.max(F.year("date")).over(Window.partitionBy(*keys))
    return table.withColumn("weight", fx.recency_weight(F.year("date"), latest, rate))


def training_table(spark: SparkSession, folder: str) -> TrainingTable:
    """The training table of series D."""
    base = pf.model_table(spark, folder)
    lags = pf.operational_history_lags(spark, folder)
    new = [c for c in lags.columns if c not in base.columns]
    table = base.join(lags.select("date", *new), "date", "left").na.fill(0, new)
    features = fx.select_features([c for c in table.columns if c != "date"])
    return TrainingTable(cut_lineage(with_weights(table)), features)


# ---- search and backtest -------------------------------------------------------------------


def spans(fold: tuple) -> tuple[tuple, tuple]:
    """The first and last dates to train on and to validate on, of one of ``fold_bounds``."""
    _, first, last, _, _ = fold
    return (dt.date.min, first - dt.timedelta(days=1)), (first, last)


def search(data: TrainingTable, settings: ForestSettings = DEFAULT) -> DataFrame:
    """One row per seeded trial: its parameters, and its mean RMSE over both targets and all folds.

    The scores are null if the table has too few dates for a fold; the first
    trial is then the best.
    """
    candidates = fo.draw_candidates(settings.trials, settings.seed)
    frames = {t: data.frame(t) for t in config.TARGETS}
    folds = fo.fold_bounds(data.table, settings.search_folds)
    fits = [fo.HeldOutFit(t, params, *spans(fold)) for params in candidates for t in config.TARGETS for fold in folds]
    scores = [e["rmse"] for e in fo.held_out_errors(frames, fits, settings.trees, settings.seed, floor_zero=False)]
    for frame in frames.values():
        frame.unpersist()
    rows, each = [], len(config.TARGETS) * len(folds)
    for i, params in enumerate(candidates):
        score = sum(scores[i * each:(i + 1) * each]) / each if each else None
        rows.append({"trial": i, **asdict(params), "trees": settings.trees, "score": score})
    best = min(rows, key=lambda r: (r["score"] or 0.0, r["trial"]))
    return data.table.sparkSession.createDataFrame([r | {"is_best": r is best} for r in rows], TRIALS_SCHEMA)


def searched(data: TrainingTable, settings: ForestSettings = DEFAULT) -> DataFrame:
    """``search``, its result kept under the shared root for later jobs over the very same rows.

    The file is named by a hash of every value in the table and of the
    settings, so changed data always starts a new search.
    """
    spark = data.table.sparkSession
    # Features are cut to single precision, as the fits cut them; targets count in full.
    values = [F.col(f"`{c}`").cast("float") if t == "double" and c not in config.TARGETS else F.col(f"`{c}`") for c, t in data.table.dtypes]
    row = F.xxhash64(*values)
    rows, mark, check = data.table.agg(F.count("*"), F.bit_xor(row), F.bit_xor(F.xxhash64(row))).head()
    budget = f"{settings.trials}-{settings.trees}-{settings.search_folds}-{settings.seed}"
    path = os.path.join(checkpoint_root(spark), f"forest-trials-{budget}-{rows}-{mark}-{check}")
    try:
        saved = spark.read.schema(TRIALS_SCHEMA).parquet(path)
        if saved.count() == settings.trials:
            return saved
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    write_parquet(search(data, settings).coalesce(1), path)
    return spark.read.schema(TRIALS_SCHEMA).parquet(path)


def best_params(trials: DataFrame) -> fo.ForestParams:
    best = trials.where("is_best").head()
    return fo.ForestParams(best.max_depth, best.subsample, best.feature_fraction, best.min_child_weight)


def backtest(data: TrainingTable, params: fo.ForestParams, settings: ForestSettings = DEFAULT) -> DataFrame:
    """Per target and fold, the errors of a forest trained on earlier dates; fold -1 holds the plain means."""
    frames = {t: data.frame(t) for t in config.TARGETS}
    jobs = [(t, fold) for t in config.TARGETS for fold in fo.fold_bounds(data.table, settings.backtest_folds)]
    fits = [fo.HeldOutFit(t, params, *spans(fold)) for t, fold in jobs]
    errors = fo.held_out_errors(frames, fits, settings.trees, settings.seed, floor_zero=True)
    for frame in frames.values():
        frame.unpersist()
    rows = data.table.sparkSession.createDataFrame(
        [(t, fold, train, validation, m["rmse"], m["mae"], m["r2"])
         for (t, (fold, _, _, train, validation)), m in zip(jobs, errors)], METRICS_SCHEMA)
    means = rows.groupBy("target").agg(
        F.lit(-1).alias("fold"), *[F.avg(c).cast("bigint").alias(c) for c in ("train_rows", "validation_rows")],
        *[F.avg(c).alias(c) for c in ("rmse", "mae", "r2")],
    )
    return rows.unionByName(means)


def forest_search(spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT) -> DataFrame:
    """Score 30 seeded forest settings by mean RMSE over both targets and three time-ordered folds."""
    return searched(training_table(spark, folder), settings)


def forest_backtest(spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT) -> DataFrame:
    """RMSE, MAE and R^2 of the tuned forest per target and time-ordered fold, and their means."""
    data = training_table(spark, folder)
    return backtest(data, best_params(searched(data, settings)), settings)


# ---- final models, explanations and forecast ------------------------------------------------


def train_final(data: TrainingTable, params: fo.ForestParams, settings: ForestSettings = DEFAULT) -> dict:
    """One forest per target on all rows."""
    def run(target):
        return target, fo.fit(data.frame(target), params, settings.trees, settings.seed)

    return dict(fo.run_together(run, config.TARGETS, settings.parallelism))


def final_models(spark: SparkSession, folder: str, settings: ForestSettings) -> tuple[TrainingTable, dict]:
    data = training_table(spark, folder)
    return data, train_final(data, best_params(searched(data, settings)), settings)


def explain(data: TrainingTable, models: dict, output: str) -> tuple[DataFrame, DataFrame]:
    """Shapley values of every row, and the feature ranking, of each target's forest.

    Writes the models, the Shapley values and, per target, the importance,
    Shapley and ranking files to ``output``.
    """
    spark = data.table.sparkSession
    shapley, splits = [], []
    for target, model in models.items():
        name = F.lit(config.TARGET_STEMS[target]).alias("target")
        nodes = ex.node_table(spark, model, os.path.join(output, "models", config.TARGET_STEMS[target]))
        scored = model.transform(fo.assemble(data.table, data.features, keys=data.keys))
        shapley.append(ex.shapley_values(scored, ex.tree_arrays(nodes), data.features, data.keys).select(name, "*"))
        splits.append(ex.tree_importance(nodes, data.features).select(name, "*"))
    path = os.path.join(output, "shapley_values")
    write_parquet(shapley[0].unionByName(shapley[1]), path)
    values = spark.read.parquet(path)
    mean = values.groupBy("target", "feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_shap"))
    ranking = splits[0].unionByName(splits[1]).join(mean, ["target", "feature"])
    ranking = average_rank_desc(ranking, "gain", ["target"], "gain_rank")
    ranking = average_rank_desc(ranking, "mean_abs_shap", ["target"], "shap_rank")
    ranking = ranking.withColumn("avg_rank", (F.col("gain_rank") + F.col("shap_rank")) / 2.0)
    path = os.path.join(output, "ranking")
    write_parquet(ranking, path)
    ranking = spark.read.parquet(path)
    for stem in config.TARGET_STEMS.values():
        mine = ranking.where(F.col("target") == stem).drop("target")
        write_csv(mine.select("feature", "weight", "gain", "cover").orderBy(F.desc("gain"), "feature"),
                  os.path.join(output, f"feature_importance_{stem}"), single_file=True)
        write_csv(mine.select("feature", "mean_abs_shap").orderBy(F.desc("mean_abs_shap"), "feature"),
                  os.path.join(output, f"shapley_importance_{stem}"), single_file=True)
        write_csv(mine.orderBy("avg_rank", "feature"), os.path.join(output, f"feature_ranking_{stem}"), single_file=True)
    return values, ranking


def forest_shapley_values(spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT,
                          output: str | None = None) -> DataFrame:
    """Additive feature contributions to each final forest's output, for every training date."""
    return explain(*final_models(spark, folder, settings), output or scratch_path(spark, "forest-explained"))[0]


def forest_feature_ranking(spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT,
                           output: str | None = None) -> DataFrame:
    """Rank the final forests' features by split gain and by Shapley importance."""
    return explain(*final_models(spark, folder, settings), output or scratch_path(spark, "forest-explained"))[1]


def predict_ahead(data: TrainingTable, models: dict, start: dt.date = config.HORIZON_START,
                  end: dt.date = config.HORIZON_END) -> DataFrame:
    """Unrounded, floored predictions per series and date from ``start`` to ``end``, with features
    taken from the calendar and from the history's means of the same month and day."""
    ids = [*data.keys, "date"]
    long = future_feature_rows(data.table, data.features, data.keys, start, end)
    rows = cut_lineage(fo.assemble(to_wide(long, data.features, data.keys), data.features, keys=data.keys))
    revenue, cogs = [models[t].transform(rows).select(*ids, inverse_target("z").alias(t)) for t in config.TARGETS]
    return revenue.join(cogs, ids)


def forest_forecast(spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT,
                    output: str | None = None) -> DataFrame:
    """The whole forest job: a 548-day Revenue and COGS forecast, with all its reports.

    Writes the engineered table, the search, the backtest, the models, their
    explanations, the forecast file and its summary to ``output``, or to a new
    folder under the shared root.
    """
    output = output or scratch_path(spark, "forest-forecast")
    data = training_table(spark, folder)
    write_parquet(data.table, os.path.join(output, "engineered_features"))
    trials = searched(data, settings)
    params = best_params(trials)
    write_csv(trials.orderBy("trial"), os.path.join(output, "search"), single_file=True)
    write_csv(backtest(data, params, settings), os.path.join(output, "backtest"), single_file=True)
    models = train_final(data, params, settings)
    explain(data, models, output)
    ahead = cut_lineage(predict_ahead(data, models))
    forecast = bl.forecast_file_rows(ahead.select("date", *[round2(t).alias(t) for t in config.TARGETS]))
    write_csv(forecast.orderBy("Date"), os.path.join(output, "forecast"), single_file=True)
    write_csv(bl.forecast_summary(ahead), os.path.join(output, "forecast_summary"), single_file=True)
    return forecast


# ---- choices between ways to forecast -------------------------------------------------------


def training_window_comparison(spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT,
                               params: fo.ForestParams = fo.ForestParams()) -> DataFrame:
    """Errors in 2021-2022 of forests trained on all history, on weighted history and on 2017 onward."""
    data = training_table(spark, folder)
    frames = {t: data.frame(t) for t in config.TARGETS}
    early, held_out = (dt.date.min, dt.date(2020, 12, 31)), (dt.date(2021, 1, 1), dt.date(2022, 12, 31))
    policies = {"all": (early, False), "recency": (early, True), "since_2017": ((dt.date(2017, 1, 1), early[1]), False)}
    dates = [r["date"] for r in data.table.select("date").collect()]
    sizes = {p: tuple(sum(a <= d <= z for d in dates) for a, z in (train, held_out)) for p, (train, _) in policies.items()}
    jobs = [(t, p) for t in config.TARGETS for p in policies]
    fits = {job: fo.HeldOutFit(job[0], params, policies[job[1]][0], held_out, policies[job[1]][1]) for job in jobs if all(sizes[job[1]])}
    errors = dict(zip(fits, fo.held_out_errors(frames, list(fits.values()), settings.trees, settings.seed, floor_zero=True)))
    rows = [(t, p, *sizes[p], *[errors.get((t, p), {}).get(m) for m in ("rmse", "mae", "r2")]) for t, p in jobs]
    schema = "target string, policy string, train_rows bigint, validation_rows bigint, rmse double, mae double, r2 double"
    order = Window.partitionBy("target").orderBy(F.asc_nulls_last("rmse"), "policy")
    best = (F.row_number().over(order) == 1) & F.col("rmse").isNotNull()
    return spark.createDataFrame(rows, schema).withColumn("is_best", best)


def category_table(daily: DataFrame) -> TrainingTable:
    """The pooled training table of all categories, each with features from its own history."""
    history = fx.history_features(daily, None, keys=["category"])
    index = StringIndexer(inputCol="category", outputCol="category_index", stringOrderType="alphabetAsc")
    table = index.fit(history.select("category").distinct()).transform(history)
    features = fx.select_features([c for c in table.columns if c not in ("date", "category")])
    return TrainingTable(cut_lineage(with_weights(table, ["category"])), features, ["category"])


def category_best_forecast(spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT,
                           params: fo.ForestParams = fo.ForestParams(), output: str | None = None) -> DataFrame:
    """Forecast each category by the seasonal baseline or a pooled forest, whichever did better in 2021-2022.

    Both methods are held to the dates up to 2020 for that comparison, and the
    winner is refitted on all history. Ties, and categories without dates on
    either side, go to the baseline. Writes the errors and the forecast,
    partitioned by category, to ``output`` or to a new folder under the shared root.
    """
    output = output or scratch_path(spark, "category-forecast")
    daily = category_daily_sales(spark, folder)
    seasonal = bl.baseline_holdout(daily, ["category"]).select("category", "target", F.col("rmse").alias("seasonal_rmse"))
    past = daily.where(F.year("date") <= 2020)
    errors = seasonal.withColumn("forest_rmse", F.lit(None).cast("double"))
    if not past.isEmpty():
        before = category_table(past)
        ahead = predict_ahead(before, train_final(before, params, settings), dt.date(2021, 1, 1), dt.date(2022, 12, 31))
        pairs = daily.join(ahead.withColumnsRenamed({t: f"{t}_ahead" for t in config.TARGETS}), ["category", "date"])
        forest = pairs.groupBy("category").agg(
            *[F.sqrt(F.avg(F.pow(F.col(f"{t}_ahead") - F.col(t), 2.0))).alias(t) for t in config.TARGETS]
        ).unpivot("category", list(config.TARGETS), "target", "forest_rmse")
        errors = seasonal.join(forest, ["category", "target"], "full")
    path = os.path.join(output, "holdout_errors")
    write_parquet(errors, path)
    wins = F.coalesce(F.col("forest_rmse") < F.col("seasonal_rmse"), F.lit(False))
    chosen = spark.read.schema(errors.schema).parquet(path).groupBy("category").agg(
        *[F.coalesce(F.bool_or(wins & (F.col("target") == t)), F.lit(False)).alias(f"forest_{t}") for t in config.TARGETS]
    )
    out = category_seasonal_forecast(spark, folder)
    if not daily.isEmpty():
        whole = category_table(daily)
        ahead = predict_ahead(whole, train_final(whole, params, settings))
        ahead = ahead.select("category", "date", *[round2(t).alias(f"{t}_ahead") for t in config.TARGETS])
        out = out.join(ahead, ["category", "date"]).join(chosen, "category", "left")
        out = out.select(
            "category", "date",
            *[F.when(F.col(f"forest_{t}"), F.col(f"{t}_ahead")).otherwise(F.col(t)).alias(t) for t in config.TARGETS],
            *[F.when(F.col(f"forest_{t}"), "forest").otherwise("seasonal").alias(f"{t.lower()}_method")
              for t in config.TARGETS],
        )
    else:
        out = out.withColumns({f"{t.lower()}_method": F.lit("seasonal") for t in config.TARGETS})
    path = os.path.join(output, "forecast")
    write_parquet(out, path, partition_by=["category"])
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


def redundant_feature_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The model features in groups of near-copies, with the one to keep per group."""
    data = training_table(spark, folder)
    return feature_clusters(data.table, data.features)


def forest_early_stopping(spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT,
                          patience: int = stopping.PATIENCE, most: int = stopping.MOST_TREES) -> DataFrame:
    """How many trees each target's tuned forest needs: its log-scale error on the last fold per number of trees.

    Ends ``patience`` trees after the best number, or at ``most``. Empty if the table has too few dates for folds.
    """
    data = training_table(spark, folder)
    params = best_params(searched(data, settings))
    folds = fo.fold_bounds(data.table, settings.backtest_folds)

    def run(target):
        frame, (_, first, last, _, _) = data.frame(target), folds[-1]
        training, held_out = frame.where(F.col("date") < F.lit(first)), frame.where(F.col("date").between(first, last))
        best, losses = stopping.held_out_curve(training, held_out, params, settings.trees, settings.seed, patience, most)
        frame.unpersist()
        return [(target, n, loss, best) for n, loss in enumerate(losses, 1)]

    rows = [r for curve in fo.run_together(run, config.TARGETS if folds else (), settings.parallelism) for r in curve]
    return spark.createDataFrame(rows, "target string, trees int, loss double, best_trees int")


def reconciled_forecast(spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT, output: str | None = None) -> DataFrame:
    """One set of daily forecasts in which the categories add up to the shop.

    The shop's forecast comes from its tuned forest and stands; each category's is its best one, scaled on every date.
    The forecasts are written as Parquet to ``output``, or to a new folder under the shared root.
    """
    shop = predict_ahead(*final_models(spark, folder, settings)).select("date", *[round2(t).alias(t) for t in config.TARGETS])
    shop = cut_lineage(shop)
    parts = category_best_forecast(spark, folder, settings).select("category", "date", *config.TARGETS)
    parts = reconcile_parts(shop, parts, ["category"]).select(F.lit("category").alias("level"), "*")
    whole = shop.select(F.lit("shop").alias("level"), F.lit("").alias("category"), "date",
                        *[F.col(t).alias(f"base_{t.lower()}") for t in config.TARGETS], *config.TARGETS)
    path = output or scratch_path(spark, "reconciled-forecast")
    write_parquet(whole.unionByName(parts), path)
    return spark.read.parquet(path)
