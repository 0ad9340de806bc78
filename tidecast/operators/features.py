"""History features of daily series: lags, rolling statistics, ratios and operational lags.

Frames count rows, not days: the series are zero-filled to one row per day
first, so the two agree. Rolling statistics read the rows before the current
one only, so no feature except the targets depends on the same day's target.
All columns of one layer share one window specification (partitioned by the
series keys, ordered by date), so Spark sorts each series once per layer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast import config
from tidecast.functions.columns import safe_div
from tidecast.operators.calendar import calendar_columns

OPERATIONAL_LAGGED = ("order_count", "total_quantity", "total_payment_value", "total_shipping_fee", "total_discount")


def _window(keys: Sequence[str], date_col: str = "date"):
    return Window.partitionBy(*keys).orderBy(date_col)


def target_lag_columns(keys: Sequence[str] = (), targets=config.TARGETS, lags=config.LAG_ROWS) -> list[Column]:
    """``<t>_lag_<n>d``: each target ``n`` rows earlier, null on the first ``n`` rows."""
    w = _window(keys)
    return [
        F.lag(F.col(t), n).over(w).alias(f"{config.TARGET_STEMS.get(t, t.lower())}_lag_{n}d")
        for t in targets for n in lags
    ]


def rolling_target_columns(keys: Sequence[str] = (), targets=config.TARGETS,
                           windows=config.ROLLING_ROWS) -> list[Column]:
    """Rolling means and sample deviations of the ``w`` previous rows, and the expanding mean."""
    w = _window(keys)
    cols = []
    for t in targets:
        s = config.TARGET_STEMS.get(t, t.lower())
        for n in windows:
            frame = w.rowsBetween(-n, -1)
            cols.append(F.avg(F.col(t)).over(frame).alias(f"{s}_rmean_{n}d"))
            cols.append(F.stddev_samp(F.col(t)).over(frame).alias(f"{s}_rstd_{n}d"))
        cols.append(F.avg(F.col(t)).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{s}_exp_mean"))
    return cols


def target_ratio_columns(targets=config.TARGETS) -> list[Column]:
    """Momentum, deviation and difference features; null on a null operand or zero divisor."""
    cols = []
    for t in targets:
        s = config.TARGET_STEMS.get(t, t.lower())

        def c(name: str, stem: str = s) -> Column:
            return F.col(f"{stem}_{name}")

        cols += [
            safe_div(c("rmean_7d"), c("rmean_30d")).alias(f"{s}_momentum_7_30"),
            safe_div(c("rmean_7d"), c("rmean_14d")).alias(f"{s}_momentum_7_14"),
            safe_div(c("lag_1d"), c("rmean_7d")).alias(f"{s}_dev_from_7d"),
            safe_div(c("lag_1d"), c("rmean_30d")).alias(f"{s}_dev_from_30d"),
            (c("lag_1d") - c("lag_7d")).alias(f"{s}_diff_1d_7d"),
            (c("lag_1d") - c("lag_30d")).alias(f"{s}_diff_1d_30d"),
        ]
    cols += [
        safe_div("revenue_lag_1d", "cogs_lag_1d").alias("rev_cogs_ratio_lag1"),
        safe_div("revenue_rstd_7d", "revenue_rmean_7d").alias("revenue_cv_7d"),
    ]
    return cols


def operational_lag_columns(columns: Sequence[str], keys: Sequence[str] = ()) -> list[Column]:
    """Lags 1 and 7 of each operational column, then rolling means of lag 1 for the listed ones."""
    w = _window(keys)
    cols = []
    for c in columns:
        cols.append(F.lag(F.col(c), 1).over(w).alias(f"{c}_lag_1d"))
        cols.append(F.lag(F.col(c), 7).over(w).alias(f"{c}_lag_7d"))
    for c in config.OPERATIONAL_ROLLING_COLUMNS:
        if c in columns:
            for n in config.OPERATIONAL_ROLLING_ROWS:
                cols.append(F.avg(F.col(c)).over(w.rowsBetween(-n, -1)).alias(f"{c}_rmean_{n}d"))
    return cols


def lagged(daily: DataFrame, columns: Sequence[str], rows: Sequence[int] = (1, 7)) -> DataFrame:
    """``date`` and each column as it was the given numbers of rows earlier; null on the first rows."""
    w = _window(())
    return daily.select("date", *[F.lag(c, n).over(w).alias(f"{c}_lag_{n}d") for c in columns for n in rows])


def align_operational(daily: DataFrame, ops: DataFrame, columns: Sequence[str] = OPERATIONAL_LAGGED,
                      keys: Sequence[str] = ()) -> DataFrame:
    """``daily`` with the operational columns left-joined on its dates; a missing day has 0."""
    keys = list(keys)
    j = daily.join(ops.select(*keys, "date", *columns), [*keys, "date"], "left")
    return j.select(
        *daily.columns,
        *[F.coalesce(F.col(c), F.lit(0).cast(ops.schema[c].dataType)).alias(c) for c in columns],
    )


def history_features(daily: DataFrame, ops: DataFrame | None = None, keys: Sequence[str] = (),
                     origin_year: int = config.ORIGIN_YEAR, fill_zero: bool = True,
                     carry: Sequence[str] = ()) -> DataFrame:
    """The engineered training table, wide: the series, calendar, lag, rolling, ratio and
    operational history columns, in that order; with ``fill_zero`` every null becomes 0 last.

    ``ops`` holds the daily operational measures (keyed like ``daily``); its
    ``OPERATIONAL_LAGGED`` columns are aligned to the series' dates first.
    ``carry`` names columns of ``daily`` passed through after the features;
    when they include operational measures and ``ops`` is not given, those
    measures (missing days as 0) feed the operational lags, so one join
    serves both.
    """
    keys = list(keys)
    carry = list(carry)
    base = daily
    op_cols: list[str] = []
    op_inputs: list = []
    if ops is not None:
        op_cols = [c for c in OPERATIONAL_LAGGED if c in ops.columns]
        base = align_operational(daily, ops, op_cols, keys)
        op_inputs = [F.col(c) for c in op_cols]
    else:
        op_cols = [c for c in OPERATIONAL_LAGGED if c in carry]
        op_inputs = [F.coalesce(F.col(c), F.lit(0).cast(daily.schema[c].dataType)).alias(f"_op_{c}") for c in op_cols]
    if ops is None and op_cols:
        base = base.select("*", *op_inputs)
        renamed = {f"_op_{c}": c for c in op_cols}
        staged = base.select(*keys, "date", *config.TARGETS, *[F.col(k).alias(v) for k, v in renamed.items()],
                             *[F.col(c).alias(f"_carry_{c}") for c in carry])
    else:
        staged = base.select(*keys, "date", *config.TARGETS, *op_cols, *[F.col(c).alias(f"_carry_{c}") for c in carry])
    layer1 = staged.select(
        *keys, "date", *config.TARGETS, *op_cols, *[f"_carry_{c}" for c in carry],
        *calendar_columns("date", origin_year),
        *target_lag_columns(keys),
        *rolling_target_columns(keys),
        *operational_lag_columns(op_cols, keys),
    )
    lag_names = [f"{config.TARGET_STEMS[t]}_lag_{n}d" for t in config.TARGETS for n in config.LAG_ROWS]
    roll_names = [
        name for t in config.TARGETS for name in
        [f"{config.TARGET_STEMS[t]}_{kind}_{n}d" for n in config.ROLLING_ROWS for kind in ("rmean", "rstd")]
        + [f"{config.TARGET_STEMS[t]}_exp_mean"]
    ]
    op_names = [f"{c}_lag_{n}d" for c in op_cols for n in (1, 7)] + [
        f"{c}_rmean_{n}d" for c in config.OPERATIONAL_ROLLING_COLUMNS if c in op_cols for n in config.OPERATIONAL_ROLLING_ROWS
    ]
    ratio_cols = target_ratio_columns()
    out = layer1.select(
        *keys, "date", *config.TARGETS, *config.CALENDAR_COLUMNS, *lag_names, *roll_names, *ratio_cols, *op_names,
        *[F.col(f"_carry_{c}").alias(c) for c in carry],
    )
    if fill_zero:
        out = out.na.fill(0, [c for c in out.columns if c not in (*keys, "date", *carry)])
    return out


def feature_names(wide: DataFrame, keys: Sequence[str] = ()) -> list[str]:
    """Non-key, non-date columns of a wide table, in order."""
    return [c for c in wide.columns if c not in (*keys, "date")]


def to_long(wide: DataFrame, features: Sequence[str], keys: Sequence[str] = (),
            feature_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Unpivot ``features`` of a wide table to (keys, date, feature, value double)."""
    keys = list(keys)
    cast = wide.select(*keys, "date", *[F.col(f"`{c}`").cast("double").alias(c) for c in features])
    return cast.unpivot([*keys, "date"], [F.col(f"`{c}`") for c in features], feature_col, value_col)


# Same-day order measures: known only at the end of the day they describe.
SAME_DAY_ORDER_MEASURES = (
    "order_count", "unique_customers", "unique_zips", "total_quantity", "total_discount",
    "total_payment_value", "total_shipping_fee", "avg_installments", "avg_delivery_days",
)


def select_features(columns: Sequence[str], same_day: str = "keep") -> list[str]:
    """Model feature columns by the name rules: all candidates except the base exclusions,
    the same-day product columns and any name starting with a breakdown prefix.

    ``same_day="drop"`` also removes the same-day order measures, which are
    not known in advance and leak the target (the default keeps them, as the
    method does).
    """
    excluded = set(config.BASE_EXCLUSIONS) | set(config.SAME_DAY_EXCLUDED)
    if same_day == "drop":
        excluded |= set(SAME_DAY_ORDER_MEASURES)
    return [
        c for c in dict.fromkeys(columns)
        if c not in excluded and not any(c.startswith(p) for p in config.BREAKDOWN_PREFIXES)
    ]


def recency_weight(year: Column, latest_year: Column, rate: float = config.RECENCY_DECAY) -> Column:
    """``exp(-rate * (latest_year - year))``."""
    return F.exp(F.lit(-rate) * (latest_year - year).cast("double"))


def time_series_folds(dates: DataFrame, k: int = 5, date_col: str = "date") -> DataFrame:
    """Expanding-window folds over distinct dates: (fold, date, role).

    With n dates numbered from 0 and t = n div (k + 1), fold i validates the
    t dates from position n - (k - i) * t and trains on every earlier date.
    Series that share dates share fold boundaries.
    """
    d = dates.select(date_col).distinct()
    numbered = d.select(date_col, (F.row_number().over(Window.orderBy(date_col)) - 1).alias("_pos"),
                        F.count("*").over(Window.partitionBy()).alias("_n"))
    t = F.floor(F.col("_n") / F.lit(k + 1))
    folds = numbered.select(date_col, "_pos", "_n", t.alias("_t"), F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    start = F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_t")
    role = F.when(F.col("_pos") < start, "train").when(F.col("_pos") < start + F.col("_t"), "validation")
    return folds.select(F.col("fold").cast("int"), date_col, role.alias("role")).where(F.col("role").isNotNull())
