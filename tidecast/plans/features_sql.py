"""Reference SQL (DuckDB dialect) stating what the feature jobs return."""

from tidecast import config
from tidecast.plans.metrics_sql import DAILY_ORDER_METRICS_SQL
from tidecast.plans.sales_sql import SERIES_D_CTES

_OPS = ("order_count", "total_quantity", "total_payment_value", "total_shipping_fee", "total_discount")


def _w(frame: str = "") -> str:
    return f"OVER (ORDER BY date {frame})".replace("  ", " ")


CALENDAR_SELECT = """
  CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(day(date) AS INTEGER) AS day_of_month,
  CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
  CASE WHEN isodow(date) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
  sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
  sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, CAST((isodow(date) - 1) * 12 + month(date) AS INTEGER) AS dow_x_month,
  CAST(year(date) - 2012 AS INTEGER) AS year_trend, CAST((year(date) - 2012) * (year(date) - 2012) AS INTEGER) AS trend_sq
"""

LAG_SELECT = ",\n  ".join(
    f"lag({t}, {n}) {_w()} AS {config.TARGET_STEMS[t]}_lag_{n}d" for t in config.TARGETS for n in config.LAG_ROWS
)


def _rolling(t: str) -> list[str]:
    s = config.TARGET_STEMS[t]
    out = []
    for n in config.ROLLING_ROWS:
        frame = f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING"
        out.append(f"avg({t}) {_w(frame)} AS {s}_rmean_{n}d")
        out.append(f"stddev_samp({t}) {_w(frame)} AS {s}_rstd_{n}d")
    out.append(f"avg({t}) {_w('ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')} AS {s}_exp_mean")
    return out


ROLLING_SELECT = ",\n  ".join(x for t in config.TARGETS for x in _rolling(t))


def _ratios() -> list[str]:
    out = []
    for s in ("revenue", "cogs"):
        out += [
            f"{s}_rmean_7d / nullif({s}_rmean_30d, 0) AS {s}_momentum_7_30",
            f"{s}_rmean_7d / nullif({s}_rmean_14d, 0) AS {s}_momentum_7_14",
            f"{s}_lag_1d / nullif({s}_rmean_7d, 0) AS {s}_dev_from_7d",
            f"{s}_lag_1d / nullif({s}_rmean_30d, 0) AS {s}_dev_from_30d",
            f"{s}_lag_1d - {s}_lag_7d AS {s}_diff_1d_7d",
            f"{s}_lag_1d - {s}_lag_30d AS {s}_diff_1d_30d",
        ]
    out += ["revenue_lag_1d / nullif(cogs_lag_1d, 0) AS rev_cogs_ratio_lag1",
            "revenue_rstd_7d / nullif(revenue_rmean_7d, 0) AS revenue_cv_7d"]
    return out


RATIO_SELECT = ",\n  ".join(_ratios())
RATIO_NAMES = [x.rsplit(" AS ", 1)[1] for x in _ratios()]


def _op_select() -> list[str]:
    out = []
    for c in _OPS:
        out.append(f"lag({c}, 1) {_w()} AS {c}_lag_1d")
        out.append(f"lag({c}, 7) {_w()} AS {c}_lag_7d")
    for c in config.OPERATIONAL_ROLLING_COLUMNS:
        for n in config.OPERATIONAL_ROLLING_ROWS:
            out.append(f"avg({c}) {_w(f'ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING')} AS {c}_rmean_{n}d")
    return out


OP_SELECT = ",\n  ".join(_op_select())
OP_NAMES = [x.rsplit(" AS ", 1)[1] for x in _op_select()]

FEATURE_CTES = SERIES_D_CTES + f""",
om AS ({DAILY_ORDER_METRICS_SQL.strip()}),
base AS (
  SELECT d.date, d.Revenue, d.COGS, {", ".join(f"coalesce(om.{c}, 0) AS {c}" for c in _OPS)}
  FROM d LEFT JOIN om USING (date)
),
l1 AS (
  SELECT date, Revenue, COGS, {CALENDAR_SELECT}, {LAG_SELECT}, {ROLLING_SELECT}, {OP_SELECT}
  FROM base
),
raw AS (SELECT *, {RATIO_SELECT} FROM l1)
"""

CAL_NAMES = list(config.CALENDAR_COLUMNS)
LAG_NAMES = [f"{config.TARGET_STEMS[t]}_lag_{n}d" for t in config.TARGETS for n in config.LAG_ROWS]
ROLL_NAMES = [x.rsplit(" AS ", 1)[1] for t in config.TARGETS for x in _rolling(t)]
ENGINEERED_NAMES = ["Revenue", "COGS"] + CAL_NAMES + LAG_NAMES + ROLL_NAMES + RATIO_NAMES + OP_NAMES

CALENDAR_FEATURES_SQL = "WITH " + FEATURE_CTES + f"SELECT date, {', '.join(CAL_NAMES)} FROM raw"
TARGET_LAG_FEATURES_SQL = "WITH " + FEATURE_CTES + f"SELECT date, {', '.join(LAG_NAMES)} FROM raw"
ROLLING_TARGET_FEATURES_SQL = "WITH " + FEATURE_CTES + f"SELECT date, {', '.join(ROLL_NAMES)} FROM raw"
TARGET_RATIO_FEATURES_SQL = "WITH " + FEATURE_CTES + f"SELECT date, {', '.join(RATIO_NAMES)} FROM raw"
OPERATIONAL_LAG_FEATURES_SQL = "WITH " + FEATURE_CTES + f"SELECT date, {', '.join(OP_NAMES)} FROM raw"

ENGINEERED_CTES = FEATURE_CTES + f""",
e AS (SELECT date, {", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in ENGINEERED_NAMES)} FROM raw)
"""

ENGINEERED_FEATURES_SQL = "WITH " + ENGINEERED_CTES + f"""
SELECT date, feature, value FROM e UNPIVOT (value FOR feature IN ({", ".join(ENGINEERED_NAMES)}))
"""

RECENCY_WEIGHTS_SQL = "WITH " + SERIES_D_CTES + """
SELECT date, exp(-0.15 * ((SELECT max(year(date)) FROM d) - year(date))) AS weight FROM d
"""

TIME_SERIES_FOLDS_SQL = "WITH " + SERIES_D_CTES + """,
nd AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos, count(*) OVER () AS n FROM d),
f AS (SELECT * FROM nd, (SELECT unnest(range(5)) AS fold) folds),
r AS (
  SELECT fold, date, CASE WHEN pos < n - (5 - fold) * (n // 6) THEN 'train'
                         WHEN pos < n - (5 - fold) * (n // 6) + n // 6 THEN 'validation' END AS role FROM f
)
SELECT CAST(fold AS INTEGER) AS fold, date, role FROM r WHERE role IS NOT NULL
"""

SEASONAL_FEATURE_PROFILE_SQL = "WITH " + SERIES_D_CTES + """
SELECT CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day_of_month, avg(Revenue) AS Revenue, avg(COGS) AS COGS FROM d GROUP BY 1, 2
"""

PRODUCT_DAILY_FEATURES_SQL = "WITH " + SERIES_D_CTES + """,
ps AS (SELECT product_id, day, sum(revenue) AS r FROM vl GROUP BY 1, 2),
sp AS (SELECT product_id, min(day) AS lo, max(day) AS hi FROM ps GROUP BY 1),
sd AS (SELECT product_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM sp),
pr AS (SELECT sd.product_id, sd.date, CAST(coalesce(ps.r, 0) AS DOUBLE) AS revenue
       FROM sd LEFT JOIN ps ON ps.product_id = sd.product_id AND ps.day = sd.date)
SELECT product_id, date, revenue,
  lag(revenue, 1) OVER (PARTITION BY product_id ORDER BY date) AS revenue_lag_1d,
  lag(revenue, 7) OVER (PARTITION BY product_id ORDER BY date) AS revenue_lag_7d,
  avg(revenue) OVER (PARTITION BY product_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS revenue_rmean_7d
FROM pr
"""

_CAL = list(config.CALENDAR_COLUMNS)
_HIST = [c for c in ENGINEERED_NAMES if c not in ("Revenue", "COGS") and c not in _CAL]

FUTURE_FEATURES_SQL = "WITH " + ENGINEERED_CTES + f""",
hz AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS date),
prof AS (SELECT month(date) AS pm, day(date) AS pd, {", ".join(f"avg({c}) AS {c}" for c in _HIST)} FROM e GROUP BY 1, 2),
hw AS (SELECT hz.date, prof.* EXCLUDE (pm, pd) FROM hz LEFT JOIN prof ON prof.pm = month(hz.date) AND prof.pd = day(hz.date)),
hl AS (SELECT date, feature, value FROM hw UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(_HIST)}))),
r AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY date) AS pos FROM hl),
k AS (SELECT feature, pos, value FROM r WHERE value IS NOT NULL),
b AS (
  SELECT r.*,
    (SELECT max(k.pos) FROM k WHERE k.feature = r.feature AND k.pos <= r.pos) AS pp,
    (SELECT min(k.pos) FROM k WHERE k.feature = r.feature AND k.pos >= r.pos) AS np
  FROM r
),
hist AS (
  SELECT b.date, b.feature,
    coalesce(b.value, CASE WHEN b.np > b.pp THEN kp.value + (kn.value - kp.value) * (b.pos - b.pp) / (b.np - b.pp) END,
             kn.value, kp.value, 0) AS value
  FROM b LEFT JOIN k kp ON kp.feature = b.feature AND kp.pos = b.pp LEFT JOIN k kn ON kn.feature = b.feature AND kn.pos = b.np
),
calw AS (SELECT date, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _CAL)} FROM (SELECT date, {CALENDAR_SELECT} FROM hz)),
cal AS (SELECT date, feature, value FROM calw UNPIVOT (value FOR feature IN ({", ".join(_CAL)})))
SELECT date, feature, CAST(value AS DOUBLE) AS value FROM hist
UNION ALL SELECT date, feature, value FROM cal
"""
