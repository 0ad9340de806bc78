"""Reference SQL (DuckDB dialect) stating what the diagnostic reports return."""

from tidecast.operators.diagnostics import FEATURE_GROUPS
from tidecast.plans.features_sql import ENGINEERED_CTES, ENGINEERED_NAMES

FEATURES = [c for c in ENGINEERED_NAMES if c not in ("Revenue", "COGS")]


def _corr(x: str, y: str) -> str:
    return f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"


YEARS = "(SELECT CAST(unnest(range(2012, 2023)) AS INTEGER) AS year)"

YEARLY_TREND_SQL = "WITH " + ENGINEERED_CTES + f"""
SELECT y.year, avg(e.Revenue) AS revenue_mean, avg(e.COGS) AS cogs_mean, count(e.date) AS rows
FROM {YEARS} y LEFT JOIN e ON year(e.date) = y.year GROUP BY y.year
"""

LAG_AUDIT_SQL = "WITH " + ENGINEERED_CTES + """,
g AS (SELECT abs(revenue_lag_1d - lag(Revenue) OVER (ORDER BY date)) AS rg,
             abs(cogs_lag_1d - lag(COGS) OVER (ORDER BY date)) AS cg FROM e)
SELECT 'revenue' AS target, count(rg) AS pairs, avg(rg) AS mean_gap, max(rg) AS max_gap FROM g
UNION ALL SELECT 'cogs', count(cg), avg(cg), max(cg) FROM g
"""

FIRST_NONZERO_SQL = "WITH " + ENGINEERED_CTES + """,
n AS (SELECT *, row_number() OVER (ORDER BY date) - 1 AS rn FROM e)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, min(rn) FILTER (WHERE {c} > 0) AS first_row, min(date) FILTER (WHERE {c} > 0) AS first_date FROM n"
    for c in ("order_count_lag_1d", "total_quantity_lag_1d", "total_payment_value_lag_1d")
)

YEARLY_COVERAGE_SQL = "WITH " + ENGINEERED_CTES + f"""
SELECT y.year, count(e.date) AS rows, avg(e.order_count_lag_1d) AS order_count_lag_1d_mean,
  count(e.date) FILTER (WHERE e.order_count_lag_1d > 0) AS nonzero
FROM {YEARS} y LEFT JOIN e ON year(e.date) = y.year GROUP BY y.year
"""

YEARLY_VOLATILITY_SQL = "WITH " + ENGINEERED_CTES + f"""
SELECT year, m AS revenue_mean, s AS revenue_std, s / nullif(m, 0) AS revenue_cv FROM (
  SELECT y.year, avg(e.Revenue) AS m, stddev_samp(e.Revenue) AS s
  FROM {YEARS} y LEFT JOIN e ON year(e.date) = y.year GROUP BY y.year)
"""

CORR_CTES = ENGINEERED_CTES + f""",
lf AS (SELECT date, Revenue AS r, COGS AS c, feature, value FROM e UNPIVOT (value FOR feature IN ({", ".join(FEATURES)}))),
corr AS (SELECT feature, {_corr('value', 'r')} AS corr_revenue, {_corr('value', 'c')} AS corr_cogs FROM lf GROUP BY feature)
"""

TARGET_CORRELATION_SQL = "WITH " + CORR_CTES + "SELECT * FROM corr"

_MEMBERS = ", ".join(f"('{g}', '{f}')" for g, test in FEATURE_GROUPS for f in FEATURES if test(f))

GROUP_CORRELATION_SQL = "WITH " + CORR_CTES + f""",
members(group_name, feature) AS (VALUES {_MEMBERS})
SELECT group_name, count(*) AS n_features, avg(abs(corr_revenue)) AS mean_abs_corr
FROM members LEFT JOIN corr USING (feature) GROUP BY group_name
"""

ZERO_PERIOD_SPLIT_SQL = "WITH " + ENGINEERED_CTES + """,
s AS (SELECT *, CASE WHEN order_count_lag_1d = 0 THEN 'zero' ELSE 'nonzero' END AS segment FROM e),
segs(segment) AS (VALUES ('zero'), ('nonzero'))
SELECT g.segment, count(s.date) AS rows, count(s.date) / (SELECT count(*) FROM e) AS share,
  min(s.date) AS first_date, max(s.date) AS last_date, avg(s.Revenue) AS revenue_mean,
  stddev_samp(s.Revenue) AS revenue_std
FROM segs g LEFT JOIN s USING (segment) GROUP BY g.segment
"""

TOP_CTES = CORR_CTES + """,
tl AS (
  SELECT 'Revenue' AS target, feature, corr_revenue AS corr FROM corr WHERE corr_revenue IS NOT NULL
  UNION ALL SELECT 'COGS', feature, corr_cogs FROM corr WHERE corr_cogs IS NOT NULL
),
top AS (
  SELECT * FROM (
    SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY round(abs(corr), 12) DESC, feature) AS INTEGER) AS rank,
           feature, corr, abs(corr) AS abs_corr FROM tl
  ) WHERE rank <= 20
)
"""

TOP_CORRELATED_FEATURES_SQL = "WITH " + TOP_CTES + "SELECT * FROM top"

TREND_CHECK_SQL = "WITH " + ENGINEERED_CTES + f"""
SELECT list_sort(list_distinct(list(CAST(year_trend AS INTEGER)))) AS year_trend_values,
  {_corr('year_trend', 'Revenue')} AS corr_with_revenue FROM e
"""

COLLINEAR_PAIRS_SQL = "WITH " + TOP_CTES + """,
rr AS (SELECT feature, rank FROM top WHERE target = 'Revenue'),
pl AS (SELECT l.date, l.feature, l.value, rr.rank FROM lf l JOIN rr USING (feature)),
pc AS (
  SELECT a.feature AS feature_1, b.feature AS feature_2,
         abs(regr_sxy(b.value, a.value) / nullif(sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value)), 0)) AS abs_corr
  FROM pl a JOIN pl b ON a.date = b.date AND a.rank < b.rank GROUP BY a.feature, b.feature
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY abs_corr DESC, feature_1, feature_2) AS INTEGER) AS rank, feature_1, feature_2, abs_corr
  FROM pc WHERE abs_corr IS NOT NULL
) WHERE rank <= 10
"""
