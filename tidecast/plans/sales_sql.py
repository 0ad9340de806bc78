"""Reference SQL (DuckDB dialect) stating what the sales and baseline jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names. The tests compare the Spark jobs with these.
"""

# Series D as common table expressions: current orders, valid lines, daily sums, zero-filled.
SERIES_D_CTES = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
  ) WHERE rn = 1
),
placed AS (
  SELECT order_id, CAST(order_ts AS DATE) AS day FROM cur
  WHERE order_ts IS NOT NULL AND lower(trim(order_status)) <> 'cancelled'
),
lines AS (SELECT DISTINCT * FROM order_lines),
vl AS (
  SELECT l.order_id, l.line_no, l.product_id, p.category, o.day, l.quantity,
         l.quantity * l.unit_price - coalesce(l.discount_amount, 0) AS revenue,
         l.quantity * coalesce(p.cogs, 0) AS cost
  FROM lines l JOIN placed o USING (order_id) JOIN products p USING (product_id)
  WHERE l.quantity > 0 AND l.unit_price IS NOT NULL
),
dsum AS (SELECT day, sum(revenue) AS r, sum(cost) AS c FROM vl GROUP BY day),
spine AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM dsum), (SELECT max(day) FROM dsum), INTERVAL 1 DAY)) AS DATE) AS date
),
d AS (
  SELECT s.date, CAST(coalesce(r, 0) AS DOUBLE) AS Revenue, CAST(coalesce(c, 0) AS DOUBLE) AS COGS
  FROM spine s LEFT JOIN dsum ON s.date = dsum.day
)
"""

DAILY_SALES_ROLLUP_SQL = "WITH " + SERIES_D_CTES + "SELECT * FROM d"

CATEGORY_DAILY_SALES_SQL = "WITH " + SERIES_D_CTES + """,
csum AS (SELECT category, day, sum(revenue) AS r, sum(cost) AS c FROM vl GROUP BY category, day),
cspan AS (SELECT category, min(day) AS lo, max(day) AS hi FROM csum GROUP BY category),
cspine AS (
  SELECT category, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM cspan
)
SELECT s.category, s.date, CAST(coalesce(r, 0) AS DOUBLE) AS Revenue, CAST(coalesce(c, 0) AS DOUBLE) AS COGS
FROM cspine s LEFT JOIN csum ON s.category = csum.category AND s.date = csum.day
"""

HORIZON_SPINE_SQL = """
SELECT category, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS date
FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL)
"""

# Annual totals and changes over complete years 2013-2022 (changes for 2014-2022).
ANNUAL_CTES = SERIES_D_CTES + """,
ann AS (
  SELECT CAST(year(date) AS INTEGER) AS year, sum(Revenue) AS Revenue, sum(COGS) AS COGS, count(*) AS days FROM d GROUP BY 1
),
annual AS (
  SELECT a.year, a.Revenue, a.COGS, a.days,
    CASE WHEN a.year BETWEEN 2014 AND 2022 THEN a.Revenue / nullif(p.Revenue, 0) - 1 END AS revenue_change,
    CASE WHEN a.year BETWEEN 2014 AND 2022 THEN a.COGS / nullif(p.COGS, 0) - 1 END AS cogs_change
  FROM ann a LEFT JOIN ann p ON p.year = a.year - 1
)
"""

ANNUAL_TOTALS_SQL = "WITH " + ANNUAL_CTES + "SELECT * FROM annual"

GROWTH_CTES = ANNUAL_CTES + """,
growth AS (
  SELECT 'Revenue' AS target, count(revenue_change) AS changes,
         CASE WHEN count(revenue_change) > 0 THEN pow(product(1 + revenue_change), 1.0 / count(revenue_change)) END AS growth
  FROM annual
  UNION ALL
  SELECT 'COGS', count(cogs_change),
         CASE WHEN count(cogs_change) > 0 THEN pow(product(1 + cogs_change), 1.0 / count(cogs_change)) END
  FROM annual
)
"""

ANNUAL_GROWTH_SQL = "WITH " + GROWTH_CTES + "SELECT * FROM growth"

INDEX_CTES = GROWTH_CTES + """,
normed AS (
  SELECT date, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
         Revenue / nullif(avg(Revenue) OVER (PARTITION BY year(date)), 0) AS rev_norm,
         COGS / nullif(avg(COGS) OVER (PARTITION BY year(date)), 0) AS cogs_norm
  FROM d
),
sidx AS (SELECT month, day, avg(rev_norm) AS rev_norm, avg(cogs_norm) AS cogs_norm FROM normed GROUP BY month, day),
params AS (
  SELECT coalesce((SELECT Revenue FROM annual WHERE year = 2022), 0) / 365.0 AS rl,
         coalesce((SELECT COGS FROM annual WHERE year = 2022), 0) / 365.0 AS cl,
         coalesce((SELECT growth FROM growth WHERE target = 'Revenue'), 1) AS rg,
         coalesce((SELECT growth FROM growth WHERE target = 'COGS'), 1) AS cg
),
hz AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS date),
fc AS (
  SELECT h.date, rl * pow(rg, year(h.date) - 2022) * coalesce(s.rev_norm, 1.0) AS Revenue,
         cl * pow(cg, year(h.date) - 2022) * coalesce(s.cogs_norm, 1.0) AS COGS
  FROM hz h CROSS JOIN params LEFT JOIN sidx s ON s.month = month(h.date) AND s.day = day(h.date)
)
"""

SEASONAL_INDEX_SQL = "WITH " + INDEX_CTES + "SELECT * FROM sidx"

SEASONAL_FORECAST_SQL = "WITH " + INDEX_CTES + """
SELECT strftime(date, '%Y-%m-%d') AS Date, roundbankers(Revenue * 100, 0) / 100 AS Revenue,
       roundbankers(COGS * 100, 0) / 100 AS COGS FROM fc
"""

FORECAST_SUMMARY_SQL = "WITH " + INDEX_CTES + """
SELECT avg(Revenue) AS revenue_mean, min(Revenue) AS revenue_min, max(Revenue) AS revenue_max,
       avg(COGS) AS cogs_mean, min(COGS) AS cogs_min, max(COGS) AS cogs_max,
       avg(Revenue - COGS) AS margin_mean FROM fc
"""

SEASONAL_BACKTEST_SQL = "WITH " + INDEX_CTES + """,
bt AS (
  SELECT d.date, d.Revenue AS ar, d.COGS AS ac,
         rl * pow(rg, year(d.date) - 2022) * coalesce(s.rev_norm, 1.0) AS pr,
         cl * pow(cg, year(d.date) - 2022) * coalesce(s.cogs_norm, 1.0) AS pc
  FROM d CROSS JOIN params LEFT JOIN sidx s ON s.month = month(d.date) AND s.day = day(d.date)
  WHERE year(d.date) IN (2021, 2022)
)
SELECT 'Revenue' AS target, count(*) AS days, count(*) FILTER (WHERE ar = 0) AS zero_actual_days,
       100 * avg(abs(ar - pr) / nullif(ar, 0)) AS mape FROM bt
UNION ALL
SELECT 'COGS', count(*), count(*) FILTER (WHERE ac = 0), 100 * avg(abs(ac - pc) / nullif(ac, 0)) FROM bt
"""

BASELINE_HOLDOUT_ACCURACY_SQL = "WITH " + SERIES_D_CTES + """,
f AS (SELECT * FROM d WHERE date <= DATE '2020-12-31'),
ann AS (SELECT year(date) AS year, sum(Revenue) AS Revenue, sum(COGS) AS COGS FROM f GROUP BY 1),
annual AS (
  SELECT a.year, a.Revenue, a.COGS,
    CASE WHEN a.year BETWEEN 2014 AND 2020 THEN a.Revenue / nullif(p.Revenue, 0) - 1 END AS rc,
    CASE WHEN a.year BETWEEN 2014 AND 2020 THEN a.COGS / nullif(p.COGS, 0) - 1 END AS cc
  FROM ann a LEFT JOIN ann p ON p.year = a.year - 1
),
params AS (
  SELECT coalesce((SELECT Revenue FROM annual WHERE year = 2020), 0) / 365.0 AS rl,
         coalesce((SELECT COGS FROM annual WHERE year = 2020), 0) / 365.0 AS cl,
         coalesce((SELECT CASE WHEN count(rc) > 0 THEN pow(product(1 + rc), 1.0 / count(rc)) END FROM annual), 1) AS rg,
         coalesce((SELECT CASE WHEN count(cc) > 0 THEN pow(product(1 + cc), 1.0 / count(cc)) END FROM annual), 1) AS cg
),
normed AS (
  SELECT month(date) AS month, day(date) AS day,
         Revenue / nullif(avg(Revenue) OVER (PARTITION BY year(date)), 0) AS rn,
         COGS / nullif(avg(COGS) OVER (PARTITION BY year(date)), 0) AS cn
  FROM f
),
sidx AS (SELECT month, day, avg(rn) AS rn, avg(cn) AS cn FROM normed GROUP BY month, day),
bt AS (
  SELECT d.Revenue AS ar, d.COGS AS ac,
         rl * pow(rg, year(d.date) - 2020) * coalesce(s.rn, 1.0) AS pr,
         cl * pow(cg, year(d.date) - 2020) * coalesce(s.cn, 1.0) AS pc
  FROM d CROSS JOIN params LEFT JOIN sidx s ON s.month = month(d.date) AND s.day = day(d.date)
  WHERE year(d.date) IN (2021, 2022)
)
SELECT 'Revenue' AS target, count(*) AS days, sqrt(avg((pr - ar) * (pr - ar))) AS rmse, avg(abs(pr - ar)) AS mae,
       1 - avg((pr - ar) * (pr - ar)) / nullif(var_pop(ar), 0) AS r2,
       100 * avg(abs(ar - pr) / nullif(ar, 0)) AS mape FROM bt
UNION ALL
SELECT 'COGS', count(*), sqrt(avg((pc - ac) * (pc - ac))), avg(abs(pc - ac)),
       1 - avg((pc - ac) * (pc - ac)) / nullif(var_pop(ac), 0), 100 * avg(abs(ac - pc) / nullif(ac, 0)) FROM bt
"""

DAILY_TABLE_PROFILE_SQL = "WITH " + SERIES_D_CTES + """
SELECT count(*) AS rows, 3 AS columns, min(date) AS min_date, max(date) AS max_date,
       count(*) FILTER (WHERE Revenue = 0) AS zero_revenue_days FROM d
"""

TOP_PRODUCTS_BY_YEAR_SQL = "WITH " + SERIES_D_CTES + """,
py AS (SELECT CAST(year(day) AS INTEGER) AS year, product_id, sum(revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity FROM vl GROUP BY 1, 2),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM py)
SELECT rk.year, rk.rank, rk.product_id, regexp_replace(p.product_name, '^\\s+|\\s+$', '', 'g') AS product_name, rk.revenue, rk.quantity
FROM rk LEFT JOIN products p USING (product_id) WHERE rank <= 10
"""

CATEGORY_SEASONAL_FORECAST_SQL = CATEGORY_DAILY_SALES_SQL.replace(
    "SELECT s.category, s.date, CAST(coalesce(r, 0) AS DOUBLE) AS Revenue, CAST(coalesce(c, 0) AS DOUBLE) AS COGS\nFROM cspine s LEFT JOIN csum ON s.category = csum.category AND s.date = csum.day\n",
    ""
) + """,
cd AS (
  SELECT s.category, s.date, CAST(coalesce(r, 0) AS DOUBLE) AS Revenue, CAST(coalesce(c, 0) AS DOUBLE) AS COGS
  FROM cspine s LEFT JOIN csum ON s.category = csum.category AND s.date = csum.day
),
cann AS (SELECT category, year(date) AS year, sum(Revenue) AS Revenue, sum(COGS) AS COGS FROM cd GROUP BY 1, 2),
cchg AS (
  SELECT a.category, a.year, a.Revenue, a.COGS,
    CASE WHEN a.year BETWEEN 2014 AND 2022 THEN a.Revenue / nullif(p.Revenue, 0) - 1 END AS rc,
    CASE WHEN a.year BETWEEN 2014 AND 2022 THEN a.COGS / nullif(p.COGS, 0) - 1 END AS cc
  FROM cann a LEFT JOIN cann p ON p.category = a.category AND p.year = a.year - 1
),
cpar AS (
  SELECT category,
    coalesce(sum(Revenue) FILTER (WHERE year = 2022), 0) / 365.0 AS rl,
    coalesce(sum(COGS) FILTER (WHERE year = 2022), 0) / 365.0 AS cl,
    coalesce(CASE WHEN count(rc) > 0 THEN pow(product(1 + rc), 1.0 / count(rc)) END, 1) AS rg,
    coalesce(CASE WHEN count(cc) > 0 THEN pow(product(1 + cc), 1.0 / count(cc)) END, 1) AS cg
  FROM cchg GROUP BY category
),
cnorm AS (
  SELECT category, month(date) AS month, day(date) AS day,
    Revenue / nullif(avg(Revenue) OVER (PARTITION BY category, year(date)), 0) AS rn,
    COGS / nullif(avg(COGS) OVER (PARTITION BY category, year(date)), 0) AS cn
  FROM cd
),
cidx AS (SELECT category, month, day, avg(rn) AS rn, avg(cn) AS cn FROM cnorm GROUP BY 1, 2, 3),
chz AS (
  SELECT category, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS date
  FROM cpar
)
SELECT h.category, h.date,
  roundbankers(rl * pow(rg, year(h.date) - 2022) * coalesce(i.rn, 1.0) * 100, 0) / 100 AS Revenue,
  roundbankers(cl * pow(cg, year(h.date) - 2022) * coalesce(i.cn, 1.0) * 100, 0) / 100 AS COGS
FROM chz h JOIN cpar USING (category)
LEFT JOIN cidx i ON i.category = h.category AND i.month = month(h.date) AND i.day = day(h.date)
"""
