"""Reference SQL (DuckDB dialect) for the reports at shop and category level, and on orders and customers."""

from tidecast.plans.sales_sql import SERIES_D_CTES

REGIME_BREAKS_SQL = "WITH " + SERIES_D_CTES + """,
lv AS (SELECT 'shop' AS level, '' AS category, day, revenue FROM vl UNION ALL SELECT 'category', category, day, revenue FROM vl),
sp AS (SELECT level, category, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS date FROM lv GROUP BY 1, 2),
dy AS (SELECT level, category, day AS date, sum(revenue) AS r FROM lv GROUP BY 1, 2, 3),
mo AS (
  SELECT level, category, CAST(date_trunc('month', date) AS DATE) AS month, avg(coalesce(r, 0)) AS v
  FROM sp LEFT JOIN dy USING (level, category, date) GROUP BY 1, 2, 3 HAVING count(*) = day(last_day(min(date)))
),
tries AS (
  SELECT b.level, b.category, b.month, avg(m.v) FILTER (WHERE m.month < b.month) AS before, avg(m.v) FILTER (WHERE m.month >= b.month) AS after,
         count(*) FILTER (WHERE m.month < b.month) * var_pop(m.v) FILTER (WHERE m.month < b.month)
         + count(*) FILTER (WHERE m.month >= b.month) * var_pop(m.v) FILTER (WHERE m.month >= b.month) AS dev, count(*) * var_pop(m.v) AS total
  FROM mo b JOIN mo m USING (level, category) GROUP BY 1, 2, 3
  HAVING count(*) FILTER (WHERE m.month < b.month) >= 12 AND count(*) FILTER (WHERE m.month >= b.month) >= 12 AND max(m.v) > min(m.v)
),
best AS (SELECT *, row_number() OVER (PARTITION BY level, category ORDER BY dev, month) AS rn FROM tries),
n AS (SELECT s.level, s.category, (SELECT count(*) FROM mo WHERE mo.level = s.level AND mo.category = s.category) AS months FROM sp s GROUP BY 1, 2)
SELECT n.level, n.category, n.months, b.month AS break_month, before AS mean_before, after AS mean_after,
       after / nullif(before, 0) - 1 AS change, 1 - dev / total AS explained
FROM n LEFT JOIN best b ON b.level = n.level AND b.category = n.category AND b.rn = 1
"""

CUSTOMER_COHORT_RETENTION_SQL = "WITH " + SERIES_D_CTES + """,
ac AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', day) AS DATE) AS month
  FROM placed JOIN cur USING (order_id) WHERE customer_id IS NOT NULL
),
co AS (SELECT customer_id, min(month) AS cohort FROM ac GROUP BY 1),
sz AS (SELECT cohort, count(*) AS size FROM co GROUP BY 1),
grid AS (SELECT cohort, size, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(month) FROM ac)))) AS since FROM sz)
SELECT g.cohort AS cohort_month, CAST(since AS INTEGER) AS months_since, size AS cohort_size,
       count(ac.customer_id) AS active_customers, count(ac.customer_id) / size AS retention
FROM grid g LEFT JOIN co ON co.cohort = g.cohort
LEFT JOIN ac ON ac.customer_id = co.customer_id AND date_diff('month', g.cohort, ac.month) = since
GROUP BY g.cohort, since, size
"""

REVENUE_CHANGE_DRIVERS_SQL = "WITH " + SERIES_D_CTES + """,
g AS (
  SELECT vl.*, quantity * unit_price AS gross, customer_id FROM vl
  JOIN (SELECT order_id, line_no, unit_price FROM lines) USING (order_id, line_no) JOIN cur USING (order_id)
),
lv AS (SELECT * REPLACE ('' AS category), 'shop' AS level FROM g UNION ALL SELECT *, 'category' FROM g),
y AS (
  SELECT level, category, CAST(year(day) AS INTEGER) AS year, count(DISTINCT customer_id) AS c, count(DISTINCT order_id) AS o,
         sum(quantity) AS q, sum(gross) AS gross, sum(revenue) AS r FROM lv GROUP BY 1, 2, 3
),
p AS (
  SELECT a.*, a.r - b.r AS change, ln(a.c / b.c) AS lc, ln(a.o / b.o) AS lo, ln(a.q / b.q) AS lq, ln(a.gross / b.gross) AS lg, ln(a.r / b.r) AS lr
  FROM y a JOIN y b ON a.level = b.level AND a.category = b.category AND a.year = b.year + 1
  WHERE a.year BETWEEN 2014 AND 2022
)
SELECT level, category, year, r AS Revenue, change, change / lr * lc AS from_customers, change / lr * (lo - lc) AS from_frequency,
       change / lr * (lq - lo) AS from_basket, change / lr * (lg - lq) AS from_prices, change / lr * (lr - lg) AS from_discounts
FROM p
"""

PAYMENT_RECONCILIATION_SQL = "WITH " + SERIES_D_CTES + """,
s AS (
  SELECT order_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS amount,
         bool_or(unit_price IS NULL OR quantity IS NULL OR quantity <= 0) AS partial FROM lines GROUP BY 1
),
j AS (
  SELECT coalesce(cur.order_id, s.order_id) AS order_id, payment_value, amount + shipping_fee AS expected,
    CASE WHEN cur.order_id IS NULL THEN 'unknown_order'
         WHEN payment_value IS NULL THEN CASE WHEN lower(trim(order_status)) = 'created' THEN NULL ELSE 'no_payment' END
         WHEN s.order_id IS NULL THEN 'no_lines' WHEN shipping_fee IS NULL OR partial THEN 'incomplete'
         WHEN payment_value - (amount + shipping_fee) > 0.5 THEN 'overpaid'
         WHEN payment_value - (amount + shipping_fee) < -0.5 THEN 'underpaid' END AS reason
  FROM cur FULL JOIN s ON cur.order_id = s.order_id
)
SELECT order_id, reason, payment_value, CASE WHEN reason IN ('overpaid', 'underpaid') THEN expected END AS expected FROM j WHERE reason IS NOT NULL
"""
