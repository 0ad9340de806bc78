"""Reference SQL (DuckDB dialect) stating what the daily measure jobs return."""

from tidecast import config
from tidecast.plans.sales_sql import SERIES_D_CTES
from tidecast.functions.columns import safe_name


def _counts(expr: str, prefix: str, values) -> str:
    return ",\n  ".join(f"count(*) FILTER (WHERE {expr} = '{v}') AS {prefix}{safe_name(v)}" for v in values)


def _sums(expr: str, measure: str, prefix: str, values) -> str:
    return ",\n  ".join(
        f"CAST(coalesce(sum({measure}) FILTER (WHERE {expr} = '{v}'), 0) AS BIGINT) AS {prefix}{safe_name(v)}"
        for v in values
    )


CURRENT_ORDERS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn, order_status), lower(trim(order_status)) AS order_status FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders
  ) WHERE rn = 1
)
"""

DAILY_ORDER_METRICS_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
kept AS (SELECT * FROM cur WHERE order_ts IS NOT NULL AND order_status <> 'cancelled'),
pl AS (
  SELECT order_id, sum(quantity) AS q, sum(coalesce(discount_amount, 0)) AS disc
  FROM (SELECT DISTINCT * FROM order_lines) WHERE quantity > 0 GROUP BY order_id
)
SELECT CAST(order_ts AS DATE) AS date, count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers,
  count(DISTINCT zip_code) AS unique_zips, CAST(coalesce(sum(q), 0) AS BIGINT) AS total_quantity,
  CAST(coalesce(sum(disc), 0) AS DOUBLE) AS total_discount,
  CAST(coalesce(sum(payment_value), 0) AS DOUBLE) AS total_payment_value,
  CAST(coalesce(sum(shipping_fee), 0) AS DOUBLE) AS total_shipping_fee,
  avg(installments) AS avg_installments,
  avg((epoch_us(delivered_at) - epoch_us(order_ts)) / 86400000000.0) FILTER (WHERE delivered_at IS NOT NULL) AS avg_delivery_days
FROM kept LEFT JOIN pl USING (order_id) GROUP BY 1
"""

DAILY_BREAKDOWN_PIVOT_SQL = "WITH " + CURRENT_ORDERS_CTE + f""",
dated AS (SELECT *, CAST(order_ts AS DATE) AS date FROM cur WHERE order_ts IS NOT NULL),
counts AS (
  SELECT date,
  {_counts('order_status', 'orders_status_', config.STATUS_VALUES)},
  {_counts('device_type', 'orders_device_', config.DEVICE_VALUES)},
  {_counts('order_source', 'orders_source_', config.SOURCE_VALUES)},
  {_counts('payment_method', 'orders_payment_', config.PAYMENT_VALUES)},
  {_counts('ship_region', 'orders_region_', config.REGION_VALUES)}
  FROM dated GROUP BY date
),
ql AS (
  SELECT o.date, l.quantity, p.category, p.segment
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN dated o USING (order_id) JOIN products p USING (product_id)
  WHERE l.quantity > 0 AND o.order_status <> 'cancelled'
),
qty AS (
  SELECT date,
  {_sums('category', 'quantity', 'qty_category_', config.CATEGORY_VALUES)},
  {_sums('segment', 'quantity', 'qty_segment_', config.SEGMENT_VALUES)}
  FROM ql GROUP BY date
)
SELECT counts.*, {", ".join(f"coalesce(qty.qty_category_{safe_name(v)}, 0) AS qty_category_{safe_name(v)}" for v in config.CATEGORY_VALUES)},
  {", ".join(f"coalesce(qty.qty_segment_{safe_name(v)}, 0) AS qty_segment_{safe_name(v)}" for v in config.SEGMENT_VALUES)}
FROM counts LEFT JOIN qty USING (date)
"""

DAILY_RETURNS_METRICS_SQL = f"""
SELECT return_date AS date, CAST(sum(return_quantity) AS BIGINT) AS return_quantity,
  CAST(coalesce(sum(refund_amount), 0) AS DOUBLE) AS refund_amount,
  {_counts('return_reason', 'returns_reason_', config.RETURN_REASONS)}
FROM order_returns GROUP BY return_date
"""

DAILY_TRAFFIC_METRICS_SQL = f"""
SELECT CAST(started_at AS DATE) AS date, count(*) AS total_sessions, count(DISTINCT visitor_id) AS total_unique_visitors,
  CAST(coalesce(sum(page_views), 0) AS BIGINT) AS total_page_views, avg(duration_sec) AS avg_session_duration_sec,
  avg(CAST(bounced AS DOUBLE)) AS avg_bounce_rate,
  {_counts('lower(trim(traffic_source))', 'traffic_sessions_', config.SOURCE_VALUES)}
FROM (SELECT DISTINCT * FROM web_sessions) GROUP BY 1
"""

DAILY_CUSTOMER_ACQUISITION_SQL = f"""
SELECT signup_date AS date, count(*) AS new_customers_count,
  {_counts('acquisition_channel', 'new_cust_acq_', config.SOURCE_VALUES)},
  {_counts('age_group', 'new_cust_age_', config.AGE_GROUPS)},
  {_counts('gender', 'new_cust_gen_', config.GENDERS)}
FROM customers GROUP BY signup_date
"""

DAILY_REVIEW_METRICS_SQL = """
SELECT review_date AS date, count(*) AS total_reviews, avg(rating) AS avg_rating FROM product_reviews GROUP BY 1
"""

DAILY_PROMOTION_CALENDAR_SQL = f"""
WITH cal AS (
  SELECT CAST(unnest(generate_series(DATE '2012-07-01', DATE '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS date
),
act AS (SELECT c.date, p.* FROM cal c JOIN promotions p ON c.date BETWEEN p.start_date AND p.end_date)
SELECT c.date, count(a.promo_id) AS active_promos_count, count(DISTINCT a.applicable_category) AS promo_categories_covered,
  count(a.promo_id) FILTER (WHERE a.promo_type = 'fixed') AS promo_type_fixed,
  count(a.promo_id) FILTER (WHERE a.promo_type = 'percentage') AS promo_type_percentage,
  CAST(coalesce(max(CAST(a.stackable_flag AS INT)), 0) AS INT) AS has_stackable,
  avg(a.min_order_value) AS avg_min_order_value, max(a.discount_value) AS max_discount_value,
  {", ".join(f"count(a.promo_id) FILTER (WHERE a.promo_channel = '{v}') AS promo_channel_{v}" for v in config.PROMO_CHANNELS)}
FROM cal c LEFT JOIN act a USING (date) GROUP BY c.date
"""

DAILY_INVENTORY_METRICS_SQL = """
SELECT snapshot_date, CAST(sum(stock_on_hand) AS BIGINT) AS total_stock_on_hand,
  CAST(sum(units_received) AS BIGINT) AS total_units_received,
  count(*) FILTER (WHERE stockout_flag) AS items_stockout, count(*) FILTER (WHERE overstock_flag) AS items_overstock,
  count(*) FILTER (WHERE reorder_flag) AS items_reorder, avg(sell_through_rate) AS avg_sell_through_rate,
  avg(days_of_supply) AS avg_days_of_supply, avg(stockout_days) AS avg_stockout_days, avg(fill_rate) AS avg_fill_rate
FROM (SELECT DISTINCT * FROM inventory_snapshots) GROUP BY snapshot_date
"""

INTERPOLATE_GAPS_SQL = """
WITH daily AS (SELECT review_date AS date, avg(rating) AS v FROM product_reviews GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series((SELECT min(date) FROM daily), (SELECT max(date) FROM daily), INTERVAL 1 DAY)) AS DATE) AS date
),
r AS (SELECT c.date, d.v, row_number() OVER (ORDER BY c.date) AS pos FROM cal c LEFT JOIN daily d USING (date)),
k AS (SELECT pos, v FROM r WHERE v IS NOT NULL),
e AS (
  SELECT r.date, r.v, r.pos,
    (SELECT k.pos FROM k WHERE k.pos <= r.pos ORDER BY k.pos DESC LIMIT 1) AS pp,
    (SELECT k.pos FROM k WHERE k.pos >= r.pos ORDER BY k.pos LIMIT 1) AS np
  FROM r
)
SELECT e.date, e.v AS avg_rating,
  coalesce(e.v, CASE WHEN e.np > e.pp THEN kp.v + (kn.v - kp.v) * (e.pos - e.pp) / (e.np - e.pp) END, kn.v, kp.v) AS avg_rating_filled
FROM e LEFT JOIN k kp ON kp.pos = e.pp LEFT JOIN k kn ON kn.pos = e.np
"""

RETURN_RATE_BY_PRODUCT_SQL = "WITH " + SERIES_D_CTES + """,
sold AS (SELECT product_id, date_trunc('month', day) AS month, sum(quantity) AS q FROM vl GROUP BY 1, 2),
ret AS (
  SELECT product_id, date_trunc('month', return_date) AS month, sum(return_quantity) AS rq,
         coalesce(sum(refund_amount), 0) AS refund FROM order_returns GROUP BY 1, 2
)
SELECT coalesce(s.product_id, r.product_id) AS product_id, CAST(coalesce(s.month, r.month) AS DATE) AS month,
  CAST(coalesce(s.q, 0) AS BIGINT) AS sold_quantity, CAST(coalesce(r.rq, 0) AS BIGINT) AS returned_quantity,
  CAST(coalesce(r.refund, 0) AS DOUBLE) AS refund_amount,
  CAST(coalesce(r.rq, 0) AS DOUBLE) / nullif(coalesce(s.q, 0), 0) AS return_rate
FROM sold s FULL JOIN ret r ON s.product_id = r.product_id AND s.month = r.month
"""

PROMOTION_LIFT_SQL = "WITH " + SERIES_D_CTES + """,
dd AS (SELECT date, Revenue, isodow(date) - 1 AS weekday FROM d),
act AS (
  SELECT DISTINCT c.date, p.promo_type, p.promo_channel
  FROM dd c JOIN promotions p ON c.date BETWEEN p.start_date AND p.end_date
),
free AS (SELECT * FROM dd WHERE date NOT IN (SELECT date FROM act)),
base AS (SELECT weekday, avg(Revenue) AS base_mean FROM free GROUP BY weekday),
pw AS (
  SELECT a.promo_type, a.promo_channel, dd.weekday, count(*) AS n, sum(dd.Revenue) AS revenue
  FROM act a JOIN dd USING (date) GROUP BY 1, 2, 3
),
agg AS (
  SELECT promo_type, promo_channel, sum(n) AS promo_days, sum(revenue) / sum(n) AS revenue_mean,
    sum(n * base_mean) / nullif(sum(n) FILTER (WHERE base_mean IS NOT NULL), 0) AS expected
  FROM pw LEFT JOIN base USING (weekday) GROUP BY 1, 2
)
SELECT promo_type, promo_channel, CAST(promo_days AS BIGINT) AS promo_days, revenue_mean, expected,
  revenue_mean / nullif(expected, 0) - 1 AS lift FROM agg
"""
