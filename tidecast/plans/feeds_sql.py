"""Reference SQL (DuckDB dialect) stating what the feed, merge and streaming jobs return."""

from tidecast.plans.metrics_sql import CURRENT_ORDERS_CTE, DAILY_TRAFFIC_METRICS_SQL
from tidecast.plans.sales_sql import DAILY_SALES_ROLLUP_SQL, SERIES_D_CTES

CURRENT_ORDERS_UPSERT_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT order_id, customer_id, order_ts, order_status, zip_code, ship_region, device_type, order_source,
       payment_method, installments, payment_value, shipping_fee, shipped_at, delivered_at, updated_at FROM cur
"""

DAILY_SALES_INCREMENTAL_REFRESH_SQL = DAILY_SALES_ROLLUP_SQL

STREAMING_TRAFFIC_METRICS_SQL = DAILY_TRAFFIC_METRICS_SQL

STREAMING_DAILY_SALES_SQL = "WITH ontime AS (SELECT * FROM shop_orders WHERE NOT coalesce(updated_at > order_ts + INTERVAL 45 DAY, false)), " + (
    SERIES_D_CTES.replace("FROM shop_orders", "FROM ontime")
) + "SELECT * FROM d"

ORDER_FEED_INGEST_SQL = """
WITH od AS (SELECT DISTINCT * FROM shop_orders),
ld AS (SELECT DISTINCT * FROM order_lines),
orej AS (
  SELECT CASE WHEN order_ts IS NULL THEN 'null_order_ts'
              WHEN coalesce(lower(trim(order_status)) NOT IN ('created', 'paid', 'shipped', 'delivered', 'cancelled', 'returned'), true)
              THEN 'bad_status' END AS reason FROM od
),
lrej AS (
  SELECT CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
              WHEN unit_price IS NULL THEN 'null_unit_price'
              WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
              WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order' END AS reason FROM ld
),
allr AS (
  SELECT 'shop_orders' AS table_name, 'repeated' AS reason, (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM od) AS rows
  UNION ALL SELECT 'order_lines', 'repeated', (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM ld)
  UNION ALL SELECT 'shop_orders', reason, count(*) FROM orej WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'order_lines', reason, count(*) FROM lrej WHERE reason IS NOT NULL GROUP BY reason
)
SELECT table_name, reason, CAST(rows AS BIGINT) AS rows FROM allr WHERE rows > 0
"""

SALES_REVISION_LEDGER_SQL = """
WITH v AS (
  SELECT DISTINCT order_id, updated_at,
         CASE WHEN lower(trim(order_status)) <> 'cancelled' THEN CAST(order_ts AS DATE) END AS day FROM shop_orders
),
m AS (SELECT *, lag(day) OVER (PARTITION BY order_id ORDER BY updated_at) AS before FROM v),
c AS (
  SELECT order_id, CAST(updated_at AS DATE) AS posted_on, day AS date, 1 AS sign FROM m WHERE day IS DISTINCT FROM before AND day IS NOT NULL
  UNION ALL SELECT order_id, CAST(updated_at AS DATE), before, -1 FROM m WHERE day IS DISTINCT FROM before AND before IS NOT NULL
),
t AS (
  SELECT order_id, sum(quantity * unit_price - coalesce(discount_amount, 0)) AS r, sum(quantity * coalesce(cogs, 0)) AS g
  FROM (SELECT DISTINCT * FROM order_lines) JOIN products USING (product_id) WHERE quantity > 0 AND unit_price IS NOT NULL GROUP BY 1
)
SELECT posted_on, date, count(*) FILTER (WHERE sign > 0) AS orders_added, count(*) FILTER (WHERE sign < 0) AS orders_removed,
       sum(sign * r) AS Revenue, sum(sign * g) AS COGS
FROM c JOIN t USING (order_id) GROUP BY 1, 2
"""
