"""Reports over the stored base tables, each runnable against a table folder.

Every ``run_*`` function takes a Spark session and the folder holding the
tables as Parquet files, and returns a lazy DataFrame. The ``*_SQL``
constants beside them state the same results in plain SQL over the tables
(registered as views under their names); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import diagnostics, marts
from tillroll.sources.tables import read_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "src_sales")


def _weather(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "src_weather_data")


# Exact money: a price is a whole number of 1/10,000 currency units.
_REVENUE = "CAST(qty AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,4))"


def run_customer_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Customer mart, in its read order (value descending)."""
    return marts.order_customer_metrics(marts.customer_metrics(_sales(spark, root), as_of))


CUSTOMER_METRICS_SQL = f"""
WITH c AS (
  SELECT customer_id,
         CAST(count(order_id) AS DOUBLE) AS total_orders_per_customer,
         CAST(sum(qty) AS DOUBLE) AS total_products_qty_per_customer,
         CAST(sum(CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS total_spent_per_customer,
         CAST(count(DISTINCT product_id) AS DOUBLE) AS total_unique_products_per_customer,
         CAST(sum({_REVENUE}) AS DOUBLE) AS top_buying_customer
  FROM src_sales GROUP BY customer_id)
SELECT customer_id, metric, value, CURRENT_DATE AS snapshot_date
FROM c UNPIVOT INCLUDE NULLS (value FOR metric IN (
  total_orders_per_customer, total_products_qty_per_customer, total_spent_per_customer,
  total_unique_products_per_customer, top_buying_customer))
ORDER BY value DESC, customer_id, metric
"""


def run_customer_metrics_corrected(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Customer mart as the names intend: spent includes quantity, one top buyer."""
    return marts.customer_metrics_corrected(_sales(spark, root), as_of)


CUSTOMER_METRICS_CORRECTED_SQL = f"""
WITH c AS (
  SELECT customer_id,
         CAST(count(order_id) AS DOUBLE) AS orders,
         CAST(sum(qty) AS DOUBLE) AS units,
         CAST(sum({_REVENUE}) AS DOUBLE) AS revenue,
         CAST(count(DISTINCT product_id) AS DOUBLE) AS products
  FROM src_sales GROUP BY customer_id)
SELECT customer_id, 'total_orders_per_customer' AS metric, orders AS value, CURRENT_DATE AS snapshot_date FROM c
UNION ALL SELECT customer_id, 'total_products_qty_per_customer', units, CURRENT_DATE FROM c
UNION ALL SELECT customer_id, 'total_spent_per_customer', revenue, CURRENT_DATE FROM c
UNION ALL SELECT customer_id, 'total_unique_products_per_customer', products, CURRENT_DATE FROM c
UNION ALL (SELECT customer_id, 'top_buying_customer', revenue, CURRENT_DATE FROM c
           ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 1)
"""


def run_product_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Product mart: best (product, weather) pair and truncated average units per line."""
    return marts.product_metrics(_sales(spark, root), _weather(spark, root), as_of)


_TOP_PAIR_SQL = """
SELECT s.product_id, w.weather_des, CAST(sum(s.qty) AS BIGINT) AS total_qty
FROM src_sales s JOIN src_weather_data w ON s.pos_id = w.pos_id
GROUP BY s.product_id, w.weather_des
ORDER BY total_qty DESC, s.product_id, w.weather_des NULLS LAST
LIMIT 1
"""

PRODUCT_METRICS_SQL = f"""
WITH top AS ({_TOP_PAIR_SQL})
SELECT product_id, 'most_selling_product' AS metric, CAST(total_qty AS DOUBLE) AS value,
       CURRENT_DATE AS snapshot_date FROM top
UNION ALL
SELECT product_id, 'avg_order_quantity_per_product',
       CAST(CAST(sum(qty) AS BIGINT) // count(order_id) AS DOUBLE), CURRENT_DATE
FROM src_sales GROUP BY product_id
"""


def run_product_metrics_corrected(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Product mart as intended: best product by units, true mean units per line."""
    return marts.product_metrics_corrected(_sales(spark, root), as_of)


PRODUCT_METRICS_CORRECTED_SQL = """
WITH p AS (SELECT product_id, CAST(sum(qty) AS BIGINT) AS units, count(*) AS lines
           FROM src_sales GROUP BY product_id)
(SELECT product_id, 'most_selling_product' AS metric, CAST(units AS DOUBLE) AS value,
        CURRENT_DATE AS snapshot_date
 FROM p ORDER BY units DESC, product_id LIMIT 1)
UNION ALL
SELECT product_id, 'avg_order_quantity_per_product',
       CAST(round(CAST(units AS DECIMAL(38,10)) / lines, 2) AS DOUBLE), CURRENT_DATE
FROM p
"""


def run_sales_trends(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Revenue per (year, month) and (year, quarter), quarters labelled 'month'."""
    return marts.sales_trends(_sales(spark, root), as_of)


def trends_sql(type_column: str, quarter_label: str, where: str = "",
                snapshot: str = "CURRENT_DATE") -> str:
    """The trends mart in SQL: month and quarter revenue from one
    grouping-sets aggregation, quarter rows labelled ``quarter_label``."""
    return f"""
WITH s AS (SELECT year(order_date) AS y, month(order_date) AS m, quarter(order_date) AS q,
                  {_REVENUE} AS r
           FROM src_sales {where})
SELECT CAST(y AS INTEGER) AS year, CAST(coalesce(m, q) AS INTEGER) AS trend_period,
       CASE WHEN GROUPING(m) = 1 THEN '{quarter_label}' ELSE 'month' END AS {type_column},
       CAST(sum(r) AS DOUBLE) AS value, {snapshot} AS snapshot_date
FROM s GROUP BY GROUPING SETS ((y, m), (y, q))
"""


# Quarter rows keep the label 'month', as the trends mart always had.
SALES_TRENDS_SQL = trends_sql("thend_type", "month")


def run_sales_trends_corrected(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Revenue per month and per quarter with correct labels and spelling."""
    return marts.sales_trends(_sales(spark, root), as_of, corrected=True)


SALES_TRENDS_CORRECTED_SQL = trends_sql("trend_type", "quarter")


def run_weather_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Orders and revenue per year and weather description, revenue per wind speed."""
    return marts.weather_metrics(_sales(spark, root), _weather(spark, root), as_of)


def _weather_metrics_sql(readings: str, orders_name: str, revenue_name: str) -> str:
    return f"""
WITH j AS (SELECT s.*, w.weather_des, w.wind_speed
           FROM src_sales s JOIN ({readings}) w ON s.pos_id = w.pos_id)
SELECT CAST(year(order_date) AS INTEGER) AS year, weather_des, '{orders_name}' AS metric,
       CAST(count(order_id) AS DOUBLE) AS value, CURRENT_DATE AS snapshot_date
FROM j GROUP BY 1, 2
UNION ALL
SELECT CAST(year(order_date) AS INTEGER), weather_des, '{revenue_name}',
       CAST(sum({_REVENUE}) AS DOUBLE), CURRENT_DATE
FROM j GROUP BY 1, 2
UNION ALL
SELECT CAST(year(order_date) AS INTEGER),
       regexp_replace(CAST(wind_speed AS VARCHAR), '\\.0$', ''), 'revenue_per_wind_speed',
       CAST(sum({_REVENUE}) AS DOUBLE), CURRENT_DATE
FROM j GROUP BY 1, wind_speed
"""


WEATHER_METRICS_SQL = _weather_metrics_sql(
    "SELECT * FROM src_weather_data", "orders_per_weather_conition", "revenue_per_weather_conition")


def run_weather_metrics_corrected(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Weather mart over each point of sale's latest reading only."""
    return marts.weather_metrics(_sales(spark, root), _weather(spark, root), as_of, corrected=True)


LATEST_WEATHER_PER_POS_SQL = """
SELECT pos_id, id, weather, weather_des, temp, temp_feels_like, temp_min, temp_max, pressure,
       humidity, visibility, wind_speed, wind_deg, dt, date_registered
FROM (SELECT *, row_number() OVER (PARTITION BY pos_id ORDER BY dt DESC NULLS LAST, id DESC) AS rn
      FROM src_weather_data)
WHERE rn = 1
"""

WEATHER_METRICS_CORRECTED_SQL = _weather_metrics_sql(
    LATEST_WEATHER_PER_POS_SQL, "orders_per_weather_condition", "revenue_per_weather_condition")


def run_latest_weather_per_pos(spark: SparkSession, root: str) -> DataFrame:
    """The most recent stored reading of each point of sale."""
    return marts.latest_reading_per_pos(_weather(spark, root))


def run_top_product_weather(spark: SparkSession, root: str) -> DataFrame:
    """The single (product, weather description) pair with most units sold."""
    return marts.top_product_weather(_sales(spark, root), _weather(spark, root))


TOP_PRODUCT_WEATHER_SQL = _TOP_PAIR_SQL


def run_wind_speed_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and joined lines per year and exact wind speed."""
    return marts.wind_speed_revenue(_sales(spark, root), _weather(spark, root))


WIND_SPEED_REVENUE_SQL = f"""
SELECT CAST(year(s.order_date) AS INTEGER) AS year, w.wind_speed,
       CAST(sum(CAST(s.qty AS DECIMAL(10,0)) * CAST(s.price AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
       count(*) AS lines
FROM src_sales s JOIN src_weather_data w ON s.pos_id = w.pos_id
GROUP BY 1, 2
"""


def run_pos_weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Readings, sales lines and joined lines per point of sale."""
    return diagnostics.pos_weather_coverage(
        read_table(spark, root, "src_pos_details"), _weather(spark, root), _sales(spark, root))


POS_WEATHER_COVERAGE_SQL = """
WITH r AS (SELECT pos_id, count(*) AS n FROM src_weather_data GROUP BY pos_id),
     l AS (SELECT pos_id, count(*) AS n FROM src_sales GROUP BY pos_id)
SELECT p.id AS pos_id, coalesce(r.n, 0) AS readings, coalesce(l.n, 0) AS lines,
       coalesce(r.n, 0) * coalesce(l.n, 0) AS joined_lines
FROM (SELECT DISTINCT id FROM src_pos_details) p
LEFT JOIN r ON r.pos_id = p.id LEFT JOIN l ON l.pos_id = p.id
"""


def run_sales_weather_join(spark: SparkSession, root: str) -> DataFrame:
    """Every (sales line, reading) pair at the same point of sale."""
    return diagnostics.sales_weather_pairs(_sales(spark, root), _weather(spark, root))


SALES_WEATHER_JOIN_SQL = """
SELECT s.id AS sales_id, w.id AS weather_id
FROM src_sales s JOIN src_weather_data w ON s.pos_id = w.pos_id
"""


def run_repeated_sales_loads(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines stored more than once, with copies, first id and first load."""
    return diagnostics.repeated_sales_loads(_sales(spark, root))


REPEATED_SALES_LOADS_SQL = """
SELECT order_id, product_id, customer_id, pos_id, price, qty, order_date,
       count(*) AS copies, min(id) AS first_id, min(date_registered) AS first_registered
FROM src_sales
GROUP BY order_id, product_id, customer_id, pos_id, price, qty, order_date
HAVING count(*) >= 2
"""


def run_repeated_pos_locations(spark: SparkSession, root: str) -> DataFrame:
    """Exact coordinates held by more than one point of sale."""
    return diagnostics.repeated_pos_locations(read_table(spark, root, "src_pos_details"))


REPEATED_POS_LOCATIONS_SQL = """
SELECT latitude, longitude, count(*) AS pos_count, min(id) AS first_id
FROM src_pos_details GROUP BY latitude, longitude HAVING count(*) >= 2
"""


def run_revenue_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue reconciled across all lines, months, quarters and customers."""
    return diagnostics.revenue_totals(_sales(spark, root))


REVENUE_TOTALS_CHECK_SQL = f"""
WITH s AS (SELECT year(order_date) AS y, month(order_date) AS m, quarter(order_date) AS q,
                  customer_id, {_REVENUE} AS r FROM src_sales)
SELECT 'all' AS grain, CAST(1 AS BIGINT) AS groups, CAST(coalesce(sum(r), 0) AS DOUBLE) AS revenue FROM s
UNION ALL
SELECT 'month', count(*), CAST(coalesce(sum(r), 0) AS DOUBLE)
FROM (SELECT y, m, sum(r) AS r FROM s GROUP BY y, m)
UNION ALL
SELECT 'quarter', count(*), CAST(coalesce(sum(r), 0) AS DOUBLE)
FROM (SELECT y, q, sum(r) AS r FROM s GROUP BY y, q)
UNION ALL
SELECT 'customer', count(*), CAST(coalesce(sum(r), 0) AS DOUBLE)
FROM (SELECT customer_id, sum(r) AS r FROM s GROUP BY customer_id)
"""


def run_customer_unique_products_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products per customer (HyperLogLog)."""
    return diagnostics.approx_unique_products(_sales(spark, root))


def run_late_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Per order month: lines, lines registered over 30 days late, longest lag."""
    return diagnostics.late_registrations(_sales(spark, root))


LATE_REGISTRATIONS_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS lines,
       count(*) FILTER (WHERE CAST(date_registered AS DATE) - order_date > 30) AS late_lines,
       CAST(max(CAST(date_registered AS DATE) - order_date) AS INTEGER) AS max_lag_days
FROM src_sales GROUP BY 1, 2
"""


def run_price_precision(spark: SparkSession, root: str) -> DataFrame:
    """Prices not in whole cents, and beyond four decimals, per priced table."""
    stored = diagnostics.price_precision(_sales(spark, root), "src_sales")
    landed = diagnostics.price_precision(read_table(spark, root, "incoming_sales"), "incoming_sales")
    return stored.unionByName(landed)


PRICE_PRECISION_SQL = """
SELECT 'src_sales' AS table_name, count(price) AS prices,
       count(*) FILTER (WHERE abs(price * 100.0 - round(price * 100.0)) > 1e-6) AS not_cents,
       count(*) FILTER (WHERE abs(price * 10000.0 - round(price * 10000.0)) > 1e-6) AS beyond_scale
FROM src_sales
UNION ALL
SELECT 'incoming_sales', count(price),
       count(*) FILTER (WHERE abs(price * 100.0 - round(price * 100.0)) > 1e-6),
       count(*) FILTER (WHERE abs(price * 10000.0 - round(price * 10000.0)) > 1e-6)
FROM incoming_sales
"""


def run_deduplicated_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stored sales with repeated loads removed, keeping each line's first load."""
    return diagnostics.deduplicated_sales(_sales(spark, root))


DEDUPLICATED_SALES_SQL = """
SELECT id, order_id, product_id, customer_id, pos_id, price, qty, order_date, date_registered
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id, customer_id, pos_id, price,
                                   qty, order_date ORDER BY id) AS rn
      FROM src_sales)
WHERE rn = 1
"""


def run_sales_trends_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue as it was known at each month's end."""
    return diagnostics.trends_history(_sales(spark, root))


SALES_TRENDS_HISTORY_SQL = f"""
WITH snapshots AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS snapshot_date FROM (
    SELECT unnest(generate_series(date_trunc('month', min(date_registered)),
                                  date_trunc('month', max(date_registered)), INTERVAL 1 MONTH)) AS m
    FROM src_sales))
SELECT snapshot_date, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS lines, CAST(sum({_REVENUE}) AS DOUBLE) AS value
FROM snapshots JOIN src_sales ON CAST(date_registered AS DATE) <= snapshot_date
WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def run_weather_sales_rate(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day and point of sale under each weather description."""
    return diagnostics.weather_sales_rate(_sales(spark, root), _weather(spark, root))


WEATHER_SALES_RATE_SQL = f"""
WITH counted AS (
  SELECT *, CAST(dt AS DATE) AS day FROM src_weather_data WHERE dt IS NOT NULL AND pos_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pos_id, CAST(dt AS DATE) ORDER BY dt DESC, id DESC) = 1),
held AS (
  SELECT pos_id, weather_des, day, least(
    coalesce(lead(day) OVER (PARTITION BY pos_id ORDER BY day) - 1, DATE '9999-01-01'),
    (SELECT max(order_date) FROM src_sales)) AS until FROM counted),
days AS (
  SELECT weather_des, CAST(sum(until - day + 1) AS BIGINT) AS pos_days
  FROM held WHERE until >= day GROUP BY weather_des),
sold AS (
  SELECT weather_des, count(*) AS lines, CAST(sum({_REVENUE}) AS DOUBLE) AS revenue
  FROM held h JOIN src_sales s ON s.pos_id = h.pos_id AND s.order_date BETWEEN h.day AND h.until
  GROUP BY weather_des)
SELECT d.weather_des, pos_days, coalesce(lines, 0) AS lines, coalesce(revenue, 0) AS revenue,
       coalesce(revenue, 0) / pos_days AS revenue_per_pos_day
FROM days d LEFT JOIN sold s ON s.weather_des IS NOT DISTINCT FROM d.weather_des
"""


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance."""
    return diagnostics.products_bought_together(read_table(spark, root, "src_sales"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, customer_id, order_date, product_id FROM src_sales),
n AS (SELECT count(*) AS baskets FROM (SELECT DISTINCT order_id, customer_id, order_date FROM src_sales)),
per AS (SELECT product_id, count(*) AS orders FROM items GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders FROM items a
  JOIN items b USING (order_id, customer_id, order_date) WHERE a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, p.orders, CAST(p.orders AS DOUBLE) * baskets / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs p, n, per a, per b WHERE a.product_id = product_a AND b.product_id = product_b
"""
