"""Jobs over landed inputs: raw sales lines, user records, weather responses.

These run before a load: they check the batches against the load rules,
number new rows, give raw lines their locations, and turn weather
responses into readings. Each ``run_*`` function takes a Spark session and
the folder holding the tables; ``*_SQL`` constants state the same results
in SQL over the tables where SQL can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import keys, locations, normalize, quality, weather
from tillroll.sources.tables import read_table

#: Seed of the location draws when none is given.
DEFAULT_SEED = 42


def _incoming(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incoming_sales")


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_payloads")


def _stored_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "src_customers")


# A real YYYY-MM-DD date after trimming spaces.
_VALID_DATE = ("(regexp_matches(trim(order_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
               "AND TRY_CAST(trim(order_date) AS DATE) IS NOT NULL)")
_BLANK_DATE = "(order_date IS NULL OR trim(order_date) = '')"
_BAD_DATE = f"(NOT {_BLANK_DATE} AND NOT coalesce({_VALID_DATE}, false))"
_SALES_MISSING = ("(order_id IS NULL OR customer_id IS NULL OR product_id IS NULL "
                  f"OR quantity IS NULL OR price IS NULL OR {_BLANK_DATE})")
_LONG_TEXT = "(length(name) > 100 OR length(username) > 100 OR length(email) > 100)"


def run_raw_lines_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines with an order id per customer: its number of location draws."""
    return locations.raw_lines_per_customer(_incoming(spark, root))


RAW_LINES_PER_CUSTOMER_SQL = """
SELECT customer_id, count(order_id) AS lines
FROM incoming_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def run_not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Missing required values per landed table and column."""
    return quality.not_null_violations(_incoming(spark, root), _users(spark, root))


NOT_NULL_VIOLATIONS_SQL = f"""
SELECT * FROM (
  SELECT 'incoming_sales' AS table_name, 'order_id' AS column_name,
         count(*) FILTER (WHERE order_id IS NULL) AS violations FROM incoming_sales
  UNION ALL SELECT 'incoming_sales', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM incoming_sales
  UNION ALL SELECT 'incoming_sales', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM incoming_sales
  UNION ALL SELECT 'incoming_sales', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM incoming_sales
  UNION ALL SELECT 'incoming_sales', 'price', count(*) FILTER (WHERE price IS NULL) FROM incoming_sales
  UNION ALL SELECT 'incoming_sales', 'order_date', count(*) FILTER (WHERE {_BLANK_DATE}) FROM incoming_sales
  UNION ALL SELECT 'user_payloads', 'id', count(*) FILTER (WHERE id IS NULL) FROM user_payloads
  UNION ALL SELECT 'user_payloads', 'email', count(*) FILTER (WHERE email IS NULL) FROM user_payloads
) WHERE violations > 0
"""


def run_primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids the user batch repeats with other values or already stores."""
    return quality.primary_key_violations(_users(spark, root), _stored_customers(spark, root))


PRIMARY_KEY_VIOLATIONS_SQL = """
WITH batch AS (SELECT DISTINCT id, name, username, email FROM user_payloads)
SELECT id, 'repeated' AS reason FROM batch GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT DISTINCT b.id, 'stored' FROM batch b WHERE EXISTS (SELECT 1 FROM src_customers c WHERE c.id = b.id)
"""


def run_foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines per customer id that is neither stored nor in the user batch."""
    return quality.foreign_key_orphans(_incoming(spark, root), _stored_customers(spark, root),
                                       _users(spark, root))


FOREIGN_KEY_ORPHANS_SQL = """
SELECT customer_id, count(*) AS lines FROM incoming_sales s
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.id = s.customer_id)
  AND NOT EXISTS (SELECT 1 FROM user_payloads u WHERE u.id = s.customer_id)
GROUP BY customer_id
"""


def run_type_violations(spark: SparkSession, root: str) -> DataFrame:
    """Landed values that do not fit their column: bad dates, over-long texts."""
    return quality.type_violations(_incoming(spark, root), _users(spark, root))


TYPE_VIOLATIONS_SQL = f"""
SELECT 'incoming_sales' AS table_name, 'order_date' AS column_name, order_date AS value, count(*) AS rows
FROM incoming_sales WHERE {_BAD_DATE} GROUP BY order_date
UNION ALL
SELECT 'user_payloads', c, v, count(*) FROM (
  SELECT 'name' AS c, name AS v FROM user_payloads
  UNION ALL SELECT 'username', username FROM user_payloads
  UNION ALL SELECT 'email', email FROM user_payloads)
WHERE length(v) > 100 GROUP BY c, v
"""


def run_batch_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """All six load rules over the landed batches; the load may write if all are 0."""
    return quality.batch_validation_report(_incoming(spark, root), _users(spark, root),
                                           _stored_customers(spark, root))


BATCH_VALIDATION_REPORT_SQL = f"""
WITH batch AS (SELECT DISTINCT id, name, username, email FROM user_payloads),
pk AS (SELECT id FROM batch GROUP BY id HAVING count(*) >= 2
       UNION SELECT id FROM batch b WHERE EXISTS (SELECT 1 FROM src_customers c WHERE c.id = b.id))
SELECT 'incoming_sales' AS table_name, 'not_null' AS rule,
       count(*) FILTER (WHERE {_SALES_MISSING}) AS violations FROM incoming_sales
UNION ALL SELECT 'incoming_sales', 'type', count(*) FILTER (WHERE {_BAD_DATE}) FROM incoming_sales
UNION ALL SELECT 'incoming_sales', 'foreign_key', count(*) FROM incoming_sales s
  WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.id = s.customer_id)
    AND NOT EXISTS (SELECT 1 FROM user_payloads u WHERE u.id = s.customer_id)
UNION ALL SELECT 'user_payloads', 'not_null', count(*) FILTER (WHERE email IS NULL) FROM user_payloads
UNION ALL SELECT 'user_payloads', 'type', count(*) FILTER (WHERE {_LONG_TEXT}) FROM user_payloads
UNION ALL SELECT 'user_payloads', 'primary_key', count(*) FROM pk
"""


def run_landing_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct lines, invalid lines and landing times per landed file."""
    return quality.landing_file_stats(_incoming(spark, root))


LANDING_FILE_STATS_SQL = f"""
WITH d AS (
  SELECT order_id, customer_id, product_id, quantity, price, order_date, source_file, landed_at,
         count(*) AS copies,
         bool_or({_SALES_MISSING} OR {_BAD_DATE}) AS invalid
  FROM incoming_sales
  GROUP BY order_id, customer_id, product_id, quantity, price, order_date, source_file, landed_at)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS lines, count(*) AS distinct_lines,
       CAST(sum(CASE WHEN invalid THEN copies ELSE 0 END) AS BIGINT) AS invalid_lines,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM d GROUP BY source_file
"""


def run_surrogate_key_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Distinct incoming lines numbered above the largest stored sales id."""
    start_after = keys.max_id(read_table(spark, root, "src_sales"))
    return keys.assign_surrogate_keys(_incoming(spark, root).distinct(), start_after)


def run_locations_in_bounds(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded uniform point in the region's box for every stored sales line."""
    return locations.points_in_box(read_table(spark, root, "src_sales"), seed)


def _unit_hash_sql(parts: str) -> str:
    return (f"(CAST(('0x' || substr(md5({parts}), 1, 8)) AS UBIGINT)::DOUBLE "
            "/ 4294967296.0::DOUBLE)")


LOCATIONS_IN_BOUNDS_SQL = f"""
SELECT id,
  35.1469915::DOUBLE + {_unit_hash_sql(f"'{DEFAULT_SEED}:' || id || ':lat'")}
      * (38.3134395::DOUBLE - 35.1469915::DOUBLE) AS latitude,
  136.6144705::DOUBLE + {_unit_hash_sql(f"'{DEFAULT_SEED}:' || id || ':lon'")}
      * (140.1449626::DOUBLE - 136.6144705::DOUBLE) AS longitude
FROM src_sales
"""


def run_location_reuse_draws(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per customer, seeded location draws where later draws reuse earlier places."""
    return locations.location_reuse_draws(_incoming(spark, root), seed)


def run_line_position_match(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Raw lines ranked per customer in arrival order, matched to the
    customer's draws from the end of the list."""
    incoming = _incoming(spark, root)
    return locations.assign_locations(incoming, seed).select(
        *incoming.columns, "line_no", F.col("draw_no").cast("int").alias("draw_no"), "latitude", "longitude")


def run_location_assignment(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every landed line with its seeded location (NULL when no draw is left)."""
    return locations.assign_locations(_incoming(spark, root), seed)


def run_location_assignment_pos(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The new points of sale that the landed lines need, with the lines at each."""
    return locations.lines_per_location(run_location_assignment(spark, root, seed))


def run_weather_request_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct request locations (coordinates rounded to four decimals)."""
    return weather.request_keys(read_table(spark, root, "src_pos_details"))


WEATHER_REQUEST_KEYS_SQL = """
SELECT round_even(latitude * 10000, 0) / 10000 AS request_lat,
       round_even(longitude * 10000, 0) / 10000 AS request_lon, count(*) AS pos_count
FROM src_pos_details GROUP BY 1, 2
"""


def run_weather_payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every successful landed weather response."""
    return weather.parse_weather_payloads(read_table(spark, root, "weather_payloads"))


_PARSED_PAYLOADS_SQL = """
SELECT request_lat, request_lon, fetched_at,
  json_extract_string(body, '$.weather[0].main') AS weather,
  json_extract_string(body, '$.weather[0].description') AS weather_des,
  CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS temp,
  CAST(json_extract(body, '$.main.feels_like') AS DOUBLE) AS feels_like,
  CAST(json_extract(body, '$.main.temp_min') AS DOUBLE) AS temp_min,
  CAST(json_extract(body, '$.main.temp_max') AS DOUBLE) AS temp_max,
  CAST(json_extract(body, '$.main.pressure') AS DOUBLE) AS pressure,
  CAST(json_extract(body, '$.main.humidity') AS DOUBLE) AS humidity,
  CAST(json_extract(body, '$.visibility') AS DOUBLE) AS visibility,
  CAST(json_extract(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
  CAST(json_extract(body, '$.wind.deg') AS DOUBLE) AS wind_deg,
  json_extract_string(body, '$.sys.country') AS country,
  coalesce(json_array_length(body, '$.weather'), 0) > 0 AS has_condition
FROM weather_payloads WHERE status = 200 AND body IS NOT NULL
"""

WEATHER_PAYLOAD_PARSE_SQL = f"""
SELECT request_lat, request_lon, fetched_at, weather, weather_des, temp, feels_like, temp_min,
       temp_max, pressure, humidity, visibility, wind_speed, wind_deg, country,
       has_condition AND temp IS NOT NULL AND temp_min IS NOT NULL AND temp_max IS NOT NULL
         AND pressure IS NOT NULL AND humidity IS NOT NULL AND visibility IS NOT NULL
         AND wind_speed IS NOT NULL AND wind_deg IS NOT NULL AS complete
FROM ({_PARSED_PAYLOADS_SQL})
"""


def run_weather_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Weather rows per point of sale from the landed responses for its location."""
    result = weather.enrich_pos_weather(read_table(spark, root, "src_pos_details"),
                                        read_table(spark, root, "weather_payloads"))
    return result.rows


WEATHER_ENRICHMENT_SQL = f"""
WITH p AS (SELECT * FROM ({WEATHER_PAYLOAD_PARSE_SQL}) WHERE complete),
pos AS (SELECT id, round_even(latitude * 10000, 0) / 10000 AS request_lat,
               round_even(longitude * 10000, 0) / 10000 AS request_lon FROM src_pos_details)
SELECT DISTINCT pos.id AS pos_id, weather, weather_des, temp, temp AS temp_feels_like, temp_min,
       temp_max, pressure, humidity, visibility, wind_speed, wind_deg, fetched_at AS dt
FROM p JOIN pos ON p.request_lat = pos.request_lat AND p.request_lon = pos.request_lon
WHERE weather IS NOT NULL AND weather_des IS NOT NULL
"""


def run_weather_enrichment_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed weather responses that give no weather row, each with its reason."""
    return weather.rejected_responses(read_table(spark, root, "src_pos_details"), read_table(spark, root, "weather_payloads"))


WEATHER_ENRICHMENT_REJECTS_SQL = """
WITH pos AS (SELECT DISTINCT round_even(latitude * 10000, 0) / 10000 AS lat, round_even(longitude * 10000, 0) / 10000 AS lon
             FROM src_pos_details)
SELECT request_lat, request_lon, fetched_at, status, reason FROM (
  SELECT w.*, CASE
    WHEN status IS DISTINCT FROM 200 THEN 'failed_status'
    WHEN body IS NULL THEN 'missing_body'
    WHEN json_extract_string(body, '$.weather[0].main') IS NULL
      OR json_extract_string(body, '$.weather[0].description') IS NULL
      OR json_extract_string(body, '$.main.temp') IS NULL OR json_extract_string(body, '$.main.temp_min') IS NULL
      OR json_extract_string(body, '$.main.temp_max') IS NULL OR json_extract_string(body, '$.main.pressure') IS NULL
      OR json_extract_string(body, '$.main.humidity') IS NULL OR json_extract_string(body, '$.visibility') IS NULL
      OR json_extract_string(body, '$.wind.speed') IS NULL OR json_extract_string(body, '$.wind.deg') IS NULL
      THEN 'incomplete'
    WHEN pos.lat IS NULL THEN 'no_pos' END AS reason
  FROM weather_payloads w LEFT JOIN pos ON w.request_lat = pos.lat AND w.request_lon = pos.lon)
WHERE reason IS NOT NULL
"""


def run_user_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Landed user records with nested fields flattened into path-named columns."""
    return normalize.flatten_struct_columns(_users(spark, root))


USER_FLATTEN_SQL = """
SELECT id, name, username, email, address.street AS address_street, address.suite AS address_suite,
       address.city AS address_city, address.zipcode AS address_zipcode,
       address.geo.lat AS address_geo_lat, address.geo.lng AS address_geo_lng, phone, website,
       company.name AS company_name, company.catch_phrase AS company_catch_phrase,
       company.bs AS company_bs, fetched_at
FROM user_payloads
"""


def run_customer_profile_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stored customers merged with the latest valid landed user record per id."""
    return normalize.upsert_customers(_stored_customers(spark, root), _users(spark, root))


CUSTOMER_PROFILE_UPSERT_SQL = """
WITH v AS (SELECT * FROM user_payloads
           WHERE email IS NOT NULL AND coalesce(length(name), 0) <= 100
             AND coalesce(length(username), 0) <= 100 AND length(email) <= 100),
best AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, email DESC,
                                      name DESC NULLS LAST, username DESC NULLS LAST) AS rn FROM v),
kept AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY email DESC NULLS LAST,
                                      name DESC NULLS LAST, username DESC NULLS LAST) AS rn
         FROM src_customers c WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.id = c.id))
SELECT id, name, username, email, 'payload' AS source FROM best WHERE rn = 1
UNION ALL
SELECT id, name, username, email, 'stored' FROM kept WHERE rn = 1
"""


def run_weather_payload_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete response per request location, over the whole
    landed table at once (the batch form of the weather stream)."""
    parsed = weather.parse_weather_payloads(read_table(spark, root, "weather_payloads"),
                                            keep_body=True)
    return weather.latest_usable_payload(parsed)


WEATHER_PAYLOAD_LATEST_SQL = """
WITH p AS (
  SELECT request_lat, request_lon, fetched_at, body,
    json_extract_string(body, '$.weather[0].main') AS weather,
    json_extract_string(body, '$.weather[0].description') AS weather_des,
    CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS temp,
    CAST(json_extract(body, '$.main.feels_like') AS DOUBLE) AS feels_like,
    CAST(json_extract(body, '$.main.temp_min') AS DOUBLE) AS temp_min,
    CAST(json_extract(body, '$.main.temp_max') AS DOUBLE) AS temp_max,
    CAST(json_extract(body, '$.main.pressure') AS DOUBLE) AS pressure,
    CAST(json_extract(body, '$.main.humidity') AS DOUBLE) AS humidity,
    CAST(json_extract(body, '$.visibility') AS DOUBLE) AS visibility,
    CAST(json_extract(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
    CAST(json_extract(body, '$.wind.deg') AS DOUBLE) AS wind_deg,
    coalesce(json_array_length(body, '$.weather'), 0) > 0 AS has_condition
  FROM weather_payloads WHERE status = 200 AND body IS NOT NULL),
u AS (SELECT *, row_number() OVER (PARTITION BY request_lat, request_lon
                                   ORDER BY fetched_at DESC, body DESC) AS rn
      FROM p WHERE has_condition AND temp IS NOT NULL AND temp_min IS NOT NULL
        AND temp_max IS NOT NULL AND pressure IS NOT NULL AND humidity IS NOT NULL
        AND visibility IS NOT NULL AND wind_speed IS NOT NULL AND wind_deg IS NOT NULL)
SELECT request_lat, request_lon, fetched_at, weather, weather_des, temp, feels_like, humidity,
       wind_speed
FROM u WHERE rn = 1
"""
