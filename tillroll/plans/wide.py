"""Reports over the prepared wide file: how it splits into base tables.

Each ``run_*`` function takes a Spark session and the folder holding the
tables; ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import keys, normalize
from tillroll.sources.tables import read_table


def _wide(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wide_sales")


def _pos(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "src_pos_details")


def run_wide_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer tuples of the wide file."""
    return normalize.wide_customers(_wide(spark, root))


WIDE_DISTINCT_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id AS id, name, username, email FROM wide_sales
"""


def run_wide_distinct_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct exact coordinate pairs of the wide file."""
    return normalize.wide_locations(_wide(spark, root))


WIDE_DISTINCT_LOCATIONS_SQL = "SELECT DISTINCT latitude, longitude FROM wide_sales"


def run_wide_distinct_sales(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sales lines of the wide file, located by coordinates."""
    return normalize.wide_sales_lines(_wide(spark, root))


WIDE_DISTINCT_SALES_SQL = """
SELECT DISTINCT order_id, customer_id, product_id, latitude, longitude, price, quantity AS qty,
       order_date
FROM wide_sales
"""


def run_wide_distinct_weather(spark: SparkSession, root: str) -> DataFrame:
    """Distinct weather readings per location of the wide file."""
    return normalize.wide_weather_readings(_wide(spark, root))


WIDE_DISTINCT_WEATHER_SQL = """
SELECT DISTINCT latitude, longitude, weather_main AS weather, weather_description AS weather_des,
       main_temp AS temp, main_feels_like AS temp_feels_like, main_temp_min AS temp_min,
       main_temp_max AS temp_max, main_pressure AS pressure, main_humidity AS humidity,
       main_visibility AS visibility, wind_speed, wind_deg, dt
FROM wide_sales
"""


def run_coordinate_pos_lookup(spark: SparkSession, root: str) -> DataFrame:
    """(wide line id, pos id) for every stored point of sale at the same coordinates."""
    return normalize.coordinate_lookup(_wide(spark, root), _pos(spark, root))


COORDINATE_POS_LOOKUP_SQL = """
SELECT w.id, p.id AS pos_id
FROM wide_sales w JOIN src_pos_details p
  ON w.latitude = p.latitude AND w.longitude = p.longitude
"""


def run_pos_merge(spark: SparkSession, root: str) -> DataFrame:
    """Wide-file locations resolved to stored ids, new ones numbered above the maximum."""
    pos = _pos(spark, root)
    return normalize.merge_locations(normalize.wide_locations(_wide(spark, root)), pos,
                                     keys.max_id(pos))


def run_column_defaults_fill(spark: SparkSession, root: str) -> DataFrame:
    """New point-of-sale rows for unknown wide-file locations, defaults filled."""
    return normalize.new_pos_rows(normalize.wide_locations(_wide(spark, root)), _pos(spark, root))
