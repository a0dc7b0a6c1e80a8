"""Publishing the marts as stored tables.

The analytics job computes the customer, product, trend and weather marts
from the stored base tables with one snapshot date, and stores each one
clustered on its index key. By default a mart that already exists is left
as it is (its first snapshot stays); ``mode='overwrite'`` replaces it.

All marts share summaries of the sales. :func:`refresh_marts` stores these
summaries by load, so that it reads only the new lines.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import marts, summaries
from tillroll.session import checkpoint_root, materialize, work_dir
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse, fresh_warehouse

#: Marts stored in folders per year, so reads of one year prune the rest.
YEAR_PARTITIONED = ("sales_trends", "sales_weather")
MART_ORDER = ("sales_metrics_per_customer", "sales_metrics_per_product", "sales_trends",
              "sales_weather")
SUMMARIES = "sales_summaries"
PAIRS = "customer_products"


def today(spark: SparkSession) -> _dt.date:
    """The session's current date, fixed once for a whole publish."""
    return spark.range(1).select(F.current_date()).first()[0]


def store_mart(warehouse: Warehouse, table: str, mart: DataFrame, mode: str = "ignore") -> bool:
    """Store one mart clustered on its index key; returns whether it wrote."""
    partition = ("year",) if table in YEAR_PARTITIONED else ()
    return warehouse.write_once(table, mart, mode, cluster_by=marts.MART_INDEX_KEYS[table],
                                partition_by=partition)


def publish_marts(warehouse: Warehouse, sales: DataFrame, weather: DataFrame, as_of=None,
                  mode: str = "ignore") -> DataFrame:
    """Compute and store the four marts; returns (mart, row_count) per mart
    as stored after the run."""
    warehouse.create_namespace()
    shared = as_of if as_of is not None else today(warehouse.spark)
    if mode != "ignore" or not all(map(warehouse.exists, MART_ORDER)):
        grains = summaries.sales_by_grain(sales, summaries.new_pairs(sales))
        found = summaries.union_grains([materialize(rows, "sales-summaries") for rows in grains])
        for table, mart in summaries.marts_from_summaries(found, weather, shared).items():
            store_mart(warehouse, table, mart, mode)
    counts = warehouse.row_counts(MART_ORDER)
    return counts.select(F.col("table_name").alias("mart"), F.col("rows").alias("row_count"))


def _add_load(warehouse: Warehouse, table: str, schema: str, load: str, parts) -> DataFrame:
    """The rows of ``load`` in a table partitioned by load; if they are not there yet, the DataFrames
    ``parts(stored)`` are written to a folder of their own, one by one, which becomes their partition in one step."""
    name, key = warehouse.name(table), load.replace("\\", "\\\\").replace("'", "\\'")
    warehouse.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}, load STRING) USING parquet PARTITIONED BY (load)")
    if warehouse.spark.sql(f"SHOW PARTITIONS {name} PARTITION (load = '{key}')").isEmpty():
        path = os.path.join(warehouse.location or checkpoint_root(warehouse.spark), f"{table}-{uuid.uuid4().hex[:12]}")
        for rows in parts(warehouse.read(table)):
            rows.write.mode("append").parquet(path)
        warehouse.spark.sql(f"ALTER TABLE {name} ADD PARTITION (load = '{key}') LOCATION '{path}'")
    return warehouse.read(table).where(F.col("load") == load).drop("load")


def refresh_marts(warehouse: Warehouse, new_sales: DataFrame, load: str, weather: DataFrame, as_of=None) -> None:
    """Bring the four stored marts up to date with the sales lines of one load.

    ``new_sales`` are the lines that the load named ``load`` added, ``weather``
    all readings, old and new. The table ``customer_products`` gets the products
    that customers bought for the first time, then ``sales_summaries`` the
    lines' summaries, each as one partition. A load that is there already is not
    summarized again, so a refresh that stopped can be repeated, and the marts
    then follow from all summaries.
    """
    warehouse.create_namespace()
    pairs = _add_load(warehouse, PAIRS, "customer_id BIGINT, product_id BIGINT", load,
                      lambda stored: [summaries.new_pairs(new_sales, stored)])
    _add_load(warehouse, SUMMARIES, summaries.SUMMARY_SCHEMA, load,
              lambda _: summaries.sales_by_grain(new_sales, pairs))
    shared = as_of if as_of is not None else today(warehouse.spark)
    for table, mart in summaries.marts_from_summaries(warehouse.read(SUMMARIES), weather, shared).items():
        store_mart(warehouse, table, mart, "overwrite")


def run_analytics_publish(spark: SparkSession, root: str, as_of=None, mode: str = "ignore",
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the marts from the tables in ``root`` into ``warehouse``, by
    default a new namespace below the shared checkpoint folder."""
    target = warehouse or fresh_warehouse(spark, work_dir(spark, "marts"))
    return publish_marts(target, read_table(spark, root, "src_sales"),
                         read_table(spark, root, "src_weather_data"), as_of, mode)


WEATHER_MART_COLUMNS = ("year", "weather_des", "metric", "value", "snapshot_date")
#: Column order of each stored mart (year-partitioned tables store year last).
MART_COLUMNS = {
    "sales_metrics_per_customer": ("customer_id", "metric", "value", "snapshot_date"),
    "sales_metrics_per_product": ("product_id", "metric", "value", "snapshot_date"),
    "sales_trends": ("year", "trend_period", "thend_type", "value", "snapshot_date"),
    "sales_weather": WEATHER_MART_COLUMNS,
}


def read_mart(warehouse: Warehouse, table: str) -> DataFrame:
    """A stored mart with its columns in mart order; the customer mart comes
    in its read order (value descending, then customer and metric)."""
    mart = warehouse.read(table).select(*MART_COLUMNS[table])
    if table == "sales_metrics_per_customer":
        return marts.order_customer_metrics(mart)
    return mart

# Rows each mart holds after a first publish: five per customer, one per
# product plus the top pair, one per month and per quarter, and two per
# (year, description) plus one per (year, wind speed) over the weather join.
ANALYTICS_PUBLISH_SQL = """
WITH j AS (SELECT s.order_date, w.weather_des, w.wind_speed
           FROM src_sales s JOIN src_weather_data w ON s.pos_id = w.pos_id)
SELECT 'sales_metrics_per_customer' AS mart,
       5 * count(DISTINCT customer_id) AS row_count FROM src_sales
UNION ALL
SELECT 'sales_metrics_per_product',
       count(DISTINCT product_id) + (SELECT least(count(*), 1) FROM j) FROM src_sales
UNION ALL
SELECT 'sales_trends',
       (SELECT count(*) FROM (SELECT DISTINCT year(order_date), month(order_date) FROM src_sales))
     + (SELECT count(*) FROM (SELECT DISTINCT year(order_date), quarter(order_date) FROM src_sales))
UNION ALL
SELECT 'sales_weather',
       2 * (SELECT count(*) FROM (SELECT DISTINCT year(order_date), weather_des FROM j))
     + (SELECT count(*) FROM (SELECT DISTINCT year(order_date), wind_speed FROM j))
"""


def run_mart_clustered_write(spark: SparkSession, root: str, as_of=None,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Store the weather mart in year folders, each file sorted by
    (year, metric, weather_des), and read it back."""
    target = warehouse or fresh_warehouse(spark, work_dir(spark, "marts"))
    mart = marts.weather_metrics(read_table(spark, root, "src_sales"),
                                 read_table(spark, root, "src_weather_data"), as_of)
    target.write_once("sales_weather", mart, "ignore",
                      cluster_by=("year", "metric", "weather_des"), partition_by=("year",))
    return target.read("sales_weather").select(*WEATHER_MART_COLUMNS)
