"""Scans of stored tables kept as Parquet files in one folder.

Reading through ``spark.read.parquet`` keeps predicate pushdown and column
pruning: only the columns and row groups a query needs are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Stored base tables of the sales model.
BASE_TABLES = ("src_sales", "src_customers", "src_pos_details", "src_weather_data")
#: Landed inputs of the load jobs.
LANDED_TABLES = ("incoming_sales", "user_payloads", "weather_payloads", "wide_sales")


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives below ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a whole stored table."""
    return spark.read.parquet(table_path(root, name))
