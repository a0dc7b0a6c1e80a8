"""Input rows that a load leaves out, stored with the reason.

A row is known by a hash of its kind, the file it came from and its raw text,
so loading the same input again stores nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.warehouse import Warehouse

REJECTS = "rejected_rows"
_SCHEMA = """reject_key STRING, kind STRING, source_file STRING, reason STRING, column_name STRING, raw STRING,
    copies BIGINT, date_registered TIMESTAMP_NTZ DEFAULT localtimestamp()"""


def raw_text(rows: DataFrame, columns: tuple[str, ...] | list[str]) -> Column:
    """The ``raw`` column of ``rows``, or the ``columns`` as JSON where there is none."""
    if "raw" in rows.columns:
        return F.col("raw")
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def store_rejects(warehouse: Warehouse, kind: str, rows: DataFrame) -> None:
    """Store ``rows`` (source_file, reason, column_name, raw) that are not stored yet.

    Equal rows of one file are stored once, with their number in ``copies``.
    """
    warehouse.create_namespace()
    warehouse.spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse.name(REJECTS)} ({_SCHEMA}) USING parquet")
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("source_file", "raw")]
    keyed = rows.select("source_file", "reason", "column_name", "raw",
                        F.sha2(F.concat_ws("\n", F.lit(kind), *parts), 256).alias("reject_key"))
    found = keyed.groupBy("reject_key").agg(
        F.lit(kind).alias("kind"), F.min("source_file").alias("source_file"),
        F.min_by("reason", F.struct("reason", "column_name")).alias("reason"),
        F.min_by("column_name", F.struct("reason", "column_name")).alias("column_name"),
        F.min("raw").alias("raw"), F.count("*").alias("copies"))
    stored = warehouse.read(REJECTS).where(F.col("kind") == kind).select("reject_key")
    warehouse.append(REJECTS, found.join(stored, "reject_key", "left_anti"))
