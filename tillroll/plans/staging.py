"""Staging point-of-sale coordinates as CSV for other systems.

Coordinates are written as headered CSV and read back by header name with
declared types. Doubles are written in round-trip form, so a later join on
exact coordinates still finds every point of sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import work_dir
from tillroll.sources import files
from tillroll.sources.tables import read_table


def stage_pos_coordinates(spark: SparkSession, pos: DataFrame, folder: str) -> DataFrame:
    """Write (id, latitude, longitude) to ``folder``, replacing its content,
    and return the folder read back with declared types."""
    files.export_csv(pos.select("id", "latitude", "longitude"), folder, mode="overwrite")
    return files.read_csv_by_header(spark, folder, files.POS_COORDINATES_SCHEMA, exponents=True).rows


def run_staging_csv_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stage the stored points of sale, by default into a new folder below
    the shared checkpoint folder."""
    target = folder or work_dir(spark, "staging-pos")
    return stage_pos_coordinates(spark, read_table(spark, root, "src_pos_details"), target)


STAGING_CSV_EXPORT_SQL = "SELECT id, latitude, longitude FROM src_pos_details"
