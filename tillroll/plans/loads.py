"""Load jobs: the prepared wide file and the users step.

Every load validates all of its batches before it writes anything, then
writes parents before children: customers, points of sale, sales, weather.
Writes are idempotent: a row already stored (same natural values) is not
written again, and a location already stored keeps its id, so a load that
stopped midway can simply be run again.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import diagnostics, keys, normalize, quality
from tillroll.session import materialize, work_dir
from tillroll.sources.files import WIDE_SALES_SCHEMA, read_csv_by_header
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse, fresh_warehouse

VIOLATIONS = "load_violations"
WIDE_STEPS = ("customers", "pos_details", "sales", "weather_data")
LOCATED_SALES_COLUMNS = ("order_id", "customer_id", "product_id", "latitude", "longitude", "price",
                         "qty", "order_date")
LOCATED_SALES_SCHEMA = ("order_id bigint, customer_id bigint, product_id bigint, latitude double, "
                        "longitude double, price double, qty int, order_date date")
SALES_NATURAL = ("order_id", "customer_id", "product_id", "pos_id", "price", "qty", "order_date")
WEATHER_NATURAL = tuple(c for c in schemas.column_names("weather_data")
                        if c not in ("id", "date_registered"))


_log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """A load stopped before writing because a batch broke a rule."""


def _same(columns: Sequence[str], left: str = "l", right: str = "r") -> Column:
    """Null-safe equality of two aliased frames on ``columns``."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def not_yet_stored(batch: DataFrame, stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` with no stored row equal on ``columns`` (NULL equals NULL)."""
    return batch.alias("l").join(stored.select(*columns).alias("r"), _same(columns), "left_anti")


def append_with_ids(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    """Number ``rows`` above the table's largest id and append them."""
    start_after = keys.max_id(warehouse.read(table))
    warehouse.append(table, keys.assign_surrogate_keys(rows, start_after))


def merge_pos_locations(warehouse: Warehouse, locations_df: DataFrame) -> DataFrame:
    """Merge distinct locations into the stored points of sale.

    A location already stored keeps its lowest id; new ones get fresh dense
    ids and are appended with the table's defaults (no name, validity from
    now to the 1900-01-01 placeholder, registered now). Returns the
    (latitude, longitude, pos_id, is_new) mapping as it was when the merge
    ran; running it again appends nothing, since every location is then
    stored.
    """
    warehouse.create_base_tables(["pos_details"])
    pos = warehouse.read("pos_details")
    mapping = materialize(normalize.merge_locations(locations_df, pos, keys.max_id(pos)),
                          "pos-merge")
    warehouse.append("pos_details", mapping.filter("is_new").select(
        F.col("pos_id").alias("id"), *normalize.LOCATION))
    return mapping


def wide_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The prepared wide file from headered CSV files; a file with values that
    do not parse is refused, with their number per column. The parsed rows are
    stored, since a load reads them many times."""
    scan = read_csv_by_header(spark, path, WIDE_SALES_SCHEMA, exponents=True)
    bad = {r["column_name"]: r["bad_values"] for r in scan.bad_values.filter("bad_values > 0").collect()}
    if bad:
        raise LoadError(f"values that do not parse, per column: {bad}")
    return materialize(scan.rows, "wide-rows")


class WideLoadResult(NamedTuple):
    """Broken rules, and the sales and weather rows written, with coordinates."""

    violations: DataFrame
    written_sales: DataFrame | None = None
    written_weather: DataFrame | None = None


def wide_violations(wide: DataFrame, stored_customers: DataFrame) -> DataFrame:
    """Wide-file rule violations, plus customer ids already stored with
    other values ('stored_key')."""
    batch = normalize.wide_customers(wide).alias("l")
    conflicts = batch.join(stored_customers.select("id", "name", "username", "email").alias("r"),
                           F.col("l.id") == F.col("r.id")).filter(
        ~_same(("name", "username", "email"))).select(
        F.lit("stored_key").alias("rule"), F.col("l.id").cast("string").alias("key"))
    return normalize.wide_batch_violations(wide).unionByName(conflicts).distinct()


def load_wide_file(warehouse: Warehouse, wide: DataFrame,
                   steps: Sequence[str] = WIDE_STEPS) -> WideLoadResult:
    """Split the wide file into the four base tables.

    Creates the namespace and tables if needed, checks the whole file, and
    only then writes the requested ``steps`` in order. Customers are the
    distinct tuples; every distinct location becomes a point of sale (a
    stored location keeps its lowest id); sales lines and weather readings
    are keyed to their point of sale by exact coordinates and made distinct.
    Rows already stored are skipped. A violation stops the load before it
    writes: every one is then appended to the table ``load_violations`` with
    the time of the check.
    """
    warehouse.create_base_tables()
    violations = materialize(wide_violations(wide, warehouse.read("customers")), "wide-violations")
    if not violations.isEmpty():
        report = violations.withColumn("checked_at", F.localtimestamp())
        warehouse.write_once(VIOLATIONS, report.limit(0))
        warehouse.append(VIOLATIONS, report)
        return WideLoadResult(violations)

    if "customers" in steps:
        fresh = not_yet_stored(normalize.wide_customers(wide), warehouse.read("customers"),
                               ("id", "name", "username", "email"))
        warehouse.append("customers", fresh)

    if "pos_details" in steps:
        merge_pos_locations(warehouse, normalize.wide_locations(wide))

    sales = readings = None
    if {"sales", "weather_data"} & set(steps):
        # One row per location, so the join keeps every line exactly once.
        pos_of = normalize.first_pos_per_location(warehouse.read("pos_details"))
        lines = materialize(wide.join(pos_of, list(normalize.LOCATION), "left"), "wide-lines")
        if not lines.filter(F.col("pos_id").isNull()).isEmpty():
            raise LoadError("sales lines were lost resolving their point of sale")
    if "sales" in steps:
        batch = lines.select("order_id", "customer_id", "product_id", "pos_id", *normalize.LOCATION, "price",
                             F.col("quantity").alias("qty"), "order_date").distinct()
        sales = materialize(not_yet_stored(batch, warehouse.read_partitions_of("sales", batch), SALES_NATURAL), "wide-sales")
        append_with_ids(warehouse, "sales", sales.drop(*normalize.LOCATION))
    if "weather_data" in steps:
        batch = lines.select("pos_id", *normalize.LOCATION, *[F.col(src).alias(dst) for src, dst in
                                                              normalize.WIDE_WEATHER_COLUMNS.items()]).distinct()
        readings = materialize(not_yet_stored(batch, warehouse.read("weather_data"), WEATHER_NATURAL),
                               "wide-weather")
        append_with_ids(warehouse, "weather_data", readings.drop(*normalize.LOCATION))
    return WideLoadResult(violations, sales, readings)


def run_wide_file_load(spark: SparkSession, root: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Load the wide file into empty base tables; returns the sales lines
    written, located by coordinates. A file that breaks a rule is not
    loaded at all: the violations are stored in ``load_violations``, and no
    rows are returned."""
    target = warehouse or fresh_warehouse(spark, work_dir(spark, "wide-load"))
    result = load_wide_file(target, read_table(spark, root, "wide_sales"))
    if result.written_sales is None:
        _log.warning("wide file breaks the load rules, nothing written: see %s", target.name(VIOLATIONS))
        return spark.createDataFrame([], LOCATED_SALES_SCHEMA)
    return result.written_sales.select(*LOCATED_SALES_COLUMNS)


# The sales lines a first load into empty tables writes: each distinct
# location is one point of sale, so lines distinct by location are the
# lines distinct by point of sale.
WIDE_FILE_LOAD_SQL = """
SELECT DISTINCT order_id, customer_id, product_id, latitude, longitude, price, quantity AS qty,
       order_date
FROM wide_sales
"""


def load_customers(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """The users step: flatten user records, keep (id, name, username,
    email), check them, and append the batch if nothing is wrong.

    Returns the violations as (id, rule); when there are any, nothing is
    written. New customers get ``date_registered`` from the table default.
    """
    warehouse.create_base_tables(["customers"])
    flat = normalize.flatten_struct_columns(users)
    violations = quality.customer_batch_violations(flat, warehouse.read("customers"))
    found = materialize(violations, "customer-violations")
    if found.isEmpty():
        warehouse.append("customers", quality.user_batch(flat))
    return found


def merge_customer_profiles(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Merge incoming user records into the stored customers table.

    The latest valid record of each id wins (``normalize.upsert_customers``);
    stored customers keep their registration time and new ids get the run
    time. The merged rows replace the table's contents as a new version
    (``Warehouse.replace``), so running the merge again with the same input
    leaves the same rows. Returns the merged rows with their ``source``.
    """
    warehouse.create_base_tables(["customers"])
    stored = warehouse.read("customers")
    registered = stored.groupBy("id").agg(F.min("date_registered").alias("date_registered"))
    merged = materialize(
        normalize.upsert_customers(stored, users)
        .join(registered, "id", "left")
        .withColumn("date_registered", F.coalesce("date_registered", F.localtimestamp())),
        "customer-merge")
    warehouse.replace("customers", merged)
    return merged.select("id", "name", "username", "email", "source")


def remove_repeated_sales(warehouse: Warehouse) -> int:
    """Rewrite the sales table without repeated loads (see
    ``diagnostics.deduplicated_sales``) as a new table version; returns how
    many rows were left out. Running it again leaves the table as it is."""
    sales = warehouse.read("sales")
    kept = materialize(diagnostics.deduplicated_sales(sales), "deduplicated-sales")
    removed = sales.count() - kept.count()
    if removed:
        warehouse.replace("sales", kept)
    return removed


def consolidate_pos(warehouse: Warehouse) -> DataFrame:
    """Merge points of sale stored twice at exactly one location into the one
    with the lowest id, and move their sales lines and readings to it.

    Of the sales, only the order months that hold a line to move are written
    again. Each table gets a new version (``Warehouse.replace``), points of sale last, so a run that stops midway leaves no line without its point of
    sale and can be run again. Returns, per point of sale that stays, how many
    were merged into it and the lines and readings it then has.
    """
    pos = warehouse.read("pos_details")
    located = pos.dropna(subset=list(normalize.LOCATION))
    first = normalize.first_pos_per_location(located)
    moves = materialize(located.select("id", *normalize.LOCATION).join(first, list(normalize.LOCATION)).filter(
        F.col("id") != F.col("pos_id")).select(F.col("id").alias("old"), F.col("pos_id").alias("new")), "pos-moves")
    if not moves.isEmpty():
        move = lambda rows: rows.join(moves, rows["pos_id"] == moves["old"], "left").withColumn(
            "pos_id", F.coalesce("new", "pos_id"))
        old = moves.select(F.col("old").alias("pos_id"))
        if column := warehouse.partition_column("sales"):
            touched = [r[0] for r in warehouse.read("sales").join(old, "pos_id", "left_semi").select(column).distinct().collect()]
            if touched:
                warehouse.replace_partitions("sales", move(warehouse.read_partitions("sales", touched)), touched)
        else:
            warehouse.replace("sales", move(warehouse.read("sales")))
        warehouse.replace("weather_data", move(warehouse.read("weather_data")))
        warehouse.replace("pos_details", pos.join(moves, pos["id"] == moves["old"], "left_anti"))
    result = warehouse.read("pos_details").select(F.col("id").alias("pos_id"), *normalize.LOCATION)
    for name, rows in (("merged_pos", moves.select(F.col("new").alias("pos_id"))),
                       ("lines", warehouse.read("sales").select("pos_id")),
                       ("readings", warehouse.read("weather_data").select("pos_id"))):
        counts = rows.groupBy("pos_id").agg(F.count(F.lit(1)).alias(name))
        result = result.join(counts, "pos_id", "left")
    return result.fillna(0, ["merged_pos", "lines", "readings"])


POS_CONSOLIDATION_SQL = """
WITH first AS (SELECT id, min(id) OVER (PARTITION BY latitude, longitude) AS stays FROM src_pos_details),
moved_sales AS (SELECT coalesce(stays, pos_id) AS pos_id FROM src_sales s LEFT JOIN first f ON f.id = s.pos_id),
moved_weather AS (SELECT coalesce(stays, pos_id) AS pos_id FROM src_weather_data w LEFT JOIN first f ON f.id = w.pos_id)
SELECT id AS pos_id, latitude, longitude,
       (SELECT count(*) FROM first f WHERE f.stays = p.id AND f.id <> p.id) AS merged_pos,
       (SELECT count(*) FROM moved_sales s WHERE s.pos_id = p.id) AS lines,
       (SELECT count(*) FROM moved_weather w WHERE w.pos_id = p.id) AS readings
FROM src_pos_details p WHERE id IN (SELECT stays FROM first)
"""
