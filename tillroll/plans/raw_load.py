"""The raw load: landed sales lines, user records and weather responses
become new rows of the four base tables; and filling gaps in the weather.

Each step writes one table and first looks up what is already stored:
customers, points of sale, weather, sales. A load that stopped midway is
completed by running it again with the same input and seed.

Weather comes from responses landed before, and for locations without one from
a service call that the caller supplies. Answers are stored in the table
``weather_responses`` before they are parsed, so a rerun asks only for what is
still missing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import strict_iso_date
from tillroll.operators import locations, normalize, quality, weather
from tillroll.plans import rejects
from tillroll.plans.loads import (
    SALES_NATURAL,
    LoadError,
    append_with_ids,
    merge_pos_locations,
    not_yet_stored,
)
from tillroll.session import materialize
from tillroll.sources.files import RAW_SALES_SCHEMA, read_csv_by_header
from tillroll.sources.services import RESPONSE_SCHEMA, fetch_in_batches
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse

RESPONSES = "weather_responses"
RESPONSE_COLUMNS = ("request_lat", "request_lon", "fetched_at", "status", "body")

#: Answers a request for (latitude, longitude) with an HTTP status and a body.
Fetch = Callable[[float, float], tuple[int, str]]


class RawLoadResult(NamedTuple):
    """The validation report, rows written per table, and lines left out."""

    report: DataFrame
    written: DataFrame | None
    quarantined: DataFrame | None = None


def land_missing_responses(warehouse: Warehouse, pos: DataFrame, payloads: DataFrame,
                           fetch: Fetch | None, tasks: int) -> DataFrame:
    """Ask for each location of ``pos`` that has no usable response, once, and
    store the answers. Returns all answers stored so far."""
    spark = warehouse.spark
    warehouse.write_once(RESPONSES, spark.createDataFrame([], RESPONSE_SCHEMA))
    if fetch is not None:
        landed = payloads.select(*RESPONSE_COLUMNS).unionByName(warehouse.read(RESPONSES))
        usable = weather.usable_responses(landed).select("request_lat", "request_lon")
        missing = materialize(
            weather.request_keys(pos.dropna(subset=list(normalize.LOCATION)))
            .join(usable, ["request_lat", "request_lon"], "left_anti"), "weather-requests")
        fetch_in_batches(missing, fetch, lambda answers: warehouse.append(RESPONSES, answers), tasks)
    return warehouse.read(RESPONSES)


class GapFill(NamedTuple):
    """Weather rows added, and answers that could not be used."""

    added: DataFrame
    failed: DataFrame


def fill_weather_gaps(warehouse: Warehouse, pos: DataFrame, payloads: DataFrame, fetch: Fetch,
                      tasks: int = 16) -> GapFill:
    """Request weather for every location of ``pos`` without a usable response
    and append the answers as weather rows, one per point of sale there.

    ``payloads`` are the responses landed by other jobs. Locations whose
    request failed are asked for again by the next run.
    """
    warehouse.create_base_tables(["weather_data"])
    answers = land_missing_responses(warehouse, pos, payloads, fetch, tasks)
    latest = weather.latest_per_location(weather.usable_responses(answers))
    added = materialize(not_yet_stored(weather.weather_rows(pos, latest), warehouse.read("weather_data"),
                                       ("pos_id", "dt")), "gap-readings")
    append_with_ids(warehouse, "weather_data", added)
    return GapFill(added, weather.rejected_responses(pos, answers))


def _new_customers(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    stored = warehouse.read("customers").select("id")
    return quality.accepted_users(users).join(stored, "id", "left_anti")


def _new_sales(warehouse: Warehouse, located: DataFrame) -> DataFrame:
    """The located lines with their point of sale, without those stored before.

    Only stored sales of the batch's order months are compared.
    """
    pos_of = normalize.first_pos_per_location(warehouse.read("pos_details"))
    if not located.join(pos_of, list(normalize.LOCATION), "left_anti").isEmpty():
        raise LoadError("sales lines were lost resolving their point of sale")
    sales = located.join(pos_of, list(normalize.LOCATION)).select(
        "order_id", "customer_id", "product_id", "pos_id", "price", F.col("quantity").alias("qty"),
        strict_iso_date("order_date").alias("order_date")).distinct()
    stored = warehouse.read_partitions_of("sales", sales)
    return not_yet_stored(sales, stored, SALES_NATURAL)


def _file_of(rows: DataFrame) -> Column:
    named = F.col("source_file") if "source_file" in rows.columns else F.lit(None).cast("string")
    return named.alias("source_file")


def _traced_lines(quarantined: DataFrame) -> DataFrame:
    """What the reject store keeps of lines left out. A text that did not parse
    is a bad value, not a missing one."""
    bad = F.col("bad_column") if "bad_column" in quarantined.columns else F.lit(None).cast("string")
    raw = rejects.raw_text(quarantined, quality.LANDED_SALES_COLUMNS[:6])
    return quarantined.select(
        "source_file", F.when(bad.isNotNull(), "bad_value").otherwise(F.col("reason")).alias("reason"),
        F.coalesce(bad, quality.rejected_column(quarantined)).alias("column_name"), raw.alias("raw"))


def load_raw_batch(warehouse: Warehouse, incoming: DataFrame, users: DataFrame,
                   payloads: DataFrame, seed: int, quarantine: bool = False,
                   fetch: Fetch | None = None, tasks: int = 16) -> RawLoadResult:
    """Load landed sales lines and user records into the base tables.

    Every rule is checked first (see ``quality.batch_validation_report``);
    user records equal to a stored customer break none. By default any
    violation stops the load before it writes. With ``quarantine`` the valid
    part is loaded, and the lines and user records left out are stored in
    ``rejected_rows`` with the reason, the column behind it and their raw text
    (see ``plans.rejects``). ``incoming`` may have the columns ``raw`` and
    ``bad_column`` of a CSV scan for that.

    Lines get seeded locations (``locations.assign_locations``). Each new
    location becomes a point of sale with one weather reading: the latest
    usable response for its rounded location, in ``payloads`` or answered by
    ``fetch(latitude, longitude)``, called from at most ``tasks`` tasks at
    once. Without ``fetch``, a point of sale whose location has no response
    gets no reading until a later run. Returns the validation report, (table_name,
    rows) written per table, and the lines left out.
    """
    warehouse.create_base_tables()
    stored = warehouse.read("customers")
    fresh_users = not_yet_stored(users, stored, quality.USER_TUPLE)
    report = materialize(quality.batch_validation_report(incoming, fresh_users, stored), "validation-report")
    if not quarantine and not report.filter(F.col("violations") > 0).isEmpty():
        return RawLoadResult(report, None)

    written = {}
    left_out = quality.rejected_users(users, stored)
    rejects.store_rejects(warehouse, "users", left_out.select(
        _file_of(left_out), "reason", "column_name", rejects.raw_text(left_out, users.columns).alias("raw")))
    customers = materialize(_new_customers(warehouse, users), "new-customers")
    warehouse.append("customers", customers)
    written["customers"] = customers.count()

    checked = materialize(quality.rejected_lines(incoming, warehouse.read("customers")), "checked-lines")
    quarantined = checked.filter(F.col("reason").isNotNull())
    rejects.store_rejects(warehouse, "sales", _traced_lines(quarantined))
    lines = checked.filter(F.col("reason").isNull()).select(*quality.LANDED_SALES_COLUMNS)
    located = materialize(locations.assign_locations(lines, seed), "located-lines")

    mapping = merge_pos_locations(warehouse, locations.distinct_locations(located))
    written["pos_details"] = mapping.filter("is_new").count()

    without_weather = mapping.select(F.col("pos_id").alias("id"), *normalize.LOCATION).join(
        warehouse.read("weather_data").select(F.col("pos_id").alias("id")), "id", "left_anti")
    pos = materialize(without_weather, "pos-without-weather")
    answers = land_missing_responses(warehouse, pos, payloads, fetch, tasks)
    responses = payloads.select(*RESPONSE_COLUMNS).unionByName(answers)
    readings = materialize(weather.weather_rows(
        pos, weather.latest_per_location(weather.usable_responses(responses))), "new-readings")
    append_with_ids(warehouse, "weather_data", readings)
    written["weather_data"] = readings.count()

    sales = materialize(_new_sales(warehouse, located), "new-sales")
    append_with_ids(warehouse, "sales", sales)
    written["sales"] = sales.count()
    counts = warehouse.spark.createDataFrame(list(written.items()), "table_name string, rows long")
    return RawLoadResult(report, counts, quarantined)


def lines_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sales lines of headered CSV files, as landed lines for the raw load.

    Fields that do not parse are NULL, so their lines are left out by it, with
    the texts as they were in the file. A line landed when its file was last
    written, so that reading the files again gives the same lines. The files
    are parsed once, into the shared working folder.
    """
    rows = materialize(read_csv_by_header(spark, path, RAW_SALES_SCHEMA).traced, "landed-lines")
    return rows.withColumn("order_date", F.col("order_date").cast("string"))


def run_raw_sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed sales lines that a load in quarantine mode leaves out, with the reason."""
    customers = read_table(spark, root, "src_customers").select("id").unionByName(
        quality.accepted_users(read_table(spark, root, "user_payloads")).select("id"))
    return quality.rejected_lines(read_table(spark, root, "incoming_sales"), customers).filter(
        F.col("reason").isNotNull())


RAW_SALES_QUARANTINE_SQL = """
WITH users AS (SELECT DISTINCT id, name, username, email FROM user_payloads),
accepted AS (SELECT id FROM users GROUP BY id HAVING count(*) = 1 AND bool_and(email IS NOT NULL
  AND length(coalesce(name, '')) <= 100 AND length(coalesce(username, '')) <= 100 AND length(email) <= 100)),
known AS (SELECT id FROM src_customers UNION SELECT id FROM accepted),
checked AS (SELECT *, CASE
  WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL OR price IS NULL
    OR order_date IS NULL OR trim(order_date) = '' THEN 'missing_value'
  WHEN NOT regexp_matches(trim(order_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    OR TRY_CAST(trim(order_date) AS DATE) IS NULL THEN 'bad_order_date'
  WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.id = customer_id) THEN 'unknown_customer' END AS reason
  FROM incoming_sales)
SELECT order_id, customer_id, product_id, quantity, price, order_date, source_file, landed_at, reason
FROM checked WHERE reason IS NOT NULL
"""
