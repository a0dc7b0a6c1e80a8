"""Splitting denormalised input into the base tables, and merging it in.

The prepared wide file holds one row per sales line with its customer,
location and one weather reading. These operators cut it into customer,
point-of-sale, sales and weather rows, resolve locations to point-of-sale
ids by exact coordinate equality, and fill the columns a batch leaves out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import over_length
from tillroll.operators.keys import assign_surrogate_keys

#: Wide-file weather columns and the weather table names they load into.
WIDE_WEATHER_COLUMNS = {
    "weather_main": "weather",
    "weather_description": "weather_des",
    "main_temp": "temp",
    "main_feels_like": "temp_feels_like",
    "main_temp_min": "temp_min",
    "main_temp_max": "temp_max",
    "main_pressure": "pressure",
    "main_humidity": "humidity",
    "main_visibility": "visibility",
    "wind_speed": "wind_speed",
    "wind_deg": "wind_deg",
    "dt": "dt",
}
SALES_FACT_COLUMNS = ("order_id", "customer_id", "product_id", "pos_id", "price", "qty",
                      "order_date")
LOCATION = ("latitude", "longitude")
#: End of validity given to new points of sale (the table's default).
DEFAULT_EFF_END = "1900-01-01 00:00:00"


def wide_customers(wide: DataFrame) -> DataFrame:
    """Distinct (id, name, username, email) tuples of the wide file."""
    return wide.select(F.col("customer_id").alias("id"), "name", "username", "email").distinct()


def wide_locations(wide: DataFrame) -> DataFrame:
    """Distinct exact (latitude, longitude) pairs of the wide file."""
    return wide.select(*LOCATION).distinct()


def wide_sales_lines(wide: DataFrame) -> DataFrame:
    """Distinct sales lines, with the location standing in for the point of sale."""
    return wide.select("order_id", "customer_id", "product_id", *LOCATION, "price",
                       F.col("quantity").alias("qty"), "order_date").distinct()


def wide_weather_readings(wide: DataFrame) -> DataFrame:
    """Distinct readings per location over every weather column."""
    return wide.select(*LOCATION, *[F.col(src).alias(dst)
                                    for src, dst in WIDE_WEATHER_COLUMNS.items()]).distinct()


def coordinate_lookup(lines: DataFrame, pos: DataFrame, line_id: str = "id") -> DataFrame:
    """(line id, pos id) for every line and stored point of sale at exactly
    the same coordinates. A line at re-inserted coordinates appears once per
    matching point of sale; lines at unknown coordinates are absent."""
    stored = pos.select(F.col("id").alias("pos_id"), *LOCATION)
    return lines.select(line_id, *LOCATION).join(stored, list(LOCATION)).select(line_id, "pos_id")


def first_pos_per_location(pos: DataFrame) -> DataFrame:
    """The lowest stored point-of-sale id at each exact location."""
    return pos.groupBy(*LOCATION).agg(F.min("id").alias("pos_id"))


def merge_locations(locations: DataFrame, pos: DataFrame, start_after: int) -> DataFrame:
    """Resolve distinct locations against stored points of sale.

    A location already stored keeps its lowest stored id (``is_new`` false);
    new locations get fresh dense ids ``start_after + 1 ..``.
    """
    known = first_pos_per_location(pos)
    matched = locations.join(known, list(LOCATION), "left")
    old = matched.filter(F.col("pos_id").isNotNull()).select(
        *LOCATION, "pos_id", F.lit(False).alias("is_new"))
    fresh = assign_surrogate_keys(
        matched.filter(F.col("pos_id").isNull()).select(*LOCATION), start_after, "pos_id")
    return old.unionByName(fresh.withColumn("is_new", F.lit(True)))


def new_pos_rows(locations: DataFrame, pos: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Point-of-sale rows for locations no stored row has, with the table's
    defaults: no name, validity from ``run_time`` to 1900-01-01 (the table's
    placeholder end), registered at ``run_time`` (one value for the run)."""
    now = run_time if run_time is not None else F.localtimestamp()
    unknown = locations.join(pos.select(*LOCATION), list(LOCATION), "left_anti")
    return unknown.select(
        *LOCATION, F.lit(None).cast("string").alias("name"),
        now.alias("eff_start_date"),
        F.lit(DEFAULT_EFF_END).cast("timestamp_ntz").alias("eff_end_date"),
        now.alias("date_registered"))


def wide_batch_violations(wide: DataFrame) -> DataFrame:
    """Rule violations of a wide file, one row per (rule, key).

    Rules: a customer id with two distinct tuples ('repeated_key'); a NULL
    in a required column ('not_null'); a customer text over the length
    limit ('too_long').
    """
    customers = wide_customers(wide)
    repeated = (customers.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .select(F.lit("repeated_key").alias("rule"), F.col("id").cast("string").alias("key")))
    required = ("order_id", "customer_id", "product_id", "quantity", "price", "order_date",
                "email", "latitude", "longitude")
    nulls = wide.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).unpivot(
        [], list(required), "key", "n").filter(F.col("n") > 0).select(
        F.lit("not_null").alias("rule"), "key")
    too_long = customers.filter(over_length("name") | over_length("username") | over_length("email"))
    long_rows = too_long.select(F.lit("too_long").alias("rule"), F.col("id").cast("string").alias("key"))
    return repeated.unionByName(nulls).unionByName(long_rows).distinct()


def flatten_struct_columns(df: DataFrame, sep: str = "_") -> DataFrame:
    """Every leaf of a nested struct becomes a column named by its path
    joined with ``sep``; top-level columns keep their names. Arrays stay
    whole. A NULL struct gives NULL in all its leaves."""
    def leaves(prefix: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                yield from leaves(prefix + [field.name], field.dataType)
        else:
            yield prefix

    columns = []
    for field in df.schema.fields:
        for path in leaves([field.name], field.dataType):
            ref = F.col(".".join(f"`{p}`" for p in path))
            columns.append(ref.alias(sep.join(path)))
    return df.select(*columns)


def valid_user_records(users: DataFrame) -> Column:
    """A user record that may update a customer: email present, texts within
    the length limit."""
    return (F.col("email").isNotNull() & ~over_length("name") & ~over_length("username")
            & ~over_length("email"))


def upsert_customers(stored: DataFrame, users: DataFrame) -> DataFrame:
    """Stored customers merged with incoming valid user records.

    Per id, the valid record with the latest ``fetched_at`` wins (ties: the
    greatest email); ids without valid records keep their stored values.
    Values are taken exactly as delivered. One ``max`` over a struct led by
    (is_record, fetched_at, email) picks the winner map-side.
    """
    records = users.filter(valid_user_records(users)).select(
        "id", F.lit(1).alias("_rank"), "fetched_at", "email", "name", "username")
    current = stored.select(
        "id", F.lit(0).alias("_rank"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        "email", "name", "username")
    best = records.unionByName(current).groupBy("id").agg(
        F.max(F.struct("_rank", "fetched_at", "email", "name", "username")).alias("b"))
    return best.select(
        "id", F.col("b.name").alias("name"), F.col("b.username").alias("username"),
        F.col("b.email").alias("email"),
        F.when(F.col("b._rank") == 1, F.lit("payload")).otherwise(F.lit("stored")).alias("source"))
