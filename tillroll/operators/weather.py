"""Weather readings from landed weather-service responses.

Each point of sale is looked up by its location rounded to four decimals,
so nearby duplicates share one request. Responses are landed as raw JSON
text with their HTTP status; parsing happens here, from the stored copy, so
a recomputed partition never calls the service again.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.geo import round_half_even

_D = T.DoubleType()

#: Shape of a weather-service response body.
WEATHER_BODY_SCHEMA = T.StructType([
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]))),
    T.StructField("main", T.StructType([
        T.StructField(name, _D) for name in
        ("temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity")])),
    T.StructField("visibility", _D),
    T.StructField("wind", T.StructType([T.StructField("speed", _D), T.StructField("deg", _D)])),
    T.StructField("sys", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("dt", T.LongType()),
])

#: The location that a response was requested for.
LOCATION_KEYS = ("request_lat", "request_lon")

#: Fields a response must carry to give a weather row (country and
#: feels_like are optional).
REQUIRED_FIELDS = ("temp", "temp_min", "temp_max", "pressure", "humidity", "visibility",
                   "wind_speed", "wind_deg")


def request_location(lat: Column | str = "latitude", lon: Column | str = "longitude") -> list[Column]:
    """The location a point of sale is requested for: each coordinate
    rounded to four decimals, ties to even."""
    return [round_half_even(lat, 4).alias("request_lat"), round_half_even(lon, 4).alias("request_lon")]


def request_keys(pos: DataFrame) -> DataFrame:
    """Distinct request locations with the number of points of sale behind
    each; points equal only after rounding share one request."""
    return pos.select(*request_location()).groupBy("request_lat", "request_lon").agg(
        F.count(F.lit(1)).alias("pos_count"))


def parse_weather_payloads(payloads: DataFrame, keep_body: bool = False,
                           keys: Sequence[str] = LOCATION_KEYS) -> DataFrame:
    """Typed fields of every successful response (status 200, body present).

    The first listed condition gives ``weather`` and ``weather_des``; absent
    fields are NULL. ``complete`` tells whether the response has a condition
    and every required measurement. ``keep_body`` keeps the raw text too.
    ``keys`` are the columns that name a request.
    """
    ok = payloads.filter((F.col("status") == 200) & F.col("body").isNotNull())
    body = F.from_json(F.col("body"), WEATHER_BODY_SCHEMA)
    parsed = ok.select(*keys, "fetched_at", "body", body.alias("b"))
    first = F.get(F.col("b.weather"), 0)
    raw = ["body"] if keep_body else []
    fields = parsed.select(
        *keys, "fetched_at", *raw,
        first["main"].alias("weather"), first["description"].alias("weather_des"),
        F.col("b.main.temp").alias("temp"), F.col("b.main.feels_like").alias("feels_like"),
        F.col("b.main.temp_min").alias("temp_min"), F.col("b.main.temp_max").alias("temp_max"),
        F.col("b.main.pressure").alias("pressure"), F.col("b.main.humidity").alias("humidity"),
        F.col("b.visibility").alias("visibility"), F.col("b.wind.speed").alias("wind_speed"),
        F.col("b.wind.deg").alias("wind_deg"), F.col("b.sys.country").alias("country"),
        F.coalesce(F.size(F.col("b.weather")) > 0, F.lit(False)).alias("_has_condition"))
    complete = F.col("_has_condition")
    for name in REQUIRED_FIELDS:
        complete = complete & F.col(name).isNotNull()
    return fields.withColumn("complete", complete).drop("_has_condition")


def usable_responses(payloads: DataFrame, keys: Sequence[str] = LOCATION_KEYS) -> DataFrame:
    """Parsed responses that can become weather rows: complete, with the
    condition's texts."""
    return parse_weather_payloads(payloads, keys=keys).filter(
        F.col("complete") & F.col("weather").isNotNull() & F.col("weather_des").isNotNull())


def latest_per_location(usable: DataFrame, key: Sequence[str] = LOCATION_KEYS) -> DataFrame:
    """One usable response per request, by default a location: the one fetched last."""
    others = [c for c in usable.columns if c not in (*key, "fetched_at")]
    return usable.groupBy(*key).agg(
        F.max(F.struct("fetched_at", *others)).alias("r")).select(*key, "r.*")


def weather_rows(pos: DataFrame, usable: DataFrame) -> DataFrame:
    """Every usable response as a weather row of each point of sale that asks
    for its location. ``temp_feels_like`` repeats ``temp`` and ``dt`` is the
    time the response was fetched, as the weather table has always been loaded."""
    keyed_pos = pos.select(F.col("id").alias("pos_id"), *request_location())
    return usable.join(keyed_pos, ["request_lat", "request_lon"]).select(
        "pos_id", "weather", "weather_des", "temp", F.col("temp").alias("temp_feels_like"),
        "temp_min", "temp_max", "pressure", "humidity", "visibility", "wind_speed", "wind_deg",
        F.col("fetched_at").alias("dt"))


class WeatherEnrichment(NamedTuple):
    """Weather rows keyed by point of sale, and what could not be used."""

    rows: DataFrame
    rejected_payloads: DataFrame
    pos_without_weather: DataFrame


def enrich_pos_weather(pos: DataFrame, payloads: DataFrame) -> WeatherEnrichment:
    """Weather rows for points of sale from landed responses.

    A response is used for every point of sale whose request location equals
    its (request_lat, request_lon); see :func:`weather_rows`. Rows are
    distinct over all their columns.
    Responses that failed or lack a field, the condition's texts among them, are returned in
    ``rejected_payloads`` with a reason, and points of sale left without a
    reading in ``pos_without_weather``.
    """
    keyed_pos = pos.select(F.col("id").alias("pos_id"), *request_location())
    parsed = parse_weather_payloads(payloads)
    parsed = parsed.withColumn("complete", F.col("complete") & F.col("weather").isNotNull()
                               & F.col("weather_des").isNotNull())
    usable = usable_responses(payloads)
    rows = weather_rows(pos, usable).distinct()
    reason = (F.when(F.col("status") != 200, F.lit("status"))
              .when(F.col("body").isNull(), F.lit("no_body")))
    failed = payloads.select("request_lat", "request_lon", "fetched_at", reason.alias("reason")
                             ).filter(F.col("reason").isNotNull())
    incomplete = parsed.filter(~F.col("complete")).select(
        "request_lat", "request_lon", "fetched_at", F.lit("incomplete").alias("reason"))
    covered = usable.select("request_lat", "request_lon").distinct()
    missing = keyed_pos.join(covered, ["request_lat", "request_lon"], "left_anti")
    return WeatherEnrichment(rows, failed.unionByName(incomplete), missing)


def rejected_responses(pos: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every landed response that gives no weather row, with the first reason.

    Reasons: ``failed_status``, ``missing_body``, ``incomplete`` (no condition
    with its texts, or a measurement missing) and ``no_pos`` (no point of sale
    asks for this location). Repeated responses are all returned.
    """
    body = F.from_json(F.col("body"), WEATHER_BODY_SCHEMA)
    first = F.get(body["weather"], 0)
    needed = [first["main"], first["description"], body["main"]["temp"], body["main"]["temp_min"], body["main"]["temp_max"],
              body["main"]["pressure"], body["main"]["humidity"], body["visibility"], body["wind"]["speed"], body["wind"]["deg"]]
    incomplete = F.exists(F.array(*[value.isNull() for value in needed]), lambda missing: missing)
    asked = pos.select(*request_location()).distinct().withColumn("asked", F.lit(True))
    reason = (F.when(~F.col("status").eqNullSafe(200), "failed_status").when(F.col("body").isNull(), "missing_body")
              .when(incomplete, "incomplete").when(F.col("asked").isNull(), "no_pos"))
    return payloads.join(asked, ["request_lat", "request_lon"], "left").select(
        "request_lat", "request_lon", "fetched_at", "status", reason.alias("reason")).where("reason is not null")


def latest_usable_payload(parsed: DataFrame) -> DataFrame:
    """Per request location, the complete response with the latest
    ``fetched_at`` (ties: the greatest body text). ``parsed`` must carry
    the raw ``body`` besides the parsed fields."""
    keep = ("weather", "weather_des", "temp", "feels_like", "humidity", "wind_speed")
    best = parsed.filter("complete").groupBy("request_lat", "request_lon").agg(
        F.max(F.struct("fetched_at", "body", *keep)).alias("b"))
    return best.select("request_lat", "request_lon", F.col("b.fetched_at").alias("fetched_at"),
                       *[F.col(f"b.{c}").alias(c) for c in keep])
