"""Sales by the weather of the day they were ordered.

Past weather is requested once for each place and day with sales. The answers
are stored as they came before they are parsed, so a later run asks only for
what is still missing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue, money_sum, money_to_double
from tillroll.operators import weather
from tillroll.session import materialize
from tillroll.sources.services import fetch_in_batches
from tillroll.sources.warehouse import Warehouse

DAILY_RESPONSES = "daily_weather_responses"
REQUEST = (*weather.LOCATION_KEYS, "order_date")
_SCHEMA = "request_lat double, request_lon double, order_date date, fetched_at timestamp_ntz, status int, body string"


class DailyWeather(NamedTuple):
    """Per year and weather description its requests, lines and revenue; the
    requests without a usable answer; and how many were asked for in this run."""

    sales: DataFrame
    failed: DataFrame
    asked: int


def sales_by_daily_weather(warehouse: Warehouse, sales: DataFrame, pos: DataFrame,
                           fetch: Callable[..., tuple[int, str]], tasks: int = 16,
                           batch_rows: int = 1_000_000, **retries) -> DailyWeather:
    """Give every sales line the weather of its order date at its point of sale.

    ``fetch(latitude, longitude, day)`` answers a request with an HTTP status
    and a body (see ``services.fetch_responses`` for retries). Points of sale
    that round to one location share its requests. Lines without a stored
    point of sale, its coordinates or an order date are left out.
    """
    places = pos.dropna(subset=["latitude", "longitude"]).select(F.col("id").alias("pos_id"), *weather.request_location())
    daily = sales.where("order_date is not null").groupBy("pos_id", "order_date").agg(
        F.count("*").alias("lines"), money_sum(line_revenue()).alias("revenue"))
    wanted = materialize(daily.join(places, "pos_id").groupBy(*REQUEST).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")), "weather-days")

    warehouse.create_namespace()
    warehouse.write_once(DAILY_RESPONSES, warehouse.spark.createDataFrame([], _SCHEMA))
    known = weather.usable_responses(warehouse.read(DAILY_RESPONSES), REQUEST).select(*REQUEST)
    missing = materialize(wanted.select(*REQUEST).join(known, list(REQUEST), "left_anti"), "weather-requests")
    fetch_in_batches(missing, fetch, lambda answers: warehouse.append(DAILY_RESPONSES, answers), tasks, REQUEST,
                     batch_rows, **retries)

    usable = weather.latest_per_location(weather.usable_responses(warehouse.read(DAILY_RESPONSES), REQUEST), REQUEST)
    found = wanted.join(usable.select(*REQUEST, "weather_des"), list(REQUEST), "left")
    totals = found.where("weather_des is not null").groupBy(F.year("order_date").alias("year"), "weather_des").agg(
        F.count("*").alias("requests"), F.sum("lines").alias("lines"), money_to_double(F.sum("revenue")).alias("revenue"))
    return DailyWeather(totals, found.where("weather_des is null").select(*REQUEST, "lines"), missing.count())
