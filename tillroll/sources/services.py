"""Landing responses from an external service, once per distinct request.

Service calls have side effects and cost, and Spark may run a task twice.
So responses are fetched once per distinct request location, spread over
a bounded number of tasks, and stored as they came (status and raw body).
Every later step parses the stored copy; nothing downstream calls the
service again. Credentials belong to the fetch function and never enter a
column, a log line or an error message written here.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Landed responses: request location, fetch time, HTTP status, raw body.
RESPONSE_SCHEMA = ("request_lat double, request_lon double, fetched_at timestamp_ntz, "
                   "status int, body string")

#: Status recorded when the fetch function raised instead of answering.
FETCH_FAILED = -1


def weather_request(lat: Column | str = "request_lat", lon: Column | str = "request_lon",
                    units: str = "metric") -> Column:
    """The query string of a weather request for a location, without any
    credential: ``lat=..&lon=..&units=..``."""
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    return F.concat(F.lit("lat="), lat_c.cast("string"), F.lit("&lon="), lon_c.cast("string"),
                    F.lit(f"&units={units}"))


#: What a request is made for, unless said otherwise.
LOCATION = ("request_lat", "request_lon")


def fetch_responses(requests: DataFrame, fetch: Callable[..., tuple[int, str]], tasks: int,
                    keys: Sequence[str] = LOCATION, attempts: int = 1, wait: float = 1.0) -> DataFrame:
    """Call ``fetch(*keys) -> (status, body)`` once per distinct request, by
    default a location (request_lat, request_lon), spread over ``tasks`` tasks.

    ``tasks`` bounds how many calls run at once. ``fetch`` should set its
    own request timeout, so one slow location cannot stall its task. A call
    that raises, or is answered with status 429 or from 500 on, is made up to
    ``attempts`` times, after ``wait`` seconds and then twice as long each time.
    If it still raises, it is recorded with status ``FETCH_FAILED`` and the
    exception's class name as body, so one bad location does not fail the batch
    and no message text (which might echo a credential) is stored.
    """
    wanted = requests.select(*keys).distinct().repartition(tasks, *keys)

    def answer(request: tuple) -> tuple[int, str]:
        for attempt in range(attempts):
            if attempt:
                time.sleep(wait * 2 ** (attempt - 1))
            try:
                status, body = fetch(*request)
            except Exception as err:  # recorded per request, see docstring
                status, body = FETCH_FAILED, type(err).__name__
            if status not in (FETCH_FAILED, 429) and status < 500:
                break
        return int(status), body

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for request in zip(*(batch[k].tolist() for k in keys)):
                status, body = answer(request)
                rows.append((*request, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), status, body))
            yield pd.DataFrame(rows, columns=[*keys, "fetched_at", "status", "body"])

    named = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wanted.schema)
    return wanted.mapInPandas(call, f"{named}, fetched_at timestamp_ntz, status int, body string")


def fetch_in_batches(requests: DataFrame, fetch: Callable[..., tuple[int, str]], store: Callable[[DataFrame], None],
                     tasks: int, keys: Sequence[str] = LOCATION, batch_rows: int = 1_000_000, **retries) -> None:
    """Fetch ``requests`` some at a time and ``store`` each batch of answers before the next.

    A job that stops has lost the answers of one batch at most, if its next run
    asks only for what is not stored. ``requests`` must be a stored table.
    """
    batches = -(-requests.count() // batch_rows)
    for number in range(batches):
        some = requests.where(F.pmod(F.xxhash64(*keys), F.lit(batches)) == number)
        store(fetch_responses(some, fetch, tasks, keys, **retries))


def land_responses(requests: DataFrame, fetch: Callable[[float, float], tuple[int, str]],
                   folder: str, tasks: int) -> DataFrame:
    """Fetch once per distinct location, append the raw responses to
    ``folder``, and return the stored copy for parsing."""
    fetch_responses(requests, fetch, tasks).write.mode("append").parquet(folder)
    return requests.sparkSession.read.parquet(folder)
