"""The latest complete weather reading per request location, as a stream.

Landed weather responses are parsed as they arrive and folded into one
state row per request location with a ``max`` over (fetched_at, body,
fields): the latest usable response wins, ties go to the greater body
text. Max is insensitive to arrival order and to repeats, so responses
that land late or twice leave the result unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.weather import latest_usable_payload, parse_weather_payloads
from tillroll.streaming.updates import compact, read_latest

#: Landed weather responses.
WEATHER_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("request_lat", T.DoubleType()),
    T.StructField("request_lon", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
LATEST_COLUMNS = ("request_lat", "request_lon", "fetched_at", "weather", "weather_des", "temp",
                  "feels_like", "humidity", "wind_speed")


def start_latest_weather(spark: SparkSession, landing_dir: str, output_dir: str,
                         checkpoint_dir: str, files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the latest usable response per location as responses land.

    Each micro-batch writes the locations it changed into its own folder
    ``output_dir/batch=<id>``; :func:`read_latest_weather` merges them.
    """
    reader = spark.readStream.schema(WEATHER_PAYLOAD_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(landing_dir)
    latest = latest_usable_payload(parse_weather_payloads(stream, keep_body=True))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(output_dir, f"batch={batch_id}"))

    writer = (latest.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


LATEST_KEYS = ("request_lat", "request_lon")
LATEST_VALUES = tuple(c for c in LATEST_COLUMNS if c not in LATEST_KEYS)


def read_latest_weather(spark: SparkSession, output_dir: str,
                        snapshot_dir: str | None = None) -> DataFrame:
    """One row per location: the value written by the most recent batch;
    with ``snapshot_dir``, from the newest snapshot plus the batches after it."""
    latest = read_latest(spark, output_dir, LATEST_KEYS, LATEST_VALUES, snapshot_dir)
    return latest.select(*LATEST_COLUMNS)


def compact_latest_weather(spark: SparkSession, output_dir: str, snapshot_dir: str) -> int | None:
    """Fold the weather stream's batch folders into a snapshot (see
    ``streaming.updates.compact``)."""
    return compact(spark, output_dir, snapshot_dir, LATEST_KEYS, LATEST_VALUES)
