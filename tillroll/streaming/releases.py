"""Releasing landed sales lines as soon as their customer is known.

Lines and user records are read as one stream. A line whose customer is not
known yet waits, however long, and is released by the micro-batch that brings
the first valid record of that customer.

What has to be remembered lies in the output folder, not in stream state:

* ``lines/batch=<id>/status=<released|waiting|quarantine>/day=<landing day>``:
  every different line, once. Repeats are looked for among lines of the same
  landing days only.
* ``customers/batch=<id>``: the customers that became known.
* ``releases/batch=<id>``: the lines released, early ones and those that waited.

A batch reads the folders of earlier batches only, and replaces its own when it
is replayed after a restart, so no line is lost or doubled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import strict_iso_date
from tillroll.operators.normalize import valid_user_records
from tillroll.operators.quality import line_rejection_reason
from tillroll.session import materialize
from tillroll.streaming.sales import LANDED_COLUMNS, LANDED_SALES_SCHEMA, unseen_lines

USER_SCHEMA = "id bigint, name string, username string, email string"
_LINES = LANDED_SALES_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
_STORED = {"lines": f"{_LINES}, reason string, batch bigint, status string, day date",
           "customers": "customer_id bigint, batch bigint",
           "releases": f"{_LINES}, customer_source string, batch bigint"}


def _stored(spark: SparkSession, output_dir: str, part: str, before: int | None = None) -> DataFrame:
    """One of the output folders, as earlier batches left it."""
    if before == 0:
        return spark.createDataFrame([], _STORED[part])
    rows = spark.read.schema(_STORED[part]).parquet(os.path.join(output_dir, part))
    return rows if before is None else rows.where(F.col("batch") < before)


def start_releases(spark: SparkSession, lines_dir: str, users_dir: str, customers: DataFrame, output_dir: str,
                   checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Stream landed lines and user records, and release the lines of known customers.

    ``customers`` are the stored customers (id); ``lines_dir`` and
    ``users_dir`` hold Parquet files.
    """
    def write(rows: DataFrame, batch_id: int, part: str, *folders: str) -> DataFrame:
        path = os.path.join(output_dir, part, f"batch={batch_id}")
        rows.write.mode("overwrite").partitionBy(*folders).parquet(path)
        return _stored(spark, output_dir, part).where(F.col("batch") == batch_id)

    def release(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, "release-batch")
        stored = customers.select(F.col("id").alias("customer_id")).distinct()
        before = _stored(spark, output_dir, "customers", batch_id).select("customer_id")
        users = batch.where("user is not null").select("user.*")
        fresh = write(users.where(valid_user_records(users) & F.col("id").isNotNull()).select(
            F.col("id").alias("customer_id")).distinct().join(stored, "customer_id", "left_anti").join(
            before, "customer_id", "left_anti"), batch_id, "customers").select("customer_id")

        earlier = _stored(spark, output_dir, "lines", batch_id)
        source = stored.select("customer_id", F.lit("stored").alias("customer_source")).union(
            before.union(fresh).select("customer_id", F.lit("payload")))
        judged = unseen_lines(batch.where("line is not null").select("line.*"), earlier).withColumn("reason", line_rejection_reason()).join(
            source, "customer_id", "left")
        status = F.when(F.col("reason").isNotNull(), "quarantine").when(
            F.col("customer_source").isNull(), "waiting").otherwise("released").alias("status")
        new = write(judged.select(*LANDED_COLUMNS, "reason", status, "day"), batch_id, "lines", "status", "day")

        # A customer becomes known once, so a waiting line is released once.
        waited = earlier.where("status = 'waiting'").join(fresh, "customer_id").withColumn("customer_source", F.lit("payload"))
        at_once = new.where("status = 'released'").join(source, "customer_id")
        columns = [*LANDED_COLUMNS, "customer_source"]
        write(at_once.select(*columns).union(waited.select(*columns)), batch_id, "releases")

    line = spark.readStream.schema(LANDED_SALES_SCHEMA).parquet(lines_dir).select(F.struct(*LANDED_COLUMNS).alias("line"))
    user = spark.readStream.schema(USER_SCHEMA).parquet(users_dir)
    user = user.select(F.struct(*user.columns).alias("user"))
    writer = (line.unionByName(user, allowMissingColumns=True).writeStream.foreachBatch(release)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_released(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every line released so far, with order_date as a date and whether its
    customer was 'stored' or came with a 'payload'."""
    return _stored(spark, output_dir, "releases").withColumn("order_date", strict_iso_date("order_date")).drop("batch")


def read_waiting(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines that still wait for their customer."""
    known = _stored(spark, output_dir, "customers").select("customer_id")
    return _stored(spark, output_dir, "lines").where("status = 'waiting'").join(known, "customer_id", "left_anti").select(
        *LANDED_COLUMNS)


def read_invalid(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines that break a load rule, with the reason."""
    return _stored(spark, output_dir, "lines").where("status = 'quarantine'").select(*LANDED_COLUMNS, "reason")
