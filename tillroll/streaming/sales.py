"""Streaming ingest of landed sales lines, and running revenue per month.

Landed files are read as a stream. Exact repeats are dropped, however late
they come, by comparing a micro-batch with the lines that earlier ones stored
for the same landing days. So there is no stream state that grows with the
lines, and no watermark: a line counts however late it lands.

Each micro-batch is written into a folder named by its batch id, so a
batch replayed after a restart replaces exactly its own earlier output:
the final rows have no line lost or doubled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import strict_iso_date
from tillroll.functions.money import line_revenue, money_sum, money_to_double
from tillroll.operators.quality import line_rejection_reason
from tillroll.plans.loads import not_yet_stored
from tillroll.session import materialize
from tillroll.streaming.updates import compact, latest_per_key, read_latest

#: Landed sales lines, as the landing folder holds them.
LANDED_SALES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])
LANDED_COLUMNS = [f.name for f in LANDED_SALES_SCHEMA.fields]


def landed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream, repeats included."""
    reader = spark.readStream.schema(LANDED_SALES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def unseen_lines(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """The different lines of a micro-batch that are not among the ``earlier``
    ones, with their landing ``day``, by which ``earlier`` is stored in folders."""
    lines = batch.select(*LANDED_COLUMNS).distinct().withColumn("day", F.to_date("landed_at"))
    days = [r[0] for r in lines.select("day").distinct().collect()]
    same_days = earlier.where(F.col("day").isin([d for d in days if d]) | F.col("day").isNull())
    return not_yet_stored(lines, same_days, LANDED_COLUMNS)


def _earlier_lines(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The lines that batches before ``batch_id`` stored in ``folder``."""
    fields = T.StructType([*LANDED_SALES_SCHEMA, T.StructField("batch", T.LongType()), T.StructField("day", T.DateType())])
    if batch_id == 0:
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).parquet(folder).where(F.col("batch") < batch_id)


def _epoch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def start_sales_ingest(spark: SparkSession, landing_dir: str, output_dir: str,
                       checkpoint_dir: str, files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Stream landed lines into a typed landing table and a quarantine.

    Valid lines are stored with ``order_date`` as a date; invalid ones keep
    their raw text and a ``reason``. Both go, per micro-batch, into
    ``output_dir/batch=<id>/status=<valid|quarantine>/day=<landing day>``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = unseen_lines(materialize(batch, "landed"), _earlier_lines(spark, output_dir, batch_id))
        checked = lines.withColumn("reason", line_rejection_reason())
        out = checked.select(
            *LANDED_COLUMNS, "reason", "day",
            F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")
                                                                      ).alias("status"))
        out.write.mode("overwrite").partitionBy("status", "day").parquet(_epoch_dir(output_dir, batch_id))

    writer = (landed_stream(spark, landing_dir, files_per_trigger).writeStream
              .foreachBatch(write).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


INGESTED_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "price", "order_date",
                    "source_file", "landed_at")


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """The landing table: every valid line ingested so far, typed."""
    stored = spark.read.parquet(output_dir)
    valid = stored.filter(F.col("status") == "valid")
    return valid.select(*[F.col(c) for c in INGESTED_COLUMNS if c != "order_date"],
                        strict_iso_date("order_date").alias("order_date")).select(*INGESTED_COLUMNS)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lines set aside by the ingest, with the reason."""
    stored = spark.read.parquet(output_dir)
    return stored.filter(F.col("status") == "quarantine").select(*LANDED_COLUMNS, "reason")


def start_monthly_revenue(spark: SparkSession, landing_dir: str, output_dir: str,
                          checkpoint_dir: str, files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Running lines and revenue per order month.

    A line counts when quantity and price are present and the order date is
    a real date. Each micro-batch adds its new lines to the totals before it
    and writes the months it changed; a late line updates its (earlier) month.
    :func:`read_monthly_revenue` returns the latest value of every month. The
    lines counted so far are kept in ``output_dir/_lines``.
    """
    order_date = strict_iso_date("order_date")
    seen = os.path.join(output_dir, "_lines")

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = unseen_lines(materialize(batch, "landed"), _earlier_lines(spark, seen, batch_id))
        lines.write.mode("overwrite").partitionBy("day").parquet(_epoch_dir(seen, batch_id))
        new = spark.read.schema(LANDED_SALES_SCHEMA).parquet(_epoch_dir(seen, batch_id)).where(
            F.col("quantity").isNotNull() & F.col("price").isNotNull() & order_date.isNotNull())
        added = new.groupBy(F.year(order_date).alias("year"), F.month(order_date).alias("month")).agg(
            F.count(F.lit(1)).alias("lines"),
            money_sum(line_revenue("quantity", "price")).cast("decimal(38,6)").alias("revenue"))
        if batch_id:
            before = spark.read.schema(_TOTALS).parquet(output_dir).where(F.col("batch") < batch_id)
            known = latest_per_key(before, MONTHLY_KEYS, MONTHLY_VALUES).drop("batch").withColumnsRenamed(
                {"lines": "old_lines", "revenue": "old_revenue"})
            added = added.join(known, list(MONTHLY_KEYS), "left").select(
                *MONTHLY_KEYS, (F.col("lines") + F.coalesce("old_lines", F.lit(0))).alias("lines"),
                (F.col("revenue") + F.coalesce("old_revenue", F.lit(0))).cast("decimal(38,6)").alias("revenue"))
        added.write.mode("overwrite").parquet(_epoch_dir(output_dir, batch_id))

    writer = (landed_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


MONTHLY_KEYS = ("year", "month")
MONTHLY_VALUES = ("lines", "revenue")
_TOTALS = "year int, month int, lines bigint, revenue decimal(38,6), batch bigint"


def read_monthly_revenue(spark: SparkSession, output_dir: str,
                         snapshot_dir: str | None = None) -> DataFrame:
    """The latest running totals per (year, month); with ``snapshot_dir``,
    from the newest snapshot plus the batches after it."""
    latest = read_latest(spark, output_dir, MONTHLY_KEYS, MONTHLY_VALUES, snapshot_dir)
    return latest.select("year", "month", "lines", money_to_double("revenue").alias("revenue"))


def compact_monthly_revenue(spark: SparkSession, output_dir: str, snapshot_dir: str) -> int | None:
    """Fold the monthly stream's batch folders into a snapshot (see
    ``streaming.updates.compact``)."""
    return compact(spark, output_dir, snapshot_dir, MONTHLY_KEYS, MONTHLY_VALUES)
