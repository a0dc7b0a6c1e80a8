"""Per-batch update folders written by the streams, and their snapshots.

A stream in update mode writes, per micro-batch, the keys it changed into
``output_dir/batch=<id>``. The latest value of a key is the one from the
highest batch. Reading every batch folder grows with the stream's age, so
:func:`compact` folds the folders seen so far into one snapshot,
``snapshot_dir/upto=<last batch>``; readers then take the newest snapshot
plus only the batch folders after it (both chosen by partition pruning).
Nothing is deleted: older batch folders and snapshots stay as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The value from the highest batch for each key, with that batch id."""
    latest = updates.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("u"))
    return latest.select(*keys, F.col("u.batch").alias("batch"),
                         *[F.col(f"u.{v}").alias(v) for v in values])


def _last_snapshot(spark: SparkSession, snapshot_dir: str | None):
    if not snapshot_dir:
        return None, None
    try:
        snapshots = spark.read.parquet(snapshot_dir)
    except Exception:  # no snapshot written yet
        return None, None
    last = snapshots.agg(F.max("upto")).first()[0]
    if last is None:
        return None, None
    return snapshots.filter(F.col("upto") == last).drop("upto"), last


def read_latest(spark: SparkSession, output_dir: str, keys: Sequence[str],
                values: Sequence[str], snapshot_dir: str | None = None) -> DataFrame:
    """Latest value per key, from the newest snapshot (if any) and the batch
    folders written after it."""
    updates = spark.read.parquet(output_dir).select(*keys, "batch", *values)
    snapshot, last = _last_snapshot(spark, snapshot_dir)
    if snapshot is not None:
        updates = snapshot.select(*keys, "batch", *values).unionByName(
            updates.filter(F.col("batch") > F.lit(last)))
    return latest_per_key(updates, keys, values)


def compact(spark: SparkSession, output_dir: str, snapshot_dir: str, keys: Sequence[str],
            values: Sequence[str]) -> int | None:
    """Write the latest value per key over every batch so far as a new
    snapshot ``snapshot_dir/upto=<last batch>``; returns that batch id
    (None when nothing has been written yet)."""
    current = read_latest(spark, output_dir, keys, values, snapshot_dir)
    last = current.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    _snapshot, previous = _last_snapshot(spark, snapshot_dir)
    if previous is not None and int(previous) >= int(last):
        return int(previous)
    current.write.parquet(f"{snapshot_dir.rstrip('/')}/upto={int(last)}")
    return int(last)
