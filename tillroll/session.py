"""Spark session settings and the shared working folder.

Jobs that must cut lineage or stage intermediate tables write below the
folder named by ``spark.checkpoint.dir``, which on a cluster is a shared
file system every executor can reach. Only a local-mode session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session time, adaptive execution with
#: skew-join splitting and partition coalescing, Arrow for pandas transfer.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tillroll",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up on first use.

    A session configured with ``spark.checkpoint.dir`` uses it as is. A
    local-mode session without one gets a fresh temporary folder; a cluster
    session without one is refused, since a machine-local folder would not
    be visible to the executors. A Spark Connect session has no local
    context, so it must name the folder in its settings.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: no SparkContext on the client
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = configured or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tillroll-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the shared checkpoint folder.

    The folder is not created; writers create it. Each call names a fresh
    folder, so no earlier output is ever overwritten or removed.
    """
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet below the shared checkpoint folder and
    return it read back.

    This cuts the lineage of an expensive or iterated plan: later actions
    read the stored rows instead of recomputing them, and a lost executor
    costs a re-read, not a recomputation. One write, unlike an eager
    ``checkpoint()``, which computes the plan twice unless it is cached.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
