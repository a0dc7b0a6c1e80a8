"""Catalog tables in one namespace: base tables and marts.

A :class:`Warehouse` is a catalog namespace (database) whose tables live
below one folder. It creates the base tables with their column defaults,
appends batches by column name, stores marts once and clustered on their
index keys, replaces a table's contents as a new version without deleting
the old one, and brings older tables up to the current schema.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.session import work_dir


class Warehouse:
    """The catalog namespace ``namespace``, stored below ``location``."""

    def __init__(self, spark: SparkSession, namespace: str = "source",
                 location: str | None = None):
        self.spark = spark
        self.namespace = namespace
        self.location = location

    def create_namespace(self) -> Warehouse:
        """``CREATE SCHEMA IF NOT EXISTS``, at ``location`` when given."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.namespace}`{where}")
        return self

    def name(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def create_base_tables(self, tables: Sequence[str] = tuple(schemas.BASE_TABLES)) -> None:
        """Create the namespace and each base table that does not exist yet."""
        self.create_namespace()
        for table in tables:
            self.spark.sql(schemas.create_table_sql(self.name(table), table))

    def partition_column(self, table: str) -> str | None:
        """The column by which ``table`` is stored in folders, if it is."""
        column = schemas.PARTITIONS.get(table, (None,))[0]
        return column if column in self.read(table).columns else None

    def _dealt(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` with the table's partition column, those of one partition together."""
        column = self.partition_column(table)
        if column is None:
            return rows
        return rows.withColumn(column, F.expr(schemas.PARTITIONS[table][1])).hint("rebalance", column)

    def read_partitions_of(self, table: str, rows: DataFrame) -> DataFrame:
        """The stored rows in the partitions that ``rows`` fall into; the list of
        these passes through the driver."""
        column = self.partition_column(table)
        if column is None:
            return self.read(table)
        value = F.expr(schemas.PARTITIONS[table][1])
        return self.read_partitions(table, [r[0] for r in rows.select(value).distinct().collect()])

    def read_partitions(self, table: str, values: list[str | None]) -> DataFrame:
        """The stored rows in the named partitions."""
        column = F.col(schemas.PARTITIONS[table][0])
        wanted = column.isin([v for v in values if v is not None])
        return self.read(table).where(wanted | column.isNull() if None in values else wanted)

    def append(self, table: str, batch: DataFrame) -> None:
        """Append ``batch`` by column name; omitted columns take the table's
        defaults (one evaluation of ``localtimestamp()`` for the whole batch).
        """
        batch = self._dealt(table, batch)
        view = f"batch_{uuid.uuid4().hex}"
        batch.createOrReplaceTempView(view)
        try:
            cols = ", ".join(f"`{c}`" for c in batch.columns)
            self.spark.sql(f"INSERT INTO {self.name(table)} ({cols}) SELECT {cols} FROM `{view}`")
        finally:
            self.spark.catalog.dropTempView(view)

    def write_once(self, table: str, df: DataFrame, mode: str = "ignore",
                   cluster_by: Sequence[str] = (), partition_by: Sequence[str] = ()) -> bool:
        """Store ``df`` as ``table``; by default only if the table is absent.

        Rows are range-partitioned on ``cluster_by`` and sorted within each
        file, so Parquet min/max statistics let reads by those keys skip
        files; ``partition_by`` folders allow partition pruning. Returns
        whether anything was written. ``mode='overwrite'`` replaces the table.
        """
        if mode == "ignore" and self.exists(table):
            return False
        out = df
        if cluster_by:
            keys = [*partition_by, *[c for c in cluster_by if c not in partition_by]]
            out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        writer = out.write.mode(mode).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{self.namespace}.{table}")
        return True

    def replace(self, table: str, df: DataFrame) -> str:
        """Make ``df`` the table's contents without touching its current files.

        The rows are written to a new folder next to the namespace's tables
        (or below the shared checkpoint folder), and the table is pointed at
        it with ``ALTER TABLE ... SET LOCATION``. Readers see the old or the
        new contents, never a mix; the previous folder stays as it was, as
        the prior version. Returns the new folder.
        """
        columns = self.read(table).columns
        root = self.location or work_dir(self.spark, "table-versions")
        path = os.path.join(root, f"{table}-{uuid.uuid4().hex[:12]}")
        if self.partition_column(table):
            stored = [r[0] for r in self.read(table).select(self.partition_column(table)).distinct().collect()]
            return self.replace_partitions(table, df, stored)
        df.select(*columns).write.parquet(path)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(f"{self.namespace}.{table}")
        return path

    def replace_partitions(self, table: str, df: DataFrame, values: list[str | None]) -> str:
        """Make ``df`` the contents of the partitions ``values``, and of any others that it has rows of.

        As :meth:`replace`, but partition by partition: a run that stops midway
        has replaced some of them, each completely. Returns the new folder.
        """
        column = self.partition_column(table)
        root = self.location or work_dir(self.spark, "table-versions")
        path = os.path.join(root, f"{table}-{uuid.uuid4().hex[:12]}")
        rows = self._dealt(table, df.drop(column)).select(*self.read(table).columns)
        rows.write.partitionBy(column).parquet(os.path.join(path, "rows"))
        rows.drop(column).limit(0).write.parquet(os.path.join(path, "none"))
        made = {r[0] for r in self.spark.read.schema(rows.schema).parquet(os.path.join(path, "rows")).select(column).distinct().collect()}
        for value in sorted({*values, *made}, key=str):
            # Rows without a value are in the folder that Spark names so.
            folder = f"rows/{column}={value or '__HIVE_DEFAULT_PARTITION__'}" if value in made else "none"
            partition = f"PARTITION (`{column}` = {'NULL' if value is None else repr(value)})"
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {partition}")
            self.spark.sql(f"ALTER TABLE {self.name(table)} {partition} SET LOCATION '{os.path.join(path, folder)}'")
        self.spark.catalog.refreshTable(f"{self.namespace}.{table}")
        return path

    def missing_columns(self, table: str) -> list[tuple[str, str, str | None]]:
        """Columns of the current base-table definition the stored table lacks."""
        present = {c.lower() for c in self.read(table).columns}
        return [col for col in schemas.BASE_TABLES[table] if col[0].lower() not in present]

    def upgrade(self, table: str) -> list[str]:
        """Add the columns the stored table lacks, with their defaults.

        Existing rows read a new column's default as evaluated once, at the
        time of the upgrade; columns without a default read NULL. Running it
        again on an upgraded table changes nothing. Returns the added names.
        """
        missing = self.missing_columns(table)
        if not missing:
            return []
        clauses = []
        for name, sql_type, default in missing:
            clause = f"`{name}` {sql_type}"
            if default is not None:
                clause += f" DEFAULT {default}"
            clauses.append(clause)
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({', '.join(clauses)})")
        return [name for name, _t, _d in missing]

    def row_counts(self, tables: Sequence[str]) -> DataFrame:
        """(table_name, rows) for each table, computed when read."""
        parts = [self.read(t).groupBy().count().select(
            F.lit(t).alias("table_name"), F.col("count").alias("rows")) for t in tables]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def fresh_warehouse(spark: SparkSession, location: str, prefix: str = "tillroll") -> Warehouse:
    """A new, uniquely named namespace stored at ``location``."""
    namespace = f"{prefix}_{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, namespace, location).create_namespace()
