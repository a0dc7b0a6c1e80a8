"""Users-service responses as a flat table whose columns follow the data.

Every leaf of the nested user objects is a text column named by its path. Keys
that appear for the first time become new columns, which earlier rows read as
NULL, so no key has to be known beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.normalize import flatten_struct_columns
from tillroll.sources.warehouse import Warehouse

USER_ATTRIBUTES = "user_attributes"
#: The file that a row came from; a file is stored once.
ORIGIN = "_source_file"


def read_flat_json(warehouse: Warehouse, path: str) -> DataFrame:
    """The objects of the JSON files below ``path``, one text column per leaf.

    The keys are found by reading the files once. Arrays become JSON text.
    Paths that give the same name share a column.
    """
    objects = (warehouse.spark.read.option("multiLine", True).option("primitivesAsString", True)
               .option("recursiveFileLookup", True).json(path))
    flat = flatten_struct_columns(objects.select("*", F.col("_metadata.file_path").alias(ORIGIN)))
    named: dict[str, list] = {}
    positions = [f"c{i}" for i in range(len(flat.columns))]
    for position, field in zip(positions, flat.schema.fields):
        value = F.col(position) if isinstance(field.dataType, T.StringType) else F.to_json(position)
        named.setdefault(field.name, []).append(value)
    return flat.toDF(*positions).select(*[F.coalesce(*values).alias(name) for name, values in named.items()])


def store_user_attributes(warehouse: Warehouse, path: str) -> list[str]:
    """Append the user objects of the JSON files below ``path``, repeats
    included, and return the columns that are new in this run.

    Files stored by an earlier run are passed over.
    """
    warehouse.create_namespace()
    rows, table = read_flat_json(warehouse, path), warehouse.name(USER_ATTRIBUTES)
    warehouse.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (`{ORIGIN}` STRING) USING parquet")
    stored = warehouse.read(USER_ATTRIBUTES)
    known = {c.lower() for c in stored.columns}
    new = [c for c in rows.columns if c.lower() not in known]
    if new:
        columns = ", ".join(f"`{c.replace('`', '``')}` STRING" for c in new)
        warehouse.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns})")
    warehouse.append(USER_ATTRIBUTES, rows.join(stored.select(ORIGIN).distinct(), ORIGIN, "left_anti"))
    return new


def attribute_values(warehouse: Warehouse) -> DataFrame:
    """(id, column_name, value) for every value stored, the ids included."""
    rows = warehouse.read(USER_ATTRIBUTES)
    names = [c for c in rows.columns if c != ORIGIN]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in names])
    return rows.select(F.col("id").cast("bigint").alias("id"), F.inline(pairs)).where("value is not null")
