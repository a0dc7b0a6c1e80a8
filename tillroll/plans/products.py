"""The products table, loaded from catalogue CSV files.

Catalogue texts may hold quotes, commas and line breaks. They are stored
exactly as written.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import over_length
from tillroll.plans import rejects
from tillroll.session import materialize
from tillroll.sources.files import read_csv_by_header
from tillroll.sources.warehouse import Warehouse

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("qty", T.IntegerType())])


class ProductLoad(NamedTuple):
    """Products added, and rows left out with ``reason`` and ``column_name``."""

    added: DataFrame
    rejected: DataFrame


def load_products(warehouse: Warehouse, path: str) -> ProductLoad:
    """Add the products in the headered CSV files below ``path`` that are not stored yet.

    A row is left out, and stored in ``rejected_rows``, for the first of these
    reasons: 'bad_value' (a number that does not parse), 'missing_value' (no
    product_id, sku or qty), 'too_long' (sku or name over the limit) and
    'repeated_key' (rows of one product differ). Repeated equal rows count once.
    """
    warehouse.create_base_tables(["products"])
    names = PRODUCTS_SCHEMA.names
    rows = materialize(read_csv_by_header(
        warehouse.spark, path, PRODUCTS_SCHEMA, multi_line=True, doubled_quotes=True).traced, "catalogue")
    missing = F.coalesce(*[F.when(F.col(c).isNull(), c) for c in ("product_id", "sku", "qty")])
    too_long = F.coalesce(*[F.when(over_length(c), c) for c in ("sku", "name")])
    judged = rows.withColumns({
        "reason": F.when(F.col("bad_column").isNotNull(), "bad_value").when(missing.isNotNull(), "missing_value")
        .when(too_long.isNotNull(), "too_long"),
        "column_name": F.coalesce("bad_column", missing, too_long)})
    repeated = judged.where("reason is null").select(*names).distinct().groupBy("product_id").count().where(
        "count > 1").select("product_id", F.lit("repeated_key").alias("conflict"))
    checked = materialize(judged.join(repeated, "product_id", "left").withColumns({
        "column_name": F.coalesce("column_name", F.when(F.col("conflict").isNotNull(), "product_id")),
        "reason": F.coalesce("reason", "conflict")}), "checked-products")
    rejected = checked.where("reason is not null")
    rejects.store_rejects(warehouse, "products", rejected)
    stored = warehouse.read("products").select("product_id")
    added = materialize(checked.where("reason is null").select(*names).distinct().join(
        stored, "product_id", "left_anti"), "new-products")
    warehouse.append("products", added)
    return ProductLoad(added, rejected.select(*names, "source_file", "reason", "column_name", "raw"))
