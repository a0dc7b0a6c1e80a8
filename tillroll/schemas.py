"""Definitions of the stored base tables.

Columns, types and defaults of the five base tables. Defaults live in the
catalog (``DEFAULT`` clauses), so a batch appended by column name gets them
for every column it omits. Parquet tables do not enforce NOT NULL, keys or
foreign keys; the load jobs check those on each batch before writing
(see ``tillroll.operators.quality`` and ``tillroll.plans.loads``).
"""

from __future__ import annotations

#: Column definitions in table order, as (name, SQL type, default or None).
BASE_TABLES: dict[str, list[tuple[str, str, str | None]]] = {
    "customers": [
        ("id", "BIGINT", None),
        ("name", "STRING", None),
        ("username", "STRING", None),
        ("email", "STRING", None),
        ("date_registered", "TIMESTAMP_NTZ", "localtimestamp()"),
    ],
    "pos_details": [
        ("id", "BIGINT", None),
        ("name", "STRING", None),
        ("latitude", "DOUBLE", None),
        ("longitude", "DOUBLE", None),
        ("eff_start_date", "TIMESTAMP_NTZ", "localtimestamp()"),
        ("eff_end_date", "TIMESTAMP_NTZ", "TIMESTAMP_NTZ'1900-01-01 00:00:00'"),
        ("date_registered", "TIMESTAMP_NTZ", "localtimestamp()"),
    ],
    "products": [
        ("product_id", "BIGINT", None),
        ("sku", "STRING", None),
        ("name", "STRING", None),
        ("qty", "INT", None),
        ("date_registered", "TIMESTAMP_NTZ", "localtimestamp()"),
    ],
    "sales": [
        ("id", "BIGINT", None),
        ("order_id", "BIGINT", None),
        ("product_id", "BIGINT", None),
        ("customer_id", "BIGINT", None),
        ("pos_id", "BIGINT", None),
        ("price", "DOUBLE", None),
        ("qty", "INT", None),
        ("order_date", "DATE", None),
        ("date_registered", "TIMESTAMP_NTZ", "localtimestamp()"),
    ],
    "weather_data": [
        ("id", "BIGINT", None),
        ("pos_id", "BIGINT", None),
        ("weather", "STRING", None),
        ("weather_des", "STRING", None),
        ("temp", "DOUBLE", None),
        ("temp_feels_like", "DOUBLE", None),
        ("temp_min", "DOUBLE", None),
        ("temp_max", "DOUBLE", None),
        ("pressure", "DOUBLE", None),
        ("humidity", "DOUBLE", None),
        ("visibility", "DOUBLE", None),
        ("wind_speed", "DOUBLE", None),
        ("wind_deg", "DOUBLE", None),
        ("dt", "TIMESTAMP_NTZ", None),
        ("date_registered", "TIMESTAMP_NTZ", "localtimestamp()"),
    ],
}


#: Tables stored in folders by a value of their rows, as (column, SQL of that value).
#: Loads compare new lines with those of the same order months only.
PARTITIONS: dict[str, tuple[str, str]] = {"sales": ("order_month", "date_format(order_date, 'yyyy-MM')")}


def column_names(table: str) -> list[str]:
    return [name for name, _type, _default in BASE_TABLES[table]]


def create_table_sql(qualified_name: str, table: str) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for a base table, defaults included."""
    cols = []
    for name, sql_type, default in BASE_TABLES[table]:
        clause = f"`{name}` {sql_type}"
        if default is not None:
            clause += f" DEFAULT {default}"
        cols.append(clause)
    folders = ""
    if table in PARTITIONS:
        column = PARTITIONS[table][0]
        cols.append(f"`{column}` STRING")
        folders = f" PARTITIONED BY (`{column}`)"
    return f"CREATE TABLE IF NOT EXISTS {qualified_name} ({', '.join(cols)}) USING parquet{folders}"
