"""Sales folded to the grains that the marts need, and the marts from them.

Each grain is an aggregation of its own that carries only its own measures:
totals per customer, units per point of sale and product, and revenue per point
of sale and month. Summaries of different loads add up, so the marts can follow
new lines without reading the old ones again. Products that a customer buys
again must not count twice; the customer and product pairs of each load are
kept for that, and a later load counts only pairs that are new.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue, money, money_sum, money_to_double
from tillroll.operators import marts

SUMMARY_SCHEMA = """grain STRING, customer_id BIGINT, product_id BIGINT, pos_id BIGINT, year INT, month INT, lines BIGINT,
    orders BIGINT, units BIGINT, products BIGINT, spent DECIMAL(38,6), revenue DECIMAL(38,6), unpriced BIGINT"""


def new_pairs(sales: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Distinct (customer_id, product_id) of ``sales`` that ``known`` lacks; lines without a product have none."""
    pairs = sales.select("customer_id", "product_id").where("product_id IS NOT NULL").distinct()
    if known is None:
        return pairs
    return pairs.alias("l").join(known.alias("r"), F.col("l.customer_id").eqNullSafe(F.col("r.customer_id"))
                                 & (F.col("l.product_id") == F.col("r.product_id")), "left_anti")


def sales_by_grain(sales: DataFrame, pairs: DataFrame) -> list[DataFrame]:
    """Lines, orders, units, unit prices and revenue of ``sales``, each at the grains that use it.

    There is one DataFrame per grain, with its own measures. Stored one after
    the other, each grain is spread over all tasks; in one union they share the
    tasks, and each task holds more groups in memory.
    ``pairs`` are the customers' products to count (see :func:`new_pairs`).
    ``unpriced`` counts prices that money sums cannot hold (see ``functions.money``).
    """
    lines = sales.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})
    orders, units = F.count("order_id").alias("orders"), F.sum("qty").cast("bigint").alias("units")
    total = money_sum(line_revenue())
    revenue = (total.cast("decimal(38,6)").alias("revenue"),
               F.when(total.isNull(), F.count(F.col("qty") * F.col("price"))).otherwise(0).alias("unpriced"))
    grains = {
        "customer": lines.groupBy("customer_id").agg(
            orders, units, money_sum(money("price")).cast("decimal(38,6)").alias("spent"), *revenue),
        "products": pairs.groupBy("customer_id").agg(F.count("*").alias("products")),
        "product": lines.groupBy("pos_id", "product_id").agg(orders, units),
        "month": lines.groupBy("pos_id", "year", "month").agg(F.count("*").alias("lines"), orders, *revenue),
    }
    return [rows.withColumn("grain", F.lit(grain)) for grain, rows in grains.items()]


def union_grains(grains: list[DataFrame]) -> DataFrame:
    """The summaries of all grains in one DataFrame; measures that a grain lacks are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), grains)


def summarize_sales(sales: DataFrame, pairs: DataFrame) -> DataFrame:
    """The summaries of ``sales`` at all grains (see :func:`sales_by_grain`)."""
    return union_grains(sales_by_grain(sales, pairs))


def marts_from_summaries(summaries: DataFrame, weather: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """The four marts by table name, as ``marts`` defines them, from the summaries of all sales."""
    customers = summaries.where(F.col("grain").isin("customer", "products"))
    units = summaries.where(F.col("grain") == "product")
    months = summaries.where(F.col("grain") == "month")
    priced = lambda c: F.when(F.sum("unpriced") == 0, F.sum(c))
    wide = customers.groupBy("customer_id").agg(*[value.cast("double").alias(name) for name, value in zip(
        marts.CUSTOMER_METRICS, (F.sum("orders"), F.sum("units"), money_to_double(priced("spent")),
                                 F.coalesce(F.sum("products"), F.lit(0)), money_to_double(priced("revenue"))))])
    per_product = units.groupBy("product_id").agg(F.sum("units").alias("units"), F.sum("orders").alias("lines"))
    base = months.withColumn("quarter", F.ceil(F.col("month") / 3).cast("int"))
    per_year = months.groupBy("pos_id", "year").agg(
        F.sum("orders").alias("orders"), F.sum("lines").alias("lines"), priced("revenue").alias("revenue"))
    return {
        "sales_metrics_per_customer": marts.customer_rows(wide, as_of),
        "sales_metrics_per_product": marts.product_rows(units.select("pos_id", "product_id", "units"), per_product, weather, as_of),
        "sales_trends": marts.trend_rows(base, priced("revenue"), as_of),
        "sales_weather": marts.weather_rows(per_year, weather, as_of),
    }
