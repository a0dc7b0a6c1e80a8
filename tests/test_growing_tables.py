"""Jobs that follow what arrives: refreshed marts, catalogue files, new user keys."""

from __future__ import annotations

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll.operators import marts, summaries
from tillroll.plans import loads, products, publish, user_attributes
from tillroll.sources.warehouse import fresh_warehouse

DAY = datetime.date(2024, 1, 1)


@pytest.fixture()
def warehouse(spark, scratch_dir):
    return fresh_warehouse(spark, os.path.join(scratch_dir, "warehouse"), prefix="test")


def _marts(warehouse) -> dict:
    return {t: [tuple(r) for r in warehouse.read(t).select(*publish.MART_COLUMNS[t]).collect()] for t in publish.MART_ORDER}


def test_marts_refreshed_by_load_equal_marts_over_all_sales(spark, warehouse):
    # Made-up lines with missing values, a price of five decimals and one that is no number.
    rows = [(i, 10 + i // 2, i % 3, None if i == 7 else i % 4, i % 2, float("nan") if i == 11 else 1.5 + i + 0.00001 * (i == 5),
             None if i == 6 else i, datetime.date(2023, 1 + i % 12, 5)) for i in range(24)]
    sales = spark.createDataFrame(rows, "id long, order_id long, product_id long, customer_id long, pos_id long, "
                                        "price double, qty int, order_date date")
    weather = spark.createDataFrame([(0, "rain", 1.0), (0, "rain", 2.5), (1, None, None)],
                                    "pos_id long, weather_des string, wind_speed double")
    publish.refresh_marts(warehouse, sales.where("id < 9"), "first", weather.limit(1), DAY)
    for _ in range(2):
        publish.refresh_marts(warehouse, sales.where("id >= 9"), "it's the second", weather, DAY)
    expected = {"sales_metrics_per_customer": marts.customer_metrics(sales, DAY),
                "sales_metrics_per_product": marts.product_metrics(sales, weather, DAY),
                "sales_trends": marts.sales_trends(sales, DAY), "sales_weather": marts.weather_metrics(sales, weather, DAY)}
    found = _marts(warehouse)
    for table, mart in expected.items():
        assert_same_rows(found[table], [tuple(r) for r in mart.select(*publish.MART_COLUMNS[table]).collect()], table)


def test_summaries_of_a_load_have_a_row_per_customer(spark, warehouse):
    sales = spark.range(40).selectExpr("id AS order_id", "id % 20 AS product_id", "id % 2 AS customer_id", "id % 4 AS pos_id",
                                       "1.5D AS price", "1 AS qty", "DATE '2023-01-05' AS order_date")
    weather = spark.createDataFrame([(0, "rain", 1.0)], "pos_id long, weather_des string, wind_speed double")
    for load in ("first", "second"):
        publish.refresh_marts(warehouse, sales, load, weather, DAY)
    stored = warehouse.read(publish.SUMMARIES)
    assert stored.where("grain = 'customer'").count() == 2 * 2
    # Products bought again are neither stored nor counted again.
    assert warehouse.read(publish.PAIRS).groupBy("load").count().collect() == [("first", 20)]
    unique = warehouse.read("sales_metrics_per_customer").where("metric = 'total_unique_products_per_customer'")
    assert [r["value"] for r in unique.collect()] == [10.0, 10.0]


def test_summaries_aggregate_each_grain_by_itself(spark):
    sales = spark.range(4).selectExpr("id AS order_id", "id AS product_id", "id AS customer_id", "id AS pos_id",
                                      "1.5D AS price", "1 AS qty", "DATE '2023-01-05' AS order_date")
    found = summaries.summarize_sales(sales, summaries.new_pairs(sales))
    # An Expand would hold every line once per grain, with the measures of all grains, in one task's memory.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r["grain"]: r["count"] for r in found.groupBy("grain").count().collect()} == {
        "customer": 4, "products": 4, "product": 4, "month": 4}


def test_publish_stores_each_grain_of_the_summaries_by_itself(spark, warehouse, monkeypatch):
    sales = spark.range(4).selectExpr("id AS order_id", "id AS product_id", "id AS customer_id", "id AS pos_id",
                                      "1.5D AS price", "1 AS qty", "DATE '2023-01-05' AS order_date")
    weather = spark.createDataFrame([(0, "rain", 1.0)], "pos_id long, weather_des string, wind_speed double")
    plans, store = [], publish.materialize

    def stored(rows, purpose):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return store(rows, purpose)

    monkeypatch.setattr(publish, "materialize", stored)
    counts = {r["mart"]: r["row_count"] for r in publish.publish_marts(warehouse, sales, weather, DAY).collect()}
    assert counts == {"sales_metrics_per_customer": 20, "sales_metrics_per_product": 5, "sales_trends": 2, "sales_weather": 3}
    # The grains of a union share its tasks, so each task would hold more groups in memory.
    assert plans and not any("Union" in plan for plan in plans)


def test_catalogue_rows_are_loaded_or_stored_as_rejects(spark, warehouse, scratch_dir):
    # Made-up catalogue files in two column orders.
    folder = os.path.join(scratch_dir, "catalogue")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as out:
        out.write('product_id,sku,name,qty\n1,A-1," the ""big""\none, red ",4\n1,A-1," the ""big""\none, red ",4\n2,,x,1\n3,A-3,,two\n')
    with open(os.path.join(folder, "b.csv"), "w") as out:
        out.write(f'qty,name,sku,product_id\n5,,A-4,4\n5,{"n" * 101},A-5,5\n5,one,A-6,6\n6,one,A-6,6\n')
    for added in (2, 0):
        assert products.load_products(warehouse, folder).added.count() == added
    assert sorted(map(tuple, warehouse.read("products").select("product_id", "sku", "name", "qty").collect())) == [
        (1, "A-1", ' the "big"\none, red ', 4), (4, "A-4", None, 5)]
    assert warehouse.read("products").where("date_registered is null").isEmpty()
    assert sorted((json.loads(r["raw"])["product_id"], r["reason"], r["column_name"]) for r in warehouse.read("rejected_rows").collect()) == [
        ("2", "missing_value", "sku"), ("3", "bad_value", "qty"), ("5", "too_long", "name"),
        ("6", "repeated_key", "product_id"), ("6", "repeated_key", "product_id")]


def test_new_user_keys_become_columns(spark, warehouse, scratch_dir):
    # Made-up user objects; later ones have keys that were not seen before.
    runs = [[{"id": 1, "name": "Ann", "geo": {"lat": "1.50"}}, {"id": 1, "name": "Ann", "geo": None}],
            [{"id": 2, "geo": {"lat": "2", "alt": 3.10}, "tags": ["a", "b"], "geo_lat": None}]]
    new = []
    for number, objects in enumerate(runs):
        folder = os.path.join(scratch_dir, f"users{number}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part.json"), "w") as out:
            json.dump(objects, out)
        new.append(sorted(user_attributes.store_user_attributes(warehouse, folder)))
        assert user_attributes.store_user_attributes(warehouse, folder) == []
    assert new == [["geo_lat", "id", "name"], ["geo_alt", "tags"]]
    assert sorted(map(tuple, user_attributes.attribute_values(warehouse).collect())) == [
        (1, "geo_lat", "1.50"), (1, "id", "1"), (1, "id", "1"), (1, "name", "Ann"), (1, "name", "Ann"),
        (2, "geo_alt", "3.1"), (2, "geo_lat", "2"), (2, "id", "2"), (2, "tags", '["a","b"]')]
    assert warehouse.read("user_attributes").where(F.col("tags").isNull()).count() == 2
