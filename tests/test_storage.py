"""Catalog tables, file sources and sinks, JDBC reads and the wide-file load,
on small inputs built here (all rows are made up for the tests)."""

from __future__ import annotations

import datetime
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import normalized

from tillroll.operators import marts
from tillroll.plans import loads, publish, raw_load, staging
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import fresh_warehouse


@pytest.fixture()
def warehouse(spark, scratch_dir):
    return fresh_warehouse(spark, os.path.join(scratch_dir, "warehouse"), prefix="test")


def test_append_by_name_fills_defaults(spark, warehouse):
    warehouse.create_base_tables(["customers", "pos_details"])
    batch = spark.createDataFrame([("a@x.test", "ana", 1), ("b@x.test", None, 2)],
                                  "email string, username string, id long")
    warehouse.append("customers", batch)
    rows = warehouse.read("customers").orderBy("id").collect()
    assert [(r["id"], r["username"], r["email"], r["name"]) for r in rows] == [
        (1, "ana", "a@x.test", None), (2, None, "b@x.test", None)]
    assert len({r["date_registered"] for r in rows}) == 1 and rows[0]["date_registered"]
    warehouse.append("pos_details", spark.createDataFrame([(1, 35.5, 137.5)],
                                                          "id long, latitude double, longitude double"))
    pos = warehouse.read("pos_details").first()
    assert pos["eff_end_date"] == datetime.datetime(1900, 1, 1)
    assert pos["eff_start_date"] is not None and pos["name"] is None


def test_write_once_keeps_first_snapshot(spark, warehouse):
    first = spark.createDataFrame([(2022, 1, 1.0)], "year int, trend_period int, value double")
    second = spark.createDataFrame([(2023, 2, 2.0)], "year int, trend_period int, value double")
    assert warehouse.write_once("t", first, cluster_by=("year", "trend_period"))
    assert not warehouse.write_once("t", second, cluster_by=("year", "trend_period"))
    assert [tuple(r) for r in warehouse.read("t").collect()] == [(2022, 1, 1.0)]
    assert warehouse.write_once("t", second, mode="overwrite")
    assert [tuple(r) for r in warehouse.read("t").collect()] == [(2023, 2, 2.0)]


def test_upgrade_adds_columns_once(spark, warehouse):
    old = spark.createDataFrame([(1, 10, 3.5)], "id long, pos_id long, temp double")
    warehouse.write_once("weather_data", old)
    added = warehouse.upgrade("weather_data")
    assert "dt" in added and "date_registered" in added
    first = warehouse.read("weather_data").collect()
    assert warehouse.upgrade("weather_data") == []
    again = warehouse.read("weather_data").collect()
    assert first == again
    assert first[0]["dt"] is None and first[0]["date_registered"] is not None


def test_clustered_weather_mart_prunes_by_year(spark, warehouse, tiny_dir):
    df = publish.run_mart_clustered_write(spark, tiny_dir, as_of=datetime.date(2024, 1, 1),
                                          warehouse=warehouse)
    expected = marts.weather_metrics(read_table(spark, tiny_dir, "src_sales"),
                                     read_table(spark, tiny_dir, "src_weather_data"),
                                     datetime.date(2024, 1, 1))
    assert normalized(map(tuple, df.collect())) == normalized(
        map(tuple, expected.select(*df.columns).collect()))
    one = warehouse.read("sales_weather").filter((F.col("year") == 2022) & (F.col("metric") == "x"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2022)" in plan


def test_publish_ignores_existing_marts(spark, warehouse, tiny_dir):
    first = {r["mart"]: r["row_count"] for r in publish.run_analytics_publish(
        spark, tiny_dir, as_of=datetime.date(2024, 1, 1), warehouse=warehouse).collect()}
    again = {r["mart"]: r["row_count"] for r in publish.run_analytics_publish(
        spark, tiny_dir, as_of=datetime.date(2024, 2, 1), warehouse=warehouse).collect()}
    assert first == again and set(first) == set(publish.MART_ORDER)
    dates = {r[0] for r in warehouse.read("sales_trends").select("snapshot_date").collect()}
    assert dates == {datetime.date(2024, 1, 1)}


def _write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_staged_coordinates_read_back_bit_exact(spark, scratch_dir):
    values = [(1, 35.123456789012345, 137.00000000000003), (2, 0.1 + 0.2, 1e-7)]
    pos = spark.createDataFrame(values, "id long, latitude double, longitude double")
    target = os.path.join(scratch_dir, "staged")
    back = staging.stage_pos_coordinates(spark, pos, target)
    assert sorted(tuple(r) for r in back.collect()) == sorted(values)
    back = staging.stage_pos_coordinates(spark, pos.filter("id = 1"), target)
    assert [tuple(r) for r in back.collect()] == [values[0]]


WIDE_SCHEMA = ("order_id long, customer_id long, product_id long, quantity int, price double, "
               "order_date date, id long, name string, username string, email string, "
               "latitude double, longitude double, weather_main string, weather_description string, "
               "main_temp double, main_feels_like double, main_temp_min double, main_temp_max double, "
               "main_pressure double, main_humidity double, main_visibility double, wind_speed double, "
               "wind_deg double, dt timestamp_ntz")


def _wide_row(order_id, customer, email, lat, des="clear sky"):
    return (order_id, customer, 5, 1, 2.5, datetime.date(2023, 1, 1), order_id, "n", "u", email,
            lat, 137.0, "Clear", des, 1.0, 1.0, 0.0, 2.0, 1000.0, 50.0, 1000.0, 3.0, 90.0, None)


def test_wide_load_refuses_conflicting_customers(spark, warehouse):
    # Made-up wide file where customer 1 appears with two emails.
    wide = spark.createDataFrame([_wide_row(1, 1, "a@x.test", 35.1), _wide_row(2, 1, "b@x.test", 35.2)],
                                 WIDE_SCHEMA)
    result = loads.load_wide_file(warehouse, wide)
    assert result.written_sales is None
    assert [(r["rule"], r["key"]) for r in result.violations.collect()] == [("repeated_key", "1")]
    assert all(warehouse.read(t).count() == 0 for t in loads.WIDE_STEPS)


def test_wide_load_rerun_writes_only_what_is_missing(spark, warehouse):
    # Made-up wide file: three lines, two locations, one repeated line.
    rows = [_wide_row(1, 1, "a@x.test", 35.1), _wide_row(2, 2, "b@x.test", 35.2),
            _wide_row(2, 2, "b@x.test", 35.2, des="few clouds")]
    wide = spark.createDataFrame(rows, WIDE_SCHEMA)
    loads.load_wide_file(warehouse, wide, steps=("customers", "pos_details"))
    ids_before = sorted(tuple(r) for r in warehouse.read("pos_details").select("id", "latitude").collect())
    loads.load_wide_file(warehouse, wide)
    loads.load_wide_file(warehouse, wide)
    counts = {r["table_name"]: r["rows"] for r in warehouse.row_counts(loads.WIDE_STEPS).collect()}
    assert counts == {"customers": 2, "pos_details": 2, "sales": 2, "weather_data": 3}
    ids_after = sorted(tuple(r) for r in warehouse.read("pos_details").select("id", "latitude").collect())
    assert ids_before == ids_after
    sales_ids = sorted(r["id"] for r in warehouse.read("sales").collect())
    assert sales_ids == [1, 2]


def test_customer_load_writes_nothing_on_violation(spark, warehouse):
    warehouse.create_base_tables(["customers"])
    # Made-up user records: id 3 is delivered with two different emails.
    users = spark.createDataFrame(
        [(3, "c", "c", "c@x.test", datetime.datetime(2023, 1, 1)),
         (3, "c", "c", "C@x.test", datetime.datetime(2023, 1, 2))],
        "id long, name string, username string, email string, fetched_at timestamp_ntz")
    found = loads.load_customers(warehouse, users)
    assert [tuple(r) for r in found.collect()] == [(3, "repeated_key")]
    assert warehouse.read("customers").count() == 0
    ok = users.filter("email = 'c@x.test'")
    assert loads.load_customers(warehouse, ok).count() == 0
    assert warehouse.read("customers").count() == 1


def test_read_mart_in_read_order(spark, warehouse, tiny_dir):
    publish.run_analytics_publish(spark, tiny_dir, as_of=datetime.date(2024, 1, 1), warehouse=warehouse)
    rows = publish.read_mart(warehouse, "sales_metrics_per_customer").collect()
    values = [r["value"] for r in rows]
    assert values == sorted(values, reverse=True)
    trends = publish.read_mart(warehouse, "sales_trends")
    assert trends.columns == list(publish.MART_COLUMNS["sales_trends"])


def test_customer_merge_is_repeatable(spark, warehouse):
    warehouse.create_base_tables(["customers"])
    # Made-up stored customers and user records.
    warehouse.append("customers", spark.createDataFrame(
        [(1, "ann", "ann", "a@x.test"), (2, "bob", "bob", "b@x.test")],
        "id long, name string, username string, email string"))
    first_seen = {r["id"]: r["date_registered"] for r in warehouse.read("customers").collect()}
    users = spark.createDataFrame([
        (2, "Bob", "bob", "B@x.test", datetime.datetime(2023, 1, 2)),
        (2, "bob", "bob", "old@x.test", datetime.datetime(2023, 1, 1)),
        (3, "cy", "cy", "c@x.test", datetime.datetime(2023, 1, 1)),
        (4, "di", "di", None, datetime.datetime(2023, 1, 1)),
    ], "id long, name string, username string, email string, fetched_at timestamp_ntz")
    merged = sorted(tuple(r) for r in loads.merge_customer_profiles(warehouse, users).collect())
    assert merged == [(1, "ann", "ann", "a@x.test", "stored"), (2, "Bob", "bob", "B@x.test", "payload"),
                      (3, "cy", "cy", "c@x.test", "payload")]
    after_first = sorted(tuple(r) for r in warehouse.read("customers").collect())
    assert {r[0]: r[4] for r in after_first}[2] == first_seen[2]
    loads.merge_customer_profiles(warehouse, users)
    assert sorted(tuple(r) for r in warehouse.read("customers").collect()) == after_first


def test_publish_overwrite_replaces_partitioned_marts(spark, warehouse, tiny_dir):
    publish.run_analytics_publish(spark, tiny_dir, as_of=datetime.date(2024, 1, 1), warehouse=warehouse)
    counts = {r["mart"]: r["row_count"] for r in publish.run_analytics_publish(
        spark, tiny_dir, as_of=datetime.date(2024, 2, 1), mode="overwrite",
        warehouse=warehouse).collect()}
    for table in publish.MART_ORDER:
        dates = {r[0] for r in warehouse.read(table).select("snapshot_date").distinct().collect()}
        assert dates == {datetime.date(2024, 2, 1)}, table
        assert warehouse.read(table).count() == counts[table]


def test_remove_repeated_sales(spark, warehouse):
    warehouse.create_base_tables(["sales"])
    t1, t2 = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 3, 1)
    # Made-up stored lines: line 1 was loaded twice, the second time later.
    rows = [(1, 10, 5, 7, 2, 2.5, 1, datetime.date(2023, 1, 1), t1),
            (2, 11, 5, 7, 2, 2.5, 1, datetime.date(2023, 1, 2), t1),
            (3, 10, 5, 7, 2, 2.5, 1, datetime.date(2023, 1, 1), t2)]
    schema = ("id long, order_id long, product_id long, customer_id long, pos_id long, "
              "price double, qty int, order_date date, date_registered timestamp_ntz")
    warehouse.append("sales", spark.createDataFrame(rows, schema))
    assert loads.remove_repeated_sales(warehouse) == 1
    assert sorted(r["id"] for r in warehouse.read("sales").collect()) == [1, 2]
    assert loads.remove_repeated_sales(warehouse) == 0


def test_raw_load_strict_and_quarantine(spark, warehouse):
    warehouse.create_base_tables()
    warehouse.append("customers", spark.createDataFrame(
        [(1, "ann", "ann", "a@x.test")], "id long, name string, username string, email string"))
    t0 = datetime.datetime(2023, 12, 1)
    # Made-up landed lines: stored customer 1, new user 5, unknown customer 99, a bad date.
    incoming = spark.createDataFrame([
        (10, 1, 3, 2, 2.5, "2023-11-30", "f1.csv", t0),
        (11, 5, 3, 1, 4.0, "2023-12-01", "f1.csv", t0),
        (12, 99, 3, 1, 1.0, "2023-12-01", "f1.csv", t0),
        (13, 1, 3, 1, 1.0, "2023-02-30", "f1.csv", t0),
    ], "order_id long, customer_id long, product_id long, quantity int, price double, "
       "order_date string, source_file string, landed_at timestamp_ntz")
    users = spark.createDataFrame([(5, "eve", "eve", "e@x.test", t0)],
                                  "id long, name string, username string, email string, "
                                  "fetched_at timestamp_ntz")
    payloads = spark.createDataFrame([], "request_lat double, request_lon double, "
                                         "fetched_at timestamp_ntz, status int, body string")
    strict = raw_load.load_raw_batch(warehouse, incoming, users, payloads, seed=3)
    assert strict.written is None and warehouse.read("sales").count() == 0
    loose = raw_load.load_raw_batch(warehouse, incoming, users, payloads, seed=3, quarantine=True)
    written = {r["table_name"]: r["rows"] for r in loose.written.collect()}
    assert written["sales"] == 2 and written["customers"] == 1 and written["pos_details"] >= 1
    assert sorted((r["order_id"], r["reason"]) for r in loose.quarantined.collect()) == [
        (12, "unknown_customer"), (13, "bad_order_date")]
    stored = warehouse.read("sales").join(warehouse.read("pos_details").withColumnRenamed("id", "pos_id"),
                                          "pos_id")
    assert sorted(r["order_id"] for r in stored.collect()) == [10, 11]


def test_replace_keeps_the_previous_version(spark, warehouse):
    first = spark.createDataFrame([(1, 2.0)], "id long, temp double")
    warehouse.write_once("readings", first)
    old_location = spark.sql(f"DESCRIBE TABLE EXTENDED {warehouse.name('readings')}").filter(
        "col_name = 'Location'").first()["data_type"]
    new_location = warehouse.replace("readings", spark.createDataFrame([(2, 3.0)], "id long, temp double"))
    assert [tuple(r) for r in warehouse.read("readings").collect()] == [(2, 3.0)]
    assert [tuple(r) for r in spark.read.parquet(old_location).collect()] == [(1, 2.0)]
    assert new_location != old_location


def test_loads_read_only_the_order_months_of_their_lines(spark, warehouse):
    # Made-up lines over three months and without a date.
    days = [datetime.date(2023, 1, 5), datetime.date(2023, 2, 5), datetime.date(2023, 3, 5), None]
    warehouse.create_base_tables()
    schema = "id long, order_id long, pos_id long, qty int, order_date date"
    rows = spark.createDataFrame([(i, i, i % 2, 1, days[i % 4]) for i in range(12)], schema)
    warehouse.append("sales", rows)
    own = warehouse.read_partitions_of("sales", rows.where("id in (1, 3)"))
    assert sorted(r["id"] for r in own.collect()) == [1, 3, 5, 7, 9, 11]
    plan = own._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*order_month[^\]]*2023-02", plan), plan
    folder = warehouse.replace_partitions("sales", warehouse.read_partitions("sales", ["2023-01", None]).where(
        "order_date is not null").withColumn("qty", F.lit(2)), ["2023-01", None])
    found = {r["id"]: (r["qty"], r["order_month"]) for r in warehouse.read("sales").collect()}
    assert found == {i: (2 if i % 4 == 0 else 1, f"2023-0{i % 4 + 1}") for i in range(12) if i % 4 < 3}
    assert os.path.isdir(folder)
