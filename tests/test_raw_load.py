"""The raw load completes after a stop at any table; weather gaps are asked for once."""

from __future__ import annotations

import datetime
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue, money_sum, money_to_double
from tillroll.plans import raw_load
from tillroll.sources.services import RESPONSE_SCHEMA
from tillroll.sources.warehouse import Warehouse, fresh_warehouse

T0 = datetime.datetime(2023, 12, 1)
NATURAL = {"customers": ["id", "name", "email"], "pos_details": ["latitude", "longitude"],
           "weather_data": ["temp", "pressure"], "sales": ["order_id", "customer_id", "price", "qty"]}


class Stopped(Exception):
    """Stands for a job that was ended midway."""


class StoppingWarehouse(Warehouse):
    """Stops right after one table was written."""

    stop_after = ""

    def append(self, table, batch):
        super().append(table, batch)
        if table == self.stop_after:
            raise Stopped(table)


def service():
    """A made-up weather service that answers every location."""
    def fetch(lat, lon):
        main = {"temp": lat, "temp_min": lat, "temp_max": lat, "pressure": lon, "humidity": 1.0}
        return 200, json.dumps({"weather": [{"main": "Clear", "description": "clear sky"}], "main": main,
                                "visibility": 1.0, "wind": {"speed": 1.0, "deg": 1.0}})
    return fetch


def load(spark, warehouse):
    # Made-up landed lines and users.
    incoming = spark.createDataFrame(
        [(10 + i, 1 + i % 2, 3, 2, 2.5, "2023-11-30", "f1.csv", T0) for i in range(6)],
        "order_id long, customer_id long, product_id long, quantity int, price double, "
        "order_date string, source_file string, landed_at timestamp_ntz")
    users = spark.createDataFrame([(1, "ann", "ann", "a@x.test"), (2, "bob", None, "b@x.test")],
                                  "id long, name string, username string, email string")
    return raw_load.load_raw_batch(warehouse, incoming, users, spark.createDataFrame([], RESPONSE_SCHEMA),
                                   seed=3, fetch=service(), tasks=2)


def state(warehouse):
    return {table: sorted(map(tuple, warehouse.read(table).select(*columns).collect()), key=repr)
            for table, columns in NATURAL.items()}


def test_stopped_load_is_completed_by_a_strict_rerun(spark, scratch_dir):
    full = fresh_warehouse(spark, os.path.join(scratch_dir, "full"), prefix="test")
    written = {r["table_name"]: r["rows"] for r in load(spark, full).written.collect()}
    assert written["customers"] == 2 and written["sales"] == 6
    assert written["weather_data"] == written["pos_details"] > 0
    for table in (*NATURAL, raw_load.RESPONSES):
        stopped = fresh_warehouse(spark, os.path.join(scratch_dir, table), prefix="test")
        stopping = StoppingWarehouse(spark, stopped.namespace, stopped.location)
        stopping.stop_after = table
        with pytest.raises(Stopped):
            load(spark, stopping)
        load(spark, stopped)
        assert state(stopped) == state(full), table


def test_weather_gaps_are_requested_once(spark, scratch_dir):
    warehouse = fresh_warehouse(spark, os.path.join(scratch_dir, "gaps"), prefix="test")
    pos = spark.createDataFrame([(1, 1.00001, 2.0), (2, 1.00002, 2.0), (3, 5.0, 6.0), (4, None, 6.0)],
                                "id long, latitude double, longitude double")
    nothing = spark.createDataFrame([], RESPONSE_SCHEMA)
    added = raw_load.fill_weather_gaps(warehouse, pos, nothing, service(), tasks=2).added
    assert sorted((r["pos_id"], r["temp"]) for r in added.collect()) == [(1, 1.0), (2, 1.0), (3, 5.0)]
    assert warehouse.read(raw_load.RESPONSES).count() == 2
    assert raw_load.fill_weather_gaps(warehouse, pos, nothing, service(), tasks=2).added.isEmpty()
    assert warehouse.read(raw_load.RESPONSES).count() == 2


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_sums_hold_any_total(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        sales = spark.range(3000).select(F.lit(2_000_000_000).alias("qty"), F.lit(400000.25).alias("price"))
        total = sales.agg(money_to_double(money_sum(line_revenue())).alias("total")).first()["total"]
        assert total == 3000 * 2_000_000_000 * 400000.25
        assert spark.range(1).select(money_sum(line_revenue(F.lit(1), F.lit(None).cast("double")))).first()[0] is None
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("partitions", [1, 7])
def test_any_price_is_summed_exactly(spark, partitions):
    prices = [1.23456, -0.1, 0.1, 0.3, 19.999, 1e-7, 123456789.123456, 1e15] * 125
    rows = spark.createDataFrame([(2, p) for p in prices], "qty int, price double").repartition(partitions)
    total = lambda df: df.agg(money_to_double(money_sum(line_revenue())).alias("total")).first()["total"]
    assert total(rows) == float(sum(Decimal(repr(p)) for p in prices) * 2)
    assert total(rows.where("price = 1.23456")) == 308.64
    for odd in ("NaN", "Infinity", "1e300"):
        assert total(rows.union(spark.sql(f"SELECT 1, double('{odd}')"))) is None


def test_rejects_are_stored_once_with_column_and_text(spark, scratch_dir):
    # Made-up CSV lines and users, some of them wrong.
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "week.csv"), "w") as out:
        out.write("order_id,customer_id,product_id,quantity,price,order_date\n1,1,3,2,2.5,2023-11-30\n"
                  "2,1,3,two,2.5,2023-11-30\n2,1,3,two,2.5,2023-11-30\n3,1,3,,2.5,2023-11-30\n4,1,3,1,2.5,2023-02-30\n"
                  "5,9,3,1,2.5,2023-11-30\n")
    users = spark.createDataFrame([(1, "ann", None, "a@x.test"), (2, "bob", None, None), (3, "c" * 101, None, "c@x.test"),
                                   (4, "dan", None, "d@x.test"), (4, "dave", None, "d@x.test")],
                                  "id long, name string, username string, email string")
    warehouse = fresh_warehouse(spark, os.path.join(scratch_dir, "rejects"), prefix="test")
    for _ in range(2):
        raw_load.load_raw_batch(warehouse, raw_load.lines_from_csv(spark, folder), users,
                                spark.createDataFrame([], RESPONSE_SCHEMA), seed=3, quarantine=True, fetch=service(), tasks=2)
    stored = warehouse.read("rejected_rows").collect()
    assert warehouse.read("sales").count() == 1 and len(stored) == 8
    lines = {json.loads(r["raw"])["order_id"]: r for r in stored if r["kind"] == "sales"}
    assert {i: (r["reason"], r["column_name"], r["copies"]) for i, r in lines.items()} == {
        "2": ("bad_value", "quantity", 2), "3": ("missing_value", "quantity", 1),
        "4": ("bad_value", "order_date", 1), "5": ("unknown_customer", "customer_id", 1)}
    assert json.loads(lines["2"]["raw"])["quantity"] == "two" and lines["4"]["source_file"].endswith("week.csv")
    assert sorted((json.loads(r["raw"])["id"], r["reason"], r["column_name"]) for r in stored if r["kind"] == "users") == [
        (2, "missing_value", "email"), (3, "too_long", "name"), (4, "repeated_key", "id"), (4, "repeated_key", "id")]
