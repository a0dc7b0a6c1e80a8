"""Load rules and weather-response parsing on edge-case rows built here
(all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from tillroll.operators import quality, weather

USERS = "id long, name string, username string, email string, fetched_at timestamp_ntz"
LANDED = ("order_id long, customer_id long, product_id long, quantity int, price double, "
          "order_date string, source_file string, landed_at timestamp_ntz")
T0 = dt.datetime(2023, 12, 1)


def test_user_rules(spark):
    long_name = "é" * 101  # 101 characters, 202 bytes
    users = spark.createDataFrame([
        (1, "ana", "ana", None, T0),
        (2, long_name, "bo", "b@x.test", T0),
        (3, "cy", "cy", "c@x.test", T0),
        (3, "cy", "cy", "C@x.test", T0),
        (4, "di", "di", "d@x.test", T0),
        (4, "di", "di", "d@x.test", T0),
        (5, "e" * 100, "ed", "e@x.test", T0),
    ], USERS)
    stored = spark.createDataFrame([(5, "old", "ed", "e@x.test", T0)], USERS).drop("fetched_at")
    got = sorted(tuple(r) for r in quality.customer_batch_violations(users, stored).collect())
    assert got == [(1, "not_null"), (2, "too_long"), (3, "repeated_key"), (5, "stored_key")]
    types = [tuple(r) for r in quality.type_violations(
        spark.createDataFrame([], LANDED), users).collect()]
    assert types == [("user_payloads", "name", long_name, 1)]


def test_sales_rules(spark):
    incoming = spark.createDataFrame([
        (1, 7, 3, 2, 1.0, "2023-02-30", "f", T0),
        (2, 7, 3, 2, 1.0, "31/12/2023", "f", T0),
        (3, 7, 3, 2, 1.0, "  ", "f", T0),
        (4, 7, 3, 2, 1.0, " 2023-02-28 ", "f", T0),
        (5, 99, 3, None, 1.0, "2023-02-28", "f", T0),
        (6, None, 3, 1, 1.0, "NA", "f", T0),
    ], LANDED)
    users = spark.createDataFrame([(7, "a", "a", "a@x.test", T0)], USERS)
    stored = spark.createDataFrame([], USERS).drop("fetched_at")
    bad_dates = sorted(r["value"] for r in quality.type_violations(incoming, users).collect())
    assert bad_dates == ["2023-02-30", "31/12/2023", "NA"]
    missing = {r["column_name"]: r["violations"]
               for r in quality.not_null_violations(incoming, users).collect()}
    assert missing == {"order_date": 1, "quantity": 1, "customer_id": 1}
    orphans = [tuple(r) for r in quality.foreign_key_orphans(incoming, stored, users).collect()]
    assert orphans == [(99, 1)]
    report = {(r["table_name"], r["rule"]): r["violations"] for r in
              quality.batch_validation_report(incoming, users, stored).collect()}
    assert report[("incoming_sales", "not_null")] == 3
    assert report[("incoming_sales", "type")] == 3
    assert report[("incoming_sales", "foreign_key")] == 1
    assert report[("user_payloads", "primary_key")] == 0


def _body(**changes) -> str:
    body = {"weather": [{"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"},
                        {"id": 701, "main": "Mist", "description": "mist", "icon": "50d"}],
            "main": {"temp": 12, "feels_like": 11.5, "temp_min": 10.25, "temp_max": 14,
                     "pressure": 1012, "humidity": 81},
            "visibility": 8000, "wind": {"speed": 3.6, "deg": 250}, "sys": {"country": "JP"},
            "dt": 1700000000}
    body.update(changes)
    return json.dumps(body)


def test_payload_parsing(spark):
    schema = "request_lat double, request_lon double, fetched_at timestamp_ntz, status int, body string"
    no_visibility = json.loads(_body())
    del no_visibility["visibility"]
    rows = [
        (1.0, 1.0, T0, 200, _body()),
        (2.0, 2.0, T0, 200, _body(weather=[])),
        (3.0, 3.0, T0, 200, json.dumps(no_visibility)),
        (4.0, 4.0, T0, 500, '{"cod": 500, "message": "internal error"}'),
        (5.0, 5.0, T0, 200, None),
        (6.0, 6.0, T0, 200, _body().replace(", ", ",").replace(": ", ":")),
    ]
    parsed = {r["request_lat"]: r for r in
              weather.parse_weather_payloads(spark.createDataFrame(rows, schema)).collect()}
    assert sorted(parsed) == [1.0, 2.0, 3.0, 6.0]
    first = parsed[1.0]
    assert (first["weather"], first["weather_des"], first["temp"], first["pressure"]) == (
        "Rain", "light rain", 12.0, 1012.0)
    assert first["complete"] and parsed[6.0]["complete"]
    assert parsed[2.0]["weather"] is None and not parsed[2.0]["complete"]
    assert parsed[3.0]["visibility"] is None and not parsed[3.0]["complete"]


def test_number_labels(spark):
    from tillroll.functions.text import number_label
    values = [3.0, 2.57, 0.0, 1e-4, 1e7, 0.1 + 0.2, 12.25, None, 100.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(number_label("v")).collect()]
    assert got == ["3", "2.57", "0", "0.0001", "10000000", "0.30000000000000004", "12.25", None, "100"]
