"""Lines are released once their customer is known; answers survive a stop."""

from __future__ import annotations

import datetime
import os

import pytest

from tillroll.sources import services
from tillroll.streaming import releases

T0 = datetime.datetime(2023, 12, 1)
USERS = "id long, name string, username string, email string"


def test_lines_wait_for_their_customer(spark, scratch_dir):
    # Made-up lines and users: 1 is stored, 2 comes later and twice, 3 never has an email.
    lines, users, out, checkpoint = (os.path.join(scratch_dir, p) for p in ("lines", "users", "out", "checkpoint"))
    stored = spark.createDataFrame([(1,)], "id long")
    row = lambda order, customer, date="2023-11-30": (order, customer, 3, 1, 2.5, date, "f.csv", T0)
    steps = [([row(1, 1), row(2, 2), row(2, 2), row(3, 3), row(4, 1, "NA")], [(3, "cy", None, None)]),
             ([row(2, 2), row(5, 2)], [(2, "bo", None, "b@x.test"), (2, "bob", None, "b@x.test")]),
             ([row(1, 1), row(6, 2)], [(2, "bob", None, "b@x.test")])]
    counts = []
    for landed, records in steps:
        spark.createDataFrame(landed, releases.LANDED_SALES_SCHEMA).write.mode("append").parquet(lines)
        spark.createDataFrame(records, USERS).write.mode("append").parquet(users)
        releases.start_releases(spark, lines, users, stored, out, checkpoint).awaitTermination()
        counts.append(sorted((r["order_id"], r["customer_source"]) for r in releases.read_released(spark, out).collect()))
    assert counts == [[(1, "stored")], [(1, "stored"), (2, "payload"), (5, "payload")],
                      [(1, "stored"), (2, "payload"), (5, "payload"), (6, "payload")]]
    assert [r["order_id"] for r in releases.read_waiting(spark, out).collect()] == [3]
    assert [(r["order_id"], r["reason"]) for r in releases.read_invalid(spark, out).collect()] == [(4, "bad_order_date")]


def test_answers_fetched_before_a_stop_are_kept(spark, scratch_dir):
    # A made-up service that writes down its calls, fails each place's first call, and dies at the eighth place until repaired.
    calls, answers = os.path.join(scratch_dir, "calls"), os.path.join(scratch_dir, "answers")
    os.makedirs(calls)

    def fetch(lat, lon):
        place = os.path.join(calls, f"{lat}")
        tried = os.path.exists(place)
        with open(place, "a") as log:
            log.write("x")
        if len(os.listdir(calls)) == 8 and not os.path.exists(os.path.join(calls, "repaired")):
            raise SystemExit
        return (200, "answer") if tried else (503, "busy")

    requests = spark.createDataFrame([(float(i), 0.0) for i in range(12)], "request_lat double, request_lon double")
    store = lambda rows: rows.write.mode("append").parquet(answers)
    with pytest.raises(Exception):
        services.fetch_in_batches(requests, fetch, store, tasks=1, batch_rows=3, attempts=2, wait=0)
    open(os.path.join(calls, "repaired"), "w").close()
    kept = spark.read.parquet(answers)
    done = [r["request_lat"] for r in kept.collect()]
    assert done
    services.fetch_in_batches(requests.join(kept, ["request_lat", "request_lon"], "left_anti"), fetch, store, tasks=1,
                              batch_rows=3, attempts=2, wait=0)
    found = spark.read.parquet(answers).collect()
    assert sorted(r["request_lat"] for r in found) == [float(i) for i in range(12)] and {r["status"] for r in found} == {200}
    assert all(os.path.getsize(os.path.join(calls, f"{lat}")) == 2 for lat in done)
