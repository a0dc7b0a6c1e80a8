"""Streaming jobs over small landed files, including a restart between two
landing waves (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from tillroll.streaming import sales, weather


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2023, 12, day, hour)


WAVE_1 = [
    (1, 7, 3, 2, 10.0, "2023-12-01", "f1.csv", _ts(1)),
    (1, 7, 3, 2, 10.0, "2023-12-01", "f1.csv", _ts(1)),   # exact repeat
    (2, 7, 4, 1, 2.5, " 2023-11-30 ", "f1.csv", _ts(1)),
    (3, None, 4, 1, 2.5, "2023-12-01", "f1.csv", _ts(1)),  # no customer
    (4, 8, 4, 1, 2.5, "2023-02-30", "f1.csv", _ts(1)),     # impossible date
]
WAVE_2 = [
    (5, 8, 5, 3, 1.25, "2023-12-02", "f2.csv", _ts(2)),
    (6, 9, 5, 1, 4.0, "2022-06-15", "f2.csv", _ts(2)),      # arrives a year and a half late
    (1, 7, 3, 2, 10.0, "2023-12-01", "f1.csv", _ts(1)),    # repeat of wave 1
]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, sales.LANDED_SALES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _paths(scratch_dir):
    return (os.path.join(scratch_dir, p) for p in ("landing", "out", "checkpoint"))


def test_ingest_restarts_without_loss_or_doubles(spark, scratch_dir):
    landing, out, checkpoint = _paths(scratch_dir)
    _land(spark, WAVE_1, landing)
    sales.start_sales_ingest(spark, landing, out, checkpoint, files_per_trigger=1).awaitTermination()
    _land(spark, WAVE_2, landing)
    sales.start_sales_ingest(spark, landing, out, checkpoint, files_per_trigger=1).awaitTermination()
    sales.start_sales_ingest(spark, landing, out, checkpoint, files_per_trigger=1).awaitTermination()
    got = sorted((r["order_id"], r["order_date"]) for r in sales.read_ingested(spark, out).collect())
    assert got == [(1, dt.date(2023, 12, 1)), (2, dt.date(2023, 11, 30)),
                   (5, dt.date(2023, 12, 2)), (6, dt.date(2022, 6, 15))]
    reasons = sorted((r["order_id"], r["reason"]) for r in sales.read_quarantine(spark, out).collect())
    assert reasons == [(3, "missing_customer_id"), (4, "bad_order_date")]


def test_monthly_revenue_counts_late_lines(spark, scratch_dir):
    landing, out, checkpoint = _paths(scratch_dir)
    _land(spark, WAVE_1, landing)
    sales.start_monthly_revenue(spark, landing, out, checkpoint, files_per_trigger=1).awaitTermination()
    _land(spark, WAVE_2, landing)
    sales.start_monthly_revenue(spark, landing, out, checkpoint, files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in sales.read_monthly_revenue(spark, out).collect())
    assert got == [(2022, 6, 1, 4.0), (2023, 11, 1, 2.5), (2023, 12, 3, 26.25)]


def test_lines_that_land_late_count_once(spark, scratch_dir):
    landing, out, checkpoint = _paths(scratch_dir)
    months, other = os.path.join(scratch_dir, "months"), os.path.join(scratch_dir, "other")
    late = (9, 7, 3, 1, 5.0, "2023-11-20", "f0.csv", _ts(1))
    waves = ([(8, 7, 3, 1, 2.0, "2023-12-06", "f1.csv", _ts(6))], [late], [late, (10, 7, 3, 1, 1.0, "2023-12-07", "f2.csv", _ts(7))])
    for wave in waves:
        _land(spark, wave, landing)
        sales.start_sales_ingest(spark, landing, out, checkpoint).awaitTermination()
        sales.start_monthly_revenue(spark, landing, months, other).awaitTermination()
    assert sorted(r["order_id"] for r in sales.read_ingested(spark, out).collect()) == [8, 9, 10]
    assert sorted(map(tuple, sales.read_monthly_revenue(spark, months).collect())) == [(2023, 11, 1, 5.0), (2023, 12, 2, 3.0)]


def _body(temp: float, desc: str = "clear sky", complete: bool = True) -> str:
    wind = '"wind": {"speed": 3, "deg": 90}' if complete else '"wind": {"speed": 3}'
    return ('{"weather": [{"id": 800, "main": "Clear", "description": "%s", "icon": "01d"}], '
            '"main": {"temp": %s, "feels_like": 1, "temp_min": 0, "temp_max": 2, '
            '"pressure": 1000, "humidity": 50}, "visibility": 10000, %s, '
            '"sys": {"country": "JP"}, "dt": 1}' % (desc, temp, wind))


def test_latest_weather_ignores_order_and_repeats(spark, scratch_dir):
    landing, out, checkpoint = _paths(scratch_dir)
    schema = weather.WEATHER_PAYLOAD_SCHEMA
    first = [(35.5, 137.5, _ts(3), 200, _body(5.0)),
             (35.5, 137.5, _ts(1), 200, _body(1.0)),
             (36.0, 138.0, _ts(2), 500, '{"message": "error"}')]
    second = [(35.5, 137.5, _ts(2), 200, _body(2.0)),
              (35.5, 137.5, _ts(4), 200, _body(9.0, complete=False)),
              (35.5, 137.5, _ts(3), 200, _body(5.0)),
              (36.0, 138.0, _ts(1), 200, _body(7.0, "few clouds"))]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    weather.start_latest_weather(spark, landing, out, checkpoint, files_per_trigger=1).awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(landing)
    weather.start_latest_weather(spark, landing, out, checkpoint, files_per_trigger=1).awaitTermination()
    got = sorted((r["request_lat"], r["fetched_at"], r["temp"], r["weather_des"])
                 for r in weather.read_latest_weather(spark, out).collect())
    assert got == [(35.5, _ts(3), 5.0, "clear sky"), (36.0, _ts(1), 7.0, "few clouds")]


def test_snapshots_give_the_same_latest_values(spark, scratch_dir):
    landing, out, checkpoint = _paths(scratch_dir)
    snapshots = os.path.join(scratch_dir, "snapshots")
    _land(spark, WAVE_1, landing)
    sales.start_monthly_revenue(spark, landing, out, checkpoint, files_per_trigger=1).awaitTermination()
    first = sales.compact_monthly_revenue(spark, out, snapshots)
    assert first is not None
    assert sales.compact_monthly_revenue(spark, out, snapshots) == first
    _land(spark, WAVE_2, landing)
    sales.start_monthly_revenue(spark, landing, out, checkpoint, files_per_trigger=1).awaitTermination()
    via_snapshot = sorted(tuple(r) for r in sales.read_monthly_revenue(spark, out, snapshots).collect())
    direct = sorted(tuple(r) for r in sales.read_monthly_revenue(spark, out).collect())
    assert via_snapshot == direct == [(2022, 6, 1, 4.0), (2023, 11, 1, 2.5), (2023, 12, 3, 26.25)]
    assert sales.compact_monthly_revenue(spark, out, snapshots) > first


def test_weather_snapshot_matches_direct_read(spark, scratch_dir):
    landing, out, checkpoint = _paths(scratch_dir)
    snapshots = os.path.join(scratch_dir, "snapshots")
    schema = weather.WEATHER_PAYLOAD_SCHEMA
    spark.createDataFrame([(35.5, 137.5, _ts(3), 200, _body(5.0))], schema).write.parquet(landing)
    weather.start_latest_weather(spark, landing, out, checkpoint).awaitTermination()
    weather.compact_latest_weather(spark, out, snapshots)
    spark.createDataFrame([(35.5, 137.5, _ts(4), 200, _body(6.0)), (36.0, 138.0, _ts(1), 200, _body(7.0))],
                          schema).write.mode("append").parquet(landing)
    weather.start_latest_weather(spark, landing, out, checkpoint).awaitTermination()
    via_snapshot = sorted(tuple(r) for r in weather.read_latest_weather(spark, out, snapshots).collect())
    assert via_snapshot == sorted(tuple(r) for r in weather.read_latest_weather(spark, out).collect())
    assert [r[5] for r in via_snapshot] == [6.0, 7.0]


def test_compact_without_batches_writes_nothing(spark, scratch_dir):
    from tillroll.streaming import updates
    out = os.path.join(scratch_dir, "out")
    spark.createDataFrame([], "year int, month int, lines long, revenue long, batch long").write.parquet(out)
    snapshots = os.path.join(scratch_dir, "snapshots")
    assert updates.compact(spark, out, snapshots, ("year", "month"), ("lines", "revenue")) is None
    assert not os.path.exists(snapshots)
