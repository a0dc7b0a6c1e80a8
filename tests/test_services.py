"""Landing service responses with a stub fetch function (the responses are
made up for the test; no service is called)."""

from __future__ import annotations

import json
import os
import uuid

from tillroll.operators import weather
from tillroll.sources import services


def _stub(calls_dir: str):
    """A fetch function that leaves one marker file per call (it runs in
    Python worker processes, so calls are counted on disk)."""
    os.makedirs(calls_dir, exist_ok=True)

    def fetch(lat: float, lon: float):
        with open(os.path.join(calls_dir, f"{lat}_{lon}_{uuid.uuid4().hex}"), "w"):
            pass
        if lat > 36:
            raise TimeoutError("no answer")
        body = {"weather": [{"id": 1, "main": "Rain", "description": "light rain", "icon": "x"}],
                "main": {"temp": lat, "feels_like": 1, "temp_min": 0, "temp_max": 2,
                         "pressure": 1000, "humidity": 60},
                "visibility": 9000, "wind": {"speed": 3, "deg": 10}, "sys": {"country": "JP"}}
        return 200, json.dumps(body)

    return fetch


def test_one_call_per_location_and_parse_stored_copy(spark, scratch_dir):
    pos = spark.createDataFrame(
        [(1, 35.12344, 137.5), (2, 35.12341, 137.5), (3, 36.5, 138.0), (4, 35.2, 137.1)],
        "id long, latitude double, longitude double")
    requests = pos.select(*weather.request_location())
    calls_dir = os.path.join(scratch_dir, "calls")
    landed = services.land_responses(requests, _stub(calls_dir), os.path.join(scratch_dir, "landed"),
                                     tasks=2)
    rows = landed.collect()
    assert len(os.listdir(calls_dir)) == 3 == len(rows)
    failed = [r for r in rows if r["status"] == services.FETCH_FAILED]
    assert [(r["request_lat"], r["body"]) for r in failed] == [(36.5, "TimeoutError")]
    parsed = weather.parse_weather_payloads(landed).filter("complete").collect()
    assert sorted(r["temp"] for r in parsed) == [35.1234, 35.2]
    enriched = weather.enrich_pos_weather(pos, landed)
    assert sorted(r["pos_id"] for r in enriched.rows.collect()) == [1, 2, 4]
    assert [r["pos_id"] for r in enriched.pos_without_weather.collect()] == [3]


def test_request_text_has_no_credential(spark):
    df = spark.createDataFrame([(35.1234, 137.5)], "request_lat double, request_lon double")
    text = df.select(services.weather_request().alias("q")).first()["q"]
    assert text == "lat=35.1234&lon=137.5&units=metric"
