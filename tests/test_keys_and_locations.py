"""Surrogate keys, point-of-sale merge and seeded locations, checked against
laws and a brute-force Python version of the draws."""

from __future__ import annotations

import datetime
import hashlib
import math

from pyspark.sql import functions as F

from tests.helpers import normalized
from tillroll.functions.geo import REGION_BOX
from tillroll.operators import diagnostics, locations
from tillroll.plans import landing, wide
from tillroll.sources.tables import read_table


def _u(text: str) -> float:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) / 2 ** 32


def test_column_defaults_fill_uses_one_run_time(spark, small_dir):
    rows = wide.run_column_defaults_fill(spark, small_dir).collect()
    assert rows, "the wide file has unknown locations"
    assert len({r["eff_start_date"] for r in rows}) == 1
    assert all(r["eff_start_date"] == r["date_registered"] for r in rows)
    assert all(r["eff_end_date"] == datetime.datetime(1900, 1, 1) for r in rows)
    assert all(r["name"] is None for r in rows)
    stored = {(r["latitude"], r["longitude"]) for r in
              read_table(spark, small_dir, "src_pos_details").collect()}
    assert not any((r["latitude"], r["longitude"]) in stored for r in rows)


def _brute_force_draws(counts: dict[int, int], seed: int):
    box = REGION_BOX
    out = {}
    for c, n in counts.items():
        roots = {}
        for i in range(1, n + 1):
            is_root = i == 1 or _u(f"{seed}:{c}:{i}:reuse") >= 0.7
            if is_root:
                roots[i] = i
            else:
                parent = 1 + math.floor(_u(f"{seed}:{c}:{i}:pick") * (i - 1))
                roots[i] = roots[parent]
        for i, r in roots.items():
            lat = box["lat_min"] + _u(f"{seed}:{c}:{r}:lat") * (box["lat_max"] - box["lat_min"])
            lon = box["lon_min"] + _u(f"{seed}:{c}:{r}:lon") * (box["lon_max"] - box["lon_min"])
            out[(c, i)] = (r, lat, lon)
    return out


def test_location_reuse_draws_match_brute_force(spark, tiny_dir):
    counts = {r["customer_id"]: r["lines"] for r in
              landing.run_raw_lines_per_customer(spark, tiny_dir).collect()}
    expected = _brute_force_draws(counts, 7)
    got = landing.run_location_reuse_draws(spark, tiny_dir, seed=7).collect()
    assert len(got) == len(expected)
    for r in got:
        root, lat, lon = expected[(r["customer_id"], r["draw_no"])]
        assert r["root_no"] == root
        assert math.isclose(r["latitude"], lat, rel_tol=1e-12)
        assert math.isclose(r["longitude"], lon, rel_tol=1e-12)


def test_roots_resolve_over_several_passes(spark, tiny_dir):
    incoming = read_table(spark, tiny_dir, "incoming_sales")
    draws = locations.expand_draws(locations.raw_lines_per_customer(incoming))
    one_step = locations.resolve_roots(draws, 7, steps=1).collect()
    many = locations.resolve_roots(draws, 7).collect()
    assert normalized(map(tuple, one_step)) == normalized(map(tuple, many))


def test_expand_draws_splits_large_counts(spark):
    counts = spark.createDataFrame([(1, 7), (2, 0), (3, 3)], "customer_id long, lines long")
    rows = locations.expand_draws(counts, chunk=2).collect()
    assert sorted((r["customer_id"], r["draw_no"]) for r in rows) == (
        [(1, i) for i in range(1, 8)] + [(3, i) for i in range(1, 4)])


def test_line_ranks_follow_arrival_order(spark, tiny_dir):
    incoming = read_table(spark, tiny_dir, "incoming_sales")
    ranked = locations.rank_lines_per_customer(incoming, parts=5).collect()
    by_customer: dict = {}
    for r in ranked:
        by_customer.setdefault(r["customer_id"], []).append(r)
    for c, rows in by_customer.items():
        assert sorted(r["line_no"] for r in rows) == list(range(1, len(rows) + 1))
        ordered = sorted(rows, key=lambda r: r["line_no"])
        keys_in_order = [tuple((v is not None, v) for v in
                               (r[k] for k in locations.LINE_ORDER)) for r in ordered]
        assert keys_in_order == sorted(keys_in_order)
        with_order = sum(1 for r in rows if r["order_id"] is not None)
        assert all(r["draws"] == with_order for r in rows)


def test_line_position_match_takes_draws_from_the_end(spark, tiny_dir):
    matched = landing.run_line_position_match(spark, tiny_dir, seed=7).collect()
    assert len(matched) == read_table(spark, tiny_dir, "incoming_sales").count()
    draws = {(r["customer_id"], r["draw_no"]): r for r in
             landing.run_location_reuse_draws(spark, tiny_dir, seed=7).collect()}
    counts = {}
    for (c, _i) in draws:
        counts[c] = counts.get(c, 0) + 1
    for r in matched:
        n = counts.get(r["customer_id"], 0)
        if r["customer_id"] is None or r["line_no"] > n:
            assert r["latitude"] is None
        else:
            d = draws[(r["customer_id"], n - r["line_no"] + 1)]
            assert (r["latitude"], r["longitude"]) == (d["latitude"], d["longitude"])


def test_location_assignment_points_lie_in_the_box(spark, tiny_dir):
    rows = landing.run_location_assignment(spark, tiny_dir).collect()
    located = [r for r in rows if r["latitude"] is not None]
    assert located
    for r in located:
        assert REGION_BOX["lat_min"] <= r["latitude"] <= REGION_BOX["lat_max"]
        assert REGION_BOX["lon_min"] <= r["longitude"] <= REGION_BOX["lon_max"]


def test_approx_unique_products_within_bound(spark, small_dir):
    sales = read_table(spark, small_dir, "src_sales")
    exact = {r[0]: r[1] for r in
             sales.groupBy("customer_id").agg(F.count_distinct("product_id")).collect()}
    approx = {r[0]: r[1] for r in diagnostics.approx_unique_products(sales).collect()}
    assert exact.keys() == approx.keys()
    for c, n in exact.items():
        if n <= 10:
            assert abs(approx[c] - n) <= 1
        else:
            assert abs(approx[c] - n) <= 0.1 * n


def test_line_ranks_for_a_customer_spanning_partitions(spark):
    # Made-up lines: customer 7 holds 90% of them, so its lines fill several
    # range partitions; a few lines have no customer or no order id.
    rows = []
    for i in range(600):
        customer = 7 if i % 10 else (i % 3) + 1
        rows.append((None if i % 97 == 0 else i, customer, 5, 1, 2.0, "2023-12-01",
                     f"f{i % 4}.csv", datetime.datetime(2023, 12, 1, i % 24, i % 60)))
    rows.append((1000, None, 5, 1, 2.0, "2023-12-01", "f0.csv", datetime.datetime(2023, 12, 2)))
    schema = ("order_id long, customer_id long, product_id long, quantity int, price double, "
              "order_date string, source_file string, landed_at timestamp_ntz")
    lines = spark.createDataFrame(rows, schema)
    keys_order = [F.asc_nulls_first(k) for k in ("customer_id", *locations.LINE_ORDER)]
    spread = (lines.repartitionByRange(8, *keys_order).filter("customer_id = 7")
              .select(F.spark_partition_id()).distinct().count())
    assert spread > 1, "the hot customer should span several range partitions"
    ranked = locations.rank_lines_per_customer(lines, parts=8)
    hot = ranked.filter("customer_id = 7")
    got = sorted((r["line_no"], r["landed_at"], r["source_file"], r["order_id"] or -1)
                 for r in hot.collect())
    assert [g[0] for g in got] == list(range(1, 541))
    assert [g[1:] for g in got] == sorted(g[1:] for g in got)
    assert {r["draws"] for r in hot.collect()} == {sum(1 for x in rows if x[1] == 7 and x[0] is not None)}
    nobody = ranked.filter("customer_id IS NULL").collect()
    assert [r["line_no"] for r in nobody] == [1]


def test_ranking_keeps_every_line_with_more_columns_and_no_reuse(spark):
    lines = spark.range(20_000).selectExpr(
        "id % 7 customer_id", "timestamp_ntz '2023-01-01 00:00:00' landed_at", "'f' source_file", "id order_id",
        "id % 3 product_id", "1 quantity", "1.0D price", "'2023-01-01' order_date", "uuid() note")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = locations.rank_lines_per_customer(lines, parts=8)
        found = ranked.groupBy("customer_id").agg(F.count("*"), F.count_distinct("line_no"), F.max("line_no")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert len(found) == 7 and sum(r[1] for r in found) == 20_000 and all(r[1] == r[2] == r[3] for r in found)
