"""Checks on landed inputs and the wide file agree with their SQL statements."""

from __future__ import annotations

import pytest

from tests.helpers import assert_matches_sql
from tillroll.plans import landing, wide
from tillroll.sources.tables import read_table

CASES = [
    ("raw_lines_per_customer", landing.run_raw_lines_per_customer, landing.RAW_LINES_PER_CUSTOMER_SQL),
    ("not_null_violations", landing.run_not_null_violations, landing.NOT_NULL_VIOLATIONS_SQL),
    ("primary_key_violations", landing.run_primary_key_violations,
     landing.PRIMARY_KEY_VIOLATIONS_SQL),
    ("foreign_key_orphans", landing.run_foreign_key_orphans, landing.FOREIGN_KEY_ORPHANS_SQL),
    ("type_violations", landing.run_type_violations, landing.TYPE_VIOLATIONS_SQL),
    ("batch_validation_report", landing.run_batch_validation_report,
     landing.BATCH_VALIDATION_REPORT_SQL),
    ("landing_file_stats", landing.run_landing_file_stats, landing.LANDING_FILE_STATS_SQL),
    ("locations_in_bounds", landing.run_locations_in_bounds, landing.LOCATIONS_IN_BOUNDS_SQL),
    ("weather_request_keys", landing.run_weather_request_keys, landing.WEATHER_REQUEST_KEYS_SQL),
    ("weather_payload_parse", landing.run_weather_payload_parse, landing.WEATHER_PAYLOAD_PARSE_SQL),
    ("weather_enrichment", landing.run_weather_enrichment, landing.WEATHER_ENRICHMENT_SQL),
    ("user_flatten", landing.run_user_flatten, landing.USER_FLATTEN_SQL),
    ("customer_profile_upsert", landing.run_customer_profile_upsert,
     landing.CUSTOMER_PROFILE_UPSERT_SQL),
    ("wide_distinct_customers", wide.run_wide_distinct_customers, wide.WIDE_DISTINCT_CUSTOMERS_SQL),
    ("wide_distinct_locations", wide.run_wide_distinct_locations, wide.WIDE_DISTINCT_LOCATIONS_SQL),
    ("wide_distinct_sales", wide.run_wide_distinct_sales, wide.WIDE_DISTINCT_SALES_SQL),
    ("wide_distinct_weather", wide.run_wide_distinct_weather, wide.WIDE_DISTINCT_WEATHER_SQL),
    ("coordinate_pos_lookup", wide.run_coordinate_pos_lookup, wide.COORDINATE_POS_LOOKUP_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, run, sql):
    assert_matches_sql(run(spark, small_dir), sql, small_dir, name)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, run, sql):
    assert_matches_sql(run(spark, odd_dir), sql, odd_dir, name)


def test_latest_payload_matches_sql(spark, small_dir):
    assert_matches_sql(landing.run_weather_payload_latest(spark, small_dir),
                       landing.WEATHER_PAYLOAD_LATEST_SQL, small_dir, "weather_payload_latest")


def test_rejected_responses_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(landing.run_weather_enrichment_rejects(spark, folder), landing.WEATHER_ENRICHMENT_REJECTS_SQL, folder)


def test_new_locations_count_every_line_with_a_draw(spark, tiny_dir):
    lines = read_table(spark, tiny_dir, "incoming_sales").where("customer_id is not null and order_id is not null").count()
    found = landing.run_location_assignment_pos(spark, tiny_dir).collect()
    assert sum(r["lines"] for r in found) == lines
    assert len({(r["latitude"], r["longitude"]) for r in found}) == len(found)
