"""Reports and marts agree with their SQL statements over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_matches_sql
from tillroll.plans import reports

CASES = [
    ("customer_metrics", reports.run_customer_metrics, reports.CUSTOMER_METRICS_SQL),
    ("customer_metrics_corrected", reports.run_customer_metrics_corrected,
     reports.CUSTOMER_METRICS_CORRECTED_SQL),
    ("product_metrics", reports.run_product_metrics, reports.PRODUCT_METRICS_SQL),
    ("product_metrics_corrected", reports.run_product_metrics_corrected,
     reports.PRODUCT_METRICS_CORRECTED_SQL),
    ("sales_trends", reports.run_sales_trends, reports.SALES_TRENDS_SQL),
    ("sales_trends_corrected", reports.run_sales_trends_corrected,
     reports.SALES_TRENDS_CORRECTED_SQL),
    ("weather_metrics", reports.run_weather_metrics, reports.WEATHER_METRICS_SQL),
    ("weather_metrics_corrected", reports.run_weather_metrics_corrected,
     reports.WEATHER_METRICS_CORRECTED_SQL),
    ("latest_weather_per_pos", reports.run_latest_weather_per_pos,
     reports.LATEST_WEATHER_PER_POS_SQL),
    ("top_product_weather", reports.run_top_product_weather, reports.TOP_PRODUCT_WEATHER_SQL),
    ("wind_speed_revenue", reports.run_wind_speed_revenue, reports.WIND_SPEED_REVENUE_SQL),
    ("pos_weather_coverage", reports.run_pos_weather_coverage, reports.POS_WEATHER_COVERAGE_SQL),
    ("sales_weather_join", reports.run_sales_weather_join, reports.SALES_WEATHER_JOIN_SQL),
    ("repeated_sales_loads", reports.run_repeated_sales_loads, reports.REPEATED_SALES_LOADS_SQL),
    ("repeated_pos_locations", reports.run_repeated_pos_locations,
     reports.REPEATED_POS_LOCATIONS_SQL),
    ("revenue_totals_check", reports.run_revenue_totals_check, reports.REVENUE_TOTALS_CHECK_SQL),
    ("late_registrations", reports.run_late_registrations, reports.LATE_REGISTRATIONS_SQL),
    ("price_precision", reports.run_price_precision, reports.PRICE_PRECISION_SQL),
    ("deduplicated_sales", reports.run_deduplicated_sales, reports.DEDUPLICATED_SALES_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, small_dir, name, run, sql):
    assert_matches_sql(run(spark, small_dir), sql, small_dir, name)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, run, sql):
    assert_matches_sql(run(spark, odd_dir), sql, odd_dir, name)


@pytest.mark.parametrize("name,run,sql", [c for c in CASES if "weather" in c[0] or "trends" in c[0]],
                         ids=[c[0] for c in CASES if "weather" in c[0] or "trends" in c[0]])
def test_report_matches_sql_without_ansi_mode(spark, small_dir, name, run, sql):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_matches_sql(run(spark, small_dir), sql, small_dir, name)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
