"""The command line runs reports and the publish job."""

from __future__ import annotations

import os

from tillroll import cli


def test_report_writes_parquet(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "trends")
    result = cli.main(["report", "sales_trends", "--tables", tiny_dir, "--out", out], spark=spark)
    assert spark.read.parquet(out).count() == result.count() > 0


def test_every_report_is_listed():
    assert {"customer_metrics", "weather_enrichment", "wide_distinct_sales"} <= set(cli.REPORTS)


def test_publish_into_a_namespace(spark, tiny_dir, scratch_dir):
    location = os.path.join(scratch_dir, "marts")
    result = cli.main(["publish", "--tables", tiny_dir, "--namespace", "cli_marts",
                       "--location", location, "--as-of", "2024-01-01"], spark=spark)
    assert {r["mart"] for r in result.collect()} == {
        "sales_metrics_per_customer", "sales_metrics_per_product", "sales_trends", "sales_weather"}


def test_list_describes_every_report(capsys):
    assert cli.main(["list"]) is None
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(cli.REPORTS)
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_load_raw_with_quarantine(spark, tiny_dir, scratch_dir):
    result = cli.main(["load-raw", "--tables", tiny_dir, "--namespace", "cli_raw",
                       "--location", os.path.join(scratch_dir, "raw"), "--quarantine"], spark=spark)
    written = {r["table_name"]: r["rows"] for r in result.collect()}
    assert set(written) == {"customers", "pos_details", "sales", "weather_data"}
    assert written["sales"] > 0
