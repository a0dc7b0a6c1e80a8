"""Plan shape: each mart scans the sales table once, pruned to the columns
it needs, and ranking lines never funnels a table through one partition."""

from __future__ import annotations

import pytest

from tillroll.operators import locations
from tillroll.plans import reports
from tillroll.sources.tables import read_table


def _final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


@pytest.mark.parametrize("run", [
    reports.run_customer_metrics, reports.run_customer_metrics_corrected,
    reports.run_product_metrics_corrected,
    reports.run_sales_trends, reports.run_sales_trends_corrected,
    reports.run_weather_metrics, reports.run_weather_metrics_corrected,
    reports.run_revenue_totals_check,
], ids=lambda f: f.__name__)
def test_mart_scans_sales_once(spark, tiny_dir, run):
    plan = _final_plan(run(spark, tiny_dir))
    scans = _scans(plan, "src_sales")
    assert len(scans) == 1, plan
    assert "date_registered" not in scans[0] and "ReadSchema" in scans[0]


def test_product_mart_reads_two_narrow_scans(spark, tiny_dir):
    scans = _scans(_final_plan(reports.run_product_metrics(spark, tiny_dir)), "src_sales")
    assert len(scans) == 2
    assert all("date_registered" not in s and "customer_id" not in s.split("ReadSchema")[1]
               for s in scans)


def test_weather_join_inputs_are_aggregated_first(spark, tiny_dir):
    plan = _final_plan(reports.run_weather_metrics(spark, tiny_dir))
    join_at = min(i for i, line in enumerate(plan.splitlines()) if "Join" in line)
    below = "\n".join(plan.splitlines()[join_at:])
    assert below.count("HashAggregate") >= 2


def test_line_ranking_has_no_single_partition_step(spark, tiny_dir):
    ranked = locations.rank_lines_per_customer(read_table(spark, tiny_dir, "incoming_sales"))
    plan = _final_plan(ranked)
    assert "SinglePartition" not in plan
    assert len(ranked.select("customer_id").inputFiles()) > 1
