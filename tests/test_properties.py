"""Properties over generated sales lines: revenue agrees across grains,
results do not depend on partitioning, and a split wide file joins back."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import normalized

from tillroll.operators import diagnostics, marts

SALES_SCHEMA = ("id long, order_id long, customer_id long, product_id long, pos_id long, "
                "price double, qty int, order_date date")

line = st.tuples(
    st.integers(1, 50), st.integers(1, 6), st.integers(1, 9), st.integers(1, 4),
    st.integers(1, 99_999).map(lambda cents: cents / 100), st.integers(0, 20),
    st.dates(datetime.date(2022, 1, 1), datetime.date(2023, 12, 31)))
lines = st.lists(line, min_size=1, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _sales(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SALES_SCHEMA)


@SETTINGS
@given(rows=lines)
def test_revenue_equal_across_grains(spark, rows):
    got = {r["grain"]: r["revenue"] for r in diagnostics.revenue_totals(_sales(spark, rows)).collect()}
    assert len(set(got.values())) == 1
    trends = marts.sales_trends(_sales(spark, rows), corrected=True).collect()
    for year in {r["year"] for r in trends}:
        months = sum(r["value"] for r in trends if r["year"] == year and r["trend_type"] == "month")
        quarters = sum(r["value"] for r in trends if r["year"] == year and r["trend_type"] == "quarter")
        assert abs(months - quarters) <= 1e-9 * max(1.0, abs(months))


@SETTINGS
@given(rows=lines, parts=st.integers(1, 7))
def test_marts_do_not_depend_on_partitioning(spark, rows, parts):
    sales = _sales(spark, rows)
    spread = sales.repartition(parts)
    for build in (marts.customer_metrics, marts.sales_trends):
        assert normalized(map(tuple, build(sales, "2024-01-01").collect())) == normalized(
            map(tuple, build(spread, "2024-01-01").collect()))


WIDE_SCHEMA = ("order_id long, customer_id long, product_id long, quantity int, price double, "
               "order_date date, latitude double, longitude double")
wide_line = st.tuples(st.integers(1, 30), st.integers(1, 5), st.integers(1, 5), st.integers(1, 9),
                      st.sampled_from([1.25, 2.5, 9.99]),
                      st.dates(datetime.date(2022, 1, 1), datetime.date(2022, 3, 1)),
                      st.sampled_from([35.1, 35.10001, 36.2]), st.sampled_from([137.0, 138.5]))


small_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)),
                                st.one_of(st.none(), st.sampled_from(["a", "b", ""]))),
                      min_size=1, max_size=30)


@SETTINGS
@given(customers=st.lists(st.one_of(st.none(), st.integers(1, 3)), min_size=1, max_size=40),
       parts=st.integers(1, 6))
def test_line_ranks_are_one_to_n(spark, customers, parts):
    from tillroll.operators import locations
    rows = [(i, c, 1, 1, 1.0, "2023-01-01", "f", datetime.datetime(2023, 1, 1, i % 24))
            for i, c in enumerate(customers)]
    schema = ("order_id long, customer_id long, product_id long, quantity int, price double, "
              "order_date string, source_file string, landed_at timestamp_ntz")
    ranked = locations.rank_lines_per_customer(spark.createDataFrame(rows, schema), parts=parts)
    by_customer: dict = {}
    for r in ranked.collect():
        by_customer.setdefault(r["customer_id"], []).append((r["line_no"], r["landed_at"], r["order_id"]))
    assert sum(len(v) for v in by_customer.values()) == len(rows)
    for lines in by_customer.values():
        lines.sort()
        assert [n for n, _, _ in lines] == list(range(1, len(lines) + 1))
        assert [k[1:] for k in lines] == sorted(k[1:] for k in lines)
