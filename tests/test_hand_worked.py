"""A four-line case whose mart values were worked out by hand, plus edge
cases: extra readings, NULL keys, no weather, no sales, ties."""

from __future__ import annotations

import datetime

import pytest

from tillroll.operators import marts

AS_OF = datetime.date(2024, 3, 1)
SALES_SCHEMA = ("id long, order_id long, customer_id long, product_id long, pos_id long, "
                "price double, qty int, order_date date")
WEATHER_SCHEMA = ("id long, pos_id long, weather string, weather_des string, wind_speed double, "
                  "dt timestamp_ntz")


def _d(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


LINES = [
    (1, 100, 1, 10, 1, 10.00, 3, _d("2022-01-15")),
    (2, 100, 1, 10, 2, 10.00, 4, _d("2022-02-10")),
    (3, 101, 2, 20, 1, 2.50, 5, _d("2022-04-01")),
    (4, 102, 2, 30, 3, 8.00, 1, _d("2023-01-05")),
]
READINGS = [
    (1, 1, "Rain", "light rain", 3.0, None),
    (2, 2, "Clear", "clear sky", 2.57, None),
]


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(LINES, SALES_SCHEMA)


@pytest.fixture()
def weather(spark):
    return spark.createDataFrame(READINGS, WEATHER_SCHEMA)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_customer_mart(sales):
    got = _rows(marts.customer_metrics(sales, AS_OF), "customer_id", "metric", "value")
    assert got == sorted([
        (1, "total_orders_per_customer", 2.0), (2, "total_orders_per_customer", 2.0),
        (1, "total_products_qty_per_customer", 7.0), (2, "total_products_qty_per_customer", 6.0),
        (1, "total_spent_per_customer", 20.0), (2, "total_spent_per_customer", 10.5),
        (1, "total_unique_products_per_customer", 1.0),
        (2, "total_unique_products_per_customer", 2.0),
        (1, "top_buying_customer", 70.0), (2, "top_buying_customer", 20.5),
    ])
    assert {r["snapshot_date"] for r in marts.customer_metrics(sales, AS_OF).collect()} == {AS_OF}


def test_customer_mart_read_order(sales):
    ordered = marts.order_customer_metrics(marts.customer_metrics(sales, AS_OF)).collect()
    values = [r["value"] for r in ordered]
    assert values == sorted(values, reverse=True)
    assert (ordered[0]["customer_id"], ordered[0]["metric"]) == (1, "top_buying_customer")


def test_customer_mart_corrected(sales):
    got = _rows(marts.customer_metrics_corrected(sales, AS_OF), "customer_id", "metric", "value")
    assert (1, "total_spent_per_customer", 70.0) in got
    assert (2, "total_spent_per_customer", 20.5) in got
    assert [r for r in got if r[1] == "top_buying_customer"] == [(1, "top_buying_customer", 70.0)]
    assert len(got) == 9


def test_product_mart(sales, weather):
    got = _rows(marts.product_metrics(sales, weather, AS_OF), "product_id", "metric", "value")
    assert got == sorted([
        (20, "most_selling_product", 5.0),
        (10, "avg_order_quantity_per_product", 3.0),
        (20, "avg_order_quantity_per_product", 5.0),
        (30, "avg_order_quantity_per_product", 1.0),
    ])


def test_product_mart_corrected(sales):
    got = _rows(marts.product_metrics_corrected(sales, AS_OF), "product_id", "metric", "value")
    assert got == sorted([
        (10, "most_selling_product", 7.0),
        (10, "avg_order_quantity_per_product", 3.5),
        (20, "avg_order_quantity_per_product", 5.0),
        (30, "avg_order_quantity_per_product", 1.0),
    ])


def test_trends_mart_keeps_repeated_rows(sales):
    got = _rows(marts.sales_trends(sales, AS_OF), "year", "trend_period", "thend_type", "value")
    assert got == sorted([
        (2022, 1, "month", 30.0), (2022, 2, "month", 40.0), (2022, 4, "month", 12.5),
        (2023, 1, "month", 8.0),
        (2022, 1, "month", 70.0), (2022, 2, "month", 12.5), (2023, 1, "month", 8.0),
    ])


def test_trends_mart_corrected(sales):
    df = marts.sales_trends(sales, AS_OF, corrected=True)
    assert "trend_type" in df.columns
    got = _rows(df, "year", "trend_period", "trend_type", "value")
    assert (2023, 1, "quarter", 8.0) in got and (2023, 1, "month", 8.0) in got
    assert len(got) == 7


def test_weather_mart(sales, weather):
    got = _rows(marts.weather_metrics(sales, weather, AS_OF), "year", "weather_des", "metric", "value")
    assert got == sorted([
        (2022, "light rain", "orders_per_weather_conition", 2.0),
        (2022, "clear sky", "orders_per_weather_conition", 1.0),
        (2022, "light rain", "revenue_per_weather_conition", 42.5),
        (2022, "clear sky", "revenue_per_weather_conition", 40.0),
        (2022, "3", "revenue_per_wind_speed", 42.5),
        (2022, "2.57", "revenue_per_wind_speed", 40.0),
    ])


def test_second_reading_doubles_lines(spark, sales):
    weather = spark.createDataFrame(READINGS + [(3, 1, "Rain", "light rain", 3.0, None)],
                                    WEATHER_SCHEMA)
    got = _rows(marts.weather_metrics(sales, weather, AS_OF), "weather_des", "metric", "value")
    assert ("light rain", "orders_per_weather_conition", 4.0) in got
    assert ("light rain", "revenue_per_weather_conition", 85.0) in got
    top = marts.top_product_weather(sales, weather).collect()
    assert [(r["product_id"], r["total_qty"]) for r in top] == [(20, 10)]


def test_corrected_weather_uses_latest_reading(spark, sales):
    weather = spark.createDataFrame(READINGS + [
        (3, 1, "Snow", "light snow", 1.5, datetime.datetime(2022, 5, 1))], WEATHER_SCHEMA)
    got = _rows(marts.weather_metrics(sales, weather, AS_OF, corrected=True),
                "year", "weather_des", "metric", "value")
    assert (2022, "light snow", "orders_per_weather_condition", 2.0) in got
    assert not any(r[1] == "light rain" for r in got)
    by_year = {}
    for year, _des, metric, value in got:
        if metric != "orders_per_weather_condition":
            by_year.setdefault((year, metric.startswith("revenue_per_wind")), 0.0)
            by_year[(year, metric.startswith("revenue_per_wind"))] += value
    assert by_year[(2022, True)] == by_year[(2022, False)]


def test_null_description_and_speed_form_their_own_rows(spark, sales):
    weather = spark.createDataFrame([(1, 1, None, None, None, None)], WEATHER_SCHEMA)
    got = _rows(marts.weather_metrics(sales, weather, AS_OF), "year", "metric", "weather_des")
    assert got == [(2022, "orders_per_weather_conition", None),
                   (2022, "revenue_per_weather_conition", None),
                   (2022, "revenue_per_wind_speed", None)]


def test_no_weather(spark, sales):
    empty = spark.createDataFrame([], WEATHER_SCHEMA)
    assert marts.weather_metrics(sales, empty, AS_OF).count() == 0
    metrics = {r["metric"] for r in marts.product_metrics(sales, empty, AS_OF).collect()}
    assert metrics == {"avg_order_quantity_per_product"}


def test_no_sales(spark, weather):
    empty = spark.createDataFrame([], SALES_SCHEMA)
    for mart in (marts.customer_metrics(empty, AS_OF), marts.product_metrics(empty, weather, AS_OF),
                 marts.sales_trends(empty, AS_OF), marts.weather_metrics(empty, weather, AS_OF)):
        assert mart.count() == 0
        assert mart.columns[-1] == "snapshot_date"


def test_tied_products_lowest_id_wins(spark, weather):
    lines = [(1, 1, 1, 7, 1, 1.0, 2, _d("2022-01-01")), (2, 2, 1, 5, 1, 1.0, 2, _d("2022-01-01"))]
    sales = spark.createDataFrame(lines, SALES_SCHEMA)
    top = marts.top_product_weather(sales, weather).collect()
    assert [r["product_id"] for r in top] == [5]
    corrected = marts.product_metrics_corrected(sales, AS_OF).filter(
        "metric = 'most_selling_product'").collect()
    assert [r["product_id"] for r in corrected] == [5]
