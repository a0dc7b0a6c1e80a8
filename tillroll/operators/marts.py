"""The analytics marts: sales per customer, per product, per period, per weather.

Each mart is a long table, one row per key and metric. By default the
metrics keep the definitions the marts have always had, odd ones included:
"orders" counts lines, "total spent" ignores quantity, every customer gets a
"top buying customer" row, the top product is the best (product, weather)
pair, the per-product average is truncated integer division, quarter rows of
the trends mart are labelled ``month``, and the weather join multiplies a
line by the number of readings its point of sale has. The ``*_corrected``
variants compute what the metric names say.

Plan shape, for large inputs:

* each mart reads ``sales`` once, its measures coming out of one
  aggregation (grouping sets where it has several grains); the product
  mart is the exception, with one narrow scan per grain;
* sales are aggregated to (pos_id, ...) before they meet the weather table,
  and readings are counted per (pos_id, ...) first, so the join joins two
  small aggregates instead of fanning out every line once per reading;
* money is summed exactly, in any order (see ``functions.money``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue, money, money_sum, money_to_double
from tillroll.functions.text import number_label

#: Metric names, spelled exactly as the stored marts have always carried
#: them ("conition" included); the corrected weather mart spells "condition".
CUSTOMER_METRICS = (
    "total_orders_per_customer",
    "total_products_qty_per_customer",
    "total_spent_per_customer",
    "total_unique_products_per_customer",
    "top_buying_customer",
)
PRODUCT_METRICS = ("most_selling_product", "avg_order_quantity_per_product")
WEATHER_METRICS = ("orders_per_weather_conition", "revenue_per_weather_conition",
                   "revenue_per_wind_speed")
WEATHER_METRICS_CORRECTED = ("orders_per_weather_condition", "revenue_per_weather_condition",
                             "revenue_per_wind_speed")
#: Index key of each stored mart; marts are written clustered on it.
MART_INDEX_KEYS = {
    "sales_metrics_per_customer": ("customer_id", "metric"),
    "sales_metrics_per_product": ("product_id", "metric"),
    "sales_trends": ("year", "trend_period"),
    "sales_weather": ("year", "metric"),
}


def snapshot_date(as_of: _dt.date | str | None = None) -> Column:
    """The snapshot date stamped on mart rows: ``as_of``, else today."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def _stamp(df: DataFrame, as_of) -> DataFrame:
    return df.withColumn("snapshot_date", snapshot_date(as_of))


# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------

def _per_customer(sales: DataFrame, spent: Column) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        F.count("order_id").cast("double").alias("total_orders_per_customer"),
        F.sum("qty").cast("double").alias("total_products_qty_per_customer"),
        money_to_double(spent).alias("total_spent_per_customer"),
        F.count_distinct("product_id").cast("double").alias("total_unique_products_per_customer"),
        money_to_double(money_sum(line_revenue())).alias("top_buying_customer"),
    )


def customer_metrics(sales: DataFrame, as_of=None) -> DataFrame:
    """Five metrics per customer, from one aggregation and an unpivot.

    Orders are lines with an order id, spent is the sum of unit prices, and
    ``top_buying_customer`` is each customer's revenue.
    """
    return customer_rows(_per_customer(sales, money_sum(money("price"))), as_of)


def customer_rows(wide: DataFrame, as_of=None) -> DataFrame:
    """The customer mart from one row per customer with a column per metric."""
    return _stamp(wide.unpivot("customer_id", list(CUSTOMER_METRICS), "metric", "value"), as_of)


def order_customer_metrics(mart: DataFrame) -> DataFrame:
    """The order the customer mart is read in: value descending, across all
    metrics, then customer and metric ascending."""
    return mart.orderBy(F.desc_nulls_last("value"), F.asc("customer_id"), F.asc("metric"))


def customer_metrics_corrected(sales: DataFrame, as_of=None) -> DataFrame:
    """Spent includes quantity, and only the single top buyer is reported
    (highest revenue, lowest customer id on ties).

    Spent and revenue coincide here, so the top buyer is picked from the
    spent rows of the same unpivoted aggregate: one scan of ``sales``.
    """
    wide = _per_customer(sales, money_sum(line_revenue()))
    four = wide.unpivot("customer_id", list(CUSTOMER_METRICS[:4]), "metric", "value")
    top = (four.filter(F.col("metric") == "total_spent_per_customer")
           .orderBy(F.desc_nulls_last("value"), F.asc("customer_id")).limit(1)
           .select("customer_id", F.lit("top_buying_customer").alias("metric"), "value"))
    return _stamp(four.unionByName(top), as_of)


# --------------------------------------------------------------------------
# Products
# --------------------------------------------------------------------------

def _readings_per_pos(weather: DataFrame, *keys: str) -> DataFrame:
    """Number of readings per (pos_id, keys); NULL keys form their own group."""
    return weather.groupBy("pos_id", *keys).agg(F.count(F.lit(1)).alias("readings"))


def _weather_totals(units: DataFrame, weather: DataFrame) -> DataFrame:
    readings = _readings_per_pos(weather, "weather_des")
    return (units.join(readings, "pos_id")
            .groupBy("product_id", "weather_des")
            .agg(F.sum(F.col("units") * F.col("readings")).alias("total_qty")))


def product_weather_totals(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Units per (product_id, weather_des) over the sales-weather join.

    A line counts once per reading at its point of sale; lines at a point of
    sale without readings drop out. Computed as units per (pos, product)
    times readings per (pos, description), which equals the line-level join.
    """
    units = sales.groupBy("pos_id", "product_id").agg(F.sum("qty").alias("units"))
    return _weather_totals(units, weather)


def _top_pair(totals: DataFrame) -> DataFrame:
    return (totals.orderBy(F.desc_nulls_last("total_qty"), F.asc("product_id"),
                           F.asc_nulls_last("weather_des"))
            .limit(1)
            .select("product_id", "weather_des", "total_qty"))


def top_product_weather(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """The single (product, weather description) pair with most units.

    Ties go to the lowest product id, then description ascending with NULL
    last. An empty join gives no row.
    """
    return _top_pair(product_weather_totals(sales, weather))


def product_metrics(sales: DataFrame, weather: DataFrame, as_of=None) -> DataFrame:
    """Most selling (product, weather) pair, and truncated average units per line.

    The two parts aggregate ``sales`` at different grains, (pos, product)
    and product, so the plan reads ``sales`` twice, each time only the
    three or four columns that part needs.
    """
    units = sales.groupBy("pos_id", "product_id").agg(F.sum("qty").alias("units"))
    per_product = sales.groupBy("product_id").agg(
        F.sum("qty").alias("units"), F.count("order_id").alias("lines"))
    return product_rows(units, per_product, weather, as_of)


def product_rows(units: DataFrame, per_product: DataFrame, weather: DataFrame, as_of=None) -> DataFrame:
    """The product mart from units per (pos_id, product_id), and units and lines per product."""
    top = _top_pair(_weather_totals(units, weather)).select(
        "product_id", F.lit(PRODUCT_METRICS[0]).alias("metric"),
        F.col("total_qty").cast("double").alias("value"))
    average = per_product.select(
        "product_id", F.lit(PRODUCT_METRICS[1]).alias("metric"),
        F.when(F.col("lines") > 0, F.expr("units div lines")).cast("double").alias("value"))
    return _stamp(top.unionByName(average), as_of)


def product_metrics_corrected(sales: DataFrame, as_of=None) -> DataFrame:
    """Best product by units over all lines, and the true mean units per line.

    The mean is rounded half away from zero to two places using integer
    arithmetic, so it is exact: round(a / b, 2) = floor((200a + b) / 2b) / 100.
    """
    # Both parts read this one aggregate (one scan of sales); every product
    # in it has lines, which the average divides by.
    per_product = sales.groupBy("product_id").agg(
        F.sum("qty").alias("units"), F.count(F.lit(1)).alias("lines")).filter(F.col("lines") > 0)
    top = (per_product.orderBy(F.desc_nulls_last("units"), F.asc("product_id")).limit(1)
           .select("product_id", F.lit(PRODUCT_METRICS[0]).alias("metric"),
                   F.col("units").cast("double").alias("value")))
    hundredths = F.when(F.col("units") >= 0, F.expr("(units * 200 + lines) div (lines * 2)")
                        ).otherwise(-F.expr("(-units * 200 + lines) div (lines * 2)"))
    average = per_product.select(
        "product_id", F.lit(PRODUCT_METRICS[1]).alias("metric"),
        (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("double").alias("value"))
    return _stamp(top.unionByName(average), as_of)


# --------------------------------------------------------------------------
# Trends
# --------------------------------------------------------------------------

def sales_trends(sales: DataFrame, as_of=None, corrected: bool = False) -> DataFrame:
    """Revenue per (year, month) and per (year, quarter).

    Both grains come from one grouping-sets aggregation, so ``sales`` is
    scanned once. By default quarter rows carry the label ``month`` in a
    column spelled ``thend_type``; ``corrected`` labels them ``quarter`` in
    ``trend_type``. Rows are never deduplicated.
    """
    base = sales.select(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                        F.quarter("order_date").alias("quarter"), line_revenue().alias("revenue"))
    return trend_rows(base, money_sum("revenue"), as_of, corrected)


def trend_rows(base: DataFrame, revenue: Column, as_of=None, corrected: bool = False) -> DataFrame:
    """The trends mart from rows with year, month and quarter, which ``revenue`` adds up."""
    type_col = "trend_type" if corrected else "thend_type"
    quarter_label = "quarter" if corrected else "month"
    # Grouping set (year, month) has grouping id 1, (year, quarter) id 2.
    grains = base.groupingSets([["year", "month"], ["year", "quarter"]], "year", "month", "quarter"
                               ).agg(F.grouping_id().alias("grain"), revenue.alias("revenue"))
    monthly = F.col("grain") == 1
    return _stamp(grains.select(
        "year",
        F.when(monthly, F.col("month")).otherwise(F.col("quarter")).alias("trend_period"),
        F.when(monthly, F.lit("month")).otherwise(F.lit(quarter_label)).alias(type_col),
        money_to_double("revenue").alias("value")), as_of)


# --------------------------------------------------------------------------
# Weather
# --------------------------------------------------------------------------

def latest_reading_per_pos(weather: DataFrame) -> DataFrame:
    """The most recent reading of each point of sale, all columns unchanged.

    Greatest ``dt`` wins, a NULL ``dt`` ranking below any time; ties go to the
    greatest id. Done as one ``max`` over a struct led by (dt, id), which
    aggregates partially on the map side, so a point of sale with very many
    readings never lands whole in one task.
    """
    others = [c for c in weather.columns if c not in ("pos_id", "dt", "id")]
    picked = weather.groupBy("pos_id").agg(
        F.max(F.struct("dt", "id", *others)).alias("latest"))
    order = ["pos_id", "id"] + [c for c in weather.columns if c not in ("pos_id", "id")]
    return picked.select("pos_id", "latest.*").select(*order)


def _sales_per_pos_year(sales: DataFrame) -> DataFrame:
    return sales.groupBy("pos_id", F.year("order_date").alias("year")).agg(
        F.count("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        money_sum(line_revenue()).alias("revenue"))


def _weather_joined(per_pos: DataFrame, readings: DataFrame) -> DataFrame:
    """Sales per (pos, year) times readings per (pos, description, speed)."""
    return per_pos.join(readings, "pos_id").select(
        "year", "weather_des", "wind_speed",
        (F.col("orders") * F.col("readings")).alias("orders"),
        (F.col("lines") * F.col("readings")).alias("lines"),
        (F.col("revenue") * F.col("readings")).alias("revenue"))


def weather_metrics(sales: DataFrame, weather: DataFrame, as_of=None,
                    corrected: bool = False) -> DataFrame:
    """Orders and revenue per (year, weather description), and revenue per
    (year, exact wind speed), with the speed as text in ``weather_des``.

    By default every reading of a point of sale joins its lines, ignoring
    time. ``corrected`` keeps only each point of sale's latest reading and
    spells the metric names right.
    """
    return weather_rows(_sales_per_pos_year(sales), weather, as_of, corrected)


def weather_rows(per_pos: DataFrame, weather: DataFrame, as_of=None, corrected: bool = False) -> DataFrame:
    """The weather mart from orders, lines and revenue per (pos_id, year)."""
    if corrected:
        readings = latest_reading_per_pos(weather).select(
            "pos_id", "weather_des", "wind_speed", F.lit(1).cast("long").alias("readings"))
        orders_name, revenue_name, wind_name = WEATHER_METRICS_CORRECTED
    else:
        readings = _readings_per_pos(weather, "weather_des", "wind_speed")
        orders_name, revenue_name, wind_name = WEATHER_METRICS
    joined = _weather_joined(per_pos, readings)
    # One aggregation computes both grains: grouping set (year, weather_des)
    # has grouping id 1, set (year, wind_speed) has grouping id 2.
    grains = joined.groupingSets(
        [["year", "weather_des"], ["year", "wind_speed"]], "year", "weather_des", "wind_speed",
    ).agg(F.grouping_id().alias("grain"), F.sum("orders").alias("orders"),
          F.sum("revenue").alias("revenue"))
    revenue = money_to_double("revenue")

    def row(label: Column, metric: str, value: Column) -> Column:
        return F.struct(label.alias("weather_des"), F.lit(metric).alias("metric"),
                        value.alias("value"))

    rows = F.when(F.col("grain") == 1, F.array(
        row(F.col("weather_des"), orders_name, F.col("orders").cast("double")),
        row(F.col("weather_des"), revenue_name, revenue),
    )).otherwise(F.array(row(number_label("wind_speed"), wind_name, revenue)))
    long = grains.select("year", F.explode(rows).alias("r")).select("year", "r.*")
    return _stamp(long, as_of)


def wind_speed_revenue(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Revenue and joined lines per (year, exact wind speed), NULL speed its
    own row, over the sales-weather join."""
    joined = _weather_joined(_sales_per_pos_year(sales), _readings_per_pos(weather, "weather_des", "wind_speed"))
    return joined.groupBy("year", "wind_speed").agg(
        money_to_double(F.sum("revenue")).alias("revenue"),
        F.sum("lines").alias("lines"))
