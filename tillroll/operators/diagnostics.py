"""Checks on the stored tables: coverage, repeated loads, reconciliations.

These reports explain the numbers in the marts: which lines the weather
join drops or multiplies, which rows were loaded twice, and whether revenue
adds up the same at every grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue, money_sum, money_to_double

SALES_LINE_COLUMNS = ("order_id", "product_id", "customer_id", "pos_id", "price", "qty",
                      "order_date")


def pos_weather_coverage(pos: DataFrame, weather: DataFrame, sales: DataFrame) -> DataFrame:
    """Per point of sale: readings, sales lines, and the lines the weather
    join produces (lines x readings). Counts are 0 where nothing matches."""
    readings = weather.groupBy("pos_id").agg(F.count(F.lit(1)).alias("readings"))
    lines = sales.groupBy("pos_id").agg(F.count(F.lit(1)).alias("lines"))
    ids = pos.select(F.col("id").alias("pos_id")).distinct()
    joined = ids.join(readings, "pos_id", "left").join(lines, "pos_id", "left")
    readings_col = F.coalesce(F.col("readings"), F.lit(0).cast("long"))
    lines_col = F.coalesce(F.col("lines"), F.lit(0).cast("long"))
    return joined.select("pos_id", readings_col.alias("readings"), lines_col.alias("lines"),
                         (readings_col * lines_col).alias("joined_lines"))


def sales_weather_pairs(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Every (sales line, reading) pair at the same point of sale, time ignored.

    The output itself is the fan-out, so this is a plain equi-join; adaptive
    execution splits a point of sale whose lines dominate the table.
    """
    lines = sales.select(F.col("id").alias("sales_id"), "pos_id")
    readings = weather.select(F.col("id").alias("weather_id"), "pos_id")
    return lines.join(readings, "pos_id").select("sales_id", "weather_id")


def repeated_sales_loads(sales: DataFrame) -> DataFrame:
    """Sales lines stored more than once: equal in every column but id and
    load time. One row per group, with its size, lowest id and first load."""
    return (sales.groupBy(*SALES_LINE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
                 F.min("date_registered").alias("first_registered"))
            .filter(F.col("copies") >= 2))


def deduplicated_sales(sales: DataFrame) -> DataFrame:
    """Stored sales with repeated loads removed: of the lines equal in every
    column but id and load time, only the first load (lowest id) is kept,
    with its own id and load time. One ``min`` over a struct per group, so
    a line loaded many times never gathers in one task."""
    first = sales.groupBy(*SALES_LINE_COLUMNS).agg(
        F.min(F.struct("id", "date_registered")).alias("first"))
    return first.select(F.col("first.id").alias("id"), *SALES_LINE_COLUMNS,
                        F.col("first.date_registered").alias("date_registered"))


def repeated_pos_locations(pos: DataFrame) -> DataFrame:
    """Exact coordinate pairs held by two or more points of sale."""
    return (pos.groupBy("latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("pos_count"), F.min("id").alias("first_id"))
            .filter(F.col("pos_count") >= 2))


def revenue_totals(sales: DataFrame) -> DataFrame:
    """Total revenue at four grains: all lines, (year, month), (year, quarter)
    and customer, with the number of groups at each grain.

    One scan: a grouping-sets aggregation produces the month, quarter and
    customer grains at once, and a single global aggregation over its small
    result folds each grain's group totals exactly (as decimals). The total
    over all lines is the fold of the month totals, so no single sum runs
    over every line.
    """
    base = sales.select(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                        F.quarter("order_date").alias("quarter"), "customer_id",
                        line_revenue().alias("revenue"))
    grouped = base.groupingSets(
        [["year", "month"], ["year", "quarter"], ["customer_id"]],
        "year", "month", "quarter", "customer_id",
    ).agg(F.grouping_id().alias("grain_id"), money_sum("revenue").alias("revenue"))
    # grouping_id bits, highest first: year, month, quarter, customer_id.
    grains = {"month": 3, "quarter": 5, "customer": 14}
    measures = []
    for name, gid in grains.items():
        hit = F.col("grain_id") == F.lit(gid)
        measures.append(F.count_if(hit).alias(f"{name}_groups"))
        measures.append(F.sum(F.when(hit, F.col("revenue"))).alias(f"{name}_revenue"))
    folded = grouped.agg(*measures)
    rows = [("all", F.lit(1).cast("long"), "month_revenue")] + [
        (name, F.col(f"{name}_groups"), f"{name}_revenue") for name in grains]
    structs = F.array(*[
        F.struct(F.lit(name).alias("grain"), groups.alias("groups"),
                 money_to_double(F.coalesce(F.col(revenue), F.lit(0))).alias("revenue"))
        for name, groups, revenue in rows])
    return folded.select(F.explode(structs).alias("r")).select("r.*")


def approx_unique_products(sales: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct products per customer, from HyperLogLog sketches.

    A sketch with 2^12 buckets has a relative standard error of about 1.6%;
    small counts are kept exactly in its list mode. Sketches merge across
    partitions, so the estimate holds whatever the partitioning, and the
    per-group state stays small for customers with huge histories.
    """
    return sales.groupBy("customer_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k))
        .cast("double").alias("unique_products"))


def late_registrations(sales: DataFrame, days: int = 30) -> DataFrame:
    """Per order month: lines, lines registered more than ``days`` days after
    their order date, and the longest lag in days.

    Lines that arrive late change months that marts may already have
    published; this shows how much each month moved after the fact.
    """
    lag = F.datediff(F.to_date("date_registered"), F.col("order_date"))
    return sales.groupBy(F.year("order_date").alias("year"),
                         F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > F.lit(days)).alias("late_lines"),
        F.max(lag).alias("max_lag_days"))


def price_precision(prices: DataFrame, table: str, column: str = "price") -> DataFrame:
    """Prices that are not whole cents, and prices with more than four
    decimals (the usual scale of unit prices), for one table.

    A price counts as whole cents when price x 100 is within 10^-6 of an
    integer, which absorbs the binary representation of decimal prices.
    """
    def beyond(places: int):
        scaled = F.col(column) * F.lit(float(10 ** places))
        return F.abs(scaled - F.round(scaled)) > F.lit(1e-6)

    return prices.agg(
        F.count(F.col(column)).alias("prices"),
        F.count_if(beyond(2)).alias("not_cents"),
        F.count_if(beyond(4)).alias("beyond_scale"),
    ).select(F.lit(table).alias("table_name"), "prices", "not_cents", "beyond_scale")


def trends_history(sales: DataFrame) -> DataFrame:
    """Lines and revenue per order month as known at the end of each month
    from the first registration to the last.

    Sales are folded to (order month, registration month) first; running
    totals then cover at most one row per registration month.
    """
    registered = F.to_date(F.date_trunc("month", "date_registered"))
    last = sales.agg(F.max(registered)).scalar()
    added = sales.filter(F.col("order_date").isNotNull() & F.col("date_registered").isNotNull()).groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        registered.alias("registered")).agg(
        F.count(F.lit(1)).alias("lines"), money_sum(line_revenue()).alias("revenue"))
    in_order = Window.partitionBy("year", "month").orderBy("registered")
    until = F.coalesce(F.add_months(F.lead("registered").over(in_order), -1), last)
    known = added.select("year", "month", "registered", F.sum("lines").over(in_order).alias("lines"),
                         F.sum("revenue").over(in_order).alias("revenue"), until.alias("until"))
    months = F.sequence("registered", "until", F.expr("interval 1 month"))
    return known.select(F.explode(months).alias("at"), "year", "month", "lines", "revenue").select(
        F.last_day("at").alias("snapshot_date"), "year", "month", "lines",
        money_to_double("revenue").alias("value"))


def weather_sales_rate(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Per weather description: days it held at points of sale, the sales lines
    and revenue of those days, and revenue per such day.

    The last reading of a day holds at its point of sale until the day before
    the next one, and never past the last order date. Both tables are folded to
    one row per point of sale and day before they meet, so windows hold days.
    """
    last = sales.agg(F.max("order_date")).scalar()
    by_day = Window.partitionBy("pos_id").orderBy("day")
    readings = (weather.filter("dt is not null and pos_id is not null")
                .groupBy("pos_id", F.to_date("dt").alias("day"))
                .agg(F.max(F.struct("dt", "id", "weather_des")).alias("reading"))
                .withColumn("until", F.date_sub(F.lead("day").over(by_day), 1)))
    held = F.datediff(F.least("until", last), "day") + 1
    readings = readings.select("pos_id", "day", "reading", F.greatest(held, F.lit(0)).alias("days"))
    sold = (sales.filter("order_date is not null and pos_id is not null")
            .groupBy("pos_id", F.col("order_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), money_sum(line_revenue()).alias("revenue")))
    days = readings.join(sold, ["pos_id", "day"], "full").withColumn(
        "reading", F.last("reading", ignorenulls=True).over(by_day))
    rates = days.filter(F.col("reading").isNotNull()).groupBy(
        F.col("reading.weather_des").alias("weather_des")).agg(
        F.sum("days").alias("pos_days"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(money_to_double(F.sum("revenue")), F.lit(0.0)).alias("revenue"))
    return rates.filter(F.col("pos_days") > 0).withColumn(
        "revenue_per_pos_day", F.col("revenue") / F.col("pos_days"))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with ``orders`` in common and ``lift``.

    An order is all lines of one order id, customer and date; a product counts
    once in it. Lift is how much more often the two meet than if products fell
    into orders by chance.
    """
    order = ("order_id", "customer_id", "order_date")
    items = sales.groupBy(F.struct(*order).alias("basket"), "product_id").agg(F.lit(1).alias("once")).where("product_id is not null")
    left, right = items.select("basket", F.col("product_id").alias("product_a")), items.select(
        "basket", F.col("product_id").alias("product_b"))
    pairs = left.join(right, "basket").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders"))
    per_product = items.groupBy("product_id").agg(F.count("*").alias("n"))
    total = sales.select(F.struct(*order).alias("basket")).distinct().agg(F.count("*").alias("baskets"))
    a, b = per_product.toDF("product_a", "n_a"), per_product.toDF("product_b", "n_b")
    lift = F.col("orders").cast("double") * total.scalar() / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select("product_a", "product_b", "orders", lift.alias("lift"))
