"""Seeded point-of-sale locations for raw sales lines.

Raw sales lines arrive without a location. Each customer gets one location
draw per line; the first draw is a new point in the region's bounding box,
and each later draw reuses one of the customer's earlier draws with
probability 0.7 (Simon's copying process), so places a customer used often
attract more lines. The customer's r-th line then takes the r-th draw from
the end of the customer's draw list.

All randomness comes from MD5 hashes of (seed, key, draw, purpose), so the
same seed gives the same draws whatever the partitioning. The draw parent
chain is followed per row with built-in expressions, so no customer's draws
are ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.geo import REGION_BOX, box_point, unit_hash
from tillroll.session import materialize

#: Probability that a later draw reuses one of the customer's earlier draws.
REUSE_PROBABILITY = 0.7
#: Draw numbers generated per task when a customer's draws are expanded.
DRAW_CHUNK = 100_000
#: Parent-chain steps followed per pass; rows not at a root after a pass
#: continue in the next one.
STEPS_PER_PASS = 24


def points_in_box(rows: DataFrame, seed: int, key: str = "id",
                  box: dict[str, float] = REGION_BOX) -> DataFrame:
    """A uniform point in the box for every row, from ``md5('seed:key:lat')``
    and ``md5('seed:key:lon')``. Returns (key, latitude, longitude)."""
    lat, lon = box_point(unit_hash(seed, key, F.lit("lat")), unit_hash(seed, key, F.lit("lon")), box)
    return rows.select(key, lat.alias("latitude"), lon.alias("longitude"))


def raw_lines_per_customer(incoming: DataFrame) -> DataFrame:
    """Raw lines per customer: rows with an order id, repeats counted. Every
    non-NULL customer gets a row, 0 if all its order ids are NULL."""
    return (incoming.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count("order_id").alias("lines")))


def expand_draws(counts: DataFrame, count_column: str = "lines",
                 chunk: int = DRAW_CHUNK) -> DataFrame:
    """One row per (customer_id, draw_no) for draw_no = 1..count.

    The range is first cut into chunks of ``chunk`` draws and the chunks are
    spread over tasks, so a customer with billions of lines is expanded by
    many tasks rather than one.
    """
    n = F.col(count_column)
    chunks = counts.filter(n > 0).select(
        "customer_id", n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / chunk).cast("long"))).alias("_chunk"))
    spread = chunks.repartition("customer_id", "_chunk")
    start = F.col("_chunk") * chunk + 1
    end = F.least(F.col("_chunk") * chunk + chunk, F.col("_n"))
    expanded = spread.select("customer_id", F.explode(F.sequence(start, end)).alias("_draw"))
    return expanded.select("customer_id", F.col("_draw").cast("long").alias("draw_no"))


def _is_root(seed: int, draw: Column) -> Column:
    return (draw == 1) | (unit_hash(seed, "customer_id", draw, F.lit("reuse")) >= F.lit(REUSE_PROBABILITY))


def _parent(seed: int, draw: Column) -> Column:
    pick = unit_hash(seed, "customer_id", draw, F.lit("pick"))
    return (F.lit(1) + F.floor(pick * (draw - 1))).cast("long")


def _follow(seed: int, state: Column, steps: int) -> Column:
    """Advance a (node, done) state up to ``steps`` parent links."""
    def step(acc: Column, _x: Column) -> Column:
        nxt = _parent(seed, acc["node"])
        return F.when(acc["done"], acc).otherwise(
            F.struct(nxt.alias("node"), _is_root(seed, nxt).alias("done")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), state, step)


def resolve_roots(draws: DataFrame, seed: int, steps: int = STEPS_PER_PASS,
                  max_passes: int = 64) -> DataFrame:
    """Add ``root_no``: the root reached by following each draw's parents.

    Each row follows its own chain with a fixed number of built-in steps per
    pass, with no join or shuffle. Chains are short (their expected length
    grows like 0.7 ln n), so almost every row finishes in the first pass;
    the rest go on from where they stopped. Each pass is written once to the
    shared checkpoint folder, so checking for unresolved rows and building
    the result read stored rows instead of recomputing the chains.
    """
    # A row without a draw has no root to look for.
    done = F.coalesce(_is_root(seed, F.col("draw_no")), F.lit(True))
    start = F.struct(F.col("draw_no").alias("node"), done.alias("done"))
    state = materialize(draws.withColumn("_state", _follow(seed, start, steps)), "draw-roots")
    finished = []
    for _ in range(max_passes):
        finished.append(state.filter(F.col("_state.done")))
        pending = state.filter(~F.col("_state.done"))
        if pending.isEmpty():
            break
        state = materialize(pending.withColumn("_state", _follow(seed, F.col("_state"), steps)),
                            "draw-roots")
    else:
        raise RuntimeError("draw parent chains did not resolve")
    resolved = finished[0]
    for part in finished[1:]:
        resolved = resolved.unionByName(part)
    return resolved.select(*draws.columns, F.col("_state.node").alias("root_no"))


def place_draws(draws: DataFrame, seed: int, box: dict[str, float] = REGION_BOX) -> DataFrame:
    """Rows with customer_id and draw_no, with the location of the draw's root:
    ``root_no``, ``latitude`` and ``longitude``, NULL where draw_no is."""
    root = F.col("root_no")
    lat, lon = box_point(unit_hash(seed, "customer_id", root, F.lit("lat")),
                         unit_hash(seed, "customer_id", root, F.lit("lon")), box)
    placed = lambda value: F.when(root.isNotNull(), value)
    return resolve_roots(draws, seed).withColumns({"latitude": placed(lat), "longitude": placed(lon)})


def location_reuse_draws(incoming: DataFrame, seed: int,
                         box: dict[str, float] = REGION_BOX) -> DataFrame:
    """Per customer, one draw per raw line, each placed at its root's point.

    Draw i is new (a root) if i = 1 or md5('seed:c:i:reuse') >= 0.7;
    otherwise it copies draw 1 + floor(md5('seed:c:i:pick') * (i - 1)).
    A root r lies at md5('seed:c:r:lat'), md5('seed:c:r:lon') in the box.
    Draw numbers are reported as ints; the computation itself uses longs.
    """
    placed = place_draws(expand_draws(raw_lines_per_customer(incoming)), seed, box)
    return placed.select("customer_id", F.col("draw_no").cast("int").alias("draw_no"),
                         F.col("root_no").cast("int").alias("root_no"), "latitude", "longitude")


#: Columns that order a customer's raw lines: arrival first, then values.
LINE_ORDER = ("landed_at", "source_file", "order_id", "product_id", "quantity", "price",
              "order_date")


def rank_lines_per_customer(lines: DataFrame, order: tuple[str, ...] = LINE_ORDER,
                            parts: int | None = None) -> DataFrame:
    """Add ``line_no``, each line's 1-based position among its customer's
    lines in ``order``, and ``draws``, the customer's number of lines with an
    order id (its number of location draws).

    A window partitioned by customer would put a customer holding a third
    of all lines into one task. Instead the lines are range-partitioned on
    (customer, order...), which splits a large customer over several
    partitions; each partition numbers its lines locally, and a small table
    of per-(partition, customer) counts supplies the offsets. Its size is
    bounded by the number of customers plus the number of partitions.
    """
    keys = [F.asc_nulls_first(k) for k in ("customer_id", *order)]
    n_parts = parts or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, since a second computation could draw other partition bounds.
    located = materialize(lines.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
                          .withColumn("_part", F.spark_partition_id())
                          .withColumn("_pos", F.monotonically_increasing_id()), "ranked-lines")
    blocks = located.groupBy("_part", "customer_id").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"),
        F.count("order_id").alias("_with_order"))
    per_customer = Window.partitionBy("customer_id")
    before = per_customer.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("_part").alias("_o_part"), F.col("customer_id").alias("_o_customer"), "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_with_order").over(per_customer).alias("draws"))
    same_block = ((F.col("_part") == F.col("_o_part"))
                  & F.col("customer_id").eqNullSafe(F.col("_o_customer")))
    joined = located.join(offsets, same_block)
    line_no = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return joined.select(*lines.columns, line_no.cast("long").alias("line_no"),
                         F.col("draws").cast("long").alias("draws"))


def draw_of_line() -> Column:
    """The draw that a ranked line takes: a customer's r-th line the r-th from
    the end of its list. NULL past the last draw, and without a customer."""
    return F.when(F.col("customer_id").isNotNull() & (F.col("line_no") <= F.col("draws")),
                  F.col("draws") - F.col("line_no") + 1)


def assign_locations(incoming: DataFrame, seed: int,
                     box: dict[str, float] = REGION_BOX) -> DataFrame:
    """Every raw sales line with a seeded location (NULL where the customer
    has no draw left).

    A line's rank tells which draw it takes, and a draw's location follows
    from its number alone, so no table of draws is built or joined.
    """
    ranked = rank_lines_per_customer(incoming).withColumn("draw_no", draw_of_line())
    return place_draws(ranked.drop("draws"), seed, box).drop("root_no")


def distinct_locations(located: DataFrame) -> DataFrame:
    """Distinct exact coordinate pairs of located lines: the new points of sale."""
    return (located.filter(F.col("latitude").isNotNull())
            .select("latitude", "longitude").distinct())


def lines_per_location(located: DataFrame) -> DataFrame:
    """Lines at each distinct location; lines without one are not counted."""
    return located.where("latitude is not null").groupBy("latitude", "longitude").agg(F.count("*").alias("lines"))
