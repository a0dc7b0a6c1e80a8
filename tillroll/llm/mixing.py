"""Mix sources to target weights, in fixed-length blocks of words.

Each source is a run of words cut into blocks of ``BLOCK_WORDS``. Every
output shard draws how many of its slots each source fills. A source's n-th
slot takes block ``permutation(n)`` of its current pass, so a block comes
again only after every other block of its source has come as often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import fresh_name, map_texts
from tillroll.session import materialize

BLOCK_WORDS = 64
SLOTS_PER_TASK = 4_000_000
SHARD_SLOTS = 4096
#: A source is passed through so many times at most.
MAX_PASSES = 3
WEIGHTS = (1, 2, 3)
SEED = 17
#: Groups that running totals are first summed in.
BUCKETS = 1024


def share_out(sizes: list[int], weights: list[float], most: float = MAX_PASSES) -> list[float]:
    """Split the sum of ``sizes`` by weight, with no share above ``most`` times its size.

    What a full source cannot take goes to the others by weight, until no
    share is above its limit.
    """
    shares = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            shares[i] = float(most * sizes[i]) if full else unit * weights[i]
            left -= shares[i]
        open_ -= full or open_
    return shares


def with_starts(rows: DataFrame, group: str, order: list[str], size: str, start: str) -> DataFrame:
    """``rows`` with the sum of ``size`` over the earlier rows of the same group.

    Rows are dealt into buckets by the hash of ``order``; the buckets' sums
    are added up first, so no task sees a whole group.
    """
    bucket, before = fresh_name(rows, "bucket"), fresh_name(rows, "before")
    dealt = rows.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(BUCKETS)))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(group, bucket).agg(F.sum(size).alias(before)).withColumn(
        before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    inside = Window.partitionBy(group, bucket).orderBy(*order, size).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn(start, F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(sums, [group, bucket]).withColumn(start, F.col(start) + F.col(before)).drop(bucket, before))


def draw_counts(shard: int, slots: int, shares: np.ndarray, seed: int = SEED) -> np.ndarray:
    """How many of a shard's slots each source fills.

    Each source gets the whole part of its expected count; the slots left are
    a multinomial draw by the fractions, so counts stay close to the shares.
    """
    expected = slots * shares
    counts = np.floor(expected).astype(np.int64)
    fractions = expected - counts
    left = slots - int(counts.sum())
    if left and fractions.sum() > 0:
        counts += np.random.default_rng([seed, shard]).multinomial(left, fractions / fractions.sum())
    return counts


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)``, applied to ``index``.

    A four-round Feistel network on the next even number of bits; results
    beyond ``size`` go through it again until they fall inside.
    """
    half = np.uint64(max(1, -(-max(size - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    index = index.astype(np.uint64)
    again = np.ones(len(index), dtype=bool)
    while again.any():
        value = index[again]
        left, right = value >> half, value & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) % (1 << 32))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        index[again] = (left << half) | right
        again = index >= size
    return index.astype(np.int64)


def draw_blocks(spark: SparkSession, sizes: list[int], targets: list[float], seed: int = SEED) -> DataFrame:
    """(source_no, block, shard): the block in every slot of the mix.

    Slots that a source could fill only by a fourth pass stay empty.
    """
    blocks = [-(-size // BLOCK_WORDS) for size in sizes]
    wanted = np.array([t * b / s if s else 0.0 for t, b, s in zip(targets, blocks, sizes)])
    slots = int(round(wanted.sum()))
    shares = wanted / max(wanted.sum(), 1)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts = draw_counts(shard, min(SHARD_SLOTS, slots - shard * SHARD_SLOTS), shares, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(counts))), pa.array(np.full(len(counts), shard)), pa.array(counts)],
                    names=["source_no", "shard", "slots"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source, size = row["source_no"], blocks[row["source_no"]]
                number = np.arange(row["first"], min(row["first"] + row["slots"], MAX_PASSES * size))
                chosen = np.empty_like(number)
                for turn in np.unique(number // size) if len(number) else ():
                    here = number // size == turn
                    chosen[here] = permute(number[here] % size, size, (seed * 1_000_003 + source) * MAX_PASSES + int(turn))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(chosen), source)), pa.array(chosen), pa.array(np.full(len(chosen), row["shard"]))],
                    names=["source_no", "block", "shard"])

    counts = spark.range(-(-slots // SHARD_SLOTS)).mapInArrow(draw, "source_no bigint, shard bigint, slots bigint")
    # Few rows stand for many slots, so their number of tasks follows the slots.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), slots // SLOTS_PER_TASK)
    return with_starts(counts, "source_no", ["shard"], "slots", "first").select(
        "source_no", "shard", "slots", "first").repartition(tasks, "source_no", "shard").mapInArrow(place, "source_no bigint, block bigint, shard bigint")


def count_words(documents: DataFrame, keep: tuple[str, ...], size: str = "size") -> DataFrame:
    """``keep`` columns and the number of words of each text; null has none."""
    return map_texts(documents, "text", lambda: lambda texts: [(len(data.split()),) for data in texts],
                     [(size, "bigint")], keep=keep)


def plan_mix(sized: DataFrame, order: list[str], weights: tuple[float, ...] = WEIGHTS,
             seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The rows of ``sized`` (source, size, ...) with source_no, source_size,
    target and start, and per start the pieces taken: (source_no, start,
    first, words, times), counted in words of the document.

    Sources weigh ``weights`` in turn, by code point, null last. The list of
    sources is the recipe of the mix and is held by the driver.
    """
    spark = sized.sparkSession
    totals = sorted(((r["source"], r["words"]) for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()),
                    key=lambda pair: (pair[0] is None, pair[0] or ""))
    sizes = [words for _, words in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    recipe = spark.createDataFrame(
        [(name, i, size, target) for i, ((name, size), target) in enumerate(zip(totals, targets))],
        "source_name string, source_no bigint, source_size bigint, target double")
    named = sized.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("source_name"))).drop("source_name")
    placed = materialize(with_starts(named, "source_no", order, "size", "start"), "mix")
    last = F.col("start") + F.col("size")
    pieces = (placed.where("size > 0").select("source_no", "start", "size", F.explode(F.sequence(
        _block(F.col("start")), _block(last - 1))).alias("block"))
        .select("source_no", "start", "block",
                F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("start")).alias("first"),
                (F.least(last, (F.col("block") + 1) * BLOCK_WORDS)
                 - F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)).alias("words")))
    times = draw_blocks(spark, sizes, targets, seed).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    # The draws start from a short range, so Spark would take this table for a small one and broadcast it.
    return placed, pieces.join(times.hint("merge"), ["source_no", "block"]).drop("block")


def _block(word: Column) -> Column:
    return F.floor(word / BLOCK_WORDS).cast("bigint")


def mix_shares(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` its size, its source's size and target, and the words taken.

    Null and empty texts have size 0 and nothing is taken from them. Every row
    counts, repeated ids included.
    """
    placed, pieces = plan_mix(count_words(documents, ("doc_id", "source")), ["doc_id"])
    taken = pieces.groupBy("source_no", "start").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return placed.withColumn("start", F.expr("if(size > 0, start, null)")).join(
        taken, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def cut_passes(data: bytes, pieces: str) -> list[str]:
    """The text that each pass takes: ``pieces`` lists first word, words and times.

    White space between words that stay together is kept as it was.
    """
    runs = np.array([part.split(":") for part in pieces.split(",")], dtype=np.int64)
    runs = runs[np.argsort(runs[:, 0])]
    codes = np.frombuffer(data, np.uint8)
    space = np.concatenate(([True], (codes == 32) | ((codes >= 9) & (codes <= 13)), [True]))
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    found = []
    for turn in range(int(runs[:, 2].max())):
        taken = runs[runs[:, 2] > turn]
        joins = np.flatnonzero(taken[1:, 0] != taken[:-1, 0] + taken[:-1, 1]) + 1
        parts = [data[starts[part[0, 0]]:ends[part[-1, 0] + part[-1, 1] - 1]] for part in np.split(taken, joins)]
        found.append(b"\n".join(parts).decode())
    return found


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus with the columns of ``documents``: one row for each
    document and pass that takes words from it, with the words taken as text.

    Rows that repeat id, source and text count as one document. Documents
    without words are not in the mix.
    """
    others = [c for c in documents.columns if c not in ("text", "n_chars")]
    # The other columns travel in one, so that their names can be anything.
    packed = documents.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"))
    sized = count_words(packed.withColumn("text_hash", F.xxhash64("text")), ("doc_id", "source", "text_hash")).distinct()
    placed, pieces = plan_mix(sized, ["doc_id", "text_hash"])
    taken = pieces.groupBy("source_no", "start").agg(
        F.array_join(F.collect_list(F.concat_ws(":", "first", "words", "times")), ",").alias("mix_pieces"))
    chosen = placed.where("size > 0").join(taken, ["source_no", "start"]).select(
        F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"), "text_hash", "mix_pieces")
    joined = packed.join(chosen, F.col("doc_id").eqNullSafe(F.col("mix_id"))
                            & F.col("source").eqNullSafe(F.col("mix_source")) & (F.xxhash64("text") == F.col("text_hash")))
    both = joined.dropDuplicates(["doc_id", "source", "text_hash"]).withColumn(
        "mix_pieces", F.concat(F.col("mix_pieces").cast("binary"), F.lit(b"\n"), F.col("text").cast("binary")))

    def prepare():
        def cut(texts: list[bytes]) -> list[tuple]:
            return [(cut_passes(text, pieces.decode()),) for pieces, _, text in (data.partition(b"\n") for data in texts)]
        return cut

    cut = map_texts(both, "mix_pieces", prepare, [("mix_texts", "array<string>")], keep=("others",))
    rows = cut.select("others", F.explode("mix_texts").alias("text"))
    made = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return rows.select([made.get(c, F.col(f"others.`{c}`")).alias(c) for c in documents.columns])


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes from every document of ``documents``."""
    return mix_shares(spark.read.parquet(f"{tables_dir}/documents.parquet"))
