"""SimHash near-duplicates: exact comparison of all fingerprints, tile by tile.

Fingerprints are dealt into tiles by their number of set bits. Two
fingerprints within the radius differ by no more set bits than the radius, so
tiles further apart are never compared. Inside a pair of tiles the same rule
holds for the upper and the lower half of the bits, and what is left is
compared exactly with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.texts import fresh_name, map_texts
from tillroll.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints in a tile, about; a pair of tiles is one group of work.
TILE_ROWS = 16_384
#: Comparisons held in memory at once.
BLOCK = 1 << 20
#: Shingle hashes whose bits are counted at once.
HASHES = 1 << 14


def fingerprint(data: bytes, size: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes.

    ASCII letters are lower-cased. A text of fewer than ``size`` words is one
    shingle; a text without words has fingerprint zero.
    """
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - size + 1, 1)
    starts, ends = starts[:last].tolist(), ends[-last:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, last, HASHES):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + HASHES], ends[at:at + HASHES])],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<u8")[0])


def signed(value: int) -> int:
    """The bigint with the same 64 bits."""
    return value - (1 << 64) if value >> 63 else value


def fingerprints(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 size: int = SHINGLE_WORDS) -> DataFrame:
    """``keep`` columns and the bigint ``bits`` of every document."""
    def prepare():
        return lambda texts: [(signed(fingerprint(data, size)),) for data in texts]

    return map_texts(documents, text, prepare, [("bits", "bigint")], keep=keep)


class _Groups:
    """Which of a fixed set of items are linked, kept as a forest."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.parent[a], self.parent[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            self.parent[np.maximum(a, b)] = np.minimum(a, b)
            while True:
                up = self.parent[self.parent]
                if (up == self.parent).all():
                    break
                self.parent = up


def near_links(left: np.ndarray, right: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles within ``max_bits``.

    At most one link per fingerprint comes back, enough to join those that
    are linked directly or through others of these tiles.
    """
    both = np.concatenate([left, right])
    groups = _Groups(len(both))
    upper = np.bitwise_count(right >> np.uint64(32)).astype(np.int64)
    order = np.argsort(upper, kind="stable")
    sorted_right, place = right[order], order + len(left)
    first = np.searchsorted(upper[order], np.arange(-max_bits, 34 + max_bits))
    left_upper = np.bitwise_count(left >> np.uint64(32)).astype(np.int64)
    for half in np.unique(left_upper):
        rows = np.flatnonzero(left_upper == half)
        low, high = first[half], first[half + 2 * max_bits + 1]
        if low == high:
            continue
        columns = sorted_right[low:high]
        step = max(1, BLOCK // len(columns))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            near = np.bitwise_count(left[some, None] ^ columns[None, :]) <= max_bits
            if near.any():
                i, j = np.nonzero(near)
                groups.link(some[i], place[low:high][j])
    member = np.flatnonzero(groups.parent != np.arange(len(both)))
    return both[member], both[groups.parent[member]]


def _compare(max_bits: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [np.asarray(v.values).view(np.uint64) for batch in batches for v in batch.column("tile")]
        a, b = near_links(tiles[0], tiles[-1], max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])
    return compare


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(a, b): links that connect the distinct ``bits`` within ``max_bits``.

    The tiles are named by set bits and number, so the driver needs only the
    65 counts of fingerprints by set bits.
    """
    sized = distinct.withColumn("ones", F.bit_count("bits"))
    counts = {r["ones"]: r["count"] for r in sized.groupBy("ones").count().collect()}
    parts = [-(-counts.get(ones, 0) // tile_rows) for ones in range(65)]
    first = [sum(parts[:ones]) for ones in range(66)]
    at = lambda values, ones: F.element_at(F.array(*map(F.lit, values)), (ones + 1).cast("int"))
    ones = F.col("ones")
    tiles = (sized.withColumn("number", at(first, ones) + F.pmod(F.xxhash64("bits"), at([max(p, 1) for p in parts], ones)))
             .groupBy("ones", "number").agg(F.collect_list("bits").alias("tile")))
    near = F.sequence(at(first, F.greatest(ones - max_bits, F.lit(0))),
                      at(first, F.least(ones + max_bits, F.lit(64)) + 1) - 1)
    pairs = tiles.select("tile", "number", F.explode(near).alias("other")).select(
        F.least("number", "other").alias("low"), F.greatest("number", "other").alias("high"), "tile", "number")
    return pairs.select("low", "high", "tile").groupBy("low", "high").applyInArrow(_compare(max_bits), "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its id, ``bits`` and ``component_id``, the smallest id in its group.

    Documents are in one group if a chain of fingerprints, each within
    ``max_bits`` of the next, leads from one to the other. Null and empty
    texts have fingerprint zero and group like any others. Equal fingerprints
    are compared once, however many documents have them.
    """
    marked = materialize(fingerprints(documents, text, (doc_id,), size), "fingerprints")
    distinct = materialize(marked.groupBy("bits").agg(F.min(f"`{doc_id}`").alias("least_id")), "fingerprints")
    groups = materialize(connected_components(fingerprint_links(distinct.select("bits"), max_bits)), "groups")
    placed = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return marked.join(placed.join(least, "component").select("bits", "component_id"), "bits").select(
        doc_id, "bits", "component_id")


def drop_near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest id, columns unchanged.

    Rows are told apart by a 128-bit hash of all their columns, so those that
    lack an id or share one are documents of their own. A row without an id
    stays only if its whole group has none.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    # Hashes pass over nulls, so these are hashed too.
    parts = [*(c.isNull() for c in columns), *columns]
    low, high, row = (fresh_name(documents, name) for name in ("low", "high", "row"))
    keyed = documents.select("*", F.xxhash64(*parts).alias(low), F.xxhash64(F.lit(1), *parts).alias(high))
    ranked = keyed.select("text", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(low).alias("low"),
                                           F.col(high).alias("high")).alias(row))
    chosen = near_duplicate_groups(ranked, doc_id=row, size=size, max_bits=max_bits).select(
        F.col("component_id.low").alias(low), F.col("component_id.high").alias(high)).distinct()
    return keyed.join(chosen, [low, high], "left_semi").dropDuplicates([low, high]).select(*columns)


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of ``documents``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    groups = near_duplicate_groups(documents)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
