"""Nearest neighbours by cosine: a set of queries against all vectors, in blocks.

Queries and vectors are dealt into blocks of bounded size. Each pair of a
query block and a vector block is one product of two matrices, of which every
query keeps its best rows. Equal vectors are compared once, however many rows
have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Rows in a block, about.
QUERY_ROWS = 2_048
VECTOR_ROWS = 8_192
#: Different vectors that a query keeps beyond those asked for, so that rounding cannot cost one.
SPARE = 4
#: Scores that agree in so many decimals tie.
DIGITS = 12
#: More than the scores of two vectors of one direction can differ by, with the rounding to DIGITS.
ROUNDING = 1e-11
#: Pairs of vectors held in memory at once.
PAIRS = 1 << 15


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding has a direction: finite numbers, not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where("vec_id is not null and size(embedding) > 0").where(
        ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    """An array column as a matrix in double precision."""
    return np.array(column.to_pylist(), dtype=np.float64)


def _best_of_block(keep: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        asked = np.asarray(rows["asks"])
        ids, vectors = np.asarray(rows["id"]), _vectors(rows["embedding"])
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        queries, others = np.flatnonzero(asked), np.flatnonzero(~asked)
        unit = vectors / lengths[:, None]
        many = min(keep, len(others))
        for at in range(0, len(queries) if many else 0, 256):
            some = queries[at:at + 256]
            product = unit[some] @ unit[others].T
            last = np.partition(product, len(others) - many, axis=1)[:, len(others) - many]
            # All that could tie with the last one, of which the smaller ids stay.
            row, column = np.nonzero(product >= last[:, None] - ROUNDING)
            q, o = some[row], others[column]
            score = np.concatenate([
                # Row by row, so that equal vectors get equal scores.
                (vectors[a] * vectors[b]).sum(axis=1) / (lengths[a] * lengths[b])
                for a, b in ((q[k:k + PAIRS], o[k:k + PAIRS]) for k in range(0, len(q), PAIRS))])
            near = score.round(DIGITS)
            order = np.lexsort((ids[o], -near, row))
            rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
            order = order[rank < many]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[order]) for x in (ids[q], ids[o], near, score)], names=["query", "node", "near", "score"])
    return best


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest other rows of every query row.

    ``vectors`` has vec_id and embedding, all of one length. Rows whose
    embedding is null, zero or not finite are neither queries nor candidates.
    With fewer candidates all are returned; ties go to the smaller vec_id.
    """
    rows = usable(vectors.select("vec_id", "embedding"))
    same = Window.partitionBy("embedding")
    # Of equal vectors, no more than these can be among anyone's nearest.
    members = materialize(rows.withColumn("place", F.row_number().over(same.orderBy("vec_id"))).where(
        F.col("place") <= count + 1).withColumn("node", F.min("vec_id").over(same)), "vectors")
    nodes = members.where("place = 1").select(F.col("node").alias("id"), "embedding")
    queries = rows.where(is_query).groupBy(F.col("vec_id").alias("id")).agg(F.min("embedding").alias("embedding"))
    query_blocks, node_blocks = (max(1, -(-table.count() // size)) for table, size in
                                 ((queries, QUERY_ROWS), (nodes, VECTOR_ROWS)))

    def dealt(table: DataFrame, asks: bool) -> DataFrame:
        own, other = ("query_block", "node_block") if asks else ("node_block", "query_block")
        counts = (query_blocks, node_blocks) if asks else (node_blocks, query_blocks)
        return table.select(F.lit(asks).alias("asks"), "id", "embedding", F.pmod(F.xxhash64("id"), F.lit(counts[0])).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(counts[1] - 1).cast("bigint"))).alias(other))

    found = dealt(queries, True).unionByName(dealt(nodes, False)).groupBy("query_block", "node_block").applyInArrow(
        _best_of_block(count + 1 + SPARE), "query bigint, node bigint, near double, score double")
    order = Window.partitionBy("query").orderBy(F.desc("near"), "vec_id")
    return (found.join(members.select("node", "vec_id"), "node").where("vec_id <> query")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select(F.col("query").alias("query_id"), "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest rows of every 50th row of ``embeddings``."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
