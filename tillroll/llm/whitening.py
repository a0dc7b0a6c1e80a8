"""Whitening of embeddings: rotated and scaled so that their covariance is the identity.

Equal vectors are one vector with a number of copies. The covariance is
fitted on different vectors, each weighted by one or by its copies, every
different vector is whitened once, and the result is joined back to the rows.
Tasks send sums and products of their vectors only, so the driver gets one
matrix, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize

COMPONENTS = 16
#: A vector's copies are found by broadcast if it makes up more than one of so many rows.
HOT_SHARE = 1_000
#: Directions whose variance is a smaller part of the largest one are taken for constant.
FLAT = 1e-10
#: Larger entries are no longer exact after scaling.
LARGEST = float(1 << 40)


@dataclass(frozen=True)
class Whitening:
    """What was fitted on the vectors of one length: ``axes`` has one column per component."""

    fitted: int
    totals: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def whole_numbers(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Each entry times ``steps``, rounded down, plus ``offset``; null beyond the range of bigint."""
    return F.transform(vector, lambda c: F.try_add(F.floor(c.cast("double") * steps), F.lit(offset)))


def usable(vector: Column) -> Column:
    """Whether a vector has entries, none of them null, not finite or beyond ``LARGEST``."""
    # NaN is greater than any number.
    bad = lambda c: c.isNull() | (F.abs(c.cast("double")) > LARGEST)
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def _matrices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, row numbers, matrix) for each length among the vectors of an array column."""
    sizes = np.asarray(pc.list_value_length(column), dtype=np.int64)
    flat, starts = np.asarray(column.flatten()), np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield size, rows, flat[starts[rows, None] + np.arange(size)]


def _added(lines: DataFrame, kind: str) -> dict[int, np.ndarray]:
    """The sums of the tasks' matrices, by vector length. ``lines`` has length, line and an array ``entries``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for length, _, entries in _matrices(batch.column("entries")):
                total = total + entries.sum(axis=0)
        first = batch.slice(0, 1)
        yield pa.RecordBatch.from_arrays([first.column("length"), first.column("line"), pa.array([total])],
                                         names=["length", "line", "entries"])

    found: dict[int, list] = {}
    for row in lines.groupBy("length", "line").applyInArrow(add, f"length int, line int, entries array<{kind}>").orderBy(
            "length", "line").collect():
        found.setdefault(row["length"], []).append(row["entries"])
    return {length: np.array(rows) for length, rows in found.items()}


def _lines(matrices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for length, matrix in matrices.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([length] * len(matrix), pa.int32()), pa.array(range(len(matrix)), pa.int32()), pa.array(list(matrix))],
            names=["length", "line", "entries"])


def _totals(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per length: the sum of the weights and the weighted sum of the entries of each dimension, exact."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = np.asarray(batch.column("weight"))
            for length, rows, x in _matrices(batch.column("x")):
                w = weights[rows]
                found[length] = found.get(length, 0) + np.concatenate(([w.sum()], w @ x))[None, :]
        yield from _lines(found)

    lines = vectors.select("x", "weight").mapInArrow(sums, "length int, line int, entries array<bigint>")
    return {length: rows[0] for length, rows in _added(lines, "bigint").items()}


def _covariances(vectors: DataFrame, column: str, totals: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Per length of ``column``: its weighted covariance, centred on ``totals`` before multiplying.

    ``totals`` has the sum of weights and the weighted sums of the entries.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = np.asarray(batch.column("weight"), dtype=np.float64)
            for length, rows, x in _matrices(batch.column(column)):
                centred = _centred(x, totals[length])
                found[length] = found.get(length, 0) + (centred * weights[rows, None]).T @ centred
        yield from _lines(found)

    lines = vectors.select(column, "weight").mapInArrow(products, "length int, line int, entries array<double>")
    return {length: rows / totals[length][0] for length, rows in _added(lines, "double").items()}


def _centred(x: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``x`` less the mean, from the exact difference if both are whole numbers."""
    return (x * totals[0] - totals[1:]) / totals[0]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening for each vector length in ``vectors``, which has ``x`` (array<bigint>) and ``weight``.

    Components come by falling variance, those without variance are left out,
    and each axis points to where its largest entry is positive.
    """
    totals = _totals(vectors)
    found = {}
    for length, covariance in _covariances(vectors, "x", totals).items():
        values, axes = np.linalg.eigh(covariance)
        values, axes = values[::-1], axes[:, ::-1]
        many = min(components, int((values > max(values[0], 0) * FLAT).sum()))
        values, axes = values[:many], axes[:, :many]
        axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(many)])
        found[length] = Whitening(int(totals[length][0]), totals[length][1:], axes, values,
                                  values / np.trace(covariance) if many else values)
    return found


def whiten(vectors: DataFrame, models: dict[int, Whitening]) -> DataFrame:
    """``vectors`` with ``deviation`` and ``whitened``, one entry per component.

    ``deviation`` is the squared distance from the mean times the squared sum
    of weights; null beyond the range of bigint.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviation, whitened = [None] * batch.num_rows, [[]] * batch.num_rows
            for length, rows, x in _matrices(batch.column("x")):
                model = models[length]
                apart = x * model.fitted - model.totals
                fits = np.square(apart.astype(np.float64)).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                projected = apart / model.fitted @ model.axes / np.sqrt(model.variances)
                for row, square, fit_, values in zip(rows.tolist(), np.square(apart).sum(axis=1).tolist(), fits.tolist(), projected):
                    deviation[row], whitened[row] = square if fit_ else None, values
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(deviation, pa.int64()), pa.array(whitened, pa.list_(pa.float64()))],
                names=[*batch.schema.names, "deviation", "whitened"])

    schema = vectors.schema.simpleString()[len("struct<"):-1]
    return vectors.mapInArrow(run, f"{schema}, deviation bigint, whitened array<double>".replace(":", " "))


def identity_errors(whitened: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """Per number of components: the largest difference between the covariance of ``whitened`` and the identity."""
    errors = {}
    for length, model in models.items():
        many = len(model.variances)
        if many:
            # The mean of whitened vectors is zero.
            centre = {many: np.array([model.fitted, *[0.0] * many])}
            covariance = _covariances(whitened.where(F.size("x") == length), "whitened", centre)[many]
            errors[length] = float(np.abs(covariance - np.eye(many)).max())
    return errors


def whitened_rows(rows: DataFrame, components: int = COMPONENTS, count_copies: bool = False) -> DataFrame:
    """Every row of ``rows`` with one row per component of its whitened vector.

    ``rows`` has the vector ``x`` (array<bigint>) and any other columns, but
    for the names added here: component, n (the sum of fit weights),
    deviation, whitened, explained (the component's part of the variance) and
    identity_error. The fit counts each different vector once, or with
    ``count_copies`` as often as it occurs. Vectors of different lengths are
    fitted apart. Vectors without any variance have no components, so their
    rows are missing, as are all for an empty table.
    """
    grouped = rows.groupBy("x").agg(F.count("*").alias("copies"))
    weight = F.col("copies") if count_copies else F.lit(1).cast("bigint")
    vectors = materialize(grouped.withColumn("weight", weight), "vectors")
    models = fit(vectors, components)
    whitened = materialize(whiten(vectors, models), "whitened")
    errors = identity_errors(whitened, models)

    facts = rows.sparkSession.createDataFrame(
        [(length, model.fitted, errors[length], model.explained.tolist()) for length, model in models.items() if length in errors],
        "length int, n bigint, identity_error double, explained array<double>")
    known = whitened.select("x", "copies", "deviation", "whitened")
    total = known.agg(F.sum("copies")).first()[0] or 0
    # At most HOT_SHARE vectors, so that none brings its copies to one task.
    hot = known.where(F.col("copies") > total // HOT_SHARE)
    joined = rows.join(F.broadcast(hot), "x").union(
        rows.join(F.broadcast(hot.select("x")), "x", "left_anti").join(known, "x"))
    return joined.withColumn("length", F.size("x")).join(F.broadcast(facts), "length").select(
        *(c for c in rows.columns if c != "x"), "n", "deviation", "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "values")).select(
        *(c for c in rows.columns if c != "x"), (F.col("component") + 1).alias("component"), "n", "deviation",
        "values.whitened", "values.explained", "identity_error")


def run_whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every vector of ``embeddings``, fitted on its different vectors."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    return whitened_rows(vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("x")))
