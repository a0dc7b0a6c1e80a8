"""Whitened vectors, against numpy over made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import whitening

ROWS = "vec_id bigint, embedding array<float>"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Made-up vectors: many copies of one, a constant dimension, and rows that take no part."""
    rng = np.random.default_rng(3)
    found = [(i, [*map(float, rng.normal(size=5) * [1, 2, 3, 1, 5]), 0.5]) for i in range(80)]
    found += [(100 + i, found[0][1]) for i in range(60)]
    return [*found, (7, found[9][1]), (None, found[3][1]), (200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6),
            (203, [float("inf"), 0.0, 0.0, 0.0, 0.0, 0.0]), (204, []), (205, [1.0, 2.0])]


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitened_against_numpy(spark, vectors, count_copies):
    table = spark.createDataFrame(vectors, ROWS).where(whitening.usable(F.col("embedding")))
    rows = whitening.whitened_rows(
        table.select("vec_id", whitening.whole_numbers(F.col("embedding")).alias("x")), count_copies=count_copies).collect()
    used = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000) for i, v in vectors[:-6]]
    every = np.array([x for _, x in used])
    fitted = every if count_copies else np.unique(every, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), range(5)])
    expected = sorted(((-1 if i is None else i, k + 1, int(((n * x - total) ** 2).sum()), ((x - total / n) @ axes * signs / np.sqrt(values))[k])
                       for i, x in used for k in range(5)))
    found = sorted((-1 if r["vec_id"] is None else r["vec_id"], r["component"], r["deviation"], r["whitened"]) for r in rows)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in found], [r[3] for r in expected], atol=1e-8)
    assert {r["n"] for r in rows} == {n} and max(r["identity_error"] for r in rows) < 1e-10
    assert np.allclose(sum({r["component"]: r["explained"] for r in rows}.values()), 1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    spark.createDataFrame(rows, ROWS).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitening.run_whitened_vectors(spark, str(tmp_path)).collect() == []
