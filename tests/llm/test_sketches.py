"""Document fingerprints, against plain versions over made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import sketches

ROWS = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts with copies, null, empty and long ones, missing and shared ids."""
    random.seed(4)
    words = lambda n: " ".join("".join(random.choices("abcdé𝄞", k=random.randint(1, 6))) for _ in range(n))
    base = words(300)
    found = [(i * 7, words(random.randint(1, 90))) for i in range(60)]
    return [*found, (500, base), (501, base), (502, None), (503, ""), (504, " \t"), (505, words(20_000)),
            (14, "another text of a shared id"), (None, "no id"), (None, "none here"), (None, None)]


def _ordered(texts: list[tuple], spark) -> list[tuple]:
    rows = spark.createDataFrame([(i, t or "") for i, t in texts], ROWS)
    return sorted(((r[0], r[1], r[2]) for r in rows.withColumn("place", sketches._place(rows)).collect()),
                  key=lambda r: (-r[2], r[1].encode()))


@pytest.mark.parametrize("rows", [2, 10_000])
def test_next_document_is_the_one_of_next_lower_id(spark, texts, monkeypatch, rows):
    monkeypatch.setattr(sketches, "RANGE_ROWS", rows)
    order = _ordered(texts, spark)
    expected = [(i, t, order[(k + 1) % len(order)][1]) for k, (i, t, _) in enumerate(order)]
    documents = spark.createDataFrame([(i, t or "") for i, t in texts], ROWS)
    found = sketches.with_next_document(documents, ["text"]).select("doc_id", "text", "next.text").collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_fingerprints_of_texts_and_their_edited_copies(spark, texts, tmp_path):
    spark.createDataFrame(texts, ROWS).withColumn("sketch", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    found = sketches.run_document_fingerprints(spark, str(tmp_path)).collect()
    order = _ordered(texts, spark)
    edited = {}
    for k, (i, text, _) in enumerate(order):
        third, following = len(text) // 3, order[(k + 1) % len(order)][1]
        edited[i, hashlib.sha256((text[:len(text) - third] + following[:third]).encode()).hexdigest()] = len(text)
    assert {(r["doc_id"], r["edited_sha256"]): r["n_chars"] for r in found} == edited
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[500]["fingerprint"] == by_id[501]["fingerprint"] and by_id[501]["near_next"] == 1.0
    assert by_id[502]["fingerprint"] == by_id[504]["fingerprint"] == ""
    assert by_id[504]["near_next"] == 1.0  # both without words
    # Two thirds of the text are kept.
    assert abs(by_id[505]["near_edited"] - 2 / 3) < 0.03 and by_id[505]["near_next"] == 0.0


def test_sketches_estimate_containment_and_merge(spark):
    random.seed(5)
    book = [f"w{random.randint(0, 10 ** 6)}" for _ in range(30_000)]
    page, half = book[9_000:11_000], book[:1_000] + [f"x{i}" for i in range(1_000)]
    rows = spark.createDataFrame([tuple(" ".join(t) for t in (book, page, half, book[20_000:]))], "book string, page string, half string, end string")
    s = {c: sketches.sketch(F.col(c)) for c in rows.columns}
    merged = sketches.merged(s["page"], s["half"])
    found = rows.select(
        sketches.containment(s["page"], s["book"]).alias("page"), sketches.containment(s["half"], s["book"]).alias("half"),
        sketches.containment(s["end"], s["page"]).alias("none"), F.size(s["book"]).alias("kept"),
        sketches.containment(s["page"], merged).alias("part"), F.size(merged).alias("both")).first()
    assert found["page"] > 0.98 and abs(found["half"] - 0.5) < 0.1 and found["none"] == 0.0 and found["part"] == 1.0
    assert abs(found["kept"] / 30_000 - 1 / sketches.ONE_IN) < 0.02 and found["both"] > 800


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    assert sketches.run_document_fingerprints(spark, str(tmp_path)).collect() == []
