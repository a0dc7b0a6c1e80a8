"""Operators on whole corpora, against plain versions over made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import block_dedup, mixing, neighbours, repeats, simhash, suffix_dedup, suffixes
from tillroll.llm.components import connected_components
from tillroll.llm.suffixes import suffix_array, suffix_ranks

ROWS = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts with copies, near copies, shared passages, runs of one letter, nulls and a shared id."""
    random.seed(9)
    words = lambda n: " ".join("".join(random.choices("abcde", k=random.randint(1, 6))) for _ in range(n))
    passage, base = words(70), words(200)
    found = [(i, f"{words(random.randint(0, 60))}  {passage if i % 3 == 0 else ''} {words(20)}") for i in range(1, 25)]
    found += [(30 + i, base.replace(" a", f" {i}", i)) for i in range(5)] + [(40 + i, base) for i in range(3)]
    found += [(50, None), (51, ""), (52, "x" * 450), (53, "ab " * 120), (54, " \t\n"), (30, "another text"), (None, base)]
    return [(i, t, None if n % 5 == 0 else f"s{n % 3}") for n, (i, t) in enumerate(found)]


@pytest.mark.parametrize("most", [1, 2000, suffix_dedup.MOST_BYTES])
def test_repeated_strings_against_counting_all(spark, texts, monkeypatch, most):
    monkeypatch.setattr(suffix_dedup, "MOST_BYTES", most)
    data = [(i, (t or "").encode()) for i, t, _ in texts]
    seen = Counter(t[a:a + 200] for _, t in data for a in range(len(t) - 199))
    expected = Counter()
    for i, t in data:
        gone = {b for a in range(len(t) - 199) if seen[t[a:a + 200]] > 1 for b in range(a, a + 200)}
        runs = sum(b - 1 not in gone for b in gone)
        expected[i, len(t), len(gone), runs, hashlib.sha256(bytes(b for k, b in enumerate(t) if k not in gone)).hexdigest()] += 1
    found = suffix_dedup.remove_repeated_strings(spark.createDataFrame(texts, ROWS)).collect()
    assert Counter(tuple(r) for r in found) == expected


@pytest.mark.parametrize("most", [1, repeats.MAX_PIECES])
def test_repeated_passages_against_comparing_all(spark, texts, monkeypatch, most):
    monkeypatch.setattr(repeats, "MAX_PIECES", most)
    rank = lambda i: float("inf") if i is None else i
    data = [(i, (t or "").encode().split()) for i, t, _ in texts]
    first: dict = {}
    for i, w in data:
        for a in range(len(w) - 49):
            first[tuple(w[a:a + 50])] = min(rank(i), first.get(tuple(w[a:a + 50]), float("inf")))
    expected = Counter()
    for i, w in data:
        gone = {b for a in range(len(w) - 49) if first[tuple(w[a:a + 50])] < rank(i) for b in range(a, a + 50)}
        expected[i, len(w), len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest()] += 1
    found = block_dedup.remove_repeated_passages(spark.createDataFrame(texts, ROWS)).drop("n_spans").collect()
    assert Counter(tuple(r) for r in found) == expected


def test_suffix_arrays_against_sorting():
    random.seed(1)
    for _ in range(500):
        text = bytes(random.choices(b"abc"[:random.randint(1, 3)], k=random.randint(0, 30)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("short", [0, suffixes.SHORT_WORD])
def test_word_by_word_order_against_sorting(monkeypatch, short):
    monkeypatch.setattr(suffixes, "SHORT_WORD", short)
    random.seed(5)
    for _ in range(500):
        text = bytes(random.choices(b"ab \n"[:random.randint(1, 4)], k=random.randint(0, 40))) + b" "
        assert suffix_ranks(text).argsort().tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_long_text_of_one_letter(spark):
    # A made-up text; each of its strings starts in many places.
    rows = spark.createDataFrame([(1, "x" * 10_000_000, "a"), (2, "y" * 150 + "x" * 250, "a"), (3, "z" * 199, "a")], ROWS)
    found = {r["doc_id"]: (r["units"], r["n_removed"], r["n_spans"]) for r in suffix_dedup.remove_repeated_strings(rows).collect()}
    assert found == {1: (10_000_000, 10_000_000, 1), 2: (400, 250, 1), 3: (199, 0, 0)}


def test_fingerprint_bit_by_bit():
    words = b"one two three four five six".split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(b"One  two THREE\nfour five six ") == expected
    assert simhash.fingerprint(b"A b") == xxhash.xxh64_intdigest(b"a b", 42) and simhash.fingerprint(b" \n") == 0


def test_near_fingerprints_against_comparing_all(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    bits = np.unique(np.concatenate([centres, *(centres ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64))
                                                ^ (np.uint64(7) << rng.integers(0, 60, 60, dtype=np.uint64)) for _ in range(4))]))
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4
    group = np.arange(len(bits))
    while (new := np.where(near, group[None, :], len(bits)).min(axis=1)).tolist() != group.tolist():
        group = new
    signed = bits.view(np.int64)
    rows = spark.createDataFrame([(int(b),) for b in signed], "bits bigint")
    found = {r["node"]: r["component"] for r in connected_components(simhash.fingerprint_links(rows, tile_rows=20)).collect()}
    classes = lambda label: {frozenset(signed[label == g].tolist()) for g in set(label.tolist())}
    assert classes(np.array([found.get(int(b), int(b)) for b in signed])) == classes(group)


def test_one_document_of_each_near_copy_group_stays(spark, texts):
    rows = spark.createDataFrame(texts, ROWS)
    kept = simhash.drop_near_duplicates(rows)
    groups = simhash.near_duplicate_groups(rows)
    assert kept.columns == rows.columns and groups.count() == len(texts)
    # "another text" is a group of its own, though its id is also the smallest of the near copies.
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([*{r["component_id"] for r in groups.collect()}, 30])
    assert simhash.near_duplicate_groups(rows.limit(0)).count() == 0


def test_different_documents_without_an_id_all_stay(spark):
    random.seed(4)
    different = [" ".join(random.choices("abcdefgh", k=50)) for _ in range(20)]
    rows = [(None, t, "a") for t in different] + [(None, different[0], "b"), (7, different[1], None), (7, different[1], None)]
    kept = [(r["doc_id"], r["text"]) for r in simhash.drop_near_duplicates(spark.createDataFrame(rows, ROWS)).collect()]
    assert Counter(kept) == Counter([(7 if i == 1 else None, t) for i, t in enumerate(different)])


def test_shares_and_permutations():
    assert mixing.share_out([100, 100, 0], [1, 2, 3]) == [pytest.approx(200 / 3), pytest.approx(400 / 3), 0]
    assert mixing.share_out([10, 1000], [9, 1]) == [30, 980]
    for size in (1, 2, 7, 1000):
        assert sorted(mixing.permute(np.arange(size), size, 5).tolist()) == list(range(size))


def test_mix_is_near_its_targets_and_repeatable(spark):
    random.seed(2)
    rows = [(i, "w " * random.randint(0, 900), random.choice(["a", "b", "b", "b", None]), "x") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
    mixed = mixing.mix_shares(documents)
    totals = mixed.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect()
    assert len(totals) == 3 and all(abs(r["taken"] / r["target"] - 1) < 0.03 for r in totals)
    assert mixed.where("taken > 3 * size").count() == 0
    again = mixing.mix_shares(documents.repartition(5))
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, again.collect()))
    words = mixing.mix_documents(documents).select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0]
    assert words == sum(r["taken"] for r in totals)


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(80, 4))] + [[1.0, 0.0, 0.0, 0.0]] * 12
    odd = [(200, None), (250, [0.0] * 4), (300, [float("nan"), 1.0, 1.0, 1.0])]
    rows = [*enumerate(vectors), *odd]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 10 == 0)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for q in range(0, len(vectors), 10):
        order = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (-round(float(unit[i] @ unit[q]), 12), i))
        expected += [(q, rank, i) for rank, i in enumerate(order[:5], 1)]
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()) == expected


def test_nearest_vectors_with_many_ties_and_a_repeated_query(spark):
    query = (0, [1.0, 2.0, 3.0])
    scaled = [(i, [i * 0.1, i * 0.3, i * 0.7]) for i in range(60, 0, -1)]
    rows = spark.createDataFrame([query, query, *scaled], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_vectors(rows, F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in found) == [(i, i) for i in range(1, 6)]


def test_texts_without_an_id_are_fetched_once_each(spark):
    # Made-up texts that all share one passage.
    passage = " ".join(f"w{i}" for i in range(60))
    documents = spark.createDataFrame([(None, f"t{i} {passage} e{i}", "a") for i in range(400)], ROWS).select(
        F.coalesce("doc_id", F.lit(1)).alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    texts = repeats.distinct_texts(repeats.outline(documents, block_dedup.WORDS))
    assert repeats.candidate_pieces(documents, texts, block_dedup.WORDS).count() == 400
    assert texts.select("number").distinct().count() == 400


def test_mix_keeps_columns_of_any_name(spark):
    # Made-up documents whose other columns have names that the mix could use itself.
    names = ["doc_id", "text", "source", "text_hash", "mix_pieces", "others", "a.b"]
    rows = spark.createDataFrame([(i, f"word {i} of a text", f"s{i % 3}", i, "x", "y", "z") for i in range(30)], names)
    found = mixing.mix_documents(rows)
    assert found.columns == names and {tuple(r[3:]) for r in found.collect()} <= {(i, "x", "y", "z") for i in range(30)}


def test_scores_are_exact_cosines(spark):
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in rng.normal(size=7)] for i in range(60)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    for r in neighbours.nearest_vectors(rows, F.col("vec_id") % 20 == 0).collect():
        a, b = np.array(vectors[r["query_id"]]), np.array(vectors[r["vec_id"]])
        assert abs(r["score"] - a @ b / np.sqrt((a @ a) * (b @ b))) < 1e-15
