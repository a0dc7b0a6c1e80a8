"""Linked tokens of two tokenizers, against a plain version over made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from tillroll.llm import alignment, pair_counts

ROWS = "doc_id bigint, text string, run string"


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return (alignment.ByteTokenizer(os.path.join(folder, alignment.BYTE_FILE)),
            alignment.PieceTokenizer(os.path.join(folder, alignment.PIECE_FILE)))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts with copies, special tokens as text, odd characters, nulls and shared ids."""
    random.seed(8)
    words = "the of tokenizer naïve Straße 東京 don't 3.14 under_score <|endoftext|> </s> 🙂 \t x\n\ny  ".split(" ")
    found = [(i, " ".join(random.choices(words, k=random.randint(1, 60)))) for i in range(70)]
    found += [(None, "the same text"), (None, "the same text"), (3, "an id of two texts"), (80, None), (81, ""), (82, " "), (83, "a" * 5_000)]
    return [(i, t, "an extra column") for i, t in found]


def _plain(texts: list[tuple], tokenizers) -> Counter:
    encode = [t.encoder() for t in tokenizers]
    found, counts, highest = [], Counter(), defaultdict(int)
    for i, text, _ in texts:
        ids = [e(text) if text else [] for e in encode]
        pieces = [[t.tokens[k] for k in own] for t, own in zip(tokenizers, ids)]
        if not text or any(b"".join(p) != b" " + text.encode() for p in pieces):
            found.append((i, 0, 0, 0, "", []))
            continue
        ends = [[sum(map(len, p[:k + 1])) for k in range(len(p))] for p in pieces]
        groups, links, at = [], [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = [e.index(end) + 1 for e in ends]
            groups.append("|".join(",".join(map(str, own[a:b])) for own, a, b in zip(ids, at, to)))
            links.append((ids[0][to[0] - 1], ids[1][to[1] - 1]))
            at = to
        counts.update(links)
        found.append((i, *map(len, ids), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return Counter((i, a, b, g, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
                   for i, a, b, g, digest, links in found)


@pytest.mark.parametrize("links, runs", [(1, 2), (150, 3), (1 << 20, 64)])
def test_alignment_against_a_plain_version(spark, texts, tokenizers, monkeypatch, links, runs):
    monkeypatch.setattr(alignment, "RUN_LINKS", links)
    monkeypatch.setattr(pair_counts, "RUNS", runs)
    rows = spark.createDataFrame(texts, ROWS).repartition(3)
    assert Counter(map(tuple, alignment.align_tokenizers(rows, *tokenizers).collect())) == _plain(texts, tokenizers)


@pytest.mark.parametrize("texts", [[], [(1, None, None), (2, "", None)]])
def test_texts_without_tokens(spark, tokenizers, texts):
    found = alignment.align_tokenizers(spark.createDataFrame(texts, ROWS), *tokenizers).collect()
    assert sorted(map(tuple, found)) == [(i, 0, 0, 0, 0, 0, 0, "") for i, _, _ in texts]
