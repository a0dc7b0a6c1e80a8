"""Quality rules: fixed limits on a text's statistics, then boosted trees.

The trees are trained on a bounded sample of labelled documents. Their score
may only fall as a text repeats more words, repeats more lines or holds more
symbols, so a worse text of the same kind never scores higher.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import trees
from tillroll.llm.texts import fresh_name, map_texts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: Labelled documents that the trees are trained on, at most.
SAMPLE_ROWS = 10_000
#: Log-odds of good quality below which a document is rejected.
MIN_MARGIN = 0.0

_SPACE = b"\t\n\x0b\x0c\r "
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_MARKS = b".,;:!?"

STATISTICS = [("n_words", "bigint"), ("word_chars", "bigint"), ("n_symbols", "bigint"),
              ("n_dup_lines", "bigint"), ("n_repeat_words", "bigint")]
#: Features of the trees, with the direction that the score may take on each.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "duplicate_line_share": -1,
    "repeated_word_share": -1, "upper_share": 0, "digit_share": 0, "mark_share": 0,
    "distinct_word_share": 0, "words_per_line": 0,
}


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words inside a window of ``size`` words that occurs twice or more.

    Window hashes find the candidates; only those are compared word by word.
    """
    if len(words) <= size:
        return 0
    number = {w: i for i, w in enumerate(words)}
    codes = np.fromiter(map(number.__getitem__, words), np.uint64, len(words))
    n = len(words) - size + 1
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        hashes = (hashes ^ codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    likely = np.zeros(n, dtype=bool)
    likely[order[1:][same]] = likely[order[:-1][same]] = True
    starts = np.flatnonzero(likely)
    windows = np.stack([codes[starts + k] for k in range(size)], axis=1)
    _, group, count = np.unique(windows, axis=0, return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    twice = starts[count[group.ravel()] > 1]
    np.add.at(change, twice, 1)
    np.add.at(change, twice + size, -1)
    return int((change.cumsum() > 0).sum())


def measure(data: bytes) -> tuple:
    """The statistics of a text, then the features of the trees."""
    words = data.split()
    n = len(words)
    characters = len(data.translate(None, _CONTINUATION + _SPACE))
    without = {name: len(data) - len(data.translate(None, kind))
               for name, kind in (("symbols", _SYMBOLS), ("upper", _UPPER), ("digits", _DIGITS), ("marks", _MARKS))}
    lines = [line for line in data.split(b"\n") if line.strip(_SPACE)]
    repeated_lines = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    each, per_line = max(characters, 1), max(len(lines), 1)
    features = [np.log1p(n), characters / max(n, 1), without["symbols"] / each, repeated_lines / per_line,
                repeated / max(n, 1), without["upper"] / each, without["digits"] / each,
                without["marks"] / each, len(set(words)) / max(n, 1), n / per_line]
    return n, characters, without["symbols"], repeated_lines, repeated, features


def fails_limits(n_words: int, n_repeat_words: int) -> bool:
    """Too short, or too many words in repeated windows."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> trees.BoostedTrees:
    """Train on at most ``sample_rows`` labelled documents, the same ones each time.

    Rows whose quality is null are left out. Without any labelled document
    the trees score every text alike, as good.
    """
    chosen = (labels.where("quality is not null and doc_id is not null")
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def prepare():
        return lambda texts: [(np.array(measure(data)[-1]).tobytes(),) for data in texts]

    found = map_texts(known, "text", prepare, [("features", "binary")], keep=["doc_id", "quality"])
    # At most one row for each sampled label, unless document ids repeat.
    sample = found.orderBy("doc_id", "features").limit(sample_rows).collect()
    if not sample:
        return trees.fit(np.zeros((0, len(FEATURES))), np.zeros(0), np.array([*FEATURES.values()]))
    rows = np.stack([np.frombuffer(r["features"]) for r in sample])
    good = np.array([r["quality"] > 0 for r in sample], dtype=float)
    return trees.fit(rows, good, np.array([*FEATURES.values()]))


def judge(texts: list[bytes], model: trees.BoostedTrees) -> list[tuple]:
    """Per text its statistics, the trees' margin, whether it fails the limits, and whether it is kept."""
    measured = [measure(data) for data in texts]
    margins = model.margin(np.array([m[-1] for m in measured]))
    found = []
    for (*statistics, _), margin in zip(measured, margins):
        failed = fails_limits(statistics[0], statistics[-1])
        found.append((*statistics, float(margin), failed, not failed and bool(margin >= MIN_MARGIN)))
    return found


def score_quality(documents: DataFrame, model: trees.BoostedTrees, text: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, statistics, margin and the verdict ``kept`` per document.

    A null or empty text has no words, so it fails the limits. Every input
    row gives one output row, repeated ids included.
    """
    columns = [*STATISTICS, ("quality_margin", "double"), ("base_failed", "boolean"), ("kept", "boolean")]
    return map_texts(documents, text, lambda: lambda texts: judge(texts, model), columns, keep=keep)


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    model = fit_quality(documents, labels)
    verdict = fresh_name(documents, "passes")
    judged = map_texts(documents, "text", lambda: lambda texts: [found[-1:] for found in judge(texts, model)],
                       [(verdict, "boolean")], keep=documents.columns)
    return judged.where(F.col(verdict)).drop(verdict)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document of ``documents``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_quality(documents, fit_quality(documents, labels))
