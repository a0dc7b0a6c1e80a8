"""Remove word passages that an earlier document has, found through fixed blocks.

The earlier texts are cut into blocks of words that do not overlap. Every
window of a later text, word by word, is looked up among them, and each hit is
extended both ways to the longest common passage.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.repeats import Unit, candidate_pieces, earlier_windows, remove_repeats

WINDOW = 50
#: Any window of ``WINDOW`` words contains a whole block, wherever it starts.
BLOCK = (WINDOW + 1) // 2


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


WORDS = Unit(split=bytes.split, join=b" ".join, codes=_codes, glue=b" ", span=WINDOW, gram=BLOCK)


def repeated_passages(texts: list[bytes], order: list[int], window: int = WINDOW) -> list[list[int]]:
    """Per text the starts of windows that a text of lower ``order`` has too."""
    block = (window + 1) // 2
    words = [text.split() for text in texts]
    index: dict[tuple[bytes, ...], list[tuple[int, int]]] = {}
    for i, own in enumerate(words):
        for at in range(0, len(own) - block + 1, block):
            index.setdefault(tuple(own[at:at + block]), []).append((i, at))
    found = []
    for own, rank in zip(words, order):
        starts: set[int] = set()
        done: dict[tuple[int, int], int] = {}
        for at in range(len(own) - block + 1):
            for i, there in index.get(tuple(own[at:at + block]), ()):
                if order[i] >= rank or at < done.get((i, at - there), 0):
                    continue
                other, low, high = words[i], 0, block
                while low < min(at, there) and own[at - low - 1] == other[there - low - 1]:
                    low += 1
                while at + high < len(own) and there + high < len(other) and own[at + high] == other[there + high]:
                    high += 1
                done[i, at - there] = at + high
                starts.update(range(at - low, at + high - window + 1))
        found.append(sorted(starts))
    return found


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document its words, and how many of them and in how many runs went; see ``remove_repeats``."""
    def find(rows: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        pieces = candidate_pieces(rows, texts, WORDS)
        return pieces, earlier_windows(pieces, WORDS, repeated_passages)

    return remove_repeats(documents, WORDS, find, count_copies=False)


def run_block_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document of ``documents`` without passages of earlier ones."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet")).withColumnRenamed("units", "n_words")
