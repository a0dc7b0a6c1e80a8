"""Remove byte strings that occur twice, found in suffix arrays.

Equal strings of the full length have equal anchors, so the pieces of text
around one anchor are sorted by their suffixes together; equal strings are then
neighbours. Equal pieces are counted and sorted once. Pieces whose anchor is
too common for one task are halved, and each half is sorted with those that
share a longer part of the text around the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.repeats import Unit, candidate_texts, remove_repeats, rolling, wanted_runs
from tillroll.llm.suffixes import suffix_ranks
from tillroll.llm.texts import map_texts
from tillroll.session import materialize

LENGTH = 200
GRAM = 64
#: Bytes of pieces sorted together, about.
SORTED_BYTES = 1 << 19
#: Anchors with more bytes of different pieces than this are split.
MOST_BYTES = 1 << 22

_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)
BYTES = Unit(split=bytes, join=bytes, codes=lambda data: _CODES[np.frombuffer(data, np.uint8)], glue=b"",
             span=LENGTH, gram=GRAM)


def repeated_strings(pieces: list[bytes], length: int = LENGTH) -> list[list[int]]:
    """Per piece the starts of strings of ``length`` bytes that occur anywhere else in the pieces."""
    text = b" ".join(pieces) + b" "
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    begins = (sizes + 1).cumsum() - sizes - 1
    # Only these suffixes have the full length inside their piece.
    many = np.maximum(sizes - length + 1, 0)
    piece = np.repeat(np.arange(len(pieces)), many)
    starts = np.arange(len(piece)) - np.repeat(many.cumsum() - many, many)
    places = begins[piece] + starts
    order = suffix_ranks(text)[places].argsort()
    sorted_places = places[order].tolist()
    same = np.array([text[a:a + length] == text[b:b + length] for a, b in zip(sorted_places, sorted_places[1:])], dtype=bool)
    twice = np.zeros(len(places), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return [part.tolist() for part in np.split(starts[twice], np.searchsorted(piece[twice], np.arange(1, len(pieces))))]


def repeating_texts(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Per text with anchors that occur elsewhere: number, text, and its different pieces with those anchors.

    The pieces come as arrays of one length: first window, number of windows,
    place of the anchor, and times in this text. ``own`` has the ranges of
    windows whose piece this text repeats.
    """
    def prepare():
        def cut(jobs: list[bytes]) -> list[tuple]:
            found = []
            for job in jobs:
                if (runs := wanted_runs(job, BYTES)) is None:
                    found.append(([], [], [], [], []))
                    continue
                _, codes, starts, windows, _, places = runs
                # The first and the last window cover a piece.
                hashes = rolling(codes, LENGTH, 1)
                named = np.stack([hashes[starts], hashes[starts + windows - 1], windows.astype(np.uint64)], axis=1)
                _, first, which, times = np.unique(named, axis=0, return_index=True, return_inverse=True, return_counts=True)
                again = times[which.reshape(-1)] > 1
                lows, highs = starts[again], (starts + windows)[again]
                joins = lows[1:] == highs[:-1]
                lows = lows[np.concatenate(([True], ~joins))] if len(lows) else lows
                highs = highs[np.concatenate((~joins, [True]))] if len(highs) else highs
                found.append((starts[first], windows[first], places[first], times,
                              [f"{a}:{b - a}" for a, b in zip(lows.tolist(), highs.tolist())]))
            return found
        return cut

    return materialize(map_texts(candidate_texts(documents, texts), "job", prepare, [
        ("starts", "array<bigint>"), ("sizes", "array<bigint>"), ("places", "array<bigint>"), ("times", "array<bigint>"),
        ("own", "array<string>")], keep=("number", "text")).where(F.size("starts") > 0).dropDuplicates(["number"]), "pieces")


def _keyed(parts: DataFrame, width: int) -> DataFrame:
    """``parts`` with the hash of what all their windows contain.

    A part has the windows that start ``low`` to ``low + width - 1`` bytes
    before the anchor, or some of them.
    """
    core = F.substring("piece", (F.col("place") - F.col("low") - F.col("start") + 1).cast("int"), F.lit(LENGTH + 1 - width))
    return parts.withColumn("key", F.xxhash64(core, "low"))


def _halves(parts: DataFrame, width: int) -> DataFrame:
    """``parts`` of twice the width, cut in two where they have windows on both sides."""
    end = F.col("start") + F.col("size")
    cut = F.least(F.greatest(F.col("place") - F.col("low") - width + 1, "start"), end)

    def half(low, start, stop):
        return F.struct("number", start.alias("start"), (stop - start).alias("size"), "place", low.alias("low"), "times",
                        F.substring("piece", (start - F.col("start") + 1).cast("int"), (stop - start + LENGTH - 1).cast("int")).alias("piece"))

    halves = F.array(half(F.col("low") + width, F.col("start"), cut), half(F.col("low"), cut, end))
    return parts.select(F.inline(halves)).where("size > 0")


def _sort_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(list(batches))
    found = repeated_strings(rows["piece"].to_pylist())
    yield pa.RecordBatch.from_arrays([*(rows[c].combine_chunks() for c in ("key", "piece_hash")), pa.array(found, pa.list_(pa.int64()))],
                                     names=["key", "piece_hash", "windows"])


def _repeated_in(parts: DataFrame, different: DataFrame, shared: DataFrame) -> DataFrame:
    """(number, range) of the windows of ``parts`` that occur elsewhere; only pieces of ``shared`` keys need sorting."""
    total = shared.agg(F.sum("bytes")).first()[0] or 0
    bucket = F.pmod("key", F.lit(total // SORTED_BYTES + 1))
    windows = different.join(shared.select("key"), "key").select(bucket.alias("bucket"), "key", "piece_hash", "piece").groupBy(
        "bucket").applyInArrow(_sort_pieces, "key bigint, piece_hash bigint, windows array<bigint>")
    results = different.select("key", "piece_hash", "total").join(
        windows.where(F.size("windows") > 0), ["key", "piece_hash"], "left").where("total > 1 or windows is not null")
    single = F.array_join(F.transform("windows", lambda w: w + F.col("start")), ",")
    return parts.select("number", "start", "size", "key", "piece_hash").join(results, ["key", "piece_hash"]).select(
        "number", F.when(F.col("total") > 1, F.concat_ws(":", "start", "size")).otherwise(single).alias("range"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """(number, range): the windows of ``repeating_texts`` that occur anywhere else, as ``first:count`` or a list."""
    data = F.col("text").cast("binary")
    pieces = F.transform(F.arrays_zip("starts", "sizes", "places", "times"), lambda p: F.struct(
        p["starts"].alias("start"), p["sizes"].alias("size"), p["places"].alias("place"), F.lit(0).alias("low"), p["times"].alias("times"),
        F.substring(data, (p["starts"] + 1).cast("int"), (p["sizes"] + LENGTH - 1).cast("int")).alias("piece")))
    parts = texts.select("number", F.inline(pieces))
    found = texts.select("number", F.explode("own").alias("range"))
    width = LENGTH - GRAM + 1
    while True:
        parts = _keyed(parts, width).withColumn("piece_hash", F.xxhash64("piece"))
        different = materialize(parts.groupBy("key", "piece_hash", "piece").agg(F.sum("times").alias("total")), "different")
        shared = materialize(different.groupBy("key").agg(
            F.count("*").alias("kinds"), F.sum(F.length("piece")).alias("bytes")).where("kinds > 1"), "shared")
        large = shared.where(F.col("bytes") > MOST_BYTES).select("key")
        if width == 1 or large.isEmpty():
            return found.unionByName(_repeated_in(parts, different, shared))
        found = found.unionByName(_repeated_in(parts.join(large, "key", "left_anti"), different.join(large, "key", "left_anti"),
                                               shared.where(F.col("bytes") <= MOST_BYTES)))
        width = (width + 1) // 2
        parts = materialize(_halves(parts.join(large, "key", "left_semi"), width), "halves")


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """Per document its bytes, and how many of them and in how many runs went; see ``remove_repeats``."""
    def find(rows: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        repeating = repeating_texts(rows, texts)
        return repeating, repeated_ranges(repeating)

    return remove_repeats(documents, BYTES, find, count_copies=True)


def run_suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document of ``documents`` without its repeated strings."""
    return remove_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet")).withColumnRenamed("units", "n_bytes")
