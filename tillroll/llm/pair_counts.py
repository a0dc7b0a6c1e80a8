"""Counting pairs of ids over a corpus, and telling every document how often its pairs occur.

Tasks sort the pairs of some documents at a time into runs, cut by the second
id into a fixed number of parts and compressed. The runs of a part are merged
a few dozen at a time until one is left, which has the count of every pair.
It is ordered by second id first, so the highest count of each one stands
with its pairs. The documents in the runs then read their counts from it.

No task holds more than some runs of one part and that part's different
pairs, however often a pair or an id occurs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Parts by second id; at most 128.
PARTS = 16
#: Runs that one task merges or reads at once, about.
RUNS = 64
#: Entries of a run that are Python objects at once.
STEP = 4_096

#: A pair is one number: its part, its second id and its first id.
_ID_BITS = 28
_PART_BITS = 2 * _ID_BITS

RUN_COLUMNS = {"part": pa.int32(), "pairs": pa.binary(), "totals": pa.binary(), "documents": pa.binary(),
               "places": pa.binary(), "times": pa.binary()}


def pair_numbers(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each pair of ids below 2**28, such that they sort by part, second and first id."""
    return (second % PARTS) << _PART_BITS | second << _ID_BITS | first


def pack(values: np.ndarray) -> bytes:
    """Compressed differences of whole numbers."""
    return zstandard.compress(np.diff(values.astype(np.int64), prepend=0).tobytes(), 3)


def unpack(data: bytes) -> np.ndarray:
    """The numbers that were packed."""
    return np.frombuffer(zstandard.decompress(data), dtype=np.int64).cumsum()


def sorted_run(pairs: np.ndarray, places: np.ndarray) -> Iterator[tuple]:
    """One row of RUN_COLUMNS for each part in which ``pairs`` occur.

    ``places`` gives the document of each pair, and rises. A row has the
    different pairs, the total and the number of documents of each, and the
    place and number of times of each of those documents.
    """
    order = np.argsort(pairs, kind="stable")
    pairs, places = pairs[order], places[order]
    new_pair = np.diff(pairs, prepend=-1) != 0
    own = np.flatnonzero(new_pair | (np.diff(places, prepend=-1) != 0))
    times, places = np.diff(own, append=len(pairs)), places[own]
    starts = np.flatnonzero(new_pair[own])
    pairs, totals = pairs[own[starts]], np.add.reduceat(times, starts) if len(starts) else times
    documents, ends = np.diff(starts, append=len(own)), np.append(starts, len(own))
    cuts = np.searchsorted(pairs, np.arange(PARTS + 1) << _PART_BITS)
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        some, inner = slice(cuts[part], cuts[part + 1]), slice(ends[cuts[part]], ends[cuts[part + 1]])
        yield part, *map(pack, (pairs[some], totals[some], documents[some], places[inner], times[inner]))


def merge_runs(runs: list[tuple[bytes, bytes]]) -> tuple[bytes, bytes]:
    """The packed pairs and totals of several runs as one, merged through a heap."""
    def stream(pairs: np.ndarray, totals: np.ndarray) -> Iterator[tuple[int, int]]:
        for at in range(0, len(pairs), STEP):
            yield from zip(pairs[at:at + STEP].tolist(), totals[at:at + STEP].tolist())

    merged = heapq.merge(*(stream(unpack(pairs), unpack(totals)) for pairs, totals in runs))
    found = np.fromiter((n for pair, same in groupby(merged, itemgetter(0)) for n in (pair, sum(map(itemgetter(1), same)))),
                        dtype=np.int64).reshape(-1, 2)
    return pack(found[:, 0]), pack(found[:, 1])


def _merge(rows: pa.Table) -> pa.Table:
    pairs, totals = merge_runs(list(zip(rows["pairs"].to_pylist(), rows["totals"].to_pylist())))
    return pa.table([rows["part"][:1], rows["batch"][:1], pa.array([pairs]), pa.array([totals])],
                    names=["part", "run", "pairs", "totals"])


def _batches(runs: int) -> int:
    return -(-runs // RUNS)


def pair_totals(runs: DataFrame) -> DataFrame:
    """(part, pairs, totals): one row per part with the counts of all its pairs. ``runs`` has run and RUN_COLUMNS."""
    runs = runs.select("part", "run", "pairs", "totals")
    while True:
        most = max((r["count"] for r in runs.groupBy("part").count().collect()), default=0)
        if most <= 1:
            return runs.drop("run")
        batch = F.pmod(F.xxhash64("run"), F.lit(_batches(most)))
        runs = materialize(runs.withColumn("batch", batch).groupBy("part", "batch").applyInArrow(
            _merge, "part int, run bigint, pairs binary, totals binary"), "merged-runs")


def _contributions(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What the pairs of each run add to its documents: links of highest count, and counts."""
    pairs, totals = (unpack(counts[c][0].as_py()) for c in ("pairs", "totals"))
    second = pairs >> _ID_BITS
    starts = np.flatnonzero(np.diff(second, prepend=-1))
    best = totals == np.repeat(np.maximum.reduceat(totals, starts), np.diff(starts, append=len(pairs)))
    found = []
    for row in range(runs.num_rows):
        own, documents, places, times = (unpack(runs[c][row].as_py()) for c in ("pairs", "documents", "places", "times"))
        at = np.repeat(np.searchsorted(pairs, own), documents)
        sums = np.zeros((2, places.max() + 1), dtype=np.int64)
        np.add.at(sums[0], places, times * best[at])
        np.add.at(sums[1], places, times * totals[at])
        found.append([pack(s) for s in sums])
    highest, summed = zip(*found) if found else ((), ())
    return pa.table([runs["run"], pa.array(highest, pa.binary()), pa.array(summed, pa.binary())],
                    names=["run", "highest", "summed"])


def document_sums(runs: DataFrame) -> DataFrame:
    """(run, highest, summed): packed sums over the pairs of each document of a run, in one row per part.

    ``highest`` counts the occurrences of pairs that no pair with the same
    second id exceeds in the corpus; ``summed`` adds up the corpus-wide counts.
    """
    totals = materialize(pair_totals(runs), "pair-totals")
    most = max((r["count"] for r in runs.groupBy("part").count().collect()), default=0)
    batches = max(_batches(most), 1)
    dealt = runs.select("run", "part", "pairs", "documents", "places", "times",
                        F.pmod(F.xxhash64("run"), F.lit(batches)).cast("int").alias("batch"))
    copies = totals.select("part", "pairs", "totals", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"))
    return dealt.groupBy("part", "batch").cogroup(copies.groupBy("part", "batch")).applyInArrow(
        _contributions, "run bigint, highest binary, summed binary")
