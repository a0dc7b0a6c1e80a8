"""Passages that occur in more than one place of a corpus, found without comparing texts in pairs.

A text is a sequence of units (bytes or words). Every window of ``span`` units
chooses the gram of least hash inside it as its anchor, so equal windows have
equal anchors. Grams that anchor windows in one place only are put aside. For
the others, the windows of one anchor make a piece of text of a few hundred
units. Equal pieces are counted, not compared. Different pieces can share a
window only if they also share half of what the window has beside the anchor,
on its left or on its right; the caller's matcher gets groups that do.

Texts with the same units are handled as one text with several copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import map_texts
from tillroll.session import materialize

#: Different pieces that a matcher gets at once, at most; of larger groups, windows are counted one by one.
MAX_PIECES = 64

#: Bits that hold a place in a text, beside the upper bits of a hash.
_PLACE = np.uint64((1 << 31) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Factors of 3 modulo 4, so that repeated patterns do not cancel out.
_LEVELS = np.random.default_rng(5).integers(0, 1 << 63, 64, dtype=np.uint64) | np.uint64(3)


@dataclass(frozen=True)
class Unit:
    """How texts are cut into units and joined again.

    ``split`` gives a text's units as a sequence, ``join`` the text of some of
    them, ``codes`` one 64-bit number for each; ``glue`` joins such texts.
    Windows have ``span`` units, anchors ``gram``.
    """

    split: Callable[[bytes], object]
    join: Callable[[object], bytes]
    codes: Callable[[object], np.ndarray]
    glue: bytes
    span: int
    gram: int


def rolling(codes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` codes.

    Runs are built by doubling; every step has a factor of its own.
    """
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    whole, covered = np.full(n, seed, dtype=np.uint64), 0
    power, width = codes, 1
    left = size
    while left:
        if left & 1:
            whole = _mix(whole, power[covered:covered + n])
            covered += width
        left >>= 1
        if left:
            power = power[:-width] * _LEVELS[width.bit_length()] + power[width:]
            width *= 2
    return whole


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    found = a * _STEP
    found ^= found >> np.uint64(32)
    found += b
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(29)
    return found


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchored_runs(codes: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...]:
    """(first window, number of windows, anchor hash, anchor place) of the runs of windows with one anchor.

    The anchor is the leftmost gram whose hash has the least upper bits.
    """
    if len(codes) < unit.span:
        return (np.zeros(0, dtype=np.int64),) * 4
    hashes = rolling(codes, unit.gram)
    ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    places = (sliding_min(ranked, unit.span - unit.gram + 1) & _PLACE).astype(np.int64)
    starts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    return starts, np.diff(starts, append=len(places)), hashes[places[starts]].view(np.int64), places[starts]


def side_hashes(codes: np.ndarray, places: np.ndarray, starts: np.ndarray, windows: np.ndarray,
                unit: Unit) -> list[np.ndarray]:
    """Hashes of the anchors at ``places`` with the units on their left, and with those on their right.

    They never reach beyond the piece, so equal pieces have equal hashes.
    """
    half = (unit.span - unit.gram) // 2
    hashes = rolling(codes, unit.gram + half, 3).view(np.int64)
    last = starts + windows - 1 + unit.span - unit.gram - half
    return [hashes[np.maximum(places - half, starts)], hashes[np.minimum(places, last)]]


def outline(documents: DataFrame, unit: Unit) -> DataFrame:
    """Per row of ``documents``: doc_id, text_hash, units, digest of the joined units, and anchors of
    its runs of windows: once, or twice if it has more than one such run."""
    def prepare():
        def measure(texts: list[bytes]) -> list[tuple]:
            found = []
            for data in texts:
                units = unit.split(data)
                anchors, times = np.unique(anchored_runs(unit.codes(units), unit)[2], return_counts=True)
                found.append((len(units), hashlib.sha256(unit.join(units)).hexdigest(),
                              np.concatenate((anchors, anchors[times > 1]))))
            return found
        return measure

    return map_texts(documents, "text", prepare, [
        ("units", "bigint"), ("digest", "string"), ("anchors", "array<bigint>")], keep=("doc_id", "text_hash"))


def distinct_texts(outlines: DataFrame) -> DataFrame:
    """One row per different text: number, digest, least doc_id and its text_hash, copies, units and anchors."""
    least = F.min(F.struct("doc_id", "text_hash"))
    return materialize(outlines.groupBy("digest").agg(
        least["doc_id"].alias("least_id"), least["text_hash"].alias("least_hash"), F.count("*").alias("copies"), F.first("units").alias("units"),
        F.first("anchors").alias("anchors")).withColumn("number", F.monotonically_increasing_id()), "texts")


def candidate_texts(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts with anchors that occur elsewhere: number, least_id, text, and a job for ``wanted_runs``."""
    grams = texts.select("number", F.explode("anchors").alias("anchor"))
    repeated = grams.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor")
    wanted = grams.join(repeated, "anchor").groupBy("number").agg(F.collect_set("anchor").alias("wanted"))
    chosen = materialize(texts.select("number", "digest", "least_id", "least_hash").join(wanted, "number"), "wanted")
    # By text too, since many rows may share an id or lack one.
    return documents.join(chosen, (F.col("doc_id") == F.col("least_id")) & F.col("text_hash").eqNullSafe(F.col("least_hash"))).select(
        "number", "least_id", "text", F.concat(
            F.col("digest").cast("binary"), F.array_join("wanted", ",").cast("binary"), F.lit(b"\n"),
            F.col("text").cast("binary")).alias("job"))


def wanted_runs(job: bytes, unit: Unit) -> tuple | None:
    """(units, codes, first windows, numbers of windows, anchors, their places) of the runs whose anchor a job names."""
    head, _, data = job.partition(b"\n")
    units = unit.split(data)
    if hashlib.sha256(unit.join(units)).hexdigest().encode() != head[:64]:
        return None  # another text under the same id
    codes = unit.codes(units)
    runs = anchored_runs(codes, unit)
    some = np.isin(runs[2], np.array(head[64:].split(b","), dtype=np.int64))
    return (units, codes, *(part[some] for part in runs)) if some.any() else None


def candidate_pieces(documents: DataFrame, texts: DataFrame, unit: Unit) -> DataFrame:
    """Per text with anchors that occur elsewhere: number, least_id, text, and its pieces with those anchors.

    The pieces come as arrays of one length: first window, number of windows,
    text, anchor, and the hashes of the anchor with either side.
    """
    def prepare():
        def cut(jobs: list[bytes]) -> list[tuple]:
            found = []
            for job in jobs:
                if (runs := wanted_runs(job, unit)) is None:
                    found.append(([],) * 6)
                    continue
                units, codes, starts, windows, anchors, places = runs
                found.append((starts, windows, [unit.join(units[a:a + n - 1 + unit.span])
                                                for a, n in zip(starts.tolist(), windows.tolist())], anchors,
                              *side_hashes(codes, places, starts, windows, unit)))
            return found
        return cut

    return materialize(map_texts(candidate_texts(documents, texts), "job", prepare, [
        ("starts", "array<bigint>"), ("sizes", "array<bigint>"), ("pieces", "array<binary>"), ("anchors", "array<bigint>"),
        ("lefts", "array<bigint>"), ("rights", "array<bigint>")],
        keep=("number", "least_id", "text")).where(F.size("starts") > 0).dropDuplicates(["number"]), "pieces")


Match = Callable[[list[bytes], list[int]], list[list[int]]]


def earlier_windows(pieces: DataFrame, unit: Unit, match: Match) -> DataFrame:
    """(number, range): the windows of each text that a text with a smaller least_id has too.

    A range is ``first:count``, or single windows joined by commas. ``match`` gets different pieces that share a side, with
    their least ids, and returns for each piece the windows that repeat one of
    another piece in that sense.
    """
    placed = pieces.select("number", "least_id", F.inline(F.arrays_zip(
        "starts", "sizes", "pieces", "anchors", "lefts", "rights"))).toDF(
        "number", "least_id", "start", "size", "piece", "anchor", "left", "right").withColumn("piece_hash", F.xxhash64("piece", "anchor"))
    different = materialize(placed.groupBy("anchor", "piece_hash", "piece").agg(
        F.min("least_id").alias("least_id"), F.first("left").alias("left"), F.first("right").alias("right")), "pieces")
    sides = different.select("anchor", "piece_hash", "piece", "least_id", F.explode(
        F.array_distinct(F.array("left", "right"))).alias("side"))
    many = sides.groupBy("side").agg(F.count("*").alias("kinds"))
    sized = sides.join(many.where("kinds > 1"), "side")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        found = match(rows["piece"].to_pylist(), rows["least_id"].to_pylist())
        yield pa.RecordBatch.from_arrays(
            [*(rows[c].combine_chunks() for c in ("anchor", "piece_hash")), pa.array(found, pa.list_(pa.int64()))],
            names=["anchor", "piece_hash", "windows"])

    schema = "anchor bigint, piece_hash bigint, windows array<bigint>"
    matched = sized.where(F.col("kinds") <= MAX_PIECES).select("side", "anchor", "piece_hash", "piece", "least_id").groupBy(
        "side").applyInArrow(compare, schema)
    counted = _count_windows(sized.where(F.col("kinds") > MAX_PIECES).drop("side", "kinds").distinct(), unit)
    results = materialize(matched.union(counted).where(F.size("windows") > 0), "windows")
    # A piece that occurs again is repeated as a whole, but for its place in the text of least id.
    whole = F.col("least_id") > F.col("first_id")
    single = F.array_join(F.transform("windows", lambda w: w + F.col("start")), ",")
    return (placed.join(different.select("anchor", "piece_hash", F.col("least_id").alias("first_id")),
                        ["anchor", "piece_hash"])
            .join(results, ["anchor", "piece_hash"], "left")
            .select("number", F.when(whole, F.concat_ws(":", "start", "size")).otherwise(single).alias("range"))
            .where("range is not null"))


def _count_windows(pieces: DataFrame, unit: Unit) -> DataFrame:
    """The windows of ``pieces`` that earlier texts have, by counting every window of those in large groups."""
    def prepare():
        def hashes(texts: list[bytes]) -> list[tuple]:
            codes = [unit.codes(unit.split(data)) for data in texts]
            return [(rolling(c, unit.span, 1).view(np.int64), rolling(c, unit.span, 2).view(np.int64)) for c in codes]
        return hashes

    windows = map_texts(pieces, "piece", prepare, [("one", "array<bigint>"), ("two", "array<bigint>")],
                        keep=("anchor", "piece_hash", "least_id")).select(
        "anchor", "piece_hash", "least_id", F.posexplode(F.arrays_zip("one", "two")).alias("at", "window"))
    totals = windows.groupBy("window").agg(F.min("least_id").alias("first_id"))
    return windows.join(totals, "window").where("first_id < least_id").groupBy("anchor", "piece_hash").agg(
        F.collect_list(F.col("at").cast("bigint")).alias("windows"))


def covered(starts: np.ndarray, span: int, units: int) -> np.ndarray:
    """Which of ``units`` lie in a window of ``span`` at one of ``starts``."""
    change = np.zeros(units + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + span, -1)
    return change[:-1].cumsum() > 0


#: From ``documents`` and their ``distinct_texts``: texts as (number, text), and their repeated windows as (number, range).
Find = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def remove_repeats(documents: DataFrame, unit: Unit, find: Find, count_copies: bool) -> DataFrame:
    """Per row of ``documents``: doc_id, units, n_removed, n_spans and kept_sha256, the digest of what is left.

    Null texts are empty. Texts shorter than ``unit.span`` keep every unit.
    Rows without an id come after all others. With ``count_copies`` equal texts
    all go; otherwise the one of least id is judged against other texts, and
    its copies go whole.
    """
    documents = documents.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "text",
                                 F.xxhash64("text").alias("text_hash"))
    outlines = materialize(outline(documents, unit), "outlines")
    texts = distinct_texts(outlines)
    repeating, found = find(documents, texts)

    jobs = repeating.join(found.groupBy("number").agg(
        F.array_join(F.collect_list("range"), ",").alias("ranges")), "number").select(
        "number", F.concat(F.col("ranges").cast("binary"), F.lit(b"\n"), F.col("text").cast("binary")).alias("job"))
    span = unit.span

    def prepare():
        def cut(jobs_: list[bytes]) -> list[tuple]:
            made = []
            for job in jobs_:
                head, _, data = job.partition(b"\n")
                units = unit.split(data)
                starts = [np.arange(int(p[0]), int(p[0]) + int(p[-1])) if len(p) > 1 else np.array([int(p[0])])
                          for p in (part.split(b":") for part in head.split(b","))]
                gone = covered(np.concatenate(starts), span, len(units))
                edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
                rest = unit.glue.join(unit.join(units[a:b]) for a, b in edges.reshape(-1, 2))
                spans = int((np.diff(np.concatenate(([False], gone)).astype(np.int8)) == 1).sum())
                made.append((int(gone.sum()), spans, hashlib.sha256(rest).hexdigest()))
            return made
        return cut

    cut = map_texts(jobs, "job", prepare, [("n_removed", "bigint"), ("n_spans", "bigint"), ("kept_sha256", "string")],
                    keep=("number",))
    judged = texts.select("number", "digest", "least_id", "copies").join(cut, "number", "left").drop("number")
    goes = (F.col("copies") > 1) if count_copies else (F.col("doc_id") > F.col("least_id"))
    goes = goes & (F.col("units") >= span)
    nothing = hashlib.sha256(b"").hexdigest()
    return outlines.select("doc_id", "units", "digest").join(judged, "digest").select(
        F.expr(f"nullif(doc_id, {(1 << 63) - 1})").alias("doc_id"), "units",
        F.when(goes, F.col("units")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(goes, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("bigint").alias("n_spans"),
        F.when(goes, F.lit(nothing)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"))
