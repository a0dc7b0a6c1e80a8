"""Document fingerprints: all shingle hashes below a fixed share of the hash range.

Because every document keeps the same share of its shingles, the sketches of a
page and of a book can be compared: the share of the page's hashes that the
book has too estimates how much of the page is in it. The sketch of several
texts together is the union of their sketches. Everything here is built from
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import fresh_name

SHINGLE_WORDS = 5
#: One of so many shingles is kept.
ONE_IN = 4
#: Upper bits of a shingle's hash that a sketch holds.
BITS = 32

#: Documents in a range of neighbours, about, and how many ranges there are at most.
RANGE_ROWS = 2_000
MAX_RANGES = 1 << 17


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sketch(text: Column, size: int = SHINGLE_WORDS, one_in: int = ONE_IN) -> Column:
    """The sorted sketch of a text: the hashes of its shingles below a fixed bound.

    Shingles are runs of ``size`` words, with those cut short by either end of
    the text, so that a text of one word has some too. If no hash is below the
    bound, the least one is kept. Null texts and texts without words have an
    empty sketch.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    margin = F.array_repeat(F.lit(0).cast("bigint"), size - 1)
    codes = F.concat(margin, F.transform(words, lambda word: F.xxhash64(word)), margin)
    shingles = lambda code: F.when(F.size(code) > 2 * (size - 1), F.size(code) - (size - 1)).otherwise(0)
    hashes = _bound(codes, lambda code: F.transform(F.slice(code, F.lit(1), shingles(code)), lambda _, i: F.shiftrightunsigned(
        F.xxhash64(*(F.get(code, i + k) for k in range(size))), 64 - BITS)))
    low = (1 << BITS) // one_in
    kept = _bound(hashes, lambda h: F.concat(F.filter(h, lambda x: x < low), F.array(F.array_min(h))))
    return F.sort_array(F.array_distinct(F.array_compact(kept)))


def merged(one: Column, other: Column, one_in: int = ONE_IN) -> Column:
    """The sketch of two texts together, from theirs."""
    low = (1 << BITS) // one_in
    return _bound(F.sort_array(F.array_union(one, other)), lambda both: F.when(
        F.get(both, F.lit(0)) < low, F.filter(both, lambda x: x < low)).otherwise(F.slice(both, 1, 1)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has, from their sketches.

    An empty sketch is contained in an empty one only.
    """
    return F.when(F.size(part) == 0, (F.size(whole) == 0).cast("double")).otherwise(
        F.size(F.array_intersect(part, whole)) / F.size(part))


def written(values: Column) -> Column:
    """A sketch as text: eight hex digits for each hash."""
    return F.lower(F.array_join(F.transform(values, lambda x: F.lpad(F.hex(x), BITS // 4, "0")), ""))


def _place(documents: DataFrame) -> Column:
    """A number that orders documents by id, those without one below all others by their text."""
    unnamed = -F.lit(1 << 62) - F.shiftrightunsigned(F.xxhash64("text"), 2)
    return F.coalesce(F.col("doc_id"), unnamed)


def _range_of(place: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are below ``place``, by binary search."""
    if not bounds:
        return F.lit(0)
    table = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(table, at + step - 1) < place, F.lit(False)), at + step).otherwise(at))


def with_next_document(documents: DataFrame, carried: list[str]) -> DataFrame:
    """Every row with ``next``, a struct of the ``carried`` columns of the document of next lower id.

    ``documents`` has doc_id and text. The last document is followed by the
    first one. Documents without an id come last; those that share one are
    ordered by text.

    Documents are dealt into ranges of ids, each starting right after an id
    that some document has. That document goes into both ranges, so one
    shuffle brings all neighbours together.
    """
    place = _place(documents)
    # Two scans, so that the texts are read only where ids are missing.
    ids = documents.where("doc_id is not null").select(F.col("doc_id").alias("place")).union(
        documents.where("doc_id is null").select(place.alias("place")))
    rows, top = ids.agg(F.count("*"), F.max("place")).first()
    share = max(RANGE_ROWS, -(-rows // MAX_RANGES))
    bounds = sorted(r[0] for r in ids.where(F.pmod(F.xxhash64("place"), F.lit(share)) == 0).distinct().collect())

    at, part, guest, spot = (fresh_name(documents, name) for name in ("place", "part", "guest", "spot"))
    own = _range_of(F.col(at), bounds)
    placed = documents.withColumn(at, place).withColumn(part, own)
    edge = F.get(F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>"), F.col(part)) if bounds else F.lit(None)
    spots = F.array_compact(F.array(
        F.struct(F.col(part).alias("part"), F.lit(False).alias("guest")),
        F.when(F.col(at) == edge, F.struct((F.col(part) + 1).alias("part"), F.lit(True).alias("guest"))),
        F.when(F.col(at) == top, F.struct(F.lit(0).alias("part"), F.lit(True).alias("guest")))))
    dealt = placed.withColumn(spot, F.explode(spots)).withColumn(part, F.col(f"{spot}.part")).withColumn(
        guest, F.col(f"{spot}.guest"))
    order = Window.partitionBy(part).orderBy(guest, F.desc(at), "text")
    return (dealt.withColumn("next", F.lead(F.struct(*carried)).over(order)).where(~F.col(guest))
            .select(*documents.columns, "next"))


def run_document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document of ``documents`` and of an edited copy, and how alike they are.

    In the edited copy the last third of the text gives way to the beginning of
    the next document. Null texts are empty.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_document(documents.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = pairs.select(
        "doc_id", n_chars.cast("bigint").alias("n_chars"), "sketch", F.col("next.sketch").alias("next_sketch"),
        F.concat(F.substr("text", F.lit(1), n_chars - third), F.substr("next.text", F.lit(1), third)).alias("edited"))
    sketched = edited.select("*", F.sha2("edited", 256).alias("edited_sha256"), sketch(F.col("edited")).alias("edited_sketch"))
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("sketch")).alias("fingerprint"),
        written(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
