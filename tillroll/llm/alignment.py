"""Which tokens of two tokenizers cover the same bytes, and how often each pair does so in a corpus.

Both tokenizers cut the same bytes. Where both end a token, a group of tokens
ends, and the two tokens that end there are linked. The links of all documents
are counted by pair, and every document learns the counts of its own.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import pair_counts
from tillroll.llm.bpe import SPLIT
from tillroll.session import materialize

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Links and documents in a run, about.
RUN_LINKS = 1 << 20
RUN_DOCUMENTS = 1 << 15

_MEASURES = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


class ByteTokenizer:
    """A byte-level BPE read from its JSON file; every string is plain text to it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Bytes that do not print are written as the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        self.tokens = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in model["vocab"].items():
            self.tokens[i] = bytes(map(letters.__getitem__, token))
        made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError(f"the merges of {path} are not in the order of their ids")

    def encoder(self) -> Callable[[str], list[int]]:
        ranks = {token: i for i, token in enumerate(self.tokens) if token}
        encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda text: encode(" " + text)


class PieceTokenizer:
    """A sentencepiece model, which puts a space before the text itself."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.tokens = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
                       else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(len(pieces))]

    def encoder(self) -> Callable[[str], list[int]]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return lambda text: pieces.encode(text, num_threads=1)


class Aligner:
    """Groups and links of the tokens that two tokenizers make of a text."""

    def __init__(self, first: ByteTokenizer | PieceTokenizer, second: ByteTokenizer | PieceTokenizer):
        self.tokens = first.tokens, second.tokens
        self.encode = first.encoder(), second.encoder()
        self.lengths = [np.fromiter(map(len, tokens), np.int64, len(tokens)) for tokens in self.tokens]
        # Every id as text, with the sign that follows it inside and at the end of its half of a group.
        self.written = [b"%d%s" % (i, sign) for tokens, signs in zip(self.tokens, ((b",", b"|"), (b",", b";")))
                        for sign in signs for i in range(len(tokens))]

    def align(self, data: bytes) -> tuple[tuple, np.ndarray]:
        """The measures of a text, as in ``_MEASURES``, and its links as pair numbers.

        A text whose tokens do not give its bytes again, after one space, has none.
        """
        nothing = (0, 0, 0, 0, ""), np.zeros(0, dtype=np.int64)
        if not data:
            return nothing
        text, whole = data.decode(errors="replace"), b" " + data
        found = [encode(text) for encode in self.encode]
        if any(b"".join(map(tokens.__getitem__, ids)) != whole for tokens, ids in zip(self.tokens, found)):
            return nothing
        a, b = (np.array(ids, dtype=np.int64) for ids in found)
        ends_a, ends_b = (lengths[ids].cumsum() for lengths, ids in zip(self.lengths, (a, b)))
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)

        # A group's first tokens are written before its second ones.
        earlier_b = np.concatenate(([0], last_b[:-1] + 1))
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        code_a, code_b = a.copy(), b + 2 * len(self.tokens[0])
        code_a[last_a] += len(self.tokens[0])
        code_b[last_b] += len(self.tokens[1])
        codes[np.arange(len(a)) + np.repeat(earlier_b, np.diff(last_a, prepend=-1))] = code_a
        codes[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = code_b
        written = b"".join(map(self.written.__getitem__, codes.tolist()))[:-1]
        return ((len(a), len(b), len(common), len(common), hashlib.sha256(written).hexdigest()),
                pair_counts.pair_numbers(a[last_a], b[last_b]))


def _aligned(documents: DataFrame, first: ByteTokenizer | PieceTokenizer, second: ByteTokenizer | PieceTokenizer) -> DataFrame:
    """One row per document, with run and place, and the rows of the runs, with run and part; the rest is null."""
    measured = [("n_a", "bigint"), ("n_b", "bigint"), ("n_groups", "bigint"), ("n_links", "bigint"), ("groups_sha256", "string")]
    ids = documents.select("doc_id").schema[0].dataType.simpleString()
    schema = f"run bigint, place int, doc_id {ids}, " + ", ".join(f"{n} {t}" for n, t in measured) + (
        ", part int, pairs binary, totals binary, documents binary, places binary, times binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first, second)
        number = TaskContext.get().partitionId() << 32
        rows, links = [], []

        def table(columns: dict[str, list], kinds: dict[str, pa.DataType], size: int) -> pa.RecordBatch:
            names = ["run", "place", "doc_id", *_MEASURES, *pair_counts.RUN_COLUMNS]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns.get(n, [None] * size), kinds[n]) for n in names], names=names)

        def flush(kinds: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
            columns = dict(zip(["doc_id", *_MEASURES], zip(*rows)))
            yield table({"run": [number] * len(rows), "place": range(len(rows)), **columns}, kinds, len(rows))
            places = np.repeat(np.arange(len(links)), [len(x) for x in links])
            for part in pair_counts.sorted_run(np.concatenate(links), places):
                yield table({"run": [number], **{c: [v] for c, v in zip(pair_counts.RUN_COLUMNS, part)}}, kinds, 1)

        held, kinds = 0, {}
        for batch in batches:
            kinds = kinds or {"run": pa.int64(), "place": pa.int32(), "doc_id": batch.schema.field("doc_id").type,
                              **dict.fromkeys(_MEASURES, pa.int64()), "groups_sha256": pa.string(), **pair_counts.RUN_COLUMNS}
            for doc_id, data in zip(batch.column("doc_id"), batch.column("data")):
                measures, own = aligner.align(data.as_py() or b"")
                rows.append((doc_id.as_py(), *measures))
                links.append(own)
                held += len(own)
                if held >= RUN_LINKS or len(rows) >= RUN_DOCUMENTS:
                    yield from flush(kinds)
                    number, held = number + 1, 0
                    rows.clear()
                    links.clear()
        if rows:
            yield from flush(kinds)

    return documents.select("doc_id", F.col("text").cast("binary").alias("data")).mapInArrow(run, schema)


def _with_sums(rows: pa.Table, sums: pa.Table) -> pa.Table:
    """The documents of a run with n_best and count_sum."""
    places = np.asarray(rows["place"])
    found = np.zeros((2, places.max() + 1 if len(places) else 0), dtype=np.int64)
    for total, column in zip(found, ("highest", "summed")):
        for packed in sums[column].to_pylist():
            own = pair_counts.unpack(packed)
            total[:len(own)] += own
    return pa.table([rows["doc_id"], *(rows[c] for c in _MEASURES[:-1]), pa.array(found[0][places]), pa.array(found[1][places]),
                     rows["groups_sha256"]], names=["doc_id", *_MEASURES[:-1], "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(documents: DataFrame, first: ByteTokenizer | PieceTokenizer,
                     second: ByteTokenizer | PieceTokenizer) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its tokens, groups and links, and how common these are.

    n_a and n_b count the tokens, n_groups the groups and n_links the links.
    n_best counts the links whose pair no other pair of the same second token
    exceeds in the corpus, count_sum adds up the corpus-wide counts of the
    links' pairs. groups_sha256 is the digest of the token ids, grouped. A text
    that is null or empty, or that a tokenizer alters, has zeros and an empty
    digest. Rows keep apart even if they share an id or lack one.
    """
    rows = materialize(_aligned(documents, first, second), "aligned")
    runs = rows.where("part is not null").select("run", *pair_counts.RUN_COLUMNS)
    sums = pair_counts.document_sums(runs)
    ids = documents.select("doc_id").schema[0].dataType.simpleString()
    return rows.where("part is null").select("run", "place", "doc_id", *_MEASURES).groupBy("run").cogroup(
        sums.groupBy("run")).applyInArrow(
        _with_sums, f"doc_id {ids}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                    "count_sum bigint, groups_sha256 string")


def run_tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document of ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            ByteTokenizer(os.path.join(folder, BYTE_FILE)), PieceTokenizer(os.path.join(folder, PIECE_FILE)))
