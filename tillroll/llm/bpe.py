"""Byte-level BPE: encode and decode whole texts by a file of token ranks.

The split pattern cuts a text into pieces, and distinct pieces are encoded
together: pieces of similar length form a matrix with one row each. In every
round each row merges its leftmost pair of least rank, found through a hash
table of pairs, and closes the gap; finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import map_texts

#: The pattern that the rank file was made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces with more bytes than this are encoded one by one.
WIDEST_ROW = 256
#: Encoded pieces that a task remembers; it then starts anew.
REMEMBERED = 400_000

_NONE = np.int64(1 << 40)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in order of rank; the rank is the token's id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class PairRanks:
    """Hash table from a pair of token ids to the rank of their concatenation."""

    def __init__(self, tokens: list[bytes], bits: int = 20):
        ids = {token: i for i, token in enumerate(tokens) if token}
        found = {}
        for token, rank in ids.items():
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    found[(left << 20) | right] = rank
        while len(found) * 2 > 1 << bits:
            bits += 1
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << bits, _NONE, dtype=np.int64)
        keys = np.fromiter(found, np.int64, len(found))
        ranks = np.fromiter(found.values(), np.int64, len(found))
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            left = self.keys[slots] != keys
            placed = ~left
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[left], ranks[left], (slots[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _SPREAD) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; a very large number for pairs that do not merge."""
        keys = np.where((left < 0) | (right < 0), -2, (left << 20) | right)
        slots = self._slot(keys)
        there = self.keys[slots]
        ranks = np.where(there == keys, self.ranks[slots], _NONE)
        # Go on only where another pair took the place.
        left_over = np.flatnonzero((there != keys) & (there >= 0) & (keys >= 0))
        while len(left_over):
            slots[left_over] = (slots[left_over] + 1) & self.mask
            there = self.keys[slots[left_over]]
            hit = there == keys[left_over]
            ranks[left_over[hit]] = self.ranks[slots[left_over[hit]]]
            left_over = left_over[~hit & (there >= 0)]
        return ranks


def encode_matrix(rows: np.ndarray, ranks: np.ndarray, pairs: PairRanks) -> list[list[int]]:
    """Token ids of each row of byte tokens; rows are filled up with -1.

    ``ranks`` holds the rank of every pair of neighbours.
    """
    done: list[list[int]] = [[]] * len(rows)
    number = np.arange(len(rows))
    while len(rows):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), dtype=np.int64)
        least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
        merges = least < _NONE
        ended = ~merges
        lengths = (rows[ended] >= 0).sum(axis=1).tolist()
        for i, ids, n in zip(number[ended].tolist(), rows[ended].tolist(), lengths):
            done[i] = ids[:n]
        rows, ranks, number, at, least = rows[merges], ranks[merges], number[merges], at[merges], least[merges]
        if not len(rows):
            break
        each, columns = np.arange(len(rows)), np.arange(rows.shape[1] - 1)
        rows[each, at] = least
        rows = np.take_along_axis(rows, columns + (columns > at[:, None]), axis=1)
        columns = columns[:-1]
        ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
        some, place = np.concatenate([each, each]), np.concatenate([at - 1, at])
        inside = (place >= 0) & (place < ranks.shape[1])
        some, place = some[inside], place[inside]
        ranks[some, place] = pairs.find(rows[some, place], rows[some, place + 1])
    return done


def encode_long(ids: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """Token ids of one long piece.

    All separate occurrences of the least pair merge at once where no pair
    that arises has a lower rank, which gives what one merge at a time gives.
    """
    ranks = pairs.find(ids[:-1], ids[1:])
    while len(ranks) and (least := ranks.min()) < _NONE:
        hits = np.flatnonzero(ranks == least)
        runs = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
        within = np.arange(len(hits)) - np.repeat(runs, np.diff(runs, append=len(hits)))
        for some in (hits[within % 2 == 0], hits[:1]):
            merged = ids.copy()
            merged[some] = least
            merged = np.delete(merged, some + 1)
            after = pairs.find(merged[:-1], merged[1:])
            if not len(after) or after.min() >= least:
                break
        ids, ranks = merged, after
    return ids


class Codec:
    """Encodes texts and decodes ids by a list of tokens."""

    def __init__(self, tokens: list[bytes], pairs: PairRanks, split: str = SPLIT):
        self.tokens, self.pairs = tokens, pairs
        self.ids = {token: i for i, token in enumerate(tokens) if token}
        self.bytes = np.array([self.ids.get(bytes([b]), -1) for b in range(256)], dtype=np.int64)
        left, right = np.repeat(self.bytes, 257), np.tile(np.append(self.bytes, -1), 256)
        #: Ranks of all pairs of single bytes; the last column is for the end of a piece.
        self.byte_pairs = pairs.find(left, right)
        self.split = regex.compile(split)
        self.known: dict[str, list[int]] = {}

    def encode_pieces(self, pieces: Iterable[bytes]) -> list[list[int]]:
        """Token ids of each piece. A piece that is a token is that token."""
        pieces = list(pieces)
        found: list[list[int]] = [[]] * len(pieces)
        by_length: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (whole := self.ids.get(piece)) is not None:
                found[i] = [whole]
            elif len(piece) > WIDEST_ROW:
                found[i] = encode_long(self.bytes[np.frombuffer(piece, np.uint8)], self.pairs).tolist()
            else:
                by_length.setdefault(-(-len(piece) // 4) * 4, []).append(i)
        for width, chosen in by_length.items():
            filled = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in chosen), np.uint8)
            lengths = np.array([len(pieces[i]) for i in chosen])
            used, filled = np.arange(width) < lengths[:, None], filled.reshape(-1, width).astype(np.int64)
            ranks = self.byte_pairs[filled[:, :-1] * 257 + np.where(used[:, 1:], filled[:, 1:], 256)]
            ranks[~used[:, :-1]] = _NONE
            for i, ids in zip(chosen, encode_matrix(np.where(used, self.bytes[filled], -1), ranks, self.pairs)):
                found[i] = ids
        return found

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, without special tokens."""
        split = [self.split.findall(text) for text in texts]
        new = {piece for pieces in split for piece in pieces if piece not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = {piece for pieces in split for piece in pieces}
        self.known.update(zip(new, self.encode_pieces(piece.encode() for piece in new)))
        return [list(chain.from_iterable(map(self.known.__getitem__, pieces))) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def tokenizer_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(documents: DataFrame, ranks: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 ids: str | None = None) -> DataFrame:
    """``keep`` columns and the digests of each text's token ids and of the text decoded from them.

    With ``ids``, a column of that name holds the token ids as text, joined by
    spaces. A null text is encoded like an empty one: no tokens.
    """
    tokens = read_ranks(ranks)
    pairs = PairRanks(tokens)

    def prepare():
        codec = Codec(tokens, pairs)
        names = [str(i) for i in range(len(tokens))]

        def digests(texts: list[bytes]) -> list[tuple]:
            found = []
            for encoded in codec.encode([data.decode() for data in texts]):
                joined = " ".join(map(names.__getitem__, encoded))
                row = (len(encoded), hashlib.sha256(joined.encode()).hexdigest(),
                       hashlib.sha256(codec.decode(encoded)).hexdigest())
                found.append((*row, joined) if ids else row)
            return found
        return digests

    columns = [("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    return map_texts(documents, text, prepare, columns + [(ids, "string")] * bool(ids), keep=keep)


def tokenize_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """The token ids of every row of ``documents``, with its id and source."""
    encoded = encode_texts(documents, ranks, keep=("doc_id", "source"), ids="token_ids")
    return encoded.withColumn("token_ids", F.when(F.col("n_tokens") > 0, F.split("token_ids", " ").cast("array<int>"))
                              .otherwise(F.array().cast("array<int>")))


def run_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document of ``documents``."""
    return encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path())
