"""Byte-level BPE on padded matrices.

Pieces of like length become the rows of one matrix of token ids.  In each
round every row merges its leftmost pair of least rank; a hash table from
pairs to ranks is read for all rows at once, rows are closed up by one place,
and rows without a mergeable pair leave the matrix.  A piece that is itself in
the vocabulary is one token.  Pieces beyond ``LONG_PIECE`` bytes are merged
alone, taking every merge of a round whose result can't change the next one.

Null and empty texts have no tokens and decode to an empty text.  Repeated rows
give repeated results, and an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuline.llm.tables import load, ready, text_slices
from kabuline.llm.token_chunks import ChunkEncoder

#: The split pattern published with the vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
LONG_PIECE = 256
CACHED_CHARS = 5_000_000
MATRIX_CELLS = 1_000_000
NONE = np.int32(2**31 - 1)


class PairTable:
    """Open-addressed hash table from pairs of ids to the id they merge into."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(4, int(2 * max(1, len(merged))).bit_length() + 1)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, NONE, np.int32)
        keys = self.pack(left, right)
        slots, todo = self.slots(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] < 0]
            self.keys[slots[free]] = keys[free]
            placed = free[self.keys[slots[free]] == keys[free]]
            self.values[slots[placed]] = merged[placed]
            todo = np.setdiff1d(todo, placed)
            slots[todo] = (slots[todo] + 1) & self.mask

    @staticmethod
    def pack(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right.astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, or ``NONE``."""
        keys = self.pack(left, right)
        slots = self.slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], NONE)
        todo = np.flatnonzero((found != keys) & (found >= 0))
        while len(todo):
            slots[todo] = (slots[todo] + 1) & self.mask
            found = self.keys[slots[todo]]
            hit = found == keys[todo]
            out[todo[hit]] = self.values[slots[todo[hit]]]
            todo = todo[~hit & (found >= 0)]
        return out


class ByteBPE:
    """A vocabulary of byte strings with their ranks, which are their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        pairs = []
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left, right, rank))
        columns = np.array(pairs or np.empty((0, 3)), np.int32).reshape(-1, 3).T
        self.pairs = PairTable(*columns)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.encode_texts = ChunkEncoder(self.encode_strings, CACHED_CHARS)

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        with open(path, "rb") as f:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})

    def encode_strings(self, strings: Sequence[str]) -> list[bytes]:
        """The ids of each string as little-endian unsigned 32-bit integers."""
        split = [PIECES.findall(s) for s in strings]
        distinct = list({p for pieces in split for p in pieces})
        ids = dict(zip(distinct, self.encode_pieces([p.encode() for p in distinct])))
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in split]

    def encode_pieces(self, pieces: Sequence[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        buckets = defaultdict(list)
        for i, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[i] = self.merge_long(piece)
            else:
                buckets[(len(piece) + 3) // 4 * 4].append(i)
        for width, rows in buckets.items():
            step = max(1, MATRIX_CELLS // width)
            for start in range(0, len(rows), step):
                part = rows[start:start + step]
                for i, ids in zip(part, self.merge_rows([pieces[i] for i in part], width)):
                    out[i] = ids
        return out

    def merge_rows(self, pieces: Sequence[bytes], width: int) -> list[bytes]:
        """All merges of pieces of at most ``width`` bytes."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = self.byte_ids[raw]
        ranks = self.pairs.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width - 1)
        ranks[np.arange(1, width) >= sizes[:, None]] = NONE
        rows = np.arange(len(pieces))
        out: list[bytes] = [b""] * len(pieces)
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            ended = best == NONE
            if ended.any():
                for row, size, line in zip(rows[ended], sizes[ended], ids[ended].astype("<u4")):
                    out[row] = line[:size].tobytes()
                on = ~ended
                rows, sizes, ids, ranks, at, best = rows[on], sizes[on], ids[on], ranks[on], at[on], best[on]
                if not len(rows):
                    break
            n, width = len(rows), ids.shape[1]
            each = np.arange(n)
            columns = np.arange(width - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            ids[each, at] = best
            sizes = sizes - 1
            columns = np.arange(width - 2)
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), 1)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < sizes - 1)
            ranks[before, at[before] - 1] = self.pairs.rank(ids[before, at[before] - 1], best[before])
            ranks[after, at[after]] = self.pairs.rank(best[after], ids[after, at[after] + 1])
        return out

    def merge_long(self, piece: bytes) -> bytes:
        """All merges of one piece, many in a round: merges of the same least
        rank follow each other from the left until one of them makes a pair of
        a lesser rank."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.pairs.rank(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NONE:
                break
            at = np.flatnonzero(ranks == best)
            run = np.cumsum(np.diff(at, prepend=-2) > 1)
            first = at[np.searchsorted(run, run)]
            at = at[(at - first) % 2 == 0]
            padded = np.append(ids, -1)
            left = np.where(np.diff(at, prepend=-2) == 2, best, padded[at - 1])
            right = padded[at + 2 - (at + 2 > len(ids))]
            merged = np.full(len(at), best, np.int32)
            lesser = np.minimum(np.where(left < 0, NONE, self.pairs.rank(left, merged)),
                                np.where(right < 0, NONE, self.pairs.rank(merged, right))) < best
            if lesser.any():
                at = at[:lesser.argmax() + 1]
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids.astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(2)
def vocabulary(path: str) -> ByteBPE:
    """The vocabulary of a rank file, kept by each Python worker."""
    return ByteBPE.from_file(path)


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, each text's ids as little-endian unsigned 32-bit
    integers.  Every worker must be able to read ``rank_file``."""
    ready(docs)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(rank_file)
        for batch in text_slices(batches, 2_000_000):
            ids = bpe.encode_texts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The rows of ``encode`` with ``decoded``, the bytes that the ids stand for."""
    ready(encoded)
    source = encoded.select("doc_id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(rank_file)
        for batch in text_slices(batches, 4_000_000, "ids"):
            texts = [bpe.decode(x or b"") for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    back = decode(encode(load(spark, tables_dir, "documents"), path), path)
    return back.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
