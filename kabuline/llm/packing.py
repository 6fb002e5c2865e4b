"""Pack tokenised documents into windows of equal size with little padding.

Documents gather in groups of about ``GROUP_WINDOWS`` windows.  A document
longer than a window fills whole windows first.  What is left of it and the
shorter documents are dealt to windows by multiway differencing (Karmarkar and
Karp): the two partial partitions with the largest imbalance are merged again
and again, largest sums of one on the smallest sums of the other, which ends in
windows of nearly equal size.  A group has one window more whenever its tokens exceed the
capacity of the others, so what is cut off a window that is too full always finds
room in another.

Null and empty texts are documents of one closing token.  Repeated rows are
packed each on its own.  An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabuline.llm.byte_bpe import PIECES
from kabuline.llm.tables import load, ready, text_slices
from kabuline.llm.token_chunks import ChunkEncoder

#: The ranks of the vocabulary that ``byte_bpe_50k.json`` holds for another
#: library; both give the same ids, and ranks encode single words faster.
RANK_FILE = "byte_bpe_50k.tiktoken"
WINDOW = 2048
GROUP_WINDOWS = 256
CLOSING_ID = 1


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of document ``doc`` of a group."""

    doc: int
    start: int
    length: int


def differencing(sizes: Sequence[int], windows: int) -> list[list[int]]:
    """Positions of ``sizes`` dealt to at most ``windows`` sets of nearly equal
    sum.  A partial partition lists its sets by falling sum; sets that aren't
    listed are empty."""
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, order, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        long, short = (a, b) if len(a) >= len(b) else (b, a)
        empty = windows - len(long)
        rest = short[empty:]
        merged = long[:len(long) - len(rest)] + short[:empty]
        merged += [(x + y, xs + ys) for (x, xs), (y, ys) in zip(reversed(long), rest)]
        merged.sort(key=lambda s: -s[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], order, merged))
    return [members for _, members in heap[0][2]] if heap else []


def fill(pieces: Sequence[Piece], window: int) -> list[list[Piece]]:
    """Windows of at most ``window`` tokens that hold all pieces: as few as the
    tokens need."""
    count = -(-sum(p.length for p in pieces) // window)
    windows, excess = [], []
    for members in differencing([p.length for p in pieces], count):
        held, room = [], window
        for piece in sorted((pieces[i] for i in members), key=lambda p: p.length):
            kept = min(room, piece.length)
            room -= kept
            if kept:
                held.append(piece._replace(length=kept))
            if kept < piece.length:
                excess.append(Piece(piece.doc, piece.start + kept, piece.length - kept))
        windows.append((room, held))
    windows += [(window, []) for _ in range(count - len(windows))]
    windows.sort(key=lambda w: w[0])
    out = []
    while windows:
        room, held = windows.pop()
        while room and excess:
            piece = excess.pop()
            kept = min(room, piece.length)
            room -= kept
            held.append(piece._replace(length=kept))
            if kept < piece.length:
                excess.append(Piece(piece.doc, piece.start + kept, piece.length - kept))
        out.append(held)
    return out


def pack_group(lengths: Sequence[int], window: int = WINDOW) -> list[list[Piece]]:
    """Windows for documents of these token counts."""
    full, rest = [], []
    for doc, length in enumerate(lengths):
        whole = length // window * window
        full += [[Piece(doc, start, window)] for start in range(0, whole, window)]
        if length > whole:
            rest.append(Piece(doc, whole, length - whole))
    return full + (fill(rest, window) if rest else [])


@lru_cache(2)
def text_encoder(path: str) -> ChunkEncoder:
    """The encoder of a rank file, kept by each Python worker.  A text that
    spells a special token is only text."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encode = tiktoken.Encoding("packing", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return ChunkEncoder(lambda strings: [array("I", encode(s)).tobytes() for s in strings])


OUTPUT = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack(docs: DataFrame, rank_file: str, window: int = WINDOW, closing_id: int = CLOSING_ID,
         id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in
    its sequence, and the checksum of its ids (``with_ids``: also the ids, as
    little-endian unsigned 32-bit integers).  Every worker must be able to
    read ``rank_file``."""
    ready(docs)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(c.split()[0] for c in OUTPUT.split(", ")), *["ids"] * with_ids]
    closing = closing_id.to_bytes(4, "little")

    def packed(doc_ids: list, held: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        rows = []
        windows = pack_group([len(ids) // 4 for ids in held], window)
        for sequence, pieces in enumerate(windows, first):
            offset = 0
            for doc, start, length in pieces:
                ids = held[doc][4 * start:4 * (start + length)]
                rows.append((doc_ids[doc], start, length, crc32(ids), len(held[doc]) // 4, sequence, offset, ids))
                offset += length
        doc_id, *numbers, ids = zip(*rows)
        columns = [pa.array(doc_id), *(pa.array(x, pa.int64()) for x in numbers), *[pa.array(ids, pa.binary())] * with_ids]
        return pa.RecordBatch.from_arrays(columns, names=names), first + len(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(rank_file)
        sequence = TaskContext.get().partitionId() << 36
        doc_ids, held, tokens = [], [], 0
        for batch in text_slices(batches, 4_000_000):
            doc_ids += batch.column("doc_id").to_pylist()
            new = [ids + closing for ids in encoder(batch.column("text"))]
            held += new
            tokens += sum(map(len, new)) // 4
            if tokens >= GROUP_WINDOWS * window:
                out, sequence = packed(doc_ids, held, sequence)
                yield out
                doc_ids, held, tokens = [], [], 0
        if held:
            yield packed(doc_ids, held, sequence)[0]

    return source.mapInArrow(run, f"doc_id {id_type}, {OUTPUT}" + ", ids binary" * with_ids)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return pack(load(spark, tables_dir, "documents"), path)
