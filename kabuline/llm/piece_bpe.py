"""SentencePiece BPE by a table of each prefix's last token.

BPE ends every prefix of a text in exactly one token, whatever follows.  An
automaton finds all pieces that end at a character; the last token is the one
that also keeps apart from the last token of the text before it, and that test
depends on the two tokens alone.  The ids are then read off backwards, so the
work grows with the length of a text and not with its merges.

Spaces become the mark ``▁``, with one more before the text.  Characters
without a piece become the ids of their bytes.  Pieces made only of marks may
share one score, the lowest; such runs merge from the left at the very end.

Null and empty texts have no pieces and decode to an empty text.  Repeated rows
give repeated results, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import inf
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from kabuline.llm.tables import load, ready, text_slices

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: A word with the marks before it; no piece goes on past its end.
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
CACHED_WORD = 48
CACHED_WORDS = 300_000
CACHED_PAIRS = 2_000_000
NONE = -1


class Piece(NamedTuple):
    text: str
    score: float


class Words(dict):
    """The ids of each word, kept if the word is short."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(word), np.int32).tobytes()
        if len(word) <= CACHED_WORD:
            self[word] = ids
        return ids


class PieceBPE:
    """``pieces`` by id, ``bytes_at`` with the ids of the 256 bytes, and what
    other ids stand for in a decoded text."""

    def __init__(self, pieces: dict[int, Piece], bytes_at: Sequence[int], end: int, others: dict[int, str] | None = None):
        self.bytes_at, self.end, self.size = list(bytes_at), end, 1 + max([*pieces, *bytes_at, end, *(others or ())])
        at = {p.text: i for i, p in pieces.items()}
        order = sorted((i for i, p in pieces.items() if len(p.text) > 1), key=lambda i: -pieces[i].score)
        tied = {pieces[a].score for a, b in zip(order, order[1:]) if pieces[a].score == pieces[b].score}
        late = [i for i in order if pieces[i].score in tied]
        if late != order[len(order) - len(late):] or len(tied) > 1 or any(pieces[i].text.strip(MARK) for i in late):
            raise ValueError("only runs of spaces at the end of the ranking may share a score")
        if any(MARK in p.text.lstrip(MARK) or late and p.text.startswith(2 * MARK) and i not in late for i, p in pieces.items()):
            raise ValueError("a piece goes on past the end of a word")
        self.mark = at.get(MARK, NONE)
        self.runs = {1: self.mark} | {len(pieces[i].text): i for i in late}

        #: When a piece is merged; characters are there from the start.
        self.rank = [NONE] * self.size
        self.left, self.right, self.merged, self.kept = {}, {}, {}, {}
        order = order[:len(order) - len(late)]
        for rank, i in enumerate(order):
            self.rank[i] = rank
        for i in order:
            text = pieces[i].text
            for cut in range(1, len(text)):
                a, b = at.get(text[:cut]), at.get(text[cut:])
                if a is not None and b is not None:
                    self.merged[a * self.size + b] = i
        self.found = ahocorasick.Automaton()
        for i, p in pieces.items():
            if len(p.text) == 1:
                self.found.add_word(p.text, (i, 1))
        for i in order:
            text = pieces[i].text
            for cut in range(1, len(text)):
                a, b = at.get(text[:cut]), at.get(text[cut:])
                if a is not None and b is not None and self._made(a) and self._made(b) and self._apart(a, b, i):
                    self.left[i], self.right[i] = a, b
                    self.found.add_word(text, (i, len(text)))
                    break
        self.found.make_automaton()
        self.sizes = {i: len(p.text) for i, p in pieces.items()}
        self.words = Words(self.encode_word)

        self.texts = [b""] * self.size
        for i, text in [*((i, p.text.replace(MARK, " ")) for i, p in pieces.items()), *(others or {}).items()]:
            self.texts[i] = text.encode()
        for byte, i in enumerate(self.bytes_at):
            self.texts[i] = bytes([byte])
        self.silent = {i for i, text in enumerate(self.texts) if not text}

    @classmethod
    def from_file(cls, path: str) -> PieceBPE:
        """The vocabulary of a BPE model that changes nothing in a text but its spaces."""
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        kind, rules, trainer = model.SentencePiece.Type, model.normalizer_spec, model.trainer_spec
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or not rules.escape_whitespaces or trainer.treat_whitespace_as_suffix):
            raise ValueError(f"{path} isn't a BPE model with byte fallback that keeps texts as they are")
        at = {k: [i for i, p in enumerate(model.pieces) if p.type == k] for k in kind.values()}
        if at[kind.Value("USER_DEFINED")] or at[kind.Value("UNUSED")]:
            raise ValueError(f"{path} has pieces set by hand")
        by_byte = sorted(at[kind.Value("BYTE")], key=lambda i: int(model.pieces[i].piece[1:-1], 16))
        return cls({i: Piece(model.pieces[i].piece, model.pieces[i].score) for i in at[kind.Value("NORMAL")]}, by_byte,
                   trainer.eos_id, {i: trainer.unk_surface for i in at[kind.Value("UNKNOWN")]})

    def _made(self, piece: int) -> bool:
        """Whether merging the characters of a piece gives that piece."""
        return self.rank[piece] == NONE or piece in self.left

    def _apart(self, a: int, b: int, whole: int = NONE) -> bool:
        """Whether no merge other than ``whole`` joins the end of ``a`` to the
        start of ``b`` before both are complete.

        The tokens that meet at the border are undone from the last merge to
        the first.  Equal merges run from the left, so ``b`` loses a tie."""
        rank, merged, size = self.rank, self.merged, self.size
        a_until = b_until = inf
        while True:
            both = merged.get(a * size + b)
            if both is not None and both != whole and rank[both] < a_until and rank[both] <= b_until:
                return False
            if rank[a] > rank[b]:
                a_until, a = rank[a], self.right[a]
            elif rank[b] != NONE:
                b_until, b = rank[b], self.left[b]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """The ids of a word of ``WORDS``."""
        marks = len(word) - len(word.lstrip(MARK))
        before = max(0, marks - 1) if len(self.runs) > 1 else 0
        text = word[before:]
        last, kept, size = [NONE] * (len(text) + 1), self.kept, self.size
        for end, (piece, length) in self.found.iter(text):
            if last[end + 1] != NONE:
                continue
            previous = last[end + 1 - length]
            if previous != NONE:
                pair = previous * size + piece
                fits = kept.get(pair)
                if fits is None:
                    fits = kept[pair] = self._apart(previous, piece)
                if not fits:
                    continue
            last[end + 1] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if piece == NONE:
                at -= 1
                ids += [self.bytes_at[b] for b in reversed(text[at].encode())]
            else:
                ids.append(piece)
                at -= self.sizes[piece]
        ids.reverse()
        if before:
            alone = ids[:1] == [self.mark]
            ids = self._run(before + alone) + ids[alone:]
        return ids

    def _run(self, marks: int) -> list[int]:
        """``marks`` marks in a row, always merging the leftmost pair that can."""
        done: list[int] = []
        for _ in range(marks):
            done.append(1)
            while len(done) > 1 and done[-1] + done[-2] in self.runs:
                done.append(done.pop() + done.pop())
        return [self.runs[n] for n in done]

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        if not text:
            return b""
        return b"".join(map(self.words.__getitem__, WORDS.findall(MARK + text.replace(" ", MARK))))

    def trim(self) -> None:
        """Forget words and pairs once there are many."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.kept) > CACHED_PAIRS:
            self.kept.clear()

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids, without the space put before it.  Bytes on both
        sides of an id without text make no character together."""
        parts = list(map(self.texts.__getitem__, ids))
        first = next((i for i, part in enumerate(parts) if part), 0)
        if parts and parts[first].startswith(b" ") and ids[first] in self.sizes:
            parts[first] = parts[first][1:]
        cuts = [] if self.silent.isdisjoint(ids[:-1]) else [i for i, x in enumerate(ids) if x in self.silent]
        return "".join(characters(b"".join(parts[a:b])) for a, b in zip([0, *cuts], [*cuts, len(parts)]))


def characters(data: bytes) -> str:
    """``data`` as text, with U+FFFD for every byte that is part of no character."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


@lru_cache(2)
def vocabulary(path: str) -> PieceBPE:
    """The vocabulary of a model file, kept by each Python worker."""
    return PieceBPE.from_file(path)


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", end: bool = True) -> DataFrame:
    """``doc_id`` and ``ids`` of each text, closed by the end id if ``end``.
    Every worker must be able to read ``model_file``."""
    ready(docs)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(model_file)
        close = np.array([bpe.end] * end, np.int32).tobytes()
        for batch in text_slices(batches, 2_000_000):
            ids = [bpe.encode(text or "") + close for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])
            bpe.trim()

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows of ``encode`` with ``decoded``, the text that the ids stand for."""
    ready(encoded)
    source = encoded.select("doc_id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(model_file)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [bpe.decode(ids or []) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def piece_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of both."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    back = decode(encode(load(spark, tables_dir, "documents"), path), path)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
