"""Byte-level BPE and packing against the public tokenizer libraries."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from kabuline.llm import byte_bpe, packing
from rows import ODD_TEXTS, documents

FOLDER = os.environ["TOKENIZER_DIR"]


def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice("ab \n\té1.,'s") for _ in range(120)) for _ in range(60)]
    return ODD_TEXTS + made + ["".join(rng.choice("etaoinshr") for _ in range(1500)), "a" * 3000]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(FOLDER, byte_bpe.RANK_FILE)
    want = tiktoken.Encoding("want", pat_str=byte_bpe.PIECES.pattern, mergeable_ranks=byte_bpe.vocabulary(path).ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, texts()), path), path).collect()
    assert len(rows) == len(texts())
    for r in rows:
        text = texts()[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == want.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_packed_pieces_hold_every_token_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack(documents(spark, texts()), os.path.join(FOLDER, packing.RANK_FILE), window=256, with_ids=True).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert crc32(bytes(r.ids)) == r.ids_crc32
    for doc_id, text in enumerate(texts()):
        pieces = sorted(docs[doc_id], key=lambda r: r.start)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.CLOSING_ID]
        assert np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist() == want
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert {p.doc_tokens for p in pieces} == {len(want)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert sum(p.length for p in pieces) <= 256


@pytest.mark.parametrize("seed", range(5))
def test_windows_are_as_few_as_the_tokens_need(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, rng.randint(1, 300), rng.randint(1, 5000)]) for _ in range(rng.randint(1, 200))]
    windows = packing.pack_group(lengths, 2048)
    assert len(windows) == -(-sum(lengths) // 2048) or len(windows) <= sum(n // 2048 for n in lengths) + -(-sum(n % 2048 for n in lengths) // 2048)
    assert sorted((p.doc, t) for w in windows for p in w for t in range(p.start, p.start + p.length)) == [(d, t) for d, n in enumerate(lengths) for t in range(n)]
    assert max(sum(p.length for p in w) for w in windows) <= 2048


def test_differencing_balances_sums():
    rng = random.Random(1)
    sizes = [rng.randint(1, 1000) for _ in range(400)]
    sums = [sum(sizes[i] for i in members) for members in packing.differencing(sizes, 20)]
    assert len(sums) == 20 and sum(sums) == sum(sizes) and max(sums) - min(sums) < 20


def test_no_documents(spark):
    path = os.path.join(FOLDER, packing.RANK_FILE)
    assert packing.pack(documents(spark, ["x"]).limit(0), path).count() == 0
    assert byte_bpe.encode(documents(spark, ["x"]).limit(0), path).count() == 0
