"""Piece ids and decoded texts against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece
from rows import ODD_TEXTS, documents

from kabuline.llm import piece_bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], piece_bpe.MODEL_FILE)
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_round_trip_equals_the_library(spark):
    texts = [*ODD_TEXTS, "   three before", "two  between", "after   ", "▁ marks ▁▁", "\x00 nul\ttab", " " * 100_000, "🦥" * 500, "a" * 200_000]
    rows = {r.doc_id: r for r in piece_bpe.decode(piece_bpe.encode(documents(spark, texts), MODEL), MODEL).collect()}
    want = [LIBRARY.encode(t or "", add_eos=True) for t in texts]
    assert [rows[i].ids for i in range(len(texts))] == want
    assert [rows[i].decoded for i in range(len(texts))] == [LIBRARY.decode(ids) for ids in want]
    assert piece_bpe.encode(documents(spark, texts).limit(0), MODEL).count() == 0


def test_random_pieces_and_ids_equal_the_library():
    rng, bpe = random.Random(3), piece_bpe.vocabulary(MODEL)
    pieces = [LIBRARY.id_to_piece(i) for i in range(3, len(LIBRARY))]
    encode = lambda text: [int.from_bytes(bpe.encode(text)[i:i + 4], "little") for i in range(0, len(bpe.encode(text)), 4)]
    for _ in range(5000):
        text = "".join(rng.choice(pieces)[:rng.randrange(1, 9)] + " " * rng.choice([0, 0, 0, 1, 5, 17]) for _ in range(rng.randrange(12)))
        assert encode(text) == LIBRARY.encode(text), text
        ids = [rng.randrange(rng.choice([300, len(pieces)])) for _ in range(rng.randrange(9))]
        assert bpe.decode(ids) == LIBRARY.decode(ids), ids


def test_shared_scores_are_refused():
    pieces = {0: piece_bpe.Piece("a", 0), 1: piece_bpe.Piece("b", 0), 2: piece_bpe.Piece("ab", -1), 3: piece_bpe.Piece("ba", -1)}
    with pytest.raises(ValueError, match="share a score"):
        piece_bpe.PieceBPE(pieces, [0] * 256, 1)
