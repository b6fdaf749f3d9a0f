"""Piece ids against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import sentencepiece

from collabscope.llm.pieces import MODEL, encode_documents, piece_model


def odd_texts() -> list[str]:
    rng = np.random.default_rng(5)
    letters = np.array(list("aabbcdeeinorst   \n.,é😀ß1"))
    drawn = ["".join(rng.choice(letters, int(n))) for n in rng.integers(1, 80, 300)]
    return [
        *drawn, "", " ", "  a", "a  b ", "x\ty\n\nz", "The quick brown fox isn't here.", "a" * 3001, "ab" * 2000,
        " " * 500, "中文 \U0001f600\U0001f600", "internationalization " * 30,
    ]


def test_ids_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    texts = odd_texts()
    model = piece_model(None)
    for text, ids in zip(texts, model.encode(texts)):
        assert ids == library.encode(text), text[:80]
        assert model.decode(ids) == text


def test_documents(spark):
    texts = odd_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(-1, None, "x"), (0, texts[0], "x")]
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string")).collect()
    assert len(got) == len(rows) and all(r["restored"] for r in got)
    assert [r["ids"] for r in got if r["doc_id"] == -1] == [[]]
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
