"""Removal of repeated strings against brute force over all string starts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from collabscope.llm import repeats


def plain_removal(texts: list[bytes], length: int) -> list[tuple[int, int, int, str]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    results = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(bool(g) and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        results.append((len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return results


def odd_texts(seed: int) -> list[str | None]:
    rng = np.random.default_rng(seed)
    letters = np.array(list("ab é\n"))

    def draw(n: int) -> str:
        return "".join(rng.choice(letters, n))

    shared = [draw(int(n)) for n in rng.integers(15, 120, 8)]
    texts = ["".join(rng.choice([*shared, draw(30), draw(7)], int(rng.integers(1, 7)))) for _ in range(60)]
    return [*texts, texts[0], texts[0], "a" * 300, "ab" * 200, "", None, None, draw(3), draw(5000)]


@pytest.mark.parametrize("length", [16, 23, 40])
def test_equals_brute_force(spark, length):
    texts = odd_texts(length)
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    got = {r["doc_id"]: r for r in repeats.remove_repeats(frame.repartition(5), length).collect()}
    expected = plain_removal([(t or "").encode() for t in texts], length)
    assert [tuple(got[i]["repeats"]) for i in range(len(texts))] == expected
    assert got[0]["start"] == "x" and got[len(texts) - 3]["text"] is None


def test_repeated_rows_and_no_rows(spark):
    text = "".join(chr(97 + i * i % 26) for i in range(60))
    frame = spark.createDataFrame([(1, text), (1, text), (None, "short"), (1, text[:20][::-1])], "doc_id long, text string")
    got = sorted(r["repeats"]["n_removed"] for r in repeats.remove_repeats(frame, 30).collect())
    assert got == [0, 0, 60, 60]
    assert repeats.remove_repeats(frame.limit(0), 30).count() == 0


def test_texts_longer_than_a_piece(spark):
    rng = np.random.default_rng(9)
    letters = np.array(list("abcdefgh"))
    first, second = ("".join(rng.choice(letters, repeats.PIECE + 3000)) for _ in range(2))
    again = first[repeats.PIECE - 1000 : repeats.PIECE + 1000]
    texts = [first, second + again + second[:500]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r["repeats"]) for r in repeats.remove_repeats(frame, 64).collect()}
    assert [got[0], got[1]] == plain_removal([t.encode() for t in texts], 64)
