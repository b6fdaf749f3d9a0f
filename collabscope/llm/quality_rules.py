"""Quality rules: statistics of a document, two fixed rules, and boosted trees over the statistics.

A document fails the fixed rules if it is very short or mostly repeats itself.
Any other document is kept if trees trained on labelled documents find it good
enough. More repetition or more symbols can only speak against a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collabscope.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from collabscope.llm.texts import ROWS_OF_A_KIND, labelled_sample, labelled_texts, score_column, text_bytes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_SCORE = 0.3

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# What the trees read, and whether a higher value may only lower the score (-1).
FEATURES = {
    "words (log)": 0, "characters a word": 0, "symbols a word": -1, "repeated lines, share": -1,
    "words in repeated windows, share": -1, "distinct words, share": 0, "commonest word, share": -1,
    "capitals, share": -1, "digits, share": 0, "punctuation a word": 0, "exclamation marks a word": -1,
    "bars a word": -1, "words a line (log)": 0,
}

_SPACE = [0x20, *range(0x09, 0x0E)]


def _kind(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, np.uint8)).astype(np.int64)


# One row per kind of byte, to be multiplied with a text's byte counts.
_KINDS = np.stack([
    1 - np.isin(np.arange(256), _SPACE) - (np.arange(256) // 64 == 2),  # starts a character that is no white space
    _kind(b"#*$%&|<>"),
    _kind(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _kind(b"0123456789"),
    _kind(b".,;:!?'\"()-"),
    _kind(b"!"),
    _kind(b"|"),
])


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice; ``codes`` has a number per word."""
    n = len(codes)
    if n < 4:
        return 0
    pairs = codes[:-1] * n + codes[1:]
    if n > 2_000_000:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + codes[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    again = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[again + shift] = True
    return int(covered.sum())


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The whole-number statistics (``BASE``) and the trees' features (``FEATURES``) of one text."""
    words = text.split()
    n = len(words)
    chars, symbols, capitals, digits, points, calls, bars = (
        _KINDS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ).tolist()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    again = len(lines) - len(set(lines))
    first: dict[bytes, int] = {}
    codes = np.fromiter(map(first.setdefault, words, count()), np.int64, n)
    repeated = repeated_words(codes)
    commonest = int(np.bincount(codes).max()) if n else 0
    w, c = max(n, 1), max(chars, 1)
    return [n, chars, symbols, again, repeated], [
        np.log1p(n), chars / w, symbols / w, again / max(len(lines), 1), repeated / w, len(first) / w, commonest / w,
        capitals / c, digits / c, points / w, calls / w, bars / w, np.log1p(n / max(len(lines), 1)),
    ]


def base_failed(base: np.ndarray) -> np.ndarray:
    """Whether the fixed rules reject, from rows of ``BASE``."""
    return (base[:, 0] < MIN_WORDS) | (100 * base[:, 4] > MAX_REPEATED_PERCENT * base[:, 0])


def fit_rules(features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Train the trees on features and quality labels of bounded size."""
    features = np.asarray(features, float).reshape(len(labels), len(FEATURES))
    return fit_boosted_trees(features, labels, np.array(list(FEATURES.values())))


def measure(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``statistics`` of many texts, as two arrays."""
    found = [statistics(t) for t in texts]
    return (
        np.array([b for b, _ in found], np.int64).reshape(len(texts), len(BASE)),
        np.array([f for _, f in found], float).reshape(len(texts), len(FEATURES)),
    )


def train_rules(documents: DataFrame, labels: DataFrame, rows: int = ROWS_OF_A_KIND) -> BoostedTrees:
    """Fit the trees on at most ``rows`` good and as many bad labelled documents of ``labels`` (doc_id, quality)."""
    sample = labelled_sample(labels, "quality", F.lit(True), {1: rows, 0: rows})
    texts, kinds = labelled_texts(documents, sample)
    return fit_rules(measure(texts)[1], np.array(kinds))


def judge(documents: DataFrame, trees: BoostedTrees, keep_score: float = KEEP_SCORE) -> DataFrame:
    """``doc_id``, the statistics of ``BASE``, ``base_failed`` and ``kept`` for every document.

    A null or empty text has no words and fails. Repeated rows are judged alike;
    other columns are left out.
    """
    fields = ", ".join(f"{name} long" for name in BASE)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, features = measure(text_bytes(batch["text"]))
            failed = base_failed(base)
            kept = ~failed & (trees.score(features) >= keep_score)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c) for c in base.T), pa.array(failed), pa.array(kept)],
                names=["doc_id", *BASE, "base_failed", "kept"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        judged, f"doc_id {kind}, {fields}, base_failed boolean, kept boolean"
    )


def keeps(trees: BoostedTrees, keep_score: float = KEEP_SCORE) -> Column:
    """Score column for filters: 0 where the fixed rules reject or the trees do, else 1."""

    def verdict(texts: list[bytes]) -> np.ndarray:
        base, features = measure(texts)
        return (~base_failed(base) & (trees.score(features) >= keep_score)).astype(float)

    return score_column(verdict)
