"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
A text is cut into short windows; a window with abusive words in it is shorter
under the toxic dictionary than under the ordinary one. The length differences
of all windows of a text, summed up in a few measures, are calibrated into a
score between 0 and 1.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collabscope.llm.calibration import LogisticCalibration, fit_logistic
from collabscope.llm.texts import ROWS_OF_A_KIND, labelled_sample, labelled_texts, score_column

# Windows stay below the 63 bytes from which zstandard entropy-codes literals:
# an unmatched byte then costs one byte, whatever it is.
WINDOW_BYTES = 56
WINDOW_STEP = 44
# The start of a word enters the toxic dictionary if it was seen beside enough different
# neighbours (so copies of one text count once), in all and for each toxic
# text, and this many times as often as in ordinary text, even with CHANCE times
# its square root taken off the count.
MIN_NEIGHBOURS = 3
MIN_NEIGHBOURS_PER_TEXT = 0.008
MIN_RATIO = 6.0
CHANCE = 1.5
SHARED_WORDS = 200
# zstandard stores a window as it is unless that costs about two bytes more than
# compressing it. This tail, which both dictionaries hold, keeps every window above that.
TAIL = b"0123456789abcdefghijklmn"
# Shortest match of a window with a dictionary, in bytes.
MIN_MATCH = 6
# A window this much shorter under the toxic dictionary counts as a hit.
HIT_BYTES = 3

# Lower-case letters stay, A-Z become lower case, every other ASCII byte a space.
_PLAIN = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _words(text: bytes) -> list[bytes]:
    """Lower-case words whose first letters are capitals: what starts a word doesn't match the inside of others."""
    return [w[:4].upper() + w[4:] for w in text.translate(_PLAIN).split()]


def _stems(text: bytes) -> list[bytes]:
    """The starts of all words, so that forms of a word count together."""
    return [w[:MIN_MATCH] for w in _words(text)]


def _neighbours(texts: list[bytes], wanted: set[bytes]) -> dict[bytes, int]:
    """How many different neighbours each wanted word has, on the side with fewer."""
    before: dict[bytes, set[bytes]] = defaultdict(set)
    after: dict[bytes, set[bytes]] = defaultdict(set)
    for text in texts:
        words = _stems(text)
        for left, word, right in zip([b"", *words], words, [*words[1:], b""]):
            if word in wanted:
                before[word].add(left)
                after[word].add(right)
    return {word: min(len(seen), len(after[word])) for word, seen in before.items()}


def _pieces_elsewhere(word: bytes, texts: list[bytes]) -> int:
    """How many of the texts hold a piece of the word that is long enough for a match."""
    entry = b" " + word + (b" " if len(word) < MIN_MATCH else b"")
    pieces = {entry[i : i + MIN_MATCH] for i in range(len(entry) - MIN_MATCH + 1)}
    return max(sum(piece in text for text in texts) for piece in pieces)


def train_dictionaries(ordinary: list[bytes], toxic: list[bytes]) -> tuple[bytes, bytes]:
    """Dictionary contents (ordinary, toxic).

    Both end with the most frequent words of ordinary text, at the same
    distance from the window, so they differ only in what marks toxic text: starts of
    words that harmless text lacks, also as part of other words.
    """
    usual = Counter(w for t in ordinary for w in _words(t) if len(w) >= 4)
    least = max(MIN_NEIGHBOURS, MIN_NEIGHBOURS_PER_TEXT * len(toxic))
    found = Counter(w for t in toxic for w in _stems(t) if len(w) >= 4)
    marked = {w: n for w, n in _neighbours(toxic, {w for w, n in found.items() if n >= least}).items() if n >= least}
    elsewhere = _neighbours(ordinary, set(marked))
    size = (len(ordinary) + 1) / (len(toxic) + 1)
    telling = [w for w, n in marked.items() if n * size >= MIN_RATIO * (elsewhere.get(w, 0) + 0.5)]
    # Nor may a piece of such a word be usual inside of harmless ones.
    plain = [b" " + b" ".join(_words(t)) + b" " for t in ordinary]
    # Counts are taken for less than they are, as a rare word can be seen in toxic texts by chance.
    surely = {w: marked[w] - CHANCE * marked[w] ** 0.5 for w in telling}
    chosen = [w for w in telling if surely[w] * size >= MIN_RATIO * (_pieces_elsewhere(w, plain) + 0.5)]
    chosen.sort(key=lambda w: (marked[w], w))
    frequent = sorted(usual, key=lambda w: (-usual[w], w))[:SHARED_WORDS]
    shared = b" ".join(reversed(frequent)) + b" " + TAIL
    return shared, b" " + b"  ".join(chosen) + b" " + shared


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, min_match=MIN_MATCH, search_log=4, window_log=17, hash_log=13, chain_log=13,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        ),
    )


class WindowDistance:
    """Measures of the compressed-length differences over all windows of a text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self._ordinary, self._toxic = _compressor(ordinary), _compressor(toxic)

    def __call__(self, text: bytes) -> tuple[float, ...]:
        text = b" " + b" ".join(_words(text)) + b" "
        ordinary, toxic = self._ordinary.compress, self._toxic.compress
        starts = range(0, max(1, len(text) - WINDOW_BYTES + WINDOW_STEP), WINDOW_STEP)
        saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in (text[i : i + WINDOW_BYTES] + TAIL for i in starts)])
        top = np.sort(saved)[::-1][:3]
        return (
            float(top[0]), float(top.sum() / 3), float(np.log1p((saved >= HIT_BYTES).sum())), float((saved >= HIT_BYTES).mean()),
            float(saved.mean()), float(np.log1p(len(saved))),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and the calibration of the window measures."""

    ordinary: bytes
    toxic: bytes
    calibration: LogisticCalibration

    def score(self, texts: list[bytes]) -> np.ndarray:
        """One score per text, 0 to 1; higher means likelier toxic."""
        if not texts:
            return np.zeros(0)
        distance = WindowDistance(self.ordinary, self.toxic)
        return self.calibration(np.array([distance(t) for t in texts]))


def fit_toxicity(texts: list[bytes], labels: list[int]) -> ToxicityModel:
    """Train the dictionaries on one half of the labelled texts and the calibration on the other."""
    half = [[t for t, y in zip(texts[k::2], labels[k::2]) if y == kind] for k in (0, 1) for kind in (0, 1)]
    ordinary, toxic = train_dictionaries(half[0], half[1])
    distance = WindowDistance(ordinary, toxic)
    rest = half[2] + half[3]
    measures = np.array([distance(t) for t in rest]).reshape(len(rest), 6)
    return ToxicityModel(ordinary, toxic, fit_logistic(measures, np.repeat([0, 1], [len(half[2]), len(half[3])])))


def train_toxicity(documents: DataFrame, labels: DataFrame, usable: Column, rows: int = ROWS_OF_A_KIND) -> ToxicityModel:
    """Fit on at most ``rows`` toxic and three times as many ordinary labelled documents.

    ``usable`` says which rows of ``labels`` (doc_id, toxic) may be learnt from.
    """
    return fit_toxicity(*labelled_texts(documents, labelled_sample(labels, "toxic", usable, {1: rows, 0: 3 * rows})))


def toxicity_scores(documents: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) for every document.

    Every window of a text counts, however long it is.

    Null and empty texts are scored as a text without words. Repeated rows get
    the same score; other columns are left out.
    """
    scored = documents.select("doc_id", score_column(model.score).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
