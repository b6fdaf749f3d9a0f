"""Text quality by compression.

One zstandard dictionary is built from good and one from bad labelled text. A
text like the good ones gets shorter with the first, one like the bad ones with
the second. The difference of both compressed sizes, divided by the text's own
size, is calibrated into a score between 0 and 1, together with the compressed
size itself (text that repeats itself shrinks to almost nothing under any
dictionary).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collabscope.llm.calibration import LogisticCalibration, fit_logistic
from collabscope.llm.texts import ROWS_OF_A_KIND, labelled_sample, labelled_texts, score_column

DICTIONARY_BYTES = 65536
SAMPLE_BYTES = 1000
LEVEL = 1


def build_dictionary(texts: list[bytes]) -> bytes:
    """A zstandard dictionary of the segments that recur in ``texts``, cut into short samples.

    Where the texts are too few or too small to train on, they serve as the
    dictionary's content themselves.
    """
    samples = [t[i : i + SAMPLE_BYTES] for t in texts for i in range(0, len(t), SAMPLE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return (b"\n".join(samples) or b" " * 8)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


class SizeDifference:
    """Measures of how well the two dictionaries explain a text."""

    width = 8

    def __init__(self, good: bytes, bad: bytes):
        self._good, self._bad = _compressor(good), _compressor(bad)

    def __call__(self, text: bytes) -> tuple[float, ...]:
        size = len(text) + 8.0
        good, bad = len(self._good.compress(text)), len(self._bad.compress(text))
        difference, ratio, length = (bad - good) / size, min(1.0, good / size), np.log(size)
        return (
            difference, (bad - good) / (bad + good), max(0.0, -difference), ratio, max(0.0, 0.35 - ratio),
            length, difference * length, float(len(text) == 0),
        )


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text and the calibration of the size measures."""

    good: bytes
    bad: bytes
    calibration: LogisticCalibration

    def score(self, texts: list[bytes]) -> np.ndarray:
        """One score per text, 0 to 1; higher means likelier good."""
        if not texts:
            return np.zeros(0)
        difference = SizeDifference(self.good, self.bad)
        return self.calibration(np.array([difference(t) for t in texts]))


def fit_quality(texts: list[bytes], labels: list[int]) -> QualityModel:
    """Build the dictionaries from one half of the labelled texts and calibrate on the other.

    Lines found in both good and bad texts tell nothing and stay out of the dictionaries.
    """
    half = [[t for t, y in zip(texts[k::2], labels[k::2]) if y == kind] for k in (0, 1) for kind in (0, 1)]
    common = {line for t in half[0] for line in t.split(b"\n")} & {line for t in half[1] for line in t.split(b"\n")}
    bad, good = (
        build_dictionary([b"\n".join(line for line in t.split(b"\n") if line not in common) for t in texts])
        for texts in half[:2]
    )
    difference = SizeDifference(good, bad)
    rest = half[2] + half[3]
    measures = np.array([difference(t) for t in rest]).reshape(len(rest), SizeDifference.width)
    return QualityModel(good, bad, fit_logistic(measures, np.repeat([0, 1], [len(half[2]), len(half[3])])))


def train_quality(documents: DataFrame, labels: DataFrame, usable: Column, rows: int = ROWS_OF_A_KIND) -> QualityModel:
    """Fit on at most ``rows`` good and as many bad labelled documents.

    ``usable`` says which rows of ``labels`` (doc_id, quality) may be learnt from.
    """
    return fit_quality(*labelled_texts(documents, labelled_sample(labels, "quality", usable, {1: rows, 0: rows})))


def quality_scores(documents: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) for every document.

    Null and empty texts are scored alike. Repeated rows get the same score;
    other columns are left out.
    """
    scored = documents.select("doc_id", score_column(model.score).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
