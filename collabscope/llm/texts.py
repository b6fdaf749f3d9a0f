"""Texts as UTF-8 bytes inside Arrow batches, labelled samples, and score columns."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows of each kind that a classifier is fitted on, and what is taken of each
# text, in characters: of longer texts a passage from a place that depends on the id.
# They bound what the driver holds; scoring has no bound.
ROWS_OF_A_KIND = 2000
SAMPLE_TEXT_CHARS = 50_000


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null is empty."""
    return [t or b"" for t in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()]


def text_groups(texts: list[bytes], size: int):
    """Cut a list of texts into (first index, texts) groups of about ``size`` bytes."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield start, texts[start : i + 1]
            start, total = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def id_bucket(doc_id: str, buckets: int) -> Column:
    """CRC-32 of the id written as text, modulo ``buckets``; null ids fall into bucket -1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % buckets, F.lit(-1))


def labelled_sample(
    labels: DataFrame, label: str, usable: Column, rows: dict[int, int],
) -> DataFrame:
    """At most ``rows[kind]`` labelled ids of each kind, picked by a hash of the id."""
    picked = [
        labels.where(usable & (F.col(label) == kind)).select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        for kind, n in rows.items()
    ]
    return picked[0].unionAll(picked[1])


def labelled_texts(documents: DataFrame, sample: DataFrame) -> tuple[list[bytes], list[int]]:
    """The texts and labels of a bounded sample, in an order that mixes both kinds and never changes."""
    spare = F.greatest(F.length("text") - SAMPLE_TEXT_CHARS, F.lit(0))
    start = (F.pmod(F.xxhash64("doc_id"), spare + 1) + 1).cast("int")
    passage = F.substring("text", start, F.lit(SAMPLE_TEXT_CHARS)).alias("text")
    found = documents.select("doc_id", passage).join(F.broadcast(sample), "doc_id").toArrow()
    texts = text_bytes(found["text"].combine_chunks())
    ids, kinds = found["doc_id"].to_pylist(), found["label"].to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (zlib.crc32(b"%d" % ids[i]) * 2654435761 % 2**32, ids[i], texts[i]))
    return [texts[i] for i in order], [int(kinds[i]) for i in order]


def score_column(score: Callable[[list[bytes]], np.ndarray], text: str = "text") -> Column:
    """A column of scores, computed batch by batch where the texts are."""

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(score(text_bytes(column)), pa.float64())

    return scored(F.col(text))
