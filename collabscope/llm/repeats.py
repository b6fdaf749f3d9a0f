"""Removal of long strings that repeat anywhere in a corpus, by prefix-free parsing.

Two strings of ``length`` bytes are equal only if they look alike around a
trigger: the place where a rolling hash is smallest in the first part of the
string. The triggers cut a text into phrases, runs of string starts with the
same trigger. In highly repetitive text most phrases occur many times with all
that follows them, so the work is done a phrase at a time:

1. Phrases are brought into corpus order: first by the text that all strings of
   a phrase have in common, then by the whole text its strings cover. As only
   equal neighbours matter, texts are ordered by fingerprint and not by letter.
2. A phrase whose neighbour covers the same text repeats as a whole. One whose
   neighbours only share the common part is looked into.
3. The strings of those few phrases are ordered one by one in the same way.

A task reads its part of the order as a stream and compares neighbours, so it
needs no memory for groups of copies, however large. Copies within one batch of
texts are settled before anything is dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collabscope.llm.texts import text_bytes, text_groups
from collabscope.session import new_work_dir
from collabscope.sources.sinks import write_stage

REPEAT_BYTES = 400

# The rolling hash covers this many bytes.
GRAM = 8
# Longer texts are worked on in pieces with this many string starts each.
PIECE = 1 << 19

_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_BASE = 0x5851F42D4C957F2D

_ROW = "__row long, start int, count int"


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on; ``text`` ends with as many spare bytes."""
    grams = np.ndarray((len(text) - GRAM,), "<u8", text, strides=(1,)) * _MIX[0]
    grams ^= grams >> np.uint64(29)
    grams *= _MIX[1]
    return grams ^ (grams >> np.uint64(32))


class _Strings:
    """Fingerprints of any string of a text, each from two running sums."""

    def __init__(self, grams: np.ndarray):
        size = 1 << max(16, len(grams).bit_length())
        forward, self._back = _powers(size)
        self._sums = np.zeros(len(grams) + 1, np.uint64)
        np.cumsum(grams * forward[: len(grams)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        found = (self._sums[start + (length - GRAM + 1)] - self._sums[start]) * self._back[start]
        found ^= found >> np.uint64(32)
        return found * _MIX[1]


def _span(length: int) -> int:
    """How many rolling hashes, from a string's start, its trigger is chosen from."""
    return max(1, (length - GRAM + 1) // 3)


def phrases(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """All phrases of a few texts: common part, whole part (fingerprints), text number, first start, starts."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join([*texts, bytes(GRAM)]), np.uint8)
    grams = _gram_hashes(text)
    span = _span(length)
    # The smallest hash of each span, the first of equal ones: hash above, place below.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.zeros(len(text) + 1, np.int64)
    long = sizes >= length
    np.add.at(inside, (ends - sizes)[long], 1)
    np.add.at(inside, (ends - length + 1)[long], -1)
    starts = np.flatnonzero(np.cumsum(inside) > 0)
    trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    number = np.searchsorted(ends, starts, side="right")
    new = np.flatnonzero(np.append(True, (trigger[1:] != trigger[:-1]) | (number[1:] != number[:-1]))[: len(starts)])
    first, count = starts[new], np.diff(np.append(new, len(starts)))
    trigger, number = trigger[new], number[new]
    strings = _Strings(grams)
    common = strings(trigger, length - span + 1)
    whole = strings(first, count + length - 1) + (trigger - first).astype(np.uint64) * _MIX[2] + count.astype(np.uint64)
    return common, whole, number, first - (ends - sizes)[number], count


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[int, int, bytes]]:
    """(text number, offset, bytes); every string of ``length`` bytes starts in one piece and lies in it."""
    for number, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - length + 1), PIECE):
            yield number, offset, text[offset : offset + PIECE + length - 1]


def _batch(*columns: np.ndarray, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _spread(keys: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which keys a batch has more than once, and which of those rows need no comparison, with new keys for these.

    One row of each key stays for the comparison with other batches. The others
    are settled and get a key of their own, so that a text with very many copies
    is spread over all tasks.
    """
    _, first, number, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    again = times[number] > 1
    settled = again.copy()
    settled[first] = False
    own = (rows[settled].view(np.uint64) ^ starts[settled].astype(np.uint64) * _MIX[2]) * _MIX[0]
    return again, settled, own


def _corpus_phrases(texts: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["__row"].to_numpy()
            pieces = list(_pieces(text_bytes(batch["text"]), length))
            parts = []
            for at, group in text_groups([p[2] for p in pieces], PIECE):
                common, whole, number, start, count = phrases(group, length)
                owner = np.array([p[0] for p in pieces[at : at + len(group)]])[number]
                offset = np.array([p[1] for p in pieces[at : at + len(group)]])[number]
                parts.append((common, whole, rows[owner], start + offset, count))
            if not parts:
                continue
            common, whole, row, start, count = map(np.concatenate, zip(*parts))
            again, settled, own = _spread(whole, row, start)
            common[settled] = whole[settled] = own
            # A count below zero says that the phrase is known to repeat.
            yield _batch(
                common.view(np.int64), whole.view(np.int64), row, start.astype(np.int32),
                np.where(again, -count, count).astype(np.int32), names=["common", "whole", "__row", "start", "count"],
            )

    return texts.select("__row", "text").mapInArrow(found, f"common long, whole long, {_ROW}")


def _neighbours(
    batches: Iterator[pa.RecordBatch], compare: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
    keys: list[str],
) -> Iterator[pa.RecordBatch]:
    """Stream sorted rows; ``compare`` gets rows with, for each key, whether the rows before and after equal them.

    The last row of a batch waits for the next batch.
    """
    last: pa.RecordBatch | None = None
    before = None

    def judged(rows: pa.RecordBatch, after: list | None) -> pa.RecordBatch:
        nonlocal before
        same_before, same_after = [], []
        for i, key in enumerate(keys):
            values = rows[key].to_numpy()
            equal = values[1:] == values[:-1]
            same_before.append(np.append(before is not None and before[i] == values[0], equal))
            same_after.append(np.append(equal, after is not None and after[i] == values[-1]))
        before = [rows[key][-1].as_py() for key in keys]
        # A later key counts only where all earlier ones are equal.
        return compare(rows, np.logical_and.accumulate(same_before), np.logical_and.accumulate(same_after))

    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:
            yield judged(last, [batch[key][0].as_py() for key in keys])
        if batch.num_rows > 1:
            yield judged(batch.slice(0, batch.num_rows - 1), [batch[key][-1].as_py() for key in keys])
        last = batch.slice(batch.num_rows - 1)
    if last is not None:
        yield judged(last, None)


def _compared_phrases(found: DataFrame) -> DataFrame:
    """Phrases that repeat as a whole (``look`` false) and phrases to look into (``look`` true).

    Of phrases that repeat as a whole, those next to a phrase with the same
    common part are looked into as well: the other's strings may equal theirs.
    """

    def compare(rows: pa.RecordBatch, before: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
        count = rows["count"].to_numpy()
        repeated = before[1] | after[1] | (count < 0)
        look = (before[0] & ~before[1]) | (after[0] & ~after[1])
        which = np.concatenate([np.flatnonzero(repeated), np.flatnonzero(look)])
        looked = np.arange(len(which)) >= repeated.sum()
        kept = rows.take(pa.array(which))
        return pa.RecordBatch.from_arrays(
            [kept["__row"], kept["start"], pa.array(np.abs(count[which])), pa.array(looked)], names=["__row", "start", "count", "look"]
        )

    ordered = found.repartition("common").sortWithinPartitions("common", "whole")
    return ordered.mapInArrow(lambda b: _neighbours(b, compare, ["common", "whole"]), f"{_ROW}, look boolean")


def _packed(rows: DataFrame) -> DataFrame:
    """One list of (start, count) a text, as start * 2^24 + count."""
    place = F.col("start").cast("long") * (1 << 24) + F.col("count")
    return rows.groupBy("__row").agg(F.collect_list(place).alias("__places"))


def _unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return places >> 24, places & ((1 << 24) - 1)


def _repeated_strings(texts: DataFrame, look: DataFrame, length: int) -> DataFrame:
    """Single strings of the phrases in ``look`` that occur at least twice among them."""

    def settled_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        whole, row, start = map(np.concatenate, zip(*parts))
        again, settled, own = _spread(whole, row, start)
        whole[settled] = own
        # A start below zero says that the string is known to repeat.
        return _batch(
            whole.view(np.int64), row, np.where(again, -start - 1, start).astype(np.int32), names=["whole", "__row", "start"]
        )

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places = batch["__row"].to_numpy(), batch["__places"]
            parts = []
            for i, text in enumerate(text_bytes(batch["text"])):
                start, count = _unpacked(places[i].values.to_numpy())
                for piece in np.unique(start // PIECE):
                    mine = start // PIECE == piece
                    offset = int(piece) * PIECE
                    part = np.frombuffer(text[offset : offset + PIECE + length - 1] + bytes(GRAM), np.uint8)
                    n = count[mine]
                    at = np.repeat(start[mine] - offset - np.cumsum(n) + n, n) + np.arange(n.sum())
                    keys = _Strings(_gram_hashes(part))(at, length)
                    parts.append((keys, np.full(len(at), rows[i]), at + offset))
                    if sum(len(p[0]) for p in parts) > PIECE:
                        yield settled_batch(parts)
                        parts = []
            if parts:
                yield settled_batch(parts)

    def compare(rows: pa.RecordBatch, before: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
        start = rows["start"].to_numpy()
        kept = before[0] | after[0] | (start < 0)
        start = np.where(start < 0, -start - 1, start)[kept]
        return _batch(rows["__row"].to_numpy()[kept], start, np.ones(len(start), np.int32), names=["__row", "start", "count"])

    single = texts.join(_packed(look), "__row").mapInArrow(strings, "whole long, __row long, start int")
    ordered = single.repartition("whole").sortWithinPartitions("whole")
    return ordered.mapInArrow(lambda b: _neighbours(b, compare, ["whole"]), _ROW)


def covered(size: int, places: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` bytes lie in a string of ``length`` bytes from one of the places."""
    start, count = _unpacked(places)
    change = np.bincount(start, minlength=size + 1) - np.bincount(start + count + length - 1, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def remove_repeats(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that also start anywhere else.

    Returns the columns of ``documents`` with the text that is left, and
    ``repeats``: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of
    the original text's bytes, the removed ones, the runs of removed bytes, and
    the bytes left. A character of which only some bytes are left is dropped from
    the text. Null texts count as empty and stay null. Repeated rows are copies
    of each other. A column named ``repeats`` is replaced.
    """
    if length < 2 * GRAM:
        raise ValueError(f"repeats must be at least {2 * GRAM} bytes long")
    documents = documents.drop("repeats", "__row", "__places")
    # Both joins below take the same columns, so the texts are dealt out once.
    texts = documents.withColumn("__row", F.xxhash64("doc_id", "text"))
    found = _compared_phrases(_corpus_phrases(texts, length))
    folder = new_work_dir(documents.sparkSession, "repeats")
    found = write_stage(found, f"{folder}/phrases")
    single = _repeated_strings(texts, found.where("look"), length)
    places = _packed(found.where("NOT look").drop("look").unionAll(single))

    @F.arrow_udf("text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def removed(column: pa.Array, places: pa.Array) -> pa.Array:
        results = []
        for i, text in enumerate(text_bytes(column)):
            gone = np.zeros(len(text), bool)
            if places[i].is_valid:
                gone = covered(len(text), places[i].values.to_numpy(), length)
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            results.append((
                kept.decode(errors="ignore") if column[i].is_valid else None,
                len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(),
            ))
        names = ["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.StructArray.from_arrays(
            [pa.array([r[k] for r in results], kind) for k, kind in enumerate(kinds)], names=names
        )

    done = texts.join(places, "__row", "left").withColumn("repeats", removed("text", "__places"))
    return done.withColumn("text", F.col("repeats.text")).select(
        *documents.columns, F.col("repeats").dropFields("text").alias("repeats")
    )
