"""SimHash near-duplicates, found by Golay-code fuzzy hashing.

A fingerprint of 64 bits is cut into three segments of at most 23 bits. Two
fingerprints that differ in at most four bits have either a segment without a
difference, or two segments with one difference each at most:

* the first kind shares a key made of that segment;
* for the second, every segment is decoded with the binary Golay code to the
  codewords within four bits of it: one, or six for most segments. Segments that
  differ in two bits or fewer always share one of them, so such fingerprints
  share a pair of codewords of two segments.

All fingerprints with a common key are compared bit by bit, so no link is lost
and none is wrong. Equal fingerprints are one row throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collabscope.llm.components import connected_components
from collabscope.llm.texts import text_bytes
from collabscope.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the perfect binary Golay code.
GOLAY_GENERATOR = 0b101011100011
GOLAY_BITS = 23


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; zero if it has no words."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(joined))
    n = max(1, len(starts) - words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        hashes = np.array(
            [digest(joined[i:j], seed) for i, j in zip(starts[at : at + 65536], ends[at : at + 65536])], dtype=">u8"
        )
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprint_column(text: str = "text", words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, words) for t in text_bytes(column)], np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprints(F.col(text))


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the generator: zero for codewords."""
    words = words.copy()
    for bit in range(GOLAY_BITS - 1, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return words


@cache
def _decoding_table() -> np.ndarray:
    """For each of the 2,048 remainders the error patterns of up to four bits that leave a codeword.

    One column if a codeword is within two bits, else six; unused places are -1.
    """
    single = 1 << np.arange(GOLAY_BITS)
    patterns = [np.zeros(1, np.int64)]
    for _ in range(4):
        longer = (patterns[-1][:, None] | single)[(patterns[-1][:, None] < single)]
        patterns.append(longer)
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for pattern in np.concatenate(patterns):
        left = int(_remainder(np.array([pattern]))[0])
        table[left, used[left]] = pattern
        used[left] += 1
    return table


def near_codewords(segments: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords within four bits of each segment; -1 where there are fewer than six."""
    errors = _decoding_table()[_remainder(segments)]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every key of each fingerprint."""
    segments = [(prints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for low, width in SEGMENTS]
    codes = [near_codewords(s) for s in segments]
    rows, keys = [], []
    for kind, segment in enumerate(segments):
        rows.append(np.arange(len(prints)))
        keys.append(segment | kind << 24)
    for kind, (one, other) in enumerate(((0, 1), (0, 2), (1, 2)), start=3):
        pairs = (codes[one][:, :, None] << 12 | codes[other][:, None, :]).reshape(len(prints), 36)
        both = ((codes[one][:, :, None] >= 0) & (codes[other][:, None, :] >= 0)).reshape(len(prints), 36)
        row, column = np.nonzero(both)
        rows.append(row)
        keys.append(pairs[row, column] | kind << 24)
    return np.concatenate(rows), np.concatenate(keys)


# Runs up to this length are compared all at once, longer ones by walking their links.
SHORT_RUN = 32


def _forest(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``bits`` of each other, one link fewer than rows in each part.

    Rows already reached aren't compared again, so a dense group takes few
    comparisons for each row and gives no pairs beyond its links.
    """
    rest, links = np.arange(len(prints)), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= bits
            links += [(at, other) for other in rest[near]]
            reached += rest[near].tolist()
            rest = rest[~near]
    return links


def linked_in_runs(keys: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """Links (two columns) between fingerprints with the same key; rows are sorted by key."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    lengths = np.diff(np.append(starts, len(keys)))
    length = np.repeat(lengths, lengths)
    place = np.arange(len(keys)) - np.repeat(starts, lengths)
    found = []
    for step in range(1, min(SHORT_RUN, int(lengths.max(initial=0)))):
        first = np.flatnonzero((length <= SHORT_RUN) & (place + step < length))
        first = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= bits]
        found.append(np.column_stack([prints[first], prints[first + step]]))
    for run in np.flatnonzero(lengths > SHORT_RUN):
        mine = prints[starts[run] : starts[run] + lengths[run]]
        links = _forest(mine, bits)
        if links:
            found.append(mine[np.array(links)])
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.uint64)


def near_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``print`` values that differ in at most ``bits`` bits.

    Keys are dealt out to tasks and sorted there; each task reads its keys as a
    stream and holds one batch and one key's fingerprints at a time.
    """
    if bits > MAX_BITS:
        raise ValueError(f"the keys find differences of up to {MAX_BITS} bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy().view(np.uint64)
            for start in range(0, len(values), 20_000):
                part = values[start : start + 20_000]
                rows, keys = fuzzy_keys(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.astype(np.int32)), pa.array(part[rows].view(np.int64))], names=["key", "print"]
                )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for keys, values in _with_end(batches):
            if keys is not None:
                held.append((keys, values))
                if keys[0] == keys[-1] == held[0][0][-1]:  # one key goes on through the whole batch
                    continue
            if not held:
                return
            all_keys, all_values = (np.concatenate([h[k] for h in held]) for k in (0, 1))
            cut = len(all_keys) if keys is None else int(np.searchsorted(all_keys, all_keys[-1]))
            held = [(all_keys[cut:], all_values[cut:])] if cut < len(all_keys) else []
            if cut:
                links = linked_in_runs(all_keys[:cut], all_values[:cut], bits).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return (
        prints.select("print").mapInArrow(keyed, "key int, print long")
        .repartition("key").sortWithinPartitions("key")
        .mapInArrow(linked, "a long, b long")
    )


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray | None, np.ndarray | None]]:
    """Keys and fingerprints of each batch with rows, then one pair of None."""
    for batch in batches:
        if batch.num_rows:
            yield batch["key"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
    yield None, None


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked; a
    component is all that links reach, named by its smallest ``doc_id``. Null
    texts count as empty; all texts without words are linked to each other. A
    null ``doc_id`` never names a component unless all of its members have none.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = documents.select("doc_id", fingerprint_column("text", words).alias("print")).checkpoint()
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    reached = connected_components(near_links(distinct, bits)).withColumnRenamed("node", "print")
    named = distinct.join(reached, "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    # Only fingerprints with a link take part in the second grouping.
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.join(smallest, "component").select("print", "component_id")
    return marked.join(names, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
