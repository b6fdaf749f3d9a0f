"""Packing of tokenized documents into sequences of a fixed number of tokens.

Only the number of pieces of each length matters for how they fit together, and
there are no more lengths than tokens in a sequence. So the plan is made from the
length histogram, whatever the size of the corpus: a linear program over
configurations (which lengths share a sequence). Multiplicative weights price
the lengths, a knapsack over the prices finds the best configuration, and it is
taken as often as whole counts allow. A small corpus is priced as several copies
of itself, and the counts are divided and rounded afterwards. What rounding
leaves is filled up by best fit, largest pieces first. Pieces then look up their place in the plan by length
and by their number among the pieces of that length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from collabscope.llm.texts import text_bytes
from collabscope.session import new_work_dir
from collabscope.sources.sinks import write_stage

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"

# Priced configurations before best fit takes over, and how much a price falls as its length is used up.
PRICED = 300
PRICE_STEP = 0.5

# Pieces of each length, on average, that are priced at least; smaller corpora are copied until they have them.
PRICED_PIECES = 16

# The vocabulary's one special token, where it stands in a text.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# How a text is split before byte pairs are merged; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_pair_encoder(path: str | None) -> Callable[[str], np.ndarray]:
    """What turns a text into the ids of a rank file; by default ``VOCABULARY`` in the folder ``TOKENIZER_DIR`` names.

    Texts with white space too long for the rank file's pattern are encoded by the
    slower tokenizer of the same name, whose JSON file lies beside it.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
    slow = cache(lambda: Tokenizer.from_file(f"{os.path.splitext(path)[0]}.json"))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(slow().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def piece_starts(tokens: int, size: int) -> list[int]:
    """Where a document's pieces start: whole sequences at its end, what is left over first."""
    first = tokens % size if tokens > size else 0
    return [*([0] if first else []), *range(first, tokens, size)]


def tokenized_pieces(documents: DataFrame, size: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece of every document.

    A document is its token ids and ``END_OF_TEXT``; null texts count as empty.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(vocabulary)
        for batch in batches:
            rows, numbers, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(text_bytes(batch["text"])):
                ids = np.append(encode(text.decode()), END_OF_TEXT).astype("<u4")
                for number, start in enumerate(begins := piece_starts(len(ids), size)):
                    end = begins[number + 1] if number + 1 < len(begins) else len(ids)
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                 *(pa.array(c, pa.int64()) for c in (starts, lengths, sums))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_configuration(lengths: np.ndarray, prices: np.ndarray, size: int) -> np.ndarray:
    """The lengths (with repeats) that fit into ``size`` and have the highest total price."""
    value, taken = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    fits = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for room in range(1, size + 1):
        value[room] = value[room - 1]
        if fits[room]:
            total = value[room - lengths[: fits[room]]] + prices[: fits[room]]
            best = int(total.argmax())
            if total[best] > value[room]:
                value[room], taken[room] = total[best], lengths[best]
    found, room = [], size
    while room:
        if taken[room]:
            found.append(taken[room])
        room -= taken[room] or 1
    return np.array(found)


def _fill(left: np.ndarray, room: int) -> list[int]:
    """Lengths still left that fill ``room`` best: the least waste with one or two, then what else fits."""
    found: list[int] = []
    while room > 0 and (fitting := np.flatnonzero(left[: room + 1])).size:
        largest = int(fitting[-1])
        pick = [largest]
        if largest < room:
            # For each length the largest other one that still fits beside it.
            below = np.maximum.accumulate(np.where(left[: room + 1] > 0, np.arange(room + 1), 0))
            other = below[room - fitting]
            waste = room - fitting - other
            waste[(other == fitting) & (left[fitting] < 2)] = room
            best = len(fitting) - 1 - int(waste[::-1].argmin())
            if waste[best] < room - largest:
                pick = [int(fitting[best]), int(other[best])] if other[best] else [int(fitting[best])]
        for length in pick:
            left[length] -= 1
            room -= length
        found += pick
    for length in found:
        left[length] += 1
    return found


def _filled(left: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Configurations made one after another: the largest length left and what fills up its sequence."""
    left, plan = left.copy(), []
    while left.any():
        largest = int(np.flatnonzero(left)[-1])
        left[largest] -= 1
        configuration = [largest, *_fill(left, size - largest)]
        left[largest] += 1
        used, times = np.unique(configuration, return_counts=True)
        sequences = int((left[used] // times).min())
        left[used] -= times * sequences
        plan.append((configuration, sequences))
    return plan


def _best_fit(left: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Best fit, largest lengths first; sequences with the same content are placed together."""
    rooms: list[list[tuple[list[int], int]]] = [[] for _ in range(size + 1)]
    for length in np.flatnonzero(left)[::-1].tolist():
        pieces = int(left[length])
        while pieces:
            room = next((r for r in range(length, size) if rooms[r]), size)
            held, sequences = rooms[room].pop() if room < size else ([], pieces)
            taken = min(sequences, pieces)
            if room == size:  # new sequences take as many of this length as they hold
                each = min(size // length, pieces)
                taken = pieces // each
                rooms[size - each * length].append(([length] * each, taken))
                pieces -= each * taken
                continue
            if sequences > taken:
                rooms[room].append((held, sequences - taken))
            rooms[room - length].append(([*held, length], taken))
            pieces -= taken
    return [entry for room in rooms for entry in room]


def _rounded(
    priced: Counter[tuple[int, ...]], demand: np.ndarray, copies: int
) -> tuple[list[tuple[list[int], int]], np.ndarray]:
    """Configurations for one of ``copies`` equal demands, and the pieces that they leave.

    Whole shares come first, then one more sequence for each broken share, the
    largest first, as long as its pieces are left.
    """
    left, plan = demand.copy(), []
    shares = sorted(priced.items(), key=lambda entry: (-(entry[1] % copies), entry[0]))
    whole = [(lengths, sequences // copies) for lengths, sequences in shares]
    broken = [(lengths, 1) for lengths, sequences in shares if sequences % copies]
    for lengths, wanted in whole + broken:
        used, times = np.unique(lengths, return_counts=True)
        sequences = min(wanted, int((left[used] // times).min()))
        if sequences:
            left[used] -= times * sequences
            plan.append((list(lengths), sequences))
    return plan, left


def packing_plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Configurations and how many sequences have each; together they hold every counted piece once."""
    demand = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        demand[length] = count
    copies = max(1, -(-PRICED_PIECES * np.count_nonzero(demand[:size]) // max(1, int(demand[:size].sum()))))
    supply = demand * copies
    left = supply.copy()
    priced: Counter[tuple[int, ...]] = Counter()
    prices = (np.arange(size + 1) / size) ** 1.25
    for _ in range(PRICED):
        lengths = np.flatnonzero(left[:size])
        if left[:size].sum() < 4 * len(lengths) or not len(lengths):
            break
        used, times = np.unique(best_configuration(lengths, prices[lengths], size), return_counts=True)
        sequences = int((left[used] // times).min())
        if sequences:
            left[used] -= times * sequences
            priced[tuple(np.repeat(used, times).tolist())] += sequences
        prices[used] *= 1 - PRICE_STEP * np.clip(times * max(sequences, 1) / supply[used], 0.02, 1)
    rounded, left = _rounded(priced, demand, copies)
    # What rounding left is filled up in two ways; a few dozen pieces may need a sequence less without prices.
    plans = [rounded + _filled(left, size), rounded + _best_fit(left, size), _best_fit(demand, size)]
    return min(plans, key=lambda plan: sum(sequences for _, sequences in plan))


def _places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows of (length, first number, first sequence, offset), sorted: pieces from that number on go there in turn."""
    rows, given, sequence = [], {}, 0
    for lengths, sequences in plan:
        offset = 0
        for length in lengths:
            rows.append((length, given.get(length, 0), sequence, offset))
            given[length] = given.get(length, 0) + sequences
            offset += length
        sequence += sequences
    return np.array(sorted(rows), np.int64).reshape(len(rows), 4)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place among the sequences, without gaps.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``size``) and should
    be saved, as it is read several times. Numbers within a length are given out
    in two steps, so that a common length is numbered by many tasks.
    """
    tasks = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1024))
    dealt = pieces.withColumn("__part", tasks)
    counts = dealt.groupBy("length", "__part").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(packing_plan(histogram, size))
    starts = places[:, 0] << 40 | places[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        wanted = length.to_numpy().astype(np.int64) << 40 | number.to_numpy()
        at = np.searchsorted(starts, wanted, side="right") - 1
        sequence = places[at, 2] + (wanted - starts[at])
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(places[at, 3])], names=["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first"))
    within = Window.partitionBy("length", "__part").orderBy("doc_id", "piece")
    numbered = dealt.withColumn("__number", F.row_number().over(within) - 1).join(first, ["length", "__part"])
    placed = numbered.withColumn("__place", place("length", F.col("__number") + F.col("__first")))
    return placed.select(*pieces.columns, "__place.sequence_id", "__place.offset")


def pack_documents(documents: DataFrame, size: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Every piece of every document and its place in sequences of at most ``size`` tokens.

    Documents of up to ``size`` tokens stay whole; longer ones are cut into whole
    sequences, after a first piece with what is left over. Null and empty texts are
    one token. Repeated rows are packed each on its own; other columns are left out.
    """
    folder = new_work_dir(documents.sparkSession, "packing")
    return pack(write_stage(tokenized_pieces(documents, size, vocabulary), f"{folder}/pieces"), size)
