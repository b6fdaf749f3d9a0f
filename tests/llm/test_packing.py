"""Token ids against the reference tokenizer, and packings that hold every token once."""

from __future__ import annotations

import math
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from collabscope.llm.packing import best_configuration, pack_documents, packing_plan, piece_starts


def reference_ids(text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def best_fit_decreasing(lengths, size: int) -> int:
    """Sequences used when each piece, largest first, goes where the least room is left."""
    rooms: list[int] = []
    for length in sorted(map(int, lengths), reverse=True):
        at = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else size) - length)
    return len(rooms)


def test_only_long_documents_are_cut_with_the_short_piece_first():
    assert piece_starts(1, 8) == [0]
    assert piece_starts(8, 8) == [0]
    assert piece_starts(9, 8) == [0, 1]
    assert piece_starts(16, 8) == [0, 8]
    assert piece_starts(21, 8) == [0, 5, 13]


def test_best_configuration_equals_trying_all():
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = np.unique(rng.integers(2, 12, 4))
        prices = rng.random(len(lengths))

        def best(room):
            return max([0.0, *(p + best(room - n) for n, p in zip(lengths, prices) if n <= room)])

        chosen = best_configuration(lengths, prices, 17)
        assert chosen.sum() <= 17
        total = sum(prices[np.searchsorted(lengths, n)] for n in chosen)
        assert abs(total - best(17)) < 1e-9


def test_plans_hold_every_piece_in_no_more_sequences_than_best_fit():
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(1, 101, 4000), np.full(999, 51), rng.integers(34, 50, 500), [100, 1], []):
        counts = Counter(int(n) for n in lengths)
        plan = packing_plan(counts, 100)
        held = Counter()
        for configuration, times in plan:
            assert sum(configuration) <= 100
            for length in configuration:
                held[length] += times
        assert held == counts
    for lengths in (rng.integers(1, 101, 4000), rng.integers(10, 60, 3000), rng.integers(1, 101, 100)):
        used = sum(times for _, times in packing_plan(Counter(map(int, lengths)), 100))
        assert lengths.sum() / 100 <= used <= best_fit_decreasing(lengths, 100)


def test_a_small_corpus_is_priced_too():
    lengths = np.random.default_rng(1).integers(10, 60, 150)
    used = sum(times for _, times in packing_plan(Counter(map(int, lengths)), 100))
    assert used == math.ceil(lengths.sum() / 100) < best_fit_decreasing(lengths, 100)


def test_documents_fill_sequences_without_gaps(spark):
    texts = [
        None, "", " ", "a", "It's 3 o'clock <|endoftext|> déjà vu\n\n  x", "word " * 700, "one two " * 90, "same", "same",
        "z" * 3000, " " * 1_000_000 + "x\n", "a" + "\n" * 1_000_000 + "b", "a  <|endoftext|>  b", *(f"number {i} " * (i % 40) for i in range(200)),
    ]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(frame.repartition(4), 64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for i, text in enumerate(texts):
        ids = reference_ids(text)
        mine = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in mine] == list(range(len(mine)))
        assert [r["start"] for r in mine] == piece_starts(len(ids), 64)
        for r in mine:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
        assert sum(r["length"] for r in mine) == len(ids)


def test_repeated_rows_and_no_rows(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    rows = pack_documents(frame, 64).collect()
    assert len(rows) == 3 and len({(r["sequence_id"], r["offset"]) for r in rows}) == 3
    assert pack_documents(frame.limit(0), 64).count() == 0
