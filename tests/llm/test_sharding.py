"""Shards fit their limit, hold every document, and split only where they must."""

from __future__ import annotations

from collections import defaultdict

from collabscope.llm.sharding import shard_documents


def test_shards(spark):
    rows = [(i, "x" * (i * 37 % 400), "s") for i in range(600)] + [(700, "y" * 5000, "s"), (701, None, "s"), (None, "", "s")]
    rows += [(800, "copy" * 300, "s")] * 3
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = shard_documents(frame, 2000).collect()
    assert sorted((r["doc_id"] or -1, r["n_bytes"]) for r in got) == sorted((i or -1, len(t or "")) for i, t, _ in rows)
    shards = defaultdict(list)
    for r in got:
        assert len(r["shard"]) == r["depth"]
        shards[r["shard"]].append(r)
    sizes = {s: sum(r["n_bytes"] for r in held) for s, held in shards.items()}
    assert all(n <= 2000 or len({r["doc_id"] for r in shards[s]}) == 1 for s, n in sizes.items())
    for one in shards:
        assert not any(other != one and other.startswith(one) for other in shards)
        if one:  # with its sibling it would have been too large
            above = sum(n for s, n in sizes.items() if s.startswith(one[:-1]))
            assert above > 2000


def test_one_shard_and_none(spark):
    frame = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert {r["shard"] for r in shard_documents(frame, 10).collect()} == {""}
    assert shard_documents(frame.limit(0), 10).count() == 0
