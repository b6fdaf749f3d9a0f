"""Fingerprints, Golay keys, links and components against brute force."""

from __future__ import annotations

import numpy as np
import xxhash

from collabscope.llm.components import connected_components
from collabscope.llm.simhash import fingerprint, fuzzy_keys, linked_in_runs, near_codewords, near_duplicates


def plain_fingerprint(text: str, words: int = 4) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    parts = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, bits=4):
    parent = list(range(len(ids)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                parent[root(i)] = root(j)
    groups = {}
    for i, doc in enumerate(ids):
        groups.setdefault(root(i), []).append(doc)
    return {doc: min(groups[root(i)]) for i, doc in enumerate(ids)}


def test_fingerprint_equals_the_plain_definition():
    texts = ["", " \n ", "One", "a b c", "A b\tC d", "a b c d e f g a b c d e", "é É x y z w q", "the " * 50]
    for text in texts:
        assert fingerprint(text.encode()) == plain_fingerprint(text), text


def test_segments_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 23, 3000)
    other = one ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
    a, b = near_codewords(one), near_codewords(other)
    assert ((a[:, :, None] == b[:, None, :]) & (a[:, :, None] >= 0)).any((1, 2)).all()


def test_prints_up_to_four_bits_apart_share_a_key():
    rng = np.random.default_rng(2)
    for changed in range(5):
        one = rng.integers(0, 2**63, 400, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        flips = [sum(1 << int(b) for b in rng.choice(64, changed, replace=False)) for _ in one]
        both = [fuzzy_keys(p) for p in (one, one ^ np.array(flips, np.uint64))]
        keys = [{(r, k) for r, k in zip(*map(np.ndarray.tolist, b))} for b in both]
        assert {r for r, _ in keys[0] & keys[1]} == set(range(400))


def test_long_runs_connect_the_same_prints_as_all_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 3, dtype=np.uint64)
    prints = np.unique([int(c) ^ sum(1 << int(b) for b in rng.choice(64, 3)) for c in centres for _ in range(60)])
    prints = prints.astype(np.uint64)
    links = linked_in_runs(np.zeros(len(prints), np.int32), prints, 4).tolist()
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert len(links) < len(prints)
    names = {int(p): i for i, p in enumerate(prints)}
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        parent[root(names[a])] = root(names[b])
    expected = plain_components(range(len(prints)), [int(p) for p in prints])
    assert len({root(i) for i in range(len(prints))}) == len(set(expected.values()))


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = chain + [(1, 5), (5, 9), (9, 1), (7, 7), (200, 150), (200, 160)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    found = {r["node"]: r["component"] for r in rows}
    assert len(rows) == len(found)
    assert found == {i: 100 for i in range(100, 141)} | {1: 1, 5: 1, 9: 1, 150: 150, 160: 150, 200: 150}


def test_groups_equal_all_pairs_on_odd_rows(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(rng.choice(words, 150)) for _ in range(12)]
    rows = []
    for n, text in enumerate(texts):
        parts = text.split()
        for copy in range(6):
            changed = list(parts)
            changed[copy * 7] = "other" if copy else changed[0]
            rows.append((1000 - len(rows), " ".join(changed)))
        rows.append((2000 + n, text))
    rows += [(1, None), (2, ""), (3, " \t"), (4, "word"), (5, "WORD"), (6, "x " * 60_000), (6, "x " * 60_000)]
    frame = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = near_duplicates(frame).collect()
    prints = [plain_fingerprint(t or "") for _, t in rows]
    expected = plain_components([i for i, _ in rows], prints)
    assert sorted(map(tuple, got)) == sorted(
        (i, f"{p:016x}", expected[i]) for (i, _), p in zip(rows, prints)
    )


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
