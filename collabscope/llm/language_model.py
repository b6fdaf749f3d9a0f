"""Log-probabilities of texts under an n-gram model learnt from the corpus.

The model is a trie cut into slices by context. A slice holds contexts, pointers to
the words seen after each, and their smoothed probabilities, as rising sequences in
Elias-Fano form and 16-bit logarithms. It is never put together or sent around:
documents are dealt into parts, every part sends its different n-grams once to the
slices they belong to, with its counts of them, and a slice answers with
probabilities once it has everyone's counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collabscope.llm.elias_fano import EliasFano
from collabscope.llm.texts import text_bytes, text_groups

# Words before a word that the model looks at, plus the word itself.
ORDER = 2
# Taken from every count and given to words not seen in a context.
DISCOUNT = 0.75
# Tokens of a part of the corpus and of a slice of the model, on average.
PART_TOKENS = 3_000_000
SLICE_TOKENS = 1_500_000
# Words that occur this often have their followers dealt to several slices.
FREQUENT = 2_000_000

# Probabilities are stored as -log2 in steps of 1/4096; the last code stands for none.
STEPS = 4096
NONE = 0xFFFF
GROUP_BYTES = 16 << 20


def _mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """One 64-bit key of two."""
    x = np.asarray(a, np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(b, np.uint64)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


# No word holds a space, so these are no word's keys.
END, START = (np.uint64(xxhash.xxh64_intdigest(name)) for name in (b"text end", b"text start"))


class _Numbers(dict):
    """Words numbered as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the different tokens (rising), the tokens of all texts as places there, and tokens of each text.

    A text is its words, with A to Z lower-cased, and an end. Words are told apart by
    their 64-bit hash.
    """
    numbers, found = _Numbers({None: 0}), []
    for text in texts:
        words = text.lower().split()
        words.append(None)
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    keys = np.fromiter((xxhash.xxh64_intdigest(w) if w is not None else int(END) for w in numbers), np.uint64, len(numbers))
    keys, place = np.unique(keys, return_inverse=True)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return keys, place[np.concatenate([np.empty(0, np.int32), *found])], sizes


def ngrams(keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For two words up to ``order``: context and word keys of the different n-grams, and each token's n-gram.

    N-grams come in the order of their contexts' keys where these are words, and
    always in an order that depends only on which n-grams there are.
    """
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    contexts, start, last = keys, START, ids
    for length in range(1, order):
        # The token before is the context, or the text's start.
        contexts = np.append(contexts, start)
        before = np.roll(last, 1)
        before[first] = len(contexts) - 1
        pairs, last = np.unique(before.astype(np.int64) * len(keys) + ids, return_inverse=True)
        context, word = contexts[pairs // len(keys)], keys[pairs % len(keys)]
        yield _mixed(context, length), word, last
        contexts, start = _mixed(context, word), _mixed(start, START)


@dataclass(frozen=True)
class Corpus:
    """Totals of the training tokens, and the words whose followers are spread over several slices."""

    tokens: int
    words: int
    all_tokens: int
    frequent: dict[int, int]

    @property
    def parts(self) -> int:
        return -(-self.all_tokens // PART_TOKENS) or 1

    @property
    def slices(self) -> int:
        return -(-self.all_tokens // SLICE_TOKENS) or 1

    def spread(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many slices each context's followers are dealt to, and its count where these are several (else 0)."""
        known = np.array(sorted((int(_mixed(k, 1)), n) for k, n in self.frequent.items()), np.uint64).reshape(-1, 2)
        if not len(known):
            return np.ones(len(contexts), np.int64), np.zeros(len(contexts), np.int64)
        at = np.minimum(np.searchsorted(known[:, 0], contexts), len(known) - 1)
        count = np.where(known[at, 0] == contexts, known[at, 1], 0).astype(np.int64)
        return np.clip(-(-count // FREQUENT), 1, self.slices), count

    def slice_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        share = words % self.spread(contexts)[0].astype(np.uint64)
        slices = np.uint64(self.slices)
        return ((_mixed(contexts, 0) % slices + share) % slices).astype(np.int32)


def corpus_totals(documents: DataFrame) -> Corpus:
    """Totals of ``documents`` (text, learn): those with ``learn`` are the training documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, learn = text_bytes(batch["text"]), batch["learn"].to_numpy(zero_copy_only=False)
            for start, group in text_groups(texts, GROUP_BYTES):
                keys, ids, sizes = tokens(group)
                train = np.repeat(learn[start : start + len(group)], sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), *(pa.array(np.bincount(i, minlength=len(keys))) for i in (ids[train], ids))],
                    names=["word", "n", "n_all"],
                )

    words = documents.select("text", "learn").mapInArrow(counted, "word long, n long, n_all long")
    words = words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all"))
    # At most one word in FREQUENT tokens is that frequent.
    frequent = F.collect_list(F.when(F.col("n") > FREQUENT, F.struct("word", "n")))
    n, different, n_all, often = words.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum("n_all"), frequent).first()
    found = {word % 2**64: count for word, count in often}
    if int(END) in found:  # every text has an end, and a start
        found[int(START)] = found[int(END)]
    return Corpus(n or 0, different, n_all or 0, found)


def _codes(probabilities: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit logarithms; zero becomes ``NONE``."""
    with np.errstate(divide="ignore"):
        return np.minimum(-np.log2(probabilities) * STEPS + 0.5, NONE).astype(np.uint16)


def _values(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == NONE, 0.0, np.exp2(-codes.astype(np.float64) / STEPS))


class TrieSlice:
    """Contexts, the words seen after them, and their probabilities.

    Built from n-grams (context key, upper half of the word's key, count), repeats
    allowed. ``spread`` says what ``Corpus.spread`` does: the followers of a context
    that is dealt to several slices are counted here and scaled up.
    """

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, corpus: Corpus):
        seen = counts > 0
        contexts, words, counts = contexts[seen], words[seen].astype(np.uint64), counts[seen]
        keys, place = np.unique(contexts, return_inverse=True)
        # Words are stored relative to their context, so the whole level rises.
        children, child = np.unique(place.astype(np.uint64) << np.uint64(32) | words, return_inverse=True)
        counts = np.bincount(child, counts, len(children))
        parent = (children >> np.uint64(32)).astype(np.int64)
        followers = np.bincount(parent, minlength=len(keys))
        slices, known = corpus.spread(keys)
        total = np.where(known > 0, known, np.bincount(parent, counts, len(keys)))
        self.contexts, self.children = EliasFano(keys), EliasFano(children)
        self.pointers = EliasFano(np.concatenate([[0], np.cumsum(followers)]))
        self.probabilities = _codes((counts - DISCOUNT) / total[parent])
        self.rest = _codes(np.minimum(1.0, DISCOUNT * followers * slices / np.maximum(total, 1)))

    def find(self, contexts: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each word's probability in its context, and of what each context leaves to shorter ones.

        ``sizes`` says how many of the words belong to each context. An unknown
        context leaves everything.
        """
        last = len(self.contexts)
        place = self.contexts.successor(contexts, np.zeros(len(contexts)), np.full(len(contexts), last))
        known = place < last
        known[known] = self.contexts[place[known]] == contexts[known]
        rest = np.zeros(len(contexts), np.uint16)
        rest[known] = self.rest[place[known]]
        place[~known] = 0
        start, end = (self.pointers[place + step].astype(np.int64) if last else place for step in (0, 1))
        end = np.where(known, end, start)
        wanted = np.repeat(place, sizes).astype(np.uint64) << np.uint64(32) | words.astype(np.uint64)
        start, end = np.repeat(start, sizes), np.repeat(end, sizes)
        at = self.children.successor(wanted, start, end)
        found = np.flatnonzero(at < end)
        found = found[self.children[at[found]] == wanted[found]]
        codes = np.full(len(words), NONE, np.uint16)
        codes[found] = self.probabilities[at[found]]
        return codes, rest


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal neighbours."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)
    return starts, np.diff(np.append(starts, len(values)))


class _Part:
    """The tokens and n-grams of one part of the corpus, and which slice knows about each."""

    def __init__(self, documents: pa.Table, corpus: Corpus, order: int):
        texts = [t for chunk in documents["text"].chunks for t in text_bytes(chunk)]
        self.keys, self.ids, self.sizes = tokens(texts)
        self.train = np.repeat(documents["learn"].to_numpy(), self.sizes)
        self.homes = (_mixed(self.keys, 0) % np.uint64(corpus.slices)).astype(np.int32)
        grams = list(ngrams(self.keys, self.ids, self.sizes, order))
        self.places = [place for _, _, place in grams]
        contexts, words = (np.concatenate([np.empty(0, np.uint64), *(g[i] for g in grams)]) for i in (0, 1))
        offsets = np.cumsum([0, *(len(g[0]) for g in grams)])
        counts = [np.bincount(p[self.train], minlength=len(g[0])) for g, p in zip(grams, self.places)]
        self.offsets, self.words = offsets, words
        self.slices = corpus.slice_of(contexts, words)
        # By slice; within one, equal contexts stay side by side.
        self.order = np.argsort(self.slices, kind="stable")
        self.contexts = contexts
        self.counts = np.concatenate([np.empty(0, np.int64), *counts])


_ASKED = "slice int, part int, keys binary, seen binary, contexts binary, sizes binary, words binary, counts binary"


def _asked(part: int, own: _Part, slices: int) -> pa.Table:
    """One row for each slice: words with counts, and contexts with their words and counts."""
    by_home = np.argsort(own.homes, kind="stable")
    word_ends = np.searchsorted(own.homes[by_home], np.arange(slices + 1))
    gram_ends = np.searchsorted(own.slices[own.order], np.arange(slices + 1))
    seen, rows = np.bincount(own.ids[own.train], minlength=len(own.keys)), []
    for number in range(slices):
        words = by_home[word_ends[number] : word_ends[number + 1]]
        grams = own.order[gram_ends[number] : gram_ends[number + 1]]
        if not len(words) and not len(grams):
            continue
        starts, sizes = _runs(own.contexts[grams])
        columns = (
            own.keys[words], seen[words], own.contexts[grams][starts], sizes.astype(np.uint32),
            (own.words[grams] >> np.uint64(32)).astype(np.uint32), own.counts[grams].astype(np.uint32),
        )
        rows.append((number, part, *(c.tobytes() for c in columns)))
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 6]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in _ASKED.split(", ")])


def _answered(asked: pa.Table, corpus: Corpus) -> pa.Table:
    """What a slice says to every part: training counts of its words, and the codes that ``TrieSlice.find`` gives."""

    def joined(name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
        values = [np.frombuffer(v, kind) for v in asked[name].to_pylist()]
        return np.concatenate(values), np.cumsum([len(v) for v in values])[:-1]

    (keys, key_ends), (seen, _) = joined("keys", np.uint64), joined("seen", np.int64)
    (contexts, context_ends), (sizes, _) = joined("contexts", np.uint64), joined("sizes", np.uint32)
    (words, word_ends), (counts, _) = joined("words", np.uint32), joined("counts", np.uint32)
    _, place = np.unique(keys, return_inverse=True)
    totals = np.bincount(place, seen).astype(np.int64)[place]
    trie = TrieSlice(np.repeat(contexts, sizes), words, counts, corpus)
    codes, rest = trie.find(contexts, sizes, words)
    answers = [np.split(v, ends) for v, ends in ((totals, key_ends), (codes, word_ends), (rest, context_ends))]
    columns = [asked["part"].combine_chunks(), asked["slice"].combine_chunks()]
    columns += [pa.array([v.tobytes() for v in a], pa.binary()) for a in answers]
    return pa.table(columns, names=["part", "slice", "totals", "codes", "rest"])


def _scored(documents: pa.Table, answers: pa.Table, corpus: Corpus, order: int) -> pa.Table:
    """The documents of a part with their scores, from the answers of all slices."""
    own, answers = _Part(documents, corpus, order), answers.sort_by("slice")
    totals, codes, rest = (
        np.frombuffer(b"".join(answers[name].to_pylist()), kind)
        for name, kind in (("totals", np.int64), ("codes", np.uint16), ("rest", np.uint16))
    )
    count = np.empty(len(own.keys), np.int64)
    count[np.argsort(own.homes, kind="stable")] = totals
    # Runs of equal contexts are cut where the slice changes, as they were asked.
    asked, slices = own.contexts[own.order], own.slices[own.order]
    cut = np.ones(len(asked), bool)
    cut[1:] = (asked[1:] != asked[:-1]) | (slices[1:] != slices[:-1])
    probability, left = np.empty(len(asked)), np.empty(len(asked))
    probability[own.order], left[own.order] = _values(codes), _values(rest)[np.cumsum(cut) - 1]

    single = (count + 0.5) / (corpus.tokens + 0.5 * (corpus.words + 1))
    likely = single[own.ids]
    for place, offset in zip(own.places, own.offsets):
        likely = probability[offset + place] + left[offset + place] * likely
    first = np.concatenate([[0], np.cumsum(own.sizes)[:-1]]).astype(np.int64)
    return pa.table({
        "doc_id": documents["doc_id"],
        "n_tokens": own.sizes,
        "n_known": np.add.reduceat((count > 0)[own.ids].astype(np.int64), first),
        "train_tokens": np.full(len(first), corpus.tokens),
        "base_score": np.add.reduceat(np.log10(single)[own.ids], first),
        "score": np.add.reduceat(np.log10(likely), first),
    })


def score_texts(documents: DataFrame, learn: Column, order: int = ORDER) -> DataFrame:
    """Log10 probability of every text under a model of n-grams of up to ``order`` words.

    ``documents`` has ``doc_id`` and ``text``; the model learns from the rows that
    ``learn`` picks. Returns ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (from word
    counts alone) and ``score``. Probabilities are interpolated: each context keeps a
    discounted share for the words seen after it and leaves the rest to the next
    shorter one.

    Null and empty texts are a single end. Repeated rows are scored, and learnt
    from, each on its own. With nothing to learn from, both scores are 0. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    corpus = corpus_totals(texts)
    parts = F.pmod(F.xxhash64("doc_id", "text"), F.lit(corpus.parts)).cast("int")
    dealt = texts.withColumn("part", parts)

    def ask(rows: pa.Table) -> pa.Table:
        return _asked(rows["part"][0].as_py(), _Part(rows, corpus, order), corpus.slices)

    asked = dealt.groupBy("part").applyInArrow(ask, _ASKED)
    answers = asked.groupBy("slice").applyInArrow(
        lambda rows: _answered(rows, corpus), "part int, slice int, totals binary, codes binary, rest binary"
    )
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        lambda rows, found: _scored(rows, found, corpus, order),
        f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
