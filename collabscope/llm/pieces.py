"""SentencePiece encoding and decoding of whole batches with numpy.

The different words of a batch are encoded together: all of them lie one after
another in one array of pieces, pairs of neighbours are looked up in a sorted
table of all merges, and every word merges its best pair at the same time, until
no word has one left. That is how a byte-pair model is defined, so the ids are
those of the SentencePiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from collabscope.llm.texts import text_bytes

MODEL = "piece_bpe_32k.model"
SPACE = "▁"

# No piece has a space after another character, so texts can be cut there.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NONE = np.iinfo(np.int64).max


class PieceModel:
    """The pieces of a byte-pair model with byte fallback, as tables for numpy."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) for i in range(n)]
        self._bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in range(n) if model.is_byte(i)}
        pieces = {model.id_to_piece(i): i for i in range(n) if not special[i] and not model.is_byte(i)}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a model with spaces inside its pieces can't be cut into words")
        self._characters = {piece: i for piece, i in pieces.items() if len(piece) == 1}
        self._size = n + 0x110000
        self._n = n
        # Every way to make a piece of two: the key of the pair, and the rank of the piece (best score first).
        rank = np.empty(n, np.int64)
        rank[np.argsort([-model.get_score(i) for i in range(n)], kind="stable")] = np.arange(n)
        self._by_rank = np.argsort(rank)
        merges = sorted(
            (pieces[piece[:cut]] * self._size + pieces[piece[cut:]], rank[i])
            for piece, i in pieces.items() for cut in range(1, len(piece)) if piece[:cut] in pieces and piece[cut:] in pieces
        )
        self._pairs, self._ranks = np.array(merges, np.int64).reshape(len(merges), 2).T
        self._texts = [b"" if special[i] else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
        for value, i in self._bytes.items():
            self._texts[i] = bytes([value])

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; unknown characters become their bytes."""
        known, n = self._characters, self._n
        symbols = np.array([known.get(c, n + ord(c)) for word in words for c in word], np.int64)
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
        done_owner, done_symbols = [], []
        while len(symbols) > 1:
            keys = symbols[:-1] * self._size + symbols[1:]
            at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
            rank = np.where((self._pairs[at] == keys) & (owner[:-1] == owner[1:]), self._ranks[at], _NONE)
            rank = np.append(rank, _NONE)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            # Words without a pair are finished.
            finished = best == _NONE
            if finished.any():
                done_owner.append(owner[finished])
                done_symbols.append(symbols[finished])
                left = ~finished
                symbols, owner, rank, best = symbols[left], owner[left], rank[left], best[left]
                if not len(symbols):
                    break
            merged = rank == best
            # Of overlapping pairs, as in "aaa", every other one is taken.
            place = np.arange(len(merged))
            run = place - np.maximum.accumulate(np.where(merged, -1, place))
            merged &= run % 2 == 1
            symbols[merged] = self._by_rank[best[merged]]
            kept = ~np.append(False, merged[:-1])
            symbols, owner = symbols[kept], owner[kept]
        owner = np.concatenate([*done_owner, owner])
        symbols = np.concatenate([*done_symbols, symbols])
        order = np.argsort(owner, kind="stable")
        results: list[list[int]] = [[] for _ in words]
        for word, symbol in zip(owner[order].tolist(), symbols[order].tolist()):
            if symbol < n:
                results[word].append(symbol)
            else:
                results[word].extend(self._bytes[b] for b in chr(symbol - n).encode())
        return results

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        cut = [_WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        words = list(dict.fromkeys(word for text in cut for word in text))
        ids = dict(zip(words, self.encode_words(words))) if words else {}
        return [[i for word in text for i in ids[word]] for text in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space put before every text is taken away again."""
        text = b"".join(map(self._texts.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ")


@cache
def piece_model(path: str | None) -> PieceModel:
    """The model of a file; by default ``MODEL`` in the folder ``TOKENIZER_DIR`` names."""
    return PieceModel(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


# Texts are encoded in groups of about this many characters.
GROUP = 1 << 21


def encode_documents(documents: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``restored`` (whether decoding gives the text again) for every document.

    Null and empty texts have no ids. A text with the character that stands for a
    space in the model (U+2581) is decoded with a space there. Repeated rows are
    encoded alike; other columns are left out.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            texts = [t.decode() for t in text_bytes(batch["text"])]
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and size < GROUP:
                    size += len(texts[end])
                    end += 1
                ids = pieces.encode(texts[start:end])
                restored = [pieces.decode(i) == text for i, text in zip(ids, texts[start:end])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, end - start), pa.array(ids, pa.list_(pa.int32())), pa.array(restored)],
                    names=["doc_id", "ids", "restored"],
                )
                start = end

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>, restored boolean")
