"""Rising whole numbers in little space, with access to each and search within ranges."""

from __future__ import annotations

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ONES = _BITS.sum(axis=1)
# Place of the n-th set bit of a byte, by byte and n.
_PLACE = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.uint8)


class EliasFano:
    """A sequence of unsigned 64-bit numbers that never falls.

    The low bytes of each number are stored as they are. What is above them rises by
    little from one number to the next, and is stored in unary: a set bit for each
    number, after as many unset bits as its upper part is high.
    """

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, np.uint64)
        self.size = len(values)
        highest = int(values[-1]) if self.size else 0
        spread = max(1, highest // max(1, self.size))
        width = min(8, -(-spread.bit_length() // 8))
        self.low = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
        upper = values >> np.uint64(8 * width) if width < 8 else np.zeros(self.size, np.uint64)
        places = upper.astype(np.int64) + np.arange(self.size)
        bits = np.zeros((int(places[-1]) if self.size else 0) + 1, np.uint8)
        bits[places] = 1
        self.upper = np.packbits(bits, bitorder="little")
        self._before = np.concatenate([[0], np.cumsum(_ONES[self.upper], dtype=np.int64)])

    def __len__(self) -> int:
        return self.size

    @property
    def nbytes(self) -> int:
        return self.low.nbytes + self.upper.nbytes

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The numbers at an array of places."""
        byte = np.searchsorted(self._before, index, side="right") - 1
        place = 8 * byte + _PLACE[self.upper[byte], index - self._before[byte]]
        whole = np.zeros((len(index), 8), np.uint8)
        whole[:, : self.low.shape[1]] = self.low[index]
        value = whole.view("<u8")[:, 0].astype(np.uint64)
        if self.low.shape[1] < 8:
            value |= (place - index).astype(np.uint64) << np.uint64(8 * self.low.shape[1])
        return value

    def successor(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of the first number in ``start`` to ``end`` (exclusive) that isn't below the value; else ``end``."""
        start, end = start.astype(np.int64), end.astype(np.int64)
        open_ = np.flatnonzero(start < end)
        while len(open_):
            middle = (start[open_] + end[open_]) >> 1
            below = self[middle] < values[open_]
            start[open_[below]] = middle[below] + 1
            end[open_[~below]] = middle[~below]
            open_ = open_[start[open_] < end[open_]]
        return start
