"""Sorted integer keys with values, in Elias-Fano form, read in place from a file.

A key's upper bits are written in unary: a one for each key, and a zero after the
last key of each upper part.  Its lower bits stand in a plain array.  Looking up a
key finds the zeros that enclose its upper part and searches the few keys between.
"""

from __future__ import annotations

from math import ceil

import numpy as np

WORD = 64
HEADER = 6
#: Keys looked up at once, so that what is computed on the way stays in the processor's cache.
LOOKED_UP = 1 << 14
#: Types of values, by their place in this list.
KINDS = ["<u1", "<u2", "<u4", "<u8", "<i8", "<f4"]


def encode(keys: np.ndarray, values: np.ndarray, universe_bits: int) -> bytes:
    """Serialise rising ``uint64`` keys below ``2**universe_bits`` and their values."""
    count = len(keys)
    # Up to four times as many upper parts as keys take less room than another byte for each key.
    low_bytes = max(0, ceil((universe_bits - np.log2(count) - 2) / 8))
    upper = (keys >> np.uint64(8 * low_bytes)).astype(np.int64) if low_bytes < 8 else np.zeros(count, np.int64)
    places = upper - upper[0] + np.arange(count)
    bits = np.zeros(-(-(int(places[-1]) + 2) // WORD) * WORD, np.uint8)
    bits[places] = 1
    zeros = np.cumsum(WORD - bits.reshape(-1, WORD).sum(axis=1, dtype=np.int64))
    zeros = np.concatenate([[0], zeros[:-1]]).astype("<i8")
    lower = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :low_bytes]
    parts = [zeros.tobytes(), np.packbits(bits, bitorder="little").tobytes(), lower.tobytes(), values.tobytes()]
    kind = KINDS.index(np.dtype(values.dtype).newbyteorder("<").str.replace("|", "<"))
    body = b"".join(parts)
    head = np.array([HEADER * 8 + len(body), count, low_bytes, int(upper[0]), len(zeros), kind], "<i8")
    return head.tobytes() + body


class Level:
    """One serialised block; arrays are views of the given buffer."""

    def __init__(self, buffer: np.ndarray):
        _, self.count, self.low_bytes, self.first, words, kind = np.frombuffer(buffer[: HEADER * 8].tobytes(), "<i8").tolist()
        width = np.dtype(KINDS[kind]).itemsize
        cuts = np.cumsum([HEADER * 8, 8 * words, 8 * words, self.count * self.low_bytes, self.count * width])
        zeros, bits, lower, values = (buffer[a:b] for a, b in zip(cuts, cuts[1:], strict=False))
        self.zeros, self.bits = _typed(zeros, "<i8"), _typed(bits, "<u8")
        self.lower = lower.reshape(self.count, self.low_bytes)
        self.values = _typed(values, KINDS[kind])

    def _keys_before_zero(self, nth: np.ndarray) -> np.ndarray:
        """How many keys stand before the ``nth`` zero, from 0; all beyond the last zero."""
        word = np.searchsorted(self.zeros, nth, side="right") - 1
        unset, skipped, inside = ~self.bits[word], nth - self.zeros[word], np.zeros(len(nth), np.int64)
        for step in (32, 16, 8, 4, 2, 1, 1):  # passes over as many bits where the zero lies behind them
            zeros = np.bitwise_count(unset & np.uint64((1 << step) - 1)).astype(np.int64)
            beyond = zeros <= skipped
            skipped, inside = skipped - zeros * beyond, inside + step * beyond
            unset = unset >> (step * beyond).astype(np.uint64)
        return np.where(inside < WORD, word * WORD + inside - nth, self.count)

    def first_key(self) -> int:
        upper = self.first << (8 * self.low_bytes) if self.low_bytes < 8 else 0
        return upper + int(self._lower_at(np.zeros(1, np.int64))[0])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1."""
        parts = [self._find(keys[i : i + LOOKED_UP]) for i in range(0, len(keys), LOOKED_UP)]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def _find(self, keys: np.ndarray) -> np.ndarray:
        shift = np.uint64(8 * self.low_bytes)
        upper = (keys >> shift).astype(np.int64) - self.first if self.low_bytes < 8 else np.zeros(len(keys), np.int64)
        low = np.where(upper > 0, self._keys_before_zero(np.maximum(upper - 1, 0)), 0)
        end = high = np.where(upper >= 0, self._keys_before_zero(np.maximum(upper, 0)), 0)
        wanted = keys & ((np.uint64(1) << shift) - np.uint64(1)) if self.low_bytes < 8 else keys
        while (open_ := low < high).any():
            middle = (low + high) // 2
            below = open_ & (self._lower_at(np.minimum(middle, self.count - 1)) < wanted)
            low, high = np.where(below, middle + 1, low), np.where(open_ & ~below, middle, high)
        at = np.minimum(low, self.count - 1)
        return np.where((low < end) & (self._lower_at(at) == wanted), at, -1)

    def _lower_at(self, at: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(at), 8), np.uint8)
        wide[:, : self.low_bytes] = self.lower[at]
        return wide.view("<u8").ravel()


def _typed(part: np.ndarray, kind: str) -> np.ndarray:
    """A view where the place in the file allows it."""
    return np.ndarray(len(part) // np.dtype(kind).itemsize, kind, buffer=part.data)


def levels_in(path: str) -> list[Level]:
    """Memory-map a file of blocks, each followed by a line break."""
    data = np.memmap(path, np.uint8, "r")
    start, found = 0, []
    while start < len(data):
        length = int(np.frombuffer(data[start : start + 8].tobytes(), "<i8")[0])
        found.append(Level(np.asarray(data[start : start + length])))
        start += length + 1
    return found
