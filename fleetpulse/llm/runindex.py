"""A run-length index over a text: where does a suffix match another one, and how far?

The text's suffixes are sorted, and the characters before them form its
Burrows-Wheeler transform.  In repetitive text that consists of few runs.  Match
lengths are worked out only for the suffixes at the ends of runs; inside a run,
the match of a suffix is that of the one before it in the text, less one.  So one
pass along the text streams all other lengths from these samples.
"""

from __future__ import annotations

import numpy as np


class RunIndex:
    """Index over an array of bytes."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self._sort()
        before = np.where(self.order > 0, text[self.order - 1].astype(np.int16), -1)
        self.run_starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))

    def _sort(self) -> None:
        """Sort suffixes by doubling; ``ranks[k]`` compares stretches of 2^k bytes."""
        size = len(self.text)
        padded = np.concatenate([self.text, np.zeros(8, np.uint8)]).astype(np.uint64)
        self.ranks, packed = [], padded
        for k in range(4):
            self.ranks.append(packed[:size].copy())
            width = 1 << k
            packed = (packed[:-width] << np.uint64(8 * width)) | packed[width:] if k < 3 else packed
        keys, k = self.ranks.pop(), 3
        while True:
            self.order = np.argsort(keys)
            new = np.concatenate([[False], keys[self.order[1:]] != keys[self.order[:-1]]])
            rank = np.empty(size, np.int64)
            rank[self.order] = np.cumsum(new)
            self.ranks.append(rank.astype(np.int32))
            if rank.max(initial=0) + 1 == size or 1 << k >= size:
                return
            after = np.zeros(size, np.int64)
            after[: size - (1 << k)] = rank[1 << k :] + 1
            keys, k = rank * (size + 1) + after, k + 1

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of the suffixes at ``a`` and ``b``."""
        size, length = len(self.text), np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            x, y = a + length, b + length
            inside = np.maximum(x, y) + (1 << k) <= size
            equal = self.ranks[k][np.minimum(x, size - 1)] == self.ranks[k][np.minimum(y, size - 1)]
            length += np.where(inside & equal, 1 << k, 0)
        return length

    def match_lengths(self) -> np.ndarray:
        """For each position, how far its suffix agrees with the most similar other one."""
        starts, best = self.run_starts, np.zeros(len(self.text), np.int64)
        inner = starts[1:]
        common = np.concatenate([[0], self._common(self.order[inner - 1], self.order[inner])])
        ends = np.concatenate([inner - 1, [len(self.order) - 1]])
        for rows, lengths in ((starts, common), (ends, np.concatenate([common[1:], [0]]))):
            places = self.order[rows]
            sampled = np.argsort(places)
            places, lengths = places[sampled], lengths[sampled]
            steps = np.diff(np.concatenate([places, [len(self.text)]]))
            streamed = np.repeat(lengths + places, steps) - np.arange(len(self.text))
            best = np.maximum(best, streamed)
        return best
