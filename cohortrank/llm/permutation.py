"""A keyed permutation of the numbers below any size, computed for single numbers in both directions."""

from __future__ import annotations

import numpy as np

from cohortrank.llm.words import mix

#: Feistel rounds.
ROUNDS = 4


class Permutation:
    """A one-to-one map of 0 to ``size - 1`` onto itself that depends only on ``size`` and ``key``.

    A Feistel network permutes the smallest range of an even number of bits that holds all
    numbers. A number that it sends to ``size`` or beyond goes through it again until it is back
    below; as the range is less than four times as large, that takes a few steps.
    """

    def __init__(self, size: int, key: int):
        self.size = size
        self.half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)) * np.uint64(ROUNDS + 1))

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """Where each number goes."""
        return self._walk(numbers, self.keys, False)

    def numbers(self, places: np.ndarray) -> np.ndarray:
        """Which number went to each place."""
        return self._walk(places, self.keys[::-1], True)

    def _walk(self, values: np.ndarray, keys: np.ndarray, back: bool) -> np.ndarray:
        mask = (np.uint64(1) << self.half) - np.uint64(1)
        out = np.asarray(values).astype(np.uint64)
        walking = np.arange(len(out))
        while len(walking):
            left, right = out[walking] >> self.half, out[walking] & mask
            for k in keys:
                if back:
                    left, right = right ^ (mix(left ^ k) & mask), left
                else:
                    left, right = right, left ^ (mix(right ^ k) & mask)
            out[walking] = left << self.half | right
            walking = walking[out[walking] >= self.size]
        return out.astype(np.int64)
