"""Words of whole texts and their 64-bit fingerprints, computed for whole Arrow batches at once.

A word is a run of bytes other than space and the controls 9 to 13 of the UTF-8 text.
Fingerprints are content hashes only, so every task on every executor gives a word or a
sequence of words the same value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = True
MARKS = np.zeros(256, bool)
MARKS[list(b".,")] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


BYTE_VALUES = constants(256, 11)
BYTE_VALUES[SPACE] = 0
BASE = 0x9E3779B97F4A7C17
ORDER_VALUES = constants(64, 29) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    row = np.full(n, base, np.uint64)
    row[0] = 1
    return np.cumprod(row)


@dataclass
class Chunk:
    """Words of texts ``first`` to ``first + texts``; text ``i`` holds words ``bounds[i]:bounds[i + 1]``."""

    first: int
    texts: int
    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def rows(self) -> np.ndarray:
        """For each word, the text that holds it, counted from ``first``."""
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))

    def sequences(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of ``k`` words, and which of them lie within one text."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        total = np.zeros(n, np.uint64)
        for j in range(k):
            total += self.hashes[j : j + n] * ORDER_VALUES[j]
        row = self.rows()
        return mix(total), row[:n] == row[k - 1 :]


def chunks(texts: pa.Array, lower: bool = False, marks: bool = False) -> Iterator[Chunk]:
    """All texts of an Arrow column, in order, in chunks of bounded size. A null text has no words.

    ``lower`` turns A to Z into lower case. With ``marks``, a full stop or comma after one of
    these letters begins a new word.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first, up, down = 0, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        edges = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        if len(up) <= len(part):
            size = max(len(part), min(CHUNK_BYTES, len(data))) + 1
            up, down = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
        yield _words(first, LOWER[part] if lower else part, edges, up, down, marks)
        first = last


def _words(first: int, part: np.ndarray, edges: np.ndarray, up: np.ndarray, down: np.ndarray, marks: bool) -> Chunk:
    n, texts = len(part), len(edges) - 1
    inside = ~SPACE[part]
    cut = np.zeros(n + 1, bool)
    cut[edges] = True
    if marks:
        cut[1:n] |= MARKS[part[1:]] & LETTERS[part[:-1]]
    before = np.ones(n + 1, bool)
    before[1:] = ~inside
    begin = np.flatnonzero(inside & (before[:-1] | cut[:-1]))
    after = np.ones(n, bool)
    after[:-1] = ~inside[1:]
    end = np.flatnonzero(inside & (after | cut[1:])) + 1
    hashes = np.zeros(0, np.uint64)
    if len(begin):
        hashes = mix(np.add.reduceat(BYTE_VALUES[part] * up[:n], begin) * down[begin])
    return Chunk(first, texts, part, begin, end, np.searchsorted(begin, edges), hashes)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's ``bigint``."""
    return x.view(np.int64)
