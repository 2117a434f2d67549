"""Whole columns of text as byte arrays: word spans, stable hashes and per-document sums.

A column arrives from Arrow as one buffer of UTF-8 bytes with an offset for each document, so
words, lines and shingles of thousands of documents are found with a few array operations and no
Python object is made for a word. Null texts count as empty.

A word is a run of bytes other than the space and the control characters 0x09 to 0x0D.
Hashes are 64 bits wide and depend on the bytes alone: every process gives the same value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWER_BLOCK = 1 << 12
#: Bytes of text that are worked on at once; the arrays take about 40 times as much memory.
SLICE_BYTES = 4 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    """1, b, b**2 ... modulo 2**64."""
    def run(b: int, k: int) -> np.ndarray:
        factors = np.full(k, b, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    low = run(base, _POWER_BLOCK)
    high = run(pow(base, _POWER_BLOCK, 1 << 64), n // _POWER_BLOCK + 1)
    return (high[:, None] * low[None, :]).ravel()[:n]


class TextBatch:
    """The bytes of a column of documents; ``bounds[i]:bounds[i + 1]`` are those of document i."""

    def __init__(self, column: pa.Array, lower: bool = False):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = data[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]
        if lower:
            self.data = LOWER[self.data]
        self._sums = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_document(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each document are marked."""
        return count_between(np.flatnonzero(marks), self.bounds)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of ``inside`` bytes; no run crosses into another document."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(~SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span."""
        if self._sums is None:
            terms = _CODES[self.data] * _powers(_BASE, len(self.data))
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
            self._shift = _powers(_INVERSE, len(self.data) + 1)
        # the same bytes further on give the same sum times a power of the base, which is taken out again
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts] + (ends - starts).astype(np.uint64))


def count_between(sorted_positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(sorted_positions, bounds))


def sum_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``; empty ranges give 0."""
    return np.diff(np.concatenate([[values.dtype.type(0)], np.cumsum(values)])[bounds])


def windows(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of a document, and how many runs each document has.

    ``words`` holds the word hashes of all documents in order, ``counts`` their number in each. A
    document with fewer words than ``width`` has its whole sequence as its only run; one without
    words has none.
    """
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.repeat(np.cumsum(counts) - counts, runs) + _ranks(runs)
    lengths = np.repeat(np.minimum(counts, width), runs)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = lengths.astype(np.uint64)
    for k in range(width):
        term = padded[starts + k]
        if k:
            term = np.where(lengths > k, term, np.uint64(0))
        total = total * np.uint64(_BASE) + term
    return mix(total), runs


def _ranks(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each group of the given sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES):
    """Cut a batch so that each part has about ``size`` bytes of text, or is one longer document."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)
