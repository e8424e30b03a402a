"""Vectorised scans over Arrow string columns: words, word hashes and hashes of word windows.

The functions work on whole column chunks with NumPy, so tasks spend no time in per-word Python.
Hashes are 64-bit polynomials whose terms are mixed again, and depend on the bytes alone: every
task, retry and run gives the same value for the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 3 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """`base ** i` modulo 2**64 for i < n; the table is kept for the worker's next chunks."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices of a batch with about `limit` bytes of text each; a longer text stands alone."""
    sizes = np.cumsum(text_sizes(batch.column(column)))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_sizes(texts: pa.Array) -> np.ndarray:
    return np.diff(text_buffer(texts)[1])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (and the last ends)."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


class Words:
    """The words of a chunk of texts: runs of bytes that are no separators."""

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACES):
        self.data, self.text_at = text_buffer(texts)
        inside = ~separators[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.text_at] = True
        before = np.empty(len(inside), bool)
        before[:1] = False
        before[1:] = inside[:-1]
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.empty(len(inside), bool)
        after[-1:] = False
        after[:-1] = inside[1:]
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        #: Text i has the words from word_at[i] up to word_at[i + 1].
        self.word_at = np.searchsorted(self.starts, self.text_at)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_at)

    def text_of(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(self.data)), out=total[1:])
        raw = (total[self.ends] - total[self.starts]) * powers(BASE_INVERSE, len(self.data) + 1)[self.starts]
        return mix(raw)


    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's kept words, with one space between them."""
        row, starts = self.text_of()[keep], self.starts[keep]
        last = np.ones(len(row), bool)
        last[:-1] = row[1:] != row[:-1]
        sizes = self.ends[keep] - starts + ~last
        ends = np.cumsum(sizes)
        data = self.data[np.minimum(np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes),
                                    max(len(self.data) - 1, 0))]
        data[ends[~last] - 1] = 0x20
        size_of = np.zeros(len(self.counts), np.int64)
        np.add.at(size_of, row, sizes)
        offsets = np.concatenate([[0], np.cumsum(size_of)])
        return pa.Array.from_buffers(pa.large_string(), len(size_of),
                                     [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of `length` consecutive word hashes, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=total[1:])
    return mix((total[length:] - total[:n]) * powers(BASE_INVERSE, n))
