"""Words of whole text columns as numpy arrays, for use inside Arrow tasks.

A column is handled in blocks of rows whose text stays below a megabyte, so
memory does not grow with the number of rows in a batch. A null text is an
empty one. Upper-case A-Z can be folded; other characters are never changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_ALL = np.arange(256, dtype=np.uint8)
_FOLD = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL).astype(np.uint8)
#: Bytes of words that white space separates.
SPACED = ~np.isin(_ALL, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes of words of letters and digits (with every non-ASCII character).
LETTERS = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def _power(base: int, size: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(1 << max(size, 1 << 16).bit_length(), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class TextBlock:
    """The bytes of some rows: row i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array, fold: bool = False):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string()).fill_null("")
        n = len(texts)
        _, offsets, data = texts.buffers()
        self.bounds = np.zeros(1, np.int64)
        if n:
            self.bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = data[self.bounds[0] : self.bounds[-1]]
        self.bounds = self.bounds - self.bounds[0]
        if fold:
            self.data = _FOLD[self.data]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, kind: np.ndarray) -> Words:
        return Words(self, kind)


class Words:
    """Word i is ``data[start[i]:end[i]]``; row r has words ``first[r]`` to ``first[r + 1]``."""

    def __init__(self, block: TextBlock, kind: np.ndarray):
        inside = kind[block.data]
        n = len(inside)
        edge = np.ones(n + 1, bool)
        edge[1:n] = inside[1:] != inside[:-1]
        edge[block.bounds] = True
        at = np.flatnonzero(edge)
        runs = inside[at[:-1]] if n else np.zeros(0, bool)
        self.data = block.data
        self.start = at[:-1][runs]
        self.end = at[1:][runs]
        self.first = np.searchsorted(self.start, block.bounds)

    def __len__(self) -> int:
        return len(self.start)

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return hash_spans(self.data, self.start, self.end)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start[i]:end[i]]``; starts and ends must ascend."""
    out = np.zeros(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + BLOCK_BYTES // 2, side="right")))
        part = data[low : end[j - 1]].astype(np.uint64)
        part += np.uint64(1)
        part *= _power(_BASE, len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        a, b = start[i:j] - low, end[i:j] - low
        inverse = _power(_BASE_INVERSE, len(part) + 1)
        out[i:j] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        i = j
    return out


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive values, across row bounds too."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for j in range(size):
        out += hashes[j : j + n] * np.uint64(pow(_BASE, 3 * j + 1, 1 << 64) | 1)
    return mix(out)


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each piece stays below ``limit`` bytes, if rows allow."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
