"""Vectorised word handling on the UTF-8 bytes of Arrow string columns.

A batch of texts is one byte buffer with offsets, so words of all its texts are found and
hashed with a few NumPy passes, without a Python object per text or word. Letters A-Z are
lower-cased; words are runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_K1, _K2, _K3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


class Words(NamedTuple):
    """Words of a run of texts: ``bounds[i]:bounds[i + 1]`` are those of text i."""

    data: np.ndarray      # lower-cased bytes of all texts, with 8 zero bytes after them
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def strings(self, which: np.ndarray) -> list[bytes]:
        raw = self.data.tobytes()
        return [raw[s:s + n] for s, n in zip(self.starts[which].tolist(), self.lengths[which].tolist())]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place)."""
    h ^= h >> np.uint64(32)
    h *= _K2
    h ^= h >> np.uint64(29)
    h *= _K3
    h ^= h >> np.uint64(32)
    return h


def buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column; nulls are empty, offsets start at 0."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):  # no chunk at all, or too long for one
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` bytes together; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, min(j, n)
        i = j


def split_words(offsets: np.ndarray, data: np.ndarray) -> Words:
    """Find the words of the texts that ``offsets`` delimits in ``data``."""
    first, last = int(offsets[0]), int(offsets[-1])
    n = last - first
    low = np.zeros(n + 8, np.uint8)
    np.take(_LOWER, data[first:last], out=low[:n])
    edges = offsets - first
    white = _WHITE[low[:n]]
    before, after = np.empty(n, bool), np.empty(n, bool)
    if n:
        before[0] = after[-1] = True
        before[1:], after[:-1] = white[:-1], white[1:]
        before[edges[:-1][edges[:-1] < n]] = True
        after[edges[1:][edges[1:] > 0] - 1] = True
    starts = np.flatnonzero(before & ~white)
    ends = np.flatnonzero(after & ~white) + 1
    return Words(low, starts, ends - starts, np.searchsorted(starts, edges))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time."""
    eight = np.ndarray((max(len(words.data) - 7, 0),), "<u8", words.data, strides=(1,))
    n = words.lengths
    h = n.astype(np.uint64) * _K1
    if len(h) == 0:
        return h
    h ^= eight[words.starts] & _MASKS[np.minimum(n, 8)]
    mix(h)
    longer, k = np.flatnonzero(n > 8), 8
    while len(longer):
        h[longer] = mix((h[longer] * _K1) ^ (eight[words.starts[longer] + k] & _MASKS[np.minimum(n[longer] - k, 8)]))
        k += 8
        longer = longer[n[longer] > k]
    return h


def hash_runs(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and their bounds by text.

    A text with fewer words has its whole word sequence as its one run; a text without
    words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    total = len(hashes)
    rolled = np.zeros(total, np.uint64)
    for k in range(size):
        rolled[:max(total - k, 0)] = rolled[:max(total - k, 0)] * _K1 + hashes[k:]
    keep = np.ones(total, bool)
    tail = np.flatnonzero(counts >= size)
    ends = bounds[1:][tail]
    for k in range(1, size):
        keep[ends - k] = False
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = int(bounds[i]), int(bounds[i + 1])
        whole = np.zeros(1, np.uint64)
        for k in range(a, b):
            whole = whole * _K1 + hashes[k:k + 1]
        rolled[a] = (whole + np.uint64(b - a))[0]
        keep[a + 1:b] = False
    return mix(rolled[keep]), out_bounds
