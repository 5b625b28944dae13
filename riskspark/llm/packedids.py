"""Simple-8b: whole numbers packed into 64-bit words.

The low four bits of a word are its selector, the other 60 hold as many numbers as fit at the
selector's width: 60 of one bit, 4 of fifteen, 1 of sixty. A number over 60 bits takes an escape
word with its top bits before the word with the rest.

Numbers are packed in blocks of ``BLOCK``, and a table says at which word each block starts. Blocks
don't depend on each other, so NumPy packs all blocks in step and unpacks all words of one selector
at once, and a reader can fetch any range of blocks alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# numbers in a word and bits of each, by selector; selector 0 is the escape word
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_FIRST_TOO_WIDE = np.uint64(1) << BITS[1:].astype(np.uint64)
_LAST, _PAD = len(COUNTS) - 1, int(COUNTS.max())
_FOUR, _SIXTY = np.uint64(4), np.uint64(60)


def _padded(numbers: np.ndarray) -> np.ndarray:
    """One row for each block, with zeros behind its numbers so that no word reaches the next block."""
    rows = -(-len(numbers) // BLOCK)
    flat = np.zeros(rows * BLOCK, numbers.dtype)
    flat[:len(numbers)] = numbers
    return np.pad(flat.reshape(rows, BLOCK), ((0, 0), (0, _PAD)))


def _selectors(need: np.ndarray) -> np.ndarray:
    """For each place the selector of the fullest word that can start there; ``need`` holds each number's own."""
    best = np.full(need.shape, _LAST, np.uint8)
    widest, span = {1: need}, 1
    while span * 2 <= _PAD:  # largest need within 1, 2, 4, ... numbers from each place
        shifted = np.zeros_like(need)
        shifted[:, :-span] = widest[span][:, span:]
        widest[span * 2] = np.maximum(widest[span], shifted)
        span *= 2
    for selector in range(_LAST - 1, 0, -1):
        count = int(COUNTS[selector])
        half = 1 << (count.bit_length() - 1)
        rest = np.zeros_like(need)
        rest[:, :need.shape[1] - (count - half)] = widest[half][:, count - half:]
        best[np.maximum(widest[half], rest) <= selector] = selector
    return best


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, first word of each block) of an array of unsigned numbers."""
    rows = _padded(numbers.astype(np.uint64))
    if not len(rows):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    need = (np.searchsorted(_FIRST_TOO_WIDE, rows, side="right") + 1).astype(np.uint8)
    best = _selectors(need)
    steps = COUNTS[best]
    lengths = np.full(len(rows), BLOCK)
    lengths[-1] = len(numbers) - BLOCK * (len(rows) - 1)
    starts = np.zeros(rows.shape, bool)
    block, place = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    while len(block):
        starts[block, place] = True
        place = place + steps[block, place]
        more = place < lengths[block]
        block, place = block[more], place[more]
    at = np.flatnonzero(starts)
    selectors, flat = best.ravel()[at], rows.ravel()
    words = selectors.astype(np.uint64)
    for selector in range(2, len(COUNTS)):
        mine = np.flatnonzero(selectors == selector)
        for i in range(COUNTS[selector]):
            words[mine] |= flat[at[mine] + i] << np.uint64(4 + i * BITS[selector])
    per_block = starts.sum(axis=1)
    escaped = np.flatnonzero(need.ravel()[at] > _LAST)
    if len(escaped):
        words = np.insert(words, escaped, flat[at[escaped]] >> _SIXTY << _FOUR)
        per_block += np.bincount(at[escaped] // rows.shape[1], minlength=len(rows))
    return words, np.cumsum(per_block) - per_block


def unpack(words: np.ndarray, firsts: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` numbers of consecutive blocks; ``firsts`` counts from the first of ``words``."""
    out = np.zeros((len(firsts), BLOCK + _PAD), np.uint64)
    if total:
        selectors = (words & np.uint64(15)).astype(np.int64)
        before = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
        block = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(words))))
        place = before - before[firsts][block] + block * out.shape[1]
        flat = out.ravel()
        for selector in range(2, len(COUNTS)):
            mine = np.flatnonzero(selectors == selector)
            values, mask = words[mine] >> _FOUR, np.uint64((1 << int(BITS[selector])) - 1)
            for i in range(COUNTS[selector]):
                flat[place[mine] + i] = (values >> np.uint64(i * BITS[selector])) & mask
        escapes = np.flatnonzero(selectors == 0)
        flat[place[escapes]] |= words[escapes] >> _FOUR << _SIXTY
    return out[:, :BLOCK].ravel()[:total]
