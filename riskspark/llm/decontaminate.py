"""Find passages of benchmark items in documents, also with small edits.

Texts are compared without regard to case, punctuation and white space. An item matches a
document that holds a passage within ``max_edits`` (a share of the item's length) of it:

1. Windows of an item's size are proposed where enough of the item's disjoint pieces occur on
   nearly one diagonal. Pieces have 6 bytes, or fewer where an item would not have more of them than
   allowed edits. Each edit spoils at most one piece, so no match is lost.
2. A CGK embedding walks over window and item with the same random steps, which maps a small
   edit distance to a small Hamming distance. Samples of embedded places are compared under
   several walks. Walks drift apart on long items and after lost or added letters, so copies of each
   item with replaced, deleted and inserted letters show how many samples reach the target recall.
3. Windows that agree with their item in any sample are verified by their exact edit distance,
   and so are all windows of items for which ``SAMPLES`` samples are too few, or whose length lies
   outside ``WALKED``.

Benchmark items travel to the tasks in blocks of at most ``BLOCK_CHARS`` characters, one pass
over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.textbytes import blocks, buffers

BLOCK_CHARS = 4 << 20
PIECE = 6
WALKS, SAMPLED, RECALL = 8, 5, 0.999
#: Most samples under each walk, and copies of an item with each kind of edit that tell how many it needs.
SAMPLES, COPIES = 48, 6
#: Length of items that are embedded: shorter ones are compared faster in full, longer ones would take much memory.
WALKED = 64, 1024

# letters A-Z to lower case, white space to a blank, other ASCII punctuation and controls to 0 (dropped)
_FORM = np.arange(256, dtype=np.uint8)
_FORM[:128] = [c if chr(c).isalnum() else 32 if chr(c) in " \t\n\v\f\r" else 0 for c in range(128)]
_FORM[65:91] += 32


def plain(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of the texts in comparable form, with single blanks between words."""
    data = data[offsets[0]:offsets[-1]]
    form = _FORM[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1  # capital letters with accents
    form[accented[(data[accented] < 0x9F) & (data[accented] != 0x97)]] += 32
    kept = np.flatnonzero(form)
    edges = np.searchsorted(kept, offsets - offsets[0])
    form = form[kept]
    double = np.zeros(len(form), bool)
    double[1:] = (form[1:] == 32) & (form[:-1] == 32)
    starts = edges[:-1][edges[:-1] < edges[1:]]
    double[starts] = form[starts] == 32
    left = np.concatenate([[0], np.cumsum(~double)])
    return left[edges], form[~double]


def fewest_edits(item: bytes, text: bytes) -> int:
    """Smallest edit distance between ``item`` and any passage of ``text`` (bit-parallel)."""
    size, full = len(item), (1 << len(item)) - 1
    places: dict[int, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, now, best, top = full, 0, size, size, 1 << (size - 1)
    for c in text:
        equal = places.get(c, 0)
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (~(across | up) & full), up & across
        now += bool(rise & top) - bool(fall & top)
        best = min(best, now)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (~(vertical | rise) & full), rise & vertical
    return best


class Match(NamedTuple):
    item: int
    edits: int
    length: int


class Searcher:
    """Searches batches of texts for a block of items (id, text)."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float):
        offsets, data = plain(*buffers(pa.array([t for _, t in items], pa.string())))
        texts = [data[a:b].tobytes().rstrip(b" ") for a, b in zip(offsets[:-1], offsets[1:])]
        kept = [(i, t) for (i, _), t in zip(items, texts) if t]
        self.ids, self.texts = [i for i, _ in kept], [t for _, t in kept]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.allowed = (self.sizes * max_edits).astype(np.int64)
        piece = np.clip(self.sizes // (self.allowed + 1), 1, PIECE)
        self.needed = np.maximum(self.sizes // piece - self.allowed, 1)
        self.pieces = {length: self._piece_table(length, np.flatnonzero(piece == length)) for length in np.unique(piece).tolist()}
        random = np.random.default_rng(7)
        self.longest = int(self.sizes.max(initial=0))
        self.walked = min(self.longest, WALKED[1])
        self.steps = random.integers(0, 2, (WALKS, 3 * self.walked, 256), np.uint8)
        self.samples = random.random((WALKS, SAMPLES, SAMPLED))
        self.keys = np.zeros((WALKS, len(self.texts), SAMPLES, SAMPLED), np.uint8)
        self.samples_needed = np.full(len(self.texts), SAMPLES + 1)
        embedded = np.flatnonzero((self.sizes >= WALKED[0]) & (self.sizes <= WALKED[1]))
        for i in range(0, len(embedded), 256):
            part = embedded[i:i + 256]
            windows = np.zeros((len(part), self.walked), np.uint8)
            for row, item in enumerate(part.tolist()):
                windows[row, :self.sizes[item]] = np.frombuffer(self.texts[item], np.uint8)
            for walk in range(WALKS):
                self.keys[walk, part] = self._sampled(windows, part, walk)
            self.samples_needed[part] = self._samples_needed(part, random)

    def _piece_table(self, length: int, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted disjoint pieces of the items with their item and place, and a bitmap of all pieces."""
        found = sorted((int.from_bytes(self.texts[i][p:p + length], "little"), i, p)
                       for i in items.tolist() for p in range(0, len(self.texts[i]) - length + 1, length))
        pieces = np.array([f[0] for f in found], np.uint64)
        seen = np.zeros(1 << 20, bool)
        seen[self._slot(pieces)] = True
        return pieces, *(np.array([f[k] for f in found], np.int64) for k in (1, 2)), seen

    @staticmethod
    def _slot(pieces: np.ndarray) -> np.ndarray:
        return (pieces * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)

    def _sampled(self, windows: np.ndarray, items: np.ndarray, walk: int) -> np.ndarray:
        """Embedded bytes of each window at its item's sampled places: windows x SAMPLES x SAMPLED."""
        n, sizes = len(windows), self.sizes[items]
        padded = np.concatenate([windows, np.zeros((n, 1), np.uint8)], 1)
        at, rows = np.zeros(n, np.int64), np.arange(n)
        embedded = np.zeros((3 * self.walked, n), np.uint8)
        for j in range(3 * int(sizes.max(initial=0))):
            embedded[j] = padded[rows, at]
            at = np.minimum(at + self.steps[walk, j][embedded[j]], sizes)
        places = (self.samples[walk][None] * (2 * sizes)[:, None, None]).astype(np.int64)  # later places are mostly padding
        return embedded[places, rows[:, None, None]]

    def _edited(self, item: int, kind: str, random: np.random.Generator) -> np.ndarray:
        """The window proposed for a copy of an item that has all allowed edits of one kind."""
        text, size, edits = np.frombuffer(self.texts[item], np.uint8), int(self.sizes[item]), int(self.allowed[item])
        at = np.sort(random.choice(size, edits, replace=False))
        whole = np.setdiff1d(np.arange(size // PIECE), at // PIECE)
        before = int((at < PIECE * whole[0]).sum()) if len(whole) else 0  # edits before the first intact piece
        if kind == "replaced":
            copy, start = text.copy(), 0
            copy[at] = random.permutation(copy[at]) ^ 1
        elif kind == "deleted":
            copy, start = np.delete(text, at), -before
        else:
            copy, start = np.insert(text, at, random.choice(text, edits)), before
        around = random.choice(text, (2, size))  # other letters stand around the copy
        return np.concatenate([around[0], copy, around[1]])[size + start:2 * size + start]

    def _samples_needed(self, items: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Samples under each walk that find items with all their allowed edits; above SAMPLES where they are too few."""
        needed = np.zeros(len(items), np.int64)
        copies_of = np.repeat(items, COPIES)
        for kind in ("replaced", "deleted", "inserted"):
            windows = np.zeros((len(copies_of), self.walked), np.uint8)
            for row, item in enumerate(copies_of.tolist()):
                windows[row, :self.sizes[item]] = self._edited(item, kind, random)
            missed = np.zeros(len(copies_of))  # log of the chance that one sample under each walk misses
            for walk in range(WALKS):
                same = (self._sampled(windows, copies_of, walk) == self.keys[walk][copies_of]).mean((1, 2))
                missed += np.log1p(-np.minimum(same ** SAMPLED, 1 - 1e-9))
            found = 1 - np.exp(missed[:, None] * np.arange(1, SAMPLES + 1)).reshape(-1, COPIES, SAMPLES).mean(1)
            needed = np.maximum(needed, (found < RECALL).sum(1) + 1)
        return needed

    def _windows(self, edges: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, start) of windows with enough pieces of an item near one diagonal."""
        none = np.zeros(0, np.int64)
        if not len(data) or not self.pieces:
            return none, none, none
        ahead = np.ndarray((len(data),), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
        hits = []
        for length, (pieces, piece_item, piece_at, seen) in self.pieces.items():
            here = ahead & np.uint64((1 << 8 * length) - 1)
            at = np.flatnonzero(seen[self._slot(here)])
            low, high = (np.searchsorted(pieces, here[at], side) for side in ("left", "right"))
            counts = high - low
            entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            at = np.repeat(at, counts)
            hits.append((np.searchsorted(edges, at, "right") - 1, piece_item[entry], at - piece_at[entry]))
        text, item, start = (np.concatenate(column) for column in zip(*hits))
        # tiny items must stand as whole words
        end = start + self.sizes[item]
        alone = ((start <= edges[text]) | (data[start - 1] == 32)) & ((end >= edges[text + 1]) | (data[np.minimum(end, len(data) - 1)] == 32))
        kept = alone | (self.sizes[item] >= PIECE)
        text, item, start = text[kept], item[kept], start[kept]
        # one sortable number of text, item and diagonal; starts may lie up to an item before the text
        span = len(data) + 2 * self.longest + 2
        key = (text * len(self.texts) + item) * span + start + self.longest
        order = np.argsort(key)
        key, text, item, start = key[order], text[order], item[order], start[order]
        last = np.searchsorted(key, key + self.allowed[item], "right")
        dense = np.flatnonzero(last - np.arange(len(key)) >= self.needed[item])
        marks = np.zeros(len(key) + 1, np.int64)
        np.add.at(marks, dense, 1)
        np.add.at(marks, last[dense], -1)
        keep = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
        keep = keep[np.unique(key[keep], return_index=True)[1]]
        return text[keep], item[keep], start[keep]

    def search(self, texts: pa.Array) -> Iterator[list[Match]]:
        """Matches of each text, one for each item."""
        offsets, raw = buffers(texts)
        for a, b in blocks(offsets):
            edges, data = plain(offsets[a:b + 1], raw)
            out: list[list[Match]] = [[] for _ in range(b - a)]
            text, item, start = self._windows(edges, data)
            if len(text):
                ahead = np.arange(self.walked)
                agree = self.samples_needed[item] > SAMPLES
                unsure = np.flatnonzero(~agree)
                for i in range(0, len(unsure), 4096):
                    part = unsure[i:i + 4096]
                    used = np.arange(SAMPLES) < self.samples_needed[item[part]][:, None]
                    first = np.maximum(start[part], edges[text[part]])
                    places = first[:, None] + ahead
                    inside = (places < edges[text[part] + 1][:, None]) & (ahead < self.sizes[item[part]][:, None])
                    windows = np.where(inside, data[np.minimum(places, len(data) - 1)], 0).astype(np.uint8)
                    for walk in range(WALKS):
                        same = self._sampled(windows, item[part], walk) == self.keys[walk][item[part]]
                        agree[part] |= (same.all(2) & used).any(1)
                best: dict[tuple[int, int], int] = {}
                until: dict[tuple[int, int], int] = {}
                for t, i, s in zip(text[agree].tolist(), item[agree].tolist(), start[agree].tolist()):
                    slack = int(self.allowed[i])
                    if best.get((t, i)) == 0 or s <= until.get((t, i), -1 << 60):
                        continue  # found unchanged, or within the passage just verified
                    until[t, i] = s + slack
                    passage = data[max(s - slack, int(edges[t])):min(s + int(self.sizes[i]) + 3 * slack + 1, int(edges[t + 1]))].tobytes()
                    edits = 0 if self.texts[i] in passage else fewest_edits(self.texts[i], passage)
                    if edits <= slack:
                        best[t, i] = min(edits, best.get((t, i), edits))
                for (t, i), edits in best.items():
                    out[t].append(Match(self.ids[i], edits, int(self.sizes[i])))
            yield from out


def _searchers(benchmark: DataFrame, item: str, text: str, max_edits: float) -> Iterator[Searcher]:
    """One searcher per block of items; the first also stands for an empty benchmark."""
    block, size, any_block = [], 0, False
    for row in benchmark.select(F.col(item), F.col(text).cast("string")).where(F.col(text).isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield Searcher(block, max_edits)
            block, size, any_block = [], 0, True
    if block or not any_block:
        yield Searcher(block, max_edits)


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", max_edits: float = 0.1) -> DataFrame:
    """(key, item, edits, item_length) for each document row and item that it holds a passage of.

    ``edits`` and ``item_length`` count bytes of the comparable form. Items under 6 bytes match as
    whole words only. Null and empty texts and items match nothing; repeated rows match each on their own.
    """
    kinds = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def matches(searcher: Searcher) -> DataFrame:
        def run(batches):
            for batch in batches:
                found = [(i, m) for i, own in enumerate(searcher.search(batch.column(1))) for m in own]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([i for i, _ in found], pa.int64())), pa.array([m.item for _, m in found], item_type),
                     pa.array([m.edits for _, m in found], pa.int64()), pa.array([m.length for _, m in found], pa.int64())],
                    ["key", "item", "edits", "item_length"])
        return rows.mapInArrow(run, f"key {kinds[0]}, item {kinds[1]}, edits long, item_length long")

    from pyspark.sql.pandas.types import to_arrow_type
    item_type = to_arrow_type(benchmark.schema[item].dataType)
    out = None
    for searcher in _searchers(benchmark, item, item_text, max_edits):
        out = matches(searcher) if out is None else out.union(matches(searcher))
    return out.withColumnsRenamed({"key": key, "item": item})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", max_edits: float = 0.1) -> DataFrame:
    """``docs`` without the rows that hold a passage of any item; all columns stay."""
    place = docs.columns.index(text)
    for searcher in _searchers(benchmark, item, item_text, max_edits):
        def run(batches, searcher=searcher):
            for batch in batches:
                yield batch.filter(pa.array([not m for m in searcher.search(batch.column(place))], pa.bool_()))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
