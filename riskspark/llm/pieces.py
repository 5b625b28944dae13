"""Text to subword pieces and back, with a SentencePiece vocabulary.

A text splits into words at blanks; each word carries its blank as a leading marker. Its
best segmentation maximises the sum of piece scores. The distinct words of a batch are
segmented together, grouped by length: words of equal length advance one character at a
time, the hash of every substring is looked up among the sorted hashes of the vocabulary,
and a vectorised maximum keeps the best piece that ends at each place. Characters that no
piece covers become byte pieces, so decoding gives back every text exactly. Models trained by
byte-pair merges are segmented for the best total score too, so ids can differ from merging.

The vocabulary comes from a SentencePiece model file and is never trained here. Its size
is that of the file, and it travels with the encoding function.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from riskspark.llm.textbytes import blocks, buffers, mix

_MARK = ord("▁")
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Added to the lowest score for a character outside the vocabulary.
UNKNOWN_PENALTY = 10.0
#: Words with more characters are rare and advance alone.
LONG_WORD = 200
#: Bytes of text whose distinct words are segmented together.
BLOCK = 2 << 20


class Vocabulary(NamedTuple):
    """Pieces sorted by hash, and what decoding needs."""

    hashes: np.ndarray        # ascending
    scores: np.ndarray        # aligned with hashes
    ids: np.ndarray           # aligned with hashes
    longest: int              # characters of the longest piece
    byte_ids: np.ndarray      # id of each of the 256 byte pieces
    unknown: float            # score of a character outside the vocabulary
    pieces: list[str | int]   # by id: text, or the value of a byte piece


def _roll(codes: np.ndarray) -> np.ndarray:
    """Polynomial of characters from left to right, along the last axis."""
    h = np.zeros(codes.shape[:-1], np.uint64)
    for k in range(codes.shape[-1]):
        h = h * _BASE + codes[..., k].astype(np.uint64) + np.uint64(1)
    return h


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read pieces and scores; the model must have byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces: list[str | int] = [""] * model.get_piece_size()
    byte_ids, found = np.full(256, -1, np.int32), []
    for i in range(len(pieces)):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            pieces[i] = int(piece[3:5], 16)
            byte_ids[pieces[i]] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i] = piece
            found.append((piece, model.get_score(i), i))
    if (byte_ids < 0).any():
        raise ValueError(f"{model_file} has no byte pieces, so it cannot encode every text")
    keys = np.array([int(_mixed(np.array([[ord(c) for c in p]]))[0]) for p, _, _ in found], np.uint64)
    if len(np.unique(keys)) < len(keys):
        raise ValueError("two pieces share a hash")
    order = np.argsort(keys)
    scores = np.array([s for _, s, _ in found])
    return Vocabulary(keys[order], scores[order], np.array([i for _, _, i in found], np.int32)[order],
                      max(len(p) for p, _, _ in found), byte_ids, float(scores.min()) - UNKNOWN_PENALTY, pieces)


def _mixed(codes: np.ndarray) -> np.ndarray:
    return mix(_roll(codes) + np.uint64(codes.shape[-1]))


class _Probe:
    """Vocabulary lookup by hash: a table over the leading bits narrows the binary search."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(vocabulary.hashes >> np.uint64(44)).astype(np.int64)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows whose hash is a piece, places of these pieces)."""
        rows = np.flatnonzero(self.seen[(hashes >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.v.hashes, hashes[rows]), len(self.v.hashes) - 1)
        hit = self.v.hashes[at] == hashes[rows]
        return rows[hit], at[hit]


def segment(codes: np.ndarray, probe: _Probe) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of words of one length, given as a matrix of code points.

    Returns (piece id by end position or -1 outside the vocabulary, start of that piece),
    both of shape words x characters. In a tie the longer piece wins.
    """
    v = probe.v
    n, size = codes.shape
    best = np.full((size + 1, n), -np.inf)
    best[0] = 0.0
    piece, back = np.full((size, n), -1, np.int32), np.empty((size, n), np.int32)
    prefix = np.zeros((size + 1, n), np.uint64)
    for k in range(size):
        prefix[k + 1] = prefix[k] * _BASE + codes[:, k].astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(v.longest, _BASE)]))
    for end in range(1, size + 1):
        best[end] = best[end - 1] + v.unknown
        back[end - 1] = end - 1
        for length in range(1, min(v.longest, end) + 1):
            start = end - length
            rows, at = probe(mix(prefix[end] - prefix[start] * powers[length] + np.uint64(length)))
            total = best[start][rows] + v.scores[at]
            better = total >= best[end][rows]
            rows, at = rows[better], at[better]
            best[end][rows] = total[better]
            piece[end - 1][rows], back[end - 1][rows] = v.ids[at], start
    return piece.T, back.T


def _segment_long(codes: np.ndarray, probe: _Probe) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`segment` for one very long word: all its substrings are looked up first."""
    v, size = probe.v, len(codes)
    ends, lengths, places = [], [], []
    h = np.zeros(size, np.uint64)
    for length in range(1, min(v.longest, size) + 1):
        h = h[:size - length + 1] * _BASE + codes[length - 1:].astype(np.uint64) + np.uint64(1)
        rows, at = probe(mix(h + np.uint64(length)))
        ends.append(rows + length)
        lengths.append(np.full(len(rows), length))
        places.append(at)
    end, length, at = np.concatenate(ends), np.concatenate(lengths), np.concatenate(places)
    order = np.lexsort((length, end))
    cuts = np.searchsorted(end[order], np.arange(1, size + 2)).tolist()
    length, score, ids = (x[order].tolist() for x in (length, v.scores[at], v.ids[at]))
    best, piece, back = [0.0] * (size + 1), np.full((1, size), -1, np.int32), np.empty((1, size), np.int32)
    for k in range(1, size + 1):
        top, chosen, start = best[k - 1] + v.unknown, -1, k - 1
        for i in range(cuts[k - 1], cuts[k]):
            if (total := best[k - length[i]] + score[i]) >= top:
                top, chosen, start = total, ids[i], k - length[i]
        best[k], piece[0, k - 1], back[0, k - 1] = top, chosen, start
    return piece, back


def _walk(codes: np.ndarray, piece: np.ndarray, back: np.ndarray, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Follow the backpointers of all words: (ids of all words in order, number of ids by word)."""
    n, size = codes.shape
    used = np.zeros((n, size), bool)
    at, rows = np.full(n, size), np.arange(n)
    while len(rows):
        used[rows, at[rows] - 1] = True
        at[rows] = back[rows, at[rows] - 1]
        rows = rows[at[rows] > 0]
    ids, known = piece[used], piece[used] >= 0
    counts = used.sum(1)
    if known.all():
        return ids, counts
    # each character outside the vocabulary gives one id per byte
    raw = np.frombuffer(codes[used][~known].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
    widths = np.ones(len(ids), np.int64)
    widths[~known] = np.diff(np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw)))
    out = np.repeat(ids, widths)
    out[np.repeat(~known, widths)] = byte_ids[raw]
    return out, np.bincount(np.repeat(np.arange(n), counts), widths, n).astype(np.int64)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Piece ids of each text; null and empty texts have none."""
    probe, parts = _Probe(vocabulary), []
    offsets, data = buffers(texts)
    for a, b in blocks(offsets, BLOCK):
        parts.append(_encode_block(offsets[a:b + 1], data, probe))
    ids = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.int32)
    sizes = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))


def _encode_block(offsets: np.ndarray, data: np.ndarray, probe: _Probe) -> tuple[np.ndarray, np.ndarray]:
    part = data[offsets[0]:offsets[-1]]
    lead = (part & 0xC0) != 0x80
    chars = np.frombuffer(part.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).copy()
    edges = np.concatenate([[0], np.cumsum(lead)])[offsets - offsets[0]]
    filled = np.diff(edges) > 0
    chars[chars == 32] = _MARK
    # every text starts with a marker of its own
    full = np.insert(chars, edges[:-1][filled], _MARK)
    first = edges[:-1][filled] + np.arange(filled.sum())
    starts = np.flatnonzero(full == _MARK)
    # a run of markers is one word with what follows it
    starts = starts[~np.isin(starts - 1, starts, assume_unique=True) | np.isin(starts, first)]
    lengths = np.diff(np.append(starts, len(full)))
    hashes = np.empty(len(starts), np.uint64)
    hashes[:] = lengths
    alive, k = np.arange(len(starts)), 0
    while len(alive):
        hashes[alive] = hashes[alive] * _BASE + full[starts[alive] + k].astype(np.uint64)
        k += 1
        alive = alive[lengths[alive] > k]
    _, example, word = np.unique(mix(hashes), return_index=True, return_inverse=True)
    width = lengths[example]
    order = np.argsort(width, kind="stable")
    pieces, counts = [], np.zeros(len(example), np.int64)
    cuts = np.flatnonzero(np.diff(width[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        codes = full[starts[example[rows]][:, None] + np.arange(width[rows[0]])]
        if width[rows[0]] <= LONG_WORD:
            ids, counts[rows] = _walk(codes, *segment(codes, probe), probe.v.byte_ids)
            pieces.append(ids)
            continue
        for i, row in enumerate(rows):
            ids, counts[row:row + 1] = _walk(codes[i:i + 1], *_segment_long(codes[i], probe), probe.v.byte_ids)
            pieces.append(ids)
    flat = np.concatenate(pieces) if pieces else np.zeros(0, np.int32)
    begin = np.empty(len(example), np.int64)
    begin[order] = np.cumsum(counts[order]) - counts[order]
    sizes = counts[word]
    ends = np.cumsum(sizes)
    ids = flat[np.repeat(begin[word] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
    bounds = np.concatenate([[0], ends])
    by_text = np.zeros(len(filled), np.int64)
    by_text[filled] = np.diff(bounds[np.searchsorted(starts, np.append(first, len(full)))])
    return ids, by_text


class _Spelling(NamedTuple):
    """UTF-8 bytes of all pieces in one array, with a blank for the marker."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def _spelling(vocabulary: Vocabulary) -> _Spelling:
    texts = [bytes([p]) if isinstance(p, int) else p.replace(chr(_MARK), " ").encode() for p in vocabulary.pieces]
    sizes = np.array([len(t) for t in texts])
    return _Spelling(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes)


def decode_texts(lists: pa.Array, spelling: _Spelling) -> list[str]:
    """The text of each list of piece ids, without the blank that the first marker stands for; null lists are empty."""
    lists = lists.fill_null(pa.scalar([], lists.type)) if lists.null_count else lists
    counts, ids = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    out, cuts = [], np.concatenate([[0], np.cumsum(counts)])
    for a, b in blocks(cuts, BLOCK // 4):
        part = ids[cuts[a]:cuts[b]]
        sizes = spelling.sizes[part]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = spelling.data[np.repeat(spelling.starts[part] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        places = ends[cuts[a:b + 1] - cuts[a]].tolist()
        out += [data[i:j].decode("utf-8", "replace")[1:] for i, j in zip(places[:-1], places[1:])]
    return out


def decode_ids(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that piece ids stand for."""
    return decode_texts(pa.array([ids], pa.list_(pa.int32())), _spelling(vocabulary))[0]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", name: str = "pieces") -> DataFrame:
    """``docs`` with a column of piece ids. All rows stay; null and empty texts have no pieces.

    An existing column of that name is replaced. A text that itself contains the marker
    character decodes with a blank in its place.
    """
    given = docs.drop(name)
    place = given.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, encode_texts(batch.column(place), vocabulary)],
                                             [*batch.schema.names, name])

    return given.mapInArrow(run, StructType([*given.schema.fields, StructField(name, ArrayType(IntegerType()))]))


def decode(rows: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces", name: str = "text") -> DataFrame:
    """``rows`` with the text of their piece ids; null lists give an empty text."""
    given = rows.drop(name)
    place, spelling = given.columns.index(pieces), _spelling(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = decode_texts(batch.column(place), spelling)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, name])

    return given.mapInArrow(run, StructType([*given.schema.fields, StructField(name, StringType())]))
