"""Documents as files of token ids, in ascending order of their keys.

Each task tokenises a key range and writes one file: the packed words of all its ids (see
:mod:`riskspark.llm.packedids`), then a footer with each document's key and number of ids and the
first word of each block, then the footer's length in eight bytes. A directory table lists the
files in key order with the number of ids before each, so a reader finds any document's place in
the whole sequence. Files go to a folder that all executors reach, through ``pyarrow.fs``. Their
names are unique to each attempt and only those of finished tasks enter the directory, so a
repeated task does no harm.
"""

from __future__ import annotations

import functools
import io
import itertools
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm import packedids
from riskspark.llm.textbytes import blocks, buffers

WRITTEN = "part int, file string, documents long, ids long"
DOCUMENT = "doc_id long, start long, ids binary"
BATCH_CHARS = 1 << 20
CHUNK_IDS = packedids.BLOCK << 10
WORD_BYTES = 4 << 20  # of text whose words are looked up together
MOST_WORDS = 1_000_000  # remembered by a worker, which then starts anew
NEW_WORDS = 10_000  # encoded together
LINE_WORDS = 100  # of letters only, encoded as one text
BEFORE_PUNCTUATION = r"([a-zÀ-ÖØ-öø-įı-ɏ])([!-/:-@\[-`{-~])"  # without İ, whose small form ends with a mark
COMBINING = r"[\x{300}-\x{36f}]"  # some make one character with a small letter but not with its capital
SLICE = re.compile(rf"(?s).{{1,{BATCH_CHARS}}}[^ \t\n\r\v\f]*")  # of a long text, up to a blank


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class _Words:
    """Ids of all words met so far; those of word ``i`` are ``ids[starts[i]:starts[i + 1]]``.

    With ``plain``, words that differ only in case or in the punctuation behind them share what is encoded.
    """

    def __init__(self, tokenizer, plain: bool = False):
        self.tokenizer, self.plain = tokenizer, plain
        if plain:
            special = [re.escape(t.content.lower()) for t in tokenizer.get_added_tokens_decoder().values()]
            self.kept = "|".join([COMBINING, *special])
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.starts, self.ids = {}, np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _folded(self, texts: pa.Array) -> pa.Array:
        """Texts in small letters with a blank before punctuation, unless that might change their ids."""
        small = pc.ascii_lower(texts)
        return pc.if_else(pc.match_substring_regex(small, self.kept), texts,
                          pc.replace_substring_regex(small, BEFORE_PUNCTUATION, r"\1 \2"))

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each word, ids of all words)."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(itertools.chain.from_iterable(found), np.uint32)

    def _encoded_lines(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same for words of letters only: lines of many words take half the time of single words."""
        lines = [words[i:i + LINE_WORDS] for i in range(0, len(words), LINE_WORDS)]
        for line, found in zip(lines, self.tokenizer.encode_batch([" ".join(w) for w in lines], add_special_tokens=False)):
            sizes = np.bincount(found.word_ids)
            # a letter may become a letter and a mark, which the tokenizer takes for two words
            yield (sizes, np.array(found.ids, np.uint32)) if len(sizes) == len(line) else self._encoded(line)

    def _learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()] if self.plain else []
        others = [w for w in words if not w.isalpha()] if self.plain else words
        found = [f for i in range(0, len(letters), NEW_WORDS) for f in self._encoded_lines(letters[i:i + NEW_WORDS])]
        found += [self._encoded(others[i:i + NEW_WORDS]) for i in range(0, len(others), NEW_WORDS)]
        if found:
            sizes, ids = zip(*found)
            self.numbers.update(zip(letters + others, range(len(self.numbers), len(self.numbers) + len(words))))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes)))
            self.ids = np.concatenate([self.ids, *ids])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; only words that are new are encoded."""
        split = pc.ascii_split_whitespace(self._folded(texts) if self.plain else texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        if len(self.numbers) > MOST_WORDS:
            self._forget()
        self._learn([w for w in distinct if w not in self.numbers])
        number = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        first, sizes = self.starts[number], self.starts[number + 1] - self.starts[number]
        ends = np.cumsum(sizes)
        place = np.repeat(first - ends + sizes, sizes)
        place += np.arange(len(place))
        bounds = split.offsets.to_numpy()
        return np.split(self.ids[place], np.append(0, ends)[bounds[1:-1] - bounds[0]])


@functools.lru_cache(maxsize=2)
def _known_words(definition: str, plain: bool) -> _Words:
    return _Words(_tokenizer(definition), plain)


def _whole(texts: pa.Array, definition: str) -> Iterator[np.ndarray]:
    """Ids of each text; texts are encoded together until they hold ``BATCH_CHARS`` characters."""
    tokenizer, waiting, chars = _tokenizer(definition), [], 0
    for text in [*texts.to_pylist(), None]:
        if text is None or chars >= BATCH_CHARS:
            yield from (np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(waiting, add_special_tokens=False))
            waiting, chars = [], 0
        if text is not None:
            waiting.append(text)
            chars += len(text)


def _by_word(texts: pa.Array, definition: str, plain: bool) -> Iterator[np.ndarray]:
    """The same for a tokenizer that drops blanks: each distinct word is encoded once and then looked up."""
    known, (offsets, _) = _known_words(definition, plain), buffers(texts)
    for a, b in blocks(offsets, WORD_BYTES):
        if offsets[b] - offsets[a] > WORD_BYTES:  # one long text
            yield np.concatenate([known.encode(pa.array([piece.group()]))[0] for piece in SLICE.finditer(texts[a].as_py())])
        else:
            yield from known.encode(texts.slice(a, b - a))


class _FileWriter:
    """Packs ids as they come, whole blocks at a time."""

    def __init__(self, folder: str):
        system, path = pa.fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        self.file, self.out = f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)
        self.keys, self.sizes, self.firsts = [], [], []
        self.waiting, self.held, self.words = [], 0, 0

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.sizes.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= CHUNK_IDS:
            self._flush(self.held - self.held % packedids.BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        words, firsts = packedids.pack(ids[:count])
        self.out.write(words.astype("<u8").tobytes())
        self.firsts.append(firsts + self.words)
        self.words += len(words)
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def close(self) -> tuple[str, int, int]:
        self._flush(self.held)
        footer = io.BytesIO()
        np.savez(footer, keys=np.array([k or 0 for k in self.keys], "<i8"), null=np.array([k is None for k in self.keys], bool),
                 sizes=np.array(self.sizes, "<i8"), firsts=np.append(np.concatenate(self.firsts), self.words).astype("<i8"))
        self.out.write(footer.getvalue() + len(footer.getvalue()).to_bytes(8, "little"))
        self.out.close()
        return self.file, len(self.keys), sum(self.sizes)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                      drops_blanks: bool = False, plain_words: bool = False) -> DataFrame:
    """Tokenise all texts with the ``tokenizers`` definition in the file ``tokenizer``, put ``end_id`` behind
    each, and write them below ``folder``. ``drops_blanks`` says that the tokenizer splits texts at white space and
    gives no ids for it; then each word is encoded once instead of each text, with the same result. ``plain_words``
    says that it also ignores case, splits letters from punctuation behind them, and takes a run of letters for one
    word; then fewer words are encoded.

    Returns the directory: ``file, documents, ids, start`` with the number of ids in all files before it. A null
    text counts as empty. Null keys come first; rows with equal keys stand side by side. An empty table gives
    an empty directory.
    """
    spark = docs.sparkSession
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    with open(tokenizer, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # a hash of the text spreads rows that repeat a key
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")

    def write(batches):
        writer = None
        for batch in batches:
            keys = batch.column(0).to_pylist()
            encode = functools.partial(_by_word, plain=plain_words) if drops_blanks else _whole
            for key, ids in zip(keys, encode(batch.column(1), definition.value)):
                writer = writer or _FileWriter(folder)
                writer.add(key, np.append(ids, np.uint32(end_id)))
        if writer:
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "file", "documents", "ids"), (TaskContext.get().partitionId(), *writer.close())))],
                                             pa.schema([("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

    rows.select("key", "text").mapInArrow(write, WRITTEN).write.parquet(f"{folder}/written")
    # one row a file, so a single task numbers them
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spark.read.parquet(f"{folder}/written").select(
        "file", "documents", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start")).write.parquet(f"{folder}/directory")
    return spark.read.parquet(f"{folder}/directory")


def read_file(file: str, start: int = 0) -> Iterator[tuple[int | None, int, bytes]]:
    """(key, place of the first id, ids as little-endian 32-bit numbers) of each document in a file."""
    system, path = pa.fs.FileSystem.from_uri(file)
    with system.open_input_file(path) as source:
        size = source.size()
        length = int.from_bytes(source.read_at(8, size - 8), "little")
        footer = np.load(io.BytesIO(source.read_at(length, size - 8 - length)))
        keys, null, sizes, firsts = (footer[k] for k in ("keys", "null", "sizes", "firsts"))
        left, block, step = int(sizes.sum()), 0, CHUNK_IDS // packedids.BLOCK
        held, at = b"", 0
        for key, missing, n in zip(keys.tolist(), null.tolist(), sizes.tolist()):
            if len(held) - at < 4 * n:
                parts, have = [held[at:]], len(held) - at
                while have < 4 * n:
                    bounds = firsts[block:block + step + 1]
                    words = np.frombuffer(source.read_at(int(bounds[-1] - bounds[0]) * 8, int(bounds[0]) * 8), "<u8")
                    parts.append(packedids.unpack(words, bounds[:-1] - bounds[0], min(left, CHUNK_IDS)).astype("<u4").tobytes())
                    left, block, have = left - CHUNK_IDS, block + step, have + len(parts[-1])
                held, at = b"".join(parts), 0
            yield None if missing else key, start, held[at:at + 4 * n]
            start, at = start + n, at + 4 * n


def read_token_files(directory: DataFrame) -> DataFrame:
    """Documents of all files of ``directory`` (see DOCUMENT): ``start`` counts the ids before a document."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches):
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found, held = [], 0
                for document in read_file(file, start):
                    found.append(document)
                    held += len(document[2])
                    if held >= 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                        found, held = [], 0
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    files = directory.select("file", "start")
    return files.repartition(max(1, files.count())).mapInArrow(read, DOCUMENT)
