"""Language-model scores by prediction by partial matching (PPM).

A text is read as its words, a blank after each, and an end. Every byte is predicted from the
longest run of up to ``ORDER`` bytes before it, across blanks, that the training corpus knows;
each context that does not know the byte costs an escape. Words that the text has used
already are blended in by how much it repeats itself.

Escapes are estimated by the number of distinct symbols seen in a context (method C), and
bytes that a longer context would have predicted are excluded from the shorter one.

Counts grow with the corpus and are never sent to every task. Texts are dealt into blocks of
bounded size. The trie is dealt out by the last ``TOP`` bytes of the contexts, which keeps all
longer contexts of a byte together; only contexts shorter than that travel with each task. Each
block then meets the word counts and byte probabilities of just its own words and bytes.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.shinglejoin import shuffles_removed
from riskspark.llm.textbytes import Words, blocks, buffers, hash_words, split_words
from riskspark.session import job_dir

#: Bytes of text in a block, on average.
TEXT_BLOCK = 16 << 20
#: Bytes of text whose grams are in memory at once.
PIECE_BYTES = 1 << 19
#: Lists of counted grams that may wait to be added up.
WAITING = 12
_BLANK, _END = 32, 255  # after a word, and after a text; UTF-8 has no byte 255
#: Bytes before a byte that predict it, and those that name a part of the trie.
ORDER, TOP = 5, 3
#: Longest contexts with their byte in a part of the trie, on average.
PART_GRAMS = 1 << 14
#: Weight of a text's own words once it repeats them all the time.
OWN_WEIGHT = 0.6


class Level(NamedTuple):
    """Contexts of one length and the bytes seen after them."""

    grams: np.ndarray      # context and byte as one number, ascending
    shares: np.ndarray     # log10 probability of the byte in its context
    contexts: np.ndarray   # ascending
    escapes: np.ndarray    # log10 probability of passing on, with the exclusion that follows


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(number of the ORDER bytes before and the byte, for every byte; first byte of each token).

    The tokens of a text are its words, each with the blank after it, and its end. Ends stand
    before the first byte of a text.
    """
    texts = len(words.bounds) - 1
    ends = words.bounds[1:] + np.arange(texts)
    lengths = np.ones(len(words.starts) + texts, np.int64)
    spelled = np.ones(len(lengths), bool)
    spelled[ends] = False
    lengths[spelled] += words.lengths
    after = np.cumsum(lengths)
    byte, inner = np.full(int(lengths.sum()), _BLANK, np.int64), np.ones(int(lengths.sum()), bool)
    inner[after - 1] = False
    before = np.cumsum(words.lengths) - words.lengths
    byte[inner] = words.data[np.repeat(words.starts - before, words.lengths) + np.arange(words.lengths.sum())]
    byte[after[ends] - 1] = _END
    gram = byte.copy()
    for k in range(1, ORDER + 1):
        gram[k:] |= byte[:-k] << 8 * k
    first = np.concatenate([[0], after[ends]])
    for k in range(ORDER):  # contexts do not reach into the text before
        at = first[:-1][first[:-1] + k < first[1:]] + k
        own = (1 << 8 * (k + 1)) - 1
        gram[at] = gram[at] & own | (1 << 8 * (ORDER + 1)) - 1 - own
    return gram, after - lengths


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of each value in an ascending table, whether it is there)."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def add_up(ids: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids, ascending, and the sum of each one's counts."""
    ids, counts = np.concatenate(ids), np.concatenate(counts)
    order = np.argsort(ids, kind="stable")
    ids, counts = ids[order], counts[order]
    first = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    return ids[first], np.add.reduceat(counts, first) if len(first) else counts


def build_trie(grams: np.ndarray, counts: np.ndarray, shorter: list[Level], order: int) -> list[Level]:
    """``shorter``, the levels of the first contexts, and those up to ``order`` bytes from the counts of longer grams."""
    levels = list(shorter)
    for k in range(len(levels), order + 1):
        own, which = np.unique(grams & (1 << 8 * (k + 1)) - 1, return_inverse=True)
        n = np.bincount(which, counts, len(own))
        contexts, of = np.unique(own >> 8, return_inverse=True)
        kinds, total = np.bincount(of, minlength=len(contexts)), np.bincount(of, n, len(contexts))
        shares = n / (total + kinds)[of]
        # bytes known here are excluded from the next shorter context
        if levels:
            lower = 10 ** levels[-1].shares[_find(levels[-1].grams, own & (1 << 8 * k) - 1)[0]]
        else:
            lower = np.full(len(own), 1 / 256)
        passed = np.clip(1 - np.bincount(of, lower, len(contexts)), 1e-9, 1)
        levels.append(Level(own, np.log10(shares), contexts, np.log10(kinds / (total + kinds)) - np.log10(passed)))
    return levels


def spell(trie: list[Level], grams: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each gram after the others."""
    cost, left = np.zeros(len(grams)), np.arange(len(grams))
    for k in range(ORDER, -1, -1):
        gram = grams[left] & (1 << 8 * (k + 1)) - 1
        at, known = _find(trie[k].grams, gram)
        cost[left[known]] += trie[k].shares[at[known]]
        left, gram = left[~known], gram[~known]
        at, seen = _find(trie[k].contexts, gram >> 8)
        cost[left[seen]] += trie[k].escapes[at[seen]]
    cost[left] += np.log10(1 / 256)
    return cost


def score_words(words: Words, hashes: np.ndarray, spelling: np.ndarray) -> np.ndarray:
    """log10 probability of each text, from that of the spelling of each token (see ``_grams``)."""
    texts = len(words.bounds) - 1
    text = np.repeat(np.arange(texts), np.diff(words.bounds))
    static = spelling[np.arange(len(hashes)) + text]
    order = np.lexsort((np.arange(len(hashes)), hashes, text))
    fresh = np.ones(len(hashes), bool)  # first use of the word in its text
    fresh[order[1:]] = (hashes[order[1:]] != hashes[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    group = np.flatnonzero(fresh[order])
    uses = np.empty(len(hashes), np.int64)
    uses[order] = np.arange(len(order)) - np.repeat(group, np.diff(np.append(group, len(order))))
    before = np.arange(len(hashes)) - words.bounds[text]

    distinct = np.concatenate([[0], np.cumsum(fresh)])
    distinct = distinct[:-1] - distinct[words.bounds[text]]
    # blended: the text's own words weigh the more, the more often it has repeated itself
    own = OWN_WEIGHT * np.where(before > 0, 1 - distinct / np.maximum(before + 1, 1), 0.0)
    cost = np.log10(own * uses / np.maximum(before, 1) + (1 - own) * 10.0 ** static)
    cost = np.where(np.isfinite(cost), cost, static + np.log10(1 - own))
    size = np.diff(words.bounds)
    repeats = 1 - np.bincount(text, fresh, texts) / (size + 1)
    end = np.log10(1 - OWN_WEIGHT * np.where(size > 0, repeats, 0.0)) + spelling[words.bounds[1:] + np.arange(texts)]
    return np.bincount(text, cost, texts) + end


def score(docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of ``docs`` by a model of the rows where the SQL condition ``held_out`` is false.

    Returns (key, held_out, n_tokens, n_known, train_tokens, base_score, score): tokens are the
    words and one end; ``base_score`` is the log10 probability under smoothed word counts,
    ``score`` that of the PPM model. Null texts count as empty and consist of their end. Repeated rows are
    scored, and learned from, each on their own; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    size, ends = rows.agg(F.sum(F.octet_length("text")), F.sum(F.when(F.col("held_out"), 0).otherwise(1))).first()
    ends, number = int(ends or 0), int(size or 0) // TEXT_BLOCK + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(number)).cast("int"))

    def count(table: pa.Table) -> pa.Table:
        found, n = [[], []], [[], []]
        offsets, data = buffers(table["text"])
        learned = ~table["held_out"].to_numpy()
        for a, b in blocks(offsets, PIECE_BYTES):
            words = split_words(offsets[a:b + 1], data)
            grams, tokens = _grams(words)
            size = np.diff(words.bounds)
            letters = np.add.reduceat(np.diff(np.append(tokens, len(grams))), words.bounds[:-1] + np.arange(b - a))
            for kind, ids, own in ((0, hash_words(words).view(np.int64), size), (1, grams, letters)):
                used = np.repeat(learned[a:b], own)
                for part, weight in ((ids[used], 1), (ids[~used], 0)):
                    ids_of, times = np.unique(part, return_counts=True)
                    found[kind].append(ids_of)
                    n[kind].append(times * weight)
                if len(found[kind]) >= WAITING:
                    found[kind], n[kind] = ([x] for x in add_up(found[kind], n[kind]))
        out = []
        for kind in (0, 1):
            ids, times = add_up(found[kind], n[kind])
            out.append((np.full(len(ids), kind == 1), ids, times))
        spelling, ids, times = (np.concatenate(x) for x in zip(*out))
        return pa.table({"block": pa.array(np.full(len(ids), table["block"][0].as_py(), np.int32)),
                         "spelling": pa.array(spelling), "id": pa.array(ids), "n": pa.array(times)})

    # words (by hash) and grams of each block, with their counts in the texts to learn from
    folder = job_dir(spark, "text-counts", uuid.uuid4().hex)
    with shuffles_removed(spark):
        rows.groupBy("block").applyInArrow(count, "block int, spelling boolean, id long, n long").write.parquet(f"{folder}/blocks")
    counts = spark.read.parquet(f"{folder}/blocks")
    words = counts.where("NOT spelling")
    held = words.withColumn("value", F.sum("n").over(Window.partitionBy("id")).cast("double"))
    total, kinds = words.groupBy("id").agg(F.sum("n").alias("n")).where("n > 0").agg(F.sum("n"), F.count("*")).first()
    total, kinds = int(total or 0) + ends, int(kinds or 0) + (ends > 0)

    with shuffles_removed(spark):
        counts.where("spelling").groupBy("id").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/grams")
    grams = spark.read.parquet(f"{folder}/grams")
    short = grams.where("n > 0").groupBy(F.col("id").bitwiseAND((1 << 8 * TOP) - 1).alias("id")).agg(F.sum("n").alias("n")).toPandas()
    top = build_trie(short["id"].to_numpy(np.int64), short["n"].to_numpy(np.float64), [], TOP - 1)

    def weigh(table: pa.Table) -> pa.Table:
        ids, n = table["id"].to_numpy(), table["n"].to_numpy()
        trie = build_trie(ids[n > 0], n[n > 0].astype(np.float64), top, ORDER)
        # single precision is enough for a byte and packs better
        return pa.table({"id": table["id"], "value": pa.array(spell(trie, ids).astype(np.float32).astype(np.float64))})

    part = F.pmod(F.xxhash64(F.shiftright("id", 8).bitwiseAND((1 << 8 * TOP) - 1)), F.lit(grams.count() // PART_GRAMS + 1))
    spelled = grams.withColumn("part", part).groupBy("part").applyInArrow(weigh, "id long, value double")
    values = held.select("block", "spelling", "id", "value").union(
        counts.where("spelling").select("block", "spelling", "id").join(spelled, "id").select("block", "spelling", "id", "value"))

    def judge(texts: pa.Table, counts: pa.Table) -> pa.Table:
        out = []
        spelling, ids, values = (counts[c].to_numpy() for c in ("spelling", "id", "value"))
        order = np.lexsort((ids, spelling))  # words first
        first, ids, values = int((~spelling).sum()), ids[order], values[order]
        known, n, grams, costs = ids[:first], values[:first], ids[first:], values[first:]
        offsets, data = buffers(texts["text"])
        smooth = np.log10(max(total + 0.5 * (kinds + 1), 0.5))
        for a, b in blocks(offsets, PIECE_BYTES):
            words = split_words(offsets[a:b + 1], data)
            hashes = hash_words(words)
            of = n[np.searchsorted(known, hashes.view(np.int64))] if len(hashes) else np.zeros(0, np.int64)
            text = np.repeat(np.arange(b - a), np.diff(words.bounds))
            own, tokens = _grams(words)
            out.append((np.diff(words.bounds) + 1, np.bincount(text, of > 0, b - a) + (ends > 0),
                        np.bincount(text, np.log10(of + 0.5) - smooth, b - a) + np.log10(ends + 0.5) - smooth,
                        score_words(words, hashes, np.add.reduceat(costs[np.searchsorted(grams, own)], tokens))))
        tokens, hits, base, model = (np.concatenate(x) for x in zip(*out)) if out else [np.zeros(0)] * 4
        return pa.table({"key": texts["key"], "held_out": texts["held_out"], "n_tokens": pa.array(tokens.astype(np.int64)),
                         "n_known": pa.array(hits.astype(np.int64)), "train_tokens": pa.array(np.full(len(tokens), total)),
                         "base_score": pa.array(base), "score": pa.array(model)})

    kind = docs.schema[key].dataType.simpleString()
    return rows.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(
        judge, f"key {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("key", key)
