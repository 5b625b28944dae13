"""Exact BM25 top-k search: queries are multiplied with one shard of documents after another.

Documents are dealt into groups of equal size, one for each task, and each group into shards of bounded
size. A task holds one shard at a time. Words that many of its documents share are a dense matrix, the
others an inverted index, so a block of queries is scored against a whole shard with one matrix product
and one pass over postings. These quick scores only pick documents that can still be among a query's best
k; their exact scores are added up anew. The best k so far are carried from shard to shard, so later shards
give few documents, and a task returns k for each query, however many documents there are. Scores use
document frequencies and the mean length of the whole collection, so the best k of all groups are exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.textbytes import blocks, buffers, hash_words, split_words
from riskspark.session import job_dir

K1, B = 1.2, 0.75
#: Text bytes of a shard, on average, and what a document adds to them however short it is.
SHARD_BYTES, ROW_BYTES = 16 << 20, 512
#: Groups of shards, each searched by one task.
GROUPS = 24
#: A word in more than this share of a shard's documents is kept as a dense row, up to so many cells in all.
COMMON, DENSE_CELLS = 1 / 16, 8 << 20
#: Pairs of a query and a document scored at once, and postings read at once.
PAIRS, POSTINGS = 1 << 19, 1 << 19
#: Stands for a missing key, which comes before all others.
NO_KEY = np.iinfo(np.int64).min


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, term, count) by text and term, and the number of words of each text."""
    offsets, data = buffers(texts)
    out, lengths = [], [np.zeros(0, np.int64)]
    for a, b in blocks(offsets):
        words = split_words(offsets[a:b + 1], data)
        size = np.diff(words.bounds)
        text, term = np.repeat(np.arange(a, b), size), hash_words(words)
        order = np.lexsort((term, text))
        text, term = text[order], term[order]
        first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (term[1:] != term[:-1])])) if len(text) else np.zeros(0, np.int64)
        out.append((text[first], term[first], np.diff(np.append(first, len(text)))))
        lengths.append(size)
    text, term, count = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    return text, term, count, np.concatenate(lengths)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """(runs, their places) of the runs from ``starts`` on with ``sizes`` places each, about POSTINGS places at once."""
    ends, a = np.cumsum(sizes), 0
    while a < len(sizes):
        done = ends[a] - sizes[a]
        b = max(a + 1, int(np.searchsorted(ends, done + POSTINGS, side="right")))
        place = np.repeat(starts[a:b] - ends[a:b] + sizes[a:b] + done, sizes[a:b])
        place += np.arange(len(place))
        yield slice(a, b), place
        a = b


def _first(k: int, *columns: np.ndarray) -> np.ndarray:
    """Places of the first ``k`` rows of each value of the first column, in the order of all columns."""
    order = np.lexsort(columns[::-1])
    group = columns[0][order]
    return order[np.arange(len(order)) - np.searchsorted(group, group) < k]


class Shard:
    """Some documents with the gain of each of their terms; ``known`` and ``weights`` give the idf of terms."""

    def __init__(self, texts: pa.Array, known: np.ndarray, weights: np.ndarray, mean_length: float):
        text, term, count, length = _terms(texts)
        self.size = len(length)
        self.terms, self.term = np.unique(term, return_inverse=True)
        idf = weights[np.searchsorted(known, self.terms)] if len(self.terms) else np.zeros(0)
        self.gain = idf[self.term] * (K1 + 1) * (count / (count + K1 * (1 - B + B * length[text] / mean_length)))
        self.texts = np.searchsorted(text, np.arange(self.size + 1))
        order = np.argsort(self.term, kind="stable")
        self.doc, self.doc_gain = text[order], self.gain[order].astype(np.float32)
        self.held = np.bincount(self.term, minlength=len(self.terms))
        self.starts = np.cumsum(self.held) - self.held
        common = np.zeros(len(self.terms), bool)
        common[np.argsort(-self.held, kind="stable")[:DENSE_CELLS // max(self.size, 1)]] = True
        common &= self.held > self.size * COMMON
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.dense = np.zeros((int(common.sum()), self.size), np.float32)
        row = self.row[self.term[order]]
        self.dense[row[row >= 0], self.doc[row >= 0]] = self.doc_gain[row >= 0]

    def search(self, query: np.ndarray, terms: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, document number, score) of all documents that can be among the best ``k`` of a query.

        Query numbers ascend, and each query's ``terms`` do. Documents below the query's score in ``least`` may be left out.
        """
        none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if not len(self.terms):
            return none
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        query, at = query[self.terms[at] == terms], at[self.terms[at] == terms]
        if not len(at):
            return none
        row = self.row[at]
        asked = np.zeros((len(least), len(self.dense)), np.float32)
        asked[query[row >= 0], row[row >= 0]] = 1
        total = asked @ self.dense
        rare, cells = row < 0, total.reshape(-1)
        own, first = at[rare], query[rare] * self.size
        for runs, place in _runs(self.starts[own], self.held[own]):
            cell = np.repeat(first[runs], self.held[own[runs]])
            cell += self.doc[place]
            cells += np.bincount(cell, self.doc_gain[place], len(cells))
        # all gains are positive, so rounding errs by less than this share of a sum
        slack = 1 - (len(self.dense) + int(np.bincount(query[rare], minlength=1).max()) + 8) * 2.0 ** -23
        floor = np.maximum(least * slack, 1e-30).astype(np.float32)
        many = np.flatnonzero((total >= floor[:, None]).sum(axis=1) > k)
        if len(many):
            floor[many] = np.maximum(floor[many], np.partition(total[many], self.size - k, axis=1)[:, self.size - k] * slack * slack)
        hit, doc = np.nonzero(total >= floor[:, None])
        score, wanted, last = np.zeros(len(hit)), np.zeros(len(self.terms)), None
        bounds = np.searchsorted(query, np.arange(len(least) + 1)).tolist()
        for i, (q, a, b) in enumerate(zip(hit.tolist(), self.texts[doc].tolist(), self.texts[doc + 1].tolist())):
            if q != last:
                if last is not None:
                    wanted[at[bounds[last]:bounds[last + 1]]] = 0
                wanted[at[bounds[q]:bounds[q + 1]]], last = 1, q
            score[i] = self.gain[a:b] @ wanted[self.term[a:b]]
        return hit, doc, np.round(score, 9)


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(query, rank, doc, score): the best ``k`` rows of ``docs`` for each row of ``queries``, both with (key, text).

    A query is the set of distinct words of its text. Ties go to the smaller key. Rows that share no word
    with a query are not listed, so null and empty texts neither ask nor answer. Keys of queries
    should be unique; repeated documents each take a rank of their own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    asked = queries.select(F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("query"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    size, count = rows.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    shards = GROUPS * (((size or 0) + ROW_BYTES * count) // (GROUPS * SHARD_BYTES) + 1)
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("key", "text"), F.lit(shards)).cast("int"))

    def frequencies(table: pa.Table) -> pa.Table:
        _, term, _, length = _terms(table["text"])
        terms, n = np.unique(term, return_counts=True)
        # the row of term 0 and frequency 0 carries the number of words
        return pa.table({"shard": pa.array(np.full(len(terms) + 1, table["shard"][0].as_py(), np.int32)),
                         "term": pa.array(np.append(terms.view(np.int64), 0)), "n": pa.array(np.append(n, 0)),
                         "words": pa.array(np.append(np.zeros(len(terms), np.int64), length.sum()))})

    def query_terms(batches):
        for batch in batches:
            text, term, _, _ = _terms(batch.column(1))
            cuts = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(cuts, term.view(np.int64))], ["query", "terms"])

    folder = job_dir(spark, "term-counts", uuid.uuid4().hex)
    rows.groupBy("shard").applyInArrow(frequencies, "shard int, term long, n long, words long").write.parquet(folder)
    counts = spark.read.parquet(folder)
    mean_length = max((counts.agg(F.sum("words")).first()[0] or 0) / max(count, 1), 1e-9)
    found = F.sum("n").over(Window.partitionBy("term"))
    weights = counts.where("n > 0").select("shard", "term", F.log(1 + (count - found + 0.5) / (found + 0.5)).alias("idf"))
    # every shard answers every query, and reads them from one stored copy
    asked.mapInArrow(query_terms, "query long, terms array<long>").write.parquet(f"{folder}-queries")
    stored = f"{folder}-queries" if "://" in folder else f"file://{folder.removeprefix('file:')}-queries"
    both = rows.select("shard", F.lit(0).alias("kind"), "key", "text", F.lit(None).cast("double").alias("idf")).union(
        weights.select("shard", F.lit(1), "term", F.lit(None).cast("string"), "idf"))

    def shard_tables(batches) -> Iterator[pa.Table]:
        held, current = [], None
        for batch in batches:
            shard = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(shard)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b and shard[a] != current and held:
                    yield pa.Table.from_batches(held)
                    held = []
                if a < b:
                    current = shard[a]
                    held.append(batch.slice(a, b - a))
        if held:
            yield pa.Table.from_batches(held)

    def search(batches):
        system, path = pa.fs.FileSystem.from_uri(stored)
        source = pa.dataset.dataset(path, filesystem=system, format="parquet")
        # the best k documents so far of each query: the files are read in the same order each time
        names = source.to_table(columns=["query"])["query"].to_numpy() if source.files else np.zeros(0, np.int64)
        scores, found = np.zeros((len(names), k)), np.zeros((len(names), k), np.int64)
        for index in shard_tables(batches):
            kind = index["kind"].to_numpy()
            own, words = index.filter(pa.array(kind == 0)), index.filter(pa.array(kind == 1))
            known, idf = words["key"].to_numpy().view(np.uint64), words["idf"].to_numpy()
            order = np.argsort(known)
            keys = own["key"].fill_null(NO_KEY).to_numpy()
            # of equal texts only the first k can be among the best
            keep = _first(k, own["text"].combine_chunks().dictionary_encode().indices.to_numpy(), keys)
            keys, shard = keys[keep], Shard(own["text"].take(pa.array(keep)), known[order], idf[order], mean_length)
            start = 0
            for asked in source.to_batches(batch_size=max(1, PAIRS // max(shard.size, 1))):
                lists, end = asked["terms"], start + len(asked)
                query = np.repeat(np.arange(len(asked)), np.diff(lists.offsets.to_numpy()))
                hit, doc, score = shard.search(query, lists.flatten().to_numpy().view(np.uint64), scores[start:end, -1], k)
                if len(hit):
                    had, place = np.nonzero(scores[start:end])
                    hit, doc = np.append(had, hit), np.append(found[start:end][had, place], keys[doc])
                    score = np.append(scores[start:end][had, place], score)
                    best = _first(k, hit, -score, doc)
                    hit, place = hit[best], np.arange(len(best)) - np.searchsorted(hit[best], hit[best])
                    scores[start + hit, place], found[start + hit, place] = score[best], doc[best]
                start = end
        for a in range(0, len(names), 1 << 16):
            query, place = np.nonzero(scores[a:a + (1 << 16)])
            doc = found[a + query, place]
            yield pa.RecordBatch.from_arrays([pa.array(names[a + query]), pa.array(doc, mask=doc == NO_KEY), pa.array(scores[a + query, place])],
                                             ["query", "doc", "score"])

    hits = both.repartitionById(GROUPS, F.col("shard") % GROUPS).sortWithinPartitions("shard").mapInArrow(
        search, "query long, doc long, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    return hits.withColumn("rank", place).where(F.col("rank") <= k).select("query", "rank", "doc", "score")
