"""Toxicity scores: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Features of a text are its words, pairs of neighbouring words and pairs with one word
between them, hashed into ``2 ** bits`` places; each text has every place at most once.
Training follows FTRL-proximal updates: each coordinate has its own learning rate, and the
L1 term keeps weights of rare or useless places at exactly zero, so the trained model is a
short sorted list of places and weights. Its size is bounded by ``2 ** bits`` whatever the
size of the corpus, and it travels with the scoring function.

The classifier is fitted on at most ``max_rows`` labelled texts, chosen by the hash of their
keys (20,000 by default); every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskspark.llm.textbytes import blocks, buffers, hash_words, mix, split_words

_SKIP = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


class Model(NamedTuple):
    """Non-zero weights by place, and the bias."""

    places: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << self.bits, np.float32)
        out[self.places] = self.weights
        return out


def _grams(offsets: np.ndarray, data: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(place of every gram, text number of every gram) for some texts; texts keep their order."""
    words = split_words(offsets, data)
    one = hash_words(words)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    hashes, owner = [one], [text]
    for gap, factor in enumerate(_SKIP, start=1):
        if len(one) > gap:
            same = text[gap:] == text[:-gap]
            hashes.append(mix(one[:-gap] * factor + one[gap:])[same])
            owner.append(text[gap:][same])
    return (np.concatenate(hashes) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(owner)


def _features(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(distinct places of all texts of a block, their bounds by text)."""
    offsets, data = buffers(texts)
    for a, b in blocks(offsets):
        place, owner = _grams(offsets[a:b + 1], data, bits)
        keys = np.sort((owner << bits) | place)
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        yield keys & ((1 << bits) - 1), np.searchsorted(keys >> bits, np.arange(b - a + 1))


def fit_ftrl(rows: list[np.ndarray], labels: list[int], bits: int, epochs: int = 4, alpha: float = 1.0,
             beta: float = 1.0, l1: float = 10.0, l2: float = 0.1, positive_weight: float = 3.0) -> Model:
    """Train on texts given as arrays of distinct places; the order of the rows is the order of updates."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
    bias = 1 << bits

    def weights(at: np.ndarray) -> np.ndarray:
        zs = z[at]
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - np.where(at == bias, 0.0, l1), 0.0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for places, label in zip(rows, labels):
            at = np.append(places, bias)
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35)))
            g = (p - label) * (positive_weight if label else 1.0)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    every = weights(np.arange((1 << bits) + 1))
    places = np.flatnonzero(every[:-1])
    return Model(places, every[places].astype(np.float32), float(every[-1]), bits)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          max_rows: int = 20_000, bits: int = 20, **settings: float) -> Model:
    """Fit on up to ``max_rows`` labelled texts, those with the smallest hashes of their keys.

    Rows without a label of 0 or 1 or without a key are left out; with no labelled row at all, the model
    gives every text a score of 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("key"), "key", "label").limit(max_rows)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(known), "key")

    def places(batches):
        for batch in batches:
            found = [at[i:j].astype(np.int32).tobytes() for at, bounds in _features(batch.column(2), bits)
                     for i, j in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             ["at", "label", "places"])

    def fit(batches):
        rows = sorted(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        model = fit_ftrl([np.frombuffer(r[2], np.int32) for r in rows], [r[1] for r in rows], bits, **settings)
        yield pa.RecordBatch.from_pydict({"places": [model.places.astype(np.int32).tobytes()],
                                          "weights": [model.weights.tobytes()], "bias": [model.bias]})

    # one task fits the bounded sample
    grams = rows.select(F.xxhash64("key").alias("at"), "label", "text").mapInArrow(
        places, "at long, label int, places binary")
    model = grams.repartition(1).mapInArrow(fit, "places binary, weights binary, bias double").first() \
        if known.head(1) else None
    if model is None:
        return Model(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0, bits)
    return Model(np.frombuffer(model.places, np.int32), np.frombuffer(model.weights, np.float32), model.bias, bits)


def score_texts(texts: pa.Array, model: Model, dense: np.ndarray) -> np.ndarray:
    """Probability of the positive label for each text; an empty text has the bias alone."""
    out = []
    for places, bounds in _features(texts, model.bits):
        sums = np.concatenate([[0.0], np.cumsum(dense[places], dtype=np.float64)])
        total = sums[bounds[1:]] - sums[bounds[:-1]] + model.bias
        out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
    return np.concatenate(out) if out else np.zeros(0)


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a score column; all rows stay, null texts count as empty.

    An existing column of that name is replaced.
    """
    given = docs.drop(name)
    place = given.columns.index(text)

    def run(batches):
        dense = model.dense()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score_texts(batch.column(place), model, dense))], [*batch.schema.names, name])

    return given.mapInArrow(run, StructType([*given.schema.fields, StructField(name, DoubleType())]))
