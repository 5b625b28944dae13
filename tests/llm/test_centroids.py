"""Clusters against the same rounds in NumPy."""

import hashlib
import math

import numpy as np

from riskspark.llm import centroids as C


def plain_rounds(rows, k, rounds, scale=256, seed=2):
    ids = [i for i, _ in rows]
    x = np.floor(np.array([v for _, v in rows], np.float64) * scale).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest()))
    centers = x[order[:k]].copy()
    for r in range(rounds + 1):
        distance = ((x[:, None] - centers) ** 2).sum(-1)
        if r < rounds:
            for c in range(len(centers)):
                mine = distance.argmin(1) == c
                if mine.any():
                    centers[c] = x[mine].sum(0) // mine.sum()
    return sorted(zip(map(str, ids), distance.argmin(1).tolist(), distance.min(1).tolist())), centers.tolist()


def clusters(spark, rows, **options):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, cluster int")
    found = C.cluster(table, **options)
    return sorted((str(r.vec_id), r.cluster, r.distance) for r in found.assigned.collect()), found.centroids


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(i % 5, 0.4, 6).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)] + [(None, rows[1][1])]
    odd = [(1, None), (2, []), (3, [1.0] * 5), (4, [math.nan] * 6), (5, [math.inf] + [0.0] * 5), (6, [None] + [0.0] * 5)]
    for k, rounds in ((7, 4), (1, 2)):
        assert clusters(spark, rows + odd, k=k, rounds=rounds, size=6) == plain_rounds(rows, k, rounds)


def test_large_components_and_fewer_vectors_than_clusters(spark):
    rows = [(1, [250_000.0, -3.0]), (2, [-250_000.0, 0.5]), (3, [0.0, 0.0])]
    assert clusters(spark, rows, k=8, rounds=3, size=2) == plain_rounds(rows, 8, 3)


def test_a_table_without_usable_vectors_has_no_clusters(spark):
    assert clusters(spark, [(1, None)], size=2) == ([], [])
