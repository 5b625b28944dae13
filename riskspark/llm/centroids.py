"""Clusters vectors around centroids with integer arithmetic in Spark's own expressions.

Components become integers, so sums are exact and the result never depends on how rows are
partitioned. ``zip_with`` and ``aggregate`` multiply a vector with a literal centroid array;
``array_min`` over (distance, number) structs picks the nearest centroid, the smaller number in
a tie. New centroids come from column sums per cluster, which Spark adds up before it shuffles,
so a round moves a few rows per task and a cluster with most of the vectors is no burden.

Array functions cost the same for small and large numbers. Several centroids therefore share one
64-bit product: each has a lane wide enough for the largest possible squared distance.
"""

from __future__ import annotations

import math
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.session import job_dir


class Clustering(NamedTuple):
    """``assigned`` holds key, cluster and squared distance of every kept vector."""

    assigned: DataFrame
    centroids: list[list[int]]


def integer_vectors(vectors: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``key, v, norm`` of the vectors with ``size`` finite components: each component times ``scale``,
    rounded down, and the sum of their squares. Other vectors are left out."""
    finite = f"size(`{vector}`) = {size} AND forall(`{vector}`, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return vectors.where(finite).selectExpr(
        f"`{key}` AS key", f"transform(`{vector}`, x -> floor({scale} * double(x))) AS v").selectExpr(
        "key", "v", "aggregate(v, 0L, (s, x) -> s + x * x) AS norm")


def _literal(numbers: list[int]) -> str:
    return f"array({', '.join(f'{n}L' for n in numbers)})"


def nearest(centroids: list[list[int]], largest_norm: int) -> str:
    """SQL of the struct (distance, cluster) of the centroid nearest to ``v``.

    ``largest_norm`` bounds the squared length of all vectors. Centroids are their means, rounded
    down, and thus at most one unit longer in each component.
    """
    longest = math.isqrt(largest_norm) + 1 + math.isqrt(len(centroids[0])) + 1
    bits = (4 * longest * longest).bit_length()
    lanes = max(1, 63 // bits)
    mask = (1 << bits) - 1 if bits < 63 else (1 << 63) - 1
    packed = []
    for first in range(0, len(centroids), lanes):
        # a last group that is short repeats its last centroid, which then loses every tie
        group = (centroids[first:first + lanes] + [centroids[-1]] * lanes)[:lanes]
        factors = [-2 * sum(c << (bits * lane) for lane, c in enumerate(column)) for column in zip(*group)]
        start = sum(sum(x * x for x in c) << (bits * lane) for lane, c in enumerate(group))
        ones = sum(1 << (bits * lane) for lane in range(lanes))
        packed.append(f"aggregate(zip_with(v, {_literal(factors)}, (x, c) -> x * c), norm * {ones}L + {start}L, (s, p) -> s + p)")
    unpacked = ", ".join(f"struct(shiftright(s, {bits * lane}) & {mask}L AS distance, int(g * {lanes} + {lane}) AS cluster)"
                         for lane in range(lanes))
    return f"array_min(flatten(transform(array({', '.join(packed)}), (s, g) -> array({unpacked}))))"


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 40, rounds: int = 5,
            size: int = 64, scale: int = 256, seed: int = 2) -> Clustering:
    """Assign every vector to one of ``k`` centroids after ``rounds`` rounds of refinement.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:key``. Each round assigns
    all vectors and replaces each centroid that has any by their mean, rounded down; then vectors are
    assigned once more. With fewer than ``k`` vectors each is a centroid. Vectors of another size, null
    ones and those with a component that is null, NaN or infinite are left out; an empty table has no
    centroids. Rows with repeated or null keys count like all others. Squared distances beyond 64 bits
    (components of about a hundred million after scaling) stop the job.
    """
    spark = vectors.sparkSession
    folder = job_dir(spark, "clusters", uuid.uuid4().hex)
    integer_vectors(vectors, key, vector, size, scale).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    centroids = [list(r.v) for r in rows.orderBy(order.asc_nulls_last(), "v").limit(k).collect()]
    if not centroids:
        return Clustering(rows.selectExpr(f"key AS `{key}`", "0 AS cluster", "0L AS distance"), [])
    largest = rows.agg(F.max("norm")).first()[0]
    for _ in range(rounds):
        sums = rows.selectExpr("v", f"{nearest(centroids, largest)}.cluster AS cluster").groupBy("cluster").agg(
            F.count("*"), *(F.expr(f"sum(v[{i}])") for i in range(size)))
        for number, count, *total in sums.collect():
            centroids[number] = [t // count for t in total]
    rows.selectExpr("key", f"{nearest(centroids, largest)} AS found").selectExpr(
        f"key AS `{key}`", "found.cluster", "found.distance").write.parquet(f"{folder}/assigned")
    return Clustering(spark.read.parquet(f"{folder}/assigned"), centroids)
