"""Connected components of a link table, computed by Spark jobs without collecting links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Alternating star contractions: each round links larger neighbours, then smaller ones, to
    the smallest neighbour, until nothing changes. Links shrink to stars in a number of
    rounds that grows with the logarithm of the longest path. An empty table gives none.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    stars, before = stars.checkpoint(), None
    while True:
        both = stars.union(stars.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = large.where("node <> to").distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(F.when(F.col("to") == F.col("least"), F.col("node"))
                                                 .otherwise(F.col("to")).alias("node"), F.col("least").alias("to"))
        stars = small.where("node <> to").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.hash("node", "to").cast("long"))).first()
        if now == before:
            break
        before = now
    return stars.select("node", F.col("to").alias("component")).union(stars.select("to", "to").distinct())
