"""Balanced shards by longest-processing-time scheduling.

Rows with equal texts form a group and go to the same shard. Groups are placed largest
first, each on the shard with the fewest bytes so far, which a heap keeps at hand. The
heap runs on the Spark driver over a bounded number of units: groups that hold more than
``1 / fine`` of all bytes or rows (fewer than ``2 * fine``) are units of their own, all
other groups are bundled by hash into ``bundles`` units. Rows never leave the executors.

A group larger than an even share of the bytes cannot stay whole without unbalancing the
shards; only such a group is spread over several shards, by a hash of the row's key.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def schedule(sizes: list[int], shards: int) -> list[int]:
    """Shard of each unit: largest first, each to the least-loaded shard (lowest number in a tie)."""
    heap = [(0, s) for s in range(shards)]
    placed = [0] * len(sizes)
    for unit in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = heapq.heappop(heap)
        placed[unit] = shard
        heapq.heappush(heap, (load + sizes[unit], shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text",
                  overhead: int = 16, bundles: int = 4096, fine: int = 2000) -> DataFrame:
    """One row per row of ``docs``: key, size, text_crc32, shard and slot (gapless from 0 in a shard).

    ``size`` is the text's UTF-8 bytes plus ``overhead``; a null text counts as empty and
    belongs to the group of empty texts. Repeated keys and null keys keep their own slots.
    An empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(content) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).alias("group_hash"))
    spark = docs.sparkSession
    groups = rows.groupBy("group_hash").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    total, count = groups.agg(F.sum("bytes"), F.sum("n")).first()
    total, count = int(total or 0), int(count or 0)
    large = groups.where((F.col("bytes") * fine > total) | (F.col("n") * fine > count)).collect()
    named = [(g.group_hash, i, max(1, -(-g.n * fine // count), -(-g.bytes * fine // total)),
              g.bytes * shards > total) for i, g in enumerate(sorted(large, key=lambda g: g.group_hash))]
    named = spark.createDataFrame(named, "group_hash long, own int, lanes long, spread boolean")
    # a lane is a slice of a large group: the unit of row numbering, and of placement if the group is spread
    units = rows.join(F.broadcast(named), "group_hash", "left").select(
        "key", "size", "text_crc32",
        F.coalesce(F.col("own") + bundles, F.pmod("group_hash", F.lit(bundles))).cast("int").alias("unit"),
        F.coalesce(F.pmod(F.xxhash64("key"), F.col("lanes")), F.lit(0)).cast("int").alias("lane"),
        F.coalesce("spread", F.lit(False)).alias("spread"))
    cells = sorted(tuple(r) for r in units.groupBy("unit", "lane", "spread")
                   .agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect())
    together: dict[tuple[int, int], int] = {}
    for unit, lane, spread, size, _ in cells:
        place = (unit, lane if spread else -1)
        together[place] = together.get(place, 0) + size
    shard_of = dict(zip(together, schedule(list(together.values()), shards)))
    filled, placed = [0] * shards, []
    for unit, lane, spread, _, n in cells:
        shard = shard_of[unit, lane if spread else -1]
        placed.append((unit, lane, shard, filled[shard]))
        filled[shard] += n
    placed = spark.createDataFrame(placed, "unit int, lane int, shard int, first_slot long")
    in_lane = Window.partitionBy("unit", "lane").orderBy("key", "text_crc32", "size")
    return units.withColumn("rank", F.row_number().over(in_lane)).join(F.broadcast(placed), ["unit", "lane"]).select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - 1).alias("slot"))
