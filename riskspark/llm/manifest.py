"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each.

Rows are leaves. Those of a group (such as a language) stand in the order of their keys and are
hashed in pairs, level by level, until one hash is left; the groups' hashes are then joined the
same way. A hash without a partner is hashed alone. Digests are hashed as their hexadecimal text.

A leaf's place comes from bitmaps, not from a sort. Tasks mark the keys they see in one bitmap for
each group and run of ``RUN`` keys, and Spark merges the bitmaps. Their counts, summed up, tell
how many leaves come before a run, and a count of the bits below a key gives the rest. Places cut
a group into blocks of ``BLOCK`` leaves. Each block is a row with its leaves in an array, which a
task reduces by itself to one hash; those hashes form the blocks of the next round. Proofs come
back down the same way. No task sees more than a run or a block, however large a group is.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.bins import collect_small
from riskspark.session import job_dir

RUN = 1 << 15        # keys of one bitmap
STEPS = 12           # levels that a block reduces
BLOCK = 1 << STEPS
MAX_GROUPS = 1_000_000
PIECES = "grp string, block long, slot int, leaves_in_group long, keys binary, leaves binary, claimed binary"
BLOCKS = "grp string, block long, leaves_in_group long, keys binary, leaves binary, claimed binary, node string"
PATHS = "grp string, block long, siblings string, sides string"
PROOFS = "key long, grp string, leaf string, subroot string, siblings string, sides string, folded string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns' texts, each behind its length in bytes and a colon; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _join(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_of(nodes: list[str], most: int = 64) -> list[list[str]]:
    """``nodes`` and the levels above them: until one hash is left, or ``most`` levels."""
    levels = [nodes]
    while len(levels) <= most and len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_join(*last[i:i + 2]) for i in range(0, len(last), 2)])
    return levels


def path(levels: list[list[str]], place: int, steps: int) -> tuple[str, str]:
    """Siblings of a node over ``steps`` levels, and the side of each: ``<`` left, ``>`` right, ``-`` none."""
    siblings, sides = [], []
    for level in levels[:steps]:
        other = place ^ 1
        if other < len(level):
            siblings.append(level[other])
            sides.append("<" if other < place else ">")
        else:
            sides.append("-")
        place >>= 1
    return "".join(siblings), "".join(sides)


def fold(digest: str, siblings: str, sides: str) -> str:
    """The root that follows from a leaf's hash and its proof."""
    at = 0
    for side in sides:
        other = siblings[at:at + 64] if side != "-" else ""
        digest = _join(other, digest) if side == "<" else _join(digest, other)
        at += len(other)
    return digest


def _block_levels(nodes: list[str], in_group: int) -> tuple[list[list[str]], int]:
    """Levels within one block, and how many steps lead to its top. In a group of several blocks each block
    takes all ``STEPS``, also a short last one."""
    steps = min(STEPS, (in_group - 1).bit_length())
    levels = levels_of(nodes, steps)
    while len(levels) <= steps:
        levels.append([_join(levels[-1][0])])
    return levels, steps


def _places(keys: np.ndarray, leaves: np.ndarray, bitmap: bytes) -> np.ndarray:
    """Place of each leaf within its run: the number of marked keys below its own."""
    words = np.frombuffer(bitmap, "<u8")
    ones = np.bitwise_count(words).astype(np.int64)
    if ones.sum() != len(keys):  # repeated keys stand side by side, in the order of their hashes
        order = np.lexsort((leaves, keys))
        places = np.empty(len(keys), np.int64)
        places[order] = np.arange(len(keys))
        return places
    word, bit = np.divmod(keys & (RUN - 1), 64)
    below = words[word] & ((np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1))
    return (np.cumsum(ones) - ones)[word] + np.bitwise_count(below)


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), "S64")


def _rows(rows: list[tuple], ddl: str) -> pa.Table:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.table([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], names=[n for n, _ in fields])


def _pieces(leaves: pa.Table, run: pa.Table) -> pa.Table:
    """Leaves of one run of keys in slot order, cut where blocks begin."""
    if not leaves.num_rows:
        return _rows([], PIECES)
    keys, digests, claimed = leaves["key"].to_numpy(), _digests(leaves["leaf"]), _digests(leaves["claimed"])
    places = _places(keys, digests, run["bitmap"][0].as_py())
    slots = np.empty_like(places)
    slots[places] = np.arange(len(places))
    first, end = run["before"][0].as_py(), run["before"][0].as_py() + len(keys)
    out = []
    for block in range(first // BLOCK, (end - 1) // BLOCK + 1):
        start = max(first, block * BLOCK)
        mine = slots[start - first:(block + 1) * BLOCK - first]
        out.append((leaves["grp"][0].as_py(), block, start - block * BLOCK, run["leaves_in_group"][0].as_py(),
                    keys[mine].tobytes(), digests[mine].tobytes(), claimed[mine].tobytes()))
    return _rows(out, PIECES)


def _texts(packed: bytes) -> list[str]:
    whole = packed.decode()
    return [whole[i:i + 64] for i in range(0, len(whole), 64)]


def _reduced(pieces: pa.Table) -> pa.Table:
    """One block from its pieces, with the hash of its top."""
    rows = {r["slot"]: r for r in pieces.to_pylist()}
    keys, leaves, claimed = (b"".join(rows[s][name] for s in sorted(rows)) for name in ("keys", "leaves", "claimed"))
    some = next(iter(rows.values()))
    levels, steps = _block_levels(_texts(leaves), some["leaves_in_group"])
    return _rows([(some["grp"], some["block"], some["leaves_in_group"], keys, leaves, claimed, levels[steps][0])], BLOCKS)


def _joined_nodes(nodes: pa.Table) -> pa.Table:
    """A block of the next round, from the hashes of up to ``BLOCK`` blocks."""
    rows = sorted(nodes.to_pylist(), key=lambda r: r["block"])
    leaves = [r["node"] for r in rows]
    levels, steps = _block_levels(leaves, rows[0]["leaves_in_group"])
    return _rows([(rows[0]["grp"], rows[0]["block"] >> STEPS, rows[0]["leaves_in_group"], b"", "".join(leaves).encode(), b"",
                   levels[steps][0])], BLOCKS)


def _paths_below(batches):
    """From blocks with their own paths to those of the blocks they were made of."""
    for batch in batches:
        for r in batch.to_pylist():
            levels, steps = _block_levels(_texts(r["leaves"]), r["leaves_in_group"])
            inner = [path(levels, i, steps) for i in range(len(levels[0]))]
            rows = [(r["grp"], (r["block"] << STEPS) + i, a + r["siblings"], b + r["sides"]) for i, (a, b) in enumerate(inner)]
            yield from _rows(rows, PATHS).to_batches()


def _leaf_proofs(batches):
    for batch in batches:
        for r in batch.to_pylist():
            leaves = _texts(r["leaves"])
            levels, steps = _block_levels(leaves, r["leaves_in_group"])
            roots, rows = {}, []  # leaves that lead to the same top of the block share the way from there
            for i, (key, leaf, claimed) in enumerate(zip(np.frombuffer(r["keys"], "<i8").tolist(), leaves, _texts(r["claimed"]))):
                siblings, sides = path(levels, i, steps)
                top = fold(claimed, siblings, sides)
                if top not in roots:
                    roots[top] = fold(top, r["siblings"], r["sides"])
                rows.append((key, r["grp"], leaf, r["subroot"], siblings + r["siblings"], sides + r["sides"], roots[top]))
            yield from _rows(rows, PROOFS).to_batches()


def _with_runs(rows: DataFrame) -> DataFrame:
    """``grp, run, bitmap, before, leaves_in_group`` for each run of keys that a group has."""
    runs = rows.groupBy("grp", "run").agg(
        F.expr(f"bitmap_construct_agg(key & {RUN - 1})").alias("bitmap"), F.count("*").alias("n"))
    # sums over spans of runs first, so that no task orders all runs of a large group
    runs = runs.withColumn("span", F.shiftright("run", 12))
    spans = runs.groupBy("grp", "span").agg(F.sum("n").alias("span_n"))
    earlier = Window.partitionBy("grp").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(F.col("grp").alias("g"), F.col("span").alias("s"), F.coalesce(F.sum("span_n").over(earlier), F.lit(0)).alias("span_before"),
                         F.sum("span_n").over(Window.partitionBy("grp")).alias("leaves_in_group"))
    within = Window.partitionBy("grp", "span").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumn("run_before", F.coalesce(F.sum("n").over(within), F.lit(0))).join(
        spans, F.col("grp").eqNullSafe(F.col("g")) & (F.col("span") == F.col("s"))).select(
        "grp", "run", "bitmap", (F.col("span_before") + F.col("run_before")).alias("before"), "leaves_in_group")


def prove(rows: DataFrame, key: str, group: str, leaf: Column, claimed: Column | None = None) -> tuple[str | None, DataFrame]:
    """The root of ``rows`` and a proof for each row.

    ``leaf`` is a row's hash (see :func:`row_digest`), ``claimed`` the hash of the copy to be checked (null: the
    same). Proofs (see PROOFS) hold the group's own root, the siblings up to the root with their sides, and the root
    that the claimed hash leads to: it equals the returned one only if the copy is intact.

    A group's leaves ascend by key, null keys first; rows that repeat a key stand in the order of their hashes. The
    null group comes first, others in the order of their UTF-8 bytes. An empty table has no root and no proofs.
    """
    spark, folder = rows.sparkSession, job_dir(rows.sparkSession, "manifests", uuid.uuid4().hex)
    leaves = rows.select(F.col(group).cast("string").alias("grp"), F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63)).alias("key"),
                         leaf.alias("leaf"), (F.lit(None).cast("string") if claimed is None else claimed).alias("claimed"))
    leaves = leaves.withColumn("claimed", F.coalesce("claimed", "leaf")).withColumn("run", F.expr(f"shiftright(key, {RUN.bit_length() - 1})"))
    _with_runs(leaves.select("grp", "run", "key")).write.option("compression", "zstd").parquet(f"{folder}/runs")
    pieces = leaves.groupBy("grp", "run").cogroup(spark.read.parquet(f"{folder}/runs").groupBy("grp", "run")).applyInArrow(_pieces, PIECES)
    pieces.groupBy("grp", "block").applyInArrow(_reduced, BLOCKS).write.parquet(f"{folder}/blocks0")
    rounds = [spark.read.parquet(f"{folder}/blocks0")]
    while rounds[-1].where("block > 0").limit(1).count():
        above = rounds[-1].select("grp", "block", F.expr(f"(leaves_in_group + {BLOCK - 1}) div {BLOCK}").alias("leaves_in_group"), "node")
        above.groupBy("grp", F.shiftright("block", STEPS)).applyInArrow(_joined_nodes, BLOCKS).write.parquet(f"{folder}/blocks{len(rounds)}")
        rounds.append(spark.read.parquet(f"{folder}/blocks{len(rounds)}"))
    tops = sorted(((r.grp, r.node) for r in collect_small(rounds[-1].select("grp", "node"), MAX_GROUPS, "groups of the manifest")),
                  key=lambda t: (t[0] is not None, (t[0] or "").encode()))
    if not tops:
        return None, spark.createDataFrame([], PROOFS)
    levels = levels_of([node for _, node in tops])
    paths = spark.createDataFrame([(grp, 0, *path(levels, i, len(levels) - 1)) for i, (grp, _) in enumerate(tops)], PATHS)
    subroots = spark.createDataFrame(tops, "grp string, subroot string")
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    for number in range(len(rounds) - 1, 0, -1):
        blocks = rounds[number].select("grp", "block", "leaves_in_group", "leaves")
        blocks.join(paths, same(blocks, paths, "grp", "block")).select(blocks["*"], "siblings", "sides").mapInArrow(
            _paths_below, PATHS).write.parquet(f"{folder}/paths{number}")
        paths = spark.read.parquet(f"{folder}/paths{number}")
    blocks = rounds[0].drop("node")
    blocks = blocks.join(paths, same(blocks, paths, "grp", "block")).select(blocks["*"], "siblings", "sides")
    blocks = blocks.join(F.broadcast(subroots) if len(tops) < 10_000 else subroots, same(blocks, subroots, "grp")).select(blocks["*"], "subroot")
    proofs = blocks.mapInArrow(_leaf_proofs, PROOFS)
    return levels[-1][0], proofs.withColumn("key", F.when(F.col("key") != F.lit(-1 << 63), F.col("key")))
