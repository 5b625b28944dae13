"""Near-duplicate documents: exact Jaccard links between word-shingle sets, by a grouped prefix join.

Shingles are put in one global order, from rare to often repeated ones. Two
sets that are similar enough must then share a shingle among the first few of each (their
prefixes). The join runs in these steps:

1. Documents with equal shingle sets become one set; sets with equal prefixes and equal size
   become one group.
2. A first round links each set to the smallest set that shares one of its lowest shingle
   hashes. It finds most large families of near copies without comparing their members
   with each other.
3. Groups that share a prefix shingle but do not lie in one component yet are expanded to their
   members. A second round compares one set of each component with a few others of the shingle,
   the last round all members of what is still apart.

Pairs of each round pass filters on size and on parity bitmaps (a lower bound of the number
of differing shingles), first short ones, then ones that grow with the sets, and are
verified on the whole shingle sets.

Components are exact: every link that could join two components is verified. Pairs inside
a component are never enumerated. Shingle sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.components import connected_components
from riskspark.llm.textbytes import blocks, buffers, hash_runs, hash_words, mix, split_words
from riskspark.session import ensure_checkpoint_dir

#: Bits of the parity bitmap of a set, lowest hashes for the first round, bits of the filters.
PARITY_BITS, SKETCH, FILTER_BITS = 512, 3, 1 << 25
#: Cells of the table that ranks shingles by how often they repeat: four bits each, 8 MB sent to each task.
RANK_CELLS = 1 << 24
#: Sets of a shingle that the second round compares with one set of each of its components.
HUBS = 8
#: Spark setting that removes the shuffle files of a query when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    offsets, data = buffers(texts)
    for a, b in blocks(offsets):
        found = split_words(offsets[a:b + 1], data)
        hashes, bounds = hash_runs(hash_words(found), found.bounds, words)
        for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(hashes[i:j])


def _set_id(hashes: np.ndarray) -> int:
    """One signed 64-bit number for a set of hashes."""
    return int(mix(np.array([mix(hashes.copy()).sum(dtype=np.uint64) + np.uint64(len(hashes))]))[0].astype(np.int64))


def _parity(hashes: np.ndarray) -> np.ndarray:
    """Bitmap, as 64-bit numbers, with a bit set where an odd number of hashes fall."""
    places = (hashes % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=PARITY_BITS) & 1).astype(np.uint8)).view(np.int64)


def _repeated(words: int) -> Callable:
    """Shingles of at least two sets of a batch, with their number of sets; most copies of a text do not count."""
    def run(batches):
        for batch in batches:
            families = {int(s[0]): s for s in shingle_sets(batch.column(0), words) if len(s)}
            found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *families.values()]), return_counts=True)
            keep = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[keep].view(np.int64)), pa.array(counts[keep])], ["shingle", "n"])
    return run


def _ranks(repeated: DataFrame) -> np.ndarray:
    """Table of ``RANK_CELLS`` four-bit ranks from ``repeated(shingle, n)``: the logarithm to base 3 of the counts in each cell.

    Its size is fixed. Shingles that share a cell share its rank, which costs time at most: any order of shingles is right.
    """
    cell = F.expr(f"pmod(shingle, {RANK_CELLS})")  # RANK_CELLS divides 2 ** 64: signed as unsigned
    ranks = repeated.groupBy(cell.alias("cell")).agg(F.least(F.lit(15), F.floor(F.log(3.0, F.sum("n") + 0.5))).alias("rank"))
    packed = ranks.where("rank > 0").groupBy(F.expr("CAST(cell div 16 AS INT)").alias("word")).agg(
        F.expr("bit_or(shiftleft(CAST(rank AS BIGINT), CAST(cell % 16 AS INT) * 4))").alias("ranks")).toPandas()
    out = np.zeros(RANK_CELLS // 16, np.int64)
    out[packed["word"].to_numpy(np.int64)] = packed["ranks"].to_numpy(np.int64)
    return out


def _prefix(hashes: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set, of which every similar enough set has one among its own first."""
    size = len(hashes) + (-percent * len(hashes)) // 100 + 1 if len(hashes) else 0
    cells = (hashes % np.uint64(RANK_CELLS)).astype(np.int64)
    own = (ranks[cells >> 4] >> ((cells & 15) << 2)) & 15
    return hashes[np.argsort(own, kind="stable")[:size]]


def _describe(words: int, percent: int, ranks: np.ndarray) -> Callable:
    def run(batches):
        for batch in batches:
            rows = []
            for hashes in shingle_sets(batch.column(1), words):
                prefix = _prefix(hashes, ranks, percent)
                rows.append((len(hashes), _set_id(hashes), _set_id(np.append(prefix, np.uint64(len(hashes)))),
                             hashes[:SKETCH].view(np.int64), _parity(hashes)))
            n, sets, groups, sketch, parity = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(sets, pa.int64()), pa.array(groups, pa.int64()),
                 pa.array(sketch, pa.list_(pa.int64())), pa.array(parity, pa.list_(pa.int64()))],
                ["key", "text_id", "n", "set_id", "group_id", "sketch", "parity"])
    return run


def _prefixes(words: int, percent: int, ranks: np.ndarray, wanted: np.ndarray | None = None) -> Callable:
    """Prefix shingles of each group, once in a task; with ``wanted``, only those that this filter lets pass."""
    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            groups, prefixes = [], []
            for hashes in shingle_sets(batch.column(0), words):
                prefix = _prefix(hashes, ranks, percent)
                group = _set_id(np.append(prefix, np.uint64(len(hashes))))
                if len(hashes) and group not in seen:
                    seen.add(group)
                    prefix = prefix if wanted is None else prefix[_passes(prefix, wanted)]
                    groups.append(group)
                    prefixes.append(prefix)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(groups, np.int64), [len(p) for p in prefixes])),
                 pa.array(np.concatenate([np.zeros(0, np.uint64), *prefixes]).view(np.int64))], ["group_id", "shingle"])
    return run


def _passes(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    places = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
    return (wanted[places >> 6] >> (places & 63)) & 1 == 1


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (4 MB) over a column of 64-bit hashes.

    It keeps most other values out of a shuffle; an exact join follows, so a full bitmap costs time only.
    """
    bit = F.expr(f"pmod(pmod(h, {FILTER_BITS}), {FILTER_BITS})")  # FILTER_BITS divides 2 ** 64: signed as unsigned
    words = hashes.toDF("h").select(bit.alias("bit")).groupBy(F.expr("CAST(bit div 64 AS INT)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out


def _may_link(percent: int) -> str:
    """Condition on sizes and bitmaps of two sets; false only where they are surely too different."""
    apart = " + ".join(f"bit_count(parity_a[{k}] ^ parity_b[{k}])" for k in range(PARITY_BITS // 64))
    # union = (n_a + n_b + differing) / 2 and intersection = (n_a + n_b - differing) / 2
    return (f"least(n_a, n_b) * 100 >= greatest(n_a, n_b) * {percent} AND "
            f"100 * (n_a + n_b - ({apart})) >= {percent} * (n_a + n_b + ({apart}))")


def _fine_bitmap(hashes: np.ndarray) -> bytes:
    """Size of a set and its parity bitmap, of about four to eight bits for each shingle."""
    places = max(PARITY_BITS, 4 << len(hashes).bit_length())
    bits = np.bincount((hashes % np.uint64(places)).astype(np.int64), minlength=places) & 1
    return np.int64(len(hashes)).tobytes() + np.packbits(bits.astype(np.uint8)).tobytes()


def _bitmaps_close(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """False only where the sets of two fine bitmaps are surely too different."""
    n = int(a[:8].view(np.int64)[0] + b[:8].view(np.int64)[0])
    size = min(len(a), len(b)) - 8
    # a longer bitmap folds to the length of the shorter one
    a, b = (np.bitwise_xor.reduce(x[8:].reshape(-1, size)) for x in (a, b))
    apart = int(np.bitwise_count(a ^ b).sum())
    return 100 * (n - apart) >= percent * (n + apart)


def _sets_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate([a.view(np.uint64), b.view(np.uint64)]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _keep(test: Callable, percent: int) -> Callable:
    def run(batches):
        for batch in batches:
            keep = [test(np.frombuffer(a.as_buffer(), np.uint8), np.frombuffer(b.as_buffer(), np.uint8), percent)
                    for a, b in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])
    return run


def _forms(words: int, wanted: np.ndarray, form: Callable) -> Callable:
    """(set_id, form of the set) of the texts whose ids pass the filter ``wanted``, once in a task."""
    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            ids, forms = [], []
            chosen = _passes(batch.column(1).to_numpy().view(np.uint64), wanted)
            for hashes in shingle_sets(batch.column(0).filter(pa.array(chosen)), words):
                set_id = _set_id(hashes)
                if set_id not in seen:
                    seen.add(set_id)
                    ids.append(set_id)
                    forms.append(form(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(forms, pa.binary())], ["set_id", "form"])
    return run


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that are similar enough: fine bitmaps first, then the whole sets."""
    pairs = pairs.checkpoint()
    for form, test in ((_fine_bitmap, _bitmaps_close), (np.ndarray.tobytes, _sets_similar)):
        ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b"))
        wanted = _filter(sets.join(ends, "set_id", "left_semi").select("text_id"))
        full = texts.mapInArrow(_forms(words, wanted, form), "set_id long, form binary").dropDuplicates(["set_id"])
        pairs = pairs.join(full.toDF("a", "form_a"), "a").join(full.toDF("b", "form_b"), "b").select(
            "a", "b", "form_a", "form_b").mapInArrow(_keep(test, percent), "a long, b long").checkpoint()
    return pairs


def _undecided(rows: DataFrame) -> DataFrame:
    """(shingle, main, hubs) of the shingles that occur in several components of ``rows(shingle, set_id, component)``.

    ``main`` is the component with most sets at the shingle; ``hubs`` are up to ``HUBS`` of all sets there.
    """
    least = [F.min(F.expr(f"CASE WHEN pmod(set_id, {HUBS}) = {k} THEN struct(set_id AS a, component AS of) END")) for k in range(HUBS)]
    parts = rows.groupBy("shingle", "component").agg(F.count("*").alias("sets"), *(x.alias(f"hub{k}") for k, x in enumerate(least)))
    return parts.groupBy("shingle").agg(
        F.count("*").alias("components"), F.max(F.struct("sets", "component")).alias("top"),
        F.array_compact(F.array(*(F.min(f"hub{k}") for k in range(HUBS)))).alias("hubs")).where("components > 1").select(
        "shingle", F.col("top.component").alias("main"), "hubs")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let the queries made inside remove their shuffle files when they end: each result is read from its checkpoint."""
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) per row of ``docs``.

    Rows link when 100 * intersection >= ``percent`` * union of their distinct ``words``-word
    shingles; a shorter text has its whole word sequence as its one shingle. ``component_id`` is the
    smallest key that links reach. Null texts and texts without words have no shingles and
    link with nothing: their component is their own key. Null keys take part in links, but
    name no component. Repeated rows link with each other; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    with shuffles_removed(docs.sparkSession):
        return _components(docs, key, text, words, percent)


def _components(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    texts = rows.select("text", F.xxhash64("text").alias("text_id"))
    ranks = _ranks(texts.mapInArrow(_repeated(words), "shingle long, n long"))
    kind = docs.schema[key].dataType.simpleString()
    members = rows.withColumn("text_id", F.xxhash64("text")).mapInArrow(
        _describe(words, percent, ranks), f"key {kind}, text_id long, n long, set_id long, group_id long, "
        "sketch array<long>, parity array<long>").checkpoint()
    # any text of a set stands for it
    sets = members.where("n > 0").dropDuplicates(["set_id"]).drop("key").checkpoint()
    of = lambda side: sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}"))

    low = sets.select("set_id", F.explode("sketch").alias("shingle"))
    hubs = low.groupBy("shingle").agg(F.min("set_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = low.join(hubs, "shingle").where("a <> set_id").select("a", F.col("set_id").alias("b")).distinct()
    alike = lambda pairs: pairs.join(of("a"), "a").join(of("b"), "b").where(_may_link(percent)).select("a", "b")
    links = _links(alike(stars), sets, texts, words, percent)
    place = lambda rows, links: rows.join(connected_components(links).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))

    # most prefix shingles belong to one group only; the others are listed with their groups
    posted = texts.mapInArrow(_prefixes(words, percent, ranks), "group_id long, shingle long").groupBy("shingle").agg(
        F.min("group_id").alias("first"), F.max("group_id").alias("last")).where("first < last")
    posted = texts.mapInArrow(_prefixes(words, percent, ranks, _filter(posted.select("shingle"))), "group_id long, shingle long").distinct()
    # members of one group share their prefix, also where no other group has any of it: the group counts as a shingle
    posted = posted.union(sets.groupBy("group_id").count().where("count > 1").select("group_id", "group_id"))
    # groups expand to their members; only shingles that occur in more than one component can give a new link
    placed = posted.join(place(sets.select("set_id", "group_id"), links), "group_id").select("shingle", "set_id", "component").checkpoint()
    mixed = _undecided(placed).checkpoint()
    stars = placed.groupBy("shingle", "component").agg(F.min("set_id").alias("b")).join(mixed, "shingle").select(
        "component", "b", F.explode("hubs").alias("hub")).where("component <> hub.of").select(
        F.least("hub.a", "b").alias("a"), F.greatest("hub.a", "b").alias("b")).distinct()
    links = links.union(_links(alike(stars), sets, texts, words, percent))

    # what is still apart is compared in full, but a shingle's main component has no pairs of its own
    placed = place(placed.join(mixed, "shingle", "left_semi").select("shingle", "set_id"), links).checkpoint()
    mixed = placed.join(_undecided(placed).drop("hubs"), "shingle").join(sets.select("set_id", "n", "parity"), "set_id").checkpoint()
    a, b = (mixed.select("shingle", "main", *(F.col(c).alias(f"{c}_{k}") for c in ("set_id", "component", "n", "parity"))) for k in "ab")
    pairs = a.where("component_a <> main").join(b.drop("main"), "shingle").where(
        f"(component_b = main OR set_id_a < set_id_b) AND component_a <> component_b AND {_may_link(percent)}").select(
        F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()
    links = links.union(_links(pairs, sets, texts, words, percent))

    found = connected_components(links)
    names = members.where("n > 0").groupBy("set_id").agg(F.min("key").alias("least")).join(
        found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "least", F.coalesce("component", "set_id").alias("component"))
    names = names.join(names.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("set_id", "component_id")
    return members.select("key", "n", F.when(F.col("n") > 0, F.col("set_id")).alias("set_id")).join(names, "set_id", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with only the row of the smallest key of each near-duplicate component; all columns stay.

    Rows without words stay, as do rows without a key (nothing tells which of them to keep)
    and rows that repeat the kept key.
    """
    found = near_duplicates(docs, key, text, words, percent)
    return docs.join(found.where(F.col(key) != F.col("component_id")).select(key).distinct(), key, "left_anti")
