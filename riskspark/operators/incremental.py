"""Load-batch-at-a-time merge of installment deliveries into the curated table.

Layout under the table folder:

* ``deltas/c=<commit>/`` - the winning valid record per installment among the
  load batches of one commit (plus its ``last_batch``);
* ``quarantine/c=<commit>/`` - that commit's invalid records with a reason;
* ``base/v=<commit>/`` - a compacted snapshot holding every commit up to it;
* ``commits/`` - one row per committed load batch (``load_batch, commit``).

Commits are numbered in the order they are made, so a snapshot also tells which of them it
holds when load batches arrive out of order. A commit writes its delta (overwriting any partial attempt) and only then appends
its load batches to ``commits``. After a stop, the next run starts at the first
load batch not in ``commits``; uncommitted deltas are ignored and rewritten. The
table is the base plus the committed deltas, resolved per key by the same
precedence as a full read (latest ``recorded_at``, then larger days past due, then
larger status, then earlier batch, then the remaining columns). That precedence is
a total order, so applying batches one at a time, several per commit, or all at
once gives the same table.
Each commit writes only its own deliveries; compaction rewrites the table once
every ``compact_every`` commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.bins import collect_small
from riskspark.operators.repayments import CURATED, KEY, latest_per_installment, split_valid
from riskspark.sources.sinks import latest_version


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, table_dir: str) -> DataFrame | None:
    fs, p = _fs(spark, f"{table_dir}/commits")
    if not fs.exists(p):
        return None
    return spark.read.parquet(f"{table_dir}/commits")


def committed_batches(spark: SparkSession, table_dir: str, max_rows: int = 10_000_000) -> dict[int, int]:
    """``{load_batch: commit}`` of everything committed so far."""
    c = committed(spark, table_dir)
    if c is None:
        return {}
    return {int(r["load_batch"]): int(r["commit"]) for r in collect_small(c, max_rows, "commit log")}


def _resolve(df: DataFrame) -> DataFrame:
    return latest_per_installment(df, CURATED + ["load_batch"]).withColumnRenamed("load_batch", "last_batch")


def table_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """The curated table: latest base plus committed deltas, one row per installment."""
    done = committed_batches(spark, table_dir)
    commits = sorted(set(done.values()))
    base = latest_version(spark, f"{table_dir}/base")
    base_no = int(base.rsplit("v=", 1)[1]) if base else None
    parts = []
    if base is not None:
        parts.append(spark.read.parquet(base))
    fs_check = _fs(spark, table_dir)[0]
    for c in commits:
        if base_no is not None and c <= base_no:
            continue
        path = f"{table_dir}/deltas/c={c}"
        if fs_check.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)):
            parts.append(spark.read.parquet(path))
    if not parts:
        return spark.createDataFrame([], _empty_schema())
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    merged = df.withColumnRenamed("last_batch", "load_batch")
    return _resolve(merged)


def _empty_schema():
    from riskspark.sources.tables import REPAYMENTS
    from pyspark.sql import types as T
    fields = {f.name: f for f in REPAYMENTS.fields}
    return T.StructType([fields[c] for c in CURATED] + [T.StructField("last_batch", T.IntegerType(), True)])


def merge_deliveries(deliveries: DataFrame, table_dir: str, batches_per_commit: int = 1,
                     compact_every: int = 16, stop_after_commits: int | None = None) -> DataFrame:
    """Apply pending load batches in ascending order; return the curated table.

    ``stop_after_commits`` ends the run early (as a stop would); calling again
    resumes at the first uncommitted load batch.
    """
    spark = deliveries.sparkSession
    done = committed_batches(spark, table_dir)
    batches = sorted(int(r[0]) for r in collect_small(
        deliveries.select("load_batch").distinct(), 10_000_000, "load batches"))
    pending = [b for b in batches if b not in done]
    chunks = [pending[i:i + batches_per_commit] for i in range(0, len(pending), batches_per_commit)]
    next_commit = max(done.values(), default=-1) + 1
    since_compact = len({c for c in done.values()}) % max(compact_every, 1)
    for n, chunk in enumerate(chunks):
        if stop_after_commits is not None and n >= stop_after_commits:
            break
        cid = next_commit + n
        rows = deliveries.filter(F.col("load_batch").isin(chunk))
        valid, bad = split_valid(rows)
        bad.write.mode("overwrite").parquet(f"{table_dir}/quarantine/c={cid}")
        _resolve(valid).write.mode("overwrite").parquet(f"{table_dir}/deltas/c={cid}")
        spark.createDataFrame([(b, cid) for b in chunk], "load_batch int, commit int") \
            .coalesce(1).write.mode("append").parquet(f"{table_dir}/commits")
        since_compact += 1
        if since_compact >= compact_every:
            compact(spark, table_dir)
            since_compact = 0
    return table_view(spark, table_dir)


def compact(spark: SparkSession, table_dir: str) -> None:
    """Fold the committed deltas into a new base snapshot."""
    done = committed_batches(spark, table_dir)
    if not done:
        return
    last = max(done.values())
    base = latest_version(spark, f"{table_dir}/base")
    if base is not None and int(base.rsplit("v=", 1)[1]) >= last:
        return  # the newest snapshot already holds every commit
    view = table_view(spark, table_dir)
    view.write.mode("overwrite").parquet(f"{table_dir}/base/v={last}")


def quarantine_view(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/quarantine")


__all__ = ["merge_deliveries", "table_view", "compact", "committed_batches", "KEY"]
