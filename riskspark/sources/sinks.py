"""Writing result tables: named folders, read-back checks and keyed upserts."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dataset_tag(data_dir: str) -> str:
    """A stable folder name for outputs derived from one input folder."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", data_dir.rstrip("/").split("/")[-1]) or "data"
    return f"{base}-{hashlib.sha1(data_dir.encode()).hexdigest()[:8]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage.

    Returning the read-back table also cuts the lineage: later steps start from the
    files, which survive the loss of any executor.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_named_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table to ``root/<name>`` (replacing earlier runs) and report
    ``table_name, rows`` as read back from storage."""
    spark = None
    counts = []
    for name, df in tables.items():
        spark = df.sparkSession
        back = write_table(df, f"{root}/{name}")
        counts.append((name, back.count()))
    if spark is None:
        raise ValueError("no tables to write")
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def upsert_by_key(new: DataFrame, path: str, keys: list[str], order: list | None = None) -> DataFrame:
    """Merge ``new`` into the Parquet table at ``path`` with one row per key.

    Incoming rows replace stored ones with the same key (among incoming rows with
    one key, the first by ``order`` wins). Each merge writes a new version folder
    ``v=<n>``; the newest complete one (with ``_SUCCESS``) is the table, so a failed
    run never leaves a half-merged table behind and a rerun gives the same table.
    """
    spark = new.sparkSession
    current = latest_version(spark, path)
    merged = new.withColumn("_src", F.lit(0))
    if current is not None:
        old = spark.read.parquet(current)
        merged = merged.unionByName(old.select(*new.columns).withColumn("_src", F.lit(1)))
    w = Window.partitionBy(*keys).orderBy(F.col("_src"), *(order or []))
    merged = merged.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_src")
    nxt = f"{path}/v={_version_no(current) + 1 if current else 1}"
    merged.write.mode("overwrite").parquet(nxt)
    return spark.read.parquet(nxt)


def _version_no(path: str) -> int:
    return int(path.rstrip("/").rsplit("v=", 1)[1])


def path_exists(spark, path: str) -> bool:
    """Whether a file or folder exists; storage errors are raised, not taken for absence."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_version(spark, path: str) -> str | None:
    """Newest complete ``v=<n>`` folder under ``path``, or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                n = int(name[2:])
                if best is None or n > best[0]:
                    best = (n, st.getPath().toString())
    return best[1] if best else None
