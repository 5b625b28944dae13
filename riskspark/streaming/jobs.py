"""Structured Streaming jobs: WOE encoding of new applications, outcome labels
maintained from repayment records, and scoring of online requests.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off. Sinks are exactly-once: the file sink commits files through its
own log, and ``foreachBatch`` sinks overwrite a folder named by the batch id, so a
batch replayed after a failure rewrites the same rows instead of adding more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.bins import BinSpec
from riskspark.functions.columns import label_from_dpd
from riskspark.operators import card as C
from riskspark.operators import woe as W
from riskspark.operators.requests import parse_requests
from riskspark.sources.tables import LOAN_BOOK, REPAYMENTS, SCORE_REQUESTS


def source_path(path: str) -> str:
    """A streaming file source needs a folder or a glob: a single table file is
    read through a glob that matches only itself."""
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_path(path))


def _run(writer, available_now: bool = True):
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


# --- WOE encoding -------------------------------------------------------------------

def encode_stream(spark: SparkSession, source: str, specs: list[BinSpec], lookup: dict[str, dict[str, float]],
                  out_dir: str, max_files: int | None = None) -> DataFrame:
    """Encode every arriving application to ``<variable>_woe`` columns (a stateless
    projection) into a file sink; returns the sink table."""
    stream = read_stream(spark, source, LOAN_BOOK, max_files)
    enc = W.woe_encode(stream, specs, lookup, ["loan_id"])
    writer = enc.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_checkpoint") \
        .option("path", f"{out_dir}/data").outputMode("append")
    _run(writer)
    return spark.read.parquet(f"{out_dir}/data")


# --- outcome labels -----------------------------------------------------------------

LABEL_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()), T.StructField("installments", T.IntegerType()),
    T.StructField("missed", T.IntegerType()), T.StructField("worst_dpd", T.IntegerType()),
])


def _loan_outcomes(rows: DataFrame, first: int, last: int) -> DataFrame:
    """Per loan: installment count, missed count and worst DPD over the winning record of each
    installment (latest recorded_at, then larger DPD, then larger status)."""
    record = F.struct("recorded_at", "days_past_due", F.lower(F.trim("status")).alias("status"))
    numbers = range(first, last + 1)
    kept = rows.groupBy("loan_id").agg(*(F.max(F.when(F.col("installment_no") == i, record)).alias(f"i{i}") for i in numbers))
    kept = kept.select("loan_id", F.array_compact(F.array(*(f"i{i}" for i in numbers))).alias("records"))
    return kept.select("loan_id", F.size("records").alias("installments"),
                       F.size(F.filter("records", lambda r: r["status"] == "missed")).alias("missed"),
                       F.array_max("records.days_past_due").alias("worst_dpd"))


def outcome_label_stream(spark: SparkSession, source: str, out_dir: str, first: int = 1, last: int = 12,
                         max_files: int | None = None) -> None:
    """Maintain per-loan worst delinquency from streaming repayment records.

    The stream's aggregation state holds each loan's winning record of every installment, so late
    records - by any delay - and corrections are applied exactly; no watermark
    drops them. Each micro-batch writes the loans it changed to ``updates/batch=<id>``.
    """
    stream = read_stream(spark, source, REPAYMENTS, max_files)
    updates = _loan_outcomes(stream.filter(F.col("installment_no").between(first, last)), first, last)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    _run(writer)


def _latest_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each loan's newest state: the latest snapshot plus later micro-batch updates."""
    from pyspark.sql import Window

    from riskspark.sources.sinks import latest_version, path_exists

    snap = latest_version(spark, f"{out_dir}/snapshot")
    snap_no = int(snap.rsplit("v=", 1)[1]) if snap else -1
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(snap).withColumn("batch", F.lit(snap_no)))
    if path_exists(spark, f"{out_dir}/updates"):  # else no micro-batch has produced output yet
        up = spark.read.parquet(f"{out_dir}/updates")
        parts.append(up.filter(F.col("batch") > snap_no).select(*LABEL_SCHEMA.fieldNames(), "batch"))
    if not parts:
        return spark.createDataFrame([], LABEL_SCHEMA).withColumn("batch", F.lit(-1))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    w = Window.partitionBy("loan_id").orderBy(F.desc("batch"))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def compact_labels(spark: SparkSession, out_dir: str) -> None:
    """Fold the micro-batch updates into a snapshot ``snapshot/v=<last batch>``, so
    reads stay one scan of the snapshot plus the newer updates."""
    latest = _latest_updates(spark, out_dir)
    last = latest.agg(F.max("batch")).collect()[0][0]
    if last is None or last < 0:
        return
    from riskspark.sources.sinks import latest_version

    snap = latest_version(spark, f"{out_dir}/snapshot")
    if snap is not None and int(snap.rsplit("v=", 1)[1]) >= last:
        return  # the newest snapshot already holds every update
    latest.drop("batch").write.mode("overwrite").parquet(f"{out_dir}/snapshot/v={last}")


def current_labels(spark: SparkSession, loans: DataFrame, out_dir: str) -> DataFrame:
    """The results table: each loan's latest state (0, 0, NULL, NULL without records)."""
    latest = _latest_updates(spark, out_dir).drop("batch")
    j = loans.select("loan_id").join(latest, "loan_id", "left")
    return j.select("loan_id", F.coalesce("installments", F.lit(0)).cast("int").alias("installments"),
                    F.coalesce("missed", F.lit(0)).cast("int").alias("missed"),
                    F.col("worst_dpd").cast("int").alias("worst_dpd"),
                    label_from_dpd(F.col("worst_dpd")).alias("label"))


# --- request scoring ----------------------------------------------------------------

def request_score_stream(spark: SparkSession, source: str, intercept: int, variables: list[C.CardVariable],
                         out_dir: str, dedup_delay: str | None = None, max_files: int | None = None) -> DataFrame:
    """Score valid requests once per request id; invalid ones go to quarantine.

    By default every request id ever seen is kept in the stream's keyed state
    (hash-partitioned over the shuffle partitions and checkpointed), so a request
    is scored however late it arrives. Large deployments should run the session
    with the RocksDB state store, which keeps that state on executor disk.

    ``dedup_delay`` (e.g. ``"30 days"``) bounds the state by an event-time watermark
    on ``received_at`` instead; Spark then drops rows more than that delay behind
    the newest request seen, so use it only where deliveries are known to be that
    timely.
    """
    stream = read_stream(spark, source, SCORE_REQUESTS, max_files)
    if dedup_delay is None:
        unique = stream.dropDuplicates(["request_id"])
    else:
        unique = stream.withWatermark("received_at", dedup_delay).dropDuplicatesWithinWatermark(["request_id"])
    parsed = parse_requests(unique)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        scored = C.apply_card(batch.filter("valid"), intercept, variables, ["request_id", "received_at"],
                              numeric_text=True)
        scored.write.mode("overwrite").parquet(f"{out_dir}/scored/batch={batch_id}")
        batch.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    writer = parsed.writeStream.outputMode("append").foreachBatch(sink) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    _run(writer)
    return spark.read.parquet(f"{out_dir}/scored").drop("batch")
