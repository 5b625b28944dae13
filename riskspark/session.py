"""Session construction and the shared storage folder used by writing jobs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "riskspark.output.dir"


def build_session(master: str | None = None, app_name: str = "riskspark", **conf: str) -> SparkSession:
    """Return a session configured for the scorecard jobs.

    AQE stays on so shuffle partition counts and skewed joins are re-planned at run
    time; the session time zone is pinned to UTC because months and cohort cut-offs
    are defined in UTC (the column helpers are also correct under other zones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job outputs.

    Taken from ``riskspark.output.dir`` if set, else from ``spark.checkpoint.dir``
    (or the context's checkpoint folder). Raises when neither is configured: a
    machine-local temporary folder would not survive the loss of an executor.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if ctx_dir.isDefined():
        return os.path.dirname(ctx_dir.get().rstrip("/"))
    if spark.sparkContext.master.startswith("local"):
        # a single-machine session has no cluster: its own temporary folder is shared
        import tempfile
        local = tempfile.mkdtemp(prefix="riskspark-")
        spark.conf.set(OUTPUT_DIR_CONF, local)
        return local
    raise ValueError(
        "No shared folder configured: set spark.checkpoint.dir (or riskspark.output.dir) "
        "to a folder every executor can reach."
    )


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of :func:`shared_dir` for one job's tables."""
    return "/".join([shared_dir(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at :func:`shared_dir` if it has none."""
    jsc = spark.sparkContext._jsc.sc()
    if not jsc.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(job_dir(spark, "checkpoints"))
