"""Streaming jobs over a folder of loan tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.operators import woe as W
from riskspark.plans.sample import agreed_specs, dev_sample
from riskspark.plans.scoring import deployed_card
from riskspark.session import job_dir
from riskspark.sources.sinks import dataset_tag
from riskspark.sources.tables import read_table, table_path
from riskspark.streaming import jobs as J


def stream_woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the loan book through the development WOE lookup into an encoded table."""
    specs = agreed_specs(spark, data_dir)
    lookup = W.woe_lookup(W.woe_table(dev_sample(spark, data_dir), "label", specs))
    out = job_dir(spark, "streams", dataset_tag(data_dir), "woe_encode")
    return J.encode_stream(spark, table_path(data_dir, "loan_book"), specs, lookup, out)


def stream_loan_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream repayment records into per-loan worst DPD and outcome labels."""
    out = job_dir(spark, "streams", dataset_tag(data_dir), "outcome_labels")
    J.outcome_label_stream(spark, table_path(data_dir, "repayments"), out)
    J.compact_labels(spark, out)
    return J.current_labels(spark, read_table(spark, data_dir, "loan_book"), out)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scoring requests through the deployed card, once per request id."""
    intercept, variables = deployed_card(spark, data_dir)
    out = job_dir(spark, "streams", dataset_tag(data_dir), "score_requests")
    return J.request_score_stream(spark, table_path(data_dir, "score_requests"), intercept, variables, out)
