"""A behaviour scorecard: the first installments of a loan predict trouble in the next ones."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.bins import BinSpec, collect_small
from riskspark.functions.columns import cohort, label_from_dpd
from riskspark.operators import binsearch as BS
from riskspark.operators import card as C
from riskspark.operators import logit as L
from riskspark.operators import repayments as R
from riskspark.operators import stepwise as SW
from riskspark.operators import woe as W
from riskspark.plans.scoring import SCALE
from riskspark.session import job_dir
from riskspark.sources.sinks import dataset_tag, write_table
from riskspark.sources.tables import read_table

FEATURES = ["worst_dpd", "last_dpd", "late_cnt", "missed_cnt"]


def behaviour_sample(loans: DataFrame, repayments: DataFrame, observed: int = 6, judged: int = 12) -> DataFrame:
    """Features from installments 1 to ``observed`` and the label from those after, up to ``judged``, of each loan
    with a record among the first."""
    dpd, number = F.col("days_past_due"), F.col("installment_no")
    early = number <= observed
    per_loan = R.current_installments(repayments, 1, judged).groupBy("loan_id").agg(
        F.max(F.when(early, dpd)).alias("worst_dpd"), F.max_by(F.when(early, dpd), F.when(early, number)).alias("last_dpd"),
        F.count_if(early & (dpd >= 1)).cast("int").alias("late_cnt"), F.count_if(early & (F.col("status") == "missed")).cast("int").alias("missed_cnt"),
        F.max(F.when(~early, dpd)).alias("later_dpd"), F.count_if(early).alias("seen")).where("seen > 0")
    return loans.select("loan_id", cohort("applied_at").alias("cohort")).join(per_loan, "loan_id").select(
        "loan_id", "cohort", *FEATURES, label_from_dpd("later_dpd").alias("label"))


def develop_card(dev: DataFrame, features: list[str]) -> dict[str, DataFrame]:
    """``bins, coefficients, points_card`` fitted to rows labelled 0 or 1.

    Bins have monotonic bad rates; a stepwise logit picks features that raise the risk, or the one with the highest
    information value if none is significant.
    """
    spark = dev.sparkSession
    bins = BS.with_woe(BS.monotonic_choice(BS.search(BS.histogram(dev, features, [], {}))), ["variable"]).persist()
    rows = collect_small(bins, 10_000, "fitted bins")
    specs = [BinSpec(f, breaks=tuple(sorted(r["upper"] for r in rows if r["variable"] == f and r["kind"] == "interval" and r["upper"] < math.inf)))
             for f in features]
    if not rows:
        raise ValueError("no labelled development rows to fit a card on")
    names = [f"{f}_woe" for f in features]
    encoded = W.woe_encode(dev, specs, W.woe_lookup(bins), ["label"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept, _, fit = SW.select(encoded, "label", names)
        if not kept:
            strongest = max(rows, key=lambda r: r["total_iv"])["variable"]
            fit = L.fit(encoded, "label", [f"{strongest}_woe"])
    finally:
        encoded.unpersist()
    slopes = [(name.removesuffix("_woe"), float(c)) for name, c in fit.slopes().items()]
    coefficients = spark.createDataFrame([("const", float(fit.coef[0])), *((f"{f}_woe", c) for f, c in slopes)], "variable string, coef double")
    return {"bins": bins, "coefficients": coefficients, "points_card": C.points_card(bins, float(fit.coef[0]), slopes, SCALE)}


def score_with_saved_card(sample: DataFrame, folder: str) -> DataFrame:
    """Add ``score``: the total of the points card saved in ``folder``."""
    intercept, variables = C.compile_card(C.parse_card(sample.sparkSession.read.parquet(f"{folder}/points_card")))
    return C.apply_card(sample, intercept, variables, sample.columns).drop("var_score_list").withColumnRenamed("model_score", "score")


def behaviour_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Develop the behaviour card on development loans, save it, and score every observed loan with the saved card.

    The sample, bins, coefficients and card are written side by side, so that later loans can be scored the same way.
    """
    folder = job_dir(spark, "behaviour_card", dataset_tag(data_dir))
    sample = write_table(behaviour_sample(read_table(spark, data_dir, "loan_book"), read_table(spark, data_dir, "repayments")), f"{folder}/sample")
    parts = develop_card(sample.where("cohort = 'dev' AND label IN (0, 1)"), FEATURES)
    for name, table in parts.items():
        write_table(table, f"{folder}/{name}")
    parts["bins"].unpersist()
    return score_with_saved_card(sample, folder)
