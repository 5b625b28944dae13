"""Judging live requests, and the behaviour card, on made-up loans and on the sample tables."""

import datetime as dt

from pyspark.sql import functions as F

from riskspark.operators import card as C
from riskspark.operators import evaluation as E
from riskspark.plans import behaviour as B
from riskspark.plans import live
from riskspark.session import job_dir
from riskspark.sources.sinks import dataset_tag
from riskspark.sources.tables import SCORE_REQUESTS


def day(n):
    return dt.datetime(2022, 1, n, tzinfo=dt.timezone.utc)


def test_the_latest_valid_request_judges_a_loan(spark):
    # made-up requests: a retry, a tie in time, an invalid number, an unknown loan and one without a loan
    amount = lambda v: [("amount", v)]
    rows = [(1, day(1), 10, " web", amount("100")), (2, day(2), 10, "app", amount("900")), (2, day(2), 10, "app", amount("900")),
            (3, day(2), 10, "web ", amount(" 9e1 ")), (4, day(3), 10, "app", amount("n/a")), (5, day(1), 11, "app", amount(None)),
            (6, day(1), 99, "app", amount("1")), (7, day(1), None, "app", amount("1")), (8, day(1), 12, "app", amount("1"))]
    loans = spark.createDataFrame([(10, 500.0, 30), (11, 50.0, 0), (12, 5.0, 7)], "loan_id long, amount double, reported_dpd int")
    card = (5, [C.CardVariable("amount", (1, "amount"), [C.Rule("interval", 1, float("-inf"), 100.0), C.Rule("interval", 20, 100.0, float("inf"))])])
    got = live.judged_requests(spark.createDataFrame(rows, SCORE_REQUESTS), loans, card).collect()
    assert sorted(map(tuple, got)) == [("APP", 5, 6, 0), ("WEB", 6, 25, 1)]


def test_behaviour_features_and_label_use_their_own_installments(spark):
    at = [dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc), None]
    loans = spark.createDataFrame([(1, at[0]), (2, at[1]), (3, at[0]), (4, at[0])], "loan_id long, applied_at timestamp")
    rows = [(1, 1, 1, 30, "missed"), (1, 1, 2, 2, "paid"), (1, 3, 1, None, " Missed"), (1, 7, 1, 50, "missed"), (1, 13, 1, 99, "missed"),
            (2, 6, 1, 5, "partial"), (2, 12, 1, 0, "paid"), (3, 7, 1, 0, "paid"), (9, 1, 1, 0, "paid")]
    records = spark.createDataFrame([(i, n, day(d), dpd, s) for i, n, d, dpd, s in rows],
                                    "loan_id long, installment_no int, recorded_at timestamp, days_past_due int, status string")
    got = sorted(map(tuple, B.behaviour_sample(loans, records).collect()))
    assert got == [(1, "dev", 2, None, 1, 1, 1), (2, None, 5, 5, 1, 0, 0)]


def test_the_saved_behaviour_card_scores_the_same_and_ranks_later_loans(spark, sf001):
    scored = B.behaviour_scorecard(spark, sf001)
    folder = job_dir(spark, "behaviour_card", dataset_tag(sf001))
    again = B.score_with_saved_card(spark.read.parquet(f"{folder}/sample"), folder)
    assert scored.exceptAll(again).count() == 0 and scored.count() == again.count() > 0
    auc = {r["cohort"]: r["auc"] for r in E.auc_ks(scored.where("cohort IS NOT NULL"), "score", "label", ["cohort"]).collect()}
    assert auc["dev"] > 0.8 and auc["oot"] > 0.8
    per_features = scored.groupBy(*B.FEATURES).agg(F.count_distinct("score").alias("n"))
    assert per_features.where("n > 1").count() == 0


def test_a_card_is_developed_even_if_no_feature_is_significant(spark):
    dev = spark.createDataFrame([(i % 2, 1, i % 3 == 0) for i in range(30)], "late_cnt int, missed_cnt int, bad boolean")
    parts = B.develop_card(dev.select("late_cnt", "missed_cnt", F.col("bad").cast("int").alias("label")), ["late_cnt", "missed_cnt"])
    assert parts["points_card"].where("variable = 'Intercept'").count() == 1
