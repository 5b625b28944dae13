"""Models on counted patterns, and the jobs that use them, against fits on single loans."""

import datetime as dt
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.operators import evaluation as E
from riskspark.operators import logit as L
from riskspark.operators import patterns as PT
from riskspark.operators import woe as W
from riskspark.plans import modelling, refit
from riskspark.plans.sample import CARD_FEATURES, agreed_specs, labelled, specs_named


def newton(x, good, bad):
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        n = good + bad
        beta += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x, x.T @ (bad - n * p))
    return beta


def test_each_group_gets_its_own_maximum(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group, shift in (("a", 0.0), ("b", 1.5)):
        for x, z in rng.normal(size=(40, 2)).round(2):
            n = int(rng.integers(1, 500))
            bad = int(rng.binomial(n, 1 / (1 + np.exp(1 - shift * x + z))))
            rows.append((group, float(x), float(z), n - bad, bad))
    one_class = [("good only", 1.0, 2.0, 5, 0), ("good only", 2.0, 2.0, 5, 0)]
    flat = [("flat", 3.0, 3.0, 30, 10)]
    fitted = PT.fit_groups(spark.createDataFrame(rows + one_class + flat, "g string, x double, z double, good long, bad long"), "g", ["x", "z"])
    assert set(fitted) == {"a", "b", "flat"}
    for group in "ab":
        mine = np.array([r[1:] for r in rows if r[0] == group])
        assert np.allclose(fitted[group], newton(mine[:, :2], mine[:, 2], mine[:, 3]), atol=1e-7)
    assert abs(fitted["flat"] @ [1, 3, 3] - np.log(10 / 30)) < 1e-9


def test_a_quarter_equals_a_separate_fit_and_ignores_later_loans(spark, sf001, tmp_path):
    rows = {r["quarter"]: r for r in refit.walk_forward_refit(spark, sf001).collect()}
    start, end = (dt.datetime(2021, m, 1, tzinfo=dt.timezone.utc) for m in (1, 4))
    loans, specs = labelled(spark, sf001), specs_named(agreed_specs(spark, sf001), CARD_FEATURES)
    train, test = loans.where(F.col("applied_at") < F.lit(start)), loans.where((F.col("applied_at") >= F.lit(start)) & (F.col("applied_at") < F.lit(end)))
    lookup = W.woe_lookup(W.woe_table(train, "label", specs))
    fit = L.fit(W.woe_encode(train, specs, lookup, ["label"]), "label", [f"{f}_woe" for f in CARD_FEATURES])
    want = E.auc_ks(W.woe_encode(test, specs, lookup, ["label"]).withColumn("p", L.predict_column(fit)), "p", "label", negate=True).first()
    got = rows["2021-Q1"]
    assert (got["cnt"], got["bad"], got["train_cnt"]) == (want["cnt"], want["bad"], train.count())
    assert got["refit_auc"] == pytest.approx(want["auc"], abs=1e-9) and got["refit_ks"] == pytest.approx(want["ks"], abs=1e-9)

    for name in ("bin_breaks", "score_card"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    changed = F.when(F.col("applied_at") >= F.lit(end), 90).otherwise(F.col("reported_dpd")).cast("int")
    spark.read.parquet(f"{sf001}/loan_book.parquet").withColumn("reported_dpd", changed).write.parquet(str(tmp_path / "loan_book.parquet"))
    again = {r["quarter"]: r for r in refit.walk_forward_refit(spark, str(tmp_path)).collect()}
    assert all(again[q] == rows[q] for q in rows if q <= "2021-Q1")
    assert again["2021-Q2"]["refit_auc"] is None and again["2021-Q2"]["card_auc"] is None  # bads only


def test_calibrated_bads_sum_to_the_bads(spark, sf001):
    rows = refit.card_calibration(spark, sf001).collect()
    dev = [r for r in rows if r["cohort"] == "dev"]
    assert sum(r["expected_bad"] for r in dev) == pytest.approx(sum(r["bad"] for r in dev), rel=1e-9)
    assert sum(r["expected_bad"] * r["model_score"] for r in dev) == pytest.approx(sum(r["bad"] * r["model_score"] for r in dev), rel=1e-9)
    assert len({(r["model_score"], r["p_bad"]) for r in rows}) == len({r["model_score"] for r in rows})


def test_loans_tied_at_the_cutoff_are_approved(spark):
    counts = spark.createDataFrame([("c", 10, 3), ("c", 20, 4), ("c", 30, 3), ("d", 5, 1)], "card string, score long, loans long")
    assert dict(map(tuple, refit.approval_cutoffs(counts, "card", "score", "loans", 7).collect())) == {"c": 20, "d": 5}


def test_a_fit_that_ends_on_a_halved_step_is_returned(spark):
    rows = [(float(x), int(x > 0) if i else 1 - int(x > 0)) for x in (-8, -5, -1, 1, 2, 9) for i in range(6)]
    data = spark.createDataFrame(rows, "x double, y int").coalesce(1).cache()
    start = {"m": {"const": 2.0, "x": -1.0}}
    fits = [L.fit_many(data, "y", {"m": ["x"]}, start, max_iter=n)["m"] for n in range(1, 7)]
    assert all(np.isfinite(f.coef).all() and f.n == len(rows) for f in fits)
    assert not fits[0].converged
    data.unpersist()


def test_scored_samples_reproduce_the_evaluation(spark, sf001):
    scored = modelling.logit_scored_sample(spark, sf001).persist()
    again = {r["sample_type"]: r for r in E.auc_ks(scored, "score", "label", ["sample_type"]).collect()}
    for want in modelling.logit_evaluate(spark, sf001).collect():
        got = again.pop(want["sample_type"])
        assert (got["cnt"], got["bad"]) == (want["cnt"], want["bad"])
        assert got["auc"] == pytest.approx(want["auc"], abs=1e-9) and got["ks"] == pytest.approx(want["ks"], abs=1e-9)
    assert not again
    expected, bads = scored.where("sample_type = 'train'").agg(F.sum("p_bad"), F.sum("label")).first()
    assert expected == pytest.approx(bads, rel=1e-9)
    scored.unpersist()
