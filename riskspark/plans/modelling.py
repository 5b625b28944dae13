"""Logistic scorecard modelling on weight-of-evidence features: encoding, split,
fit, stepwise selection, significance pruning, correlation and collinearity screens."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import evaluation as E
from riskspark.operators import logit as L
from riskspark.operators import selection as S
from riskspark.operators import stepwise as SW
from riskspark.operators import woe as W
from riskspark.operators.split import stratified_split as split_rows
from riskspark.plans.sample import CARD_FEATURES, agreed_specs, dev_sample, labelled, loan_book
from riskspark.plans.scoring import SCALE

SEED = 123
TEST_SHARE = 0.3


def woe_name(v: str) -> str:
    return f"{v}_woe"


def encoded(spark: SparkSession, data_dir: str, rows: DataFrame | None = None,
            keep: tuple[str, ...] = ("loan_id", "cohort", "label")) -> tuple[DataFrame, list[str], dict]:
    """Labelled loans (or ``rows``) encoded to ``<variable>_woe`` columns, with WOE
    fitted on the development sample. Returns ``(frame, woe columns, dev IV per variable)``."""
    specs = agreed_specs(spark, data_dir)
    woe = W.woe_table(dev_sample(spark, data_dir), "label", specs)
    woe = woe.persist()
    lookup = W.woe_lookup(woe)
    iv = {r["variable"]: float(r["total_iv"]) for r in
          woe.select("variable", "total_iv").distinct().collect()}
    woe.unpersist()
    base = rows if rows is not None else labelled(spark, data_dir)
    df = W.woe_encode(base, specs, lookup, list(keep))
    return df, [woe_name(s.variable) for s in specs], iv


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled loan of both samples with its features replaced by development WOE."""
    df, _, _ = encoded(spark, data_dir)
    return df


def _dev_encoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], dict]:
    df, cols, iv = encoded(spark, data_dir)
    dev = df.filter(F.col("cohort") == "dev").persist(StorageLevel.MEMORY_AND_DISK)
    return dev, cols, iv


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development loans split 70/30 into train and test within each label, seeded."""
    dev = dev_sample(spark, data_dir).select("loan_id", "label")
    return split_rows(dev, "loan_id", "label", SEED, TEST_SHARE).select("loan_id", "label", "sample_type")


CARD_WOE = [woe_name(v) for v in CARD_FEATURES]


def logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logit of the label on the card features' WOE (development sample)."""
    dev, _, _ = _dev_encoded(spark, data_dir)
    try:
        fit = L.fit(dev, "label", CARD_WOE)
    finally:
        dev.unpersist()
    return L.summary_frame(spark, fit)


def stepwise_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forward step from ``bureau_score_woe``: each other WOE column tried as an addition."""
    dev, cols, _ = _dev_encoded(spark, data_dir)
    try:
        selected = [woe_name("bureau_score")]
        current = L.fit(dev, "label", selected)
        step = SW.forward_step(dev, "label", selected, [c for c in cols if c not in selected], current)
    finally:
        dev.unpersist()
    return spark.createDataFrame([(r["candidate"], None if math.isnan(r["score"]) else float(r["score"]),
                                   bool(r["eligible"]), bool(r["chosen"])) for r in step.rows],
                                 "candidate string, aic double, eligible boolean, chosen boolean")


def stepwise_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """One backward step from all WOE columns: each tried as a removal."""
    dev, cols, _ = _dev_encoded(spark, data_dir)
    try:
        current = L.fit(dev, "label", cols)
        step = SW.backward_step(dev, "label", cols, current)
    finally:
        dev.unpersist()
    return spark.createDataFrame([(r["removed"], None if math.isnan(r["score"]) else float(r["score"]),
                                   bool(r["chosen"])) for r in step.rows],
                                 "removed string, aic_without double, chosen boolean")


def _stepwise_trace(spark: SparkSession, data_dir: str, criterion: str) -> DataFrame:
    dev, cols, _ = _dev_encoded(spark, data_dir)
    try:
        _, trace, _ = SW.select(dev, "label", cols, criterion=criterion, direction="both")
    finally:
        dev.unpersist()
    return spark.createDataFrame([(t["step"], t["action"], t["feature"], float(t["score"])) for t in trace],
                                 f"step int, action string, feature string, {criterion} double")


def stepwise_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bidirectional AIC stepwise selection, then significance pruning; the step trace."""
    return _stepwise_trace(spark, data_dir, "aic")


def stepwise_select_bic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same bidirectional search ranked by BIC, whose ``log(n)`` penalty per
    coefficient keeps fewer weak features on large development samples."""
    return _stepwise_trace(spark, data_dir, "bic")


def significance_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit while dropping the least significant slope, starting from all WOE columns."""
    dev, cols, _ = _dev_encoded(spark, data_dir)
    try:
        kept, fit, dropped = SW.significance_prune(dev, "label", cols)
    finally:
        dev.unpersist()
    step_of = {f: i + 1 for i, (f, _) in enumerate(dropped)}
    coef = fit.slopes() if fit is not None else {}
    pv = fit.slope_p() if fit is not None else {}
    rows = [(c, c in kept, step_of.get(c), float(coef[c]) if c in kept else None,
             float(pv[c]) if c in kept else None) for c in cols]
    return spark.createDataFrame(rows, "feature string, kept boolean, dropped_step int, coef double, p_value double")


def logit_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-feature logit fitted on train; counts, bad rate, AUC and KS per sample."""
    df, _, _ = encoded(spark, data_dir)
    dev = df.filter(F.col("cohort") == "dev")
    split = split_rows(dev, "loan_id", "label", SEED, TEST_SHARE)
    oot = df.filter(F.col("cohort") == "oot").withColumn("sample_type", F.lit("oot"))
    allrows = split.unionByName(oot).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = L.fit(allrows.filter(F.col("sample_type") == "train"), "label", CARD_WOE)
        scored = allrows.withColumn("p_bad", L.predict_column(fit))
        res = E.auc_ks(scored, "p_bad", "label", ["sample_type"], negate=True).collect()
    finally:
        allrows.unpersist()
    return spark.createDataFrame(
        [(r["sample_type"], r["cnt"], r["bad"], r["bad"] / r["cnt"] if r["cnt"] else None, r["auc"], r["ks"])
         for r in res], "sample_type string, cnt bigint, bad bigint, bad_rate double, auc double, ks double")


def logit_scored_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad probability and unrounded score of every train, test and out-of-time loan, from the logit that
    :func:`logit_evaluate` rates: fitted on train alone."""
    df, _, _ = encoded(spark, data_dir)
    split = split_rows(df.filter(F.col("cohort") == "dev"), "loan_id", "label", SEED, TEST_SHARE)
    train = split.filter(F.col("sample_type") == "train").select("label", *CARD_WOE).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit = L.fit(train, "label", CARD_WOE)
    finally:
        train.unpersist()
    rows = split.unionByName(df.filter(F.col("cohort") == "oot").withColumn("sample_type", F.lit("oot")))
    return rows.select("loan_id", "sample_type", "label", L.predict_column(fit).alias("p_bad")).withColumn(
        "score", SCALE.score_from_probability(F.col("p_bad")))


def _corr_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([(r["variable"], r["iv"], r["dropped"], r["dropped_by"], r["corr"]) for r in rows],
                                 "variable string, iv double, dropped boolean, dropped_by string, corr double")


def corr_prune(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Drop numeric features correlated above the threshold with a higher-IV feature."""
    specs = agreed_specs(spark, data_dir)
    dev = dev_sample(spark, data_dir)
    iv = {r["variable"]: float(r["total_iv"]) for r in
          W.woe_table(dev, "label", specs).select("variable", "total_iv").distinct().collect()}
    feats = [s.variable for s in specs if s.is_numeric]
    order = sorted(((f, iv.get(f, 0.0)) for f in feats), key=lambda t: (-t[1], t[0]))
    corr = S.pairwise_corr(dev, feats)
    return _corr_frame(spark, S.corr_prune(order, corr, threshold))


def corr_prune_woe(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The same pruning on the WOE columns of every agreed feature."""
    dev, cols, iv = _dev_encoded(spark, data_dir)
    try:
        order = sorted(((c, iv.get(c[:-4], 0.0)) for c in cols), key=lambda t: (-t[1], t[0]))
        corr = S.pairwise_corr(dev, cols)
    finally:
        dev.unpersist()
    return _corr_frame(spark, S.corr_prune(order, corr, threshold))


VIF_CARD = [woe_name(v) for v in ["amount", "bureau_score", "age", "debt_to_income", "inquiries_6m", "home_status"]]


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred VIF of the card features' WOE columns on the development sample."""
    dev, _, _ = _dev_encoded(spark, data_dir)
    try:
        g = S.gram_matrix(dev, VIF_CARD)
    finally:
        dev.unpersist()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(VIF_CARD, S.vif_from_matrix(g))],
                                 "feature string, vif double")


VIF_RAW = ["amount", "interest_rate", "annual_income", "revolving_balance", "debt_to_income", "inquiries_6m",
           "term_months"]


def vif_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred VIF (with intercept) of raw numeric features over complete rows."""
    lb = loan_book(spark, data_dir)
    vals = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in VIF_RAW]
    rows = lb.select(*vals).dropna()
    cov, n = S.covariance_matrix(rows, VIF_RAW)
    vifs = S.vif_from_matrix(cov) if n > 1 else [math.nan] * len(VIF_RAW)
    return spark.createDataFrame([(f, float(v), n) for f, v in zip(VIF_RAW, vifs)],
                                 "feature string, vif double, rows bigint")


def vif_prune(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Drop the largest uncentred VIF until every remaining WOE column is at most 5."""
    dev, cols, _ = _dev_encoded(spark, data_dir)
    try:
        g = S.gram_matrix(dev, cols)
    finally:
        dev.unpersist()
    rows = S.vif_prune(g, cols, threshold)
    return spark.createDataFrame([(r["feature"], r["dropped"], r["step"], float(r["vif"])) for r in rows],
                                 "feature string, dropped boolean, step int, vif double")


# Reference SQL (DuckDB) for the split: the same md5 order within each label.
STRATIFIED_SPLIT_SQL = """
WITH dev AS (
  SELECT loan_id, CAST(CASE WHEN reported_dpd >= 14 THEN 1 ELSE 0 END AS INTEGER) AS label FROM loan_book
  WHERE applied_at < TIMESTAMPTZ '2021-07-01 00:00:00+00' AND (reported_dpd >= 14 OR reported_dpd <= 0)),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('123:' || CAST(loan_id AS VARCHAR)), loan_id)
                AS rn,
             count(*) OVER (PARTITION BY label) AS n FROM dev)
SELECT loan_id, label, CASE WHEN rn <= (3 * n + 5) // 10 THEN 'test' ELSE 'train' END AS sample_type FROM r
"""
