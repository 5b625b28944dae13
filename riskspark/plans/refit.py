"""Keeping the deployed card up to date: when to refit it, what its scores mean as probabilities,
and which loans a new card would decide differently."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import OOT_START, clean_code, label_from_dpd, utc_wallclock
from riskspark.operators import evaluation as E
from riskspark.operators import patterns as PT
from riskspark.operators import woe as W
from riskspark.operators.card import apply_card
from riskspark.plans.sample import CARD_FEATURES, agreed_specs, labelled, loan_book, specs_named
from riskspark.plans.scoring import CARD_POINTS_SQL, SCALE, card_scores, card_totals, deployed_card
from riskspark.plans.screening import CARD_VS_PROBABILITY_GAP_SQL
from riskspark.session import job_dir
from riskspark.sources.sinks import dataset_tag, write_table


def _labelled_scores(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    """Labelled, dated loans with their deployed-card score."""
    return card_scores(spark, data_dir, labelled(spark, data_dir), ["label", *keep]).drop("var_score_list")


def _good_bad(grouped) -> DataFrame:
    return grouped.agg(F.count_if(F.col("label") == 0).alias("good"), F.count_if(F.col("label") == 1).alias("bad"))


def walk_forward_refit(spark: SparkSession, data_dir: str, first_quarter: str = "2020-Q1") -> DataFrame:
    """Per quarter, a card model fitted on all earlier loans, tested on the quarter's beside the deployed card.

    One scan counts loans by quarter, bins of the card features and card score. Sums of those counts are the training
    sample of every quarter, so later loans can't touch an earlier quarter's model.
    """
    specs = specs_named(agreed_specs(spark, data_dir), CARD_FEATURES)
    at = utc_wallclock("applied_at")
    intercept, variables = deployed_card(spark, data_dir)
    scored = apply_card(labelled(spark, data_dir), intercept, variables, [
        "label", F.concat(F.year(at), F.lit("-Q"), F.quarter(at)).alias("quarter"),
        F.array(*(F.concat(F.lit(f"{s.variable}="), s.label_expr()) for s in specs)).alias("bins")])
    cells = write_table(_good_bad(scored.groupBy("quarter", "bins", "model_score")), job_dir(spark, "refits", dataset_tag(data_dir), uuid.uuid4().hex))
    tested = cells.where(F.col("quarter") >= first_quarter)
    quarters = tested.select(F.col("quarter").alias("test")).distinct()
    # a handful of quarters: each cell goes to the training samples of those after its own
    training = cells.join(F.broadcast(quarters), F.col("quarter") < F.col("test")).groupBy("test", "bins").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    per_bin = training.select("test", "good", "bad", F.explode("bins").alias("bin")).groupBy(
        "test", F.substring_index("bin", "=", 1).alias("variable"), "bin").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    woe = W.woe_from_counts(per_bin.withColumn("count", F.col("good") + F.col("bad")), ["test"]).groupBy("test").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "woe"))).alias("woe"))

    def encoded(rows: DataFrame) -> DataFrame:
        values = [F.coalesce(F.try_element_at("woe", F.col("bins")[i]), F.lit(0.0)).alias(name) for i, name in enumerate(CARD_FEATURES)]
        return rows.join(F.broadcast(woe), "test").select("test", "good", "bad", *values)

    samples = encoded(training).persist()
    try:
        models = PT.fit_groups(samples, "test", CARD_FEATURES)
    finally:
        samples.unpersist()
    betas = spark.createDataFrame([(q, b.tolist()) for q, b in models.items()], "test string, beta array<double>")
    later = encoded(tested.withColumn("test", F.col("quarter"))).join(F.broadcast(betas), "test")
    refit = later.groupBy(F.col("test").alias("quarter"), (-PT.log_odds(F.col("beta"), CARD_FEATURES)).alias("score")).agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    card = tested.groupBy("quarter", F.col("model_score").alias("score")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    rates = lambda counts, name: E.auc_ks_from_cumulative(E.cumulative(counts, ["quarter"]), ["quarter"]).select(
        "quarter", "cnt", "bad", F.col("auc").alias(f"{name}_auc"), F.col("ks").alias(f"{name}_ks"))
    sizes = training.groupBy(F.col("test").alias("quarter")).agg(F.sum(F.col("good") + F.col("bad")).alias("train_cnt"))
    return rates(card, "card").join(rates(refit, "refit").drop("cnt", "bad"), "quarter", "left").join(sizes, "quarter", "left").select(
        "quarter", "cnt", "bad", F.coalesce("train_cnt", F.lit(0)).alias("train_cnt"), "refit_auc", "refit_ks", "card_auc", "card_ks")


def card_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad probability of each deployed-card score, fitted on development loans, beside what happened in each cohort.

    The logit is fitted to counts per distinct score. The table is saved for pricing and returned as read back.
    """
    counts = _good_bad(_labelled_scores(spark, data_dir, ["cohort"]).groupBy("cohort", "model_score")).persist()
    try:
        dev = counts.where("cohort = 'dev'")
        centre, spread = dev.agg(F.avg("model_score"), F.coalesce(F.stddev_pop("model_score"), F.lit(0.0))).first()
        # centred scores keep the Newton steps well-conditioned; predictions are the same
        level = (F.col("model_score") - F.lit(centre or 0.0)) / F.lit(spread or 1.0)
        beta = PT.fit_groups(dev.withColumn("level", level), "cohort", ["level"]).get("dev")
        p = F.lit(None).cast("double") if beta is None else 1.0 / (1.0 + F.exp(-(F.lit(float(beta[0])) + F.lit(float(beta[1])) * level)))
        cnt = F.col("good") + F.col("bad")
        table = counts.select("cohort", "model_score", cnt.alias("cnt"), "bad", (F.col("bad") / cnt).alias("bad_rate"), p.alias("p_bad")) \
            .withColumn("expected_bad", F.col("cnt") * F.col("p_bad")).withColumn("aligned_score", SCALE.score_from_probability(F.col("p_bad")))
        return write_table(table, job_dir(spark, "calibration", dataset_tag(data_dir)))
    finally:
        counts.unpersist()


def approval_cutoffs(counts: DataFrame, card: str, score: str, loans: str, tenths: int) -> DataFrame:
    """Per card the highest score that at least ``tenths`` tenths of the loans reach, from loans per distinct score."""
    totals = counts.select(card, F.col(score).alias("score"), F.lit(0).alias("bad"), F.col(loans).alias("good"))
    running = E.cumulative(totals, [card])
    reach = F.col("total_good") - F.col("cum_good") + F.col("good")
    return running.where(reach * 10 >= F.col("total_good") * tenths).groupBy(card).agg(F.max("score").alias("cutoff"))


def card_swap_set(spark: SparkSession, data_dir: str, tenths: int = 7) -> DataFrame:
    """Loans that a new card would approve instead of the deployed one, and their risk, at equal approval rates.

    One scan counts out-of-time loans by product and both scores; cut-offs and segments follow from those counts.
    """
    label = label_from_dpd("reported_dpd")
    rows = loan_book(spark, data_dir).where(F.col("applied_at") >= F.lit(OOT_START))
    intercept, variables = deployed_card(spark, data_dir)
    scored = apply_card(rows, intercept, variables, [clean_code("product").alias("product"), card_totals(spark, data_dir).alias("new"),
                                                     F.nanvl("amount", F.lit(None).cast("double")).alias("amount"), label.alias("label")])
    cells = scored.groupBy("product", F.col("model_score").alias("old"), "new").agg(
        F.count("*").alias("loans"), F.sum("amount").alias("amount"), F.count_if(F.col("label").isin(0, 1)).alias("labelled"),
        F.count_if(F.col("label") == 1).alias("bad"))
    cells = write_table(cells, job_dir(spark, "swap_sets", dataset_tag(data_dir), uuid.uuid4().hex))
    each = cells.select("loans", F.expr("stack(2, 'old', old, 'new', new) AS (card, score)")).groupBy("card", "score").agg(F.sum("loans").alias("loans"))
    cutoffs = {r.card: r.cutoff for r in approval_cutoffs(each, "card", "score", "loans", tenths).collect()}
    old, new = (F.col(card) >= F.lit(cutoffs.get(card)) for card in ("old", "new"))
    segment = F.when(old & new, "both_approved").when(old, "swapped_out").when(new, "swapped_in").otherwise("both_declined")
    return cells.groupBy("product", segment.alias("segment")).agg(
        F.sum("loans").alias("loans"), F.sum("amount").alias("amount"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")) \
        .withColumn("bad_rate", F.try_divide("bad", "labelled"))


# Reference SQL (DuckDB): each card's cut-off is the highest score that seven tenths of the loans reach.
CARD_SWAP_SET_SQL = f"""
WITH l AS (
  SELECT upper(trim(b.product)) AS product, CASE WHEN isnan(b.amount) THEN NULL ELSE b.amount END AS amount, b.reported_dpd AS dpd,
         o.model_score AS old, n.card_score AS new
  FROM loan_book b JOIN ({CARD_POINTS_SQL}) o USING (loan_id) JOIN ({CARD_VS_PROBABILITY_GAP_SQL}) n USING (loan_id)
  WHERE b.applied_at >= TIMESTAMPTZ '2021-07-01 00:00:00+00'),
cut AS (
  SELECT (SELECT max(s.old) FROM l s WHERE (SELECT count(*) FROM l x WHERE x.old >= s.old) * 10 >= (SELECT count(*) FROM l) * 7) AS old,
         (SELECT max(s.new) FROM l s WHERE (SELECT count(*) FROM l x WHERE x.new >= s.new) * 10 >= (SELECT count(*) FROM l) * 7) AS new)
SELECT product,
       CASE WHEN l.old >= cut.old AND l.new >= cut.new THEN 'both_approved' WHEN l.old >= cut.old THEN 'swapped_out'
            WHEN l.new >= cut.new THEN 'swapped_in' ELSE 'both_declined' END AS segment,
       count(*) AS loans, sum(amount) AS amount, count(*) FILTER (WHERE dpd >= 14 OR dpd <= 0) AS labelled,
       count(*) FILTER (WHERE dpd >= 14) AS bad,
       CASE WHEN count(*) FILTER (WHERE dpd >= 14 OR dpd <= 0) > 0
            THEN count(*) FILTER (WHERE dpd >= 14) / count(*) FILTER (WHERE dpd >= 14 OR dpd <= 0) END AS bad_rate
FROM l, cut GROUP BY ALL
"""
