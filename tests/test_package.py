"""The development run's written package, scored back: the package card applied to
the loan book reproduces the performance the development run recorded."""

from pyspark.sql import functions as F

from riskspark.operators import evaluation as E
from riskspark.plans import reporting
from riskspark.plans.sample import labelled, loan_book


def test_package_scores_reproduce_recorded_performance(spark, sf001):
    scores = reporting.scorecard_package_scoring(spark, sf001)
    root = reporting.package_root(spark, sf001)
    card = spark.read.parquet(f"{root}/points_card")
    n_vars = card.filter(F.col("variable") != "Intercept").select("variable").distinct().count()

    assert scores.count() == loan_book(spark, sf001).count() == scores.select("loan_id").distinct().count()
    assert scores.filter(F.size("var_score_list") != n_vars + 1).count() == 0
    summed = F.aggregate("var_score_list", F.lit(0).cast("bigint"), lambda a, x: a + x)
    assert scores.filter(F.col("model_score") != summed).count() == 0

    recorded = sorted(spark.read.parquet(f"{root}/performance").collect())
    rows = labelled(spark, sf001).join(scores, "loan_id")
    again = sorted(E.auc_ks(rows, "model_score", "label", ["cohort"]).collect())
    assert again == recorded
