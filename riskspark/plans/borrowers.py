"""How borrowers behaved: their earlier loans, and the share of loans that go bad over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import BAD_DPD, utc_month
from riskspark.operators import history as H
from riskspark.operators import repayments as R
from riskspark.sources.tables import read_table


def applicant_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known at each application about the applicant's earlier loans, as features without hindsight."""
    return H.applicant_history(read_table(spark, data_dir, "loan_book"), read_table(spark, data_dir, "repayments"))


def vintage_curves(spark: SparkSession, data_dir: str, installments: int = 12, bad: int = BAD_DPD) -> DataFrame:
    """Per application month, the cumulative share of loans that were ``bad`` days late by each installment.

    Loans are counted once per month and first bad installment; the curves are running sums over those few rows.
    """
    latest = R.current_installments(read_table(spark, data_dir, "repayments"), 1, installments)
    turned = latest.groupBy("loan_id").agg(F.min(F.when(F.col("days_past_due") >= bad, F.col("installment_no"))).alias("turned"),
                                           F.max("installment_no").alias("seen"))
    loans = read_table(spark, data_dir, "loan_book").where(F.col("applied_at").isNotNull()).select(
        "loan_id", utc_month("applied_at").alias("vintage"))
    counts = loans.join(turned, "loan_id", "left").groupBy("vintage", "turned").agg(
        F.count("*").alias("loans"), F.max("seen").alias("seen"))
    months = counts.groupBy("vintage").agg(F.sum("loans").alias("loans"), F.max("seen").alias("seen")).where("seen IS NOT NULL")
    grid = months.select("vintage", "loans", F.expr("explode(sequence(1, seen)) AS installment_no"))
    new = counts.where("turned IS NOT NULL").select("vintage", F.col("turned").alias("installment_no"), F.col("loans").alias("new_bad"))
    so_far = Window.partitionBy("vintage").orderBy("installment_no")
    return grid.join(new, ["vintage", "installment_no"], "left").select(
        "vintage", F.col("installment_no").cast("int").alias("installment_no"), "loans", F.coalesce("new_bad", F.lit(0)).alias("new_bad")) \
        .withColumn("cum_bad", F.sum("new_bad").over(so_far)).withColumn("cum_bad_rate", F.col("cum_bad") / F.col("loans"))


# Reference SQL (DuckDB): every pair of an application and an earlier loan of its applicant, with the records known by then.
APPLICANT_HISTORY_SQL = """
WITH pairs AS (
  SELECT l.loan_id, l.applied_at AS t, e.loan_id AS earlier, e.applied_at AS earlier_t
  FROM loan_book l JOIN loan_book e ON l.applicant_id = e.applicant_id AND e.applied_at < l.applied_at),
known AS (
  SELECT p.loan_id, r.days_past_due AS dpd, lower(trim(r.status)) AS st
  FROM pairs p JOIN repayments r ON r.loan_id = p.earlier AND r.recorded_at < p.t
  QUALIFY row_number() OVER (PARTITION BY p.loan_id, p.earlier, r.installment_no
                             ORDER BY r.recorded_at DESC, r.days_past_due DESC NULLS LAST, lower(trim(r.status)) DESC) = 1),
k AS (SELECT loan_id, count(*) AS n, count(*) FILTER (WHERE st = 'missed') AS missed, max(dpd) AS worst FROM known GROUP BY loan_id),
e AS (SELECT loan_id, count(*) AS n, (epoch_us(any_value(t)) - epoch_us(max(earlier_t))) // 86400000000 AS days FROM pairs GROUP BY loan_id)
SELECT l.loan_id, coalesce(e.n, 0) AS earlier_loans, e.days AS days_since_last, coalesce(k.n, 0) AS known_installments,
       coalesce(k.missed, 0) AS missed, k.worst AS worst_dpd
FROM loan_book l LEFT JOIN e USING (loan_id) LEFT JOIN k USING (loan_id)
"""

# Reference SQL (DuckDB): the grid of months and installments, counting the loans turned bad by each.
VINTAGE_CURVES_SQL = """
WITH latest AS (
  SELECT loan_id, installment_no AS i, days_past_due AS dpd FROM repayments WHERE installment_no BETWEEN 1 AND 12
  QUALIFY row_number() OVER (PARTITION BY loan_id, installment_no ORDER BY recorded_at DESC, days_past_due DESC NULLS LAST) = 1),
l AS (SELECT loan_id, strftime(applied_at AT TIME ZONE 'UTC', '%Y-%m') AS vintage FROM loan_book WHERE applied_at IS NOT NULL),
t AS (SELECT l.vintage, l.loan_id, max(i) AS seen, min(i) FILTER (WHERE dpd >= 14) AS turned
      FROM l LEFT JOIN latest USING (loan_id) GROUP BY ALL),
v AS (SELECT vintage, count(*) AS loans, max(seen) AS seen FROM t GROUP BY vintage),
g AS (SELECT vintage, loans, unnest(range(1, seen + 1)) AS installment_no FROM v WHERE seen IS NOT NULL)
SELECT g.vintage, CAST(g.installment_no AS INTEGER) AS installment_no, g.loans,
       count(*) FILTER (WHERE t.turned = g.installment_no) AS new_bad, count(*) FILTER (WHERE t.turned <= g.installment_no) AS cum_bad,
       count(*) FILTER (WHERE t.turned <= g.installment_no) / g.loans AS cum_bad_rate
FROM g JOIN t ON t.vintage = g.vintage GROUP BY g.vintage, g.installment_no, g.loans
"""
