"""Installment records: validation, latest-record resolution and delinquency profiles.

Servicing delivers some records twice and corrects others later. The record kept
for an installment is the latest by ``recorded_at``; ties go to the larger days
past due (NULL lowest), then the larger normalised status, then the earlier load
batch, and finally the larger amount paid, paid time, amount due, due date and
branch. The choice is a ``max`` aggregate per ``(loan_id, installment_no)``:
keys hold a handful of versions each, partial aggregation runs before the shuffle,
and the result never depends on delivery order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUSES = ["paid", "partial", "missed", "reversed"]
KEY = ["loan_id", "installment_no"]
CURATED = ["loan_id", "installment_no", "branch_id", "due_date", "paid_at", "amount_due", "amount_paid",
           "days_past_due", "status", "recorded_at"]


def normalised_status(c: str = "status") -> Column:
    return F.lower(F.trim(F.col(c)))


def invalid_reason(df_status: Column | None = None) -> Column:
    """Why a record is unusable, or NULL when it is valid."""
    st = df_status if df_status is not None else normalised_status()
    return (F.when(F.col("installment_no") < 1, F.lit("installment_no < 1"))
            .when(F.col("amount_due") < 0, F.lit("amount_due < 0"))
            .when(F.col("amount_paid") < 0, F.lit("amount_paid < 0"))
            .when(st.isNull() | ~st.isin(*STATUSES), F.lit("unknown status")))


def precedence() -> Column:
    """Sort key of a record version, made of all its columns: larger wins, NULL is lowest."""
    return F.struct("recorded_at", "days_past_due", "status", (-F.col("load_batch")).alias("load_batch"), "amount_paid", "paid_at",
                    "amount_due", "due_date", "branch_id")


def latest_per_installment(df: DataFrame, columns: list[str], with_versions: bool = False) -> DataFrame:
    """One row per ``(loan_id, installment_no)``: the winning record's ``columns``.

    ``df`` must carry a normalised ``status``. With ``with_versions`` adds the
    number of distinct records delivered for the installment.
    """
    # the sort key holds the whole record, so nothing else travels with it
    aggs = [F.max(precedence()).alias("_w")]
    if with_versions:
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("versions"))
    out = df.groupBy(*KEY).agg(*aggs)
    cols = [(-F.col("_w.load_batch") if c == "load_batch" else F.col(f"_w.{c}")).alias(c) for c in columns if c not in KEY]
    extra = [F.col("versions").cast(T.IntegerType())] if with_versions else []
    return out.select(*KEY, *cols, *extra)


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid rows with normalised status, quarantined rows with reason)``."""
    reason = invalid_reason()
    tagged = raw.withColumn("_reason", reason)
    valid = tagged.filter(F.col("_reason").isNull()).drop("_reason").withColumn("status", normalised_status())
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def curate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Curated installments (one row per key, with ``versions``) and quarantine."""
    valid, bad = split_valid(raw)
    cur = latest_per_installment(valid, CURATED + ["load_batch"], with_versions=True)
    return cur.select(*CURATED, "versions"), bad


def latest_records(raw: DataFrame) -> DataFrame:
    """Latest record per installment without validation (status normalised)."""
    df = raw.withColumn("status", normalised_status())
    return latest_per_installment(df, CURATED + ["load_batch"])


def current_installments(raw: DataFrame, first: int, last: int) -> DataFrame:
    """``loan_id, installment_no, days_past_due, status`` of the latest record of installments ``first`` to ``last``.

    Rows carry just what the choice needs and are dealt out by loan, so that aggregates per loan need no further shuffle.
    """
    rows = raw.where(F.col("installment_no").between(first, last)).select(
        *KEY, F.struct("recorded_at", "days_past_due", normalised_status().alias("status")).alias("record"))
    return rows.repartition("loan_id").groupBy(*KEY).agg(F.max("record").alias("record")).select(
        *KEY, "record.days_past_due", "record.status")


def outcome_labels(loan_ids: DataFrame, repayments: DataFrame, first: int = 1, last: int = 12,
                   bad: int = 14, good: int = 0) -> DataFrame:
    """Worst delinquency over installments ``first..last`` and the outcome label per loan.

    ``repayments`` is one row per installment. Loans without records get 0
    installments, 0 missed and NULL worst DPD and label; records of loans outside
    ``loan_ids`` are ignored (inner side of a left join on loan_id).
    """
    from riskspark.functions.columns import label_from_dpd

    window = repayments.filter(F.col("installment_no").between(first, last))
    per_loan = window.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("installments"),
        F.count_if(F.col("status") == "missed").alias("missed"),
        F.max("days_past_due").alias("worst_dpd"))
    j = loan_ids.select("loan_id").join(per_loan, "loan_id", "left")
    return j.select(
        "loan_id",
        F.coalesce("installments", F.lit(0)).cast(T.IntegerType()).alias("installments"),
        F.coalesce("missed", F.lit(0)).cast(T.IntegerType()).alias("missed"),
        F.col("worst_dpd").cast(T.IntegerType()).alias("worst_dpd"),
        label_from_dpd(F.col("worst_dpd"), bad, good).alias("label"))


def delinquency_by_due_month(latest: DataFrame) -> DataFrame:
    """Installments and delinquency counts per due month of the latest records."""
    from riskspark.functions.columns import date_month

    dpd = F.col("days_past_due")
    agg = latest.groupBy(date_month("due_date").alias("due_month")).agg(
        F.count(F.lit(1)).alias("installments"),
        F.count_if(dpd >= 1).alias("dpd_1"), F.count_if(dpd >= 30).alias("dpd_30"),
        F.count_if(dpd >= 90).alias("dpd_90"), F.count_if(F.col("status") == "missed").alias("missed"),
        F.sum("amount_due").alias("amount_due"),
        F.sum(F.coalesce("amount_paid", F.lit(0.0))).alias("amount_paid"))
    ratio = F.when(F.col("amount_due") == 0, F.lit(None)).otherwise(F.col("amount_paid") / F.col("amount_due"))
    return agg.withColumn("paid_ratio", ratio)


def branch_delinquency(latest: DataFrame) -> DataFrame:
    """Per branch: installments, distinct loans, 30+ DPD count and rate, share of the book.

    The distinct-loan count is planned as a two-level aggregate (branch, loan) then
    branch, so the largest branch is spread over many tasks.
    """
    from pyspark.sql import Window

    agg = latest.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("installments"),
        F.count_distinct("loan_id").alias("loans"),
        F.count_if(F.col("days_past_due") >= 30).alias("dpd_30"))
    total = F.sum("installments").over(Window.partitionBy(F.lit(1)))
    return agg.withColumn("dpd_30_rate", F.col("dpd_30") / F.col("installments")) \
        .withColumn("book_share", F.col("installments") / total)
