"""What was known about an applicant's earlier loans when each application came in.

A repayment record counts from the moment it was loaded until a correction replaces it. Seen from
the applicant's applications, numbered in time, that is a span of application numbers. A span
splits into a few blocks of 1, 2, 4, ... applications, and each application lies in one block of
each size, so spans meet applications by equal block numbers: work grows with the number of records
and applications, never with their product, and a maximum is as easy as a count although
corrections can lower it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators.repayments import normalised_status

DAY = 86_400_000_000
BLOCKS_OF_SPAN = """explode(flatten(transform(sequence(0, int(log2(upto))), k -> filter(array(
    CASE WHEN shiftright(since + shiftleft(1L, k) - 1, k) < shiftright(upto, k) AND shiftright(since + shiftleft(1L, k) - 1, k) % 2 = 1
         THEN struct(k AS size, shiftright(since + shiftleft(1L, k) - 1, k) AS block) END,
    CASE WHEN shiftright(since + shiftleft(1L, k) - 1, k) < shiftright(upto, k) AND shiftright(upto, k) % 2 = 1
         THEN struct(k AS size, shiftright(upto, k) - 1 AS block) END), b -> b IS NOT NULL)))) AS b"""


def applications_until(rows: DataFrame, timeline: DataFrame, at: str, name: str) -> DataFrame:
    """Add ``name``: how many distinct application times of the row's applicant are at or before ``at``.

    Rows and applications are merged in time order, so each row is seen once. A null ``at`` is the end of time.
    """
    marks = timeline.select("applicant_id", F.col("applied").alias("_at"), (F.col("number") + 1).alias("_n"),
                            F.lit(None).cast(rows.select(F.struct("*").alias("r")).schema["r"].dataType).alias("_row"))
    events = rows.select("applicant_id", F.coalesce(at, F.lit((1 << 63) - 1)).alias("_at"), F.lit(None).cast("long").alias("_n"),
                         F.struct("*").alias("_row"))
    so_far = Window.partitionBy("applicant_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return events.unionByName(marks).withColumn(name, F.coalesce(F.max("_n").over(so_far), F.lit(0))) \
        .where(F.col("_row").isNotNull()).select("_row.*", name)


def record_spans(timeline: DataFrame, records: DataFrame) -> DataFrame:
    """``applicant_id, since, upto, missed, days_past_due``: the application numbers that knew each record.

    Records loaded for an installment at the same time count as one, with the larger days past due, then status.
    """
    # only loans that another application followed
    followed = timeline.where("applied < last_applied").select("loan_id", "applicant_id", "applied")
    loaded = records.select("loan_id", "installment_no", F.unix_micros("recorded_at").alias("loaded"),
                            F.struct("days_past_due", normalised_status().alias("status")).alias("record"))
    versions = loaded.join(followed, "loan_id").groupBy("applicant_id", "loan_id", "applied", "installment_no", "loaded").agg(
        F.max("record").alias("record"))
    corrections = Window.partitionBy("applicant_id", "loan_id", "applied", "installment_no").orderBy("loaded")
    versions = versions.select("applicant_id", F.greatest("loaded", "applied").alias("known"), F.lead("loaded").over(corrections).alias("replaced"),
                               (F.col("record.status") == "missed").cast("long").alias("missed"), "record.days_past_due")
    spans = applications_until(applications_until(versions, timeline, "known", "since"), timeline, "replaced", "upto")
    return spans.where("since < upto").select("applicant_id", "since", "upto", "missed", "days_past_due")


def applicant_history(loans: DataFrame, records: DataFrame) -> DataFrame:
    """One row per loan: earlier loans of its applicant, complete days since the latest, and the installments known
    when it was applied for, how many of them were missed and their worst days past due.

    Loans applied for at the same moment don't know each other. A loan without a date or an applicant has counts
    of 0 and is nobody's earlier loan.
    """
    rows = loans.select("loan_id", "applicant_id", F.unix_micros("applied_at").alias("applied"))
    dated = F.col("applied").isNotNull() & F.col("applicant_id").isNotNull()
    by_time = Window.partitionBy("applicant_id").orderBy("applied")
    earlier, whole = by_time.rangeBetween(Window.unboundedPreceding, -1), Window.partitionBy("applicant_id")
    timeline = rows.where(dated).select(
        "*", (F.dense_rank().over(by_time) - 1).cast("long").alias("number"), F.count("*").over(earlier).alias("earlier_loans"),
        F.floor((F.col("applied") - F.max("applied").over(earlier)) / F.lit(DAY)).alias("days_since_last"),
        F.max("applied").over(whole).alias("last_applied"))
    blocks = record_spans(timeline, records).select("applicant_id", "missed", "days_past_due", F.expr(BLOCKS_OF_SPAN)) \
        .groupBy("applicant_id", "b.size", "b.block").agg(
            F.count("*").alias("installments"), F.sum("missed").alias("missed"), F.max("days_past_due").alias("worst"))
    last_number = F.max("number").over(whole)
    repeats = timeline.where("applied <> last_applied OR number > 0").select("applicant_id", "number", last_number.alias("last")).distinct()
    known = repeats.select("applicant_id", "number", F.expr("explode(sequence(0, int(log2(last + 1)))) AS size")) \
        .withColumn("block", F.expr("shiftright(number, size)")).join(blocks, ["applicant_id", "size", "block"]) \
        .groupBy("applicant_id", "number").agg(
            F.sum("installments").alias("known_installments"), F.sum("missed").alias("missed"), F.max("worst").alias("worst_dpd"))
    found = timeline.join(known, ["applicant_id", "number"], "left").select(
        "loan_id", "earlier_loans", "days_since_last", F.coalesce("known_installments", F.lit(0)).alias("known_installments"),
        F.coalesce("missed", F.lit(0)).alias("missed"), F.col("worst_dpd").cast("int").alias("worst_dpd"))
    return found.unionByName(rows.where(~dated).selectExpr(
        "loan_id", "0L AS earlier_loans", "CAST(NULL AS BIGINT) AS days_since_last", "0L AS known_installments", "0L AS missed",
        "CAST(NULL AS INT) AS worst_dpd"))
