"""Curating the delivered tables: loan applications, installment records and
scoring requests, each with a quarantine of invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.columns import clean_code, clean_free_text, label_from_dpd, utc_month_start
from riskspark.operators import incremental as M
from riskspark.operators import repayments as R
from riskspark.operators.requests import parse_requests
from riskspark.session import job_dir
from riskspark.sources.sinks import dataset_tag, write_table
from riskspark.sources.tables import LOAN_BOOK, read_table

LOAN_COLUMNS = [
    "loan_id", "applicant_id", "branch_id", "product", "channel", "applied_at", "applied_month", "amount",
    "term_months", "interest_rate", "age", "annual_income", "bureau_score", "revolving_balance",
    "employment_years", "home_status", "region_code", "inquiries_6m", "debt_to_income", "prior_defaults",
    "legacy_score", "employer", "reported_dpd", "label",
]


def clean_loans(lb: DataFrame) -> DataFrame:
    """NaN as NULL in doubles, codes trimmed and upper-cased, employer white-space
    normalised, plus ``applied_month`` and ``label``."""
    cols = []
    for f in LOAN_BOOK.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast("double")).alias(f.name))
        elif f.name in ("product", "channel", "home_status"):
            cols.append(clean_code(f.name).alias(f.name))
        elif f.name == "employer":
            cols.append(clean_free_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return lb.select(*cols).withColumn("applied_month", utc_month_start("applied_at")) \
        .withColumn("label", label_from_dpd("reported_dpd"))


def loan_invalid_reason() -> F.Column:
    b = F.col("bureau_score")
    return (F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("amount <= 0"))
            .when(F.col("term_months").isNull() | (F.col("term_months") <= 0), F.lit("term_months <= 0"))
            .when(F.col("interest_rate").isNull() | ~F.col("interest_rate").between(0, 1),
                  F.lit("interest_rate outside [0,1]"))
            .when(F.col("age").isNotNull() & ~F.col("age").between(18, 100), F.lit("age outside 18-100"))
            .when(b.isNull() | (~b.between(300, 850) & ~b.isin(-999.0, -998.0)),
                  F.lit("bureau_score outside [300,850]")))


def ingest_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated loan table (schema checked, cleaned, invalid rows quarantined).

    Both tables are overwritten, so a rerun gives the same table.
    """
    lb = read_table(spark, data_dir, "loan_book")
    tagged = clean_loans(lb).withColumn("_reason", loan_invalid_reason())
    out = job_dir(spark, "curated", dataset_tag(data_dir))
    write_table(tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"),
                f"{out}/loan_book_quarantine")
    good = tagged.filter(F.col("_reason").isNull()).select(*LOAN_COLUMNS)
    return write_table(good, f"{out}/loan_book")


def ingest_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated installments: one row per installment, latest correction kept,
    duplicate deliveries counted once; invalid rows quarantined."""
    raw = read_table(spark, data_dir, "repayments")
    cur, bad = R.curate(raw)
    out = job_dir(spark, "curated", dataset_tag(data_dir))
    write_table(bad, f"{out}/repayments_quarantine")
    return write_table(cur, f"{out}/repayments")


def repayments_incremental_merge(spark: SparkSession, data_dir: str, batches_per_commit: int = 64) -> DataFrame:
    """Merge deliveries load batch by load batch into the curated table, resuming
    after a stop at the first uncommitted batch."""
    raw = read_table(spark, data_dir, "repayments")
    path = job_dir(spark, "incremental", dataset_tag(data_dir), "repayments")
    return M.merge_deliveries(raw, path, batches_per_commit=batches_per_commit)


def loan_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst DPD over each loan's first twelve installments and its outcome label."""
    latest = R.latest_records(read_table(spark, data_dir, "repayments"))
    return R.outcome_labels(read_table(spark, data_dir, "loan_book"), latest)


def repayment_delinquency_by_due_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delinquency profile of the latest installment records per due month."""
    latest = R.latest_records(read_table(spark, data_dir, "repayments"))
    return R.delinquency_by_due_month(latest).select(
        "due_month", "installments", "dpd_1", "dpd_30", "dpd_90", "missed", "amount_due", "amount_paid",
        "paid_ratio")


def hot_branch_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-branch delinquency and share of the installment book."""
    from riskspark.operators.joins import small_side

    latest = R.latest_records(read_table(spark, data_dir, "repayments"))
    agg = R.branch_delinquency(latest)
    br = read_table(spark, data_dir, "branches").select("branch_id", "branch_name")
    return agg.join(small_side(br, 100_000), "branch_id", "left").select(
        "branch_id", "branch_name", "installments", "loans", "dpd_30", "dpd_30_rate", "book_share")


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scoring requests, retries counted once; invalid ones also go to quarantine."""
    req = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])
    parsed = parse_requests(req)
    out = job_dir(spark, "requests", dataset_tag(data_dir))
    parsed = write_table(parsed, f"{out}/parsed")
    write_table(parsed.filter(~F.col("valid")), f"{out}/quarantine")
    return parsed


# Reference SQL (DuckDB) for the repayment jobs; tests compare each job with it.
_LATEST_SQL = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(trim(status)) AS st,
           row_number() OVER (PARTITION BY loan_id, installment_no
                              ORDER BY recorded_at DESC, days_past_due DESC NULLS LAST,
                                       lower(trim(status)) DESC, load_batch, amount_paid DESC NULLS LAST,
                                       paid_at DESC NULLS LAST, amount_due DESC, due_date DESC,
                                       branch_id DESC) AS rn
    FROM repayments) WHERE rn = 1)
"""

LOAN_OUTCOME_LABELS_SQL = f"""
WITH {_LATEST_SQL},
per AS (SELECT loan_id, count(*) AS n, count(*) FILTER (WHERE st = 'missed') AS missed,
               max(days_past_due) AS worst FROM latest WHERE installment_no BETWEEN 1 AND 12 GROUP BY loan_id)
SELECT l.loan_id, CAST(coalesce(p.n, 0) AS INTEGER) AS installments,
       CAST(coalesce(p.missed, 0) AS INTEGER) AS missed, CAST(p.worst AS INTEGER) AS worst_dpd,
       CAST(CASE WHEN p.worst IS NULL THEN NULL WHEN p.worst >= 14 THEN 1 WHEN p.worst <= 0 THEN 0 ELSE -1 END
            AS INTEGER) AS label
FROM loan_book l LEFT JOIN per p ON l.loan_id = p.loan_id
"""

REPAYMENT_DELINQUENCY_BY_DUE_MONTH_SQL = f"""
WITH {_LATEST_SQL}
SELECT strftime(due_date, '%Y-%m') AS due_month, count(*) AS installments,
       count(*) FILTER (WHERE days_past_due >= 1) AS dpd_1, count(*) FILTER (WHERE days_past_due >= 30) AS dpd_30,
       count(*) FILTER (WHERE days_past_due >= 90) AS dpd_90, count(*) FILTER (WHERE st = 'missed') AS missed,
       sum(amount_due) AS amount_due, sum(coalesce(amount_paid, 0)) AS amount_paid,
       CASE WHEN sum(amount_due) = 0 THEN NULL ELSE sum(coalesce(amount_paid, 0)) / sum(amount_due) END
         AS paid_ratio
FROM latest GROUP BY due_month
"""

HOT_BRANCH_DELINQUENCY_SQL = f"""
WITH {_LATEST_SQL},
agg AS (SELECT branch_id, count(*) AS installments, count(DISTINCT loan_id) AS loans,
               count(*) FILTER (WHERE days_past_due >= 30) AS dpd_30 FROM latest GROUP BY branch_id)
SELECT a.branch_id, b.branch_name, a.installments, a.loans, a.dpd_30, a.dpd_30 / a.installments AS dpd_30_rate,
       a.installments / sum(a.installments) OVER () AS book_share
FROM agg a LEFT JOIN branches b ON a.branch_id = b.branch_id
"""

# Reference SQL (DuckDB) for the curated repayment table: valid rows with status
# normalised, the winner per installment by latest recorded_at, then larger DPD (NULL
# lowest), larger status, earlier load batch and the remaining columns; versions
# counts distinct delivered rows.
INGEST_REPAYMENTS_SQL = """
WITH v AS (
  SELECT * EXCLUDE (status), lower(trim(status)) AS status FROM repayments
  WHERE installment_no >= 1 AND amount_due >= 0 AND coalesce(amount_paid, 0) >= 0
    AND lower(trim(status)) IN ('paid', 'partial', 'missed', 'reversed')),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY loan_id, installment_no ORDER BY
           recorded_at DESC, days_past_due IS NOT NULL DESC, coalesce(days_past_due, 0) DESC, status DESC,
           load_batch ASC, amount_paid IS NOT NULL DESC, coalesce(amount_paid, 0) DESC,
           paid_at IS NOT NULL DESC, paid_at DESC, amount_due DESC, due_date DESC, branch_id DESC) AS rn,
         count(DISTINCT (loan_id, branch_id, installment_no, due_date, paid_at, amount_due, amount_paid,
                         days_past_due, status, recorded_at, load_batch))
           OVER (PARTITION BY loan_id, installment_no) AS versions
  FROM v)
SELECT loan_id, installment_no, branch_id, due_date, paid_at, amount_due, amount_paid, days_past_due, status,
       recorded_at, CAST(versions AS INTEGER) AS versions
FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB) for the incrementally merged table: applying load batches in
# order under a total precedence ends in the same rows as one full read.
INCREMENTAL_MERGE_SQL = (INGEST_REPAYMENTS_SQL
                         .replace("CAST(versions AS INTEGER) AS versions", "load_batch AS last_batch"))


def _parse_requests_sql() -> str:
    from riskspark.operators.requests import NUMBER_RE, NUMERIC_FIELDS, TEXT_FIELDS

    def raw(name: str) -> str:
        return f"struct_extract(list_filter(fields, lambda x: x.name = '{name}')[1], 'value')"

    picks = ", ".join([f"trim({raw(n)}) AS _{n}" for n in NUMERIC_FIELDS]
                      + [f"{raw(n)} AS _{n}" for n in TEXT_FIELDS])
    ok = {n: f"(_{n} IS NULL OR _{n} = '' OR regexp_full_match(_{n}, '{NUMBER_RE}'))" for n in NUMERIC_FIELDS}
    nums = ", ".join(f"CASE WHEN _{n} <> '' AND {ok[n]} THEN TRY_CAST(_{n} AS DOUBLE) END AS {n}"
                     for n in NUMERIC_FIELDS)
    texts = ", ".join(f"NULLIF(upper(trim(_{n})), '') AS {n}" for n in TEXT_FIELDS)
    bad = ", ".join(f"CASE WHEN NOT {ok[n]} THEN '{n}' END" for n in NUMERIC_FIELDS)
    return f"""
WITH r AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
f AS (SELECT request_id, received_at, loan_id, {picks} FROM r)
SELECT request_id, received_at, loan_id, {nums}, {texts},
       {" AND ".join(ok.values())} AS valid,
       list_filter([{bad}], lambda x: x IS NOT NULL) AS bad_fields
FROM f
"""


# Reference SQL (DuckDB) for typed scoring requests: first occurrence of each field,
# numbers checked against the ASCII number pattern, codes trimmed and upper-cased.
PARSE_SCORE_REQUESTS_SQL = _parse_requests_sql()


def _ingest_loans_sql() -> str:
    cols = []
    for f in LOAN_BOOK.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}")
        elif f.name in ("product", "channel", "home_status"):
            cols.append(f"NULLIF(upper(trim({f.name})), '') AS {f.name}")
        elif f.name == "employer":
            cols.append(f"NULLIF(trim(regexp_replace({f.name}, '\\s+', ' ', 'g')), '') AS {f.name}")
        else:
            cols.append(f.name)
    return f"""
WITH c AS (SELECT {", ".join(cols)} FROM loan_book)
SELECT *, CAST(date_trunc('month', applied_at AT TIME ZONE 'UTC') AS DATE) AS applied_month,
       CAST(CASE WHEN reported_dpd IS NULL THEN NULL WHEN reported_dpd >= 14 THEN 1
                 WHEN reported_dpd <= 0 THEN 0 ELSE -1 END AS INTEGER) AS label
FROM c
WHERE amount > 0 AND term_months > 0 AND interest_rate BETWEEN 0 AND 1
  AND (age IS NULL OR age BETWEEN 18 AND 100)
  AND (bureau_score BETWEEN 300 AND 850 OR bureau_score IN (-999.0, -998.0))
"""


# Reference SQL (DuckDB) for the curated loan table: cleaned values of the valid rows,
# the UTC application month and the outcome label.
INGEST_LOAN_BOOK_SQL = _ingest_loans_sql()
