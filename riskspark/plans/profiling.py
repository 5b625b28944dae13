"""Labelling, sample building and data-quality profiles of the loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.columns import clean_double, label_from_dpd, utc_month
from riskspark.operators import profiling as P
from riskspark.plans.sample import SENTINELS, loan_book, loans
from riskspark.sources.csvtext import read_csv_table
from riskspark.sources.tables import LOAN_BOOK, SchemaMismatch, read_table
from riskspark.operators.joins import small_side


def dpd_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's bad (1), good (0) or indeterminate (-1) label from its reported DPD."""
    lb = loan_book(spark, data_dir)
    return lb.select("loan_id", "reported_dpd", label_from_dpd("reported_dpd").alias("label"))


MODEL_COLUMNS = [
    "loan_id", "cohort", "label", "applied_at", "branch_id", "product", "channel", "amount", "term_months",
    "interest_rate", "age", "annual_income", "bureau_score", "revolving_balance", "employment_years",
    "home_status", "region_code", "inquiries_6m", "debt_to_income", "prior_defaults", "legacy_score",
]


def modelling_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled (0/1) loans with a known date, split into ``dev`` and ``oot`` cohorts."""
    df = loans(spark, data_dir)
    return df.filter(F.col("label").isin(0, 1) & F.col("applied_at").isNotNull()).select(*MODEL_COLUMNS)


SAMPLE_NUMERIC = ["amount", "term_months", "interest_rate", "age", "annual_income", "bureau_score",
                  "revolving_balance", "employment_years", "inquiries_6m", "debt_to_income", "prior_defaults",
                  "legacy_score"]
SAMPLE_TEXT = ["product", "channel", "home_status", "region_code"]


def load_sample_from(df: DataFrame, label_source: str, numeric: list[str], text: list[str],
                     id_col: str = "loan_id") -> DataFrame:
    """Label plus declared features: numeric ones as doubles (NaN as NULL), text as is.

    The declaration is checked against ``df.schema`` before any row is read; an
    absent feature or one of the wrong kind fails the job.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name in numeric:
        if name not in types:
            problems.append(f"missing feature {name}")
        elif not isinstance(types[name], T.NumericType):
            problems.append(f"{name} is {types[name].simpleString()}, declared numeric")
    for name in text:
        if name not in types:
            problems.append(f"missing feature {name}")
        elif not isinstance(types[name], T.StringType):
            problems.append(f"{name} is {types[name].simpleString()}, declared text")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(
        F.col(id_col), label_from_dpd(label_source).alias("label"),
        *[clean_double(n, types[n]).alias(n) for n in numeric],
        *[F.col(n) for n in text],
    )


def load_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan book as a label plus the declared, typed modelling features."""
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/loan_book.parquet")
    return load_sample_from(raw, "reported_dpd", SAMPLE_NUMERIC, SAMPLE_TEXT)


CSV_COLUMNS = ["loan_id", "applied_at", "reported_dpd", *SAMPLE_NUMERIC, *SAMPLE_TEXT, "employer"]


def load_csv_sample(spark: SparkSession, path: str) -> DataFrame:
    """The modelling sample from the CSV files at ``path``: label, application time and the declared features.

    Numbers become doubles (NaN as NULL), text and times come back unchanged.
    """
    raw = read_csv_table(spark, path, T.StructType([LOAN_BOOK[c] for c in CSV_COLUMNS]))
    numbers = [clean_double(c, LOAN_BOOK[c].dataType).alias(c) for c in SAMPLE_NUMERIC]
    return raw.select("loan_id", label_from_dpd("reported_dpd").alias("label"), "applied_at", *numbers, *SAMPLE_TEXT, "employer")


def _labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans(spark, data_dir).filter(F.col("label").isin(0, 1))


def bad_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, bads and bad rate per UTC application month (labelled loans)."""
    df = _labelled_rows(spark, data_dir).withColumn("month", utc_month("applied_at"))
    return P.bad_rate(df, "label", ["month"]).select("month", "cnt", "bad", "bad_rate")


def bad_rate_by_branch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rate per branch region, branch and month.

    Loans are aggregated per (branch, month) first; the branch directory is then
    attached to the small aggregate, so the hot branch never meets a join.
    """
    df = _labelled_rows(spark, data_dir).filter(F.col("applied_at").isNotNull()) \
        .withColumn("month", utc_month("applied_at"))
    agg = P.bad_rate(df, "label", ["branch_id", "month"])
    br = read_table(spark, data_dir, "branches").select("branch_id", "region")
    return agg.join(small_side(br, 100_000), "branch_id", "left").select(
        "region", "branch_id", "month", "cnt", "bad", "bad_rate")


def bad_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, bads, goods and bad rate per cohort and product, plus an ``ALL`` row per cohort."""
    df = _labelled_rows(spark, data_dir).filter(F.col("applied_at").isNotNull())
    agg = df.rollup("cohort", "product").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if(F.col("label") == 1).alias("bad"),
        F.count_if(F.col("label") == 0).alias("good"), F.grouping("cohort").alias("_gc"),
        F.grouping("product").alias("_gp"))
    agg = agg.filter(F.col("_gc") == 0)
    product = F.when(F.col("_gp") == 1, F.lit("ALL")).otherwise(F.col("product"))
    return agg.select("cohort", product.alias("product"), "cnt", "bad", "good",
                      F.try_divide(F.col("bad"), F.col("cnt")).alias("bad_rate"))


PROFILE_EXCLUDE = {"loan_id", "reported_dpd"}


def _profile_features(df: DataFrame, extra_exclude: set[str] = frozenset()) -> list[str]:
    return [c for c in df.columns if c not in PROFILE_EXCLUDE and c not in extra_exclude]


def missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NULL/NaN per loan-book column; features at 95% or more are dropped."""
    lb = loan_book(spark, data_dir)
    return P.missing_rate(lb, _profile_features(lb))


def missing_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per column and UTC application month, to spot feed breaks."""
    lb = loan_book(spark, data_dir)
    feats = _profile_features(lb, {"applied_at"})
    df = lb.withColumn("month", utc_month("applied_at"))
    return P.missing_rate(df, feats, by=["month"]).select("feature", "month", "missing_cnt", "total",
                                                          "missing_rate")


def mode_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the commonest value per loan-book column; near-constant ones are dropped."""
    lb = loan_book(spark, data_dir)
    return P.mode_rate(lb, _profile_features(lb))


QUANTILE_FEATURES = ["amount", "interest_rate", "age", "annual_income", "bureau_score", "revolving_balance",
                     "employment_years", "inquiries_6m", "debt_to_income"]


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the numeric features over all loans (sentinels left out)."""
    lb = loan_book(spark, data_dir)
    cols = {}
    for f in QUANTILE_FEATURES:
        v = clean_double(f, lb.schema[f].dataType)
        if f == "bureau_score":
            v = F.when(~v.isin(*SENTINELS), v)
        cols[f] = v
    return P.approx_quantiles(lb, cols, [round(0.1 * k, 1) for k in range(1, 10)])


# Reference SQL (DuckDB, tables registered as views under their names) for the
# jobs above; tests compare each job with it.
_LABEL_SQL = ("CASE WHEN reported_dpd IS NULL THEN NULL WHEN reported_dpd >= 14 THEN 1 "
              "WHEN reported_dpd <= 0 THEN 0 ELSE -1 END")
_MONTH_SQL = "strftime(applied_at AT TIME ZONE 'UTC', '%Y-%m')"

DPD_LABELS_SQL = f"SELECT loan_id, reported_dpd, CAST({_LABEL_SQL} AS INTEGER) AS label FROM loan_book"

BAD_RATE_BY_MONTH_SQL = f"""
WITH l AS (SELECT {_MONTH_SQL} AS month, {_LABEL_SQL} AS label FROM loan_book)
SELECT month, count(*) AS cnt, CAST(sum(label) AS BIGINT) AS bad, sum(label) / count(*) AS bad_rate
FROM l WHERE label IN (0, 1) GROUP BY month
"""

BAD_RATE_BY_BRANCH_MONTH_SQL = f"""
WITH l AS (SELECT branch_id, {_MONTH_SQL} AS month, {_LABEL_SQL} AS label FROM loan_book
           WHERE applied_at IS NOT NULL)
SELECT b.region, l.branch_id, l.month, count(*) AS cnt, CAST(sum(l.label) AS BIGINT) AS bad,
       sum(l.label) / count(*) AS bad_rate
FROM l LEFT JOIN branches b ON l.branch_id = b.branch_id
WHERE l.label IN (0, 1) GROUP BY b.region, l.branch_id, l.month
"""

BAD_RATE_BY_COHORT_SQL = f"""
WITH l AS (
  SELECT CASE WHEN applied_at < TIMESTAMPTZ '2021-07-01 00:00:00+00' THEN 'dev' ELSE 'oot' END AS cohort,
         NULLIF(upper(trim(product)), '') AS product, {_LABEL_SQL} AS label
  FROM loan_book WHERE applied_at IS NOT NULL),
k AS (SELECT * FROM l WHERE label IN (0, 1))
SELECT cohort, product, count(*) AS cnt, CAST(sum(label) AS BIGINT) AS bad,
       CAST(count(*) - sum(label) AS BIGINT) AS good, sum(label) / count(*) AS bad_rate
FROM k GROUP BY cohort, product
UNION ALL
SELECT cohort, 'ALL', count(*), CAST(sum(label) AS BIGINT), CAST(count(*) - sum(label) AS BIGINT),
       sum(label) / count(*)
FROM k GROUP BY cohort
"""


def _missing_sql() -> str:
    from riskspark.sources.tables import LOAN_BOOK
    parts = []
    for f in LOAN_BOOK.fields:
        if f.name in PROFILE_EXCLUDE:
            continue
        cond = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if isinstance(f.dataType, T.DoubleType) else "")
        parts.append(f"SELECT '{f.name}' AS feature, count(*) FILTER (WHERE {cond}) AS missing_cnt, "
                     f"count(*) AS total FROM loan_book")
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH m AS (\n{body}\n)\nSELECT feature, missing_cnt, total, missing_cnt / total AS missing_rate, "
            f"missing_cnt / total >= 0.95 AS dropped FROM m")


MISSING_RATE_SQL = _missing_sql()


def _missing_by_month_sql() -> str:
    from riskspark.sources.tables import LOAN_BOOK
    parts = []
    for f in LOAN_BOOK.fields:
        if f.name in PROFILE_EXCLUDE or f.name == "applied_at":
            continue
        cond = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if isinstance(f.dataType, T.DoubleType) else "")
        parts.append(f"SELECT '{f.name}' AS feature, {_MONTH_SQL} AS month, "
                     f"count(*) FILTER (WHERE {cond}) AS missing_cnt, count(*) AS total FROM loan_book GROUP BY 2")
    body = "\nUNION ALL\n".join(parts)
    return f"WITH m AS (\n{body}\n)\nSELECT feature, month, missing_cnt, total, missing_cnt / total AS missing_rate FROM m"


MISSING_RATE_BY_MONTH_SQL = _missing_by_month_sql()


def _modelling_sample_sql() -> str:
    from riskspark.sources.tables import LOAN_BOOK
    cols = []
    for f in LOAN_BOOK.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}")
        elif f.name in ("product", "channel", "home_status"):
            cols.append(f"NULLIF(upper(trim({f.name})), '') AS {f.name}")
        else:
            cols.append(f.name)
    return f"""
SELECT {", ".join(cols)},
       CASE WHEN applied_at < TIMESTAMPTZ '2021-07-01 00:00:00+00' THEN 'dev' ELSE 'oot' END AS cohort,
       CAST({_LABEL_SQL} AS INTEGER) AS label
FROM loan_book
WHERE applied_at IS NOT NULL AND (reported_dpd >= 14 OR reported_dpd <= 0)
"""


# Reference SQL (DuckDB) for the labelled modelling sample: NaN as NULL, codes trimmed
# and upper-cased (blank as NULL), cohort by the out-of-time cut-off.
MODELLING_SAMPLE_SQL = _modelling_sample_sql()
