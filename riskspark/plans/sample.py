"""The loan samples every modelling job starts from.

``loans`` is the cleaned loan book with its outcome label and cohort. The
development sample is labelled loans applied for before the out-of-time start;
the out-of-time sample is labelled loans from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.bins import BinSpec, specs_from_table
from riskspark.functions import sqltext as Q
from riskspark.functions.columns import BAD_DPD, GOOD_DPD, INDETERMINATE, cohort, in_cohort
from riskspark.sources.tables import LOAN_BOOK, read_table

NUMERIC_FEATURES = [
    "amount", "term_months", "interest_rate", "age", "annual_income", "bureau_score",
    "revolving_balance", "employment_years", "inquiries_6m", "debt_to_income", "prior_defaults",
    "legacy_score",
]
CODE_FEATURES = ["product", "channel", "home_status"]
SENTINELS = (-999.0, -998.0)  # bureau file absent, bureau timeout

# The deployed card's features, in the order the card lists them.
CARD_FEATURES = ["bureau_score", "amount", "age", "home_status", "debt_to_income", "inquiries_6m"]


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_book")


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan book with ``label`` and ``cohort``; doubles with NaN as NULL, codes
    trimmed and upper-cased (blank as NULL). Sentinels are kept as values.

    The projection is written as SQL text so it is parsed in one call.
    """
    lb = loan_book(spark, data_dir)
    types = {f.name: f.dataType for f in LOAN_BOOK.fields}
    exprs = []
    for name in lb.columns:
        if isinstance(types[name], T.DoubleType):
            exprs.append(f"{Q.clean_double(name)} AS {Q.ident(name)}")
        elif name in CODE_FEATURES:
            exprs.append(f"{Q.clean_code(name)} AS {Q.ident(name)}")
        else:
            exprs.append(Q.ident(name))
    dpd = Q.ident("reported_dpd")
    exprs.append(f"CAST(CASE WHEN {dpd} IS NULL THEN NULL WHEN {dpd} >= {BAD_DPD} THEN 1 "
                 f"WHEN {dpd} <= {GOOD_DPD} THEN 0 ELSE {INDETERMINATE} END AS INT) AS label")
    return lb.selectExpr(*exprs).withColumn("cohort", cohort("applied_at"))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans labelled 0 or 1 with a known application date."""
    return loans(spark, data_dir).filter(F.col("label").isin(0, 1) & F.col("applied_at").isNotNull())


def dev_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_cohort(labelled(spark, data_dir), "dev")


def oot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_cohort(labelled(spark, data_dir), "oot")


def agreed_specs(spark: SparkSession, data_dir: str) -> list[BinSpec]:
    """The agreed bins of every feature, from the ``bin_breaks`` table."""
    return specs_from_table(read_table(spark, data_dir, "bin_breaks"))


def specs_named(specs: list[BinSpec], names: list[str]) -> list[BinSpec]:
    by_name = {s.variable: s for s in specs}
    missing = [n for n in names if n not in by_name]
    if missing:
        raise ValueError(f"no agreed bins for {missing}")
    return [by_name[n] for n in names]
