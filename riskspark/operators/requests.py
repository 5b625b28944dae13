"""Typing the raw text inputs of online scoring requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.columns import clean_code

NUMERIC_FIELDS = ["bureau_score", "amount", "age", "debt_to_income", "inquiries_6m"]
TEXT_FIELDS = ["home_status"]
# A decimal or exponent number in ASCII digits (other scripts' digits are rejected).
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def field_value(name: str, fields: str = "fields") -> Column:
    """Raw text of the first field called ``name`` (NULL if absent)."""
    hits = F.filter(F.col(fields), lambda f: f["name"] == F.lit(name))
    return F.try_element_at(hits, F.lit(1))["value"]


def parse_requests(requests: DataFrame, numeric: list[str] = NUMERIC_FIELDS,
                   text: list[str] = TEXT_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per request: numeric fields as doubles, codes cleaned, plus
    ``valid`` and ``bad_fields`` (the numeric fields that are not numbers). Columns named
    in ``keep`` come back unchanged."""
    raw = requests.select("request_id", "received_at", "loan_id", *keep,
                          *[F.trim(field_value(n)).alias(f"_{n}") for n in numeric],
                          *[field_value(n).alias(f"_{n}") for n in text])
    nums, bad = [], []
    for n in numeric:
        v = F.col(f"_{n}")
        blank = v.isNull() | (v == "")
        ok = blank | v.rlike(NUMBER_RE)
        nums.append(F.when(~blank & ok, v.try_cast(T.DoubleType())).alias(n))
        bad.append(F.when(~ok, F.lit(n)))
    bad_arr = F.filter(F.array(*bad), lambda x: x.isNotNull())
    return raw.select(
        "request_id", "received_at", "loan_id", *keep, *nums,
        *[clean_code(F.col(f"_{n}")).alias(n) for n in text],
        (F.size(bad_arr) == 0).alias("valid"), bad_arr.alias("bad_fields"))
