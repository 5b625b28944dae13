"""Declared schemas of the loan tables and a validating reader.

Every job reads its inputs through :func:`read_table`, which checks the file's
schema (taken from the Parquet footers, before any row is read) against the
declaration and fails on a missing column or a different type. Only the declared
columns are selected, so Catalyst prunes the scan to what each job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE = T.TimestampType(), T.DateType()

LOAN_BOOK = _schema(
    ("loan_id", _L), ("applicant_id", _L), ("branch_id", _I), ("product", _S), ("channel", _S),
    ("applied_at", _TS), ("amount", _D), ("term_months", _I), ("interest_rate", _D), ("age", _I),
    ("annual_income", _D), ("bureau_score", _D), ("revolving_balance", _D), ("employment_years", _D),
    ("home_status", _S), ("region_code", _S), ("inquiries_6m", _I), ("debt_to_income", _D),
    ("prior_defaults", _I), ("legacy_score", _D), ("employer", _S), ("reported_dpd", _I),
)

REPAYMENTS = _schema(
    ("loan_id", _L), ("branch_id", _I), ("installment_no", _I), ("due_date", _DATE), ("paid_at", _TS),
    ("amount_due", _D), ("amount_paid", _D), ("days_past_due", _I), ("status", _S),
    ("recorded_at", _TS), ("load_batch", _I),
)

SCORE_REQUESTS = _schema(
    ("request_id", _L), ("received_at", _TS), ("loan_id", _L), ("channel", _S),
    ("fields", T.ArrayType(T.StructType([T.StructField("name", _S, True), T.StructField("value", _S, True)]), True)),
)

SCORE_CARD = _schema(("variable_no", _S), ("variable", _S), ("bin", _S), ("score", _L))

CARD_COEFS = _schema(("variable", _S), ("coef", _D))

BIN_BREAKS = _schema(
    ("variable", _S), ("breaks", T.ArrayType(_D, True)), ("special_values", T.ArrayType(_D, True)),
    ("groups", T.ArrayType(_S, True)),
)

BRANCHES = _schema(
    ("branch_id", _I), ("branch_name", _S), ("region", _S), ("opened_on", _DATE), ("closed_on", _DATE),
)

SCHEMAS: dict[str, T.StructType] = {
    "loan_book": LOAN_BOOK,
    "repayments": REPAYMENTS,
    "score_requests": SCORE_REQUESTS,
    "score_card": SCORE_CARD,
    "card_coefs": CARD_COEFS,
    "bin_breaks": BIN_BREAKS,
    "branches": BRANCHES,
}


def _same_type(found: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    if isinstance(wanted, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(found.elementType, wanted.elementType)
    if isinstance(wanted, T.StructType) and isinstance(found, T.StructType):
        got = {f.name: f.dataType for f in found.fields}
        return all(f.name in got and _same_type(got[f.name], f.dataType) for f in wanted.fields)
    return found == wanted


def check_schema(found: T.StructType, wanted: T.StructType, table: str = "table") -> None:
    """Raise :class:`SchemaMismatch` unless every wanted column exists with its type."""
    got = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in wanted.fields:
        if field.name not in got:
            problems.append(f"missing column {field.name}")
        elif not _same_type(got[field.name], field.dataType):
            problems.append(f"{field.name} is {got[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_VALIDATED: dict[tuple, T.StructType] = {}


def _file_schema(spark: SparkSession, path: str, wanted: T.StructType, name: str) -> T.StructType:
    """The table's footer schema, checked once per path and modification time."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    key = (path, fs.getFileStatus(p).getModificationTime(), wanted.json())
    if key not in _VALIDATED:
        found = spark.read.parquet(path).schema
        check_schema(found, wanted, name)
        _VALIDATED[key] = found
    return _VALIDATED[key]


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, validated against its declared schema.

    The check runs on the footer schema only, so a mistyped table fails before any
    task reads rows; later reads of the same files reuse the checked schema instead
    of inferring it again. Timestamps without a zone are accepted and cast to instants.
    """
    wanted = schema if schema is not None else SCHEMAS[name]
    path = table_path(data_dir, name)
    found = _file_schema(spark, path, wanted, name)
    df = spark.read.schema(found).parquet(path)
    cols = []
    got = {f.name: f.dataType for f in df.schema.fields}
    for field in wanted.fields:
        col = df[f"`{field.name}`"]
        if isinstance(field.dataType, T.TimestampType) and isinstance(got[field.name], T.TimestampNTZType):
            col = col.cast(T.TimestampType())
        cols.append(col.alias(field.name))
    return df.select(*cols)
