"""Modelling tables delivered as CSV text.

The text must follow RFC 4180: commas, a header line, and quotes (doubled inside) around values
that hold a comma, quote or line break. An empty field is null, a quoted empty one is empty text.
Blanks and backslashes are ordinary characters. Files are encoded in UTF-8.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.sources.tables import SchemaMismatch

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8", "timestampFormat": TIME_FORMAT,
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_table(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """The declared columns of the CSV files at ``path``, in declared order and type.

    Columns are found by the header's names, so their order doesn't matter and others are left out. The call fails if
    a declared column is missing or a name appears twice. Reading fails at a value that doesn't fit its type, a line
    with too many or too few fields, or a file whose header differs from the others'. A file with quoted line breaks can't
    be split, so large deliveries should come in many files.
    """
    empty = uuid.uuid4().hex  # stands for quoted empty text, which Spark would otherwise turn into a null
    reader = spark.read.options(**FORMAT, multiLine="true", mode="FAILFAST", enforceSchema="false", maxCharsPerColumn="-1",
                                unescapedQuoteHandling="RAISE_ERROR", emptyValue=empty)
    # the first line as data: with a header Spark would rename repeated columns
    first = spark.read.options(**{**FORMAT, "header": "false"}, multiLine="true").csv(path).first()
    header = list(first or [])
    problems = [f"missing column {f.name}" for f in declared.fields if f.name not in header]
    problems += [f"repeated column {name}" for name in sorted({str(h) for h in header if header.count(h) > 1})]
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    types = {f.name: f.dataType for f in declared.fields}
    found = T.StructType([T.StructField(name or f"_column{i}", types.get(name, T.StringType()), True) for i, name in enumerate(header)])
    value = lambda f: F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else F.col(f.name)
    return reader.schema(found).csv(path).select(*map(value, declared.fields))
