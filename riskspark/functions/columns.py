"""Column expressions shared by the jobs: labels, cleaning and UTC calendar keys."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default outcome definition: worst days past due of 14 or more is bad, 0 or less good.
BAD_DPD = 14
GOOD_DPD = 0
INDETERMINATE = -1

# Development loans were applied for before this instant; later ones are out-of-time.
OOT_START = datetime(2021, 7, 1, tzinfo=timezone.utc)


def col_of(c: str | Column) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means unknown in the loan tables; Spark treats NaN as a value (and
    ``NaN >= 14`` is true), so floats are mapped to NULL before any test."""
    return F.nanvl(col_of(c), F.lit(None).cast(T.DoubleType()))


def clean_double(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Double-typed copy with NaN as NULL; other numeric types are cast first."""
    col = col_of(c)
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        return nan_to_null(col.cast(T.DoubleType()))
    return col.cast(T.DoubleType())


def clean_code(c: str | Column) -> Column:
    """Trimmed, upper-cased text; blank becomes NULL (staff-keyed codes)."""
    v = F.upper(F.trim(col_of(c)))
    return F.when(v == "", F.lit(None).cast(T.StringType())).otherwise(v)


def clean_free_text(c: str | Column) -> Column:
    """Trimmed text with inner white-space runs collapsed; case and Unicode kept.

    Runs of any white space (tabs and line breaks too) become one space first, so
    the trim also removes them at the ends."""
    v = F.trim(F.regexp_replace(col_of(c), r"\s+", " "))
    return F.when(v == "", F.lit(None).cast(T.StringType())).otherwise(v)


def label_from_dpd(c: str | Column, bad: float = BAD_DPD, good: float = GOOD_DPD,
                   default: int = INDETERMINATE) -> Column:
    """Bad (1) at ``dpd >= bad``, good (0) at ``dpd <= good``, else ``default``;
    NULL and NaN stay NULL. Tests run in that order."""
    x = col_of(c)
    return (F.when(x.isNull() | F.isnan(x.cast(T.DoubleType())), F.lit(None))
            .when(x >= bad, F.lit(1))
            .when(x <= good, F.lit(0))
            .otherwise(F.lit(default))).cast(T.IntegerType())


def _session_tz() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"


def utc_wallclock(c: str | Column) -> Column:
    """The instant as a UTC wall-clock ``TIMESTAMP_NTZ``, whatever the session zone."""
    return F.convert_timezone(F.lit(_session_tz()), F.lit("UTC"), col_of(c).cast(T.TimestampNTZType()))


def utc_month(c: str | Column) -> Column:
    """``YYYY-MM`` of the instant in UTC (NULL stays NULL)."""
    return F.date_format(utc_wallclock(c), "yyyy-MM")


def utc_month_start(c: str | Column) -> Column:
    """First day of the instant's UTC month as a DATE."""
    return F.trunc(F.to_date(utc_wallclock(c)), "month")


def date_month(c: str | Column) -> Column:
    """``YYYY-MM`` of a DATE column."""
    return F.date_format(col_of(c), "yyyy-MM")


def before(c: str | Column, instant: datetime = OOT_START) -> Column:
    return col_of(c) < F.lit(instant)


def in_cohort(df: DataFrame, name: str, c: str = "applied_at", start: datetime = OOT_START) -> DataFrame:
    """Rows of the ``dev`` or ``oot`` cohort, by a plain date comparison that reaches the file scan."""
    return df.filter(F.col(c) < F.lit(start) if name == "dev" else F.col(c) >= F.lit(start))


def cohort(c: str | Column = "applied_at", start: datetime = OOT_START) -> Column:
    """``dev`` before the out-of-time start, ``oot`` from it on, NULL without a date."""
    x = col_of(c)
    return F.when(x.isNull(), F.lit(None).cast(T.StringType())).when(x < F.lit(start), "dev").otherwise("oot")
