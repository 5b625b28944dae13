"""Data-quality profiles: missing rates, mode rates, bad rates and quantiles.

Each profile is one scan: per-feature statistics are computed side by side in a
single wide aggregate (map-side partial aggregation, a few hundred bytes per task
through the shuffle) and turned into one row per feature afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.columns import col_of, utc_wallclock


def _is_missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = col_of(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_rate(df: DataFrame, features: list[str], threshold: float = 0.95,
                 by: list[str] | None = None) -> DataFrame:
    """``[by..], feature, missing_cnt, total, missing_rate, dropped``.

    Missing is NULL or NaN; sentinels, zeros and blank text are values.
    ``dropped`` is ``missing_rate >= threshold`` (equality drops).
    """
    by = by or []
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(_is_missing(df, f)).alias(f"_m{i}") for i, f in enumerate(features)]
    wide = df.groupBy(*[col_of(b) for b in by]).agg(*aggs) if by else df.agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_m{i}").alias("missing_cnt"))
                                for i, f in enumerate(features)]))
    long = wide.select(*by, F.col("_total").alias("total"), pairs.alias("_p")).select(
        *by, "_p.feature", "_p.missing_cnt", "total")
    rate = F.try_divide(F.col("missing_cnt"), F.col("total"))
    return long.select(*by, "feature", "missing_cnt", "total", rate.alias("missing_rate"),
                       (rate >= threshold).alias("dropped"))


def _text_of(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = col_of(name)
    if isinstance(dtype, T.TimestampType):
        # ISO text of the UTC instant
        return F.date_format(utc_wallclock(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast(T.StringType())


def mode_rate(df: DataFrame, features: list[str], threshold: float = 0.95) -> DataFrame:
    """``feature, mode_value, mode_cnt, mode_rate, dropped``.

    The mode is the commonest non-null, non-NaN value; ties take the smallest value
    (numeric order for numbers, code-point order for text). The rate divides by all
    rows, nulls included. Values are counted with a partial aggregate, so a value
    held by a third of all rows is collapsed inside each task before the shuffle.
    """
    entries = []
    for f in features:
        dtype = df.schema[f].dataType
        c = col_of(f)
        none_d, none_l, none_s = (F.lit(None).cast(T.DoubleType()), F.lit(None).cast(T.LongType()),
                                  F.lit(None).cast(T.StringType()))
        integral = isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
        floating = isinstance(dtype, T.NumericType) and not integral
        timestamp = isinstance(dtype, T.TimestampType)
        text = not (integral or floating or timestamp)
        # values are grouped in their own type; only each feature's winner is printed
        entries.append(F.struct(
            F.lit(f).alias("feature"), _is_missing(df, f).alias("missing"),
            (c.cast(T.DoubleType()) if floating else none_d).alias("num"),
            (c.cast(T.LongType()) if integral else F.unix_micros(c) if timestamp else none_l).alias("lng"),
            (_text_of(df, f) if text else none_s).alias("txt")))
    long = df.select(F.explode(F.array(*entries)).alias("_e"))
    counts = long.groupBy("_e.feature", "_e.missing", "_e.num", "_e.lng", "_e.txt").agg(
        F.count(F.lit(1)).alias("cnt"))
    # every row gives one entry per feature, so the per-feature sum is the row count;
    # the smallest (-count, value) among present values is the mode
    best = counts.groupBy("feature").agg(
        F.sum("cnt").alias("rows"),
        F.min(F.when(~F.col("missing"), F.struct((-F.col("cnt")).alias("neg"), F.col("num"), F.col("lng"),
                                                  F.col("txt")))).alias("m"))
    timestamps = [f for f in features if isinstance(df.schema[f].dataType, T.TimestampType)]
    ts_text = F.date_format(utc_wallclock(F.timestamp_micros(F.col("m.lng"))), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    lng_text = F.col("m.lng").cast(T.StringType())
    if timestamps:
        lng_text = F.when(F.col("feature").isin(*timestamps), ts_text).otherwise(lng_text)
    value = F.coalesce(F.col("m.txt"), lng_text, F.col("m.num").cast(T.StringType()))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(best, "feature", "left")
    cnt = F.coalesce(-F.col("m.neg"), F.lit(0)).cast(T.LongType())
    rate = F.coalesce(F.try_divide(cnt, F.col("rows")), F.lit(0.0))
    return out.select("feature", F.when(cnt > 0, value).alias("mode_value"), cnt.alias("mode_cnt"),
                      rate.alias("mode_rate"), (rate >= threshold).alias("dropped"))


def bad_rate(df: DataFrame, label: str, by: list[str | Column]) -> DataFrame:
    """``[by..], cnt, bad, bad_rate`` over the given rows."""
    y = col_of(label)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(y == 1).alias("bad"),
    ).withColumn("bad_rate", F.try_divide(F.col("bad"), F.col("cnt")))


def approx_quantiles(df: DataFrame, columns: dict[str, Column], probs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """``feature, q, value, n`` from one pass of ``percentile_approx`` per feature.

    ``columns`` maps a feature name to the expression of its kept values (NULL for
    values to leave out). The rank error is at most ``n / accuracy``.
    """
    aggs = []
    for i, (name, c) in enumerate(columns.items()):
        aggs.append(F.percentile_approx(c, probs, accuracy).alias(f"_q{i}"))
        aggs.append(F.count(c).alias(f"_n{i}"))
    wide = df.agg(*aggs)
    items = F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(f"_q{i}").alias("qs"), F.col(f"_n{i}").alias("n"))
        for i, name in enumerate(columns)]))
    long = wide.select(items.alias("_f")).select("_f.feature", "_f.qs", "_f.n")
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    pairs = F.transform(F.col("qs"), lambda v, i: F.struct(F.element_at(probs_arr, i + 1).alias("q"),
                                                           v.cast(T.DoubleType()).alias("value")))
    return long.select("feature", "n", F.explode(pairs).alias("_p")).select(
        "feature", "_p.q", "_p.value", F.col("n").cast(T.LongType()).alias("n"))
