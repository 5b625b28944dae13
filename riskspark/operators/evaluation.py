"""Discrimination and calibration statistics: exact and approximate AUC and KS,
cumulative ROC/KS curves, gains tables and cut-off tables.

Exact statistics need running sums in score order. ``Window.orderBy(score)`` alone
would put every distinct score of a group into one task, so running sums use two
levels: scores are assigned to range buckets (edges from approximate quantiles of
the distinct scores, which affect only balance, never results), the running sum
runs within each ``(group, bucket)``, and per-bucket offsets - a table of
groups x buckets rows - are added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.bins import collect_small
from riskspark.functions.columns import col_of

GAINS_EPS = 0.001  # smoothing of the per-band IV in gains tables


def score_counts(df: DataFrame, score: str | Column, label: str, by: list[str] | None = None) -> DataFrame:
    """``[by..], score, bad, good`` per distinct score (labels 0/1; NULL scores left out)."""
    by = by or []
    y = col_of(label)
    s = col_of(score)
    rows = df.filter(s.isNotNull() & y.isin(0, 1))
    return rows.groupBy(*[col_of(b) for b in by], s.alias("score")).agg(
        F.count_if(y == 1).alias("bad"), F.count_if(y == 0).alias("good"))


ROWS_PER_BUCKET = 2_000_000  # distinct scores per running-sum task, at most (about)
MAX_BUCKETS = 256


def _bucket_edges(counts: DataFrame, buckets: int | None) -> list[float]:
    """Range-bucket edges over the distinct scores. With ``buckets=None`` the count
    grows with the number of distinct scores (64 up to 256), from one pass that
    returns both the count and fine quantiles."""
    if buckets is not None and buckets <= 1:
        return []
    fine = buckets or MAX_BUCKETS
    probs = [i / fine for i in range(1, fine)]
    row = counts.agg(F.percentile_approx(F.col("score").cast(T.DoubleType()), probs, 2 * fine).alias("e"),
                     F.count(F.lit(1)).alias("n")).collect()[0]
    edges = [float(x) for x in (row["e"] or []) if x is not None]
    if buckets is None and edges:
        want = min(MAX_BUCKETS, max(64, -(-int(row["n"]) // ROWS_PER_BUCKET)))
        step = max(1, MAX_BUCKETS // want)
        edges = edges[step - 1::step]
    return sorted(set(edges))


def bucket_index(df: DataFrame, col: str, edges: list[float], out: str) -> DataFrame:
    """Add ``out``: the index of the left-closed range of ``col`` among sorted ``edges``
    (a value on an edge goes up). A JVM binary search per row, so thousands of edges
    cost a dozen comparisons."""
    from pyspark.ml.feature import Bucketizer
    import math as _m

    inner = sorted(set(float(e) for e in edges if _m.isfinite(e)))
    if not inner:
        return df.withColumn(out, F.lit(0))
    splits = [-_m.inf, *inner, _m.inf]
    tmp = f"{out}_v"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    res = b.transform(df.withColumn(tmp, F.col(col).cast(T.DoubleType())))
    return res.withColumn(out, F.col(out).cast(T.IntegerType())).drop(tmp)


def cumulative(counts: DataFrame, by: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Add running totals in ascending score order within each group.

    Adds ``cum_bad, cum_good`` (scores <= this one), and the group totals
    ``total_bad, total_good``. Exact whatever the bucket edges.
    """
    by = by or []
    edges = _bucket_edges(counts, buckets)
    c = bucket_index(counts, "score", edges, "_bucket")
    w_in = Window.partitionBy(*by, "_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("_cb", F.sum("bad").over(w_in)).withColumn("_cg", F.sum("good").over(w_in))
    tot = c.groupBy(*by, "_bucket").agg(F.sum("bad").alias("_tb"), F.sum("good").alias("_tg"))
    w_off = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_grp = Window.partitionBy(*by)
    off = tot.select(
        *by, "_bucket",
        F.coalesce(F.sum("_tb").over(w_off), F.lit(0)).alias("_ob"),
        F.coalesce(F.sum("_tg").over(w_off), F.lit(0)).alias("_og"),
        F.sum("_tb").over(w_grp).alias("total_bad"),
        F.sum("_tg").over(w_grp).alias("total_good"),
    )
    # groups x buckets rows: AQE sees its real size after the shuffle and broadcasts it
    j = c.join(off, [*by, "_bucket"])
    return j.select(*by, "score", "bad", "good",
                    (F.col("_ob") + F.col("_cb")).alias("cum_bad"),
                    (F.col("_og") + F.col("_cg")).alias("cum_good"),
                    "total_bad", "total_good")


def auc_ks_from_cumulative(cum: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``[by..], cnt, bad, auc, ks`` where higher scores are safer.

    AUC is the chance that a random bad scores below a random good, ties counting
    half; KS is the largest gap between cumulative bad and good shares. Both are NULL
    for a group with one class.
    """
    by = by or []
    tb, tg = F.col("total_bad"), F.col("total_good")
    above = tg - F.col("cum_good") + F.col("good") / 2.0
    gap = F.abs(F.try_divide(F.col("cum_bad"), tb) - F.try_divide(F.col("cum_good"), tg))
    one_class = (F.first("total_bad") == 0) | (F.first("total_good") == 0)
    agg = cum.groupBy(*by).agg(
        (F.first("total_bad") + F.first("total_good")).alias("cnt"),
        F.first("total_bad").alias("bad"),
        F.sum(F.col("bad") * above).alias("_num"),
        F.max(gap).alias("_ks"),
        one_class.alias("_one"),
    )
    # as doubles: with billions of each class the product exceeds a BIGINT
    denom = F.col("bad").cast("double") * (F.col("cnt") - F.col("bad"))
    return agg.select(
        *by, F.col("cnt").cast(T.LongType()).alias("cnt"), F.col("bad").cast(T.LongType()).alias("bad"),
        F.when(F.col("_one"), F.lit(None)).otherwise(F.try_divide(F.col("_num"), denom)).alias("auc"),
        F.when(F.col("_one"), F.lit(None)).otherwise(F.col("_ks")).alias("ks"),
    )


def auc_ks(df: DataFrame, score: str | Column, label: str, by: list[str] | None = None,
           negate: bool = False, buckets: int | None = None) -> DataFrame:
    """Exact AUC and KS per group. With ``negate`` the score is a bad probability
    (higher is riskier) and is negated first."""
    s = -col_of(score) if negate else col_of(score)
    return auc_ks_from_cumulative(cumulative(score_counts(df, s, label, by), by, buckets), by)


def auc_ks_approx(df: DataFrame, score: str | Column, label: str, buckets: int = 4000,
                  accuracy: int = 100_000) -> DataFrame:
    """``cnt, bad, auc, ks`` from a quantile histogram of the score.

    One pass finds ``buckets`` approximate quantile edges, a second counts bads and
    goods per bucket; the few thousand bucket rows are then ordered in one task.
    Scores sharing a bucket count as ties, so the AUC error is at most half the
    largest bucket's share of pairs and the KS error at most one bucket's share.
    Counts are exact.
    """
    s = col_of(score).cast(T.DoubleType())
    y = col_of(label)
    rows = df.filter(s.isNotNull() & y.isin(0, 1)).select(s.alias("score"), y.alias("label"))
    probs = [i / buckets for i in range(1, buckets)]
    edges = rows.agg(F.percentile_approx("score", probs, accuracy).alias("e")).collect()[0]["e"] or []
    edges = sorted(set(float(e) for e in edges))
    # the bucket is a monotone function of the score, so ordering buckets orders scores
    hist = bucket_index(rows, "score", edges, "_b").groupBy(F.col("_b").alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("bad"), F.count_if(F.col("label") == 0).alias("good"))
    return auc_ks_from_cumulative(cumulative(hist, [], buckets=1), []).select("cnt", "bad", "auc", "ks")


def gains_from_bands(banded: DataFrame, band_order: str = "band_no", descending: bool = False) -> DataFrame:
    """Gains statistics over a small table ``band, band_no, good, bad``.

    Cumulative columns run from the lowest band, or from the highest with
    ``descending`` (for probabilities, where high means risky). The table has a
    handful of bands, so its windows run in one task.
    """
    w_all = Window.partitionBy(F.lit(1))
    order = F.desc(band_order) if descending else F.asc(band_order)
    w_cum = Window.partitionBy(F.lit(1)).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    tb = F.sum("bad").over(w_all)
    tg = F.sum("good").over(w_all)
    n = tb + tg
    g = banded.withColumn("group", F.col("good") + F.col("bad")) \
        .withColumn("_tb", tb).withColumn("_tg", tg).withColumn("_n", n) \
        .withColumn("_cb", F.sum("bad").over(w_cum)).withColumn("_cg", F.sum("good").over(w_cum))
    base = F.try_divide(F.col("_tb"), F.col("_n"))
    bad_ratio = F.try_divide(F.col("bad"), F.col("group"))
    cbr = F.try_divide(F.col("_cb"), F.col("_tb"))
    cgr = F.try_divide(F.col("_cg"), F.col("_tg"))
    db = F.try_divide(F.col("bad"), F.col("_tb"))
    dg = F.try_divide(F.col("good"), F.col("_tg"))
    iv = (db - dg) * F.log(F.try_divide(F.col("bad") + GAINS_EPS, F.col("_tb"))
                           / F.try_divide(F.col("good") + GAINS_EPS, F.col("_tg")))
    out = g.select(
        "band", band_order, "good", "bad", "group",
        F.try_divide(F.col("group"), F.col("_n")).alias("group_ratio"),
        bad_ratio.alias("bad_ratio"),
        cbr.alias("cum_bad_rate"), cgr.alias("cum_good_rate"),
        F.try_divide(bad_ratio, base).alias("lift"),
        F.try_divide(F.try_divide(F.col("_cb"), F.col("_cb") + F.col("_cg")), base).alias("cum_lift"),
        F.abs(cbr - cgr).alias("ks"),
        iv.alias("iv"),
    )
    return out


def with_gains_totals(gains: DataFrame) -> DataFrame:
    w_all = Window.partitionBy(F.lit(1))
    return gains.withColumn("max_ks", F.max("ks").over(w_all)).withColumn("total_iv", F.sum("iv").over(w_all))


def rank_edges(cum: DataFrame, fractions: list[int], denominator: int = 10) -> list[float]:
    """Distinct scores at ranks ``ceil(k n / denominator)`` of all rows, ascending.

    ``cum`` is a one-group cumulative table; ranks use integer arithmetic so 0.3 x 10
    is exactly 3.
    """
    n = F.col("total_bad") + F.col("total_good")
    cn = F.col("cum_bad") + F.col("cum_good")
    aggs = [F.min(F.when(cn * denominator >= n * k, F.col("score"))).alias(f"e{k}") for k in fractions]
    row = cum.agg(*aggs).collect()[0]
    return sorted(set(float(row[f"e{k}"]) for k in fractions if row[f"e{k}"] is not None))


def curve_points(cum: DataFrame) -> DataFrame:
    """ROC/KS curve per distinct score, with an origin row and the KS peak marked.

    The peak (largest absolute gap, lowest score on ties) is found with a
    distributed aggregate and joined back as a one-row table.
    """
    tb, tg = F.col("total_bad"), F.col("total_good")
    pts = cum.select(
        F.col("score"),
        F.try_divide(F.col("cum_bad"), tb).alias("cum_bad_share"),
        F.try_divide(F.col("cum_good"), tg).alias("cum_good_share"),
        F.try_divide(F.col("cum_bad") + F.col("cum_good"), tb + tg).alias("population_share"),
    ).withColumn("gap", F.col("cum_bad_share") - F.col("cum_good_share"))
    peak = pts.agg(F.min(F.struct((-F.abs(F.col("gap"))).alias("neg"), F.col("score").alias("s"))).alias("p")) \
        .select(F.col("p.s").alias("_peak"))
    marked = pts.join(F.broadcast(peak), pts["score"] == peak["_peak"], "left") \
        .withColumn("is_ks_peak", F.col("_peak").isNotNull()).drop("_peak")
    spark = cum.sparkSession
    origin = spark.createDataFrame([(None, 0.0, 0.0, 0.0, 0.0, False)],
                                   T.StructType([T.StructField("score", cum.schema["score"].dataType, True),
                                                 T.StructField("cum_bad_share", T.DoubleType()),
                                                 T.StructField("cum_good_share", T.DoubleType()),
                                                 T.StructField("population_share", T.DoubleType()),
                                                 T.StructField("gap", T.DoubleType()),
                                                 T.StructField("is_ks_peak", T.BooleanType())]))
    return origin.unionByName(marked)


def edges_of(df: DataFrame, max_rows: int = 10_000) -> list:
    return [r[0] for r in collect_small(df, max_rows, "edges")]
