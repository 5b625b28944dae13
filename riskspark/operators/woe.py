"""Weight-of-evidence tables, encoding and population stability.

All features are counted in one pass: rows are exploded to ``(variable, bin)``
pairs inside the scan stage and aggregated with a partial (map-side) aggregate,
so the shuffle carries one row per bin per task whatever the number of loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.bins import BinSpec, binned_long, collect_small
from riskspark.functions.columns import col_of

ZERO_COUNT = 0.9   # a zero good or bad count reads as 0.9 in WOE and IV
PSI_EPS = 0.001    # smoothing inside the PSI logarithm


def bin_counts(df: DataFrame, label: str, specs: list[BinSpec], by: list[str] | None = None) -> DataFrame:
    """``[by..], variable, bin, count, good, bad`` over rows labelled 0 or 1."""
    by = by or []
    long = binned_long(df, specs, [*by, label])
    y = col_of(label)
    return long.groupBy(*by, "variable", "bin").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(y == 0).alias("good"),
        F.count_if(y == 1).alias("bad"),
    )


def woe_from_counts(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add ``count_distr, badprob, woe, bin_iv, total_iv`` to per-bin counts.

    Totals are per ``(by.., variable)``; the counts table is small (features x bins),
    so the window is cheap.
    """
    keys = [*(by or []), "variable"]
    w = Window.partitionBy(*keys)
    good_a = F.when(F.col("good") == 0, F.lit(ZERO_COUNT)).otherwise(F.col("good").cast("double"))
    bad_a = F.when(F.col("bad") == 0, F.lit(ZERO_COUNT)).otherwise(F.col("bad").cast("double"))
    base = counts.select("*", good_a.alias("_g"), bad_a.alias("_b"))
    db = F.col("_b") / F.sum("_b").over(w)
    dg = F.col("_g") / F.sum("_g").over(w)
    step = base.select("*", db.alias("_db"), dg.alias("_dg"),
                       (F.col("count") / F.sum("count").over(w)).alias("count_distr"),
                       F.try_divide(F.col("bad"), F.col("count")).alias("badprob"))
    woe = F.log(F.col("_db") / F.col("_dg"))
    step = step.select("*", woe.alias("woe"), ((F.col("_db") - F.col("_dg")) * woe).alias("bin_iv"))
    out = step.select("*", F.sum("bin_iv").over(w).alias("total_iv"))
    return out.drop("_g", "_b", "_db", "_dg")


WOE_COLUMNS = ["variable", "bin", "count", "count_distr", "good", "bad", "badprob", "woe", "bin_iv", "total_iv"]


def woe_table(df: DataFrame, label: str, specs: list[BinSpec]) -> DataFrame:
    """Counts, WOE and IV per non-empty bin of every feature (labels 0/1 only)."""
    rows = df.filter(col_of(label).isin(0, 1))
    return woe_from_counts(bin_counts(rows, label, specs)).select(*WOE_COLUMNS)


def woe_lookup(woe: DataFrame, max_rows: int = 100_000) -> dict[str, dict[str, float]]:
    """``{variable: {bin: woe}}`` from a WOE table (bounded by features x bins)."""
    out: dict[str, dict[str, float]] = {}
    for r in collect_small(woe.select("variable", "bin", "woe"), max_rows, "WOE table"):
        out.setdefault(r["variable"], {})[r["bin"]] = float(r["woe"])
    return out


def woe_columns(specs: list[BinSpec], lookup: dict[str, dict[str, float]], suffix: str = "_woe") -> list[Column]:
    """One ``<variable>_woe`` column per spec; bins without a fitted WOE read 0."""
    return [s.lookup_expr(lookup.get(s.variable, {}), 0.0).alias(f"{s.variable}{suffix}") for s in specs]


def woe_encode(df: DataFrame, specs: list[BinSpec], lookup: dict[str, dict[str, float]],
               keep: list[str]) -> DataFrame:
    """Replace each feature with its bin's WOE: a projection, no join or shuffle."""
    return df.select(*[col_of(k) for k in keep], *woe_columns(specs, lookup))


def psi_term(d: Column, o: Column, eps: float = PSI_EPS) -> Column:
    """One bin's stability term ``(d - o) ln((d + eps) / (o + eps))``."""
    return (d - o) * F.log((d + F.lit(eps)) / (o + F.lit(eps)))


def bin_stability(dev: DataFrame, oot: DataFrame, label: str, specs: list[BinSpec],
                  one_sided: str = "null") -> DataFrame:
    """Per-bin comparison of development (``train_``) and out-of-time (``oot_``) samples.

    Both sides are counted in a single scan each; see :func:`compare_woe_tables`.
    """
    return compare_woe_tables(woe_table(dev, label, specs), woe_table(oot, label, specs), one_sided)


def compare_woe_tables(dev: DataFrame, oot: DataFrame, one_sided: str = "null") -> DataFrame:
    """The WOE tables of two samples side by side, full-outer joined on ``(variable, bin)``.

    A bin present on one side only keeps its keys and has nulls on the other side. Its
    PSI is null (``one_sided="null"``, so it adds nothing to a feature's total) or uses a
    share of 0 for the empty side (``one_sided="zero"``).
    """
    if one_sided not in ("null", "zero"):
        raise ValueError("one_sided must be 'null' or 'zero'")
    cols = ["variable", "bin", "count", "count_distr", "badprob", "woe", "total_iv"]
    t = dev.select(*cols)
    o = oot.select(*cols)
    t = t.select("variable", "bin", *[F.col(c).alias(f"train_{c}") for c in cols[2:]])
    o = o.select("variable", "bin", *[F.col(c).alias(f"oot_{c}") for c in cols[2:]])
    j = t.join(o, ["variable", "bin"], "full")
    return j.select(
        "variable", "bin",
        *[f"train_{c}" for c in cols[2:]], *[f"oot_{c}" for c in cols[2:]],
        (psi_term(F.col("train_count_distr"), F.col("oot_count_distr")) if one_sided == "null" else
         psi_term(F.coalesce("train_count_distr", F.lit(0.0)), F.coalesce("oot_count_distr", F.lit(0.0))))
        .alias("train_oot_psi"),
    )


def iv_psi_summary(stability: DataFrame, iv_threshold: float = 0.02, psi_threshold: float = 0.15,
                   variables: list[str] | None = None) -> DataFrame:
    """Per-feature IV on both sides, summed PSI, drop flag and rank.

    A feature is dropped when its development IV is below ``iv_threshold`` or its
    PSI is above ``psi_threshold``; equality keeps it.
    """
    agg = stability.groupBy("variable").agg(
        F.max("train_total_iv").alias("train_total_iv"),
        F.max("oot_total_iv").alias("oot_total_iv"),
        F.coalesce(F.sum("train_oot_psi"), F.lit(0.0)).alias("train_oot_psi"),
        F.count(F.lit(1)).cast(T.IntegerType()).alias("n_bins"),
    )
    if variables is not None:
        spark = stability.sparkSession
        names = spark.createDataFrame([(v,) for v in variables], "variable string")
        agg = names.join(agg, "variable", "left").withColumn(
            "train_oot_psi", F.coalesce("train_oot_psi", F.lit(0.0))).withColumn(
            "n_bins", F.coalesce("n_bins", F.lit(0)))
    dropped = (F.coalesce(F.col("train_total_iv") < iv_threshold, F.lit(True))
               | (F.col("train_oot_psi") > psi_threshold))
    w = Window.orderBy(F.desc_nulls_last("train_total_iv"), F.desc("train_oot_psi"), F.asc("variable"))
    return agg.withColumn("dropped", dropped).withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
