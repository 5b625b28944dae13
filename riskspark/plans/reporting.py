"""Written reports: named result tables, the model report, monthly monitoring and
the end-to-end scorecard development run."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskspark.functions.bins import BinSpec, collect_small
from riskspark.operators import binsearch as BS
from riskspark.operators import card as C
from riskspark.operators import evaluation as E
from riskspark.operators import profiling as P
from riskspark.operators import selection as S
from riskspark.operators import stepwise as SW
from riskspark.operators import woe as W
from riskspark.plans import evaluation as EV
from riskspark.plans import modelling as MD
from riskspark.plans import profiling as PR
from riskspark.plans import screening as SC
from riskspark.plans.binning import SEARCH_CATEGORICAL, SEARCH_NUMERIC, SEARCH_SPECIALS
from riskspark.plans.sample import labelled, loan_book
from riskspark.plans.scoring import SCALE
from riskspark.session import job_dir
from riskspark.sources.sinks import dataset_tag, upsert_by_key, write_named_tables


def write_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bad rate by month, missing rate and mode rate, one folder each, and
    report each table's row count as read back (checked against the computed count)."""
    tables = {
        "bad_rate_by_month": PR.bad_rate_by_month(spark, data_dir),
        "missing_rate": PR.missing_rate(spark, data_dir),
        "mode_rate": PR.mode_rate(spark, data_dir),
    }
    return _write_checked(tables, job_dir(spark, "report_tables", dataset_tag(data_dir)), "table_name")


def _write_checked(tables: dict[str, DataFrame], root: str, name_col: str) -> DataFrame:
    counts = {}
    for name, df in tables.items():
        counts[name] = df.count()
    back = write_named_tables(tables, root)
    for r in back.collect():
        if r["rows"] != counts[r["table_name"]]:
            raise RuntimeError(f"{r['table_name']}: wrote {counts[r['table_name']]} rows, read back {r['rows']}")
    return back.withColumnRenamed("table_name", name_col)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine report sections, each written as its own table; row counts as read back."""
    sections = {
        "bad_rate_by_month": PR.bad_rate_by_month(spark, data_dir),
        "bad_rate_by_cohort": PR.bad_rate_by_cohort(spark, data_dir),
        "missing_rate": PR.missing_rate(spark, data_dir),
        "missing_rate_by_month": PR.missing_rate_by_month(spark, data_dir),
        "auc_ks": EV.auc_ks(spark, data_dir),
        "iv_psi_screen": SC.iv_psi_screen(spark, data_dir),
        "corr_prune": MD.corr_prune(spark, data_dir),
        "bin_stability": SC.bin_stability(spark, data_dir),
        "cutoff_table": EV.cutoff_table(spark, data_dir),
    }
    return _write_checked(sections, job_dir(spark, "model_report", dataset_tag(data_dir)), "section")


def monthly_table(spark: SparkSession, data_dir: str, scores: DataFrame | None = None) -> DataFrame:
    """Per UTC application month: rows, labelled loans, bad rate, score PSI, the worst
    feature PSI and the card's AUC. ``scores`` (from ``month_scores``) may be passed
    in already cached, as the monthly job does."""
    scores = scores if scores is not None else EV.month_scores(spark, data_dir)
    psi = EV.score_psi(scores).select("month", "rows", F.col("psi").alias("score_psi"))
    lab = scores.filter(F.col("label").isin(0, 1))
    counts = scores.groupBy("month").agg(
        F.count_if(F.col("label").isin(0, 1)).alias("labelled"),
        F.count_if(F.col("label") == 1).alias("_bad"))
    auc = E.auc_ks(lab, "model_score", "label", ["month"]).select("month", "auc")
    feat = SC.feature_psi_by_month(spark, data_dir)
    worst = feat.groupBy("month").agg(
        F.min(F.struct((-F.col("psi")).alias("neg"), F.col("variable").alias("v"))).alias("w"))
    worst = worst.select("month", (-F.col("w.neg")).alias("max_feature_psi"), F.col("w.v").alias("worst_feature"))
    out = psi.join(counts, "month").join(worst, "month", "left").join(auc, "month", "left")
    return out.select(
        "month", "rows", "labelled",
        F.try_divide(F.col("_bad"), F.col("labelled")).alias("bad_rate"),
        "score_psi", "max_feature_psi", "worst_feature", "auc")


def monthly_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly monitoring table, upserted by month (a rerun replaces the month's row)."""
    path = job_dir(spark, "monitoring", dataset_tag(data_dir))
    # the scored loans feed three aggregates; cache them for the one write, then release
    scores = EV.month_scores(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return upsert_by_key(monthly_table(spark, data_dir, scores), path, ["month"])
    finally:
        scores.unpersist()


def _specs_from_bins(rows) -> list[BinSpec]:
    by_var: dict[str, list] = {}
    for r in rows:
        by_var.setdefault(r["variable"], []).append(r)
    specs = []
    for var, rs in sorted(by_var.items()):
        cats = [r for r in sorted(rs, key=lambda r: r["bin_no"]) if r["kind"] == "category"]
        specials = tuple(SEARCH_SPECIALS.get(var, ()))
        if cats:
            specs.append(BinSpec(var, groups=tuple(r["bin"] for r in cats), special_values=specials))
        else:
            ub = sorted(r["upper"] for r in rs if r["kind"] == "interval" and r["upper"] < math.inf)
            specs.append(BinSpec(var, breaks=tuple(ub), special_values=specials))
    return specs


def _card_points(card_rows) -> tuple[int, dict[str, dict[str, float]]]:
    """``(intercept, {variable: {bin label: points}})`` from points-card rows, with the
    variables in card order (``x1, x2, ...``)."""
    intercept = 0
    points: dict[str, dict[str, float]] = {}
    for r in sorted(card_rows, key=lambda r: (int(r["variable_no"][1:]), r["bin"] or "")):
        if r["variable"] == "Intercept":
            intercept = int(r["score"])
        else:
            points.setdefault(r["variable"], {})[r["bin"]] = float(r["score"])
    return intercept, points


def _package_points(specs: list[BinSpec], intercept: int,
                    points: dict[str, dict[str, float]]) -> tuple[F.Column, F.Column]:
    """The points list (intercept first, then card order) and its total, as columns;
    a value whose bin has no points scores 0."""
    by_name = {s.variable: s for s in specs}
    missing = [v for v in points if v not in by_name]
    if missing:
        raise ValueError(f"card variables without bins: {missing}")
    terms = [F.lit(intercept).cast("bigint"),
             *[by_name[v].lookup_expr(p, 0.0).cast("bigint") for v, p in points.items()]]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.array(*terms), total


def package_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the model package written by :func:`scorecard_development`."""
    return job_dir(spark, "model_package", dataset_tag(data_dir))


def scorecard_package_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every application with the points card of the written model package.

    The package's fitted bins and points card are read back (the development run
    is made first if no package has been written for these tables), so scoring
    uses exactly the card the development produced: ``loan_id``, the points list
    (intercept first, then card order) and the total.
    """
    root = package_root(spark, data_dir)
    try:
        card_rows = collect_small(spark.read.parquet(f"{root}/points_card"), 100_000, "points card")
        bin_rows = collect_small(spark.read.parquet(f"{root}/bins"), 100_000, "package bins")
    except AnalysisException:  # no package written yet
        scorecard_development(spark, data_dir)
        card_rows = collect_small(spark.read.parquet(f"{root}/points_card"), 100_000, "points card")
        bin_rows = collect_small(spark.read.parquet(f"{root}/bins"), 100_000, "package bins")
    intercept, points = _card_points(card_rows)
    specs = [s for s in _specs_from_bins(bin_rows) if s.variable in points]
    lst, total = _package_points(specs, intercept, points)
    return loan_book(spark, data_dir).select("loan_id", lst.alias("var_score_list"), total.alias("model_score"))


def scorecard_development(spark: SparkSession, data_dir: str, missing_limit: float = 0.95,
                          mode_limit: float = 0.95, iv_min: float = 0.02, psi_max: float = 0.15,
                          corr_max: float = 0.7, vif_max: float = 5.0) -> DataFrame:
    """The whole development run, written as a model package; returns the points card.

    Screens (missing and mode rate), monotonic bins fitted on development loans,
    IV/PSI screen against out-of-time loans, WOE encoding, correlation and VIF
    pruning, stepwise AIC logit with significance pruning, points card, and card
    AUC/KS per cohort. Every step works on aggregates or on a cached WOE sample.
    """
    rows = labelled(spark, data_dir)
    dev = rows.filter(F.col("cohort") == "dev")
    oot = rows.filter(F.col("cohort") == "oot")
    feats = SEARCH_NUMERIC + SEARCH_CATEGORICAL
    # small tables that are read now and written into the package later
    miss = P.missing_rate(dev, feats, missing_limit).persist()
    mode = P.mode_rate(dev, feats, mode_limit).persist()
    dropped = {r["feature"] for r in miss.filter("dropped").collect()} | \
              {r["feature"] for r in mode.filter("dropped").collect()}
    numeric = [f for f in SEARCH_NUMERIC if f not in dropped]
    categorical = [f for f in SEARCH_CATEGORICAL if f not in dropped]
    bins = BS.monotonic_choice(BS.search(BS.histogram(dev, numeric, categorical, SEARCH_SPECIALS))).persist()
    specs = _specs_from_bins(collect_small(bins, 100_000, "fitted bins"))
    stab = W.bin_stability(dev, oot, "label", specs).persist()
    screen = W.iv_psi_summary(stab, iv_min, psi_max, [s.variable for s in specs]).persist()
    screen_rows = screen.collect()
    keep = [r["variable"] for r in screen_rows if not r["dropped"]]
    iv = {r["variable"]: r["train_total_iv"] or 0.0 for r in screen_rows}
    specs = [s for s in specs if s.variable in keep]
    if not specs:
        raise ValueError("every feature failed the screens")
    woe = W.woe_table(dev, "label", specs).persist()
    lookup = W.woe_lookup(woe)
    enc = W.woe_encode(rows, specs, lookup, ["loan_id", "cohort", "label"]).persist(StorageLevel.MEMORY_AND_DISK)
    enc_dev = enc.filter(F.col("cohort") == "dev")
    cols = [f"{s.variable}_woe" for s in specs]
    order = sorted(((c, iv.get(c[:-4], 0.0)) for c in cols), key=lambda t: (-t[1], t[0]))
    corr_rows = S.corr_prune(order, S.pairwise_corr(enc_dev, cols), corr_max)
    cols = [r["variable"] for r in corr_rows if not r["dropped"]]
    vif_rows = S.vif_prune(S.gram_matrix(enc_dev, cols), cols, vif_max) if len(cols) > 1 else []
    cols = [r["feature"] for r in vif_rows if not r["dropped"]] or cols
    selected, trace, fit = SW.select(enc_dev, "label", cols, criterion="aic", direction="both")
    if fit is None or not selected:
        raise ValueError("stepwise selection kept no feature")
    coefs = [(f[:-4], float(c)) for f, c in fit.slopes().items()]
    card = C.points_card(woe, float(fit.coef[0]), coefs, SCALE).persist()
    intercept, points = _card_points(collect_small(card, 100_000, "points card"))
    scored = rows.select("cohort", "label", _package_points(specs, intercept, points)[1].alias("score"))
    perf = E.auc_ks(scored, "score", "label", ["cohort"])
    root = package_root(spark, data_dir)
    package = {
        "missing_rate": miss, "mode_rate": mode, "bins": bins.drop("members"), "stability": stab,
        "feature_screen": screen, "woe": woe,
        "correlation": spark.createDataFrame([(r["variable"], r["iv"], r["dropped"], r["dropped_by"], r["corr"])
                                              for r in corr_rows],
                                             "variable string, iv double, dropped boolean, dropped_by string, "
                                             "corr double"),
        "coefficients": spark.createDataFrame(
            [(n, c, s, z, p) for n, c, s, z, p in fit.summary_rows()],
            "variable string, coef double, std_err double, z double, p_value double"),
        "stepwise_trace": spark.createDataFrame([(t["step"], t["action"], t["feature"], float(t["score"]))
                                                 for t in trace] or [(0, "none", None, None)],
                                                "step int, action string, feature string, aic double"),
        "points_card": card, "performance": perf,
    }
    write_named_tables(package, root)
    for kept in (miss, mode, bins, screen, stab, enc, woe, card):
        kept.unpersist()
    return spark.read.parquet(f"{root}/points_card")
