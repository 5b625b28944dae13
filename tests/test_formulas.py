"""Worked examples and properties of the scorecard formulas on small hand-made rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from riskspark.functions.bins import BinSpec
from riskspark.functions.columns import label_from_dpd
from riskspark.functions.scale import ScoreScale
from riskspark.operators import card as C
from riskspark.operators import evaluation as E
from riskspark.operators import logit as L
from riskspark.operators import profiling as P
from riskspark.operators import selection as S
from riskspark.operators import woe as W


def test_label_order_and_boundaries(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (-3.0,), (0.0,), (1.0,), (13.0,), (14.0,), (90.0,)],
                               "dpd double")
    got = [r[0] for r in df.select(label_from_dpd("dpd")).collect()]
    assert got == [None, None, 0, 0, -1, -1, 1, 1]


def test_missing_and_mode_rate(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (None,), (None,), (None,)], "x double")
    m = P.missing_rate(df, ["x"]).collect()[0]
    assert m["missing_rate"] == 0.5 and not m["dropped"]
    mo = P.mode_rate(df, ["x"]).collect()[0]
    assert mo["mode_cnt"] == 2 and abs(mo["mode_rate"] - 1 / 3) < 1e-12 and mo["mode_value"] == "1.0"


def test_mode_rate_all_null_and_ties(spark):
    df = spark.createDataFrame([(None, "b"), (None, "a"), (None, "b"), (None, "a")], "x double, t string")
    rows = {r["feature"]: r for r in P.mode_rate(df, ["x", "t"]).collect()}
    assert rows["x"]["mode_cnt"] == 0 and rows["x"]["mode_rate"] == 0.0 and rows["x"]["mode_value"] is None
    assert rows["t"]["mode_value"] == "a"  # tie: smallest value


def test_psi_terms(spark):
    df = spark.createDataFrame([(0.5, 0.4), (0.3, 0.5), (0.2, None), (None, 0.1)], "d double, o double")
    got = [r[0] for r in df.select(W.psi_term(F.col("d"), F.col("o"))).collect()]
    assert abs(got[0] - 0.022264) < 1e-6 and abs(got[1] - 0.101899) < 1e-6
    assert got[2] is None and got[3] is None


def test_vif_uncentred_and_centred():
    g = np.array([[10.0, 9.0], [9.0, 10.0]])  # X'X of (1,1), (1,2), (2,1), (2,2)
    assert all(abs(v - 5.263158) < 1e-6 for v in S.vif_from_matrix(g))
    cov = np.array([[1 / 3, 0.0], [0.0, 1 / 3]])
    assert all(abs(v - 1.0) < 1e-12 for v in S.vif_from_matrix(cov))


def test_vif_exact_fit_is_infinite():
    x = np.array([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])
    assert all(math.isinf(v) for v in S.vif_from_matrix(x.T @ x))


def test_score_scale(spark):
    scale = ScoreScale()
    df = spark.createDataFrame([(1 / 26,), (1 / 51,), (0.5,), (0.0,), (1.0,)], "p double")
    got = [r[0] for r in df.select(scale.score_from_probability(F.col("p"))).collect()]
    assert abs(got[0] - 600) < 1e-9 and abs(got[1] - 700) < 1e-9 and abs(got[2] - 135.614381) < 1e-6
    assert got[3] == math.inf and got[4] == -math.inf


def _balance_card(spark):
    return spark.createDataFrame([
        ("x0", "Intercept", None, 424), ("x1", "balance", "-999.0", -11), ("x1", "balance", "[-inf,10.0)", 57),
        ("x1", "balance", "[10.0,50.0)", -28), ("x1", "balance", "[50.0,inf)", -103)],
        "variable_no string, variable string, bin string, score bigint")


def test_points_card_truncates_toward_zero(spark):
    woe = spark.createDataFrame([("balance", "-999.0", 0.10), ("balance", "[-inf,10.0)", -0.50),
                                 ("balance", "[10.0,50.0)", 0.25), ("balance", "[50.0,inf)", 0.90)],
                                "variable string, bin string, woe double")
    card = {(r["variable"], r["bin"]): r["score"] for r in C.points_card(woe, -2.0, [("balance", 0.8)]).collect()}
    assert card == {("Intercept", None): 424, ("balance", "-999.0"): -11, ("balance", "[-inf,10.0)"): 57,
                    ("balance", "[10.0,50.0)"): -28, ("balance", "[50.0,inf)"): -103}


def test_apply_card_worked_example(spark):
    intercept, variables = C.compile_card(C.parse_card(_balance_card(spark)))
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([5.0, 10.0, 50.0, -999.0, -998.0, None, -5.0])],
                                 "id int, balance double")
    got = [r["model_score"] for r in C.apply_card(rows, intercept, variables, ["id"]).orderBy("id").collect()]
    assert got == [481, 396, 321, 413, 424, 424, 481]


def test_card_row_order_does_not_matter(spark):
    card = _balance_card(spark)
    shuffled = card.orderBy(F.desc("bin"))
    rows = spark.createDataFrame([(1, 5.0), (2, 70.0)], "id int, balance double")
    a = C.apply_card(rows, *C.compile_card(C.parse_card(card)), ["id"]).collect()
    b = C.apply_card(rows, *C.compile_card(C.parse_card(shuffled)), ["id"]).collect()
    assert sorted(a) == sorted(b)


def test_card_rules_kinds(spark):
    card = spark.createDataFrame([
        ("x0", "Intercept", None, 1), ("x1", "a", "missing", 2), ("x1", "a", "[-inf,1.5)", 3), ("x1", "a", "", 4),
        ("x2", "h", "rent%,% Other ", 5), ("x2", "h", "-998.0", 6)],
        "variable_no string, variable string, bin string, score bigint")
    rows = {(r["variable"], r["bin"]): r for r in C.parse_card(card).collect()}
    assert rows[("Intercept", None)]["kind"] == "intercept"
    assert rows[("a", "missing")]["kind"] == "missing"
    assert rows[("a", "[-inf,1.5)")]["lower"] == -math.inf and rows[("a", "[-inf,1.5)")]["upper"] == 1.5
    assert rows[("a", "")]["kind"] == "special" and rows[("a", "")]["special_value"] == -999.0
    assert rows[("h", "rent%,% Other ")]["members"] == ["RENT", "OTHER"]
    assert rows[("h", "-998.0")]["special_value"] == -998.0


SCORES = [400, 450, 500, 500, 550, 600, 600, 650, 700, 750]
LABELS = [1, 1, 1, 0, 0, 1, 0, 0, 0, 0]


def test_auc_ks_worked_example(spark):
    df = spark.createDataFrame(list(zip(SCORES, LABELS)), "score long, y int")
    r = E.auc_ks(df, "score", "y").collect()[0]
    assert abs(r["auc"] - 0.875) < 1e-12 and abs(r["ks"] - 0.583333) < 1e-6
    pts = E.curve_points(E.cumulative(E.score_counts(df, "score", "y"))).filter("is_ks_peak").collect()
    assert len(pts) == 1 and pts[0]["score"] == 500 and abs(pts[0]["population_share"] - 0.4) < 1e-12


def test_auc_ks_exact_is_independent_of_bucketing(spark):
    rng = np.random.default_rng(7)
    s = rng.integers(0, 300, 2000)
    y = (rng.random(2000) < 1 / (1 + np.exp((s - 150) / 60))).astype(int)
    df = spark.createDataFrame([(int(a), int(b)) for a, b in zip(s, y)], "score long, y int").repartition(7)
    one = E.auc_ks(df, "score", "y", buckets=1).collect()[0]
    many = E.auc_ks(df, "score", "y", buckets=50).collect()[0]
    bad, good = s[y == 1], s[y == 0]
    brute = ((bad[:, None] < good[None, :]).sum() + 0.5 * (bad[:, None] == good[None, :]).sum()) / (
        len(bad) * len(good))
    assert abs(one["auc"] - brute) < 1e-12 and abs(many["auc"] - brute) < 1e-12
    assert abs(one["ks"] - many["ks"]) < 1e-12
    approx = E.auc_ks_approx(df, "score", "y").collect()[0]
    assert abs(approx["auc"] - brute) <= 0.005 and abs(approx["ks"] - one["ks"]) <= 0.005


def test_auc_unchanged_by_increasing_transform_and_one_class(spark):
    df = spark.createDataFrame(list(zip(SCORES, LABELS)), "score long, y int")
    a = E.auc_ks(df, "score", "y").collect()[0]["auc"]
    b = E.auc_ks(df.withColumn("s2", F.col("score") * 3 + 7), "s2", "y").collect()[0]["auc"]
    assert abs(a - b) < 1e-12
    single = E.auc_ks(df.filter("y = 1"), "score", "y").collect()[0]
    assert single["auc"] is None and single["ks"] is None


def test_woe_table_counts_sum_and_self_psi_zero(spark):
    rng = np.random.default_rng(3)
    rows = [(float(x) if rng.random() > 0.1 else None, int(rng.random() < 0.3)) for x in rng.normal(50, 20, 500)]
    df = spark.createDataFrame(rows, "x double, y int")
    spec = [BinSpec("x", breaks=(30.0, 50.0, 70.0))]
    woe = W.woe_table(df, "y", spec).collect()
    assert sum(r["count"] for r in woe) == 500
    assert abs(sum(r["count_distr"] for r in woe) - 1) < 1e-12
    stab = W.bin_stability(df, df, "y", spec)
    assert abs(W.iv_psi_summary(stab).collect()[0]["train_oot_psi"]) < 1e-15


def test_value_on_break_goes_up_and_unknown_category(spark):
    spec = BinSpec("x", breaks=(10.0,), special_values=(-999.0,))
    df = spark.createDataFrame([(10.0,), (9.99,), (-999.0,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(spec.label_expr()).collect()]
    assert got == ["[10.0,inf)", "[-inf,10.0)", "-999.0", "missing", "missing"]
    cat = BinSpec("h", groups=("OWN", "rent%,%other"))
    df2 = spark.createDataFrame([(" own",), ("Other",), ("castle",), ("  ",)], "h string")
    assert [r[0] for r in df2.select(cat.label_expr()).collect()] == ["OWN", "rent%,%other", "CASTLE", "missing"]
    enc = df2.select(cat.lookup_expr({"OWN": 0.5, "rent%,%other": -0.2}, 0.0)).collect()
    assert [r[0] for r in enc] == [0.5, -0.2, 0.0, 0.0]


def _numpy_logit(x, y, iters=50):
    x1 = np.column_stack([np.ones(len(y)), x])
    b = np.zeros(x1.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x1 @ b))
        h = (x1 * (p * (1 - p))[:, None]).T @ x1
        b = b + np.linalg.solve(h, x1.T @ (y - p))
    p = 1 / (1 + np.exp(-x1 @ b))
    ll = np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))
    return b, ll, np.sqrt(np.diag(np.linalg.inv(h)))


def test_logit_matches_numpy(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(800, 3))
    y = (rng.random(800) < 1 / (1 + np.exp(-(0.3 + x @ np.array([1.0, -0.5, 0.2]))))).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y int").repartition(5)
    fit = L.fit(df, "y", ["a", "b", "c"])
    b, ll, se = _numpy_logit(x, y)
    assert fit.converged
    assert np.allclose(fit.coef, b, atol=1e-7) and abs(fit.loglik - ll) < 1e-6
    assert np.allclose(fit.std_err, se, atol=1e-6)
    assert abs(fit.aic - (-2 * ll + 8)) < 1e-6


def test_batched_fits_equal_single_fits(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2))
    y = (rng.random(400) < 1 / (1 + np.exp(-x[:, 0]))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(x, y)], "a double, b double, y int")
    many = L.fit_many(df, "y", {"a": ["a"], "b": ["b"], "ab": ["a", "b"], "none": []})
    for name, feats in {"a": ["a"], "b": ["b"], "ab": ["a", "b"]}.items():
        assert abs(many[name].aic - L.fit(df, "y", feats).aic) < 1e-8
    p = y.mean()
    assert abs(many["none"].loglik - len(y) * (p * math.log(p) + (1 - p) * math.log(1 - p))) < 1e-8


def test_duplicate_columns_are_singular(spark):
    df = spark.createDataFrame([(float(i % 7), float(i % 7), i % 2) for i in range(100)], "a double, b double, y int")
    fit = L.fit(df, "y", ["a", "b"])
    assert fit.singular and not fit.converged


def test_corr_prune_chain():
    order = [("A", 0.5), ("B", 0.4), ("C", 0.3)]
    corr = {("A", "B"): 0.9, ("B", "A"): 0.9, ("B", "C"): 0.9, ("C", "B"): 0.9, ("A", "C"): 0.1, ("C", "A"): 0.1}
    rows = {r["variable"]: r for r in S.corr_prune(order, corr, 0.7)}
    assert rows["B"]["dropped"] and rows["B"]["dropped_by"] == "A"
    assert not rows["C"]["dropped"] and not rows["A"]["dropped"]


def test_vif_prune_stops_at_threshold():
    rng = np.random.default_rng(2)
    a = rng.normal(size=300)
    x = np.column_stack([a, a + rng.normal(scale=0.01, size=300), rng.normal(size=300), rng.normal(size=300)])
    rows = {r["feature"]: r for r in S.vif_prune(x.T @ x, ["a", "a2", "c", "d"], 5.0)}
    assert sum(r["dropped"] for r in rows.values()) == 1
    assert all(r["vif"] <= 5.0 for r in rows.values() if not r["dropped"])


def test_plan_of_card_scoring_has_no_shuffle_or_python(spark):
    intercept, variables = C.compile_card(C.parse_card(_balance_card(spark)))
    rows = spark.range(100).select(F.col("id"), (F.col("id") * 1.5).alias("balance"))
    plan = C.apply_card(rows, intercept, variables, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_request_parsing(spark):
    # made-up request fields for the test, including non-ASCII digits and junk
    from riskspark.operators.requests import parse_requests

    fields = [[("bureau_score", " 700 "), ("amount", "1e3"), ("age", "٣٥"), ("home_status", " rent "),
               ("amount", "5")],
              [("debt_to_income", "n/a"), ("inquiries_6m", ""), ("bureau_score", "-999")]]
    df = spark.createDataFrame([(1, fields[0]), (2, fields[1])],
                               "request_id long, fields array<struct<name string, value string>>")
    df = df.withColumn("received_at", F.current_timestamp()).withColumn("loan_id", F.lit(None).cast("long"))
    got = {r["request_id"]: r for r in parse_requests(df).collect()}
    assert got[1]["bureau_score"] == 700.0 and got[1]["amount"] == 1000.0 and got[1]["home_status"] == "RENT"
    assert not got[1]["valid"] and got[1]["bad_fields"] == ["age"]
    assert got[2]["bureau_score"] == -999.0 and got[2]["inquiries_6m"] is None
    assert got[2]["bad_fields"] == ["debt_to_income"]


def test_one_sided_psi_zero_option(spark):
    dev = spark.createDataFrame([(1.0, 0), (1.0, 1), (5.0, 0), (5.0, 1)], "x double, y int")
    oot = spark.createDataFrame([(5.0, 0), (5.0, 1), (9.0, 0), (9.0, 1)], "x double, y int")
    spec = [BinSpec("x", breaks=(3.0, 8.0))]
    null_total = W.iv_psi_summary(W.bin_stability(dev, oot, "y", spec)).collect()[0]["train_oot_psi"]
    zero_total = W.iv_psi_summary(W.bin_stability(dev, oot, "y", spec, one_sided="zero")).collect()[0][
        "train_oot_psi"]
    assert abs(null_total) < 1e-12
    expected = 2 * 0.5 * math.log(0.501 / 0.001)
    assert abs(zero_total - expected) < 1e-9


def test_floor_at_zero_reproduces_rewritten_inf(spark):
    intercept, variables = C.compile_card(C.parse_card(_balance_card(spark)))
    rows = spark.createDataFrame([(1, -5.0), (2, 5.0)], "id int, balance double")
    got = [r["model_score"] for r in
           C.apply_card(rows, intercept, variables, ["id"], floor_at_zero=True).orderBy("id").collect()]
    assert got == [424, 481]


def test_stepwise_by_auc_picks_informative_feature(spark):
    from riskspark.operators import stepwise as SW

    rng = np.random.default_rng(9)
    good = rng.normal(size=600)
    noise = rng.normal(size=600)
    y = (rng.random(600) < 1 / (1 + np.exp(-2 * good))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(t)) for a, b, t in zip(good, noise, y)],
                               "good double, noise double, y int")
    step = SW.forward_step(df, "y", [], ["good", "noise"], None, criterion="auc")
    assert step.chosen == "good"
    scores = {r["candidate"]: r["score"] for r in step.rows}
    assert scores["good"] > 0.7 and 0.4 < scores["noise"] < 0.6


def test_free_text_cleaning_collapses_and_trims_any_white_space(spark):
    from riskspark.functions.columns import clean_free_text

    # made-up employer names with tabs, line breaks and repeated spaces
    rows = [("\tÅngström  Co\n",), ("  acme\t\tGmbH ",), (" \t ",), (None,)]
    df = spark.createDataFrame(rows, "employer string")
    got = [r[0] for r in df.select(clean_free_text("employer")).collect()]
    assert got == ["Ångström Co", "acme GmbH", None, None]
