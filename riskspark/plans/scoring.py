"""Points-card jobs: parse the deployed card, score loans, build a card from
coefficients, and check card totals against the unrounded model score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import utc_month
from riskspark.functions.scale import ScoreScale, logistic
from riskspark.operators import card as C
from riskspark.operators import woe as W
from riskspark.operators.joins import small_side
from riskspark.plans.sample import agreed_specs, dev_sample, loan_book
from riskspark.session import job_dir
from riskspark.sources.sinks import dataset_tag, upsert_by_key
from riskspark.sources.tables import read_table

SCALE = ScoreScale(point=600.0, odds=0.04, pdo=100.0)


def card_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored points card's bin labels as typed scoring rules."""
    return C.parse_card(read_table(spark, data_dir, "score_card"))


def deployed_card(spark: SparkSession, data_dir: str):
    """``(intercept, variables)`` of the deployed card, compiled for scoring."""
    return C.compile_card(card_rules(spark, data_dir))


def card_scores(spark: SparkSession, data_dir: str, df: DataFrame, keep: list[str]) -> DataFrame:
    """Score ``df`` (loan-book columns) with the deployed card."""
    intercept, variables = deployed_card(spark, data_dir)
    return C.apply_card(df, intercept, variables, keep)


def apply_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan's points per card variable (intercept first) and total."""
    return card_scores(spark, data_dir, loan_book(spark, data_dir), ["loan_id"])


def score_reasons(spark: SparkSession, data_dir: str, most: int = 4) -> DataFrame:
    """The card variables that cost each application most points, against the best bin of each, for letters of refusal.

    At most ``most`` reasons are named, the costliest first; ``total_lost`` covers all variables.
    """
    intercept, variables = C.compile_card(C.parse_card(read_table(spark, data_dir, "score_card").distinct()))
    scored = C.apply_card(loan_book(spark, data_dir), intercept, variables, ["loan_id"])
    lost = [F.struct((F.col("var_score_list")[i] - max(r.score for r in v.rules)).alias("points"), F.lit(i).alias("place"), F.lit(v.variable).alias("variable"))
            for i, v in enumerate(variables, 1)]
    none = F.array().cast("array<struct<points:bigint,place:int,variable:string>>")
    # points are below zero where some are lost: ascending order puts the costliest first, ties in card order
    ranked = scored.select("loan_id", "model_score", F.array_sort(F.filter(F.array(*lost) if lost else none, lambda x: x["points"] < 0)).alias("lost"))
    named = F.slice("lost", 1, most)
    return ranked.select("loan_id", "model_score", F.transform(named, lambda x: x["variable"]).alias("reasons"),
                         F.transform(named, lambda x: -x["points"]).alias("lost_points"),
                         F.aggregate("lost", F.lit(0).cast("bigint"), lambda total, x: total - x["points"]).alias("total_lost"))


def _woe_lookup(spark: SparkSession, data_dir: str):
    specs = agreed_specs(spark, data_dir)
    return specs, W.woe_lookup(W.woe_table(dev_sample(spark, data_dir), "label", specs))


def points_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer points per development bin from the card model's coefficients."""
    specs = agreed_specs(spark, data_dir)
    woe = W.woe_table(dev_sample(spark, data_dir), "label", specs)
    const, coefs = C.coefficients(read_table(spark, data_dir, "card_coefs"))
    return C.points_card(woe, const, coefs, SCALE)


def probability_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad probability of the card model per loan and its unrounded points score."""
    specs, lookup = _woe_lookup(spark, data_dir)
    const, coefs = C.coefficients(read_table(spark, data_dir, "card_coefs"))
    lb = loan_book(spark, data_dir)
    p = logistic(C.linear_predictor(specs, lookup, const, coefs))
    return lb.select("loan_id", p.alias("p")).select("loan_id", "p", SCALE.score_from_probability(F.col("p")).alias("score"))


def _new_card(spark: SparkSession, data_dir: str):
    """``(total points, unrounded score, number of terms)`` as columns, for the card built from the coefficients."""
    specs = agreed_specs(spark, data_dir)
    woe = W.woe_table(dev_sample(spark, data_dir), "label", specs)
    lookup = W.woe_lookup(woe)
    const, coefs = C.coefficients(read_table(spark, data_dir, "card_coefs"))
    card = C.points_card(woe, const, coefs, SCALE)
    rows = C.collect_small(card, 100_000, "points card")
    intercept = 0
    points: dict[str, dict[str, float]] = {}
    for r in rows:
        if r["variable"] == "Intercept":
            intercept = int(r["score"])
        else:
            points.setdefault(r["variable"], {})[r["bin"]] = float(r["score"])
    by_name = {s.variable: s for s in specs}
    total = F.lit(intercept).cast("bigint")
    for var in points:
        total = total + by_name[var].lookup_expr(points[var], 0.0).cast("bigint")
    p = logistic(C.linear_predictor(specs, lookup, const, coefs))
    return total, SCALE.score_from_probability(p), 1 + len(points)


def card_totals(spark: SparkSession, data_dir: str) -> F.Column:
    """Total points of a loan-book row on the card built from the coefficients."""
    return _new_card(spark, data_dir)[0]


def card_vs_probability_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan, the points-card total against the unrounded score; within one point per term."""
    total, exact, terms = _new_card(spark, data_dir)
    out = loan_book(spark, data_dir).select("loan_id", exact.alias("exact_score"), total.alias("card_score"))
    gap = F.col("exact_score") - F.col("card_score")
    return out.select("loan_id", "exact_score", "card_score", gap.alias("gap"), (F.abs(gap) < terms).alias("within"))


SCORE_BAND_EDGES = [300.0, 400.0, 500.0, 600.0, 700.0]


def scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with a date, scored with the deployed card and banded, with branch region."""
    lb = loan_book(spark, data_dir).filter(F.col("applied_at").isNotNull())
    scored = card_scores(spark, data_dir, lb, ["loan_id", "branch_id", "applied_at"])
    br = read_table(spark, data_dir, "branches").select("branch_id", "region")
    return scored.join(small_side(br, 100_000), "branch_id", "left").select(
        "loan_id", "branch_id", "region", utc_month("applied_at").alias("applied_month"), "model_score",
        C.band_label_expr(F.col("model_score"), SCORE_BAND_EDGES).alias("score_band"))


def batch_score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly scoring: upsert every dated loan's score into the scored table by loan_id."""
    path = job_dir(spark, "scored_loans", dataset_tag(data_dir))
    return upsert_by_key(scored_loans(spark, data_dir), path, ["loan_id"])


def _card_value_case(kind: str) -> str:
    from pyspark.sql import types as T2

    from riskspark.sources.tables import LOAN_BOOK

    cols = [f.name for f in LOAN_BOOK.fields
            if (kind == "num" and isinstance(f.dataType, (T2.DoubleType, T2.IntegerType)))
            or (kind == "txt" and isinstance(f.dataType, T2.StringType))]
    cast = "CAST(l.{c} AS DOUBLE)" if kind == "num" else "l.{c}"
    return "CASE v.variable " + " ".join(f"WHEN '{c}' THEN {cast.format(c=c)}" for c in cols) + " END"


# Reference SQL (DuckDB) applying the stored card to every loan: the points per card
# variable in variable_no order after the intercept, and their total.
CARD_POINTS_SQL = f"""
WITH rules AS (
  SELECT variable_no, variable, bin, CAST(regexp_replace(variable_no, '[^0-9]', '', 'g') AS INTEGER) AS vno, score,
         CASE WHEN variable = 'Intercept' THEN 'intercept'
              WHEN bin IS NULL OR trim(bin) = '' THEN 'special'
              WHEN lower(trim(bin)) = 'missing' THEN 'missing'
              WHEN regexp_matches(trim(bin), '^\\[[^,]+,[^)]+\\)$') THEN 'interval'
              WHEN TRY_CAST(trim(bin) AS DOUBLE) IS NOT NULL THEN 'special'
              ELSE 'category' END AS kind,
         TRY_CAST(trim(regexp_extract(trim(bin), '^\\[([^,]+),', 1)) AS DOUBLE) AS lo,
         TRY_CAST(trim(regexp_extract(trim(bin), ',([^)]+)\\)$', 1)) AS DOUBLE) AS hi,
         CASE WHEN bin IS NULL OR trim(bin) = '' THEN -999.0 ELSE TRY_CAST(trim(bin) AS DOUBLE) END AS sv,
         list_transform(string_split(bin, '%,%'), lambda m: upper(trim(m))) AS members
  FROM score_card),
vars AS (SELECT variable, min(vno) AS vno, bool_or(kind = 'category') AS is_cat
         FROM rules WHERE kind <> 'intercept' GROUP BY variable),
lv AS (SELECT l.loan_id, v.variable, v.vno, v.is_cat,
              CASE WHEN isnan({_card_value_case('num')}) THEN NULL ELSE {_card_value_case('num')} END AS num,
              NULLIF(upper(trim({_card_value_case('txt')})), '') AS txt
       FROM loan_book l, vars v),
pts AS (
  SELECT lv.loan_id, lv.variable, lv.vno, CAST(coalesce(CASE
    WHEN (NOT lv.is_cat AND lv.num IS NULL) OR (lv.is_cat AND lv.txt IS NULL) THEN
      (SELECT min(r.score) FROM rules r WHERE r.variable = lv.variable AND r.kind = 'missing')
    WHEN lv.is_cat THEN
      (SELECT min(r.score) FROM rules r WHERE r.variable = lv.variable AND r.kind = 'category'
         AND list_contains(r.members, lv.txt))
    WHEN EXISTS (SELECT 1 FROM rules r WHERE r.variable = lv.variable AND r.kind = 'special' AND r.sv = lv.num) THEN
      (SELECT min(r.score) FROM rules r WHERE r.variable = lv.variable AND r.kind = 'special' AND r.sv = lv.num)
    WHEN lv.num IN (-999.0, -998.0) THEN 0
    ELSE (SELECT min(r.score) FROM rules r WHERE r.variable = lv.variable AND r.kind = 'interval'
            AND lv.num >= r.lo AND lv.num < r.hi)
  END, 0) AS BIGINT) AS p
  FROM lv),
icp AS (SELECT CAST(coalesce(sum(score), 0) AS BIGINT) AS i FROM rules WHERE kind = 'intercept')
SELECT p.loan_id, list_prepend((SELECT i FROM icp), list(p.p ORDER BY p.vno, p.variable)) AS var_score_list,
       CAST((SELECT i FROM icp) + sum(p.p) AS BIGINT) AS model_score
FROM pts p GROUP BY p.loan_id
"""

# Reference SQL (DuckDB) for the typed card rules, from the same label parsing.
CARD_RULES_SQL = CARD_POINTS_SQL[:CARD_POINTS_SQL.index("vars AS (")].rstrip().rstrip(",") + """
SELECT variable_no, variable, bin, kind,
       CASE WHEN kind = 'interval' THEN lo END AS lower, CASE WHEN kind = 'interval' THEN hi END AS upper,
       CASE WHEN kind = 'special' THEN sv END AS special_value,
       CASE WHEN kind = 'category' THEN members END AS members, score
FROM rules
"""

# Reference SQL (DuckDB) for the reasons of low scores: each variable's best bin minus the points of the loan.
SCORE_REASONS_SQL = f"""
WITH best AS (
  SELECT variable, min(CAST(regexp_replace(variable_no, '[^0-9]', '', 'g') AS INTEGER)) AS vno, max(score) AS most
  FROM score_card WHERE variable <> 'Intercept' GROUP BY variable),
placed AS (SELECT *, row_number() OVER (ORDER BY vno, variable) AS place FROM best),
lost AS (
  SELECT s.loan_id, p.variable, p.place, p.most - s.var_score_list[p.place + 1] AS points
  FROM ({CARD_POINTS_SQL}) s, placed p),
ranked AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY points DESC, place) AS rank FROM lost WHERE points > 0),
named AS (
  SELECT loan_id, list(variable ORDER BY rank) FILTER (WHERE rank <= 4) AS reasons,
         list(points ORDER BY rank) FILTER (WHERE rank <= 4) AS lost_points, sum(points) AS total_lost
  FROM ranked GROUP BY loan_id)
SELECT s.loan_id, s.model_score, coalesce(n.reasons, []) AS reasons, coalesce(n.lost_points, []) AS lost_points,
       CAST(coalesce(n.total_lost, 0) AS BIGINT) AS total_lost
FROM ({CARD_POINTS_SQL}) s LEFT JOIN named n ON n.loan_id = s.loan_id
"""
