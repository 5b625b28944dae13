"""Points cards: parsing stored cards, building cards from coefficients, scoring.

A card is a small parameter table. It is parsed with DataFrame expressions, then
brought to the driver (size-checked) and compiled into one ``CASE`` expression per
variable, so scoring a loan table is a single projection: no join, no shuffle and
no Python in the executors.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions import sqltext as Q
from riskspark.functions.bins import GROUP_SEP, MISSING, BinSpec, collect_small, fmt_number
from riskspark.functions.columns import col_of
from riskspark.functions.scale import ScoreScale, trunc_toward_zero

SPECIAL_DEFAULT = -999.0
SENTINELS = (-999.0, -998.0)  # bureau file absent, bureau timeout: never fall into intervals
_NUM = r"\s*(-?inf|[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*"
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTERVAL_RE = rf"^\[{_NUM},{_NUM}\)$"


def parse_card(card: DataFrame) -> DataFrame:
    """Typed rules from a ``variable_no, variable, bin, score`` card.

    ``kind`` is intercept, missing, interval (``lower``/``upper``), special
    (``special_value``) or category (``members``, trimmed and upper-cased). A NULL or
    empty bin on a variable row is the special value -999.
    """
    b = F.trim(F.col("bin"))
    is_int = F.col("variable") == "Intercept"
    is_interval = b.rlike(INTERVAL_RE)
    # a cast alone would also read category codes such as 5D as numbers
    as_num = F.when(b.rlike(NUMBER_RE), b.try_cast(T.DoubleType()))
    lo = F.regexp_extract(b, INTERVAL_RE, 1).try_cast(T.DoubleType())
    hi = F.regexp_extract(b, INTERVAL_RE, 2).try_cast(T.DoubleType())
    empty = F.col("bin").isNull() | (b == "")
    kind = (F.when(is_int, "intercept").when(empty, "special").when(F.lower(b) == MISSING, "missing")
            .when(is_interval, "interval").when(as_num.isNotNull(), "special").otherwise("category"))
    members = F.transform(F.split(F.col("bin"), GROUP_SEP), lambda m: F.upper(F.trim(m)))
    out = card.select(
        "variable_no", "variable", "bin", kind.alias("kind"), "score",
        lo.alias("_lo"), hi.alias("_hi"), as_num.alias("_num"), members.alias("_members"),
    )
    k = F.col("kind")
    return out.select(
        "variable_no", "variable", "bin", "kind",
        F.when(k == "interval", F.col("_lo")).alias("lower"),
        F.when(k == "interval", F.col("_hi")).alias("upper"),
        F.when((k == "special") & empty_col(), F.lit(SPECIAL_DEFAULT))
         .when(k == "special", F.col("_num")).alias("special_value"),
        F.when(k == "category", F.col("_members")).alias("members"),
        F.col("score").cast(T.LongType()).alias("score"),
    )


def empty_col() -> Column:
    return F.col("bin").isNull() | (F.trim(F.col("bin")) == "")


@dataclass
class Rule:
    kind: str
    score: int
    lower: float | None = None
    upper: float | None = None
    special_value: float | None = None
    members: tuple[str, ...] | None = None


@dataclass
class CardVariable:
    variable: str
    order: tuple
    rules: list[Rule]


def _var_no(v: str | None) -> float:
    m = re.search(r"(\d+)", v or "")
    return float(m.group(1)) if m else math.inf


def compile_card(rules: DataFrame, max_rows: int = 100_000) -> tuple[int, list[CardVariable]]:
    """Intercept points and the card's variables in ``variable_no`` order.

    Rows are sorted by content, so the stored order of the card never matters.
    """
    rows = collect_small(rules, max_rows, "points card")
    intercept = 0
    by_var: dict[str, list] = {}
    for r in rows:
        if r["kind"] == "intercept":
            intercept += int(r["score"])
            continue
        by_var.setdefault(r["variable"], []).append(r)
    out = []
    for var, rs in by_var.items():
        rs = sorted(rs, key=lambda r: (_var_no(r["variable_no"]), r["kind"],
                                       r["lower"] if r["lower"] is not None else -math.inf,
                                       r["special_value"] if r["special_value"] is not None else 0.0,
                                       r["bin"] or "", r["score"]))
        order = (min(_var_no(r["variable_no"]) for r in rs), var)
        out.append(CardVariable(var, order, [
            Rule(r["kind"], int(r["score"]), r["lower"], r["upper"], r["special_value"],
                 tuple(r["members"]) if r["members"] is not None else None) for r in rs]))
    out.sort(key=lambda v: v.order)
    return intercept, out


def points_sql(var: CardVariable, value: str, numeric: bool, floor_at_zero: bool = False) -> str:
    """SQL of one variable's points for a cleaned input value (SQL text).

    Missing input takes the missing bin (else 0); special values match before
    intervals; sentinels without a bin of their own and unmatched values score 0.
    With ``floor_at_zero`` an interval starting at ``-inf`` starts at 0 instead, so
    negative values score 0 (the behaviour of scorers that rewrite ``-inf`` as 0).
    """
    missing = [r for r in var.rules if r.kind == "missing"]
    parts = [f"WHEN {value} IS NULL THEN {missing[0].score if missing else 0}"]
    if numeric:
        specials = [r for r in var.rules if r.kind == "special"]
        for r in specials:
            parts.append(f"WHEN {value} = {Q.number(r.special_value)} THEN {r.score}")
        own = {float(r.special_value) for r in specials}
        for s in SENTINELS:
            if s not in own:
                parts.append(f"WHEN {value} = {Q.number(s)} THEN 0")
        for r in var.rules:
            if r.kind == "interval":
                conds = []
                lower = r.lower
                if floor_at_zero and lower is not None and math.isinf(lower) and lower < 0:
                    lower = 0.0
                if lower is not None and not (math.isinf(lower) and lower < 0):
                    conds.append(f"{value} >= {Q.number(lower)}")
                if r.upper is not None and not (math.isinf(r.upper) and r.upper > 0):
                    conds.append(f"{value} < {Q.number(r.upper)}")
                parts.append(f"WHEN {' AND '.join(conds) or 'true'} THEN {r.score}")
    else:
        for r in var.rules:
            if r.kind == "category" and r.members:
                parts.append(f"WHEN {Q.in_list(value, list(r.members))} THEN {r.score}")
    return "CAST(CASE " + " ".join(parts) + " ELSE 0 END AS BIGINT)"


def points_expr(var: CardVariable, value_sql: str, numeric: bool) -> Column:
    return F.expr(points_sql(var, value_sql, numeric))


def card_value(df: DataFrame, variable: str) -> tuple[str, bool]:
    """SQL of the cleaned input of a card variable and whether it is numeric:
    doubles with NaN as NULL, or trimmed upper-cased text."""
    dtype = df.schema[variable].dataType
    if isinstance(dtype, T.NumericType):
        return Q.clean_double(variable), True
    return Q.clean_code(variable), False


def apply_card(df: DataFrame, intercept: int, variables: list[CardVariable], keep: list[str],
               numeric_text: bool = False, floor_at_zero: bool = False) -> DataFrame:
    """``keep.., var_score_list, model_score``: intercept first, then each variable's points."""
    pts = []
    for v in variables:
        value, numeric = _text_input(df, v) if numeric_text else card_value(df, v.variable)
        pts.append(points_sql(v, value, numeric, floor_at_zero))
    lst = F.expr(f"array(CAST({int(intercept)} AS BIGINT), {', '.join(pts)})" if pts
                 else f"array(CAST({int(intercept)} AS BIGINT))")
    total = F.aggregate(lst, F.lit(0).cast(T.LongType()), lambda a, x: a + x)
    return df.select(*[col_of(k) for k in keep], lst.alias("var_score_list"), total.alias("model_score"))


def _text_input(df: DataFrame, v: CardVariable) -> tuple[str, bool]:
    """For request inputs: a variable is numeric if its card has no category bins."""
    numeric = not any(r.kind == "category" for r in v.rules)
    if v.variable not in df.columns:
        return ("CAST(NULL AS DOUBLE)" if numeric else "CAST(NULL AS STRING)"), numeric
    dtype = df.schema[v.variable].dataType
    if numeric:
        if isinstance(dtype, T.NumericType):
            return Q.clean_double(v.variable), True
        return Q.parse_double(v.variable), True
    return Q.clean_code(v.variable), False


def band_label_expr(value: Column, edges: list[float]) -> Column:
    """Left-closed band ``[lo,hi)`` of ``value`` among ``edges`` padded with -inf and inf."""
    full = [-math.inf, *sorted(edges), math.inf]
    labels = [f"[{fmt_number(a)},{fmt_number(b)})" for a, b in zip(full[:-1], full[1:])]
    expr = F.when(value.isNull(), F.lit(None).cast(T.StringType()))
    for (a, b), lab in zip(zip(full[:-1], full[1:]), labels):
        if b == math.inf:
            expr = expr.otherwise(F.lit(lab))
        else:
            expr = expr.when(value < F.lit(b), F.lit(lab))
    return expr


def band_labels(edges: list[float]) -> list[str]:
    full = [-math.inf, *sorted(edges), math.inf]
    return [f"[{fmt_number(a)},{fmt_number(b)})" for a, b in zip(full[:-1], full[1:])]


def coefficients(card_coefs: DataFrame, max_rows: int = 10_000) -> tuple[float, list[tuple[str, float]]]:
    """``(const, [(feature, coef), ...])`` in the table's row order, ``_woe`` suffix removed."""
    indexed = card_coefs.withColumn("_pos", F.monotonically_increasing_id())
    rows = sorted(collect_small(indexed, max_rows, "coefficients"), key=lambda r: r["_pos"])
    const = 0.0
    feats = []
    for r in rows:
        name = r["variable"]
        if name == "const":
            const = float(r["coef"])
        else:
            feats.append((name[:-4] if name.endswith("_woe") else name, float(r["coef"])))
    return const, feats


def points_card(woe: DataFrame, const: float, coefs: list[tuple[str, float]],
                scale: ScoreScale = ScoreScale()) -> DataFrame:
    """Integer points per bin (``-B * coef * woe``) plus the intercept (``A - B * const``),
    both truncated toward zero. Variables are numbered ``x1, x2, ...`` in coefficient order."""
    spark = woe.sparkSession
    cdf = spark.createDataFrame([(f, float(c), f"x{i + 1}", i + 1) for i, (f, c) in enumerate(coefs)],
                                "variable string, coef double, variable_no string, _ord int")
    bins = woe.select("variable", "bin", "woe").join(F.broadcast(cdf), "variable")
    pts = bins.select("variable_no", "variable", "bin", "woe",
                      trunc_toward_zero(F.lit(-scale.b) * F.col("coef") * F.col("woe")).alias("score"), "_ord")
    icp = spark.createDataFrame([("x0", "Intercept", None, None, 0)],
                                "variable_no string, variable string, bin string, woe double, _ord int")
    icp = icp.select("variable_no", "variable", "bin", "woe",
                     trunc_toward_zero(F.lit(scale.a - scale.b * const)).alias("score"), "_ord")
    return icp.unionByName(pts).select("variable_no", "variable", "bin", "woe", "score")


def linear_predictor(specs: list[BinSpec], lookup: dict[str, dict[str, float]], const: float,
                     coefs: list[tuple[str, float]]) -> Column:
    """``const + sum(coef * woe)`` with each feature's WOE looked up from its bin."""
    by_name = {s.variable: s for s in specs}
    eta = F.lit(float(const))
    for f, c in coefs:
        if f not in by_name:
            raise ValueError(f"coefficient for {f} has no bin specification")
        eta = eta + F.lit(float(c)) * by_name[f].lookup_expr(lookup.get(f, {}), 0.0)
    return eta
