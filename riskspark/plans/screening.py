"""Feature screening on agreed bins: WOE tables, dev/OOT stability and the IV/PSI screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.operators import woe as W
from riskspark.plans.sample import agreed_specs, dev_sample, loans, oot_sample
from riskspark.session import job_dir
from riskspark.sources.sinks import dataset_tag, write_table


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, WOE and IV per agreed bin of every feature on the development sample."""
    return W.woe_table(dev_sample(spark, data_dir), "label", agreed_specs(spark, data_dir))


def bin_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agreed bin: development and out-of-time share, bad rate, WOE and PSI."""
    specs = agreed_specs(spark, data_dir)
    return W.bin_stability(dev_sample(spark, data_dir), oot_sample(spark, data_dir), "label", specs)


def iv_psi_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: IV on both samples, summed PSI, drop flag and rank."""
    specs = agreed_specs(spark, data_dir)
    stab = W.bin_stability(dev_sample(spark, data_dir), oot_sample(spark, data_dir), "label", specs)
    return W.iv_psi_summary(stab, variables=[s.variable for s in specs]).select(
        "variable", "train_total_iv", "oot_total_iv", "train_oot_psi", "dropped", "rank")


def feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The everyday screen: bins both samples on agreed breaks, writes the bin
    comparison, the feature screen and the drop list, and returns the screen."""
    specs = agreed_specs(spark, data_dir)
    stab = W.bin_stability(dev_sample(spark, data_dir), oot_sample(spark, data_dir), "label", specs)
    out = job_dir(spark, "feature_screen", dataset_tag(data_dir))
    stab = write_table(stab, f"{out}/bin_comparison")
    screen = W.iv_psi_summary(stab, variables=[s.variable for s in specs]).select(
        "variable", "train_total_iv", "oot_total_iv", "train_oot_psi", "dropped", "n_bins")
    screen = write_table(screen, f"{out}/feature_screen")
    write_table(screen.filter("dropped").select("variable"), f"{out}/drop_list")
    return screen


def feature_psi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of every agreed feature per later month against all development-period loans.

    Reference and month shares come from one counting pass keyed by month; the
    reference counts are broadcast-sized (features x bins) and joined back.
    """
    from riskspark.functions.bins import binned_long
    from riskspark.functions.columns import utc_month

    specs = agreed_specs(spark, data_dir)
    base = loans(spark, data_dir).filter(F.col("applied_at").isNotNull()).withColumn(
        "month", utc_month("applied_at"))
    long = binned_long(base, specs, ["cohort", "month"])
    counts = long.groupBy("cohort", "month", "variable", "bin").agg(F.count(F.lit(1)).alias("n"))
    # both branches below read the same aggregate; Spark reuses its shuffle
    ref = (counts.filter(F.col("cohort") == "dev").groupBy("variable", "bin").agg(F.sum("n").alias("ref_n")))
    ref_tot = ref.groupBy("variable").agg(F.sum("ref_n").alias("ref_total"))
    ref = ref.join(ref_tot, "variable").select("variable", "bin", (F.col("ref_n") / F.col("ref_total")).alias("d"))
    mon = counts.filter(F.col("cohort") == "oot").select("month", "variable", "bin", "n")
    mon_tot = mon.groupBy("month", "variable").agg(F.sum("n").alias("rows"))
    months = mon_tot.select("month", "variable", "rows")
    # every (month, variable) meets every bin seen on either side; absent shares are 0
    grid = months.join(F.broadcast(ref.select("variable", "bin")), "variable").select("month", "variable", "bin") \
        .unionByName(mon.select("month", "variable", "bin")).distinct()
    j = (grid.join(mon, ["month", "variable", "bin"], "left")
         .join(F.broadcast(ref), ["variable", "bin"], "left")
         .join(months, ["month", "variable"]))
    o = F.coalesce(F.col("n"), F.lit(0)) / F.col("rows")
    d = F.coalesce(F.col("d"), F.lit(0.0))
    res = j.groupBy("variable", "month").agg(F.first("rows").alias("rows"), F.sum(W.psi_term(d, o)).alias("psi"))
    return res.select("variable", "month", F.col("rows").cast(T.LongType()), "psi")


def _value_case(kind: str) -> str:
    from riskspark.sources.tables import LOAN_BOOK
    from pyspark.sql import types as T2
    cols = [f.name for f in LOAN_BOOK.fields
            if (kind == "num" and isinstance(f.dataType, (T2.DoubleType, T2.IntegerType)))
            or (kind == "txt" and isinstance(f.dataType, T2.StringType))]
    cast = "CAST(d.{c} AS DOUBLE)" if kind == "num" else "d.{c}"
    return "CASE b.variable " + " ".join(f"WHEN '{c}' THEN {cast.format(c=c)}" for c in cols) + " END"


_DEV_SQL = "applied_at < TIMESTAMPTZ '2021-07-01 00:00:00+00'"
_OOT_SQL = "applied_at >= TIMESTAMPTZ '2021-07-01 00:00:00+00'"
_LABELLED_SQL = "(reported_dpd >= 14 OR reported_dpd <= 0)"


def _binned_sql(where: str) -> str:
    """CTEs ending in ``binned(variable, loan_id, y, month, is_dev, bin)``: every loan-book row
    matching ``where`` in its agreed bin of every bin_breaks variable."""
    return f"""
rows_in AS (
  SELECT *, CASE WHEN reported_dpd >= 14 THEN 1 ELSE 0 END AS y,
         strftime(applied_at AT TIME ZONE 'UTC', '%Y-%m') AS month, {_DEV_SQL} AS is_dev
  FROM loan_book WHERE {where}),
v AS (
  SELECT b.variable, b.breaks, b.special_values, b.groups, d.loan_id, d.y, d.month, d.is_dev,
         {_value_case('num')} AS num, NULLIF(upper(trim({_value_case('txt')})), '') AS txt
  FROM rows_in d, bin_breaks b),
binned AS (
  SELECT variable, loan_id, y, month, is_dev,
    CASE WHEN groups IS NULL THEN
      CASE WHEN num IS NULL OR isnan(num) THEN 'missing'
           WHEN list_contains(special_values, num) THEN CAST(num AS VARCHAR)
           ELSE '[' || CAST(list_concat(['-inf'::DOUBLE], breaks, ['inf'::DOUBLE])
                            [len(list_filter(breaks, lambda x: x <= num)) + 1] AS VARCHAR)
                || ',' || CAST(list_concat(['-inf'::DOUBLE], breaks, ['inf'::DOUBLE])
                            [len(list_filter(breaks, lambda x: x <= num)) + 2] AS VARCHAR) || ')' END
    ELSE
      CASE WHEN txt IS NULL THEN 'missing'
           ELSE coalesce(list_filter(groups, lambda g: list_contains(
                   list_transform(string_split(g, '%,%'), lambda m: upper(trim(m))), txt))[1], txt) END
    END AS bin
  FROM v)"""


def _woe_sql(where: str) -> str:
    """WOE table (zero counts read 0.9) of the labelled rows matching ``where``."""
    return f"""
WITH {_binned_sql(f"{where} AND {_LABELLED_SQL}")},
c AS (SELECT variable, bin, count(*) AS count, count(*) FILTER (WHERE y = 0) AS good,
             count(*) FILTER (WHERE y = 1) AS bad FROM binned GROUP BY variable, bin),
a AS (SELECT *, CASE WHEN good = 0 THEN 0.9 ELSE good END AS ga, CASE WHEN bad = 0 THEN 0.9 ELSE bad END AS ba
      FROM c),
s AS (SELECT *, ba / sum(ba) OVER (PARTITION BY variable) AS db, ga / sum(ga) OVER (PARTITION BY variable) AS dg,
             count / sum(count) OVER (PARTITION BY variable) AS count_distr FROM a)
SELECT variable, bin, count, count_distr, good, bad, bad / count AS badprob, ln(db / dg) AS woe,
       (db - dg) * ln(db / dg) AS bin_iv, sum((db - dg) * ln(db / dg)) OVER (PARTITION BY variable) AS total_iv
FROM s
"""


# Reference SQL (DuckDB) for the WOE table on agreed bins (development loans).
WOE_TABLE_SQL = _woe_sql(_DEV_SQL)

# Reference SQL (DuckDB) for per-bin stability: the development and out-of-time WOE
# tables side by side, with the per-bin stability index.
BIN_STABILITY_SQL = f"""
WITH t AS ({_woe_sql(_DEV_SQL)}), o AS ({_woe_sql(_OOT_SQL)})
SELECT coalesce(t.variable, o.variable) AS variable, coalesce(t.bin, o.bin) AS bin,
       t.count AS train_count, t.count_distr AS train_count_distr, t.badprob AS train_badprob,
       t.woe AS train_woe, t.total_iv AS train_total_iv,
       o.count AS oot_count, o.count_distr AS oot_count_distr, o.badprob AS oot_badprob,
       o.woe AS oot_woe, o.total_iv AS oot_total_iv,
       (t.count_distr - o.count_distr) * ln((t.count_distr + 0.001) / (o.count_distr + 0.001)) AS train_oot_psi
FROM t FULL OUTER JOIN o ON t.variable = o.variable AND t.bin = o.bin
"""

# Reference SQL (DuckDB) for the feature screen: per variable IV on each side, summed
# stability index, drop flag and rank.
IV_PSI_SCREEN_SQL = f"""
WITH bs AS ({BIN_STABILITY_SQL}),
a AS (SELECT variable, max(train_total_iv) AS train_total_iv, max(oot_total_iv) AS oot_total_iv,
             coalesce(sum(train_oot_psi), 0) AS train_oot_psi FROM bs GROUP BY variable),
f AS (SELECT b.variable, a.train_total_iv, a.oot_total_iv, coalesce(a.train_oot_psi, 0) AS train_oot_psi
      FROM bin_breaks b LEFT JOIN a ON a.variable = b.variable)
SELECT variable, train_total_iv, oot_total_iv, train_oot_psi,
       (train_total_iv < 0.02 OR train_oot_psi > 0.15) AS dropped,
       CAST(row_number() OVER (ORDER BY train_total_iv DESC NULLS LAST, train_oot_psi DESC, variable) AS INTEGER)
         AS rank
FROM f
"""

# Reference SQL (DuckDB) for monthly feature stability: every later month's bin shares
# against all development-period rows, labelled or not; a bin absent on one side has share 0.
FEATURE_PSI_BY_MONTH_SQL = f"""
WITH {_binned_sql("applied_at IS NOT NULL")},
ref AS (SELECT variable, bin, count(*) / sum(count(*)) OVER (PARTITION BY variable) AS d
        FROM binned WHERE is_dev GROUP BY variable, bin),
mon AS (SELECT variable, month, bin, count(*) AS n FROM binned WHERE NOT is_dev GROUP BY variable, month, bin),
mt AS (SELECT variable, month, sum(n) AS rows FROM mon GROUP BY variable, month),
ms AS (SELECT mon.variable, mon.month, mon.bin, mon.n / mt.rows AS o
       FROM mon JOIN mt ON mon.variable = mt.variable AND mon.month = mt.month),
grid AS (SELECT mt.variable, mt.month, mt.rows, ref.bin FROM mt JOIN ref ON mt.variable = ref.variable
         UNION
         SELECT ms.variable, ms.month, mt.rows, ms.bin FROM ms JOIN mt ON ms.variable = mt.variable
           AND ms.month = mt.month)
SELECT g.variable, g.month, CAST(g.rows AS BIGINT) AS rows,
       sum((coalesce(r.d, 0) - coalesce(ms.o, 0)) * ln((coalesce(r.d, 0) + 0.001) / (coalesce(ms.o, 0) + 0.001)))
         AS psi
FROM grid g LEFT JOIN ref r ON g.variable = r.variable AND g.bin = r.bin
     LEFT JOIN ms ON g.variable = ms.variable AND g.month = ms.month AND g.bin = ms.bin
GROUP BY g.variable, g.month, g.rows
"""

_SCALE_A_SQL = "(600 + 100 / ln(2) * ln(0.04))"
_SCALE_B_SQL = "(100 / ln(2))"
_COEFS_SQL = """
cc AS (SELECT variable, coef, row_number() OVER () AS rn FROM card_coefs),
feat AS (SELECT regexp_replace(variable, '_woe$', '') AS variable, coef,
                row_number() OVER (ORDER BY rn) AS k FROM cc WHERE variable <> 'const'),
konst AS (SELECT coalesce(max(coef) FILTER (WHERE variable = 'const'), 0) AS c FROM cc)"""

# Reference SQL (DuckDB) for the points card: intercept A - B const and -B coef woe per
# development bin, truncated toward zero; variables numbered in coefficient-table order.
POINTS_CARD_SQL = f"""
WITH w AS ({_woe_sql(_DEV_SQL)}), {_COEFS_SQL}
SELECT 'x0' AS variable_no, 'Intercept' AS variable, CAST(NULL AS VARCHAR) AS bin, CAST(NULL AS DOUBLE) AS woe,
       CAST(trunc({_SCALE_A_SQL} - {_SCALE_B_SQL} * c) AS BIGINT) AS score FROM konst
UNION ALL
SELECT 'x' || f.k, f.variable, w.bin, w.woe, CAST(trunc(-{_SCALE_B_SQL} * f.coef * w.woe) AS BIGINT)
FROM feat f JOIN w ON w.variable = f.variable
"""

# Reference SQL (DuckDB) for the model's bad probability and its unrounded score on
# every loan: WOE from development bins (unseen bins 0), logistic link, score scale.
PROBABILITY_TO_SCORE_SQL = f"""
WITH {_binned_sql("TRUE")},
w AS ({_woe_sql(_DEV_SQL)}), {_COEFS_SQL},
eta AS (SELECT b.loan_id, sum(f.coef * coalesce(w.woe, 0)) AS s
        FROM binned b JOIN feat f ON f.variable = b.variable
        LEFT JOIN w ON w.variable = b.variable AND w.bin = b.bin GROUP BY b.loan_id),
p AS (SELECT l.loan_id, 1 / (1 + exp(-((SELECT c FROM konst) + coalesce(e.s, 0)))) AS p
      FROM loan_book l LEFT JOIN eta e ON e.loan_id = l.loan_id)
SELECT loan_id, p, {_SCALE_A_SQL} - {_SCALE_B_SQL} * ln(p / (1 - p)) AS score FROM p
"""

# Reference SQL (DuckDB) comparing each loan's card total (points of its bins, 0 for
# bins empty in development, plus the intercept) with the unrounded model score.
CARD_VS_PROBABILITY_GAP_SQL = f"""
WITH {_binned_sql("TRUE")}, {_COEFS_SQL},
pc AS ({POINTS_CARD_SQL}),
cs AS (SELECT b.loan_id, sum(coalesce(pc.score, 0)) AS pts
       FROM binned b JOIN feat f ON f.variable = b.variable
       LEFT JOIN pc ON pc.variable = b.variable AND pc.bin = b.bin GROUP BY b.loan_id),
ps AS ({PROBABILITY_TO_SCORE_SQL}),
j AS (SELECT ps.loan_id, ps.score AS exact_score,
             CAST((SELECT score FROM pc WHERE variable = 'Intercept') + coalesce(cs.pts, 0) AS BIGINT) AS card_score
      FROM ps LEFT JOIN cs ON cs.loan_id = ps.loan_id)
SELECT loan_id, exact_score, card_score, exact_score - card_score AS gap,
       abs(exact_score - card_score) < 1 + (SELECT count(*) FROM feat) AS within
FROM j
"""

# Reference SQL (DuckDB) for the WOE encoding: every labelled, dated loan with one
# <variable>_woe column per bin_breaks variable; bins empty in development give 0.
WOE_ENCODE_SQL = f"""
WITH {_binned_sql(f"applied_at IS NOT NULL AND {_LABELLED_SQL}")},
w AS ({_woe_sql(_DEV_SQL)}),
e AS (SELECT b.loan_id, CASE WHEN b.is_dev THEN 'dev' ELSE 'oot' END AS cohort, CAST(b.y AS INTEGER) AS label,
             b.variable || '_woe' AS col, coalesce(w.woe, 0.0) AS woe
      FROM binned b LEFT JOIN w ON w.variable = b.variable AND w.bin = b.bin)
PIVOT e ON col USING first(woe) GROUP BY loan_id, cohort, label
"""
