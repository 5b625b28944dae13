"""How well the card did live: online scores against what became of the loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import label_from_dpd
from riskspark.operators import card as C
from riskspark.operators import evaluation as E
from riskspark.operators.requests import NUMERIC_FIELDS, parse_requests
from riskspark.plans.ingest import PARSE_SCORE_REQUESTS_SQL
from riskspark.plans.sample import loan_book
from riskspark.plans.scoring import CARD_POINTS_SQL, deployed_card
from riskspark.sources.tables import LOAN_BOOK, read_table

ALL = "*"  # group of all channels; a channel's own group starts with =


def judged_requests(requests: DataFrame, loans: DataFrame, card: tuple) -> DataFrame:
    """``channel, live, book, label``: each labelled loan with its latest valid request.

    ``live`` is the request's score and ``book`` that of the loan's own row. Retried requests are equal rows and
    change nothing, as the latest request of a loan is a maximum.
    """
    parsed = parse_requests(requests.where(F.col("loan_id").isNotNull()), keep=("channel",)).where("valid")
    live = C.apply_card(parsed, *card, ["loan_id", "received_at", "request_id", "channel"], numeric_text=True)
    latest = live.groupBy("loan_id").agg(F.max(F.struct("received_at", "request_id", "channel", F.col("model_score").alias("live"))).alias("r"))
    book = C.apply_card(loans, *card, ["loan_id", label_from_dpd("reported_dpd").alias("label")]).where(F.col("label").isin(0, 1))
    return latest.join(book, "loan_id").select(F.upper(F.trim("r.channel")).alias("channel"), "r.live", F.col("model_score").alias("book"), "label")


def live_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request channel, and for all together (channel NULL): outcome, AUC and KS of the live scores, and how far
    they are from the scores of the loan book."""
    judged = judged_requests(read_table(spark, data_dir, "score_requests"), loan_book(spark, data_dir), deployed_card(spark, data_dir))
    groups = F.explode(F.array(F.lit(ALL), F.concat(F.lit("="), F.coalesce("channel", F.lit("")))))
    gap = F.col("live") - F.col("book")
    counts = judged.select(groups.alias("of"), "*").groupBy("of", F.col("live").alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("bad"), F.count_if(F.col("label") == 0).alias("good"),
        F.count_if(gap != 0).alias("differing"), F.sum(gap).alias("gap"))
    gaps = counts.groupBy("of").agg(F.sum("differing").alias("differing"), F.sum("gap").alias("gap"))
    rates = E.auc_ks_from_cumulative(E.cumulative(counts.select("of", "score", "bad", "good"), ["of"]), ["of"])
    always = spark.createDataFrame([(ALL,)], "of string")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return always.join(rates.join(gaps, "of"), "of", "full").select(
        F.when(F.col("of") != ALL, F.substring("of", 2, 1 << 20)).alias("channel"), zero("cnt").alias("cnt"), zero("bad").alias("bad"),
        F.try_divide("bad", "cnt").alias("bad_rate"), "auc", "ks", zero("differing").alias("differing"), F.try_divide("gap", "cnt").alias("mean_diff"))


def _request_points_sql() -> str:
    """The card's reference SQL over parsed requests, which have some of a loan's columns."""
    given = {*NUMERIC_FIELDS, "home_status"}
    columns = ", ".join(f.name if f.name in given else "request_id AS loan_id" if f.name == "loan_id" else
                        f"CAST(NULL AS {'VARCHAR' if f.dataType.simpleString() == 'string' else 'DOUBLE'}) AS {f.name}" for f in LOAN_BOOK.fields)
    return CARD_POINTS_SQL.replace("FROM loan_book l, vars v", f"FROM (SELECT {columns} FROM ({PARSE_SCORE_REQUESTS_SQL}) WHERE valid) l, vars v")


# Reference SQL (DuckDB): each labelled loan's latest valid request, rated per channel and over all.
LIVE_SCORE_BACKTEST_SQL = f"""
WITH valid AS (SELECT p.request_id, p.received_at, p.loan_id, upper(trim(r.channel)) AS channel
               FROM ({PARSE_SCORE_REQUESTS_SQL}) p JOIN (SELECT DISTINCT request_id, channel FROM score_requests) r USING (request_id) WHERE p.valid),
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY received_at DESC, request_id DESC) = 1),
j AS (SELECT l.channel, q.model_score AS live, k.model_score AS book, CASE WHEN b.reported_dpd >= 14 THEN 1 ELSE 0 END AS y
      FROM latest l JOIN loan_book b USING (loan_id) JOIN ({_request_points_sql()}) q ON q.loan_id = l.request_id
      JOIN ({CARD_POINTS_SQL}) k ON k.loan_id = l.loan_id WHERE b.reported_dpd >= 14 OR b.reported_dpd <= 0),
g AS (SELECT channel, false AS whole, live, book, y FROM j UNION ALL SELECT NULL, true, live, book, y FROM j),
c AS (SELECT channel, whole, live, sum(y) AS bad, sum(1 - y) AS good FROM g GROUP BY ALL),
cum AS (SELECT *, sum(bad) OVER w AS cb, sum(good) OVER w AS cg, sum(bad) OVER (PARTITION BY whole, channel) AS tb,
               sum(good) OVER (PARTITION BY whole, channel) AS tg FROM c WINDOW w AS (PARTITION BY whole, channel ORDER BY live)),
a AS (SELECT channel, whole, CASE WHEN max(tb) > 0 AND max(tg) > 0 THEN sum(bad * (tg - cg + good / 2.0)) / (max(tb) * max(tg)) END AS auc,
             CASE WHEN max(tb) > 0 AND max(tg) > 0 THEN max(abs(cb / tb - cg / tg)) END AS ks FROM cum GROUP BY ALL)
SELECT g.channel, count(*) AS cnt, CAST(sum(y) AS BIGINT) AS bad, sum(y) / count(*) AS bad_rate, any_value(a.auc) AS auc, any_value(a.ks) AS ks,
       count(*) FILTER (WHERE live <> book) AS differing, avg(live - book) AS mean_diff
FROM g JOIN a ON a.whole = g.whole AND a.channel IS NOT DISTINCT FROM g.channel GROUP BY g.channel, g.whole
"""
