"""URL filter: host rules first, then naive Bayes over segmented host names and path words.

Host names run words together (``cheapflights``). A unigram Viterbi search splits each
distinct host label into the words that are most probable together, with counts taken from a
corpus. Multinomial naive Bayes learns from the URLs that the rules decide, and judges the
rest. Counting and scoring are joins and sums over distinct hosts and path forms.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST_WORD = 20
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """(word, n) of the runs of ASCII letters in web pages, without their tags."""
    plain = F.translate(F.regexp_replace(F.col(text), "<[^>]*+>", " "), _CAPITALS, _SMALL)
    return texts.select(F.explode(F.split(plain, "[^a-z]++")).alias("word")).where(
        F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))


def best_split(label: str, known: dict[tuple[int, int], int], total: int) -> list[str]:
    """Most probable words of a label; ``known`` has the count of each known (start, length)."""
    unknown = -math.log(total + 1) - 5.0
    best, back = [0.0] + [-math.inf] * len(label), [0] * (len(label) + 1)
    for end in range(1, len(label) + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            n = known.get((start, end - start))
            gain = math.log(n / total) if n else unknown if end - start == 1 else -math.inf
            if best[start] + gain > best[end]:
                best[end], back[end] = best[start] + gain, start
    words, end = [], len(label)
    while end:
        words.append(label[back[end]:end])
        end = back[end]
    return words[::-1]


def segment(labels: DataFrame, words: DataFrame) -> DataFrame:
    """(label, word) for the words of each distinct ``label``.

    Hyphens and digits part its runs of letters; a label without two letters in a row stays whole.
    """
    total = words.agg(F.sum("n")).first()[0] or 1
    runs = labels.select("label", F.explode(F.expr(
        "CASE WHEN label RLIKE '[a-z]{2}' THEN regexp_extract_all(label, '[a-z]+|[^a-z_-]+', 0) ELSE array(label) END")).alias("run"))
    plain = runs.where("run RLIKE '^[a-z]{2,}$'").select(F.col("run").alias("label")).distinct()
    parts = plain.select("label", F.expr(
        f"explode(flatten(transform(sequence(1, length(label)), i -> transform(sequence(1, least({LONGEST_WORD}, length(label) - i + 1)),"
        " n -> struct(i - 1 AS at, n AS size, substr(label, i, n) AS word)))))").alias("part"))
    known = parts.select("label", "part.*").join(words, "word").groupBy("label").agg(F.collect_list(F.struct("at", "size", "n")).alias("known"))

    def run(frames):
        for frame in frames:
            found = [(label, w) for label, known in zip(frame["label"], frame["known"])
                     for w in best_split(label, {(k["at"], k["size"]): k["n"] for k in known}, total)]
            yield pd.DataFrame(found, columns=["run", "word"])

    split = known.mapInPandas(run, "run string, word string")
    return runs.join(split, "run", "left").select("label", F.coalesce("word", "run").alias("word"))


def judge(pages: DataFrame, rules: list[Rule], words: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, log_odds) per row of ``pages``.

    The longest fitting rule decides; elsewhere the classifier does, and blocks where its log
    odds are above 0. ``words`` has (word, n). Null URLs and those without ``://`` have an empty host and path;
    without any URL that a rule decides, all others are allowed.
    """
    rest = F.expr(f"CASE WHEN instr({url}, '://') > 0 THEN substr({url}, instr({url}, '://') + 3) ELSE '' END")
    rows = pages.select(F.col(key).alias("key"), F.coalesce(rest, F.lit("")).alias("rest")).select(
        "key", F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), _CAPITALS, _SMALL).alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    rows = rows.withColumns({"rule": name, "ruled": verdict, "form": F.regexp_replace("path", "[0-9]+", "#")})

    labels = rows.select("host").distinct().select("host", F.explode(F.split("host", "\\.")).alias("label")).where("label <> ''")
    hosts = labels.join(segment(labels.select("label").distinct(), words), "label").select("host", F.concat(F.lit("host:"), "word").alias("token"))
    forms = rows.select("form").distinct().select("form", F.explode(F.split(F.lower("form"), "[^a-z0-9#]+")).alias("word")).where(
        "word <> ''").select("form", F.concat(F.lit("path:"), "word").alias("token"))
    ruled = rows.where("ruled IS NOT NULL")
    blocked, allowed = (F.sum(F.when(F.col("ruled") == v, 1).otherwise(0)) for v in ("block", "allow"))
    counts = ruled.groupBy("host").agg(blocked.alias("b"), allowed.alias("a")).join(hosts, "host").select("token", "b", "a").union(
        ruled.groupBy("form").agg(blocked.alias("b"), allowed.alias("a")).join(forms, "form").select("token", "b", "a")
    ).groupBy("token").agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    b, a, size = (x or 0 for x in counts.agg(F.sum("b"), F.sum("a"), F.count("*")).first())
    pages_b, pages_a = (x or 0 for x in ruled.agg(blocked, allowed).first())
    prior = math.log((pages_b + 1) / (pages_a + 1)) if pages_b + pages_a else 0.0
    weights = counts.select("token", (F.log((F.col("b") + 1) / (b + size + 1)) - F.log((F.col("a") + 1) / (a + size + 1))).alias("weight"))
    by_host = hosts.join(weights, "token").groupBy("host").agg(F.sum("weight").alias("host_weight"))
    by_form = forms.join(weights, "token").groupBy("form").agg(F.sum("weight").alias("form_weight"))
    scored = rows.join(by_host, "host", "left").join(by_form, "form", "left").withColumn(
        "log_odds", F.lit(prior) + F.coalesce("host_weight", F.lit(0.0)) + F.coalesce("form_weight", F.lit(0.0)))
    return scored.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce(
        "ruled", F.when(F.col("log_odds") > 0, "block").otherwise("allow")).alias("verdict"), "log_odds")
