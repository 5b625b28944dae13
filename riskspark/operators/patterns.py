"""Logistic models on counted patterns: many groups at once, each on its own rows.

Loans with equal inputs add the same terms to a likelihood, so they are counted first and weigh
by their number. A Newton iteration is then one aggregate over the counts for all groups
together, in SQL expressions; a few dozen sums per group reach the driver, which solves the
small systems.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_GROUPS = 100_000
LARGEST = 500.0  # log-odds beyond this only arise where no finite maximum exists


def log_odds(beta: Column, features: list[str]) -> Column:
    """Intercept plus coefficient times feature, from an array of coefficients."""
    total = beta[0]
    for i, name in enumerate(features, 1):
        total = total + beta[i] * F.col(name)
    return total


def _step(beta: np.ndarray, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    # columns without spread, or equal to others, keep coefficients of 0 in the least-squares solution
    scale = np.sqrt(np.maximum(np.diag(hessian), 1e-300))
    return np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale, rcond=1e-11)[0] / scale


def fit_groups(counts: DataFrame, group: str, features: list[str], max_iter: int = 50, tol: float = 1e-9) -> dict:
    """``{group: coefficients}`` (intercept first) of an unpenalised logit fitted to each group's ``good`` and ``bad`` counts.

    Groups with one class or none are left out. Features that add nothing to the others get the smallest coefficients
    that reach the maximum, so predictions are defined even if all rows of a group are alike. ``counts`` is read once
    per iteration: write or cache it first.
    """
    names = [None, *features]
    term = lambda name: F.lit(1.0) if name is None else F.col(name)
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    classes = counts.groupBy(group).agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad > 0 AND good > 0")
    found = classes.limit(MAX_GROUPS + 1).collect()
    if len(found) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} groups to fit")
    beta = {r[group]: np.array([np.log(r.bad / r.good), *[0.0] * len(features)]) for r in found}
    best = {g: (-np.inf, b) for g, b in beta.items()}
    active = set(beta)
    spark, kind = counts.sparkSession, counts.schema[group].dataType.simpleString()
    for _ in range(max_iter):
        if not active:
            break
        current = spark.createDataFrame([(g, beta[g].tolist()) for g in sorted(active)], f"`{group}` {kind}, _beta array<double>")
        rows = counts.join(F.broadcast(current), group).withColumn("_eta", log_odds(F.col("_beta"), features))
        rows = rows.withColumn("_p", 1.0 / (1.0 + F.exp(-F.col("_eta")))).withColumn("_n", F.col("good") + F.col("bad"))
        rest, weight = F.col("bad") - F.col("_n") * F.col("_p"), F.col("_n") * F.col("_p") * (1.0 - F.col("_p"))
        # log(1 + exp(eta)) without overflow
        softplus = F.greatest("_eta", F.lit(0.0)) + F.log1p(F.exp(-F.abs("_eta")))
        sums = rows.groupBy(group).agg(
            F.sum(F.col("bad") * F.col("_eta") - F.col("_n") * softplus).alias("_ll"), F.array(*(F.sum(rest * term(n)) for n in names)).alias("_g"),
            F.array(*(F.sum(weight * term(names[i]) * term(names[j])) for i, j in pairs)).alias("_h"))
        for r in sums.collect():
            g, hessian = r[group], np.zeros((len(names), len(names)))
            for (i, j), value in zip(pairs, r._h):
                hessian[i, j] = hessian[j, i] = value
            reached, last = best[g]
            if r._ll < reached - 1e-9 * abs(reached):
                beta[g] = (beta[g] + last) / 2  # the step went too far
                continue
            best[g] = (r._ll, beta[g])
            step = _step(beta[g], np.array(r._g), hessian)
            beta[g] = beta[g] + step
            if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(beta[g]))) or np.max(np.abs(beta[g])) > LARGEST:
                active.discard(g)
    return beta
