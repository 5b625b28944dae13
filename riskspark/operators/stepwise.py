"""Stepwise feature selection for the logistic scorecard model.

A round is a forward step (add the candidate that best improves the criterion,
among fits with no negative slope) and, with more than one feature selected, a
backward step (remove the feature whose removal best improves the criterion).
All candidates of a step are fitted together (one data pass per Newton iteration,
see :mod:`riskspark.operators.logit`), warm-started from the current model.

Criteria: ``aic`` and ``bic`` are minimised; ``prsquared``, ``auc`` and ``ks``
(in-sample, of the predicted bad probability) are maximised - the best candidate
is taken, not the worst. AUC and KS of all candidates of a step come from one
exact AUC/KS job over their predictions. Ties go to the feature name first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators.logit import LogitFit, equal_rows, fit_many, predict_column

CRITERIA = {"aic": -1.0, "bic": -1.0, "prsquared": 1.0, "auc": 1.0, "ks": 1.0}  # +1: larger is better
RANK_CRITERIA = ("auc", "ks")
PARTITION_ROWS = 100_000


def rank_scores(data: DataFrame, label: str, fits: dict[str, LogitFit], criterion: str) -> dict[str, float]:
    """In-sample AUC or KS of every usable fit, from one job over all predictions."""
    from riskspark.operators.evaluation import auc_ks

    ok = {m: f for m, f in fits.items() if f.converged and not f.singular}
    if not ok:
        return {}
    preds = F.array(*[F.struct(F.lit(m).alias("m"), predict_column(f).alias("p")) for m, f in ok.items()])
    long = data.select(F.col(label).alias("_y"), F.explode(preds).alias("_c")).select(
        "_y", F.col("_c.m").alias("_m"), F.col("_c.p").alias("_p"))
    rows = auc_ks(long, "_p", "_y", ["_m"], negate=True).collect()
    return {r["_m"]: (float(r[criterion]) if r[criterion] is not None else math.nan) for r in rows}


def _value(f: LogitFit, criterion: str, null_ll: float | None, ranked: dict | None = None,
           name: str | None = None) -> float:
    if criterion in RANK_CRITERIA:
        return (ranked or {}).get(name, math.nan)
    if criterion == "aic":
        return f.aic
    if criterion == "bic":
        return f.bic
    if criterion == "prsquared":
        return 1.0 - f.loglik / null_ll if null_ll else math.nan
    raise ValueError(f"unknown criterion {criterion}; use one of {sorted(CRITERIA)}")


def _better(a: float, b: float, criterion: str) -> bool:
    """Is ``a`` strictly better than ``b``?"""
    if math.isnan(a):
        return False
    if math.isnan(b) or math.isinf(b):
        return True
    return a < b if CRITERIA[criterion] < 0 else a > b


def _start(fit_: LogitFit | None) -> dict[str, float]:
    if fit_ is None:
        return {}
    return {"const": float(fit_.coef[0]), **{k: float(v) for k, v in fit_.slopes().items()}}


def current_value(data: DataFrame, label: str, fit_: LogitFit, criterion: str, null_ll: float | None) -> float:
    if criterion in RANK_CRITERIA:
        return rank_scores(data, label, {"current": fit_}, criterion).get("current", math.nan)
    return _value(fit_, criterion, null_ll)


@dataclass
class StepResult:
    rows: list[dict]
    chosen: str | None
    fit: LogitFit | None
    fits: dict[str, LogitFit] = field(default_factory=dict)


def forward_step(data: DataFrame, label: str, selected: list[str], candidates: list[str],
                 current: LogitFit | None, criterion: str = "aic", null_ll: float | None = None,
                 current_score: float | None = None) -> StepResult:
    """Try adding each candidate; keep the best eligible one if it strictly improves."""
    models = {c: [*selected, c] for c in candidates}
    warm = _start(current)
    fits = fit_many(data, label, models, start={c: warm for c in candidates})
    ranked = rank_scores(data, label, fits, criterion) if criterion in RANK_CRITERIA else None
    if current_score is None:
        current_score = (current_value(data, label, current, criterion, null_ll) if current is not None
                         else math.inf * -CRITERIA[criterion])
    rows, best = [], None
    for c in sorted(candidates):
        f = fits[c]
        ok = f.converged and not f.singular
        score = _value(f, criterion, null_ll, ranked, c) if ok else math.nan
        eligible = ok and all(v >= 0 for v in f.coef[1:])
        rows.append(dict(candidate=c, score=score, eligible=eligible))
        if eligible and (best is None or _better(score, best[1], criterion)):
            best = (c, score)
    chosen = best[0] if best is not None and _better(best[1], current_score, criterion) else None
    for r in rows:
        r["chosen"] = r["candidate"] == chosen
    return StepResult(rows, chosen, fits[chosen] if chosen else None, fits)


def backward_step(data: DataFrame, label: str, selected: list[str], current: LogitFit,
                  criterion: str = "aic", null_ll: float | None = None,
                  current_score: float | None = None) -> StepResult:
    """Try removing each selected feature; drop the best removal if it strictly improves."""
    models = {r: [f for f in selected if f != r] for r in selected}
    warm = _start(current)
    fits = fit_many(data, label, models, start={r: warm for r in selected})
    ranked = rank_scores(data, label, fits, criterion) if criterion in RANK_CRITERIA else None
    if current_score is None:
        current_score = current_value(data, label, current, criterion, null_ll)
    rows, best = [], None
    for r in sorted(selected):
        f = fits[r]
        ok = f.converged and not f.singular
        score = _value(f, criterion, null_ll, ranked, r) if ok else math.nan
        rows.append(dict(removed=r, score=score))
        if ok and (best is None or _better(score, best[1], criterion)):
            best = (r, score)
    chosen = best[0] if best is not None and _better(best[1], current_score, criterion) else None
    for row in rows:
        row["chosen"] = row["removed"] == chosen
    return StepResult(rows, chosen, fits[chosen] if chosen else None, fits)


def significance_prune(data: DataFrame, label: str, features: list[str], pvalue: float = 0.05,
                       start: LogitFit | None = None) -> tuple[list[str], LogitFit | None, list[tuple[str, LogitFit]]]:
    """With two or more features: while any slope has ``p >= pvalue`` or is negative,
    drop the largest p-value (ties by name) and refit. A lone feature is not checked.

    Returns ``(kept, final fit, [(dropped feature, fit after the drop), ...])``.
    """
    feats = list(features)
    cur = start if start is not None else fit_many(data, label, {"m": feats})["m"]
    dropped = []
    while len(feats) >= 2:
        ps = cur.slope_p()
        slopes = cur.slopes()
        if not any((ps[f] >= pvalue or math.isnan(ps[f])) or slopes[f] < 0 for f in feats):
            break
        worst = sorted(feats, key=lambda f: (-(ps[f] if not math.isnan(ps[f]) else math.inf), f))[0]
        feats.remove(worst)
        cur = fit_many(data, label, {"m": feats}, start={"m": _start(cur)})["m"]
        dropped.append((worst, cur))
    return feats, cur, dropped


def select(data: DataFrame, label: str, candidates: list[str], start_features: list[str] | None = None,
           criterion: str = "aic", direction: str = "both", max_rounds: int = 35,
           pvalue: float = 0.05) -> tuple[list[str], list[dict], LogitFit | None]:
    """Stepwise search then significance pruning.

    Returns the final features, the event trace (``step, action, feature, score``)
    and the final fit.
    """
    if criterion not in CRITERIA:
        raise ValueError(f"unknown criterion {criterion}")
    if criterion in RANK_CRITERIA:  # ranks every row by itself
        return _search(data, label, candidates, start_features, criterion, direction, max_rounds, pvalue)
    counted = equal_rows(data, label, sorted({*candidates, *(start_features or [])})).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # each fit makes many passes, so a few distinct rows should not lie in many partitions
        return _search(counted.coalesce(counted.count() // PARTITION_ROWS + 1), label, candidates, start_features, criterion, direction, max_rounds, pvalue)
    finally:
        counted.unpersist()


def _search(data: DataFrame, label: str, candidates: list[str], start_features: list[str] | None, criterion: str,
            direction: str, max_rounds: int, pvalue: float) -> tuple[list[str], list[dict], LogitFit | None]:
    null_ll = None
    if criterion == "prsquared":
        null_ll = fit_many(data, label, {"null": []})["null"].loglik
    trace: list[dict] = []
    if direction == "backward":
        selected = list(candidates)
    else:
        selected = list(start_features or [])
    current = fit_many(data, label, {"m": selected})["m"] if selected else None
    score = (current_value(data, label, current, criterion, null_ll) if current is not None
             else math.inf * -CRITERIA[criterion])
    for _ in range(max_rounds):
        changed = False
        if direction in ("both", "forward"):
            remaining = [c for c in candidates if c not in selected]
            if remaining:
                step = forward_step(data, label, selected, remaining, current, criterion, null_ll, score)
                if step.chosen:
                    selected.append(step.chosen)
                    score = next(r["score"] for r in step.rows if r["candidate"] == step.chosen)
                    current, changed = step.fit, True
                    trace.append(dict(action="add", feature=step.chosen, score=score))
        if direction in ("both", "backward") and len(selected) > 1:
            step = backward_step(data, label, selected, current, criterion, null_ll, score)
            if step.chosen:
                selected.remove(step.chosen)
                score = next(r["score"] for r in step.rows if r["removed"] == step.chosen)
                current, changed = step.fit, True
                trace.append(dict(action="remove", feature=step.chosen, score=score))
        if not changed:
            break
    if len(selected) >= 2:
        kept, current, dropped = significance_prune(data, label, selected, pvalue, current)
        for feat, f in dropped:
            trace.append(dict(action="prune", feature=feat, score=current_value(data, label, f, criterion, null_ll)))
        selected = kept
    for i, t in enumerate(trace):
        t["step"] = i + 1
    return selected, trace, current
