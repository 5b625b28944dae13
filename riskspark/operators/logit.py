"""Unpenalised logistic regression fitted by Newton's method, many models at once.

Each Newton iteration is one distributed pass: a ``mapInPandas`` task computes,
for every model still being fitted, the gradient, Hessian and log-likelihood of
its partition with NumPy on Arrow batches, and Spark sums those per model. Only
the summed statistics - a few hundred numbers per model - reach the driver, which
solves the small Newton systems. Fitting every stepwise candidate of a round in
the same pass costs one scan per iteration instead of one scan per candidate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = "_rows"  # how many equal rows a row stands for


def equal_rows(data: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Each distinct row of the label and ``features`` once, with its number in ``ROWS``.

    Binned features have few distinct values, so fits on this table cost far less than on all rows.
    """
    return data.groupBy(label, *features).agg(F.count(F.lit(1)).alias(ROWS))


@dataclass
class LogitFit:
    """A fitted model; ``coef[0]`` is the intercept (``const``)."""

    features: list[str]
    coef: np.ndarray
    hessian: np.ndarray
    loglik: float
    n: int
    converged: bool
    iterations: int
    singular: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.features) + 1

    @property
    def aic(self) -> float:
        return -2.0 * self.loglik + 2.0 * self.k

    @property
    def bic(self) -> float:
        return -2.0 * self.loglik + self.k * math.log(self.n) if self.n > 0 else math.nan

    @property
    def std_err(self) -> np.ndarray:
        try:
            cov = np.linalg.inv(self.hessian)
            return np.sqrt(np.clip(np.diag(cov), 0, None))
        except np.linalg.LinAlgError:
            return np.full(self.k, np.nan)

    @property
    def z(self) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.coef / self.std_err

    @property
    def p_values(self) -> np.ndarray:
        """Two-sided Wald p-values from the normal distribution."""
        return np.array([math.erfc(abs(z) / math.sqrt(2.0)) if np.isfinite(z) else math.nan for z in self.z])

    def slopes(self) -> dict[str, float]:
        return dict(zip(self.features, self.coef[1:]))

    def slope_p(self) -> dict[str, float]:
        return dict(zip(self.features, self.p_values[1:]))

    def summary_rows(self) -> list[tuple]:
        names = ["const", *self.features]
        se, z, p = self.std_err, self.z, self.p_values
        return [(n, float(c), float(s), float(zz), float(pp)) for n, c, s, zz, pp in zip(names, self.coef, se, z, p)]


def _partition_stats(columns: list[str], label: str, models: dict[str, tuple[list[int], list[float]]]):
    """The per-partition function: yields ``model, pos, value`` rows of summed
    gradient (pos 0..k-1), Hessian (k..k+k*k-1), log-likelihood and row count."""
    def run(batches):
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            y = pdf[label].to_numpy(dtype=np.float64)
            r = pdf[ROWS].to_numpy(dtype=np.float64) if ROWS in pdf else np.ones(len(y))
            x_all = pdf[columns].to_numpy(dtype=np.float64) if columns else np.zeros((len(pdf), 0))
            for name, (idx, beta) in models.items():
                x = np.column_stack([np.ones(len(y)), x_all[:, idx]]) if idx else np.ones((len(y), 1))
                b = np.asarray(beta, dtype=np.float64)
                eta = x @ b
                p = 0.5 * (1.0 + np.tanh(0.5 * eta))  # stable logistic
                w = r * p * (1.0 - p)
                g = x.T @ (r * (y - p))
                h = (x * w[:, None]).T @ x
                ll = float(np.sum(r * (y * eta - np.logaddexp(0.0, eta))))
                vec = np.concatenate([g, h.ravel(), [ll, float(r.sum())]])
                acc[name] = acc[name] + vec if name in acc else vec
        if not acc:
            return
        names, pos, vals = [], [], []
        for name, vec in acc.items():
            names.extend([name] * len(vec))
            pos.extend(range(len(vec)))
            vals.extend(vec.tolist())
        yield pd.DataFrame({"model": names, "pos": np.asarray(pos, dtype=np.int32),
                            "value": np.asarray(vals, dtype=np.float64)})
    return run


def _pass(data: DataFrame, columns: list[str], label: str,
          models: dict[str, tuple[list[int], list[float]]]) -> dict[str, np.ndarray]:
    stats = data.mapInPandas(_partition_stats(columns, label, models), "model string, pos int, value double")
    rows = stats.groupBy("model", "pos").agg(F.sum("value").alias("value")).collect()
    out: dict[str, dict[int, float]] = {}
    for r in rows:
        out.setdefault(r["model"], {})[int(r["pos"])] = float(r["value"])
    return {m: np.array([d[i] for i in range(len(d))]) for m, d in out.items()}


def fit_many(data: DataFrame, label: str, models: dict[str, list[str]],
             start: dict[str, dict[str, float]] | None = None, max_iter: int = 35,
             tol: float = 1e-8) -> dict[str, LogitFit]:
    """Fit every model (a feature list each, intercept added) on ``data``.

    ``data`` holds the 0/1 label and NULL-free double features, and may come from
    :func:`equal_rows`; cache it when fitting repeatedly. ``start`` gives warm-start coefficients by feature name
    (``const`` for the intercept). Models whose Hessian becomes singular are
    returned with ``singular=True``; models still moving after ``max_iter``
    iterations with ``converged=False``.
    """
    columns = sorted({f for fs in models.values() for f in fs})
    col_idx = {c: i for i, c in enumerate(columns)}
    beta: dict[str, np.ndarray] = {}
    for m, fs in models.items():
        s = (start or {}).get(m, {})
        beta[m] = np.array([s.get("const", 0.0), *[s.get(f, 0.0) for f in fs]], dtype=np.float64)
    prev_ll: dict[str, float] = {}
    prev_beta: dict[str, np.ndarray] = {}
    done: dict[str, LogitFit] = {}
    active = set(models)
    data = data.select(label, *columns, *[c for c in data.columns if c == ROWS])
    for it in range(1, max_iter + 1):
        if not active:
            break
        spec = {m: ([col_idx[f] for f in models[m]], beta[m].tolist()) for m in active}
        stats = _pass(data, columns, label, spec)
        for m in sorted(active):
            k = len(models[m]) + 1
            vec = stats.get(m)
            if vec is None:  # no rows at all
                done[m] = LogitFit(models[m], beta[m], np.zeros((k, k)), math.nan, 0, False, it, singular=True)
                continue
            g, h = vec[:k], vec[k:k + k * k].reshape(k, k)
            ll, n = vec[k + k * k], int(round(vec[k + k * k + 1]))
            if m in prev_ll and ll < prev_ll[m] - 1e-10 and m in prev_beta:
                if it == max_iter:
                    done[m] = LogitFit(models[m], prev_beta[m], h, prev_ll[m], n, False, it)
                    continue
                # overshoot: halve the last step and evaluate again
                beta[m] = 0.5 * (beta[m] + prev_beta[m])
                continue
            try:
                step = np.linalg.solve(h, g)
                if not np.all(np.isfinite(step)) or np.linalg.cond(h) > 1e14:
                    raise np.linalg.LinAlgError("ill-conditioned")
            except np.linalg.LinAlgError:
                done[m] = LogitFit(models[m], beta[m], h, ll, n, False, it, singular=True)
                continue
            if np.max(np.abs(step)) < tol:
                done[m] = LogitFit(models[m], beta[m] + step, h, ll, n, True, it)
                continue
            if it == max_iter:
                done[m] = LogitFit(models[m], beta[m], h, ll, n, False, it)
                continue
            prev_ll[m], prev_beta[m] = ll, beta[m].copy()
            beta[m] = beta[m] + step
        active -= set(done)
    return done


def fit(data: DataFrame, label: str, features: list[str], max_iter: int = 35) -> LogitFit:
    return fit_many(data, label, {"m": features}, max_iter=max_iter)["m"]


def summary_frame(spark, fit_: LogitFit) -> DataFrame:
    """``variable, coef, std_err, z, p_value, aic, bic, n``: one row per term plus ``_model``."""
    rows = [(n, c, s, z, p, None, None, None) for n, c, s, z, p in fit_.summary_rows()]
    rows.append(("_model", None, None, None, None, float(fit_.aic), float(fit_.bic), int(fit_.n)))
    return spark.createDataFrame(rows, "variable string, coef double, std_err double, z double, p_value double, "
                                       "aic double, bic double, n bigint")


def predict_column(fit_: LogitFit) -> F.Column:
    """Bad probability of the fitted model as a column expression (no Python)."""
    eta = F.lit(float(fit_.coef[0]))
    for f, c in zip(fit_.features, fit_.coef[1:]):
        eta = eta + F.lit(float(c)) * F.col(f"`{f}`")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
