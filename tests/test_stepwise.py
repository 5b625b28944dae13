"""Stepwise selection against a brute-force NumPy search that refits every
candidate model from scratch with Newton's method."""

import math

import numpy as np
import pytest

from riskspark.operators import stepwise as SW


def _newton(x, y, iters=100):
    """Unpenalised logit with intercept; returns (coef, loglik, p-values)."""
    a = np.column_stack([np.ones(len(y)), x]) if x.size else np.ones((len(y), 1))
    b = np.zeros(a.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-a @ b))
        h = a.T @ (a * (p * (1 - p))[:, None])
        step = np.linalg.solve(h, a.T @ (y - p))
        b = b + step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1.0 / (1.0 + np.exp(-a @ b))
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    h = a.T @ (a * (p * (1 - p))[:, None])
    se = np.sqrt(np.diag(np.linalg.inv(h)))
    pv = [math.erfc(abs(v) / math.sqrt(2.0)) for v in b / se]
    return b, ll, pv


def _brute_select(x, y, names, criterion, max_rounds=35, pvalue=0.05):
    n = len(y)

    def score(feats):
        b, ll, pv = _newton(x[:, [names.index(f) for f in feats]], y)
        k = len(feats) + 1
        val = -2 * ll + (2 * k if criterion == "aic" else k * math.log(n))
        return val, b, pv

    selected, trace, cur = [], [], math.inf
    for _ in range(max_rounds):
        changed = False
        best = None
        for c in sorted(set(names) - set(selected)):
            val, b, _ = score(selected + [c])
            if all(v >= 0 for v in b[1:]) and (best is None or val < best[1]):
                best = (c, val)
        if best is not None and best[1] < cur:
            selected.append(best[0])
            cur = best[1]
            trace.append(("add", best[0], cur))
            changed = True
        if len(selected) > 1:
            best = None
            for r in sorted(selected):
                val, _, _ = score([f for f in selected if f != r])
                if best is None or val < best[1]:
                    best = (r, val)
            if best[1] < cur:
                selected.remove(best[0])
                cur = best[1]
                trace.append(("remove", best[0], cur))
                changed = True
        if not changed:
            break
    if len(selected) >= 2:
        while len(selected) >= 2:
            _, b, pv = score(selected)
            slopes = dict(zip(selected, b[1:]))
            ps = dict(zip(selected, pv[1:]))
            if not any(ps[f] >= pvalue or slopes[f] < 0 for f in selected):
                break
            worst = sorted(selected, key=lambda f: (-ps[f], f))[0]
            selected.remove(worst)
            trace.append(("prune", worst, score(selected)[0]))
    return selected, trace


@pytest.mark.parametrize("criterion", ["aic", "bic"])
def test_stepwise_select_matches_brute_force(spark, criterion):
    # made-up features: a noisy sum of two signals that enters first and is removed
    # once both parts are in, a weak and a noise feature that AIC adds and pruning
    # drops again, and a feature with a negative effect that may never enter
    rng = np.random.default_rng(7)
    n = 900
    z = rng.normal(size=(n, 6))
    x = z.copy()
    x[:, 0] = z[:, 1] + z[:, 2] + rng.normal(scale=0.5, size=n)
    eta = -1.0 + 0.8 * z[:, 1] + 0.8 * z[:, 2] + 0.1 * z[:, 3] - 0.6 * z[:, 5]
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    names = ["f_sum", "f_first", "f_second", "f_weak", "f_noise", "f_negative"]
    rows = [(int(i), int(y[i]), *[float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, ["id", "label", *names]).repartition(3)

    feats, trace, _ = SW.select(df, "label", names, criterion=criterion)
    want_feats, want_trace = _brute_select(x, y, names, criterion)

    assert feats == want_feats
    assert [(t["action"], t["feature"]) for t in trace] == [(a, f) for a, f, _ in want_trace]
    for t, (_, _, val) in zip(trace, want_trace):
        assert t["score"] == pytest.approx(val, rel=1e-7)
    assert "f_negative" not in feats
    actions = {t["action"] for t in trace}
    assert actions == ({"add", "remove", "prune"} if criterion == "aic" else {"add"})


def test_equal_rows_are_fitted_once(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 3, (4000, 2)).astype(float)
    y = (rng.random(4000) < 1 / (1 + np.exp(1 - x[:, 0] - 0.5 * x[:, 1]))).astype(int)
    data = spark.createDataFrame([(int(t), *map(float, r)) for t, r in zip(y, x)], "label int, a double, b double")
    fit_many, seen = SW.fit_many, []
    monkeypatch.setattr(SW, "fit_many", lambda rows, *a, **k: seen.append((rows.count(), rows.rdd.getNumPartitions())) or fit_many(rows, *a, **k))
    selected, _, fit = SW.select(data, "label", ["a", "b"])
    coef, loglik, _ = _newton(x[:, [("a", "b").index(f) for f in selected]], y)
    assert sorted(selected) == ["a", "b"] and fit.n == 4000
    assert fit.coef == pytest.approx(coef) and fit.loglik == pytest.approx(loglik)
    assert set(seen) == {(18, 1)}  # two labels, three values of each feature
