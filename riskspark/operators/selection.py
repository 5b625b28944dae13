"""Correlation and collinearity screens.

All statistics come from one pass over the sample: tasks multiply whole blocks of rows as
matrices, with missing values masked, and add up features x features sums. The greedy walks
and matrix algebra then run on those small matrices on the driver, never on loan rows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.columns import col_of

LANES = 64  # partial sums are added up in this many groups first, so no task holds those of all others
SUMS = "feature int, lane int, sums binary"


class Moments(NamedTuple):
    """Sums over the rows where features i and j are both present, of values less ``shift``."""

    n: np.ndarray       # rows
    x: np.ndarray       # of i
    xx: np.ndarray      # of i squared
    xy: np.ndarray      # of i times j

    def cross(self) -> tuple[np.ndarray, np.ndarray]:
        """Centred sums of i times j, and of i squared, over their common rows."""
        n = np.maximum(self.n, 1)
        return self.xy - self.x * self.x.T / n, self.xx - self.x**2 / n


def _sums_table(rows: dict[int, np.ndarray], lane: int) -> pa.Table:
    return pa.table({"feature": pa.array(list(rows), pa.int32()), "lane": pa.array([lane] * len(rows), pa.int32()),
                     "sums": pa.array([v.tobytes() for v in rows.values()], pa.binary())})


def moments(df: DataFrame, features: list[str], shift: list[float] | None = None) -> Moments:
    """Pairwise moments of ``features`` from one scan; NULL and NaN count as missing.

    A ``shift`` near the values keeps centred sums exact where values are large and vary little.
    """
    k, origin = len(features), np.array(shift or [0.0] * len(features))

    def multiply(batches):
        from pyspark import TaskContext

        total = np.zeros((4, k, k))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns]) - origin
            there = ~np.isnan(x)
            x, mask = np.where(there, x, 0.0), there.astype(np.float64)
            total += np.stack([mask.T @ mask, x.T @ mask, (x * x).T @ mask, x.T @ x])
        yield from _sums_table(dict(enumerate(total.transpose(1, 0, 2))), TaskContext.get().partitionId() % LANES).to_batches()

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v, np.float64) for v in table["sums"].to_pylist()], axis=0)
        return _sums_table({table["feature"][0].as_py(): total}, 0)

    values = df.select(*(col_of(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)))
    partial = values.mapInArrow(multiply, SUMS).groupBy("feature", "lane").applyInArrow(add, SUMS)
    total = np.zeros((k, 4, k))
    for r in partial.groupBy("feature").applyInArrow(add, SUMS).collect():
        total[r["feature"]] = np.frombuffer(r["sums"], np.float64).reshape(4, k)
    return Moments(*total.transpose(1, 0, 2))


def _typical(df: DataFrame, features: list[str]) -> list[float]:
    """A value of each feature from the first few rows, or 0."""
    rows = df.select(*(F.nanvl(col_of(f).cast("double"), F.lit(None).cast("double")) for f in features)).limit(100).collect()
    return [next((r[i] for r in rows if r[i] is not None and math.isfinite(r[i])), 0.0) for i in range(len(features))]


def pairwise_corr(df: DataFrame, features: list[str]) -> dict[tuple[str, str], float | None]:
    """Pearson correlation of every pair over rows where both are present; None if one of them is constant there."""
    if len(features) < 2:
        return {}
    m = moments(df, features, _typical(df, features))
    xy, xx = m.cross()
    varies = xx > 1e-13 * m.xx  # what is left of a constant after rounding
    out = {}
    for i, a in enumerate(features):
        for j, b in enumerate(features):
            if i != j:
                out[(a, b)] = float(xy[i, j] / math.sqrt(xx[i, j] * xx[j, i])) if varies[i, j] and varies[j, i] else None
    return out


def corr_prune(order: list[tuple[str, float]], corr: dict[tuple[str, str], float | None],
               threshold: float = 0.7) -> list[dict]:
    """Greedy walk in IV order: a kept feature drops every later feature with
    ``abs(corr) > threshold``; a dropped feature drops nothing.

    ``order`` is ``[(feature, iv), ...]`` already sorted by IV descending, then name.
    """
    dropped: dict[str, tuple[str, float]] = {}
    names = [f for f, _ in order]
    for i, a in enumerate(names):
        if a in dropped:
            continue
        for b in names[i + 1:]:
            if b in dropped:
                continue
            r = corr.get((a, b))
            if r is not None and abs(r) > threshold:
                dropped[b] = (a, r)
    return [dict(variable=f, iv=iv, dropped=f in dropped, dropped_by=dropped.get(f, (None, None))[0],
                 corr=dropped.get(f, (None, None))[1]) for f, iv in order]


def gram_matrix(df: DataFrame, features: list[str]) -> np.ndarray:
    """``X'X`` of the feature columns."""
    return moments(df, features).xy


def covariance_matrix(df: DataFrame, features: list[str]) -> tuple[np.ndarray, int]:
    """Sample covariance matrix over pairwise present rows (NaN with fewer than two), and the number of rows."""
    m = moments(df, features, _typical(df, features))
    return np.where(m.n > 1, m.cross()[0] / np.maximum(m.n - 1, 1), math.nan), int(m.n.max(initial=0))


def vif_from_matrix(m: np.ndarray, idx: list[int] | None = None) -> list[float]:
    """VIF of each column from a (sub-)moment matrix: ``m_ii / (m_ii - m_io pinv(m_oo) m_oi)``.

    Equals ``m_ii * inv(m)_ii`` when ``m`` is invertible, and ``1 / (1 - R^2)`` of the
    least-squares fit of column i on the others in general; an exact fit is inf.
    """
    idx = list(range(m.shape[0])) if idx is None else idx
    sub = m[np.ix_(idx, idx)]
    out = []
    for a in range(len(idx)):
        others = [b for b in range(len(idx)) if b != a]
        mii = sub[a, a]
        if mii <= 0:
            out.append(math.nan)
            continue
        if not others:
            out.append(1.0)
            continue
        moo = sub[np.ix_(others, others)]
        mio = sub[a, others]
        rss = mii - mio @ np.linalg.pinv(moo, rcond=1e-12) @ mio
        out.append(math.inf if rss <= 1e-10 * mii else float(mii / rss))
    return out


def vif_prune(m: np.ndarray, features: list[str], threshold: float = 5.0, min_keep: int = 2) -> list[dict]:
    """Drop the largest-VIF feature (ties by name) while more than ``min_keep``
    remain and the largest VIF exceeds ``threshold``."""
    keep = list(range(len(features)))
    rows: dict[str, dict] = {}
    step = 0
    while True:
        vifs = vif_from_matrix(m, keep)
        cur = {features[i]: v for i, v in zip(keep, vifs)}
        if len(keep) <= min_keep:
            break
        worst = sorted(cur, key=lambda f: (-(cur[f] if not math.isnan(cur[f]) else -math.inf), f))[0]
        if not cur[worst] > threshold:
            break
        step += 1
        rows[worst] = dict(feature=worst, dropped=True, step=step, vif=cur[worst])
        keep.remove(features.index(worst))
    for f, v in cur.items():
        rows[f] = dict(feature=f, dropped=False, step=None, vif=v)
    return [rows[f] for f in features]
