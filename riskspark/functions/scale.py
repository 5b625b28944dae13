"""Scaling bad probabilities and log-odds to points."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ScoreScale:
    """``point`` points at bad:good odds ``odds``; every ``pdo`` points halve the odds.

    ``score = A - B ln(p / (1 - p))`` with ``B = pdo / ln 2`` and ``A = point + B ln(odds)``.
    Higher scores are safer.
    """

    point: float = 600.0
    odds: float = 0.04
    pdo: float = 100.0

    @property
    def b(self) -> float:
        return self.pdo / math.log(2)

    @property
    def a(self) -> float:
        return self.point + self.b * math.log(self.odds)

    def score_from_probability(self, p: Column) -> Column:
        """Unrounded score; p = 0 gives +inf, p = 1 gives -inf, NULL outside [0, 1]."""
        return (F.when(p.isNull() | (p < 0) | (p > 1), F.lit(None).cast(T.DoubleType()))
                .when(p == 0, F.lit(math.inf))
                .when(p == 1, F.lit(-math.inf))
                .otherwise(F.lit(self.a) - F.lit(self.b) * F.log(p / (F.lit(1.0) - p))))

    def score_from_log_odds(self, eta: Column) -> Column:
        return F.lit(self.a) - F.lit(self.b) * eta


def logistic(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def trunc_toward_zero(x: Column) -> Column:
    """Integer part of ``x`` (2.7 -> 2, -2.7 -> -2) as BIGINT."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast(T.LongType())
