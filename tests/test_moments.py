"""The moment matrix against statistics of single pairs."""

import numpy as np
from pyspark.sql import functions as F

from riskspark.operators import selection as S


def made_up(rng, rows, features):
    x = rng.normal(size=(rows, features)) @ rng.normal(size=(features, features)) + 1e6
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 1] = 7.0
    return x


def test_correlations_equal_those_of_each_pair(spark):
    x = made_up(np.random.default_rng(1), 300, 5)
    x[:, 4] = np.nan
    rows = [[None if np.isnan(v) and i % 2 else float(v) for i, v in enumerate(r)] for r in x]
    names = list("abcde")
    got = S.pairwise_corr(spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).repartition(7), names)
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i != j:
                both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
                if "b" in (a, b) or "e" in (a, b):
                    assert got[a, b] is None
                else:
                    assert abs(got[a, b] - np.corrcoef(x[both, i], x[both, j])[0, 1]) < 1e-9


def test_gram_and_covariance_of_complete_rows(spark):
    x = np.random.default_rng(2).normal(3, 1, (200, 3))
    df = spark.createDataFrame(x.tolist(), "a double, b double, c double")
    assert np.allclose(S.gram_matrix(df, ["a", "b", "c"]), x.T @ x)
    cov, n = S.covariance_matrix(df, ["a", "b", "c"])
    assert n == 200 and np.allclose(cov, np.cov(x.T))
    cov, n = S.covariance_matrix(df.where("a > 1000"), ["a", "b"])
    assert n == 0 and np.isnan(cov).all()


def test_two_hundred_features_need_one_scan(spark):
    names = [f"v{i}" for i in range(200)]
    df = spark.range(500).select(*((F.rand(i) + F.col("id") * (i % 3)).alias(n) for i, n in enumerate(names)))
    m = S.moments(df, names)
    assert m.xy.shape == (200, 200) and (m.n == 500).all() and np.allclose(m.xy, m.xy.T)
