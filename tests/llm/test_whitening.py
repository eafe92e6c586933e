"""Whitening against numpy's eigenvectors, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import whitening


def fit(spark, x):
    df = spark.createDataFrame([(i, [int(v) for v in row]) for i, row in enumerate(x)], "i int, vector array<long>")
    return df, whitening.fit_whitening(df.select("vector"))


def test_components_equal_eigenvectors(spark):
    rng = np.random.default_rng(4)
    # Standard deviations from 10 to a million, along turned axes.
    x = np.round(rng.normal(size=(700, 6)) * 10.0 ** np.arange(1, 7) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]).astype(np.int64)
    df, fitted = fit(spark, x)
    n, mean = len(x), x.sum(axis=0) / len(x)
    values, vectors = np.linalg.eigh((x - mean).T @ (x - mean) / n)
    assert np.allclose(fitted.variances, values[::-1], rtol=1e-6) and np.allclose(fitted.explained, values[::-1] / values.sum(), rtol=1e-6)
    rows = df.select("i", whitening.whitened(F.col("vector"), fitted, 6).alias("w"), whitening.deviation(F.col("vector"), fitted).alias("d")).orderBy("i").collect()
    own, want = np.array([r.w for r in rows]), (x - mean) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert np.allclose(own * np.sign((own * want).sum(axis=0)), want, atol=1e-4)
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert [r.d for r in rows] == [v if v < 1 << 63 else None for v in exact]
    assert whitening.identity_error(df.select("vector"), fitted, 6) < 1e-9


def test_dependent_and_constant_dimensions(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(-100, 100, (50, 2))
    df, fitted = fit(spark, np.column_stack([a, a.sum(axis=1), np.full(50, 7)]))
    assert (fitted.variances > 0).tolist() == [True, True, False, False] and abs(fitted.explained.sum() - 1) < 1e-12
    assert whitening.identity_error(df.select("vector"), fitted, 4) < 1e-9
    assert all(r[0][2:] == [None, None] and None not in r[0][:2] for r in df.select(whitening.whitened(F.col("vector"), fitted, 9)).collect())
    df, fitted = fit(spark, [[3, 4]])
    assert fitted.variances.tolist() == [0, 0] and df.select(whitening.whitened(F.col("vector"), fitted, 2)).first()[0] == [None, None]


def test_odd_vectors(spark):
    rows = [(None,), ([],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([1.5, -0.001],), ([-0.0, 2.0, 3.0],), ([1e30],)]
    df = spark.createDataFrame(rows, "v array<float>").where(whitening.is_finite(F.col("v"))).select(whitening.fixed_point(F.col("v")).alias("vector"))
    assert [r[0] for r in df.collect()] == [[], [384, -1], [0, 512, 768], [(1 << 63) - 1]]
    fitted = whitening.fit_whitening(df.where("size(vector) != 1"))
    assert fitted.n == 3 and fitted.sums.tolist() == [384, 511, 768]
    assert df.where("size(vector) != 1").select(whitening.whitened(F.col("vector"), fitted, 2)).count() == 3
    assert whitening.fit_whitening(df.where("false")) is None and whitening.fit_whitening(df.where("size(vector) = 0")) is None
