"""Whitening of vectors: principal components with unit variance, by shifted CholeskyQR.

The centred vectors form a tall matrix that is factored into orthonormal columns times a small
triangle R.  A pass over the vectors adds up the Gram matrix of their current columns; its
Cholesky factor, kept definite by a tiny shift, makes the columns more nearly orthonormal by
a triangular solve, and the factors multiply into R.  The first pass leaves columns that are
far from orthonormal if the variances differ widely; the next ones repair that, so R is as
accurate as from a direct factorisation of the vectors, which the covariance matrix alone
isn't.  The singular values of R give the variances, its right singular vectors the components.

Only sums whose size depends on the number of dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSES = 3
ROUNDING = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """Fitted to ``n`` vectors with the given sums; ``components`` are rows, largest variance first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """Every entry in whole steps of 1 / ``scale``, rounded down, so that sums are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    infinite = F.lit(float("inf"))
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < infinite))


def matrix(vectors: pa.Array, d: int) -> np.ndarray:
    """One row per vector, with zeros where it has fewer than ``d`` entries."""
    sizes = np.asarray(vectors.value_lengths().fill_null(0))
    out = np.zeros((len(sizes), d), vectors.type.value_type.to_pandas_dtype())
    out[np.arange(d) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def summed(vectors: DataFrame, d: int, terms: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``terms`` over blocks of vectors, each task adding up its own first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                block = terms(matrix(batch[0], d)).ravel()
                total = block if total is None else total + block
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = vectors.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(cells)])


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fitted to the single column of ``vectors``, arrays of whole numbers without nulls.

    Several passes read it, so it should be a stored table.  Shorter vectors count as filled up
    with zeros.  Without vectors or entries the result is None.  Dimensions that others determine
    leave components of variance 0, which come last."""
    n, d = vectors.agg(F.count("*"), F.max(F.size(vectors.columns[0]))).first()
    if not n or not d:
        return None
    sums = summed(vectors, d, lambda x: x.sum(axis=0), "long")
    mean = sums / n
    r = np.eye(d)
    for i in range(PASSES):
        def columns(x: np.ndarray, r: np.ndarray = r) -> np.ndarray:
            return np.linalg.solve(r.T, (x - mean).T)

        gram = summed(vectors, d, lambda x: (q := columns(x)) @ q.T).reshape(d, d)
        if i < PASSES - 1:
            shift = 11 * d * (d + 1) * ROUNDING * max(np.trace(gram), np.finfo(np.float64).tiny / ROUNDING)
            factor = np.linalg.cholesky(gram + shift * np.eye(d)).T
        else:
            # The last factor isn't inverted, so it may be singular: a triangle with the same square.
            values, axes = np.linalg.eigh(gram)
            factor = np.linalg.qr(np.sqrt(np.maximum(values, 0))[:, None] * axes.T, mode="r")
        r = factor @ r
    singular, components = np.linalg.svd(r)[1:]
    variances = singular**2 / n
    variances[variances <= variances[0] * (d * ROUNDING) ** 2] = 0
    return Whitening(n, sums, components, variances, variances / (variances.sum() or 1))


def whitened(vector: Column, fitted: Whitening, k: int) -> Column:
    """The first ``k`` components of a vector (all, if there are fewer), each in units of its
    standard deviation; null for components without variance."""
    k = min(k, len(fitted.variances))
    mean, scale = fitted.sums / fitted.n, np.sqrt(fitted.variances[:k])
    axes = (fitted.components[:k] / np.where(scale > 0, scale, 1)[:, None]).T

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        out = (matrix(vectors, len(mean)) - mean) @ axes
        values = pa.array(out.ravel(), mask=np.tile(scale == 0, len(out)))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * k), values)

    return project(vector)


def deviation(vector: Column, fitted: Whitening) -> Column:
    """The squared distance of a vector from the mean, times n squared, exactly; null if that
    doesn't fit a long."""
    sums = [int(s) for s in fitted.sums]
    squares = sum(s * s for s in sums)

    @F.arrow_udf("long")
    def exact(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors, len(sums))
        # Python's own integers take over where a sum could leave the range of a long.
        if (np.abs(x.astype(np.float64)).max(initial=0) + 1) * (max(map(abs, sums)) + x.max(initial=0)) * len(sums) > 2.0**62:
            x = x.astype(object)
        own, cross = (x * x).sum(axis=1).tolist(), (x @ np.array(sums, x.dtype)).tolist()
        out = (fitted.n**2 * a - 2 * fitted.n * b + squares for a, b in zip(own, cross))
        return pa.array([v if v < 1 << 63 else None for v in out], pa.int64())

    return exact(vector)


def identity_error(vectors: DataFrame, fitted: Whitening, k: int) -> float:
    """How far the covariance of the fitted vectors' first ``k`` components, once whitened, is
    from the identity: the largest absolute difference of an entry.  Components without
    variance don't count."""
    k = int((fitted.variances[:k] > 0).sum())
    if not k:
        return 0.0
    mean, axes = fitted.sums / fitted.n, (fitted.components[:k] / np.sqrt(fitted.variances[:k])[:, None]).T
    centre = summed(vectors, len(mean), lambda x: ((x - mean) @ axes).sum(axis=0)) / fitted.n
    covariance = summed(vectors, len(mean), lambda x: (w := (x - mean) @ axes - centre).T @ w).reshape(k, k) / fitted.n
    return float(np.abs(covariance - np.eye(k)).max())
