"""Embedding whitening: leading principal components, each scaled to unit variance.

Tasks sum their vectors, then the products of the centred ones, so only the means and one
covariance matrix reach the driver, whatever the number of vectors. There the matrix is made
tridiagonal by Householder reflections, its leading eigenvalues are bisected by Sturm counts, and
their vectors found by inverse iteration, made orthogonal again within clusters of close
eigenvalues. The projection is broadcast and applied to every vector.

Vectors hold whole numbers (see :func:`fixed_point`), so means and deviations are exact in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from launchlift.session import ship_package

EPS = np.finfo(float).eps
#: Components of a vector are cut off here, so that a sum over any table fits a long.
LARGEST = 2**40


@dataclass(frozen=True)
class Whitening:
    """Fit over ``n`` vectors of one length: exact ``sums`` by dimension, eigenvalues and their unit vectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, rounded once: the difference is exact before the division."""
        return self.spread(x).astype(float) / self.n

    def spread(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact even where a long is too short."""
        wide = self.n * max(int(np.abs(x).max(initial=0)), 1) >= 2**62
        return self.n * x.astype(object if wide else np.int64) - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of each row; NaN for components without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.values > 0, self.centred(x) @ self.vectors / np.sqrt(self.values), np.nan)


def fixed_point(vector: Column, scale: int = 1024, shift: int = 0) -> Column:
    """``floor(scale * c) + shift`` of every component; null for a vector that is null or has null or non-finite ones."""
    whole = F.transform(
        vector.cast("array<double>"),
        lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("long") + shift,
    )
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, whole)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the Householder vectors that lead to it."""
    a, reflectors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflectors.append(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
    return a.diagonal().copy(), a.diagonal(-1).copy(), reflectors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues are below each value of ``at``."""
    least = np.finfo(float).tiny / EPS
    pivot, count = np.ones_like(at), np.zeros(len(at), int)
    for d, squared in zip(diagonal, np.append(0, off**2), strict=True):
        pivot = d - at - squared / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection down to the last bit."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(k)
    for _ in range(120):
        middle = (low + high) / 2
        above = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
        if (high - low <= 2 * EPS * np.maximum(np.abs(low), np.abs(high))).all():
            break
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """Solution of the tridiagonal system less ``value`` on its diagonal, by elimination with row exchanges."""
    n, least = len(diagonal), EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    d, y = (diagonal - value).tolist(), right.tolist()
    upper, second, lower = [*off.tolist(), 0.0], [0.0] * n, off.tolist()
    for i in range(n - 1):
        if abs(lower[i]) > abs(d[i]):
            d[i], lower[i] = lower[i], d[i]
            upper[i], d[i + 1] = d[i + 1], upper[i]
            second[i], upper[i + 1] = upper[i + 1], 0.0
            y[i], y[i + 1] = y[i + 1], y[i]
        d[i] = d[i] or least
        ratio = lower[i] / d[i]
        d[i + 1] -= ratio * upper[i]
        upper[i + 1] -= ratio * second[i]
        y[i + 1] -= ratio * y[i]
    if abs(d[-1]) < least:
        d[-1] = least
    for i in range(n - 1, -1, -1):
        known = (upper[i] * y[i + 1] if i + 1 < n else 0.0) + (second[i] * y[i + 2] if i + 2 < n else 0.0)
        y[i] = (y[i] - known) / d[i]
    return np.array(y)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Values that are zero but for rounding are returned as zero.
    """
    size = np.abs(matrix).max(initial=0.0)
    if not size:
        return np.zeros(k), np.eye(len(matrix), k)
    diagonal, off, reflectors = tridiagonal(matrix / size)
    values = leading_values(diagonal, off, k)
    close = 1e-3 * np.abs(values).max()
    draw, found, start = np.random.default_rng(0), [], 0
    for i, value in enumerate(values):
        start = i if i and values[i - 1] - value > close else start
        y = draw.normal(size=len(matrix))
        for _ in range(5):
            # Equal values get shifts a few bits apart, or all would lead to the same vector.
            y = solve_shifted(diagonal, off, value - (i - start) * 4 * EPS * np.abs(values[0]), y / np.linalg.norm(y))
            for _ in range(2):
                for other in found[start:]:
                    y -= (other @ y) * other
        found.append(y / np.linalg.norm(y))
    vectors = np.array(found).T
    for step in range(len(reflectors) - 1, -1, -1):
        v = reflectors[step]
        vectors[step + 1 :] -= 2 * np.outer(v, v @ vectors[step + 1 :])
    return np.where(values > 8 * len(matrix) * EPS * values[0], values, 0) * size, vectors


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Parts of each batch whose vectors have one length, with those vectors as a matrix."""
    for batch in batches:
        lengths = np.array(batch.column("vector").value_lengths())
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            yield int(length), part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, length)


def sum_of_matrices(vectors: DataFrame, compute: Callable[[int, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """For every length of vector, the sum over all batches of the matrices that ``compute(length, vectors)`` gives.

    Each task adds up its own; their rows are then added up apart, so no task holds all matrices.
    """
    schema = f"length int, line int, cells array<{kind}>"
    cells = pa.list_(pa.int64() if kind == "long" else pa.float64())

    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for length, _, x in by_length(batches):
            sums[length] = sums.get(length, 0) + compute(length, x)
        for length, matrix in sums.items():
            lines = [pa.array([length] * len(matrix), pa.int32()), pa.array(range(len(matrix)), pa.int32()), pa.array(list(matrix), cells)]
            yield pa.RecordBatch.from_arrays(lines, ["length", "line", "cells"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return part.iloc[:1].assign(cells=[np.sum(np.stack(part["cells"].to_list()), axis=0)])

    found: dict[int, list] = {}
    rows = vectors.select("vector").mapInArrow(run, schema).groupBy("length", "line").applyInPandas(add, schema).collect()
    for row in sorted(rows, key=lambda r: r["line"]):
        found.setdefault(row["length"], []).append(row["cells"])
    return {length: np.array(matrix) for length, matrix in found.items()}


def fit_whitening(vectors: DataFrame, components: int = 8) -> dict[int, Whitening]:
    """A fit for each length of the whole-number arrays ``vector``; null ones are left out.

    ``identity_error`` is measured on the whitened vectors: the largest entry of their covariance less the identity.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0)).select("vector")
    totals = sum_of_matrices(vectors, lambda _, x: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]), "long")
    means = {length: Whitening(int(t[1][0]), t[0], np.zeros(0), np.zeros((length, 0)), 0.0) for length, t in totals.items()}

    def products(length, x):
        centred = means[length].centred(x)
        return centred.T @ centred

    fits = {}
    for length, matrix in sum_of_matrices(vectors, products, "double").items():
        covariance = matrix / means[length].n
        found = leading_components((covariance + covariance.T) / 2, min(components, length))
        fits[length] = Whitening(means[length].n, means[length].sums, *found, float(covariance.trace()))

    def whitened_products(length, x):
        whitened = np.nan_to_num(fits[length].apply(x))
        return whitened.T @ whitened

    for length, matrix in sum_of_matrices(vectors, whitened_products, "double").items():
        fit = fits[length]
        error = float(np.abs(matrix / fit.n - np.diag(fit.values > 0)).max())
        fits[length] = Whitening(fit.n, fit.sums, fit.values, fit.vectors, fit.total, error)
    return fits


def squared_length(spread: np.ndarray) -> list[int | None]:
    """Exact sum of squares of every row, null where it exceeds a long."""
    about = (spread.astype(float) ** 2).sum(axis=1)
    if about.max(initial=0) < 2**62:
        return (spread.astype(np.int64) ** 2).sum(axis=1).tolist()
    exact = [sum(int(v) ** 2 for v in row) for row in spread]
    return [e if e < 2**63 else None for e in exact]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every vector and component.

    ``vectors`` has ``vec_id`` and whole-number arrays ``vector``. Rows without a vector, or with an
    empty one, are left out; ids may be null or repeated. Each length of vector is fitted by itself,
    with as many components as it has dimensions at most. ``deviation`` is the squared distance
    from the mean, times n squared, and null beyond a long. A component along which nothing varies
    (as in a table of one vector) has a null ``whitened`` and explains 0.
    """
    fits = vectors.sparkSession.sparkContext.broadcast(fit_whitening(vectors, components))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    arrow_schema = to_arrow_schema(vectors.sparkSession.createDataFrame([], schema).schema)

    def run(batches):
        for length, part, x in by_length(batches):
            fit = fits.value[length]
            k, rows = len(fit.values), len(x)
            whitened = fit.apply(x).ravel()
            columns = [
                part.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))),
                np.tile(np.arange(1, k + 1), rows),
                np.full(rows * k, fit.n),
                pa.array(squared_length(fit.spread(x)), pa.int64()).take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(whitened, mask=np.isnan(whitened)),
                np.tile(fit.values / (fit.total or 1.0), rows),
                np.full(rows * k, fit.identity_error),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, arrow_schema, strict=True)], schema=arrow_schema)

    usable = vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0))
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(run, schema)
