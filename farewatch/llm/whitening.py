"""Whitening of embeddings: directions in which they vary, each scaled to unit variance.

The centred vectors are never multiplied with each other, which would square
their condition.  Every task reduces its rows to a triangle by QR, block after
block, and triangles are joined until one is left.  That one, as wide as the
vectors, is made bidiagonal by Householder reflections.  The dqds algorithm finds
its singular values, and twisted factorisations the direction of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from farewatch.llm.tables import saved

_EPS = np.finfo(float).eps
#: Triangles joined at once.
_JOINED = 16


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right-hand factor of a square matrix's bidiagonal form."""
    a, n = matrix.astype(float), len(matrix)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:] -= 2 * np.outer(v, v @ a[k:])
        if k < n - 2:
            v = reflector(a[k, k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference step; also returns its intermediate ``d``."""
    ds, qs, es, d = [], [], [], q[0] - shift
    for k, off in enumerate(e):
        ds.append(d)
        qs.append(d + off)
        ratio = q[k + 1] / qs[-1]
        es.append(off * ratio)
        d = d * ratio - shift
    return qs + [d], es, ds + [d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values by dqds, the largest first.

    The step without a shift gives the trace of the inverse, and its reciprocal
    is a shift that never exceeds the smallest value left.
    """
    floor = max(float(np.square(diagonal).max(initial=0)), float(np.square(above).max(initial=0))) * 1e-60
    if not floor:
        return np.zeros(len(diagonal))
    q, e = np.maximum(np.square(diagonal), floor).tolist(), np.square(above).tolist()
    found, open_parts = [], [(q, e, 0.0)]
    while open_parts:
        q, e, moved = open_parts.pop()
        while len(q) > 1:
            small = [k for k, off in enumerate(e) if off <= _EPS * _EPS * (moved + min(q[k], q[k + 1]))]
            if small:
                k = small[-1]
                open_parts.append((q[:k + 1], e[:k], moved))
                q, e = q[k + 1:], e[k + 1:]
                continue
            q, e, d = _qd_step(q, e, 0.0)
            shift = (1 - 8 * len(q) * _EPS) / sum(1 / max(x, floor) for x in d)
            if shift > _EPS * moved:
                tried = _qd_step(q, e, shift)
                if min(tried[2]) > 0:
                    q, e, moved = tried[0], tried[1], moved + shift
        found.append(moved + q[0])
    return np.sort(found)[::-1]


def _eigenvector(pivots: np.ndarray, lower: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Eigenvector of ``L D L'`` for a value, from the factorisation twisted where it is closest to singular.

    Where a vector of almost the same value points the same way, inverse steps
    from another start, kept at right angles to it, take its place.
    """
    n = len(pivots)
    tiny = _EPS * _EPS * max(value, pivots.max())
    solid = lambda x: x if abs(x) > tiny else tiny
    down, up, s, p = np.empty(n), np.empty(n), np.empty(n), np.empty(n)
    down_factor, up_factor = np.empty(n - 1), np.empty(n - 1)
    s[0], p[-1] = -value, pivots[-1] - value
    for k in range(n - 1):
        down[k] = solid(pivots[k] + s[k])
        down_factor[k] = pivots[k] * lower[k] / down[k]
        s[k + 1] = down_factor[k] * lower[k] * s[k] - value
    down[-1] = solid(pivots[-1] + s[-1])
    for k in range(n - 2, -1, -1):
        up[k + 1] = solid(pivots[k] * lower[k] ** 2 + p[k + 1])
        up_factor[k] = lower[k] * pivots[k] / up[k + 1]
        p[k] = p[k + 1] * pivots[k] / up[k + 1] - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -down_factor[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up_factor[k] * z[k]
    z /= np.linalg.norm(z)

    def apart(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            for other in others:
                x = x - (other @ x) * other
        return x

    rest = apart(z)
    if np.linalg.norm(rest) < 0.5:
        rest = apart(np.random.default_rng(n).normal(size=n))
        for _ in range(4):
            x = rest / np.linalg.norm(rest)
            for k in range(n - 1):
                x[k + 1] -= down_factor[k] * x[k]
            x /= down
            for k in range(n - 2, -1, -1):
                x[k] -= down_factor[k] * x[k + 1]
            rest = apart(x / np.linalg.norm(x))
    return rest / np.linalg.norm(rest)


def principal_directions(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the largest singular values, and their right-hand directions as columns."""
    diagonal, above, right = bidiagonal(triangle)
    values = squared_singular_values(diagonal, above)
    # Directions without variance, up to rounding, can't be scaled.
    values = values[values > len(values) * _EPS ** 2 * len(values) * values.max(initial=0)][:count]
    least = np.abs(np.r_[diagonal, above]).max(initial=0) * 1e-30
    diagonal = np.where(np.abs(diagonal) > least, diagonal, least)
    vectors: list[np.ndarray] = []
    for i, value in enumerate(values):
        near = [vectors[j] for j in range(i) if values[j] - value < 1e-3 * value]
        vectors.append(_eigenvector(diagonal ** 2, above / diagonal[:-1], value, near))
    return values, right @ np.array(vectors).T if vectors else np.empty((len(triangle), 0))


@dataclass
class Whitening:
    """Fitted directions: ``directions`` has a unit column for each of ``variances``."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list())


def _sums(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums = 0, 0
        for batch in batches:
            if len(batch):
                n, sums = n + len(batch), sums + _stacked(batch[column]).sum(axis=0)
        if n:
            yield pd.DataFrame({"at": np.arange(-1, len(sums)), "sum": np.r_[n, sums]})

    rows = (vectors.select(column).mapInPandas(partial, "at int, sum long").groupBy("at").agg(F.sum("sum").alias("sum"))
            .orderBy("at").collect())
    return (rows[0]["sum"], np.array([row["sum"] for row in rows[1:]])) if rows else (0, np.zeros(0, int))


def _triangle(vectors: DataFrame, column: str, mean: np.ndarray) -> np.ndarray:
    """Triangular factor of all centred vectors."""
    width = len(mean)

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        triangle = np.zeros((0, width))
        for batch in batches:
            if len(batch):
                triangle = np.linalg.qr(np.vstack([triangle, _stacked(batch[column]) - mean]), mode="r")
        if len(triangle):
            yield pd.DataFrame({"node": [TaskContext.get().partitionId()], "triangle": [triangle.tobytes()]})

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        parts = np.vstack([np.frombuffer(part).reshape(-1, width) for part in rows["triangle"]])
        return pd.DataFrame({"node": rows["node"].iloc[:1] // _JOINED,
                             "triangle": [np.linalg.qr(parts, mode="r").tobytes()]})

    schema = "node long, triangle binary"
    nodes = saved(vectors.select(column).mapInPandas(own, schema), "triangles")
    while nodes.count() > 1:
        nodes = saved(nodes.groupBy(F.floor(F.col("node") / _JOINED)).applyInPandas(joined, schema), "triangles")
    triangle = np.frombuffer(nodes.first()["triangle"]).reshape(-1, width)
    return np.vstack([triangle, np.zeros((width - len(triangle), width))])


def usable(rows: DataFrame, column: str = "vector") -> DataFrame:
    """Rows whose vector can be whitened: no null or non-finite entries, and as long as most others."""
    whole = rows.where(F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    usual = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(column) == (usual["size"] if usual else 0))


def fit(vectors: DataFrame, column: str = "vector", count: int = 4) -> Whitening:
    """Directions of the ``count`` largest variances over all rows of ``vectors``.

    ``column`` holds arrays of whole numbers, all of one length and without
    nulls; each row counts once.  Variances have the number of rows as their
    divisor.  Rows that don't vary, or no rows at all, give no directions.
    """
    n, sums = _sums(vectors, column)
    if not len(sums):
        return Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    triangle = _triangle(vectors, column, sums / n)
    squares, directions = principal_directions(triangle, count)
    return Whitening(n, sums, squares / n, directions, float(np.square(triangle).sum() / n))


def whitened(model: Whitening, vector: Column) -> Column:
    """A vector's coordinates along the fitted directions, each with unit variance over the fitted rows."""
    @F.pandas_udf("array<double>")
    def coordinates(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        return pd.Series(list((_stacked(vectors) - model.mean) @ model.directions / np.sqrt(model.variances)))
    return coordinates(vector)


def scaled_distance(model: Whitening, vector: Column) -> Column:
    """Squared distance from the mean times the squared number of rows: a whole number, null beyond 64 bits."""
    @F.pandas_udf("long")
    def distance(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype="Int64")
        apart = model.n * _stacked(vectors) - model.sums
        fits = np.square(apart.astype(float)).sum(axis=1) < 2.0 ** 63
        return pd.Series(np.square(apart).sum(axis=1)).astype("Int64").where(fits)
    return distance(vector)


def identity_error(model: Whitening, vectors: DataFrame, column: str = "vector") -> float:
    """How far the covariance of the fitted rows is from the identity once they are whitened."""
    places = len(model.variances)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((places, places))
        for batch in batches:
            if len(batch):
                rows = (_stacked(batch[column]) - model.mean) @ model.directions / np.sqrt(model.variances)
                total += rows.T @ rows
        yield pd.DataFrame({"at": np.arange(places * places), "sum": total.ravel()})

    rows = (vectors.select(column).mapInPandas(products, "at int, sum double").groupBy("at")
            .agg(F.sum("sum").alias("sum")).orderBy("at").collect())
    covariance = np.array([row["sum"] for row in rows]).reshape(places, places) / max(model.n, 1)
    return float(np.abs(covariance - np.eye(places)).max(initial=0))
