"""Whitening of vectors, from singular values of the centred rows.

The covariance matrix is never formed, as that would halve the digits. Tasks
reduce blocks of centred rows to triangles by QR, and triangles are reduced in
groups until one is left. That one, as wide as the vectors, is made bidiagonal
by Householder reflections; the dqds algorithm finds its singular values, each to
nearly all digits, and twisted factorisations the directions that belong to them.

Odd rows: vectors that are NULL, empty or hold a component that is NULL or not
finite take no part, nor do those of another length than most. Repeated vectors
count once in the fit. Directions in which the vectors don't vary are left out,
so there can be fewer components than asked for, or none. An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from occurisk.session import saved

EPS, TINY = np.finfo(float).eps, np.finfo(float).tiny
FAN_IN = 16  # triangles that one task joins


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, above, right): B = Q' A P is upper bidiagonal, and right = P."""
    a, n = matrix.astype(float), matrix.shape[1]
    right = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for i in range(n):
        v = mirror(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < n - 1:
            v = mirror(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def dqds(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, from the greatest
    down, by differential quotient-difference steps with shifts."""
    found, parts = [], [(diagonal ** 2, above ** 2, 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= (4 * EPS) ** 2 * (q[1:] + moved) + TINY)
            if len(small):  # the matrix falls apart here
                cut = small[-1] + 1
                parts.append((q[:cut], e[:cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            least = least_bound(q, e)
            for shift in (least * (1 - 8 * EPS), least / 2, 0.0):
                new_q, new_e = qd_step(q, e, shift)
                if new_q.min() >= 0:
                    break
            q, e, moved = new_q, new_e, moved + shift
        found += [x + moved for x in q]
    return np.sort(found)[::-1]


def qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """One step towards a diagonal, with all eigenvalues less by `shift`."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return new_q, new_e


def least_bound(q: np.ndarray, e: np.ndarray) -> float:
    """A bound that the smallest eigenvalue reaches: one over the trace of the
    inverse, whose diagonal is one over the remainders of a step without shift."""
    d = q[0]
    trace = 1 / d if d else np.inf
    for i in range(len(e)):
        d = d * q[i + 1] / (d + e[i]) if d + e[i] else 0.0
        trace += 1 / d if d else np.inf
    return 1 / trace


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B'B for its greatest eigenvalues `values`, as
    columns. For each value, B'B less that value is factorised from both ends;
    where the two meet with the least remainder, the vector starts. Values that
    are nearly equal take their vectors from several such places."""
    n, q, e, off = len(diagonal), diagonal ** 2, above ** 2, diagonal[:-1] * above
    safe = lambda x: x if abs(x) > TINY else TINY
    vectors = np.zeros((n, 0))
    for value in values:
        down, up = np.empty(n - 1), np.empty(n - 1)
        s, p = np.full(n, -value), np.full(n, q[-1] - value)
        for i in range(n - 1):
            pivot = safe(s[i] + q[i])
            down[i] = off[i] / pivot
            s[i + 1] = e[i] * s[i] / pivot - value
        for i in range(n - 2, -1, -1):
            pivot = safe(e[i] + p[i + 1])
            up[i] = off[i] / pivot
            p[i] = p[i + 1] * q[i] / pivot - value
        for twist in np.argsort(np.abs(s + p + value), kind="stable"):
            x = np.zeros(n)
            x[twist] = 1
            for i in range(twist - 1, -1, -1):
                x[i] = -down[i] * x[i + 1]
            for i in range(twist, n - 1):
                x[i + 1] = -up[i] * x[i]
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= vectors @ (vectors.T @ x)
            if np.linalg.norm(x) > 0.1:
                break
        vectors = np.column_stack((vectors, x / np.linalg.norm(x)))
    return vectors


class Whitening(NamedTuple):
    """What `fit` learns: the number of distinct vectors, their sums, and for
    each component its direction (a column), variance and share of the total."""
    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usual_length(vectors: DataFrame) -> DataFrame:
    """The rows whose `vector` has the most frequent length above 0."""
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().filter("size > 0")
    most = sizes.orderBy(F.desc("count"), "size").first()
    return vectors.filter(F.size("vector") == (most["size"] if most else -1))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, 0
        for batch in filter(len, batches):
            count, sums = count + len(batch), sums + _rows(batch).sum(axis=0)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([sums.tolist()])], names=["count", "sums"])

    parts = vectors.mapInArrow(add, "count long, sums array<long>")
    rows = parts.select("count", F.posexplode("sums")).groupBy("pos").agg(F.sum("count"), F.sum("col")).orderBy("pos").collect()
    return (rows[0][1] if rows else 0), np.array([r[2] for r in rows], np.int64)


def _triangle(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all rows less `centre`."""
    width = len(centre)

    def square(r: np.ndarray) -> np.ndarray:
        return np.vstack((r, np.zeros((width - len(r), width))))

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in filter(len, batches):
            r = np.linalg.qr(np.vstack((r, _rows(batch) - centre)), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([square(r).tobytes()])],
                                             names=["part", "r"])

    def join(group: pa.Table) -> pa.Table:
        stacked = np.vstack([np.frombuffer(x.as_py()).reshape(width, width) for x in group.sort_by("part")["r"]])
        return pa.table({"part": pa.array([group["part"][0].as_py() // FAN_IN]), "r": pa.array([np.linalg.qr(stacked, mode="r").tobytes()])})

    types = "part long, r binary"
    triangles = saved(vectors.mapInArrow(reduce_rows, types), "triangles")
    while triangles.count() > 1:
        triangles = saved(triangles.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(join, types), "triangles")
    return np.frombuffer(triangles.first()["r"]).reshape(width, width)


def fit(vectors: DataFrame, components: int) -> tuple[Whitening, DataFrame]:
    """The directions of greatest variance of the distinct `vector`s, which are
    arrays of whole numbers of one length; and these distinct vectors."""
    distinct = saved(vectors.select("vector").distinct(), "distinct-vectors")
    count, sums = _sums(distinct)
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0)), distinct
    diagonal, above, right = bidiagonal(_triangle(distinct, sums / count))
    values = dqds(diagonal, above)
    some = values[:components][values[:components] > (len(values) * 8 * EPS) ** 2 * np.maximum(values[0], np.abs(sums / count).max() ** 2)]
    directions = right @ twisted_vectors(diagonal, above, some)
    return Whitening(count, sums, directions, some / count, some / values.sum()), distinct


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """`vectors` with whitened, an array of one number for each component:
    `vector` less the mean, projected, over the root of the variance."""
    scale = fitted.directions / np.sqrt(fitted.variances)
    types = vectors.withColumn("whitened", F.array().cast("array<double>")).schema

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = (_rows(batch) - fitted.sums / fitted.count) @ scale
            offsets = pa.array(np.arange(len(batch) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], names=types.names)

    return vectors.mapInArrow(project, types) if fitted.count else vectors.withColumn("whitened", F.array().cast("array<double>"))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of `whitened` less the identity."""
    part: list[Column] = [F.get("whitened", F.lit(i)) for i in range(components)]
    entries = [F.abs(F.covar_pop(part[i], part[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return max(whitened.agg(*[x.alias(f"c{i}") for i, x in enumerate(entries)]).first()) if entries else 0.0
