"""Whiten vectors: centre them, project them on their principal components and level the spread."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm.common import shipped

ADDERS = 32  # tasks that add up the partial matrices
CLOSE = 1e-3  # eigenvalues nearer than this share of the norm count as one cluster


@dataclass
class Whitening:
    """The fit of a set of vectors: their number and sums, and the components with their variances."""

    n: int
    sums: np.ndarray  # exact where the vectors hold whole numbers
    components: np.ndarray  # one unit vector per row, by falling variance
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows; the mean is taken off before anything is multiplied."""
        return centred(x, self.n, self.sums) @ (self.components / np.sqrt(self.variances)[:, None]).T


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x less the mean sums / n, without losing the digits of large whole numbers."""
    if x.dtype.kind != "i":
        return x - sums / n
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) != float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False)) & (F.size(vector) > 0)


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of one array."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def added_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of measure(rows) over all batches of a column of equally long vectors.

    Every task adds up its own batches; the rows of these partial matrices are
    then added up by row number, one at a time, so no task holds more than one matrix.
    """
    schema = f"row int, parts array<{kind}>"
    item = pa.int64() if kind == "long" else pa.float64()
    rows_of = lambda total: pa.record_batch({
        "row": pa.array(list(total), pa.int32()), "parts": pa.array([list(v) for v in total.values()], pa.list_(item))
    })

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(matrix(batch.column(0)))
        if np.ndim(total):
            yield rows_of(dict(enumerate(total)))

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, parts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[row] = total.get(row, 0) + parts.values.to_numpy()
        if total:
            yield rows_of(total)

    parts = vectors.mapInArrow(measured, schema).repartition(ADDERS, "row").mapInArrow(combined, schema)
    found = {r["row"]: r["parts"] for r in parts.collect()}  # as many rows as a vector has entries, and one or two more
    return np.array([found[i] for i in range(len(found))]) if found else None


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of a column of equally long vectors with the given number and sums."""

    def products(x: np.ndarray) -> np.ndarray:
        away = centred(x, n, sums)
        return np.vstack([away.sum(0), away.T @ away])

    total = added_up(vectors, products, "double") / n
    return total[1:] - np.outer(total[0], total[0])  # what rounding left of the mean


def tridiagonalise(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections: the diagonal, the entries beside it, and the reflecting unit vectors."""
    a, size = symmetric.copy(), len(symmetric)
    mirrors = np.zeros((max(size - 2, 0), size))
    for k in range(size - 2):
        column = a[k + 1 :, k].copy()
        if not column[1:].any():
            continue
        length = np.copysign(np.linalg.norm(column), column[0])
        column[0] += length
        v = column / np.linalg.norm(column)
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k], mirrors[k, k + 1 :] = -length, v
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues of the tridiagonal matrix lie below each value of ``at``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - at
    below = (pivot < 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - at - b * b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest ``count`` eigenvalues of a tridiagonal matrix, by bisection."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    for _ in range(100):
        middle = (low + high) / 2
        above = len(diagonal) - count_below(diagonal, beside, middle) > np.arange(count)
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right for every shift at once, exchanging rows where the pivot is smaller."""
    size = len(diagonal)
    least = np.finfo(float).eps * (max(np.abs(diagonal).max(), np.abs(beside).max(initial=0)) or 1.0)
    main, next1, next2 = diagonal[:, None] - shifts, np.zeros((size, len(shifts))), np.zeros((size, len(shifts)))
    next1[:-1] = beside[:, None]
    x = right.copy()
    for i in range(size - 1):
        upper = np.array([main[i], next1[i], next2[i], x[i]])
        lower = np.array([np.full(len(shifts), beside[i]), main[i + 1], next1[i + 1], x[i + 1]])
        swap = np.abs(lower[0]) > np.abs(upper[0])
        upper, lower = np.where(swap, lower, upper), np.where(swap, upper, lower)
        upper[0] = np.where(np.abs(upper[0]) < least, least, upper[0])
        lower = lower - lower[0] / upper[0] * upper
        main[i], next1[i], next2[i], x[i] = upper
        main[i + 1], next1[i + 1], x[i + 1] = lower[1:]
    main[-1] = np.where(np.abs(main[-1]) < least, least, main[-1])
    for i in reversed(range(size)):
        known = sum(part[i] * x[i + k] for k, part in ((1, next1), (2, next2)) if i + k < size)
        x[i] = (x[i] - known) / main[i]
    return x


def leading_components(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix and their unit eigenvectors, one per row.

    Inverse iteration finds the vectors; those of a cluster of close
    eigenvalues are made orthogonal again after every step.
    """
    diagonal, beside, mirrors = tridiagonalise(symmetric)
    count = min(count, len(diagonal))
    values = leading_eigenvalues(diagonal, beside, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)
    starts = [0, *(i for i in range(1, count) if values[i - 1] - values[i] > CLOSE * norm), count]
    vectors = np.random.default_rng(1).standard_normal((len(diagonal), count))
    for _ in range(4):
        vectors = solve_shifted(diagonal, beside, values, vectors / np.linalg.norm(vectors, axis=0))
        vectors /= np.linalg.norm(vectors, axis=0)
        for first, end in zip(starts, starts[1:]):
            for i in range(first + 1, end):
                for _ in range(2):  # once more for what rounding leaves
                    vectors[:, i] -= vectors[:, first:i] @ (vectors[:, first:i].T @ vectors[:, i])
                    vectors[:, i] /= np.linalg.norm(vectors[:, i])
    for v in mirrors[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    vectors = vectors.T / np.linalg.norm(vectors, axis=0)[:, None]
    return np.einsum("ij,jk,ik->i", vectors, symmetric, vectors), vectors


def fit_whitening(rows: DataFrame, components: int = 32, vector: str = "embedding") -> Whitening | None:
    """Fit on every row with a usable vector: one that holds finite numbers only and has the usual length.

    The usual length is that of most vectors (of two, the greater).  Repeated
    rows count as often as they occur.  Sums and covariance are added up in the
    tasks; the driver gets one matrix, whose size depends on the vectors' length
    alone.  Components without variance are left out, so equal vectors have none;
    without usable vectors the fit is None.
    """
    fitting = rows.select(F.col(vector).alias("v")).where(usable(F.col("v")))
    lengths = fitting.groupBy(F.size("v").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if not usual:
        return None
    whole = rows.schema[vector].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = "long" if whole else "double"
    fitting = fitting.where(F.size("v") == usual["length"]).select(F.col("v").cast(f"array<{kind}>"))
    n = usual["count"]
    sums = added_up(fitting, lambda x: x.sum(0, keepdims=True), kind)[0]
    spread = covariance(fitting, n, sums)
    variances, found = leading_components(spread, components)
    kept = variances > len(spread) * np.finfo(float).eps * max(np.trace(spread), 0)
    return Whitening(n, sums, found[kept], variances[kept], float(np.trace(spread)))


def whiten(rows: DataFrame, fit: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Every row (struct ``doc`` of all its columns) with its whitened vector.

    ``whitened`` has one entry per component of the fit, the first with the
    largest variance; it is null where the vector was not fit for fitting.
    """
    docs = rows.select(F.struct("*").alias("doc"))
    if fit is None:
        return docs.withColumn("whitened", F.lit(None).cast("array<double>"))
    load, length = shipped(rows.sparkSession, fit), len(fit.sums)
    kind = "long" if fit.sums.dtype.kind == "i" else "double"

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = load()
        for column in batches:
            there = column.is_valid().to_numpy(zero_copy_only=False)
            flat = fitted.apply(matrix(column.drop_null()).reshape(there.sum(), length))
            offsets = np.append(0, np.cumsum(there * flat.shape[1])).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel()), mask=pa.array(~there))

    v = F.col(f"doc.`{vector}`")
    fitting = F.when(usable(v) & (F.size(v) == length), v.cast(f"array<{kind}>"))
    return docs.withColumn("whitened", project(fitting))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest absolute difference between the whitened vectors' covariance and the identity matrix."""
    there = whitened.select(column).where(F.size(column) > 0)
    totals = added_up(there, lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]), "double")
    if totals is None:
        return 0.0
    spread = covariance(there, int(totals[1][0]), totals[0])
    return float(np.abs(spread - np.eye(len(spread))).max())
