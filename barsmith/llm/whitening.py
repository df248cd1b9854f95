"""Whitened vectors: uncorrelated components of variance 1, by shifted CholeskyQR."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Passes over the rows to orthogonalise them: one with a shift and two without do for rows of full rank.
PASSES = 6
_EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """``count`` fitted vectors with the ``sums`` of each dimension. ``axes`` has a unit eigenvector of their covariance in each
    column, by falling eigenvalue; ``variances`` are the eigenvalues and ``explained`` their shares of the total."""

    count: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(s) for s in self.sums]) / self.count

    def transform(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.axes / np.sqrt(self.variances)


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The usable rows whose vectors have the commonest length (of equally common ones, the greatest)."""
    rows = vectors.filter(usable(vector))
    length = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size(vector) == (length["length"] if length else 0))


def solve(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor, column by column."""
    for r in factors:
        out = np.empty_like(rows)
        for i in range(rows.shape[1]):
            out[:, i] = (rows[:, i] - out[:, :i] @ r[:i, i]) / r[i, i]
        rows = out
    return rows


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def gram(vectors: DataFrame, vector: str, size: int, change) -> np.ndarray:
    """The sum of the outer products of all rows after ``change`` (a function of a matrix of rows that returns ``size`` columns).

    Each task sends its sum as one array for each row of the matrix, which are then added up row by row in the order of the tasks.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(change)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, change = np.zeros((size, size)), shared.value
        for batch in batches:
            rows = change(_matrix(batch.column(0)))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(size), pa.int32()), "task": pa.array([TaskContext.get().partitionId()] * size, pa.int32()),
                                          "values": [x.tobytes() for x in total]})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), float) for x in rows.sort_by("task").column("values"))
        return pa.table({"row": rows.column("row")[:1], "values": [total.tobytes()]})

    out = np.zeros((size, size))
    for r in (vectors.select(vector).mapInArrow(multiply, "row int, task int, values binary")
              .groupBy("row").applyInArrow(add, "row int, values binary").collect()):
        out[r.row] = np.frombuffer(r["values"], float)
    return out


def fit_whitening(vectors: DataFrame, vector: str = "embedding", *, components: int = 32) -> Whitening | None:
    """Fit on all rows of ``vectors``, which must have usable vectors of one length (see ``usable_vectors``).

    Each pass multiplies the centred rows with themselves, takes the Cholesky factor of the product and divides the
    rows by it in the next pass, until they are orthonormal. The first factor is shifted by a little, so that it exists
    for nearly dependent dimensions too. The product of all factors has the rows' singular values and directions. The
    driver holds some matrices with a row and a column for each dimension.

    Directions without variance have no component. None if there are no rows.
    """
    sums = (vectors.select(F.posexplode(vector).alias("place", "value")).groupBy("place")
            .agg(F.count("value").alias("n"), F.sum("value").alias("sum")).orderBy("place").collect())
    if not sums:
        return None
    model = Whitening(sums[0]["n"], [r["sum"] for r in sums], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    size, mean, factors, product = len(sums), model.mean, [], np.eye(len(sums))
    for number in range(PASSES):
        square = gram(vectors, vector, size, _Orthogonalise(mean, factors))
        if np.abs(square - np.eye(size)).max() < 1e-12 * size or number == PASSES - 1:
            break
        norm = np.linalg.norm(square, 2)
        if not norm:
            break
        factor = _cholesky(square, 11 * (model.count * size + size * (size + 1)) * _EPS * norm, shifted=number == 0)
        factors.append(factor)
        product = factor @ product
    # What the last pass still found between the rows belongs to the product as well.
    values, vectors_ = np.linalg.eigh(square)
    product = (vectors_ * np.sqrt(np.maximum(values, 0))).T @ product
    _, scale, axes = np.linalg.svd(product)
    variances = scale ** 2 / model.count
    # Rounding the rows and their centre leaves a spread of this size in directions that have none.
    rounding = _EPS * (scale[0] * max(model.count, size) + 4 * np.abs(mean).max() * (model.count * size) ** 0.5)
    kept = min(int((scale > rounding).sum()), components)
    return Whitening(model.count, model.sums, axes[:kept].T, variances[:kept], variances[:kept] / max(variances.sum(), 1e-300))


class _Orthogonalise:
    def __init__(self, mean: np.ndarray, factors: list[np.ndarray]):
        self._mean, self._factors = mean, list(factors)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return solve(rows - self._mean, self._factors)


def _cholesky(square: np.ndarray, shift: float, shifted: bool) -> np.ndarray:
    """The upper triangular factor of ``square``, with the shift on its diagonal if asked for or else needed."""
    for add in ([] if shifted else [0.0]) + [shift * 10 ** i for i in range(12)]:
        try:
            return np.linalg.cholesky(square + add * np.eye(len(square))).T
        except np.linalg.LinAlgError:
            continue
    raise np.linalg.LinAlgError("the vectors are too large to be multiplied")


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", column: str = "whitened") -> DataFrame:
    """``vectors`` with their components, an array of doubles, as ``column``; rows as in ``fit_whitening``."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def transform(rows: pa.Array) -> pa.Array:
        out = shared.value.transform(_matrix(rows)) if len(rows) else np.zeros((0, 0))
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * out.shape[1], out.ravel())

    return vectors.withColumn(column, transform(vector))


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """The largest difference between the covariance of the whitened rows, measured in a pass over them, and the identity."""
    size = model.axes.shape[1]
    return float(np.abs(gram(vectors, vector, size, model.transform) / model.count - np.eye(size)).max()) if size else 0.0
