"""Whitening of embeddings with eigenvectors refined beyond single precision.

Whitened vectors have uncorrelated components of variance 1.  The covariance is
summed up by Spark, and only that square matrix reaches the driver.  Its
eigenvectors are first computed in single precision, which is cheap, and then
corrected by the matrix-multiplication iterations of Ogita and Aishima
("Iterative refinement for symmetric eigenvalue decomposition", 2018 and 2019)
in extended precision; each iteration doubles the number of right digits.
Eigenvalues too close to be told apart by an iteration are solved again among
themselves, within the space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that one step of a task works on.
ROWS_AT_ONCE = 4096
# Refinements before giving up on more digits; four are usual.
MOST_REFINEMENTS = 12
# Components whose share of the largest variance is below this are rounding errors.
LEAST_VARIANCE = 1e-12


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _summed(vectors: DataFrame, add, size: int) -> np.ndarray:
    """The sum of ``add(rows)``, an array of ``size`` numbers, over all ``vectors``; added up by Spark place by place."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                total += add(_matrix(batch.slice(start, ROWS_AT_ONCE).column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["place", "total"])

    places = vectors.mapInArrow(sums, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    out = np.zeros(size)
    for row in places.collect():
        out[row["place"]] = row["total"]
    return out


@dataclass
class Moments:
    """Number of vectors, the sum of each dimension, and the covariance with divisor ``count``."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.count)


def moments(vectors: DataFrame, size: int) -> Moments:
    """Moments of a table with one column of vectors of length ``size``.

    Vectors are centred at the whole numbers next to their mean before they
    are multiplied, and the rest of the mean is taken off afterwards.  For
    vectors of integers all sums are exact as long as they stay below 2^53.
    """
    first = _summed(vectors, lambda rows: np.r_[len(rows), rows.sum(axis=0)], size + 1)
    count, sums = int(first[0]), first[1:]
    if not count:
        return Moments(0, sums, np.zeros((size, size)))
    centre = np.rint(sums / count)

    def products(rows: np.ndarray) -> np.ndarray:
        apart = rows - centre
        return (apart.T @ apart).ravel()

    crossed = _summed(vectors, products, size * size).reshape(size, size)
    rest = (sums - count * centre).astype(np.longdouble) / count
    covariance = crossed.astype(np.longdouble) / count - np.outer(rest, rest)
    return Moments(count, sums, covariance.astype(np.float64))


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors: eigenvalues, vectors, and the distance below which values cluster."""
    size = len(matrix)
    off_unit = np.eye(size, dtype=vectors.dtype) - vectors.T @ vectors
    turned = vectors.T @ (matrix @ vectors)
    values = np.diag(turned) / (1 - np.diag(off_unit))
    rest = np.linalg.norm((turned - np.diag(values)).astype(np.float64))
    close = 2 * (rest + np.abs(values).max() * np.linalg.norm(off_unit.astype(np.float64)))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    change = np.where(apart, (turned + values[None, :] * off_unit) / np.where(apart, gaps, 1), off_unit / 2)
    return values, vectors + vectors @ change, float(close)


def _solve_clusters(matrix: np.ndarray, values: np.ndarray, vectors: np.ndarray, close: float) -> np.ndarray:
    """Turn the vectors of every cluster of eigenvalues to the eigenvectors within the space they span."""
    order = np.argsort(values)
    vectors = vectors.copy()
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1):
        if len(cluster) > 1:
            span = vectors[:, cluster]
            middle = values[cluster].mean()
            # What sets the cluster's values apart is small beside them, so it is taken apart first.
            inner = span.T @ (matrix @ span) - middle * (span.T @ span)
            scale = np.abs(inner).max()
            if scale > 0:
                turn = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(np.float64))[1]
                vectors[:, cluster] = span @ turn
    return vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit vectors as columns, right to double precision."""
    exact = matrix.astype(np.longdouble)
    scale = np.abs(matrix).max() or 1.0
    vectors = np.linalg.eigh((matrix / scale).astype(np.float32))[1].astype(np.longdouble)
    before = np.inf
    for turn in range(MOST_REFINEMENTS):
        values, vectors, close = refine(exact, vectors)
        if turn == 1:
            vectors = _solve_clusters(exact, values, vectors, close)
        elif turn > 1 and close >= before / 2:
            break
        before = close
    values = np.diag(vectors.T @ (exact @ vectors))
    order = np.argsort(-values)
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(axis=0))
    return values[order].astype(np.float64), vectors.astype(np.float64)


@dataclass
class Whitening:
    """A fitted whitening: what is taken off, the directions (columns), and the variance along each."""

    moments: Moments
    directions: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The share of the whole variance along each direction."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        centre = np.rint(self.moments.mean)
        rest = (self.moments.sums - self.moments.count * centre) / max(1, self.moments.count)
        return ((rows - centre) - rest) @ (self.directions / np.sqrt(self.variances))


def fit(vectors: DataFrame, size: int, components: int) -> Whitening:
    """Fit a whitening to all ``vectors`` of length ``size``, with at most ``components`` directions of most variance.

    Directions without variance cannot be brought to variance 1 and are left out.
    """
    found = moments(vectors, size)
    values, directions = eigenvectors(found.covariance)
    kept = np.flatnonzero(values > max(values[0], 0) * LEAST_VARIANCE)[:components]
    return Whitening(found, directions[:, kept], values[kept])


def whiten(rows: DataFrame, components: int = 8, vector_column: str = "embedding",
           name: str = "whitened") -> tuple[DataFrame, Whitening | None]:
    """``rows`` with ``name array<double>``, and the whitening fitted to them; None if no vector can be used.

    Rows whose vector is null, empty or not finite are left out, and so are
    vectors of another length than most have.  Repeated rows count each time.
    All other columns stay as they are; one already named ``name`` is replaced.
    """
    kept = rows.drop(name) if name != vector_column else rows
    kept = kept.where(usable(F.col(vector_column)))
    lengths = kept.groupBy(F.size(vector_column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return kept.withColumn(name, F.array().cast("array<double>")), None
    size = lengths["size"]
    kept = kept.where(F.size(vector_column) == size)
    whitening = fit(kept.select(F.col(vector_column).cast("array<double>")), size, components)

    @F.pandas_udf("array<double>")
    def applied(vectors):
        return _per_row(whitening.apply(np.array(vectors.tolist(), np.float64).reshape(len(vectors), size)))

    return kept.withColumn(name, applied(F.col(vector_column).cast("array<double>"))), whitening


def _per_row(matrix: np.ndarray):
    import pandas as pd

    return pd.Series(list(matrix))


def identity_error(whitened: DataFrame, size: int) -> float:
    """How far the covariance of whitened vectors is from the identity: its largest absolute difference."""
    return float(np.abs(moments(whitened, size).covariance - np.eye(size)).max()) if size else 0.0
