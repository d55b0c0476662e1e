"""Whitening of embeddings: uncorrelated components of equal variance.

The centred scatter of the distinct vectors is factored by a Cholesky
decomposition that takes the largest remaining variance first. One-sided Jacobi
rotations then make the factor's columns orthogonal; their squared norms are
the eigenvalues and their directions the components, found without forming
another product. Only the scatter, whose size depends on the vectors' length
alone, is held by a single process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.llm.storage import stored, stored_compressed

BLOCK_ROWS = 4096
JOINED_AT_ONCE = 32
MOMENTS = "n long, total array<string>, scatter binary"


@dataclass
class Moments:
    """Row count, sum, and scatter around the mean. The sum holds Python numbers,
    so that of whole numbers is exact."""

    n: int
    total: np.ndarray
    scatter: np.ndarray

    def joined(self, other: Moments) -> Moments:
        gap = np.array([float(g) for g in self.total * other.n - other.total * self.n])
        weight = 1 / (self.n * other.n * (self.n + other.n))
        scatter = self.scatter + other.scatter + np.outer(gap * weight, gap)
        return Moments(self.n + other.n, self.total + other.total, scatter)


def block_moments(x: np.ndarray) -> Moments:
    exact = x.dtype.kind == "f" or np.abs(x.astype(float)).max() < 2**50
    total = x.sum(axis=0).astype(object) if exact else x.astype(object).sum(axis=0)
    centred = x - (total / len(x)).astype(float)
    return Moments(len(x), total, centred.T @ centred)


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(first, BLOCK_ROWS)
            yield rows, rows.column(column).flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def _one_row(found: Moments | None) -> Iterator[pa.RecordBatch]:
    if found is not None:
        columns = [[found.n], [list(map(repr, found.total))], [found.scatter.tobytes()]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["n", "total", "scatter"])


def _read(row, number: type) -> Moments:
    total = np.array([number(s) for s in row["total"]], dtype=object)
    return Moments(row["n"], total, np.frombuffer(row["scatter"]).reshape(len(total), -1))


def _joined(parts: Iterator[Moments]) -> Moments | None:
    found = None
    for part in parts:
        found = part if found is None else found.joined(part)
    return found


def vector_moments(vectors: DataFrame, number: type = int) -> Moments | None:
    """The moments of the column ``x``, arrays of ``number`` of one length, or
    None without rows. Each task adds up its rows, and further tasks join a
    bounded number of sums each until one is left."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _one_row(_joined(block_moments(x) for _, x in _blocks(batches, "x")))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _one_row(_joined(_read(row, number) for batch in batches for row in batch.to_pylist()))

    parts = stored(vectors.select("x").mapInArrow(summed, MOMENTS))
    while (count := parts.count()) > 1:
        parts = stored(parts.repartition(-(-count // JOINED_AT_ONCE)).mapInArrow(merged, MOMENTS))
    row = parts.first()
    return row and _read(row, number)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor F with ``F @ F.T`` equal to the positive semidefinite
    ``matrix``, with one column for each independent direction. With its rows
    in pivot order it is lower triangular."""
    rest = np.diag(matrix).astype(float)
    least = rest.max(initial=0) * len(rest) * np.finfo(float).eps
    factor = np.zeros((len(rest), 0))
    while factor.shape[1] < len(rest) and rest.max() > least:
        pivot = int(rest.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(rest[pivot])
        column[rest == 0] = 0  # rows of earlier pivots
        factor = np.column_stack([factor, column])
        rest = np.maximum(rest - column**2, 0)
        rest[pivot] = 0
    return factor


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """The columns of ``factor`` rotated until they are orthogonal, longest
    first. Each step rotates disjoint pairs of columns at once."""
    columns = factor.T[np.argsort(-(factor**2).sum(axis=0))].copy()
    count = len(columns)
    ring = list(range(count + count % 2))  # an odd one out is paired with a place that doesn't exist
    turned = count > 1
    while turned:
        turned = False
        for _ in range(len(ring) - 1):
            pairs = [(a, b) for a, b in zip(ring[: len(ring) // 2], reversed(ring[len(ring) // 2 :]), strict=True) if max(a, b) < count]
            ring = [ring[0], ring[-1], *ring[1:-1]]
            a, b = np.array(pairs).T
            left, right = columns[a], columns[b]
            aa, bb, ab = (left**2).sum(axis=1), (right**2).sum(axis=1), (left * right).sum(axis=1)
            turn = np.abs(ab) > columns.shape[1] * np.finfo(float).eps * np.sqrt(aa * bb)
            if not turn.any():
                continue
            turned = True
            a, b, left, right = a[turn], b[turn], left[turn], right[turn]
            slope = (bb[turn] - aa[turn]) / (2 * ab[turn])
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = cosine * tangent[:, None]
            columns[a], columns[b] = cosine * left - sine * right, sine * left + cosine * right
    return columns[np.argsort(-(columns**2).sum(axis=1), kind="stable")].T


@dataclass
class Whitening:
    """Components (unit columns) by falling variance, from ``n`` distinct vectors."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - (self.total / self.n).astype(float)) @ self.components / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[int]:
        """The exact sum of ``(n * x - total) ** 2`` for each row."""
        apart = np.abs(x.astype(float)).max() * self.n + float(np.abs(self.total).max())
        if apart**2 * x.shape[1] < 2**62:
            return ((self.n * x - self.total.astype(np.int64)) ** 2).sum(axis=1).tolist()
        return ((self.n * x.astype(object) - self.total) ** 2).sum(axis=1).tolist()


def usable(vector: str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def fit_whitening(vectors: DataFrame, most: int) -> Whitening | None:
    """The first ``most`` components of the distinct vectors in the column
    ``x`` (arrays of whole numbers of one length), fewer if the vectors span
    fewer directions; None without rows."""
    distinct = stored_compressed(vectors.select("x").distinct())
    moments = vector_moments(distinct)
    if moments is None:
        return None
    columns = one_sided_jacobi(pivoted_cholesky(moments.scatter / moments.n))
    variances = (columns**2).sum(axis=0)
    first = slice(0, most)
    explained = variances[first] / variances.sum()
    fit = Whitening(moments.n, moments.total, columns[:, first] / np.sqrt(variances[first]), variances[first], explained)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _blocks(batches, "x"):
            yield pa.RecordBatch.from_arrays([pa.array(list(fit.whitened(x)), pa.list_(pa.float64()))], ["x"])

    if len(fit.variances):
        check = vector_moments(distinct.mapInArrow(whitened, "x array<double>"), float)
        fit.identity_error = float(np.abs(check.scatter / check.n - np.eye(len(fit.variances))).max())
    return fit


def whitened_vectors(vectors: DataFrame, id_column: str, most: int = 4) -> DataFrame:
    """One row per row of ``vectors`` and component, with the row's projection.

    ``vectors`` has the id column and ``x``, arrays of whole numbers. Columns:
    the id, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (the
    exact squared distance from the mean, times ``n`` squared; null beyond 38
    digits), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    All vectors must have one length: the one that most rows have counts (the
    longer one among equals), and rows of other lengths are left out, as are
    null and empty vectors. Repeated vectors count once in the fit, but each
    row is returned. If the vectors vary in fewer than ``most`` directions
    there are fewer components; equal vectors have none.
    """
    id_type = vectors.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    lengths = vectors.where("size(x) > 0").groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    vectors = vectors.select(id_column, "x").where(F.size("x") == (usual["length"] if usual else 0))
    fit = fit_whitening(vectors, most) if usual else None
    if fit is None or not len(fit.variances):
        return vectors.sparkSession.createDataFrame([], schema)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(fit.variances)
        for rows, x in _blocks(batches, "x"):
            row = np.repeat(np.arange(len(x)), size)
            deviation = pa.array([Decimal(d) if d < 10**38 else None for d in fit.deviation(x)], pa.decimal128(38, 0))
            columns = [
                rows.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), fit.n)),
                deviation.take(pa.array(row)),
                pa.array(fit.whitened(x).ravel()),
                pa.array(np.tile(fit.explained, len(x))),
                pa.array(np.full(len(row), fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return vectors.mapInArrow(projected, schema)
