"""Whiten vectors: project them on their principal components, each scaled to variance one.

The covariance comes from sums over the distinct vectors, which Spark adds up, so
only a square matrix of the vectors' width reaches the driver.  There a pivoted
Cholesky decomposition gives a triangular factor.  Jacobi rotations make its
columns orthogonal; their squared norms are then the eigenvalues, and the columns
scaled to length one the components.  Working on the factor instead of the
covariance keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import stored

UNITS = 256  # steps that a component's range of 1 is divided into
BLOCK_NUMBERS = 1 << 20  # numbers handled at once in a task
PRECISION = float(np.finfo(float).eps)


def triangular_factor(covariance: np.ndarray) -> np.ndarray:
    """Columns ``f`` with ``f @ f.T`` equal to ``covariance``, as many as its rank (pivoted Cholesky).

    Taking the rows in the order of the pivots makes it lower triangular.
    """
    left = covariance.diagonal().astype(float)
    enough = PRECISION * len(left) * left.max(initial=0)
    factor = np.zeros(covariance.shape)
    for k in range(len(left)):
        pivot = left.argmax()
        if left[pivot] <= enough:
            return factor[:, :k]
        column = (covariance[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0
        factor[:, k] = column
        left -= column**2
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns rotated in pairs until all are orthogonal (one-sided Jacobi), longest first."""
    out = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order = np.arange(out.shape[1])
    turned = len(order) > 0
    while turned:
        turned = False
        for _ in range(len(order) - 1):  # every column meets every other one, half of all at a time
            i, j = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b = out[:, i], out[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            slanted = np.abs(ab) > PRECISION * len(out) * np.sqrt(aa * bb)
            if slanted.any():
                turned = True
                half = (bb - aa) / np.where(slanted, 2 * ab, 1)
                tangent = np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)) * slanted
                cosine = 1 / np.hypot(1, tangent)
                out[:, i], out[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            order = np.r_[order[:1], order[-1:], order[1:-1]]
    return out[:, np.argsort(-(out**2).sum(0), kind="stable")[: factor.shape[1]]]


@dataclass(frozen=True)
class Whitening:
    """What is learned from ``n`` vectors with these ``sums``; ``components`` has a column per component."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """By row the exact sum of ``(n * x - sum) ** 2``; None where it exceeds 64 bits."""
        largest = self.n * int(np.abs(x.astype(float)).max(initial=0)) + max(map(abs, self.sums), default=0)
        if largest**2 * len(self.sums) < 2**63:
            return ((self.n * x - np.array(self.sums)) ** 2).sum(1).tolist()
        exact = ((self.n * x.astype(object) - np.array(self.sums, object)) ** 2).sum(1)
        return [v if v < 2**63 else None for v in exact]


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows in slices of bounded size, with their vectors ``x`` as a matrix."""
    rows = max(1, BLOCK_NUMBERS // width)
    for b in batches:
        for at in range(0, b.num_rows, rows):
            part = b.slice(at, rows)
            yield part, part.column("x").flatten().to_numpy().reshape(-1, width)


def _sum_of_products(vectors: DataFrame, width: int, size: int, of: Whitening, whitened: bool) -> np.ndarray:
    """The sum of each row's outer product with itself, of centred or whitened rows preceded by a 1."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for _, x in _blocks(batches, width):
            rows = np.column_stack([np.ones(len(x)), of.apply(x) if whitened else of.centred(x)])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((size + 1) ** 2)
    out[sums["at"]] = sums["value"]
    return out.reshape(size + 1, size + 1)


def learn_whitening(vectors: DataFrame, width: int, components: int) -> Whitening | None:
    """Learn from all rows of ``x``; None if there is no row.  There are at most as many components as dimensions that vary."""

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(width, np.int64), np.zeros(width, np.int64)
        for _, x in _blocks(batches, width):
            n, high, low = n + len(x), high + (x >> 32).sum(0), low + (x & 0xFFFFFFFF).sum(0)  # sums that cannot overflow
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(np.full(width, n)), pa.array(high), pa.array(low)], ["at", "n", "high", "low"])

    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low")]
    sums = vectors.mapInArrow(halves, "at long, n long, high long, low long").groupBy("at").agg(*exact).orderBy("at").collect()
    n = int(sums[0]["n"]) if sums else 0
    if not n:
        return None
    start = Whitening(n, tuple((int(r["high"]) << 32) + int(r["low"]) for r in sums), np.zeros((width, 0)), np.zeros(0), 0.0)
    covariance = _sum_of_products(vectors, width, width, start, whitened=False)[1:, 1:] / n
    axes = orthogonal_columns(triangular_factor(covariance))[:, :components]
    lengths = np.sqrt((axes**2).sum(0))
    signs = np.sign(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])]) if axes.size else np.ones(axes.shape[1])
    return Whitening(n, start.sums, axes / (lengths * signs), lengths**2, float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The first whitened components of every vector, a row for each.

    Returns ``id_col``, ``component`` (from 1, by falling variance), ``n`` (the
    distinct vectors learned from), ``deviation`` (squared distance from the mean
    times ``n`` squared, exact, null beyond 64 bits), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened distinct vectors is from the identity at most).

    Every component of a vector is first rounded down to a multiple of 1/256 and
    counted in these units.  Rows whose vector is null or holds a null or
    non-finite number are left out; a null id stays.  Repeated vectors count once
    for the covariance, but each row gets its result.  Vectors shorter than the
    longest are filled with zeros.  An empty table, and vectors that are all
    equal, give no rows.  Other columns are not read.
    """
    v = F.col(column)
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    units = vectors.where(v.isNotNull() & finite).select(
        F.col(id_col), F.transform(v, lambda c: F.floor(c.cast("double") * UNITS).cast("long")).alias("x")
    )
    kind = units.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = units.agg(F.max(F.size("x"))).first()[0] or 0
    units = units.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    distinct = stored(units.select("x").distinct(), "distinct-vectors") if width else None
    learned = learn_whitening(distinct, width, components) if width else None
    if learned is None or not len(learned.variances):
        return vectors.sparkSession.createDataFrame([], schema)

    count = len(learned.variances)
    sums = _sum_of_products(distinct, width, count, learned, whitened=True) / learned.n
    error = float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, x in _blocks(batches, width):
            n = len(x)
            row = pa.array(np.repeat(np.arange(n), count))
            yield pa.RecordBatch.from_arrays([
                b.column(id_col).take(row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), n)),
                pa.array(np.full(n * count, learned.n)), pa.array(learned.deviations(x), pa.int64()).take(row),
                pa.array(learned.apply(x).ravel()), pa.array(np.tile(learned.variances / learned.total_variance, n)),
                pa.array(np.full(n * count, error)),
            ], [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return units.mapInArrow(project, schema)
