"""Whitening of embeddings: components of equal variance that don't correlate.

Tasks add up whole numbers, so sums over any number of rows are exact and the
same in every run. Vectors are centred before they are multiplied. The driver
holds only what the dimension sizes: sums per dimension and the covariance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.contour_eigen import largest_eigenpairs
from shelfwise.llm.vectors import whole_numbers

SCALE, SHIFT = 64, 1_000_000
#: Larger numbers would not add up exactly; their vectors are left out.
MOST = 2.0**40
#: Variance below this share of the largest is rounding.
NO_VARIANCE = 1e-12
_EXACT = 2.0**53


@dataclass
class Whitener:
    """What turns a vector into whitened components. The arrays have a row for
    each component, or an entry for each dimension of ``centre``, the sums
    over all ``n`` vectors less ``n * SHIFT``."""

    n: int
    centre: list[int]
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, numbers: np.ndarray) -> np.ndarray:
        """n times the vectors' distance from the mean in each dimension, exact."""
        small = self.n * (np.abs(numbers).max(initial=0) + 1) < 2**62 and max(map(abs, self.centre), default=0) < 2**62
        if small:
            return self.n * numbers.astype(np.int64) - np.array(self.centre, np.int64)
        return self.n * np.vectorize(int, otypes=[object])(numbers) - np.array(self.centre, object)

    def whitened(self, deviations: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            found = (deviations.astype(float) / self.n) @ self.directions.T / np.sqrt(self.eigenvalues)
        return np.where(self.eigenvalues > 0, found, np.nan)


def _numbers(column: pa.Array, width: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows, numbers in whole_numbers(column, SCALE):
        fits = np.abs(numbers).max(axis=1, initial=0) < MOST
        if numbers.shape[1] and fits.any() and width in (None, numbers.shape[1]):
            yield rows[fits], numbers[fits]


def _totals(vectors: DataFrame, of: Callable[[np.ndarray], tuple[int, np.ndarray]], width: int | None = None) -> dict[int, list[int]]:
    """Sum over all vectors the whole numbers that ``of`` gives for a matrix of
    them, under a key; each task sends one sum for each key and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, numbers in _numbers(batch.column(0), width):
                for start in range(0, len(numbers), 4096):
                    key, found = of(numbers[start : start + 4096])
                    exact = found.astype(np.int64) if np.abs(found).max(initial=0) < _EXACT else np.array([int(x) for x in found], object)
                    sums[key] = sums.get(key, 0) + exact.astype(object)
        for key, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.decimal128(38, 0))], ["key", "place", "total"])

    sent = vectors.select(F.col("embedding").cast("array<double>")).mapInArrow(run, "key int, place int, total decimal(38,0)")
    found: dict[int, list[int]] = {}
    for row in sent.groupBy("key", "place").agg(F.sum("total").alias("total")).orderBy("key", "place").collect():
        found.setdefault(row["key"], []).append(int(row["total"]))
    return found


def fit(vectors: DataFrame, components: int = 32) -> Whitener | None:
    """Learn the whitening from all usable ``vectors``; None if there are none."""
    sums = _totals(vectors, lambda x: (x.shape[1], np.append(len(x), x.sum(axis=0))))
    if not sums:
        return None
    width = max(sums, key=lambda w: (sums[w][0], w))
    n, *centre = sums[width]
    near = np.array([round(s / n) for s in centre], float)  # whole numbers keep the products exact

    def products(x: np.ndarray) -> tuple[int, np.ndarray]:
        x = x - near
        return 0, np.concatenate([x.sum(axis=0), (x.T @ x).ravel()])

    moments = _totals(vectors, products, width)[0]
    left = moments[:width]
    covariance = np.array([(n * moments[width + i * width + j] - left[i] * left[j]) / n**2 for i in range(width) for j in range(width)]).reshape(width, width)
    eigenvalues, directions = largest_eigenpairs(covariance, components)
    spread = np.trace(covariance)
    eigenvalues = np.where(eigenvalues > NO_VARIANCE * eigenvalues.max(initial=0), eigenvalues, 0.0)
    found = Whitener(n, centre, directions.T, eigenvalues, eigenvalues / spread if spread else eigenvalues)
    found.identity_error = _identity_error(vectors, found)
    return found


def _identity_error(vectors: DataFrame, whitener: Whitener) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    used, unit = whitener.eigenvalues > 0, 2.0**30
    if not used.any():
        return 0.0

    def products(x: np.ndarray) -> tuple[int, np.ndarray]:
        y = whitener.whitened(whitener.deviations(x))[:, used]
        return 0, np.rint(unit * np.concatenate([y.sum(axis=0), (y.T @ y).ravel()]))  # whole numbers add up alike in any order

    totals = np.array(_totals(vectors, products, len(whitener.centre))[0], float) / unit / whitener.n
    size = int(used.sum())
    return float(np.abs(totals[size:].reshape(size, size) - np.outer(totals[:size], totals[:size]) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Per vector and component: ``vec_id``, ``component`` from 1 by falling
    variance, ``n`` vectors that the whitening was learnt from, ``deviation``
    (the sum over dimensions of the squared distance from the mean, times n squared),
    ``whitened``, ``explained`` (the component's share of all variance), and the ``identity_error`` of the whole.

    ``vectors`` has ``vec_id`` and a list of numbers, ``embedding``, whose entries x
    count as ``floor(64 * x) + 1000000``. Vectors that are null, have null, infinite or
    NaN entries, entries of 2**34 or more in size, or none at all, are left out; so are those
    whose length isn't the commonest (of equally common lengths, the largest). Repeated rows and rows
    without an id count. ``whitened`` is null for components in which vectors don't vary,
    ``deviation`` where it exceeds 64 bits. A table without usable vectors gives no rows.
    """
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    whitener = fit(vectors, components)
    if whitener is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = len(whitener.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, numbers in _numbers(batch.column(1), len(whitener.centre)):
                far = whitener.deviations(numbers)
                whole = far.dtype != object and float(np.abs(far).max(initial=0)) ** 2 * max(far.shape[1], 1) < 2**62
                squares = (far**2).sum(axis=1) if whole else [x if (x := sum(int(v) ** 2 for v in row)) < 2**63 else None for row in far]
                every = np.repeat(np.arange(len(rows)), size)
                columns = [
                    batch.column(0).take(pa.array(rows[every])),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(every), whitener.n)),
                    pa.array(squares, pa.int64()).take(pa.array(every)),
                    pa.array(whitener.whitened(far).ravel(), from_pandas=True),
                    pa.array(np.tile(whitener.explained, len(rows))),
                    pa.array(np.full(len(every), whitener.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).mapInArrow(run, schema)
