"""Whitening of embeddings: uncorrelated components of unit variance.

Spark adds up the means and the covariance of all vectors; only matrices as
large as the dimension allows reach the driver.  There the covariance is taken
apart by spectral divide and conquer.  The orthogonal factor of the shifted
matrix ``A - s I`` has the eigenvalue +1 where those of ``A`` lie above ``s``
and -1 below, so it gives the projector on one half of the spectrum.  Both
halves are split again until single components are left.  The factor itself
comes from a dynamically weighted Halley iteration (QDWH), a handful of steps
for any matrix.  The components are then broadcast and applied to all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

EPS = np.finfo(float).eps
BLOCK_ROWS = 4096  # Vectors that are multiplied at once.


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = EPS  # No singular value of interest is smaller; it tends to one.
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        if c > 100:  # Far from orthogonal: a QR decomposition keeps the digits.
            q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
            step = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        else:
            step = b / c * x + (a - b / c) * np.linalg.solve(np.eye(size) + c * x.T @ x, x.T).T
        step = (step + step.T) / 2
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
        moved = np.linalg.norm(step - x)
        x = step
        if 1 - low < 10 * EPS and moved < np.cbrt(EPS):
            break
    return x


def _halves(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces of ``matrix``; None if all
    its eigenvalues are equal up to rounding."""
    size = len(matrix)
    diagonal = np.diag(matrix)
    mean = diagonal.mean()
    spread = np.linalg.norm(matrix - mean * np.eye(size))
    if spread <= 4 * size * EPS * scale:
        return None
    start = np.random.default_rng(size).standard_normal((size, size))
    best = None
    # The median halves the spectrum; the mean lies strictly inside it.
    for shift in (np.median(diagonal), mean, mean + spread / size / 7, mean - spread / size / 7):
        factor = polar_factor(matrix - shift * np.eye(size))
        rank = round((np.trace(factor) + size) / 2)
        if not 0 < rank < size:
            continue
        projector = (factor + np.eye(size)) / 2
        basis = projector @ start[:, :rank]
        for _ in range(2):
            basis, _ = np.linalg.qr(projector @ np.linalg.qr(basis)[0], mode="complete")
            upper, lower = basis[:, :rank], basis[:, rank:]
            basis = upper
        left_over = np.linalg.norm(lower.T @ matrix @ upper)
        if best is None or left_over < best[0]:
            best = left_over, upper, lower
        if left_over <= 4 * size * EPS * scale:  # Else the shift met an eigenvalue.
            break
    return best and best[1:]


def spectrum(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors
    as columns, the largest entry of each positive."""
    scale = np.linalg.norm(matrix)
    open_spaces, vectors = [np.eye(len(matrix))], []
    while open_spaces:
        space = open_spaces.pop()
        inner = space.T @ matrix @ space
        halves = _halves((inner + inner.T) / 2, scale) if space.shape[1] > 1 else None
        if halves is None:
            vectors.append(space)
        else:
            open_spaces += [space @ half for half in halves]
    vectors = np.hstack(vectors)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    largest = vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])]
    return values[order], vectors * np.where(largest < 0, -1, 1)


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal length without nulls as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added_up(partials: DataFrame) -> dict[int, np.ndarray]:
    """Sums of ``partials`` (key long, amounts array) by key; there are as many keys
    as a vector has lengths or entries."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, amounts in zip(batch.column(0).to_pylist(), batch.column(1)):
                amounts = amounts.values.to_numpy()
                sums[key] = sums[key] + amounts if key in sums else amounts
        if sums:
            kind = batch.schema.types[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int64()), pa.array([v.tolist() for v in sums.values()], kind)], names=["key", "amounts"]
            )

    found = partials.repartition("key").mapInArrow(add, partials.schema).collect()
    return {r.key: np.array(r.amounts) for r in found}


def _sums(vectors: DataFrame, column: str, whole: bool) -> dict[int, np.ndarray]:
    """For each length of vectors: their entries' sums, then their number."""
    kind, dtype = (pa.int64(), np.int64) if whole else (pa.float64(), np.float64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                rows = _rows(batch.column(0).filter(pa.array(lengths == length))).astype(dtype)
                sums[length] = sums.get(length, 0) + np.append(rows.sum(0), dtype(len(rows)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([v.tolist() for v in sums.values()], pa.list_(kind))],
            names=["key", "amounts"],
        )

    return _added_up(vectors.select(column).mapInArrow(add, f"key long, amounts array<{'long' if whole else 'double'}>"))


def covariance(vectors: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of vectors as long as ``centre``, which is taken off
    before multiplying and should be near their mean."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre) + 1, len(centre) + 1))
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                rows = _rows(batch.column(0).slice(first, BLOCK_ROWS))
                rows = np.hstack([rows - centre, np.ones((len(rows), 1))])
                total += rows.T @ rows
        if total[-1, -1]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int64()), pa.array(total.tolist(), pa.list_(pa.float64()))], names=["key", "amounts"]
            )

    sums = _added_up(vectors.select(column).mapInArrow(add, "key long, amounts array<double>"))
    total = np.array([sums[k] for k in range(len(centre) + 1)])
    rest = total[-1, :-1] / total[-1, -1]  # What the centre lacks to the mean.
    return total[:-1, :-1] / total[-1, -1] - np.outer(rest, rest)


@dataclass
class Whitening:
    """Mean and components of a table of vectors.

    ``count`` vectors had the entries' sums ``sums``.  ``centre + rest`` is their
    mean; ``axes`` has a column per component, ``shares`` its part of the variance.
    """

    count: int
    sums: np.ndarray
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    shares: np.ndarray


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` without those that are null, empty or hold null or non-finite entries."""
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """The strongest ``components`` of all usable vectors.

    Vectors count if they have the most frequent length (of equally frequent
    ones the largest).  Directions without variance are no components, so a
    table of equal vectors has none.  None if there is no usable vector.
    Sums of whole numbers are exact.
    """
    vectors = usable(vectors, column)
    whole = isinstance(vectors.schema[column].dataType.elementType, IntegralType)
    sums = _sums(vectors, column, whole)
    if not sums:
        return None
    size = max(sums, key=lambda length: (sums[length][-1], length))
    count, total = int(sums[size][-1]), sums[size][:-1]
    centre = np.rint(total / count).astype(np.int64) if whole else total / count
    rest = (total - count * centre) / count if whole else np.zeros(size)
    matrix = covariance(vectors.where(F.size(column) == size), column, centre)
    values, axes = spectrum(matrix)
    found = values[:components] > size * EPS * max(values[0], 0)
    values, axes = values[:components][found], axes[:, :components][:, found]
    trace = np.trace(matrix)
    return Whitening(count, total, centre, rest, axes, values, values / trace if trace > 0 else values)


def whiten(vectors: DataFrame, column: str, model: Whitening | None) -> DataFrame:
    """All usable vectors of the model's length with the column ``whitened``: the
    components' values, each with mean 0 and variance 1 over the fitted table.

    An earlier column ``whitened`` is replaced.  Without a model there are no rows.
    """
    if model is None:
        return vectors.withColumn("whitened", F.lit(None).cast("array<double>")).limit(0)
    shared = vectors.sparkSession.sparkContext.broadcast(
        (model.centre, model.rest, model.axes / np.sqrt(model.variances))
    )

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        centre, rest, axes = shared.value
        found = ((_rows(column) - centre) - rest) @ axes if len(column) else np.zeros((0, axes.shape[1]))
        places = np.arange(len(found) + 1, dtype=np.int32) * axes.shape[1]
        return pa.ListArray.from_arrays(pa.array(places), pa.array(found.reshape(-1)))

    rows = usable(vectors, column).where(F.size(column) == len(model.centre))
    return rows.withColumn("whitened", project(column))


def run_whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest components of all embeddings, in 64ths and moved to positive
    numbers so that sums are exact.

    A row per vector and component: its whitened value, the component's part of the
    variance, the vector's squared distance from the mean times the squared number
    of vectors (null beyond 64 bits), and how far the covariance of all whitened
    vectors is from the identity.
    """
    embeddings = usable(spark.read.parquet(f"{folder}/embeddings.parquet"), "embedding")
    steps = F.transform("embedding", lambda v: F.try_add(F.floor(v.cast("double") * 64), F.lit(1_000_000)))
    vectors = embeddings.select("vec_id", steps.alias("steps"))
    model = fit_whitening(vectors, "steps", 32)
    whitened = whiten(vectors, "steps", model)
    count, sums, shares, error = 0, [], [], 0.0
    if model is not None and len(model.shares):
        count, sums, shares = model.count, model.sums.tolist(), model.shares.tolist()
        found = covariance(whitened, "whitened", np.zeros(len(shares)))
        error = float(np.abs(found - np.eye(len(shares))).max())
    apart = F.zip_with("steps", F.lit(sums).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(count)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    measured = whitened.select("vec_id", deviation.alias("deviation"), "whitened")
    return measured.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(shares).cast("array<double>"), F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
