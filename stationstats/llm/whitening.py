"""Whitened vectors: leading principal components by Jacobi-Davidson, without ever forming the covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.staging import Staging
from stationstats.llm.vectors import commonest_length, packed_vectors, unpacked

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Steps of the inner solver for each correction.
INNER_STEPS = 2
#: A component is done when its residual is this small next to the largest eigenvalue.
TOLERANCE = 1e-14
MOST_ROUNDS = 200
#: Columns of the search space per component; a full space restarts from its best three.
MOST_COLUMNS = 10


def orthonormal(columns: np.ndarray, image: np.ndarray, basis: np.ndarray, basis_image: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``columns`` add to an orthonormal ``basis``; the same steps are taken on their images."""
    found, images = [], []
    for column, moved in zip(columns.T, image.T, strict=True):
        size = np.linalg.norm(column)
        for _ in range(3):
            inside = basis.T @ column
            column, moved = column - basis @ inside, moved - basis_image @ inside
            length = np.linalg.norm(column)
            if length <= 1e-8 * size:
                break
            column, moved = column / length, moved / length
            size = 1.0
        else:
            basis, basis_image = np.column_stack([basis, column]), np.column_stack([basis_image, moved])
            found.append(column)
            images.append(moved)
    return basis, basis_image


def corrections(multiply: Callable, vectors: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Solve the correction equation of each residual by MINRES; returns the solutions and their images.

    The equations are projected against all of ``vectors``.  They advance
    together, so that a step costs one pass over the data for all of them.
    Each solution has the least residual in the space of its Lanczos vectors.
    """
    def projected(columns: np.ndarray) -> np.ndarray:
        columns = columns - vectors @ (vectors.T @ columns)
        return columns - vectors @ (vectors.T @ columns)

    right = projected(-residuals)
    sizes = np.linalg.norm(right, axis=0)
    lanczos, images, moved = [right / np.maximum(sizes, 1e-300)], [], []
    for _ in range(steps):
        images.append(multiply(lanczos[-1]))
        moved.append(projected(images[-1] - lanczos[-1] * values))
        following = moved[-1]
        for _ in range(2):
            for column in lanczos:
                following = following - column * (column * following).sum(axis=0)
        lengths = np.linalg.norm(following, axis=0)
        lanczos.append(np.where(lengths > 1e-12 * values.max(), following / np.maximum(lengths, 1e-300), 0.0))
    lanczos, images, moved = (np.stack(x[:steps], axis=2) for x in (lanczos, images, moved))
    weights = [np.linalg.lstsq(moved[:, k], right[:, k], rcond=1e-12)[0] for k in range(len(sizes))]
    return tuple(np.stack([x[:, k] @ w for k, w in enumerate(weights)], axis=1) for x in (lanczos, images))


def leading_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int,
                       steps: int = INNER_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric operator, falling, and their unit vectors as columns.

    ``multiply`` applies the operator to the columns of a matrix.  In each
    round the operator is reduced to the search space (Rayleigh-Ritz); pairs
    whose residual is at rounding level are locked, and the corrections of
    the others extend the space.  Images are carried along with the space and
    computed afresh before the result is accepted.
    """
    start = np.random.default_rng(7).standard_normal((size, min(size, 2 * count)))
    basis = np.linalg.qr(start)[0]
    image, fresh = multiply(basis), True
    for _ in range(MOST_ROUNDS):
        reduced = basis.T @ image
        values, turns = np.linalg.eigh((reduced + reduced.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        vectors = basis @ turns[:, :count]
        residuals = image @ turns[:, :count] - vectors * values[:count]
        if values[0] <= 0:
            break
        unlocked = np.linalg.norm(residuals, axis=0) > TOLERANCE * values[0] * np.sqrt(size)
        if not unlocked.any() or basis.shape[1] == size:
            if fresh:
                return values[:count], vectors
            basis = np.linalg.qr(basis @ turns)[0]
            image, fresh = multiply(basis), True
            continue
        if size > MOST_COLUMNS * count and basis.shape[1] + unlocked.sum() > MOST_COLUMNS * count:
            basis, image = basis @ turns[:, :3 * count], image @ turns[:, :3 * count]
        solved, moved = corrections(multiply, vectors, values[:count][unlocked], residuals[:, unlocked], steps)
        before = basis.shape[1]
        basis, image = orthonormal(solved, moved, basis, image)
        if basis.shape[1] == before and not fresh:
            image, fresh = multiply(basis), True
        elif basis.shape[1] == before:
            raise ArithmeticError("the components don't reach double precision")
        else:
            fresh = False
    else:
        raise ArithmeticError(f"the components don't reach double precision in {MOST_ROUNDS} rounds")
    return np.empty(0), np.empty((size, 0))


@dataclass(frozen=True)
class Centre:
    """The number of vectors and their exact sums by dimension (Python integers)."""

    n: int
    sums: list[int]

    def of(self, column: pa.Array) -> np.ndarray:
        """Packed vectors less the mean.  The whole part of the mean is taken off first, without any rounding."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums]) / self.n
        return (unpacked(column, len(self.sums)) - whole) - rest


def _summed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(size + 1, np.int64)
    for batch in batches:
        totals[0] += batch.num_rows
        totals[1:] += unpacked(batch.column("packed"), size).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(totals)], ["row", "total"])


def _multiplied(batches: Iterator[pa.RecordBatch], centre: Centre, columns: np.ndarray, inner: bool) -> Iterator[pa.RecordBatch]:
    """A task's share of the centred product with ``columns``; of ``columns``' own covariance when ``inner``."""
    total = np.zeros((columns.shape[1] if inner else len(columns), columns.shape[1]))
    for batch in batches:
        rows = centre.of(batch.column("packed"))
        along = rows @ columns
        total += (along if inner else rows).T @ along
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)], ["row", *(f"c{k}" for k in range(total.shape[1]))])


def centred_product(vectors: DataFrame, centre: Centre, columns: np.ndarray, inner: bool = False) -> np.ndarray:
    """The covariance of ``vectors`` times ``columns``, in one pass; tasks' shares are added up before they come to the driver."""
    names = [f"c{k}" for k in range(columns.shape[1])]
    shares = vectors.select("packed").mapInArrow(partial(_multiplied, centre=centre, columns=columns, inner=inner),
                                                 ", ".join(["row long", *(f"{c} double" for c in names)]))
    found = shares.groupBy("row").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
    return found.sort_values("row")[names].to_numpy() / centre.n


def _deviations(column: pa.Array, centre: Centre) -> pa.Array:
    """Sum over dimensions of (n * x - sum)^2, exact; null where 64 bits can't hold it."""
    with np.errstate(over="ignore"):
        apart = unpacked(column, len(centre.sums)) * np.int64(centre.n) - np.array([s % (1 << 64) for s in centre.sums], np.uint64).view(np.int64)
        exact = (apart * apart).sum(axis=1)  # right modulo 2^64
    about = ((centre.of(column) * centre.n) ** 2).sum(axis=1)
    return pa.array(exact, mask=about > 9.2e18)


def _whitened(batches: Iterator[pa.RecordBatch], centre: Centre, columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        along = centre.of(batch.column("packed")) @ columns
        offsets = pa.array(np.arange(len(along) + 1, dtype=np.int32) * columns.shape[1])
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _deviations(batch.column("packed"), centre),
                                          pa.ListArray.from_arrays(offsets, pa.array(along.ravel()))], ["vec_id", "deviation", "whitened"])


@dataclass(frozen=True)
class Whitening:
    """``rows`` (vec_id, deviation, whitened: one number per component), the fit's size and its components' shares.

    ``identity_error`` is the largest difference between the covariance of
    ``whitened`` and the identity.
    """

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def whitened_vectors(table: DataFrame, staging: Staging, count: int = COMPONENTS) -> Whitening:
    """Project the vectors of ``table`` (vec_id, embedding) on their leading components, each scaled to variance 1.

    Entries are multiplied by 1024 and rounded down.  ``explained`` has each
    component's share of the whole variance, largest first, and ``deviation``
    is the squared distance from the mean times the squared number of
    vectors, as an exact integer (null beyond 64 bits).

    Rows whose vector is null, has null, not-finite or too large entries, or
    a length other than the commonest are left out; repeated rows all count.
    Directions without variance have no component, so equal vectors, or a
    table without any, give empty ``whitened`` arrays.  Other columns are ignored.

    The covariance is only ever applied, in passes over the data, to a few
    columns at a time.  The driver holds those columns and their images.
    """
    length = commonest_length(table, "embedding")
    vectors = staging.keep(packed_vectors(table, "embedding", length, SCALE, "vec_id"))
    sums = vectors.select("packed").mapInArrow(partial(_summed, size=length), "row long, total long")
    n, *sums = [int(row[0] or 0) for row in sums.groupBy("row").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
                .orderBy("row").select("total").collect()] or [0]
    centre = Centre(n, sums)
    values, columns = np.empty(0), np.empty((length, 0))
    trace = 0.0
    if n and length:
        trace = float(vectors.select("packed").mapInArrow(partial(_variance, centre=centre), "total double").agg(F.sum("total")).first()[0]) / n
        values, columns = leading_eigenpairs(partial(centred_product, vectors, centre), length, min(count, length))
    wide = values > 1e-12 * max(trace, 1e-300)
    columns = columns[:, wide] / np.sqrt(values[wide])
    error = float(np.abs(centred_product(vectors, centre, columns, inner=True) - np.eye(columns.shape[1])).max()) if wide.any() else 0.0
    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.mapInArrow(partial(_whitened, centre=centre, columns=columns), f"vec_id {kind}, deviation long, whitened array<double>")
    return Whitening(rows, n, [float(v) / trace for v in values[wide]], error)


def _variance(batches: Iterator[pa.RecordBatch], centre: Centre) -> Iterator[pa.RecordBatch]:
    total = sum(float((centre.of(batch.column("packed")) ** 2).sum()) for batch in batches)
    yield pa.RecordBatch.from_arrays([pa.array([total], pa.float64())], ["total"])
