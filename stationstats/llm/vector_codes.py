"""Product codes of vectors: each part is replaced by the number of its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.staging import Staging
from stationstats.llm.vectors import commonest_length, packed_vectors, unpacked

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Entries compared at once on either side of a part.
STRIDE = 8
#: Vectors searched at once: few enough for the processor's cache.
CHUNK = 1000
NONE = np.iinfo(np.int64).max


def nearest_entries(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codebook entry of each part and its squared distance; of equally near entries, the first.

    ``parts`` is vectors x positions x numbers and ``codebooks`` positions x
    entries x numbers, both of integers.  Entries are visited outwards from
    the part's own component sum, STRIDE on each side at a time.  The squared
    gap of two sums, over the dimension, never exceeds the squared distance,
    so a part is done once the next gaps on both sides are beyond its best.
    """
    n, positions, size = parts.shape
    entries = codebooks.shape[1]
    sums = codebooks.sum(axis=2)
    order = np.argsort(sums, axis=1, kind="stable")
    sums = np.take_along_axis(sums, order, axis=1)
    # Each position's entries lie in one run of the flat tables, with endless gaps on both sides.
    edge = ((0, 0), (STRIDE, STRIDE))
    flat_sums, numbers = np.pad(sums.astype(float), edge, constant_values=np.inf).ravel(), np.pad(order, edge)
    table, numbers = codebooks[np.arange(positions)[:, None], numbers].reshape(-1, size), numbers.ravel()

    own = parts.sum(axis=2)
    lowest = np.tile(np.arange(positions) * (entries + 2 * STRIDE) + STRIDE - 1, n)
    above = np.stack([np.searchsorted(sums[p], own[:, p]) for p in range(positions)], axis=1).ravel() + lowest + 1
    below, own, parts = above - 1, own.ravel(), parts.reshape(-1, size)
    best, code = np.full(n * positions, NONE), np.zeros(n * positions, np.int64)
    active, ahead = np.arange(n * positions), np.arange(STRIDE)
    while len(active):
        at = np.concatenate([below[:, None] - ahead, above[:, None] + ahead], axis=1)
        apart = table[at] - parts[active, None]
        distance = np.where(np.isfinite(flat_sums[at]), np.einsum("ijk,ijk->ij", apart, apart), NONE)
        least = distance.min(axis=1)
        number = np.where(distance == least[:, None], numbers[at], entries).min(axis=1)
        better = (least < best[active]) | ((least == best[active]) & (number < code[active]))
        best[active[better]], code[active[better]] = least[better], number[better]
        below, above = np.maximum(below - STRIDE, lowest), np.minimum(above + STRIDE, lowest + entries + 1)
        gap = np.minimum(np.abs(flat_sums[below] - own), np.abs(flat_sums[above] - own))
        # A hair more than the best distance, so that rounding never ends a search early.
        going = np.isfinite(gap) & (gap * gap <= best[active] * (size * (1 + 1e-12)))
        active, below, above, lowest, own = (x[going] for x in (active, below, above, lowest, own))
    return code.reshape(n, positions), best.reshape(n, positions)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            yield batch.slice(start, CHUNK)


def _parts(column: pa.Array, codebooks: np.ndarray, length: int) -> np.ndarray:
    """Packed vectors as vectors x positions x numbers, filled up with zeros."""
    positions, _, size = codebooks.shape
    return np.pad(unpacked(column, length), ((0, 0), (0, positions * size - length))).reshape(-1, positions, size)


def _entry_sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """Per cell of the codebooks (and of a count beside them), the sum over the parts nearest to its entry."""
    positions, entries, size = codebooks.shape
    totals = np.zeros((positions * entries, size + 1), np.int64)
    for batch in _chunks(batches):
        parts = _parts(batch.column("packed"), codebooks, length)
        cells = (nearest_entries(parts, codebooks)[0] + np.arange(positions) * entries).ravel()
        rows = np.pad(parts.reshape(-1, size), ((0, 0), (0, 1)), constant_values=1)
        order = np.argsort(cells, kind="stable")
        starts = np.nonzero(np.diff(cells[order], prepend=-1))[0]
        if len(starts):
            totals[cells[order[starts]]] += np.add.reduceat(rows[order], starts, axis=0)
    cells = np.nonzero(totals.ravel())[0]
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])


def _coded(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    for batch in _chunks(batches):
        code, distance = nearest_entries(_parts(batch.column("packed"), codebooks, length), codebooks)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes() for row in code.astype(np.uint8)], pa.binary()),
             pa.array(distance.sum(axis=1))], ["vec_id", "label", "code", "error"])


@dataclass(frozen=True)
class Codes:
    """Vectors as codes: ``rows`` (vec_id, label, code, error) and the ``codebooks``, positions x entries x numbers."""

    rows: DataFrame
    codebooks: np.ndarray


def vector_codes(table: DataFrame, staging: Staging, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codes:
    """Compress the vectors of ``table`` (vec_id, embedding, label) to one byte for each of ``parts`` equal parts.

    Entries are multiplied by 256 and rounded down.  The codebook of each
    part position starts as that part of the vectors with the smallest
    vec_ids; in each round every part goes to its nearest entry, and entries
    move to the mean of their parts, rounded down.  Entries without parts
    stay.  ``code`` has one byte per part and ``error`` the squared distance
    between a vector and its code.

    Rows whose vector is null, has null, not-finite or too large entries, or
    a length other than the commonest are left out; repeated rows and rows
    that share a vec_id all count.  Vectors that don't divide evenly are
    filled up with zeros.  With fewer vectors than ``entries`` (256 at most)
    the codebooks are smaller, and without any they are empty.  Other columns
    are ignored.  Only codebooks and their sums come to the driver.
    """
    length = commonest_length(table, "embedding")
    vectors = staging.keep(packed_vectors(table, "embedding", length, SCALE, "vec_id", "label"))
    size = -(-length // parts)
    first = vectors.select("vec_id", "packed").orderBy(F.col("vec_id").asc_nulls_last(), "packed").limit(entries).collect()
    start = np.array([np.frombuffer(row["packed"], "<i4") for row in first], np.int64).reshape(len(first), length)
    codebooks = np.pad(start, ((0, 0), (0, parts * size - length))).reshape(len(first), parts, size).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        sums = (vectors.select("packed").mapInArrow(partial(_entry_sums, codebooks=codebooks, length=length), "cell long, total long")
                .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
        totals = np.zeros(parts * len(first) * (size + 1), np.int64)
        totals[sums["cell"]] = sums["total"]
        totals = totals.reshape(parts, len(first), size + 1)
        counts = totals[:, :, -1:]
        codebooks = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)
    kinds = [f"{c} {vectors.schema[c].dataType.simpleString()}" for c in ("vec_id", "label")]
    return Codes(vectors.mapInArrow(partial(_coded, codebooks=codebooks, length=length), ", ".join([*kinds, "code binary", "error long"])), codebooks)
