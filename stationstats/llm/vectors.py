"""Integer vectors from a column of float arrays, packed so that a table can be read many times cheaply."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger entries, once scaled, would not leave room for exact sums of squares in 64 bits.
LARGEST = 1 << 24


def commonest_length(table: DataFrame, column: str) -> int:
    """The length that most arrays have, the longer of equally common ones; 0 without any array."""
    lengths = table.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("length")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else 0


def scaled(column: pa.Array, length: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which arrays hold ``length`` finite numbers, and those arrays times ``scale``, rounded down."""
    column = column.cast(pa.list_(pa.float64()))
    usable = column.is_valid().to_numpy(zero_copy_only=False)
    usable &= column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == length
    numbers = column.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length) * scale
    fits = (np.abs(numbers) < LARGEST).all(axis=1)  # false for NaN and infinity, too
    usable[usable] = fits
    return usable, np.floor(numbers[fits]).astype(np.int64)


def unpacked(column: pa.Array, length: int) -> np.ndarray:
    """The matrix of a batch of packed vectors."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, length).astype(np.int64)


def _packed(batches: Iterator[pa.RecordBatch], length: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        usable, numbers = scaled(batch.column("vector"), length, scale)
        kept = batch.filter(pa.array(usable))
        rows = [row.tobytes() for row in numbers.astype("<i4")]
        yield pa.RecordBatch.from_arrays([*(kept.column(k) for k in range(kept.num_columns - 1)), pa.array(rows, pa.binary())],
                                         [*kept.schema.names[:-1], "packed"])


def packed_vectors(table: DataFrame, column: str, length: int, scale: int, *carried: str) -> DataFrame:
    """The ``carried`` columns and ``packed``: each vector times ``scale``, rounded down, as 32-bit integers.

    Rows whose array is null, has another length, or holds null, not-finite
    or too large entries are left out.
    """
    rows = table.select(*carried, F.col(column).alias("vector"))
    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in carried]
    return rows.mapInArrow(partial(_packed, length=length, scale=scale), ", ".join([*kinds, "packed binary"]))
