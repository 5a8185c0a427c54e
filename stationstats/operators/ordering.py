"""Order of first appearance, numbered without funnelling rows into one task.

A line's position is (file_id, line_no).  It is packed into one
DECIMAL(38,0), ``file_id * 2**63 + line_no``, which orders exactly like the
pair for any BIGINT file_id and positive line_no.  A single numeric
``min`` keeps the aggregation a hash aggregation with partial aggregation
before the shuffle (a ``min`` over a struct would force a sort aggregation).

``number_in_order`` gives 1, 2, 3, ... in the order of a column.  A global
``row_number()`` window would move every row into one partition, so instead
the rows are range-partitioned and sorted, written to the session's
checkpoint directory (which fixes the partitioning and survives lost
executors), counted per partition, and each row's number is its partition's
offset plus its place inside the partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PAIR_BASE = 2**63
_ROW_BITS = 33


def line_position(file_id: Column | str = "file_id", line_no: Column | str = "line_no") -> Column:
    """(file_id, line_no) packed into one DECIMAL(38,0) that sorts like the pair."""
    f = F.col(file_id) if isinstance(file_id, str) else file_id
    n = F.col(line_no) if isinstance(line_no, str) else line_no
    return (f.cast("decimal(19,0)") * F.lit(Decimal(_PAIR_BASE)) + n.cast("decimal(19,0)")).cast("decimal(38,0)")


def number_in_order(df: DataFrame, order_col: str, out: str = "position") -> DataFrame:
    """Add ``out`` = 1-based rank of ``order_col`` (ties broken arbitrarily).

    Requires a checkpoint directory on the session (``spark.checkpoint.dir``).
    """
    ordered = df.orderBy(order_col).checkpoint(eager=True)
    with_id = ordered.withColumn("_row_id", F.monotonically_increasing_id())
    with_id = with_id.withColumn("_part", F.shiftright("_row_id", _ROW_BITS))
    with_id = with_id.withColumn("_index", F.col("_row_id") - F.shiftleft("_part", _ROW_BITS))
    # One row per partition: its row count and the number of rows in earlier partitions.
    # The sort's partitions number at most spark.sql.shuffle.partitions, so this table,
    # broadcast below, is bounded by the partition count and not by the data.
    counts = with_id.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    numbered = with_id.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_index") + 1).cast("bigint")) \
        .drop("_row_id", "_part", "_index", "_offset")
