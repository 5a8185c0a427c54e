"""Comparing the rows of a group with each other in tasks of bounded size.

Rows of a large group are dealt over blocks, and every pair of blocks is
compared in its own work unit, so no unit holds more than two blocks while
every pair of rows still meets once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_block_pairs(rows: DataFrame, group: str, row_id: str, blocks: Column, *order: str) -> DataFrame:
    """Deal ``rows`` into work units: a column ``unit`` that is equal for rows to be compared together.

    ``blocks`` is the number of blocks of the row's group.  Rows come out
    hash-partitioned and sorted by unit, then ``order``; a row is repeated
    once for each block of its group.
    """
    block = F.pmod(F.xxhash64(F.lit(7), row_id), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    dealt = (rows.withColumn("block", block).withColumn("other", other)
             .withColumn("unit", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
             .drop("block", "other"))
    return dealt.repartition("unit").sortWithinPartitions("unit", *order)


def _in_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key has other rows too.  Only one row is held between batches."""
    last, last_given = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = batch.column("key").to_numpy(), batch.column("id")
        goes_on = last is not None and last.column("key")[0].as_py() == keys[0]
        starts = np.append(not goes_on, np.diff(keys) != 0)
        given = ~starts
        given[:-1] |= ~starts[1:]
        at = np.maximum.accumulate(np.where(starts, np.arange(len(keys)), -1))
        firsts = ids.take(pa.array(np.maximum(at, 0)))
        if goes_on:
            if not last_given:
                yield last
            same = int((at < 0).sum())
            firsts = pa.concat_arrays([last.column("first").take(pa.array(np.zeros(same, int))), firsts.slice(same)])
        found = pa.RecordBatch.from_arrays([batch.column("key"), firsts, ids], ["key", "first", "id"])
        yield found.filter(pa.array(given))
        last, last_given = found.slice(len(keys) - 1), bool(given[-1])


def rows_of_shared_keys(rows: DataFrame) -> DataFrame:
    """Those of ``rows`` (key: long, id) whose key has more than one row: key, first (its smallest id) and id.

    The rows move once and are streamed in order, so neither their number nor
    a very common key is a burden to memory.
    """
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.select("key", "id").repartition("key").sortWithinPartitions("key", "id")
            .mapInArrow(_in_shared, f"key long, first {kind}, id {kind}"))


def joining_links(n: int, partners: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join up the rows 0 to n - 1 where ``partners(i)`` gives the rows similar to i."""
    label = np.arange(n)
    for i in range(n):
        found = partners(i)
        for other in np.unique(label[found]):
            if other != label[i]:
                yield i, int(found[label[found] == other][0])
                label[label == other] = label[i]
        if n > 2 and (label == label[0]).all():
            return


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join up sorted batches so that every unit is whole; with each table, where its units start (and its end)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        units = batch.column("unit").to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(units, units[-1]))
        if last == 0 and held and held[-1].column("unit")[-1].as_py() == units[0]:
            held.append(batch)
            continue
        yield from _table([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    yield from _table(held)


def _table(batches: list[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    if sum(b.num_rows for b in batches):
        table = pa.Table.from_batches(batches).combine_chunks()
        units = table.column("unit").to_numpy()
        starts = np.concatenate([[0], np.nonzero(np.diff(units))[0] + 1, [len(units)]])
        yield table, starts
