"""Shards of equal row counts from a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationstats.llm.columns import shielded
from stationstats.llm.staging import Staging

#: The ring is read in cells; documents of one cell meet the shards clockwise in the same order.
CELLS = 4096
VIRTUAL_NODES = 64
#: Rows ranked together in one task.
RANKED_ROWS = 50_000


def clockwise(shards: int, cells: int = CELLS, virtual_nodes: int = VIRTUAL_NODES) -> list[list[int]]:
    """For each cell, all shards in the order in which a key meets them when it walks clockwise."""
    nodes: dict[int, list[int]] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            nodes.setdefault(zlib.crc32(b"shard %d node %d" % (shard, node)) % cells, []).append(shard)
    order = [s for cell in range(cells) for s in nodes.get(cell, [])]
    passed = 0
    found = []
    for cell in range(cells):
        found.append(list(dict.fromkeys(order[passed:] + order[:passed])))
        passed += len(nodes.get(cell, []))
    return found


def bounded_loads(counts: dict[int, int], shards: int, cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each cell go to which shard: cell, first rank, end, shard, first slot.

    No shard takes more than its even share; keys that find a full shard
    continue clockwise to the next.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    slots = [0] * shards
    plan = []
    for cell, order in enumerate(clockwise(shards, cells)):
        rank, end = 0, counts.get(cell, 0)
        for shard in order:
            taken = min(room[shard] - slots[shard], end - rank)
            if taken:
                plan.append((cell, rank, rank + taken, shard, slots[shard]))
                slots[shard] += taken
                rank += taken
    return plan


def sharded(docs: DataFrame, shards: int, staging: Staging) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards whose row counts differ by one at most.

    Adds shard and slot (0, 1, ... within the shard), replacing columns of
    these names.  A row's place on the ring follows from its doc_id, so when
    shards are added most rows stay; rows with equal or null doc_ids start
    at one place and spread clockwise when it is full.  An empty table gives
    an empty one.

    Only the number of rows in each of the ring's cells comes to the driver.
    """
    return shielded(docs.drop("shard", "slot"), lambda rows: _placed(rows, shards, staging), "doc_id")


def _placed(docs: DataFrame, shards: int, staging: Staging) -> DataFrame:
    ring = docs.withColumns({
        "_cell": F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(CELLS)).cast("int"), "_row": F.monotonically_increasing_id()})
    ring = staging.keep(ring)
    counts = {row["_cell"]: row["n"] for row in ring.groupBy("_cell").agg(F.count("*").alias("n")).collect()}
    parts = -(-max(counts.values(), default=1) // RANKED_ROWS)
    ring = ring.withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("_cell").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ring.groupBy("_cell", "_part").agg(F.count("*").alias("n"))
    offsets = offsets.select("_cell", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_cell", "_part").orderBy(F.xxhash64("_row"), "_row")) - 1
    ranked = ring.withColumn("_rank", rank).join(offsets, ["_cell", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))

    plan = docs.sparkSession.createDataFrame(bounded_loads(counts, shards), "_cell int, _from long, _end long, shard int, _slot long")
    placed = ranked.join(F.broadcast(plan), "_cell").where("_rank >= _from and _rank < _end")
    return placed.select(*docs.columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot"))
