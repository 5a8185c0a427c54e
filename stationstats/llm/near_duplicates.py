"""Near-duplicate documents: MinHash banding, signature check, exact check, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.components import connected_components
from stationstats.llm.groups import in_block_pairs, joining_links, whole_units
from stationstats.llm.hashing import SPACED_WORDS, mixed, shingles, texts, word_hashes
from stationstats.llm.staging import Staging

SHINGLE_WORDS = 5
#: Documents are linked when 100 * shared shingles >= PERCENT * all shingles of the two.
PERCENT = 75
#: 32 bands of 4 minima miss a pair of similarity 0.75 once in 200,000 times.
BANDS, ROWS = 32, 4
#: Of the 128 signature bits, near-duplicates differ in 16 on average and in more than 36 less than once in a million times.
MOST_DIFFERENT_BITS = 36
BUCKET_BLOCK = 4096
#: Shingles per block of a candidate cluster: 32 MB in memory.
CLUSTER_BLOCK = 4 << 20

_random = np.random.default_rng(20_240_517)
FACTORS = _random.integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)
BAND_FACTORS = _random.integers(0, 1 << 63, (BANDS, ROWS + 1), np.uint64) * np.uint64(2) + np.uint64(1)



def word_shingles(text: bytes) -> np.ndarray:
    """The distinct runs of five words of a text."""
    return np.unique(shingles(word_hashes(text, SPACED_WORDS), SHINGLE_WORDS))


@dataclass(frozen=True)
class Likeness:
    """When two texts are near-duplicates: their sets, the least similarity in percent, and the signature check."""

    shingled: Callable[[bytes], np.ndarray]
    percent: int
    most_different_bits: int


WORDS_ALIKE = Likeness(word_shingles, PERCENT, MOST_DIFFERENT_BITS)
SKETCH = "n_shingles long, set_hash binary, bands array<long>, bits0 long, bits1 long"


def minima(values: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function (a * x + b modulo 2^32) over a set of 64-bit values."""
    least = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    high = (values >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(high), 2048):
        np.minimum(least, (FACTORS * high[start:start + 2048] + SHIFTS).min(axis=1), out=least)
    return least


def signature_bits(least: np.ndarray) -> np.ndarray:
    """One bit of each minimum, up to 128 for each row, packed into two 64-bit numbers.

    The minima are mixed first: the lowest bit of a * x + b depends on the
    lowest bit of x alone, so that the bits of a small set would all agree
    or differ together.
    """
    bits = (mixed(least.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
    return np.packbits(np.pad(bits, ((0, 0), (0, 128 - bits.shape[1]))), axis=1).view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, hashes, bands, bits = [], [], [], []
        for text in texts(batch.column("text")):
            found = word_shingles(text)
            least = minima(found)
            sizes.append(len(found))
            hashes.append(xxhash.xxh3_128_digest(found.tobytes()))
            rows = least.reshape(BANDS, ROWS).astype(np.uint64)
            bands.append((rows * BAND_FACTORS[:, 1:]).sum(axis=1) + BAND_FACTORS[:, 0])
            bits.append(signature_bits(least[None])[0])
        packed = np.array(bits, np.int64).reshape(-1, 2)
        flat = np.concatenate([*bands, np.empty(0, np.uint64)]).view(np.int64)
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * BANDS
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(packed[:, 0]), pa.array(packed[:, 1])],
            ["doc_id", "n_shingles", "set_hash", "bands", "bits0", "bits1"])


def _alike_in_buckets(batches: Iterator[pa.RecordBatch], most_different: int) -> Iterator[pa.RecordBatch]:
    """Candidate links: rows of a bucket whose signature bits differ little."""
    for table, starts in whole_units(batches):
        ids = table.column("doc_id")
        bits = np.stack([table.column("bits0").to_numpy(), table.column("bits1").to_numpy()], axis=1).view(np.uint64)
        sizes = np.diff(starts)
        first = np.repeat(starts[:-1], sizes)
        near = np.bitwise_count(bits ^ bits[first]).sum(axis=1) <= most_different
        open_units = np.nonzero((np.add.reduceat(~near, starts[:-1]) > 0) & (sizes > 2))[0]
        near &= ~np.isin(first, starts[open_units])
        near &= first != np.arange(len(first))
        a, b = [np.nonzero(near)[0]], [first[near]]
        for unit in open_units:
            own = bits[starts[unit]:starts[unit + 1]]
            links = list(joining_links(len(own), lambda i, own=own: np.nonzero(
                np.bitwise_count(own ^ own[i]).sum(axis=1) <= most_different)[0]))
            if links:
                one, two = np.array(links).T
                a.append(one + starts[unit])
                b.append(two + starts[unit])
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(x))).combine_chunks() for x in (a, b)], ["a", "b"])


def _with_sets(batches: Iterator[pa.RecordBatch], likeness: Likeness) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [likeness.shingled(text).tobytes() for text in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("cluster"), batch.column("blocks"), pa.array(sets, pa.binary())],
                                         ["doc_id", "cluster", "blocks", "shingles"])


def similar_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join up sets of at least ``percent`` similarity, from exact counts of shared members."""
    sizes = np.array([len(x) for x in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    starts = np.concatenate([[0], np.nonzero(np.diff(values))[0] + 1, [len(values)]])
    run = np.empty(len(values), np.int64)
    run[order] = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    ends = np.cumsum(sizes)

    def partners(i: int) -> np.ndarray:
        runs = run[ends[i] - sizes[i]:ends[i]]
        lengths = starts[runs + 1] - starts[runs]
        at = np.arange(lengths.sum()) + np.repeat(starts[runs] - np.cumsum(lengths) + lengths, lengths)
        shared = np.bincount(owners[at], minlength=len(sets))
        return np.nonzero(100 * shared >= percent * (sizes + sizes[i] - shared))[0]

    return list(joining_links(len(sets), partners))


def _similar_in_clusters(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_units(batches):
        sets, ids, links = table.column("shingles").combine_chunks(), table.column("doc_id"), []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            own = [np.frombuffer(x.as_buffer(), np.uint64) for x in sets[start:end]]
            links += [(start + i, start + j) for i, j in similar_sets(own, percent)]
        ends = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(ends[:, k])).combine_chunks() for k in (0, 1)], ["a", "b"])


def linked_texts(classes: DataFrame, rows: DataFrame, likeness: Likeness, staging: Staging) -> DataFrame:
    """Components of near-duplicate texts: node and component, for nodes that aren't their component's smallest.

    ``classes`` has one row per distinct text: doc_id, n_shingles, bands,
    bits0 and bits1; ``rows`` has the texts by doc_id.  Texts that share a
    band of minima and whose signatures differ little form candidate
    clusters, and all members of a cluster are then compared by their full
    sets.  Buckets and clusters are compared in blocks, so the size of a
    group of copies does not bound what a task holds.
    """
    key = rows.schema["doc_id"].dataType.simpleString()
    members = classes.select(F.explode("bands").alias("bucket"), "doc_id", "bits0", "bits1")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    dealt = in_block_pairs(members.join(shared, "bucket"), "bucket", "doc_id", F.ceil(F.col("n") / BUCKET_BLOCK))
    alike = dealt.select("unit", "doc_id", "bits0", "bits1").mapInArrow(
        partial(_alike_in_buckets, most_different=likeness.most_different_bits), f"a {key}, b {key}")
    clusters = connected_components(alike, staging)
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("doc_id", "cluster")

    sizes = (clusters.join(classes.select("doc_id", "n_shingles"), "doc_id")
             .groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / CLUSTER_BLOCK).alias("blocks")))
    sets = (rows.join(clusters.join(sizes, "cluster"), "doc_id").select("doc_id", "cluster", "blocks", "text")
            .mapInArrow(partial(_with_sets, likeness=likeness), f"doc_id {key}, cluster {key}, blocks long, shingles binary"))
    dealt = in_block_pairs(sets, "cluster", "doc_id", F.col("blocks"))
    links = dealt.select("unit", "doc_id", "shingles").mapInArrow(partial(_similar_in_clusters, percent=likeness.percent), f"a {key}, b {key}")
    return connected_components(links, staging)


def near_duplicate_groups(docs: DataFrame, staging: Staging) -> DataFrame:
    """Group the documents that reach each other over near-duplicate links.

    Texts are split at ASCII white space with A-Z in lower case; a document's
    set holds its distinct runs of five words (all words when there are
    fewer).  Two documents are linked when they share three quarters of the
    runs that either has.  Returns one row per row of ``docs``: doc_id,
    n_shingles, component_id (the smallest doc_id of the group) and kept (it
    is that document).  Documents without words, null texts included, stand
    alone, as do rows without a doc_id, which are kept.  Rows that share a
    doc_id count as one document.  Other columns are ignored.

    Equal sets are reduced to one representative before they are compared.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    sketches = staging.keep(docs.mapInArrow(_sketched, f"doc_id {key}, {SKETCH}"))
    classes = staging.keep(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"),
             F.any_value(F.struct("bands", "bits0", "bits1")).alias("sketch")).select("set_hash", "doc_id", "n_shingles", "sketch.*"))
    groups = linked_texts(classes, docs, WORDS_ALIKE, staging)

    known = classes.select("set_hash", F.col("doc_id").alias("first_id")).join(groups, F.col("first_id") == F.col("node"), "left")
    known = known.select("set_hash", F.coalesce("component", "first_id").alias("component"))
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component"))
    return (sketches.select("doc_id", "n_shingles", "set_hash").join(known, "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))
