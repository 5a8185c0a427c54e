"""Similarity join of documents by word runs: parity sketches find candidates, whole sets decide."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.components import connected_components, groups_apart
from stationstats.llm.groups import in_block_pairs, joining_links, rows_of_shared_keys, whole_units
from stationstats.llm.hashing import SPACED_WORDS, STEP, mixed, shingles, texts, word_hashes
from stationstats.llm.near_duplicates import similar_sets
from stationstats.llm.staging import Staging

SHINGLE_WORDS = 5
#: Documents are linked when 100 * shared shingles >= PERCENT * all shingles of the two.
PERCENT = 80
#: Each size band ends at this multiple of its start.
BAND_GROWTH = 1.6
#: Sketch words beyond those that may differ, per word that may.
SPARE_WORDS = 0.2
#: Up to this many words that may differ, words are compared in pairs.
MOST_PAIRED = 5
#: Bytes of sketches, and shingles, per block of a group: each is at most some 32 MB in memory.
SKETCH_BLOCK, SET_BLOCK = 32 << 20, 4 << 20


def most_apart(a: int, b: int, percent: int = PERCENT) -> int:
    """The most members that only one of two linked sets of these sizes has."""
    return (a + b) * (100 - percent) // (100 + percent)


def size_bands(size: int, percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """The bands (first size, end) where a set meets sets as large as itself or larger that it may be linked with."""
    start = 1
    while start * percent <= size * 100:
        end = max(start + 1, int(start * BAND_GROWTH))
        if end > size:
            yield start, end
        start = end


def sketch_keys(members: np.ndarray, start: int, end: int, percent: int = PERCENT) -> np.ndarray:
    """What a set puts up for comparison in the size band from ``start`` to ``end``: linked sets have a key in common.

    Every member is XORed into one word of the sketch, so a member that only
    one of two sets has changes one word at most, and linked sets agree in
    all words but ``most_apart``.  Keys are the words, or pairs of words where
    these are few.  Keys made of fewer than two members are left out when
    linked sets must agree in another: they would bring together all sets
    with one common member.
    """
    apart = most_apart(end - 1, end - 1, percent)
    if not apart:
        return members[:0]
    paired = apart <= MOST_PAIRED
    words = apart + 3 if paired else apart + 2 + int(SPARE_WORDS * apart)
    place = ((members >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)
    order = np.argsort(place, kind="stable")
    found, starts = np.unique(place[order], return_index=True)
    sketch = np.zeros(words, np.uint64)
    sketch[found] = np.bitwise_xor.reduceat(mixed(members[order] + np.uint64(1)), starts)
    counts = np.bincount(place.astype(np.int64), minlength=words)
    keys = mixed(sketch + mixed(np.arange(words, dtype=np.uint64) + (np.uint64(start) << np.uint64(32))))
    agree = words - most_apart(len(members), min(end - 1, len(members) * 100 // percent), percent)
    if paired:
        one, two = np.triu_indices(words, 1)
        keys, counts, agree = mixed(keys[one] + STEP * keys[two]), counts[one] + counts[two], agree * (agree - 1) // 2
    telling = counts > 1
    return keys[telling] if (~telling).sum() < agree else keys


def parity_bits(members: np.ndarray) -> np.ndarray:
    """One bit for every half member or fewer: each member turns one bit over.  Sketches have a power of two of bits, 64 or more."""
    bits = 1 << max(6, int(2 * len(members) - 1).bit_length())
    counts = np.bincount((mixed(members) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def folded(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches as a matrix, all of the length of the shortest: XOR of its parts shortens a sketch."""
    shortest = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(x.reshape(-1, shortest), axis=0) for x in sketches])


def _set_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [_word_set(text) for text in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary())],
            ["doc_id", "n_shingles", "set_hash"])


def _word_set(text: bytes) -> np.ndarray:
    return np.unique(shingles(word_hashes(text, SPACED_WORDS), SHINGLE_WORDS))


def _sketched(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, bits = [], []
        for text in texts(batch.column("text")):
            members = _word_set(text)
            found = [sketch_keys(members, start, end, percent) for start, end in size_bands(len(members), percent)]
            keys.append(np.concatenate([*found, np.empty(0, np.uint64)]))
            bits.append(parity_bits(members).tobytes())
        offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        flat = np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_shingles"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                                          pa.array(bits, pa.binary())], ["doc_id", "n", "keys", "bits"])


def _may_link(bits: np.ndarray, sizes: np.ndarray, i: int, percent: int) -> np.ndarray:
    """Rows whose sketch differs from row i's in no more bits than linked sets of their sizes may."""
    apart = np.bitwise_count(bits ^ bits[i]).sum(axis=1)
    return apart * (100 + percent) <= (sizes + sizes[i]) * (100 - percent)


def _alike_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = []
        for n, bits, other_n, other_bits in zip(*(batch.column(c).to_pylist() for c in ("n", "bits", "other_n", "other_bits")), strict=True):
            pair = folded([np.frombuffer(bits, np.uint64), np.frombuffer(other_bits, np.uint64)])
            near.append(bool(_may_link(pair, np.array([n, other_n]), 0, percent)[1]))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(near, pa.bool_()))


def _alike_in_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_units(batches):
        ids, n, bits, links = table.column("id"), table.column("n").to_numpy(), table.column("bits").combine_chunks(), []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            own, sizes = folded([np.frombuffer(x.as_buffer(), np.uint64) for x in bits[start:end]]), n[start:end]
            links += [(start + i, start + j) for i, j in
                      joining_links(end - start, lambda i, own=own, sizes=sizes: np.nonzero(_may_link(own, sizes, i, percent))[0])]
        ends = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(ends[:, k])).combine_chunks() for k in (0, 1)], ["a", "b"])


def _with_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [_word_set(text).tobytes() for text in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "cluster", "blocks")), pa.array(sets, pa.binary())],
                                         ["id", "cluster", "blocks", "members"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_units(batches):
        sets, ids, links = table.column("members").combine_chunks(), table.column("id"), []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            own = [np.frombuffer(x.as_buffer(), np.uint64) for x in sets[start:end]]
            links += [(start + i, start + j) for i, j in similar_sets(own, percent)]
        ends = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(ends[:, k])).combine_chunks() for k in (0, 1)], ["a", "b"])


def _candidates(sketches: DataFrame, percent: int, staging: Staging) -> DataFrame:
    """Clusters (id, cluster) in which all sets lie that may be linked.

    Sets with an equal sketch word form a group.  Each is first compared with
    the first of its group, by parity bits.  Groups that this doesn't join up
    are compared in full, once for all groups of the same sets.
    """
    kind = sketches.schema["doc_id"].dataType.simpleString()
    shared = staging.keep(rows_of_shared_keys(sketches.select(F.explode("keys").alias("key"), F.col("doc_id").alias("id"))))
    bits = sketches.select(F.col("doc_id").alias("id"), "n", "bits")
    pairs = shared.where("first <> id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    pairs = pairs.join(bits.toDF("a", "n", "bits"), "a").join(bits.toDF("b", "other_n", "other_bits"), "b")
    alike = staging.keep(pairs.select("a", "b", "n", "bits", "other_n", "other_bits").mapInArrow(partial(_alike_pairs, percent=percent), f"a {kind}, b {kind}"))
    apart = groups_apart(shared, connected_components(alike, staging))
    rows = staging.keep(shared.join(apart, "key").select("key", "id").join(bits, "id"))
    blocks = rows.groupBy("key").agg(F.ceil(F.sum(F.octet_length("bits")) / SKETCH_BLOCK).alias("blocks"))
    dealt = in_block_pairs(rows.join(blocks, "key"), "key", "id", F.col("blocks")).select("unit", "id", "n", "bits")
    more = dealt.mapInArrow(partial(_alike_in_groups, percent=percent), f"a {kind}, b {kind}")
    clusters = connected_components(alike.union(more), staging)
    staging.drop(shared, alike, rows)
    return clusters.union(clusters.select("component", "component").distinct()).toDF("id", "cluster")


def similar_document_groups(docs: DataFrame, staging: Staging, percent: int = PERCENT) -> DataFrame:
    """Group the documents that reach each other over links of at least ``percent`` (1 to 99) similarity.

    Texts are split at ASCII white space with A-Z in lower case; a document's
    set holds its distinct runs of five words (all words when there are
    fewer), and similarity is the share of both sets' runs that they have in
    common.  No link is missed.  Returns one row per row of ``docs``: doc_id,
    n_shingles and component_id, the smallest doc_id of the group.  Documents
    without words, null texts included, stand alone, as do rows without a
    doc_id.  Rows that share a doc_id count as one document.  Other columns
    are ignored.

    Documents with equal sets are represented by one of them.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    sizes = staging.keep(docs.mapInArrow(_set_sizes, f"doc_id {key}, n_shingles long, set_hash binary"))
    classes = staging.keep(sizes.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash")
                           .agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles")))
    rows = docs.join(classes.select("doc_id", "n_shingles").hint("shuffle_hash"), "doc_id")
    sketches = staging.keep(rows.select("doc_id", "n_shingles", "text").mapInArrow(
        partial(_sketched, percent=percent), f"doc_id {key}, n long, keys array<long>, bits binary"))
    clusters = _candidates(sketches, percent, staging)

    blocks = (clusters.join(sketches.select(F.col("doc_id").alias("id"), "n"), "id")
              .groupBy("cluster").agg(F.ceil(F.sum("n") / SET_BLOCK).alias("blocks")))
    members = (docs.withColumnRenamed("doc_id", "id").join(clusters.join(blocks, "cluster"), "id").select("id", "cluster", "blocks", "text")
               .mapInArrow(_with_members, f"id {key}, cluster {key}, blocks long, members binary"))
    dealt = in_block_pairs(members, "cluster", "id", F.col("blocks")).select("unit", "id", "members")
    groups = connected_components(dealt.mapInArrow(partial(_linked, percent=percent), f"a {key}, b {key}"), staging)
    staging.drop(sketches)

    known = classes.select("set_hash", F.col("doc_id").alias("first_id")).join(groups, F.col("first_id") == F.col("node"), "left")
    known = known.select("set_hash", F.coalesce("component", "first_id").alias("component"))
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return (sizes.join(known, "set_hash", "left")
            .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component")).alias("component_id")))
