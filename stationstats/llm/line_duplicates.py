"""Fuzzy duplicate lines: MinHash of character shingles, exact check, one line kept per component."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.components import connected_components
from stationstats.llm.groups import in_block_pairs, whole_units
from stationstats.llm.hashing import mixed
from stationstats.llm.near_duplicates import FACTORS, SHIFTS, signature_bits
from stationstats.llm.staging import Staging

#: Shingles are runs of five UTF-8 bytes, read as one number each.  One changed byte alters five
#: of them, so it leaves lines of 39 bytes or more linked, and a changed word of five those of 67.
SHINGLE_BYTES = 5
PERCENT = 75
#: 24 bands of four minima miss a pair of similarity 0.75 once in 9,000 times.
BANDS, ROWS = 24, 4
#: Bands shuffled at a time, so that their keys take little disk.
PASS_BANDS = 6
#: Of the 96 signature bits, such a pair differs in 12 on average and in more than 28 once in 270,000 times.
MOST_DIFFERENT_BITS = 28
#: Groups of up to so many lines are compared together.  Clusters of more are first
#: compared by the places their members fall on, 2^PLACE_BITS of them.
FEW_LINES, PLACE_BITS = 16, 11
#: Bytes of lines sketched at once: few enough for the processor's cache.
SKETCHED_BYTES = 1 << 17
#: Lines, and bytes of lines, per block of a group: each is at most some 32 MB in memory.
GROUP_BLOCK, CLUSTER_BLOCK = 4096, 4 << 20
BLANKS = b" \t\n\v\f\r"


def _windows(text: bytes) -> np.ndarray:
    numbers = np.ndarray(len(text) - SHINGLE_BYTES + 1, "<u8", text + bytes(8 - SHINGLE_BYTES), strides=(1,))
    return mixed(numbers & np.uint64((1 << 8 * SHINGLE_BYTES) - 1))


def character_shingles(line: bytes) -> np.ndarray:
    """The distinct shingles of a line; a shorter line is filled up to one shingle."""
    found = np.sort(_windows(line.ljust(SHINGLE_BYTES, b"\0")))
    return found[np.append(True, found[1:] != found[:-1])]


def signatures(lines: list[bytes]) -> np.ndarray:
    """The least value of each hash function over each line's shingles, for many lines at once."""
    lines = [line.ljust(SHINGLE_BYTES, b"\0") for line in lines]
    ends = np.cumsum([len(line) for line in lines])
    high = (_windows(b"".join(lines)) >> np.uint64(32)).astype(np.uint32)
    # Windows that reach into the next line don't count.
    over = (ends[:-1, None] - np.arange(SHINGLE_BYTES - 1, 0, -1)).ravel()
    starts = np.concatenate([[0], ends[:-1]])
    found = np.empty((BANDS * ROWS, len(lines)), np.uint32)
    values = np.empty_like(high)
    for k in range(len(found)):
        np.multiply(high, FACTORS[k], out=values)
        values += SHIFTS[k]
        values[over] = 0xFFFFFFFF
        found[k] = np.minimum.reduceat(values, starts)
    return np.ascontiguousarray(found.T)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per line: a 32-bit key for each band, and the signature bits."""
    for batch in batches:
        lines = batch.column("text").cast(pa.binary()).to_pylist()
        cuts = np.searchsorted(np.cumsum([len(x) for x in lines]), np.arange(0, sum(map(len, lines)) + SKETCHED_BYTES, SKETCHED_BYTES), "right")
        cuts = np.unique(np.concatenate([[0], cuts, [len(lines)]]))
        least = np.concatenate([signatures(lines[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)] or [np.empty((0, BANDS * ROWS), np.uint32)])
        rows = least.reshape(-1, BANDS, ROWS).astype(np.uint64)
        bands = np.zeros(rows.shape[:2], np.uint64)
        for k in range(ROWS):
            bands = mixed(bands + rows[:, :, k])
        bits = signature_bits(least)
        offsets = pa.array(np.arange(len(lines) + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.ListArray.from_arrays(offsets, pa.array((bands >> np.uint64(32)).astype(np.uint32).ravel().view(np.int32))),
             pa.array(bits[:, 0]), pa.array(bits[:, 1])], ["row", "bands", "bits0", "bits1"])


def _alike_in_groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links (row, other) that join up the lines of each key that may be similar; rows come sorted by key.

    A group that goes on for more than ``most`` lines is passed on with its
    key and signature bits instead, to be dealt over tasks.
    """
    held, large = np.empty((4, 0), np.int64), None
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("key", "row", "bits0", "bits1")])
        if large is not None:
            yield _group_rows(rows[:, rows[0] == large])
            rows = rows[:, rows[0] != large]
        rows = np.concatenate([held, rows], axis=1)
        last = np.searchsorted(rows[0], rows[0, -1]) if rows.size else 0
        yield _group_links(rows[:, :last])
        held = rows[:, last:]
        if held.shape[1] > most:
            yield _group_rows(held)
            held, large = held[:, :0], held[0, 0]
    yield _group_links(held)


def _group_rows(rows: np.ndarray) -> pa.RecordBatch:
    none = pa.nulls(rows.shape[1], pa.int64())
    return pa.RecordBatch.from_arrays([*map(pa.array, rows), none], ["key", "row", "bits0", "bits1", "other"])


def _group_links(rows: np.ndarray) -> pa.RecordBatch:
    a, b = alike_links(rows[0], rows[2:].view(np.uint64))
    none = pa.nulls(len(a), pa.int64())
    return pa.RecordBatch.from_arrays([none, pa.array(rows[1, a]), none, none, pa.array(rows[1, b])], ["key", "row", "bits0", "bits1", "other"])


def _alike_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, _ in whole_units(batches):
        unit, row, *bits = (table.column(c).to_numpy() for c in ("unit", "row", "bits0", "bits1"))
        a, b = alike_links(unit, np.stack(bits).view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(row[a]), pa.array(row[b])], ["a", "b"])


def alike_links(keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join up the lines of each key whose signature bits differ little; keys are sorted."""
    starts = np.nonzero(np.append(True, keys[1:] != keys[:-1]))[0]
    sizes = np.diff(np.append(starts, len(keys)))
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    offsets = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)
    first = np.repeat(starts, sizes)
    near = np.ones(len(keys), bool)
    near[at] = different_bits(bits[:, at], bits[:, first]) <= MOST_DIFFERENT_BITS
    linked = near[at] & (at != first)
    links = [(first[linked], at[linked])]

    # The first line settles most groups.  In the others, all pairs are compared that aren't both linked with it.
    unsettled = (sizes > 2) & (np.add.reduceat(~near[at], offsets) > 0) if len(sizes) else sizes > 2
    small = np.repeat(unsettled & (sizes <= FEW_LINES), sizes) & (at != first)
    one, end, step = at[small], np.repeat(starts + sizes, sizes)[small], 1
    while len(one := one[inside := one + step < end]):
        end = end[inside]
        a = one[~(near[one] & near[one + step])]
        a = a[different_bits(bits[:, a], bits[:, a + step]) <= MOST_DIFFERENT_BITS]
        links.append((a, a + step))
        step += 1
    for start, size in zip(starts, sizes * (unsettled & (sizes > FEW_LINES)), strict=True):
        if size:
            links += [(np.full(len(found), start + i), start + found) for i, found in reached_lines(bits[:, start:start + size])]
    a, b = zip(*links, strict=True)
    return np.concatenate(a), np.concatenate(b)


def reached_lines(bits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Walk from line to line over signature bits that differ little: each line with those first reached from it."""
    rest, ahead = np.arange(bits.shape[1]), []
    while len(rest):
        if not ahead:
            ahead, rest, bits_left = [rest[0]], rest[1:], bits[:, rest[1:]]
        i = ahead.pop()
        near = different_bits(bits_left, bits[:, i]) <= MOST_DIFFERENT_BITS
        if near.any():
            yield i, rest[near]
            ahead += rest[near].tolist()
            rest, bits_left = rest[~near], bits_left[:, ~near]


def _similar_in_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_units(batches):
        lines = table.column("text").cast(pa.binary())
        bits = np.stack([table.column(c).to_numpy() for c in ("bits0", "bits1")], axis=1).view(np.uint64)
        yield from _links(table, starts, lambda start, end: exact_links(lines.slice(start, end - start).to_pylist(), bits[start:end]))


def different_bits(halves: np.ndarray, own: np.ndarray) -> np.ndarray:
    """In how many signature bits each line differs from one's own; the two numbers of a signature lie in two rows."""
    return np.bitwise_count(halves[0] ^ own[0]) + np.bitwise_count(halves[1] ^ own[1])


def odd_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Which of 2^PLACE_BITS places an odd number of a set's members fall on, as packed bits.

    Two sets differ in at least as many members as these bits differ.
    """
    return np.stack([np.packbits(np.bincount(own >> np.uint64(64 - PLACE_BITS), minlength=1 << PLACE_BITS).astype(np.uint8) & 1)
                     for own in sets]).view(np.uint64)


def exact_links(lines: list[bytes], bits: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join up the similar ones of ``lines``.

    Whole sets are compared where the signature bits allow a link and the two
    lines aren't joined up yet.  In larger clusters, sets that differ in too
    many members by ``odd_counts`` are passed over first.
    """
    sets, label = [character_shingles(line) for line in lines], np.arange(len(lines))
    sizes = np.array([len(own) for own in sets])
    odd = odd_counts(sets) if len(sets) > FEW_LINES else None
    # Folded to a quarter of the places, the counts still bound the difference and pass over most pairs sooner.
    folded = None if odd is None else np.bitwise_xor.reduce(odd.reshape(len(sets), 4, -1), axis=1).T.copy()
    halves = np.ascontiguousarray(bits.T)
    for i, own in enumerate(sets):
        later = np.nonzero(different_bits(halves[:, i + 1:], halves[:, i]) <= MOST_DIFFERENT_BITS)[0] + i + 1
        later = later[label[later] != label[i]]
        if odd is not None and len(later):
            # Of two sets with PERCENT in common, at most this share of all their members is in one alone.
            most = (100 - PERCENT) * (sizes + sizes[i]) // (100 + PERCENT)
            later = later[np.bitwise_count(folded[:, later] ^ folded[:, i, None]).sum(axis=0, dtype=np.int64) <= most[later]]
            later = later[np.bitwise_count(odd[later] ^ odd[i]).sum(axis=1, dtype=np.int64) <= most[later]]
        for j in later:
            shorter, longer = sorted((own, sets[j]), key=len)
            if label[i] == label[j] or 100 * len(shorter) < PERCENT * len(longer):
                continue
            shared = np.count_nonzero(longer[np.minimum(np.searchsorted(longer, shorter), len(longer) - 1)] == shorter)
            if 100 * shared >= PERCENT * (len(own) + len(sets[j]) - shared):
                yield i, int(j)
                label[label == label[j]] = label[i]


def _links(table: pa.Table, starts: np.ndarray, within: Callable[[int, int], Iterable[tuple[int, int]]]) -> Iterator[pa.RecordBatch]:
    """The rows of each unit that ``within`` links, by number."""
    ends = [(start + i, start + j) for start, end in zip(starts[:-1], starts[1:], strict=True) for i, j in within(start, end)]
    ends = table.column("row").to_numpy()[np.array(ends, np.int64).reshape(-1, 2)]
    yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def similar_lines(lines: DataFrame, staging: Staging) -> DataFrame:
    """Components (node, component) of nearly equal lines, given as distinct texts with a number each: row and text.

    Lines that share a band of minima form a group, and those of a group whose
    signature bits differ little are joined up to clusters of lines that may be
    similar.  Clusters are then compared by their whole sets, in blocks.
    """
    sketches = staging.keep(lines.mapInArrow(_sketched, "row long, bands array<int>, bits0 long, bits1 long"))
    bits = staging.keep(sketches.select("row", "bits0", "bits1"))
    passes = []
    for start in range(0, BANDS, PASS_BANDS):
        keys = sketches.select(F.posexplode(F.slice("bands", start + 1, PASS_BANDS)).alias("band", "key"), "row", "bits0", "bits1")
        keys = keys.withColumn("key", F.shiftleft(F.col("band").cast("long") + start, 32) + F.col("key")).drop("band")
        passes.append(staging.keep(keys.repartition("key").sortWithinPartitions("key").mapInArrow(
            partial(_alike_in_groups, most=GROUP_BLOCK), "key long, row long, bits0 long, bits1 long, other long")))
    staging.drop(sketches)

    found = reduce(DataFrame.union, passes)
    large = found.where("key is not null").drop("other")
    blocks = large.groupBy("key").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("blocks"))
    dealt = in_block_pairs(large.join(blocks, "key"), "key", "row", F.col("blocks")).select("unit", "row", "bits0", "bits1")
    alike = found.where("key is null").select("row", "other").union(dealt.mapInArrow(_alike_in_blocks, "a long, b long"))
    clusters = connected_components(alike, staging).toDF("row", "cluster")
    staging.drop(*passes)

    clusters = staging.keep(clusters.union(clusters.select("cluster", "cluster").distinct()).join(bits, "row"))
    texts = staging.keep(lines.join(clusters, "row"))
    blocks = texts.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("text")) / CLUSTER_BLOCK).alias("blocks"))
    dealt = in_block_pairs(texts.join(blocks, "cluster"), "cluster", "row", F.col("blocks")).select("unit", "row", "text", "bits0", "bits1")
    groups = connected_components(dealt.mapInArrow(_similar_in_clusters, "a long, b long"), staging)
    staging.drop(bits, clusters, texts)
    return groups


def _with_kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_lines, n_kept, texts = [], [], []
        for text, numbers in zip(batch.column("text").cast(pa.large_binary()), batch.column("stay"), strict=True):
            lines, stay = text.as_py().split(b"\n"), set(numbers.as_py() or [])
            kept = [line for k, line in enumerate(lines) if k in stay or not line.strip(BLANKS)]
            n_lines.append(len(lines))
            n_kept.append(len(kept))
            texts.append(b"\n".join(kept))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_kept, pa.int64()),
                                          pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_kept", "text"])


def without_repeated_lines(docs: DataFrame, staging: Staging) -> DataFrame:
    """Keep one line of each group of equal or nearly equal lines in the corpus.

    Lines end at a line feed.  Lines are linked when they share three quarters
    of the runs of five bytes that either has; of all lines that reach each other, the one
    in the document of smallest doc_id, and there the first, stays.  Lines of
    white space only always stay.  Returns one row per row of ``docs`` with a
    doc_id and a text: doc_id, n_lines, n_kept and text, the kept lines joined
    by line feeds.  Other rows are left out; rows that share a doc_id keep
    lines at the same places.  Other columns are ignored.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    wordy = lines.where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    # The first of equal lines, with a number that stands for it until the end.
    firsts = wordy.groupBy(F.unhex(F.md5("text")).alias("hash")).agg(F.min(F.struct("doc_id", "line", "text")).alias("first"))
    firsts = staging.keep(firsts.select(F.monotonically_increasing_id().alias("row"), F.struct("first.doc_id", "first.line").alias("place"), "first.text"))
    groups = similar_lines(firsts.select("row", "text"), staging).toDF("row", "component")

    groups = groups.union(groups.select("component", "component").distinct()).join(firsts.select("row", "place"), "row")
    lowest = groups.groupBy("component").agg(F.min("place").alias("lowest"))
    later = groups.join(lowest, "component").where("place <> lowest").select("row")
    stay = firsts.join(later, "row", "left_anti").groupBy("place.doc_id").agg(F.collect_list("place.line").alias("stay"))
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(stay, "doc_id", "left").select("doc_id", "text", "stay").mapInArrow(_with_kept_lines, f"doc_id {key}, n_lines long, n_kept long, text string")
