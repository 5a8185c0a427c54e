"""Byte strings that repeat anywhere in a corpus, removed everywhere but at their first place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.groups import in_block_pairs, whole_units
from stationstats.llm.hashing import STEP, mixed, texts
from stationstats.llm.staging import Staging
from stationstats.llm.suffixes import previous_factors

#: Strings of this many bytes count as repeated.
LENGTH = 100
GRAM = 32
#: Grams in one string; the least of their hashes is the string's anchor.
SPAN = LENGTH - GRAM + 1
#: Strings in one stretch, at most; only text that repeats itself has more with one anchor.
STRETCH = SPAN
PIECE = 1 << 19
#: Stretches of one anchor compared in a block.
ANCHOR_BLOCK = 50_000


def _joined(values: np.ndarray, ahead: int) -> np.ndarray:
    """Hashes of twice the length (or less, where the parts overlap) from hashes ``ahead`` of each other."""
    return mixed(values[:-ahead] * STEP + values[ahead:])


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring strings with the same anchor: anchor, content hash, start, strings, and whether it may repeat itself."""
    for base in range(0, len(text) - LENGTH + 1, PIECE):
        part = text[base:base + PIECE + LENGTH - 1]
        grams = _joined(_joined(np.ndarray(len(part) - 7, "<u8", part, strides=(1,)), 8), 16)
        whole = _joined(_joined(grams, 32), LENGTH - 64)
        least = grams
        for ahead in (1, 2, 4, 8, 16, 32, SPAN - 64):
            least = np.minimum(least[:-ahead], least[ahead:])
        edges = np.concatenate([[0], np.nonzero(np.diff(least))[0] + 1, [len(least)]])
        sizes = np.diff(edges)
        parts = -(-sizes // STRETCH)
        starts = np.repeat(edges[:-1], parts) + STRETCH * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        sizes = np.diff(np.append(starts, len(least)))
        anchors = least[starts]
        content = mixed(mixed(whole[starts] + sizes.astype(np.uint64)) + whole[starts + sizes - 1])
        again = np.zeros(len(starts), bool)
        reach = np.arange(STRETCH + SPAN - 1)
        for k in range(0, len(starts), 4096):
            at = starts[k:k + 4096, None] + reach
            same = (grams[np.minimum(at, len(grams) - 1)] == anchors[k:k + 4096, None]) & (reach < sizes[k:k + 4096, None] + SPAN - 1)
            again[k:k + 4096] = same.sum(axis=1) > 1
        yield anchors.view(np.int64), content.view(np.int64), starts + base, sizes, again


def _all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "content", "start", "strings", "again"]
    for batch in batches:
        rows, found, held = [], [], 0
        for k, text in enumerate(texts(batch.column("text"))):
            for own in stretches(text):
                rows.append(np.full(len(own[0]), k))
                found.append(own)
                held += len(own[0])
            if found and (held > 200_000 or k == batch.num_rows - 1):
                yield _stretch_batch(batch, rows, found, names)
                rows, found, held = [], [], 0
        if found:
            yield _stretch_batch(batch, rows, found, names)


def _stretch_batch(batch: pa.RecordBatch, rows: list, found: list, names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(x) for x in zip(*found, strict=True)]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
    return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(np.concatenate(rows))),
                                       *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", *names])


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches sorted by anchor, content and place: later copies, and those to be compared string by string.

    A later copy repeats as a whole.  First copies are compared when their
    anchor has other content too, or when they may repeat themselves.  Only
    the last first copy is held from one batch to the next.
    """
    held, paired = None, False
    for batch in batches:
        table = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
        if not table.num_rows:
            continue
        anchor, content, start = (table.column(c).to_numpy() for c in ("anchor", "content", "start"))
        doc = table.column("doc_id").to_numpy()
        new = np.append(True, np.diff(anchor) != 0)
        first = new | np.append(True, np.diff(content) != 0)
        origin = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        copies = (doc != doc[origin]) | (start != start[origin])
        at = np.nonzero(first)[0]
        with_next = np.append(~new[at[1:]], False)
        with_last = np.append(paired, with_next[:-1])
        compare = np.zeros(len(first), bool)
        compare[at] = with_next | with_last | table.column("again").to_numpy()[at]
        compare[at[-1]] = False
        yield _marks(table, copies | compare, compare)
        held, paired = table.slice(at[-1], 1).to_batches()[0], bool(with_last[-1])
    if held:
        alone = np.array([paired or held.column("again")[0].as_py()])
        yield _marks(pa.Table.from_batches([held]), alone, alone)


def _marks(table: pa.Table, chosen: np.ndarray, compare: np.ndarray) -> pa.RecordBatch:
    found = table.select(["doc_id", "anchor", "start", "strings"]).append_column("compare", pa.array(compare)).filter(pa.array(chosen))
    return found.combine_chunks().to_batches()[0] if found.num_rows else pa.RecordBatch.from_pylist([], found.schema)


def _repeated_in_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, edges in whole_units(batches):
        unit = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
        twice = np.append(False, (unit[1:] == unit[:-1]) & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1]))
        table, unit, start = table.filter(pa.array(~twice)), unit[~twice], start[~twice]
        parts = table.column("part").to_pylist()
        sizes = np.array([len(x) for x in parts])
        owner = np.repeat(np.arange(len(parts)), sizes)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # Strings that reach into the next stretch don't exist in any text.
        inside = np.nonzero(offset <= sizes[owner] - LENGTH)[0]
        at = inside[previous_factors(np.frombuffer(b"".join(parts), np.uint8), unit[owner], inside, LENGTH) >= LENGTH]
        if len(at):
            new = np.append(True, (np.diff(at) != 1) | (np.diff(owner[at]) != 0))
            firsts = np.nonzero(new)[0]
            lengths = np.diff(np.append(firsts, len(at)))
            at = at[firsts]
            yield pa.RecordBatch.from_arrays(
                [table.column("doc_id").take(pa.array(owner[at])).combine_chunks(),
                 pa.array(start[owner[at]] + offset[at], pa.int32()), pa.array(lengths, pa.int32())], ["doc_id", "start", "strings"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {"n_bytes": [], "removed": [], "kept": []}
        for text, runs in zip(texts(batch.column("text")), batch.column("runs"), strict=True):
            spans, kept, done = [], [], 0
            for run in sorted((r["start"], r["start"] + r["strings"] + LENGTH - 1) for r in runs.as_py() or []):
                if spans and run[0] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], run[1])
                else:
                    spans.append({"start": run[0], "end": run[1]})
            for span in spans:
                kept.append(text[done:span["start"]])
                done = span["end"]
            found["n_bytes"].append(len(text))
            found["removed"].append(spans)
            found["kept"].append(b"".join([*kept, text[done:]]))
        spans = pa.array(found["removed"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found["n_bytes"], pa.int64()), spans, pa.array(found["kept"], pa.binary())],
                                         ["doc_id", "n_bytes", "removed", "kept"])


def without_repeated_text(docs: DataFrame, staging: Staging) -> DataFrame:
    """Remove each byte that lies in a string of 100 bytes which also starts earlier in the corpus.

    Earlier means in a document of smaller doc_id, or before it in the same
    document; strings may overlap and never cross documents.  Returns one
    row per row of ``docs``: doc_id, n_bytes, removed (maximal runs of
    removed bytes: start, end) and kept (the remaining bytes, which can
    break a character).  Null counts as an empty text.  Rows without a
    doc_id lose nothing, and rows that share a doc_id count as one document.
    Other columns are ignored.

    Every string is filed under its anchor, the least hash of its 32-byte
    parts, so equal strings meet.  Neighbouring strings with one anchor form
    a stretch; later copies of a whole stretch are found by hash.  Where
    stretches of an anchor differ, their longest previous factors are found:
    strings repeat where these have 100 bytes or more.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    every = docs.where("doc_id is not null").mapInArrow(
        _all_stretches, f"doc_id {key}, anchor long, content long, start int, strings int, again boolean")
    marks = (every.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "start")
             .mapInArrow(_marked, f"doc_id {key}, anchor long, start int, strings int, compare boolean"))
    marks = staging.keep(marks)
    by_doc = marks.groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "start", "strings", "compare")).alias("marks"))
    marked = staging.keep(docs.join(by_doc, "doc_id", "left"))

    counts = marks.where("compare").groupBy("anchor").agg(F.ceil(F.count("*") / ANCHOR_BLOCK).alias("blocks"))
    part = F.expr(f"substring(cast(text as binary), start + 1, strings + {LENGTH - 1})")
    compared = (marked.select("doc_id", "text", F.inline(F.filter("marks", lambda m: m.compare)))
                .select("doc_id", "anchor", "start", part.alias("part")).join(counts, "anchor").withColumn("place", F.struct("doc_id", "start")))
    runs = (in_block_pairs(compared, "anchor", "place", F.col("blocks"), "doc_id", "start").select("unit", "doc_id", "start", "part")
            .mapInArrow(_repeated_in_stretches, f"doc_id {key}, start int, strings int"))
    runs = runs.groupBy("doc_id").agg(F.collect_set(F.struct("start", "strings")).alias("found"))
    copies = F.transform(F.filter("marks", lambda m: ~m.compare), lambda m: F.struct(m.start.alias("start"), m.strings.alias("strings")))
    none = F.array().cast("array<struct<start:int,strings:int>>")
    return (marked.join(runs, "doc_id", "left").select("doc_id", "text", F.concat(F.coalesce(copies, none), F.coalesce("found", none)).alias("runs"))
            .mapInArrow(_cut, f"doc_id {key}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))
