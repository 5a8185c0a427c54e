"""Benchmark passages inside documents, found by winnowed fingerprints and confirmed word by word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.hashing import ALPHANUMERIC_WORDS, shingles, texts, word_hashes, word_pieces
from stationstats.llm.staging import Staging

#: A shared passage has at least this many words; shorter items count as a whole.
WINDOW = 10
GRAM = 5
#: Size of the bit map of benchmark fingerprints, in bits: 2 MB at most on the driver and in each task.
FILTER_BITS = 1 << 24


def winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the least GRAM-word hash of every WINDOW words; each window has one of them."""
    grams = shingles(words, GRAM)
    span = WINDOW - GRAM + 1
    least = np.lib.stride_tricks.sliding_window_view(grams, span).argmin(axis=1) + np.arange(len(grams) - span + 1)
    at = np.unique(least)
    return at, grams[at]


def fingerprints(words: np.ndarray) -> np.ndarray:
    """What a benchmark item is looked up by."""
    return np.unique(winnowed(words)[1]) if len(words) >= WINDOW else shingles(words, WINDOW)


def _words(text: bytes) -> list[bytes]:
    return [word for piece in word_pieces(text, ALPHANUMERIC_WORDS) for word in piece]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, windows, prints, lengths = [], [], [], []
        for k, text in enumerate(texts(batch.column("text"))):
            words = _words(text)
            if words:
                size = min(WINDOW, len(words))
                own = {b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}
                ids += [k] * len(own)
                windows += own
                prints += [fingerprints(word_hashes(text, ALPHANUMERIC_WORDS)).view(np.int64)] + [[]] * (len(own) - 1)
                lengths += [size] * len(own)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(pa.array(ids, pa.int64())), pa.array(windows, pa.binary()),
             pa.array(prints, pa.list_(pa.int64())), pa.array(lengths, pa.int32())], ["item_id", "window", "prints", "length"])


def _filter_map(prints: DataFrame) -> np.ndarray:
    """The fingerprints' places in a bit map of fixed size."""
    place = F.pmod("print", F.lit(FILTER_BITS)) + 1  # parts and positions count from 1
    parts = prints.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for part, bits in parts.collect():
        found[part * 4096:(part + 1) * 4096] |= np.frombuffer(bits, np.uint8)
    return found


def contaminated_words(docs: DataFrame, benchmark: DataFrame, staging: Staging) -> DataFrame:
    """Count the words of each document that lie in passages of a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z in lower case.  A passage is any ten consecutive words of an item, or
    a whole shorter item.  Returns one row per row of ``docs``: doc_id,
    n_words, n_hit (words inside occurring passages), items (ids of items
    with occurring passages, as sorted text).  Null and empty texts have no
    words; items without words or without an id match nothing.  Other
    columns are ignored.

    Each ten-word window of a text contains the five-word run of least hash,
    so a passage shared by document and item always shares such a
    fingerprint.  Windows around fingerprints that may occur in the benchmark
    leave the scan as text and are joined with the items' own windows.
    """
    item = benchmark.schema["item_id"].dataType.simpleString()
    items = staging.keep(benchmark.where("item_id is not null").select("item_id", "text").mapInArrow(
        _item_windows, f"item_id {item}, window binary, prints array<long>, length int"))
    known = _filter_map(items.select(F.explode("prints").alias("print")))
    short = sorted(r[0] for r in items.where(f"length < {WINDOW}").select("length").distinct().collect())

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def may_occur(hashes: np.ndarray) -> np.ndarray:
            place = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
            return (known[4096 + (place >> 3)] >> (place & 7).astype(np.uint8)) & 1 > 0

        for batch in batches:
            sizes, found = [], []
            for text in texts(batch.column("text")):
                hashes = word_hashes(text, ALPHANUMERIC_WORDS)
                spans = []
                if len(hashes) >= WINDOW:
                    at, prints = winnowed(hashes)
                    at = at[may_occur(prints)]
                    starts = np.unique((at[:, None] - np.arange(WINDOW - GRAM + 1)).ravel())
                    spans += [(int(s), WINDOW) for s in starts[(starts >= 0) & (starts <= len(hashes) - WINDOW)]]
                for size in short:
                    if len(hashes) >= size:
                        spans += [(int(s), size) for s in np.nonzero(may_occur(shingles(hashes, size)))[0]]
                words = _words(text) if spans else []
                sizes.append(len(hashes))
                found.append([{"start": s, "length": n, "window": b" ".join(words[s:s + n])} for s, n in spans])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("window", pa.binary())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, kind)],
                                             ["doc_id", "n_words", "windows"])

    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        candidates, f"doc_id {key}, n_words long, windows array<struct<start:int,length:int,window:binary>>")
    rows = staging.keep(rows.withColumn("row", F.monotonically_increasing_id()))
    hits = (rows.select("row", F.inline("windows")).join(items.select("window", "item_id"), "window")
            .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
                                F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    nothing = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).alias("end"))
    covered = F.aggregate("spans", nothing, lambda done, span: F.struct(
        (done.covered + F.greatest(F.lit(0), span.start + span.length - F.greatest(done.end, span.start))).alias("covered"),
        F.greatest(done.end, span.start + span.length).alias("end")), lambda done: done.covered)
    return (rows.select("row", "doc_id", "n_words").join(hits.select("row", covered.alias("n_hit"), "items"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
