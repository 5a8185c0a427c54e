"""Landed text files read back as numbered lines, and the typed CSV reader.

``read_text_lines`` reads UTF-8 files line by line with Spark's text source
(``lineSep="\\n"``, so a carriage return stays in the line and is removed
afterwards, exactly once).  The reader drops a byte-order mark at the start
of a file and handles lines that straddle split boundaries, so every line
appears once at any ``spark.sql.files.maxPartitionBytes``.

Line numbers are computed without sending a file's lines to one task:

1. the files are scanned once, and each line is written with its split
   (file, byte offset of the split) and ``monotonically_increasing_id()``
   as a Parquet table below ``stage_dir``; inside one Spark partition the
   rows of one split are contiguous and in file order;
2. a small aggregation over that table gives, per split, its first row id
   and its row count, and a window over the splits of each file gives the
   number of lines in earlier splits (that window holds one row per split
   of one file: 4,000 rows for a 1 TB file at 256 MB splits);
3. each line's number is the lines before its split plus its place in it.

Both steps read the written table, not the files, so they agree on the
splits and ids even when executors come and go between them (Spark's split
size can depend on the number of cores), and a lost task only rewrites its
own part of the table.

The split table has one row per split (input bytes divided by the split
size: about 4,000 rows per TB at 256 MB splits), each a path and three
numbers.  Its size is measured (path bytes plus 24 per row) and it is
broadcast only up to ``broadcast_bytes`` (64 MB, so about 400,000 splits or
100 TB of text with paths of 130 bytes); beyond that it is joined by
shuffle on (file, split), whose groups are one split each, so the join stays
balanced however large one file is.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import lines as L
from ..functions import parsers as P
from ..plans import workspace

SPLIT_BROADCAST_BYTES = 64 * 1024 * 1024
STAGED_BLOCK_BYTES = 8 * 1024 * 1024
# Bytes of a split-table row besides its path: block start, first row id, lines before.
SPLIT_ROW_BYTES = 24


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _staged_lines(spark: SparkSession, paths: str | Sequence[str], recursive: bool, stage_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """The lines as scanned, and one row per split: file_path, block_start, its first row id and the lines before it."""
    stage_dir = stage_dir or workspace.fresh_dir(spark, "text_lines")
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
    scanned = (reader.text(_as_list(paths))
               .select(F.col("_metadata.file_path").alias("file_path"),
                       F.col("_metadata.file_block_start").alias("block_start"),
                       F.monotonically_increasing_id().alias("_row_id"),
                       L.strip_carriage_return("value").alias("line")))
    # Spark packs small and large files unevenly; small row groups let later scans divide the lines evenly.
    scanned.write.mode("overwrite").option("parquet.block.size", STAGED_BLOCK_BYTES).parquet(stage_dir)
    raw = spark.read.parquet(stage_dir)
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_rows"))
    per_file = Window.partitionBy("file_path").orderBy("block_start")
    return raw, splits.select(
        "file_path", "block_start", "_first_id",
        (F.sum("_rows").over(per_file) - F.col("_rows")).alias("_before")).checkpoint(eager=True)


def _numbered(raw: DataFrame, splits: DataFrame, broadcast_bytes: int) -> DataFrame:
    """The lines with all columns of their split and ``line_no``."""
    size = splits.select(F.sum(F.octet_length("file_path") + SPLIT_ROW_BYTES)).first()[0] or 0
    if size <= broadcast_bytes:
        splits = F.broadcast(splits)
    line_no = (F.col("_before") + F.col("_row_id") - F.col("_first_id") + 1).cast("bigint")
    return raw.join(splits, ["file_path", "block_start"]).withColumn("line_no", line_no)


def read_text_lines(spark: SparkSession, paths: str | Sequence[str], broadcast_bytes: int = SPLIT_BROADCAST_BYTES,
                    recursive: bool = False, stage_dir: str | None = None) -> DataFrame:
    """One row per line: ``file_path`` (as Spark reports it), 1-based ``line_no``, ``line``.

    ``recursive`` reads every file below the given folders.  ``stage_dir``
    receives the scanned lines (default: a fresh folder below the session's
    checkpoint folder, which on a cluster is shared storage).
    """
    raw, splits = _staged_lines(spark, paths, recursive, stage_dir)
    return _numbered(raw, splits, broadcast_bytes).select("file_path", "line_no", "line")


def root_prefix(root: str) -> str:
    """The prefix Spark puts before a path relative to ``root`` in ``_metadata.file_path``."""
    root = root.rstrip("/")
    if root.startswith("file:///"):
        root = "file:/" + root[len("file:///"):]
    elif "://" not in root and not root.startswith("file:"):
        root = "file:" + os.path.abspath(root)
    return root + "/"


def read_landed_files(spark: SparkSession, root: str, manifest: DataFrame,
                      broadcast_bytes: int = SPLIT_BROADCAST_BYTES, stage_dir: str | None = None) -> DataFrame:
    """Lines of landed files under ``root`` as (file_id, line_no, line).

    ``manifest`` needs ``file_id`` and ``path`` (relative to ``root``); files
    under ``root`` that it does not list are left out.  Spark's readers skip
    files whose name begins with ``_`` or ``.``, so listing one is an error.
    """
    hidden = manifest.where(F.substring_index("path", "/", -1).rlike("^[_.]")).select("path").first()
    if hidden:
        raise ValueError(f"{hidden[0]!r} can't be read: its name begins with '_' or '.'")
    prefix = root_prefix(root)
    raw, splits = _staged_lines(spark, root, True, stage_dir)
    # Spark reports paths percent-encoded, with "+" as it is.
    decoded = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    # Files are looked up once per split, not once per line.
    splits = splits.withColumn("path", F.substring(decoded, len(prefix) + 1, 1 << 30)).join(manifest.select("file_id", "path"), "path")
    return _numbered(raw, splits.drop("path"), broadcast_bytes).select("file_id", "line_no", "line")


def read_semicolon_csv(spark: SparkSession, paths: str | Sequence[str],
                       recursive: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read headerless ``station;value`` files through Spark's CSV reader.

    No quoting (``"`` is data), blank lines skipped, a byte-order mark at the
    start of a file dropped, one trailing carriage return dropped, and an
    empty station stays the empty string.  Returns ``(rows, rejected)``:
    rows (station STRING, value DOUBLE) for lines with exactly two fields
    whose value is a whole plain number, and the other non-blank lines with
    a ``reason`` (``too_few_fields``, ``too_many_fields`` or ``bad_value``).
    """
    raw = (spark.read
           .schema("station string, value string, _corrupt_record string")
           .option("sep", L.DELIMITER).option("header", "false").option("lineSep", "\n")
           .option("quote", "").option("escape", "").option("comment", "")
           .option("nullValue", "\u0000").option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
           .option("recursiveFileLookup", str(recursive).lower())
           .csv(_as_list(paths)))
    # A line whose field count is not two is flagged in _corrupt_record (an empty
    # trailing field counts, although the parser returns it as null).  The last
    # field present carries the carriage return of a Windows line end.
    wrong_count = F.col("_corrupt_record").isNotNull()
    station = F.when(F.col("value").isNull(), L.strip_carriage_return("station")).otherwise(F.col("station"))
    station = F.coalesce(station, F.lit(""))
    value = L.strip_carriage_return("value")
    reason = (F.when(wrong_count & F.col("value").isNull(), F.lit("too_few_fields"))
              .when(wrong_count, F.lit("too_many_fields"))
              .when(value.isNull() | ~P.is_strict_number(value), F.lit("bad_value")))
    parsed = raw.select(station.alias("station"), value.alias("value"), reason.alias("reason"))
    blank = F.col("reason").eqNullSafe("too_few_fields") & (F.col("station") == "")
    parsed = parsed.where(~blank)
    rows = parsed.where(F.col("reason").isNull()).select("station", F.col("value").cast("double").alias("value"))
    rejected = parsed.where(F.col("reason").isNotNull())
    return rows, rejected
