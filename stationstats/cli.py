"""The report job from the command line.

    python -m stationstats INPUT [INPUT ...] --out DIR [options]
    spark-submit --py-files stationstats.zip stationstats/__main__.py INPUT [INPUT ...] --out DIR [options]

(``stationstats.zip`` is the package folder zipped; the plan uses only
built-in expressions, so executors run no Python of the package.)

INPUT is one or more text files or folders of ``station;value`` lines, or,
with ``--table``, one folder holding the stored ``reading_lines`` table.  The
job writes ``DIR/report`` (one ``station;min;mean;max`` line per station,
replacing earlier output) and ``DIR/quarantine`` (the rejected lines with
their reason, as Parquet).

Options:

``--parser``       tenths (default), strict or lenient, as in ``operators.measurements``
``--with-count``   append `` - n`` to each report line
``--zero-seeded``  extremes that include 0, as reports of the original tool show them
``--in-order``     stations in order of first appearance, by file name and line (with ``--table`` by file_id and line_no)
``--single-file``  write the report as one part file

Spark's text reader drops a byte-order mark at the start of each file and
splits lines on ``\\n``; one trailing carriage return is removed here.  The
plan is lazy until the two writes, so column pruning and the partial
aggregation apply as in the library's other jobs.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import lines as L
from .operators import measurements as M
from .operators import ordering as O
from .operators import summary as S
from .plans import lines as PL
from .sources import sinks
from .sources import tables as T


def text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(file_path, position, line_no, line) of text files; line_no is unknown (null).

    The reader has already dropped a leading byte-order mark of each file,
    so no line counts as a file's first line and none has one removed.
    ``position`` rises along a file: a task reads a split from front to back,
    so the split's start and the row's place in its task give the order.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(list(paths))
    row = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return raw.select(F.col("_metadata.file_path").alias("file_path"),
                      O.line_position(F.col("_metadata.file_block_start"), row).alias("position"),
                      F.lit(None).cast("bigint").alias("line_no"),
                      L.strip_carriage_return("value").alias("line"))


def report_lines(lines: DataFrame, parser: str = "tenths", with_count: bool = False,
                 zero_seeded: bool = False) -> DataFrame:
    """The ``report`` column for ``lines`` under the chosen options."""
    if parser == "tenths":
        summary = PL.tenths_summary_of(lines)
        return S.report_from_tenths(summary, with_count=with_count, zero_seeded=zero_seeded)
    summary = S.summarize_values(M.measurements(lines, parser)).where(F.col("station").isNotNull())
    return S.report_from_values(summary, with_count=with_count, zero_seeded=zero_seeded)


def ordered_report_lines(lines: DataFrame, parser: str = "tenths", with_count: bool = False,
                         zero_seeded: bool = False, file: str = "file_path", position: str = "position") -> DataFrame:
    """``report_lines`` with each station's first place (``place``: file, then position in it).

    Places are found per file first, where they are single numbers, so the
    aggregation over all lines needs no sort.
    """
    value, summarize, merge, report = (("tenths", S.summarize_tenths, S.merge_tenths, S.report_from_tenths) if parser == "tenths"
                                       else ("value", S.summarize_values, S.merge_values, S.report_from_values))
    first = F.min(F.when(F.col(value).isNotNull(), F.col(position))).alias("first")
    per_file = summarize(M.measurements(lines, parser), [file, "station"], extra=[first]).where("n > 0")
    summary = merge(per_file, extra=[F.min(F.struct(file, "first")).alias("place")])
    return report(summary, with_count=with_count, zero_seeded=zero_seeded, keep=["place"])


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="stationstats", description="Per-station min;mean;max report.")
    parser.add_argument("inputs", nargs="+", help="text files or folders, or the table folder with --table")
    parser.add_argument("--out", required=True, help="output folder (report and quarantine)")
    parser.add_argument("--table", action="store_true", help="read the stored reading_lines table")
    parser.add_argument("--parser", choices=M.PARSERS, default="tenths")
    parser.add_argument("--with-count", action="store_true")
    parser.add_argument("--zero-seeded", action="store_true")
    parser.add_argument("--in-order", action="store_true", help="stations in order of first appearance")
    parser.add_argument("--single-file", action="store_true")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parse_args(argv)
    spark = spark or SparkSession.builder.appName("stationstats-report").getOrCreate()
    if args.table:
        if len(args.inputs) != 1:
            raise SystemExit("--table takes one folder")
        lines = T.reading_lines(spark, args.inputs[0])
    else:
        lines = text_lines(spark, args.inputs)
    if args.in_order:
        place = ("file_id", "line_no") if args.table else ("file_path", "position")
        report = ordered_report_lines(lines, args.parser, args.with_count, args.zero_seeded, *place)
    else:
        report = report_lines(lines, args.parser, args.with_count, args.zero_seeded)
    rejected = M.rejected_lines(lines.drop("position"), args.parser)
    sinks.write_table(rejected, f"{args.out}/quarantine")
    sinks.write_text_lines(report, f"{args.out}/report", single_file=args.single_file,
                           order_by="place" if args.in_order else None)
