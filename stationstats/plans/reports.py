"""Report jobs: one ``station;min;mean;max`` text line per station.

A report job writes its lines as text below its output folder, replacing
any earlier report, and returns the written report read back.  Jobs over
landed lines also set the lines they reject aside (``quarantine``), with the
line's file_id, line_no and reason, so they can be inspected or fixed.

Such a job parses each line once, into a typed table and the quarantine,
and summarises the typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import measurements as M
from ..operators import ordering as O
from ..operators import summary as S
from ..sources import sinks
from ..sources import tables as T
from . import ingest as PI
from . import lines as PL
from . import readings as PR
from . import summaries as PS
from . import workspace


def report_of(lines: DataFrame, with_count: bool = False) -> DataFrame:
    return S.report_from_tenths(PL.tenths_summary_of(lines), with_count=with_count)


def values_report_of(lines: DataFrame, parser: str) -> DataFrame:
    summary = S.summarize_values(M.measurements(lines, parser)).where(F.col("n") > 0)
    return S.report_from_values(summary)


def compat_report_of(lines: DataFrame) -> DataFrame:
    """Zero-seeded extremes, stations numbered by first appearance: (position, report)."""
    parsed = M.measurements(lines)
    first = F.min(F.when(F.col("tenths").isNotNull(), O.line_position())).alias("first_position")
    summary = S.summarize_tenths(parsed, "station", extra=[first]).where(F.col("n") > 0)
    report = S.report_from_tenths(summary, zero_seeded=True, keep=["first_position"])
    return O.number_in_order(report, "first_position").select("position", "report")


def per_file_report_of(lines: DataFrame) -> DataFrame:
    summary = PL.tenths_summary_of(lines, ["file_id", "station"])
    return S.report_from_tenths(summary, keep=["file_id"])


def text_file_report_of(lines: DataFrame) -> DataFrame:
    """Each file's own report (file_id, position, report) in order of first appearance.

    Every line with a ``;`` counts (the lenient parser), extremes include 0
    and the count is appended.  Stations are numbered after they are
    summarised, so a file costs one row per station there, not one per line.
    """
    parsed = M.measurements(lines, "lenient").where(F.col("station").isNotNull())
    summary = S.summarize_values(parsed, ["file_id", "station"], extra=[F.min("line_no").alias("first_line")])
    in_order = Window.partitionBy("file_id").orderBy("first_line")
    numbered = summary.withColumn("position", F.row_number().over(in_order).cast("bigint"))
    return S.report_from_values(numbered, with_count=True, zero_seeded=True, keep=["file_id", "position"])


def text_file_reports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``text_file_report_of`` as one text report per file (``reports/file_id=<id>``), replacing earlier ones."""
    sinks.write_table(text_file_report_of(lines), f"{out_dir}/numbered")
    stored = spark.read.parquet(f"{out_dir}/numbered")
    sinks.write_text_by(stored, f"{out_dir}/reports", "file_id", order_by="position")
    return stored


def _write_and_read(spark: SparkSession, report: DataFrame, out_dir: str) -> DataFrame:
    sinks.write_text_lines(report, f"{out_dir}/report")
    return sinks.read_text_report(spark, f"{out_dir}/report")


def file_to_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   with_count: bool = False) -> DataFrame:
    """The report job: landed lines to one report line per station, invalid lines set aside."""
    out_dir = out_dir or workspace.job_dir(spark, "file_to_report", base_dir)
    valid, _ = PI.parsed_apart(spark, T.reading_lines(spark, base_dir), out_dir)
    return _write_and_read(spark, S.report_from_tenths(S.summarize_tenths(valid), with_count=with_count), out_dir)


def file_to_report_with_count(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report lines followed by `` - n``, the number of values counted."""
    out_dir = out_dir or workspace.job_dir(spark, "file_to_report_with_count", base_dir)
    return file_to_report(spark, base_dir, out_dir, with_count=True)


def file_to_report_compat(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report with zero-seeded extremes, written in order of first appearance."""
    out_dir = out_dir or workspace.job_dir(spark, "file_to_report_compat", base_dir)
    numbered = compat_report_of(T.reading_lines(spark, base_dir))
    # Range-partitioned and sorted: part files hold consecutive positions, in order.
    sinks.write_table(numbered.orderBy("position"), f"{out_dir}/numbered")
    stored = spark.read.parquet(f"{out_dir}/numbered")
    sinks.write_text_lines(stored.orderBy("position"), f"{out_dir}/report")
    return stored.select("position", "report")


def file_to_report_strict(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report with values parsed as whole plain numbers; rejected lines set aside with reason."""
    out_dir = out_dir or workspace.job_dir(spark, "file_to_report_strict", base_dir)
    valid, _ = PI.parsed_apart(spark, T.reading_lines(spark, base_dir), out_dir, "strict")
    return _write_and_read(spark, S.report_from_values(S.summarize_values(valid)), out_dir)


def file_to_report_lenient(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report with the lenient parser: unreadable values count as 0."""
    out_dir = out_dir or workspace.job_dir(spark, "file_to_report_lenient", base_dir)
    return _write_and_read(spark, values_report_of(T.reading_lines(spark, base_dir), "lenient"), out_dir)


def per_file_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One report per landed file, in a folder named after the file's path."""
    out_dir = out_dir or workspace.job_dir(spark, "per_file_report", base_dir)
    reports = per_file_report_of(T.reading_lines(spark, base_dir))
    named = reports.join(T.line_files(spark, base_dir).select("file_id", "path"), "file_id")
    sinks.write_text_by(named, f"{out_dir}/reports", "path")
    files = T.line_files(spark, base_dir).select("file_id", "path")
    written = spark.read.text(f"{out_dir}/reports").withColumnRenamed("value", "report")
    return written.join(files, "path").select("file_id", "report")


def readings_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report from the typed readings feed, each reading counted once."""
    out_dir = out_dir or workspace.job_dir(spark, "readings_report", base_dir)
    summary = PR.readings_tenths_summary_of(T.readings(spark, base_dir))
    return _write_and_read(spark, S.report_from_tenths(summary), out_dir)


def summary_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report from stored batch summaries, without rescanning any lines."""
    out_dir = out_dir or workspace.job_dir(spark, "summary_report", base_dir)
    merged = PS.merged_tenths_of(T.batch_summaries(spark, base_dir))
    return _write_and_read(spark, S.report_from_tenths(merged), out_dir)
