"""Batch jobs over the landed lines (``reading_lines``).

Each job comes twice: a function of DataFrames (``*_of``), which composes
with other plans and works on streams and test inputs alike, and a function
of ``(spark, base_dir)`` that reads the stored tables below ``base_dir``.

The flagship, ``station_stats``, plans as::

    Scan parquet [line_no, line] -> Project (clean, split, parse)
      -> HashAggregate (partial) -> Exchange hashpartitioning(station)
      -> HashAggregate (final) -> Filter (n > 0) -> Project (mean, doubles)

one shuffle, of at most one row per station per map task.  Invalid lines
carry a null value, which the aggregate functions skip, so no filter sits
below the parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import measurements as M
from ..operators import ordering as O
from ..operators import summary as S
from ..sources import sinks
from ..sources import tables as T
from . import workspace

STORED = ["station", "min_value", "max_value", "total", "n"]


# ---------------------------------------------------------------- DataFrame level

def tenths_summary_of(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Tenths summary of the valid lines per ``keys`` (default: station)."""
    keys = keys or ["station"]
    return S.summarize_tenths(M.measurements(lines), keys).where(F.col("n") > 0)


def station_stats_of(lines: DataFrame, zero_seeded: bool = False) -> DataFrame:
    return S.stats_from_tenths(tenths_summary_of(lines), zero_seeded=zero_seeded)


def key_summary_of(lines: DataFrame) -> DataFrame:
    return S.stored_from_tenths(tenths_summary_of(lines))


def values_stats_of(lines: DataFrame, parser: str) -> DataFrame:
    """Stats under the strict or lenient parser (values kept at full precision)."""
    return S.stats_from_values(S.summarize_values(M.measurements(lines, parser)))


def binary_key_summary_of(lines: DataFrame) -> DataFrame:
    """Summary keyed on the station's bytes, with the bytes shown as lower-case hex.

    Spark compares and hashes strings by their UTF-8 bytes, so grouping on
    the string column already keeps byte-distinct names apart; hex and text
    are derived once per group.
    """
    summary = S.stored_from_tenths(tenths_summary_of(lines))
    station_bytes = F.col("station").cast("binary")
    return summary.select(
        F.lower(F.hex(station_bytes)).alias("station_hex"),
        F.call_function("make_valid_utf8", station_bytes).alias("station"),
        "min_value", "max_value", "total", "n")


def first_positions_of(lines: DataFrame) -> DataFrame:
    """Per station, the packed (file_id, line_no) of its first valid line."""
    parsed = M.measurements(lines)
    first = F.min(F.when(F.col("tenths").isNotNull(), O.line_position())).alias("first_position")
    return parsed.groupBy("station").agg(first).where(F.col("first_position").isNotNull())


def first_seen_order_of(lines: DataFrame) -> DataFrame:
    """Stations numbered 1, 2, ... in the order of their first valid line."""
    numbered = O.number_in_order(first_positions_of(lines), "first_position")
    return numbered.select("station", "position")


def per_file_summary_of(lines: DataFrame) -> DataFrame:
    summary = tenths_summary_of(lines, ["file_id", "station"])
    return S.stored_from_tenths(summary, ["file_id", "station"])


def merge_stored_of(summaries: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merge stored-layout summaries (any slicing) into one row per key."""
    keys = keys or ["station"]
    return S.stored_from_tenths(S.merge_tenths(S.tenths_from_stored(summaries, keys), keys), keys)


def split_fields_of(lines: DataFrame) -> DataFrame:
    df = M.split_fields(lines)
    return df.where(F.col("station").isNotNull()).select("file_id", "line_no", "station", "value_text")


def filter_undelimited_of(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Lines with at least two fields; ``observation`` receives ``dropped`` and ``kept`` counts."""
    df = M.cleaned(lines)
    if observation is not None:
        has = F.col("line").contains(";")
        df = df.observe(observation, F.count_if(~has).alias("dropped"), F.count_if(has).alias("kept"))
    return df.where(F.col("line").contains(";")).select("file_id", "line_no", "line")


def validate_lines_of(lines: DataFrame) -> DataFrame:
    return M.rejected_lines(lines).select("file_id", "line_no", "reason", "line")


def file_audit_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per manifest file: lines, valid lines, lines without ``;`` and lines with a bad value."""
    parsed = M.parse_lines(lines)
    reason = F.col("reason")
    counts = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(reason.isNull()).alias("n_valid"),
        F.count_if(reason == M.NO_DELIMITER).alias("n_no_delimiter"),
        F.count_if(reason == M.BAD_VALUE).alias("n_bad_value"))
    audit = files.select("file_id").join(counts, "file_id", "left")
    return audit.select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("n_lines", "n_valid", "n_no_delimiter", "n_bad_value")])


# ---------------------------------------------------------------- jobs on stored tables

def station_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, mean and max per station over the landed lines (the flagship)."""
    return station_stats_of(T.reading_lines(spark, base_dir))


def key_summary_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mergeable summary (min, max, exact total, count) per station of the landed lines."""
    return key_summary_of(T.reading_lines(spark, base_dir))


def stats_zero_seeded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stats whose extremes include 0, as a running state started at 0 reports them."""
    return station_stats_of(T.reading_lines(spark, base_dir), zero_seeded=True)


def station_stats_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stats with values parsed as whole plain decimal numbers."""
    return values_stats_of(T.reading_lines(spark, base_dir), "strict")


def station_stats_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stats with the lenient parser: an unreadable value counts as 0."""
    return values_stats_of(T.reading_lines(spark, base_dir), "lenient")


def summary_binary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary keyed on the station's raw bytes."""
    return binary_key_summary_of(T.reading_lines(spark, base_dir))


def first_seen_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations numbered in the order of their first valid line."""
    return first_seen_order_of(T.reading_lines(spark, base_dir))


def per_file_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summarise each landed file per station and store one summary set per file.

    The summaries are written as Parquet partitioned by ``file_id`` and read back.
    """
    out_dir = out_dir or workspace.job_dir(spark, "per_file_summary", base_dir)
    summary = per_file_summary_of(T.reading_lines(spark, base_dir))
    sinks.write_table(summary, out_dir, partition_by=["file_id"])
    stored = spark.read.schema("station string, min_value decimal(18,1), max_value decimal(18,1), "
                               "total decimal(28,1), n bigint, file_id bigint").parquet(out_dir)
    return stored.select("file_id", *STORED)


def merge_file_summaries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store per-file summaries, then merge them into the summary over all files."""
    stored = per_file_summary(spark, base_dir, out_dir)
    return merge_stored_of(stored)


def split_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station and raw value text of each line that has a ``;``."""
    return split_fields_of(T.reading_lines(spark, base_dir))


def filter_undelimited(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines with at least two fields, written to ``lines``; ``dropped`` has the number of the others.

    Both are Parquet folders below ``out_dir``; the lines are counted as they are written.
    """
    out_dir = out_dir or workspace.job_dir(spark, "filter_undelimited", base_dir)
    observation = Observation("filter_undelimited")
    sinks.write_table(filter_undelimited_of(T.reading_lines(spark, base_dir), observation), f"{out_dir}/lines")
    sinks.write_table(spark.createDataFrame([tuple(observation.get.values())], ", ".join(f"{c} bigint" for c in observation.get)), f"{out_dir}/dropped")
    return spark.read.parquet(f"{out_dir}/lines")


def validate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line the default parser rejects, with the reason."""
    return validate_lines_of(T.reading_lines(spark, base_dir))


def file_ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: counts of lines, valid lines and each kind of rejected line."""
    return file_audit_of(T.reading_lines(spark, base_dir), T.line_files(spark, base_dir))
