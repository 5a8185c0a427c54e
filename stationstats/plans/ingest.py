"""Ingestion jobs: landed lines to a typed measurement table plus a quarantine.

The typed table holds one row per valid line (file_id, line_no, station,
value); identical lines stay separate rows.  The quarantine holds every
rejected line with its reason and cleaned text.  Both are written in one
pass over the lines, as the folders ``table=measurements`` and
``table=quarantine`` of one Parquet table that each run replaces.

``tenths`` values are DECIMAL(18,1) (the default one-decimal parser);
``strict`` and ``lenient`` values are DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numbers as N
from ..operators import measurements as M
from ..operators import summary as S
from ..sources import sinks
from ..sources import tables as T
from . import workspace

MEASUREMENTS, QUARANTINE = "measurements", "quarantine"


def typed_of(lines: DataFrame, parser: str = "tenths") -> DataFrame:
    """(file_id, line_no, station, value) for the valid lines."""
    valid = M.valid_measurements(lines, parser)
    value = N.tenths_to_decimal("tenths", 18) if parser == "tenths" else F.col("value")
    return valid.select("file_id", "line_no", "station", value.alias("value"))


def parsed_apart(spark: SparkSession, lines: DataFrame, out_dir: str, parser: str = "tenths") -> tuple[DataFrame, DataFrame]:
    """Parse every line once and write valid and rejected lines apart; return both as stored.

    Valid lines have file_id, line_no, station and the parser's value columns
    (see ``measurements.parse_lines``), rejected ones file_id, line_no, reason
    and line.  Each task writes its rows straight to the two folders, without a shuffle.
    """
    parsed = M.parse_lines(lines, parser, keep_text=True)
    values = ["tenths"] if parser == "tenths" else ["value", *S.EXACT_PARTS]
    rejected = F.col("reason").isNotNull()
    rows = parsed.select("file_id", "line_no", "station", *values, "reason", F.when(rejected, F.col("line")).alias("line"),
                         F.when(rejected, QUARANTINE).otherwise(MEASUREMENTS).alias("table"))
    rows.write.mode("overwrite").partitionBy("table").parquet(f"{out_dir}/lines")
    stored = spark.read.schema(rows.schema).parquet(f"{out_dir}/lines")
    return (stored.where(F.col("table") == MEASUREMENTS).select("file_id", "line_no", "station", *values),
            stored.where(F.col("table") == QUARANTINE).select("file_id", "line_no", "reason", "line"))


def ingest(spark: SparkSession, lines: DataFrame, out_dir: str, parser: str = "tenths") -> DataFrame:
    """Write the typed table and the quarantine below ``out_dir``; return the typed table."""
    valid, _ = parsed_apart(spark, lines, out_dir, parser)
    value = N.tenths_to_decimal("tenths", 18) if parser == "tenths" else F.col("value")
    return valid.select("file_id", "line_no", "station", value.alias("value"))


def ingest_tenths(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed one-decimal measurements, invalid lines to quarantine."""
    out_dir = out_dir or workspace.job_dir(spark, "ingest_tenths", base_dir)
    return ingest(spark, T.reading_lines(spark, base_dir), out_dir, "tenths")


def ingest_strict(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows with general floating-point values, invalid lines to quarantine."""
    out_dir = out_dir or workspace.job_dir(spark, "ingest_strict", base_dir)
    return ingest(spark, T.reading_lines(spark, base_dir), out_dir, "strict")


def ingest_lenient(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows under the lenient parser; lines without ``;`` are left out."""
    out_dir = out_dir or workspace.job_dir(spark, "ingest_lenient", base_dir)
    sinks.write_table(typed_of(T.reading_lines(spark, base_dir), "lenient"), f"{out_dir}/measurements")
    return spark.read.parquet(f"{out_dir}/measurements")
