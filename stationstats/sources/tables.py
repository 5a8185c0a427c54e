"""The stored tables, read as Parquet from a base folder.

``line_files``       manifest of landed text files (file_id, path, arrived_at, source)
``reading_lines``    the lines of those files (file_id, line_no, line)
``readings``         typed readings of a second feed (reading_id, batch_id, station, value)
``batch_summaries``  stored per-batch, per-station summaries

Only the columns a job selects are read: Parquet scans prune columns and
receive pushed-down filters from the plans built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("line_files", "reading_lines", "readings", "batch_summaries")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def line_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "line_files")


def reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reading_lines")


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def batch_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "batch_summaries")

