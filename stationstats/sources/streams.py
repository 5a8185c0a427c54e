"""Streaming readers for tables that keep landing as Parquet files, and for landed text files.

A landing folder receives new Parquet files over time: the lines of newly
landed text files, new deliveries of typed readings, or new stored batch
summaries.  Spark's file stream source lists the folder, records in its
checkpoint which files each micro-batch took, and never takes a file twice,
also across restarts.  ``max_files_per_trigger`` or ``max_bytes_per_trigger``
bounds the size of one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
READINGS_SCHEMA = "reading_id bigint, batch_id bigint, station string, value double"
BATCH_SUMMARIES_SCHEMA = ("batch_id bigint, station string, min_value decimal(18,1), max_value decimal(18,1), "
                          "total decimal(18,1), n bigint")


def _reader(spark: SparkSession, max_files_per_trigger: int | None, max_bytes_per_trigger: int | None) -> DataStreamReader:
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader


def landing_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over the Parquet files that land in ``path``, oldest first."""
    return _reader(spark, max_files_per_trigger, max_bytes_per_trigger).schema(schema).parquet(path)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    return landing_stream(spark, path, LINES_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)


def readings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    max_bytes_per_trigger: int | None = None) -> DataFrame:
    return landing_stream(spark, path, READINGS_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)


def batch_summaries_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                           max_bytes_per_trigger: int | None = None) -> DataFrame:
    return landing_stream(spark, path, BATCH_SUMMARIES_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of the text files that land anywhere below ``path``: file_path, line_no and line.

    The reader drops a byte-order mark at the start of a file.  ``line_no`` is
    null, as a line's number isn't known while files stream in; the streaming
    jobs take these lines like those of ``line_stream``.
    """
    reader = _reader(spark, max_files_per_trigger, max_bytes_per_trigger)
    return (reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
            .select(F.col("_metadata.file_path").alias("file_path"), F.lit(None).cast("bigint").alias("line_no"),
                    F.col("value").alias("line")))
