"""Jobs over the typed readings feed (``readings``).

A reading may be delivered more than once, always as an exact copy with the
same ``reading_id``; each reading counts once.  ``distinct`` over the
needed columns is a hash aggregation with a partial step, so copies collapse on the map
side before the shuffle, and nothing is sorted.  The per-station aggregation
that follows again pre-aggregates before its (small) shuffle, so a hot
station never lands whole in one task.

Values are degrees in multiples of 0.1; they are summed as exact tenths.
Null values are skipped: a station whose values are all null has n = 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numbers as N
from ..operators import summary as S
from ..sources import sinks
from ..sources import tables as T
from . import workspace


def distinct_readings(readings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per reading_id with ``keys`` (default: station) and value, in which copies agree."""
    return readings.select("reading_id", *(keys or ["station"]), "value").distinct()


def with_tenths(readings: DataFrame) -> DataFrame:
    return readings.withColumn("tenths", F.rint(F.col("value") * 10).cast("bigint"))


def readings_tenths_summary_of(readings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Tenths summary per ``keys`` (default: station) of the distinct readings."""
    keys = keys or ["station"]
    return S.summarize_tenths(with_tenths(distinct_readings(readings, keys)), keys)


def key_summary_readings_of(readings: DataFrame) -> DataFrame:
    """min/max as DOUBLE, exact DECIMAL(28,1) total and count per station."""
    measured = with_tenths(distinct_readings(readings))
    summary = measured.groupBy("station").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.sum("tenths").alias("sum_t"), F.count("value").alias("n"))
    return summary.select("station", "min_value", "max_value",
                          F.when(F.col("n") > 0, N.tenths_to_decimal("sum_t", 28)).alias("total"), "n")


def station_stats_readings_of(readings: DataFrame) -> DataFrame:
    return S.stats_from_tenths(readings_tenths_summary_of(readings))


def per_batch_summary_of(readings: DataFrame) -> DataFrame:
    keys = ["batch_id", "station"]
    return S.stored_from_tenths(readings_tenths_summary_of(readings, keys), keys)


def key_summary_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mergeable per-station summary of the readings feed, each reading once."""
    return key_summary_readings_of(T.readings(spark, base_dir))


def station_stats_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, mean and max per station over the readings feed."""
    return station_stats_readings_of(T.readings(spark, base_dir))


def per_batch_summary_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-batch, per-station summaries in the stored layout, written as a table and read back."""
    out_dir = out_dir or workspace.job_dir(spark, "per_batch_summary_readings", base_dir)
    sinks.write_table(per_batch_summary_of(T.readings(spark, base_dir)), f"{out_dir}/batch_summaries")
    return spark.read.parquet(f"{out_dir}/batch_summaries")
