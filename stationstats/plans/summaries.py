"""Jobs over stored per-batch summaries (``batch_summaries``).

A stored summary row (batch_id, station, min_value, max_value, total, n)
may be re-delivered as an exact copy; each (batch_id, station) counts once.
Rows with n = 0 carry null extremes and totals and add nothing but their
station.  Merging takes outer extremes and sums totals and counts, so the
result does not depend on row order or on how batches are grouped; means
are derived from the merged totals, never averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numbers as N
from ..operators import measurements as M
from ..operators import summary as S
from ..sources import tables as T
from . import readings as PR

STORED = ["batch_id", "station", "min_value", "max_value", "total", "n"]


def distinct_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.select(*STORED).dropDuplicates(["batch_id", "station"])


def merged_tenths_of(summaries: DataFrame) -> DataFrame:
    """Tenths summary per station of the distinct stored rows."""
    return S.merge_tenths(S.tenths_from_stored(distinct_summaries(summaries)))


def merge_summaries_of(summaries: DataFrame) -> DataFrame:
    return S.stored_from_tenths(merged_tenths_of(summaries))


def merged_station_stats_of(summaries: DataFrame) -> DataFrame:
    return S.stats_from_tenths(merged_tenths_of(summaries))


def mean_half_even_of(summaries: DataFrame) -> DataFrame:
    """Rounded one-decimal mean of each distinct stored row (null when n = 0)."""
    rows = distinct_summaries(summaries)
    mean = N.half_even_tenths(F.col("total") * 10, "n")
    return rows.select("batch_id", "station", N.tenths_to_double(mean).alias("mean_value"))


def combined_tenths_of(lines: DataFrame, readings: DataFrame, summaries: DataFrame) -> DataFrame:
    """One tenths summary over landed lines, distinct readings and distinct stored summaries.

    The three inputs are brought to the summary layout row by row and merged
    by a single aggregation, whose partial step runs before its one shuffle.
    """
    line_rows = M.measurements(lines).select(
        "station", F.col("tenths").alias("min_t"), F.col("tenths").alias("max_t"),
        F.col("tenths").cast(S.TOTAL).alias("sum_t"), F.when(F.col("tenths").isNotNull(), 1).otherwise(0).cast("bigint").alias("n"))
    reading_rows = PR.with_tenths(PR.distinct_readings(readings)).select(
        "station", F.col("tenths").alias("min_t"), F.col("tenths").alias("max_t"),
        F.col("tenths").cast(S.TOTAL).alias("sum_t"), F.when(F.col("tenths").isNotNull(), 1).otherwise(0).cast("bigint").alias("n"))
    summary_rows = S.tenths_from_stored(distinct_summaries(summaries))
    return S.merge_tenths(line_rows.unionByName(reading_rows).unionByName(summary_rows))


def merge_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary per station from the stored batch summaries, without rescanning batches."""
    return merge_summaries_of(T.batch_summaries(spark, base_dir))


def merged_station_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, mean and max per station from the stored batch summaries."""
    return merged_station_stats_of(T.batch_summaries(spark, base_dir))


def mean_half_even(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rounded mean of each stored summary row."""
    return mean_half_even_of(T.batch_summaries(spark, base_dir))


def combined_station_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, mean and max per station over lines, readings and stored summaries together."""
    merged = combined_tenths_of(T.reading_lines(spark, base_dir), T.readings(spark, base_dir),
                                T.batch_summaries(spark, base_dir))
    return S.stats_from_tenths(merged)
