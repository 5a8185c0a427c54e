"""Exact percentiles per station that stay current as files land.

What is stored is the number of times each station sent each value.  A
station has few distinct one-decimal values, so the table stays small next
to the lines, merges by adding counts and gives any percentile exactly.
Each run adds the files not counted yet as a new version with its commit
record (``sources.versioned``), so a rerun after a failure counts no file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import measurements as M
from ..sources import tables as T
from ..sources import versioned as V
from . import upserts as U
from . import workspace

COUNTS_SCHEMA = "station string, tenths bigint, n bigint"


def value_counts_of(lines: DataFrame) -> DataFrame:
    """(station, tenths, n): how often each value of a station occurs in the valid lines."""
    return M.measurements(lines).where("tenths is not null").groupBy("station", "tenths").agg(F.count("*").alias("n"))


def percentiles_of(counts: DataFrame, percents: dict[str, int] | None = None) -> DataFrame:
    """(station, n, one column per entry of ``percents``) from value counts; by default p10, median and p90.

    Percentile p of n values lies at position 1 + (n - 1) p / 100 of their
    ascending order, linear between neighbours, in whole numbers to the end.
    """
    percents = percents or {"p10": 10, "median": 50, "p90": 90}
    station = Window.partitionBy("station")
    places = counts.select("station", "tenths", F.sum("n").over(station).alias("n"),
                           F.sum("n").over(station.orderBy("tenths").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))

    def at(percent: int, further: int) -> F.Column:
        # The value at the whole position, or at the one after it.
        return F.min(F.when((F.col("upto") - 1 - further) * 100 > (F.col("n") - 1) * percent - 100, F.col("tenths")))

    found = places.groupBy("station", "n").agg(*(at(p, k).alias(f"{name}_{k}") for name, p in percents.items() for k in (0, 1)))

    def between(name: str, percent: int) -> F.Column:
        part = (F.col("n") - 1) * percent % 100
        low = F.col(f"{name}_0")
        return ((low * (100 - part) + F.coalesce(f"{name}_1", low) * part) / 1000.0).alias(name)

    return found.select("station", "n", *(between(name, p) for name, p in percents.items()))


def count_new_files(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str, max_files: int | None = None) -> DataFrame:
    """Count the values of files not counted yet (at most ``max_files``, earliest first); return all counts."""
    version = V.latest_version(spark, root)
    current = spark.createDataFrame([], COUNTS_SCHEMA) if version is None else V.read_version(spark, root, version, COUNTS_SCHEMA)
    pending = U.pending_files(spark, files, root, max_files=max_files)
    if pending.isEmpty():
        return current
    version = 0 if version is None else version + 1
    added = value_counts_of(lines.join(pending, "file_id", "left_semi"))
    V.write_version(current.union(added).groupBy("station", "tenths").agg(F.sum("n").alias("n")), root, version)
    V.commit(spark, root, version, pending.withColumnRenamed("file_id", "applied_id"))
    return V.read_version(spark, root, version, COUNTS_SCHEMA)


def station_percentiles(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """A scheduled run: count the files that are new, then each station's median and 10th and 90th percentile."""
    root = root or workspace.job_dir(spark, "station_percentiles", base_dir)
    return percentiles_of(count_new_files(spark, T.reading_lines(spark, base_dir), T.line_files(spark, base_dir), root))
