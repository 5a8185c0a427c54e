"""Station statistics on coarser or corrected keys: by gateway and month, and with look-alike names merged.

Both jobs first reduce the lines to mergeable summaries; everything after
that works on one row per station and file, or per spelling.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..operators import summary as S
from ..sources import sinks
from ..sources import tables as T
from . import lines as PL
from . import workspace

#: The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def gateway_months_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Station statistics per gateway and month, per month and overall, with counts.

    ``level`` tells the three apart ('gateway', 'month', 'all').  A line
    belongs to the month its file arrived in and to its file's source;
    unknown sources form one gateway.
    """
    known = files.select("file_id", F.date_format("arrived_at", "yyyy-MM").alias("month"), "source")
    summary = PL.tenths_summary_of(lines, ["file_id", "station"]).join(known, "file_id")
    gateways = S.merge_tenths(summary, ["month", "source", "station"])
    month, source, station = F.col("month"), F.col("source"), F.col("station")
    levels = gateways.groupingSets([[month, source, station], [month, station], [station]], month, source, station).agg(
        F.grouping_id().alias("left_out"), F.min("min_t").alias("min_t"), F.max("max_t").alias("max_t"),
        F.sum("sum_t").cast(S.TOTAL).alias("sum_t"), F.sum("n").alias("n"))
    # A bit of left_out is set for each key that a level leaves out: month 4, source 2, station 1.
    level = F.when(F.col("left_out") == 0, "gateway").when(F.col("left_out") == 2, "month").otherwise("all")
    return S.stats_from_tenths(levels.withColumn("level", level), ["level", "month", "source", "station"], keep=["n"])


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Equal for names that match under Unicode canonical caseless matching, apart from white space at the ends."""
    def key(name: str) -> str:
        return unicodedata.normalize("NFD", unicodedata.normalize("NFD", name.strip(WHITE_SPACE)).casefold())
    return names.map(key)


def spellings_of(lines: DataFrame) -> DataFrame:
    """Summary of each spelling of a station on valid lines, with the spelling that stands for all (``station``).

    That is the one with the most valid lines; of equals, the first by its
    bytes.  Python runs once per distinct spelling, not per line.
    """
    summary = PL.tenths_summary_of(lines).withColumnRenamed("station", "spelling")
    alike = Window.partitionBy("key").orderBy(F.desc("n"), "spelling")
    return (summary.withColumn("key", name_key("spelling"))
            .withColumn("station", F.first("spelling").over(alike)).drop("key"))


def gateway_month_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station statistics by uploading gateway and month, with totals per month and overall."""
    return gateway_months_of(T.reading_lines(spark, base_dir), T.line_files(spark, base_dir))


def unify_station_names(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Station statistics with look-alike names merged; the spellings and their stations are written to ``names``."""
    out_dir = out_dir or workspace.job_dir(spark, "unify_station_names", base_dir)
    sinks.write_table(spellings_of(T.reading_lines(spark, base_dir)), f"{out_dir}/names")
    merged = S.merge_tenths(spark.read.parquet(f"{out_dir}/names"), extra=[F.count("*").alias("n_spellings")])
    stats = S.stats_from_tenths(merged, keep=["n_spellings", "n"])
    return stats.select("station", "n_spellings", "min_value", "mean_value", "max_value", "n")
