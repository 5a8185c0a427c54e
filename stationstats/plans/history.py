"""Every version of the station report as files landed, and the readings that would spoil it.

Version k of the report covers the first k files by arrival.  The history
keeps one row per station and unbroken run of versions with the same report
line, so an old report is one filter away and a changed line leads to the
file that changed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import measurements as M
from ..operators import ordering as O
from ..operators import summary as S
from ..sources import sinks
from ..sources import tables as T
from . import lines as PL
from . import workspace

#: Versions summarised in one window; a station in every file costs one row per block in the next.
BLOCK = 1000


def report_history_of(lines: DataFrame, files: DataFrame, block: int = BLOCK) -> DataFrame:
    """(station, from_version, to_version, report) for the lines of ``files``; the newest run has no end.

    Each file is summarised once.  Running summaries are built in blocks of
    versions, each on top of the summary of all earlier blocks, so no task
    holds all files of a common station.
    """
    arrived = files.select("file_id", F.struct("arrived_at", "file_id").alias("place"))
    versions = O.number_in_order(arrived, "place", "version").select("file_id", "version", F.floor((F.col("version") - 1) / block).alias("block"))
    slices = PL.tenths_summary_of(lines, ["file_id", "station"]).join(versions, "file_id")

    def merged(window) -> dict[str, Column]:
        return {"min_t": F.min("min_t").over(window), "max_t": F.max("max_t").over(window),
                "sum_t": F.sum("sum_t").over(window).cast(S.TOTAL), "n": F.sum("n").over(window)}

    earlier = Window.partitionBy("station").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = S.merge_tenths(slices, ["station", "block"]).withColumns(merged(earlier)).where("n is not null")
    # The summary of earlier blocks goes first in its block, as version null.
    columns = ["station", "block", "version", *S.TENTHS_STATE]
    rows = slices.select(columns).union(before.withColumn("version", F.lit(None).cast("bigint")).select(columns))
    in_block = Window.partitionBy("station", "block").orderBy(F.asc_nulls_first("version"))
    running = rows.withColumns(merged(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    reports = S.report_from_tenths(running, keep=["station", "block", "version"])

    def changed(window) -> Column:
        return ~F.col("report").eqNullSafe(F.lag("report").over(window))

    reports = reports.withColumn("changed", changed(in_block)).where("changed and version is not null")
    by_version = Window.partitionBy("station").orderBy("version")
    runs = reports.withColumn("changed", changed(by_version)).where("changed")
    return runs.select("station", F.col("version").alias("from_version"), (F.lead("version").over(by_version) - 1).alias("to_version"), "report")


def report_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of the station report as a table and return it."""
    out_dir = out_dir or workspace.job_dir(spark, "report_history", base_dir)
    sinks.write_table(report_history_of(T.reading_lines(spark, base_dir), T.line_files(spark, base_dir)), f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history")


def report_as_of(history: DataFrame, version: int) -> DataFrame:
    """The report lines of one version."""
    return history.where((F.col("from_version") <= version) & (F.coalesce("to_version", F.lit(version)) >= version)).select("report")


def suspect_readings_of(lines: DataFrame) -> DataFrame:
    """Valid lines whose value lies more than three quartile ranges outside its station's middle half.

    Quartiles are exact, interpolated between neighbours; they are computed
    from counts per distinct value, of which a station has few.  All bounds
    are quarters of a tenth, which doubles hold exactly.
    """
    parsed = M.measurements(lines).where(F.col("tenths").isNotNull())
    quartiles = parsed.groupBy("station").agg(F.percentile("tenths", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    reach = 3 * (F.col("q")[1] - F.col("q")[0])
    fences = quartiles.select("station", (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high"))
    found = parsed.join(fences, "station").where("tenths < low or tenths > high")
    return found.select("file_id", "line_no", "station", (F.col("tenths") / 10.0).alias("value"),
                        (F.col("low") / 10.0).alias("low_fence"), (F.col("high") / 10.0).alias("high_fence"))


def suspect_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed readings far outside their station's usual range, such as lost signs or digits."""
    return suspect_readings_of(T.reading_lines(spark, base_dir))
