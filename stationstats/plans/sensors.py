"""Health of the stations' sensors, from the lines of landed files in order of arrival.

* ``station_silences``: stretches of files in which a station sent nothing;
* ``sensor_shifts``: the file from which a station's level most clearly shifted;
* ``record_alerts_of``: every value that broke its station's record.

Lines are summarised per station and file before anything is put in order, so
the windows along a station's time see one small row per file, however many
lines a station sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import ordering as O
from ..sources import tables as T
from . import lines as PL

#: Lines of one file and station that are compared in one window.
BLOCK = 1_000_000


def station_silences_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """(station, last_file_id, next_file_id, n_files, hours) for each gap in a station's files.

    Only files with a valid line count, by ``arrived_at`` and ``file_id``.  A
    gap that is still open has no next file and lasts until the last arrival.
    """
    sent = PL.tenths_summary_of(lines, ["file_id", "station"]).select("file_id", "station")
    arrived = sent.select("file_id").distinct().join(files.select("file_id", "arrived_at"), "file_id")
    numbered = O.number_in_order(arrived.withColumn("place", F.struct("arrived_at", "file_id")), "place", "number")
    last = numbered.agg(F.max("number"), F.max("arrived_at")).first()
    in_time = Window.partitionBy("station").orderBy("number")
    following = {f"next_{c}": F.lead(c).over(in_time) for c in ("file_id", "number", "arrived_at")}
    gaps = sent.join(numbered, "file_id").withColumns(following)
    n_files = F.coalesce("next_number", F.lit(last[0]) + 1) - F.col("number") - 1
    # Via an interval, so that the session's time zone has no say in the length.
    seconds = (F.coalesce("next_arrived_at", F.lit(last[1]).cast(files.schema["arrived_at"].dataType)) - F.col("arrived_at")).cast("interval second")
    return gaps.where(n_files > 0).select("station", F.col("file_id").alias("last_file_id"), "next_file_id", n_files.cast("bigint").alias("n_files"),
                                          (seconds.cast("decimal(18,6)").cast("double") / 3600).alias("hours"))


def sensor_shifts_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """(station, n_files, shift_file_id, shift, statistic) by the standard normal homogeneity test.

    A station's series is its mean value in each file.  For a cut after the
    first k of m files the statistic is k a^2 + (m - k) b^2, with a and b the
    means of the standardised series before and after it.  As that series
    sums to 0, it equals p^2 m / (k (m - k)) for the sum p of its first k
    values: one running sum serves every cut.  Stations with a constant
    series are left out; of statistics equal to nine digits the first counts.
    """
    means = PL.tenths_summary_of(lines, ["file_id", "station"]).select("file_id", "station", (F.col("sum_t").cast("double") / (F.col("n") * 10)).alias("x"))
    series = means.join(files.select("file_id", "arrived_at"), "file_id")
    station = Window.partitionBy("station")
    in_time = station.orderBy("arrived_at", "file_id")
    series = series.withColumns({"m": F.count("x").over(station), "centre": F.avg("x").over(station), "spread": F.stddev_samp("x").over(station),
                                 "constant": F.min("x").over(station) == F.max("x").over(station)}).where(~F.col("constant"))
    cuts = series.withColumns({"k": F.row_number().over(in_time), "shift_file_id": F.lead("file_id").over(in_time),
                               "p": F.sum(F.col("x") - F.col("centre")).over(in_time.rowsBetween(Window.unboundedPreceding, 0))}).where("k < m")
    weight = F.col("m") / (F.col("k") * (F.col("m") - F.col("k")))
    cuts = cuts.select("station", "m", "k", "shift_file_id", (-F.col("p") * weight).alias("shift"), (F.pow(F.col("p") / F.col("spread"), 2) * weight).alias("statistic"))
    cuts = cuts.withColumn("largest", F.max("statistic").over(station)).where(F.col("statistic") >= F.col("largest") * (1 - 5e-10))
    best = cuts.groupBy("station").agg(F.min_by(F.struct("m", "shift_file_id", "shift", "largest"), "k").alias("cut"))
    return best.select("station", F.col("cut.m").alias("n_files"), "cut.shift_file_id", "cut.shift", F.col("cut.largest").alias("statistic"))


def record_alerts_of(measured: DataFrame, files: DataFrame, records: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """(file_id, line_no, station, kind, value, previous) for each value above or below all earlier ones of its station.

    ``measured`` holds parsed lines (file_id, line_no, station, tenths) and
    ``records`` the extremes (station, high, low) before them.  A station's
    first value breaks no record.  Extremes of blocks of lines are compared
    first; only lines of blocks that break a record are then looked at in
    order, each block by itself, so a station with very many lines is spread
    over tasks.
    """
    keys = ["station", "file_id", "block"]
    measured = measured.where("tenths is not null").select("station", "file_id", "line_no", "tenths", F.floor(F.col("line_no") / block).alias("block"))
    blocks = measured.groupBy(*keys).agg(F.max("tenths").alias("high"), F.min("tenths").alias("low")).join(files.select("file_id", "arrived_at"), "file_id")
    if records is not None:
        blocks = blocks.unionByName(records.select("station", "high", "low"), allowMissingColumns=True)

    def extremes(high: str, low: str, window) -> tuple[Column, Column]:
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.max(high).over(window), F.min(low).over(window)

    # Earlier records have no file and come first.
    high, low = extremes("high", "low", Window.partitionBy("station").orderBy("arrived_at", "file_id", "block"))
    blocks = blocks.withColumns({"high_before": high, "low_before": low}).where("file_id is not null")
    broken = blocks.where("high_before is null or high > high_before or low < low_before").select(*keys, "high_before", "low_before")
    high, low = extremes("tenths", "tenths", Window.partitionBy(*keys).orderBy("line_no"))
    rows = measured.join(broken, keys).withColumns({"high": F.greatest("high_before", high), "low": F.least("low_before", low)})
    is_high = F.col("tenths") > F.col("high")
    return rows.where(is_high | (F.col("tenths") < F.col("low"))).select(
        "file_id", "line_no", "station", F.when(is_high, "high").otherwise("low").alias("kind"), (F.col("tenths") / 10.0).alias("value"),
        (F.when(is_high, F.col("high")).otherwise(F.col("low")) / 10.0).alias("previous"))


def station_silences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches in which a station sent nothing while others did."""
    return station_silences_of(T.reading_lines(spark, base_dir), T.line_files(spark, base_dir))


def sensor_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clearest shift in each station's level, as after a move or recalibration."""
    return sensor_shifts_of(T.reading_lines(spark, base_dir), T.line_files(spark, base_dir))
