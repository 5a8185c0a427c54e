"""Streaming jobs: the station statistics kept current while data keeps landing.

Every job is one Structured Streaming query with a checkpoint folder.  The
checkpoint holds the file source's log (which files each micro-batch took)
and the state of the stateful operators, so a stopped job restarts where it
left off: no file is lost or counted twice, and a duplicate that arrives in
a later micro-batch is still recognised.

Per-station state is the mergeable summary (least and greatest tenths, sum
of tenths, count): four numbers per station, updated by Spark's streaming
aggregation, which pre-aggregates each micro-batch per task before its
shuffle.  The state has no event time and never expires; it grows with the
number of stations, not with the data.  Deduplication state (readings ids,
batch/station pairs) grows with the number of distinct ids; for large feeds
use the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).

Results are published from ``foreachBatch``: after every micro-batch the
complete current result is written as a new version keyed by the batch id
and then marked published (``sources.sinks.publish``).  A replayed batch
rewrites the same version with the same content, so output is exactly once
and readers never see a partial result.  A running job keeps its ten newest
versions and deletes older ones of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import numbers as N
from ..operators import measurements as M
from ..operators import summary as S
from ..plans import readings as PR
from ..plans import sensors as PN
from ..plans import summaries as PS
from ..sources import sinks

TRIGGERS = ("availableNow", "once")


def _start(df: DataFrame, mode: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
           trigger: str | dict = "availableNow", name: str | None = None) -> StreamingQuery:
    """Start ``df`` with ``foreachBatch(on_batch)``.

    ``trigger`` is ``"availableNow"`` (drain what has landed, then stop),
    ``"once"``, or a dict passed to ``DataStreamWriter.trigger`` such as
    ``{"processingTime": "1 minute"}`` for a job that keeps running.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if name:
        writer = writer.queryName(name)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    else:
        writer = writer.trigger(**trigger)
    return writer.start()


# ---------------------------------------------------------------- landed lines

def station_state(lines: DataFrame) -> DataFrame:
    """Streaming tenths summary per station of the valid lines of a line stream."""
    return S.summarize_tenths(M.measurements(lines))


def run_station_stats(lines: DataFrame, out_dir: str, checkpoint: str,
                      trigger: str | dict = "availableNow") -> StreamingQuery:
    """Publish min, mean and max per station below ``out_dir`` after every micro-batch."""
    versions = sinks.Publisher(out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.publish(S.stats_from_tenths(batch), batch_id)
    return _start(station_state(lines), "complete", checkpoint, publish, trigger)


def run_report_refresh(lines: DataFrame, out_dir: str, checkpoint: str,
                       trigger: str | dict = "availableNow") -> StreamingQuery:
    """Rewrite the whole ``station;min;mean;max`` report as text after every micro-batch."""
    versions = sinks.Publisher(out_dir, "text")

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.publish(S.report_from_tenths(batch), batch_id)
    return _start(station_state(lines), "complete", checkpoint, publish, trigger)


def run_ingest_tenths(lines: DataFrame, out_dir: str, checkpoint: str,
                      trigger: str | dict = "availableNow") -> StreamingQuery:
    """Append the typed rows of arriving lines to a table and the rejected ones to a quarantine.

    Each micro-batch writes ``measurements/batch_id=<id>`` and
    ``quarantine/batch_id=<id>``, then a marker in ``committed``; readers
    take only committed batches (``read_committed``).  A replayed batch
    overwrites its own folders, so every line lands exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = M.parse_lines(batch, "tenths", keep_text=True).persist()
        valid = parsed.where(F.col("reason").isNull())
        valid.select("file_id", "line_no", "station", N.tenths_to_decimal("tenths", 18).alias("value")) \
            .write.mode("overwrite").parquet(f"{out_dir}/measurements/batch_id={batch_id}")
        parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "line") \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        parsed.unpersist()
        sinks.publish(batch.sparkSession.range(1).selectExpr("true AS ok"), f"{out_dir}/committed", batch_id)
    return _start(lines, "append", checkpoint, write, trigger)


def read_committed(spark, out_dir: str, table: str = "measurements") -> DataFrame:
    """Rows of ``table`` ("measurements", "quarantine" or "alerts") from committed micro-batches only."""
    schemas = {"measurements": "file_id bigint, line_no bigint, station string, value decimal(18,1)",
               "quarantine": "file_id bigint, line_no bigint, reason string, line string",
               "alerts": "file_id bigint, line_no bigint, station string, kind string, value double, previous double"}
    markers = spark.read.schema("ok boolean, version bigint").parquet(f"{out_dir}/committed/published")
    committed = markers.select(F.col("version").alias("batch_id"))
    rows = spark.read.schema(schemas[table] + ", batch_id bigint").parquet(f"{out_dir}/{table}")
    return rows.join(committed, "batch_id", "left_semi").drop("batch_id")


def run_text_stats(lines: DataFrame, out_dir: str, checkpoint: str,
                   trigger: str | dict = "availableNow") -> StreamingQuery:
    """Keep station statistics of landed text files current, with extremes that include 0 and counts.

    Values are whole plain numbers (the strict parser).  Each micro-batch is
    read once: its rejected lines go to ``quarantine/batch_id=<id>``, and its
    summary is merged with the one published before into a new version below
    ``summary``, from which the statistics below ``stats`` are published.  A
    replayed batch starts from the same earlier version, so no file counts
    twice.
    """
    summaries, stats = sinks.Publisher(f"{out_dir}/summary"), sinks.Publisher(f"{out_dir}/stats")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = M.parse_lines(batch, "strict", keep_text=True)
        # A number too large for a double, such as 1e999, reads as infinite.
        reason = F.coalesce("reason", F.when(F.abs("value") == float("inf"), M.BAD_VALUE))
        parsed = parsed.withColumn("reason", reason).persist()
        parsed.where(F.col("reason").isNotNull()).select("file_path", "reason", "line") \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        summary = S.summarize_values(parsed.where(F.col("reason").isNull()))
        if batch_id > 0:
            summary = S.merge_values(summary.union(sinks.read_published(spark, f"{out_dir}/summary", version=batch_id - 1)))
        summaries.publish(summary, batch_id)
        parsed.unpersist()
        current = sinks.read_published(spark, f"{out_dir}/summary", version=batch_id)
        stats.publish(S.stats_from_values(current, zero_seeded=True, keep=["n"]), batch_id)
    return _start(lines, "append", checkpoint, publish, trigger)


def run_file_audit(lines: DataFrame, files: DataFrame, out_dir: str, checkpoint: str,
                   trigger: str | dict = "availableNow") -> StreamingQuery:
    """Publish (file_id, n_valid, n_rejected) for every row of ``files`` after each micro-batch.

    Files without lines so far have zeros.
    """
    valid = F.col("reason").isNull()
    counts = M.parse_lines(lines).groupBy("file_id").agg(F.count_if(valid).alias("n_valid"), F.count_if(~valid).alias("n_rejected"))
    versions = sinks.Publisher(out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        audit = files.select("file_id").join(batch, "file_id", "left").na.fill(0, ["n_valid", "n_rejected"])
        versions.publish(audit, batch_id)
    return _start(counts, "complete", checkpoint, publish, trigger)


def run_record_alerts(lines: DataFrame, files: DataFrame, out_dir: str, checkpoint: str,
                      trigger: str | dict = "availableNow") -> StreamingQuery:
    """Append an alert for every record high or low of a station; read them with ``read_committed(..., "alerts")``.

    Files have to land in order of ``arrived_at`` and ``file_id`` of ``files``;
    within a micro-batch they are put in that order.  The records so far are a
    published version per micro-batch.  A replayed batch starts from the same
    earlier version and rewrites its own alerts, so each appears once.
    """
    versions = sinks.Publisher(f"{out_dir}/records")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        measured = M.measurements(batch).where("tenths is not null").persist()
        records = sinks.read_published(spark, f"{out_dir}/records", version=batch_id - 1) if batch_id > 0 else None
        alerts = PN.record_alerts_of(measured, files, records)
        alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")
        current = measured.select("station", F.col("tenths").alias("high"), F.col("tenths").alias("low"))
        if records is not None:
            current = current.unionByName(records)
        versions.publish(current.groupBy("station").agg(F.max("high").alias("high"), F.min("low").alias("low")), batch_id)
        measured.unpersist()
        sinks.publish(spark.range(1).selectExpr("true AS ok"), f"{out_dir}/committed", batch_id)
    return _start(lines, "append", checkpoint, write, trigger)


# ---------------------------------------------------------------- typed readings

def readings_state(readings: DataFrame) -> DataFrame:
    """Streaming per-station summary of distinct readings (each reading_id once)."""
    distinct = readings.select("reading_id", "station", "value").dropDuplicates(["reading_id"])
    measured = PR.with_tenths(distinct)
    return measured.groupBy("station").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.sum("tenths").alias("sum_t"), F.count("value").alias("n"))


def run_readings_summary(readings: DataFrame, out_dir: str, checkpoint: str,
                         trigger: str | dict = "availableNow") -> StreamingQuery:
    """Publish (station, min_value, max_value, total, n) of the readings after every micro-batch."""
    versions = sinks.Publisher(out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        summary = batch.select("station", "min_value", "max_value",
                               F.when(F.col("n") > 0, N.tenths_to_decimal("sum_t", 28)).alias("total"), "n")
        versions.publish(summary, batch_id)
    return _start(readings_state(readings), "complete", checkpoint, publish, trigger)


# ---------------------------------------------------------------- stored batch summaries

def merged_summaries_state(summaries: DataFrame) -> DataFrame:
    """Streaming merge of distinct (batch_id, station) summary rows per station."""
    distinct = summaries.select(*PS.STORED).dropDuplicates(["batch_id", "station"])
    return S.merge_tenths(S.tenths_from_stored(distinct))


def run_merge_summaries(summaries: DataFrame, out_dir: str, checkpoint: str,
                        trigger: str | dict = "availableNow") -> StreamingQuery:
    """Publish the merged stored-layout summary per station after every micro-batch."""
    versions = sinks.Publisher(out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.publish(S.stored_from_tenths(batch), batch_id)
    return _start(merged_summaries_state(summaries), "complete", checkpoint, publish, trigger)
