"""Stored per-station summaries kept up to date by upsert.

Two jobs maintain a summary table (station, min_value, max_value, total, n)
that is never rebuilt from scratch:

``apply_batch_summaries``  folds stored per-batch summaries into it, one
    batch after the other in batch_id order, and keeps what each has changed.
``ingest_new_files``       a scheduled job: each run takes the landed files
    not yet ingested, appends their typed rows to the measurement table and
    folds their per-station summary into the stored one.

An upsert is a merge of the current table with the new rows, grouped by
station: outer extremes, added totals and counts.  Because that merge is
associative and commutative, the table after any sequence of upserts equals
one merge of everything applied, however the input was split.

Each upsert writes a new version and then its commit record, which names
the batches or files it applied (see ``sources.versioned``).  A run first
reads the log and skips whatever is recorded, so a rerun after a failure or
a repeated batch changes nothing, and a run that died before its commit is
redone in full.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import summary as S
from ..sources import sinks
from ..sources import tables as T
from ..sources import versioned as V
from . import ingest as PI
from . import lines as PL
from . import summaries as PS
from . import workspace

SUMMARY_SCHEMA = ("station string, min_value decimal(18,1), max_value decimal(18,1), "
                  "total decimal(28,1), n bigint")
SUMMARY_COLUMNS = ["station", "min_value", "max_value", "total", "n"]
MEASUREMENT_SCHEMA = "file_id bigint, line_no bigint, station string, value decimal(18,1)"


def upsert(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    """The summary table after folding ``delta`` (stored layout, any number of rows per station) into it."""
    rows = delta.select(*SUMMARY_COLUMNS)
    if current is not None:
        rows = current.select(*SUMMARY_COLUMNS).unionByName(rows)
    return PL.merge_stored_of(rows)


def current_summary(spark: SparkSession, root: str) -> DataFrame | None:
    """The summary as of the last committed upsert, or None before the first."""
    version = V.latest_version(spark, root)
    return None if version is None else V.read_version(spark, root, version, SUMMARY_SCHEMA)


def _applied(spark: SparkSession, root: str) -> DataFrame | None:
    log = V.read_log(spark, root)
    return None if log is None else log.select(F.col("applied_id")).where(F.col("applied_id").isNotNull())


# ---------------------------------------------------------------- batch summaries

def after_each_batch(current: DataFrame | None, batches: DataFrame) -> DataFrame:
    """The summary row that each batch leaves for each of its stations, applied in batch_id order.

    Rows of ``current`` come first, with a null batch_id.  ``latest`` marks
    the last row of each station, which are the table after all batches.
    """
    rows = S.tenths_from_stored(batches, ["batch_id", "station"])
    if current is not None:
        rows = S.tenths_from_stored(current.withColumn("batch_id", F.lit(None).cast("bigint")), ["batch_id", "station"]).unionByName(rows)
    in_order = Window.partitionBy("station").orderBy(F.asc_nulls_first("batch_id"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.select(
        "batch_id", "station", F.min("min_t").over(so_far).alias("min_t"), F.max("max_t").over(so_far).alias("max_t"),
        F.sum("sum_t").over(so_far).cast(S.TOTAL).alias("sum_t"), F.sum("n").over(so_far).alias("n"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("latest"))
    return S.stored_from_tenths(running, ["batch_id", "station", "latest"])


def apply_batch_summaries(spark: SparkSession, summaries: DataFrame, root: str, commits: int = 4) -> DataFrame:
    """Upsert every batch of ``summaries`` not yet applied, in batch_id order; return the table.

    Copies of a (batch_id, station) row count once.  The pending batches are
    staged once and applied in up to ``commits`` steps of about equal size,
    so the number of jobs doesn't grow with the number of batches and a run
    that stops loses one step at most.  Each step stores the row that every
    batch leaves for every station it has (``changes/version=<k>``, see
    ``after_each_batch``), then the table after its last batch, and then
    records its batches as applied.
    """
    distinct = PS.distinct_summaries(summaries)
    applied = _applied(spark, root)
    pending = distinct.where("batch_id is not null")
    if applied is not None:
        pending = pending.join(applied.withColumnRenamed("applied_id", "batch_id"), "batch_id", "left_anti")
    staged_path = f"{root}/staged/{uuid.uuid4().hex[:12]}"
    sinks.write_table(pending.repartitionByRange("batch_id"), staged_path)
    staged = spark.read.schema(pending.schema).parquet(staged_path)
    shares = [k / commits for k in range(1, commits)]
    cuts, last = staged.agg(F.percentile_approx("batch_id", shares) if shares else F.array(), F.max("batch_id")).first()
    current = current_summary(spark, root)
    if last is None:
        return current if current is not None else upsert(None, distinct.limit(0))
    version = V.latest_version(spark, root)
    version = -1 if version is None else version
    ends = [*sorted({cut for cut in cuts if cut < last}), last]
    for after, end in zip([None, *ends], ends):
        step = staged.where(F.col("batch_id") <= end)
        if after is not None:
            step = step.where(F.col("batch_id") > after)
        version += 1
        changes_path = f"{root}/changes/version={version}"
        changes = after_each_batch(current, step)
        sinks.write_table(changes, changes_path)
        table = spark.read.schema(changes.schema).parquet(changes_path).where("latest")
        V.write_version(table.select(*SUMMARY_COLUMNS), root, version)
        V.commit(spark, root, version, step.select(F.col("batch_id").alias("applied_id")).distinct())
        current = V.read_version(spark, root, version, SUMMARY_SCHEMA)
    return current


def summary_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Fold the stored batch summaries into a running summary table, batch by batch."""
    root = root or workspace.job_dir(spark, "summary_upsert", base_dir)
    return apply_batch_summaries(spark, T.batch_summaries(spark, base_dir), root)


# ---------------------------------------------------------------- landed files

def read_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every committed ingestion run."""
    log = V.read_log(spark, root)
    if log is None:
        return spark.createDataFrame([], MEASUREMENT_SCHEMA)
    committed = log.select("version").distinct()
    rows = spark.read.schema(MEASUREMENT_SCHEMA + ", version int").parquet(f"{root}/measurements")
    return rows.join(committed, "version", "left_semi").drop("version")


def pending_files(spark: SparkSession, files: DataFrame, root: str, arrived_by=None, max_files: int | None = None) -> DataFrame:
    """The file_ids of ``files`` that no committed version of ``root`` has applied, fixed for the run."""
    workspace.shared_root(spark)
    manifest = files.select("file_id", "arrived_at")
    if arrived_by is not None:
        manifest = manifest.where(F.col("arrived_at") <= F.lit(arrived_by))
    applied = _applied(spark, root)
    if applied is not None:
        manifest = manifest.join(applied.withColumnRenamed("applied_id", "file_id"), "file_id", "left_anti")
    if max_files is not None:
        manifest = manifest.orderBy("arrived_at", "file_id").limit(max_files)
    return manifest.select("file_id").checkpoint(eager=True)


def ingest_new_files(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str,
                     arrived_by=None, max_files: int | None = None) -> DataFrame:
    """One scheduled run: ingest the files not yet ingested; return the stored summary.

    ``files`` is the manifest (file_id, arrived_at).  ``arrived_by`` limits
    the run to files that had landed by then; ``max_files`` takes at most that
    many pending files, earliest arrivals first (late files included).  The
    run appends the typed rows of its files, upserts their per-station
    summary and then commits the list of files.  Empty files are recorded
    like the others and change nothing.
    """
    pending = pending_files(spark, files, root, arrived_by, max_files)
    current = current_summary(spark, root)
    if pending.isEmpty():
        return current if current is not None else spark.createDataFrame([], SUMMARY_SCHEMA)
    version = V.latest_version(spark, root)
    version = 0 if version is None else version + 1
    new_lines = lines.join(pending, "file_id", "left_semi")
    measurements_path = f"{root}/measurements/version={version}"
    PI.typed_of(new_lines).write.mode("overwrite").parquet(measurements_path)
    typed = spark.read.schema(MEASUREMENT_SCHEMA).parquet(measurements_path)
    # Each typed row is a one-value summary; the upsert's aggregation pre-merges them per task.
    delta = typed.select(
        "station", F.col("value").alias("min_value"), F.col("value").alias("max_value"),
        F.col("value").cast("decimal(28,1)").alias("total"), F.lit(1).cast("bigint").alias("n"))
    V.write_version(upsert(current, delta), root, version)
    V.commit(spark, root, version, pending.withColumnRenamed("file_id", "applied_id"))
    return V.read_version(spark, root, version, SUMMARY_SCHEMA)


def incremental_file_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """A scheduled run over the landed files: ingest what is new, upsert the stored summary."""
    root = root or workspace.job_dir(spark, "incremental_file_ingest", base_dir)
    return ingest_new_files(spark, T.reading_lines(spark, base_dir), T.line_files(spark, base_dir), root)
