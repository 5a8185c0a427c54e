"""Upserted summary tables equal a merge of everything, whatever the runs, reruns and failures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from conftest import normalized
from stationstats.plans import lines as PL
from stationstats.plans import summaries as PS
from stationstats.plans import upserts as U
from stationstats.sources import tables as T
from stationstats.sources import versioned as V


def test_batch_upsert_equals_merge_and_reapplying_changes_nothing(spark, small_dir, scratch):
    stored = T.batch_summaries(spark, small_dir)
    want = normalized(PS.merge_summaries_of(stored).collect())
    ids = sorted(r[0] for r in stored.select("batch_id").distinct().collect())
    first_half = stored.where(F.col("batch_id").isin(ids[:len(ids) // 2]))
    U.apply_batch_summaries(spark, first_half, scratch)
    versions_after_half = V.latest_version(spark, scratch)
    table = U.apply_batch_summaries(spark, stored, scratch)
    assert normalized(table.collect()) == want
    again = U.apply_batch_summaries(spark, stored, scratch)
    assert normalized(again.collect()) == want
    assert V.latest_version(spark, scratch) > versions_after_half
    applied = V.read_log(spark, scratch).where(F.col("applied_id").isNotNull())
    assert applied.count() == applied.select("applied_id").distinct().count()


def test_many_batches_take_few_commits_and_keep_the_row_each_has_left(spark, scratch):
    rows = [(b, f"S{b % 3}", Decimal(b % 7 - 3), Decimal(b % 11), Decimal(b), 1 + b % 2) for b in range(60)]
    rows += [(5, "S9", None, None, None, 0)]
    batches = spark.createDataFrame(rows, "batch_id bigint, station string, min_value decimal(18,1), max_value decimal(18,1), total decimal(28,1), n bigint")
    U.apply_batch_summaries(spark, batches.where("batch_id < 10"), scratch)
    before = V.latest_version(spark, scratch)
    table = U.apply_batch_summaries(spark, batches, scratch)
    assert normalized(table.collect()) == normalized(PS.merge_summaries_of(batches).collect())
    assert V.latest_version(spark, scratch) - before <= 4
    assert V.read_log(spark, scratch).where("applied_id is not null").count() == 60

    changes = spark.read.parquet(f"{scratch}/changes").where("batch_id is not null")
    left = {(r.batch_id, r.station): (r.min_value, r.max_value, r.total, r.n) for r in changes.collect()}
    assert len(left) == changes.count() == len(rows)
    for batch, station, *_ in rows[:60]:
        own = [r for r in rows if r[1] == station and r[0] <= batch]
        assert left[batch, station] == (min(r[2] for r in own), max(r[3] for r in own), sum(r[4] for r in own), sum(r[5] for r in own))
    assert left[5, "S9"] == (None, None, None, 0)


def test_a_commit_record_is_written_in_parts(spark, scratch):
    V.commit(spark, scratch, 0, spark.range(0, 1000, 1, 4).withColumnRenamed("id", "applied_id"))
    log = V.read_log(spark, scratch).where(F.col("applied_id").isNotNull())
    assert sorted(r.applied_id for r in log.collect()) == list(range(1000))
    assert len(log.inputFiles()) >= 4 and V.latest_version(spark, scratch) == 0


def test_incremental_ingest_over_several_runs_equals_full_recomputation(spark, small_dir, scratch):
    lines, files = T.reading_lines(spark, small_dir), T.line_files(spark, small_dir)
    want = normalized(PL.key_summary_of(lines).collect())
    cutoff = files.orderBy("arrived_at").select("arrived_at").collect()[3][0]
    U.ingest_new_files(spark, lines, files, scratch, arrived_by=cutoff)
    U.ingest_new_files(spark, lines, files, scratch, max_files=2)
    U.ingest_new_files(spark, lines, files, scratch)
    final = U.ingest_new_files(spark, lines, files, scratch)
    assert normalized(final.collect()) == want
    assert U.read_measurements(spark, scratch).count() == PL.M.valid_measurements(lines).count()


def test_a_run_that_dies_before_its_commit_is_redone(spark, small_dir, scratch):
    lines, files = T.reading_lines(spark, small_dir), T.line_files(spark, small_dir)
    U.ingest_new_files(spark, lines, files, scratch, max_files=3)
    # A failed run: its version was written but never committed.
    uncommitted = V.latest_version(spark, scratch) + 1
    current = U.current_summary(spark, scratch)
    V.write_version(current.limit(1), scratch, uncommitted)
    lines.limit(5).write.parquet(f"{scratch}/measurements/version={uncommitted}")
    final = U.ingest_new_files(spark, lines, files, scratch)
    assert normalized(final.collect()) == normalized(PL.key_summary_of(lines).collect())
    assert U.read_measurements(spark, scratch).count() == PL.M.valid_measurements(lines).count()
