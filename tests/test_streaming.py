"""Streaming jobs equal their batch counterparts, across a stop and restart from the checkpoint."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from conftest import normalized
from stationstats.operators import summary as S
from stationstats.plans import lines as PL
from stationstats.plans import readings as PR
from stationstats.plans import summaries as PS
from stationstats.sources import sinks
from stationstats.sources import streams as ST
from stationstats.streaming import jobs as J

LINE_SCHEMA = "file_id long, line_no long, line string"

# Made-up landed lines in three deliveries, with junk, a byte-order mark and a Windows line end.
DELIVERIES = [
    [(1, 1, "\ufeffA;1.5"), (1, 2, "B;-2.5"), (1, 3, "junk"), (1, 4, "A;2.5\r")],
    [(2, 1, "A;-0.5"), (2, 2, "C;9.9"), (2, 3, "B;x")],
    [(3, 1, "B;-2.4"), (3, 2, "A;.5"), (3, 3, "C;-12.39")],
]


def land(spark, rows, landing):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def all_lines(spark):
    return spark.createDataFrame([r for d in DELIVERIES for r in d], LINE_SCHEMA)


def run_twice(spark, scratch, run):
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    land(spark, DELIVERIES[0], landing)
    run(ST.line_stream(spark, landing, 1), out, checkpoint).awaitTermination()
    for rows in DELIVERIES[1:]:
        land(spark, rows, landing)
    run(ST.line_stream(spark, landing, 1), out, checkpoint).awaitTermination()
    run(ST.line_stream(spark, landing, 1), out, checkpoint).awaitTermination()
    return out


def test_stream_station_stats_equals_batch(spark, scratch):
    out = run_twice(spark, scratch, J.run_station_stats)
    assert normalized(sinks.read_published(spark, out).collect()) == normalized(
        PL.station_stats_of(all_lines(spark)).collect())


def test_every_published_version_is_whole(spark, scratch):
    out = run_twice(spark, scratch, J.run_station_stats)
    latest = sinks.latest_published(spark, out)
    counts = [sinks.read_published(spark, out, version=v).count() for v in range(latest + 1)]
    assert counts == sorted(counts) and counts[-1] == 3


def test_stream_report_refresh_equals_batch_report(spark, scratch):
    out = run_twice(spark, scratch, J.run_report_refresh)
    got = sorted(r[0] for r in sinks.read_published(spark, out, fmt="text").collect())
    assert got == ["A;-0.5;1;2.5", "B;-2.5;-2.4;-2.4", "C;-12.3;-1.2;9.9"]


def test_stream_ingest_writes_each_line_once(spark, scratch):
    out = run_twice(spark, scratch, J.run_ingest_tenths)
    typed = sorted(tuple(r) for r in J.read_committed(spark, out).collect())
    assert typed == [(1, 1, "A", Decimal("1.5")), (1, 2, "B", Decimal("-2.5")), (1, 4, "A", Decimal("2.5")),
                     (2, 1, "A", Decimal("-0.5")), (2, 2, "C", Decimal("9.9")), (3, 1, "B", Decimal("-2.4")),
                     (3, 2, "A", Decimal("0.5")), (3, 3, "C", Decimal("-12.3"))]
    quarantined = sorted((r.file_id, r.line_no, r.reason) for r in J.read_committed(spark, out, "quarantine").collect())
    assert quarantined == [(1, 3, "no_delimiter"), (2, 3, "bad_value")]


def test_stream_readings_counts_a_late_copy_once(spark, scratch):
    schema = "reading_id long, batch_id long, station string, value double"
    first = [(1, 1, "A", 1.5), (2, 1, "A", None), (3, 1, "B", None)]
    second = [(1, 2, "A", 1.5), (4, 2, "A", -0.5)]   # reading 1 delivered again, later
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    spark.createDataFrame(first, schema).write.mode("append").parquet(landing)
    J.run_readings_summary(ST.readings_stream(spark, landing), out, checkpoint).awaitTermination()
    spark.createDataFrame(second, schema).write.mode("append").parquet(landing)
    J.run_readings_summary(ST.readings_stream(spark, landing), out, checkpoint).awaitTermination()
    got = {r.station: tuple(r)[1:] for r in sinks.read_published(spark, out).collect()}
    assert got == {"A": (-0.5, 1.5, Decimal("1.0"), 1 + 1), "B": (None, None, None, 0)}
    batch = PR.key_summary_readings_of(spark.createDataFrame(first + second, schema))
    assert normalized(batch.collect()) == normalized(sinks.read_published(spark, out).collect())


def test_stream_merge_summaries_equals_batch_merge(spark, sf_dir, scratch):
    from stationstats.sources import tables as T
    stored = T.batch_summaries(spark, sf_dir)
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    stored.where(F.col("batch_id") % 2 == 1).write.mode("append").parquet(landing)
    J.run_merge_summaries(ST.batch_summaries_stream(spark, landing, 2), out, checkpoint).awaitTermination()
    stored.where(F.col("batch_id") % 2 == 0).write.mode("append").parquet(landing)
    stored.limit(50).write.mode("append").parquet(landing)   # re-delivered rows
    J.run_merge_summaries(ST.batch_summaries_stream(spark, landing, 2), out, checkpoint).awaitTermination()
    got = sinks.read_published(spark, out).collect()
    assert normalized(got) == normalized(PS.merge_summaries_of(stored).collect())
    assert S.STORED_COLUMNS == ("min_value", "max_value", "total", "n")


def test_stream_of_text_files_equals_batch(spark, scratch):
    landing = f"{scratch}/landing"
    # Made-up files; the second has a byte-order mark on its second line, which belongs to the name.
    deliveries = [{"a b.txt": "\ufeffA;1.5\nB;2e1\r\njunk"}, {"x/c.txt": "A;2.5\n\ufeffA;3\nB;-0.25;x\n", "x/empty.txt": ""}]
    found = {}
    for job, run in (("tenths", J.run_station_stats), ("text", J.run_text_stats)):
        for k, files in enumerate([*deliveries, {}]):
            for name, text in files.items():
                path = Path(landing, job, name)
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes(text.encode())
            run(ST.text_stream(spark, f"{landing}/{job}"), f"{scratch}/{job}", f"{scratch}/{job}-checkpoint").awaitTermination()
        found[job] = normalized(sinks.read_published(spark, f"{scratch}/{job}" + "/stats" * (job == "text")).collect())
    assert found["tenths"] == normalized([("A", 1.5, 2.0, 2.5), ("B", -0.2, -0.2, -0.2)])
    assert found["text"] == normalized([("A", 0.0, 2.0, 2.5, 2), ("B", -0.25, 9.9, 20.0, 2), ("\ufeffA", 0.0, 3.0, 3.0, 1)])
    rejected = spark.read.parquet(f"{scratch}/text/quarantine").select("reason", "line").collect()
    assert [tuple(r) for r in rejected] == [("no_delimiter", "junk")]


def test_stream_file_audit_counts_every_file(spark, scratch):
    files = spark.createDataFrame([(1,), (2,), (3,), (4,)], "file_id long")
    out = run_twice(spark, scratch, lambda lines, out, checkpoint: J.run_file_audit(lines, files, out, checkpoint))
    assert normalized(sinks.read_published(spark, out).collect()) == [(1, 3, 1), (2, 2, 1), (3, 3, 0), (4, 0, 0)]
