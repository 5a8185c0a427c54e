"""Silences, level shifts, percentiles over several runs and record alerts, on small inputs and on the tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import duck, normalized
from stationstats.operators import measurements as M
from stationstats.plans import percentiles, sensors
from stationstats.plans import reference_sql as sql
from stationstats.sources import streams as ST
from stationstats.sources import tables as T
from stationstats.sources import versioned as V
from stationstats.streaming import jobs as J

LINES = "file_id long, line_no long, line string"


def landed(spark, *files):
    """Made-up files that land every six hours, the last file_id first; each is a list of lines."""
    ids = range(len(files), 0, -1)
    lines = [(i, k + 1, line) for i, file in zip(ids, files) for k, line in enumerate(file)]
    manifest = [(i, datetime(2024, 3, 30) + k * timedelta(hours=6)) for k, i in enumerate(ids)]
    return spark.createDataFrame(lines, LINES), spark.createDataFrame(manifest, "file_id long, arrived_at timestamp_ntz")


def test_silences(spark):
    # File 4 has no valid line and is left out; B starts late and is then silent to the end.
    lines, files = landed(spark, ["A;1.0"], ["B;1.0", "A;x"], ["B;y"], ["C;2.0"], ["A;1.0", "C;1.0"], ["C;0.0"])
    found = sensors.station_silences_of(lines, files).collect()
    assert normalized(found) == normalized([("A", 6, 2, 2, 24.0), ("A", 2, None, 1, 6.0), ("B", 5, None, 3, 24.0)])


def test_shift(spark):
    lines, files = landed(spark, ["A;1.0", "B;5.0", "C;1.0"], ["A;1.2", "B;5.0", "B;5.0"], ["A;9.0", "A;9.2", "C;3.0"], ["A;9.1"])
    found = {r.station: r for r in sensors.sensor_shifts_of(lines, files).collect()}
    assert set(found) == {"A", "C"}
    assert (found["A"].n_files, found["A"].shift_file_id, found["A"].shift) == (4, 2, pytest.approx(8.0))
    assert (found["C"].n_files, found["C"].shift_file_id, found["C"].shift, found["C"].statistic) == (2, 2, pytest.approx(2.0), pytest.approx(1.0))


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_shifts_equal_the_sql(spark, data_root, table):
    found = sensors.sensor_shifts(spark, f"{data_root}/{table}")
    result = duck(f"{data_root}/{table}").execute(sql.SENSOR_SHIFTS_SQL)
    assert found.columns == [d[0] for d in result.description]
    want = {r[0]: r for r in result.fetchall()}
    found = {r.station: tuple(r) for r in found.collect()}
    assert set(found) == set(want) and want
    for station, row in found.items():
        assert row[:3] == want[station][:3] and row[3:] == pytest.approx(want[station][3:], rel=1e-9)


def test_percentiles_over_several_runs_equal_one_computation(spark, small_dir, scratch):
    lines, files = T.reading_lines(spark, small_dir), T.line_files(spark, small_dir)
    percentiles.count_new_files(spark, lines, files, scratch, max_files=3)
    # A run that died before its commit record left a version behind; the next one replaces it.
    V.write_version(spark.createDataFrame([("A", 1, 99)], percentiles.COUNTS_SCHEMA), scratch, 1)
    percentiles.count_new_files(spark, lines, files, scratch)
    counts = percentiles.count_new_files(spark, lines, files, scratch)
    assert V.latest_version(spark, scratch) == 1
    assert normalized(percentiles.percentiles_of(counts).collect()) == normalized(duck(small_dir).execute(sql.STATION_PERCENTILES_SQL).fetchall())


def test_percentiles_between_values(spark):
    lines, _ = landed(spark, ["A;1.0", "A;2.0", "B;-3.5", "C;x"])
    found = percentiles.percentiles_of(percentiles.value_counts_of(lines)).collect()
    assert normalized(found) == normalized([("A", 2, 1.1, 1.5, 1.9), ("B", 1, -3.5, -3.5, -3.5)])


@pytest.mark.parametrize("table,block", [("sf0.01", 1_000_000), ("sf0.001", 100), ("odd", 7)])
def test_alerts_equal_the_sql(spark, data_root, table, block):
    base = f"{data_root}/{table}"
    found = sensors.record_alerts_of(M.measurements(T.reading_lines(spark, base)), T.line_files(spark, base), block=block)
    want = duck(base).execute(sql.RECORD_ALERTS_SQL).fetchall()
    assert want and normalized(found.collect()) == normalized(want)


def test_streamed_alerts_appear_once_across_restarts(spark, scratch):
    lines, files = landed(spark, ["A;1.0", "A;2.0", "B;0.0"], ["A;2.0", "A;0.5", "A;2.5"], ["junk"], ["B;0.0", "B;-0.1", "A;9.9"])
    out = f"{scratch}/out"
    for ids in ([4], [3, 2], [1], []):
        if ids:
            lines.where(F.col("file_id").isin(ids)).write.mode("append").parquet(f"{scratch}/landing")
        J.run_record_alerts(ST.line_stream(spark, f"{scratch}/landing"), files, out, f"{scratch}/checkpoint").awaitTermination()
    assert normalized(J.read_committed(spark, out, "alerts").collect()) == normalized([
        (4, 2, "A", "high", 2.0, 1.0), (3, 2, "A", "low", 0.5, 1.0), (3, 3, "A", "high", 2.5, 2.0),
        (1, 2, "B", "low", -0.1, 0.0), (1, 3, "A", "high", 9.9, 2.5)])
