"""Values of unusual size, file names and repeated runs of the stored jobs."""

from __future__ import annotations

import itertools

import pytest

from stationstats.operators import measurements as M
from stationstats.operators import summary as S
from stationstats.plans import lines, readings, reports, upserts
from stationstats.sources import text
from tests.conftest import plan_text


def landed(spark, *texts):
    return spark.createDataFrame([(1, k + 1, t) for k, t in enumerate(texts)], "file_id long, line_no long, line string")


def test_totals_beyond_a_long_are_exact(spark):
    rows = landed(spark, *["A;99999999999999999.9"] * 12, "B;00000000000000000012.5")
    found = {r.station: r for r in lines.key_summary_of(rows).collect()}
    assert str(found["A"].total) == "1199999999999999998.8" and found["A"].n == 12
    assert str(found["B"].total) == "12.5"
    assert {r.station: r.mean_value for r in lines.station_stats_of(rows).collect()} == {"A": 1e17, "B": 12.5}
    merged = lines.merge_stored_of(lines.key_summary_of(rows).union(lines.key_summary_of(rows)))
    assert {r.station: str(r.total) for r in merged.collect()} == {"A": "2399999999999999997.6", "B": "25.0"}


@pytest.mark.parametrize("parser,value,report", [
    ("strict", "1e20", "1" + "0" * 20), ("strict", "1e300", "1" + "0" * 300), ("lenient", "1" * 25, "1111111111111111" + "2" + "0" * 8)])
def test_one_large_value_stops_no_report(spark, parser, value, report):
    found = {r[0].split(";")[0]: r[0] for r in reports.values_report_of(landed(spark, f"A;{value}", "B;1.5", "B;2.5"), parser).collect()}
    number = f"{float(value):.0f}" if parser == "lenient" else report
    assert found["B"] == "B;1.5;2;2.5"
    a, low, mean, high = found["A"].split(";")
    assert low == high == mean and float(low) == float(number) and "E" not in low
    assert S.stats_from_values(S.summarize_values(M.measurements(landed(spark, f"A;{value}"), parser))).first().mean_value == float(value)


def test_tiny_value_keeps_its_digits(spark):
    assert reports.values_report_of(landed(spark, "A;1e-19"), "strict").first()[0] == f"A;0.{'0' * 18}1;0;0.{'0' * 18}1"


def test_files_with_unusual_names_are_read(spark, scratch):
    names = ["a b.txt", "p%20q.txt", "x+y.txt"]
    for name in names:
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write(f"{name};1.0\n﻿second;2.0\n")
    manifest = spark.createDataFrame(list(enumerate(names)), "file_id long, path string")
    found = {(r.file_id, r.line_no, r.line) for r in text.read_landed_files(spark, scratch, manifest).collect()}
    assert found == {(k, 1, f"{n};1.0") for k, n in enumerate(names)} | {(k, 2, "﻿second;2.0") for k in range(3)}
    assert {r.station for r in text.read_semicolon_csv(spark, scratch)[0].collect()} == {*names, "﻿second"}
    hidden = spark.createDataFrame([(1, "_u.txt")], "file_id long, path string")
    with pytest.raises(ValueError, match="_u.txt"):
        text.read_landed_files(spark, scratch, hidden)


def test_jobs_replace_and_resume_their_own_output(spark, small_dir):
    first = lines.filter_undelimited(spark, small_dir)
    again = lines.filter_undelimited(spark, small_dir)
    assert sorted(first.inputFiles()) != [] and again.count() > 0
    folder = again.inputFiles()[0].rsplit("/lines/", 1)[0]
    every = spark.read.parquet(f"{small_dir}/reading_lines.parquet").count()
    assert spark.read.parquet(f"{folder}/dropped").first().dropped == every - again.count()
    report = reports.file_to_report(spark, small_dir).count()
    assert reports.file_to_report(spark, small_dir).count() == report
    before = sorted(map(tuple, upserts.incremental_file_ingest(spark, small_dir).collect()))
    assert sorted(map(tuple, upserts.incremental_file_ingest(spark, small_dir).collect())) == before


def test_readings_are_deduplicated_without_sorting(spark, small_dir):
    assert "SortAggregate" not in plan_text(readings.station_stats_readings(spark, small_dir))


@pytest.mark.parametrize("parser,large", [("strict", "1e17"), ("strict", "1e19"), ("lenient", "1" + "0" * 17)])
def test_means_are_exact_in_any_order(spark, parser, large):
    for values in itertools.permutations([large, "0.9", f"-{large}"]):
        rows = landed(spark, *(f"A;{v}" for v in values), "B;-0.25", "B;-0.25", "C;-0.15", "C;-0.35", "D;1234567890123.25", "D;1234567890123.25")
        found = {r.station: r.mean_value for r in lines.values_stats_of(rows, parser).collect()}
        assert found == {"A": 0.3, "B": -0.2, "C": -0.2, "D": 1234567890123.2}


def test_value_beyond_the_exact_range_keeps_the_rest(spark):
    rows = landed(spark, "A;1e25", "A;0.9", "A;-1e25")
    assert lines.values_stats_of(rows, "strict").first().mean_value == 0.3
