"""How jobs run: generated code compiles, and lines are read and parsed once."""

from __future__ import annotations

import os

import pytest

from stationstats.plans import history, ingest, reports
from stationstats.sources import sinks, tables


@pytest.fixture()
def strict_compiler(spark):
    """Makes a query fail when Spark can't compile the code that it generates, instead of taking a slower way."""
    spark.conf.set("spark.sql.codegen.fallback", "false")
    yield
    spark.conf.unset("spark.sql.codegen.fallback")


@pytest.mark.parametrize("parser", ["strict", "lenient"])
def test_reports_of_plain_numbers_compile(spark, small_dir, strict_compiler, parser):
    lines = tables.reading_lines(spark, small_dir)
    assert reports.values_report_of(lines, parser).count() > 0
    assert len(reports.values_report_of(lines, parser).collect()) > 0
    assert len(reports.text_file_report_of(lines).collect()) > 0


@pytest.mark.parametrize("parser", ["tenths", "strict"])
def test_valid_and_rejected_lines_come_from_one_pass(spark, scratch, parser):
    lines = spark.createDataFrame([(1, 1, "\ufeffA;1.5\r"), (1, 2, "junk\r"), (2, 1, "B;x"), (2, 2, ";-0.25")], "file_id long, line_no long, line string")
    valid, rejected = ingest.parsed_apart(spark, lines, scratch, parser)
    assert sorted((r.file_id, r.line_no, r.station) for r in valid.collect()) == [(1, 1, "A"), (2, 2, "")]
    assert sorted(map(tuple, rejected.collect())) == [(1, 2, "no_delimiter", "junk"), (2, 1, "bad_value", "B;x")]
    assert ingest.parsed_apart(spark, lines.limit(0), scratch, parser)[0].count() == 0


def test_a_publisher_keeps_its_newest_versions(spark, scratch):
    sinks.publish(spark.range(1), scratch, 0)
    versions = sinks.Publisher(scratch, keep=2)
    for version in (1, 2, 3, 3, 4):
        versions.publish(spark.range(version), version)
    assert sorted(os.listdir(f"{scratch}/versions")) == ["0", "3", "4"]
    assert sinks.latest_published(spark, scratch) == 4 and sinks.read_published(spark, scratch).count() == 4
    assert sinks.latest_published(spark, f"{scratch}/none") is None


def test_report_history_does_not_depend_on_blocks(spark, small_dir):
    lines, files = tables.reading_lines(spark, small_dir), tables.line_files(spark, small_dir)
    whole = sorted(map(tuple, history.report_history_of(lines, files).collect()), key=str)
    found = history.report_history_of(lines, files, block=2)
    assert sorted(map(tuple, found.collect()), key=str) == whole
    newest = history.report_as_of(found, files.count())
    assert sorted(newest.collect()) == sorted(reports.report_of(lines).collect())


def test_report_history_by_hand(spark):
    # Made-up files: the second arrived first; the third changes nothing for A.
    files = spark.createDataFrame([(1, 20), (2, 10), (3, 30), (4, 40)], "file_id long, arrived_at long")
    lines = [(2, 1, "A;1.0"), (1, 1, "A;3.0"), (1, 2, "B;-0.5"), (3, 1, "A;2.0"), (4, 1, "A;9.0")]
    found = history.report_history_of(spark.createDataFrame(lines, "file_id long, line_no long, line string"), files)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("A", 1, 1, "A;1;1;1"), ("A", 2, 3, "A;1;2;3"), ("A", 4, None, "A;1;3.8;9"), ("B", 2, None, "B;-0.5;-0.5;-0.5")], key=str)
