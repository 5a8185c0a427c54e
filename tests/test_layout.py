"""Outputs written in one folder per file hold one part file each, however many tasks ran."""

from __future__ import annotations

import os

import pytest

from stationstats.plans import lines, reports


@pytest.fixture()
def spread(spark):
    """Keep every shuffle partition, as on a cluster where the output spans many tasks."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, before)


def part_files(folder: str) -> dict:
    counts = {}
    for entry in os.listdir(folder):
        path = os.path.join(folder, entry)
        if os.path.isdir(path):
            counts[entry] = len([f for f in os.listdir(path) if f.startswith("part-")])
    return counts


def test_per_file_summaries_one_part_file_per_file(spread, sf_dir, scratch):
    spark = spread
    out = os.path.join(scratch, "summaries")
    stored = lines.per_file_summary(spark, sf_dir, out)
    counts = part_files(out)
    assert counts and set(counts.values()) == {1}
    assert len(counts) == stored.select("file_id").distinct().count()


def test_per_file_reports_one_part_file_per_path(spread, sf_dir, scratch):
    spark = spread
    out = os.path.join(scratch, "reports")
    written = reports.per_file_report(spark, sf_dir, out)
    counts = part_files(os.path.join(out, "reports"))
    assert counts and set(counts.values()) == {1}
    assert len(counts) == written.select("file_id").distinct().count()


def test_single_file_report_keeps_the_final_aggregation_parallel(spark, sf_dir):
    from conftest import plan_text
    from stationstats.sources import sinks
    from stationstats.sources import tables as T

    report = reports.report_of(T.reading_lines(spark, sf_dir))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(sinks.text_output(report, single_file=True))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines_ = plan.splitlines()
    top_exchange = next(i for i, ln in enumerate(lines_) if "Exchange" in ln)
    assert "SinglePartition" in lines_[top_exchange] and "Coalesce" not in plan
