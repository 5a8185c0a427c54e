"""The command-line report job on text files and on the stored lines table."""

from __future__ import annotations

import os

import pytest

from stationstats import cli
from stationstats.plans import reports

# Made-up measurement files: the first starts with a byte-order mark and has Windows line
# ends and a junk line; the second has no final newline.
FILES = {
    "one.txt": "﻿Oslo;-3.2\r\nLima;18.4\r\nSão Paulo;25.0\r\nnonsense\r\nOslo;4.6\r\n",
    "more/two.txt": "Nuuk;-12.5\nLima;21.0\nNuuk;-7.5\nOslo;1.0",
}


def land(root: str) -> str:
    for path, text in FILES.items():
        target = os.path.join(root, "in", path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return os.path.join(root, "in")


def read_report(spark, out: str) -> list:
    return sorted(r.value for r in spark.read.text(f"{out}/report").collect())


def test_report_from_text_files(spark, scratch):
    out = os.path.join(scratch, "out")
    cli.main([land(scratch), "--out", out], spark)
    assert read_report(spark, out) == sorted(
        ["Oslo;-3.2;0.8;4.6", "Lima;18.4;19.7;21", "São Paulo;25;25;25", "Nuuk;-12.5;-10;-7.5"])
    rejected = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.reason, r.line) for r in rejected] == [("no_delimiter", "nonsense")]


def test_report_options(spark, scratch):
    out = os.path.join(scratch, "out")
    cli.main([land(scratch), "--out", out, "--with-count", "--zero-seeded", "--single-file"], spark)
    assert read_report(spark, out) == sorted(
        ["Oslo;-3.2;0.8;4.6 - 3", "Lima;0;19.7;21 - 2", "São Paulo;0;25;25 - 1", "Nuuk;-12.5;-10;0 - 2"])
    assert len([f for f in os.listdir(f"{out}/report") if f.startswith("part-")]) == 1


def test_table_input_equals_the_report_job(spark, scratch, small_dir):
    out = os.path.join(scratch, "out")
    cli.main([small_dir, "--table", "--out", out], spark)
    expected = sorted(r.report for r in reports.file_to_report(spark, small_dir, os.path.join(scratch, "job"))
                      .collect())
    assert read_report(spark, out) == expected


def test_counts_and_zero_seeded_extremes_with_the_lenient_parser(spark, scratch):
    out = os.path.join(scratch, "out")
    cli.main([land(scratch), "--out", out, "--parser", "lenient", "--with-count", "--zero-seeded"], spark)
    assert read_report(spark, out) == sorted(
        ["Oslo;-3.2;0.8;4.6 - 3", "Lima;0;19.7;21 - 2", "São Paulo;0;25;25 - 1", "Nuuk;-12.5;-10;0 - 2"])


@pytest.mark.parametrize("parser", ["tenths", "strict"])
def test_stations_in_order_of_first_appearance(spark, scratch, parser):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "24")
    try:
        # By name, more/two.txt comes before one.txt.
        cli.main([land(scratch), "--out", f"{scratch}/out", "--in-order", "--single-file", "--parser", parser], spark)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    lines = [r.value for r in spark.read.text(f"{scratch}/out/report").collect()]
    assert lines == ["Nuuk;-12.5;-10;-7.5", "Lima;18.4;19.7;21", "Oslo;-3.2;0.8;4.6", "São Paulo;25;25;25"]


def test_table_in_order_equals_numbered_stations(spark, scratch, small_dir):
    cli.main([small_dir, "--table", "--out", f"{scratch}/out", "--in-order", "--zero-seeded"], spark)
    parts = sorted(f for f in os.listdir(f"{scratch}/out/report") if f.startswith("part-"))
    found = [line for part in parts for line in open(f"{scratch}/out/report/{part}", encoding="utf-8").read().split("\n")[:-1]]
    expected = reports.file_to_report_compat(spark, small_dir, f"{scratch}/job").orderBy("position").collect()
    assert found == [r.report for r in expected]
