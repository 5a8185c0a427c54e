"""Reading landed text files: every line once, numbered, at any split size; and the typed CSV reader."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from conftest import plan_text
from stationstats.sources import text as X

# Made-up landed files: a byte-order mark, Windows line ends, a missing final newline,
# an empty file, blank and junk lines, and non-ASCII station names.
FILES = {
    "a/one.txt": b"\xef\xbb\xbfAlpha;1.5\nBeta;-2.5\n\nJunk line\nAlpha;3.5\n",
    "a/two.TXT": "Zürich;-0.5\r\n東京;12.3\r\n;4.0\r\nGamma;1.5;x\r\nGamma;7.0".encode("utf-8"),
    "b/empty.txt": b"",
    "b/long.txt": b"".join(f"S{i % 7};{i % 100}.{i % 10}\n".encode() for i in range(3000)),
}


def expected_lines():
    out = []
    for path, data in FILES.items():
        text = data.decode("utf-8")
        if text.startswith("\ufeff"):
            text = text[1:]
        parts = text.split("\n")
        if parts and parts[-1] == "":
            parts = parts[:-1]
        out += [(path, i + 1, p[:-1] if p.endswith("\r") else p) for i, p in enumerate(parts)]
    return sorted(out)


@pytest.fixture()
def landed_root(scratch):
    for path, data in FILES.items():
        target = os.path.join(scratch, "landed", path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(data)
    return os.path.join(scratch, "landed")


@pytest.mark.parametrize("split_bytes", ["64", "1000", "134217728"])
def test_every_line_once_with_its_number(spark, landed_root, split_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        manifest = spark.createDataFrame([(i, p) for i, p in enumerate(FILES)], "file_id long, path string")
        got = X.read_landed_files(spark, landed_root, manifest).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    ids = {p: i for i, p in enumerate(FILES)}
    want = sorted((ids[p], n, line) for p, n, line in expected_lines())
    assert sorted(tuple(r) for r in got) == want


def test_numbers_hold_when_split_size_changes_before_the_action(spark, landed_root, scratch):
    # Splits of a rescan would differ from those of the first scan; the lines are scanned once.
    manifest = spark.createDataFrame([(i, p) for i, p in enumerate(FILES)], "file_id long, path string")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        numbered = X.read_landed_files(spark, landed_root, manifest, stage_dir=os.path.join(scratch, "stage"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        got = numbered.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    ids = {p: i for i, p in enumerate(FILES)}
    assert sorted(tuple(r) for r in got) == sorted((ids[p], n, line) for p, n, line in expected_lines())


def test_split_table_joined_by_shuffle_when_too_large_to_broadcast(spark, landed_root):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        manifest = spark.createDataFrame([(i, p) for i, p in enumerate(FILES)], "file_id long, path string")
        numbered = X.read_landed_files(spark, landed_root, manifest, broadcast_bytes=0)
        got = numbered.collect()
        plan = plan_text(numbered)
    finally:
        for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes",
                    "spark.sql.autoBroadcastJoinThreshold"):
            spark.conf.unset(key)
    ids = {p: i for i, p in enumerate(FILES)}
    assert sorted(tuple(r) for r in got) == sorted((ids[p], n, line) for p, n, line in expected_lines())
    assert "SortMergeJoin" in plan


def test_files_are_looked_up_once_per_split_and_lines_staged_in_small_row_groups(spark, landed_root, scratch, monkeypatch):
    monkeypatch.setattr(X, "STAGED_BLOCK_BYTES", 1024)
    Path(scratch, "in").mkdir()
    Path(scratch, "in", "long.txt").write_text("".join(f"Station {k};{k}.5\n" for k in range(20_000)))
    manifest = spark.createDataFrame([(7, "long.txt")], "file_id long, path string")
    numbered = X.read_landed_files(spark, f"{scratch}/in", manifest, stage_dir=f"{scratch}/stage")
    assert numbered.selectExpr("count(*)", "min(file_id)", "max(line_no)").first() == (20_000, 7, 20_000)
    lines, splits = plan_text(numbered).split("FileScan parquet", 1)
    assert "UrlCodec" not in lines and "UrlCodec" in splits
    assert max(pq.ParquetFile(f).num_row_groups for f in Path(scratch, "stage").glob("*.parquet")) > 1


def test_semicolon_csv_rows_and_rejections(spark, landed_root):
    rows, rejected = X.read_semicolon_csv(spark, landed_root, recursive=True)
    got = sorted(tuple(r) for r in rows.collect())
    want_rows = [("", 4.0), ("Alpha", 1.5), ("Alpha", 3.5), ("Beta", -2.5), ("Gamma", 7.0), ("Zürich", -0.5),
                 ("東京", 12.3)]
    long_rows = sorted((f"S{i % 7}", float(f"{i % 100}.{i % 10}")) for i in range(3000))
    assert got == sorted(want_rows + long_rows)
    reasons = sorted((r.station, r.reason) for r in rejected.collect())
    assert reasons == [("Gamma", "too_many_fields"), ("Junk line", "too_few_fields")]
