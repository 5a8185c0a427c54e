"""Properties of the summaries and of the flagship plan.

Results must not depend on how rows are split into partitions or slices;
merging is associative and commutative; the flagship plan has one shuffle,
partial aggregation before it and no Python evaluation.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import normalized, plan_text
from stationstats.operators import summary as S
from stationstats.plans import lines as PL
from stationstats.sources import tables as T


@pytest.fixture(scope="module")
def landed(spark, sf_dir):
    return T.reading_lines(spark, sf_dir)


def test_stats_do_not_depend_on_partitioning(spark, landed):
    one = PL.station_stats_of(landed.coalesce(1)).collect()
    many = PL.station_stats_of(landed.repartition(13, F.rand(seed=7))).collect()
    assert normalized(one) == normalized(many)


def test_merging_slices_equals_summarising_the_whole(spark, landed):
    whole = PL.key_summary_of(landed)
    # Three unequal slices by file, summarised separately, then merged in two different orders.
    files = sorted(r[0] for r in landed.select("file_id").distinct().collect())
    slices = [files[:1], files[1:3], files[3:]]
    parts = [PL.key_summary_of(landed.where(F.col("file_id").isin(s))) for s in slices]
    left = PL.merge_stored_of(PL.merge_stored_of(parts[0].unionByName(parts[1])).unionByName(parts[2]))
    right = PL.merge_stored_of(parts[2].unionByName(PL.merge_stored_of(parts[1].unionByName(parts[0]))))
    want = normalized(whole.collect())
    assert normalized(left.collect()) == want
    assert normalized(right.collect()) == want


def test_merge_is_idempotent_only_through_dedup(spark, sf_dir):
    from stationstats.plans import summaries as PS
    stored = T.batch_summaries(spark, sf_dir)
    once = PS.merge_summaries_of(stored).collect()
    twice = PS.merge_summaries_of(stored.unionByName(stored)).collect()
    assert normalized(once) == normalized(twice)


def test_flagship_plan_has_one_shuffle_and_no_python(spark, landed):
    text = plan_text(PL.station_stats_of(landed))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        static = plan_text(PL.station_stats_of(landed))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Python" not in text and "python" not in static.lower()
    aggregation_shuffles = [ln for ln in static.splitlines() if "Exchange hashpartitioning(station" in ln]
    assert len(aggregation_shuffles) == 1
    assert static.count("HashAggregate") == 2


def test_flagship_scan_reads_only_the_needed_columns(spark, landed):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        static = plan_text(PL.station_stats_of(landed))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scan = [ln for ln in static.splitlines() if "FileScan parquet" in ln][0]
    assert "ReadSchema: struct<line_no:bigint,line:string>" in scan


def test_zero_seeded_extremes_include_zero(spark):
    # Made-up lines: one station with only positive values, one with only negative ones.
    df = spark.createDataFrame([(1, 1, "P;5.0"), (1, 2, "P;7.5"), (1, 3, "N;-2.0"), (1, 4, "N;-3.5")],
                               "file_id long, line_no long, line string")
    got = {r.station: (r.min_value, r.mean_value, r.max_value) for r in PL.station_stats_of(df, zero_seeded=True).collect()}
    assert got == {"P": (0.0, 6.2, 7.5), "N": (-3.5, -2.8, 0.0)}


def test_summary_of_values_keeps_keys_with_only_invalid_lines_out(spark):
    df = spark.createDataFrame([(1, 1, "A;x"), (1, 2, "B;1.0")], "file_id long, line_no long, line string")
    assert [r.station for r in PL.station_stats_of(df).collect()] == ["B"]
    merged = S.merge_tenths(S.tenths_from_stored(PL.key_summary_of(df)))
    assert merged.count() == 1
