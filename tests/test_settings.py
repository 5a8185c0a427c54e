"""Recommended session settings scale the shuffle with the data and keep adaptive execution on."""

from __future__ import annotations

from stationstats import settings as C
from stationstats.plans import lines


def test_partitions_follow_shuffled_bytes():
    small = C.recommended_settings(10 * 1024 * 1024, cores=8)
    large = C.recommended_settings(10 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 10 * 1024**4 // C.PARTITION_BYTES
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_settings_apply_to_a_running_session(spark, sf_dir):
    wanted = C.recommended_settings(1, cores=3)
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        C.apply_settings(spark, wanted)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "6"
        assert lines.station_stats(spark, sf_dir).count() > 0
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_streaming_jobs_run_on_the_disk_backed_state_store(spark, scratch):
    from pyspark.sql import functions as F
    from stationstats.sources import sinks
    from stationstats.streaming import jobs as J

    wanted = C.streaming_settings(4)
    before = {key: spark.conf.get(key, None) for key in wanted}
    # Made-up readings, one delivered twice.
    rows = [(1, 1, "A", 1.5), (2, 1, "A", -0.5), (1, 2, "A", 1.5), (3, 2, "B", 2.0)]
    landing = f"{scratch}/landing"
    spark.createDataFrame(rows, "reading_id long, batch_id long, station string, value double") \
        .write.parquet(landing)
    try:
        C.apply_settings(spark, wanted)
        stream = spark.readStream.schema("reading_id long, batch_id long, station string, value double") \
            .parquet(landing)
        J.run_readings_summary(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    got = sinks.read_published(spark, f"{scratch}/out").orderBy("station")
    assert [(r.station, r.n, float(r.total)) for r in got.select("station", "n", F.col("total")).collect()] == \
        [("A", 2, 1.0), ("B", 1, 2.0)]
