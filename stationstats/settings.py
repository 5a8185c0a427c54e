"""Session settings for running the jobs over large inputs.

The jobs leave physical choices to Spark; these settings size them.

* Parquet splits of ``SPLIT_BYTES``: parsing a line is cheap, so larger
  splits mean fewer tasks (about 400,000 for 100 TB) without long tasks.
* Shuffle partitions from the bytes a job shuffles, at ``PARTITION_BYTES``
  each.  The statistics jobs shuffle at most one row per station per map
  task; the heavy shuffles are deduplication of re-delivered readings (the
  whole feed, keyed on reading_id) and the windows of the tool-compatible
  report (the lines, keyed on file and block of lines).  Adaptive execution
  coalesces partitions that turn out small and splits skewed join
  partitions.
* Broadcasts stay at Spark's size threshold; jobs that broadcast a table
  of their own (the split table of the text reader) measure its bytes first.
* Streaming jobs that drop redelivered rows keep one state entry per
  distinct id, which outgrows executor memory on a large feed; the RocksDB
  state store keeps that state on local disk, backed up with each
  checkpoint.  It must be chosen before a query first starts: a checkpoint
  keeps the store it was started with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SPLIT_BYTES = 256 * 1024 * 1024
PARTITION_BYTES = 256 * 1024 * 1024


def recommended_settings(shuffled_bytes: int, cores: int) -> dict[str, str]:
    """Spark SQL settings for a job that shuffles about ``shuffled_bytes`` on ``cores`` cores."""
    partitions = max(2 * cores, -(-shuffled_bytes // PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        # Lets a task write valid and rejected lines side by side instead of sorting them apart first.
        "spark.sql.maxConcurrentOutputFileWriters": "8",
    }


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def streaming_settings(shuffle_partitions: int) -> dict[str, str]:
    """Settings for the streaming jobs: disk-backed state and a fixed number of state partitions.

    The number of shuffle partitions of a stateful query is fixed by its
    first run (state is partitioned by it), so it is chosen up front from
    the expected state size rather than left to adaptive execution.
    """
    return {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set ``settings`` on the running session (they apply to jobs planned afterwards)."""
    for key, value in settings.items():
        spark.conf.set(key, value)
