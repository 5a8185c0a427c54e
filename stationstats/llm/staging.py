"""Intermediate tables of a job, written once to storage that all executors share.

A staged table cuts the lineage: later steps read the same rows again
whatever happens to the executors that computed them, and values that
depend on how rows were split over tasks stay as they were written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stationstats.plans.workspace import shared_root

DELETE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Staging:
    """A folder for one run of one job, below the session's shared checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
        self.tables = 0
        self.paths: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the written table; what was shuffled for it is deleted at once."""
        self.tables += 1
        path = f"{self.root}/{self.tables}"
        before = self.spark.conf.get(DELETE_SHUFFLE_FILES, "false")
        self.spark.conf.set(DELETE_SHUFFLE_FILES, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(DELETE_SHUFFLE_FILES, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` has returned, once nothing is going to read them any more."""
        for path in [path for table, path in self.paths if any(table is x for x in tables)]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.paths = [(table, path) for table, path in self.paths if not any(table is x for x in tables)]
