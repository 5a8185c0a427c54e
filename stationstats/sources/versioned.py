"""Tables replaced by whole versions, with a commit log as the single point of truth.

Plain Parquet folders cannot be updated in place, and overwriting a folder
leaves readers with a half-written table for a while.  A versioned table is
therefore kept as numbered folders::

    <root>/data/version=<k>/...      one complete copy of the table per version
    <root>/log/version=<k>/...       the commit record of version k

A version is written first; only then is its commit record written.  The
record is the commit point: readers and later runs only ever look at the
highest committed version, so a job that dies half-way leaves an unreferenced
folder behind, which the next attempt of the same version overwrites.  The
record carries the ids (batches, files) the version applied, which is how a
rerun knows what not to apply twice.

Everything here is ordinary DataFrame reads and writes; the log holds one
row per applied id and stays small next to the data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import missing_folder


def data_path(root: str, version: int) -> str:
    return f"{root}/data/version={version}"


def log_path(root: str) -> str:
    return f"{root}/log"


def read_log(spark: SparkSession, root: str, id_type: str = "bigint") -> DataFrame | None:
    """(version, applied_id) of every committed version, or None before the first commit."""
    try:
        return spark.read.schema(f"applied_id {id_type}, version int").parquet(log_path(root))
    except AnalysisException as error:
        if missing_folder(error):
            return None
        raise


def latest_version(spark: SparkSession, root: str) -> int | None:
    log = read_log(spark, root)
    if log is None:
        return None
    return log.agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, root: str, version: int, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(data_path(root, version))


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write a complete copy of the table as ``version`` (replacing an uncommitted attempt)."""
    df.write.mode("overwrite").parquet(data_path(root, version))


def commit(spark: SparkSession, root: str, version: int, applied_ids: DataFrame) -> None:
    """Record ``version`` as committed, with the ids (column ``applied_id``) it applied.

    Every record also holds one null id, so a version that applies nothing
    still has a record and its number is never reused.
    """
    ids = applied_ids.select(F.col("applied_id").cast("bigint"))
    # The null row keeps the record non-empty; readers skip null ids.
    record = ids.unionByName(spark.range(1).select(F.lit(None).cast("bigint").alias("applied_id")))
    record.write.mode("overwrite").parquet(f"{log_path(root)}/version={version}")
