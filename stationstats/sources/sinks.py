"""Writers for reports and typed tables.

Reports are plain text, one line per station, no header.  A report folder
is replaced as a whole (``mode("overwrite")``); Spark's commit protocol
writes into a temporary folder and moves the finished files in, so a failed
write never leaves half a report behind a success marker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def text_output(df: DataFrame, column: str = "report", single_file: bool = False, order_by: str | None = None) -> DataFrame:
    """The rows ``write_text_lines`` writes: ``column`` alone, in one partition when ``single_file``.

    One partition is reached by a shuffle of the (already small) report.
    ``coalesce(1)`` would instead pull the whole stage that produces the
    report, such as the final aggregation over every map task's partial
    summaries, into one task.  With ``order_by`` the lines are in that
    order, over all parts; otherwise the row order inside each part follows
    the DataFrame, unless ``single_file`` shuffles it.
    """
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(order_by) if single_file else df.orderBy(order_by)
    return df.select(column)


def write_text_lines(df: DataFrame, path: str, column: str = "report", single_file: bool = False,
                     order_by: str | None = None) -> None:
    """Write one text line per row of ``column``, replacing earlier output (see ``text_output``)."""
    text_output(df, column, single_file, order_by).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_text_report(spark: SparkSession, path: str, column: str = "report") -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", column)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``, in folders per value of ``partition_by`` when given.

    Rows are first hash-partitioned on the folder columns, so each folder is
    written by one task: a writer task opens one file per folder value it
    holds, and rows arriving straight from an aggregation keyed on other
    columns would otherwise leave (tasks x folders) small files.  Use it for
    folder values whose rows are few (a summary per file or per batch).
    """
    if partition_by:
        df = df.repartition(*partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text_by(df: DataFrame, path: str, by: str, column: str = "report", order_by: str | None = None) -> None:
    """Write ``column`` as text lines into one folder per value of ``by`` (``by=<value>/``).

    As in ``write_table``, each folder is written by one task; its lines are
    in the order of ``order_by`` when given.
    """
    out = df.repartition(by)
    if order_by:
        out = out.sortWithinPartitions(by, order_by)
    out = out.select(by, column)
    out.write.mode("overwrite").option("lineSep", "\n").partitionBy(by).text(path)


# ---------------------------------------------------------------- published versions
#
# A result that is replaced as a whole (a report, a statistics table) is
# written as a new numbered version, and only then marked as published.
# Readers take the highest published version, so they always see one whole
# result, never a folder that is being overwritten.  Writing the same
# version again (a replayed micro-batch) replaces it with the same content.

def publish(df: DataFrame, out_dir: str, version: int, fmt: str = "parquet") -> None:
    """Write ``df`` as version ``version`` of ``out_dir`` and mark it published."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "text":
        writer = writer.option("lineSep", "\n")
    writer.save(f"{out_dir}/versions/{version}")
    marker = df.sparkSession.range(1).selectExpr("true AS ok")
    marker.write.mode("overwrite").parquet(f"{out_dir}/published/version={version}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder through the file system it lies on.  For folders that the caller has written in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Publisher:
    """Publishes versions of ``out_dir`` and keeps the newest ``keep`` of those it has published itself.

    Versions from earlier runs stay as they are.  A reader can go on with the
    version it has opened until ``keep`` newer ones are out.
    """

    def __init__(self, out_dir: str, fmt: str = "parquet", keep: int = 10):
        self.out_dir, self.fmt, self.keep = out_dir, fmt, max(keep, 2)
        self.versions: list[int] = []

    def publish(self, df: DataFrame, version: int) -> None:
        publish(df, self.out_dir, version, self.fmt)
        self.versions = [*(v for v in self.versions if v != version), version]
        for old in self.versions[:-self.keep]:
            # The mark goes first, so no reader is sent to a version that is being deleted.
            delete_folder(df.sparkSession, f"{self.out_dir}/published/version={old}")
            delete_folder(df.sparkSession, f"{self.out_dir}/versions/{old}")
        self.versions = self.versions[-self.keep:]


def missing_folder(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def latest_published(spark: SparkSession, out_dir: str) -> int | None:
    reader = spark.read.schema("ok boolean, version bigint").option("ignoreMissingFiles", "true")
    try:
        markers = reader.parquet(f"{out_dir}/published")
    except AnalysisException as error:
        if missing_folder(error):
            return None
        raise
    return markers.selectExpr("max(version)").first()[0]


def read_published(spark: SparkSession, out_dir: str, fmt: str = "parquet", schema: str | None = None,
                   version: int | None = None) -> DataFrame:
    """The latest (or the given) published version of ``out_dir``."""
    version = latest_published(spark, out_dir) if version is None else version
    if version is None:
        raise FileNotFoundError(f"nothing published below {out_dir}")
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    if fmt == "text":
        reader = reader.option("lineSep", "\n")
    return reader.load(f"{out_dir}/versions/{version}")
