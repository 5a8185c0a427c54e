"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard the documents.

Each stage takes the documents that the one before it kept and returns the
same columns; the last adds shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.llm.columns import shielded
from stationstats.llm.contamination import contaminated_words
from stationstats.llm.mixing import mixed, mixing_rates
from stationstats.llm.near_duplicates import near_duplicate_groups
from stationstats.llm.quality import learn_quality, with_quality
from stationstats.llm.sharding import sharded
from stationstats.llm.staging import Staging

SHARDS = 8


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    dropped = dropped.select("doc_id")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels, ranks below its threshold."""
    ranking = learn_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return shielded(docs, lambda rows: with_quality(rows, ranking).where("score >= 0.5").drop("score"), "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return _without(docs, near_duplicate_groups(docs, Staging(spark, "near-duplicates")).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _without(docs, contaminated_words(docs, benchmark, Staging(spark, "contamination")).where("n_hit > 0"))


def mix_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents so that smaller languages weigh more; every document stays at least once."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id")
    labelled = docs.select("doc_id", F.col("lang").alias("domain")).join(labels, "doc_id")
    return mixed(docs, mixing_rates(docs, labelled, Staging(spark, "mixing"), least=1.0))


def assign_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give each row one of eight equal shards and a slot in it."""
    return sharded(docs, SHARDS, Staging(spark, "shards"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_languages),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    staging = Staging(spark, "corpus")
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, base_dir))
    return docs
