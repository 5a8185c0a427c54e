"""The corpus operators applied to the stored tables: functions of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.llm.contamination import contaminated_words
from stationstats.llm.credentials import KINDS, labelled_strings, learn_log_ratios, listed, secret_spans
from stationstats.llm.exact_duplicates import exact_duplicate_groups
from stationstats.llm.line_duplicates import without_repeated_lines
from stationstats.llm.mixing import mixing_rates
from stationstats.llm.near_duplicates import near_duplicate_groups
from stationstats.llm.parity_join import similar_document_groups
from stationstats.llm.quality import learn_quality, with_quality
from stationstats.llm.repeated_text import without_repeated_text
from stationstats.llm.sharding import sharded
from stationstats.llm.staging import Staging
from stationstats.llm.token_counts import unigram_scores, with_token_counts
from stationstats.llm.vector_codes import vector_codes
from stationstats.llm.whitening import whitened_vectors


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return near_duplicate_groups(documents(spark, base_dir), Staging(spark, "near-duplicates"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of equal texts of each document."""
    return exact_duplicate_groups(documents(spark, base_dir), Staging(spark, "exact-duplicates"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document; a third of the labels is held out to measure the model."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out)
    return (with_quality(docs, learn_quality(docs, labels))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of equal row counts, with each document's slot, size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, base_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (sharded(docs, 8, Staging(spark, "shards"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages of ten words or more."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    found = contaminated_words(documents(spark, base_dir), benchmark, Staging(spark, "contamination"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Number of tokens of each document; the vocabulary defaults to the one in the folder TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(documents(spark, base_dir), unigram_scores(model_file))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts by fixed pattern and all spans."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    found = secret_spans(docs, learn_log_ratios(labelled_strings(docs)), Staging(spark, "secrets"))
    kinds = F.transform("spans", lambda s: s.kind)
    fixed = F.filter("spans", lambda s: s.kind < KINDS.index("random"))
    return found.select("doc_id", *((F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling rate of each document that raises the smaller languages, learned from the labelled documents."""
    docs = documents(spark, base_dir)
    labelled = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id").join(docs.select("doc_id", F.col("lang").alias("domain")), "doc_id")
    return mixing_rates(docs, labelled, Staging(spark, "language-mix"))


def line_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without lines that are equal or nearly equal to earlier ones."""
    return without_repeated_lines(documents(spark, base_dir), Staging(spark, "line-duplicates"))


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    lengths = F.transform("removed", lambda s: s.end - s.start)
    return (without_repeated_text(documents(spark, base_dir), Staging(spark, "repeated-text"))
            .select("doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
                    F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of documents that share four fifths of their word runs, for each document."""
    return similar_document_groups(documents(spark, base_dir), Staging(spark, "similar-documents"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding along the eight leading components, scaled to variance one: one row per vector and component."""
    found = whitened_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), Staging(spark, "whitening"))
    explained = F.element_at(F.array(*map(F.lit, found.explained)), F.col("component")) if found.explained else F.lit(None).cast("double")
    return (found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .withColumn("component", F.col("place") + 1)
            .select("vec_id", "component", F.lit(found.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
                    F.lit(found.identity_error).alias("identity_error")))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding as 16 codebook numbers, with its error and the error of all embeddings of its label."""
    staging = Staging(spark, "embedding-codes")
    found = vector_codes(spark.read.parquet(f"{base_dir}/embeddings.parquet"), staging)
    rows = staging.keep(found.rows)
    labels = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    entries = ",".join(map(str, found.codebooks.ravel().tolist()))
    return (rows.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(entries), 256).alias("codebooks_sha256")))
