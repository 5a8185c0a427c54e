"""Exact duplicates: group by a 128-bit content hash, then compare the texts themselves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.llm.staging import Staging


#: The largest groups, at most this many, are dealt over SALTS tasks each.  Of the other groups none holds more than a
#: thousandth of all rows.
LARGE_GROUPS = 1000
SALTS = 64


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicate_groups(docs: DataFrame, staging: Staging, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Group the documents whose texts are equal once every run of ASCII white space is one blank.

    Returns one row per row of ``docs``: doc_id, keep_id (the smallest
    doc_id of the group), group_size, kept (it is that document) and
    text_sha256 of the normalised text.  A null text counts as empty.  Rows
    without a doc_id belong to their group but are kept only if no row of
    the group has one.  Rows that share doc_id and text are all kept.
    Other columns are ignored.

    Only hashes and ids are grouped and joined.  Texts move once, to be
    compared byte by byte with the group's first text; where ``hashed`` has
    put different texts together, those rows are grouped by the whole text.
    The largest groups are spread over tasks, each with a copy of the first text.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    texts = docs.select("doc_id", text.alias("text")).withColumn("hash", hashed(F.col("text")))
    rows = staging.keep(texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")))
    groups = staging.keep(rows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))

    # A group has more rows than salts here, so its first text is sent no more often than its copies.
    large = F.broadcast(staging.keep(groups.where(F.col("n") > SALTS).orderBy(F.desc("n")).limit(LARGE_GROUPS).select("hash", F.lit(True).alias("large"))))

    def dealt(df: DataFrame) -> DataFrame:
        salt = F.when(F.col("large"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).otherwise(0)
        return df.join(large, "hash", "left").withColumn("salt", salt.cast("int")).drop("large")

    def for_each_salt(df: DataFrame) -> DataFrame:
        salts = F.when(F.col("large"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
        return df.join(large, "hash", "left").withColumn("salt", F.explode(salts)).drop("large")

    copies = staging.keep(dealt(texts).join(for_each_salt(groups.where("n > 1")).hint("shuffle_hash"), ["hash", "salt"]))
    firsts = copies.where("doc_id <=> first_id").groupBy("hash").agg(F.min("text").alias("first_text"))
    others = (copies.join(for_each_salt(firsts), ["hash", "salt"]).where("text <> first_text")
              .groupBy("hash", F.sha2("text", 256).alias("text_sha256"), "text")
              .agg(F.min("doc_id").alias("own_id"), F.count("*").alias("own_n")).drop("text"))
    others = staging.keep(others)
    collided = others.groupBy("hash").agg(F.sum("own_n").alias("other_n"))

    groups = groups.join(collided, "hash", "left").select("hash", "first_id", (F.col("n") - F.coalesce("other_n", F.lit(0))).alias("n"))
    keep = F.coalesce("own_id", F.when(F.col("own_n").isNull(), F.col("first_id")))
    return (dealt(rows).join(for_each_salt(groups), ["hash", "salt"]).join(others, ["hash", "text_sha256"], "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("own_n", "n").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))
