"""The stages of the corpus pipeline, and the columns of queries that have a plain Python equivalent."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from stationstats.llm import queries

RNG = random.Random(4)
WORDS = ["".join(RNG.choices("aeioulnrst", k=RNG.randint(3, 9))) for _ in range(400)]
COLUMNS = "doc_id long, text string, lang string, score double, `_row` int, `a.b` string, shard string"


def prose(n=60):
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Made-up documents: good and bad ones, near copies, a benchmark passage, a null and an empty text."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage = prose(30)
    texts = [prose() if k % 3 else prose().upper().replace(" ", "!! ") for k in range(240)]
    texts[10] = texts[7] + " end"
    texts[13] = f"{prose(20)} {passage} {prose(20)}"
    rows = [(k, text, "fr" if k % 6 == 1 else "en", k / 7, k, f"x{k}", "old") for k, text in enumerate(texts)] + [(900, None, None, None, None, None, None), (901, "", "en", 0.0, 1, "", "")]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stages_keep_the_columns_of_documents(spark, base):
    folder, rows = base
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    by_id = {r[0]: r for r in rows}
    stages = dict(corpus_pipeline.STAGES)
    kept = {name: stages[name](spark, docs, folder) for name in ("quality", "near_duplicates", "decontamination", "mixing")}
    assert all(df.columns == docs.columns for df in kept.values())
    assert all(tuple(r) == by_id[r.doc_id] for df in kept.values() for r in df.collect())
    ids = {name: {r.doc_id for r in df.collect()} for name, df in kept.items()}
    good = {k for k in range(240) if k % 3}
    assert len(ids["quality"] & good) > 0.95 * len(good) and len(ids["quality"] & (set(range(240)) - good)) < 5
    assert set(by_id) - ids["near_duplicates"] == {10} and set(by_id) - ids["decontamination"] == {13}
    assert ids["mixing"] == set(by_id)
    placed = stages["sharding"](spark, docs, folder)
    assert placed.columns == [*docs.columns[:-1], "shard", "slot"]
    assert rows_of(placed.select("doc_id", "text", "_row", "`a.b`")) == sorted(((r[0], r[1], r[4], r[5]) for r in rows), key=str)


def test_stages_take_repeated_rows_and_empty_tables(spark, base):
    folder, rows = base
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        if name in ("quality", "decontamination", "mixing", "sharding"):
            twice = stage(spark, docs.where("doc_id < 12").union(docs.where("doc_id = 4")), folder)
            assert twice.where("doc_id = 4").count() >= 2


def test_the_whole_pipeline(spark, base):
    folder, _ = base
    found = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in found}
    assert 10 not in ids and 13 not in ids and {r.shard for r in found} == set(range(8)) and len(ids) > 140


def test_secret_and_shard_columns(spark, data_root):
    folder = f"{data_root}/odd"
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, folder).select("doc_id", "text").collect()}
    patterns = [(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    for row in queries.secrets(spark, folder).collect():
        spans = [[(m.start(), k, m.end()) for m in re.finditer(p, texts[row.doc_id]) if len(m[group]) >= least] for k, (p, group, least) in enumerate(patterns)]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{start}:{end}" for start, k, end in sorted(sum(spans, [])))
        assert [row.n_assign, row.n_access, row.n_hex] == list(map(len, spans))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and set(filter(None, listed.split(","))) <= set(row.spans.split(","))
    found = queries.shards(spark, folder).collect()
    assert len(found) == len(texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode())) for r in found)
