"""Quality, secrets, token counts, mixing and sharding on small made-up tables."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from stationstats.llm.credentials import KINDS, labelled_strings, learn_log_ratios, secret_spans
from stationstats.llm.mixing import mixed, mixing_rates
from stationstats.llm.quality import learn_quality, with_quality
from stationstats.llm.sharding import bounded_loads, clockwise, sharded
from stationstats.llm.staging import Staging
from stationstats.llm.token_counts import Counter, with_token_counts

RNG = random.Random(3)
WORDS = ["".join(RNG.choices("aeioulnrst", k=RNG.randint(3, 9))) for _ in range(300)]


def prose(n=40):
    return " ".join(RNG.choices(WORDS, k=n))


def test_quality_on_held_out_rows(spark):
    rows = [(k, prose() if k % 3 else prose().upper().replace(" ", "!! "), k) for k in range(300)] + [(1000, None, 0), (None, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = with_quality(docs, learn_quality(docs, labels)).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found if r.doc_id is not None and 200 <= r.doc_id < 300]
    assert np.mean(right) > 0.95 and len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert with_quality(docs, learn_quality(docs, labels.where("quality = 1"))).where("score < 0.5").count() == 0


def test_secrets(spark):
    # Keys made up for this test.
    key, upper = "c3f1Zk29aPq0xYvB7Lm4Qe8R", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"
    digits = "0123456789abcdef01234567"
    texts = [f"é {key} and {upper}", f'API_KEY: "{digits}" password=abc', f"AKIA{'Z7' * 9} {digits}", "x" * 50 + " the-quiet-river-runs-along", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = learn_log_ratios(labelled_strings(spark.createDataFrame([(prose(2000),)], "text string")))
    found = {r.doc_id: [(KINDS[s.kind], texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in secret_spans(docs, learned, Staging(spark, "t")).collect()}
    assert found[0] == [("random", key), ("random", upper)]
    assert found[1] == [("assign", f'API_KEY: "{digits}'), ("hex", digits)]
    assert found[2] == [("access", f"AKIA{'Z7' * 9}"), ("hex", digits)]
    assert found[4] == found[5] == []


def test_secrets_behind_long_paths_and_names(spark):
    # Keys made up for this test.
    keys = ["c3f1Zk29aPq0xYvB7Lm4Qe8R", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"]
    path = "/".join(WORDS[:40])
    texts = [f"{path}/{keys[0]}", f"{path}={keys[1]}", f"{keys[0]}/{path}", path, "-".join(WORDS[40:80])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = learn_log_ratios(labelled_strings(spark.createDataFrame([(prose(2000),)], "text string")))
    found = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.spans] for r in secret_spans(docs, learned, Staging(spark, "t")).collect()}
    assert found == {k: [("random", 0, len(texts[k]))] if k < 3 else [] for k in range(5)}


def test_token_counts_equal_all_segmentations(spark):
    scores = {piece: -1.0 - len(piece) % 3 - k / 7 for k, piece in enumerate(["▁", "▁a", "a", "b", "ab", "ba", "▁ab", "bab", "aab"])}
    counter = Counter(scores)

    def best(word):
        found = []
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            parts = "".join(c + "|" * (k < len(cuts) and cuts[k]) for k, c in enumerate(word)).split("|")
            if all(p in scores or len(p) == 1 for p in parts):
                size = [1 if p in scores else len(p.encode()) for p in parts]
                found.append((sum(scores.get(p, s * counter.per_byte) for p, s in zip(parts, size, strict=True)), -sum(size)))
        return -max(found, key=lambda x: (round(x[0], 9), x[1]))[1]

    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abé", repeat=n)]
    counter.learn({"▁" + w for w in words})
    assert all(counter.known["▁" + w] == best("▁" + w) for w in words)
    docs = spark.createDataFrame([(1, "ab\nbab  ab"), (2, None), (3, ""), (None, "é")], "doc_id long, text string")
    found = dict(map(tuple, with_token_counts(docs, scores).collect()))
    assert found == {1: 2 * best("▁ab") + best("▁bab"), 2: 0, 3: 0, None: best("▁é")}


def test_mixing_reaches_targets(spark):
    rows = [(k, " ".join(RNG.choices(["un", "deux", "trois"] if k % 5 == 0 else ["one", "two", "three"], k=30)), "n") for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, ""), (None, "one", "")], "doc_id long, text string, rate string")
    labelled = spark.createDataFrame([(k, "fr" if k % 5 == 0 else "en") for k in range(100)], "doc_id long, domain string")
    rates = mixing_rates(docs, labelled, Staging(spark, "t"), {"fr": 0.5, "en": 0.5})
    totals = {d: sum(r.tokens * r.rate * r.chances[d] for r in rates.collect()) for d in ("fr", "en")}
    assert totals["fr"] == pytest.approx(totals["en"], rel=0.01) and min(r.rate for r in rates.collect()) >= 0
    whole = mixed(docs, mixing_rates(docs, labelled, Staging(spark, "t"), {"fr": 0.5, "en": 0.5}, least=1.0))
    counts = {r.doc_id: r["count"] for r in whole.groupBy("doc_id").count().collect()}
    assert len(counts) == 402 and whole.columns == docs.columns and counts[0] >= 3


def test_mixing_raises_a_rare_domain_far_and_reports_missed_targets(spark):
    rows = [(k, " ".join(RNG.choices(["un", "deux", "trois"] if k % 100 == 0 else ["one", "two", "three"], k=30))) for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(k, "fr" if k % 100 == 0 else "en") for k in range(1000)], "doc_id long, domain string")
    rates = mixing_rates(docs, labelled, Staging(spark, "t"), {"fr": 0.5, "en": 0.5}).collect()
    totals = {d: sum(r.tokens * r.rate * r.chances[d] for r in rates) for d in ("fr", "en")}
    assert totals["fr"] == pytest.approx(totals["en"], rel=0.001)
    with pytest.warns(UserWarning, match="miss their targets"):
        mixing_rates(docs, labelled, Staging(spark, "t"), {"fr": 1.0, "en": 0.0}, least=1.0)


def test_shards_are_even_and_gapless(spark):
    docs = spark.createDataFrame([(k, "a") for k in range(203)] + [(None, "b")] * 40 + [(7, "c")] * 60, "doc_id long, shard string")
    found = sharded(docs, 8, Staging(spark, "t")).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert len(found) == 303 and {len(x) for x in slots.values()} == {37, 38}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert sharded(docs.limit(0), 8, Staging(spark, "t")).count() == 0


def test_few_keys_move_when_a_shard_is_added():
    counts = {cell: 10 for cell in range(4096)}
    homes = [{(cell, rank): shard for cell, start, end, shard, _ in bounded_loads(counts, n) for rank in range(start, end)} for n in (8, 9)]
    assert len(homes[0]) == 40960 and all(len(order) == 8 for order in clockwise(8))
    assert np.mean([homes[0][k] != homes[1][k] for k in homes[0]]) < 0.2
