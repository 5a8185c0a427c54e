"""Duplicate, contamination and repeated-text operators against brute-force versions on small texts."""

from __future__ import annotations

import random
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationstats.llm import exact_duplicates, line_duplicates, near_duplicates
from stationstats.llm.components import connected_components
from stationstats.llm.contamination import contaminated_words
from stationstats.llm.line_duplicates import without_repeated_lines
from stationstats.llm.parity_join import similar_document_groups
from stationstats.llm.repeated_text import without_repeated_text
from stationstats.llm.staging import DELETE_SHUFFLE_FILES, Staging


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: copies with edits, shared passages, repeats inside a text, odd and null rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    passage = rng.choices(words, k=60)
    rows = []
    for k in range(60):
        text = rng.choices(words, k=rng.choice([3, 12, 80, 300]))
        if k % 4 == 1:
            text = rows[-1][1].split(" ")[:]
            text[rng.randrange(len(text))] = "Changed"
        if k % 5 == 2:
            text[5:5] = passage[rng.randrange(20):]
        if k % 11 == 3:
            text = text * 3
        rows.append((k * 3 + 1, " ".join(text)))
    rows += [(500, None), (501, ""), (502, " \n\t"), (503, "ab" * 300), (504, rows[7][1]), (505, rows[7][1].replace(" ", "  ")), (None, rows[7][1])]
    return rows, spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, start string, kept int").repartition(3)


def groups_of(links, ids):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_of_paths_and_hubs(spark):
    links = [*pairwise(range(40)), *((100, k) for k in range(101, 130)), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "x long, y long"), Staging(spark, "t"))
    assert dict(map(tuple, found.collect())) == {**{k: 0 for k in range(1, 40)}, **{k: 100 for k in range(101, 130)}}
    assert connected_components(spark.createDataFrame([], "x long, y long"), Staging(spark, "t")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, corpus):
    rows, docs = corpus
    sets = {}
    for i, text in rows:
        w = [x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = groups_of(links, ids)
    found = near_duplicates.near_duplicate_groups(docs, Staging(spark, "t")).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), low[i], low[i] == i) for i in ids} | {(None, len(sets[None]), None, True)}
    assert len(links) > 10 and len(found) == len(rows)


@pytest.mark.parametrize("percent", [80, 50])
def test_similarity_join_equals_all_pairs(spark, percent):
    rng = random.Random(percent)
    # Made-up texts of 1 to 400 words in families: a common passage, and copies with a few words changed.
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    passage, texts = rng.choices(words, k=40), []
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([1, 4, 6, 9, 12, 18, 30, 60, 150, 400]))
        if rng.random() < 0.4:
            base[len(base) // 2:len(base) // 2] = passage
        for _ in range(rng.randint(1, 6)):
            copy = base[:max(1, len(base) - rng.randint(0, 1 + len(base) // 12))]
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, " \t"), (903, texts[4].upper()), (None, texts[4])]
    sets = {}
    for i, text in rows:
        w = [x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = groups_of(links, ids)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, keys string")
    found = similar_document_groups(docs, Staging(spark, "t"), percent).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), low[i]) for i in ids} | {(None, len(sets[None]), None)}
    assert len(links) > 30 and len(found) == len(rows)


def test_short_near_duplicates_are_all_linked(spark):
    # Made-up pairs of 7 and 8 words that share 3 of their 4 runs of five words.
    pairs = [[f"w{k}x{j}" for j in range(8)] for k in range(5_000)]
    rows = [(2 * k + extra, " ".join(words[:7 + extra])) for k, words in enumerate(pairs) for extra in (0, 1)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), Staging(spark, "t")).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []
    assert len(found) == len(rows)


def test_blocks_of_a_large_group_find_the_same_links(spark, corpus, monkeypatch):
    _, docs = corpus
    whole = near_duplicates.near_duplicate_groups(docs, Staging(spark, "t")).collect()
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 2)
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK", 100)
    assert sorted(map(str, near_duplicates.near_duplicate_groups(docs, Staging(spark, "t")).collect())) == sorted(map(str, whole))


@pytest.mark.parametrize("hashed", [exact_duplicates.content_hash, lambda text: F.unhex(F.substring(F.md5(text), 1, 1))])
def test_exact_duplicates_with_and_without_collisions(spark, corpus, hashed):
    rows, docs = corpus
    same = {}
    for i, text in rows:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {(i, min(x for x in ids if x is not None), len(ids)) for ids in same.values() for i in ids}
    found = exact_duplicates.exact_duplicate_groups(docs, Staging(spark, "t"), hashed).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found) and len(found) == len(rows)


@pytest.mark.parametrize("hashed", [exact_duplicates.content_hash, lambda text: F.unhex(F.substring(F.md5(text), 1, 1))])
def test_large_groups_of_copies_are_dealt_over_tasks(spark, monkeypatch, hashed):
    monkeypatch.setattr(exact_duplicates, "SALTS", 4)
    monkeypatch.setattr(exact_duplicates, "LARGE_GROUPS", 2)
    texts = ["the same"] * 40 + ["the\t same"] * 10 + ["another"] * 20 + [f"number {k}" for k in range(30)] + ["twice", "twice", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates.exact_duplicate_groups(docs, Staging(spark, "t"), hashed).collect()}
    same = {}
    for i, text in enumerate(texts):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    assert found == {i: (ids[0], len(ids), i == ids[0]) for ids in same.values() for i in ids}


def test_contamination_equals_all_windows(spark, corpus):
    rows, docs = corpus
    items = [(1, " ".join(rows[2][1].split(" ")[8:40]).upper()), (2, "Changed!"), (3, None), (4, "; ;"), (None, "ab"), (5, rows[0][1]), (5, rows[0][1])]

    def split(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())

    windows = {}
    for item, text in items:
        w = split(text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w and item is not None else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(str(item))
    expected = []
    for i, text in rows:
        w, hit, own = split(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    own |= ids
        expected.append((i, len(w), len(hit), sorted(own)))
    table = spark.createDataFrame(items, "item_id int, text string")
    found = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contaminated_words(docs, table, Staging(spark, "t")).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected)) and sum(r[2] > 0 for r in found) > 5


def test_repeated_text_equals_all_strings(spark, corpus):
    rows, docs = corpus
    seen, expected = set(), {None: (rows[7][1] or "").encode()}
    for i, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        expected[i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    found = without_repeated_text(docs, Staging(spark, "t")).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed) for r in found)


def test_lines_keep_the_first_of_each_group(spark):
    line = "the quick brown fox jumps over the lazy dog and then runs along the river bank until the evening comes, tired but happy and free"
    texts = [(1, f"{line}\n\nshort"), (2, f"other\n{line}!\nshort\n"), (3, "shore"), (4, None), (None, "x"), (5, "")]
    found = without_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), Staging(spark, "t")).collect()
    assert {r.doc_id: r.text for r in found} == {1: f"{line}\n\nshort", 2: "other\n", 3: "shore", 5: ""}


def test_lines_with_one_edit_in_the_middle_are_linked(spark):
    rng = random.Random(8)
    # Made-up lines of 60 to 100 bytes, each with a copy in which one character or one short word differs.
    lines = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz     ", k=n)) for n in range(60, 101) for _ in range(5)]
    digits = [f"{x[:len(x) // 2]}7{x[len(x) // 2 + 1:]}" for x in lines]
    words = [f"{x[:len(x) // 2]}May{x[len(x) // 2 + 3:]}" for x in lines]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(digits)), (3, "\n".join(words))], "doc_id long, text string")
    found = without_repeated_lines(docs, Staging(spark, "t")).collect()
    assert {r.doc_id: r.text for r in found} == {1: "\n".join(lines), 2: "", 3: ""}


def test_lines_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(12)
    # Made-up lines in families: edits of a few, lines that share half of their text, and repeats.
    lines = []
    for _ in range(12):
        base = "".join(rng.choices("abcdefghij ", k=rng.randint(60, 160)))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice("XYZ")
            lines.append("".join(copy))
        lines.append(base[:len(base) // 2] + "".join(rng.choices("klmnopq ", k=len(base) // 2)))
    rng.shuffle(lines)
    lines += ["", " \t", "ab", lines[0], "ab"]
    sets = [{line.ljust(5, "\0")[k:k + 5] for k in range(max(len(line) - 4, 1))} for line in lines]
    links = [(a, b) for b in range(len(lines)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = groups_of(links, range(len(lines)))
    docs = spark.createDataFrame([(k, "\n".join(lines[k * 10:k * 10 + 10])) for k in range(-(-len(lines) // 10))], "doc_id long, text string")
    expected = {k: "\n".join(line for i, line in enumerate(lines[k * 10:k * 10 + 10], k * 10) if low[i] == i or not line.strip())
                for k in range(-(-len(lines) // 10))}
    assert {r.doc_id: r.text for r in without_repeated_lines(docs, Staging(spark, "t")).collect()} == expected
    monkeypatch.setattr(line_duplicates, "GROUP_BLOCK", 2)
    monkeypatch.setattr(line_duplicates, "CLUSTER_BLOCK", 300)
    assert {r.doc_id: r.text for r in without_repeated_lines(docs, Staging(spark, "t")).collect()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (near_duplicates.near_duplicate_groups(docs, Staging(spark, "t")), exact_duplicates.exact_duplicate_groups(docs, Staging(spark, "t")),
                  contaminated_words(docs, items, Staging(spark, "t")), without_repeated_text(docs, Staging(spark, "t")),
                  similar_document_groups(docs, Staging(spark, "t")), without_repeated_lines(docs, Staging(spark, "t"))):
        assert found.count() == 0


def test_sets_are_passed_over_only_when_they_differ_too_much():
    # Made-up lines, each a little further along one text, so that they form a long chain, and some unlike ones.
    text = bytes(random.Random(3).choices(range(97, 123), k=900))
    lines = [text[k:k + 200] for k in range(0, 700, 12)] + [text[k::7] for k in range(7)]
    sets = [line_duplicates.character_shingles(line) for line in lines]
    odd = line_duplicates.odd_counts(sets)
    similar = set()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            assert np.bitwise_count(odd[i] ^ odd[j]).sum() <= len(a) + len(b) - 2 * shared
            if 100 * shared >= 75 * (len(a) + len(b) - shared):
                similar.add((j, i))
    # Equal signature bits leave the decision to the sets.
    links = set(line_duplicates.exact_links(lines, np.zeros((len(lines), 2), np.uint64)))
    assert links and links <= similar
    label = list(range(len(lines)))
    for i, j in links:
        label = [label[i] if x == label[j] else x for x in label]
    assert all(label[i] == label[j] for i, j in similar)


def test_what_is_shuffled_for_a_staged_table_is_deleted(spark):
    def shuffled():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
        return {path for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*")}

    before, setting = shuffled(), spark.conf.get(DELETE_SHUFFLE_FILES)
    staged = Staging(spark, "t").keep(spark.range(1000).repartition(5, "id"))
    assert not shuffled() - before and staged.count() == 1000
    assert spark.conf.get(DELETE_SHUFFLE_FILES) == setting


def test_lines_of_a_group_are_joined_up_by_signature_bits():
    rng = np.random.default_rng(4)
    sizes = [1, 2, 3, 9, 1, 16, 17, 60, 1, 200]
    keys = np.repeat(np.arange(len(sizes)), sizes)
    # Chains of signatures, each a few bits from an earlier one of its key or all new.
    bits = rng.integers(0, 1 << 63, (2, len(keys))).astype(np.uint64)
    for i in range(1, len(keys)):
        if keys[i] == keys[i - 1] and rng.random() < 0.8:
            earlier = rng.integers(np.searchsorted(keys, keys[i]), i)
            bits[:, i] = bits[:, earlier] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (10, 2)).astype(np.uint64), axis=0)
    alike = [(i, j) for j in range(len(keys)) for i in range(j) if keys[i] == keys[j]
             and int(np.bitwise_count(bits[:, i] ^ bits[:, j]).sum()) <= line_duplicates.MOST_DIFFERENT_BITS]
    links = list(zip(*(x.tolist() for x in line_duplicates.alike_links(keys, bits)), strict=True))
    assert {(min(x), max(x)) for x in links} <= set(alike)
    assert groups_of(links, range(len(keys))) == groups_of(alike, range(len(keys)))

    # Cut anywhere, the groups come out the same, and a long one is passed on whole.
    table = pa.table({"key": keys, "row": np.arange(len(keys)), "bits0": bits[0].view(np.int64), "bits1": bits[1].view(np.int64)})
    found = pa.Table.from_batches(line_duplicates._alike_in_groups(iter(table.to_batches(max_chunksize=7)), most=100)).to_pylist()
    assert [r["row"] for r in found if r["key"] is not None] == np.nonzero(keys == 9)[0].tolist()
    links = [(r["row"], r["other"]) for r in found if r["key"] is None]
    assert groups_of(links, range(len(keys))) == groups_of([x for x in alike if keys[x[0]] != 9], range(len(keys)))
