"""Secrets in texts: fixed patterns, plus random strings told from identifiers by character Markov models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationstats.llm.staging import Staging

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings that the models compare, and the ordinary words that one of them learns from.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"\b[A-Za-z]{6,}[0-9]{0,2}\b"
#: Kinds of spans, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

#: Characters the models know; all others share one more state.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
STATES = len(ALPHABET) + 1
#: Texts whose ordinary words are learned from, and random strings of each form, at most.
TRAINING_TEXTS = 2_000
RANDOM_STRINGS = 4_000
#: Least log-likelihood ratio per character of a secret.  Random keys of 20 characters have 5 or more as a rule,
#: names in programs and paths seldom more than 2.
LEAST_RATIO = 2.5
#: Character pairs in a stretch that is judged by itself: those of the shortest candidate.
STRETCH = 19


def _best_ratio(value: Column, table: Column) -> Column:
    """Log-likelihood ratio per character of the whole value or of its best stretch, whichever is higher.

    A key at the end of a long path or name is so judged apart from the
    ordinary characters before it.  One pass keeps the sum of the last STRETCH pairs.
    """
    states = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.position(c, F.lit(ALPHABET)))
    ratios = F.zip_with(states, F.slice(states, 2, F.length(value)), lambda one, two: F.coalesce(F.get(table, one * STATES + two), F.lit(0.0)))
    left = F.concat(F.array_repeat(F.lit(0.0), STRETCH), ratios)
    steps = F.slice(F.arrays_zip(ratios.alias("new"), left.alias("old")), 1, F.length(value) - 1)
    start = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("all"), F.lit(0.0).alias("last"), F.lit(float("-inf")).alias("best"))

    def next_pair(at: Column, pair: Column) -> Column:
        last = at["last"] + pair["new"] - pair["old"]
        return F.struct((at["n"] + 1).alias("n"), (at["all"] + pair["new"]).alias("all"), last.alias("last"),
                        F.when(at["n"] + 1 >= STRETCH, F.greatest(at["best"], last)).otherwise(at["best"]).alias("best"))

    return F.aggregate(steps, start, next_pair, lambda at: F.greatest(at["all"] / at["n"], at["best"] / STRETCH))


def learn_log_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from labelled strings (value, secret).

    Two first-order Markov models are counted, one from the strings marked
    secret and one from the others; after characters seen rarely they lean on
    how common the next character is overall.  Only the counts of pairs, a
    fixed number, come to the driver.
    """
    characters = F.filter(F.split("value", ""), lambda c: c != "")
    pairs = F.arrays_zip(F.slice(characters, 1, F.size(characters) - 1).alias("one"), F.slice(characters, 2, F.size(characters)).alias("two"))
    found = (samples.where("secret is not null and length(value) > 1").select("secret", F.inline(pairs).alias("one", "two"))
             .groupBy("secret", F.position("one", F.lit(ALPHABET)).alias("one"), F.position("two", F.lit(ALPHABET)).alias("two")).count())
    counts = np.zeros((2, STATES, STATES))
    for secret, one, two, n in found.collect():
        counts[int(secret), one, two] += n
    common = counts.sum(axis=1, keepdims=True) + 1
    common /= common.sum(axis=2, keepdims=True)
    logs = np.log((counts + STATES * common) / (counts.sum(axis=2, keepdims=True) + STATES))
    return (logs[1] - logs[0]).ravel().tolist()


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Strings to learn from: identifiers made of ordinary words of some texts, and random keys made from hashes."""
    share = TRAINING_TEXTS / max(docs.count(), 1)
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    words = some.select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), 0)).alias("word"))
    title, upper = F.initcap("word"), F.upper("word")
    words = words.select(F.explode(F.array("word", *(F.concat_ws(mark, "word", "word") for mark in "_-=/"), F.concat(title, title),
                                           F.concat_ws("_", upper, upper))).alias("value"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    keys = docs.sparkSession.range(RANDOM_STRINGS).select(F.explode(F.array(
        F.substring(digest, 1, 40), F.upper(F.substring(digest, 1, 40)), F.base64(F.unhex(digest)))).alias("value"))
    return words.withColumn("secret", F.lit(False)).union(keys.withColumn("secret", F.lit(True)))


def _matches(text: Column, kind: str, pattern: str, value_group: int = 0) -> Column:
    """Matches of a pattern in order: characters since the last match, length and value."""
    found, values = F.regexp_extract_all(text, F.lit(pattern), 0), F.regexp_extract_all(text, F.lit(pattern), value_group)
    between = F.split(text, pattern, -1)
    every = F.transform(F.arrays_zip(between.alias("gap"), found.alias("found"), values.alias("value")), lambda m: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.length(m["gap"]).alias("gap"), F.length(m["found"]).alias("length"), m["value"].alias("value")))
    return F.when(F.regexp_like(text, F.lit(pattern)), every).otherwise(F.array().cast("array<struct<kind:int,gap:int,length:int,value:string>>"))


def secret_spans(docs: DataFrame, log_ratios: list[float], staging: Staging) -> DataFrame:
    """Find secrets in whole texts.

    Returns one row per row of ``docs``: doc_id and spans, an array of
    (start, end, kind) in code points, end exclusive, in order of start and
    kind.  Kinds 0 to 2 are assignments of a value of six characters or more
    to a name such as "token", access key ids, and runs of 24 or more
    hexadecimal digits.  Kind 3 are other long strings, apart from those
    spans, that the random model finds likelier than the ordinary one, as a
    whole or in a stretch of 20 characters.  Null
    and empty texts have no spans.  Other columns are ignored.

    Only matches leave the scan, and only texts that have some are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    matches = F.concat(_matches(text, "assign", ASSIGN, 2), _matches(text, "access", ACCESS), _matches(text, "hex", HEX),
                       _matches(text, "random", CANDIDATE))
    rows = staging.keep(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), matches.alias("matches")))

    in_text = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.where(F.size("matches") > 0).select("row", F.posexplode("matches").alias("pos", "match")).select("row", "pos", "match.*")
    found = (found.withColumn("end", F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(in_text)).where("length is not null")
             .withColumn("start", F.col("end") - F.col("length"))
             .where((F.col("kind") != KINDS.index("assign")) | (F.length("value") >= ASSIGN_LEAST)))

    table = F.split(F.lit(",".join(map(repr, log_ratios))), ",").cast("array<double>")
    ratio = _best_ratio(F.col("value"), table)
    by_start = Window.partitionBy("row").orderBy("start")
    fixed = F.col("kind") < KINDS.index("random")
    passed = F.max(F.when(fixed, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    ahead = F.min(F.when(fixed, F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce(passed, F.lit(0)) <= F.col("start")) & (F.coalesce(ahead, F.col("end")) >= F.col("end"))
    found = found.withColumn("apart", apart).where(fixed | (F.col("apart") & (ratio >= LEAST_RATIO)))
    spans = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:int>>")
    return rows.select("doc_id", "row").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end by start, then kind, joined by commas."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s.start, s.kind, s.end)))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
