"""Sampling rates that bring a corpus to target weights by domain."""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.llm.columns import shielded
from stationstats.llm.staging import Staging

#: Words are counted in this many hashed buckets.
BUCKETS = 4096
#: Labelled documents that the classifier learns from, at most.
TRAINING_ROWS = 5_000
MOST_STEPS = 60
TOLERANCE = 1e-4
#: Steps between two written tables of rates.
WRITTEN_STEPS = 8
#: How much more the corpus grows than a least rate requires.
ROOM = 1.05


def _bucket_counts(docs: DataFrame, *keys: str) -> DataFrame:
    words = docs.select(*keys, F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    return words.select(*keys, F.pmod(F.xxhash64(F.lower("word")), F.lit(BUCKETS)).cast("int").alias("bucket"))


@dataclass(frozen=True)
class Domains:
    """A naive Bayes model of domains: log-probability of each word bucket in each domain, and of the domains."""

    names: list[str]
    logs: np.ndarray
    priors: np.ndarray


def learn_domains(docs: DataFrame, labelled: DataFrame) -> Domains:
    """Learn domains from the documents that ``labelled`` (doc_id, domain) names.

    Of more than TRAINING_ROWS labelled rows, a part is chosen by a hash of
    doc_id.  Rows without an id or a domain are left out.
    """
    labelled = labelled.where("doc_id is not null and domain is not null").select("doc_id", F.col("domain").cast("string").alias("domain")).distinct()
    share = TRAINING_ROWS / max(labelled.count(), 1)
    some = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    counts = _bucket_counts(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id"), "domain").groupBy("domain", "bucket").count().collect()
    names = sorted({row["domain"] for row in counts}) or ["all"]
    table = np.full((BUCKETS, len(names)), 0.5)
    for domain, bucket, n in counts:
        table[bucket, names.index(domain)] += n
    totals = table.sum(axis=0)
    return Domains(names, np.log(table / totals), np.log(totals / totals.sum()))


def domain_posteriors(docs: DataFrame, domains: Domains) -> DataFrame:
    """Chance of each domain for each doc_id: doc_id, tokens (words) and columns p0, p1, ... in the order of the names.

    Log-likelihoods are divided by the square root of the number of words,
    as the words of a text aren't independent.  Texts without words get the
    domains' overall shares.  Rows that share a doc_id are taken together.
    """
    each = range(len(domains.names))
    model = docs.sparkSession.createDataFrame(
        [(k, *map(float, row)) for k, row in enumerate(domains.logs)], ", ".join(["bucket int", *(f"l{d} double" for d in each)]))
    words = _bucket_counts(docs.select("doc_id", "text"), "doc_id").join(F.broadcast(model), "bucket")
    sums = words.groupBy("doc_id").agg(F.count("*").alias("tokens"), *(F.sum(f"l{d}").alias(f"l{d}") for d in each))
    sums = docs.select("doc_id").distinct().join(sums.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")), "left").na.fill(0, ["tokens", *(f"l{d}" for d in each)])
    logits = [F.lit(float(domains.priors[d])) + F.col(f"l{d}") / F.sqrt(F.greatest("tokens", F.lit(1))) for d in each]
    top = F.greatest(*logits) if len(logits) > 1 else logits[0]
    weights = sums.select("doc_id", "tokens", *(F.exp(logit - top).alias(f"w{d}") for d, logit in enumerate(logits)))
    total = sum((F.col(f"w{d}") for d in each), F.lit(0.0))
    return weights.select("doc_id", "tokens", *((F.col(f"w{d}") / total).alias(f"p{d}") for d in each))


def tempered(totals: np.ndarray, power: float = 0.7) -> np.ndarray:
    """Weights that raise small domains: shares to a power below one."""
    weights = totals ** power
    return weights / weights.sum()


def mixing_rates(docs: DataFrame, labelled: DataFrame, staging: Staging, weights: dict[str, float] | None = None, least: float = 0.0) -> DataFrame:
    """How often each document should be used so that the domains get their target weights.

    A classifier learned from ``labelled`` gives each document's chances of
    belonging to each domain.  Rates of at least ``least`` (0 or more) are
    found by least squares on the domains' expected word totals, with
    projected gradient steps from even rates; where targets can't be met, or
    not within MOST_STEPS steps, a warning names the gaps.  ``weights`` are the
    target shares by domain; by default small domains are raised moderately.
    The corpus keeps its size, or grows as far as ``least`` requires and
    somewhat more, which leaves room to lower what the raised documents add
    to other domains.

    Returns one row per distinct doc_id (null counts as one): doc_id, tokens,
    domain (the likeliest), chances (by domain name) and rate.  Each step is
    one sum over a narrow table; only sums by domain come to the driver.
    """
    domains = learn_domains(docs, labelled)
    even = max(1.0, least)
    table = staging.keep(domain_posteriors(docs, domains).withColumn("rate", F.lit(even)))
    chances = [F.col(f"p{d}") for d in range(len(domains.names))]

    def sums(rows: DataFrame, *factors: Column) -> np.ndarray:
        row = rows.agg(*(F.coalesce(F.sum(F.col("tokens") * p * factor), F.lit(0.0)) for factor in factors for p in chances)).first()
        return np.array(row, float).reshape(len(factors), -1)

    totals = sums(table, F.lit(1.0))[0]
    shares = tempered(totals + 1e-9) if weights is None else np.array([weights.get(name, 0.0) for name in domains.names])
    needed = (least * totals[shares > 0] / np.maximum(shares[shares > 0] * totals.sum(), 1e-9)).max(initial=0.0)
    targets = np.maximum(shares * totals.sum() * max(1.0, ROOM * needed if least else 0.0), 1e-9)
    scale = np.maximum(targets, targets.max() * 1e-3)

    stepped = table
    for step in range(1, MOST_STEPS + 1):
        reached, movable = sums(stepped, F.col("rate"), (F.col("rate") > least).cast("double"))
        gaps = targets - reached
        if np.abs(gaps / scale).max() < TOLERANCE or not totals.any():
            break
        # One step size per domain: what raising all its documents would add, or lowering those above the least would take.
        sizes = np.maximum(np.where(gaps > 0, totals, movable), totals * 1e-3 + 1e-9)
        moved = sum((p * float(x) for p, x in zip(chances, gaps / sizes, strict=True)), F.col("rate"))
        stepped = stepped.withColumn("rate", F.greatest(F.lit(float(least)), moved))
        if step % WRITTEN_STEPS == 0:
            stepped, old = staging.keep(stepped), table
            staging.drop(old)
            table = stepped
    else:
        missed = (f"{name} {100 * gap / aim:+.2g}%" for name, gap, aim in zip(domains.names, -gaps, scale, strict=True))
        warnings.warn(f"Word totals by domain miss their targets: {', '.join(missed)}", stacklevel=2)
    table = stepped
    names = F.array(*map(F.lit, domains.names))
    likeliest = F.get(names, (F.array_position(F.array(*chances), F.greatest(*chances) if len(chances) > 1 else chances[0]) - 1).cast("int"))
    return table.select("doc_id", "tokens", likeliest.alias("domain"), F.map_from_arrays(names, F.array(*chances)).alias("chances"), "rate")


def mixed(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat the rows of ``docs`` by their rates: whole parts always, the rest by a hash of doc_id."""
    draw = F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(1 << 20)) / (1 << 20)
    copies = rates.select(F.col("doc_id").alias("id"), F.floor(F.col("rate") + draw).cast("int").alias("copies")).where("copies > 0")

    def repeated(rows: DataFrame) -> DataFrame:
        found = rows.join(copies, F.col("doc_id").eqNullSafe(F.col("id")))
        return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*rows.columns)

    return shielded(docs, repeated, "doc_id")
