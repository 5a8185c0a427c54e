"""Document quality from pairwise preferences: a Bradley-Terry model over surface features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationstats.llm.hashing import SPACED_WORDS, texts, word_pieces

#: Labelled documents that the model is fitted on, at most; chosen by a hash of doc_id.
TRAINING_ROWS = 20_000
PAIRS = 60_000
#: Pairs whose feature differences are held in memory at once.
PAIR_BLOCK = 4_096
STEPS = 300

#: Classes of bytes: letters in three groups, digits, blanks, line ends, each punctuation mark, other bytes.
_marks = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
CLASSES = np.full(256, 5, np.int64)
for _group, _members in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n"]):
    CLASSES[list(_members.encode())] = _group
CLASSES[_marks] = 6 + np.arange(len(_marks))
KINDS = 6 + len(_marks)
#: Pairs of neighbouring classes fall in this many hashed counts.
PAIR_COUNTS = 256
_pair_bucket = (np.arange(KINDS * KINDS) * 2_654_435_761 >> 7) % PAIR_COUNTS
FEATURES = KINDS + PAIR_COUNTS + 5


def features(text: bytes) -> np.ndarray:
    """Shares of byte classes and of their neighbours, word lengths, size and repetition of one text."""
    found = np.zeros(FEATURES)
    if not text:
        return found
    counts, pairs = np.zeros(KINDS), np.zeros(KINDS * KINDS)
    for start in range(0, len(text), 1 << 20):
        kinds = CLASSES[np.frombuffer(text, np.uint8)[start:start + (1 << 20)]]
        counts += np.bincount(kinds, minlength=KINDS)
        pairs += np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    n_words, length, distinct = 0, 0, set()
    for words in word_pieces(text, SPACED_WORDS):
        n_words += len(words)
        length += sum(map(len, words))
        distinct.update(map(xxhash.xxh32_intdigest, words))
    lines = text.split(b"\n")
    found[:KINDS] = np.sqrt(counts / len(text))
    found[KINDS:-5] = np.sqrt(np.bincount(_pair_bucket, pairs, PAIR_COUNTS) / len(text))
    found[-5:] = (np.log1p(n_words) / 10, length / max(n_words, 1) / 10, len(distinct) / max(n_words, 1),
                  len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)) / 10)
    return found


@dataclass(frozen=True)
class Ranking:
    """A fitted model: a document's strength is the weighted sum of its features."""

    weights: np.ndarray
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; 0.5 at the threshold."""
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights - self.threshold, -500, 500)))


def fit(rows: np.ndarray, good: np.ndarray, pairs: int = PAIRS, steps: int = STEPS) -> Ranking:
    """Learn strengths so that preferred documents beat the others.

    The chance that document i is preferred to j is the logistic function of
    the difference of their strengths; the logistic loss over random
    preference pairs is minimised by accelerated gradient steps.  The
    threshold is the quantile of the strengths that separates the labels of
    the training rows best.  Without rows of both labels every document
    scores 0.5 or more when the label is good, else less.
    """
    if not len(good) or good.all() or not good.any():
        return Ranking(np.zeros(FEATURES), -1.0 if good.all() else 1.0)
    rng = np.random.default_rng(7)
    scale = rows.std(axis=0) + 0.01
    better, worse = rng.choice(np.nonzero(good)[0], pairs), rng.choice(np.nonzero(~good)[0], pairs)
    spread = np.zeros((rows.shape[1], rows.shape[1]))
    for start in range(0, pairs, PAIR_BLOCK):
        block = slice(start, start + PAIR_BLOCK)
        gaps = (rows[better[block]] - rows[worse[block]]) / scale
        spread += gaps.T @ gaps
    step = 4 / max(np.linalg.eigvalsh(spread / pairs)[-1], 1e-9)
    weights, pace = np.zeros(rows.shape[1]), np.zeros(rows.shape[1])
    for k in range(steps):
        ahead = weights + k / (k + 3) * pace
        strengths = rows @ (ahead / scale)
        wrong = 1 / (1 + np.exp(np.clip(strengths[better] - strengths[worse], -500, 500)))
        # A row is pushed up by the pairs it should win and down by those it should lose.
        pushed = np.bincount(better, wrong, len(rows)) - np.bincount(worse, wrong, len(rows))
        push = pushed @ rows / scale / pairs - 1e-4 * ahead
        pace = ahead + step * push - weights
        weights = weights + pace
    weights = weights / scale
    strengths = rows @ weights
    order = np.argsort(strengths)
    below = np.concatenate([[0], np.cumsum(np.where(good[order], -1, 1))])
    cut = int(np.argmax(below))
    edges = np.concatenate([[strengths[order[0]] - 1], strengths[order], [strengths[order[-1]] + 1]])
    return Ranking(weights, float((edges[cut] + edges[cut + 1]) / 2))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(text).astype(np.float32).tobytes() for text in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(rows, pa.binary())], ["good", "features"])


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Ranking:
    """Fit the ranking on the documents that ``labels`` (doc_id, quality) marks 1 or 0.

    Rows without an id or a label are left out.  When there are more than
    ``most_rows``, a part of them is chosen by a hash of doc_id.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = most_rows / max(labels.count(), 1)
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("doc_id", (F.col("quality") == 1).alias("good"))
    rows = docs.select("doc_id", "text").join(labels, "doc_id").select("good", "text").mapInArrow(_featured, "good boolean, features binary").toArrow()
    found = np.frombuffer(b"".join(x.as_py() for x in rows.column("features")), np.float32).reshape(-1, FEATURES)
    return fit(found.astype(np.float64), np.array(rows.column("good").to_pylist(), bool))


def with_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """Add score (0 to 1, higher is better) to every row, in place of a column of that name.

    Whole texts are read; null and empty texts get the score of a text
    without any features.
    """
    docs = docs.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(text) for text in texts(batch.column("text"))]).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranking.score(rows))], [*batch.schema.names, "score"])

    return docs.mapInArrow(scored, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))
