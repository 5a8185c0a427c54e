"""Token counts of documents under a unigram vocabulary."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from stationstats.llm.hashing import texts

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: Pre-tokens whose counts a task remembers; it starts afresh when there are more.
REMEMBERED = 1_000_000
#: Bytes of text whose pre-tokens are sorted together.
SORTED_BYTES = 8 << 20


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece vocabulary, by Zipf's law over its order.

    Control, unknown and byte pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(usual))))
    return {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(usual)}


class Counter:
    """Number of tokens in the best segmentation of pre-tokens (sum of scores, then fewest tokens).

    Pre-tokens are taken in sorted order, which visits their trie depth
    first: the forward scores of a shared prefix are computed once and kept
    for the pre-tokens below it.  A character that no piece covers counts as
    one token for each of its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.per_byte = min(scores.values(), default=0.0) - 10
        self.known: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Count the pre-tokens among ``words`` that aren't known yet."""
        get, longest, last, best = self.scores.get, self.longest, "", [(0.0, 0)]
        for word in sorted(words - self.known.keys()):
            shared = 0
            for a, b in zip(word, last, strict=False):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                before = best[end - 1]
                top = (before[0] + size * self.per_byte, before[1] - size)
                for start in range(max(0, end - longest), end):
                    score = get(word[start:end])
                    if score is not None:
                        before = best[start]
                        one = (before[0] + score, before[1] - 1)
                        if one > top:
                            top = one
                best.append(top)
            self.known[word] = -best[len(word)][1]
            last = word

    def count(self, rows: list[list[str]]) -> list[int]:
        words = set().union(*rows)
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        self.learn(words)
        return [sum(map(self.known.__getitem__, row)) for row in rows]


def with_token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Number of tokens of each document: doc_id and n_tokens, one row per row of ``docs``.

    Texts are split at ASCII white space; each word is segmented with a
    leading space mark.  Null and empty texts have 0 tokens.  Other columns
    are ignored.  The vocabulary travels with the job, so executors need no
    file.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(scores)
        for batch in batches:
            found, rows, size = [], [], 0
            for text in texts(batch.column("text")):
                rows.append([SPACE + word.decode("utf-8", "replace") for word in text.split()])
                size += len(text)
                if size > SORTED_BYTES:
                    found += counter.count(rows)
                    rows, size = [], 0
            found += counter.count(rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")
