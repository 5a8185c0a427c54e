"""Word and shingle hashes of whole texts, inside tasks, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Texts are split in pieces of about this many bytes, so that a very long one needs little extra memory.
PIECE = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
#: Byte tables for bytes.translate: separators become blanks, A-Z become lower case.
SPACED_WORDS = bytes(0x20 if b == 0x20 or 0x09 <= b <= 0x0D else _LOWER[b] for b in range(256))
ALPHANUMERIC_WORDS = bytes(
    _LOWER[b] if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= _LOWER[b] <= 0x7A else 0x20 for b in range(256))


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each value; null counts as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def word_pieces(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, in lists that cover about PIECE bytes each."""
    start = 0
    clean = text.translate(table)
    while start < len(clean):
        end = clean.find(b" ", start + PIECE)
        end = len(clean) if end < 0 else end
        yield clean[start:end].split()
        start = end


def word_hashes(text: bytes, table: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``."""
    parts = [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) for words in word_pieces(text, table)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of a multiplicative hash)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; all words as one run when there are fewer, none for none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * STEP + words[k:k + len(total)]
    return mixed(total + np.uint64(size))
