"""Words of many texts at once, as numpy arrays over an Arrow column.

A word is a run of characters other than space and the ASCII controls 9 to 13.
Those separators are single bytes in UTF-8, so texts are cut at byte level and
no Python string is made per word. Each word gets a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
# The same separators as a regular expression for Spark's split().
SPACES_REGEX = r"[\x20\x09-\x0D]+"
# Bytes of text handled at once; a longer text is handled alone and whole.
BLOCK_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the bounds of each text; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about ``limit`` bytes together.

    Once all are handled, memory that Arrow keeps for later use goes back to the
    system, as workers live on when a stage needs far less of it.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """Words of a block of texts, in order. ``first`` has one more entry than texts."""

    data: np.ndarray  # all bytes
    bounds: np.ndarray  # of each text, in bytes
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word
    hash: np.ndarray  # 64-bit hash of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = ~inside[1:]
    start = np.flatnonzero(inside & (before | edge[:-1]))
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    first = np.searchsorted(start, bounds, "left")
    if not len(start):
        return Words(data, bounds, start, end, first, np.zeros(0, np.uint64))
    size = end - start
    power = np.full(int(size.max()) + 1, np.uint64(0xD6E8FEB86659FD93))
    power[0] = 1
    power = np.multiply.accumulate(power)
    place = np.arange(len(data), dtype=np.int32)
    place[start[0] :] -= np.repeat(start.astype(np.int32), np.diff(start, append=len(data)))
    value = _BYTE_VALUE[data]
    value *= power[np.where(inside, place, 0)]
    value[~inside] = 0
    total = np.add.reduceat(value, start)
    return Words(data, bounds, start, end, first, mix(total + size.astype(np.uint64) * _STEP))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """64-bit hash of each whole text."""
    data, bounds = text_bytes(texts)
    size = np.diff(bounds)
    power = np.full(int(size.max(initial=0)) + 1, np.uint64(0xD6E8FEB86659FD93))
    power[0] = 1
    power = np.multiply.accumulate(power)
    value = _BYTE_VALUE[data] * power[np.arange(len(data)) - np.repeat(bounds[:-1], size)]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + size.astype(np.uint64) * _STEP)


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` words inside one text, and the index of its first word."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(n, np.uint64)
    for k in range(length):
        value *= np.uint64(0xD6E8FEB86659FD93)
        value += words.hash[k : k + n]
    text = words.text
    whole = np.flatnonzero(text[:n] == text[length - 1 :])
    return mix(value[whole]), whole
