"""Fingerprints of texts: one-permutation MinHash with packed low-order bits.

1. Each run of ``SHINGLE`` words is hashed once. The hash's high bits choose one
   of ``BINS`` bins, and the rest compete for the bin's minimum.
2. An empty bin borrows from the first filled bin in an order of its own that is
   the same for all texts (optimal densification), so two texts that lack the
   same bins borrow alike.
3. Of every bin only the lowest ``BITS`` bits are kept, packed into bytes.

The share of equal bins then estimates the similarity of two texts' sets of
shingles, after a correction for bins that are equal by chance. With 512 bins of
4 bits (256 bytes a text) its standard error is about 0.02.

Odd input: a text of fewer than ``SHINGLE`` words is one shingle. A null, empty or
blank text has the empty fingerprint, which equals itself and is unlike every
other. Rows are handled one by one, so repeated rows and ids do no harm; columns
of the input stay, but for those named like a new one, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from situs.llm.words import blocks, mix, runs, split_words

SHINGLE = 5
BINS = 512
BITS = 4
# Texts whose bins are held at once.
TEXTS_AT_ONCE = 1024
_EMPTY = np.uint32(0xFFFFFFFF)


@cache
def borrowing_order() -> np.ndarray:
    """For each bin, all bins in the order in which it would borrow from them."""
    pairs = np.arange(BINS * BINS, dtype=np.uint64).reshape(BINS, BINS) + np.uint64(1)
    return np.argsort(mix(pairs * np.uint64(0x9E3779B97F4A7C15)), axis=1).astype(np.int32)


def densify(bins: np.ndarray) -> None:
    """Fill the empty bins of each row that has a filled one, in place."""
    filled = bins != _EMPTY
    row, column = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    order = borrowing_order()
    for step in range(BINS):
        if not len(row):
            break
        lender = order[column, step]
        found = filled[row, lender]
        bins[row[found], column[found]] = bins[row[found], lender[found]]
        row, column = row[~found], column[~found]


def fingerprint_texts(texts: pa.Array) -> list[bytes]:
    """The fingerprint of each text of a string column."""
    words = split_words(texts)
    hashes, at = runs(words, SHINGLE)
    text = words.text[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):
        # All words of a short text together, in order.
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE - 1):
            has = words.counts[short] > k
            whole[has] = mix(whole[has] + words.hash[words.first[short[has]] + k])
        hashes, text = np.concatenate([hashes, whole]), np.concatenate([text, short])
    bins = np.full((len(texts), BINS), _EMPTY)
    slot = text * BINS + (hashes >> np.uint64(32)).astype(np.int64) % BINS
    np.minimum.at(bins.reshape(-1), slot, np.minimum(hashes.astype(np.uint32), _EMPTY - np.uint32(1)))
    densify(bins)
    # Spread each minimum anew in each bin, or bins that borrowed the same one would be equal by chance together.
    spread = mix(bins + (np.arange(1, BINS + 1, dtype=np.uint64) << np.uint64(32)))
    low = (spread & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    packed = np.packbits(np.unpackbits(low[:, :, None], axis=2, bitorder="little", count=BITS).reshape(len(low), -1), axis=1)
    return [p.tobytes() if n else b"" for p, n in zip(packed, words.counts)]


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a binary fingerprint column for each text column: ``columns`` maps new names to text columns.

    The text columns fingerprinted are dropped, as most uses need them no longer.
    """
    texts = set(columns.values())
    kept = [c for c in docs.columns if c not in texts and c not in columns]
    rows = docs.select(*(F.col(f"`{c}`") for c in (*kept, *sorted(texts))))
    schema = StructType([*(rows.schema[c] for c in kept), *(StructField(c, BinaryType()) for c in columns)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # Blocks are cut by the first text column; the others of a row are handled with it.
            for block in blocks(whole, next(iter(columns.values()))):
                for a in range(0, block.num_rows, TEXTS_AT_ONCE):
                    part = block.slice(a, TEXTS_AT_ONCE)
                    new = [pa.array(fingerprint_texts(part.column(c)), pa.binary()) for c in columns.values()]
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], schema.names)

    return rows.mapInArrow(add, schema)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated similarity (0 to 1) of the texts behind two fingerprint columns."""
    out = np.array([float(a == b) for a, b in zip(left, right)])
    both = np.flatnonzero([bool(a) and bool(b) for a, b in zip(left, right)])
    if len(both):
        a, b = (np.frombuffer(b"".join(s.iloc[both]), np.uint8).reshape(len(both), -1) for s in (left, right))
        differing = np.unpackbits(a ^ b, axis=1).reshape(len(both), BINS, BITS).any(axis=2)
        chance = 0.5**BITS
        out[both] = np.clip((1 - differing.mean(axis=1) - chance) / (1 - chance), 0, 1)
    return pd.Series(out)
