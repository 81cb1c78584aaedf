"""Removal of passages that an earlier document holds already.

A word goes if it lies in a window of ``WINDOW`` words whose sequence also
starts in a document with a smaller id. Windows are found in sharded full-text
indexes:

1. The anchor of a window is the least hash of its ``GRAM``-word runs. Equal
   windows have equal anchors, and neighbouring windows mostly share theirs.
   Anchors that occur in one document only are counted out; they hold most of
   the text.
2. The stretches of words around the other anchors are dealt to shards by
   anchor, so equal windows meet and every stretch is searched in one shard.
3. A shard indexes its different stretches piece by piece (``text_index``) and
   searches each stretch's windows in it by backward search. A window is
   reported for all documents but the first that has it.

Stretches reach a shard in anchor and id order and are handled in blocks. If one
anchor's stretches exceed a block, only its different stretches are carried on.

Odd input: a null text has no words. A document without an id is kept whole and
not compared. Rows that repeat an id count as one document: they don't repeat
each other, and lose the words at all places that any of them loses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from situs.llm.text_index import TextIndex
from situs.llm.words import Words, blocks, mix, split_words

WINDOW = 13
GRAM = 5
BLOCK_BYTES = 6 << 20


def window_anchors(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of one text with one anchor: the anchor, first window and last window."""
    n, text = len(w.hash) - WINDOW + 1, w.text
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    gram = np.zeros(len(w.hash) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        gram *= np.uint64(0xD6E8FEB86659FD93)
        gram += w.hash[k : k + len(gram)]
    gram = mix(gram)
    least = gram[:n].copy()
    for k in range(1, WINDOW - GRAM + 1):
        np.minimum(least, gram[k : k + n], out=least)
    whole = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
    # 48 bits are enough to tell anchors apart and take less room in the shuffle.
    anchor, own = (least[whole] >> np.uint64(16)).view(np.int64), text[whole]
    fresh = np.ones(len(whole), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (own[1:] != own[:-1])
    head = np.flatnonzero(fresh)
    return anchor[head], whole[head], whole[np.append(head[1:], len(whole))[: len(head)] - 1]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b for whole in batches for b in blocks(whole, "text")):
        w = split_words(batch.column("text"))
        anchor, first, _ = window_anchors(w)
        text = w.text[first]
        order = np.lexsort((anchor, text))
        anchor, text = anchor[order], text[order]
        fresh = np.ones(len(text), bool)
        fresh[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(anchor[fresh]), batch.column("id").take(pa.array(text[fresh]))], ["anchor", "id"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of words around the anchors listed in ``shared``."""
    for batch in (b for whole in batches for b in blocks(whole, "text")):
        w = split_words(batch.column("text"))
        anchor, first, last = window_anchors(w)
        known = batch.column("shared").flatten().to_numpy(zero_copy_only=False)
        used = np.flatnonzero(np.isin(anchor, known))
        anchor, first, last = anchor[used], first[used], last[used]
        text, data = w.text[first], w.data.tobytes()
        words = [data[a:b] for a, b in zip(w.start[first].tolist(), w.end[last + WINDOW - 1].tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), batch.column("id").take(pa.array(text)), pa.array(first - w.first[text]), pa.array(words, pa.binary())],
            ["anchor", "id", "start", "words"],
        )


def earliest(stretches: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least id with each window of the stretches, and the index of each stretch's first window."""
    w = split_words(stretches)
    _, symbol = np.unique(w.hash, return_inverse=True)
    part = w.text
    symbols = np.zeros(len(symbol) + len(ids), np.int64)
    place = np.arange(len(symbol)) + part
    symbols[place] = symbol + 1
    index = TextIndex(symbols, WINDOW)
    begin = np.flatnonzero(part[: len(part) - WINDOW + 1] == part[WINDOW - 1 :])
    low, high = index.search([symbols[place[begin] + k] for k in range(WINDOW)])
    least = ids[part[begin]]
    # Windows that occur more than once share a range of the index; its least id is taken once.
    several = np.flatnonzero(high - low > 1)
    if len(several):
        owner = ids[np.searchsorted(place[w.first[:-1]], index.order, "right") - 1]
        heads, one, which = np.unique(low[several], return_index=True, return_inverse=True)
        cuts = np.stack([heads, high[several][one]], axis=1).ravel()
        least[several] = np.minimum.reduceat(np.append(owner, owner[-1]), cuts)[::2][which]
    return least, np.searchsorted(begin, w.first)


def _repeats(block: pa.Table, carried: int) -> tuple[pa.RecordBatch, pa.Table]:
    """Repeated places in a block whose first ``carried`` rows are only compared with; and its different stretches."""
    coded = block.column("words").combine_chunks().dictionary_encode()
    which, ids = coded.indices.to_numpy(), block.column("id").to_numpy()
    least = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(least, which, ids)
    first_id, first = earliest(coded.dictionary.cast(pa.string()), least)
    size = np.diff(first)[which]
    row = np.repeat(np.arange(len(which)), size)
    step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    found = np.flatnonzero((first_id[first[which][row] + step] < ids[row]) & (row >= carried))
    row, step = row[found], step[found]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1)
    head = np.flatnonzero(fresh)
    tail = np.append(head[1:], len(row))[: len(head)] - 1
    start = block.column("start").to_numpy()[row[head]]
    places = pa.RecordBatch.from_arrays(
        [pa.array(ids[row[head]]), pa.array(start + step[head]), pa.array(start + step[tail] + WINDOW)], ["id", "start", "end"]
    )
    _, once = np.unique(which, return_index=True)
    return places, block.take(pa.array(np.sort(once)))


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size, carried = [], 0, 0

    def search(table: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        return _repeats(table, carried)

    for batch in (b for whole in batches for b in blocks(whole, "words", BLOCK_BYTES)):
        held.append(batch)
        size += batch.column("words").nbytes
        if size < BLOCK_BYTES:
            continue
        table = pa.Table.from_batches(held)
        anchor = table.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1]))
        if cut:
            places, _ = search(table.slice(0, cut))
            rest, carried = table.slice(cut), 0
        else:
            places, rest = search(table)
            carried = rest.num_rows
        yield places
        held, size = rest.combine_chunks().to_batches(), 0
    if held:
        yield search(pa.Table.from_batches(held))[0]


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words at the listed places."""
    for batch in (b for whole in batches for b in blocks(whole, "text")):
        w = split_words(batch.column("text"))
        change = np.zeros(len(w.hash) + 1, np.int64)
        places = batch.column("places")
        text = np.repeat(np.arange(batch.num_rows), [len(p) if p.is_valid else 0 for p in places])
        start, end = (places.flatten().field(k).to_numpy(zero_copy_only=False) + w.first[text] for k in (0, 1))
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
        gone = np.cumsum(change)[:-1] > 0
        removed = np.bincount(w.text[gone], minlength=batch.num_rows)
        data, kept = w.data.tobytes(), []
        for t in range(batch.num_rows):
            own = np.arange(w.first[t], w.first[t + 1])[~gone[w.first[t] : w.first[t + 1]]]
            kept.append(b" ".join([data[a:b] for a, b in zip(w.start[own].tolist(), w.end[own].tolist())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(w.counts), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"]
        )


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by spaces. Ids are whole numbers."""
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    anchors = rows.where("id IS NOT NULL").mapInArrow(_anchors, "anchor long, id long")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("anchor")
    marked = anchors.join(shared, "anchor", "left_semi").groupBy("id").agg(F.collect_set("anchor").alias("shared"))
    # Both joins with the texts are left joins on id, so that Spark shuffles the texts once.
    stretches = rows.join(marked, "id", "left").mapInArrow(_stretches, "anchor long, id long, start long, words binary")
    places = (
        stretches.repartition("anchor")
        .sortWithinPartitions("anchor", "id")
        .mapInArrow(_search_shard, "id long, start long, `end` long")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("places"))
    )
    schema = StructType([rows.schema["id"], *StructType.fromDDL("n_words bigint, n_removed bigint, kept string").fields])
    return rows.join(places, "id", "left").mapInArrow(_without, schema).withColumnRenamed("id", id)
