"""Stretches of text that repeat themselves, such as stuck generators and pasted boilerplate.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are the
same) that is at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods long and
can't be extended.

1. A run makes windows of ``WINDOW`` words occur twice in its text. Words outside
   such windows are in no run, so only stretches of repeated windows go on; in
   most texts there are none. This loses nothing.
2. A suffix automaton of the stretch is built. Its links form a tree in which the
   path from a prefix to the root holds all endings of that prefix.
3. Words are then appended in order. Each one's path is recoloured with its place
   by a link-cut access, which walks over the segments of one colour. A segment's
   colour tells where the endings in it last ended, so the distance to that place
   is a period whenever the longest of them spans it often enough. Successive
   places with the same start and period form one run.

All accesses together take time in proportion to ``n log n``, whatever the text.

Odd input: a null, empty or blank text has no words and no runs. Each row is
handled on its own, so repeated rows and missing ids do no harm, and no other
columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from situs.llm import words as w

LEAST_WORDS = 24
LEAST_REPEATS = 3
# A run of n words with period q holds n - q words twice, which is at least this.
WINDOW = LEAST_WORDS - LEAST_WORDS // LEAST_REPEATS


def suffix_links(items: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's link and longest length of each state, and the state of each prefix."""
    steps: list[dict[int, int]] = [{}]
    link, length, states, last = [-1], [0], [], 0
    for item in items:
        new, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and item not in steps[at]:
            steps[at][item] = new
            at = link[at]
        if at >= 0:
            found = steps[at][item]
            if length[found] > length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[found]))
                length.append(length[at] + 1)
                link.append(link[found])
                link[found] = copy
                while at >= 0 and steps[at].get(item) == found:
                    steps[at][item] = copy
                    at = link[at]
                found = copy
            link[new] = found
        states.append(new)
        last = new
    return link, length, states


class LastEnds:
    """Where the endings on each path of a link tree last occurred.

    Every segment of one colour is a splay tree ordered by depth; ``up`` leads from
    its root to the node above the segment. The colour is kept at the root.
    """

    def __init__(self, link: list[int]) -> None:
        self.up = link
        self.upper, self.lower = [-1] * len(link), [-1] * len(link)
        self.colour = [-1] * len(link)

    def _lift(self, x: int) -> None:
        """Rotate ``x`` above its parent."""
        up, upper, lower = self.up, self.upper, self.lower
        p = up[x]
        g = up[p]
        if g >= 0 and upper[g] == p:
            upper[g] = x
        elif g >= 0 and lower[g] == p:
            lower[g] = x
        else:
            self.colour[x] = self.colour[p]
        if upper[p] == x:
            child = upper[p] = lower[x]
            lower[x] = p
        else:
            child = lower[p] = upper[x]
            upper[x] = p
        if child >= 0:
            up[child] = p
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        up, upper, lower = self.up, self.upper, self.lower
        while (p := up[x]) >= 0 and (upper[p] == x or lower[p] == x):
            g = up[p]
            if g >= 0 and (upper[g] == p or lower[g] == p):
                self._lift(p if (upper[g] == p) == (upper[p] == x) else x)
            self._lift(x)

    def recolour(self, node: int, place: int) -> list[tuple[int, int]]:
        """Give the path from ``node`` to the root the colour ``place``.

        Returns the old colour and deepest node of each segment on it that had one.
        """
        lower, colour, below, found = self.lower, self.colour, -1, []
        while node >= 0:
            self._splay(node)
            old = colour[node]
            if old >= 0:
                found.append((old, node))
            if lower[node] >= 0:
                colour[lower[node]] = old
            lower[node] = below
            below, node = node, self.up[node]
        colour[below] = place
        return found


def find_runs(items: Sequence[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of each run in a sequence, by start and period."""
    link, length, states = suffix_links(items)
    tree, last = LastEnds(link), {}
    for place, state in enumerate(states):
        for before, node in tree.recolour(state, place):
            period = place - before
            if length[node] >= (LEAST_REPEATS - 1) * period:
                last[place - length[node] - period + 1, period] = place
    found = ((start, place - start + 1, period) for (start, period), place in last.items())
    return sorted(run for run in found if run[1] >= max(LEAST_WORDS, LEAST_REPEATS * run[2]))


def repeated_stretches(words: w.Words) -> dict[int, list[tuple[int, int]]]:
    """For each text with words in repeated windows, the bounds of its stretches of them."""
    hashes, at = w.runs(words, WINDOW)
    text = words.text
    keys = w.mix(hashes + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.append(same, False) | np.append(False, same)]] if len(order) else at
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + WINDOW, -1)
    inside = np.cumsum(edge[:-1]) > 0
    # A stretch ends with its text even if the next text goes on with one.
    first = np.flatnonzero(inside & np.append(True, ~inside[:-1] | (text[1:] != text[:-1]))) if len(text) else at
    last = np.flatnonzero(inside & np.append(~inside[1:] | (text[1:] != text[:-1]), True)) if len(text) else at
    found: dict[int, list[tuple[int, int]]] = {}
    for a, b in zip(first.tolist(), last.tolist()):
        t = int(text[a])
        found.setdefault(t, []).append((a - int(words.first[t]), b + 1 - int(words.first[t])))
    return found


def search_text(words: list[bytes], stretches: list[tuple[int, int]]) -> tuple[list[tuple[int, int, int]], list[bytes]]:
    """The runs of a text, and its words with all but the first period of each run dropped."""
    runs = []
    for a, b in stretches:
        numbers: dict[bytes, int] = {}
        runs += [(a + start, n, q) for start, n, q in find_runs([numbers.setdefault(word, len(numbers)) for word in words[a:b]])]
    edge = [0] * (len(words) + 1)
    for start, n, q in runs:
        edge[start + q] += 1
        edge[start + n] -= 1
    kept, depth = [], 0
    for word, change in zip(words, edge):
        depth += change
        if not depth:
            kept.append(word)
    return runs, kept


def find_periodic_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, ``n_words``, ``runs`` (start, length and period, by start and period) and ``collapsed``.

    Starts count words from 0. ``collapsed`` is the text with each run cut to its
    first period, its words joined by single spaces.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    run = "struct<start: bigint, length: bigint, period: bigint>"
    added = StructType.fromDDL(f"n_words long, runs array<{run}>, collapsed string")
    arrow_runs = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in w.blocks(batch, "text")):
            split = w.split_words(block.column("text"))
            stretches, found, texts = repeated_stretches(split), [], []
            for t, body in enumerate(block.column("text").to_pylist()):
                # bytes.split() cuts at the same separators.
                runs, kept = [], (body or "").encode().split()
                if t in stretches:
                    runs, kept = search_text(kept, stretches[t])
                found.append([{"start": a, "length": n, "period": q} for a, n, q in runs])
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(split.counts.astype(np.int64)), pa.array(found, arrow_runs), pa.array(texts, pa.string())],
                ["id", *added.names],
            )

    return rows.mapInArrow(search, StructType([rows.schema["id"], *added.fields])).withColumnRenamed("id", id)
