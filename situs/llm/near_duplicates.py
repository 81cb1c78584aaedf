"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its shingles, runs of five words (a shorter
text is one shingle). A shingle weighs its number of occurrences times the mean
inverse document frequency of its words. Improved consistent weighted sampling
draws ``SAMPLES`` shingles per document such that two documents agree in a
sample with the probability of their weighted Jaccard similarity.

1. Texts that are equal become one class member at once (by SHA-256).
2. Each band of samples gives keys of growing length. Documents that share a
   key are first linked to one of them, the one that shares most keys with others
   and so is likely the original of edited copies. The longer keys split groups
   that merely share a passage into groups of truly similar texts.
3. Links whose samples agree too rarely are dropped, the rest are verified by
   the exact weighted Jaccard similarity of the two whole texts.
4. Documents that share a key and are not yet connected are compared with each
   other, in blocks of bounded size, and their links verified in the same way.
   Together, every two documents that share a key are connected or compared.
5. Connected components of the verified links are the classes.

Word frequencies are kept in ``COUNTERS`` hashed counters, whatever the size of
the corpus; words that share a counter share its count, alike in all texts.

Odd input: a null text, or one without words, is a class of its own. Rows that
repeat an id are one document, near to whatever any of them is near to, and rows
without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from situs.llm.graph import components
from situs.llm.words import Words, blocks, mix, runs, split_words
from situs.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 4
SAMPLES = BANDS * ROWS
# Samples after its own that lengthen a band's key, for each of its keys.
KEY_LENGTHS = (4, 7)
# Samples of a similar pair agree less often than this once in several thousand pairs.
LEAST_AGREEMENT = 0.6
COUNTERS = 1 << 18
# Ids of dropped documents that are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
# Documents on either side of a block whose samples are compared, and pairs compared at once.
BLOCK_DOCUMENTS = 512
BLOCK_PAIRS = 1 << 15
# Text sampled at once; small enough for the arrays to stay in a core's cache.
SAMPLED_BYTES = 1 << 20


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by hashed word counter, from all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(COUNTERS, np.int64), 0
        for batch in (b for whole in batches for b in blocks(whole, "text")):
            w = split_words(batch.column("text"))
            slot = w.text * COUNTERS + (w.hash % np.uint64(COUNTERS)).astype(np.int64)
            slot.sort()
            slot = slot[np.diff(slot, prepend=-1) > 0]
            total += np.bincount(slot % COUNTERS, minlength=COUNTERS)
            texts += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(total[used], texts))], ["slot", "n"]
        )

    sums = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(COUNTERS)
    known = sums[sums["slot"] >= 0]
    found[known["slot"]] = known["n"]
    texts = sums.loc[sums["slot"] < 0, "n"].sum()
    return (1 + np.log((1 + texts) / (1 + found))).astype(np.float32)


def weighted_shingles(w: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and weight of each different shingle, by text and hash."""
    idf = weights[(w.hash % np.uint64(COUNTERS)).astype(np.int64)]
    shingle, at = runs(w, SHINGLE)
    mean = sum(idf[at + k] for k in range(SHINGLE)) / np.float32(SHINGLE) if len(at) else np.zeros(0, np.float32)
    text = w.text[at]
    short = np.flatnonzero((w.counts > 0) & (w.counts < SHINGLE))
    if len(short):
        size, begin = w.counts[short], w.first[short]
        value, total = np.zeros(len(short), np.uint64), np.zeros(len(short), np.float32)
        for k in range(SHINGLE - 1):
            more = size > k
            word = begin[more] + k
            value[more] = mix(value[more] + w.hash[word])
            total[more] += idf[word]
        text, shingle, mean = np.append(text, short), np.append(shingle, value), np.append(mean, total / size)
    order = np.lexsort((shingle, text))
    text, shingle, mean = text[order], shingle[order], mean[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    head = np.flatnonzero(fresh)
    return text[head], shingle[head], mean[head] * np.diff(head, append=len(text)).astype(np.float32)


def _uniform(hash: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Two floats in (0, 1) per hash and salt."""
    x = (hash ^ np.uint64(salt)) * np.uint64(0x9FB21C651E98DF25)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x9FB21C651E98DF25)
    halves = x.view(np.uint32)
    scale, half = np.float32(2.0**-24), np.float32(0.5)
    return tuple(((halves[k::2] >> np.uint32(8)).astype(np.float32) + half) * scale for k in (0, 1))


def draw_samples(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """``SAMPLES`` consistent weighted samples of each text, as 32-bit values.

    A sample names the drawn shingle and the level of its weight, as both must
    agree for the collision probability to be the weighted Jaccard similarity.
    """
    out = np.zeros((texts, SAMPLES), np.int32)
    if not len(text):
        return out
    head = np.flatnonzero(np.diff(text, prepend=-1))
    own, size, level = text[head], np.diff(head, append=len(text)), np.log(weight)
    for k in range(SAMPLES):
        salts = mix(np.arange(3 * k + 1, 3 * k + 4, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        u = [v for salt in salts for v in _uniform(shingle, int(salt))]
        r = -np.log(u[0] * u[1])
        t = np.floor(level / r + u[2])
        a = np.log(-np.log(u[3] * u[4])) - r * (t - u[2]) - r
        least = np.repeat(np.minimum.reduceat(a, head), size)
        drawn = np.flatnonzero(a == least)
        drawn = drawn[np.diff(text[drawn], prepend=-1) > 0]
        out[own, k] = (mix(shingle[drawn] + t[drawn].astype(np.int64).astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out


def _signed(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """One row per document with words: id, samples and the SHA-256 of its text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, "text", SAMPLED_BYTES)):
            w = split_words(batch.column("text"))
            samples = draw_samples(*weighted_shingles(w, shared.value), batch.num_rows)
            out = pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copy"), pa.FixedSizeListArray.from_arrays(pa.array(samples.ravel()), SAMPLES).cast(pa.list_(pa.int32()))],
                ["id", "copy", "samples"],
            )
            yield out.filter(pa.array(w.counts > 0))

    return docs.select("id", F.unhex(F.sha2("text", 256)).alias("copy"), "text").mapInArrow(
        sign, f"id {docs.schema['id'].dataType.simpleString()}, copy binary, samples array<int>"
    )


def _verified(pairs: DataFrame, docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The pairs whose whole texts reach the similarity."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for c in blocks(whole, "text_a") for b in blocks(c, "text_b")):
            text, shingle, weight = (
                np.concatenate(x)
                for x in zip(*(weighted_shingles(split_words(batch.column(c)), shared.value) for c in ("text_a", "text_b")))
            )
            order = np.lexsort((shingle, text))
            text, shingle, weight = text[order], shingle[order], weight[order]
            same = np.flatnonzero((text[1:] == text[:-1]) & (shingle[1:] == shingle[:-1]))
            common = np.bincount(text[same], np.minimum(weight[same], weight[same + 1]), batch.num_rows)
            total = np.bincount(text, weight, batch.num_rows) - common
            yield batch.select(["a", "b"]).filter(pa.array(common >= (SIMILARITY - 1e-6) * total))

    kind = pairs.schema["a"].dataType.simpleString()
    by_id = docs.select("id", "text")
    return (
        pairs.join(by_id.toDF("a", "text_a"), "a")
        .join(by_id.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, f"a {kind}, b {kind}")
    )


def _shared_keys(signed: DataFrame) -> DataFrame:
    """``id, key`` for each band and key length, of keys that several documents share."""
    keys = signed.select(
        "id",
        F.explode(
            F.array(
                *(
                    F.xxhash64(F.lit(band * 100 + length), *(F.get("samples", (band * ROWS + k) % SAMPLES) for k in range(length)))
                    for band in range(BANDS)
                    for length in KEY_LENGTHS
                )
            )
        ).alias("key"),
    )
    return keys.join(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key")


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of batches sorted by ``block``, cut anew so that no block is divided."""
    rest: list[pa.RecordBatch] = []
    for batch in (b for b in batches if b.num_rows):
        block = batch.column("block").to_numpy()
        if rest and block[0] != rest[-1].column("block")[0].as_py():
            yield pa.concat_batches(rest)
            rest = []
        # The last block may go on in the next batch.
        cut = int(np.searchsorted(block, block[-1]))
        if cut:
            yield pa.concat_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.concat_batches(rest)


def _likely_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of both sides of a block, of different classes, whose samples agree often enough; by left row."""
    block, side, group = (batch.column(c).to_numpy() for c in ("block", "side", "class"))
    samples = batch.column("samples").flatten().to_numpy().reshape(-1, SAMPLES)
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    first, last = np.searchsorted(right, left), np.searchsorted(right, np.searchsorted(block, block[left], "right"))
    part = np.cumsum(last - first) // BLOCK_PAIRS
    for k in np.split(np.arange(len(left)), np.flatnonzero(np.diff(part)) + 1):
        size = last[k] - first[k]
        a = np.repeat(left[k], size)
        b = right[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[k], size)]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        likely = (samples[a] == samples[b]).sum(axis=1) >= int(LEAST_AGREEMENT * SAMPLES)
        yield a[likely], b[likely]


def _with_likely_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _whole_blocks(batches):
        found = np.zeros(batch.num_rows, bool)
        for a, b in _likely_pairs(batch):
            found[a] = found[b] = True
        yield batch.filter(pa.array(found))


def _links_in_blocks(batch: pa.RecordBatch, weights: np.ndarray) -> pa.RecordBatch:
    """Links ``a, b`` that connect all similar texts of each block, by their exact similarity."""
    parts, texts = [], 0
    for part in blocks(batch, "text"):
        text, shingle, weight = weighted_shingles(split_words(part.column("text")), weights)
        parts.append((text + texts, shingle, weight))
        texts += part.num_rows
    text, shingle, weight = (np.concatenate(x) for x in zip(*parts))
    values, shingle = np.unique(shingle, return_inverse=True)
    first = np.searchsorted(text, np.arange(texts + 1))
    total = np.bincount(text, weight, texts)
    block = batch.column("block").to_numpy()
    label = np.unique(np.stack([block, batch.column("class").to_numpy()]), axis=1, return_inverse=True)[1].ravel()
    own, links = np.zeros(len(values), np.float32), []
    for lefts, rights in _likely_pairs(batch):
        cuts = np.flatnonzero(np.diff(lefts, prepend=-1))
        for a, b in zip(lefts[cuts], np.split(rights, cuts[1:])):
            b = b[label[b] != label[a]]
            if not len(b):
                continue
            mine = slice(first[a], first[a + 1])
            own[shingle[mine]] = weight[mine]
            size = first[b + 1] - first[b]
            begin = np.cumsum(size) - size
            at = np.arange(size.sum()) + np.repeat(first[b] - begin, size)
            common = np.add.reduceat(np.minimum(own[shingle[at]], weight[at]), begin, dtype=np.float64)
            own[shingle[mine]] = 0
            near = b[common >= (SIMILARITY - 1e-6) * (total[a] + total[b] - common)]
            joined, once = np.unique(label[near], return_index=True)
            links += [(a, x) for x in near[once]]
            here = slice(*np.searchsorted(block, [block[a], block[a] + 1]))
            label[here][np.isin(label[here], joined)] = label[a]
    rows = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(x)) for x in rows.T], ["a", "b"])


def _links_apart(shared: DataFrame, classes: DataFrame, signed: DataFrame, docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Verified links between documents that share a key and are in different classes.

    In each key, the documents outside its largest class are compared with all.
    Both sides are dealt to blocks, so that no task depends on the size of a key,
    and a block gives no more links than connect its classes.
    """
    members = shared.join(classes, "id", "left").select("key", "id", F.xxhash64(F.coalesce("class_id", "id")).alias("class"))
    sizes = members.groupBy("key", "class").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "class"))["class"].alias("largest"), F.sum("n").alias("n"), F.max("n").alias("most"))

    def parts(n: Column) -> Column:
        return F.ceil(n / BLOCK_DOCUMENTS).cast("int")

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    apart = largest.where("n > most").select("key", "largest", parts(F.col("n") - F.col("most")).alias("lefts"), parts(F.col("n")).alias("rights"))
    rows = members.join(apart, "key")
    left = rows.where("class <> largest").select("key", "id", "class", F.lit(0).alias("side"), own("lefts").alias("i"), each("rights").alias("j"))
    right = rows.select("key", "id", "class", F.lit(1).alias("side"), each("lefts").alias("i"), own("rights").alias("j"))
    dealt = left.unionByName(right).select(F.xxhash64("key", "i", "j").alias("block"), "side", "class", "id").join(signed, "id")
    dealt = dealt.repartition("block").sortWithinPartitions("block", "side")
    likely = dealt.mapInArrow(_with_likely_pair, dealt.schema).checkpoint()
    shared_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_blocks(batches):
            yield _links_in_blocks(batch, shared_weights.value)

    kind = docs.schema["id"].dataType.simpleString()
    texts = docs.select("id", "text").join(likely.select("id").distinct(), "id", "left_semi")
    return likely.join(texts, "id").repartition("block").sortWithinPartitions("block", "side").mapInArrow(link, f"a {kind}, b {kind}")


def near_duplicate_classes(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id`` (the least id of its class) and ``class_size``."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    weights = word_weights(docs)
    signed = _signed(docs, weights).checkpoint()
    first = signed.groupBy("copy").agg(F.min("id").alias("id"))
    members = signed.select("id", "copy").join(first.withColumnRenamed("id", "first"), "copy")
    members = members.groupBy("id").agg(F.min("first").alias("first"))
    signed = signed.join(first.select("id"), "id", "left_semi").select("id", "samples")

    shared = _shared_keys(signed).checkpoint()
    # The same order for all keys makes few different leaders.
    order = F.struct("others", F.xxhash64("id").alias("h"), F.col("id").alias("id"))
    ranked = shared.join(shared.groupBy("id").agg(F.sum("n").alias("others")), "id")
    leaders = ranked.groupBy("key").agg(F.max(order)["id"].alias("b"))
    pairs = shared.join(leaders, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    agree = F.aggregate(F.zip_with("x", "y", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, v: s + v)
    likely = (
        pairs.join(signed.toDF("a", "x"), "a")
        .join(signed.toDF("b", "y"), "b")
        .where(agree >= int(LEAST_AGREEMENT * SAMPLES))
        .select("a", "b")
    )
    classes = components(_verified(likely, docs, weights))
    more = _links_apart(shared, classes, signed, docs, weights)
    classes = components(classes.toDF("a", "b").union(more))
    label = F.coalesce("class_id", "first", "id")
    labelled = (
        docs.select("id")
        .distinct()
        .join(members, "id", "left")
        .join(classes.withColumnRenamed("id", "first"), "first", "left")
        .select("id", label.alias("class_id"))
    )
    sizes = labelled.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return labelled.join(sizes, "class_id").select(F.col("id").alias(id), "class_id", "class_size")


def first_of_each_class(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose document has the least id of its class, and those without an id."""
    ensure_checkpoint_dir(docs.sparkSession)
    classes = near_duplicate_classes(docs, id, text)
    others = classes.where(F.col(id) != F.col("class_id")).select(F.col(id)).checkpoint()
    # A short list of ids is sent to all tasks, so that whole documents need no shuffle.
    if others.count() <= BROADCAST_IDS:
        others = F.broadcast(others)
    return docs.join(others, id, "left_anti")
