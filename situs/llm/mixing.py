"""Mixing sources to target weights by packing words into fixed-length blocks.

1. Each source's documents, in id order, are one long run of words, packed into
   blocks of ``BLOCK`` words (the last one may be shorter).
2. A source's target is its weighted share of the budget, at most
   ``MOST_REPEATS`` times its size; what exceeds that is shared anew by weight.
   The target gives the source's number of slots in the mix.
3. Each slot falls to an output shard at random, so a shard's count of a source
   is a multinomial draw while the source's total stays exact.
4. Slot j of a source takes block p(j) of a pseudorandom permutation p of its
   blocks; after each pass over all blocks another permutation starts. Documents
   and the blocks taken are joined by source and place.

All random choices are hashes, so a rerun gives the same mix. Everything is
DataFrame expressions. Prefix sums work on buckets of documents first, so no
task holds a whole source.

Odd input: a null text has no words and none is taken. A null source is a source
of its own, sorted last. A source of empty texts gets no share. Rows that repeat an id, or have none, are documents of
their own. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from situs.llm.words import SPACES_REGEX
from situs.session import ensure_checkpoint_dir

BLOCK = 64
WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_REPEATS = 2
SHARDS = 64
# Rows per bucket of the prefix sums, about.
BUCKET = 256


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES_REGEX, -1), "")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target, slots, blocks`` from ``sizes(source, source_size)``.

    A source stops at its limit if its limit per weight lies below the level at
    which the rest share the rest. Sorted by limit per weight, that level comes
    from running sums, without iterating.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    pick = (F.row_number().over(order) - 1) % len(WEIGHTS)
    ranked = sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in WEIGHTS)), pick)).withColumn(
        "limit", F.col("source_size") * float(MOST_REPEATS)
    )
    ratio = Window.partitionBy(F.lit(0)).orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(whole) * BUDGET - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    share = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / share)
    # The first source below its limit sets the level for all after it.
    common = F.min(F.when(F.col("limit") / F.col("weight") >= F.col("level"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(whole)["level"]
    # A source without words gets no slots.
    share_taken = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * F.col("blocks")
    return level.select(
        "source",
        "source_size",
        F.least("limit", F.coalesce(F.col("weight") * common, F.col("limit"))).alias("target"),
        F.ceil(F.col("source_size") / BLOCK).alias("blocks"),
    ).select("*", F.least(F.round(share_taken), F.col("blocks") * MOST_REPEATS).cast("long").alias("slots"))


def _running(rows: DataFrame, amount: str, by: list[str], order: list[str], into: str, count: int) -> DataFrame:
    """Add ``into``: the sum of ``amount`` over the rows before each, in a pseudorandom order.

    ``by`` are the columns that start a new sum, and ``order`` those that the
    order comes from. Rows are summed within hashed buckets, then the buckets'
    totals are summed, so the work of one large group is spread.
    """
    buckets = max(1, count // BUCKET)
    hashed = rows.withColumn("_h", F.xxhash64(*order)).withColumn("_bucket", F.pmod("_h", F.lit(buckets)))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = (
        hashed.groupBy(*by, "_bucket")
        .agg(F.sum(amount).alias("_total"))
        .select(*(F.col(c).alias(f"_{c}") for c in by), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    )
    inside = Window.partitionBy(*by, "_bucket").orderBy("_h", *order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("_bucket") == F.col("_b")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (
        hashed.withColumn("_before", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(base, same)
        .withColumn(into, F.col("_base") + F.col("_before"))
        .select(*rows.columns, into)
    )


def place_documents(docs: DataFrame) -> DataFrame:
    """Add ``first`` to ``docs(id, source, size, …)``: the words of its source before it."""
    return _running(docs, "size", ["source"], ["id", "size"], "first", docs.select("id").count())


def draw_blocks(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """The mix: one row per slot with its ``shard``, ``source``, ``slot``, ``pass``, ``block`` and ``pieces``.

    A piece names a document by its ``first`` and holds the words ``at`` to
    ``at + n - 1`` of it, counted from 0.
    """
    size, first = F.col("size"), F.col("first")
    pieces = (
        placed.where("size > 0")
        .select("source", "first", "size", F.explode(F.sequence(F.floor(first / BLOCK), F.floor((first + size - 1) / BLOCK))).alias("block"))
        .select("source", "block", "first", F.greatest(F.col("block") * BLOCK - first, F.lit(0)).alias("at"), "size")
        .withColumn("n", F.least(size, (F.col("block") + 1) * BLOCK - first) - F.col("at"))
    )
    blocks = pieces.groupBy("source", "block").agg(F.collect_list(F.struct("first", "at", "n")).alias("pieces"))
    wanted = targets.select(F.col("source").alias("s"), "slots", "blocks")
    passes = blocks.join(F.broadcast(wanted), F.col("source").eqNullSafe(F.col("s"))).where("slots > 0").select(
        "source", "block", "pieces", "slots", "blocks", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / F.col("blocks")))).alias("pass"), F.lit(1).alias("one")
    )
    total = targets.agg(F.sum("slots")).first()[0] or 0
    ranked = _running(passes, "one", ["source", "pass"], ["block", "pass"], "rank", total)
    slot = F.col("pass") * F.col("blocks") + F.col("rank")
    return (
        ranked.withColumn("slot", slot)
        .where("slot < slots")
        .select(F.pmod(F.xxhash64("source", "slot", F.lit("shard")), F.lit(SHARDS)).alias("shard"), "source", "slot", "pass", "block", "pieces")
    )


def _sized(docs: DataFrame, id: str, source: str, text: str, *more: Column) -> DataFrame:
    return docs.select(F.col(id).alias("id"), F.col(source).alias("source"), F.size(text_words(F.col(text))).cast("long").alias("size"), *more)


def _drawn(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sources' targets, and the pieces taken: shard, source, first, pass, at, n."""
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    return targets, draw_blocks(placed, targets).select("shard", "source", "pass", F.explode("pieces").alias("p")).select("shard", "source", "pass", "p.*")


def mix_sizes(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``size``, ``source_size``, ``target`` of its source, ``taken`` words, and the ``shards`` they went to."""
    ensure_checkpoint_dir(docs.sparkSession)
    placed = place_documents(_sized(docs, id, source, text)).checkpoint()
    targets, pieces = _drawn(placed)
    taken = pieces.groupBy("source", "first").agg(F.sum("n").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards")).select(
        F.col("source").alias("s"), F.col("first").alias("f"), "taken", "shards"
    )
    own = F.col("source").eqNullSafe(F.col("s"))
    return (
        placed.join(taken, own & (F.col("first") == F.col("f")) & (F.col("size") > 0), "left")
        .drop("s", "f")
        .join(F.broadcast(targets.withColumnRenamed("source", "s")), own)
        .select(F.col("id").alias(id), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards"))
    )


def mix_documents(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", length: str = "n_chars") -> DataFrame:
    """The mix as documents: one row per document and pass, with the words taken in that pass.

    A document taken whole keeps its text as it is; of another, the taken words
    are joined by spaces. ``length`` is set to the text's number of characters
    if there is such a column. Other columns stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    placed = place_documents(_sized(docs, id, source, text, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")))
    _, pieces = _drawn(placed)
    taken = pieces.groupBy("source", "first", "pass").agg(
        F.sum("n").alias("taken"), F.sort_array(F.collect_list(F.struct("at", "n"))).alias("parts")
    ).select(F.col("source").alias("s"), F.col("first").alias("f"), "taken", "parts")
    words = text_words(F.col("row")[text])
    some = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice("w", (p["at"] + 1).cast("int"), p["n"].cast("int")))), " ")
    mixed = (
        placed.where("size > 0")
        .join(taken, F.col("source").eqNullSafe(F.col("s")) & (F.col("first") == F.col("f")))
        .withColumn("w", F.when(F.col("taken") < F.col("size"), words))
        .withColumn("new", F.when(F.col("taken") < F.col("size"), some).otherwise(F.col("row")[text]))
    )
    changed = {text: F.col("new"), length: F.length("new").cast("long")}
    return mixed.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
