"""Benchmark decontamination by winnowing.

Words are runs of digits, letters a to z (A to Z are lowered) and all characters
beyond ASCII. A window is ``WINDOW`` consecutive words of a benchmark item; an
item with fewer words is one window. Each window is represented by the least
hash of its ``GRAM``-word runs, so a text that holds the window selects the same
run as fingerprint: every shared window is found, whatever surrounds it.
Fingerprints of documents are joined with those of the benchmark, matches are
extended to the windows around them, and these are compared word by word.

Everything is DataFrame expressions. The fingerprints of the benchmark are
broadcast only if there are at most ``BROADCAST_FINGERPRINTS``; beyond that the
same join shuffles.

Odd input: a null text has no words and no window. Rows that share an id, null
included, are one document: each reports its own words and the hits of all.
Items that repeat an id count once. Empty tables give no hits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
GRAM = 5
SPREAD = WINDOW - GRAM + 1  # runs in a window
BROADCAST_FINGERPRINTS = 500_000
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS, -1), "")


def _grams(words: Column, length: int) -> Column:
    """Hash of each run of ``length`` words."""
    n = F.size(words) - length + 1
    return F.when(
        n > 0, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, length)))
    ).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(items: DataFrame, id: str = "item_id", text: str = "text") -> DataFrame:
    """Each different window: its ``words``, ``size``, ``fingerprint`` and the ``items`` that hold it."""
    rows = items.select(F.col(id).cast("string").alias("item"), plain_words(F.col(text)).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(WINDOW))
    windows = rows.select(
        "item",
        size.alias("size"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - size + 1), lambda i: F.slice("w", i, size))).alias("words"),
    )
    fingerprint = F.when(F.col("size") == WINDOW, F.array_min(_grams(F.col("words"), GRAM))).otherwise(F.xxhash64("words"))
    return (
        windows.groupBy("words", "size")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .withColumn("fingerprint", fingerprint)
    )


def _least(grams: Column) -> Column:
    """The fingerprint of each window: the least of its runs' hashes."""
    return F.transform(F.sequence(F.lit(1), F.size(grams) - SPREAD + 1), lambda i: F.array_min(F.slice(grams, i, SPREAD)))


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences of benchmark windows in ``docs(id, w)``: id, start, size, items.

    Each fingerprint carries the words around it, so no text is read twice.
    """
    checked = windows.select("fingerprint").distinct()
    few = checked.limit(BROADCAST_FINGERPRINTS + 1).count() <= BROADCAST_FINGERPRINTS
    known = F.broadcast(checked) if few else checked
    full = docs.where(F.size("w") >= WINDOW).withColumn("g", _grams(F.col("w"), GRAM)).withColumn("m", _least(F.col("g")))
    # One row where the fingerprint changes, and at least one every SPREAD windows.
    starts = F.filter(
        F.sequence(F.lit(1), F.size("m")), lambda i: (i % SPREAD == 1) | (F.get("m", i - 1) != F.get("m", i - 2))
    )
    near = full.select(
        "id",
        F.explode(
            F.transform(
                starts,
                lambda i: F.struct(
                    F.get("m", i - 1).alias("fingerprint"), i.alias("start"), F.slice("w", i, WINDOW + SPREAD - 1).alias("w")
                ),
            )
        ).alias("f"),
    ).select("id", "f.*")
    matched = near.join(known, "fingerprint", "left_semi").select(
        "id",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("w") - WINDOW + 1),
                lambda i: F.struct((F.col("start") + i - 1).alias("start"), F.slice("w", i, WINDOW).alias("words")),
            )
        ).alias("f"),
    )
    candidates = [matched.select("id", "f.*").distinct()]
    # Items below the window size: runs of exactly their lengths, of which there are fewer than WINDOW.
    for size in sorted(r["size"] for r in windows.where(F.col("size") < WINDOW).select("size").distinct().collect()):
        short = F.transform(_grams(F.col("w"), size), lambda h, i: F.struct(h.alias("fingerprint"), (i + 1).alias("start"), F.slice("w", i + 1, size).alias("words")))
        candidates.append(docs.select("id", F.explode(short).alias("f")).select("id", "f.*").join(known, "fingerprint", "left_semi").select("id", "start", "words"))
    return reduce(DataFrame.unionByName, candidates).join(windows.select("words", "size", "items"), "words").select("id", "start", "size", "items")


def find_contamination(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Per row of ``docs``: id, ``n_words``, ``n_hit`` words inside benchmark windows, and the ``items`` found."""
    rows = docs.select(F.col(id).alias("id"), plain_words(F.col(text)).alias("w"))
    found = find_windows(rows, benchmark_windows(items, item_id, item_text).persist())
    # Words in the union of the windows: each adds what lies beyond the end reached so far.
    covered = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda s, x: F.struct(
            (s["hit"] + F.greatest(F.lit(0), x["start"] + x["size"] - F.greatest(s["end"], x["start"]))).alias("hit"),
            F.greatest(s["end"], x["start"] + x["size"]).alias("end"),
        ),
        lambda s: s["hit"].cast("long"),
    )
    hits = (
        found.groupBy("id")
        .agg(F.collect_set(F.struct("start", "size")).alias("spans"), F.collect_set("items").alias("items"))
        .select(F.col("id").alias("hit_id"), covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )
    return (
        rows.select("id", F.size("w").cast("long").alias("n_words"))
        .join(hits, F.col("id").eqNullSafe(F.col("hit_id")), "left")
        .select(
            F.col("id").alias(id),
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def without_contaminated(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose document holds no benchmark window."""
    found = find_contamination(docs, items, id, text).where("n_hit > 0").select(F.col(id).alias("hit_id")).distinct()
    return docs.join(found, docs[id].eqNullSafe(found["hit_id"]), "left_anti")
