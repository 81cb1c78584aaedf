"""Connected components of a graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``id, class_id`` for each id in ``links(a, b)``; a class is named by its least id.

    Alternates two steps until nothing changes: every id links its greater
    neighbours to its least neighbour, then every id links all its smaller
    neighbours to the least of them. Each step is one aggregation and one join,
    the number of rounds grows with the logarithm of the longest path, and each
    round is written to the checkpoint folder, so that no plan grows and a lost
    executor costs one round at most.
    """
    links = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("m < a")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following = small.union(least).distinct().checkpoint()
        changed = following.exceptAll(links).isEmpty() and links.exceptAll(following).isEmpty()
        links = following
        if changed:
            break
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("class_id", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("class_id")).union(roots)
