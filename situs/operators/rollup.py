"""Totals and reports over counts: roll-ups, role-merged totals, top keys,
per-situation profiles and key export in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from situs.functions.catalog import DIMS, LABELS
from situs.functions.columns import render_key, second_label, values_text
from situs.operators.situations import alert_totals, unit_counts
from situs.session import ensure_checkpoint_dir


def rollup_counts(counts: DataFrame) -> DataFrame:
    """Drop the time from stored counts and sum ``cnt`` per situation and key.

    Works on per-second or window counts alike; the rows passed in decide the
    period and nothing is de-duplicated.
    """
    return counts.groupBy("situation", *DIMS).agg(F.sum("cnt").alias("cnt"))


def merge_counts(*count_tables: DataFrame) -> DataFrame:
    """Bag union of count tables (any time scope), totalled per situation and key."""
    if not count_tables:
        raise ValueError("at least one count table is required")
    rows = [t.select("situation", *DIMS, F.col("cnt").cast("long").alias("cnt")) for t in count_tables]
    union = rows[0]
    for other in rows[1:]:
        union = union.unionByName(other)
    return rollup_counts(union)


def role_merged_totals(alerts: DataFrame) -> DataFrame:
    """Whole-table totals rendered by their values only, without the situation.

    Equal value text from different situations merges, so a host's totals as
    source (S3-1) and as target (S3-2) add up, as do a network's S3-4 and S3-5.
    """
    totals = alert_totals(alerts)
    return totals.groupBy(values_text().alias("key")).agg(F.sum("cnt").alias("cnt"))


def top_keys_per_situation(alerts: DataFrame, k: int) -> DataFrame:
    """For each situation, the ``k`` keys with the most alerts over the whole table.

    Ties are broken by the key columns in catalog order, compared as UTF-8
    bytes. A ``row_number() <= k`` filter lets Spark keep only ``k`` rows per
    situation inside each map task before the shuffle, so even a situation
    with billions of keys sends ``k`` rows per task to its final ranking.
    """
    k = int(k)
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    totals = alert_totals(alerts)
    order = Window.partitionBy("situation").orderBy(F.col("cnt").desc(), *[F.col(d).asc() for d in DIMS])
    ranked = totals.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= k).select("situation", "rank", *DIMS, "cnt")


def situation_profile(alerts: DataFrame) -> DataFrame:
    """Per situation: how many per-second keys there are and how many alerts they count.

    All 14 labels appear, with zeros where a situation has no keys. The
    summary has at most one row per label, so it is broadcast.
    """
    spark = alerts.sparkSession
    per_situation = unit_counts(alerts).groupBy("situation").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("cnt").alias("alerts")
    )
    labels = spark.createDataFrame([(label,) for label in LABELS], "situation string")
    joined = labels.join(F.broadcast(per_situation), "situation", "left")
    return joined.select(
        "situation",
        F.coalesce(F.col("keys"), F.lit(0)).cast("long").alias("keys"),
        F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"),
    )


def render_keys(second_counts: DataFrame) -> DataFrame:
    """Export key ``T_<sec>,<situation>,<values…>`` and ``cnt`` of each per-second row."""
    return second_counts.select(render_key(second_label(F.col("sec"))).alias("key"), "cnt")


def numbered_in_order(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``pos`` = 1, 2, … in ascending order of ``order_col`` without one task.

    The rows are range-partitioned and sorted within partitions, then cut
    from their lineage with a reliable checkpoint so both passes below see
    the same rows. Each partition's row count gives its offset (one row per
    partition, so the offsets table is small by construction); a row's
    position is its partition offset plus its index within the partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        "pos", (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("long")
    ).drop("_part", "_mid", "_first", "_offset")


def sorted_counts(second_counts: DataFrame) -> DataFrame:
    """Per-second counts summed per key, numbered in UTF-8 byte order of the key.

    Spark compares strings by their UTF-8 bytes, so ``T_10`` precedes ``T_2``.
    """
    summed = second_counts.groupBy("sec", "situation", *DIMS).agg(F.sum("cnt").alias("cnt"))
    keyed = summed.select(render_key(second_label(F.col("sec"))).alias("key"), "cnt")
    return numbered_in_order(keyed, "key").select("pos", "key", "cnt")


def empty_like_totals(spark: SparkSession) -> DataFrame:
    """An empty totals table with the standard schema."""
    schema = "situation string, " + ", ".join(f"{d} string" for d in DIMS) + ", cnt long"
    return spark.createDataFrame([], schema)
