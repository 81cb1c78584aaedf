"""Counting alerts under the 14 situations.

Counts per second (or per run and second) bring the alerts of a second together
first, one row each, and only then tag each with its up to 14 keys. All keys of a
second are then counted where they are, so the 14 times larger table of keys is
never shuffled, and the number of tasks follows the number of alerts.

Totals have no such column in common, but most keys hold a host. The alerts are
shuffled once by target and once by source, which puts all keys of a host in one
task; only networks and classes, of which there are few, are merged inside each
task and then shuffled as keys. A host with very many alerts is counted that way
too, so no task gets all of a scanner's alerts.

Truncated alerts (a missing target or class) yield fewer keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from situs.functions.catalog import COLUMNS, DEPTH, DIMS, LABELS, check_label, check_labels
from situs.operators.prepare import effective_fields

# Alerts whose keys one task counts: some 700,000 keys, which fit its memory.
ALERTS_A_TASK = 50_000
# A host with more alerts than this is not counted by one task.
BUSY_HOST = 200_000


def brought_together(rows: DataFrame, *keys: str, a_task: int = ALERTS_A_TASK) -> DataFrame:
    """Rows shuffled so that those with equal ``keys`` meet, in tasks of about ``a_task`` rows.

    The number is stated, as a task makes many more rows of its share than
    adaptive execution sees when it merges small partitions. The rows are
    counted for it.
    """
    return rows.repartition(tasks_for(rows, rows.count(), a_task), *keys)


def tasks_for(rows: DataFrame, number: float, a_task: int = ALERTS_A_TASK) -> int:
    """Tasks that ``number`` rows are dealt to, ``a_task`` each, but no fewer than there are cores."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(number / a_task))


def count_situations(
    rows: DataFrame, prefix: Iterable[str] = ("sec",), labels: Iterable[str] = LABELS, weight: str | None = None
) -> DataFrame:
    """Count prepared alert rows under the given situations.

    ``rows`` holds the ``prefix`` columns plus ``src, dst, alert_class,
    src_net, dst_net`` after the truncation rule (see
    ``prepare.effective_fields``). Returns ``prefix…, situation, DIMS…, cnt``
    with one row per key yielded at least once. With ``weight`` each row
    counts that many times instead of once.
    """
    prefix = tuple(prefix)
    labels = check_labels(list(labels))
    if len(labels) == 1 and weight is None:
        return _count_one(rows, prefix, labels[0])
    if prefix:
        return count_keys(brought_together(rows, *prefix), prefix, labels, weight)
    return _totals(rows, labels, weight)


def _totals(rows: DataFrame, labels: tuple[str, ...], weight: str | None) -> DataFrame:
    """Counts of the keys of all rows; those of a host are counted where its rows lie together."""
    of_target = [label for label in labels if "dst" in COLUMNS[label]]
    of_source = [label for label in labels if "src" in COLUMNS[label] and label not in of_target]
    others = [label for label in labels if label not in (*of_target, *of_source)]
    counts = [count_keys(rows, (), others, weight)] if others else []
    for host, held in (("dst", of_target), ("src", of_source)):
        if not held:
            continue
        sizes = rows.where(F.col(host).isNotNull()).groupBy(host).agg(F.count(F.lit(1)).alias("n"))
        alerts, busy = sizes.agg(F.sum("n"), F.collect_list(F.when(F.col("n") > BUSY_HOST, F.col(host)))).first()
        tasks = tasks_for(rows, (alerts or 0) * len(held) / len(LABELS))
        together = rows.where(~F.col(host).isin(busy)).repartition(tasks, host).withColumn("_host", F.col(host))
        counts.append(count_keys(together, ("_host",), held, weight).drop("_host"))
        if busy:
            # Dealt evenly, so that each task merges its share of a key before keys are shuffled.
            spread = rows.where(F.col(host).isin(busy)).repartition(tasks)
            counts.append(count_keys(spread, (), held, weight))
    return reduce(DataFrame.unionByName, counts)


def count_keys(
    rows: DataFrame, prefix: Iterable[str], labels: Iterable[str] = LABELS, weight: str | None = None
) -> DataFrame:
    """``count_situations`` of rows that already lie together by columns of ``prefix``; shuffles nothing then."""
    weights, cnt = ((weight,), F.sum(weight)) if weight else ((), F.count(F.lit(1)))
    tagged = rows.select(*prefix, *weights, F.inline(situation_keys(labels)))
    return tagged.groupBy(*prefix, "situation", *DIMS).agg(cnt.alias("cnt"))


def _depth_filter(label: str):
    depth = DEPTH[label]
    if depth == 1:
        return F.lit(True)
    if depth == 2:
        return F.col("dst").isNotNull()
    return F.col("alert_class").isNotNull()


def _count_one(rows: DataFrame, prefix: tuple[str, ...], label: str) -> DataFrame:
    used = COLUMNS[label]
    counted = rows.where(_depth_filter(label)).groupBy(*prefix, *used).agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(
        *prefix,
        F.lit(label).alias("situation"),
        *[(F.col(d) if d in used else F.lit(None).cast("string")).alias(d) for d in DIMS],
        "cnt",
    )


def unit_counts(alerts: DataFrame) -> DataFrame:
    """Counts of all 14 situations per one-second tumbling window.

    Columns: ``sec, situation, src, dst, src_net, dst_net, alert_class, cnt``.
    """
    return count_situations(effective_fields(alerts), ("sec",), LABELS)


def unit_counts_added(stored: DataFrame, alerts: DataFrame) -> DataFrame:
    """``unit_counts`` of the alerts added to stored counts ``sec, situation, DIMS…, cnt``, any number a key."""
    new = effective_fields(alerts).select("sec", F.lit(None).cast("string").alias("situation"), *DIMS, F.lit(1).cast("long").alias("cnt"))
    both = stored.select("sec", "situation", *DIMS, "cnt", F.lit(True).alias("_stored")).unionByName(new.withColumn("_stored", F.lit(False)))
    keys = F.when(F.col("_stored"), F.array(F.struct("situation", *DIMS))).otherwise(situation_keys())
    tagged = brought_together(both, "sec").select("sec", "cnt", F.inline(keys))
    return tagged.groupBy("sec", "situation", *DIMS).agg(F.sum("cnt").alias("cnt"))


def selected_situation_counts(alerts: DataFrame, labels) -> DataFrame:
    """Per-second counts of the listed situations only.

    Only keys of the listed situations are made, so the others cost nothing.
    Unknown labels raise ``ValueError``; repeats count once.
    """
    return count_situations(effective_fields(alerts), ("sec",), check_labels(labels))


def alert_totals(alerts: DataFrame) -> DataFrame:
    """Counts of all 14 situations over the whole table, time removed."""
    return count_situations(effective_fields(alerts), (), LABELS)


def situation_totals(alerts: DataFrame, label: str) -> DataFrame:
    """Whole-table counts of one situation: ``DIMS…, cnt``."""
    check_label(label)
    return count_situations(effective_fields(alerts), (), [label]).drop("situation")


def situation_counts(alerts: DataFrame, label: str) -> DataFrame:
    """Per-second counts of one situation, with only its key columns.

    Columns: ``sec``, the situation's key columns in value order, ``cnt``.
    A single ``groupBy`` on exactly those columns; no ``Expand``.
    """
    check_label(label)
    used = COLUMNS[label]
    rows = effective_fields(alerts).where(_depth_filter(label))
    return rows.groupBy("sec", *used).agg(F.count(F.lit(1)).alias("cnt"))


def partial_alert_counts(alerts: DataFrame) -> DataFrame:
    """Per-second keys yielded by truncated alerts only.

    A truncated alert has a source but lacks the target or the class: without
    a target it yields S3-1, with a target but no class S3-1, S2-1 and S3-2.
    Added to the counts of complete alerts this gives ``unit_counts``.
    """
    truncated = alerts.where(
        F.col("src").isNotNull() & (F.col("dst").isNull() | F.col("alert_class").isNull())
    )
    shallow = [label for label in LABELS if DEPTH[label] < 3]
    return count_situations(effective_fields(truncated), ("sec",), shallow)


def expand_situations(alerts: DataFrame) -> DataFrame:
    """Tag each alert with every key it yields, weight 1, without aggregating.

    A complete alert gives 14 rows, a truncated one 3, 1 or 0. Summing ``cnt``
    per ``(sec, situation, key)`` gives ``unit_counts``.
    """
    tagged = effective_fields(alerts).select("sec", F.inline(situation_keys()))
    return tagged.select("sec", "situation", *DIMS, F.lit(1).cast("long").alias("cnt"))


def situation_keys(labels: Iterable[str] = LABELS):
    """Array of the keys (``situation, DIMS…``) that a prepared alert row yields; null if it yields none."""
    null = F.lit(None).cast("string")
    labels, keys = tuple(labels), F
    for depth, present in ((3, F.col("alert_class").isNotNull()), (2, F.col("dst").isNotNull()), (1, F.lit(True))):
        structs = [
            F.struct(F.lit(label).alias("situation"), *[(F.col(d) if d in COLUMNS[label] else null).alias(d) for d in DIMS])
            for label in labels
            if DEPTH[label] <= depth
        ]
        if structs:
            keys = keys.when(present, F.array(*structs))
    return keys
