"""Situation counts over ranges and sliding windows of seconds.

A sliding window of width ``W`` covers seconds ``[i, i + W - 1]`` for
``i = 0 … L - W``, where ``L`` is an exclusive horizon. Only full windows
exist, so seconds below 0 or from ``L`` on never count, and ``W > L`` gives no
windows. Empty windows have no rows.

Windows are computed from per-second counts, never by looping over windows. The
alerts are shuffled once, one row each, by blocks of time that also hold the
seconds which the block's last windows reach into. Everything after that happens
where a block lies: the alerts are tagged with their keys and counted per second,
and each key's seconds are put in order, from which its windows follow. So
neither the 14 keys of an alert nor their copies in ``W`` windows are ever
shuffled or kept, and a report that only needs large counts drops the other keys
before it makes windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from situs.functions.catalog import DIMS, LABELS, check_label, check_labels
from situs.functions.columns import seconds_between
from situs.operators.prepare import effective_fields
from situs.operators.situations import brought_together, count_keys, count_situations, tasks_for

# Window starts whose seconds are shuffled together: as alerts, and as stored counts per second,
# which are also dealt by key.
ALERT_BLOCK_SECONDS = 60
BLOCK_SECONDS = 600
# Alerts of a block and of a task. A task holds some 15 kB an alert while it orders the seconds of its keys.
ALERTS_A_BLOCK = 10_000
ALERTS_A_TASK = 25_000
# Stored counts per second of a task.
COUNTS_A_TASK = 300_000
KEY = ("situation", *DIMS)

WINDOW_COLUMNS = ("win_start", "win_end", "situation", *DIMS, "cnt")


def check_window(width: int, horizon: int) -> tuple[int, int]:
    """Validate a window width and horizon; a width below 1 is an error."""
    width, horizon = int(width), int(horizon)
    if width < 1:
        raise ValueError(f"window width must be at least 1, got {width}")
    return width, horizon


def window_starts(sec, width: int, horizon: int):
    """Array of the starts of the full windows that hold second ``sec``.

    ``sequence`` counts down when its bounds are reversed, so seconds outside
    every window get an empty array instead.
    """
    lo = F.greatest(F.lit(0).cast("long"), sec - (width - 1))
    hi = F.least(sec, F.lit(horizon - width).cast("long"))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))


def _in_blocks(rows: DataFrame, width: int, horizon: int, size: int) -> DataFrame:
    """Rows with ``sec``, once for each ``block`` of ``size`` window starts that have a window with that second."""
    starts = window_starts(F.col("sec"), width, horizon)
    blocks = F.sequence(F.floor(F.array_min(starts) / size), F.floor(F.array_max(starts) / size))
    return rows.where((F.col("sec") >= 0) & (F.col("sec") < horizon)).where(F.size(starts) > 0).select("*", F.explode(blocks).alias("block"))


def windows_from_seconds(per_second: DataFrame, width: int, horizon: int, threshold: int = 1) -> DataFrame:
    """Sliding-window counts from per-second counts.

    ``per_second`` has ``sec, situation, DIMS…, cnt`` (any number of rows per
    key and second, for example stored runs); the result has
    ``win_start, win_end, situation, DIMS…, cnt`` with ``cnt`` summed. Only
    counts from ``threshold`` up are listed.
    """
    width, horizon = check_window(width, horizon)
    size = max(BLOCK_SECONDS, width)
    blocked = brought_together(_in_blocks(per_second.select("sec", *KEY, "cnt"), width, horizon, size), "block", *KEY, a_task=COUNTS_A_TASK)
    summed = blocked.groupBy("block", "sec", *KEY).agg(F.sum("cnt").alias("cnt"))
    return windows_in_blocks(summed, width, horizon, size, threshold).select(*WINDOW_COLUMNS)


def windows_from_alerts(alerts: DataFrame, width: int, horizon: int, labels=LABELS, threshold: int = 1) -> DataFrame:
    """``windows_in_blocks`` of alerts."""
    width, horizon = check_window(width, horizon)
    rows, size = alerts_in_blocks(effective_fields(alerts_in_horizon(alerts, horizon)), width, horizon)
    per_second = count_keys(rows, ("block", "sec"), check_labels(list(labels)))
    return windows_in_blocks(per_second, width, horizon, size, threshold)


def alerts_in_blocks(rows: DataFrame, width: int, horizon: int) -> tuple[DataFrame, int]:
    """Alert rows with ``sec``, shuffled to each ``block`` of window starts that needs them, and the starts in a block.

    Blocks are shorter the more alerts there are, so that a task's share stays
    the same, but not shorter than a window, or most alerts would be copied more
    than once.
    """
    alerts = rows.count()
    size = max(width, min(ALERT_BLOCK_SECONDS, ALERTS_A_BLOCK * max(horizon, 1) // max(alerts, 1)))
    copies = alerts * (size + width - 1) / size
    return _in_blocks(rows, width, horizon, size).repartition(tasks_for(rows, copies, ALERTS_A_TASK), "block"), size


def windows_in_blocks(per_second: DataFrame, width: int, horizon: int, size: int, threshold: int = 1) -> DataFrame:
    """Window counts from ``threshold`` up, from ``block, sec, situation, DIMS…, cnt`` with one row per second and key.

    The windows of a key whose first second with alerts is ``s`` start after the
    key's second before ``s``, and hold ``s`` and the key's next seconds. ``held``
    lists the seconds from ``s`` on, each with its count, that the window at ``s``
    holds; a window that starts earlier holds the first of them. Successive windows
    that hold the same seconds have one count, which is summed once for them all.
    """
    # The hash stands first so that most comparisons of the sort end there.
    keys = [F.xxhash64("block", *KEY), "block", *KEY]
    if threshold > 1:
        # A block has all seconds of its windows, so a key with fewer alerts in it has no such window.
        in_block = F.sum("cnt").over(Window.partitionBy(*keys))
        per_second = per_second.withColumn("_in_block", in_block).where(F.col("_in_block") >= threshold)
    in_time = Window.partitionBy(*keys).orderBy("sec")
    ahead = in_time.rangeBetween(0, width - 1)
    first = F.greatest(F.lit(0), F.col("sec") - (width - 1), F.col("block") * size, F.col("_before") + 1)
    last = F.least(F.col("sec"), F.lit(horizon - width), F.col("block") * size + (size - 1))
    seconds = (
        per_second.withColumn("_before", F.lag("sec").over(in_time))
        .withColumn("_next", F.lead("sec").over(in_time))
        .withColumn("held", F.collect_list(F.struct("sec", "cnt")).over(ahead))
        .withColumns({"_first": first.cast("long"), "_last": last.cast("long")})
        .where(F.col("_first") <= F.col("_last"))
    )
    end = width - 1
    # Most windows hold one second of their key; the count of the others changes where they reach a further one.
    alone = F.col("_next").isNull() | (F.col("_next") > F.col("_last") + end)
    reached = F.filter("held", lambda s: (s["sec"] > F.col("_first") + end) & (s["sec"] <= F.col("_last") + end))
    starts = F.concat(F.array("_first"), F.transform(reached, lambda s: s["sec"] - end))
    equal = F.transform(
        "_starts",
        lambda start, i: F.struct(
            start.alias("from"),
            F.coalesce(F.get("_starts", i + 1) - 1, F.col("_last")).alias("to"),
            F.aggregate("held", F.lit(0).cast("long"), lambda n, s: n + F.when(s["sec"] <= start + end, s["cnt"]).otherwise(0)).alias("cnt"),
        ),
    )
    one = F.array(F.struct(F.col("_first").alias("from"), F.col("_last").alias("to"), F.col("cnt").alias("cnt")))
    runs = (
        seconds.withColumn("_starts", F.when(~alone, starts))
        .select("block", *KEY, "held", F.inline(F.when(F.col("_starts").isNull(), one).otherwise(equal)).alias("_from", "_to", "cnt"))
        .where(F.col("cnt") >= threshold)
    )
    windows = runs.select("block", *KEY, "held", "cnt", F.explode(F.sequence("_from", "_to")).alias("win_start"))
    return windows.select("block", "win_start", (F.col("win_start") + end).alias("win_end"), *KEY, "cnt", "held")


def alerts_in_horizon(alerts: DataFrame, horizon: int) -> DataFrame:
    """Alerts of seconds 0 … L-1, which alone can fall in a window; the bound reaches the scan."""
    return alerts.where(seconds_between(F.col("t"), 0, horizon - 1))


def sliding_counts(alerts: DataFrame, width: int, horizon: int, labels=LABELS) -> DataFrame:
    """Counts of the given situations in every full window of ``width`` seconds."""
    width, horizon = check_window(width, horizon)
    return windows_from_alerts(alerts, width, horizon, labels).select(*WINDOW_COLUMNS)


def situation_window_counts(alerts: DataFrame, label: str, width: int, horizon: int) -> DataFrame:
    """Sliding-window counts of one situation: ``win_start, win_end, DIMS…, cnt``."""
    check_label(label)
    return sliding_counts(alerts, width, horizon, [label]).drop("situation")


def range_counts(alerts: DataFrame, start: int, end: int) -> DataFrame:
    """Counts of all 14 situations over the inclusive range of seconds ``[start, end]``.

    The range is applied before the counting, so only alerts in range are
    expanded; the bounds are literal columns ``win_start`` and ``win_end``.
    """
    start, end = int(start), int(end)
    rows = effective_fields(alerts.where(seconds_between(F.col("t"), start, end)))
    totals = count_situations(rows, (), LABELS)
    return totals.select(
        F.lit(start).cast("long").alias("win_start"), F.lit(end).cast("long").alias("win_end"), "situation", *DIMS, "cnt"
    )


def window_totals(alerts: DataFrame, width: int, horizon: int) -> DataFrame:
    """Sliding-window counts summed over all windows per situation and key.

    An alert counts once per window that holds it. The window rows are never
    materialized: an alert at second ``s`` lies in
    ``min(s, L-W) - max(0, s-W+1) + 1`` windows, so it is weighted by that
    number when all 14 situations are totalled.
    """
    width, horizon = check_window(width, horizon)
    if width > horizon:
        return count_situations(effective_fields(alerts.where(F.lit(False))), (), LABELS)
    rows = effective_fields(alerts_in_horizon(alerts, horizon))
    lo = F.greatest(F.lit(0).cast("long"), F.col("sec") - (width - 1))
    hi = F.least(F.col("sec"), F.lit(horizon - width).cast("long"))
    weighted = rows.withColumn("_windows", F.greatest(hi - lo + 1, F.lit(0).cast("long")))
    return count_situations(weighted.where(F.col("_windows") > 0), (), LABELS, weight="_windows")


def _at_least_one(threshold: int) -> int:
    if int(threshold) < 1:
        raise ValueError(f"threshold must be at least 1, got {threshold}")
    return int(threshold)


def window_alarms(alerts: DataFrame, width: int, horizon: int, threshold: int) -> DataFrame:
    """Windows and keys whose count reaches ``threshold``.

    Keys with fewer alerts in a whole block of time are dropped before windows
    are made, which keeps the volume near the alarms themselves. The pruning is
    exact.
    """
    return alarms_with_seconds(alerts, width, horizon, threshold).select(*WINDOW_COLUMNS)


def alarms_with_seconds(alerts: DataFrame, width: int, horizon: int, threshold: int) -> DataFrame:
    """``window_alarms`` with ``held``, the counts of the key's seconds from the window's first one with alerts on."""
    return windows_from_alerts(alerts, width, horizon, LABELS, _at_least_one(threshold))


def alarms_from_seconds(per_second: DataFrame, width: int, horizon: int, threshold: int) -> DataFrame:
    """``window_alarms`` from per-second counts."""
    return windows_from_seconds(per_second, width, horizon, _at_least_one(threshold))


def approx_window_heavy_keys(
    alerts: DataFrame, width: int, horizon: int, threshold: int, error: float = 0.01
) -> DataFrame:
    """Every window and key whose count reaches ``threshold``, with an estimate.

    Keys are pruned as in ``window_alarms`` using the lowered threshold
    ``(1 - error) * N``, so the work and memory track the heavy keys rather
    than all keys. The estimate ``est`` is the exact count of the pruned
    candidates, so it is within any relative error of the truth; rows from
    ``(1 - error) N`` up are reported.
    """
    threshold = _at_least_one(threshold)
    if not 0 <= error < 1:
        raise ValueError(f"error must lie in [0, 1), got {error}")
    lowered = max(1, int(-(-((1.0 - error) * threshold) // 1)))
    return windows_from_alerts(alerts, width, horizon, LABELS, lowered).select(
        "win_start", "win_end", *KEY, F.col("cnt").cast("double").alias("est")
    )
