"""How alerts follow each other in time: sessions, beacons, gaps and changes of rate.

Alerts are first merged per second (or per time) of a host or pair. What is then
brought together and put in order for one host is bounded by the seconds of the
trace or of a block of it, not by the number of its alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from situs.functions.columns import second_of
from situs.operators.situations import situation_counts
from situs.session import ensure_checkpoint_dir

# Seconds of one source whose alerts are put in order together.
GAP_BLOCK_SECONDS = 600
# Buckets of a histogram that narrows down a quantile.
QUANTILE_BUCKETS = 1024


def _at_least_one(name: str, value: int) -> int:
    if int(value) < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")
    return int(value)


# --- sessions ---------------------------------------------------------------------------

def source_seconds(alerts: DataFrame) -> DataFrame:
    """Alerts per source, second and target: ``src, sec, dst, cnt``; source and target may be null."""
    timed = alerts.select("src", second_of(F.col("t")).alias("sec"), "dst")
    return timed.groupBy("src", "sec", "dst").agg(F.count(F.lit(1)).alias("cnt"))


def sessions_from_seconds(seconds: DataFrame, gap: int) -> DataFrame:
    """``attack_sessions`` from rows ``src, sec, dst, cnt``, any number of them per source, second and target."""
    gap = _at_least_one("the gap", gap)
    seconds = seconds.where(F.col("src").isNotNull() & F.col("sec").isNotNull())
    in_time = Window.partitionBy("src").orderBy("sec")
    starts = (
        seconds.select("src", "sec")
        .distinct()
        .withColumn("_start", F.when(F.col("sec") - F.lag("sec").over(in_time) <= gap, None).otherwise(F.col("sec")))
        .select("src", "sec", F.last("_start", ignorenulls=True).over(in_time).alias("first_sec"))
    )
    per_target = (
        seconds.join(starts, ["src", "sec"])
        .groupBy("src", "first_sec", "dst")
        .agg(F.max("sec").alias("last_sec"), F.sum("cnt").alias("cnt"))
    )
    return per_target.groupBy("src", "first_sec").agg(
        F.max("last_sec").alias("last_sec"), F.sum("cnt").alias("cnt"), F.count("dst").alias("targets")
    ).select("src", "first_sec", "last_sec", "cnt", "targets")


def attack_sessions(alerts: DataFrame, gap: int) -> DataFrame:
    """Sessions of each source: alerts whose seconds are at most ``gap`` apart, directly or through others.

    Returns ``src, first_sec, last_sec, cnt, targets``. ``streaming.sources``
    keeps the same sessions over a stream.
    """
    return sessions_from_seconds(source_seconds(alerts), gap)


def silences_from_seconds(seconds: DataFrame, within: int) -> DataFrame:
    """Silences of each source from rows ``src, sec``, as of the highest second of any row.

    A source is silent after ``last_sec`` if it has an alert in that second and
    none in the ``within`` seconds after it, and these seconds have passed.
    Returns ``src, last_sec, silent_sec, back_sec``; ``back_sec`` is its next
    second with an alert, if any.
    """
    within = _at_least_one("the number of seconds", within)
    clock = seconds.agg(F.max("sec")).first()[0]
    times = seconds.where(F.col("src").isNotNull() & F.col("sec").isNotNull()).select("src", "sec").distinct()
    following = F.lead("sec").over(Window.partitionBy("src").orderBy("sec"))
    silent = F.col("last_sec") + within
    return (
        times.select("src", F.col("sec").alias("last_sec"), following.alias("back_sec"))
        .where((silent <= F.lit(clock).cast("long")) & (F.col("back_sec").isNull() | (F.col("back_sec") > silent)))
        .select("src", "last_sec", silent.alias("silent_sec"), "back_sec")
    )


# --- beacons ----------------------------------------------------------------------------

def beacon_periods(alerts: DataFrame, least_gaps: int, share: int = 80, shortest: int = 10) -> DataFrame:
    """The steadiest interval of each pair of hosts with at least ``least_gaps`` gaps between its seconds.

    The period is the gap that most gaps are near, within a tenth of it; a pair is
    a beacon if ``share`` percent of its gaps are near it and it has ``shortest``
    seconds or more. Returns ``src, dst, gaps, period, hits, beacon``.

    A pair's gaps add up to at most the trace, so it has few different ones
    (some 400 a day). Gaps near each are counted by running sums at the two ends
    of its range, without comparing gaps with each other.
    """
    least_gaps, pair = _at_least_one("the number of gaps", least_gaps), ["src", "dst"]
    both = alerts.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    times = both.select(*pair, second_of(F.col("t")).alias("sec")).where(F.col("sec").isNotNull()).distinct()
    gap = F.col("sec") - F.lag("sec").over(Window.partitionBy(*pair).orderBy("sec"))
    sizes = (
        times.select(*pair, gap.alias("gap"))
        .where(F.col("gap").isNotNull())
        .groupBy(*pair, "gap")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("gaps", F.sum("n").over(Window.partitionBy(*pair)))
        .where(F.col("gaps") >= least_gaps)
    )

    def point(at: str, n: str, sign: int):
        return F.struct(F.expr(at).alias("at"), F.expr(n).cast("long").alias("n"), F.lit(sign).alias("sign"))

    # A gap g is near p if 9p <= 10g <= 11p.
    points = sizes.select(
        *pair, "gaps", "gap", F.inline(F.array(point("gap", "n", 0), point("(11 * gap) div 10", "0", 1), point("(9 * gap - 1) div 10", "0", -1)))
    )
    up_to = F.sum("n").over(Window.partitionBy(*pair).orderBy("at").rangeBetween(Window.unboundedPreceding, 0))
    near = (
        points.withColumn("up_to", F.coalesce(up_to, F.lit(0)))
        .groupBy(*pair, "gap")
        .agg(F.max("gaps").alias("gaps"), F.sum(F.col("sign") * F.col("up_to")).alias("hits"))
    )
    best = near.groupBy(*pair).agg(F.max("gaps").alias("gaps"), F.max(F.struct("hits", -F.col("gap"))).alias("best"))
    period, hits = -F.col("best")["col2"], F.col("best")["hits"]
    beacon = (100 * hits >= share * F.col("gaps")) & (period >= shortest)
    return best.select(*pair, "gaps", period.alias("period"), hits.alias("hits"), beacon.alias("beacon"))


# --- gaps of a source ---------------------------------------------------------------------

def source_gaps(alerts: DataFrame) -> DataFrame:
    """Times between successive alerts of each source: ``src, gap, n``.

    Alerts are put in order within blocks of time, so a source with a third of
    all alerts is spread over tasks. The gap between two blocks comes from their
    first and last times.
    """
    times = (
        alerts.where(F.col("src").isNotNull() & F.col("t").isNotNull())
        .groupBy("src", "t")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("block", F.floor(F.col("t") / GAP_BLOCK_SECONDS))
    )
    inside = F.col("t") - F.lag("t").over(Window.partitionBy("src", "block").orderBy("t"))
    steps = times.select("src", inside.alias("gap"), F.lit(1).cast("long").alias("n")).where(F.col("gap").isNotNull())
    blocks = times.groupBy("src", "block").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("src").orderBy("block"))
    jumps = blocks.select("src", between.alias("gap"), F.lit(1).cast("long").alias("n")).where(F.col("gap").isNotNull())
    repeats = times.where("n > 1").select("src", F.lit(0.0).alias("gap"), (F.col("n") - 1).alias("n"))
    return steps.unionByName(jumps).unionByName(repeats).groupBy("src", "gap").agg(F.sum("n").alias("n"))


def gap_quantiles(alerts: DataFrame, percents: dict[str, int] | None = None) -> DataFrame:
    """Exact quantiles of the times between successive alerts of each source.

    ``percents`` names the columns and their percentages (median and 99th by
    default). A quantile is the smallest gap that at least that share of the
    gaps don't exceed. Returns ``src, gaps`` and one column for each.

    No source's gaps are sorted. A histogram over the range of values that can
    still hold the quantile tells which bucket does; that bucket's least and
    greatest gaps are the next range, until one value is left. Each round sends
    at most ``QUANTILE_BUCKETS`` rows a source and task, and narrows the range at
    least by as much, so a few rounds do.
    """
    percents = percents or {"median": 50, "p99": 99}
    ensure_checkpoint_dir(alerts.sparkSession)
    gaps = source_gaps(alerts).checkpoint()
    sizes = gaps.groupBy("src").agg(F.sum("n").alias("gaps"), F.min("gap").alias("low"), F.max("gap").alias("high")).checkpoint()
    wanted = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in percents.items()))
    rank = F.expr("(percent * gaps + 99) div 100").alias("rank")
    open_ = sizes.select("src", "gaps", "low", "high", F.inline(wanted)).select("src", "name", "low", "high", rank)
    found = open_.where("low = high")
    open_ = open_.where("low < high")
    while not open_.isEmpty():
        place = F.floor((F.col("gap") - F.col("low")) / (F.col("high") - F.col("low")) * QUANTILE_BUCKETS)
        buckets = (
            gaps.join(open_, "src")
            .where(F.col("gap").between(F.col("low"), F.col("high")))
            .groupBy("src", "name", "rank", place.alias("bucket"))
            .agg(F.sum("n").alias("n"), F.min("gap").alias("low"), F.max("gap").alias("high"))
        )
        up_to = F.sum("n").over(Window.partitionBy("src", "name").orderBy("bucket"))
        narrowed = (
            buckets.withColumn("up_to", up_to)
            .where((F.col("up_to") >= F.col("rank")) & (F.col("up_to") - F.col("n") < F.col("rank")))
            .select("src", "name", "low", "high", (F.col("rank") - F.col("up_to") + F.col("n")).alias("rank"))
            .checkpoint()
        )
        found, open_ = found.unionByName(narrowed.where("low = high")), narrowed.where("low < high")
    values = found.groupBy("src").agg(*(F.max(F.when(F.col("name") == name, F.col("low"))).alias(name) for name in percents))
    return sizes.select("src", "gaps").join(values, "src")


# --- changes of rate --------------------------------------------------------------------

def rate_change_points(alerts: DataFrame, height: int) -> DataFrame:
    """When the alerts against a target network rise well above or fall well below their mean.

    With ``m`` the network's mean per second and ``x`` a second's alerts, one sum
    adds ``x - 1.5 m`` and another ``0.5 m - x`` each second, never below 0. A row
    is a stretch in which a sum stays above 0 and reaches ``height``: ``dst_net,
    direction, start_sec, sec``, with ``sec`` the first second at that height.

    Such a sum is a running total less its lowest value so far, and changes
    evenly over seconds without alerts. So running sums and minima over the
    seconds with alerts give all stretches; no row is made for an empty second.
    Everything is scaled to whole numbers, so nothing is rounded.
    """
    height = _at_least_one("the height", height)
    second = second_of(F.col("t"))
    first, last = alerts.agg(F.min(second), F.max(second)).first()
    first, last = (0, 0) if first is None else (first, last)
    n = last - first + 1
    in_time = Window.partitionBy("dst_net").orderBy("sec")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    passed = F.col("sec") - first + 1
    rows = (
        situation_counts(alerts, "S3-5")
        .withColumn("total", F.sum("cnt").over(Window.partitionBy("dst_net")))
        .withColumn("sum", F.sum("cnt").over(so_far))
        .withColumn("next", F.coalesce(F.lead("sec").over(in_time), F.lit(last + 1)))
        .withColumn("opening", F.lag("sec").over(in_time).isNull())
        # Upward sum: total just before and just after this second's alerts.
        .withColumn("before", 2 * n * (F.col("sum") - F.col("cnt")) - 3 * F.col("total") * (passed - 1))
        .withColumn("up", 2 * n * F.col("sum") - 3 * F.col("total") * passed - F.min("before").over(so_far))
        .withColumn("up_start", F.last(F.when(F.col("before") == F.min("before").over(so_far), F.col("sec")), True).over(so_far))
        # Downward sum: lowest in seconds with alerts, or at the very start.
        .withColumn("fall", F.col("total") * passed - 2 * n * F.col("sum"))
        .withColumn("down", F.col("fall") - F.least(F.lit(0), F.min("fall").over(so_far)))
        .withColumn("down_start", F.coalesce(F.last(F.when(F.col("down") == 0, F.col("sec") + 1), True).over(so_far), F.lit(first)))
    )
    level = 2 * n * height

    def reached(direction: str, start, sec, holds):
        return F.when(holds, F.struct(F.lit(direction).alias("direction"), start.cast("long").alias("start_sec"), sec.cast("long").alias("sec")))

    # After a second with alerts, the downward sum grows by the total each second.
    missing = F.greatest(F.expr(f"({level} - down + total - 1) div total"), F.lit(1))
    at_start = first - 1 + F.expr(f"({level} + total - 1) div total")
    points = F.array(
        reached("up", F.col("up_start"), F.col("sec"), F.col("up") >= level),
        reached("down", F.col("down_start"), F.col("sec"), F.col("down") >= level),
        reached("down", F.col("down_start"), F.col("sec") + missing, F.col("sec") + missing < F.col("next")),
        reached("down", F.lit(first), at_start, F.col("opening") & (at_start < F.col("sec"))),
    )
    stretches = rows.select("dst_net", F.inline(F.array_compact(points)))
    return stretches.groupBy("dst_net", "direction", "start_sec").agg(F.min("sec").alias("sec"))
