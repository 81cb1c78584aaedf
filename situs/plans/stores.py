"""Stores that grow run by run: target sketches, known keys and repaired runs.

Each job adds to a store under a folder of its own and answers from what is
stored. Writes go to fresh folders that are recorded once complete (see
``sources.versions``), so a job that stops half-way or runs twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from situs.functions.catalog import DIMS
from situs.functions.columns import second_of
from situs.operators.prepare import effective_fields
from situs.operators.situations import count_situations
from situs.operators.stored import distinct_runs
from situs.sources import versions

HOUR = 3600
# Base-2 logarithm of a sketch's registers: an error of about 1.6 %, at most 4 KB a sketch.
SKETCH_SIZE = 12
KEY = ("situation", *DIMS)
NEW_KEYS_SCHEMA = "run_id long, " + ", ".join(f"{k} string" for k in KEY) + ", first_sec long, cnt long"


# --- how many targets ---------------------------------------------------------------------

def store_target_sketches(alerts: DataFrame, path: str) -> None:
    """Write one mergeable summary of the different targets of each source and hour.

    The table has a folder per hour. A summary stays small however many alerts it
    stands for, and tasks summarize their own alerts before anything is shuffled.
    """
    hour = F.floor(second_of(F.col("t")) / HOUR).alias("hour")
    both = alerts.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & second_of(F.col("t")).isNotNull())
    sketches = both.groupBy("src", hour).agg(F.hll_sketch_agg("dst", SKETCH_SIZE).alias("targets"))
    sketches.hint("rebalance", "hour").write.mode("errorifexists").partitionBy("hour").parquet(path)


def targets_in_hours(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """About how many different targets each source hit in the hours ``first`` to ``last``: ``src, est``.

    Reads the summaries of these hours only, and never the alerts.
    """
    stored = spark.read.schema("src string, targets binary, hour long").parquet(path)
    merged = stored.where(F.col("hour").between(first, last)).groupBy("src").agg(F.hll_union_agg("targets").alias("targets"))
    return merged.select("src", F.hll_sketch_estimate("targets").cast("double").alias("est"))


# --- keys not seen before -------------------------------------------------------------------

def take_runs(second_counts: DataFrame, store: str) -> DataFrame:
    """Add counting runs to the store of known keys; returns the keys that are new.

    A key is a situation with its values. It is listed once, for the lowest run
    that has it: ``run_id, situation, DIMS…, first_sec, cnt``. Runs must come in
    order: one below a run already taken raises ``ValueError``, and one taken
    before is left out. Of earlier runs only their keys are read, not their counts.
    """
    spark = second_counts.sparkSession
    taken = versions.recorded(spark, store)
    runs = second_counts.select("run_id").distinct()
    if taken:
        done = spark.read.parquet(*(f"{path}/runs" for path in taken.values()))
        runs = runs.join(done, "run_id", "left_anti")
        lowest, highest = runs.agg(F.min("run_id")).first()[0], done.agg(F.max("run_id")).first()[0]
        if lowest is None:
            return spark.createDataFrame([], NEW_KEYS_SCHEMA)
        if lowest < highest:
            raise ValueError(f"run {lowest} comes before run {highest}, which was taken already")
    per_run = distinct_runs(second_counts).join(runs, "run_id").groupBy("run_id", *KEY)
    first = F.min(F.struct("run_id", "first_sec", "cnt")).alias("first")
    keys = per_run.agg(F.min("sec").alias("first_sec"), F.sum("cnt").alias("cnt")).groupBy(*KEY).agg(first)
    new = keys.select("first.run_id", *KEY, "first.first_sec", "first.cnt")
    if taken:
        known = known_keys(spark, store).select(*(F.col(k).alias(f"_{k}") for k in KEY))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY]
        new = new.join(known, same, "left_anti")
    path = versions.fresh_path(store)
    new.write.mode("errorifexists").parquet(f"{path}/keys")
    runs.write.mode("errorifexists").parquet(f"{path}/runs")
    versions.record(spark, store, len(taken), path)
    return spark.read.schema(NEW_KEYS_SCHEMA).parquet(f"{path}/keys")


def known_keys(spark: SparkSession, store: str) -> DataFrame:
    """All keys of a store, each with the run that brought it."""
    paths = [f"{path}/keys" for path in versions.recorded(spark, store).values()]
    return spark.read.schema(NEW_KEYS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], NEW_KEYS_SCHEMA)


# --- runs without counts --------------------------------------------------------------------

def runs_without_counts(second_counts: DataFrame, run_alerts: DataFrame) -> DataFrame:
    """The ``run_id`` of each run that has archived alerts but no stored counts.

    Both sides are cut to one row a run first, as Spark may send the second one to every task.
    """
    return run_alerts.select("run_id").distinct().join(second_counts.select("run_id").distinct(), "run_id", "left_anti")


def backfill_missing_runs(second_counts: DataFrame, run_alerts: DataFrame, store: str) -> DataFrame:
    """Count the archived alerts of runs that have no stored counts, and add them to the store.

    Returns the whole store: ``run_id, sec, situation, DIMS…, cnt, backfilled``.
    Stored runs stay as they are. A run backfilled once is not counted again.
    """
    spark, columns = second_counts.sparkSession, ["run_id", "sec", *KEY, "cnt"]
    stored = distinct_runs(second_counts)
    done = versions.recorded(spark, store)
    missing = runs_without_counts(second_counts, run_alerts)
    if done:
        missing = missing.join(spark.read.parquet(*(f"{path}/runs" for path in done.values())), "run_id", "left_anti")
    path = versions.fresh_path(store)
    missing.write.mode("errorifexists").parquet(f"{path}/runs")
    missing = spark.read.parquet(f"{path}/runs")
    if not missing.isEmpty():
        alerts = effective_fields(run_alerts.join(missing, "run_id", "left_semi"), "run_id")
        count_situations(alerts, ("run_id", "sec")).select(*columns).write.mode("errorifexists").parquet(f"{path}/counts")
        versions.record(spark, store, len(done), path)
        done[len(done)] = path
    whole = stored.select(*columns, F.lit(False).alias("backfilled"))
    if done:
        added = spark.read.schema(second_counts.select(*columns).schema).parquet(*(f"{path}/counts" for path in done.values()))
        whole = whole.unionByName(added.withColumn("backfilled", F.lit(True)))
    return whole
