"""Jobs over stored per-second counts (``run_id, sec, situation, DIMS…, cnt``).

Stored runs may overlap in time and a run may have been delivered more than
once, repeating all of its rows. Roll-ups count every row as given; the
upsert jobs count each run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from situs.functions.catalog import DIMS
from situs.operators.rollup import rollup_counts
from situs.operators.windows import windows_from_seconds

STORED_COLUMNS = ("run_id", "sec", "situation", *DIMS, "cnt")


def range_totals_stored(second_counts: DataFrame, start: int, end: int) -> DataFrame:
    """Totals of stored per-second rows with ``start <= sec <= end``.

    The filter on ``sec`` is pushed to the Parquet scan.
    """
    start, end = int(start), int(end)
    in_range = second_counts.where(F.col("sec").between(start, end))
    totals = rollup_counts(in_range)
    return totals.select(
        F.lit(start).cast("long").alias("win_start"), F.lit(end).cast("long").alias("win_end"), "situation", *DIMS, "cnt"
    )


def sliding_from_stored(second_counts: DataFrame, width: int, horizon: int) -> DataFrame:
    """Sliding-window counts from stored per-second rows, without the alerts."""
    return windows_from_seconds(second_counts.select("sec", "situation", *DIMS, "cnt"), width, horizon)


def repeated_run_check(second_counts: DataFrame) -> DataFrame:
    """Runs with a row stored more than once: ``run_id, rows, copies``.

    ``rows`` is the run's number of stored rows and ``copies`` the most times
    any of its rows occurs. Equal rows are found by grouping on all columns
    (nulls group together); the per-run summary then aggregates the groups.
    """
    per_row = second_counts.groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_run = per_row.groupBy("run_id").agg(
        F.sum("_copies").cast("long").alias("rows"), F.max("_copies").cast("long").alias("copies")
    )
    return per_run.where(F.col("copies") > 1)


def distinct_runs(second_counts: DataFrame) -> DataFrame:
    """Each run's distinct rows: a run delivered twice counts once."""
    return second_counts.select(*STORED_COLUMNS).dropDuplicates()


def add_counts(stored: DataFrame, new: DataFrame, keys) -> DataFrame:
    """Upsert ``new`` into ``stored``: add to existing keys, insert new ones.

    A bag union followed by one aggregation on the key (nulls compare equal in
    grouping), so it needs a single shuffle whatever the sizes of both sides.
    """
    keys = list(keys)
    both = stored.select(*keys, "cnt").unionByName(new.select(*keys, "cnt"))
    return both.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))
