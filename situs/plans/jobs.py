"""Whole jobs: read, count, write and read back.

Each job counts its input in one pass. A log or count-file job makes a second
pass to set malformed input aside in a hidden ``_rejected`` folder next to its
output (Spark skips folders starting with ``_`` when reading the output back).
Results go into a folder that must not exist yet, so finished runs are never
mixed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from situs.functions.catalog import DIMS
from situs.functions.columns import render_key, second_label, window_label
from situs.operators.situations import unit_counts, unit_counts_added
from situs.operators.windows import check_window, range_counts, sliding_counts, windows_from_seconds
from situs.sources import sinks, versions
from situs.sources.versions import path_exists
from situs.sources.alert_log import read_log_files, split_alert_log, without_second
from situs.sources.count_lines import rollup_keys, split_count_lines

REJECTED = "_rejected"


def set_aside(rejected: DataFrame, out_path: str) -> None:
    """Keep malformed lines (file, line number, line, reason) beside a job's output."""
    rejected.write.mode("errorifexists").parquet(f"{out_path}/{REJECTED}")


def log_to_second_counts(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Per-second job over raw log lines.

    Malformed lines go to ``<out>/_rejected`` (file, line number, reason);
    the counts of every situation key per second are written to ``out_path``
    as lines ``T_<sec>,<situation>,<values…>`` TAB ``count``. Returns the
    written counts as ``key, cnt``.
    """
    if path_exists(spark, out_path):
        raise FileExistsError(f"output folder already exists: {out_path}")
    alerts, rejected = split_alert_log(lines)
    rejected = rejected.unionByName(without_second(alerts))
    counts = unit_counts(alerts)
    keyed = counts.select(render_key(second_label(F.col("sec"))).alias("key"), "cnt")
    sinks.write_lines(sinks.count_lines_of(keyed), out_path)
    set_aside(rejected, out_path)
    return sinks.split_key_count(sinks.read_lines(spark, out_path))


def log_files_to_totals(spark: SparkSession, log_path: str, out_path: str) -> DataFrame:
    """From a folder of alert log files to totals per situation and key.

    Per-second counts go to ``<out>/seconds`` as count files, with the malformed
    lines beside them; the totals in ``<out>/totals`` are summed from those files.
    Returns the written totals as ``key, cnt``.
    """
    if path_exists(spark, out_path):
        raise FileExistsError(f"output folder already exists: {out_path}")
    per_second = log_to_second_counts(spark, read_log_files(spark, log_path), f"{out_path}/seconds")
    key = F.col("key").substr(F.instr("key", ",") + 1, F.length("key"))
    totals = per_second.groupBy(key.alias("key")).agg(F.sum("cnt").alias("cnt"))
    sinks.write_lines(sinks.count_lines_of(totals), f"{out_path}/totals")
    return sinks.split_key_count(sinks.read_lines(spark, f"{out_path}/totals"))


def window_lines(windows: DataFrame) -> DataFrame:
    """``win, line`` export rows of window counts."""
    label = window_label(F.col("win_start"), F.col("win_end"))
    key = render_key(label)
    return windows.select(
        label.alias("win"), F.concat(key, F.lit("\t"), F.col("cnt").cast("string")).alias("line")
    )


def write_window_counts(spark: SparkSession, alerts: DataFrame, width: int, horizon: int, out_path: str) -> DataFrame:
    """Sliding-window counts saved with one folder per non-empty window.

    Returns the written rows as ``win, line``.
    """
    check_window(width, horizon)
    if path_exists(spark, out_path):
        raise FileExistsError(f"output folder already exists: {out_path}")
    sinks.write_window_lines(window_lines(sliding_counts(alerts, width, horizon)), out_path)
    return sinks.read_window_lines(spark, out_path)


def log_to_window_counts(spark: SparkSession, lines: DataFrame, width: int, horizon: int, out_path: str) -> DataFrame:
    """Sliding-window job over raw log lines, one folder per window.

    Returns ``win_start, win_end, key, cnt`` read back from the written files.
    """
    check_window(width, horizon)
    if path_exists(spark, out_path):
        raise FileExistsError(f"output folder already exists: {out_path}")
    alerts, rejected = split_alert_log(lines)
    rejected = rejected.unionByName(without_second(alerts))
    sinks.write_window_lines(window_lines(sliding_counts(alerts, width, horizon)), out_path)
    set_aside(rejected, out_path)
    written = sinks.split_key_count(sinks.read_window_lines(spark, out_path))
    bounds = F.split(F.substring_index(F.col("key"), ",", 1), "_")
    return written.select(
        F.get(bounds, 1).cast("long").alias("win_start"),
        F.get(bounds, 2).cast("long").alias("win_end"),
        "key",
        "cnt",
    )


def log_range_counts(lines: DataFrame, start: int, end: int) -> tuple[DataFrame, DataFrame]:
    """Counts over ``[start, end]`` straight from log lines: ``(keyed, rejected)``.

    Each alert is judged by its own second, whatever else its line holds.
    Keys are rendered ``T_<start>_<end>,<situation>,<values…>``.
    """
    alerts, rejected = split_alert_log(lines)
    rejected = rejected.unionByName(without_second(alerts))
    counts = range_counts(alerts, start, end)
    keyed = counts.select(render_key(window_label(F.col("win_start"), F.col("win_end"))).alias("key"), "cnt")
    return keyed, rejected


def count_files_to_totals(spark: SparkSession, lines: DataFrame, out_path: str) -> DataFrame:
    """Roll-up job over stored count lines: drop each key's first field, sum weights.

    Malformed lines go to ``<out>/_rejected``; totals are written as lines
    ``key`` TAB ``count``. Returns the written totals as ``key, cnt``.
    """
    if path_exists(spark, out_path):
        raise FileExistsError(f"output folder already exists: {out_path}")
    keyed, rejected = split_count_lines(lines)
    sinks.write_lines(sinks.count_lines_of(rollup_keys(keyed.select("key", "cnt"))), out_path)
    set_aside(rejected.select("count_file", "line_no", "line", "reason"), out_path)
    return sinks.split_key_count(sinks.read_lines(spark, out_path))


def store_second_counts(spark: SparkSession, alerts: DataFrame, folder: str, table: str) -> DataFrame:
    """Count all 14 situations per second and store them as the table ``table``.

    Each run writes a folder of its own under ``folder``, partitioned by
    situation, and then points the table, a view in the session's catalog, at
    it. So a rerun replaces the earlier output for every reader, a run that
    stops half-way changes nothing, and no file is overwritten.
    """
    path = versions.fresh_path(folder)
    unit_counts(alerts).write.mode("errorifexists").partitionBy("situation").parquet(path)
    columns = ", ".join(("sec", "situation", *DIMS, "cnt"))
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {columns} FROM parquet.`{path}`")
    return spark.table(table)


def resumable_window_counts(
    spark: SparkSession,
    alerts: DataFrame,
    width: int,
    horizon: int,
    out_path: str,
    chunks: int = 6,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Sliding-window counts written chunk by chunk so a stopped run can resume.

    The window starts ``0 … L-W`` are cut into ``chunks`` ranges. The alerts
    are counted per second once and staged under ``<out>/_seconds`` (a
    recorded version, so a stop during staging only costs a new staging),
    partitioned by chunk, so each chunk reads only its own seconds. Each
    chunk attempt writes its windows, one folder per window
    (``win=T_<start>_<end>``), into a new folder
    ``<out>/chunk=<k>/attempt=<id>``; only after that write has committed is
    the attempt recorded in ``<out>/_done``. A restart skips recorded chunks and redoes the others in fresh attempt
    folders. Unrecorded attempts of a stopped run are never read, so the
    finished output equals an uninterrupted run wherever the stop came.

    The first attempt's cut into chunks is kept in ``<out>/_layout`` and used by
    every restart; another width or horizon is refused.

    ``stop_after`` ends the run after that many chunks have been written in
    this call (a planned stop) and returns ``None``; otherwise the finished
    output is returned as ``win_start, win_end, situation, DIMS…, cnt``.
    """
    width, horizon = check_window(width, horizon)
    n_windows = max(0, horizon - width + 1)
    per_chunk = max(1, math.ceil(n_windows / max(1, int(chunks))))
    layout_path = f"{out_path}/_layout"
    if path_exists(spark, layout_path):
        layout = spark.read.parquet(layout_path).first()
        if (layout["width"], layout["horizon"]) != (width, horizon):
            raise ValueError(f"run was started with width {layout['width']} and horizon {layout['horizon']}")
        per_chunk = layout["per_chunk"]
    else:
        layout = spark.createDataFrame([(width, horizon, per_chunk)], "width long, horizon long, per_chunk long")
        layout.write.parquet(layout_path)
    n_chunks = math.ceil(n_windows / per_chunk) if n_windows else 0
    staging_root = f"{out_path}/_seconds"
    done_path = f"{out_path}/_done"
    staged_version = versions.latest(spark, staging_root)
    if staged_version is not None:
        staged = staged_version[1]
    elif n_chunks:
        in_horizon = alerts.where((F.col("t") > -1.0) & (F.col("t") < float(horizon)))
        per_second = unit_counts(in_horizon).withColumn("chunk", F.floor(F.col("sec") / per_chunk).cast("long"))
        staged = versions.write_version(per_second, staging_root, 0, partition_by=["chunk"])
    done = {}
    if path_exists(spark, done_path):
        done = {row.chunk: row.path for row in spark.read.parquet(done_path).collect()}
    written = 0
    for chunk in range(n_chunks):
        if chunk in done:
            continue
        if stop_after is not None and written >= stop_after:
            return None
        first = chunk * per_chunk
        last = min(first + per_chunk - 1, n_windows - 1)
        reach = math.ceil((width - 1) / per_chunk)
        seconds = (
            spark.read.parquet(staged)
            .where(F.col("chunk").between(chunk, chunk + reach))
            .where(F.col("sec").between(first, last + width - 1))
        )
        windows = windows_from_seconds(seconds.select("sec", "situation", *DIMS, "cnt"), width, horizon)
        windows = windows.where(F.col("win_start").between(first, last))
        # Each row is a line of JSON, so that key columns come back as they were, nulls included.
        label = window_label(F.col("win_start"), F.col("win_end"))
        attempt = versions.fresh_path(f"{out_path}/chunk={chunk}")
        sinks.write_window_lines(windows.select(label.alias("win"), F.to_json(F.struct("*")).alias("line")), attempt)
        spark.createDataFrame([(chunk, attempt)], "chunk long, path string").write.mode("append").parquet(done_path)
        done[chunk] = attempt
        written += 1
    if len(done) < n_chunks:
        return None
    return read_window_counts(spark, [done[c] for c in sorted(done)])


def read_window_counts(spark: SparkSession, attempts: list[str]) -> DataFrame:
    """Typed window counts from the recorded chunk attempts of a resumable run."""
    schema = "win_start long, win_end long, situation string, " + ", ".join(f"{d} string" for d in DIMS) + ", cnt long"
    if not attempts:
        return spark.createDataFrame([], schema)
    return sinks.read_window_lines(spark, *attempts).select(F.from_json("line", schema).alias("row")).select("row.*")


def upsert_run_totals(spark: SparkSession, second_counts: DataFrame, store_path: str) -> DataFrame:
    """Merge stored per-second runs into a totals table, each run once.

    Each version of the store holds ``totals`` (situation, key, cnt) and
    ``runs`` (the runs merged so far) and is recorded in the store's ledger.
    A merge reads the latest version, takes the distinct rows of runs not yet
    merged (a run delivered twice counts once, a replayed run adds nothing),
    adds their totals by situation and key and records the next version.
    Returns the new totals.
    """
    from situs.operators.rollup import empty_like_totals, rollup_counts
    from situs.operators.stored import add_counts, distinct_runs

    current = versions.latest(spark, store_path)
    if current is None:
        old_totals = empty_like_totals(spark)
        old_runs = spark.createDataFrame([], "run_id long")
        version = 0
    else:
        old_totals = spark.read.parquet(f"{current[1]}/totals")
        old_runs = spark.read.parquet(f"{current[1]}/runs")
        version = current[0] + 1
    fresh = distinct_runs(second_counts).join(old_runs, "run_id", "left_anti")
    totals = add_counts(old_totals, rollup_counts(fresh), ["situation", *DIMS])
    runs = old_runs.unionByName(fresh.select("run_id")).distinct()
    path = versions.fresh_path(store_path)
    totals.write.mode("errorifexists").parquet(f"{path}/totals")
    runs.write.mode("errorifexists").parquet(f"{path}/runs")
    versions.record(spark, store_path, version, path)
    return spark.read.parquet(f"{path}/totals").select("situation", *DIMS, "cnt")


def merge_second_counts_store(spark: SparkSession, stored: DataFrame, alerts: DataFrame, store_path: str) -> DataFrame:
    """Upsert the alerts' per-second counts into a store of per-second counts.

    The first merge starts the store from ``stored``, where each run counts once
    (its distinct rows); later ones go on from the store. The alerts' counts are
    added to existing keys and new keys are inserted. Each merge writes the
    store's next version and returns it.
    """
    from situs.operators.stored import distinct_runs

    keys = ["sec", "situation", *DIMS]
    current = versions.latest(spark, store_path)
    merged = unit_counts_added(spark.read.parquet(current[1]) if current else distinct_runs(stored), alerts)
    path = versions.write_version(merged, store_path, current[0] + 1 if current else 0, partition_by=["situation"])
    return spark.read.parquet(path).select(*keys, "cnt")
