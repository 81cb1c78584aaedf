"""Named jobs over a folder of stored tables.

Every function here takes ``(spark, root)``, where ``root`` is the folder
that holds the Parquet tables (``alerts.parquet``, ``alert_log.parquet``,
``second_counts.parquet``, ``count_lines.parquet``, ``run_alerts.parquet``), reads whole tables and
returns a DataFrame. Parameters that a job needs (a range of seconds, a
window width, a threshold) are the module constants below; call the
operators directly for other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from situs.functions.catalog import COLUMNS
from situs.operators import  prepare, rollup, situations, stored, tempo, windows
from situs.plans import jobs, stores
from situs.session import new_work_path
from situs.sources import count_lines, tables

# One hour of the trace, as an inclusive range of whole seconds.
RANGE_START = 36000
RANGE_END = 39599
# Sliding windows: width in seconds (slide 1) and exclusive horizon, a whole day.
WINDOW_WIDTH = 10
HORIZON = 86400
# Situations for the subset query, and the single situations for the one-situation jobs.
SELECTED_SITUATIONS = ("S1-1", "S2-4", "S3-3")
TOTALS_SITUATION = "S1-2"
WINDOW_SITUATION = "S3-2"
# Alarm threshold: alerts of one key within one window.
ALARM_THRESHOLD = 50
# Relative error allowed for the heavy-key search.
HEAVY_KEY_ERROR = 0.01
# Keys kept per situation by the top-keys report.
TOP_K = 10
# Sources kept per window by the scanner report, and different targets that make a scan.
TOP_SOURCES = 3
SCAN_TARGETS = 10
# Seconds after being a target in which a host's own alerts are suspicious.
TURN_SECONDS = 60
# Alerts that make a source, range or attribute set heavy.
HEAVY_ALERTS = 100
# Quiet seconds that end a session, and those after which a source counts as silent.
SESSION_GAP = 300
SILENCE_SECONDS = 3600
# Chains of hosts: seconds from one hop to the next, and hops.
CHAIN_SECONDS = 60
CHAIN_HOPS = 4
# Seconds in which one alert class follows another at a target.
SEQUENCE_SECONDS = 300
# Gaps that a pair of hosts needs for a beacon search, and height of a change of rate.
BEACON_GAPS = 10
CHANGE_HEIGHT = 20
# Hours over which different targets are estimated.
FIRST_HOUR, LAST_HOUR = 6, 17
# The resumable window job: chunks of window starts, and the planned stop
# of its first attempt (after this many chunks) before it is restarted.
RESUME_CHUNKS = 6
RESUME_STOP_AFTER = 2


# --- per-second counts and their parts -------------------------------------------------

def unit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all 14 situations per second over the alert table."""
    return situations.unit_counts(tables.alerts(spark, root))


def bucket_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Every alert with its whole second."""
    return prepare.bucket_seconds(tables.alerts(spark, root))


def enrich_networks(spark: SparkSession, root: str) -> DataFrame:
    """Every alert with the classful networks of both addresses."""
    return prepare.enrich_networks(tables.alerts(spark, root))


def filter_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Alerts whose second lies in the fixed hour."""
    return prepare.filter_time_range(tables.alerts(spark, root), RANGE_START, RANGE_END)


def expand_situations(spark: SparkSession, root: str) -> DataFrame:
    """Every key of every alert, weight 1."""
    return situations.expand_situations(tables.alerts(spark, root))


def partial_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-second keys of truncated alerts."""
    return situations.partial_alert_counts(tables.alerts(spark, root))


def selected_situation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-second counts of the selected situations only."""
    return situations.selected_situation_counts(tables.alerts(spark, root), SELECTED_SITUATIONS)


def alert_totals(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all 14 situations over the whole alert table."""
    return situations.alert_totals(tables.alerts(spark, root))


def situation_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table counts of one situation."""
    return situations.situation_totals(tables.alerts(spark, root), TOTALS_SITUATION)


def _one_situation(label: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return situations.situation_counts(tables.alerts(spark, root), label)

    run.__name__ = "situation_" + label.replace("-", "_").lower()
    run.__doc__ = f"Per-second counts of situation {label} by {', '.join(COLUMNS[label])}."
    return run


s1_1_src_dst_class = _one_situation("S1-1")
s1_2_dst_srcnet_class = _one_situation("S1-2")
s1_3_src_dstnet_class = _one_situation("S1-3")
s1_4_srcnet_dstnet_class = _one_situation("S1-4")
s2_1_src_dst = _one_situation("S2-1")
s2_2_dst_class = _one_situation("S2-2")
s2_3_src_class = _one_situation("S2-3")
s2_4_dst_srcnet = _one_situation("S2-4")
s2_5_src_dstnet = _one_situation("S2-5")
s3_1_src = _one_situation("S3-1")
s3_2_dst = _one_situation("S3-2")
s3_3_class = _one_situation("S3-3")
s3_4_srcnet = _one_situation("S3-4")
s3_5_dstnet = _one_situation("S3-5")


# --- windows, ranges and totals over the alert table ----------------------------------

def range_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all 14 situations over the fixed hour."""
    return windows.range_counts(tables.alerts(spark, root), RANGE_START, RANGE_END)


def sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all 14 situations in every full window over the day."""
    return windows.sliding_counts(tables.alerts(spark, root), WINDOW_WIDTH, HORIZON)


def window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sliding-window counts summed over all windows."""
    return windows.window_totals(tables.alerts(spark, root), WINDOW_WIDTH, HORIZON)


def window_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Windows and keys whose count reaches the alarm threshold."""
    return windows.window_alarms(tables.alerts(spark, root), WINDOW_WIDTH, HORIZON, ALARM_THRESHOLD)


def approx_window_heavy_keys(spark: SparkSession, root: str) -> DataFrame:
    """Windows and keys reaching the threshold, within the allowed relative error."""
    return windows.approx_window_heavy_keys(
        tables.alerts(spark, root), WINDOW_WIDTH, HORIZON, ALARM_THRESHOLD, HEAVY_KEY_ERROR
    )


def situation_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sliding-window counts of one situation."""
    return windows.situation_window_counts(tables.alerts(spark, root), WINDOW_SITUATION, WINDOW_WIDTH, HORIZON)


def role_merged_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table totals by value text, situation dropped."""
    return rollup.role_merged_totals(tables.alerts(spark, root))


def top_keys_per_situation(spark: SparkSession, root: str) -> DataFrame:
    """The top keys of every situation over the whole table."""
    return rollup.top_keys_per_situation(tables.alerts(spark, root), TOP_K)


def situation_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-second keys and alerts per situation."""
    return rollup.situation_profile(tables.alerts(spark, root))


# --- reports -----------------------------------------------------------------------------


# --- patterns of attack --------------------------------------------------------------------


def attack_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each source between quiet times."""
    return tempo.attack_sessions(tables.alerts(spark, root), SESSION_GAP)


def rate_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Rises and falls of the alert rate against each target network."""
    return tempo.rate_change_points(tables.alerts(spark, root), CHANGE_HEIGHT)


def beacon_periods(spark: SparkSession, root: str) -> DataFrame:
    """The steadiest interval between the alerts of each pair of hosts."""
    return tempo.beacon_periods(tables.alerts(spark, root), BEACON_GAPS)


def gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 99th percentile of the time between a source's alerts."""
    return tempo.gap_quantiles(tables.alerts(spark, root))


def target_count_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Different targets of each source over a range of hours, from stored summaries."""
    path = new_work_path(spark, "target-sketches")
    stores.store_target_sketches(tables.alerts(spark, root), path)
    return stores.targets_in_hours(spark, path, FIRST_HOUR, LAST_HOUR)


# --- stored per-second counts ----------------------------------------------------------

def first_seen_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys that each stored run was the first to have; the highest run is taken after the others."""
    counts, store = tables.second_counts(spark, root), new_work_path(spark, "known-keys")
    highest = counts.agg(F.max("run_id")).first()[0]
    for runs in (counts.where(F.col("run_id") < F.lit(highest)), counts.where(F.col("run_id") == F.lit(highest))):
        stores.take_runs(runs, store)
    return stores.known_keys(spark, store)


def backfill_missing_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stored counts with those of runs that only have archived alerts added."""
    store = new_work_path(spark, "backfilled-runs")
    return stores.backfill_missing_runs(tables.second_counts(spark, root), tables.run_alerts(spark, root), store)


def rollup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored per-second counts with time dropped, summed per situation and key."""
    return rollup.rollup_counts(tables.second_counts(spark, root))


def render_keys(spark: SparkSession, root: str) -> DataFrame:
    """Export key and count of every stored per-second row."""
    return rollup.render_keys(tables.second_counts(spark, root))


def sorted_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored per-second counts summed per key, numbered in byte order of the key."""
    return rollup.sorted_counts(tables.second_counts(spark, root))


def range_totals_stored(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the fixed hour from the stored per-second counts."""
    return stored.range_totals_stored(tables.second_counts(spark, root), RANGE_START, RANGE_END)


def sliding_from_stored(spark: SparkSession, root: str) -> DataFrame:
    """Sliding-window counts from the stored per-second counts."""
    return stored.sliding_from_stored(tables.second_counts(spark, root), WINDOW_WIDTH, HORIZON)


def repeated_run_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored runs with repeated rows."""
    return stored.repeated_run_check(tables.second_counts(spark, root))


def upsert_run_totals(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored runs into a fresh totals store, each run once."""
    return jobs.upsert_run_totals(spark, tables.second_counts(spark, root), new_work_path(spark, "run-totals"))


def merge_second_counts_store(spark: SparkSession, root: str) -> DataFrame:
    """Stored per-second counts (runs once) plus the alert table's per-second counts."""
    return jobs.merge_second_counts_store(
        spark, tables.second_counts(spark, root), tables.alerts(spark, root), new_work_path(spark, "second-store")
    )


# --- raw log lines -------------------------------------------------------------------


def log_to_second_counts(spark: SparkSession, root: str) -> DataFrame:
    """Whole per-second job over the raw log lines."""
    return jobs.log_to_second_counts(spark, tables.alert_log(spark, root), new_work_path(spark, "log-second-counts"))


def log_to_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Whole sliding-window job over the raw log lines."""
    return jobs.log_to_window_counts(
        spark, tables.alert_log(spark, root), WINDOW_WIDTH, HORIZON, new_work_path(spark, "log-window-counts")
    )


def log_range_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts over the fixed hour straight from the raw log lines."""
    keyed, rejected = jobs.log_range_counts(tables.alert_log(spark, root), RANGE_START, RANGE_END)
    jobs.set_aside(rejected, new_work_path(spark, "log-range-counts"))
    return keyed


def write_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sliding-window counts of the alert table, one folder per window; return the lines."""
    return jobs.write_window_counts(
        spark, tables.alerts(spark, root), WINDOW_WIDTH, HORIZON, new_work_path(spark, "window-count-lines")
    )


def alerts_to_second_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-second counts of the alert table stored as a table; a rerun replaces it."""
    from situs.session import work_dir

    folder = f"{work_dir(spark)}/situs/tables/second_counts"
    return jobs.store_second_counts(spark, tables.alerts(spark, root), folder, "situation_second_counts")


def resume_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Resumable sliding-window job: a first attempt stops part-way, the restart finishes it."""
    alerts = tables.alerts(spark, root)
    out = new_work_path(spark, "resumed-windows")
    jobs.resumable_window_counts(spark, alerts, WINDOW_WIDTH, HORIZON, out, RESUME_CHUNKS, RESUME_STOP_AFTER)
    return jobs.resumable_window_counts(spark, alerts, WINDOW_WIDTH, HORIZON, out, RESUME_CHUNKS)


# --- stored count lines ----------------------------------------------------------------

def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Key and weight of every readable stored count line; the others are set aside."""
    keyed, rejected = count_lines.split_count_lines(tables.count_lines(spark, root))
    jobs.set_aside(rejected, new_work_path(spark, "read-counts"))
    return keyed.select("key", "cnt")


def quarantine_count_lines(spark: SparkSession, root: str) -> DataFrame:
    """Malformed stored count lines with their reason."""
    return count_lines.quarantine_count_lines(tables.count_lines(spark, root))


def import_count_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the stored count lines that fit the catalog; the others are set aside."""
    return _imported(spark, root, "import-count-lines")


def _imported(spark: SparkSession, root: str, name: str) -> DataFrame:
    lines = tables.count_lines(spark, root)
    jobs.set_aside(count_lines.unfit_count_lines(lines), new_work_path(spark, name))
    return count_lines.import_count_lines(lines)


def rollup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Schema-free roll-up of the stored count lines."""
    keyed, rejected = count_lines.split_count_lines(tables.count_lines(spark, root))
    jobs.set_aside(rejected, new_work_path(spark, "rollup-keys"))
    return count_lines.rollup_keys(keyed.select("key", "cnt"))


def count_files_to_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole roll-up job over the stored count lines."""
    return jobs.count_files_to_totals(spark, tables.count_lines(spark, root), new_work_path(spark, "key-totals"))


def unit_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """True totals from the per-second stored count lines only."""
    imported = _imported(spark, root, "unit-line-totals")
    return rollup.rollup_counts(imported.where(F.col("kind") == "second"))


def merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored typed counts and fitting count lines, totalled together."""
    imported = count_lines.import_count_lines(tables.count_lines(spark, root))
    return rollup.merge_counts(tables.second_counts(spark, root), imported)


# --- streams ---------------------------------------------------------------------------

# Lateness bound of the bounded-state window stream, in seconds of trace time.
STREAM_LATENESS = 600


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_work_path(spark, name)
    return f"{base}/checkpoint", f"{base}/sink"
