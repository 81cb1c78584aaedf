"""Sinks, whole jobs, stores and plans."""

# The alerts, log lines and stored runs here are made up for the test;
# the malformed lines are broken on purpose.

import os

import pytest
from pyspark.sql import functions as F

from helpers import alerts_df, count_lines_df, key_counts, lines_df
from situs.functions.catalog import DIMS
from situs.operators import rollup, situations, windows
from situs.plans import jobs

ALERTS = [
    (0.10, "10.1.1.1", "200.1.1.5", "CVE-A"),
    (0.90, "10.1.1.1", "200.1.1.5", "CVE-A"),
    (1.00, "10.1.1.1", "130.5.1.1", "CVE-B"),
    (4.50, "130.5.1.1", "200.1.1.5", "CVE-A"),
    (5.00, "10.1.1.1", "200.1.1.5", "CVE-A"),
    (12.0, "10.1.1.1", None, None),
]


def test_window_folders(spark, scratch):
    out = f"{scratch}/windows"
    written = jobs.write_window_counts(spark, alerts_df(spark, ALERTS), 2, 5, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("win="))
    assert folders == ["win=T_0_1", "win=T_1_2", "win=T_3_4"]
    assert {r["win"] for r in written.collect()} == {"T_0_1", "T_1_2", "T_3_4"}
    assert all(r["line"].startswith(r["win"] + ",") for r in written.collect())
    with pytest.raises(ValueError):
        jobs.write_window_counts(spark, alerts_df(spark, ALERTS), 0, 5, f"{scratch}/other")


def test_log_jobs_set_lines_aside(spark, scratch):
    lines = lines_df(spark, ["0.5,10.1.1.1,20.1.1.1,A", "NaN,10.1.1.1,20.1.1.1,A", "1.5,10.1.1.1"])
    out = f"{scratch}/seconds"
    counts = jobs.log_to_second_counts(spark, lines, out)
    assert counts.count() == 15
    rejected = spark.read.parquet(f"{out}/_rejected").collect()
    assert [(r["line_no"], r["reason"]) for r in rejected] == [(2, "time")]
    with pytest.raises(FileExistsError):
        jobs.log_to_second_counts(spark, lines, out)
    windows_out = jobs.log_to_window_counts(spark, lines, 2, 3, f"{scratch}/win")
    assert {r["win_start"] for r in windows_out.collect()} == {0, 1}


def test_totals_job(spark, scratch):
    lines = count_lines_df(spark, ["T_0,S3-3,A\t2", "T_1,S3-3,A\t3", "bad\tx", "T_0\tS\t1"])
    totals = jobs.count_files_to_totals(spark, lines, f"{scratch}/totals")
    assert {(r["key"], r["cnt"]) for r in totals.collect()} == {("S3-3,A", 5)}
    assert spark.read.parquet(f"{scratch}/totals/_rejected").count() == 2


@pytest.mark.parametrize("stop_after", [0, 1, 3])
def test_resumed_window_job_matches_one_run(spark, scratch, stop_after):
    alerts = alerts_df(spark, ALERTS * 3)
    out = f"{scratch}/resume"
    first = jobs.resumable_window_counts(spark, alerts, 3, 14, out, chunks=4, stop_after=stop_after)
    assert first is None
    final = jobs.resumable_window_counts(spark, alerts, 3, 14, out, chunks=4)
    expected = windows.sliding_counts(alerts, 3, 14)
    assert key_counts(final) == key_counts(expected)
    # A further restart finds every chunk done and changes nothing.
    again = jobs.resumable_window_counts(spark, alerts, 3, 14, out, chunks=4)
    assert key_counts(again) == key_counts(expected)


def test_store_rerun_replaces(spark, scratch):
    alerts = alerts_df(spark, ALERTS)
    for _ in range(2):
        jobs.store_second_counts(spark, alerts, f"{scratch}/table", "stored_seconds")
    assert key_counts(spark.table("stored_seconds")) == key_counts(situations.unit_counts(alerts))


def test_store_can_be_merged_into_again(spark, scratch):
    stored = _runs(spark, [(1, 0, "S3-1", "10.1.1.1", None, None, None, None, 2)])
    for times in (1, 2):
        merged = key_counts(jobs.merge_second_counts_store(spark, stored, alerts_df(spark, ALERTS), f"{scratch}/store"))
        assert merged[(0, "S3-1", "10.1.1.1", None, None, None, None)] == 2 + 2 * times


def test_restart_keeps_the_first_layout(spark, scratch):
    alerts, out = alerts_df(spark, ALERTS), f"{scratch}/run"
    assert jobs.resumable_window_counts(spark, alerts, 3, 14, out, chunks=2, stop_after=1) is None
    with pytest.raises(ValueError):
        jobs.resumable_window_counts(spark, alerts, 4, 14, out)
    finished = jobs.resumable_window_counts(spark, alerts, 3, 14, out, chunks=4)
    assert key_counts(finished) == key_counts(windows.sliding_counts(alerts, 3, 14))


def test_windows_at_block_edges(spark):
    times = [0, 1, 598, 599, 600, 601, 1199, 1200, 1795]
    alerts = alerts_df(spark, [(float(t), "10.1.1.1", None, None) for t in times])
    got = {r["win_start"]: r["cnt"] for r in windows.sliding_counts(alerts, 5, 1800).collect()}
    expected = {s: n for s in range(1796) if (n := sum(s <= t < s + 5 for t in times))}
    assert got == expected


@pytest.mark.parametrize("label", ["S1-3", "S1-4", "S2-5", "S3-4"])
def test_single_situations_match_all(spark, label):
    alerts = alerts_df(spark, ALERTS)
    one = situations.situation_counts(alerts, label)
    whole = situations.unit_counts(alerts).where(F.col("situation") == label)
    columns = one.columns
    assert sorted(map(str, one.collect())) == sorted(map(str, whole.select(*columns).collect()))


def _runs(spark, rows):
    schema = "run_id long, sec long, situation string, " + ", ".join(f"{d} string" for d in DIMS) + ", cnt long"
    return spark.createDataFrame(rows, schema)


def test_upsert_counts_each_run_once(spark, scratch):
    run1 = [(1, 0, "S3-1", "10.0.0.1", None, None, None, None, 2)]
    run2 = [(2, 0, "S3-1", "10.0.0.1", None, None, None, None, 5), (2, 1, "S3-3", None, None, None, None, "A", 1)]
    store = f"{scratch}/store"
    jobs.upsert_run_totals(spark, _runs(spark, run1 + run1), store)
    totals = jobs.upsert_run_totals(spark, _runs(spark, run1 + run2 + run2), store)
    got = {(r["situation"], r["src"], r["alert_class"]): r["cnt"] for r in totals.collect()}
    assert got == {("S3-1", "10.0.0.1", None): 7, ("S3-3", None, "A"): 1}
    replay = jobs.upsert_run_totals(spark, _runs(spark, run2), store)
    assert {(r["situation"], r["src"], r["alert_class"]): r["cnt"] for r in replay.collect()} == got


def test_sorted_counts_number_in_byte_order(spark):
    rows = [(1, s, "S3-1", "10.0.0.1", None, None, None, None, 1) for s in (2, 10, 1, 2)]
    numbered = rollup.sorted_counts(_runs(spark, rows)).orderBy("pos").collect()
    assert [(r["pos"], r["key"], r["cnt"]) for r in numbered] == [
        (1, "T_1,S3-1,10.0.0.1", 1),
        (2, "T_10,S3-1,10.0.0.1", 1),
        (3, "T_2,S3-1,10.0.0.1", 2),
    ]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filters_reach_the_scan(spark, data_dir):
    alerts = spark.read.parquet(str(data_dir / "sf0.001" / "alerts.parquet"))
    plan = windows.range_counts(alerts, 100, 199)._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(t), GreaterThanOrEqual(t,100.0), LessThan(t,200.0)" in plan
