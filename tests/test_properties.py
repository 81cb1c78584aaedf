"""Laws the counts obey, on rows built here with odd cases mixed in."""

# The alerts here are generated for the test, odd values included on purpose.

import random

from pyspark.sql import functions as F

from helpers import alerts_df, key_counts
from situs.functions.catalog import COLUMNS, DIMS, LABELS
from situs.operators import rollup, situations, windows


def _random_alerts(n, seed=7):
    rng = random.Random(seed)
    hosts = ["10.1.1.1", "10.1.2.2", "130.5.1.1", "130.6.1.1", "200.1.1.5", "200.1.2.5", "010.1.1.1", "224.0.0.1"]
    classes = ["A", "a", " A", "B", "Ünï", "x" * 300]
    rows = []
    for _ in range(n):
        t = rng.uniform(-2.5, 40.0)
        src = rng.choice(hosts + [None])
        dst = rng.choice(hosts + [None])
        cls = rng.choice(classes + [None])
        rows.append((t, src, dst, cls))
    rows += rows[:20]  # repeated rows count again
    return rows


def test_sums_per_second(spark):
    rows = _random_alerts(400)
    counts = situations.unit_counts(alerts_df(spark, rows))
    sums = {}
    for r in counts.groupBy("sec", "situation").agg(F.sum("cnt").alias("s")).collect():
        sums.setdefault(r["sec"], {})[r["situation"]] = r["s"]
    for sec, by in sums.items():
        complete = sum(1 for t, s, d, c in rows if int(t) == sec and s and d and c)
        with_dst = sum(1 for t, s, d, c in rows if int(t) == sec and s and d)
        with_src = sum(1 for t, s, d, c in rows if int(t) == sec and s)
        assert by.get("S3-1", 0) == with_src
        assert by.get("S2-1", 0) == by.get("S3-2", 0) == with_dst
        for label in LABELS:
            if label not in ("S3-1", "S2-1", "S3-2"):
                assert by.get(label, 0) == complete


def test_every_situation_from_s1_1(spark):
    rows = [r for r in _random_alerts(300) if r[1] and r[2] and r[3]]
    alerts = alerts_df(spark, rows)
    counts = situations.unit_counts(alerts).cache()
    s11 = counts.where("situation = 'S1-1'")
    for label in LABELS:
        used = COLUMNS[label]
        if not set(used) <= {"src", "dst", "alert_class"}:
            continue
        again = s11.groupBy("sec", *used).agg(F.sum("cnt").alias("cnt"))
        direct = situations.situation_counts(alerts, label)
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, direct.select("sec", *used, "cnt").collect()))


def test_partial_plus_complete_is_whole(spark):
    rows = _random_alerts(300)
    alerts = alerts_df(spark, rows)
    complete = alerts.where("src is not null and dst is not null and alert_class is not null")
    merged = rollup.merge_counts(
        situations.unit_counts(complete).withColumnRenamed("sec", "_s"),
        situations.partial_alert_counts(alerts).withColumnRenamed("sec", "_s"),
    )
    whole = rollup.rollup_counts(situations.unit_counts(alerts))
    assert key_counts(merged) == key_counts(whole)


def test_sliding_width_one_equals_seconds(spark):
    alerts = alerts_df(spark, _random_alerts(300))
    slid = windows.sliding_counts(alerts, 1, 30).withColumnRenamed("win_start", "sec").drop("win_end")
    seconds = situations.unit_counts(alerts).where("sec >= 0 and sec < 30")
    assert key_counts(slid) == key_counts(seconds)


def test_each_window_equals_its_range(spark):
    alerts = alerts_df(spark, _random_alerts(300))
    slid = windows.sliding_counts(alerts, 5, 30).cache()
    for start in (0, 7, 25):
        one = slid.where(F.col("win_start") == start)
        direct = windows.range_counts(alerts, start, start + 4)
        assert key_counts(one) == key_counts(direct)


def test_window_alarms_prune_exactly(spark):
    rows = _random_alerts(600)
    alerts = alerts_df(spark, rows)
    for threshold in (1, 3, 7, 12):
        brute = windows.sliding_counts(alerts, 5, 35).where(F.col("cnt") >= threshold)
        assert key_counts(windows.window_alarms(alerts, 5, 35, threshold)) == key_counts(brute)
        heavy = windows.approx_window_heavy_keys(alerts, 5, 35, threshold, 0.01)
        est = {(r["win_start"], r["situation"], *(r[d] for d in DIMS)): r["est"] for r in heavy.collect()}
        assert {k: int(v) for k, v in est.items()} == key_counts(brute)


def test_window_totals_count_each_window(spark):
    alerts = alerts_df(spark, _random_alerts(300))
    direct = windows.window_totals(alerts, 4, 30)
    via_windows = rollup.rollup_counts(windows.sliding_counts(alerts, 4, 30))
    assert key_counts(direct) == key_counts(via_windows)


def test_split_and_merge_equals_whole(spark):
    rows = _random_alerts(300)
    alerts = alerts_df(spark, rows)
    first = alerts_df(spark, rows[::2])
    second = alerts_df(spark, rows[1::2])
    merged = rollup.merge_counts(situations.unit_counts(first), situations.unit_counts(second))
    assert key_counts(merged) == key_counts(situations.alert_totals(alerts))


def test_partitioning_changes_nothing(spark):
    rows = _random_alerts(300)
    one = situations.unit_counts(alerts_df(spark, rows).coalesce(1))
    many = situations.unit_counts(alerts_df(spark, list(reversed(rows))).repartition(7))
    assert key_counts(one) == key_counts(many)


def test_top_keys_break_ties_by_bytes(spark):
    rows = [(1.0, "10.0.0.2", "20.0.0.1", "A"), (1.0, "10.0.0.10", "20.0.0.1", "A"), (2.0, "9.0.0.1", "20.0.0.1", "A")]
    top = rollup.top_keys_per_situation(alerts_df(spark, rows), 2).where("situation = 'S3-1'").orderBy("rank")
    assert [(r["rank"], r["src"]) for r in top.collect()] == [(1, "10.0.0.10"), (2, "10.0.0.2")]


def test_profile_lists_all_situations(spark):
    profile = {r["situation"]: (r["keys"], r["alerts"]) for r in
               rollup.situation_profile(alerts_df(spark, [(0.0, "10.0.0.1", None, None)])).collect()}
    assert len(profile) == 14 and profile["S3-1"] == (1, 1) and profile["S1-1"] == (0, 0)
