"""Hand-checked inputs with known answers.

The main input has a duplicate, two hosts in one network, all three address
classes, a host in both roles, a gap in time and an alert on the horizon.
"""

# The alerts and count lines here are made up for the test.

from pyspark.sql import functions as F

from helpers import alerts_df, count_lines_df
from situs.functions.columns import render_key, second_label
from situs.operators import rollup, situations, windows
from situs.sources import count_lines

GOLDEN = [
    (0.10, "10.1.1.1", "200.1.1.5", "CVE-A"),
    (0.90, "10.1.1.1", "200.1.1.5", "CVE-A"),
    (0.95, "10.2.2.2", "200.1.1.6", "CVE-A"),
    (1.00, "10.1.1.1", "130.5.1.1", "CVE-B"),
    (4.50, "130.5.1.1", "200.1.1.5", "CVE-A"),
    (5.00, "10.1.1.1", "200.1.1.5", "CVE-A"),
]


def _rows_and_sum(df):
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum("cnt").alias("s")).first()
    return r["n"], r["s"]


def test_unit_counts_rows_and_sum(spark):
    counts = situations.unit_counts(alerts_df(spark, GOLDEN))
    assert _rows_and_sum(counts) == (66, 84)
    per_second = {r["sec"]: r["n"] for r in counts.groupBy("sec").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_second == {0: 24, 1: 14, 4: 14, 5: 14}


def test_export_keys_of_second_one(spark):
    counts = situations.unit_counts(alerts_df(spark, GOLDEN)).where("sec = 1")
    lines = {
        r["line"]
        for r in counts.select(
            F.concat(render_key(second_label(F.col("sec"))), F.lit("\t"), F.col("cnt").cast("string")).alias("line")
        ).collect()
    }
    assert lines == {
        "T_1,S1-1,10.1.1.1,130.5.1.1,CVE-B\t1",
        "T_1,S1-2,130.5.1.1,10.0.0.0,CVE-B\t1",
        "T_1,S1-3,10.1.1.1,130.5.0.0,CVE-B\t1",
        "T_1,S1-4,10.0.0.0,130.5.0.0,CVE-B\t1",
        "T_1,S2-1,10.1.1.1,130.5.1.1\t1",
        "T_1,S2-2,130.5.1.1,CVE-B\t1",
        "T_1,S2-3,10.1.1.1,CVE-B\t1",
        "T_1,S2-4,130.5.1.1,10.0.0.0\t1",
        "T_1,S2-5,10.1.1.1,130.5.0.0\t1",
        "T_1,S3-1,10.1.1.1\t1",
        "T_1,S3-2,130.5.1.1\t1",
        "T_1,S3-3,CVE-B\t1",
        "T_1,S3-4,10.0.0.0\t1",
        "T_1,S3-5,130.5.0.0\t1",
    }


def test_range_counts(spark):
    counts = windows.range_counts(alerts_df(spark, GOLDEN), 0, 1)
    assert _rows_and_sum(counts) == (36, 56)
    net = counts.where("situation = 'S3-4' and src_net = '10.0.0.0'").first()
    assert net["cnt"] == 4 and net["win_start"] == 0 and net["win_end"] == 1


def test_sliding_counts(spark):
    counts = windows.sliding_counts(alerts_df(spark, GOLDEN), 2, 5)
    assert _rows_and_sum(counts) == (64, 84)
    per_window = {r["win_start"]: r["n"] for r in counts.groupBy("win_start").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_window == {0: 36, 1: 14, 3: 14}
    assert windows.sliding_counts(alerts_df(spark, GOLDEN), 6, 5).count() == 0


def test_rollups(spark):
    alerts = alerts_df(spark, GOLDEN)
    totals = rollup.rollup_counts(situations.unit_counts(alerts))
    assert _rows_and_sum(totals) == (46, 84)
    s33 = {r["alert_class"]: r["cnt"] for r in totals.where("situation = 'S3-3'").collect()}
    assert s33 == {"CVE-A": 5, "CVE-B": 1}
    window_sum = windows.window_totals(alerts, 2, 5)
    assert _rows_and_sum(window_sum) == (46, 84)
    s33 = {r["alert_class"]: r["cnt"] for r in window_sum.where("situation = 'S3-3'").collect()}
    assert s33 == {"CVE-A": 4, "CVE-B": 2}


def test_role_merged_roll_up(spark):
    totals = rollup.rollup_counts(situations.unit_counts(alerts_df(spark, GOLDEN)))
    keyed = totals.select(render_key(None).alias("key"), "cnt")
    merged = count_lines.rollup_keys(keyed)
    assert _rows_and_sum(merged) == (44, 84)
    got = {r["key"]: r["cnt"] for r in merged.collect()}
    assert got["130.5.1.1"] == 2 and got["130.5.0.0"] == 2


def test_sample_count_line_rolls_up(spark):
    lines = count_lines_df(spark, ["T_7,S1-1,10.9.8.7,172.20.3.4,port sweep\t3"])
    keyed, _ = count_lines.split_count_lines(lines)
    rolled = count_lines.rollup_keys(keyed.select("key", "cnt")).collect()
    assert [(r["key"], r["cnt"]) for r in rolled] == [("S1-1,10.9.8.7,172.20.3.4,port sweep", 3)]


def test_three_unrelated_alerts_give_42_keys(spark):
    alerts = alerts_df(
        spark,
        [
            (0.25, "10.3.0.1", "172.16.0.9", "login failure"),
            (0.5, "130.7.0.2", "192.168.4.8", "port sweep"),
            (0.75, "201.5.6.3", "9.1.1.7", "worm"),
        ],
    )
    counts = situations.unit_counts(alerts)
    assert _rows_and_sum(counts) == (42, 42)
    assert {r["sec"] for r in counts.collect()} == {0}
