"""An alert has up to 14 keys; none of these jobs may shuffle them instead of the alerts."""

import pytest
from pyspark.sql import functions as F

from helpers import alerts_df, key_counts, rows_shuffled
from situs.operators import rollup, situations, windows

ALERTS = 1000


def test_busy_times_are_cut_into_shorter_blocks(spark, monkeypatch):
    # Ten alerts a second, made up for the test.
    alerts = alerts_df(spark, [(i / 10, f"10.0.{i % 7}.1", "200.0.0.2", "flood") for i in range(1000)])
    whole = key_counts(windows.sliding_counts(alerts, 5, 100))
    monkeypatch.setattr(windows, "ALERTS_A_BLOCK", 100)
    rows, size = windows.alerts_in_blocks(windows.effective_fields(alerts), 5, 100)
    assert size == 10 and rows.groupBy("block").count().agg(F.max("count")).first()[0] <= 140
    assert key_counts(windows.sliding_counts(alerts, 5, 100)) == whole


TOTALS = {
    "alert_totals": situations.alert_totals,
    "top_keys_per_situation": lambda alerts: rollup.top_keys_per_situation(alerts, 1),
    "window_totals": lambda alerts: windows.window_totals(alerts, 10, 86400),
}


@pytest.mark.parametrize("job", TOTALS)
def test_totals_shuffle_alerts_and_not_the_keys_of_their_hosts(spark, job):
    # Each alert twice, and its keys of networks and classes, of which there are four.
    alerts = alerts_df(spark, [_spread(i) for i in range(ALERTS)])
    assert rows_shuffled(TOTALS[job](alerts)) <= 6 * ALERTS


def test_totals_of_busy_hosts_are_whole(spark, monkeypatch):
    monkeypatch.setattr(situations, "BUSY_HOST", 5)
    # One scanner, one target of many, and alerts without a target or class.
    rows = [(float(i), "10.0.0.1", f"200.0.{i % 3}.{i}", "scan") for i in range(20)]
    rows += [(float(i), f"10.0.{i}.2", "200.0.0.9", None if i % 4 == 0 else "flood") for i in range(20)]
    rows += [(1.0, "10.0.0.1", None, "scan")] * 3 + [(1.0, None, "200.0.0.9", "flood")]
    alerts = alerts_df(spark, rows)
    assert key_counts(situations.alert_totals(alerts)) == key_counts(rollup.rollup_counts(situations.expand_situations(alerts)))


def _spread(i):
    """Alerts made up for the test that share nothing."""
    return 60.0 * i + 90, f"10.{i % 250}.{i}.1", f"200.{i % 250}.{i}.2", f"class {i}"


def _state_rows(spark, checkpoint):
    return spark.read.format("statestore").load(checkpoint).count()
