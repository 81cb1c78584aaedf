"""The analysts' reports, against reference SQL and against plain Python on small made-up alerts."""

import random
from collections import defaultdict

import pytest

from helpers import alerts_df
from situs.functions.catalog import COLUMNS, DEPTH, DIMS, LABELS
from situs.operators import windows
from situs.plans import jobs

WIDTH, HORIZON, THRESHOLD = 3, 40, 2


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    hosts = ["10.0.0.1", "10.0.0.2", "150.1.0.1", "200.1.1.1", None]
    return [
        (pick.uniform(-2, 45), pick.choice(hosts), pick.choice(hosts), pick.choice(["A", "B", None]))
        for _ in range(60)
    ]


def _net(host):
    first, second, third, _ = host.split(".")
    kept = [first] if int(first) < 128 else [first, second] if int(first) < 192 else [first, second, third]
    return ".".join(kept + ["0"] * (4 - len(kept)))


def _alarms(rows):
    """Row numbers and seconds of every alarm, by window start and key."""
    held = defaultdict(list)
    for i, (t, src, dst, alert_class) in enumerate(rows):
        depth = 0 if src is None else 1 if dst is None else 2 if alert_class is None else 3
        values = {"src": src, "dst": dst, "alert_class": alert_class}
        values |= {"src_net": src and _net(src), "dst_net": dst and _net(dst)}
        for label in (s for s in LABELS if DEPTH[s] <= depth):
            key = (label, *(values[d] if d in COLUMNS[label] else None for d in DIMS))
            for start in range(max(0, int(t) - WIDTH + 1), min(int(t), HORIZON - WIDTH) + 1):
                held[start, key].append((i, int(t)))
    return {k: v for k, v in held.items() if len(v) >= THRESHOLD}


@pytest.fixture(scope="module")
def bursts():
    """Made-up alerts: quiet traffic over the whole horizon, and bursts at its edges and in between."""
    pick = random.Random(8)
    times = [pick.uniform(-1, HORIZON + 2) for _ in range(80)]
    times += [burst + pick.uniform(0, 2.5) for burst in (0, 11, 14, HORIZON - 2) for _ in range(25)]
    return [(t, f"10.0.0.{pick.randint(1, 2)}", f"10.0.1.{pick.randint(1, 12)}", "A") for t in times]


@pytest.mark.parametrize("threshold", [4, 7, 13])
def test_window_alarms_near_busy_seconds(spark, bursts, threshold):
    alerts = alerts_df(spark, bursts)
    every = windows.sliding_counts(alerts, WIDTH, HORIZON).collect()
    expected = {tuple(r) for r in every if r.cnt >= threshold}
    got = windows.window_alarms(alerts, WIDTH, HORIZON, threshold).collect()
    assert expected and len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_log_files_in_subfolders(spark, tmp_path):
    (tmp_path / "logs/a/b").mkdir(parents=True)
    (tmp_path / "logs/a/one.log").write_text("1.5,10.0.0.1,10.0.0.2,A\tx\nno time,10.0.0.1\n")
    (tmp_path / "logs/a/b/two.log").write_text("7,10.0.0.1,10.0.0.3,A\tx\n")
    out = str(tmp_path / "out")
    totals = {r.key: r.cnt for r in jobs.log_files_to_totals(spark, str(tmp_path / "logs"), out).collect()}
    assert totals["S3-1,10.0.0.1"] == 2 and totals["S3-3,A\tx"] == 2 and totals["S3-2,10.0.0.3"] == 1
    rejected = spark.read.parquet(f"{out}/seconds/{jobs.REJECTED}").collect()
    assert [(r.log_file.rsplit("/", 1)[1], r.line_no, r.reason) for r in rejected] == [("one.log", 2, "time")]
    with pytest.raises(FileExistsError):
        jobs.log_files_to_totals(spark, str(tmp_path / "logs"), out)
