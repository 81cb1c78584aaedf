"""Reports on patterns of attack, against reference SQL and against plain Python on small made-up alerts."""

import random
from collections import Counter

import pytest

from helpers import alerts_df
from situs.functions.catalog import DIMS
from situs.operators import  patterns_sql as psql, tempo
from situs.plans import queries as q, stores
from situs.sources import text_files
from test_reference_sql import _duck


def test_estimated_targets_are_near(spark, data_dir):
    exact = dict(_duck(data_dir / "sf0.01").sql(psql.TARGETS_IN_HOURS_SQL).fetchall())
    found = {r.src: r.est for r in q.target_count_sketches(spark, str(data_dir / "sf0.01")).collect()}
    assert found.keys() == exact.keys() and all(abs(found[s] - n) <= n / 10 for s, n in exact.items())


@pytest.mark.parametrize("height", [1, 3, 8])
def test_changes_of_rate_match_a_pass_over_every_second(spark, height):
    pick = random.Random(height)
    rows = [(float(int(pick.gauss(60, 6) if pick.random() < 0.6 else pick.uniform(0, 200))), "10.0.0.1", f"{n}.0.0.1", "A") for n in (10, 20, 150) for _ in range(80)]
    rows.append((205.0, None, None, None))
    first, last = int(min(r[0] for r in rows)), int(max(r[0] for r in rows))
    expected = set()
    for net in ("10.0.0.0", "20.0.0.0", "150.0.0.0"):
        hits = Counter(int(t) for t, _, dst, _ in rows if dst and dst.split(".")[0] == net.split(".")[0])
        total, n = hits.total(), last - first + 1
        for direction in ("up", "down"):
            value, start, done = 0, None, False
            for sec in range(first, last + 1):
                step = 2 * n * hits[sec] - 3 * total if direction == "up" else total - 2 * n * hits[sec]
                value = max(0, value + step)
                if value == 0:
                    start, done = None, False
                    continue
                start = sec if start is None else start
                if value >= 2 * n * height and not done:
                    expected.add((net, direction, start, sec))
                    done = True
    got = [tuple(r) for r in tempo.rate_change_points(alerts_df(spark, rows), height).collect()]
    assert len(got) == len(expected) and set(got) == expected and {d for _, d, _, _ in expected} == {"up", "down"}


def test_planted_beacon_is_found_and_random_pair_is_not(spark):
    pick = random.Random(3)
    steady = [(60.0 * k + pick.choice([0, 1, 2]), "10.0.0.1", "9.9.9.9", None) for k in range(30)]
    chance = [(pick.uniform(0, 9000), "10.0.0.2", "9.9.9.9", "A") for _ in range(60)]
    found = {r.src: r for r in tempo.beacon_periods(alerts_df(spark, steady + steady + chance), 10).collect()}
    assert found["10.0.0.1"].beacon and 55 <= found["10.0.0.1"].period <= 65 and found["10.0.0.1"].gaps == 29
    assert not found["10.0.0.2"].beacon


def test_quantiles_of_one_busy_source(spark, monkeypatch):
    monkeypatch.setattr(tempo, "QUANTILE_BUCKETS", 4)
    pick = random.Random(8)
    times = sorted(round(pick.expovariate(0.01) * 50, 3) for _ in range(3000)) + [5.0, 5.0]
    gaps = sorted(b - a for a, b in zip(sorted(times), sorted(times)[1:]))
    (row,) = tempo.gap_quantiles(alerts_df(spark, [(t, "10.0.0.1", None, None) for t in times])).collect()
    assert (row.gaps, row.median, row.p99) == (len(gaps), gaps[-(-len(gaps) // 2) - 1], gaps[-(-99 * len(gaps) // 100) - 1])


def _runs(spark, rows):
    schema = "run_id long, sec long, situation string, " + ", ".join(f"{d} string" for d in DIMS) + ", cnt long"
    return spark.createDataFrame([(run, sec, "S3-1", src, None, None, None, None, cnt) for run, sec, src, cnt in rows], schema)


def test_runs_are_taken_in_order_and_once(spark, scratch):
    first = [(1, 5, "a", 2), (1, 3, "a", 1), (1, 3, "a", 1), (2, 0, "a", 9), (2, 4, "b", 1)]
    assert {(r.run_id, r.src, r.first_sec, r.cnt) for r in stores.take_runs(_runs(spark, first), scratch).collect()} == {(1, "a", 3, 3), (2, "b", 4, 1)}
    assert stores.take_runs(_runs(spark, first), scratch).count() == 0
    new = stores.take_runs(_runs(spark, [(4, 1, "b", 1), (4, 1, "c", 1)]), scratch)
    assert [(r.run_id, r.src) for r in new.collect()] == [(4, "c")]
    assert stores.known_keys(spark, scratch).count() == 3
    with pytest.raises(ValueError):
        stores.take_runs(_runs(spark, [(3, 1, "d", 1)]), scratch)


def test_missing_runs_are_added_once(spark, scratch):
    archive = spark.createDataFrame([(1, 0.5, "10.0.0.1", None, None), (7, 0.5, "10.0.0.1", None, None), (8, 1.0, None, None, None)], "run_id long, t double, src string, dst string, alert_class string")
    for _ in range(2):
        whole = stores.backfill_missing_runs(_runs(spark, [(1, 0, "10.0.0.1", 5)]), archive, scratch).collect()
        assert {(r.run_id, r.cnt, r.backfilled) for r in whole} == {(1, 5, False), (7, 1, True)} and len(whole) == 2


def test_stored_counts_are_cut_to_their_runs_before_the_search_for_missing_ones(spark):
    archive = spark.createDataFrame([(1, 0.5), (7, 0.5), (7, 0.7)], "run_id long, t double")
    missing = stores.runs_without_counts(_runs(spark, [(1, sec, "10.0.0.1", 5) for sec in range(9)]), archive)
    assert [r.run_id for r in missing.collect()] == [7]
    # Either side may be sent to every task, so neither may hold more than a row for each run.
    left, right = missing._jdf.queryExecution().optimizedPlan().toString().split("LeftAnti")[1].split("+- Aggregate", 1)
    assert "Aggregate" in left and "Aggregate" not in right


def test_files_under_their_own_names(spark, scratch):
    rows = [("a/b.log", "one"), ("a/b.log", ""), ("a/c.log", "zwölf\t"), ("d.log", "x")]
    written = text_files.write_files(spark.createDataFrame(rows, "file string, line string").coalesce(1), scratch + "/out")
    assert {(r.file, r.n_lines) for r in written.collect()} == {("a/b.log", 2), ("a/c.log", 1), ("d.log", 1)}
    assert sorted(map(tuple, text_files.read_files(written).collect())) == sorted(rows)
    with open(f"{scratch}/out/a/b.log") as file:
        assert file.read() == "one\n\n"
