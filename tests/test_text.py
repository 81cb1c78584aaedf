"""Irregular alert lines, count files and addresses."""

# All alert lines, count lines and addresses here are made up for the test;
# the malformed ones are broken on purpose.

import pytest

from helpers import alerts_df, count_lines_df
from situs.operators import prepare
from situs.sources import count_lines


def test_count_files_are_read(spark, tmp_path):
    (tmp_path / "part-0").write_text("T_0,S3-3,A\t2\nT_1,S3-3,A\t3\n")
    (tmp_path / "part-1").write_text("T_0,S3-3,B\t4\n")
    keyed = count_lines.read_counts(count_lines.read_count_files(spark, str(tmp_path)))
    assert {r["key"]: r["cnt"] for r in count_lines.rollup_keys(keyed).collect()} == {"S3-3,A": 5, "S3-3,B": 4}


def test_count_file_roll_up(spark):
    lines = count_lines_df(
        spark,
        ["T_0,S3-3,A\t2", "T_1,S3-3,A\t3", "T_0_4,S3-3,A\t10", "T_2,S3-3,A", "T_3,S3-3,B\t-1", "solo\t7", "", "\t4"],
    )
    keyed, rejected = count_lines.split_count_lines(lines)
    assert rejected.count() == 0
    rolled = {r["key"]: r["cnt"] for r in count_lines.rollup_keys(keyed.select("key", "cnt")).collect()}
    assert rolled == {"S3-3,A": 16, "S3-3,B": -1, "solo": 7}


@pytest.mark.parametrize(
    "line, reason",
    [
        ("T_0,S3-3,A\tx", "weight"),
        ("T_0,S3-3,A\t1.5", "weight"),
        ("T_0,S3-3,A\t", "weight"),
        ("T_0,S3-3,A\t1 ", "weight"),
        ("T_0\tS3-3,A\t1", "tab"),
    ],
)
def test_malformed_count_lines(spark, line, reason):
    lines = count_lines_df(spark, [line, "T_0,S3-3,A\t+2"])
    rejected = count_lines.quarantine_count_lines(lines).collect()
    assert [(r["line_no"], r["reason"]) for r in rejected] == [(1, reason)]
    assert [(r["key"], r["cnt"]) for r in count_lines.read_counts(lines).collect()] == [("T_0,S3-3,A", 2)]


def test_import_count_lines(spark):
    lines = count_lines_df(
        spark,
        [
            "T_5,S2-4,10.1.1.1,10.0.0.0\t3",
            "T_0_9,S3-3,A",
            "S1-1,10.1.1.1,20.1.1.1,A\t2",
            "T_-1,S3-1,10.1.1.1\t1",
            "T_5,S2-4,10.1.1.1\t3",
            "T_5,S9-9,x\t1",
            "T_x,S3-1,10.1.1.1\t1",
        ],
    )
    got = {r["line_no"]: r.asDict() for r in count_lines.import_count_lines(lines).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1]["kind"] == "second" and got[1]["dst"] == "10.1.1.1" and got[1]["src_net"] == "10.0.0.0"
    assert got[2]["kind"] == "window" and (got[2]["win_start"], got[2]["win_end"], got[2]["cnt"]) == (0, 9, 1)
    assert got[3]["kind"] == "total" and got[3]["win_start"] is None and got[3]["alert_class"] == "A"
    assert got[4]["win_start"] == -1


@pytest.mark.parametrize(
    "address, network",
    [
        ("0.1.2.3", "0.0.0.0"),
        ("127.9.9.9", "127.0.0.0"),
        ("128.1.2.3", "128.1.0.0"),
        ("191.255.2.3", "191.255.0.0"),
        ("192.1.2.3", "192.1.2.0"),
        ("224.1.2.3", "224.1.2.0"),
        ("999.1.2.3", "999.1.2.0"),
        ("010.1.2.3", "010.0.0.0"),
        (None, None),
    ],
)
def test_classful_networks(spark, address, network):
    row = prepare.enrich_networks(alerts_df(spark, [(0.0, address, address, "A")])).first()
    assert row["src_net"] == network and row["dst_net"] == network
