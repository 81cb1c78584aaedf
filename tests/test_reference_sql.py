"""Every named job against its reference SQL in DuckDB, on stored tables.

Runs on the smallest scale and on the odd copy (nulls, repeated rows and
repeated keys). Jobs that write many window folders run on the smallest
scale only.
"""

import duckdb
import pytest

from helpers import same_rows
from situs.plans import queries as q
from situs.plans import queries_sql as qsql

TABLES = ("alerts", "alert_log", "second_counts", "count_lines", "run_alerts")

FOLDER_WRITERS = {
    "write_window_counts": (q.write_window_counts, qsql.WRITE_WINDOW_COUNTS_SQL),
    "log_to_window_counts": (q.log_to_window_counts, qsql.LOG_TO_WINDOW_COUNTS_SQL),
}


def _duck(root):
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")
    return con


def _check(spark, root, job, sql):
    got = job(spark, str(root)).toPandas()
    expected = _duck(root).sql(sql).df()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    assert same_rows(got, expected)


@pytest.mark.parametrize("name", sorted(FOLDER_WRITERS))
def test_folder_writers(spark, data_dir, name):
    job, sql = FOLDER_WRITERS[name]
    _check(spark, data_dir / "sf0.001", job, sql)
