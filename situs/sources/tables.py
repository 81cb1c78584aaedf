"""Loading the stored Parquet tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Only the columns a job names are read, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from situs.functions.catalog import DIMS

ALERTS = "alerts"
ALERT_LOG = "alert_log"
SECOND_COUNTS = "second_counts"
COUNT_LINES = "count_lines"
RUN_ALERTS = "run_alerts"

ALERTS_SCHEMA = "t double, src string, dst string, alert_class string"
ALERT_LOG_SCHEMA = "log_file string, line_no long, line string"
SECOND_COUNTS_SCHEMA = (
    "run_id long, sec long, situation string, src string, dst string, "
    "src_net string, dst_net string, alert_class string, cnt long"
)
COUNT_LINES_SCHEMA = "count_file string, line_no long, line string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Number of partitions to deal the alert scan to; unset, the scan's own stay.
SCAN_PARTITIONS_KEY = "spark.situs.scan.partitions"


def dealt(df: DataFrame) -> DataFrame:
    """Deal a scan's rows to as many partitions as the session's setting asks for.

    A table kept as one file with one row group is read by a single task, and
    so would be everything up to the first shuffle. Whoever keeps alerts that
    way can set ``spark.situs.scan.partitions`` to the number of cores.
    """
    count = df.sparkSession.conf.get(SCAN_PARTITIONS_KEY, None)
    return df.repartition(int(count)) if count else df


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """Typed alerts ``t, src, dst, alert_class``.

    Every alert is expanded into up to 14 keys before the first shuffle, so
    this scan can be dealt to more partitions (see ``dealt``).
    """
    return dealt(read_table(spark, root, ALERTS, ["t", "src", "dst", "alert_class"]))


def alert_log(spark: SparkSession, root: str) -> DataFrame:
    """Raw alert log lines ``log_file, line_no, line``."""
    return read_table(spark, root, ALERT_LOG, ["log_file", "line_no", "line"])


def second_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored per-second counts ``run_id, sec, situation, DIMS…, cnt``."""
    return read_table(spark, root, SECOND_COUNTS, ["run_id", "sec", "situation", *DIMS, "cnt"])


def count_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stored count-file lines ``count_file, line_no, line``."""
    return read_table(spark, root, COUNT_LINES, ["count_file", "line_no", "line"])


def run_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Archived alerts of the stored runs ``run_id, t, src, dst, alert_class``."""
    return read_table(spark, root, RUN_ALERTS, ["run_id", "t", "src", "dst", "alert_class"])
