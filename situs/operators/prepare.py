"""Row-level steps on typed alerts: seconds, networks and time filters.

Alerts are rows ``(t double, src string, dst string, alert_class string)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from situs.functions.columns import classful_network, second_of, seconds_between

ALERT_COLUMNS = ("t", "src", "dst", "alert_class")


def bucket_seconds(alerts: DataFrame) -> DataFrame:
    """Add ``sec``, the alert's whole second, truncated toward zero."""
    return alerts.withColumn("sec", second_of(F.col("t")))


def enrich_networks(alerts: DataFrame) -> DataFrame:
    """Add the classful networks ``src_net`` and ``dst_net`` of both addresses."""
    return alerts.withColumns(
        {"src_net": classful_network(F.col("src")), "dst_net": classful_network(F.col("dst"))}
    )


def filter_time_range(alerts: DataFrame, start: int, end: int) -> DataFrame:
    """Keep alerts whose whole second lies in ``[start, end]``.

    The test is on the truncated second, so ``t = end + 0.9`` stays. The
    bounds are also stated on ``t`` so the Parquet scan can skip row groups.
    """
    return alerts.where(seconds_between(F.col("t"), start, end))


def effective_fields(alerts: DataFrame, *keep: str) -> DataFrame:
    """Apply the truncation rule: an alert ends at its first missing field.

    Rows without a source, or whose second does not fit 64 bits, yield no key
    and are dropped; a missing target also hides the class. The result has the
    columns to ``keep``, ``sec``, the three fields and both networks, ready for
    counting.
    """
    kept = alerts.where(F.col("src").isNotNull() & second_of(F.col("t")).isNotNull())
    return kept.select(
        *keep,
        second_of(F.col("t")).alias("sec"),
        F.col("src"),
        F.col("dst"),
        F.when(F.col("dst").isNotNull(), F.col("alert_class")).alias("alert_class"),
        classful_network(F.col("src")).alias("src_net"),
        classful_network(F.col("dst")).alias("dst_net"),
    )
