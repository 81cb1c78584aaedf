"""Versioned folders: write each attempt to a new folder, record the committed ones.

A stored table that is replaced or updated over time lives under a root
folder. Each write goes to a fresh ``<root>/<name>=<id>`` folder with
Spark's ``errorifexists`` mode; once that write has committed, a row
``(version, path)`` is appended to the ledger ``<root>/_versions``. Readers
only ever read recorded paths, so an attempt that stopped half-way is
invisible, nothing is overwritten in place, and no earlier output is
deleted. A version recorded twice (a replayed step that committed twice)
points at identical data; the first recorded path is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def ledger_path(root: str) -> str:
    return f"{root}/_versions"


def recorded(spark: SparkSession, root: str, after: int = -1) -> dict[int, str]:
    """``{version: path}`` of the committed versions under ``root`` with a number above ``after``."""
    ledger = ledger_path(root)
    if not path_exists(spark, ledger):
        return {}
    later = spark.read.parquet(ledger).where(F.col("version") > after)
    rows = later.groupBy("version").agg(F.min("path").alias("path")).collect()
    return {row["version"]: row["path"] for row in rows}


def latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The highest committed version and its path, or ``None``."""
    versions = recorded(spark, root)
    if not versions:
        return None
    top = max(versions)
    return top, versions[top]


def fresh_path(root: str, name: str = "attempt") -> str:
    """A new, never used folder ``<root>/<name>=a<hex>`` (the value is never numeric)."""
    return f"{root}/{name}=a{uuid.uuid4().hex}"


def record(spark: SparkSession, root: str, version: int, path: str) -> None:
    """Append ``(version, path)`` to the ledger after the write has committed."""
    spark.createDataFrame([(int(version), path)], "version long, path string").write.mode("append").parquet(
        ledger_path(root)
    )


def write_version(df: DataFrame, root: str, version: int, partition_by=None, name: str = "attempt") -> str:
    """Write ``df`` as Parquet to a fresh folder and record it as ``version``."""
    path = fresh_path(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    record(df.sparkSession, root, version, path)
    return path
