"""What single sources do, kept up to date while alerts arrive as a stream.

One stream serves all reports here. Each micro-batch adds its alerts per source,
second and target to a sink (see ``streaming.counts``), and a report is derived
from the stored seconds when it is read. So an alert that arrives hours late
joins two sessions, or takes back a silence, just as if it had come in time; a
batch that is replayed after a restart is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from situs.operators.tempo import sessions_from_seconds, silences_from_seconds, source_seconds
from situs.streaming.counts import read_batches, store_batch, summed

SOURCE_KEYS = ("src", "sec", "dst")
_SCHEMA = "src string, sec long, dst string, cnt long"


def start_source_seconds(alerts: DataFrame, checkpoint: str, sink: str, trigger_once: bool = True):
    """Start storing the alerts of each source per second and target."""
    merge = summed(*SOURCE_KEYS)
    writer = alerts.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: store_batch(source_seconds(batch), sink, batch_id, merge))
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def _stored(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_batches(spark, sink)
    return spark.createDataFrame([], _SCHEMA) if rows is None else rows.select(*SOURCE_KEYS, "cnt")


def read_sessions(spark: SparkSession, sink: str, gap: int) -> DataFrame:
    """Sessions of each source as of the last batch."""
    return sessions_from_seconds(_stored(spark, sink), gap)


def read_silences(spark: SparkSession, sink: str, within: int) -> DataFrame:
    """Silences of each source as of the last batch, without waiting for its next alert."""
    return silences_from_seconds(_stored(spark, sink), within)
