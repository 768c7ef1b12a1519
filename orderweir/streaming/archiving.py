"""Archive raw messages beyond Kafka's retention period for backfills and reporting."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderweir.sinks.files import ParquetSink
from orderweir.sources import MessageSource
from orderweir.streaming.runner import start_stream


def start_archiving(
    spark: SparkSession,
    source: MessageSource,
    folder: str,
    checkpoint: str,
    *,
    name: str = "message_archive",
    trigger: str = "5 minutes",
) -> StreamingQuery:
    """Append every message, unchanged and exactly once, to a directory that `Archive` can read.

    Output is partitioned by topic, so a subscription scans only the matching partitions. The long
    trigger interval avoids small files.
    """
    messages = source.stream(spark, checkpoint)
    sink = ParquetSink(folder, ["topic"])
    return start_stream(messages, sink, checkpoint, name=name, trigger=trigger)
