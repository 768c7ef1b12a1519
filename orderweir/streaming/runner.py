"""Start streaming queries for any supported sink and restart them on failure."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderweir.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from orderweir.sinks.files import ParquetSink
from orderweir.sinks.rows import RowWriter

DEFAULT_TRIGGER_INTERVAL = "2 seconds"
DRAIN = "drain"
MAX_BACKOFF_SECONDS = 300

Sink = Callable[[DataFrame, int], object] | RowWriter | ParquetSink

# RocksDB keeps state on executor disks and checkpoints a changelog, so it can far exceed the heap.
# These defaults apply only where the session has no explicit setting.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

logger = logging.getLogger(__name__)


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. Queries started in the block retain them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    rows: DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    name: str,
    trigger: str = DEFAULT_TRIGGER_INTERVAL,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a named streaming query that resumes from `checkpoint`.

    `trigger` is a processing-time interval, or `DRAIN` to process all available data and stop.
    Errors propagate to the caller through the query's `awaitTermination`.
    """
    writer = rows.writeStream.queryName(name).outputMode(output_mode)
    if trigger == DRAIN:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)

    if isinstance(sink, ParquetSink):
        writer = (
            writer.format("parquet")
            .option("path", sink.path)
            .partitionBy(*sink.partition_by)
        )
    elif isinstance(sink, RowWriter):
        writer = writer.foreach(sink)
    else:
        writer = writer.foreachBatch(sink)

    spark = rows.sparkSession
    defaults = {
        **STATE_STORE_DEFAULTS,
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
    }
    with _session_defaults(spark, defaults):
        return writer.start(checkpointLocation=checkpoint)


def run_with_restarts(
    run_query: Callable[[], object], restarts: int = 1, pause_seconds: float = 5.0
) -> int:
    """Call `run_query`, retrying on query failure, and return the number of failed attempts.

    `run_query` must start a query and await its termination. Retries use exponential backoff.
    If the final attempt fails, its error is raised.
    """
    for attempt in range(restarts):
        try:
            run_query()
            return attempt
        except StreamingQueryException as error:
            logger.warning("restart %d of %d after: %s", attempt + 1, restarts, error)
            time.sleep(min(pause_seconds * 2**attempt, MAX_BACKOFF_SECONDS))
    run_query()
    return restarts
