"""Write a running streaming query's progress reports to a table."""

from __future__ import annotations

import queue
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_json, transform
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from orderweir.operators.reports import with_metrics
from orderweir.sources.catalog import PROGRESS_REPORTS
from orderweir.tables import BatchTable


def progress_log(spark: SparkSession, path: str) -> BatchTable:
    """Open a table with one row per micro-batch, in the schema `orderweir.analysis.runs` reads."""
    schema = (
        f"{PROGRESS_REPORTS.schema}, input_rows bigint, input_rate double, processing_rate double, "
        "trigger_ms bigint, phase_ms map<string, bigint>, sources array<string>"
    )
    return BatchTable(spark, path, schema, rule="progress-log")


def summarize_progress(reports: DataFrame) -> DataFrame:
    """Aggregate a `progress_log` by query name and count the batches that have no report."""
    return reports.groupBy("query_name").agg(
        F.sum("input_rows").alias("input_rows"),
        (F.max("batch_id") + 1 - count_distinct("batch_id")).alias("missing_batches"),
        count("*").alias("batches"),
        F.sum("trigger_ms").alias("total_ms"),
    )


class _ProgressListener(StreamingQueryListener):
    def __init__(self):
        self._reports: queue.SimpleQueue[StreamingQueryProgress] = queue.SimpleQueue()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._reports.put(event.progress)

    def onQueryTerminated(self, event) -> None:
        pass

    def take(self) -> list[StreamingQueryProgress]:
        return [self._reports.get() for _ in range(self._reports.qsize())]


def run_monitored(
    start_query: Callable[[], StreamingQuery],
    log_table: BatchTable,
    flush_seconds: int = 1,
) -> StreamingQuery:
    """Start a query and store each micro-batch's progress report until it terminates.

    Reports are flushed every `flush_seconds` and on termination, even if the query fails.
    Unflushed reports are lost only if the process is killed.
    """
    spark = log_table.spark
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        query, last_batch_id = start_query(), -1
        try:
            while not query.awaitTermination(flush_seconds):
                last_batch_id = _store_reports(
                    listener.take(), query, last_batch_id, log_table
                )
        finally:
            query.stop()
            # Listener events are asynchronous, so also get the final reports from the query.
            _store_reports(
                [*listener.take(), *query.recentProgress],
                query,
                last_batch_id,
                log_table,
            )
    finally:
        spark.streams.removeListener(listener)
    return query


def _store_reports(
    reports: Iterable[StreamingQueryProgress],
    query: StreamingQuery,
    last_batch_id: int,
    log_table: BatchTable,
) -> int:
    """Store this run's reports after `last_batch_id` and return the last stored batch id."""
    run_id = str(query.runId)
    rows_by_batch = {
        report.batchId: (
            run_id,
            report.batchId,
            report.timestamp,
            report.name,
            report.json,
        )
        for report in reports
        if str(report.runId) == run_id
        and report.batchId > last_batch_id
        and not _is_idle(report)
    }
    if rows_by_batch:
        schema = "run_id string, batch_id long, trigger_ts string, query_name string, report string"
        metrics = with_metrics(
            log_table.spark.createDataFrame(
                list(rows_by_batch.values()), schema
            ).coalesce(1)
        )
        log_table.append(
            metrics.withColumn("sources", transform("sources", lambda s: to_json(s)))
        )
    return max(rows_by_batch, default=last_batch_id)


def _is_idle(report: StreamingQueryProgress) -> bool:
    return "addBatch" not in report.durationMs
