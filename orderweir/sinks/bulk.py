"""Bulk indexing sink for search clusters that fails the batch on unrecovered write errors."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderweir import storage
from orderweir.operators.documents import BULK_SIZE, validate_bulk_size, request_lines
from orderweir.operators.responses import ITEM_FIELDS, accepted_ids, with_outcome
from orderweir.sinks.files import write_table
from orderweir.sinks.senders import HttpSender, RecordingSender, Send, Sender
from orderweir.sources.catalog import BULK_RESPONSES

_REQUEST_LOG_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "sent_ts": pa.timestamp("us", "UTC"),
        "action_count": pa.int32(),
        "request_bytes": pa.int64(),
        "http_status": pa.int32(),
        "response": pa.string(),
        "io_error": pa.string(),
        "elapsed_ms": pa.int64(),
        "is_last_try": pa.bool_(),
    }
)
_LOG_ROWS_PER_BATCH = 256

# No response, or an HTTP status that indicates an unavailable host rather than a bad request.
_HOST_DOWN_STATUSES = (None, 502, 503, 504)


class BulkWriteError(RuntimeError):
    """Raised when a bulk request or one of its items fails. Accepted items are not rolled back."""


@dataclass(frozen=True)
class BulkSink:
    """Sends index actions directly from the executors, round-robin across `hosts`.

    `hosts` is a list or a comma-separated string, and `timeout` is in seconds. Every request is
    logged under `log_path` with its duration and per-item results. Each action replaces its
    document, so resending it after an executor loss or a restart is idempotent.

    If a host is down, the request fails over to the next host and the last try determines its
    outcome. The failed host is skipped for `host_rest_seconds`, unless no other host responds.

    When `attempts` is greater than 1, unaccepted actions are retried with exponential backoff.
    Large batches need this, as some requests will fail however often the whole batch is rerun.
    """

    hosts: str | Sequence[str]
    log_path: str
    bulk_size: int = BULK_SIZE
    timeout: float = 1.0
    sender: Sender = field(default_factory=HttpSender)
    attempts: int = 1
    pause_seconds: float = 0.5
    host_rest_seconds: float = 60.0

    def __post_init__(self):
        validate_bulk_size(self.bulk_size)
        if not self.host_list():
            raise ValueError("the bulk sink needs at least one host")
        if self.attempts < 1:
            raise ValueError("the bulk sink needs at least one attempt")

    def host_list(self) -> list[str]:
        """Return the configured hosts as a list, trimming whitespace and dropping blanks."""
        hosts = self.hosts.split(",") if isinstance(self.hosts, str) else self.hosts
        return [host.strip() for host in hosts if host.strip()]

    def write(
        self, actions: DataFrame, run_id: str | None = None, batch_id: int = 0
    ) -> None:
        """Send actions, log the results, and raise `BulkWriteError` unless all were accepted.

        Write order across tasks is nondeterministic, so `doc_id` must be unique in `actions`.
        Another call with the same `run_id` and `batch_id` is logged as that batch's next attempt.
        """
        batch_dir = (
            f"{self.log_path}/run_id={run_id or uuid.uuid4()}/batch_id={batch_id}"
        )
        should_cache = self.attempts > 1 and not actions.is_cached
        pending_df = actions.persist() if should_cache else actions
        try:
            for attempt in range(self.attempts):
                time.sleep(self.pause_seconds * (2**attempt - 1))
                results_df = self._attempt(pending_df, batch_dir)
                failure_count, sample_error = _summarize_failures(results_df)
                if not failure_count:
                    return
                valid_responses_df = results_df.where(col("bulk_cause").isNull())
                accepted_df = valid_responses_df.select(
                    explode(accepted_ids()).alias("doc_id")
                )
                pending_df = pending_df.join(accepted_df, "doc_id", "left_anti")
        finally:
            if should_cache:
                actions.unpersist()
        raise BulkWriteError(
            f"{failure_count} bulks failed, for example: {sample_error}; see {batch_dir}"
        )

    def log(self, spark: SparkSession) -> DataFrame:
        """Return one row per logged request, in the schema `orderweir.analysis.writes` expects."""
        schema = f"{BULK_RESPONSES.schema}, elapsed_ms bigint, is_last_try boolean"
        empty_requests_df = spark.createDataFrame([], schema)
        empty_df = with_outcome(empty_requests_df, *ITEM_FIELDS)
        if not storage.exists(spark, self.log_path):
            return empty_df
        return (
            spark.read.schema(empty_df.schema)
            .parquet(self.log_path)
            .select(*empty_df.columns)
        )

    def _attempt(self, actions: DataFrame, batch_dir: str) -> DataFrame:
        """Run one write attempt and return its logged results."""
        spark = actions.sparkSession
        attempt_dir = f"{batch_dir}/attempt={len(storage.list_names(spark, batch_dir))}"
        bulk_id = xxhash64(lit(attempt_dir), monotonically_increasing_id())
        results_df = with_outcome(
            self._send(actions).withColumn("bulk_id", bulk_id), *ITEM_FIELDS
        )
        return write_table(results_df, attempt_dir)

    def _send(self, actions: DataFrame) -> DataFrame:
        sender = self.sender
        hosts = self.host_list()
        bulk_size = self.bulk_size
        timeout = self.timeout
        cooldown_seconds = self.host_rest_seconds

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lines = (
                action for batch in batches for action in batch.column(0).to_pylist()
            )
            start_index = TaskContext.get().partitionId() % len(hosts)
            host_pool = _HostPool(
                hosts[start_index:] + hosts[:start_index], cooldown_seconds
            )
            with sender.connect() as send:
                log_rows = _send_with_failover(
                    _chunks(lines, bulk_size), send, host_pool, timeout
                )
                for chunk in _chunks(log_rows, _LOG_ROWS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(chunk, schema=_REQUEST_LOG_SCHEMA)

        requests_df = actions.select(request_lines().cast("binary").alias("lines"))
        return requests_df.mapInArrow(
            send_partition, from_arrow_schema(_REQUEST_LOG_SCHEMA)
        )


def create_dry_run_sink(output_dir: str, bulk_size: int = BULK_SIZE) -> BulkSink:
    """Create a sink that writes requests and logs to a shared directory and calls no cluster."""
    sender = RecordingSender(f"{output_dir}/requests")
    return BulkSink("dry-run", f"{output_dir}/bulk_log", bulk_size, sender=sender)


def _chunks(values: Iterable, size: int) -> Iterator[list]:
    values = iter(values)
    while chunk := list(islice(values, size)):
        yield chunk


class _HostPool:
    """Per-task pool of hosts, ordered by when each next becomes available."""

    def __init__(self, hosts: Sequence[str], cooldown_seconds: float):
        self._due = dict.fromkeys(hosts, time.monotonic())
        self._rest_seconds = cooldown_seconds

    def in_turn(self) -> list[str]:
        return sorted(self._due, key=self._due.get)

    def report(self, host: str, is_down: bool) -> None:
        self._due[host] = time.monotonic() + self._rest_seconds * is_down


def _send_with_failover(
    bulks: Iterable[list[bytes]], send: Send, host_pool: _HostPool, timeout: float
) -> Iterator[dict[str, Any]]:
    """Send bulk requests, yielding a log row per try. Stop if a request finds every host down."""
    for bulk in bulks:
        request = b"".join(bulk)
        hosts = host_pool.in_turn()
        for host in hosts:
            log_row = _send_request(send, host, request, timeout)
            is_down = log_row.get("http_status") in _HOST_DOWN_STATUSES
            host_pool.report(host, is_down)
            is_last_try = not is_down or host == hosts[-1]
            yield {**log_row, "action_count": len(bulk), "is_last_try": is_last_try}
            if not is_down:
                break
        else:
            return


def _send_request(
    send: Send, host: str, request: bytes, timeout: float
) -> dict[str, Any]:
    log_row = {
        "host": host,
        "sent_ts": datetime.now(timezone.utc),
        "request_bytes": len(request),
    }
    start_time = time.monotonic()
    try:
        log_row["http_status"], log_row["response"] = send(host, request, timeout)
    except OSError as error:
        log_row["io_error"] = str(error) or type(error).__name__
    return {**log_row, "elapsed_ms": int((time.monotonic() - start_time) * 1000)}


def _summarize_failures(results_df: DataFrame) -> tuple[int, str | None]:
    """Return the number of bulk requests that were not fully accepted, and a sample error."""
    count_mismatch = F.size("items") != col("action_count")
    failed_df = results_df.where(
        col("is_last_try") & (col("bulk_failed") | count_mismatch)
    )
    failed_item = get(F.filter("items", lambda item: item["failed"]), 0)
    error = coalesce(
        "io_error", "bulk_cause", to_json(failed_item), lit("items are missing")
    )
    return failed_df.agg(count("*"), F.min(error)).first()
