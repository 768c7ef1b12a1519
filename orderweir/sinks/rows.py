"""Foreach sinks that process a stream one row at a time."""

from __future__ import annotations

import time
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from orderweir import storage
from orderweir.sinks.worker_files import JsonLinesFile


@runtime_checkable
class RowWriter(Protocol):
    """User-defined writer that runs on the executors. Any exception fails the micro-batch."""

    def open(self, task_id: int, batch_id: int) -> bool:
        """Called before each partition of each micro-batch. Return False to skip its rows."""

    def process(self, row: Row) -> None:
        """Called for each row."""

    def close(self, error: Exception | None) -> None:
        """Called after each partition, with the exception that aborted it, if any."""


class JsonLinesWriter:
    """Row writer that produces one JSON Lines file per partition of each micro-batch.

    Values must be JSON-serializable. Create a new writer each time the stream starts: a replayed
    micro-batch may be partitioned differently, so each run writes to its own subdirectory.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._start = time.time_ns()

    def open(self, task_id: int, batch_id: int) -> bool:
        """Set up the output file for one partition."""
        partition_path = f"batch_id={batch_id}/_start={self._start}/task_id={task_id}"
        self._file = JsonLinesFile(f"{self.folder}/{partition_path}/rows.json")
        return True

    def process(self, row: Row) -> None:
        """Buffer one row."""
        self._file.add(row.asDict())

    def close(self, error: Exception | None) -> None:
        """Flush buffered rows, and publish the file if the partition succeeded."""
        self._file.close(publish=error is None)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the rows from each micro-batch's latest attempt, with `batch_id` and `task_id`."""
        read_schema = StructType(
            [*schema, *StructType.fromDDL("batch_id bigint, task_id int")]
        )
        latest_attempt_paths = [
            f"{self.folder}/{batch_dir}/{run_dir}"
            for batch_dir in storage.list_names(spark, self.folder)
            for run_dir in storage.list_names(spark, f"{self.folder}/{batch_dir}")[-1:]
        ]
        if not latest_attempt_paths:
            return spark.createDataFrame([], read_schema)
        reader = spark.read.schema(read_schema).option("basePath", self.folder)
        return reader.json(latest_attempt_paths, mode="FAILFAST").select(
            *read_schema.names
        )
