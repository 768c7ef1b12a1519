"""Parquet archive of broker records, read with the same subscription rules as the broker."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from orderweir import storage
from orderweir.operators.positions import PARTITION_COLUMNS
from orderweir.sources.catalog import MESSAGES
from orderweir.sources.subscription import (
    EARLIEST_OFFSET,
    LATEST_OFFSET,
    StartPosition,
    validate_start_position,
    get_end_offsets,
    filter_by_topic,
    with_start_offsets,
)
from orderweir.tables import BatchTable

_START_OFFSETS_SCHEMA = "topic string, partition_id int, start_offset bigint"


@dataclass(frozen=True)
class Archive:
    """Message source backed by a Parquet file or directory.

    `topics` is a pattern that must match the full topic name. `start` applies only to the first
    run of a stream. `files_per_batch` controls the micro-batch size.
    """

    path: str
    topics: str | None = None
    start: StartPosition = "earliest"
    files_per_batch: int | None = None

    def __post_init__(self):
        validate_start_position(self.start)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages from the subscribed topics."""
        return self._subscribed(MESSAGES.read(spark, self.path))

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the subscribed topics.

        The start position is resolved to offsets once and stored with the checkpoint, so a restart
        from "latest" does not skip messages that arrived while the stream was stopped.
        """
        offsets_table = BatchTable(
            spark, f"{checkpoint}/start_offsets", _START_OFFSETS_SCHEMA
        )
        has_started = offsets_table.exists() or storage.exists(
            spark, f"{checkpoint}/metadata"
        )
        if self.start != "earliest" and not has_started:
            offsets_table.replace(self._start_offsets(spark))
        messages_df = self._subscribed(
            MESSAGES.stream(spark, self.path, self.files_per_batch)
        )
        if not offsets_table.exists():
            return messages_df
        in_range = col("msg_offset") >= coalesce("start_offset", "msg_offset")
        return (
            with_start_offsets(messages_df, offsets_table.read())
            .filter(in_range)
            .select(*messages_df.columns)
        )

    def _subscribed(self, messages_df: DataFrame) -> DataFrame:
        # In an archive partitioned by topic, an empty topic name is read back as null.
        return filter_by_topic(messages_df.fillna({"topic": ""}), self.topics)

    def _start_offsets(self, spark: SparkSession) -> DataFrame:
        """Resolve `start` to actual offsets. Partitions without one are read from the beginning."""
        end_offsets_df = get_end_offsets(self.read(spark))
        if self.start == "latest":
            return end_offsets_df.withColumnRenamed("end_offset", "start_offset")
        configured_offsets = [
            (topic, int(partition), offset)
            for topic, offsets in self.start.items()
            for partition, offset in offsets.items()
        ]
        start_offset = col("start_offset")
        resolved_offset = when(start_offset == LATEST_OFFSET, col("end_offset")).when(
            start_offset != EARLIEST_OFFSET, start_offset
        )
        start_offsets_df = spark.createDataFrame(
            configured_offsets, _START_OFFSETS_SCHEMA
        )
        return start_offsets_df.join(
            end_offsets_df, list(PARTITION_COLUMNS), "left"
        ).withColumn("start_offset", resolved_offset)
