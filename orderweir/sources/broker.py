"""Kafka streaming source. Requires the `spark-sql-kafka-0-10` connector on the classpath."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from orderweir.operators.fields import map_columns
from orderweir.sources.subscription import (
    EARLIEST_OFFSET,
    StartPosition,
    validate_start_position,
)

# Maps each message column to its Kafka connector column.
CONNECTOR_COLUMNS = {
    "msg_key": "key",
    "msg_value": "value",
    "topic": "topic",
    "partition_id": "partition",
    "msg_offset": "offset",
    "msg_ts": "timestamp",
    "ts_type": "timestampType",
}


@dataclass(frozen=True)
class Broker:
    """Kafka source for topics whose full name matches the `topics` regex.

    `servers` is a comma-separated list of bootstrap servers. `offsets_per_batch` limits the
    micro-batch size. `offsets_per_task` splits a hot partition across multiple tasks. `options`
    are passed through to the connector, e.g. for authentication.
    """

    servers: str
    topics: str
    start: StartPosition = "latest"
    fetch_bytes: int = 1_000_000
    poll_timeout_ms: int = 120_000
    offsets_per_batch: int | None = None
    offsets_per_task: int = 250_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        validate_start_position(self.start)

    def connector_options(self) -> dict[str, str]:
        """Return the source configuration as Kafka connector options."""
        starting_offsets = (
            self.start if isinstance(self.start, str) else json.dumps(self.start)
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribePattern": self.topics,
            "startingOffsets": starting_offsets,
            "kafka.max.partition.fetch.bytes": self.fetch_bytes,
            "kafkaConsumer.pollTimeoutMs": self.poll_timeout_ms,
            "maxOffsetsPerTrigger": self.offsets_per_batch,
            "maxRecordsPerPartition": self.offsets_per_task,
            **self.options,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the subscribed topics. The connector saves its starting offsets in `checkpoint`.

        Explicit offsets must cover exactly the subscribed partitions, so partitions missing from
        `start` default to the earliest offset, consistent with the archive source.
        """
        source = self
        if isinstance(self.start, Mapping):
            source = replace(
                self, start=_fill_missing_offsets(self.start, self.partitions(spark))
            )
        records = (
            spark.readStream.format("kafka")
            .options(**source.connector_options())
            .load()
        )
        return map_columns(records, CONNECTOR_COLUMNS)

    def partitions(self, spark: SparkSession) -> dict[str, list[int]]:
        """Fetch the partition ids of each subscribed topic using the connector's Kafka client."""
        java = spark._jvm.java
        kafka = spark._jvm.org.apache.kafka
        properties = java.util.Properties()
        for name, value in self.connector_options().items():
            if name.startswith("kafka."):
                properties.setProperty(name.removeprefix("kafka."), value)
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(properties, deserializer, deserializer)
        ) as consumer:
            return {
                topic: [info.partition() for info in partition_infos]
                for topic, partition_infos in consumer.listTopics().items()
                if java.util.regex.Pattern.matches(self.topics, topic)
            }


def _fill_missing_offsets(
    start: Mapping[str, Mapping[int, int]], partitions: dict[str, list[int]]
) -> StartPosition:
    offsets = {
        (topic, int(partition)): offset
        for topic in start
        for partition, offset in start[topic].items()
    }
    return {
        topic: {
            partition: offsets.get((topic, partition), EARLIEST_OFFSET)
            for partition in partition_ids
        }
        for topic, partition_ids in partitions.items()
    }
