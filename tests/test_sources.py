"""Tests for archive sources, topic subscriptions and broker configuration."""

import json
import os
import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from orderweir.operators.orders import build_order_records
from orderweir.sinks.files import ParquetSink
from orderweir.sources import Archive, Broker
from orderweir.sources.broker import CONNECTOR_COLUMNS
from orderweir.sources.subscription import filter_by_topic
from orderweir.streaming.archiving import start_archiving
from orderweir.streaming.runner import DRAIN, start_stream
from tests.support import append_parquet_file, make_df, make_order, rows


def drain_and_get_positions(spark, archive, tmp_path):
    """Process all available data, reusing the checkpoint, and return all positions read so far."""
    checkpoint = f"{tmp_path}/checkpoint"
    sink = ParquetSink(f"{tmp_path}/out")
    positions = archive.stream(spark, checkpoint).select("partition_id", "msg_offset")
    start_stream(
        positions, sink, checkpoint, name="source", trigger=DRAIN
    ).awaitTermination()
    return rows(spark.read.schema(positions.schema).parquet(sink.path))


def make_orders_at_positions(*positions):
    return [
        make_order(offset, 1, "A", partition=partition)
        for partition, offset in positions
    ]


def test_topic_pattern_requires_full_match(spark):
    topics = ["orders", "orders-eu", "Orders", "orders\n", "my-orders", "orders-eu2"]
    messages = make_df(spark, [make_order(0, 1, "A", topic=topic) for topic in topics])
    selected = filter_by_topic(messages, "orders|orders-eu")
    assert rows(selected, "topic") == [("orders",), ("orders-eu",)]


def test_archive_with_missing_column_raises(spark, tmp_path):
    make_df(spark, make_orders_at_positions((0, 0))).drop("msg_value").write.parquet(
        f"{tmp_path}/in"
    )
    with pytest.raises(ValueError, match="msg_value"):
        Archive(f"{tmp_path}/in").read(spark)
    with pytest.raises(ValueError, match="msg_value"):
        Archive(f"{tmp_path}/in").stream(spark, f"{tmp_path}/checkpoint")


def test_archive_can_be_partitioned_by_topic(spark, tmp_path):
    messages = make_df(
        spark, [make_order(0, 1, "A", topic="a"), make_order(1, 1, "A", topic="b")]
    )
    messages.write.partitionBy("topic").parquet(f"{tmp_path}/in")
    archive = Archive(f"{tmp_path}/in", topics="b")
    assert rows(archive.read(spark)) == rows(messages.filter("topic = 'b'"))
    assert drain_and_get_positions(spark, archive, tmp_path) == [(0, 1)]


def test_stream_reads_from_initially_empty_archive(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    checkpoint = f"{tmp_path}/checkpoint"
    sink = ParquetSink(f"{tmp_path}/out")
    messages = Archive(f"{tmp_path}/archive").stream(spark, checkpoint)
    query = start_stream(
        messages, sink, checkpoint, name="follower", trigger="100 milliseconds"
    )
    source = Archive(
        append_parquet_file(tmp_path / "in", make_orders_at_positions((3, 4)))
    )
    try:
        start_archiving(
            spark, source, f"{tmp_path}/archive", f"{tmp_path}/archiving", trigger=DRAIN
        ).awaitTermination()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(spark.read.parquet(sink.path)) == rows(source.read(spark))


def test_latest_offsets_are_resolved_once_at_first_start(spark, tmp_path):
    archive = Archive(
        append_parquet_file(tmp_path / "in", make_orders_at_positions((0, 4), (0, 6))),
        start="latest",
    )
    assert drain_and_get_positions(spark, archive, tmp_path) == []
    append_parquet_file(
        archive.path, make_orders_at_positions((0, 5), (0, 6), (0, 7), (1, 0))
    )
    assert drain_and_get_positions(spark, archive, tmp_path) == [(0, 7), (1, 0)]


def test_latest_on_empty_archive_reads_all_new_messages(spark, tmp_path):
    (tmp_path / "in").mkdir()
    archive = Archive(f"{tmp_path}/in", start="latest")
    assert drain_and_get_positions(spark, archive, tmp_path) == []
    append_parquet_file(archive.path, make_orders_at_positions((0, 5)))
    assert drain_and_get_positions(spark, archive, tmp_path) == [(0, 5)]


def test_start_position_is_ignored_when_resuming_from_checkpoint(spark, tmp_path):
    path = append_parquet_file(tmp_path / "in", make_orders_at_positions((0, 0)))
    drain_and_get_positions(spark, Archive(path), tmp_path)
    append_parquet_file(path, make_orders_at_positions((0, 1)))
    assert drain_and_get_positions(spark, Archive(path, start="latest"), tmp_path) == [
        (0, 0),
        (0, 1),
    ]


def test_starting_offsets_can_be_set_per_partition(spark, tmp_path):
    path = append_parquet_file(
        tmp_path / "in",
        make_orders_at_positions(*[(p, o) for p in range(4) for o in range(2)]),
    )
    archive = Archive(path, start={"orders": {0: 1, 1: -1, 2: -2}})
    drain_and_get_positions(spark, archive, tmp_path)
    append_parquet_file(path, make_orders_at_positions((1, 2)))
    expected = [(0, 1), (1, 2), (2, 0), (2, 1), (3, 0), (3, 1)]
    assert drain_and_get_positions(spark, archive, tmp_path) == expected


def test_file_with_old_modification_time_is_still_read(spark, tmp_path):
    archive = Archive(
        append_parquet_file(tmp_path / "in", make_orders_at_positions((0, 1)))
    )
    drain_and_get_positions(spark, archive, tmp_path)
    append_parquet_file(archive.path, make_orders_at_positions((0, 0)))
    os.utime(Path(archive.path, "part-1.parquet"), (10**9, 10**9))
    assert drain_and_get_positions(spark, archive, tmp_path) == [(0, 0), (0, 1)]


def test_invalid_start_position_raises():
    with pytest.raises(ValueError, match="start must be"):
        Broker("host:9092", "orders", start="newest")


def test_broker_defaults():
    assert Broker("a:9092,b:9092", "orders.*").connector_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribePattern": "orders.*",
        "startingOffsets": "latest",
        "kafka.max.partition.fetch.bytes": "1000000",
        "kafkaConsumer.pollTimeoutMs": "120000",
        "maxRecordsPerPartition": "250000",
    }


def test_broker_maps_kafka_records_to_message_schema(spark):
    session = Mock()
    reader = session.readStream.format.return_value
    records = make_df(spark, [make_order(9, 1, "A", partition=2)]).withColumnsRenamed(
        CONNECTOR_COLUMNS
    )
    reader.options.return_value.load.return_value = records
    consumer = session._jvm.org.apache.kafka.clients.consumer.KafkaConsumer.return_value
    partitions = [
        Mock(**{"partition.return_value": partition_id}) for partition_id in (1, 2)
    ]
    consumer.listTopics.return_value = {"orders": partitions, "other": partitions}
    session._jvm.java.util.regex.Pattern.matches = re.fullmatch

    broker = Broker(
        "a:9092", "orders", {"orders": {2: 9}}, options={"failOnDataLoss": "false"}
    )
    result = build_order_records(broker.stream(session, "checkpoint"))
    assert rows(result, "partition_id", "msg_offset", "customerId") == [(2, 9, 1)]
    session.readStream.format.assert_called_once_with("kafka")
    options = reader.options.call_args.kwargs
    assert json.loads(options["startingOffsets"]) == {"orders": {"1": -2, "2": 9}}
    assert options["failOnDataLoss"] == "false"
