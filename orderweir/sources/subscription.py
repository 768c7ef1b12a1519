"""Topic subscription and starting offset filters for stored messages."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, max_by, struct

from orderweir.operators.joins import broadcast_if_small
from orderweir.operators.positions import PARTITION_COLUMNS

# Kafka's sentinel values for a partition's latest and earliest offsets.
LATEST_OFFSET = -1
EARLIEST_OFFSET = -2

# "earliest" or "latest" for all partitions, or explicit offsets as {topic: {partition: offset}}.
StartPosition = Literal["earliest", "latest"] | Mapping[str, Mapping[int, int]]


def validate_start_position(start: StartPosition) -> None:
    """Raise ValueError unless `start` is "earliest", "latest" or a mapping of offsets."""
    if not isinstance(start, Mapping) and start not in ("earliest", "latest"):
        raise ValueError(
            f"start must be 'earliest', 'latest' or offsets, not {start!r}"
        )


def topic_matches(pattern: str) -> Column:
    """Return a predicate that matches the full topic name against a Java regex, as Kafka does."""
    return col("topic").rlike(rf"\A(?:{pattern})\z")


def filter_by_topic(messages: DataFrame, pattern: str | None) -> DataFrame:
    """Keep messages whose topic matches `pattern`, or all messages if it is None."""
    return messages if pattern is None else messages.filter(topic_matches(pattern))


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's exclusive `end_offset` (its highest offset plus one)."""
    return messages.groupBy(*PARTITION_COLUMNS).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )


def get_latest_saved_offsets(saved_offsets: DataFrame) -> DataFrame:
    """Return the latest saved start offset per partition, breaking ties by lowest offset."""
    sort_key = struct("saved_ts", bitwise_not("start_offset"))
    return saved_offsets.groupBy(*PARTITION_COLUMNS).agg(
        max_by("start_offset", sort_key).alias("start_offset")
    )


def get_saved_start_position(
    saved_offsets: DataFrame, consumer: str | None = None
) -> StartPosition:
    """Return the latest saved offset per partition as a source's `start` position.

    A table with `query_name` may hold offsets for multiple consumers. In that case `consumer` is
    required, since another consumer's offsets could skip messages. An empty string selects
    unnamed runs.
    """
    query_name = (
        coalesce("query_name", lit(""))
        if "query_name" in saved_offsets.columns
        else lit("")
    )
    if consumer is not None:
        saved_offsets = saved_offsets.filter(query_name == consumer)
        if saved_offsets.isEmpty():
            raise ValueError(f"no offsets are saved for the consumer {consumer!r}")
    elif saved_offsets.select(query_name).distinct().count() > 1:
        raise ValueError(
            "offsets are saved for several consumers; name the one to take over from"
        )
    start: dict[str, dict[int, int]] = {}
    for topic, partition, offset in get_latest_saved_offsets(saved_offsets).collect():
        start.setdefault(topic, {})[partition] = offset
    return start


def with_start_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Left join each message to its partition's `start_offset`."""
    return messages.join(
        broadcast_if_small(start_offsets), list(PARTITION_COLUMNS), "left"
    )


def filter_from_start_offsets(
    messages: DataFrame, start_offsets: DataFrame
) -> DataFrame:
    """Add each partition's `start_offset` and keep the messages at or after it.

    `start_offsets` must have at most one row per partition and may use the `EARLIEST_OFFSET` and
    `LATEST_OFFSET` sentinels. Partitions without a row are read from the earliest offset.
    """
    start_offset = col("start_offset")
    is_in_range = (
        start_offset.isNull()
        | (start_offset == EARLIEST_OFFSET)
        | ((start_offset != LATEST_OFFSET) & (col("msg_offset") >= start_offset))
    )
    return with_start_offsets(messages, start_offsets).filter(is_in_range)
