"""Streaming message metrics, stored in tables that are updated as late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from orderweir.operators.orders import (
    extract_payload_fields,
    valid_customer_id,
    get_valid_orders,
)
from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.sources import MessageSource
from orderweir.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start_stream
from orderweir.streaming.state import deduplicate_message_stream, compute_running_counts
from orderweir.tables import COMMIT_COLUMN, BatchTable, KeyedTable


def hourly_table(spark: SparkSession, path: str) -> BatchTable:
    """Open a table of valid order and distinct customer counts per UTC hour and client."""

    def merge_counts(df: DataFrame) -> DataFrame:
        # Each batch holds a cumulative order count and an incremental count of new customers.
        return df.groupBy("hour_start", "client").agg(
            F.max("order_count").alias("order_count"),
            F.sum("customers").alias("customers"),
        )

    schema = "hour_start timestamp, client string, order_count bigint, customers bigint"
    return BatchTable(spark, path, schema, merge_counts, "hourly-counts")


def start_hourly_counts(
    source: MessageSource,
    table: BatchTable,
    checkpoint: str,
    *,
    lateness: str | None = None,
    name: str = "orders_per_hour",
    trigger: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain exact counts in an `hourly_table`.

    The job keeps each hour's customers in state. Setting `lateness` (e.g. "7 days") adds a
    watermark that evicts state for older hours and drops late orders for them.
    """
    orders = get_valid_orders(source.stream(table.spark, checkpoint), "msg_ts")
    orders = deduplicate_message_stream(
        orders.select(*POSITION_COLUMNS, "msg_ts", "client", "customer_id")
    )
    if lateness is not None:
        orders = orders.withWatermark("msg_ts", lateness)
    # Count each order under its customer id and again under a null id for the hourly total.
    running_counts = compute_running_counts(
        orders.select(
            F.window("msg_ts", "1 hour"),
            "client",
            explode(array("customer_id", lit(None))).alias("customer_id"),
        )
    )
    is_hourly_total = col("customer_id").isNull()
    updates = running_counts.select(
        col("window.start").alias("hour_start"),
        "client",
        when(is_hourly_total, col("times_seen")).alias("order_count"),
        (~is_hourly_total & col("is_new")).cast("long").alias("customers"),
    )
    return start_stream(
        updates,
        table.batch_writer(),
        checkpoint,
        name=name,
        trigger=trigger,
        output_mode="update",
    )


def reject_rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table of message counts and the fraction of invalid payloads per topic and window."""
    schema = (
        "topic string, window_start timestamp, messages bigint, tombstones bigint, "
        "rejected bigint, reject_rate double"
    )
    return KeyedTable(spark, path, schema, ["topic", "window_start"], [COMMIT_COLUMN])


def start_reject_rates(
    source: MessageSource,
    table: BatchTable,
    checkpoint: str,
    *,
    window: str = "1 hour",
    slide: str = "15 minutes",
    name: str = "reject_rate",
    trigger: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain a `reject_rate_table` over sliding windows to detect faulty producers quickly."""
    parsed = extract_payload_fields(
        source.stream(table.spark, checkpoint),
        (*POSITION_COLUMNS, "msg_ts", "msg_value"),
    )
    is_tombstone = col("msg_value").isNull()
    is_rejected = valid_customer_id().isNull() & ~is_tombstone
    classified = parsed.select(
        *POSITION_COLUMNS,
        "msg_ts",
        is_tombstone.alias("tombstone"),
        is_rejected.alias("reject"),
    )
    counts = (
        deduplicate_message_stream(classified)
        .groupBy("topic", F.window("msg_ts", window, slide))
        .agg(
            count("*").alias("messages"),
            count_if("tombstone").alias("tombstones"),
            count_if("reject").alias("rejected"),
        )
    )
    rates = counts.withColumns(
        {
            "window_start": col("window.start"),
            "reject_rate": try_divide("rejected", col("messages") - col("tombstones")),
        }
    )
    return start_stream(
        rates,
        table.batch_writer(),
        checkpoint,
        name=name,
        trigger=trigger,
        output_mode="update",
    )
