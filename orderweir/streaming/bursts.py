"""Sessionize each customer's orders into bursts, each of which needs only one index write.

Spark's session windows either drop late orders or rewrite every session in every micro-batch.
Instead, each micro-batch writes its own bursts, and the table merges overlapping or adjacent ones.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from orderweir.functions.times import to_micros, time_bucket
from orderweir.operators.orders import get_valid_orders
from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.sinks.order_tables import POSITION_SCHEMA
from orderweir.sources import MessageSource
from orderweir.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start_stream
from orderweir.streaming.state import deduplicate_message_stream
from orderweir.tables import BatchTable

MAX_BURST_GAP = timedelta(seconds=60)


def merge_bursts(bursts: DataFrame, pause: timedelta = MAX_BURST_GAP) -> DataFrame:
    """Merge each customer's bursts that overlap or are at most `pause` apart.

    Bursts starting in the same `pause`-sized time bucket always merge, so they are pre-aggregated
    before the shuffle. The window then processes one row per bucket, even for hot keys.
    """

    def aggregate_groups(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy("customer_id", "_group").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("order_count").alias("order_count"),
            F.max(struct(*POSITION_COLUMNS, "order_id")).alias("last"),
        )
        return aggregated.select(
            "customer_id", "first_ts", "last_ts", "order_count", "last.*"
        )

    customer_window = Window.partitionBy("customer_id").orderBy("first_ts")
    previous_end_ts = F.max("last_ts").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = unix_micros("first_ts") - unix_micros(previous_end_ts) > to_micros(
        pause
    )
    bucketed = aggregate_groups(
        bursts.withColumn("_group", time_bucket(col("first_ts"), pause))
    )
    flagged = bucketed.withColumn("_begins", is_new_burst)
    return aggregate_groups(
        flagged.withColumn("_group", count_if("_begins").over(customer_window))
    )


def burst_table(
    spark: SparkSession, path: str, pause: timedelta = MAX_BURST_GAP
) -> BatchTable:
    """Open a table with one row per customer and burst.

    Each row includes the id and position of the burst's last order by position.
    """
    schema = (
        "customer_id int, first_ts timestamp, last_ts timestamp, order_count bigint, "
        f"order_id string, {POSITION_SCHEMA}"
    )
    rule = f"bursts-{pause.total_seconds()}s"
    return BatchTable(
        spark, path, schema, lambda bursts: merge_bursts(bursts, pause), rule
    )


def start_bursts(
    source: MessageSource,
    table: BatchTable,
    checkpoint: str,
    *,
    name: str = "customer_bursts",
    trigger: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain a `burst_table`. A late order may merge two existing bursts."""
    orders = get_valid_orders(source.stream(table.spark, checkpoint), "msg_ts")
    orders = deduplicate_message_stream(
        orders.select(*POSITION_COLUMNS, "msg_ts", "customer_id", "order_id")
    )
    single_order_bursts = orders.withColumns(
        {"first_ts": col("msg_ts"), "last_ts": col("msg_ts"), "order_count": lit(1)}
    )
    return start_stream(
        single_order_bursts,
        table.batch_writer(),
        checkpoint,
        name=name,
        trigger=trigger,
    )
