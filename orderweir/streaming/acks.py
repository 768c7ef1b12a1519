"""Match streaming orders to their write acknowledgements.

A stream-stream outer join requires a watermark, which drops late rows, and it would pair every
order of a high-volume customer with every write close in time. Instead, event time is bucketed by
the `wait` duration, and keyed state holds the distinct order and write timestamps per customer and
bucket (`slot`). A micro-batch loads only the state entries it updates, however late its rows are,
and sorts them to find the next write for each timestamp.

Buckets hold timestamps rather than orders, so their size is bounded by timestamp resolution
regardless of order volume. Orders are matched to the ack for their timestamp by a salted join at
read time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    size,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from orderweir.functions.text import plain_int
from orderweir.functions.times import to_micros, time_bucket
from orderweir.operators.joins import with_group_totals
from orderweir.operators.orders import get_valid_orders
from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.operators.responses import accepted_ids, with_outcome
from orderweir.sinks.order_tables import POSITION_SCHEMA
from orderweir.sources import MessageSource
from orderweir.streaming.runner import start_stream
from orderweir.tables import BatchTable

MAX_ACK_WAIT = timedelta(seconds=60)

# Buckets have a slot and a null position. Each order also forms its own group, with a null slot.
_GROUP_KEYS = ["customer_id", "slot", *POSITION_COLUMNS]


class AckTable(BatchTable):
    """One row per valid order, with `ack_ts` as the time of its first write within `wait`, or null.

    Stores order rows alongside ack rows, which have no position and are keyed by customer and
    timestamp.
    """

    def __init__(self, spark: SparkSession, path: str, wait: timedelta):
        schema = f"{POSITION_SCHEMA}, customer_id int, at timestamp, ack_ts timestamp"
        super().__init__(
            spark, path, schema, _get_earliest_acks, f"acks-{wait.total_seconds()}s"
        )
        self.wait = wait

    def read(self) -> DataFrame:
        """Return the orders with their ack timestamps."""
        rows = super().read().withColumnRenamed("ack_ts", "answer")
        with_acks = with_group_totals(
            rows, ["customer_id", "at"], POSITION_COLUMNS, ack_ts=F.min("answer")
        )
        return with_acks.filter(_is_order()).select(
            *POSITION_COLUMNS, "customer_id", "ack_ts"
        )


def ack_table(
    spark: SparkSession, path: str, wait: timedelta = MAX_ACK_WAIT
) -> AckTable:
    """Open the output table for `start_write_acks`."""
    return AckTable(spark, path, wait)


def start_write_acks(
    source: MessageSource,
    table: AckTable,
    checkpoint: str,
    *,
    bulks: DataFrame,
    name: str = "write_acks",
    trigger: str = "1 minute",
) -> StreamingQuery:
    """Maintain an `ack_table` from the orders in `source` and the bulk log stream `bulks`.

    An accepted write of a customer's document acknowledges all of that customer's orders within
    the preceding `table.wait`. The result does not depend on which stream is ahead.
    """
    events = _build_order_and_write_events(
        source.stream(table.spark, checkpoint), bulks, table.wait
    )
    grouped_events = events.groupBy(*_GROUP_KEYS).agg(
        collect_set(struct("at", "is_write")).alias("events")
    )
    write_batch = table.batch_writer()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(_match_orders_to_acks(batch_df, table.wait), batch_id)

    return start_stream(
        grouped_events,
        process_batch,
        checkpoint,
        name=name,
        trigger=trigger,
        output_mode="update",
    )


def _build_order_and_write_events(
    messages: DataFrame, bulks: DataFrame, wait: timedelta
) -> DataFrame:
    """Union orders and accepted writes into one event stream.

    Each order is emitted once without a bucket and once in its time bucket. Each write is emitted
    in its own bucket and the previous one.
    """
    bucket = time_bucket(col("at"), wait)
    orders = (
        get_valid_orders(messages, "msg_ts")
        .select("customer_id", col("msg_ts").alias("at"), *POSITION_COLUMNS)
        .withColumns(
            {"is_write": lit(False), "slot": explode(array(bucket, lit(None)))}
        )
        .withColumns(
            {name: when(col("slot").isNull(), col(name)) for name in POSITION_COLUMNS}
        )
    )
    writes = (
        with_outcome(bulks, "doc_id")
        .select(explode(array_distinct(accepted_ids())).alias("doc_id"), "sent_ts")
        .select(
            plain_int(col("doc_id")).alias("customer_id"), col("sent_ts").alias("at")
        )
        .filter(col("customer_id").isNotNull())
        .withColumns(
            {"is_write": lit(True), "slot": explode(array(bucket, bucket - 1))}
        )
    )
    return orders.unionByName(writes, allowMissingColumns=True)


def _is_order() -> Column:
    return col("msg_offset").isNotNull()


def _match_orders_to_acks(grouped_events: DataFrame, wait: timedelta) -> DataFrame:
    """Return the order rows, plus an ack for each order timestamp with a write within `wait`."""
    lookahead_window = Window.partitionBy(*_GROUP_KEYS).orderBy(desc("at"))
    next_write_ts = F.min(when(col("is_write"), col("at"))).over(lookahead_window)
    is_within_wait = unix_micros("ack_ts") - unix_micros("at") <= to_micros(wait)
    return (
        grouped_events.filter(
            _is_order() | (size(array_distinct("events.is_write")) == 2)
        )
        .select(*_GROUP_KEYS, inline("events"))
        .withColumn("ack_ts", next_write_ts)
        .filter(_is_order() | (~col("is_write") & is_within_wait))
    )


def _get_earliest_acks(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*POSITION_COLUMNS, "customer_id", "at").agg(
        F.min("ack_ts").alias("ack_ts")
    )
