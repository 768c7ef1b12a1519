"""The ingest job: stream messages, filter to valid orders, and write them to tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from orderweir.functions.times import utc_day
from orderweir.operators.documents import row_to_document
from orderweir.operators.fields import FieldMapping
from orderweir.operators.orders import (
    ORDER_FIELDS,
    RECORD_COLUMNS,
    RECORD_FIELD_NAMES,
    OnBadId,
    classify_messages,
    build_order_records,
    to_records,
    get_valid_orders,
    validate_orders,
)
from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.operators.steps import UserSteps, get_added_columns
from orderweir.sinks.files import ParquetSink
from orderweir.sinks.order_tables import CONTENT_SCHEMA
from orderweir.sources import MessageSource
from orderweir.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start_stream
from orderweir.streaming.state import deduplicate_message_stream, compute_running_counts
from orderweir.tables import BatchTable


def start_ingest(
    source: MessageSource,
    table: BatchTable,
    checkpoint: str,
    *,
    steps: UserSteps = UserSteps(),
    on_bad_id: OnBadId = "fail",
    clock: datetime | None = None,
    name: str = "order_ingest",
    trigger: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Ingest orders from the source's start position into a table from `open_order_table`.

    Tombstones and malformed or incomplete messages are dropped. A non-integer customer id fails
    the job unless `on_bad_id` is "drop". Columns added by `steps` are also stored; read them
    through the table's `with_columns`.
    """
    records = steps.records(source.stream(table.spark, checkpoint), on_bad_id, clock)
    write_batch = table.with_columns(get_added_columns(records)).batch_writer()
    return start_stream(records, write_batch, checkpoint, name=name, trigger=trigger)


def start_counted_ingest(
    source: MessageSource,
    table: BatchTable,
    checkpoint: str,
    *,
    name: str = "counted_order_ingest",
    trigger: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Ingest orders into a table from `open_counted_order_table`.

    Each valid order is counted exactly once, even across restarts.
    """
    orders = deduplicate_message_stream(
        get_valid_orders(source.stream(table.spark, checkpoint), "msg_ts")
    )
    records = to_records(orders).withColumn("orders_seen", lit(1))
    return start_stream(
        records, table.batch_writer(), checkpoint, name=name, trigger=trigger
    )


def start_ingest_with_quarantine(
    source: MessageSource,
    table: BatchTable,
    quarantine: BatchTable,
    checkpoint: str,
    *,
    fields: FieldMapping = ORDER_FIELDS,
    clock: datetime | None = None,
    name: str = "quarantined_order_ingest",
    trigger: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Ingest valid orders and route all other messages to a `quarantine_table`.

    Invalid messages never fail the job, and each message is read and parsed only once.
    """
    is_rejected = col("reason").isNotNull()
    classified = classify_messages(
        source.stream(table.spark, checkpoint), fields
    ).withColumns(
        {
            raw_column: when(is_rejected, col(raw_column))
            for raw_column in ("msg_key", "msg_value")
        }
    )
    write_orders = table.batch_writer()
    write_rejects = quarantine.batch_writer()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            write_orders(to_records(validate_orders(batch_df, "drop"), clock), batch_id)
            rejects = batch_df.filter(is_rejected).withColumnRenamed(
                "customer_id", "customer_text"
            )
            write_rejects(rejects, batch_id)
        finally:
            batch_df.unpersist()

    return start_stream(
        classified, process_batch, checkpoint, name=name, trigger=trigger
    )


def start_document_upserts(
    source: MessageSource,
    table: BatchTable,
    checkpoint: str,
    *,
    on_bad_id: OnBadId = "fail",
    name: str = "order_documents",
    trigger: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert each customer's document into a table from `open_document_table`.

    Other documents are left unchanged.
    """
    records = build_order_records(
        source.stream(table.spark, checkpoint), on_bad_id=on_bad_id
    )
    doc_id = col("customerId").cast("string")
    documents = records.select(
        doc_id.alias("doc_id"),
        doc_id.alias("routing"),
        row_to_document(records, RECORD_COLUMNS).alias("doc_body"),
        *POSITION_COLUMNS,
    )
    return start_stream(
        documents, table.batch_writer(), checkpoint, name=name, trigger=trigger
    )


def start_order_log(
    spark: SparkSession,
    source: MessageSource,
    folder: str,
    checkpoint: str,
    *,
    on_bad_id: OnBadId = "fail",
    name: str = "order_log",
    trigger: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append every order record to a directory partitioned by `msg_day`.

    This preserves the history that an index overwrites. Each micro-batch is rebalanced by day
    before writing, so a day's late orders produce one file instead of one per input task, while
    high-volume days are still split across tasks by size.
    """
    records = build_order_records(source.stream(spark, checkpoint), on_bad_id=on_bad_id)
    rebalanced = records.withColumn("msg_day", utc_day(col("msg_ts"))).hint(
        "rebalance", "msg_day"
    )
    sink = ParquetSink(folder, ["msg_day"])
    return start_stream(rebalanced, sink, checkpoint, name=name, trigger=trigger)


def distinct_order_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the append-only output table for `start_order_dedup`."""
    return BatchTable(spark, path, CONTENT_SCHEMA, rule="distinct-orders")


def start_order_dedup(
    source: MessageSource,
    table: BatchTable,
    checkpoint: str,
    *,
    name: str = "order_dedup",
    trigger: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Deduplicate orders by content, appending only the first occurrence of each."""
    orders = get_valid_orders(source.stream(table.spark, checkpoint))
    order_contents = orders.select(*RECORD_FIELD_NAMES).withColumnsRenamed(
        RECORD_FIELD_NAMES
    )
    new_orders = compute_running_counts(order_contents).filter("is_new")
    return start_stream(
        new_orders,
        table.batch_writer(),
        checkpoint,
        name=name,
        trigger=trigger,
        output_mode="update",
    )
