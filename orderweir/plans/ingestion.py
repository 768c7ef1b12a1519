"""Queries that run the ingestion and indexing jobs over all available messages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, length, lit, when
from pyspark.sql.streaming import StreamingQuery

from orderweir.analysis.feed import fatal_message_counts
from orderweir.analysis.index import DOCUMENT_CONTENT_FIELDS, extract_document_fields
from orderweir.functions.text import NOT_AN_INTEGER
from orderweir.jobs.backfill import backfill, load_documents, reingest
from orderweir.jobs.retention import RETENTION, expire_messages
from orderweir.operators.orders import (
    RECORD_COLUMNS,
    RECORD_FIELD_NAMES,
    build_order_records,
)
from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.operators.steps import UserSteps
from orderweir.plans.records import type_orders
from orderweir.plans.settings import FIXED_CLOCK, FIXED_CLOCK_TEXT, INDEX_NAME
from orderweir.plans.sql_views import (
    CONTENT_SQL,
    FEED_VIEWS,
    POSITION_DESC_SQL,
    json_object_sql,
    strict_int_sql,
)
from orderweir.sinks.bulk import create_dry_run_sink
from orderweir.sinks.console import ConsoleSink
from orderweir.sinks.order_tables import (
    CONTENT_SCHEMA,
    POSITION_SCHEMA,
    Precedence,
    open_document_table,
    open_order_table,
    quarantine_table,
)
from orderweir.sinks.rows import JsonLinesWriter
from orderweir.sinks.senders import RecordingSender
from orderweir.sources import Archive
from orderweir.sources.catalog import INDEX_DOCUMENTS, MESSAGES, OUTLET_MESSAGES
from orderweir.storage import new_temp_path
from orderweir.streaming import ingest
from orderweir.streaming.indexing import start_indexing
from orderweir.streaming.runner import DRAIN, start_stream
from orderweir.tables import BatchTable, KeyedTable

ORDER_TOPICS = "orders.*"
STRICT_PATTERNS = [ORDER_TOPICS, "orders_b2b"]
EXPIRY_CLOCK = datetime(2024, 3, 18, tzinfo=timezone.utc)

# Example user steps: accept orders from a producer that sends `customerId`; flag them as recovered.
RECOVERING_STEPS = UserSteps(
    fields={"stand_in": "customerId"},
    sql=[
        (
            "mapped",
            """SELECT topic, partition_id, msg_offset, msg_ts,
                coalesce(customer_id, stand_in) AS customerId, order_id AS orderId,
                created_at AS createdAt, client, customer_id IS NULL AS recovered
            FROM fields""",
        ),
        (
            "complete",
            "SELECT * FROM mapped WHERE customerId IS NOT NULL AND orderId IS NOT NULL",
        ),
    ],
    code=type_orders,
    schema=f"{POSITION_SCHEMA}, msg_ts timestamp, {CONTENT_SCHEMA}, recovered boolean",
)


def _open_archive(data_dir: str, topics: str | None = None) -> Archive:
    return Archive(MESSAGES.path_in(data_dir), topics)


def _run_ingest(
    spark: SparkSession,
    archive: Archive,
    name: str,
    key: str = "customerId",
    precedence: Precedence = "position",
) -> DataFrame:
    work_dir = new_temp_path(spark, name)
    table = open_order_table(spark, f"{work_dir}/orders", key, precedence)
    ingest.start_ingest(
        archive,
        table,
        f"{work_dir}/checkpoint",
        on_bad_id="drop",
        name=name,
        trigger=DRAIN,
    ).awaitTermination()
    return table.read()


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order topics into a keyed table and return each customer's last valid order."""
    orders_df = _run_ingest(
        spark, _open_archive(data_dir, ORDER_TOPICS), "ingest_orders"
    )
    return orders_df.select(*RECORD_COLUMNS)


# Excludes the processing time, which depends on the wall clock.
INGEST_ORDERS_SQL = f"""
WITH {FEED_VIEWS}
SELECT customer_id AS customerId, {CONTENT_SQL}
FROM valid WHERE regexp_full_match(topic, '{ORDER_TOPICS}')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {POSITION_DESC_SQL}) = 1
"""


def upsert_by_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table keyed by order ID, keeping the latest version of each order."""
    orders_df = _run_ingest(
        spark, _open_archive(data_dir), "upsert_by_order_id", key="orderId"
    )
    return orders_df.select(
        "orderId", "customerId", "createdAt", "client", *POSITION_COLUMNS
    )


UPSERT_BY_ORDER_ID_SQL = f"""
WITH {FEED_VIEWS}
SELECT order_id AS orderId, customer_id AS customerId, created_at AS createdAt, client,
    topic, partition_id, msg_offset
FROM valid QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {POSITION_DESC_SQL}) = 1
"""


def stream_upsert_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of each customer's latest order by message timestamp."""
    orders_df = _run_ingest(
        spark, _open_archive(data_dir), "upsert_by_time", precedence="time"
    )
    return orders_df.select(*RECORD_FIELD_NAMES.values(), "msg_ts")


STREAM_UPSERT_BY_TIME_SQL = f"""
WITH {FEED_VIEWS}
SELECT customer_id AS customerId, {CONTENT_SQL}, msg_ts FROM valid
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY msg_ts DESC, {POSITION_DESC_SQL}) = 1
"""


def _failed_on_bad_id(query: StreamingQuery) -> bool:
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if NOT_AN_INTEGER not in str(error):
            raise
        return True
    return False


def ingest_orders_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict ingest job per subscription and report which fail on an invalid customer ID."""
    jobs = {}
    for i, pattern in enumerate(STRICT_PATTERNS):
        work_dir = new_temp_path(spark, "strict_ingest")
        table = open_order_table(spark, f"{work_dir}/orders")
        source = _open_archive(data_dir, pattern)
        name = f"strict_ingest_{i}"
        query = ingest.start_ingest(
            source, table, f"{work_dir}/checkpoint", name=name, trigger=DRAIN
        )
        jobs[pattern] = (query, table)
    outcomes = []
    for pattern, (query, table) in jobs.items():
        failed = _failed_on_bad_id(query)
        outcomes.append((pattern, failed, None if failed else table.read().count()))
    fatal_counts = fatal_message_counts(MESSAGES.load(spark, data_dir), STRICT_PATTERNS)
    return (
        spark.createDataFrame(
            outcomes, "topic_pattern string, failed boolean, documents bigint"
        )
        .join(fatal_counts, "topic_pattern", "left")
        .fillna({"fatal_messages": 0})
        .select("topic_pattern", "failed", "fatal_messages", "documents")
    )


INGEST_ORDERS_STRICT_SQL = f"""
WITH {FEED_VIEWS},
counts AS (
    SELECT topic_pattern, count(DISTINCT customer) AS customers,
        count(customer_id || order_id) - count(customer) AS fatal_messages
    FROM (SELECT unnest({STRICT_PATTERNS}) AS topic_pattern)
    LEFT JOIN messages ON regexp_full_match(topic, topic_pattern)
    GROUP BY topic_pattern
)
SELECT topic_pattern, fatal_messages > 0 AS failed, fatal_messages,
    CASE WHEN fatal_messages = 0 THEN customers END AS documents
FROM counts
"""


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the quarantined messages with their rejection reasons."""
    work_dir = new_temp_path(spark, "ingest_with_quarantine")
    table = open_order_table(spark, f"{work_dir}/orders")
    quarantine = quarantine_table(spark, f"{work_dir}/quarantine")
    ingest.start_ingest_with_quarantine(
        _open_archive(data_dir),
        table,
        quarantine,
        f"{work_dir}/checkpoint",
        trigger=DRAIN,
    ).awaitTermination()
    payload_bytes = length("msg_value").cast("long").alias("payload_bytes")
    return quarantine.read().select(
        *POSITION_COLUMNS, "reason", "customer_text", payload_bytes
    )


INGEST_WITH_QUARANTINE_SQL = f"""
WITH {FEED_VIEWS}
SELECT topic, partition_id, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'null_payload'
         WHEN payload IS NULL THEN 'malformed'
         WHEN customer_id IS NULL THEN 'missing_customer_id'
         WHEN order_id IS NULL THEN 'missing_order_id'
         ELSE 'bad_customer_id' END AS reason,
    customer_id AS customer_text, octet_length(msg_value) AS payload_bytes
FROM messages WHERE customer IS NULL
"""


def upsert_into_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a copy of the index export and return each document's upsert outcome."""
    work_dir = new_temp_path(spark, "upsert_into_index")
    export = INDEX_DOCUMENTS.load(spark, data_dir)
    table = open_document_table(spark, f"{work_dir}/documents")
    load_documents(export, table)
    ingest.start_document_upserts(
        _open_archive(data_dir),
        table,
        f"{work_dir}/checkpoint",
        on_bad_id="drop",
        trigger=DRAIN,
    ).awaitTermination()
    outcome = (
        when(col("msg_offset").isNull(), "kept")
        .when(col("existed"), "replaced")
        .otherwise("created")
    )
    return (
        extract_document_fields(table.read(), ["doc_id", "routing", "msg_offset"])
        .join(export.select("doc_id", lit(True).alias("existed")), "doc_id", "left")
        .select("doc_id", outcome.alias("outcome"), "routing", *DOCUMENT_CONTENT_FIELDS)
    )


UPSERT_INTO_INDEX_SQL = f"""
WITH {FEED_VIEWS}
SELECT customer_id::VARCHAR AS doc_id,
    CASE WHEN customer_id::VARCHAR IN (SELECT doc_id FROM index_documents)
        THEN 'replaced' ELSE 'created' END AS outcome,
    customer_id::VARCHAR AS routing, {CONTENT_SQL}
FROM held
UNION ALL
SELECT doc_id, 'kept', routing, body ->> 'orderId', body ->> 'createdAt', body ->> 'client'
FROM (SELECT *, {json_object_sql("doc_body")} AS body FROM index_documents)
WHERE doc_id NOT IN (SELECT customer_id::VARCHAR FROM held)
"""


def _run_backfill(spark: SparkSession, data_dir: str) -> KeyedTable:
    table = open_order_table(spark, new_temp_path(spark, "backfill"))
    backfill(_open_archive(data_dir), table, clock=FIXED_CLOCK, on_bad_id="drop")
    return table


def backfill_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the keyed table from the full archive in one batch run and return it."""
    return (
        _run_backfill(spark, data_dir).read().select(*RECORD_COLUMNS, *POSITION_COLUMNS)
    )


BACKFILL_ORDERS_SQL = f"""
WITH {FEED_VIEWS}
SELECT customer_id AS customerId, {CONTENT_SQL}, '{FIXED_CLOCK_TEXT}' AS packetProcessingTime,
    topic, partition_id, msg_offset
FROM held
"""


def reingest_renamed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, then merge in orders whose payload uses `customerId` instead of `customer_id`."""
    mapping = {"customer_id": ["customer_id", "customerId"]}
    table = reingest(
        MESSAGES.load(spark, data_dir), _run_backfill(spark, data_dir), mapping
    )
    return (
        table.read()
        .select(*RECORD_FIELD_NAMES.values(), "recovered")
        .fillna({"recovered": False})
    )


REINGEST_RENAMED_FIELDS_SQL = f"""
WITH {FEED_VIEWS}
SELECT {strict_int_sql("coalesce(customer_id, payload ->> 'customerId')")} AS customerId,
    {CONTENT_SQL}, customer_id IS NULL AS recovered
FROM messages WHERE order_id IS NOT NULL AND customerId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerId ORDER BY {POSITION_DESC_SQL}) = 1
"""


def expire_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the outlet archive retaining the last 30 days and all current orders."""
    source = Archive(OUTLET_MESSAGES.path_in(data_dir))
    target = new_temp_path(spark, "expired")
    return expire_messages(spark, source, target, RETENTION, EXPIRY_CLOCK).read(spark)


EXPIRE_ARCHIVE_SQL = f"""
WITH {FEED_VIEWS.replace(MESSAGES.name, OUTLET_MESSAGES.name)}
SELECT msg_key, msg_value, topic, partition_id, msg_offset, msg_ts, ts_type FROM messages
WHERE msg_ts >= TIMESTAMP '{(EXPIRY_CLOCK - RETENTION).date()}'
    OR (topic, partition_id, msg_offset) IN (SELECT (topic, partition_id, msg_offset) FROM held)
"""


def read_recorded_orders(
    spark: SparkSession, sender: RecordingSender, *added: str
) -> DataFrame:
    """Read the order documents recorded by an indexing dry run and parse them into columns."""
    base_schema = "customerId bigint, orderId string, createdAt string, client string"
    schema = ", ".join([base_schema, *added])
    documents = sender.documents(spark).withColumn("fields", from_json("body", schema))
    return documents.select("doc_id", "routing", "fields.*")


def bulk_index_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to a dry-run bulk sink and return the indexed documents."""
    work_dir = new_temp_path(spark, "bulk_index_orders")
    sink = create_dry_run_sink(work_dir)
    checkpoint = f"{work_dir}/checkpoint"
    start_indexing(
        spark,
        _open_archive(data_dir),
        sink,
        INDEX_NAME,
        checkpoint,
        on_bad_id="drop",
        trigger=DRAIN,
    ).awaitTermination()
    return read_recorded_orders(spark, sink.sender)


BULK_INDEX_ORDERS_SQL = f"""
WITH {FEED_VIEWS}
SELECT customer_id::VARCHAR AS doc_id, customer_id::VARCHAR AS routing,
    customer_id::BIGINT AS customerId, {CONTENT_SQL}
FROM held
"""


def ingest_with_user_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through user steps into a keyed table and an index; return the index."""
    work_dir = new_temp_path(spark, "ingest_with_user_stages")
    sink = create_dry_run_sink(work_dir)
    start_indexing(
        spark,
        _open_archive(data_dir),
        sink,
        INDEX_NAME,
        f"{work_dir}/checkpoint",
        steps=RECOVERING_STEPS,
        table=open_order_table(spark, f"{work_dir}/orders"),
        name="user_stages",
        trigger=DRAIN,
    ).awaitTermination()
    return read_recorded_orders(spark, sink.sender, "recovered boolean").drop("routing")


INGEST_WITH_USER_STAGES_SQL = f"""
SELECT customerId::VARCHAR AS doc_id, * REPLACE (customerId::BIGINT AS customerId)
FROM ({REINGEST_RENAMED_FIELDS_SQL})
"""


def live_broker_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production indexing job offline and return the indexed documents.

    Runs the same job as `python -m orderweir index --brokers ...`, on its two-second trigger,
    with the archive replacing the broker and a dry-run sink replacing the search cluster. The
    query runs indefinitely, so it is stopped once all available messages are processed.
    """
    work_dir = new_temp_path(spark, "live_indexing")
    sink = create_dry_run_sink(work_dir)
    query = start_indexing(
        spark,
        _open_archive(data_dir),
        sink,
        INDEX_NAME,
        f"{work_dir}/checkpoint",
        precedence="arrival",
        on_bad_id="drop",
        name="live_indexing",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_recorded_orders(spark, sink.sender)


def row_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every order record to a JSON Lines row writer and return the written rows."""
    work_dir = new_temp_path(spark, "row_sink")
    writer = JsonLinesWriter(f"{work_dir}/rows")
    checkpoint = f"{work_dir}/checkpoint"
    records = build_order_records(
        _open_archive(data_dir).stream(spark, checkpoint), on_bad_id="drop"
    )
    output_df = records.select(*POSITION_COLUMNS, *RECORD_FIELD_NAMES.values())
    start_stream(
        output_df, writer, checkpoint, name="row_sink", trigger=DRAIN
    ).awaitTermination()
    return writer.read(spark, output_df.schema)


# Excludes the micro-batch and task IDs, which depend on batching and partitioning.
ROW_SINK_SQL = f"""
WITH {FEED_VIEWS}
SELECT topic, partition_id, msg_offset, customer AS customerId, {CONTENT_SQL}
FROM stored WHERE customer IS NOT NULL
"""


def console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each micro-batch of order records and return all records with their `batch_id`."""
    work_dir = new_temp_path(spark, "console_sink")
    checkpoint = f"{work_dir}/checkpoint"
    records = build_order_records(
        _open_archive(data_dir).stream(spark, checkpoint), on_bad_id="drop"
    )
    output_df = records.select(*RECORD_COLUMNS)
    table = BatchTable(
        spark, f"{work_dir}/records", f"{output_df.schema.toDDL()}, batch_id bigint"
    )
    write_batch = table.batch_writer()
    print_batch = ConsoleSink()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        written_df = write_batch(
            batch_df.withColumn("batch_id", lit(batch_id)), batch_id
        )
        print_batch(written_df.select(*RECORD_COLUMNS), batch_id)

    start_stream(
        output_df, process_batch, checkpoint, name="console_sink", trigger=DRAIN
    ).awaitTermination()
    return table.read()
