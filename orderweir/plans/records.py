"""Transformations from broker records to order records, each run separately on the full feed."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from orderweir.analysis import feed
from orderweir.functions.times import GMT_SUFFIX
from orderweir.operators import fields, keyed, orders, user_code
from orderweir.operators.orders import PROCESSING_TIME
from orderweir.operators.positions import POSITION_COLUMNS, deduplicate_messages
from orderweir.plans.settings import FIXED_CLOCK, FIXED_CLOCK_TEXT
from orderweir.plans.sql_views import CONTENT_SQL, FEED_VIEWS, strict_int_sql, utf8_sql
from orderweir.sinks.files import ParquetSink
from orderweir.sinks.order_tables import CONTENT_SCHEMA
from orderweir.sources import Archive, subscription
from orderweir.sources.catalog import MESSAGES, START_OFFSETS, table_path
from orderweir.storage import new_temp_path
from orderweir.streaming.archiving import start_archiving
from orderweir.streaming.runner import DRAIN, start_stream

TOPIC_PATTERNS = ["orders", "orders.*", ".*-orders", "orders|orders-eu"]


def archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed into an archive partitioned by topic and return the archived rows."""
    work_dir = new_temp_path(spark, "archive_messages")
    source = Archive(MESSAGES.path_in(data_dir))
    archive_dir = f"{work_dir}/archive"
    start_archiving(
        spark, source, archive_dir, f"{work_dir}/checkpoint", trigger=DRAIN
    ).awaitTermination()
    return Archive(archive_dir).read(spark)


ARCHIVE_MESSAGES_SQL = (
    "SELECT * REPLACE (timezone('UTC', msg_ts) AS msg_ts) FROM order_messages"
)


def match_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitions and offset ranges that each subscription pattern would read."""
    return feed.subscription_coverage(MESSAGES.load(spark, data_dir), TOPIC_PATTERNS)


MATCH_TOPICS_SQL = f"""
SELECT topic_pattern, topic, partition_id, count(DISTINCT msg_offset) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (SELECT *, unnest({TOPIC_PATTERNS}) AS topic_pattern FROM order_messages)
WHERE regexp_full_match(topic, topic_pattern)
GROUP BY ALL
"""


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages a job would read from each partition's latest saved start offset."""
    start_offsets = subscription.get_latest_saved_offsets(
        START_OFFSETS.load(spark, data_dir)
    )
    messages = subscription.filter_from_start_offsets(
        MESSAGES.load(spark, data_dir), start_offsets
    )
    id_fields = {name: name for name in orders.REQUIRED_FIELDS}
    return deduplicate_messages(
        orders.extract_payload_fields(
            messages, (*POSITION_COLUMNS, "start_offset"), id_fields
        )
    )


RESUME_FROM_OFFSETS_SQL = f"""
WITH {FEED_VIEWS},
starts AS (
    SELECT * FROM start_offsets
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_id ORDER BY saved_ts DESC, start_offset) = 1
)
SELECT topic, partition_id, msg_offset, start_offset, customer_id, order_id
FROM messages LEFT JOIN starts USING (topic, partition_id)
WHERE CASE coalesce(start_offset, -2) WHEN -2 THEN true WHEN -1 THEN false
    ELSE msg_offset >= start_offset END
"""


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key and payload of every stored row as strings."""
    return fields.decode_envelope(MESSAGES.load(spark, data_dir))


DECODE_ENVELOPE_SQL = f"""
SELECT topic, partition_id, msg_offset,
    {utf8_sql("msg_key")} AS key_text, {utf8_sql("msg_value")} AS value_text
FROM order_messages
"""


def extract_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four order fields as strings from every stored row with a non-null payload."""
    return orders.extract_payload_fields(
        fields.drop_null_payloads(MESSAGES.load(spark, data_dir))
    )


EXTRACT_ORDER_FIELDS_SQL = f"""
WITH {FEED_VIEWS}
SELECT topic, partition_id, msg_offset, customer_id, order_id, created_at, client
FROM stored WHERE msg_value IS NOT NULL
"""


def complete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with both customer and order IDs, using document field names without casting."""
    complete_df = fields.drop_incomplete_rows(
        extract_order_fields(spark, data_dir), orders.REQUIRED_FIELDS
    )
    column_mapping = {new: old for old, new in orders.RECORD_FIELD_NAMES.items()}
    return fields.map_columns(complete_df, column_mapping, keep=POSITION_COLUMNS)


COMPLETE_ORDERS_SQL = f"""
WITH {FEED_VIEWS}
SELECT topic, partition_id, msg_offset, customer_id AS customerId, {CONTENT_SQL}
FROM stored WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
"""

ORDER_STAGES = [
    (
        "decoded_messages",
        """SELECT make_valid_utf8(string(msg_key)) AS key_text,
                  make_valid_utf8(string(msg_value)) AS value_text
           FROM raw_messages""",
    ),
    (
        "extracted_fields",
        """SELECT json_tuple(value_text, 'customer_id', 'order_id', 'created_at', 'client')
                      AS (customer_id, order_id, created_at, client)
           FROM decoded_messages WHERE value_text IS NOT NULL""",
    ),
    (
        "orders_with_both_ids",
        "SELECT * FROM extracted_fields WHERE customer_id IS NOT NULL AND order_id IS NOT NULL",
    ),
]


def sql_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through three named SQL stages and return the final stage's output."""
    work_dir = new_temp_path(spark, "sql_stages")
    checkpoint = f"{work_dir}/checkpoint"
    sink = ParquetSink(f"{work_dir}/rows")
    messages = Archive(MESSAGES.path_in(data_dir)).stream(spark, checkpoint)
    output_df = user_code.run_sql_stages(
        messages, ORDER_STAGES, input_name="raw_messages"
    )
    start_stream(
        output_df, sink, checkpoint, name="sql_stages", trigger=DRAIN
    ).awaitTermination()
    return spark.read.schema(output_df.schema).parquet(sink.path)


SQL_STAGES_SQL = f"""
WITH {FEED_VIEWS}
SELECT customer_id, order_id, created_at, client
FROM stored WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
"""


def strict_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer ID with its parsed integer, showing invalid IDs and collisions."""
    return feed.customer_id_spellings(MESSAGES.load(spark, data_dir))


STRICT_CUSTOMER_IDS_SQL = f"""
WITH {FEED_VIEWS},
texts AS (
    SELECT customer_id AS customer_text, {strict_int_sql("customer_id")} AS number,
        count(*) AS messages
    FROM messages WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_text, number AS customer_id, messages,
    nullif(count(number) OVER (PARTITION BY number), 0) AS spellings
FROM texts
"""


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders as typed records, deduplicated by topic, partition and offset."""
    valid_df = orders.get_valid_orders(MESSAGES.load(spark, data_dir))
    return orders.to_records(deduplicate_messages(valid_df), FIXED_CLOCK)


ORDER_RECORDS_SQL = f"""
WITH {FEED_VIEWS}
SELECT topic, partition_id, msg_offset, customer_id AS customerId, {CONTENT_SQL},
    '{FIXED_CLOCK_TEXT}' AS packetProcessingTime
FROM valid
"""


def type_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep rows whose customer ID parses as a 32-bit integer and add the processing time.

    This is an example of a user-defined partition transform.
    """
    for batch in batches:
        id_parts = pc.extract_regex(
            batch["customerId"], r"\A(?P<sign>[+-]?)0*(?P<digits>\d{1,10})\z"
        )
        magnitude = pc.struct_field(id_parts, "digits").cast(pa.int64())
        customer_id = pc.if_else(
            pc.equal(pc.struct_field(id_parts, "sign"), "-"),
            pc.negate(magnitude),
            magnitude,
        )
        fits_int32 = pc.and_(
            pc.greater_equal(customer_id, -(2**31)), pc.less(customer_id, 2**31)
        )
        now = (
            f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%S.%f}"[:-3]
            .rstrip("0")
            .rstrip(".")
        )
        yield (
            batch.drop_columns("customerId")
            .append_column("customerId", customer_id)
            .append_column(PROCESSING_TIME, pa.repeat(now + GMT_SUFFIX, len(batch)))
            .filter(fits_int32)
        )


def transform_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order records by applying a user-defined partition transform to rows with both IDs."""
    schema = f"{CONTENT_SCHEMA}, {PROCESSING_TIME} string"
    orders_df = complete_orders(spark, data_dir).drop(*POSITION_COLUMNS)
    return user_code.transform_partitions(orders_df, type_orders, schema)


# Excludes the processing time, which the transform reads from the wall clock.
TRANSFORM_PARTITIONS_SQL = f"""
WITH {FEED_VIEWS}
SELECT customer AS customerId, {CONTENT_SQL} FROM stored WHERE customer IS NOT NULL
"""


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event row for each user and event type."""
    keys = ["user_id", "event_type"]
    order_by = ["ts", "event_id", "value", "props"]
    events = spark.read.parquet(table_path(data_dir, "events"))
    latest_df = keyed.latest_per_key(events, keys, order_by)
    return latest_df.select(*keys, "event_id", "ts", "value", "props")


LATEST_PER_KEY_SQL = """
SELECT user_id, event_type, event_id, ts, value, props FROM events
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_type
    ORDER BY ts DESC NULLS LAST, event_id DESC, value DESC NULLS LAST, props DESC NULLS LAST) = 1
"""
