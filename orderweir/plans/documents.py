"""Convert typed rows and order records to documents, index actions and bulk requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from orderweir.functions.text import named
from orderweir.functions.times import iso_gmt, iso_gmt_of_millis, iso_gmt_of_wall_time
from orderweir.jobs import indexing
from orderweir.operators import documents
from orderweir.operators.orders import build_order_records
from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.plans import records
from orderweir.plans.settings import DOC_TYPE, FIXED_CLOCK, FIXED_CLOCK_TEXT, INDEX_NAME
from orderweir.plans.sql_views import FEED_VIEWS, json_object_sql, strict_int_sql
from orderweir.sinks.bulk import create_dry_run_sink
from orderweir.sources.catalog import INDEX_DOCUMENTS, MESSAGES, table_path
from orderweir.storage import new_temp_path


def _read_typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "typed_orders"))


def _iso_gmt_sql(timestamp_sql: str) -> str:
    formatted_sql = f"strftime({timestamp_sql}, '%Y-%m-%dT%H:%M:%S.%g')"
    return f"rtrim(rtrim({formatted_sql}, '0'), '.') || 'Z[GMT]'"


_PLACED_SQL = _iso_gmt_sql("timezone('UTC', placed_ts)")


def iso_gmt_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each typed order's timestamp, local timestamp, date and epoch millis as ISO text."""
    return _read_typed_orders(spark, data_dir).select(
        "row_id",
        iso_gmt(col("placed_ts")).alias("placed_text"),
        iso_gmt_of_wall_time(col("till_ts")).alias("till_text"),
        iso_gmt_of_wall_time(col("due_date")).alias("due_text"),
        iso_gmt_of_millis(col("paid_epoch_ms")).alias("paid_text"),
    )


ISO_GMT_TEXT_SQL = f"""
SELECT row_id, {_PLACED_SQL} AS placed_text, {_iso_gmt_sql("till_ts")} AS till_text,
    {_iso_gmt_sql("due_date::TIMESTAMP")} AS due_text,
    {_iso_gmt_sql("epoch_ms(paid_epoch_ms)")} AS paid_text
FROM typed_orders
"""


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each column of the typed orders to the data type used in documents."""
    return documents.normalize_types(_read_typed_orders(spark, data_dir))


NORMALIZE_TYPES_SQL = f"""
SELECT * REPLACE (
    item_count::BIGINT AS item_count, weight_kg::DOUBLE AS weight_kg, {_PLACED_SQL} AS placed_ts,
    {_iso_gmt_sql("till_ts")} AS till_ts, {_iso_gmt_sql("due_date::TIMESTAMP")} AS due_date)
FROM typed_orders
"""


def json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each typed order as a JSON document and count its null fields."""
    orders = _read_typed_orders(spark, data_dir)
    null_count = sum(named(name).isNull().cast("int") for name in orders.columns)
    return orders.select(
        "row_id",
        documents.row_to_document(orders).alias("document"),
        null_count.alias("null_fields"),
    )


def index_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index action with a document id and routing key for each valid order."""
    orders = records.order_records(spark, data_dir)
    return documents.build_order_actions(
        orders, INDEX_NAME, DOC_TYPE, keep=POSITION_COLUMNS
    )


INDEX_ACTIONS_SQL = f"""
WITH {FEED_VIEWS}
SELECT topic, partition_id, msg_offset, '{INDEX_NAME}' AS index_name, '{DOC_TYPE}' AS doc_type,
    customer_id::VARCHAR AS doc_id, customer_id::VARCHAR AS routing,
    json_object('customerId', customer_id, 'orderId', order_id, 'createdAt', created_at,
                'client', client, 'packetProcessingTime', '{FIXED_CLOCK_TEXT}')::VARCHAR AS body
FROM valid
"""


def bulk_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each partition's orders as bulk request files and return one row per request."""
    orders = build_order_records(
        MESSAGES.load(spark, data_dir), on_bad_id="drop", clock=FIXED_CLOCK
    )
    return indexing.export_bulk_requests(
        orders, INDEX_NAME, new_temp_path(spark, "bulk_requests")
    )


BULK_BATCHES_SQL = f"""
WITH actions AS (
    SELECT *,
        (row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) - 1)
            // {documents.BULK_SIZE} AS bulk_no,
        json_object('index', json_object('_index', index_name, '_id', doc_id, 'routing', routing))
            AS header
    FROM ({INDEX_ACTIONS_SQL})
)
SELECT topic, partition_id, bulk_no, count(*)::INT AS actions, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, list(doc_id ORDER BY msg_offset) AS doc_ids,
    string_agg(concat(header, chr(10), body, chr(10)), '' ORDER BY msg_offset) AS request
FROM actions GROUP BY ALL
"""


def index_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed orders to a dry-run bulk sink and return the resulting index documents."""
    work_dir = new_temp_path(spark, "index_typed_table")
    sink = create_dry_run_sink(work_dir)
    indexing.index_table(
        _read_typed_orders(spark, data_dir),
        sink,
        INDEX_NAME,
        key="customer_id",
        order_by=["row_id"],
        unkeyed_path=f"{work_dir}/unkeyed",
    )
    fields_schema = "row_id bigint, order_id string, weight_kg double, placed_ts string"
    indexed_docs = sink.sender.documents(spark).withColumn(
        "fields", from_json("body", fields_schema)
    )
    return indexed_docs.select("doc_id", "routing", "fields.*", "body")


# Omits the body, because JSON numbers and escapes can be serialized in more than one way.
INDEX_TYPED_TABLE_SQL = f"""
SELECT customer_id::VARCHAR AS doc_id, customer_id::VARCHAR AS routing, row_id, order_id,
    weight_kg, placed_ts
FROM ({NORMALIZE_TYPES_SQL}) WHERE customer_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id)
"""


def reindex_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the index export for reindexing by customer id and return each document's outcome."""
    work_dir = new_temp_path(spark, "reindex")
    exported_docs = INDEX_DOCUMENTS.load(spark, data_dir)
    outcomes = indexing.reindex(
        exported_docs, INDEX_NAME, f"{work_dir}/actions", f"{work_dir}/set_aside"
    )
    return outcomes.select("doc_id", "new_doc_id", "outcome")


REINDEX_DOCUMENTS_SQL = f"""
WITH keyed AS (
    SELECT *, {json_object_sql("doc_body")} AS body,
        CASE WHEN (body ->> 'orderId') IS NOT NULL
            THEN {strict_int_sql("(body ->> 'customerId')")} END::VARCHAR AS new_doc_id
    FROM index_documents
)
SELECT doc_id, new_doc_id,
    CASE WHEN new_doc_id IS NULL THEN 'invalid'
         WHEN row_number() OVER (PARTITION BY new_doc_id
             ORDER BY doc_id = new_doc_id DESC, doc_version DESC, doc_id) > 1 THEN 'superseded'
         WHEN doc_id = new_doc_id THEN 'kept' ELSE 'moved' END AS outcome
FROM keyed
"""
