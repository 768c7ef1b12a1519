"""Reports on the search index built from the order feed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from orderweir.analysis import index
from orderweir.plans.sql_views import (
    FEED_VIEWS,
    POSITION_DESC_SQL,
    json_object_sql,
    millis_sql,
    strict_int_sql,
)
from orderweir.sinks.files import write_table
from orderweir.sources.catalog import INDEX_DOCUMENTS, MESSAGES
from orderweir.storage import new_temp_path

RESTORE_POINTS = [datetime(2024, 3, day, tzinfo=timezone.utc) for day in (8, 12, 16)]


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each customer's document."""
    history = index.document_history(MESSAGES.load(spark, data_dir))
    return write_table(history, new_temp_path(spark, "document_history"))


DOCUMENT_HISTORY_SQL = f"""
WITH {FEED_VIEWS}
SELECT customer_id, row_number() OVER versions AS version_no, topic, partition_id, msg_offset,
    order_id, client, msg_ts AS written_ts, lead(msg_ts) OVER versions AS replaced_ts,
    lead(msg_ts) OVER versions IS NULL AS is_current,
    lag([order_id, created_at, client]) OVER versions
        IS DISTINCT FROM [order_id, created_at, client] AS changed
FROM valid
WINDOW versions AS (PARTITION BY customer_id ORDER BY topic, partition_id, msg_offset)
"""


def index_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the index for each restore point."""
    return index.index_as_of(MESSAGES.load(spark, data_dir), RESTORE_POINTS)


INDEX_AS_OF_SQL = f"""
WITH {FEED_VIEWS}
SELECT as_of, customer_id, order_id, created_at, client, msg_ts,
    count(*) OVER (PARTITION BY as_of, customer_id) AS writes
FROM (
    SELECT *, unnest({[str(moment.date()) for moment in RESTORE_POINTS]})::TIMESTAMP AS as_of
    FROM valid
)
WHERE msg_ts < as_of
QUALIFY row_number() OVER (PARTITION BY as_of, customer_id ORDER BY {POSITION_DESC_SQL}) = 1
"""


def index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return differences between the index export and the state expected from the feed."""
    return index.index_drift(
        MESSAGES.load(spark, data_dir), INDEX_DOCUMENTS.load(spark, data_dir)
    )


INDEX_DRIFT_SQL = f"""
WITH {FEED_VIEWS},
compared AS (
    SELECT *, concat_ws(',',
        CASE WHEN (body ->> 'orderId') IS DISTINCT FROM order_id THEN 'orderId' END,
        CASE WHEN (body ->> 'createdAt') IS DISTINCT FROM created_at THEN 'createdAt' END,
        CASE WHEN (body ->> 'client') IS DISTINCT FROM client THEN 'client' END) AS differing,
        CASE WHEN doc_id IS NULL THEN 'missing' WHEN customer_id IS NULL THEN 'extra'
             WHEN differing <> '' THEN 'different' END AS drift
    FROM held FULL JOIN (SELECT doc_id, {json_object_sql("doc_body")} AS body FROM index_documents)
        ON doc_id = customer_id::VARCHAR
)
SELECT coalesce(doc_id, customer_id::VARCHAR) AS doc_id, drift,
    CASE WHEN drift = 'different' THEN differing END AS changed_fields,
    body ->> 'orderId' AS stored_order_id, order_id AS expected_order_id
FROM compared WHERE drift IS NOT NULL
"""


def stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose latest order was overwritten by a late-arriving message."""
    return index.stale_documents(MESSAGES.load(spark, data_dir))


STALE_DOCUMENTS_SQL = f"""
WITH {FEED_VIEWS}
SELECT customer_id, held_order_id,
    first(order_id ORDER BY msg_ts DESC, {POSITION_DESC_SQL}) AS newest_order_id,
    {millis_sql("held_ts", "max(msg_ts)")} AS behind_ms, count(*) AS newer_orders
FROM valid
JOIN (SELECT customer_id, order_id AS held_order_id, msg_ts AS held_ts FROM held)
    USING (customer_id)
WHERE msg_ts > held_ts
GROUP BY customer_id, held_order_id, held_ts
"""


def tombstoned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that remain indexed despite a later tombstone for their key."""
    return index.tombstoned_documents(MESSAGES.load(spark, data_dir))


TOMBSTONED_DOCUMENTS_SQL = f"""
WITH {FEED_VIEWS}
SELECT held.customer_id, held.order_id, count(*) AS tombstones,
    max(gone.msg_ts) AS last_tombstone_ts
FROM held JOIN messages AS gone
    ON held.customer_id = {strict_int_sql("try(decode(gone.msg_key))")}
WHERE gone.msg_value IS NULL AND (gone.topic, gone.partition_id, gone.msg_offset)
    > (held.topic, held.partition_id, held.msg_offset)
GROUP BY ALL
"""


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose orders span multiple topic partitions."""
    return index.split_customers(MESSAGES.load(spark, data_dir))


SPLIT_CUSTOMERS_SQL = f"""
WITH {FEED_VIEWS},
marked AS (
    SELECT *, msg_offset = max(msg_offset) OVER (PARTITION BY customer_id, topic, partition_id)
        AS is_candidate
    FROM valid
)
SELECT customer_id, count(*) FILTER (is_candidate) AS partition_count,
    count(DISTINCT topic) AS topic_count, count(*) AS order_count,
    count(*) FILTER (msg_key IS DISTINCT FROM encode(customer_id::VARCHAR)) AS miskeyed,
    count(DISTINCT order_id) FILTER (is_candidate) AS candidate_ids,
    first(order_id ORDER BY {POSITION_DESC_SQL}) AS winner_order_id
FROM marked GROUP BY customer_id HAVING partition_count > 1
"""


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components linked by shared order IDs."""
    return index.linked_customers(MESSAGES.load(spark, data_dir))


LINKED_CUSTOMERS_SQL = f"""
WITH RECURSIVE {FEED_VIEWS},
links AS (
    SELECT DISTINCT one.customer_id AS here, other.customer_id AS there
    FROM valid AS one JOIN valid AS other USING (order_id) WHERE order_id <> ''
),
reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM valid
    UNION
    SELECT customer_id, there FROM reached JOIN links ON here = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""
