"""Reports on the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderweir.analysis import feed, sketches, traffic
from orderweir.plans.sql_views import FEED_VIEWS, millis_sql
from orderweir.sinks.files import write_table
from orderweir.sources.catalog import MESSAGES, OUTLET_MESSAGES
from orderweir.storage import new_temp_path


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that pass each stage of the ingest job, per topic and day."""
    return feed.stage_funnel(MESSAGES.load(spark, data_dir))


STAGE_FUNNEL_SQL = f"""
WITH {FEED_VIEWS},
counted AS (SELECT *, count(*) AS copies FROM stored GROUP BY ALL)
SELECT topic, counted.msg_ts::DATE AS msg_day, sum(copies)::BIGINT AS stored_rows,
    count(*) AS messages, count(msg_value) AS with_payload,
    count(counted.customer_id || counted.order_id) AS with_both_ids,
    count(customer) AS valid_orders, count(held.customer_id) AS current_documents
FROM counted LEFT JOIN held USING (topic, partition_id, msg_offset)
GROUP BY ALL
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed payload keys and value types, and which of them the job reads."""
    return feed.payload_schema_drift(MESSAGES.load(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {FEED_VIEWS},
members AS (
    SELECT topic, msg_ts, member.key AS field_name,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
             WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(member.type) END AS json_type
    FROM messages, json_each(payload) AS member
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id, msg_offset, member.key
        ORDER BY member.type = 'NULL', member.id DESC) = 1
)
SELECT topic, field_name, json_type, count(*) AS messages, min(msg_ts) AS first_ts,
    max(msg_ts) AS last_ts,
    field_name IN ('customer_id', 'order_id', 'created_at', 'client') AS is_read
FROM members GROUP BY ALL
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from each partition of the archive."""
    return feed.offset_gaps(MESSAGES.load(spark, data_dir))


OFFSET_GAPS_SQL = f"""
WITH {FEED_VIEWS}
SELECT topic, partition_id, msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER log - 1 AS last_missing,
    lead(msg_offset) OVER log - msg_offset - 1 AS missing,
    msg_ts AS before_ts, lead(msg_ts) OVER log AS after_ts
FROM messages WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
"""


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load skew across partitions and each partition's top customer."""
    return feed.partition_skew(MESSAGES.load(spark, data_dir))


PARTITION_SKEW_SQL = f"""
WITH {FEED_VIEWS},
weighed AS (
    SELECT *, count(customer) OVER (PARTITION BY topic, partition_id, customer) AS weight
    FROM messages
)
SELECT topic, partition_id, count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio,
    count(DISTINCT customer) AS customers,
    first(customer ORDER BY weight DESC, customer) AS top_customer_id, max(weight) AS top_orders
FROM weighed GROUP BY topic, partition_id
"""


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of event-time lateness for each topic."""
    return feed.late_messages(MESSAGES.load(spark, data_dir))


LATE_MESSAGES_SQL = f"""
WITH {FEED_VIEWS},
timed AS (
    SELECT topic, {millis_sql("msg_ts", "max(msg_ts) OVER log")} AS late_ms
    FROM messages WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
SELECT topic,
    CASE WHEN late_ms = 0 THEN 'on_time' WHEN late_ms <= 1000 THEN 'second'
         WHEN late_ms <= 60000 THEN 'minute' WHEN late_ms <= 3600000 THEN 'hour'
         WHEN late_ms <= 86400000 THEN 'day' ELSE 'longer' END AS band,
    count(*) AS messages, max(late_ms) AS max_late_ms
FROM timed GROUP BY ALL
"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer sketch per topic and day, then merge them to estimate distinct customers."""
    daily_sketches = sketches.customer_sketches(MESSAGES.load(spark, data_dir))
    return sketches.estimate_distinct_customers(
        write_table(daily_sketches, new_temp_path(spark, "customer_sketches"))
    )


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payload size quantiles per topic, for tuning fetch and bulk sizes."""
    return sketches.payload_size_quantiles(MESSAGES.load(spark, data_dir))


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently updated customers. Each one's writes all go to a single shard."""
    return sketches.hot_customers(MESSAGES.load(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each topic's hourly traffic as normal, quiet or busy against its weekly baseline."""
    return traffic.traffic_anomalies(MESSAGES.load(spark, data_dir))


def outlet_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hourly traffic for the outlet feed, whose history is long enough to show weekly seasonality."""
    return traffic.traffic_anomalies(OUTLET_MESSAGES.load(spark, data_dir))
