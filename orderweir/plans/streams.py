"""Stateful streaming queries, each run until the entire feed has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.plans.sql_views import (
    BULK_VIEWS,
    CONTENT_SQL,
    FEED_VIEWS,
    POSITION_DESC_SQL,
)
from orderweir.sources import Archive
from orderweir.sources.catalog import BULK_RESPONSES, MESSAGES
from orderweir.storage import new_temp_path
from orderweir.streaming import acks, bursts, ingest, metrics
from orderweir.streaming.runner import DRAIN
from orderweir.tables import BatchTable


def _run_stream_to_table(
    spark: SparkSession,
    data_dir: str,
    open_table: Callable[[SparkSession, str], BatchTable],
    start: Callable[..., StreamingQuery],
    **inputs: DataFrame,
) -> DataFrame:
    work_dir = new_temp_path(spark, open_table.__name__)
    archive = Archive(MESSAGES.path_in(data_dir))
    table = open_table(spark, f"{work_dir}/table")
    start(
        archive, table, f"{work_dir}/checkpoint", trigger=DRAIN, **inputs
    ).awaitTermination()
    return table.read()


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders by content, regardless of how often or how late duplicates arrive."""
    return _run_stream_to_table(
        spark, data_dir, ingest.distinct_order_table, ingest.start_order_dedup
    )


STREAM_DEDUP_ORDERS_SQL = f"""
WITH {FEED_VIEWS}
SELECT DISTINCT customer_id AS customerId, {CONTENT_SQL} FROM valid
"""


def stream_orders_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid orders and distinct customers per UTC hour and client."""
    return _run_stream_to_table(
        spark, data_dir, metrics.hourly_table, metrics.start_hourly_counts
    )


STREAM_ORDERS_PER_HOUR_SQL = f"""
WITH {FEED_VIEWS}
SELECT date_trunc('hour', msg_ts) AS hour_start, client, count(*) AS order_count,
    count(DISTINCT customer_id) AS customers
FROM valid GROUP BY ALL
"""


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payload reject rate per topic over 1-hour windows sliding every 15 minutes."""
    return _run_stream_to_table(
        spark, data_dir, metrics.reject_rate_table, metrics.start_reject_rates
    )


STREAM_REJECT_RATE_SQL = f"""
WITH {FEED_VIEWS}
SELECT topic, time_bucket(INTERVAL 15 MINUTE, msg_ts) - to_minutes(back) AS window_start,
    count(*) AS messages, count(*) - count(msg_value) AS tombstones,
    count(msg_value) - count(customer) AS rejected,
    rejected / nullif(count(msg_value), 0) AS reject_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM messages)
GROUP BY topic, window_start
"""


def stream_customer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders into bursts, splitting on gaps longer than one minute."""
    return _run_stream_to_table(
        spark, data_dir, bursts.burst_table, bursts.start_bursts
    ).drop(*POSITION_COLUMNS)


STREAM_CUSTOMER_BURSTS_SQL = f"""
WITH {FEED_VIEWS},
marked AS (
    SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY customer_id ORDER BY msg_ts)
        + INTERVAL 60 SECOND AS begins
    FROM valid
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY customer_id ORDER BY msg_ts) AS burst
    FROM marked
)
SELECT customer_id, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS order_count,
    first(order_id ORDER BY {POSITION_DESC_SQL}) AS order_id
FROM numbered GROUP BY customer_id, burst
"""


def stream_write_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each valid order to the first accepted write of its document within one minute."""
    bulks_df = BULK_RESPONSES.stream(spark, BULK_RESPONSES.path_in(data_dir))
    return _run_stream_to_table(
        spark, data_dir, acks.ack_table, acks.start_write_acks, bulks=bulks_df
    )


STREAM_WRITE_ACKS_SQL = f"""
WITH {FEED_VIEWS}, {BULK_VIEWS}
SELECT topic, partition_id, msg_offset, customer_id, min(sent_ts) AS ack_ts
FROM valid LEFT JOIN (SELECT DISTINCT doc_id, sent_ts FROM items WHERE NOT failed)
    ON doc_id = customer_id::VARCHAR AND sent_ts BETWEEN msg_ts AND msg_ts + INTERVAL 60 SECOND
GROUP BY ALL
"""
