"""Queries that report on logged index writes and redrive failed writes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from orderweir.analysis import models, writes
from orderweir.analysis.index import CONTENT_FIELDS
from orderweir.jobs import repair
from orderweir.plans.settings import INDEX_NAME
from orderweir.plans.sql_views import (
    BULK_VIEWS,
    FEED_VIEWS,
    json_integer_sql,
    json_text_sql,
    nearest_rank_sql,
)
from orderweir.sources.catalog import BULK_RESPONSES, MESSAGES
from orderweir.storage import new_temp_path

TRAIN_BEFORE = datetime(2024, 3, 14, tzinfo=timezone.utc)


def bulk_item_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item of each parseable bulk response."""
    return writes.item_results(BULK_RESPONSES.load(spark, data_dir))


BULK_ITEM_RESULTS_SQL = f"""
WITH {BULK_VIEWS}
SELECT bulk_id, item_no, operation,
    {json_text_sql("outcome -> '$._index'")} AS index_name,
    {json_text_sql("outcome -> '$._type'")} AS doc_type, doc_id,
    try_cast({json_integer_sql("outcome -> '$.status'")} AS INT) AS item_status,
    failed, failure_type, {json_text_sql("outcome -> '$.error.reason'")} AS failure_reason, took_ms
FROM items
"""


def audit_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged micro-batch attempt and flag whether all its requests succeeded."""
    return writes.audit_writes(BULK_RESPONSES.load(spark, data_dir))


AUDIT_WRITES_SQL = f"""
WITH {BULK_VIEWS},
requests AS (
    SELECT run_id, batch_id, attempt, count(*) AS bulks, count(*) FILTER (failed) AS failed_bulks,
        sum(action_count)::BIGINT AS actions, sum(took_ms)::BIGINT AS took_ms
    FROM bulks GROUP BY ALL
),
results AS (
    SELECT run_id, batch_id, attempt, count(*) FILTER (NOT failed) AS accepted,
        count(*) FILTER (failed) AS rejected, count(DISTINCT doc_id) FILTER (NOT failed) AS ids
    FROM items GROUP BY ALL
)
SELECT run_id, batch_id, attempt, bulks, failed_bulks, actions,
    coalesce(accepted, 0) AS accepted_items, coalesce(rejected, 0) AS failed_items,
    coalesce(ids, 0) AS documents, took_ms, failed_bulks = 0 AS passed,
    attempt = max(attempt) OVER (PARTITION BY run_id, batch_id) AS is_last
FROM requests LEFT JOIN results USING (run_id, batch_id, attempt)
"""


def write_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed writes by day and cause."""
    return writes.failure_summary(BULK_RESPONSES.load(spark, data_dir))


WRITE_FAILURE_SUMMARY_SQL = f"""
WITH {BULK_VIEWS},
failures AS (
    SELECT sent_ts, 'bulk' AS scope, bulk_cause AS cause, bulk_id, action_count, host
    FROM bulks WHERE bulk_cause IS NOT NULL
    UNION ALL
    SELECT sent_ts, 'item', coalesce(failure_type, 'unknown'), bulk_id, 1, host
    FROM items WHERE bulk_cause IS NULL AND failed
)
SELECT sent_ts::DATE AS sent_day, scope, cause, count(DISTINCT bulk_id) AS bulks,
    sum(action_count)::BIGINT AS actions, count(DISTINCT host) AS hosts
FROM failures GROUP BY ALL
"""


def bulk_latency_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bulk request latency and failure rate for each search host."""
    return writes.latency_by_host(BULK_RESPONSES.load(spark, data_dir))


BULK_LATENCY_BY_HOST_SQL = f"""
WITH {BULK_VIEWS}
SELECT host, sent_ts::DATE AS sent_day, count(*) AS bulks,
    count(*) FILTER (failed) / count(*) AS failure_rate, count(took_ms) AS timed_bulks,
    {nearest_rank_sql("took_ms", 50)} AS p50_ms, {nearest_rank_sql("took_ms", 95)} AS p95_ms,
    {nearest_rank_sql("took_ms", 99)} AS p99_ms, max(took_ms) AS max_ms
FROM bulks GROUP BY host, sent_day
"""


def redrive_failed_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write retry actions for documents whose latest write was rejected; return the documents."""
    documents_df = repair.redrive_failed_writes(
        BULK_RESPONSES.load(spark, data_dir),
        MESSAGES.load(spark, data_dir),
        INDEX_NAME,
        new_temp_path(spark, "redrive_actions"),
    )
    return documents_df.select(
        "doc_id", "failed_ts", "failure_type", "failures", *CONTENT_FIELDS
    )


REDRIVE_FAILED_WRITES_SQL = f"""
WITH {FEED_VIEWS}, {BULK_VIEWS},
unresolved AS (
    SELECT *, row_number() OVER backwards AS age FROM items WHERE doc_id IS NOT NULL
    WINDOW backwards AS (PARTITION BY doc_id ORDER BY sent_ts DESC, bulk_id DESC, item_no DESC)
    QUALIFY bool_and(failed) OVER backwards
)
SELECT doc_id, sent_ts AS failed_ts, failure_type, count(*) OVER (PARTITION BY doc_id) AS failures,
    order_id, created_at, client
FROM unresolved LEFT JOIN held ON doc_id = customer_id::VARCHAR
QUALIFY age = 1
"""


def bulk_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted failure risk and actual outcome for requests after the training period."""
    return models.predict_bulk_failure_risks(
        BULK_RESPONSES.load(spark, data_dir), TRAIN_BEFORE
    )
