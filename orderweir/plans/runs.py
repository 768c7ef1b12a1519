"""Reports on past streaming job runs, and recovery of skipped orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderweir.analysis import coverage, models, runs
from orderweir.jobs import repair
from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.operators.reports import offset_ranges
from orderweir.plans.settings import INDEX_NAME
from orderweir.plans.sql_views import (
    BULK_VIEWS,
    COVERS_SQL,
    FEED_VIEWS,
    PROGRESS_VIEWS,
    json_integer_sql,
    millis_sql,
    nearest_rank_sql,
)
from orderweir.sources.catalog import BULK_RESPONSES, MESSAGES, PROGRESS_REPORTS
from orderweir.storage import new_temp_path


def _load_messages_and_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return MESSAGES.load(spark, data_dir), PROGRESS_REPORTS.load(spark, data_dir)


def progress_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the progress reports into one typed row per micro-batch."""
    return runs.progress_table(PROGRESS_REPORTS.load(spark, data_dir))


PROGRESS_TABLE_SQL = f"""
WITH {PROGRESS_VIEWS}
SELECT * EXCLUDE (figures),
    CASE WHEN json_type(figures, '$.sources') = 'ARRAY'
        THEN json_array_length(figures, '$.sources')::INT END AS source_count
FROM batches
"""


def progress_phase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each consumer's batch duration by execution phase."""
    return runs.phase_times(PROGRESS_REPORTS.load(spark, data_dir))


PROGRESS_PHASE_TIMES_SQL = f"""
WITH {PROGRESS_VIEWS},
phases AS (
    SELECT query_name, entry.key AS phase, {json_integer_sql("entry.value")} AS ms
    FROM batches, json_each(figures, '$.durationMs') AS entry
    WHERE json_type(figures, '$.durationMs') = 'OBJECT'
)
SELECT query_name, phase, count(*) AS batches, sum(ms)::BIGINT AS total_ms, avg(ms) AS mean_ms,
    max(ms) AS max_ms,
    sum(ms) / nullif(sum(sum(ms) FILTER (phase = 'triggerExecution'))
        OVER (PARTITION BY query_name), 0) AS time_share
FROM phases WHERE ms IS NOT NULL GROUP BY query_name, phase
"""


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range that each micro-batch read from each partition."""
    return offset_ranges(PROGRESS_REPORTS.load(spark, data_dir))


BATCH_OFFSET_RANGES_SQL = (
    f"WITH {PROGRESS_VIEWS} SELECT * EXCLUDE (finish_ts) FROM ranges"
)


def last_read_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets a new job would resume from, per consumer and partition."""
    return runs.last_read_offsets(PROGRESS_REPORTS.load(spark, data_dir))


LAST_READ_OFFSETS_SQL = f"""
WITH {PROGRESS_VIEWS}
SELECT query_name, topic, partition_id, end_offset AS start_offset, trigger_ts AS saved_ts
FROM ranges JOIN batches USING (run_id, batch_id) WHERE end_offset IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY query_name, topic, partition_id ORDER BY trigger_ts DESC, end_offset DESC) = 1
"""


def slow_batch_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive batches that exceeded the two-second trigger interval."""
    return runs.slow_batch_streaks(PROGRESS_REPORTS.load(spark, data_dir))


SLOW_BATCH_STREAKS_SQL = f"""
WITH {PROGRESS_VIEWS},
slow AS (
    SELECT *, batch_id - row_number() OVER (PARTITION BY run_id ORDER BY batch_id) AS streak
    FROM batches WHERE trigger_ms > {runs.TRIGGER_MS}
)
SELECT run_id, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
    arg_min(trigger_ts, batch_id) AS started_ts, coalesce(sum(input_rows), 0)::BIGINT AS input_rows,
    sum(trigger_ms - {runs.TRIGGER_MS})::BIGINT AS overrun_ms, max(trigger_ms) AS max_ms
FROM slow GROUP BY run_id, streak
"""


def run_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with the downtime since its consumer's previous run."""
    return runs.run_downtime(PROGRESS_REPORTS.load(spark, data_dir))


RUN_DOWNTIME_SQL = f"""
WITH {PROGRESS_VIEWS},
runs AS (
    SELECT run_id, first(query_name ORDER BY batch_id) AS query_name, min(trigger_ts) AS first_ts,
        max(trigger_ts) AS last_ts, count(*) AS batches,
        coalesce(sum(input_rows), 0)::BIGINT AS input_rows
    FROM batches GROUP BY run_id
)
SELECT *, lag(run_id) OVER restarts AS previous_run_id,
    {millis_sql("lag(last_ts) OVER restarts", "first_ts")} AS downtime_ms
FROM runs
WINDOW restarts AS (
    PARTITION BY query_name, CASE WHEN query_name IS NULL THEN run_id END ORDER BY first_ts, run_id)
"""


def replayed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges in each partition that were read more than once."""
    return runs.replayed_offsets(PROGRESS_REPORTS.load(spark, data_dir))


REPLAYED_OFFSETS_SQL = f"""
WITH {PROGRESS_VIEWS},
replayed AS (
    SELECT topic, partition_id, place, count(*) AS reads,
        place - row_number() OVER (PARTITION BY topic, partition_id ORDER BY place) AS stretch
    FROM (SELECT topic, partition_id, unnest(range(start_offset, end_offset)) AS place FROM ranges)
    GROUP BY topic, partition_id, place HAVING count(*) > 1
)
SELECT topic, partition_id, min(place) AS from_offset, max(place) + 1 AS until_offset,
    max(reads) AS max_reads
FROM replayed GROUP BY topic, partition_id, stretch
"""


def batch_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each consumer's batch overhead, per-row cost and row capacity per trigger."""
    return models.batch_duration_model(PROGRESS_REPORTS.load(spark, data_dir))


BATCH_DURATION_MODEL_SQL = f"""
WITH {PROGRESS_VIEWS},
fitted AS (
    SELECT *, count(DISTINCT input_rows) OVER consumer >= 3 AS has_line,
        CASE WHEN has_line THEN regr_intercept(trigger_ms, input_rows) OVER consumer END AS base,
        CASE WHEN has_line THEN regr_slope(trigger_ms, input_rows) OVER consumer END AS slope
    FROM batches WHERE input_rows > 0 AND trigger_ms IS NOT NULL
    WINDOW consumer AS (PARTITION BY query_name)
)
SELECT query_name, count(*) AS batches, min(base) AS overhead_ms, min(slope) AS ms_per_row,
    sqrt(avg(pow(trigger_ms - base - slope * input_rows, 2))) AS rmse_ms,
    min(({runs.TRIGGER_MS} - base) / CASE WHEN slope > 0 THEN slope END) AS rows_per_trigger
FROM fitted GROUP BY query_name
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer lag, in offsets, at the end of each micro-batch."""
    return coverage.consumer_lag(*_load_messages_and_reports(spark, data_dir))


CONSUMER_LAG_SQL = f"""
WITH {PROGRESS_VIEWS},
heads AS (
    SELECT topic, partition_id, timezone('UTC', msg_ts) AS arrival_ts,
        min(min(msg_offset)) OVER (PARTITION BY topic, partition_id ORDER BY msg_ts DESC) AS head
    FROM order_messages GROUP BY topic, partition_id, msg_ts
),
ends AS (
    SELECT topic, partition_id, max(msg_offset) + 1 AS log_end FROM order_messages GROUP BY ALL
),
lags AS (
    SELECT run_id, batch_id, finish_ts, greatest(0, coalesce(head, log_end) - end_offset) AS behind
    FROM ranges JOIN ends USING (topic, partition_id)
    ASOF LEFT JOIN heads ON heads.topic = ranges.topic AND heads.partition_id = ranges.partition_id
        AND finish_ts < arrival_ts
    WHERE end_offset IS NOT NULL AND finish_ts IS NOT NULL
)
SELECT run_id, batch_id, finish_ts, count(*) AS ranges, sum(behind)::BIGINT AS total_lag,
    max(behind) AS max_lag
FROM lags GROUP BY ALL
"""


def order_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order latency from message timestamp to batch completion, by topic and day."""
    return coverage.order_latency(*_load_messages_and_reports(spark, data_dir))


ORDER_LATENCY_SQL = f"""
WITH {FEED_VIEWS}, {PROGRESS_VIEWS},
latencies AS (
    SELECT valid.topic, msg_ts::DATE AS msg_day, {millis_sql("msg_ts", "min(finish_ts)")} AS ms
    FROM valid LEFT JOIN ranges ON {COVERS_SQL}
    GROUP BY valid.topic, valid.partition_id, msg_offset, msg_ts
)
SELECT topic, msg_day, count(*) AS order_count, count(ms) AS processed,
    {nearest_rank_sql("ms", 50)} AS p50_ms, {nearest_rank_sql("ms", 99)} AS p99_ms,
    max(ms) AS max_ms
FROM latencies GROUP BY topic, msg_day
"""


def recover_skipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that no micro-batch read and write bulk actions for those still current."""
    actions_path = new_temp_path(spark, "recovery_actions")
    skipped_df = repair.recover_skipped_orders(
        *_load_messages_and_reports(spark, data_dir), INDEX_NAME, actions_path
    )
    return skipped_df.select(*POSITION_COLUMNS, "customer_id", "order_id", "is_current")


RECOVER_SKIPPED_ORDERS_SQL = f"""
WITH {FEED_VIEWS}, {PROGRESS_VIEWS}
SELECT topic, partition_id, msg_offset, valid.customer_id, valid.order_id,
    held.customer_id IS NOT NULL AS is_current
FROM valid LEFT JOIN held USING (topic, partition_id, msg_offset)
WHERE EXISTS (
        FROM ranges WHERE ranges.topic = valid.topic AND ranges.partition_id = valid.partition_id)
    AND NOT EXISTS (FROM ranges WHERE {COVERS_SQL})
"""


def reconcile_batch_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the orders each past micro-batch read against its accepted writes."""
    responses = BULK_RESPONSES.load(spark, data_dir)
    return coverage.reconcile_batch_writes(
        *_load_messages_and_reports(spark, data_dir), responses
    )


RECONCILE_BATCH_WRITES_SQL = f"""
WITH {FEED_VIEWS}, {PROGRESS_VIEWS}, {BULK_VIEWS},
covered AS (
    SELECT DISTINCT run_id, batch_id, valid.topic, valid.partition_id, msg_offset,
        customer_id::VARCHAR AS doc_id
    FROM ranges LEFT JOIN valid ON {COVERS_SQL}
    WHERE start_offset IS NOT NULL AND end_offset IS NOT NULL
),
written AS (
    SELECT DISTINCT run_id, batch_id, doc_id, true AS is_written FROM items WHERE NOT failed
),
attempts AS (SELECT run_id, batch_id, max(attempt) AS attempt FROM bulks GROUP BY ALL),
accepted AS (
    SELECT run_id, batch_id, attempt, count(*) AS number FROM items WHERE NOT failed GROUP BY ALL
)
SELECT run_id, batch_id, count(msg_offset) AS orders_read, attempt AS last_attempt,
    coalesce(number, 0) AS items_accepted,
    count(DISTINCT doc_id) FILTER (is_written IS NULL) AS customers_unwritten
FROM covered
LEFT JOIN written USING (run_id, batch_id, doc_id)
LEFT JOIN attempts USING (run_id, batch_id)
LEFT JOIN accepted USING (run_id, batch_id, attempt)
GROUP BY ALL
"""
