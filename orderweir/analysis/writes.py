"""Analyze index writes from the bulk log. Requests logged more than once are deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from orderweir.functions.numbers import sum_or_zero
from orderweir.functions.times import utc_day
from orderweir.operators.keyed import rows_since_last_reset
from orderweir.operators.quantiles import nearest_rank, build_ranked_histogram
from orderweir.operators.reports import BATCH_KEYS
from orderweir.operators.responses import ITEM_FIELDS, explode_items, with_outcome


def _sent_day() -> Column:
    return utc_day(col("sent_ts")).alias("sent_day")


def distinct_bulks(outcomes: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `bulk_id` and the given columns, and drop duplicate rows.

    Responses are parsed beforehand to avoid shuffling their raw text.
    """
    return outcomes.select("bulk_id", *columns).distinct()


def item_results(log: DataFrame) -> DataFrame:
    """Return one row per bulk item with its destination, outcome and request latency."""
    bulks = distinct_bulks(with_outcome(log, *ITEM_FIELDS), "took_ms", "items")
    return explode_items(bulks, "bulk_id", "took_ms").select(
        "bulk_id", "item_no", "operation", *ITEM_FIELDS, "took_ms"
    )


def audit_writes(log: DataFrame) -> DataFrame:
    """Summarize each micro-batch attempt.

    `passed` is true, and the attempt may commit, if no bulk request failed. If the log has an
    `is_last_try` column, as the `BulkSink` log does, only each request's final try is counted.
    """
    if "is_last_try" in log.columns:
        log = log.filter("is_last_try IS NOT FALSE")
    attempt_keys = [*BATCH_KEYS, "attempt"]
    bulk_columns = [*attempt_keys, "action_count", "took_ms", "bulk_failed"]
    items = distinct_bulks(with_outcome(log, "doc_id"), *bulk_columns, "items").select(
        *bulk_columns, posexplode_outer("items").alias("item_no", "item")
    )
    is_first_in_bulk = coalesce("item_no", lit(0)) == 0
    item_failed = col("item.failed")
    attempts = items.groupBy(*attempt_keys).agg(
        count_if(is_first_in_bulk).alias("bulks"),
        count_if(is_first_in_bulk & col("bulk_failed")).alias("failed_bulks"),
        sum_or_zero(when(is_first_in_bulk, col("action_count"))).alias("actions"),
        count_if(~item_failed).alias("accepted_items"),
        count_if(item_failed).alias("failed_items"),
        count_distinct(when(~item_failed, col("item.doc_id"))).alias("documents"),
        F.sum(when(is_first_in_bulk, col("took_ms"))).alias("took_ms"),
    )
    last_attempt = F.max("attempt").over(Window.partitionBy(*BATCH_KEYS))
    return attempts.withColumns(
        {"passed": col("failed_bulks") == 0, "is_last": col("attempt") == last_attempt}
    )


def failure_summary(log: DataFrame) -> DataFrame:
    """Count failed writes by UTC day, scope (whole bulk request or single item) and cause."""
    is_bulk_failure = col("bulk_cause").isNotNull()
    item_causes = F.filter("items", lambda item: item["failed"])["failure_type"]
    causes = when(is_bulk_failure, array("bulk_cause")).otherwise(item_causes)
    failures = (
        with_outcome(log, "failure_type")
        .select(
            "bulk_id",
            "host",
            _sent_day(),
            when(is_bulk_failure, "bulk").otherwise("item").alias("scope"),
            when(is_bulk_failure, col("action_count")).otherwise(1).alias("actions"),
            posexplode(causes).alias("failure_no", "cause"),
        )
        .distinct()
        .fillna({"cause": "unknown"})
    )
    group_keys = ["sent_day", "scope", "cause"]
    per_host = failures.groupBy(*group_keys, "host").agg(
        count_distinct("bulk_id").alias("bulks"), F.sum("actions").alias("actions")
    )
    return per_host.groupBy(*group_keys).agg(
        F.sum("bulks").alias("bulks"),
        F.sum("actions").alias("actions"),
        count("host").alias("hosts"),
    )


def latency_by_host(log: DataFrame) -> DataFrame:
    """Compute the bulk failure rate and exact latency percentiles per host and UTC day."""
    bulks = distinct_bulks(
        with_outcome(log), "host", _sent_day(), "took_ms", "bulk_failed"
    )
    histogram = build_ranked_histogram(
        bulks, ["host", "sent_day"], "took_ms", split_by=["bulk_failed"]
    )
    failed_count = sum_or_zero(when(col("bulk_failed"), col("frequency")))
    return histogram.groupBy("host", "sent_day").agg(
        F.sum("frequency").alias("bulks"),
        (failed_count / F.sum("frequency")).alias("failure_rate"),
        F.max("rank_overall").alias("timed_bulks"),
        *[
            nearest_rank("took_ms", percent).alias(f"p{percent}_ms")
            for percent in (50, 95, 99)
        ],
        F.max("took_ms").alias("max_ms"),
    )


def rejected_documents(log: DataFrame) -> DataFrame:
    """Return documents whose latest write was rejected, with their consecutive failure counts."""
    items = explode_items(
        with_outcome(log, "doc_id", "failure_type"), "sent_ts", "bulk_id"
    )
    items_with_id = items.filter(col("doc_id").isNotNull()).drop("operation")
    sort_keys = ["sent_ts", "bulk_id", "item_no"]
    rejections = rows_since_last_reset(
        items_with_id, ["doc_id"], sort_keys, is_reset=~col("failed")
    )
    return rejections.groupBy("doc_id").agg(
        F.max("sent_ts").alias("failed_ts"),
        max_by("failure_type", struct(*sort_keys)).alias("failure_type"),
        count("*").alias("failures"),
    )
