"""Analysis of past runs of the streaming job, based on their progress reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    explode_outer,
    lit,
    min_by,
    stack,
    try_divide,
    when,
)

from orderweir.functions.numbers import sum_or_zero
from orderweir.functions.times import DAY, millis_between, time_bucket
from orderweir.operators.keyed import latest_per_key
from orderweir.operators.ordered import (
    compute_chunk_id,
    with_row_number_and_neighbours,
    with_running_aggregates,
)
from orderweir.operators.positions import PARTITION_COLUMNS
from orderweir.operators.reports import (
    BATCH_KEYS,
    TOTAL_DURATION_PHASE,
    get_batch_metrics,
    offset_ranges,
)
from orderweir.storage import materialize

TRIGGER_MS = 2_000


def progress_table(reports: DataFrame) -> DataFrame:
    """Return one typed row per micro-batch. Unparseable reports are kept with null metrics."""
    return get_batch_metrics(reports).select(
        *BATCH_KEYS,
        "trigger_ts",
        "query_name",
        "input_rows",
        "input_rate",
        "processing_rate",
        "trigger_ms",
        array_size("sources").alias("source_count"),
    )


def phase_times(reports: DataFrame) -> DataFrame:
    """Compute the time spent per consumer and phase, and its share of total batch duration."""
    phases = (
        get_batch_metrics(reports)
        .select("query_name", explode_outer("phase_ms").alias("phase", "ms"))
        .filter(col("ms").isNotNull())
        .groupBy("query_name", "phase")
        .agg(
            count("*").alias("batches"),
            F.sum("ms").alias("total_ms"),
            avg("ms").alias("mean_ms"),
            F.max("ms").alias("max_ms"),
        )
    )
    batch_total_ms = F.max(when(col("phase") == TOTAL_DURATION_PHASE, col("total_ms")))
    time_share = try_divide(
        "total_ms", batch_total_ms.over(Window.partitionBy("query_name"))
    )
    return phases.withColumn("time_share", time_share)


def slow_batch_streaks(reports: DataFrame, trigger_ms: int = TRIGGER_MS) -> DataFrame:
    """Find streaks of consecutive batches that each took longer than the trigger interval."""
    batches = get_batch_metrics(reports).select(
        *BATCH_KEYS, "trigger_ts", "input_rows", "trigger_ms"
    )
    slow_batches = materialize(
        batches.filter(col("trigger_ms") > trigger_ms), "slow_batches"
    )
    numbered = with_row_number_and_neighbours(
        slow_batches, ["run_id"], compute_chunk_id("batch_id"), ["batch_id"]
    )
    return (
        numbered.groupBy("run_id", (col("batch_id") - col("row_no")).alias("streak"))
        .agg(
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
            min_by("trigger_ts", "batch_id").alias("started_ts"),
            sum_or_zero("input_rows").alias("input_rows"),
            F.sum(col("trigger_ms") - trigger_ms).alias("overrun_ms"),
            F.max("trigger_ms").alias("max_ms"),
        )
        .drop("streak")
    )


def run_downtime(reports: DataFrame) -> DataFrame:
    """Return each run with the downtime since the last batch of its consumer's previous run."""
    runs = (
        get_batch_metrics(reports)
        .groupBy("run_id")
        .agg(
            min_by("query_name", "batch_id").alias("query_name"),
            F.min("trigger_ts").alias("first_ts"),
            F.max("trigger_ts").alias("last_ts"),
            count("*").alias("batches"),
            sum_or_zero("input_rows").alias("input_rows"),
        )
    )
    ordered_runs = with_row_number_and_neighbours(
        materialize(runs, "runs"),
        ["query_name"],
        time_bucket(col("first_ts"), DAY),
        ["first_ts", "run_id"],
        previous=["run_id", "last_ts"],
    )
    previous_run = when(col("query_name").isNotNull(), col("previous"))
    return ordered_runs.select(
        *runs.columns,
        previous_run["run_id"].alias("previous_run_id"),
        millis_between(previous_run["last_ts"], col("first_ts")).alias("downtime_ms"),
    )


def last_read_offsets(reports: DataFrame) -> DataFrame:
    """Return the latest micro-batch's end offset and trigger time per consumer and partition.

    A job replacing one that has no checkpoint can resume from these offsets without data loss.
    """
    end_offsets = offset_ranges(reports, "query_name", "trigger_ts").select(
        "query_name",
        *PARTITION_COLUMNS,
        col("end_offset").alias("start_offset"),
        col("trigger_ts").alias("saved_ts"),
    )
    valid_offsets = end_offsets.filter(col("start_offset").isNotNull())
    return latest_per_key(
        valid_offsets, ["query_name", *PARTITION_COLUMNS], ["saved_ts", "start_offset"]
    )


def replayed_offsets(reports: DataFrame) -> DataFrame:
    """Find the offset ranges in each partition that were read by two or more micro-batches.

    Uses a sweep line: each range adds +1 to the read count at its start and -1 at its end. These
    cancel out between contiguous batches, so only restarts and overlaps need to be sorted.
    """
    ranges = offset_ranges(reports).filter(col("start_offset") < col("end_offset"))
    deltas = stack(lit(2), "start_offset", lit(1), "end_offset", lit(-1))
    net_deltas = (
        ranges.select(*PARTITION_COLUMNS, deltas.alias("at", "change"))
        .groupBy(*PARTITION_COLUMNS, "at")
        .agg(F.sum("change").alias("change"))
    )
    changes = materialize(net_deltas.filter(col("change") != 0), "reader_changes")
    read_counts = with_running_aggregates(
        changes,
        PARTITION_COLUMNS,
        compute_chunk_id("at"),
        ["at"],
        reads=(F.sum, "change"),
    )
    overlaps_after = col("reads") > 1
    overlaps_before = col("reads") - col("change") > 1
    overlap_points = with_running_aggregates(
        read_counts.filter(overlaps_after | overlaps_before),
        PARTITION_COLUMNS,
        compute_chunk_id("at"),
        ["at"],
        from_offset=(F.max, when(~overlaps_before, col("at"))),
    )
    return overlap_points.groupBy(*PARTITION_COLUMNS, "from_offset").agg(
        F.max("at").alias("until_offset"), F.max("reads").alias("max_reads")
    )
