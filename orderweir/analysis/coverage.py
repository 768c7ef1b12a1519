"""Reconcile the feed with past runs' reads and writes: consumer lag, latency and missed orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_or,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    transform,
    when,
    zeroifnull,
)

from orderweir.analysis.writes import distinct_bulks
from orderweir.functions.numbers import sum_or_zero
from orderweir.functions.text import plain_int
from orderweir.functions.times import millis_between, time_bucket, utc_day
from orderweir.operators.joins import broadcast_if_small, with_group_totals
from orderweir.operators.ordered import flag_hot_keys, with_running_aggregates
from orderweir.operators.orders import get_valid_orders
from orderweir.operators.positions import (
    BLOCK_COLUMNS,
    BLOCK_BITS,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    offset_bit,
)
from orderweir.operators.quantiles import nearest_rank, build_ranked_histogram
from orderweir.operators.ranges import join_ranges
from orderweir.operators.reports import BATCH_KEYS, offset_ranges
from orderweir.operators.responses import accepted_ids, with_outcome
from orderweir.session import get_shuffle_partitions
from orderweir.storage import materialize

TIME_CHUNK = timedelta(minutes=10)
BROADCAST_MASKS = 1_000_000


def consumer_lag(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute each micro-batch's lag behind its partitions' head offsets at its finish time.

    A partition's head offset at a given time is its lowest offset with a later timestamp. Messages
    and batch ends are unioned into one timeline per partition, scanned from newest to oldest.
    """
    range_ends = offset_ranges(reports, "finish_ts").select(
        *BATCH_KEYS, *PARTITION_COLUMNS, col("finish_ts").alias("at"), "end_offset"
    )
    batch_ends = materialize(range_ends, "ranges").dropna(subset=["at", "end_offset"])
    timeline = _offset_arrival_times(messages).unionByName(
        batch_ends, allowMissingColumns=True
    )
    # Only batch ends have an `end_offset`, so they sort before messages with the same timestamp.
    running_offsets = with_running_aggregates(
        timeline,
        PARTITION_COLUMNS,
        -time_bucket(col("at"), TIME_CHUNK),
        [desc("at"), desc_nulls_last("end_offset")],
        tasks=get_shuffle_partitions(messages.sparkSession),
        next_offset=(F.min, "msg_offset"),
        last_offset=(F.max, "msg_offset"),
    )
    head_offset = coalesce("next_offset", col("last_offset_overall") + 1)
    lag = greatest(head_offset - col("end_offset"), lit(0))
    return (
        running_offsets.filter(col("end_offset").isNotNull() & head_offset.isNotNull())
        .groupBy(*BATCH_KEYS, col("at").alias("finish_ts"))
        .agg(
            count("*").alias("ranges"),
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def _offset_arrival_times(messages: DataFrame) -> DataFrame:
    """Return positions, keeping at least the first and last per partition and timestamp (`at`).

    Most timestamps are unique, so grouping by them would add a shuffle without reducing the data.
    Only hot time buckets are aggregated, so a burst at one timestamp cannot overload a task.
    """
    arrivals = messages.select(*POSITION_COLUMNS, col("msg_ts").alias("at"))
    bucketed = arrivals.withColumn("slot", time_bucket(col("at"), TIME_CHUNK))
    flagged = flag_hot_keys(bucketed, [*PARTITION_COLUMNS, "slot"])
    hot_bounds = (
        flagged.filter("is_busy")
        .groupBy(*PARTITION_COLUMNS, "at")
        .agg(F.min("msg_offset").alias("least"), F.max("msg_offset").alias("greatest"))
        .withColumn("msg_offset", explode(array_distinct(array("least", "greatest"))))
    )
    cold_rows = flagged.filter(col("is_busy").isNull())
    return cold_rows.select(*arrivals.columns).union(
        hot_bounds.select(*arrivals.columns)
    )


def order_latency(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute exact latency quantiles (order to first batch completion) per topic and UTC day."""
    ranges = materialize(
        offset_ranges(reports, "finish_ts").drop(*BATCH_KEYS), "ranges"
    )
    finished_ranges = ranges.filter(col("finish_ts").isNotNull())
    orders = get_valid_orders(messages, "msg_ts").select(*POSITION_COLUMNS, "msg_ts")
    latencies = join_ranges(
        orders, finished_ranges, messages, "left", finish_ts=(F.min, "finish_ts")
    ).select(
        "topic",
        utc_day(col("msg_ts")).alias("msg_day"),
        millis_between(col("msg_ts"), col("finish_ts")).alias("latency_ms"),
    )
    histogram = build_ranked_histogram(latencies, ["topic", "msg_day"], "latency_ms")
    return histogram.groupBy("topic", "msg_day").agg(
        F.sum("frequency").alias("order_count"),
        F.max("rank_overall").alias("processed"),
        nearest_rank("latency_ms", 50).alias("p50_ms"),
        nearest_rank("latency_ms", 99).alias("p99_ms"),
        F.max("latency_ms").alias("max_ms"),
    )


def skipped_orders(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the valid orders in subscribed partitions that no reported micro-batch read.

    `is_current` marks a customer's latest order, which can be backfilled without overwriting a
    later one.

    Unread positions are computed from offsets alone and broadcast to the scan as bitmasks. Orders
    that were read drop their text fields map-side and contribute only to their customer's maximum
    position. The join shuffles orders only if over `BROADCAST_MASKS` blocks have unread offsets.
    """
    masks = broadcast_if_small(_unread_masks(messages, reports), BROADCAST_MASKS)
    is_unread = col("unread").bitwiseAND(offset_bit()) != 0
    position = struct(*POSITION_COLUMNS)
    text_fields = struct("order_id", "created_at", "client")
    order = struct(position.alias("position"), text_fields.alias("texts"))
    aggregated = (
        get_valid_orders(messages)
        .withColumn("block", shiftright("msg_offset", BLOCK_BITS))
        .join(masks, list(BLOCK_COLUMNS), "left")
        .groupBy("customer_id", when(is_unread, order).alias("skipped"))
        .agg(F.max(position).alias("position"))
    )
    with_last_position = with_group_totals(
        materialize(aggregated, "unread-orders"),
        ["customer_id"],
        ["position"],
        last=F.max("position"),
    )
    is_current = col("position") == col("last")
    return with_last_position.filter(col("skipped").isNotNull()).select(
        "position.*", "customer_id", "skipped.texts.*", is_current.alias("is_current")
    )


def _unread_masks(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Build per-block bitmasks of unread offsets in subscribed partitions, omitting empty masks."""
    ranges = materialize(
        offset_ranges(reports).select(*PARTITION_COLUMNS, "start_offset", "end_offset"),
        "ranges",
    )
    subscribed = broadcast_if_small(ranges.select(*PARTITION_COLUMNS).distinct())
    positions = messages.select(*POSITION_COLUMNS).join(
        subscribed, list(PARTITION_COLUMNS)
    )
    blocks = join_ranges(positions, ranges, messages, "left_anti").groupBy(
        *PARTITION_COLUMNS, shiftright("msg_offset", BLOCK_BITS).alias("block")
    )
    return materialize(
        blocks.agg(bit_or(offset_bit()).alias("unread")), "unread-offsets"
    )


def reconcile_batch_writes(
    messages: DataFrame, reports: DataFrame, log: DataFrame
) -> DataFrame:
    """Compare the orders read with the bulk items accepted for each micro-batch.

    A positive `customers_unwritten` indicates orders that were read but never indexed.
    """
    bounded_ranges = offset_ranges(reports).dropna(
        subset=["start_offset", "end_offset"]
    )
    ranges, batches = _number_batches(bounded_ranges)
    orders = get_valid_orders(messages).select(*POSITION_COLUMNS, "customer_id")
    read_orders = join_ranges(orders, ranges, messages, "inner", by=["batch_no"])
    # Force a sort-merge join: Spark underestimates the parsed responses and would broadcast them.
    bulks = _accepted_items_per_bulk(log).hint("merge").join(batches, "batch")
    written_items = bulks.select("batch_no", explode_outer("customer_ids"), lit(False))

    # Union and group orders and written items, so hot customers are aggregated map-side.
    counts = (
        read_orders.select("batch_no", "customer_id", lit(True).alias("is_order"))
        .union(written_items)
        .groupBy("batch_no", "customer_id")
        .agg(
            count_if("is_order").alias("orders"),
            bool_and("is_order").alias("unwritten"),
        )
        .groupBy("batch_no")
        .agg(F.sum("orders").alias("orders"), count_if("unwritten").alias("unwritten"))
    )
    # Repartition explicitly: attempts compress so well that Spark would put too many in one task.
    last_attempts = (
        bulks.groupBy("batch_no", "attempt")
        .agg(sum_or_zero("accepted").alias("accepted"))
        .repartition(get_shuffle_partitions(log.sparkSession), "batch_no")
        .groupBy("batch_no")
        .agg(
            F.max("attempt").alias("attempt"),
            max_by("accepted", "attempt").alias("accepted"),
        )
    )
    return (
        batches.join(counts, "batch_no", "left")
        .join(last_attempts, "batch_no", "left")
        .select(
            "batch.*",
            zeroifnull("orders").alias("orders_read"),
            col("attempt").alias("last_attempt"),
            zeroifnull("accepted").alias("items_accepted"),
            zeroifnull("unwritten").alias("customers_unwritten"),
        )
    )


def _number_batches(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ranges with a `batch_no` surrogate key, and a lookup table from it to `batch`.

    A run id is wider than the rest of a shuffled order or written item, so those rows carry the
    surrogate key instead. It is materialized before use so that all readers see the same values.
    """
    numbered = materialize(
        ranges.withColumn("range_no", monotonically_increasing_id()).withColumn(
            "batch_no", F.min("range_no").over(Window.partitionBy(*BATCH_KEYS))
        ),
        "ranges",
    )
    first_ranges = numbered.filter(col("range_no") == col("batch_no"))
    return numbered, first_ranges.select("batch_no", struct(*BATCH_KEYS).alias("batch"))


def _accepted_items_per_bulk(log: DataFrame) -> DataFrame:
    """Return one row per bulk request with the count of `accepted` items and their `customer_ids`.

    `batch` is a struct, so joining on it is null-safe.
    """
    doc_ids = accepted_ids()
    bulks = distinct_bulks(
        with_outcome(log, "doc_id"),
        struct(*BATCH_KEYS).alias("batch"),
        "attempt",
        transform(doc_ids, plain_int).alias("customer_ids"),
        # Non-customer ids are still needed to distinguish rows during deduplication.
        F.filter(doc_ids, lambda doc_id: plain_int(doc_id).isNull()).alias("other_ids"),
    )
    return bulks.select(
        "batch", "attempt", "customer_ids", array_size("customer_ids").alias("accepted")
    )
