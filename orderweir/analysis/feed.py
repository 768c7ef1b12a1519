"""Data quality checks for the feed: dropped messages, offset gaps, late data and partition skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    get,
    inline,
    json_object_keys,
    lead,
    length,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from orderweir.functions.json_values import json_value_types
from orderweir.functions.numbers import sum_or_zero
from orderweir.functions.text import strict_int
from orderweir.functions.times import millis_between, utc_day
from orderweir.operators.fields import (
    decode_envelope,
    drop_null_payloads,
    drop_incomplete_rows,
)
from orderweir.operators.ordered import (
    CHUNK_BITS,
    compute_chunk_id,
    with_running_aggregates,
)
from orderweir.operators.orders import (
    ORDER_FIELDS,
    REQUIRED_FIELDS,
    extract_payload_fields,
    valid_customer_id,
)
from orderweir.operators.positions import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    count_messages,
    deduplicate_messages,
    pack_blocks,
)
from orderweir.sources.subscription import topic_matches

# Inclusive upper bound of each lateness band, in milliseconds.
LATENESS_BANDS = {
    "on_time": 0,
    "second": 1_000,
    "minute": 60_000,
    "hour": 3_600_000,
    "day": 86_400_000,
}


def _explode_by_topic_pattern(df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Emit each row once for every `topic_pattern` that matches its topic."""
    matches = array(*[when(topic_matches(p), p) for p in dict.fromkeys(patterns)])
    return df.select(explode(array_compact(matches)).alias("topic_pattern"), "*")


def subscription_coverage(messages: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the partitions and offset ranges that a job would read for each topic pattern."""
    partition_stats = count_messages(
        messages,
        PARTITION_COLUMNS,
        {"messages": None},
        first_offset=(F.min, "msg_offset"),
        last_offset=(F.max, "msg_offset"),
    )
    return _explode_by_topic_pattern(partition_stats, patterns)


def fatal_message_counts(messages: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Count messages that would fail a strict job per pattern, omitting patterns with none."""
    complete_rows = drop_incomplete_rows(
        extract_payload_fields(drop_null_payloads(messages)), REQUIRED_FIELDS
    )
    fatal_rows = complete_rows.filter(valid_customer_id().isNull())
    topic_counts = count_messages(fatal_rows, ["topic"], {"fatal_messages": None})
    by_pattern = _explode_by_topic_pattern(topic_counts, patterns).groupBy(
        "topic_pattern"
    )
    return by_pattern.agg(F.sum("fatal_messages").alias("fatal_messages"))


def customer_id_spellings(messages: DataFrame) -> DataFrame:
    """List each raw customer id, its parsed integer if valid, and how many raw ids parse to it."""
    fields = extract_payload_fields(
        drop_null_payloads(messages), fields={"customer_text": "customer_id"}
    )
    raw_ids = count_messages(
        drop_incomplete_rows(fields, ["customer_text"]),
        ["customer_text"],
        {"messages": None},
    )
    customer_id = col("customer_id")
    # The number of invalid ids is unbounded, so each gets its own window partition to avoid skew.
    id_window = Window.partitionBy(
        coalesce(customer_id.cast("string"), "customer_text")
    )
    return raw_ids.withColumn(
        "customer_id", strict_int(col("customer_text"), "null")
    ).select(
        "customer_text",
        "customer_id",
        "messages",
        when(customer_id.isNotNull(), count("*").over(id_window)).alias("spellings"),
    )


def stage_funnel(messages: DataFrame) -> DataFrame:
    """Count the messages remaining after each stage of the ingest job, per topic and UTC day."""
    parsed = extract_payload_fields(
        messages, (*POSITION_COLUMNS, "msg_ts", "msg_value")
    ).withColumns({"msg_day": utc_day(col("msg_ts")), "customer": valid_customer_id()})
    stages = {
        "messages": None,
        "with_payload": col("msg_value").isNotNull(),
        "with_both_ids": col("customer_id").isNotNull() & col("order_id").isNotNull(),
    }
    customer_counts = count_messages(
        parsed,
        ["customer", *PARTITION_COLUMNS, "msg_day"],
        stages,
        stored_rows=(F.sum, lit(1)),
        msg_offset=(F.max, "msg_offset"),
    )
    # Each customer has one row per partition and day, regardless of its order count.
    latest_first = Window.partitionBy("customer").orderBy(*map(desc, POSITION_COLUMNS))
    is_valid = col("customer").isNotNull()
    return (
        customer_counts.withColumn(
            "holds_document", is_valid & (row_number().over(latest_first) == 1)
        )
        .groupBy("topic", "msg_day")
        .agg(
            *[sum_or_zero(name).alias(name) for name in ("stored_rows", *stages)],
            sum_or_zero(when(is_valid, col("messages"))).alias("valid_orders"),
            count_if("holds_document").alias("current_documents"),
        )
    )


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """List the top-level payload keys and JSON types per topic, with first and last seen times."""
    return count_messages(
        _explode_payload_keys(messages, (*POSITION_COLUMNS, "msg_ts")),
        ["topic", "field_name", "json_type"],
        {"messages": None},
        first_ts=(F.min, "msg_ts"),
        last_ts=(F.max, "msg_ts"),
    ).withColumn("is_read", col("field_name").isin(*ORDER_FIELDS))


def _explode_payload_keys(messages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Emit one row per payload and key. Duplicate keys take their last non-null value's type."""
    payload = col("value_text")
    parsed = decode_envelope(drop_null_payloads(messages), keep).select(
        *keep,
        json_object_keys(payload).alias("field_name"),
        json_value_types(payload).alias("json_type"),
    )
    members = arrays_zip("field_name", "json_type")

    # Sort only the rare payloads with duplicate keys; the entry to keep sorts last for each key.
    has_duplicates = size(array_distinct("field_name")) < size("field_name")
    sortable_members = transform(
        members,
        lambda member, i: struct(
            member["field_name"].alias("field_name"),
            (member["json_type"] != "null").alias("has_value"),
            i.alias("place"),
            member.alias("member"),
        ),
    )
    deduplicated = F.filter(
        "ranked",
        lambda entry, i: ~entry["field_name"].eqNullSafe(
            get("ranked", i + 1)["field_name"]
        ),
    )
    return parsed.withColumn(
        "ranked", when(has_duplicates, sort_array(sortable_members))
    ).select(*keep, inline(coalesce(deduplicated["member"], members)))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the timestamps of adjacent messages."""
    blocks = pack_blocks(messages.select(*POSITION_COLUMNS, "msg_ts"), CHUNK_BITS)
    # Adjacent messages are either in the same offset block or on either side of a block boundary.
    members = col("members")
    adjacent_pairs = arrays_zip(members, F.slice(members, 2, size(members)))
    within_blocks = blocks.select(
        *PARTITION_COLUMNS, inline(adjacent_pairs).alias("before", "after")
    )
    partition_window = Window.partitionBy(*PARTITION_COLUMNS).orderBy("block")
    across_blocks = blocks.select(
        *PARTITION_COLUMNS,
        "block",
        members[0].alias("first"),
        element_at(members, -1).alias("before"),
    ).select(
        *PARTITION_COLUMNS,
        "before",
        lead("first").over(partition_window).alias("after"),
    )
    gap_start = col("before.msg_offset") + 1
    gap_end = col("after.msg_offset") - 1
    return (
        within_blocks.union(across_blocks)
        .filter(gap_end > col("before.msg_offset"))
        .select(
            *PARTITION_COLUMNS,
            gap_start.alias("first_missing"),
            gap_end.alias("last_missing"),
            (gap_end - gap_start + 1).alias("missing"),
            col("before.msg_ts").alias("before_ts"),
            col("after.msg_ts").alias("after_ts"),
        )
    )


def partition_skew(messages: DataFrame) -> DataFrame:
    """Compute each partition's load relative to the topic mean, and its top customer by orders."""
    fields = extract_payload_fields(messages, (*POSITION_COLUMNS, "msg_value"))
    sizes = fields.select(
        *POSITION_COLUMNS,
        length("msg_value").alias("bytes"),
        valid_customer_id().alias("customer"),
    )
    by_customer = deduplicate_messages(sizes).groupBy(*PARTITION_COLUMNS, "customer")
    customer_stats = by_customer.agg(
        count("*").alias("messages"), F.sum("bytes").alias("bytes")
    )
    order_count = when(col("customer").isNotNull(), col("messages")).otherwise(0)
    partition_stats = customer_stats.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("messages").alias("messages"),
        sum_or_zero("bytes").alias("payload_bytes"),
        count("customer").alias("customers"),
        min_by("customer", struct(-order_count, "customer")).alias("top_customer_id"),
        F.max(order_count).alias("top_orders"),
    )
    topic_mean = avg("messages").over(Window.partitionBy("topic"))
    return partition_stats.select(
        *PARTITION_COLUMNS,
        "messages",
        "payload_bytes",
        (col("messages") / topic_mean).alias("load_ratio"),
        "customers",
        "top_customer_id",
        "top_orders",
    )


def late_messages(messages: DataFrame) -> DataFrame:
    """Count messages per topic and lateness band, against the partition's running max timestamp."""
    arrivals = deduplicate_messages(messages.select(*POSITION_COLUMNS, "msg_ts"))
    with_max_ts = with_running_aggregates(
        arrivals,
        PARTITION_COLUMNS,
        compute_chunk_id("msg_offset"),
        ["msg_offset"],
        newest_ts=(F.max, "msg_ts"),
    )
    late_ms = millis_between(col("msg_ts"), col("newest_ts"))
    bands = [when(late_ms <= limit, band) for band, limit in LATENESS_BANDS.items()]
    return with_max_ts.groupBy(
        "topic", coalesce(*bands, lit("longer")).alias("band")
    ).agg(count("*").alias("messages"), F.max(late_ms).alias("max_late_ms"))
