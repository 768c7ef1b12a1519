"""History, snapshots and consistency checks for an index with one document per customer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    max_by,
    shiftright,
    size,
    struct,
    when,
)

from orderweir.functions.text import strict_int, utf8_text
from orderweir.functions.times import timestamp_literal, millis_between
from orderweir.operators.components import connected_components
from orderweir.operators.fields import extract_json_fields
from orderweir.operators.joins import with_group_totals
from orderweir.operators.keyed import rows_since_last_reset
from orderweir.operators.ordered import (
    compute_chunk_id,
    with_row_number_and_neighbours,
    flag_hot_keys,
)
from orderweir.operators.orders import (
    RECORD_FIELD_NAMES,
    get_latest_orders,
    extract_payload_fields,
    get_valid_orders,
)
from orderweir.operators.positions import (
    BLOCK_COLUMNS,
    BLOCK_BITS,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    count_messages,
    deduplicate_messages,
)
from orderweir.session import get_shuffle_partitions

CONTENT_FIELDS = ("order_id", "created_at", "client")
DOCUMENT_CONTENT_FIELDS = tuple(RECORD_FIELD_NAMES[name] for name in CONTENT_FIELDS)


def extract_document_fields(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Extract the order fields from `doc_body` as strings, or null if missing or unparseable."""
    field_mapping = {name: name for name in DOCUMENT_CONTENT_FIELDS}
    return extract_json_fields(documents, "doc_body", field_mapping, keep)


def document_history(messages: DataFrame) -> DataFrame:
    """Return each customer's document versions, numbered by position, with replacement times."""
    orders = flag_hot_keys(
        deduplicate_messages(get_valid_orders(messages, "msg_ts")), ["customer_id"]
    )
    chunk = when(
        col("is_busy"),
        struct(*PARTITION_COLUMNS, compute_chunk_id("msg_offset").alias("offsets")),
    )
    versions = with_row_number_and_neighbours(
        orders,
        ["customer_id"],
        chunk,
        POSITION_COLUMNS,
        previous=CONTENT_FIELDS,
        following=["msg_ts"],
    )
    return versions.select(
        "customer_id",
        col("row_no").alias("version_no"),
        *POSITION_COLUMNS,
        "order_id",
        "client",
        col("msg_ts").alias("written_ts"),
        col("following.msg_ts").alias("replaced_ts"),
        col("following").isNull().alias("is_current"),
        (~col("previous").eqNullSafe(struct(*CONTENT_FIELDS))).alias("changed"),
    )


def index_as_of(messages: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Build an index snapshot for each of `timestamps` from the messages strictly before it."""
    cutoffs = [timestamp_literal(cutoff) for cutoff in sorted(set(timestamps))]
    msg_ts = col("msg_ts")
    # Aggregate each order under the first cutoff after it, so only the aggregates are replicated
    # for later cutoffs.
    orders = get_valid_orders(
        messages.filter(msg_ts < cutoffs[-1]), "msg_ts"
    ).withColumn(
        "since", coalesce(*[when(msg_ts < cutoff, cutoff) for cutoff in cutoffs])
    )
    periods = count_messages(
        orders,
        ["customer_id", "since"],
        {"writes": None},
        held=(F.max, struct(*POSITION_COLUMNS, *CONTENT_FIELDS, "msg_ts")),
    )
    return (
        periods.withColumn("as_of", explode(array(*cutoffs)))
        .filter(col("as_of") >= col("since"))
        .groupBy("as_of", "customer_id")
        .agg(F.max("held").alias("held"), F.sum("writes").alias("writes"))
        .select("as_of", "customer_id", "held.*", "writes")
        .drop(*POSITION_COLUMNS)
    )


def index_drift(messages: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare an index export with the feed and return missing, extra and mismatched documents."""
    expected = (
        get_latest_orders(messages)
        .withColumnsRenamed(RECORD_FIELD_NAMES)
        .select(
            col("customerId").cast("string").alias("doc_id"),
            struct(*DOCUMENT_CONTENT_FIELDS).alias("expected"),
        )
    )
    stored = extract_document_fields(documents, ["doc_id"]).select(
        "doc_id", struct(*DOCUMENT_CONTENT_FIELDS).alias("stored")
    )
    changed_fields = [
        when(~col("stored")[name].eqNullSafe(col("expected")[name]), name)
        for name in DOCUMENT_CONTENT_FIELDS
    ]
    drift = (
        when(col("stored").isNull(), "missing")
        .when(col("expected").isNull(), "extra")
        .otherwise("different")
    )
    return (
        expected.join(stored, "doc_id", "full")
        .filter(~col("stored").eqNullSafe(col("expected")))
        .select(
            "doc_id",
            drift.alias("drift"),
            when(drift == "different", concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            col("stored.orderId").alias("stored_order_id"),
            col("expected.orderId").alias("expected_order_id"),
        )
    )


def stale_documents(messages: DataFrame) -> DataFrame:
    """Find customers whose indexed order is older than an order it overwrote.

    A single aggregation finds both the indexed and the newest order. It is joined back to the
    orders only to count them, which needs just their customer id and timestamp.
    """
    orders = deduplicate_messages(
        get_valid_orders(messages, "msg_ts").drop("created_at", "client")
    )
    order = struct("msg_ts", *POSITION_COLUMNS, "order_id")
    enriched_orders = with_group_totals(
        orders.withColumn("block", shiftright("msg_offset", BLOCK_BITS)),
        ["customer_id"],
        BLOCK_COLUMNS,
        tasks=get_shuffle_partitions(messages.sparkSession),
        held=max_by(order, struct(*POSITION_COLUMNS)),
        newest=F.max(order),
    )
    stored_ts = col("held.msg_ts")
    newest_ts = col("newest.msg_ts")
    # The first filter is implied by the second, but prunes non-stale customers before the join.
    newer_orders = enriched_orders.filter(newest_ts > stored_ts).filter(
        col("msg_ts") > stored_ts
    )
    return newer_orders.groupBy(
        "customer_id",
        col("held.order_id").alias("held_order_id"),
        col("newest.order_id").alias("newest_order_id"),
        millis_between(stored_ts, newest_ts).alias("behind_ms"),
    ).agg(count("*").alias("newer_orders"))


def tombstoned_documents(messages: DataFrame) -> DataFrame:
    """Find customers still indexed despite a tombstone for their key after their last order."""
    is_order = col("order_id").isNotNull()
    raw_customer_id = when(is_order, col("customer_id")).when(
        col("msg_value").isNull(), utf8_text(col("msg_key"))
    )
    events = (
        extract_payload_fields(messages, messages.columns)
        .select(
            strict_int(raw_customer_id, "null").alias("customer_id"),
            *POSITION_COLUMNS,
            "order_id",
            "msg_ts",
        )
        .filter(col("customer_id").isNotNull())
    )
    return (
        rows_since_last_reset(
            events, ["customer_id"], POSITION_COLUMNS, is_reset=is_order
        )
        .filter(col("last_reset").isNotNull())
        .groupBy("customer_id", col("last_reset.order_id").alias("order_id"))
        .agg(count("*").alias("tombstones"), F.max("msg_ts").alias("last_tombstone_ts"))
    )


def split_customers(messages: DataFrame) -> DataFrame:
    """Find customers whose orders span multiple partitions and so have no ordering guarantee."""
    expected_key = col("customer_id").cast("string").cast("binary")
    candidates = count_messages(
        get_valid_orders(messages, "msg_key"),
        ["customer_id", *PARTITION_COLUMNS],
        {"orders": None, "miskeyed": ~col("msg_key").eqNullSafe(expected_key)},
        last=(F.max, struct("msg_offset", "order_id")),
    )
    # Each customer has at most one candidate per partition, which bounds the collected sets.
    customers = candidates.groupBy("customer_id").agg(
        count("*").alias("partition_count"),
        size(collect_set("topic")).cast("long").alias("topic_count"),
        F.sum("orders").alias("order_count"),
        F.sum("miskeyed").alias("miskeyed"),
        size(collect_set("last.order_id")).cast("long").alias("candidate_ids"),
        max_by("last.order_id", struct(*PARTITION_COLUMNS)).alias("winner_order_id"),
    )
    return customers.filter(col("partition_count") > 1)


def linked_customers(messages: DataFrame) -> DataFrame:
    """Group customers that share a non-empty order id, directly or transitively.

    Each customer gets an edge only to the minimum customer id of each of its orders, which yields
    the same connected components as all pairs. An order's customers are collected in buckets of
    65,536 ids, bounding both the size and number of sets even if all customers share one order id.
    """
    customer_buckets = (
        get_valid_orders(messages)
        .groupBy("order_id", shiftright("customer_id", 16))
        .agg(collect_set("customer_id").alias("customers"))
    )
    min_customer_id = F.min(array_min("customers")).over(Window.partitionBy("order_id"))
    edges = (
        customer_buckets.withColumn(
            "least", when(col("order_id") != "", min_customer_id)
        )
        .select(explode("customers").alias("customer"), "least")
        .withColumn("least", coalesce("least", "customer"))
    )
    components = connected_components(edges, "customer", "least")
    return components.select(
        col("node").alias("customer_id"),
        col("component").alias("group_id"),
        col("size").alias("group_size"),
    )
