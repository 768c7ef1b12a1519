"""Estimates from fixed-size sketches, for sizing the index and its write load."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
)

from orderweir.functions.times import utc_day
from orderweir.operators.fields import drop_null_payloads
from orderweir.operators.orders import get_valid_orders
from orderweir.operators.positions import POSITION_COLUMNS, deduplicate_messages

# 2 ** 14 HyperLogLog registers take about 8 KB and have a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14

# The rank error of a size quantile is at most the message count divided by this value.
QUANTILE_ACCURACY = 10_000


def customer_sketches(messages: DataFrame) -> DataFrame:
    """Return the exact valid order count and an HLL `sketch` of customers per topic and UTC day."""
    orders = get_valid_orders(messages, "msg_ts").select(
        *POSITION_COLUMNS, utc_day(col("msg_ts")).alias("msg_day"), "customer_id"
    )
    return (
        deduplicate_messages(orders)
        .groupBy("topic", "msg_day")
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", HLL_PRECISION_BITS).alias("sketch"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates per topic and day, per topic, per day and overall."""
    return sketches.cube("topic", "msg_day").agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )


def payload_size_quantiles(
    messages: DataFrame, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate payload size quantiles per topic. `per_mille` gives the levels in thousandths."""
    sizes = drop_null_payloads(messages).select(
        *POSITION_COLUMNS, length("msg_value").cast("long").alias("bytes")
    )
    probabilities = [level / 1000 for level in per_mille]
    topic_stats = (
        deduplicate_messages(sizes)
        .groupBy("topic")
        .agg(
            count("*").alias("messages"),
            F.max("bytes").alias("max_bytes"),
            percentile_approx("bytes", probabilities, QUANTILE_ACCURACY).alias("sizes"),
        )
    )
    quantiles = explode(map_from_arrays(lit(list(per_mille)), "sizes"))
    return topic_stats.select("*", quantiles.alias("per_mille", "size_bytes")).select(
        "topic", "per_mille", "messages", "max_bytes", "size_bytes"
    )


def hot_customers(messages: DataFrame, share: float = 1 / 500) -> DataFrame:
    """Return all customers with at least `share` of valid orders, and none below `share / 2`.

    Each task keeps a frequent-items sketch instead of exact per-customer counts. The sketch is
    sized for an error below `share / 4`, and the threshold is halfway between the two bounds.
    """
    orders = deduplicate_messages(
        get_valid_orders(messages).select(*POSITION_COLUMNS, "customer_id")
    )
    top_k = lit(math.ceil(2 / share))
    max_items_tracked = lit(math.ceil(16 / share))
    summary = orders.agg(
        count("*").alias("total_orders"),
        call_function("approx_top_k", "customer_id", top_k, max_items_tracked).alias(
            "top"
        ),
    )
    return summary.select(
        inline("top").alias("customer_id", "order_estimate"), "total_orders"
    ).filter(col("order_estimate") >= col("total_orders") * (0.75 * share))
