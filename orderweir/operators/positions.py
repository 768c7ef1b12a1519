"""Deduplicate and aggregate messages by log position (topic, partition and offset)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
)

from orderweir.functions.numbers import sum_or_zero

PARTITION_COLUMNS = ("topic", "partition_id")
POSITION_COLUMNS = (*PARTITION_COLUMNS, "msg_offset")
BLOCK_COLUMNS = (*PARTITION_COLUMNS, "block")

# A block spans 64 offsets by default, one for each bit of a bigint.
BLOCK_BITS = 6

# (aggregate function, input). The function must be able to merge its own partial results, as sum,
# min and max can.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def get_aggregate_inputs(aggregates: Mapping[str, AggregateSpec]) -> dict[str, Column]:
    """Map each aggregate's name to its input column."""
    return {
        name: col(input_col) if isinstance(input_col, str) else input_col
        for name, (_, input_col) in aggregates.items()
    }


def pack_blocks(df: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """Collect each `block` of 2 ** bits offsets into one row, with `members` sorted by offset.

    A block holds at most one message per offset, and partial aggregation removes duplicates
    before the shuffle.
    """
    member = struct(
        "msg_offset", *[name for name in df.columns if name not in POSITION_COLUMNS]
    )
    return df.groupBy(
        *PARTITION_COLUMNS, shiftright("msg_offset", bits).alias("block")
    ).agg(sort_array(collect_set(member)).alias("members"))


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Return one row per position. Select the needed columns first, as all columns are shuffled.

    Archives store adjacent offsets together, so shuffling them in blocks is faster than `distinct`.
    Spark also reuses this shuffle, and the parsing before it, for all consumers of the result.
    """
    return (
        pack_blocks(df)
        .select(*PARTITION_COLUMNS, inline("members"))
        .select(*df.columns)
    )


def offset_bit() -> Column:
    """Return the bit that represents a message's offset in its block's bitmask."""
    bit_index = pmod("msg_offset", lit(1 << BLOCK_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def count_messages(
    df: DataFrame,
    by: Sequence[str],
    counts: Mapping[str, Column | None],
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Compute exact distinct position counts per group, shuffling one row per group and block.

    `counts` maps each result column to a filter condition, or to None to count all messages.
    Each block's offsets share one bitmask, so duplicates set the same bit. Masks are merged before
    the shuffle, and grouping by block also spreads a skewed group across the cluster. Groups with
    few messages per block, such as most customers, benefit little.
    `aggregates` are additional aggregations over all stored rows, including duplicates.
    """
    offset, bit = col("msg_offset"), offset_bit()
    block_masks = df.groupBy(
        *dict.fromkeys([*by, *PARTITION_COLUMNS]), shiftright(offset, BLOCK_BITS)
    ).agg(
        *[
            bit_or(bit if condition is None else when(condition, bit)).alias(name)
            for name, condition in counts.items()
        ],
        *[
            agg_fn(input_col).alias(name)
            for name, (agg_fn, input_col) in aggregates.items()
        ],
    )
    return block_masks.groupBy(*by).agg(
        *[sum_or_zero(bit_count(name)).alias(name) for name in counts],
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()],
    )
