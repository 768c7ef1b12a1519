"""Range join between messages and the offset ranges that contain them.

Joining on the partition and filtering by the bounds would compare every range with every
message of its partition, in one task. Instead, ranges are split into small offset blocks and the
block is used as the join key, so no partition or customer can skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    inline,
    least,
    sequence,
    shiftleft,
    shiftright,
)

from orderweir.operators.positions import (
    BLOCK_COLUMNS,
    BLOCK_BITS,
    PARTITION_COLUMNS,
    AggregateSpec,
    get_aggregate_inputs,
    pack_blocks,
)
from orderweir.session import get_shuffle_partitions

# Each explode step expands a row into at most roughly 2 ** FAN_OUT_BITS rows.
FAN_OUT_BITS = 12

# A range spanning at most this many blocks can be split by the task that reads it.
MAX_BLOCKS_WITHOUT_REPARTITION = 16


def join_ranges(
    df: DataFrame,
    ranges: DataFrame,
    feed: DataFrame,
    how: Literal["inner", "left", "left_anti"],
    by: Sequence[str] = (),
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Join each distinct row to the ranges that contain its position.

    Ranges are half-open: [`start_offset`, `end_offset`). The ranges matching a row are grouped by
    the `by` columns, giving one result per group with `aggregates` applied.

    `feed` must contain every position in `df` and be cheap to scan; it is used to prune empty
    blocks from very long ranges. `ranges` is read up to three times.
    """

    def aggregate_by(input_df: DataFrame, *group_cols: str) -> DataFrame:
        agg_exprs = [
            agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()
        ]
        if agg_exprs:
            return input_df.groupBy(*group_cols, *by).agg(*agg_exprs)
        return input_df.select(*group_cols, *by).distinct()

    def split_and_aggregate(segments: DataFrame) -> DataFrame:
        for bits in _coarse_block_bits(segments):
            non_empty_blocks = feed.select(
                *PARTITION_COLUMNS, shiftright("msg_offset", bits).alias("block")
            )
            pruned_segments = _split_into_blocks(
                _repartition_ranges(segments), bits
            ).join(non_empty_blocks.distinct(), list(BLOCK_COLUMNS), "left_semi")
            segments = aggregate_by(
                pruned_segments, *PARTITION_COLUMNS, "_first", "_last"
            )
        return aggregate_by(
            _split_into_blocks(_repartition_ranges(segments), BLOCK_BITS),
            *BLOCK_COLUMNS,
            "_first",
            "_last",
        )

    segments = (
        ranges.filter(col("start_offset") < col("end_offset"))
        .withColumns({"_first": col("start_offset"), "_last": col("end_offset") - 1})
        .withColumns(get_aggregate_inputs(aggregates))
        .select(*PARTITION_COLUMNS, "_first", "_last", *by, *aggregates)
    )
    if by:
        # Segments grouped on `by` rarely merge, and splitting short ranges adds few rows, so short
        # ranges are shuffled only for the join. Repartition explicitly: segments compress so well
        # that Spark would give the join too few tasks for its output size.
        block_span = shiftright("_last", BLOCK_BITS) - shiftright("_first", BLOCK_BITS)
        segments = (
            _split_into_blocks(
                segments.filter(block_span < MAX_BLOCKS_WITHOUT_REPARTITION), BLOCK_BITS
            )
            .unionByName(
                split_and_aggregate(
                    segments.filter(block_span >= MAX_BLOCKS_WITHOUT_REPARTITION)
                )
            )
            .repartition(get_shuffle_partitions(ranges.sparkSession), *BLOCK_COLUMNS)
        )
    else:
        segments = split_and_aggregate(segments)

    # Packing partitions the rows by block, so neither the join nor the aggregation reshuffles them.
    deduped_df = pack_blocks(df).select(*BLOCK_COLUMNS, inline("members"))
    join_conditions = [
        *[col(name) == col(f"_{name}") for name in BLOCK_COLUMNS],
        col("msg_offset").between(col("_first"), col("_last")),
    ]
    # Force a sort-merge join: Spark estimates the segments' size from the unsplit ranges and might
    # broadcast billions of rows.
    renamed_segments = segments.withColumnsRenamed(
        {name: f"_{name}" for name in BLOCK_COLUMNS}
    )
    joined_df = deduped_df.join(renamed_segments.hint("merge"), join_conditions, how)
    return (
        joined_df
        if how == "left_anti"
        else aggregate_by(joined_df, *deduped_df.columns)
    ).drop("block")


def _coarse_block_bits(segments: DataFrame) -> list[int]:
    """Return the log2 sizes of the coarse blocks the longest segment needs, largest first."""
    length = col("_last").cast("decimal(20)") - col("_first") + 1
    max_length = segments.agg(F.max(length)).first()[0] or 0
    candidate_bits = range(BLOCK_BITS + FAN_OUT_BITS, 63, FAN_OUT_BITS)
    return [bits for bits in reversed(candidate_bits) if max_length > 1 << bits]


def _repartition_ranges(segments: DataFrame) -> DataFrame:
    """Repartition segments, which are small until exploded and would get too few tasks."""
    return segments.repartition(
        get_shuffle_partitions(segments.sparkSession), *segments.columns
    )


def _split_into_blocks(segments: DataFrame, bits: int) -> DataFrame:
    """Split segments at multiples of 2 ** bits and add the `block` id of each."""
    block_ids = sequence(shiftright("_first", bits), shiftright("_last", bits))
    block_start = shiftleft("block", bits)
    return (
        segments.withColumn("block", explode(block_ids))
        .withColumn("_first", greatest("_first", block_start))
        .withColumn("_last", least("_last", block_start + ((1 << bits) - 1)))
    )
