"""Range-partition a table into size-balanced shards using sampled split points, in pure Spark SQL.

Keys are sampled in proportion to record size, and the sample's quantiles split the key space into
many more ranges than shards. Range sizes are then measured exactly, oversized ranges are resampled
and split, and consecutive ranges are grouped into shards. Smaller groups form the partitions of
the single shuffle, so no task holds a whole shard. One row per range is collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    greatest,
    lag,
    lit,
    lpad,
    octet_length,
    row_number,
    shiftrightunsigned,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from orderweir.llm.frames import unused_column_name
from orderweir.session import get_shuffle_partitions
from orderweir.storage import materialize

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 8
# Upper bound on the target range size. Ranges grow beyond it once there are `MAX_RANGES` of them.
RANGE_SIZE = 256 << 20
MAX_RANGES = 1 << 17

# A record's sort key (its "point") is the hash of its key followed by the hash of its id.
_HASH_BYTES = 8
_POINT_BYTES = 2 * _HASH_BYTES


@dataclass(frozen=True)
class _Range:
    """Total size and row count for sort keys from `start` up to the next range."""

    start: bytes
    size: int
    rows: int


def text_size(text_col: str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 if null) plus a separator byte."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + 1


def assign_shards(
    records: DataFrame,
    num_shards: int,
    size: Column,
    key_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, a contiguous zero-based row index within the shard.

    A shard's total `size` differs from the mean by at most about 1/64, or by its largest record.
    Records are ordered by key hash, then id hash. Equal keys are therefore adjacent, and are split
    only if their combined size exceeds a range. The assignment is deterministic, and the result is
    partitioned and sorted by shard and slot.

    Null keys and ids are treated as ordinary values, and a null size or one below 1 counts as 1.
    Rows with the same key and id get consecutive slots in one shard. Small inputs may leave shards
    empty, and empty input returns no rows. Existing `shard` or `slot` columns are overwritten.
    """
    if not 1 <= num_shards <= MAX_RANGES:
        raise ValueError(f"the number of shards must be from 1 to {MAX_RANGES}")
    sort_key = concat(_hash_bytes(key_col), _hash_bytes(id_col))
    weight = greatest(size.cast("long"), lit(1))
    keys_df = materialize(
        records.select(sort_key.alias("point"), weight.alias("size")), "shard-keys"
    )
    ranges = _compute_balanced_ranges(keys_df, num_shards)

    range_col, assignment_col, partition_col = (
        unused_column_name(records, prefix) for prefix in ("range", "place", "task")
    )
    spark = records.sparkSession
    total_size = sum(r.size for r in ranges)
    num_partitions = min(
        len(ranges),
        max(get_shuffle_partitions(spark), math.ceil(total_size / RANGE_SIZE)),
    )
    assignments = pa.table(
        {
            range_col: range(len(ranges)),
            assignment_col: _assign_ranges_to_shards(ranges, num_shards),
        }
    )
    row_offset = (
        row_number().over(
            Window.partitionBy(partition_col, range_col).orderBy(sort_key)
        )
        - 1
    )
    return (
        records.withColumn(range_col, _range_index(sort_key, [r.start for r in ranges]))
        .withColumn(
            partition_col, (col(range_col) * (num_partitions / len(ranges))).cast("int")
        )
        .repartitionById(num_partitions, partition_col)
        .join(broadcast(spark.createDataFrame(assignments)), range_col)
        .withColumns(
            {
                "shard": col(assignment_col).shard.cast("int"),
                "slot": col(assignment_col).slot + row_offset,
            }
        )
        .drop(range_col, assignment_col, partition_col)
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> None:
    """Write documents to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(docs, num_shards, text_size(text_col), text_col, id_col)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_balanced_ranges(keys_df: DataFrame, num_shards: int) -> list[_Range]:
    """Start from one range and split oversized ranges until none remain or none can be split."""
    ranges = _measure_ranges(keys_df, [bytes(_POINT_BYTES)])
    total_size = ranges[0].size
    target_count = min(
        max(num_shards * RANGES_PER_SHARD, total_size / RANGE_SIZE), MAX_RANGES
    )
    target_size = math.ceil(total_size / target_count)
    while oversized := [
        i for i, r in enumerate(ranges) if r.size > 2 * target_size and r.rows > 1
    ]:
        starts = [r.start for r in ranges]
        new_starts = sorted(
            {*starts, *_sample_split_points(keys_df, starts, oversized, target_size)}
        )
        if new_starts == starts:
            break
        ranges = _measure_ranges(keys_df, new_starts)
    return ranges


def _measure_ranges(keys_df: DataFrame, starts: list[bytes]) -> list[_Range]:
    totals = keys_df.groupBy(_range_index(col("point"), starts)).agg(
        F.sum("size"), count("*")
    )
    stats_by_range = {i: (size, row_count) for i, size, row_count in totals.collect()}
    return [
        _Range(start, *stats_by_range.get(i, (0, 0))) for i, start in enumerate(starts)
    ]


def _sample_split_points(
    keys_df: DataFrame, starts: list[bytes], oversized: list[int], target_size: int
) -> list[bytes]:
    """Estimate split points every `target_size` in oversized ranges from a size-weighted sample.

    Ranges still oversized after the first pass are sampled at a higher rate so that they converge.
    """
    sample_interval = target_size / SAMPLES_PER_RANGE ** (1 if len(starts) == 1 else 2)
    uniform_hash = shiftrightunsigned(xxhash64("point", lit(len(starts))), 11) / float(
        1 << 53
    )
    window = Window.partitionBy("range").orderBy("point")
    quantile = floor((F.sum("weight").over(window) - col("weight") / 2) / target_size)
    splits_df = (
        keys_df.filter(uniform_hash * sample_interval < col("size"))
        .withColumn("range", _range_index(col("point"), starts))
        .filter(expr(f"range IN ({', '.join(map(str, oversized))})"))
        .groupBy("range", "point")
        .agg(F.sum(greatest("size", lit(sample_interval))).alias("weight"))
        .withColumn("quantile", quantile)
        .withColumn("is_cut", col("quantile") > lag("quantile").over(window))
        .filter("is_cut")
    )
    # Place a key's first split before all its records; only later splits separate them.
    split_points = []
    seen_keys = {start[:_HASH_BYTES] for start in starts}
    for sort_key in sorted(
        bytes(row.point) for row in splits_df.select("point").collect()
    ):
        key_hash = sort_key[:_HASH_BYTES]
        split_points.append(
            sort_key if key_hash in seen_keys else key_hash + bytes(_HASH_BYTES)
        )
        seen_keys.add(key_hash)
    return split_points


def _assign_ranges_to_shards(
    ranges: list[_Range], num_shards: int
) -> list[dict[str, int]]:
    """Return each range's shard (the one containing its midpoint) and first slot."""
    total_size = max(1, sum(r.size for r in ranges))
    assignments = []
    cumulative_size = 0
    rows_per_shard = [0] * num_shards
    for r in ranges:
        shard = min(
            num_shards - 1,
            (2 * cumulative_size + r.size) * num_shards // (2 * total_size),
        )
        assignments.append({"shard": shard, "slot": rows_per_shard[shard]})
        cumulative_size += r.size
        rows_per_shard[shard] += r.rows
    return assignments


def _range_index(sort_key: Column, starts: list[bytes]) -> Column:
    """Binary search `starts` for the index of the last entry less than or equal to `sort_key`."""
    packed_starts = lit(b"".join(starts))
    steps = lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(low: Column, step: Column) -> Column:
            start = substr(
                packed_starts, (low + step) * _POINT_BYTES + 1, lit(_POINT_BYTES)
            )
            return when(
                (low + step < len(starts)) & (start <= target), low + step
            ).otherwise(low)

        return aggregate(steps, lit(0), advance)

    # Wrap the sort key in an array so it is evaluated once rather than at every step.
    return transform(array(sort_key), binary_search)[0]


def _hash_bytes(name: str) -> Column:
    return unhex(lpad(F.hex(xxhash64(name)), 2 * _HASH_BYTES, "0"))
