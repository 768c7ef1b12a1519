"""Ordered window functions for skewed groups that are too large for one task.

A window partitioned by key sorts a whole group in a single task, and one broker partition or
one customer can be a third of the feed. These operators split each group into ordered chunks and
run the group-wide window over one summary row per chunk. Values from preceding and following
chunks are unioned back in as synthetic boundary rows, and regular windows run within each chunk.

`chunk` must be non-decreasing in `order_by`. It is derived from the row values, so chunk
boundaries are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    first,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from orderweir.operators.positions import AggregateSpec, get_aggregate_inputs

CHUNK_BITS = 14
MAX_HOT_KEYS = 10_000

_BEFORE, _INSIDE, _AFTER = -1, 0, 1


def compute_chunk_id(order_col: str) -> Column:
    """Return a chunk id that buckets an integer ordering column into fixed-width ranges."""
    return shiftright(order_col, CHUNK_BITS)


def flag_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set `is_busy` on rows whose key is frequent enough to need chunking. `rows` is read twice.

    At most `MAX_HOT_KEYS` keys are flagged, which bounds the broadcast. Any other key fits in one
    chunk or accounts for less than 1 / `MAX_HOT_KEYS` of all rows.
    """
    key_counts = rows.groupBy(*keys).count().filter(col("count") > 1 << CHUNK_BITS)
    hot_keys = key_counts.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)
    hot_key_flags = broadcast(hot_keys.select(*keys, lit(True).alias("is_busy")))
    return rows.join(hot_key_flags, list(keys), "left")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order_by: Sequence[Column | str],
    *,
    tasks: int | None = None,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add running sums, minima or maxima within each key.

    For each entry in `aggregates`, the column `name` covers rows up to and including the current
    row, and `name_overall` covers the whole group. `rows` is read twice.

    `tasks` sets the number of partitions for the sort. Spark sizes partitions by compressed bytes,
    so highly compressible data can otherwise put too many rows in each task.
    """
    chunked_df = rows.withColumns(
        {**get_aggregate_inputs(aggregates), "_chunk": chunk, "_side": lit(_INSIDE)}
    )
    group_window = Window.partitionBy(*keys).orderBy("_chunk")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunk_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("_side", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    chunk_aggs = []
    boundary_cols = {"_side": lit(_BEFORE)}
    result_cols = {}
    for name, (agg_fn, _) in aggregates.items():
        overall_col = f"{name}_overall"
        chunk_aggs.append(agg_fn(name).alias(name))
        boundary_cols |= {
            name: agg_fn(name).over(preceding_window),
            overall_col: agg_fn(name).over(full_window),
        }
        result_cols |= {
            name: agg_fn(name).over(chunk_window),
            overall_col: first(overall_col).over(chunk_window),
        }
    boundary_df = (
        chunked_df.groupBy(*keys, "_chunk").agg(*chunk_aggs).withColumns(boundary_cols)
    )
    combined_df = chunked_df.unionByName(boundary_df, allowMissingColumns=True)
    if tasks:
        combined_df = combined_df.repartition(tasks, *keys, "_chunk")
    return _apply_window_columns(combined_df, result_cols)


def with_row_number_and_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order_by: Sequence[str],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based `row_no` within each key, plus lag and lead values of the given columns.

    The structs `previous` and `following` hold the named columns of the previous and next row.
    Each is null when there is no such row, and omitted if no columns are requested.

    When most groups are small, give their rows a null `chunk` to skip the per-chunk summaries.
    """
    sort_key = struct(*order_by)
    group_window = Window.partitionBy(*keys).orderBy("_chunk")
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("_side", *order_by)

    initial_cols = {"_chunk": chunk, "_side": lit(_INSIDE), "row_no": lit(1)}
    chunk_aggs = [F.sum("row_no").alias("row_no")]
    boundary_cols = {
        "row_no": F.sum("row_no").over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    }
    result_cols = {
        "row_no": F.sum("row_no").over(
            chunk_window.rowsBetween(Window.unboundedPreceding, 0)
        )
    }
    boundary_sides = [when(col("row_no").isNotNull(), _BEFORE)]
    if previous:
        initial_cols["previous"] = struct(*previous)
        chunk_aggs.append(max_by("previous", sort_key).alias("previous"))
        boundary_cols["previous"] = lag("previous").over(group_window)
        result_cols["previous"] = lag("previous").over(chunk_window)
    if following:
        initial_cols["following"] = struct(*following)
        chunk_aggs.append(min_by("following", sort_key).alias("following"))
        boundary_cols["following"] = lead("following").over(group_window)
        result_cols["following"] = lead("following").over(chunk_window)
        boundary_sides.append(when(col("following").isNotNull(), _AFTER))

    chunked_df = rows.withColumns(initial_cols)
    boundary_df = (
        chunked_df.filter(col("_chunk").isNotNull())
        .groupBy(*keys, "_chunk")
        .agg(*chunk_aggs)
        .withColumns(boundary_cols)
        .withColumn("_side", explode(array(*boundary_sides)))
        .filter(col("_side").isNotNull())
    )
    return _apply_window_columns(
        chunked_df.unionByName(boundary_df, allowMissingColumns=True), result_cols
    )


def _apply_window_columns(
    combined_df: DataFrame, result_cols: dict[str, Column]
) -> DataFrame:
    return (
        combined_df.withColumns(result_cols)
        .filter(col("_side") == _INSIDE)
        .drop("_chunk", "_side")
    )
