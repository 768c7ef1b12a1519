"""Exact quantiles that, unlike `percentile`, never collect a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderweir.operators.ordered import compute_chunk_id, with_running_aggregates


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows by `keys`, the integer `value_col` and `split_by` as `frequency`.

    `rank` is the cumulative count of the key's non-null values in ascending order, up to and
    including the current bin. `rank_overall` is their total count.
    """
    histogram = df.groupBy(*keys, value_col, *split_by).agg(
        count("*").alias("frequency")
    )
    non_null_count = when(col(value_col).isNotNull(), col("frequency")).otherwise(0)
    return with_running_aggregates(
        histogram,
        keys,
        compute_chunk_id(value_col),
        [value_col, *split_by],
        rank=(F.sum, non_null_count),
    )


def nearest_rank(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a ranked histogram."""
    meets_target_rank = col("rank") * 100 >= col("rank_overall") * percent
    return F.min(when(meets_target_rank, col(value_col)))
