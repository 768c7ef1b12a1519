"""Broadcast and salting helpers for joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod, xxhash64

from orderweir.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the lookup table has at most `max_rows` rows.

    Triggers a count and assumes narrow rows. Larger tables are returned unchanged for a shuffle join.
    """
    return broadcast(lookup_df) if lookup_df.count() <= max_rows else lookup_df


def compute_salt(df: DataFrame, salt_cols: Sequence[str]) -> Column:
    """Return a salt that scales with the shuffle partition count and is stable across task retries."""
    return pmod(xxhash64(*salt_cols), lit(4 * get_shuffle_partitions(df.sparkSession)))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    *,
    tasks: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group into one partition.

    Rows are salted by a hash of `salt_cols`. A group's aggregates are replicated only to the salts
    it uses, so small groups stay cheap and hot keys are spread across the cluster. Keys must
    not be null. `df` is read twice.

    Setting `tasks` forces a sort-merge join with that many partitions. Spark plans by size in bytes,
    so it would otherwise broadcast very narrow rows or assign too many of them to each task.
    """
    salted_df = df.withColumn("_salt", compute_salt(df, salt_cols))
    aggregated_df = salted_df.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    replicated_df = aggregated_df.withColumn("_salt", explode("_salt"))
    if tasks:
        replicated_df = replicated_df.repartition(tasks, *keys, "_salt").hint("merge")
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")
