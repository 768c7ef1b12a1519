"""Select rows by key and ordering, matching the semantics of a whole-document upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from orderweir.functions.text import named
from orderweir.operators.joins import with_group_totals
from orderweir.storage import materialize


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, for a batch or streaming DataFrame.

    Null is a valid key, and nulls sort first. Values are never filled in from older rows. Partial
    aggregation means that even a hot key shuffles only one row per task.
    """
    if not keys or not order_by:
        raise ValueError("latest_per_key needs at least one key and one order column")
    value_cols = [named(name) for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*map(named, order_by)))
    latest_df = rows.groupBy(*map(named, keys)).agg(latest.alias("_latest"))
    return latest_df.select(
        *[
            named(name) if name in keys else col("_latest")[name].alias(name)
            for name in rows.columns
        ]
    )


def rows_since_last_reset(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], is_reset: Column
) -> DataFrame:
    """Return the deduplicated rows that follow each key's last reset row.

    The reset row is attached as the struct `last_reset`. A key with no reset keeps all its rows,
    with a null `last_reset`. Keys must not be null, and rows tied on `order_by` must be duplicates.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    # All resets of a key fall into one group, so only one per task is shuffled.
    deduped_df = rows.groupBy(
        *keys, when(~is_reset, struct(*order_by)).alias("_place")
    ).agg(F.max(struct(*order_by, *value_cols)).alias("_row"))
    last_reset = F.max(when(col("_place").isNull(), col("_row")))
    return (
        with_group_totals(
            materialize(deduped_df, "resets"), keys, ["_place"], last_reset=last_reset
        )
        .filter(col("last_reset").isNull() | (col("_row") > col("last_reset")))
        .select(*keys, "_row.*", "last_reset")
    )
