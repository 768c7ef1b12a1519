"""Compact the accumulated batches of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from orderweir.functions.text import named
from orderweir.tables import KeyedTable


def compact_and_report(table: KeyedTable) -> DataFrame:
    """Compact a table and return the remaining rows with a `rows_removed` count per key."""
    join_key = struct(*map(named, table.keys)).alias("_key")
    removed_counts = (
        table.stored().groupBy(join_key).agg((count("*") - 1).alias("rows_removed"))
    )
    table.compact()
    return (
        table.read()
        .select("*", join_key)
        .join(removed_counts, "_key", "left")
        .drop("_key")
    )
