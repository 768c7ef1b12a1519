"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from orderweir.operators.joins import compute_salt

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The executor and its Python worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join keys to avoid skew.

    Each lookup row is replicated only for the salt values its key uses. `df` is scanned twice.
    """
    salt_col = unused_column_name(df, "salt")
    salted_df = df.withColumn(salt_col, compute_salt(df, salt_by))
    salted_lookup_df = (
        salted_df.select(*keys, salt_col).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, salt_col], "left").drop(salt_col)
