"""Row-level transformations that extract fields from broker records, for batch and streaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, json_tuple

from orderweir.functions.text import named, utf8_text
from orderweir.functions.times import timestamp_literal, iso_gmt
from orderweir.operators.positions import POSITION_COLUMNS

# Maps each output column to one source, or to several that are coalesced in order.
FieldMapping = Mapping[str, str | Sequence[str]]


def get_field_sources(sources: str | Sequence[str]) -> Sequence[str]:
    """Return the sources of a field mapping entry as a sequence, in priority order."""
    return [sources] if isinstance(sources, str) else sources


def decode_envelope(
    messages: DataFrame, keep: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Decode the binary key and payload as UTF-8 into `key_text` and `value_text`."""
    return messages.select(
        *keep,
        utf8_text(col("msg_key")).alias("key_text"),
        utf8_text(col("msg_value")).alias("value_text"),
    )


def drop_null_payloads(messages: DataFrame) -> DataFrame:
    """Drop tombstones (null payloads). Empty payloads are kept."""
    return messages.filter(col("msg_value").isNotNull())


def map_columns(
    df: DataFrame, mapping: FieldMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Project the `keep` columns, then each column of `mapping` under its new name."""
    return df.select(
        *map(named, keep),
        *[
            coalesce(*map(named, get_field_sources(sources))).alias(name)
            for name, sources in mapping.items()
        ],
    )


def extract_json_fields(
    df: DataFrame, json_col: str, fields: FieldMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract top-level JSON keys as string columns, parsing each row once.

    Keys must match exactly. A missing key, JSON null, or input that is not a complete JSON object
    yields null. For duplicate keys, the last non-null value is used.
    """
    # JSON keys are case-sensitive but column names are not, so use numbered aliases to avoid collisions.
    keys = dict.fromkeys(
        key for sources in fields.values() for key in get_field_sources(sources)
    )
    aliases = {key: f"_field_{index}" for index, key in enumerate(keys)}
    parsed_df = df.select(
        *map(named, keep),
        json_tuple(named(json_col), *aliases).alias(*aliases.values()),
    )
    mapping = {
        name: [aliases[key] for key in get_field_sources(sources)]
        for name, sources in fields.items()
    }
    return map_columns(parsed_df, mapping, keep)


def drop_incomplete_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `required_cols`. Empty strings and NaN are kept."""
    for name in required_cols:
        df = df.filter(named(name).isNotNull())
    return df


def with_processing_time(
    df: DataFrame, name: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add `timestamp` as an ISO string column, defaulting to the query or micro-batch start time."""
    return df.withColumn(
        name,
        iso_gmt(timestamp_literal(timestamp) if timestamp else current_timestamp()),
    )
