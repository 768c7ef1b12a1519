"""Convert rows of any schema to search documents, index actions and bulk requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    raise_error,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from orderweir.functions.json_values import to_json_document
from orderweir.functions.numbers import floor_div
from orderweir.functions.text import named
from orderweir.functions.times import iso_gmt, iso_gmt_of_wall_time
from orderweir.operators.ordered import compute_chunk_id, with_row_number_and_neighbours
from orderweir.operators.orders import RECORD_COLUMNS
from orderweir.operators.positions import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    deduplicate_messages,
)

BULK_SIZE = 50


def validate_bulk_size(size: int) -> None:
    """Raise ValueError if the bulk size is less than 1."""
    if size < 1:
        raise ValueError(f"the bulk size must be at least 1, not {size}")


def _normalize_field(field: StructField) -> Column:
    value = named(field.name)
    match field.dataType:
        case IntegerType():
            value = value.cast("long")
        case FloatType():
            value = value.cast("double")
        case TimestampType():
            value = iso_gmt(value)
        case TimestampNTZType() | DateType():
            value = iso_gmt_of_wall_time(value)
    return value.alias(field.name)


def normalize_types(df: DataFrame) -> DataFrame:
    """Convert top-level columns to document types, based only on the schema.

    Widens int to bigint and float to double, and formats timestamps and dates as ISO strings in GMT.
    All other types, including nested values, are unchanged.
    """
    return df.select(*map(_normalize_field, df.schema))


def row_to_document(df: DataFrame, fields: Sequence[str] | None = None) -> Column:
    """Serialise `fields` (all columns by default) to a JSON document with normalised types."""
    return to_json_document(
        *[_normalize_field(df.schema[name]) for name in fields or df.columns]
    )


def require_integer_key(df: DataFrame, key: str) -> None:
    """Raise an error unless the `key` column exists and has an integer type."""
    if key not in df.columns:
        raise ValueError(f"the key column {key!r} is missing")
    data_type = df.schema[key].dataType
    if not isinstance(data_type, IntegralType):
        raise TypeError(
            f"the key column {key!r} is {data_type.simpleString()}, not an integer"
        )


def action_columns(
    index: str, doc_id: Column, body: Column, doc_type: str | None = None
) -> list[Column]:
    """Return the columns of an index action, using the document id as the routing key."""
    return [
        lit(index).alias("index_name"),
        lit(doc_type).cast("string").alias("doc_type"),
        doc_id.alias("doc_id"),
        doc_id.alias("routing"),
        body.alias("body"),
    ]


def build_index_actions(
    df: DataFrame,
    index: str,
    key: str,
    *,
    fields: Sequence[str] | None = None,
    doc_type: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one index action per row, with the integer `key` as document id and routing key.

    A null key raises an error, because the index would auto-generate an id for it. `doc_type` is for
    clusters that still use mapping types.
    """
    require_integer_key(df, key)
    doc_id = coalesce(named(key).cast("string"), raise_error(f"a row has no {key}"))
    return df.select(
        *keep, *action_columns(index, doc_id, row_to_document(df, fields), doc_type)
    )


def build_order_actions(
    records: DataFrame,
    index: str,
    doc_type: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build index actions for order records: one document per customer, without broker columns."""
    return build_index_actions(
        records,
        index,
        "customerId",
        fields=RECORD_COLUMNS,
        doc_type=doc_type,
        keep=keep,
    )


def request_lines() -> Column:
    """Format an index action as the two newline-terminated NDJSON lines used in a bulk request."""
    metadata = struct(
        col("index_name").alias("_index"),
        col("doc_type").alias("_type"),
        col("doc_id").alias("_id"),
        "routing",
    )
    header = to_json(struct(metadata.alias("index")), {"ignoreNullFields": "true"})
    return concat(header, lit("\n"), "body", lit("\n"))


def build_bulk_requests(
    records: DataFrame, index: str, size: int = BULK_SIZE, doc_type: str | None = None
) -> DataFrame:
    """Batch each partition's order records, in offset order, into bulk requests of `size` actions.

    Records are deduplicated first. The last request in a partition may contain fewer actions.
    """
    validate_bulk_size(size)
    deduped_df = deduplicate_messages(
        records.select(*POSITION_COLUMNS, *RECORD_COLUMNS)
    )
    numbered_df = with_row_number_and_neighbours(
        deduped_df, PARTITION_COLUMNS, compute_chunk_id("msg_offset"), ["msg_offset"]
    )
    actions_df = build_order_actions(
        numbered_df, index, doc_type, keep=(*POSITION_COLUMNS, "row_no")
    )
    bulk_item = struct("msg_offset", "doc_id", request_lines().alias("lines"))
    batches_df = actions_df.groupBy(
        *PARTITION_COLUMNS, floor_div(col("row_no") - 1, size).alias("bulk_no")
    ).agg(sort_array(collect_list(bulk_item)).alias("members"))
    return batches_df.select(
        *PARTITION_COLUMNS,
        "bulk_no",
        F.size("members").alias("actions"),
        array_min("members.msg_offset").alias("first_offset"),
        array_max("members.msg_offset").alias("last_offset"),
        col("members.doc_id").alias("doc_ids"),
        array_join("members.lines", "").alias("request"),
    )
