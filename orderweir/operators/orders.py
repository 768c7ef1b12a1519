"""Order parsing and validation rules shared by streams, backfills and analyses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from orderweir.functions.json_values import is_json_object
from orderweir.functions.text import strict_int, utf8_text
from orderweir.operators.fields import (
    FieldMapping,
    decode_envelope,
    drop_null_payloads,
    extract_json_fields,
    drop_incomplete_rows,
    with_processing_time,
)
from orderweir.operators.keyed import latest_per_key
from orderweir.operators.positions import POSITION_COLUMNS

# Maps each extracted payload key to its field name in records and documents.
RECORD_FIELD_NAMES = {
    "customer_id": "customerId",
    "order_id": "orderId",
    "created_at": "createdAt",
    "client": "client",
}
PROCESSING_TIME = "packetProcessingTime"
REQUIRED_FIELDS = ("customer_id", "order_id")

ORDER_FIELDS = {name: name for name in RECORD_FIELD_NAMES}
RECORD_COLUMNS = (*RECORD_FIELD_NAMES.values(), PROCESSING_TIME)

OnBadId = Literal["fail", "drop"]


def extract_payload_fields(
    messages: DataFrame,
    keep: Sequence[str] = POSITION_COLUMNS,
    fields: FieldMapping = ORDER_FIELDS,
) -> DataFrame:
    """Extract the order fields as strings; all are null for a tombstone or malformed payload."""
    return extract_json_fields(
        decode_envelope(messages, keep), "value_text", fields, keep
    )


def valid_customer_id() -> Column:
    """Return a valid order's customer id, else null. Use on `extract_payload_fields` output."""
    return when(col("order_id").isNotNull(), strict_int(col("customer_id"), "null"))


def validate_orders(fields: DataFrame, on_bad_id: OnBadId) -> DataFrame:
    """Keep rows that have both ids and cast `customer_id` to an integer.

    `on_bad_id` controls whether a customer id that is not a strict integer fails the query or
    drops the row.
    """
    complete_df = drop_incomplete_rows(fields, REQUIRED_FIELDS)
    if on_bad_id == "fail":
        # Spark may evaluate a downstream filter on the customer id before the order id null check.
        # Guard the cast so that incomplete messages still cannot fail the query.
        raw_customer_id = when(col("order_id").isNotNull(), col("customer_id"))
        return complete_df.withColumn("customer_id", strict_int(raw_customer_id))
    if on_bad_id == "drop":
        typed_df = complete_df.withColumn(
            "customer_id", strict_int(col("customer_id"), "null")
        )
        return drop_incomplete_rows(typed_df, ["customer_id"])
    raise ValueError(f"on_bad_id must be 'fail' or 'drop', not {on_bad_id!r}")


def get_valid_orders(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the position, order fields and `extra_cols` of each stored row with a valid order."""
    return validate_orders(
        extract_payload_fields(
            drop_null_payloads(messages), (*POSITION_COLUMNS, *extra_cols)
        ),
        "drop",
    )


def get_latest_orders(messages: DataFrame) -> DataFrame:
    """Return each customer's latest valid order by position, which is the expected index state."""
    return latest_per_key(get_valid_orders(messages), ["customer_id"], POSITION_COLUMNS)


def to_records(orders: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Rename validated order columns to their document field names and add the processing time."""
    return with_processing_time(
        orders.withColumnsRenamed(RECORD_FIELD_NAMES), PROCESSING_TIME, clock
    )


def build_order_records(
    messages: DataFrame, *, on_bad_id: OnBadId = "fail", clock: datetime | None = None
) -> DataFrame:
    """Convert messages to typed, timestamped records in one stage, with no shuffle or Python UDFs.

    Each record retains its position and `msg_ts` so that sinks can identify the latest one.
    """
    # Tombstones are dropped by the id check. A filter on the payload would be pushed down into the
    # Parquet scan, and the rows skipped there would be missing from the stream's input metrics.
    fields = extract_payload_fields(messages, (*POSITION_COLUMNS, "msg_ts"))
    return to_records(validate_orders(fields, on_bad_id), clock)


def classify_messages(
    messages: DataFrame, fields: FieldMapping = ORDER_FIELDS
) -> DataFrame:
    """Add the order fields as strings and a rejection `reason`, which is null for valid orders."""
    customer_id = col("customer_id")
    order_id = col("order_id")
    # Only payloads missing both ids are parsed a second time.
    is_malformed = (
        customer_id.isNull()
        & order_id.isNull()
        & ~is_json_object(utf8_text(col("msg_value")))
    )
    reason = (
        when(col("msg_value").isNull(), "null_payload")
        .when(is_malformed, "malformed")
        .when(customer_id.isNull(), "missing_customer_id")
        .when(order_id.isNull(), "missing_order_id")
        .when(strict_int(customer_id, "null").isNull(), "bad_customer_id")
    )
    return extract_payload_fields(messages, messages.columns, fields).withColumn(
        "reason", reason
    )
