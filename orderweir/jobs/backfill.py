"""Backfill keyed tables from stored data, using the same rules as the streaming jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, contains, lit

from orderweir.operators.fields import (
    FieldMapping,
    get_field_sources,
    drop_null_payloads,
)
from orderweir.operators.orders import (
    ORDER_FIELDS,
    REQUIRED_FIELDS,
    OnBadId,
    build_order_records,
    extract_payload_fields,
    to_records,
    validate_orders,
)
from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.sources import Archive
from orderweir.tables import KeyedTable


def backfill(
    archive: Archive,
    table: KeyedTable,
    *,
    clock: datetime | None = None,
    on_bad_id: OnBadId = "fail",
) -> None:
    """Rebuild an order table (see `open_order_table`) from a full archive, overwriting its data.

    Readers see the old data until the write completes, and a stream can continue from the result.
    """
    table.replace(
        build_order_records(archive.read(table.spark), on_bad_id=on_bad_id, clock=clock)
    )


def reingest(
    messages: DataFrame,
    table: KeyedTable,
    mapping: FieldMapping,
    clock: datetime | None = None,
) -> KeyedTable:
    """Upsert orders that lack a required field but are valid under an alternative field mapping.

    `mapping` overrides the source keys for each field, for example
    `{"customer_id": ["customer_id", "customerId"]}`. A recovered order keeps its position and
    timestamp, so it never overwrites a later order in a table ordered by either. Returns the table
    with an additional `recovered` column, which is true for these orders and null otherwise.
    """
    default_mapping = {f"usual_{name}": name for name in REQUIRED_FIELDS}
    # Only parse payloads that contain a fallback key, or an escape sequence that could encode one.
    is_candidate = contains("msg_value", lit(b"\\"))
    for name, source_keys in mapping.items():
        for fallback_key in set(get_field_sources(source_keys)) - {name}:
            is_candidate |= contains("msg_value", lit(fallback_key.encode()))
    fields = extract_payload_fields(
        drop_null_payloads(messages).filter(is_candidate),
        (*POSITION_COLUMNS, "msg_ts"),
        {**ORDER_FIELDS, **mapping, **default_mapping},
    )
    was_dropped = concat(*default_mapping).isNull()
    records = to_records(validate_orders(fields.filter(was_dropped), "drop"), clock)
    extended_table = table.with_columns("recovered boolean")
    extended_table.upsert(records.withColumn("recovered", lit(True)))
    return extended_table


def load_documents(documents: DataFrame, table: KeyedTable) -> None:
    """Append an index export to a document table (see `open_document_table`).

    Documents written from orders are not overwritten.
    """
    table.append(documents.withColumns({name: lit(None) for name in POSITION_COLUMNS}))
