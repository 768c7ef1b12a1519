"""User-defined transformation steps applied when converting messages to order records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderweir.operators.fields import FieldMapping
from orderweir.operators.orders import (
    ORDER_FIELDS,
    RECORD_COLUMNS,
    RECORD_FIELD_NAMES,
    OnBadId,
    extract_payload_fields,
    to_records,
    validate_orders,
)
from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.operators.user_code import (
    BatchTransform,
    run_sql_stages,
    transform_partitions,
)

MESSAGE_METADATA_COLUMNS = (*POSITION_COLUMNS, "msg_ts")


@dataclass(frozen=True)
class UserSteps:
    """Optional transformations that a job runs before order validation. Empty by default.

    1. `fields` adds payload fields or overrides the source of the four standard ones.
    2. `sql` lists `(name, SQL)` stages that start from the view `fields`, which holds the position,
       `msg_ts` and each field as a string.
    3. `code` receives each partition's Arrow batches and yields batches matching `schema`.

    The output must retain the position, `msg_ts` and the four standard fields, under their payload
    or record names. Any additional column becomes part of the stored order and its document.
    """

    fields: FieldMapping = field(default_factory=dict)
    sql: Sequence[tuple[str, str]] = ()
    code: BatchTransform | None = None
    schema: str | None = None

    def __post_init__(self):
        if (self.code is None) != (self.schema is None):
            raise ValueError("partition code and its output schema go together")

    def records(
        self, messages: DataFrame, on_bad_id: OnBadId, clock: datetime | None = None
    ) -> DataFrame:
        """Build records like `build_order_records`, applying these steps before validation."""
        df = extract_payload_fields(
            messages, MESSAGE_METADATA_COLUMNS, {**ORDER_FIELDS, **self.fields}
        )
        if self.sql:
            df = run_sql_stages(df, self.sql, "fields")
        if self.code:
            df = transform_partitions(df, self.code, self.schema)
        df = df.withColumnsRenamed(
            {
                record_name: payload_name
                for payload_name, record_name in RECORD_FIELD_NAMES.items()
            }
        )
        if missing_or_ambiguous := [
            name
            for name in (*MESSAGE_METADATA_COLUMNS, *RECORD_FIELD_NAMES)
            if df.columns.count(name) != 1
        ]:
            raise ValueError(
                f"the user steps must leave one column for: {', '.join(missing_or_ambiguous)}"
            )
        normalized_df = df.withColumn("customer_id", col("customer_id").cast("string"))
        return to_records(validate_orders(normalized_df, on_bad_id), clock)


def get_added_columns(records: DataFrame) -> StructType:
    """Return the schema of the columns that user steps added to order records."""
    return StructType(
        [
            column
            for column in records.schema
            if column.name not in MESSAGE_METADATA_COLUMNS + RECORD_COLUMNS
        ]
    )
