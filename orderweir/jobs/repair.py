"""Batch jobs that build index actions for documents that previous runs failed to write.

The actions are written to Parquet so they can be reviewed before being passed to `BulkSink.write`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderweir.analysis.coverage import skipped_orders
from orderweir.analysis.writes import rejected_documents
from orderweir.operators.documents import build_order_actions
from orderweir.operators.orders import get_latest_orders, to_records
from orderweir.storage import materialize


def redrive_failed_writes(
    write_log: DataFrame,
    messages: DataFrame,
    index: str,
    actions_path: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write actions for the latest order of each customer whose last logged write was rejected.

    Returns each rejected document joined to that order. Order columns are null if the feed has
    no order for the customer.
    """
    orders_df = get_latest_orders(messages).withColumn(
        "doc_id", col("customer_id").cast("string")
    )
    rejected_df = materialize(
        rejected_documents(write_log).join(orders_df, "doc_id", "left"), "rejected"
    )
    _write_actions(
        rejected_df.filter(col("order_id").isNotNull()), index, actions_path, as_of
    )
    return rejected_df


def recover_skipped_orders(
    messages: DataFrame,
    reports: DataFrame,
    index: str,
    actions_path: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return all skipped orders, writing actions for those still the latest for their customer."""
    skipped_df = materialize(skipped_orders(messages, reports), "skipped")
    _write_actions(skipped_df.filter("is_current"), index, actions_path, as_of)
    return skipped_df


def _write_actions(
    orders: DataFrame, index: str, path: str, as_of: datetime | None
) -> None:
    build_order_actions(to_records(orders, as_of), index).write.parquet(path)
