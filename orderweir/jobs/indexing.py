"""Batch jobs that build index actions from a typed table, an index export, or the order feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, lit, min_by, struct, translate, when

from orderweir.functions.text import named, strict_int
from orderweir.operators.documents import (
    BULK_SIZE,
    action_columns,
    build_bulk_requests,
    build_index_actions,
    require_integer_key,
)
from orderweir.operators.fields import extract_json_fields
from orderweir.operators.keyed import latest_per_key
from orderweir.sinks.bulk import BulkSink
from orderweir.sinks.files import write_requests
from orderweir.storage import materialize


def index_table(
    df: DataFrame,
    sink: BulkSink,
    index: str,
    *,
    key: str,
    order_by: Sequence[str],
    unkeyed_path: str,
) -> None:
    """Index the latest row per `key`, ordered by `order_by`, from a table with any schema.

    The key must be an integer column. Rows with a null key are written to `unkeyed_path`.
    """
    require_integer_key(df, key)
    df.filter(named(key).isNull()).write.parquet(unkeyed_path)
    latest_df = latest_per_key(df.filter(named(key).isNotNull()), [key], order_by)
    sink.write(build_index_actions(latest_df, index, key))


def export_bulk_requests(
    records: DataFrame, index: str, path: str, bulk_size: int = BULK_SIZE
) -> DataFrame:
    """Write order records as ready-to-send bulk request files and return one row per request."""
    requests_df = materialize(build_bulk_requests(records, index, bulk_size), "bulks")
    write_requests(requests_df, path)
    return requests_df


def rekey_documents(documents: DataFrame) -> DataFrame:
    """Add `new_doc_id` (the customer id in the body) and `outcome` to each exported document.

    One document is selected per customer, preferring one that already has the correct id, then
    the highest version, then the lowest id. Its outcome is `kept` or `moved`, and its duplicates
    are `superseded`. Documents whose body is not a valid order are `invalid`.
    """
    parsed_df = extract_json_fields(
        documents,
        "doc_body",
        {"customer": "customerId", "order": "orderId"},
        documents.columns,
    )
    customer_id = when(col("order").isNotNull(), strict_int(col("customer"), "null"))
    keyed_df = parsed_df.select(
        *documents.columns, customer_id.cast("string").alias("new_doc_id")
    )
    id_changed = col("doc_id") != col("new_doc_id")
    preferred_id = min_by(
        "doc_id", struct(id_changed, bitwise_not("doc_version"), "doc_id")
    )
    # Join the selected documents back on the unique doc_id to avoid skew on the customer key.
    selected_df = keyed_df.groupBy("new_doc_id").agg(preferred_id.alias("doc_id"))
    outcome = (
        when(col("new_doc_id").isNull(), "invalid")
        .when(col("wins").isNull(), "superseded")
        .when(id_changed, "moved")
        .otherwise("kept")
    )
    joined_df = keyed_df.join(
        selected_df.select("doc_id", lit(True).alias("wins")), "doc_id", "left"
    )
    return joined_df.select(*keyed_df.columns, outcome.alias("outcome"))


def reindex(
    documents: DataFrame, index: str, actions_path: str, rejects_path: str
) -> DataFrame:
    """Write actions that copy exported documents into a new index keyed by customer.

    Superseded and invalid documents are written to `rejects_path`. Returns every document with
    its new id and outcome.
    """
    rekeyed_df = materialize(rekey_documents(documents), "documents")
    is_selected = col("outcome").isin("kept", "moved")
    # The bulk format needs one line per body. Line breaks are only whitespace in JSON.
    body_line = translate("doc_body", "\r\n", "  ")
    actions_df = rekeyed_df.filter(is_selected).select(
        *action_columns(index, col("new_doc_id"), body_line)
    )
    actions_df.write.parquet(actions_path)
    rekeyed_df.filter(~is_selected).write.parquet(rejects_path)
    return rekeyed_df
