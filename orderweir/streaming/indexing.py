"""The indexing job: stream valid orders to a search cluster, one document per customer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderweir.operators.documents import build_index_actions
from orderweir.operators.keyed import latest_per_key
from orderweir.operators.orders import RECORD_COLUMNS, OnBadId
from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.operators.steps import UserSteps, get_added_columns
from orderweir.sinks.bulk import BulkSink
from orderweir.sinks.order_tables import ORDER_BY, Precedence
from orderweir.sources import MessageSource
from orderweir.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start_stream
from orderweir.streaming.state import emit_latest_per_key
from orderweir.tables import KeyedTable, current_stream_id


def start_indexing(
    spark: SparkSession,
    source: MessageSource,
    sink: BulkSink,
    index: str,
    checkpoint: str,
    *,
    steps: UserSteps = UserSteps(),
    table: KeyedTable | None = None,
    precedence: Precedence = "position",
    doc_type: str | None = None,
    on_bad_id: OnBadId = "fail",
    clock: datetime | None = None,
    name: str = "order_indexing",
    trigger: str = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Upsert each customer's latest order into `index`.

    A micro-batch sends at most one action per customer, so tasks never race on a document and a
    hot key costs one write per batch. With "position" or "time" precedence, the job keeps each
    customer's latest order in state and never sends an older one, even for out-of-order input.
    With "arrival" precedence it is stateless, and later micro-batches overwrite earlier ones.

    If `table` is given (from `open_order_table`, keyed by customer), each batch is written there
    first and the stored rows are indexed, so both hold the same orders. Columns added by `steps`
    are written to both.

    A failed step, bulk item or request fails the micro-batch, which is replayed on restart.
    """
    if table and (table.keys, table.order_by) != (
        ["customerId"],
        list(ORDER_BY[precedence]),
    ):
        raise ValueError(
            "the table must be keyed by customer, with the precedence of the index"
        )
    records = steps.records(source.stream(spark, checkpoint), on_bad_id, clock)
    added_columns = get_added_columns(records)
    fields = [*RECORD_COLUMNS, *added_columns.names]
    write_to_table = table.with_columns(added_columns).batch_writer() if table else None
    is_stateful = precedence != "arrival"
    if is_stateful:
        records = emit_latest_per_key(records, ["customerId"], ORDER_BY[precedence])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_orders = (
            batch_df
            if is_stateful
            else latest_per_key(batch_df, ["customerId"], POSITION_COLUMNS)
        )
        latest_orders = (
            write_to_table(latest_orders, batch_id) if write_to_table else latest_orders
        )
        actions = build_index_actions(
            latest_orders, index, "customerId", fields=fields, doc_type=doc_type
        )
        sink.write(actions, current_stream_id(spark), batch_id)

    mode = "update" if is_stateful else "append"
    return start_stream(
        records, process_batch, checkpoint, name=name, trigger=trigger, output_mode=mode
    )
