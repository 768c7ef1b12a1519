"""Persistent tables shared by the ingest streams and batch jobs."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.sources.catalog import MESSAGES
from orderweir.tables import COMMIT_COLUMN, BatchTable, KeyedTable

POSITION_SCHEMA = "topic string, partition_id int, msg_offset bigint"
CONTENT_SCHEMA = "customerId int, orderId string, createdAt string, client string"
RECORD_SCHEMA = f"{CONTENT_SCHEMA}, packetProcessingTime string, {POSITION_SCHEMA}, msg_ts timestamp"

Precedence = Literal["position", "time", "arrival"]
ORDER_BY = {
    "position": POSITION_COLUMNS,
    "time": ("msg_ts", *POSITION_COLUMNS),
    "arrival": (COMMIT_COLUMN, *POSITION_COLUMNS),
}


def open_order_table(
    spark: SparkSession,
    path: str,
    key: str = "customerId",
    precedence: Precedence = "position",
) -> KeyedTable:
    """Open the table of the latest order record per `key`. `precedence` defines "latest":

    - position: highest (topic, partition, offset). Replays are deterministic.
    - time: highest message timestamp, so a late message cannot overwrite a newer one.
    - arrival: most recent micro-batch, matching an index that is written in arrival order.
    """
    return KeyedTable(spark, path, RECORD_SCHEMA, [key], ORDER_BY[precedence])


def open_counted_order_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the table of each customer's latest order by position and their `orders_seen` count."""

    def merge(df: DataFrame) -> DataFrame:
        record = struct(
            *[c for c in df.columns if c not in ("customerId", "orders_seen")]
        )
        merged_df = df.groupBy("customerId").agg(
            max_by(record, struct(*POSITION_COLUMNS)).alias("last"),
            F.sum("orders_seen").alias("orders_seen"),
        )
        return merged_df.select("customerId", "last.*", "orders_seen")

    return BatchTable(
        spark, path, f"{RECORD_SCHEMA}, orders_seen bigint", merge, "counted-orders"
    )


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of rejected messages, stored byte for byte for replay, with a `reason`."""
    schema = f"{MESSAGES.schema}, reason string, customer_text string"
    return KeyedTable(spark, path, schema, POSITION_COLUMNS, [COMMIT_COLUMN])


def open_document_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table modeling a search index. Any order supersedes a document with no position."""
    schema = f"doc_id string, routing string, doc_body string, {POSITION_SCHEMA}"
    return KeyedTable(spark, path, schema, ["doc_id"], POSITION_COLUMNS)
