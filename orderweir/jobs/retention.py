"""Message archive retention that preserves the messages needed to rebuild the keyed table."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from orderweir.functions.times import timestamp_literal
from orderweir.operators.joins import broadcast_if_small
from orderweir.operators.keyed import latest_per_key
from orderweir.operators.orders import get_valid_orders
from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.sources import Archive
from orderweir.storage import materialize

RETENTION = timedelta(days=30)


def expire_messages(
    spark: SparkSession,
    archive: Archive,
    target_path: str,
    retention: timedelta = RETENTION,
    as_of: datetime | None = None,
) -> Archive:
    """Write a compacted, deduplicated copy of an archive to the new directory `target_path`.

    Retains every message, valid or not, with a timestamp at or after `as_of - retention`, plus
    each customer's latest valid order by position, regardless of age. A backfill therefore
    produces the same table from either archive. The source archive is not modified.
    """
    messages = archive.read(spark)
    is_recent = col("msg_ts") >= timestamp_literal(
        (as_of or datetime.now(timezone.utc)) - retention
    )
    orders_df = get_valid_orders(messages, "msg_ts").select(
        "customer_id", *POSITION_COLUMNS, "msg_ts"
    )
    positions_df = (
        latest_per_key(orders_df, ["customer_id"], POSITION_COLUMNS)
        .filter(~is_recent)
        .select(*POSITION_COLUMNS)
    )
    positions_df = broadcast_if_small(materialize(positions_df, "current-positions"))
    compacted_df = messages.filter(~is_recent).join(
        positions_df, list(POSITION_COLUMNS), "left_semi"
    )
    retained_df = (
        messages.filter(is_recent)
        .unionByName(compacted_df)
        .dropDuplicates(list(POSITION_COLUMNS))
    )
    retained_df.write.partitionBy("topic").parquet(target_path)
    return Archive(target_path)
