"""Stateful streaming operators that never drop late data."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    shiftright,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderweir.operators.keyed import latest_per_key
from orderweir.operators.positions import PARTITION_COLUMNS

_BLOCK_BITS = 14
_BLOCK_SIZE = 1 << _BLOCK_BITS


def deduplicate_message_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate messages by partition and offset, however late the duplicates arrive.

    `dropDuplicates` would keep one state row per message indefinitely. This keeps one compressed
    bitmap per block of offsets, and a fully consumed block takes a few dozen bytes.
    Rows pass through pandas, so select the required columns first; bigint columns must not be null.
    """
    # pandas would convert timestamps to local time, which is ambiguous when daylight saving ends.
    timestamp_cols = [
        name for name, data_type in stream_df.dtypes if data_type == "timestamp"
    ]
    encoded_df = stream_df.withColumns(
        {name: unix_micros(name) for name in timestamp_cols}
    )
    batch_deduped_df = encoded_df.mapInArrow(_deduplicate_batches, encoded_df.schema)
    blocks_df = batch_deduped_df.withColumn(
        "_block", shiftright("msg_offset", _BLOCK_BITS)
    )
    deduped_df = blocks_df.groupBy(*PARTITION_COLUMNS, "_block").applyInPandasWithState(
        _filter_unseen_offsets,
        blocks_df.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduped_df.drop("_block").withColumns(
        {name: timestamp_micros(name) for name in timestamp_cols}
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to avoid skew from heavily repeated rows."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def _filter_unseen_offsets(
    block: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = zlib.decompress(state.get[0]) if state.exists else bytes(_BLOCK_SIZE // 8)
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
    for pdf in frames:
        bit_indices, row_indices = np.unique(
            pdf["msg_offset"].to_numpy() % _BLOCK_SIZE, return_index=True
        )
        yield pdf.iloc[row_indices[seen[bit_indices] == 0]]
        seen[bit_indices] = 1
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def _with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp. Spark checkpoints it, so it is stable across replays."""
    return stream_df.withColumn("_batch_time", current_timestamp())


def compute_running_counts(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of a micro-batch with its running `times_seen` and an `is_new` flag.

    Identical rows are partially aggregated before the shuffle, which streaming `dropDuplicates`
    does not do, so a hot row cannot overload one task. Requires update output mode.
    """
    return (
        _with_batch_time(stream_df)
        .groupBy(*stream_df.columns)
        .agg(
            count("*").alias("times_seen"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
        )
    )


def emit_latest_per_key(
    stream_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit each micro-batch's latest row per key, unless an earlier batch had a newer one.

    Rows are compared by `order_by`. State is one row per key. Requires update output mode.
    """
    latest_df = latest_per_key(_with_batch_time(stream_df), keys, order_by)
    return latest_df.where(col("_batch_time") == current_timestamp()).drop(
        "_batch_time"
    )
