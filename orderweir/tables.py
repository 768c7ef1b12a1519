"""Plain Parquet tables that support exactly-once streaming writes.

Every write is a commit to a new folder. Nothing is overwritten, renamed or deleted, so a job can
fail at any point, on any file system, without corrupting the table or breaking concurrent reads.
The writer runs tiered compaction as batches accumulate, so a read opens at most a few dozen folders
for a day of two-second batches.

A table supports one writer at a time. Compaction may run concurrently with that writer.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from orderweir import storage
from orderweir.commits import (
    BATCH,
    COMMIT_COLUMN,
    MERGE,
    SNAPSHOT,
    Commit,
    CommitHistory,
    write_marker,
)
from orderweir.functions.text import named
from orderweir.operators.keyed import latest_per_key

# Number of batches merged into one commit at each tier. The largest bounds the writer's pause time.
COMPACTION_TIERS = (8, 64, 512, 4096)


class BatchTable:
    """A table that is written in atomic batches.

    `merge` reduces the rows of any set of batches to their merged result. It must give the same
    result when parts of its input are already merged. Without it, batches are unioned.
    `rule` identifies the table type and its merge logic. It is stored with the table, and opening
    the table with another rule fails, since compacting with the wrong rule would lose rows.
    With empty `tiers`, batches remain separate commits until the table is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        rule: str = "",
        partition_by: Sequence[str] = (),
        tiers: Sequence[int] = COMPACTION_TIERS,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge
        self._rule = quote(rule, safe="+")
        self._partition_by = list(partition_by)
        self._tiers = tiers

    def with_columns(self, columns: StructType | str) -> Self:
        """Return this table with additional columns, which are null in rows written without them."""
        columns = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        extended_table = copy.copy(self)
        existing_cols = self.schema.names
        extended_table.schema = StructType(
            [*self.schema, *(c for c in columns if c.name not in existing_cols)]
        )
        return extended_table

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty batch."""
        return bool(self._history().live())

    def read(self) -> DataFrame:
        """Return the current rows. Later commits do not change the returned DataFrame."""
        commits = self._history().live()
        df = self._scan(commits)
        is_compacted = all(commit.kind == SNAPSHOT for commit in commits)
        return self._conformed(df) if is_compacted else self._merged(df)

    def stored(self) -> DataFrame:
        """Return the unmerged rows that a read scans, including `COMMIT_COLUMN`."""
        return self._scan(self._history().live())

    def append(self, df: DataFrame) -> None:
        """Append rows as is; they are merged with the existing rows on read."""
        self._add(df, Commit(self._history().next_number(), BATCH, uuid.uuid4().hex))

    def upsert(self, df: DataFrame) -> None:
        """Merge the rows within `df`, then append the result."""
        self.append(self._merged(df))

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with the merged rows of `df`."""
        commit = Commit(self._history().next_number(), SNAPSHOT, uuid.uuid4().hex)
        self._write(self._merged(df), commit)

    def compact(self) -> None:
        """Rewrite the current rows as one snapshot to avoid merging on read."""
        commits = self._history().live()
        if commits and commits[-1].kind != SNAPSHOT:
            self._rewrite(
                commits, Commit(commits[-1].number, SNAPSHOT, uuid.uuid4().hex)
            )

    def superseded_folders(self) -> list[str]:
        """List the folders older than the latest snapshot, for a retention job to delete.

        Each stream's latest batch is excluded, since it is needed to detect replays after a restart.
        """
        history = self._history()
        snapshot = history.snapshot()
        latest_commits = {
            _get_latest_commit(history, stream_id)
            for stream_id in history.marked("stream")
        }
        older_commits = (
            commit
            for commit in history.newest_first()
            if snapshot and commit < snapshot
        )
        return [
            commit.folder_in(self.path)
            for commit in sorted(set(older_commits) - latest_commits)
        ]

    def batch_writer(self) -> Callable[[DataFrame, int], DataFrame]:
        """Create a `foreachBatch` function that upserts a micro-batch and returns it as stored.

        Writes are idempotent: a batch replayed after a restart is detected by stream and batch ID.
        """
        expected_next: tuple[str, int] | None = None

        def write_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
            nonlocal expected_next
            stream_id = current_stream_id(batch_df.sparkSession)
            label = f"{stream_id}_{batch_id}"
            # Only the first batch after startup can be a replay, so later ones skip listing commits.
            if expected_next and expected_next[0] == label:
                commit_number = expected_next[1]
            else:
                history = self._history()
                latest_commit = _get_latest_commit(history, stream_id)
                if latest_commit and latest_commit.label == label:
                    # Upstream stateful operators commit their state only if the batch is consumed.
                    batch_df.write.format("noop").mode("append").save()
                    return self._scan([latest_commit])
                commit_number = history.next_number()
                write_marker(self.spark, self.path, "stream", stream_id)
            expected_next = None
            commit = Commit(commit_number, BATCH if commit_number else SNAPSHOT, label)
            self._add(self._merged(batch_df), commit)
            expected_next = (f"{stream_id}_{batch_id + 1}", commit_number + 1)
            return self._scan([commit])

        return write_batch

    def _history(self) -> CommitHistory:
        history = CommitHistory(self.spark, self.path)
        for rule in history.marked("rule"):
            if rule != self._rule:
                raise ValueError(
                    f"{self.path} was written under {rule!r}, not {self._rule!r}"
                )
        return history

    def _add(self, df: DataFrame, commit: Commit) -> None:
        """Write a batch and compact the largest tier it completes. A missed compaction is harmless."""
        self._write(df, commit)
        if full_tiers := [
            tier for tier in self._tiers if (commit.number + 1) % tier == 0
        ]:
            tier_start = commit.number + 1 - max(full_tiers)
            tier_commits = [
                c
                for c in self._history().live()
                if c.kind != SNAPSHOT and c.number >= tier_start
            ]
            if len(tier_commits) > 1:
                label = f"{tier_commits[0].first}.{uuid.uuid4().hex}"
                self._rewrite(tier_commits, Commit(commit.number, MERGE, label))

    def _rewrite(self, commits: Sequence[Commit], target_commit: Commit) -> None:
        """Merge commits into one, preserving all stored columns, even those not in `self.schema`."""
        folders = [commit.folder_in(self.path) for commit in commits]
        full_table = self.with_columns(storage.read_merged_schema(self.spark, folders))
        full_table._write(full_table._merged(full_table._scan(commits)), target_commit)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType([*self.schema, StructField(COMMIT_COLUMN, StringType())])
        if not commits:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*[commit.folder_in(self.path) for commit in commits])
        return df.drop(*set(df.columns) - set(schema.names))

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[named(f.name).cast(f.dataType).alias(f.name) for f in self.schema]
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        commit_col = col(COMMIT_COLUMN) if COMMIT_COLUMN in df.columns else lit("")
        projected_df = df.select(
            *map(named, self.schema.names), commit_col.alias(COMMIT_COLUMN)
        )
        return self._conformed(
            self._merge(projected_df) if self._merge else projected_df
        )

    def _write(self, df: DataFrame, commit: Commit) -> None:
        if commit.number == 0:
            write_marker(self.spark, self.path, "rule", self._rule)
        if commit.kind == SNAPSHOT:
            write_marker(self.spark, self.path, SNAPSHOT, str(commit))
        writer = self._conformed(df).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            commit.folder_in(self.path), partitionBy=self._partition_by or None
        )


class KeyedTable(BatchTable):
    """A table that keeps the latest row per key by `order_by`. Updates replace the entire row."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order_by: Sequence[str],
        partition_by: Sequence[str] = (),
        tiers: Sequence[int] = COMPACTION_TIERS,
    ):
        merge = partial(latest_per_key, keys=keys, order_by=order_by)
        rule = f"{'+'.join(keys)}-by-{'+'.join(order_by)}"
        super().__init__(spark, path, schema, merge, rule, partition_by, tiers)
        self.keys = list(keys)
        self.order_by = list(order_by)


def current_stream_id(spark: SparkSession) -> str:
    """Return the running stream's checkpointed query ID. Must be called inside `foreachBatch`."""
    stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if stream_id is None:
        raise RuntimeError("this must be called from a stream's foreachBatch function")
    return stream_id


def _get_latest_commit(history: CommitHistory, stream_id: str) -> Commit | None:
    """Return the stream's latest completed micro-batch commit, if any."""
    if stream_id not in history.marked("stream"):
        return None
    stream_commits = (
        commit
        for commit in history.newest_first()
        if commit.label.startswith(f"{stream_id}_")
    )
    return next(filter(history.is_complete, stream_commits), None)
