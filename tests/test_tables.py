"""Tests for table upserts, rebuilds, compaction and failure recovery, and for shared storage."""

import shutil
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from orderweir import storage
from orderweir.commits import BATCH, MERGE, Commit, CommitHistory
from orderweir.jobs.compaction import compact_and_report
from orderweir.tables import COMMIT_COLUMN, COMPACTION_TIERS, BatchTable, KeyedTable
from tests.support import rows

SCHEMA = "key string, version int, value string"


def make_keyed_table(spark, path, order_by=(COMMIT_COLUMN, "version"), **options):
    return KeyedTable(spark, str(path), SCHEMA, ["key"], order_by, **options)


def upsert(table, *records):
    table.upsert(table.spark.createDataFrame(list(records), SCHEMA))


@pytest.fixture
def table(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path / "table")
    upsert(table, ("a", 5, "old"), ("b", 1, "old"), ("b", 2, "kept"), (None, 1, "old"))
    upsert(table, ("a", 1, None), (None, 1, "new"))
    return table


EXPECTED_LATEST_ROWS = [(None, 1, "new"), ("a", 1, None), ("b", 2, "kept")]


def test_table_without_commits_is_empty(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path / "absent")
    table.compact()
    assert not table.exists()
    assert (table.read().columns, rows(table.read())) == (
        ["key", "version", "value"],
        [],
    )


def test_later_upsert_replaces_entire_row(table):
    assert rows(table.read()) == EXPECTED_LATEST_ROWS


def test_stale_upsert_is_ignored_when_ordering_by_version_only(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, ["version"], partition_by=["version"])
    upsert(table, ("a", 5, "newer"))
    table.compact()
    upsert(table, ("a", 1, "older"))
    assert rows(table.read()) == [("a", 5, "newer")]


def test_compaction_keeps_only_latest_rows_and_allows_later_upserts(table):
    pre_compaction_df = table.read()
    assert rows(compact_and_report(table), "key", "rows_removed") == [
        (None, 1),
        ("a", 1),
        ("b", 0),
    ]
    assert rows(table.stored().drop(COMMIT_COLUMN)) == EXPECTED_LATEST_ROWS
    upsert(table, ("b", 0, "on top"))
    assert rows(table.read()) == [*EXPECTED_LATEST_ROWS[:2], ("b", 0, "on top")]
    assert rows(pre_compaction_df) == EXPECTED_LATEST_ROWS


def test_incomplete_compaction_is_ignored_and_can_be_retried(table):
    table.compact()
    [snapshot_dir] = Path(table.path).rglob(f"{COMMIT_COLUMN}=*.snapshot.*")
    for file_path in [snapshot_dir / "_SUCCESS", *snapshot_dir.glob("*.parquet")]:
        file_path.unlink()
    assert rows(table.read()) == EXPECTED_LATEST_ROWS
    table.compact()
    assert rows(table.stored().drop(COMMIT_COLUMN)) == EXPECTED_LATEST_ROWS


def test_compaction_preserves_concurrent_append(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("id").alias("id"))

    def sum_with_concurrent_append(df):
        writer.append(spark.range(100, 101).withColumn("key", lit("k")))
        return sum_by_key(df)

    writer = BatchTable(spark, str(tmp_path), "key string, id long", sum_by_key)
    writer.append(spark.range(4).withColumn("key", lit("k")))
    BatchTable(spark, writer.path, writer.schema, sum_with_concurrent_append).compact()
    assert rows(writer.read()) == [("k", 106)]


def test_failed_rebuild_preserves_existing_data(spark, table):
    replacement_df = spark.createDataFrame([("c", 1, "only")], SCHEMA)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            replacement_df.withColumn("value", raise_error("disk full").cast("string"))
        )
    assert rows(table.read()) == EXPECTED_LATEST_ROWS
    table.replace(replacement_df)
    assert rows(table.read()) == [("c", 1, "only")]


def test_superseded_folders_can_be_removed(table):
    assert table.superseded_folders() == []
    table.compact()
    assert len(table.superseded_folders()) == 2
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    upsert(table, ("c", 1, "later"))
    assert rows(table.read()) == [*EXPECTED_LATEST_ROWS, ("c", 1, "later")]


def live(table):
    return [
        (commit.number, commit.kind)
        for commit in CommitHistory(table.spark, table.path).live()
    ]


def test_writer_merges_batches_in_tiers(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, tiers=(2, 4))
    for batch_id in range(7):
        upsert(
            table, ("a", -batch_id, f"batch {batch_id}"), (f"own {batch_id}", 0, None)
        )
    assert live(table) == [(3, MERGE), (5, MERGE), (6, BATCH)]
    assert rows(table.read()) == [
        ("a", -6, "batch 6"),
        *((f"own {n}", 0, None) for n in range(7)),
    ]


def test_merge_during_compaction_does_not_duplicate_rows(spark, tmp_path):
    def pass_through_with_concurrent_appends(df):
        for row_id in (2, 3):
            writer.append(spark.range(row_id, row_id + 1))
        return df

    writer = BatchTable(spark, str(tmp_path), "id long", tiers=(4,))
    for row_id in (0, 1):
        writer.append(spark.range(row_id, row_id + 1))
    BatchTable(
        spark, writer.path, writer.schema, pass_through_with_concurrent_appends
    ).compact()
    for folder in writer.superseded_folders():
        shutil.rmtree(folder)
    assert rows(writer.read()) == [(0,), (1,), (2,), (3,)]


def test_long_commit_history_requires_few_filesystem_calls(
    spark, tmp_path, monkeypatch
):
    def make_table_with_history(batch_count):
        """Create a table with the commit folders that `batch_count` empty batches would produce."""
        table = BatchTable(spark, f"{tmp_path}/{batch_count}", "id long")
        for n in range(batch_count):
            tiers_to_merge = [tier for tier in COMPACTION_TIERS if (n + 1) % tier == 0][
                -1:
            ]
            merges = [
                Commit(n, MERGE, f"{n + 1 - tier}.made-up") for tier in tiers_to_merge
            ]
            for commit in [Commit(n, BATCH, "made-up"), *merges]:
                Path(commit.folder_in(table.path)).mkdir(parents=True)
                Path(commit.folder_in(table.path), "_SUCCESS").touch()
        return table

    def count_fs_calls(action):
        locate_spy = Mock(wraps=storage._locate)
        with monkeypatch.context() as patch:
            patch.setattr(storage, "_locate", locate_spy)
            action()
        return locate_spy.call_count

    short = make_table_with_history(20)
    long = make_table_with_history(2000)
    assert count_fs_calls(long.read) <= 3 * count_fs_calls(short.read) <= 30
    append_calls = [
        count_fs_calls(partial(t.append, spark.range(1))) for t in (short, long)
    ]
    assert append_calls == [4, 4] and rows(long.read()) == [(0,)]


def test_compaction_preserves_columns_outside_declared_schema(spark, table):
    extended_table = table.with_columns("flag boolean")
    extended_table.upsert(
        spark.createDataFrame([("c", 1, "new", True)], extended_table.schema)
    )
    table.compact()
    assert rows(extended_table.stored().filter("flag"), "key") == [("c",)]


def test_compaction_rejects_mismatched_merge_rule(spark, table):
    with pytest.raises(ValueError, match="was written under"):
        make_keyed_table(spark, table.path, ["version"]).compact()


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    shared_dir = storage.qualify_path(
        spark, storage.get_shared_folder(spark)
    ).removeprefix("file:")
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(shared_dir in path for path in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
