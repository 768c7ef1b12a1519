"""Tests that shard assignment is balanced and deterministic, with contiguous slots."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq

from orderweir.llm.queries import balanced_shards
from orderweir.llm.sharding import assign_shards, text_size, write_shards
from tests.llm.corpus import (
    documents,
    prose,
    uses_python_udf,
    stored,
    with_conflicting_columns,
)
from tests.support import records, rows


def shard_sizes(sharded_rows):
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = defaultdict(int)
    for row in sharded_rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += len((row["text"] or "").encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_balances_sample_shards_without_python_udfs(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(sample_dir, "documents")}
    sharded_df = balanced_shards(spark, sample_dir)
    sharded_rows = [row | {"text": texts[row["doc_id"]]} for row in records(sharded_df)]
    assert len(sharded_rows) == len(texts) and not uses_python_udf(sharded_df)
    assert all(
        row["text_crc32"] == zlib.crc32(row["text"].encode()) for row in sharded_rows
    )
    sizes = shard_sizes(sharded_rows)
    max_doc_size = max(row["size"] for row in sharded_rows)
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sum(sizes.values()) / 16) <= max_doc_size for size in sizes.values()
    )


def test_splits_only_oversized_groups_across_shards(spark):
    entries = [
        (n, "the same text" if n % 3 == 0 else f"text no {n // 3}")
        for n in range(45_000)
    ]
    docs = documents(spark, entries)
    sharded_df = assign_shards(docs, 8, text_size())
    sharded_rows = records(sharded_df)
    sizes = shard_sizes(sharded_rows)
    assert max(sizes.values()) < 1.04 * min(sizes.values())
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shards_by_text[row["text"]].add(row["shard"])
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "the same text"
    ]
    assert rows(assign_shards(docs.repartition(5), 8, text_size())) == rows(sharded_df)


def test_assigns_shards_to_all_edge_case_rows(spark):
    entries = [
        (1, None),
        (2, ""),
        (None, "x"),
        (3, "é" * 500_000),
        (4, "twice"),
        (4, "twice"),
    ]
    docs = with_conflicting_columns(
        documents(spark, entries), "range", "point", "size", "shard"
    )
    sharded_rows = records(assign_shards(docs, 4, text_size()))
    assert len(sharded_rows) == len(entries) and set(shard_sizes(sharded_rows)) <= set(
        range(4)
    )
    assert {(row["range"], row["point"], row["size"]) for row in sharded_rows} == {
        ("clutter",) * 3
    }
    assert assign_shards(documents(spark, []), 4, text_size()).count() == 0


def test_output_is_partitioned_by_shard_and_sorted_by_slot(spark, tmp_path):
    entries = [(n, prose(20, n)) for n in range(200)]
    write_shards(documents(spark, entries), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text") == entries
    assert sorted(shard_sizes(records(written_df))) == [0, 1, 2]
    for folder in (tmp_path / "shards").glob("shard=*"):
        tables = [
            pq.read_table(path, partitioning=None)
            for path in sorted(folder.glob("part-*"))
        ]
        slots = [slot for table in tables for slot in table["slot"].to_pylist()]
        assert slots == sorted(slots)
