"""Tests for shuffle volume and edge cases in the lag, write and stale document reports."""

from typing import NamedTuple

import pytest
from pyspark.sql.functions import col

from orderweir.analysis import coverage, index
from orderweir.operators.ranges import join_ranges
from orderweir.sources.catalog import BULK_RESPONSES, MESSAGES, PROGRESS_REPORTS
from tests.support import make_bulk, make_df, make_message, make_order, report, rows


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    schema: str
    records: int


def plan_nodes(node):
    """Yield the nodes of an executed plan. Reused subplans appear only once."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from plan_nodes(node.plan())
    for child_index in range(node.children().size()):
        yield from plan_nodes(node.children().apply(child_index))


def executed_nodes(result, name):
    result.collect()
    plan = result._jdf.queryExecution().executedPlan()
    return [node for node in plan_nodes(plan) if node.nodeName() == name]


def collect_shuffle_metrics(result):
    return [
        ShuffleMetrics(
            set(node.schema().fieldNames()),
            node.schema().catalogString(),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in executed_nodes(result, "Exchange")
    ]


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast disabled, so small tables join like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_reader_ranges(session, ranges):
    schema = (
        "topic string, partition_id int, start_offset long, end_offset long, reader int"
    )
    return session.createDataFrame(
        [("orders", 0, *reader_range) for reader_range in ranges], schema
    )


def test_short_ranges_are_shuffled_once_when_mixed_with_long_range(session):
    positions = make_df(session, [make_message(offset, None) for offset in range(1000)])
    short_ranges = [(offset, offset + 1, offset) for offset in range(1000)]
    ranges = make_reader_ranges(session, [*short_ranges, (0, 64 * 20, -1)])
    joined = join_ranges(positions, ranges, positions, "inner", by=["reader"])
    record_counts = sorted(
        shuffle.records
        for shuffle in collect_shuffle_metrics(joined)
        if "reader" in shuffle.columns
    )
    assert record_counts == [1, 20, len(short_ranges) + 20]
    assert joined.count() == 2000


def test_item_level_reconciliation_shuffle_has_no_string_columns(session):
    result = coverage.reconcile_batch_writes(
        make_df(session, [make_order(n, n, "a") for n in range(200)]),
        make_df(session, [report(0, 0, 100), report(1, 100, 200)], "progress_reports"),
        make_df(session, [make_bulk(0, range(90))], "bulk_responses"),
    )
    shuffles = collect_shuffle_metrics(result)
    [item_shuffle] = [shuffle for shuffle in shuffles if shuffle.records >= 90]
    assert "string" not in item_shuffle.schema
    assert rows(result) == [("run", 0, 100, 0, 90, 10), ("run", 1, 100, None, 0, 100)]


def test_parsed_bulk_responses_are_not_broadcast(session, sample_dir):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    inputs = [
        t.load(session, sample_dir)
        for t in (MESSAGES, PROGRESS_REPORTS, BULK_RESPONSES)
    ]
    assert not executed_nodes(
        coverage.reconcile_batch_writes(*inputs), "BroadcastExchange"
    )


def test_write_reconciliation_handles_null_ids_duplicates_and_empty_batches(session):
    messages = [
        make_order(0, 7, "a"),
        make_order(1, 7, "b"),
        make_order(2, 8, "c"),
        make_message(3, None),
    ]
    reports = [
        report(0, 0, 4),
        report(0, 0, 4, run_id=None),
        report(None, 2, 4, run_id=""),
        report(1, 4, 4),
        report(2, None, 4),
        report(3, 0, 4),
    ]
    responses = [
        make_bulk(0, [8], rejected=[7]),
        make_bulk(1, ["007", "seven"], attempt=1),
        make_bulk(2, [7, 8, 9], run_id=None),
        make_bulk(3, run_id="", batch_id=None, response=None),
        make_bulk(4, [7], batch_id=2),
        make_bulk(5, ["one"], batch_id=3),
        make_bulk(5, ["two"], batch_id=3),
        make_bulk(6, [7], batch_id=3, attempt=None),
    ]
    result = coverage.reconcile_batch_writes(
        make_df(session, messages * 2),
        make_df(session, reports * 2, "progress_reports"),
        make_df(session, responses * 2, "bulk_responses"),
    )
    assert rows(result) == [
        (None, 0, 3, 0, 3, 0),
        ("", None, 1, 0, 0, 1),
        ("run", 0, 3, 1, 2, 1),
        ("run", 1, 0, None, 0, 0),
        ("run", 3, 3, 0, 2, 1),
    ]


def test_consumer_lag_shuffles_messages_once(session):
    messages = make_df(
        session, [make_message(offset, None, seconds=offset) for offset in range(2000)]
    )
    reports = make_df(session, [report(0, 0, 10, seconds=700)], "progress_reports")
    result = coverage.consumer_lag(messages, reports)
    assert sum(shuffle.records for shuffle in collect_shuffle_metrics(result)) < 2200
    assert rows(result, "total_lag") == [(691,)]


def test_messages_with_same_timestamp_are_aggregated_before_shuffle(session):
    offsets = session.range(40_000).select((col("id") % 20_000 + 5).alias("msg_offset"))
    same_ts_messages = (
        make_df(session, [make_message(0, None, seconds=30)])
        .drop("msg_offset")
        .crossJoin(offsets)
    )
    messages = same_ts_messages.unionByName(
        make_df(session, [make_message(3, None, seconds=-700)])
    )
    reports = [
        report(n, 0, 1, seconds=s, trigger_ms=0) for n, s in enumerate([-800, 29, 30])
    ]
    result = coverage.consumer_lag(
        messages, make_df(session, reports, "progress_reports")
    )
    assert sum(shuffle.records for shuffle in collect_shuffle_metrics(result)) < 2000
    assert rows(result, "batch_id", "total_lag") == [(0, 2), (1, 4), (2, 20_004)]


def test_consumer_lag_handles_null_keys_duplicates_ties_and_late_messages(session):
    seconds_by_offset = {10: 0, 11: 5, 12: 2000, 13: 5, 20: 1, None: 3}
    messages = [
        make_message(offset, None, seconds=seconds)
        for offset, seconds in seconds_by_offset.items()
    ]
    messages += [
        make_message(1, None, topic=None, seconds=9),
        make_message(2, None, partition=None),
    ]
    reports = [
        report(0, None, 10, seconds=4, trigger_ms=999),
        report(1, 10, 10, seconds=4, trigger_ms=1000),
        report(2, 10, 15, seconds=1000),
        report(3, 15, 15, seconds=3000),
        report(4, 15, None),
        report(5, 15, 16, trigger_ms=None),
        report(None, 0, 4, run_id=None, seconds=-1),
        {**report(6, 0, 1), "report": None},
    ]
    result = coverage.consumer_lag(
        make_df(session, messages * 2),
        make_df(session, reports * 2, "progress_reports"),
    )
    actual = rows(result, "batch_id", "ranges", "total_lag")
    assert actual == [(None, 1, 6), (0, 1, 1), (1, 1, 2), (2, 1, 0), (3, 1, 6)]


def test_salted_join_shuffles_only_stale_customers_and_no_order_text(session):
    orders = [make_order(n, n % 50, f"o{n}", seconds=n) for n in range(1000)]
    result = index.stale_documents(
        make_df(session, [*orders, make_order(1000, 7, "late", seconds=900)])
    )
    salted_shuffles = [
        shuffle
        for shuffle in collect_shuffle_metrics(result)
        if {"customer_id", "_salt"} <= shuffle.columns
    ]
    customer_shuffle, order_shuffle = sorted(
        salted_shuffles, key=lambda shuffle: shuffle.records
    )
    # The only stale customer has orders in 16 offset blocks and is replicated at most once per block.
    assert customer_shuffle.records <= 16 and "string" not in order_shuffle.schema
    assert rows(result) == [(7, "late", "o957", 57_000, 2)]


def test_stale_documents_handles_null_keys_duplicates_ties_and_many_blocks(session):
    messages = [
        # When orders tie on the latest timestamp, the higher position wins.
        make_order(0, 1, "z", seconds=9),
        make_order(1, 1, "tie", seconds=9),
        make_order(2, 1, "as old", seconds=4),
        make_order(0, 1, "", partition=1, seconds=4),
        # An indexed order that ties on the latest timestamp is not stale.
        make_order(3, 2, "first", seconds=5),
        make_order(4, 2, "second", seconds=5),
        # A null topic sorts first, and an order with a null timestamp is neither newer nor older.
        make_order(9, 3, "no topic", topic=None, seconds=2),
        {**make_order(5, 3, "no time"), "msg_ts": None},
        make_order(6, 3, "held", seconds=1),
        make_order(7, 4, "timed", seconds=1),
        {**make_order(8, 4, "no time"), "msg_ts": None},
        make_order(10, 3, None),
        make_order(11, None, "no customer"),
        make_message(12, None),
        *[make_order(n << 20, 5, f"o{n}", seconds=-n) for n in range(1, 41)],
    ]
    assert rows(index.stale_documents(make_df(session, messages * 2))) == [
        (1, "", "tie", 5000, 2),
        (3, "held", "no topic", 1000, 1),
        (5, "o40", "o1", 39_000, 39),
    ]
