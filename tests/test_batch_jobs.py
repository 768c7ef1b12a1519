"""Tests for the output and idempotency of backfill, re-ingestion and repair jobs."""

import json
from datetime import timedelta

from orderweir.jobs import repair
from orderweir.jobs.backfill import backfill, reingest
from orderweir.jobs.retention import expire_messages
from orderweir.operators.orders import get_latest_orders
from orderweir.sinks.order_tables import open_order_table
from orderweir.sources import Archive
from tests.support import (
    timestamp_at,
    make_bulk,
    append_parquet_file,
    make_df,
    make_message,
    make_order,
    report,
    rows,
)


def read_written_orders(spark, path):
    actions = rows(spark.read.parquet(str(path)), "doc_id", "routing", "body")
    return [
        (doc_id, routing, json.loads(body)["orderId"])
        for doc_id, routing, body in actions
    ]


def test_backfill_overwrites_previous_backfill(spark, tmp_path):
    table = open_order_table(spark, f"{tmp_path}/table")
    backfill(
        Archive(
            append_parquet_file(
                tmp_path / "a", [make_order(8, 1, "A"), make_order(9, 2, "B")]
            )
        ),
        table,
    )
    backfill(
        Archive(append_parquet_file(tmp_path / "b", [make_order(0, 2, "C")])), table
    )
    assert rows(table.read(), "customerId", "orderId") == [(2, "C")]


def test_reingest_replaces_only_older_orders_and_is_idempotent(spark, tmp_path):
    messages = [
        make_message(0, {"buyer": 1, "order_id": "too early"}),
        make_order(1, 1, "usual"),
        make_order(2, 2, "displaced"),
        make_message(3, {"customer_id": None, "buyer": "+2", "ref": "recovered"}),
        make_message(
            4, {"customer_id": "guest", "buyer": 3, "order_id": "has an id of its own"}
        ),
        make_message(5, '{"b\\u0075yer":4,"order_id":"escaped"}'),
    ]
    archive = Archive(append_parquet_file(tmp_path / "in", messages))
    table = open_order_table(spark, f"{tmp_path}/table")
    backfill(archive, table, on_bad_id="drop")
    field_mapping = {
        "customer_id": ["customer_id", "buyer"],
        "order_id": ["order_id", "ref"],
    }
    for _ in range(2):
        merged = reingest(archive.read(spark), table, field_mapping)
        assert rows(merged.read(), "customerId", "orderId", "recovered") == [
            (1, "usual", None),
            (2, "recovered", True),
            (4, "escaped", True),
        ]
    assert rows(table.read(), "orderId") == rows(merged.read(), "orderId")


def test_redrive_writes_latest_order_for_rejected_documents(spark, tmp_path):
    bulk_log = [
        make_bulk(0, rejected=[1, 2, "01", 3]),
        make_bulk(1, [2], rejected=[1], seconds=1),
    ]
    messages_df = make_df(
        spark,
        [make_order(0, 1, "old"), make_order(1, 1, "new"), make_order(2, 2, "written")],
    )
    result_df = repair.redrive_failed_writes(
        make_df(spark, bulk_log * 2, "bulk_responses"),
        messages_df,
        "index",
        f"{tmp_path}/actions",
    )
    assert rows(result_df, "doc_id", "failures", "order_id") == [
        ("01", 1, None),
        ("1", 2, "new"),
        ("3", 1, None),
    ]
    assert read_written_orders(spark, tmp_path / "actions") == [("1", "1", "new")]


def test_recovery_writes_only_skipped_orders_that_are_still_current(spark, tmp_path):
    messages = [
        make_order(0, 1, "overtaken"),
        make_order(1, 1, "read"),
        make_order(2, 2, "current"),
        make_order(3, 3, "overtaken elsewhere"),
        make_order(0, 3, "not subscribed", partition=1),
    ]
    reports_df = make_df(
        spark, [report(0, None, 1), report(1, 1, 2)], "progress_reports"
    )
    result_df = repair.recover_skipped_orders(
        make_df(spark, messages), reports_df, "i", f"{tmp_path}/out"
    )
    assert rows(result_df, "order_id", "is_current") == [
        ("current", True),
        ("overtaken", False),
        ("overtaken elsewhere", False),
    ]
    assert read_written_orders(spark, tmp_path / "out") == [("2", "2", "current")]


def test_retention_preserves_latest_orders_and_is_idempotent(
    spark, tmp_path, awkward_dir
):
    source = Archive(f"{awkward_dir}/order_messages.parquet")
    once = expire_messages(
        spark, source, f"{tmp_path}/once", timedelta(days=1), timestamp_at(0)
    )
    twice = expire_messages(
        spark, once, f"{tmp_path}/twice", timedelta(days=1), timestamp_at(0)
    )
    assert once.read(spark).count() < source.read(spark).distinct().count()
    assert rows(get_latest_orders(once.read(spark))) == rows(
        get_latest_orders(source.read(spark))
    )
    assert rows(twice.read(spark)) == rows(once.read(spark))
