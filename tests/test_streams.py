"""Tests for streaming jobs across micro-batches, restarts, replays and late data."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from orderweir.jobs.backfill import backfill, load_documents
from orderweir.operators.positions import POSITION_COLUMNS
from orderweir.plans import ingestion, streams
from orderweir.plans.settings import FIXED_CLOCK
from orderweir.sinks import order_tables
from orderweir.sources import Archive
from orderweir.sources.catalog import BULK_RESPONSES
from orderweir.streaming import acks, bursts, ingest, metrics
from orderweir.streaming.runner import DRAIN, STATE_STORE_DEFAULTS
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    make_bulk,
    committed_batches,
    append_parquet_file,
    delete_last_commit,
    make_df,
    make_message,
    make_order,
    rows,
    run_sql,
)


def read_rows_per_file(data_dir, table="order_messages"):
    files = sorted(Path(data_dir, f"{table}.parquet").iterdir())
    return [pq.read_table(path).to_pylist() for path in files]


def drain(start, tmp_path, *tables, **options):
    source = Archive(f"{tmp_path}/in", files_per_batch=1)
    query = start(source, *tables, f"{tmp_path}/checkpoint", trigger=DRAIN, **options)
    query.awaitTermination()
    return query


def run_with_interruptions(start, tmp_path, data_dir, *tables, **options):
    """Run a job over three input files with restarts, lost commits and a compaction in between."""
    first_batch, *remaining_batches = read_rows_per_file(data_dir)
    append_parquet_file(tmp_path / "in", first_batch)
    drain(start, tmp_path, *tables, **options)
    delete_last_commit(tmp_path / "checkpoint")
    for batch in remaining_batches:
        append_parquet_file(tmp_path / "in", batch)
    drain(start, tmp_path, *tables, **options)
    for table in tables:
        table.compact()
    delete_last_commit(tmp_path / "checkpoint")
    last_run = drain(start, tmp_path, *tables, **options)
    assert [report.batchId for report in last_run.recentProgress] == [2]


def assert_selected_columns_match_sql(result, data_dir, sql):
    assert_matches_sql(
        result.select(run_sql(data_dir, sql).column_names), data_dir, sql
    )


@pytest.mark.parametrize(
    "key, precedence, sql",
    [
        ("customerId", "position", ingestion.BACKFILL_ORDERS_SQL),
        ("orderId", "position", ingestion.UPSERT_BY_ORDER_ID_SQL),
        ("customerId", "time", ingestion.STREAM_UPSERT_BY_TIME_SQL),
    ],
    ids=["by customer", "by order", "by time"],
)
def test_interrupted_ingest_matches_sql(
    spark, tmp_path, awkward_dir, key, precedence, sql
):
    table = order_tables.open_order_table(spark, f"{tmp_path}/table", key, precedence)
    options = {"on_bad_id": "drop", "clock": FIXED_CLOCK}
    run_with_interruptions(ingest.start_ingest, tmp_path, awkward_dir, table, **options)
    assert_selected_columns_match_sql(table.read(), awkward_dir, sql)


@pytest.mark.parametrize(
    "start, open_table, sql",
    [
        (
            ingest.start_order_dedup,
            ingest.distinct_order_table,
            streams.STREAM_DEDUP_ORDERS_SQL,
        ),
        (
            metrics.start_hourly_counts,
            metrics.hourly_table,
            streams.STREAM_ORDERS_PER_HOUR_SQL,
        ),
        (
            metrics.start_reject_rates,
            metrics.reject_rate_table,
            streams.STREAM_REJECT_RATE_SQL,
        ),
        (bursts.start_bursts, bursts.burst_table, streams.STREAM_CUSTOMER_BURSTS_SQL),
    ],
    ids=["dedup", "hourly", "reject rate", "bursts"],
)
def test_state_survives_restarts_and_replays(
    spark, tmp_path, awkward_dir, start, open_table, sql
):
    table = open_table(spark, f"{tmp_path}/table")
    run_with_interruptions(start, tmp_path, awkward_dir, table)
    assert_selected_columns_match_sql(table.read(), awkward_dir, sql)


def test_replay_does_not_double_count_orders(spark, tmp_path, awkward_dir):
    table = order_tables.open_counted_order_table(spark, f"{tmp_path}/table")
    run_with_interruptions(ingest.start_counted_ingest, tmp_path, awkward_dir, table)
    distinct_orders_sql = f"SELECT DISTINCT * FROM ({ingestion.ROW_SINK_SQL})"
    counts_sql = f"SELECT customerId, count(*) AS orders_seen FROM ({distinct_orders_sql}) GROUP BY ALL"
    assert_selected_columns_match_sql(table.read(), awkward_dir, counts_sql)


def test_quarantine_stores_each_rejected_message_once_unchanged(
    spark, tmp_path, awkward_dir
):
    table = order_tables.open_order_table(spark, f"{tmp_path}/table")
    quarantine = order_tables.quarantine_table(spark, f"{tmp_path}/quarantine")
    start = ingest.start_ingest_with_quarantine
    run_with_interruptions(
        start, tmp_path, awkward_dir, table, quarantine, clock=FIXED_CLOCK
    )
    assert_selected_columns_match_sql(
        table.read(), awkward_dir, ingestion.BACKFILL_ORDERS_SQL
    )
    rejected_df = quarantine.read().withColumn("payload_bytes", length("msg_value"))
    assert_selected_columns_match_sql(
        rejected_df, awkward_dir, ingestion.INGEST_WITH_QUARANTINE_SQL
    )
    source_df = Archive(f"{tmp_path}/in").read(spark)
    assert rejected_df.select(source_df.columns).exceptAll(source_df).isEmpty()


@pytest.mark.parametrize("turns", ["mmm bbb", "bbb mmm", "mb bm b m"])
def test_acks_are_independent_of_stream_arrival_order(
    spark, tmp_path, awkward_dir, turns
):
    table = acks.ack_table(spark, f"{tmp_path}/table")
    inputs = {"m": ("in", "order_messages"), "b": ("bulks", "bulk_responses")}
    pending_batches = {
        kind: read_rows_per_file(awkward_dir, name)
        for kind, (_, name) in inputs.items()
    }
    for input_dir, _ in inputs.values():
        (tmp_path / input_dir).mkdir()
    for arrivals in turns.split():
        for kind in arrivals:
            append_parquet_file(
                tmp_path / inputs[kind][0], pending_batches[kind].pop(), inputs[kind][1]
            )
        response_stream = BULK_RESPONSES.stream(
            spark, f"{tmp_path}/bulks", files_per_batch=2
        )
        drain(acks.start_write_acks, tmp_path, table, bulks=response_stream)
        delete_last_commit(tmp_path / "checkpoint")
        table.compact()
    assert_selected_columns_match_sql(
        table.read(), awkward_dir, streams.STREAM_WRITE_ACKS_SQL
    )


def test_write_acks_orders_in_preceding_minute_inclusive(spark, tmp_path):
    order_seconds = [29.999999, 30, 90, 90.000001]
    append_parquet_file(
        tmp_path / "in",
        [make_order(n, 7, "A", seconds=s) for n, s in enumerate(order_seconds)],
    )
    append_parquet_file(tmp_path / "in", [])
    responses = [
        make_bulk(0, [7], seconds=90),
        make_bulk(1, ["007"], rejected=[7], seconds=95),
    ]
    response_stream = BULK_RESPONSES.stream(
        spark, append_parquet_file(tmp_path / "bulks", responses, "bulk_responses")
    )
    table = acks.ack_table(spark, f"{tmp_path}/table")
    drain(acks.start_write_acks, tmp_path, table, bulks=response_stream)
    actual = rows(table.read(), "msg_offset", "ack_ts")
    assert actual == list(enumerate([None, timestamp_at(90), timestamp_at(90), None]))


@pytest.mark.parametrize("history", [100, 1000])
def test_late_order_accesses_only_its_own_state_bucket(spark, tmp_path, history):
    week_seconds = 7 * 86_400
    append_parquet_file(
        tmp_path / "in",
        [
            make_order(n, 7, "A", seconds=week_seconds * n / history)
            for n in range(history)
        ],
    )
    append_parquet_file(
        tmp_path / "in", [make_order(history, 7, "a week late", seconds=1)]
    )
    responses_dir = append_parquet_file(
        tmp_path / "bulks", [make_bulk(0, [7], seconds=5)], "bulk_responses"
    )
    table = acks.ack_table(spark, f"{tmp_path}/table")
    query = drain(
        acks.start_write_acks,
        tmp_path,
        table,
        bulks=BULK_RESPONSES.stream(spark, responses_dir),
    )
    [state] = query.lastProgress.stateOperators
    assert state.numRowsUpdated == 2 and state.customMetrics["rocksdbGetCount"] <= 4
    assert rows(table.read().filter("ack_ts IS NOT NULL"), "msg_offset") == [
        (0,),
        (history,),
    ]


def test_late_order_merges_two_bursts(spark, tmp_path):
    table = bursts.burst_table(spark, f"{tmp_path}/table")
    order_seconds = {"A": 0, "B": 120, "C": 180.000001}
    append_parquet_file(
        tmp_path / "in",
        [
            make_order(n, 7, order_id, seconds=order_seconds[order_id])
            for n, order_id in enumerate(order_seconds)
        ],
    )
    drain(bursts.start_bursts, tmp_path, table)
    assert table.read().count() == 3
    append_parquet_file(tmp_path / "in", [make_order(3, 7, "late", seconds=60)])
    drain(bursts.start_bursts, tmp_path, table)
    assert rows(table.read().drop(*POSITION_COLUMNS)) == [
        (7, timestamp_at(0), timestamp_at(120), 3, "late"),
        (7, timestamp_at(180.000001), timestamp_at(180.000001), 1, "C"),
    ]


def test_watermark_evicts_hourly_state(spark, tmp_path):
    table = metrics.hourly_table(spark, f"{tmp_path}/table")
    for offset, hours in enumerate([0, 5, 5, 0]):
        append_parquet_file(
            tmp_path / "in", [make_order(offset, 7, "A", seconds=3600 * hours)]
        )
    query = drain(metrics.start_hourly_counts, tmp_path, table, lateness="1 hour")
    assert rows(table.read()) == [
        (timestamp_at(0), None, 1, 1),
        (timestamp_at(5 * 3600), None, 2, 1),
    ]
    count_state, dedup_state = query.lastProgress.stateOperators
    assert (count_state.numRowsTotal, dedup_state.numRowsTotal) == (2, 1)
    assert "rocksdbGetCount" in count_state.customMetrics
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_DEFAULTS)


def test_invalid_customer_id_fails_job_before_batch_commit(spark, tmp_path):
    table = order_tables.open_order_table(spark, f"{tmp_path}/table")
    append_parquet_file(
        tmp_path / "in",
        [make_order(0, 1, "A"), make_message(1, None), make_order(2, "guest", None)],
    )
    append_parquet_file(
        tmp_path / "in", [make_order(3, 2, "B"), make_order(4, "C-17", "C")]
    )
    with pytest.raises(StreamingQueryException, match='"C-17"'):
        drain(ingest.start_ingest, tmp_path, table)
    assert committed_batches(tmp_path / "checkpoint") == [0]
    assert rows(table.read(), "orderId") == [("A",)]
    drain(ingest.start_ingest, tmp_path, table, on_bad_id="drop")
    assert rows(table.read(), "orderId") == [("A",), ("B",)]


def test_running_job_reads_new_files_and_keeps_latest_arrival(spark, tmp_path):
    table = order_tables.open_order_table(
        spark, f"{tmp_path}/table", precedence="arrival"
    )
    source = Archive(
        append_parquet_file(tmp_path / "in", [make_order(0, 1, "first", partition=9)])
    )
    query = ingest.start_ingest(source, table, f"{tmp_path}/checkpoint")
    try:
        query.processAllAvailable()
        append_parquet_file(source.path, [make_order(0, 1, "second", partition=1)])
        deadline = time.monotonic() + 60
        while committed_batches(tmp_path / "checkpoint") != [0, 1]:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.1)
    finally:
        query.stop()
    assert query.name == "order_ingest"
    assert rows(table.read(), "orderId") == [("second",)]


def test_stream_with_new_checkpoint_upserts_after_backfill_or_another_stream(
    spark, tmp_path
):
    table = order_tables.open_order_table(spark, f"{tmp_path}/table")
    backfill(
        Archive(
            append_parquet_file(
                tmp_path / "old", [make_order(0, 1, "A"), make_order(1, 2, "B")]
            )
        ),
        table,
    )
    for name, new_order in {
        "one": make_order(2, 2, "C"),
        "other": make_order(3, 3, "D"),
    }.items():
        append_parquet_file(tmp_path / name / "in", [new_order])
        drain(ingest.start_ingest, tmp_path / name, table)
    assert rows(table.read(), "orderId") == [("A",), ("C",), ("D",)]


def test_document_upsert_replaces_whole_body_and_preserves_other_documents(
    spark, tmp_path
):
    table = order_tables.open_document_table(spark, f"{tmp_path}/table")
    documents = [
        {"doc_id": doc_id, "doc_body": '{ "remark": 1 }'} for doc_id in ("7", "007")
    ]
    for name in ("first", "again"):
        load_documents(make_df(spark, documents, "index_documents"), table)
        append_parquet_file(tmp_path / name / "in", [make_order(0, "007", "A")])
        drain(ingest.start_document_upserts, tmp_path / name, table)
        bodies = dict(rows(table.read(), "doc_id", "doc_body"))
        assert bodies.pop("007") == '{ "remark": 1 }'
        assert list(bodies) == ["7"]
        assert '"orderId":"A"' in bodies["7"] and "remark" not in bodies["7"]


def test_order_log_contains_only_committed_batches_exactly_once(spark, tmp_path):
    def run_order_log(**options):
        source = Archive(f"{tmp_path}/in")
        ingest.start_order_log(
            spark,
            source,
            f"{tmp_path}/log",
            f"{tmp_path}/checkpoint",
            trigger=DRAIN,
            **options,
        ).awaitTermination()

    def read_logged_order_ids():
        return rows(spark.read.parquet(f"{tmp_path}/log"), "orderId")

    append_parquet_file(tmp_path / "in", [make_order(0, 1, "A")] * 2)
    run_order_log()
    append_parquet_file(tmp_path / "in", [make_order(1, 1, "B", seconds=86_400)])
    append_parquet_file(tmp_path / "in", [make_order(2, "bad", "C")])
    with pytest.raises(StreamingQueryException):
        run_order_log()
    assert read_logged_order_ids() == [("A",), ("A",)]
    run_order_log(on_bad_id="drop")
    delete_last_commit(tmp_path / "checkpoint")
    run_order_log(on_bad_id="drop")
    assert read_logged_order_ids() == [("A",), ("A",), ("B",)]
    day_partitions = sorted(
        path.name for path in Path(tmp_path, "log").glob("msg_day=*")
    )
    assert day_partitions == ["msg_day=2024-03-10", "msg_day=2024-03-11"]


def test_order_log_coalesces_small_day_partitions_and_splits_skewed_ones(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1g")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    for partition in range(6):
        peak_day_orders = [
            make_order(n, n, f"order-{n}", partition=partition) for n in range(4000)
        ]
        late_order = make_order(4000, 1, "late", partition=partition, seconds=-86_400)
        append_parquet_file(tmp_path / "in", [*peak_day_orders, late_order])
    ingest.start_order_log(
        session,
        Archive(f"{tmp_path}/in"),
        f"{tmp_path}/log",
        f"{tmp_path}/state",
        trigger=DRAIN,
    ).awaitTermination()

    def count_files(day):
        return len(list(Path(tmp_path, "log", f"msg_day={day}").glob("*.parquet")))

    assert count_files("2024-03-09") == 1 and count_files("2024-03-10") > 1
    assert spark.read.parquet(f"{tmp_path}/log").count() == 6 * 4001
