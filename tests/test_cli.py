"""End-to-end CLI tests on small archives."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from orderweir import cli
from orderweir.sinks.order_tables import open_order_table, quarantine_table
from orderweir.sinks.senders import RecordingSender
from orderweir.streaming.acks import ack_table
from orderweir.streaming.metrics import hourly_table
from orderweir.streaming.monitor import progress_log
from tests.support import (
    timestamp_at,
    make_bulk,
    append_parquet_file,
    make_message,
    make_order,
    report,
    rows,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands `~` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    append_parquet_file(
        tmp_path / "in",
        [make_order(0, 1, "A"), make_order(0, 2, "other", topic="audit")],
    )
    append_parquet_file(
        tmp_path / "in", [make_order(1, 1, "B"), make_order(2, "guest", "C")]
    )
    stream_args = f"--archive {tmp_path}/in --topics orders --checkpoint {tmp_path}/cp --trigger drain"
    (tmp_path / "stream").write_text("\n".join([*stream_args.split(), "--restarts=0"]))
    return lambda command: cli.main(command.replace("~", str(tmp_path)).split())


def test_ingest_is_strict_by_default(run):
    with pytest.raises(StreamingQueryException, match="guest"):
        run("ingest @~/stream --table ~/table")


def test_ingest_with_quarantine_and_progress_then_compact(run, spark, tmp_path, capsys):
    run(
        "ingest @~/stream --table ~/table --quarantine ~/q --progress-log ~/p --batch-limit 1"
    )
    run("compact --table ~/table")
    assert len(capsys.readouterr().out.splitlines()) == 1
    assert rows(open_order_table(spark, f"{tmp_path}/table").stored(), "orderId") == [
        ("B",)
    ]
    assert rows(quarantine_table(spark, f"{tmp_path}/q").read(), "customer_text") == [
        ("guest",)
    ]
    assert rows(progress_log(spark, f"{tmp_path}/p").read(), "input_rows") == [
        (2,),
        (2,),
    ]


def test_compact_fails_on_missing_table(run):
    with pytest.raises(SystemExit, match="no table"):
        run("compact --table ~/tabel")


def test_index_dry_run(run, spark, tmp_path):
    run(
        "index @~/stream --on-bad-id drop --index i --hosts a,b --bulk-log ~/log --dry-run ~/sent"
    )
    documents = RecordingSender(f"{tmp_path}/sent").documents(spark)
    assert rows(documents, "index_name", "doc_id") == [("i", "1")]


def test_console_starts_from_explicit_offsets(run, capsys):
    run('console @~/stream --on-bad-id drop --start {"orders":{"0":1}}')
    assert "Batch 0: 1 rows" in capsys.readouterr().out


def test_log_starts_from_saved_offsets_table(run, spark, tmp_path):
    saved_offsets = [
        {
            "topic": "orders",
            "partition_id": 0,
            "start_offset": offset,
            "saved_ts": timestamp_at(offset),
        }
        for offset in (0, 1)
    ]
    append_parquet_file(tmp_path / "saved", saved_offsets, "start_offsets")
    run("log @~/stream --on-bad-id drop --start-table ~/saved --folder ~/log")
    assert rows(spark.read.parquet(f"{tmp_path}/log"), "orderId") == [("B",)]


def test_new_job_resumes_from_selected_consumer_offsets(run, spark, tmp_path):
    slow_report = report(0, 0, 1, run_id="a", consumer="slow")
    fast_report = report(0, 0, 3, run_id="b", consumer="fast", seconds=60)
    append_parquet_file(
        tmp_path / "progress_reports.parquet",
        [slow_report, fast_report],
        "progress_reports",
    )
    run("query last_read_offsets --data-dir ~ --output ~/saved")
    resume_command = (
        "log @~/stream --on-bad-id drop --start-table ~/saved --folder ~/log"
    )
    for consumer_option, expected_error in {
        "": "several consumers",
        "--consumer slwo": "no offsets",
    }.items():
        with pytest.raises(ValueError, match=expected_error):
            run(f"{resume_command} {consumer_option}")
    run(f"{resume_command} --consumer slow")
    assert rows(spark.read.parquet(f"{tmp_path}/log"), "orderId") == [("B",)]


@pytest.mark.parametrize("options", ["--quarantine ~/q", "@~/stage"])
def test_ingest_reads_renamed_fields(run, spark, tmp_path, options):
    (tmp_path / "stage").write_text(
        "--stage=known=SELECT * FROM fields WHERE order_id <> 'C'"
    )
    append_parquet_file(
        tmp_path / "in", [make_message(3, {"buyer": 1, "order_id": "renamed"})]
    )
    run(f"ingest @~/stream --table ~/table --stand-in customer_id=buyer {options}")
    assert rows(open_order_table(spark, f"{tmp_path}/table").read(), "orderId") == [
        ("renamed",)
    ]


def test_expire_keeps_only_latest_orders_past_retention(run, spark, tmp_path):
    run(
        "expire --archive ~/in --target ~/out --retention-days 1 --clock 2025-01-01T00:00Z"
    )
    retained_df = spark.read.parquet(f"{tmp_path}/out")
    assert rows(retained_df, "topic", "msg_offset") == [("audit", 0), ("orders", 1)]


def test_quarantined_messages_can_be_reingested(run, spark, tmp_path):
    append_parquet_file(
        tmp_path / "in", [make_message(3, {"buyer": 1, "order_id": "renamed"})]
    )
    run("ingest @~/stream --table ~/table --quarantine ~/q")
    run("reingest --quarantine ~/q --table ~/table --stand-in customer_id=buyer")
    run("compact --table ~/table")
    table = open_order_table(spark, f"{tmp_path}/table").with_columns(
        "recovered boolean"
    )
    assert rows(table.read(), "orderId", "recovered") == [("renamed", True)]


def test_acks_reads_bulk_log_written_by_index(run, spark, tmp_path):
    now_seconds = (datetime.now(timezone.utc) - timestamp_at(0)).total_seconds()
    append_parquet_file(
        tmp_path / "in", [make_order(3, 5, "fresh", seconds=now_seconds)]
    )
    run(
        "index @~/stream --on-bad-id drop --index i --hosts a --bulk-log ~/log --dry-run ~/sent"
    )
    run("acks @~/stream --checkpoint ~/cp2 --bulk-log ~/log --table ~/acks")
    acked_df = ack_table(spark, f"{tmp_path}/acks").read().filter("ack_ts IS NOT NULL")
    assert rows(acked_df, "customer_id") == [(5,)]


def test_backfill_by_order_id(run, spark, tmp_path):
    run("backfill --archive ~/in --table ~/table --key orderId --on-bad-id drop")
    assert open_order_table(spark, f"{tmp_path}/table", "orderId").read().count() == 3


def test_derive_from_archive_command_output(run, spark, tmp_path):
    run("archive @~/stream --folder ~/copy")
    run(
        "derive hourly-counts @~/stream --archive ~/copy --checkpoint ~/cp2 --table ~/hours"
    )
    with pytest.raises(ValueError, match="was written under"):
        run("compact --table ~/hours --kind distinct-orders")
    run("compact --table ~/hours --kind hourly-counts")
    assert rows(hourly_table(spark, f"{tmp_path}/hours").read(), "order_count") == [
        (2,)
    ]


@pytest.mark.parametrize(
    "command",
    [
        "redrive --archive ~/in --bulk-log ~/past",
        "recover --archive ~/in --reports ~/reports",
        "reindex --export ~/export",
    ],
)
def test_prepared_actions_can_be_sent(run, spark, tmp_path, command):
    document = {
        "doc_id": "01",
        "doc_version": 1,
        "doc_body": '{"customerId":1,"orderId":"B"}',
    }
    append_parquet_file(tmp_path / "export", [document], "index_documents")
    append_parquet_file(
        tmp_path / "past", [make_bulk(0, rejected=[1])], "bulk_responses"
    )
    append_parquet_file(tmp_path / "reports", [report(0, 0, 1)], "progress_reports")
    run(f"{command} --index i --actions ~/actions")
    run("send --actions ~/actions --hosts a --bulk-log ~/log --dry-run ~/sent")
    [(doc_id, body)] = rows(
        RecordingSender(f"{tmp_path}/sent").documents(spark), "doc_id", "body"
    )
    assert doc_id == "1" and '"orderId":"B"' in body
    run("redrive --archive ~/in --bulk-log ~/log --index i --actions ~/again")
    assert spark.read.parquet(f"{tmp_path}/again").isEmpty()


def test_stream_requires_exactly_one_source(run):
    with pytest.raises(SystemExit):
        run("console @~/stream --brokers kafka.invalid:9092")


def test_queries_are_listed_with_descriptions(run, capsys):
    run("queries")
    assert "offset_gaps: The offsets missing" in capsys.readouterr().out


def test_query_writes_its_result(run, spark, tmp_path, awkward_dir):
    run(f"query partition_skew --data-dir {awkward_dir} --output ~/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 7
