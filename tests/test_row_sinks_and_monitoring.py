"""Tests for row writers, the console sink and the progress log."""

import threading
import time
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from orderweir.analysis.runs import progress_table
from orderweir.plans import ingestion
from orderweir.sinks.console import ConsoleSink
from orderweir.sinks.order_tables import open_order_table
from orderweir.sinks.rows import JsonLinesWriter
from orderweir.sources import Archive
from orderweir.streaming import monitor
from orderweir.streaming.ingest import start_ingest
from orderweir.streaming.runner import DRAIN, start_stream
from tests.support import (
    assert_matches_sql,
    committed_batches,
    append_parquet_file,
    delete_last_commit,
    make_message,
    make_order,
    records,
    rows,
)


def stream_offsets(spark, tmp_path, sink, tasks):
    checkpoint = f"{tmp_path}/checkpoint"
    messages = Archive(f"{tmp_path}/in", files_per_batch=1).stream(spark, checkpoint)
    offsets = messages.select("msg_offset").repartition(tasks, "msg_offset")
    start_stream(
        offsets, sink, checkpoint, name="offsets", trigger=DRAIN
    ).awaitTermination()
    return offsets.schema


def test_writer_is_opened_and_closed_per_partition_and_batch(spark, tmp_path):
    class RowCountWriter:
        def open(self, task_id, batch_id):
            self.name, self.rows = f"{batch_id}-{task_id}.txt", 0
            return True

        def process(self, row):
            self.rows += 1

        def close(self, error):
            Path(tmp_path, self.name).write_text(str(self.rows))

    for _ in range(2):
        append_parquet_file(
            tmp_path / "in", [make_message(offset, None) for offset in range(5)]
        )
    stream_offsets(spark, tmp_path, RowCountWriter(), tasks=2)
    row_counts = {path.stem: int(path.read_text()) for path in tmp_path.glob("*.txt")}
    assert sorted(row_counts) == ["0-0", "0-1", "1-0", "1-1"]
    assert sum(row_counts.values()) == 10


def test_rows_are_stored_once_after_failure_and_repartitioned_replay(spark, tmp_path):
    class FailingWriter(JsonLinesWriter):
        def process(self, row):
            if row.msg_offset == 13:
                raise OSError("no space left")
            super().process(row)

    output_dir = f"{tmp_path}/rows"
    append_parquet_file(
        tmp_path / "in", [make_message(offset, None) for offset in range(20)]
    )
    with pytest.raises(StreamingQueryException, match="no space left"):
        stream_offsets(spark, tmp_path, FailingWriter(output_dir), tasks=5)
    assert committed_batches(tmp_path / "checkpoint") == []
    for tasks in (4, 2):
        writer = JsonLinesWriter(output_dir)
        schema = stream_offsets(spark, tmp_path, writer, tasks)
        assert rows(writer.read(spark, schema), "msg_offset") == [
            (n,) for n in range(20)
        ]
        delete_last_commit(tmp_path / "checkpoint")


def test_console_sink_counts_all_rows_and_does_not_truncate_values(spark, capsys):
    batch = spark.range(5).select(lit("x" * 300).alias("text"))
    ConsoleSink(rows=2)(batch, 3)
    output = capsys.readouterr().out
    assert output.startswith("Batch 3: 5 rows")
    assert output.count("x" * 300) == 2


def test_console_sink_prints_all_rows_by_default(capfd):
    lines = [f"row {n}" for n in range(50)]
    [summary] = ConsoleSink()._print_or_keep(iter([pa.record_batch({"line": lines})]))
    assert capfd.readouterr().err.splitlines() == lines
    assert summary.to_pylist() == [{"size": 50, "kept": []}]


@pytest.mark.parametrize("limit", [None, 2])
def test_console_sink_reads_batch_once(spark, tmp_path, limit):
    source = Archive(
        append_parquet_file(tmp_path / "in", [make_order(n, 1, "A") for n in range(5)])
    )
    messages = source.stream(spark, f"{tmp_path}/cp")
    sink = ConsoleSink(limit)
    query = start_stream(messages, sink, f"{tmp_path}/cp", name="shown", trigger=DRAIN)
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 5


def test_console_query_streams_all_orders(spark, awkward_dir, capsys):
    result = ingestion.console_sink(spark, awkward_dir)
    sql = (
        f"SELECT customerId, orderId, createdAt, client FROM ({ingestion.ROW_SINK_SQL})"
    )
    assert_matches_sql(result, awkward_dir, sql, ["packetProcessingTime", "batch_id"])
    assert f"Batch 0: {result.count()} rows" in capsys.readouterr().out


def test_simulated_live_job_builds_index_and_stops(spark, awkward_dir):
    result = ingestion.live_broker_to_index(spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, ingestion.BULK_INDEX_ORDERS_SQL)
    assert spark.streams.active == []


def monitored(spark, tmp_path, trigger=DRAIN, **options):
    source = Archive(f"{tmp_path}/in", files_per_batch=1)
    table = open_order_table(spark, f"{tmp_path}/table")
    monitor.run_monitored(
        lambda: start_ingest(
            source, table, f"{tmp_path}/checkpoint", trigger=trigger, **options
        ),
        monitor.progress_log(spark, f"{tmp_path}/progress"),
    )


def test_each_batch_is_reported_once_across_failure_and_restart(spark, tmp_path):
    append_parquet_file(tmp_path / "in", [make_message(0, None)] * 2)
    append_parquet_file(tmp_path / "in", [make_order(1, 1, "A")])
    append_parquet_file(tmp_path / "in", [make_order(2, "bad", "B")])
    log = monitor.progress_log(spark, f"{tmp_path}/progress")
    with pytest.raises(StreamingQueryException):
        monitored(spark, tmp_path)
    assert rows(log.read(), "batch_id", "input_rows") == [(0, 2), (1, 1)]

    monitored(spark, tmp_path, on_bad_id="drop")
    summary = monitor.summarize_progress(log.read())
    assert rows(summary.drop("total_ms")) == [("order_ingest", 4, 0, 3)]
    for report in records(log.read()):
        assert None not in report.values()
        assert "addBatch" in dict(report["phase_ms"]) and len(report["sources"]) == 1
    assert rows(progress_table(log.read()), "source_count") == [(1,)] * 3


def test_monitor_stores_reports_while_stream_runs_and_exits_when_it_stops(
    spark, tmp_path
):
    append_parquet_file(tmp_path / "in", [make_order(0, 1, "A")])
    log = monitor.progress_log(spark, f"{tmp_path}/progress")
    monitor_thread = threading.Thread(
        target=monitored, args=(spark, tmp_path, "100 milliseconds")
    )
    monitor_thread.start()
    try:
        deadline = time.monotonic() + 60
        while not log.exists():
            assert monitor_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)
    finally:
        for query in spark.streams.active:
            query.stop()
    monitor_thread.join(60)
    assert not monitor_thread.is_alive()
    assert rows(log.read(), "batch_id") == [(0,)]
