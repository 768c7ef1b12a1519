"""Tests for retries of tasks that fail partway through, as when an executor is lost."""

from dataclasses import replace

from pyspark import TaskContext

from orderweir.operators.documents import build_index_actions
from orderweir.sinks.bulk import create_dry_run_sink
from orderweir.sinks.rows import JsonLinesWriter
from orderweir.sinks.senders import RecordingSender
from orderweir.sources import Archive
from orderweir.streaming.runner import DRAIN, start_stream
from orderweir.streaming.state import deduplicate_message_stream, compute_running_counts
from orderweir.tables import BatchTable
from tests.support import append_parquet_file, make_message, rows

OFFSETS = [(offset,) for offset in range(30)]


def make_fail_once_hook(tmp_path):
    """Return a hook that fails a task's first attempt and records the failure in a marker file."""

    def fail_once():
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            raise RuntimeError("the executor was lost")

    return fail_once


def stream_of_overlapping_files(spark, tmp_path):
    for offsets in (range(20), range(10, 30)):
        append_parquet_file(
            tmp_path / "in", [make_message(offset, None) for offset in offsets]
        )
    messages = Archive(f"{tmp_path}/in", files_per_batch=1).stream(
        spark, f"{tmp_path}/checkpoint"
    )
    return messages.select("topic", "partition_id", "msg_offset")


def drain(stream, sink, tmp_path, **options):
    checkpoint = f"{tmp_path}/checkpoint"
    start_stream(
        stream, sink, checkpoint, name="weak", trigger=DRAIN, **options
    ).awaitTermination()
    assert (tmp_path / "died").exists()


def run_with_task_failures(spark, tmp_path, stream, output_mode):
    fail_once = make_fail_once_hook(tmp_path)
    table = BatchTable(spark, f"{tmp_path}/t", "msg_offset long")
    write_batch = table.batch_writer()

    def yield_then_fail_once(batches):
        yield from batches
        fail_once()

    def sink(batch_df, batch_id):
        write_batch(
            batch_df.mapInArrow(yield_then_fail_once, batch_df.schema), batch_id
        )

    drain(stream, sink, tmp_path, output_mode=output_mode)
    return rows(table.read())


def test_deduplication_emits_each_offset_once_after_task_retry(spark, tmp_path):
    deduplicated_df = deduplicate_message_stream(
        stream_of_overlapping_files(spark, tmp_path)
    )
    assert run_with_task_failures(spark, tmp_path, deduplicated_df, "append") == OFFSETS


def test_running_counts_flag_each_row_as_new_once_after_task_retry(spark, tmp_path):
    new_df = compute_running_counts(
        stream_of_overlapping_files(spark, tmp_path)
    ).filter("is_new")
    assert run_with_task_failures(spark, tmp_path, new_df, "update") == OFFSETS


def test_row_writer_discards_output_from_failed_attempt(spark, tmp_path):
    fail_once = make_fail_once_hook(tmp_path)

    class FlakyWriter(JsonLinesWriter):
        def process(self, row):
            super().process(row)
            if row.msg_offset == 15:
                fail_once()

    stream = stream_of_overlapping_files(spark, tmp_path)
    writer = FlakyWriter(f"{tmp_path}/rows")
    drain(stream, writer, tmp_path)
    assert rows(writer.read(spark, stream.schema), "msg_offset") == sorted(
        OFFSETS + OFFSETS[10:20]
    )


def test_sender_resends_all_actions_on_task_retry(spark, tmp_path):
    fail_once = make_fail_once_hook(tmp_path)

    class FlakySender(RecordingSender):
        def answer(self, target):
            if target["_id"] == "7":
                fail_once()
            return super().answer(target)

    sink = create_dry_run_sink(str(tmp_path), bulk_size=5)
    actions = build_index_actions(spark.range(10, numPartitions=1), "things", "id")
    replace(sink, sender=FlakySender(sink.sender.folder)).write(actions)
    assert sink.sender.actions(spark).count() == 5 + 10
    assert sink.sender.documents(spark).count() == 10
    assert rows(sink.log(spark), "action_count") == [(5,), (5,)]
