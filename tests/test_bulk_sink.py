"""Tests for the bulk sink and indexing job. All hosts are fake and no connections are opened."""

import http.client
import io
import json
import time
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import get_json_object

from orderweir.analysis.writes import audit_writes, item_results, latency_by_host
from orderweir.operators.documents import build_index_actions
from orderweir.sinks.bulk import BulkSink, BulkWriteError, create_dry_run_sink
from orderweir.sinks.senders import HttpSender, RecordingSender
from orderweir.sources import Archive
from orderweir.streaming.indexing import start_indexing
from orderweir.streaming.runner import DRAIN, run_with_restarts
from tests.support import committed_batches, append_parquet_file, make_order, rows


def actions(spark, count):
    return build_index_actions(spark.range(count, numPartitions=1), "things", "id")


def make_stub_sender(send):
    class StubSender:
        @contextmanager
        def connect(self):
            yield send

    return StubSender()


def make_unreachable_sender():
    def send(host, request, timeout):
        raise ConnectionRefusedError("refused")

    return make_stub_sender(send)


def make_rejecting_sender(folder, doc_id):
    class RejectingSender(RecordingSender):
        def answer(self, target):
            rejection = {"status": 429, "error": {"type": "queue_full"}}
            return rejection if target["_id"] == doc_id else super().answer(target)

    return RejectingSender(folder)


def index(spark, tmp_path, sink, **options):
    source = Archive(f"{tmp_path}/in", files_per_batch=1)
    start_indexing(
        spark,
        source,
        sink,
        "orders",
        f"{tmp_path}/checkpoint",
        trigger=DRAIN,
        **options,
    ).awaitTermination()


def order_ids(documents, *columns):
    return rows(documents, *columns, get_json_object("body", "$.orderId"))


@pytest.mark.parametrize("size, sizes", [(1, [1] * 4), (3, [1, 3]), (50, [4])])
def test_flushes_final_partial_bulk_request(spark, tmp_path, size, sizes):
    sink = create_dry_run_sink(f"{tmp_path}/a folder", size)
    sink.write(actions(spark, 4))
    assert rows(sink.sender.requests(spark), F.size("accepted")) == [
        (n,) for n in sizes
    ]
    assert rows(sink.log(spark), "action_count") == [(n,) for n in sizes]
    assert rows(item_results(sink.log(spark)), "doc_id") == [
        ("0",),
        ("1",),
        ("2",),
        ("3",),
    ]
    assert sink.log(spark).filter("elapsed_ms IS NULL OR took_ms IS NULL").isEmpty()


def test_round_robin_skips_failed_hosts(spark, tmp_path):
    def send(host, request, timeout):
        if host == "b:9200":
            raise TimeoutError()
        if host == "d:9200":
            return 503, "<html>"
        return 200, json.dumps({"took": int(timeout * 1000), "items": [{"index": {}}]})

    hosts = "a:9200, b:9200,c:9200,d:9200"
    sink = BulkSink(hosts, str(tmp_path), bulk_size=1, sender=make_stub_sender(send))
    sink.write(actions(spark, 4))
    log_df = sink.log(spark)
    succeeded = [("a:9200", 1000, True), ("c:9200", 1000, True)] * 2
    failed = [("b:9200", None, False), ("d:9200", None, False)]
    assert rows(log_df, "host", "took_ms", "is_last_try") == sorted(succeeded + failed)
    assert rows(audit_writes(log_df), "bulks", "passed") == [(4, True)]
    failed_hosts_df = latency_by_host(log_df).filter("failure_rate = 1")
    assert rows(failed_hosts_df, "host") == [("b:9200",), ("d:9200",)]


def test_failed_host_is_reused_after_cooldown(spark, tmp_path):
    calls = []

    def send(host, request, timeout):
        calls.append(host)
        if len(calls) == 1:
            raise TimeoutError()
        time.sleep(2 * (len(calls) == 4))
        return 200, json.dumps({"took": len(calls), "items": [{"index": {}}]})

    sink = BulkSink(
        "a,b", str(tmp_path), 1, sender=make_stub_sender(send), host_rest_seconds=2
    )
    sink.write(actions(spark, 6))
    assert (
        "".join(host for _, host in rows(sink.log(spark), "took_ms", "host"))
        == "abbbaba"
    )


def test_write_fails_when_all_hosts_are_unreachable(spark, tmp_path):
    sink = BulkSink(
        ["a", "b"], str(tmp_path), bulk_size=1, sender=make_unreachable_sender()
    )
    with pytest.raises(BulkWriteError, match="refused"):
        sink.write(actions(spark, 4))
    assert rows(sink.log(spark), "host", "io_error", "is_last_try") == [
        ("a", "refused", False),
        ("b", "refused", True),
    ]


@pytest.mark.parametrize(
    "status, text, cause",
    [
        (502, "<html>", "http_error"),
        (200, '{"took":1,"items":[{"ind', "unreadable"),
        (200, '{"errors":false,"items":[]}', "items are missing"),
        (
            200,
            '{"errors":false,"items":[{"index":{"error":{"type":"mapping"}}}]}',
            "mapping",
        ),
    ],
)
def test_write_fails_unless_all_items_are_accepted(
    spark, tmp_path, status, text, cause
):
    sink = BulkSink(
        "a", str(tmp_path), sender=make_stub_sender(lambda *args: (status, text))
    )
    with pytest.raises(BulkWriteError, match=cause):
        sink.write(actions(spark, 1))


def test_sink_requires_at_least_one_host():
    with pytest.raises(ValueError, match="host"):
        BulkSink(" , ", "log")


@pytest.mark.parametrize(
    "precedence, sent",
    [
        ("position", [(0, "B"), (2, "D")]),
        ("time", [(0, "A"), (1, "C")]),
        ("arrival", [(0, "B"), (1, "C"), (2, "D")]),
    ],
)
def test_stale_orders_are_not_sent(spark, tmp_path, precedence, sent):
    append_parquet_file(
        tmp_path / "in", [make_order(4, 7, "A", seconds=5), make_order(5, 7, "B")]
    )
    append_parquet_file(tmp_path / "in", [make_order(1, 7, "C", seconds=9)])
    append_parquet_file(tmp_path / "in", [make_order(6, 7, "D")])
    sink = create_dry_run_sink(str(tmp_path))
    index(spark, tmp_path, sink, precedence=precedence, doc_type="order")
    assert order_ids(sink.sender.actions(spark), "batch_id") == sent
    assert order_ids(sink.sender.documents(spark), "doc_id") == [("7", sent[-1][1])]
    assert set(rows(item_results(sink.log(spark)), "doc_type")) == {("order",)}


def test_failed_micro_batch_is_replayed_until_it_succeeds(spark, tmp_path):
    append_parquet_file(tmp_path / "in", [make_order(0, 7, "A")])
    append_parquet_file(tmp_path / "in", [make_order(1, 8, "B"), make_order(2, 9, "C")])
    sink = create_dry_run_sink(str(tmp_path))
    for sender in (
        make_rejecting_sender(sink.sender.folder, "8"),
        make_unreachable_sender(),
    ):
        with pytest.raises(StreamingQueryException, match="BulkWriteError"):
            index(spark, tmp_path, replace(sink, sender=sender))
        assert committed_batches(tmp_path / "checkpoint") == [0]
        assert order_ids(sink.sender.documents(spark)) == [("A",), ("C",)]
    index(spark, tmp_path, sink)
    assert order_ids(sink.sender.documents(spark)) == [("A",), ("B",), ("C",)]
    audit_df = audit_writes(sink.log(spark))
    assert rows(
        audit_df, "batch_id", "attempt", "accepted_items", "failed_items", "passed"
    ) == [
        (0, 0, 1, 0, True),
        (1, 0, 1, 1, False),
        (1, 1, 0, 0, False),
        (1, 2, 2, 0, True),
    ]


def test_retries_resend_only_failed_items(spark, tmp_path):
    class RejectTwiceSender(RecordingSender):
        def answer(self, target):
            before_third_attempt = not any(tmp_path.glob("bulk_log/*/*/attempt=2"))
            should_reject = target["_id"] == "8" and before_third_attempt
            return (
                {"error": {"type": "queue_full"}}
                if should_reject
                else super().answer(target)
            )

    append_parquet_file(tmp_path / "in", [make_order(n, n, "A") for n in range(20)])
    sink = create_dry_run_sink(str(tmp_path))
    retrying_sink = replace(
        sink, sender=RejectTwiceSender(sink.sender.folder), attempts=4, pause_seconds=0
    )
    index(spark, tmp_path, retrying_sink)
    audit_rows = rows(audit_writes(sink.log(spark)), "attempt", "actions", "passed")
    assert audit_rows == [(0, 20, False), (1, 1, False), (2, 1, True)]
    assert sink.sender.documents(spark).count() == 20


def test_restarts_are_counted_and_last_error_is_raised(spark, tmp_path):
    append_parquet_file(tmp_path / "in", [make_order(0, 7, "A")])
    sink = create_dry_run_sink(str(tmp_path))
    senders = [make_unreachable_sender()] * 3 + [sink.sender]

    def run():
        index(
            spark, tmp_path, replace(sink, sender=senders.pop(0)), precedence="arrival"
        )

    with pytest.raises(StreamingQueryException):
        run_with_restarts(run, restarts=1, pause_seconds=0)
    assert run_with_restarts(run, restarts=5, pause_seconds=0) == 1


class FakeSocket:
    """Socket stub that records sent bytes and returns canned responses."""

    def __init__(self, responses):
        self.answers = responses
        self.written = b""
        self.closed = False

    def sendall(self, data):
        self.written += data

    def makefile(self, mode):
        return io.BytesIO(self.answers.pop(0))

    def close(self):
        self.closed = True


@pytest.fixture
def wire(monkeypatch):
    responses, sockets = [], []

    def connect(connection):
        connection.sock = FakeSocket(responses)
        sockets.append((type(connection), connection.sock))

    monkeypatch.setattr(http.client.HTTPConnection, "connect", connect)
    monkeypatch.setattr(http.client.HTTPSConnection, "connect", connect)
    return responses, sockets


def test_http_requests_reuse_connection(wire):
    responses, sockets = wire
    responses += [
        b"HTTP/1.1 %d X\r\nContent-Length: 2\r\n\r\n{}" % status
        for status in (200, 429)
    ]
    with HttpSender({"X-Team": "orders"}).connect() as send:
        assert send("search.invalid:9200", b"one\n", 1.0) == (200, "{}")
        assert send("search.invalid:9200", b"two\n", 1.0) == (429, "{}")
    [(connection_type, socket)] = sockets
    header_lines = socket.written.split(b"\r\n\r\none\n")[0].decode().split("\r\n")
    assert header_lines[:2] == [
        "POST /_bulk?timeout=1000ms HTTP/1.1",
        "Host: search.invalid:9200",
    ]
    assert {"Content-Type: application/x-ndjson", "X-Team: orders"} < set(header_lines)
    assert connection_type is http.client.HTTPConnection and socket.closed


def test_truncated_http_response_raises_io_error(wire):
    responses, sockets = wire
    responses.append(b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\n{")
    with HttpSender().connect() as send, pytest.raises(OSError, match="IncompleteRead"):
        send("https://search.invalid/prefix/", b"one\n", 0.5)
    [(connection_type, socket)] = sockets
    assert socket.written.startswith(b"POST /prefix/_bulk?timeout=500ms ")
    assert connection_type is http.client.HTTPSConnection and socket.closed
