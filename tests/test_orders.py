"""Tests for parsing messages into order records. The malformed payloads are synthetic."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException, PythonException, SparkRuntimeException
from pyspark.sql.functions import col

from orderweir.operators import fields, orders, user_code
from orderweir.operators.documents import build_order_actions
from orderweir.plans.records import ORDER_STAGES
from orderweir.sinks.files import ParquetSink
from orderweir.sources import Archive
from orderweir.streaming.runner import DRAIN, start_stream
from tests.support import (
    append_parquet_file,
    make_df,
    make_message,
    make_order,
    records,
    rows,
)

CLOCK = datetime.fromtimestamp(1624637761.123, timezone.utc)

# Maps each payload to its expected (customer_id, order_id).
PAYLOADS = {
    '{"customer_id":1,"order_id":"x"}': ("1", "x"),
    '{"customer_id":null,"order_id":"null"}': (None, "null"),
    '{"CUSTOMER_ID":1,"order_id":""}': (None, ""),
    '{"customer_id":1.50,"order_id":{"z": [1, 2]}}': ("1.5", '{"z":[1,2]}'),
    '{"customer_id":1e2,"order_id":true}': ("100.0", "true"),
    '{"customer_id":1,"customer_id":2,"order_id":"x","order_id":null}': ("2", "x"),
    '{"customer_id":" \\u00e9 ","order_id":"raw\ttab"}': (" é ", "raw\ttab"),
    "{'customer_id':1,'order_id':'x'}": ("1", "x"),
    '{"customer_id":1,"order_id":"x"} junk }': ("1", "x"),
    b'{"customer_id":1,"order_id":"\xff"}': ("1", "�"),
    '{"customer_id":1,"order_id":"x"': (None, None),
    '[{"customer_id":1,"order_id":"x"}]': (None, None),
    "": (None, None),
    None: (None, None),
}


def test_message_to_index_action_end_to_end(spark):
    payload = {
        "customer_id": 42,
        "order_id": "K9",
        "created_at": "Mon 4 Mar",
        "client": "kiosk",
    }
    orders_df = orders.build_order_records(
        make_df(spark, [make_message(5, payload, key=b"any")]), clock=CLOCK
    )
    [action] = records(build_order_actions(orders_df, "current"))
    assert json.loads(action.pop("body")) == {
        "customerId": 42,
        "orderId": "K9",
        "createdAt": "Mon 4 Mar",
        "client": "kiosk",
        "packetProcessingTime": "2021-06-25T16:16:01.123Z[GMT]",
    }
    assert action == {
        "index_name": "current",
        "doc_type": None,
        "doc_id": "42",
        "routing": "42",
    }


def test_extracts_payload_fields(spark):
    messages = make_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(PAYLOADS)],
    )
    actual = rows(
        orders.extract_payload_fields(messages), "msg_offset", "customer_id", "order_id"
    )
    assert [row[1:] for row in actual] == list(PAYLOADS.values())


def test_extracts_field_at_end_of_large_payload(spark):
    payload = {"note": "x" * 2_000_000, "customer_id": 1, "order_id": "last"}
    assert rows(
        orders.get_valid_orders(make_df(spark, [make_message(0, payload)])), "order_id"
    ) == [("last",)]


def test_fallback_keys_may_differ_only_in_case(spark):
    json_df = spark.createDataFrame(
        [('{"ID":1}',), ('{"id":2,"ID":3}',), ("{}",)], "text string"
    )
    actual_df = fields.extract_json_fields(json_df, "text", {"id": ["id", "ID"]})
    assert rows(actual_df) == [(None,), ("1",), ("2",)]


def test_required_fields_may_be_empty_or_nan(spark):
    values = [("", float("nan")), (None, 1.0), ("x", None)]
    df = spark.createDataFrame(values, "`a.b` string, c double")
    valid_df = fields.map_columns(
        fields.drop_incomplete_rows(df, ["a.b", "c"]), {"text": "a.b"}
    )
    assert records(valid_df) == [{"text": ""}]


def test_latest_order_by_offset_replaces_entire_row(spark):
    messages = [
        make_order(0, 7, "A", "web", seconds=9),
        make_order(1, 8, "B", "app"),
        make_order(2, "007", "C"),
        make_order(3, 8, None, "app"),
        make_message(4, None, key=b"8"),
        make_order(5, 9, "D", "web"),
    ]
    latest_df = orders.get_latest_orders(make_df(spark, messages))
    assert rows(latest_df, "customer_id", "order_id", "client") == [
        (7, "C", None),
        (8, "B", "app"),
        (9, "D", "web"),
    ]


def test_invalid_customer_id_raises_only_for_complete_messages(spark):
    non_fatal_messages = [
        make_order(0, 1, "A"),
        make_order(1, "guest", None),
        make_message(2, None),
        make_message(3, "{"),
    ]
    orders_df = orders.build_order_records(make_df(spark, non_fatal_messages))
    assert rows(orders_df.filter(col("customerId") > 0), "customerId") == [(1,)]
    with pytest.raises(SparkRuntimeException, match="guest"):
        orders.build_order_records(
            make_df(spark, [make_order(4, "guest", "")])
        ).collect()


def test_every_message_is_valid_or_has_rejection_reason(spark):
    cases = {
        None: "null_payload",
        "": "malformed",
        "[1]": "malformed",
        '{"a":' + "[" * 100_000: "malformed",
        '{"customer_id":1,': "malformed",
        "{}": "missing_customer_id",
        "{'client':'x'} ok": "missing_customer_id",
        '{"customer_id":"x"}': "missing_order_id",
        '{"customer_id":"","order_id":""}': "bad_customer_id",
        '{"customer_id":"+1","order_id":""}': None,
    }
    messages = make_df(
        spark, [make_message(offset, payload) for offset, payload in enumerate(cases)]
    )
    actual = rows(orders.classify_messages(messages), "msg_offset", "reason")
    assert actual == list(enumerate(cases.values()))


def test_sql_stages_read_earlier_stages_and_drop_temp_views(spark):
    stages = [
        ("doubled", "SELECT id * 2 AS id FROM numbers"),
        ("large", "SELECT id FROM doubled WHERE id > 2"),
        ("rest", "SELECT id FROM doubled EXCEPT SELECT id FROM large"),
    ]
    assert rows(user_code.run_sql_stages(spark.range(4), stages, "numbers")) == [
        (0,),
        (2,),
    ]
    with pytest.raises(AnalysisException):
        user_code.run_sql_stages(spark.range(4), stages[1:], "numbers")
    assert not any(map(spark.catalog.tableExists, ["numbers", "doubled", "large"]))


def run_stream_transform(spark, tmp_path, messages, transform):
    source = Archive(append_parquet_file(tmp_path / "in", messages)).stream(
        spark, f"{tmp_path}/checkpoint"
    )
    sink = ParquetSink(f"{tmp_path}/out")
    start_stream(
        transform(source),
        sink,
        f"{tmp_path}/checkpoint",
        name="user_code",
        trigger=DRAIN,
    ).awaitTermination()
    return spark.read.parquet(sink.path)


def test_sql_stage_results_match_in_batch_and_streaming(spark, tmp_path):
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(PAYLOADS)
    ] * 2

    def apply_stages(df):
        return user_code.run_sql_stages(df, ORDER_STAGES, "raw_messages")

    expected = sorted(2 * [ids for ids in PAYLOADS.values() if None not in ids])
    assert (
        rows(apply_stages(make_df(spark, messages)), "customer_id", "order_id")
        == expected
    )
    assert (
        rows(
            run_stream_transform(spark, tmp_path, messages, apply_stages),
            "customer_id",
            "order_id",
        )
        == expected
    )


def test_row_wise_user_code_runs_in_batch_and_streaming(spark, tmp_path):
    def repeat_by_offset(partition):
        for row in partition:
            yield from [{"offset": row["msg_offset"], "ignored": 1}] * row["msg_offset"]

    def transform(df):
        offsets = df.select("msg_offset")
        return user_code.transform_partition_rows(
            offsets, repeat_by_offset, "offset int"
        )

    messages = [make_message(offset, None) for offset in range(3)]
    expected = [(1,), (2,), (2,)]
    assert rows(transform(make_df(spark, messages).repartition(5))) == expected
    assert rows(run_stream_transform(spark, tmp_path, messages, transform)) == expected
    assert rows(transform(make_df(spark, []))) == []


def test_user_code_runs_once_per_partition_and_must_match_output_schema(spark):
    def count_rows(partition):
        yield {"size": sum(1 for _ in partition)}

    numbers = spark.range(50_000, numPartitions=2)
    assert (
        rows(user_code.transform_partition_rows(numbers, count_rows, "size int"))
        == [(25_000,)] * 2
    )
    with pytest.raises(PythonException, match="other"):
        user_code.transform_partitions(
            numbers, lambda batches: batches, "other int"
        ).collect()
