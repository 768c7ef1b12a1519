"""Tests for documents, index actions and bulk requests."""

import base64
import json
import math
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from orderweir.jobs.indexing import export_bulk_requests, index_table, reindex
from orderweir.operators.documents import (
    build_bulk_requests,
    build_index_actions,
    normalize_types,
)
from orderweir.operators.orders import build_order_records
from orderweir.plans import documents
from orderweir.sinks.bulk import create_dry_run_sink
from tests.support import make_df, make_order, records, rows


def expected_document_value(name, value):
    """Return the expected value of a typed field after a JSON round trip."""
    if isinstance(value, date):
        timestamp = (
            value if isinstance(value, datetime) else datetime.combine(value, time())
        )
        text = timestamp.replace(tzinfo=None).isoformat(timespec="milliseconds")
        return text.rstrip("0").rstrip(".") + "Z[GMT]"
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    if isinstance(value, bytes):
        return base64.b64encode(value).decode()
    if isinstance(value, Decimal):
        return float(value)
    return dict(value) if name == "packing" and value is not None else value


def expected_documents(data_dir):
    return {
        row["row_id"]: {
            name: expected_document_value(name, value) for name, value in row.items()
        }
        for row in pq.read_table(f"{data_dir}/typed_orders.parquet").to_pylist()
    }


def test_json_documents_match_source_rows(spark, data_dir):
    expected = expected_documents(data_dir)
    actual = records(documents.json_documents(spark, data_dir))
    assert {row["row_id"]: json.loads(row["document"]) for row in actual} == expected
    for row in actual:
        assert "\n" not in row["document"]
        assert row["null_fields"] == list(expected[row["row_id"]].values()).count(None)


def test_bulk_sink_preserves_documents(spark, awkward_dir):
    expected = expected_documents(awkward_dir)
    for row in records(documents.index_typed_table(spark, awkward_dir)):
        assert json.loads(row["body"]) == expected[row["row_id"]]


def test_normalize_types_converts_by_type_and_is_idempotent(spark):
    df = spark.sql(
        "SELECT 7 AS `a.b`, 0.1F AS f, 1S AS s, DATE '2021-06-25' AS d, array(1) AS nested"
    )
    normalized_df = normalize_types(df)
    expected_types = ["bigint", "double", "smallint", "string", "array<int>"]
    assert normalized_df.dtypes == list(zip(df.columns, expected_types))
    assert rows(normalized_df) == [
        (7, 0.10000000149011612, 1, "2021-06-25T00:00:00Z[GMT]", [1])
    ]
    assert rows(normalize_types(normalized_df)) == rows(normalized_df)


def test_index_actions_require_non_null_integer_key(spark):
    df = spark.createDataFrame([(None, "7")], "id long, text string")
    with pytest.raises(ValueError, match="missing"):
        build_index_actions(df, "index", "other")
    with pytest.raises(TypeError, match="not an integer"):
        build_index_actions(df, "index", "text")
    with pytest.raises(SparkRuntimeException, match="has no id"):
        build_index_actions(df, "index", "id").collect()


def test_rows_with_null_key_are_quarantined(spark, tmp_path):
    values = [(1, 1, "a"), (1, 2, None), (None, 3, "c")]
    df = spark.createDataFrame(values, "id int, n int, v string")
    sink = create_dry_run_sink(str(tmp_path))
    unkeyed_path = f"{tmp_path}/unkeyed"
    index_table(df, sink, "things", key="id", order_by=["n"], unkeyed_path=unkeyed_path)
    assert rows(sink.sender.documents(spark)) == [
        ("things", "1", "1", '{"id":1,"n":2,"v":null}')
    ]
    assert rows(spark.read.parquet(unkeyed_path)) == [(None, 3, "c")]


@pytest.mark.parametrize(
    "size, sizes", [(1, [1, 1, 1, 1]), (3, [3, 1]), (4, [4]), (50, [4])]
)
def test_each_action_is_in_exactly_one_bulk_request(spark, size, sizes):
    messages = [
        make_order(n * 20_000, customer, "A") for n, customer in enumerate([7, 8, 7, 9])
    ]
    bulks = build_bulk_requests(
        build_order_records(make_df(spark, messages[::-1] * 2)), "index", size
    )
    actual = rows(bulks, "bulk_no", "actions", "doc_ids")
    assert [row[:2] for row in actual] == list(enumerate(sizes))
    assert [doc_id for row in actual for doc_id in row[2]] == ["7", "8", "7", "9"]


def test_bulk_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        build_bulk_requests(build_order_records(make_df(spark, [])), "index", 0)


def test_export_does_not_split_requests_across_files(spark, tmp_path):
    messages = [make_order(n, n, "line\nbreak é", partition=n % 3) for n in range(40)]
    bulks = export_bulk_requests(
        build_order_records(make_df(spark, messages)), "i", f"{tmp_path}/out", 4
    )
    file_contents = [
        path.read_text("utf-8") for path in Path(tmp_path, "out").glob("part-*")
    ]
    requests = [request for (request,) in rows(bulks, "request")]
    assert all(any(request in text for text in file_contents) for request in requests)
    assert sum(map(len, file_contents)) == sum(map(len, requests))
    header, body = map(json.loads, requests[0].split("\n")[:2])
    assert header == {"index": {"_index": "i", "_id": "0", "routing": "0"}}
    assert body["orderId"] == "line\nbreak é"


def test_reindex_writes_actions_and_rejects_superseded_or_invalid_documents(
    spark, tmp_path
):
    bodies = {
        "7": (1, '{"customerId":7,"orderId":"A"}'),
        "007": (9, '{"customerId":"007","orderId":"B"}'),
        "x": (1, '{"customerId":8,\n"orderId":"C"}'),
        "9": (1, None),
    }
    export = [
        {"doc_id": k, "doc_version": v, "doc_body": body}
        for k, (v, body) in bodies.items()
    ]
    reindex(
        make_df(spark, export, "index_documents"),
        "new",
        f"{tmp_path}/a",
        f"{tmp_path}/r",
    )
    assert rows(spark.read.parquet(f"{tmp_path}/a")) == [
        ("new", None, "7", "7", '{"customerId":7,"orderId":"A"}'),
        ("new", None, "8", "8", '{"customerId":8, "orderId":"C"}'),
    ]
    rejected_rows = rows(spark.read.parquet(f"{tmp_path}/r"), "doc_id", "outcome")
    assert rejected_rows == [("007", "superseded"), ("9", "invalid")]
