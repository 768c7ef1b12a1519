"""Helpers for building test data and comparing results."""

import json
import os
import time
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()

TABLE_SCHEMAS = {
    "order_messages": {
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "topic": TEXT,
        "partition_id": INT,
        "msg_offset": LONG,
        "msg_ts": UTC_TIMESTAMP,
        "ts_type": INT,
    },
    "start_offsets": {
        "topic": TEXT,
        "partition_id": INT,
        "start_offset": LONG,
        "saved_ts": UTC_TIMESTAMP,
    },
    "index_documents": {
        "doc_id": TEXT,
        "routing": TEXT,
        "doc_version": LONG,
        "doc_body": TEXT,
    },
    "bulk_responses": {
        "bulk_id": LONG,
        "run_id": TEXT,
        "batch_id": LONG,
        "attempt": INT,
        "host": TEXT,
        "sent_ts": UTC_TIMESTAMP,
        "action_count": INT,
        "request_bytes": LONG,
        "http_status": INT,
        "response": TEXT,
        "io_error": TEXT,
    },
    "progress_reports": {
        "run_id": TEXT,
        "batch_id": LONG,
        "trigger_ts": UTC_TIMESTAMP,
        "query_name": TEXT,
        "report": TEXT,
    },
    "typed_orders": {
        "row_id": LONG,
        "customer_id": LONG,
        "order_id": TEXT,
        "item_count": INT,
        "urgency": pa.int16(),
        "weight_kg": pa.float32(),
        "fx_rate": pa.float64(),
        "amount": pa.decimal128(12, 2),
        "is_gift": pa.bool_(),
        "placed_ts": UTC_TIMESTAMP,
        "till_ts": pa.timestamp("us"),
        "due_date": pa.date32(),
        "paid_epoch_ms": LONG,
        "note": TEXT,
        "tag_list": pa.list_(TEXT),
        "packing": pa.map_(TEXT, INT),
        "ship_to": pa.struct({"town": TEXT, "postcode": INT}),
        "receipt": pa.binary(),
    },
    "events": {
        "event_id": LONG,
        "ts": pa.timestamp("us"),
        "user_id": LONG,
        "event_type": TEXT,
        "value": pa.float64(),
        "props": TEXT,
    },
}
TABLE_SCHEMAS["outlet_messages"] = TABLE_SCHEMAS["order_messages"]

BASE_TIME = datetime(2024, 3, 10, 6, tzinfo=timezone.utc)


def timestamp_at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def make_message(offset, payload, *, topic="orders", partition=0, seconds=0, key=None):
    """Build a message row. Dict payloads are serialized to JSON; text and bytes are used as is."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "msg_key": key,
        "msg_value": text.encode() if isinstance(text, str) else text,
        "topic": topic,
        "partition_id": partition,
        "msg_offset": offset,
        "msg_ts": timestamp_at(seconds),
        "ts_type": 0,
    }


def make_order(offset, customer_id, order_id, client=None, **message_kwargs):
    payload = {"customer_id": customer_id, "order_id": order_id, "client": client}
    return make_message(offset, payload, **message_kwargs)


def make_bulk(bulk_id, accepted=(), rejected=(), *, seconds=0, **overrides):
    """Build a bulk request log row with one response item per document id."""
    items = [{"index": {"_id": str(doc_id), "status": 200}} for doc_id in accepted]
    items += [
        {"index": {"_id": str(doc_id), "error": {"type": "busy"}}}
        for doc_id in rejected
    ]
    return {
        "bulk_id": bulk_id,
        "run_id": "run",
        "batch_id": 0,
        "attempt": 0,
        "host": "a",
        "sent_ts": timestamp_at(seconds),
        "action_count": len(items),
        "request_bytes": 200 * len(items),
        "http_status": 200,
        "response": json.dumps({"took": 5, "items": items}),
        **overrides,
    }


def report(
    batch_id,
    start,
    end,
    *,
    run_id="run",
    seconds=0,
    trigger_ms=100,
    consumer="consumer",
):
    """Build a batch progress report for one offset range in partition 0 of the `orders` topic."""
    source = {
        "startOffset": {"orders": {"0": start}},
        "endOffset": {"orders": {"0": end}},
    }
    return {
        "run_id": run_id,
        "batch_id": batch_id,
        "trigger_ts": timestamp_at(seconds),
        "query_name": consumer,
        "report": json.dumps(
            {"durationMs": {"triggerExecution": trigger_ms}, "sources": [source]}
        ),
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_SCHEMAS[table_name]))


def make_df(spark, rows, table_name="order_messages"):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_parquet_file(folder, rows, table_name="order_messages"):
    """Add a Parquet file with the latest modification time to `folder`; return the folder path."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"part-{file_index}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    os.utime(path, (time.time() + file_index,) * 2)
    return str(folder)


def records(df, *columns):
    """Collect a DataFrame as dicts, with UTC timestamps regardless of the session time zone."""
    return (df.select(*columns) if columns else df).toArrow().to_pylist()


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, nulls first."""
    tuples = [tuple(record.values()) for record in records(df, *columns)]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir, sql):
    """Run DuckDB SQL over a folder of tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = f"{data_dir}/{table_name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def _comparable(value):
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return _comparable(list(value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(_comparable, value))
    return value


def assert_matches_sql(df, data_dir, sql, ignored_columns=()):
    """Assert that `df` without `ignored_columns` matches the SQL result, including duplicates."""
    actual = df.toArrow().drop_columns(list(ignored_columns))
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    df_counts, sql_counts = (
        Counter(map(_comparable, t.to_pylist())) for t in (actual, expected)
    )
    surplus = list(df_counts - sql_counts)[:3]
    missing = list(sql_counts - df_counts)[:3]
    assert (
        not surplus and not missing
    ), f"{data_dir}\nsurplus: {surplus}\nmissing: {missing}"


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def committed_batches(checkpoint):
    return sorted(
        int(p.name) for p in Path(checkpoint).glob("commits/*") if p.name.isdigit()
    )
