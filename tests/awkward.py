"""Small tables with many edge cases. All data, including corrupt text, is synthetic.

Compared with the samples, they add timestamp ties, microseconds, offsets on block boundaries,
overlapping ranges, mistyped JSON values, and a hot customer key with a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tests.support import TABLE_SCHEMAS, append_parquet_file

FILES_PER_TABLE = 3
FIRST_OFFSETS = {
    ("orders", 0): 0,
    ("orders", 2): 16_300,
    ("orders", 10): 2**40 - 90,
    ("orders-eu", 0): 65_500,
    ("orders_b2b", 0): 7,
    ("partner-orders", 1): 2**31 - 50,
    ("Orders-test", 0): 3,
}
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 58, tzinfo=timezone.utc),
    *(datetime(2024, 3, day, 23, 58, tzinfo=timezone.utc) for day in (7, 10, 13, 15)),
    datetime(2024, 11, 3, 5, 58, tzinfo=timezone.utc),
]
BAD_IDS = [
    "",
    " 7",
    "7 ",
    "7\n",
    "7.0",
    7.5,
    "1e2",
    2**31,
    "٧",
    "guest",
    True,
    {"id": 7},
]
MALFORMED_PAYLOADS = [
    b"",
    b"null",
    b"{}",
    b'{"customer_id":7,"order_id":"cut',
    b'[{"customer_id":7,"order_id":"wrapped"}]',
    b"\x01\xff\xe2\x82 binary",
    b'{"Customer_ID":7,"order_id":"case"}',
    b'{"customer_id":7,"order_id":null}',
    b'{"order":{"customer_id":7,"order_id":"nested"}}',
]
LENIENT_PAYLOADS = [
    b"{'customer_id': 3, 'order_id': 'quotes'}",
    b'{"customer_id":4,"order_id":"trailer"} ok',
    b'{"customer_id":"x","customer_id":5,"order_id":"twice","order_id":null}',
    b'{"customer_id":6,"order_id":"bytes","client":"m\xf3vil"}',
    b'{"customer\\u0049d":16,"order_id":"escaped key"}',
]


def generate_tables(seed):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    return {
        "order_messages": _with_duplicates(rng, messages),
        "start_offsets": _with_duplicates(rng, _start_offsets(rng)),
        "index_documents": _generate_documents(rng),
        "bulk_responses": _with_duplicates(rng, _generate_bulks(rng)),
        "progress_reports": _with_duplicates(rng, _reports(rng, messages)),
        "typed_orders": _generate_typed_orders(rng),
        "events": _with_duplicates(rng, _generate_events(rng)),
        "outlet_messages": _with_duplicates(rng, _generate_messages(rng)),
    }


def write_tables(output_dir, rows_by_table):
    """Write each table as a Parquet folder; tables missing from `rows_by_table` are written empty."""
    for table in TABLE_SCHEMAS:
        for file_index in range(FILES_PER_TABLE):
            file_rows = rows_by_table.get(table, [])[file_index::FILES_PER_TABLE]
            append_parquet_file(f"{output_dir}/{table}.parquet", file_rows, table)
    return str(output_dir)


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(all_rows)
    return all_rows


def _random_timestamp(rng):
    fraction = timedelta(microseconds=rng.choice([0, 0, 0, 1, 999, 1000, 500_500]))
    return (
        rng.choice(BASE_TIMESTAMPS)
        + timedelta(seconds=20 * rng.randrange(15))
        + fraction
    )


def _random_customer_id(rng):
    uniform_id = rng.choice([*range(40), -5, 70_000, 2**31 - 1, -(2**31)])
    return 8 if rng.random() < 1 / 3 else uniform_id


def _corrupt_fields(rng, fields, probability=0.08):
    """Randomly drop fields or replace their values with ones of another type."""
    bad_values = [None, "12", 12, 1.5, True, [], {}]
    retained = {
        name: value for name, value in fields.items() if rng.random() > probability / 2
    }
    return {
        name: rng.choice(bad_values) if rng.random() < probability else retained[name]
        for name in retained
    }


def _maybe_malformed_json(rng, value):
    text = json.dumps(value)
    return (
        rng.choice([None, text[:-3], "<html>", "[1]"]) if rng.random() < 0.08 else text
    )


def _random_payload(rng, topic):
    customer_id = _random_customer_id(rng)
    id_variants = [customer_id] * 5 + [f"{customer_id:+d}", f"{customer_id:015d}"]
    shared_order_ids = [
        "",
        12,
        "12",
        f"pair-{customer_id // 2}",
        f"Pair-{(customer_id + 1) // 6} ",
    ]
    fields = {
        rng.choice(["customer_id"] * 20 + ["customerId"]): rng.choice(id_variants),
        "order_id": (
            rng.choice(shared_order_ids)
            if rng.random() < 0.04
            else f"own-{customer_id}"
        ),
        "created_at": rng.choice([None, "2024-03-01", 1709251200]),
        "client": rng.choice([None, "", "web", "Web", "é", 'q"\\', {"app": [1, 2]}]),
    }
    if rng.random() < 0.5 and str(fields["order_id"]).startswith("own"):
        fields["order_id"] += f"-{rng.randrange(1000)}"
    if rng.random() < 0.05 and topic != "orders_b2b":
        fields["customer_id"] = rng.choice(BAD_IDS)
    well_formed = json.dumps(fields).encode()
    edge_cases = [
        rng.choice(MALFORMED_PAYLOADS),
        rng.choice(LENIENT_PAYLOADS),
        None,
        None,
    ]
    return rng.choice([well_formed] * 14 + edge_cases), customer_id


def _generate_messages(rng):
    messages = []
    for (topic, partition), offset in FIRST_OFFSETS.items():
        for _ in range(40 if topic > "orders" else 200):
            payload, customer_id = _random_payload(rng, topic)
            keys = [b"%d" % customer_id] * 4 + [
                b"%+04d" % customer_id,
                None,
                b"",
                b"\xff",
            ]
            values = [
                rng.choice(keys),
                payload,
                topic,
                partition,
                offset,
                _random_timestamp(rng),
                0,
            ]
            messages.append(dict(zip(TABLE_SCHEMAS["order_messages"], values)))
            offset += rng.choice([1] * 30 + [2, 3, 70, 16_384, 150_000])
    return messages


def _start_offsets(rng):
    return [
        {
            "topic": topic,
            "partition_id": partition,
            "start_offset": rng.choice(
                [-2, -1, first_offset + 9, first_offset + 30, 2**62]
            ),
            "saved_ts": rng.choice(BASE_TIMESTAMPS[1:3]),
        }
        for (topic, partition), first_offset in [
            *list(FIRST_OFFSETS.items())[1:],
            (("gone", 0), 0),
        ]
        for _ in range(3)
    ]


def _generate_documents(rng):
    documents = []
    for doc_id in [*map(str, range(-5, 30)), "007", "+8", "", "é", "Z", "a", "999"]:
        customer_id = (
            int(doc_id)
            if doc_id.isdigit() and rng.random() < 0.6
            else _random_customer_id(rng)
        )
        body = {
            "customerId": customer_id,
            "orderId": f"own-{customer_id}",
            "createdAt": None,
            "client": "web",
        }
        documents.append(
            {
                "doc_id": doc_id,
                "routing": rng.choice([doc_id, None]),
                "doc_version": rng.choice([1, 2, -(2**63)]),
                "doc_body": _maybe_malformed_json(rng, _corrupt_fields(rng, body)),
            }
        )
    return documents


def _random_bulk_item(rng):
    customer_id = _random_customer_id(rng)
    doc_id = rng.choice([str(customer_id)] * 9 + [f"0{customer_id}"])
    result = {
        "_index": "orders",
        "_type": "order",
        "_id": doc_id,
        "status": 200,
        "error": None,
    }
    if rng.random() < 0.3:
        error = {
            "type": rng.choice(["busy", "unknown", "io_error"]),
            "reason": 'a "reason"',
        }
        result |= {
            "status": rng.choice([429, 2**31]),
            "error": _corrupt_fields(rng, error),
        }
    item = {rng.choice(["index", "create"]): _corrupt_fields(rng, result)}
    return rng.choice([item] * 40 + [None, 3, {}, {"index": None}, {"index": "done"}])


def _generate_bulks(rng):
    bulk_responses = []
    for bulk_id in range(300):
        items = [_random_bulk_item(rng) for _ in range(rng.randrange(5))]
        took_ms = rng.choice([rng.randrange(20), rng.randrange(100_000)])
        response = _corrupt_fields(
            rng, {"took": took_ms, "errors": False, "items": items}
        )
        bulk_responses.append(
            {
                "bulk_id": bulk_id,
                "run_id": rng.choice("abc"),
                "batch_id": rng.randrange(12),
                "attempt": rng.randrange(3),
                "host": rng.choice(["a", "A", None]),
                "sent_ts": _random_timestamp(rng),
                "action_count": len(items),
                "request_bytes": 200 * len(items),
                "http_status": rng.choice([200] * 15 + [502, None]),
                "response": _maybe_malformed_json(rng, response),
                "io_error": rng.choice([None] * 20 + ["reset", ""]),
            }
        )
    return bulk_responses


def _random_source_progress(rng, messages):
    start_offsets, end_offsets = {}, {}
    for message in rng.sample(messages[:-200], 3):
        topic = message["topic"]
        start = message["msg_offset"]
        partition = rng.choice(
            [str(message["partition_id"])] * 12 + ["00", "x", "-1", "77"]
        )
        length = rng.choice([-3, 0, 1, 2, 5, 5, 20, 20, 64, 130])
        start_offsets.setdefault(topic, {})[partition] = start
        end_offsets.setdefault(topic, {})[partition] = start + length
        if rng.random() < 0.1:
            bad_offset = rng.choice([None, "12", 1.5, start + 300_000])
            rng.choice([start_offsets, end_offsets])[topic][partition] = bad_offset
    return _corrupt_fields(
        rng, {"startOffset": start_offsets, "endOffset": end_offsets}
    )


def _reports(rng, messages):
    reports = {}
    for run_id in "abcdeF":
        for batch_id in rng.choices([*range(12), *range(16_380, 16_388)], k=30):
            durations = {
                "addBatch": 5,
                "triggerExecution": rng.choice([0, 2000, 2001, 20_000]),
            }
            sources = [
                _random_source_progress(rng, messages) for _ in range(rng.randrange(3))
            ]
            metrics = {
                "numInputRows": rng.randrange(5),
                "inputRowsPerSecond": rng.choice([2, 0.1, 1e-9]),
                "processedRowsPerSecond": rng.random(),
                "durationMs": _corrupt_fields(rng, durations),
                "sources": rng.choice([sources] * 9 + [[None, *sources]]),
            }
            trigger_ts = _random_timestamp(rng)
            reports[run_id, batch_id, trigger_ts] = {
                "run_id": run_id,
                "batch_id": batch_id,
                "trigger_ts": trigger_ts,
                "query_name": rng.choice(["main", "main", "Main", None]),
                "report": _maybe_malformed_json(rng, _corrupt_fields(rng, metrics)),
            }
    return list(reports.values())


def _generate_rows(rng, values_by_column, count):
    return [
        {name: rng.choice([None, *values]) for name, values in values_by_column.items()}
        for _ in range(count)
    ]


def _generate_typed_orders(rng):
    floats = [0.1, -2.5, 1e7, float("nan"), float("inf"), float("-inf")]
    naive_timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 120_000),
        datetime(2024, 11, 3, 6, 30, 0, 999),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1500, 1, 1, 0, 0, 10),
        datetime(9999, 12, 30, 23, 59, 59, 1000),
    ]
    values_by_column = {
        "customer_id": [*range(-1, 20), 2**40],
        "order_id": ["", "A"],
        "item_count": [0, -(2**31)],
        "urgency": [3],
        "weight_kg": floats,
        "fx_rate": floats,
        "amount": [Decimal("1.50"), Decimal("-9999999999.99")],
        "is_gift": [True, False],
        "placed_ts": [ts.replace(tzinfo=timezone.utc) for ts in naive_timestamps],
        "till_ts": naive_timestamps,
        "due_date": [date(1969, 12, 31), date(2024, 3, 10), date(1582, 10, 10)],
        "paid_epoch_ms": [0, -1, 1_624_637_761_100],
        "note": ["", 'a"b\\c\n\t\x00 😀'],
        "tag_list": [[], ["a", None]],
        "packing": [[], [("boxes", 1), ("bags", None)]],
        "ship_to": [{"town": None, "postcode": 1}],
        "receipt": [b"", bytes(range(256))],
    }
    return [
        {"row_id": row_id, **row}
        for row_id, row in enumerate(_generate_rows(rng, values_by_column, 90))
    ]


def _generate_events(rng):
    values_by_column = {
        "ts": [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 15)],
        "user_id": range(12),
        "event_type": ["view", "View"],
        "value": [1.0, float("nan"), float("inf")],
        "props": ["", "Z", "a", "é", "😀", "￿"],
    }
    return [
        {"event_id": rng.randrange(2), **row}
        for row in _generate_rows(rng, values_by_column, 400)
    ]
