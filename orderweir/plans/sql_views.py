"""Shared DuckDB CTEs and SQL expressions for the reference SQL of the built-in queries.

These favor readability over performance and are intended for small tables. Only simple cases of
malformed payloads (single quotes or trailing text) are repaired.
"""

from __future__ import annotations

# Match hex-encoded bytes: the longest valid prefix of a UTF-8 sequence, or else any single byte.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_SEQUENCE = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}"
    f"|(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89].)(?:{_UTF8_CONTINUATION_BYTE})?"
    f"|(?:F0[9AB].|F[123]{_UTF8_CONTINUATION_BYTE}|F48.)(?:{_UTF8_CONTINUATION_BYTE}){{0,2}}"
    "|.."
)


def utf8_sql(expr: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return f"""coalesce(try(decode({expr})), array_to_string(
        [coalesce(try(decode(unhex(part))), chr(65533))
         FOR part IN regexp_extract_all(hex({expr}), '{_UTF8_SEQUENCE}')], ''))"""


def strict_int_sql(expr: str) -> str:
    """Return SQL that casts an optionally signed digit string to INT, or yields null."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INT) END"


def json_object_sql(expr: str) -> str:
    """Return SQL that parses a string as a JSON object, or yields null if it is not one."""
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN {expr}::JSON END"


def json_integer_sql(expr: str) -> str:
    """Return SQL that extracts a JSON integer, or yields null for any other type."""
    is_integer = f"json_type({expr}) IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS BIGINT) END"


def json_text_sql(expr: str) -> str:
    """Return SQL that extracts a JSON string, or yields null for any other type."""
    return f"CASE WHEN json_type({expr}) = 'VARCHAR' THEN ({expr}) ->> '$' END"


def _json_number_sql(expr: str) -> str:
    is_number = f"json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN ({expr})::DOUBLE END"


def millis_sql(start: str, end: str) -> str:
    """Return SQL for the milliseconds elapsed between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000)::BIGINT"


def nearest_rank_sql(expr: str, percentile: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile, ignoring nulls."""
    return f"list({expr} ORDER BY {expr} NULLS LAST)[(count({expr}) * {percentile} + 99) // 100]"


def _last_value_sql(key: str) -> str:
    return f"""CASE WHEN list_unique(json_keys(payload)) = len(json_keys(payload))
            THEN payload ->> '$.{key}'
            ELSE (SELECT arg_max(member.value ->> '$', member.id)
                  FROM json_each(repeating) AS member WHERE member.key = '{key}')
        END AS {key}"""


_FIELDS_SQL = ",\n".join(
    map(_last_value_sql, ["customer_id", "order_id", "created_at", "client"])
)
_STRIP_TRAILING_TEXT_SQL = "regexp_extract(value_text, '(?s)^.*}')"
_NORMALIZE_QUOTES_SQL = "replace(value_text, chr(39), chr(34))"

POSITION_DESC_SQL = "topic DESC, partition_id DESC, msg_offset DESC"

# `stored` is every feed row with its parsed payload fields, `messages` is deduplicated to one row
# per position, `valid` is the valid orders, and `held` is the latest order per customer.
# Timestamps are converted to timezone-naive UTC.
FEED_VIEWS = f"""
decoded AS (
    SELECT * REPLACE (timezone('UTC', msg_ts) AS msg_ts), {utf8_sql("msg_value")} AS value_text
    FROM order_messages
),
parsed AS (
    SELECT *,
        coalesce({json_object_sql("value_text")}, {json_object_sql(_STRIP_TRAILING_TEXT_SQL)},
                 {json_object_sql(_NORMALIZE_QUOTES_SQL)}) AS payload,
        CASE WHEN list_unique(json_keys(payload)) < len(json_keys(payload)) THEN payload END
            AS repeating
    FROM decoded
),
stored AS (
    SELECT *, CASE WHEN order_id IS NOT NULL THEN {strict_int_sql("customer_id")} END AS customer
    FROM (SELECT *, {_FIELDS_SQL} FROM parsed)
),
messages AS (SELECT DISTINCT * FROM stored),
valid AS (
    SELECT topic, partition_id, msg_offset, msg_ts, msg_key,
        customer AS customer_id, order_id, created_at, client
    FROM messages WHERE customer IS NOT NULL
),
held AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {POSITION_DESC_SQL}) = 1
)"""

CONTENT_SQL = "order_id AS orderId, created_at AS createdAt, client"

# `items` is the deduplicated items of the bulk log, and `bulks` is each request with its outcome.
BULK_VIEWS = f"""
answers AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', sent_ts) AS sent_ts),
        {json_object_sql("response")} AS answer,
        {json_integer_sql("answer -> '$.took'")} AS took_ms,
        CASE WHEN io_error IS NOT NULL THEN 'io_error'
             WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
             WHEN json_type(answer, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'unreadable'
        END AS bulk_cause
    FROM bulk_responses
),
items AS (
    SELECT *,
        json_keys(item)[1] AS operation,
        json_extract(item, '$.*')[1] AS outcome,
        {json_text_sql("outcome -> '$._id'")} AS doc_id,
        coalesce(json_type(outcome, '$.error'), 'NULL') <> 'NULL' AS failed,
        {json_text_sql("outcome -> '$.error.type'")} AS failure_type
    FROM (
        SELECT * EXCLUDE (response, answer), unnest(json_extract(answer, '$.items[*]')) AS item,
            generate_subscripts(json_extract(answer, '$.items[*]'), 1)::INT - 1 AS item_no
        FROM answers
    )
),
bulks AS (
    SELECT *, bulk_cause IS NOT NULL OR bulk_id IN (SELECT bulk_id FROM items WHERE items.failed)
        AS failed
    FROM answers
)"""

_START_OFFSET_SQL = "try_cast(source -> '$.startOffset' AS MAP(TEXT, MAP(TEXT, JSON)))[topics.key][parts.key]"

# `batches` is the latest progress report per micro-batch, and `ranges` the offset ranges it read.
PROGRESS_VIEWS = f"""
batches AS (
    SELECT run_id, batch_id, timezone('UTC', trigger_ts) AS trigger_ts, query_name,
        {json_object_sql("report")} AS figures,
        {json_integer_sql("figures -> '$.numInputRows'")} AS input_rows,
        {_json_number_sql("figures -> '$.inputRowsPerSecond'")} AS input_rate,
        {_json_number_sql("figures -> '$.processedRowsPerSecond'")} AS processing_rate,
        {json_integer_sql("figures -> '$.durationMs.triggerExecution'")} AS trigger_ms
    FROM (
        SELECT * FROM progress_reports
        QUALIFY row_number() OVER (PARTITION BY run_id, batch_id ORDER BY trigger_ts DESC) = 1
    )
),
sources AS (
    SELECT run_id, batch_id, trigger_ts + to_milliseconds(trigger_ms) AS finish_ts,
        unnest(json_extract(figures, '$.sources[*]')) AS source,
        generate_subscripts(json_extract(figures, '$.sources[*]'), 1)::INT - 1 AS source_no
    FROM batches
),
ranges AS (
    SELECT run_id, batch_id, finish_ts, source_no, topics.key AS topic,
        try_cast(parts.key AS INT) AS partition_id,
        {json_integer_sql(_START_OFFSET_SQL)} AS start_offset,
        {json_integer_sql("parts.value")} AS end_offset
    FROM sources, json_each(source, '$.endOffset') AS topics, json_each(topics.value) AS parts
    WHERE json_type(source, '$.endOffset') = 'OBJECT' AND topics.type = 'OBJECT'
        AND try_cast(parts.key AS INT)::VARCHAR = parts.key
)"""

COVERS_SQL = """ranges.topic = valid.topic AND ranges.partition_id = valid.partition_id
    AND valid.msg_offset >= ranges.start_offset AND valid.msg_offset < ranges.end_offset"""
