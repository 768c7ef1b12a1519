"""Tests for integer, UTF-8, timestamp and JSON column expressions."""

from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from orderweir.functions import json_values, times
from orderweir.functions.numbers import floor_div
from orderweir.functions.text import plain_int, strict_int, utf8_text
from tests.support import UTC_TIMESTAMP, LONG, TEXT

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, function, values, data_type=TEXT):
    input_df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return input_df.select(function(col("value"))).toArrow().column(0).to_pylist()


def assert_cases(spark, function, cases, data_type=TEXT):
    assert dict(zip(cases, evaluate(spark, function, list(cases), data_type))) == cases


def test_strict_int_accepts_only_optional_sign_and_ascii_digits(spark):
    valid = {"7": 7, "+7": 7, "007": 7, "0" * 40 + "7": 7, "-0": 0, None: None}
    limits = {"2147483647": 2**31 - 1, "-2147483648": -(2**31)}
    invalid = [
        "2147483648",
        "-2147483649",
        "",
        "+",
        "abc",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "1e2",
        "٧",
    ]
    assert_cases(
        spark,
        lambda text: strict_int(text, "null"),
        valid | limits | dict.fromkeys(invalid),
    )
    assert_cases(spark, strict_int, valid | limits)


@pytest.mark.parametrize("text", ["", "7 ", "2147483648"])
def test_strict_int_error_includes_invalid_input(spark, text):
    with pytest.raises(SparkRuntimeException, match=f'not a 32-bit integer: "{text}"'):
        evaluate(spark, strict_int, ["1", text])


def test_plain_int_accepts_only_canonical_form(spark):
    invalid = dict.fromkeys(["007", "+7", "-0", "", "7\n", "2147483648"])
    assert_cases(spark, plain_int, {"0": 0, "7": 7, "-7": -7} | invalid)


@few_examples
@given(st.lists(st.binary(max_size=8), min_size=50, max_size=50))
def test_utf8_text_replaces_invalid_bytes_like_python(spark, values):
    values = [*values, b"\xed\xa0\x80", b"a\xf0\x9f\x98", "é😀".encode()]
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, utf8_text, values, pa.binary()) == expected


@few_examples
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=20), st.integers(1, 10**11))
def test_floor_div_rounds_down_exactly(spark, numbers, divisor):
    actual = evaluate(spark, lambda number: floor_div(number, divisor), numbers, LONG)
    assert actual == [number // divisor for number in numbers]


def test_formats_epoch_millis_as_iso_string(spark):
    cases = {
        0: "1970-01-01T00:00:00Z[GMT]",
        -1: "1969-12-31T23:59:59.999Z[GMT]",
        1624637760000: "2021-06-25T16:16:00Z[GMT]",
        1624637761001: "2021-06-25T16:16:01.001Z[GMT]",
        1624637761100: "2021-06-25T16:16:01.1Z[GMT]",
        1624637761120: "2021-06-25T16:16:01.12Z[GMT]",
        1615689000120: "2021-03-14T02:30:00.12Z[GMT]",
        -62135596800000: "0001-01-01T00:00:00Z[GMT]",
        2**63 - 1: None,
        None: None,
    }
    assert_cases(spark, times.iso_gmt_of_millis, cases, LONG)


@few_examples
@given(st.lists(st.datetimes(), min_size=30))
def test_iso_format_truncates_to_millis_in_any_time_zone(spark, timestamps):
    timestamps = [
        *timestamps,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 6, 30, 0, 999),
    ]
    expected = [
        timestamp.isoformat(timespec="milliseconds").rstrip("0").rstrip(".") + "Z[GMT]"
        for timestamp in timestamps
    ]
    iso_strings = [timestamp.isoformat() for timestamp in timestamps]
    assert evaluate(spark, times.iso_gmt, timestamps, UTC_TIMESTAMP) == expected
    assert evaluate(spark, times.iso_gmt_of_wall_time, iso_strings) == expected


def test_utc_day_and_millis_between_round_down_around_epoch(spark):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    microsecond = timedelta(microseconds=1)
    days = {epoch - microsecond: date(1969, 12, 31), epoch: date(1970, 1, 1)}
    assert_cases(spark, times.utc_day, days, UTC_TIMESTAMP)
    millis = {
        epoch - microsecond: -1,
        epoch + 999 * microsecond: 0,
        epoch + 1000 * microsecond: 1,
    }
    assert_cases(
        spark,
        lambda end: times.millis_between(times.timestamp_literal(epoch), end),
        millis,
        UTC_TIMESTAMP,
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(datetime(2024, 3, 10))


def test_json_readers_return_null_on_type_mismatch(spark):
    values = ['"12"', "12", "1.5", "1e2", "true", "null", "[1]", '{"a":1}', "9" * 20]
    payloads = [f'{{"v":{value}}}' for value in values] + ["{}", '{"v":1', None]

    def read_non_null_values(reader, field_type):
        parsed = json_values.parse_json_value(col("value"), f"struct<v: {field_type}>")
        result_df = (
            spark.createDataFrame(payloads, "string")
            .select(parsed)
            .select(reader(col("col.v")))
        )
        return [value for (value,) in result_df.collect() if value is not None]

    assert read_non_null_values(json_values.json_text, "binary") == ["12"]
    assert read_non_null_values(json_values.json_integer, "variant") == [12]
    assert read_non_null_values(json_values.json_number, "variant") == [
        12.0,
        1.5,
        100.0,
        1e20,
    ]
    assert (
        sum(read_non_null_values(json_values.json_present, "variant"))
        == len(values) - 1
    )


def test_json_value_types_distinguishes_quoted_and_unquoted_values(spark):
    cases = {
        '{"a":"12","b":12,"c":"","d":null}': ["string", "number", "string", "null"],
        '{"a":"true","b":true,"c":"{","d":[]}': [
            "string",
            "boolean",
            "string",
            "array",
        ],
        "{'a':'it\"s','b':{'x':1,'x':2}} trailer": ["string", "object"],
        '{"a\\"":"\\\\","b":-1e400}': ["string", "number"],
        '{"a":NaN}': None,
        '[{"a":1}]': None,
    }
    assert_cases(spark, json_values.json_value_types, cases)
