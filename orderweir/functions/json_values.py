"""Strict JSON parsing and serialization. Values of the wrong type become null, with no coercion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    is_variant_null,
    json_object_keys,
    lit,
    map_values,
    replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Make `from_json` accept the same input as `json_tuple`, which parses the order payloads.
PAYLOAD_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
    "allowNonNumericNumbers": "false",
}


def with_parsed_json(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Add the result of `parse_json_value` as a column, keeping the last value of duplicate keys.

    Spark allows duplicate keys only through a session config, which it rereads whenever it plans
    the query, so the config is left enabled. The only side effect is that `parse_json` also
    accepts duplicate keys.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(name, parse_json_value(text, schema))


def parse_json_value(text: Column, schema: str) -> Column:
    """Parse a single JSON value using `schema`. Only fields that do not match it become null.

    Truncated input or trailing content makes the entire result null. Declare leaf fields as binary
    for `json_text`, and as variant for the other accessors. The result is a single-row generator
    and must be selected as its own column. This prevents Spark from inlining the parse into every
    downstream filter.
    """
    # Spark stops parsing after the first value. Wrap the text in an array with its own hash as a
    # sentinel: it is exactly one complete value only if the hash is parsed as the second element.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))

    def unwrap(pair: Column) -> Column:
        is_complete = try_variant_get(pair, "$[1]", "bigint") == sentinel
        return when(is_complete, try_variant_get(pair, "$[0]", schema))

    return explode(transform(array(wrapped), unwrap))


def json_text(value: Column) -> Column:
    """Cast a binary leaf field to string.

    Binary enforces the type: any JSON value converts to string, but only strings convert to binary.
    """
    return value.cast("string")


def json_integer(value: Column, data_type: str = "bigint") -> Column:
    """Extract a JSON integer from a variant; null for other types or on `data_type` overflow."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def json_number(value: Column) -> Column:
    """Extract a JSON number from a variant as a double; null for other types."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_present(value: Column) -> Column:
    """Return whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_json_object(text: Column) -> Column:
    """Return whether a payload starts with a complete JSON object."""
    return json_object_keys(text).isNotNull()


def json_value_types(text: Column) -> Column:
    """Return the JSON type of each top-level value in a payload, in `json_object_keys` order."""
    # 12 and "12" are indistinguishable when parsed as strings. Inserting a space after every quote
    # preserves the structure and gives all strings, and only strings, a leading space.
    padded = replace(replace(text, lit('"'), lit('" ')), lit("'"), lit("' "))
    values = map_values(from_json(padded, "map<string, string>", PAYLOAD_JSON_OPTIONS))
    return transform(
        values,
        lambda value: when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number"),
    )


def to_json_document(*fields: Column) -> Column:
    """Serialize the fields as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC"})
