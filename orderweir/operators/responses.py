"""Parse a search cluster's bulk API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    get,
    map_keys,
    map_values,
    posexplode_outer,
    struct,
    transform,
    try_variant_get,
    when,
)

from orderweir.functions.json_values import (
    json_integer,
    json_present,
    json_text,
    with_parsed_json,
)

# Maps each supported item field to its (JSON key, Spark type, parser).
ITEM_FIELDS = {
    "index_name": ("_index", "binary", json_text),
    "doc_type": ("_type", "binary", json_text),
    "doc_id": ("_id", "binary", json_text),
    "item_status": ("status", "variant", lambda status: json_integer(status, "int")),
    "failed": ("error", "variant", json_present),
    "failure_type": (
        "error",
        "variant",
        lambda error: _get_string_field(error, "type"),
    ),
    "failure_reason": (
        "error",
        "variant",
        lambda error: _get_string_field(error, "reason"),
    ),
}


def _get_string_field(value: Column, key: str) -> Column:
    return json_text(try_variant_get(value, f"$.{key}", "binary"))


def with_outcome(bulks: DataFrame, *item_fields: str) -> DataFrame:
    """Parse each bulk request's `response` once and add its outcome columns.

    - `took_ms`: the duration reported by the cluster.
    - `items`: each item's `operation`, its `failed` flag and the requested `item_fields`.
    - `bulk_cause`: io_error, http_error or unreadable if the whole request failed.
    - `bulk_failed`: whether the request or any of its items failed. The response's own `errors`
      flag is not trusted.
    """
    field_specs = {name: ITEM_FIELDS[name] for name in (*item_fields, "failed")}
    fields_ddl = ", ".join(
        dict.fromkeys(
            f"{key}: {data_type}" for key, data_type, _ in field_specs.values()
        )
    )
    response_schema = (
        f"struct<took: variant, items: array<map<string, struct<{fields_ddl}>>>>"
    )

    def parse_item(item: Column) -> Column:
        result = get(map_values(item), 0)
        return struct(
            get(map_keys(item), 0).alias("operation"),
            *[
                parser(result[key]).alias(name)
                for name, (key, _, parser) in field_specs.items()
            ],
        )

    failure_cause = (
        when(col("io_error").isNotNull(), "io_error")
        .when(~col("http_status").eqNullSafe(200), "http_error")
        .when(col("items").isNull(), "unreadable")
    )
    return (
        with_parsed_json(bulks, "_answer", col("response"), response_schema)
        .withColumn("took_ms", json_integer(col("_answer.took")))
        .withColumn("items", transform("_answer.items", parse_item))
        .withColumn("bulk_cause", failure_cause)
        .withColumn(
            "bulk_failed",
            failure_cause.isNotNull() | array_contains("items.failed", True),
        )
        .drop("_answer")
    )


def accepted_ids() -> Column:
    """Return the `doc_id` of each successful bulk item, in order, or null if `items` is null."""
    return F.filter("items", lambda item: ~item["failed"])["doc_id"]


def explode_items(bulks: DataFrame, *keep: str) -> DataFrame:
    """Explode `items` into one row per item, with a zero-based `item_no`."""
    # A non-outer explode makes Spark add a filter for empty arrays, which evaluates `items` again.
    items = bulks.select(*keep, posexplode_outer("items").alias("item_no", "item"))
    return items.filter(col("item_no").isNotNull()).select(*keep, "item_no", "item.*")
