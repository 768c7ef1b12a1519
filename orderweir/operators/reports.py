"""Parse streaming query progress reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode_outer,
    map_zip_with,
    posexplode_outer,
    struct,
    transform_values,
    try_variant_get,
)

from orderweir.functions.json_values import json_integer, json_number, with_parsed_json
from orderweir.functions.text import plain_int
from orderweir.functions.times import add_millis
from orderweir.operators.keyed import latest_per_key

BATCH_KEYS = ("run_id", "batch_id")
TOTAL_DURATION_PHASE = "triggerExecution"

_OFFSETS_SCHEMA = "map<string, map<string, variant>>"
_REPORT_SCHEMA = """struct<
    numInputRows: variant, inputRowsPerSecond: variant, processedRowsPerSecond: variant,
    durationMs: map<string, variant>, sources: array<variant>
>"""


def with_metrics(reports: DataFrame) -> DataFrame:
    """Parse each `report` once and add its metrics; missing or wrongly typed values are null.

    `phase_ms` maps each phase to its duration, and `sources` holds each source as a variant.
    """
    report = col("_report")
    durations = report["durationMs"]
    metrics = {
        "input_rows": json_integer(report["numInputRows"]),
        "input_rate": json_number(report["inputRowsPerSecond"]),
        "processing_rate": json_number(report["processedRowsPerSecond"]),
        "trigger_ms": json_integer(durations[TOTAL_DURATION_PHASE]),
        "phase_ms": transform_values(durations, lambda _, value: json_integer(value)),
        "sources": report["sources"],
    }
    parsed_df = with_parsed_json(reports, "_report", col("report"), _REPORT_SCHEMA)
    return parsed_df.withColumns(metrics).drop("_report")


def get_batch_metrics(reports: DataFrame) -> DataFrame:
    """Return the metrics and `finish_ts` of each micro-batch, taken from its latest report.

    Polling stores most reports several times, and an idle trigger reports under the next batch's
    id. Both duplicate and idle reports are dropped before any JSON is parsed.
    """
    raw_reports = reports.select(*BATCH_KEYS, "trigger_ts", "query_name", "report")
    latest_reports = with_metrics(
        latest_per_key(raw_reports, BATCH_KEYS, ["trigger_ts"])
    )
    return latest_reports.withColumn(
        "finish_ts", add_millis(col("trigger_ts"), col("trigger_ms"))
    )


def offset_ranges(reports: DataFrame, *extra: str) -> DataFrame:
    """Return the offset range each batch read from each partition, plus `extra` batch columns.

    Ranges are half-open: [`start_offset`, `end_offset`). A range is empty if either bound is null,
    as `start_offset` is in the first batch of a run.
    """

    def extract_offsets(field_name: str) -> Column:
        return try_variant_get("source", f"$.{field_name}", _OFFSETS_SCHEMA)

    batch_cols = [*BATCH_KEYS, *extra]
    sources = get_batch_metrics(reports).select(
        *batch_cols, posexplode_outer("sources").alias("source_no", "source")
    )
    source_offsets = sources.withColumns(
        {"starts": extract_offsets("startOffset"), "ends": extract_offsets("endOffset")}
    )
    topic_offsets = source_offsets.select(
        *batch_cols, "source_no", "starts", explode_outer("ends").alias("topic", "ends")
    )
    # Zipping the maps is linear in the number of partitions; a lookup for each would be quadratic.
    empty_offsets = create_map().cast("map<string, variant>")
    offset_pairs = map_zip_with(
        coalesce(col("starts")[col("topic")], empty_offsets),
        "ends",
        lambda _, start, end: struct(start.alias("start"), end.alias("end")),
    )
    partition_offsets = topic_offsets.select(
        *batch_cols,
        "source_no",
        "topic",
        explode_outer(offset_pairs).alias("partition", "pair"),
    )
    return (
        partition_offsets.filter(col("pair.end").isNotNull())
        .select(
            *batch_cols,
            "source_no",
            "topic",
            plain_int(col("partition")).alias("partition_id"),
            json_integer(col("pair.start")).alias("start_offset"),
            json_integer(col("pair.end")).alias("end_offset"),
        )
        .filter(col("partition_id").isNotNull())
    )
