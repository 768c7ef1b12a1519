"""Extension points for running user-defined SQL or Python on batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]
RowTransform = Callable[[Iterator[dict[str, Any]]], Iterable[Mapping[str, Any]]]

RECORDS_PER_BATCH = 10_000


def run_sql_stages(
    df: DataFrame, stages: Sequence[tuple[str, str]], input_name: str = "messages"
) -> DataFrame:
    """Run `(name, SQL)` stages in order and return the result of the last stage.

    A stage can read the input as `input_name` and any earlier stage by name. These temporary views
    exist only while the stages are being resolved, and a name already in use raises an error.
    Spark then optimises all stages together as a single query.
    """
    spark = df.sparkSession
    df.createTempView(input_name)
    views = [input_name]
    try:
        for name, statement in stages:
            df = spark.sql(statement)
            df.createTempView(name)
            views.append(name)
    finally:
        for name in reversed(views):
            spark.catalog.dropTempView(name)
    return df


def transform_partitions(
    df: DataFrame, transform: BatchTransform, schema: str
) -> DataFrame:
    """Call `transform` once per partition with its Arrow batches and return the rows it yields.

    Output columns are matched to `schema` by name and cast to the declared types. Batches are
    streamed one at a time, so a partition need not fit in memory.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in transform(batches):
            yield batch.select(arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(apply_transform, schema)


def transform_partition_rows(
    df: DataFrame, transform: RowTransform, schema: str
) -> DataFrame:
    """Like `transform_partitions`, but `transform` takes and yields one dictionary per row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter(transform(row for batch in batches for row in batch.to_pylist()))
        while batch_records := list(islice(records, RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_records, schema=arrow_schema)

    return df.mapInArrow(apply_transform, schema)
