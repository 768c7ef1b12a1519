"""Parquet and text file sinks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, left, length


@dataclass(frozen=True)
class ParquetSink:
    """Streaming sink that appends Parquet files to a directory with exactly-once semantics.

    Spark records each committed micro-batch's files in the directory's metadata log, and Spark
    readers see only those files.
    """

    path: str
    partition_by: Sequence[str] = ()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_requests(bulks: DataFrame, path: str) -> None:
    """Write each bulk `request` to text files. No request is split, so any file can be POSTed."""
    # Strip the trailing newline, since the text writer adds it back.
    request = col("request")
    bulks.select(left(request, length(request) - 1)).write.text(path, lineSep="\n")
