"""Console sink for inspecting a stream's micro-batches during development."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, flatten

from orderweir.functions.numbers import sum_or_zero
from orderweir.operators.documents import row_to_document

# Spark forwards a Python worker's stderr to the executor's stderr.
_STDERR_FD = 2


@dataclass(frozen=True)
class ConsoleSink:
    """Prints each row of a micro-batch as an untruncated JSON line, followed by the row count.

    Spark's built-in console sink collects the whole batch in one process. Here each task prints
    its own rows, so on a cluster they appear in the executor logs. If `rows` is set, the driver
    prints at most that many rows per batch instead. Either way, the batch is read only once.
    """

    rows: int | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> int:
        """Print one micro-batch and return its row count."""
        task_results_df = batch_df.select(
            row_to_document(batch_df).alias("line")
        ).mapInArrow(self._print_or_keep, "size bigint, kept array<string>")
        first_lines = F.slice(flatten(collect_list("kept")), 1, self.rows or 0)
        row_count, lines = task_results_df.agg(sum_or_zero("size"), first_lines).first()
        print(f"Batch {batch_id}: {row_count} rows", *lines, sep="\n")
        return row_count

    def _print_or_keep(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row_count, preview = 0, []
        for batch in batches:
            row_count += batch.num_rows
            if self.rows is None:
                # Write each line in a single call so concurrent tasks do not interleave mid-line.
                for line in batch["line"].to_pylist():
                    os.write(_STDERR_FD, f"{line}\n".encode())
            else:
                preview += batch["line"][: self.rows - len(preview)].to_pylist()
        yield pa.record_batch(
            {"size": [row_count], "kept": pa.array([preview], pa.list_(pa.string()))}
        )
