"""Vector validation and block-partitioned search of queries against shards of stored vectors."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_TASKS = 100_000


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one valid `vector` per `id`, taking the minimum if there are several.

    Drops null ids and vectors that are null, empty or all zeros, or that contain a null or
    non-finite element.
    """
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        df.select(col(id_col).cast("long").alias("id"), col(vector_col).alias("vector"))
        .where(
            col("id").isNotNull()
            & is_finite
            & exists("vector", lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def hash_partition_id(num_partitions: int, seed: int = 0) -> Column:
    """Return an evenly distributed partition id from a hash of `id`, independent of the vector."""
    return pmod(xxhash64("id", lit(seed)), lit(num_partitions))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def block_cross_search(
    queries: DataFrame,
    corpus: DataFrame,
    num_blocks: int,
    num_shards: int,
    search_fn: Callable[[pa.Table, pa.Table], dict[str, np.ndarray | list]],
    schema: str,
) -> DataFrame:
    """Apply `search_fn` to every combination of query block and corpus shard.

    Both inputs are hash-partitioned by id, so duplicate vectors do not cause skew. Only vectors of
    the same dimension are compared.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def search_cell(cell: pa.Table) -> pa.Table:
        query_block = cell.filter(cell["is_query"])
        shard = cell.filter(pc.invert(cell["is_query"]))
        if not query_block.num_rows or not shard.num_rows:
            return arrow_schema.empty_table()
        return pa.table(
            search_fn(query_block.sort_by("id"), shard.sort_by("id")), arrow_schema
        )

    def replicate(
        df: DataFrame, first_cell: Column, num_copies: int, step: int, is_query: bool
    ) -> DataFrame:
        cell_ids = sequence(
            first_cell, first_cell + (num_copies - 1) * step, lit(step).cast("long")
        )
        return df.withColumn("cell", explode(cell_ids)).withColumn(
            "is_query", lit(is_query)
        )

    union_df = replicate(
        queries, hash_partition_id(num_blocks, seed=1) * num_shards, num_shards, 1, True
    ).unionByName(
        replicate(corpus, hash_partition_id(num_shards), num_blocks, num_shards, False),
        allowMissingColumns=True,
    )
    num_tasks = min(num_blocks * num_shards, MAX_TASKS)
    task_id = (col("cell") % num_tasks).cast("int")
    assigned_df = union_df.withColumns({"task": task_id, "dims": size("vector")})
    by_cell = assigned_df.repartitionById(num_tasks, "task").groupBy(
        "task", "cell", "dims"
    )
    return by_cell.applyInArrow(search_cell, schema)
