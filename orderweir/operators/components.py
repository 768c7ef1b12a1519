"""Connected components of a graph with integer node ids.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). A chain of a million nodes converges in about a dozen iterations.
Between iterations, each task also contracts the edges in its partition, which resolves most small
components immediately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, shiftright, when

from orderweir.operators.joins import with_group_totals
from orderweir.storage import materialize

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    df: DataFrame,
    src_col: str,
    dst_col: str,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Label each `node` in an edge list with its `component` (minimum node id) and component `size`.

    Represent isolated nodes as self-loops to include them. Each task processes about
    `edges_in_memory` edges at a time; this setting does not affect the result.
    """
    labels = component_labels(df, src_col, dst_col, edges_in_memory)
    return with_group_totals(labels, ["component"], ["node"], size=count("*"))


def component_labels(
    df: DataFrame,
    src_col: str,
    dst_col: str,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Label nodes as in `connected_components`, skipping component sizes and their extra shuffles."""
    oriented_edges = df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("to")
    )
    graph = materialize(oriented_edges.distinct(), "links")
    edges = graph.filter(col("node") != col("to"))
    while True:
        edges = materialize(_contract_partitions(edges, edges_in_memory), "edges")
        if _is_star_forest(edges):
            break
        edges = _small_star(materialize(_large_star(edges), "edges"))

    self_loops = graph.select("node", col("node").alias("to"))
    roots = edges.select(col("to").alias("node"), "to")
    by_node = edges.union(self_loops).union(roots).groupBy("node")
    return by_node.agg(F.min("to").alias("component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(col("to").alias("node"), col("node").alias("to")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    neighbour_bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("to").alias("least"), F.max("to").alias("greatest"))
    )
    not_converged = (col("least") < col("node")) & (col("least") != col("greatest"))
    return neighbour_bounds.filter(not_converged).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), ["node"], ["to"], least=F.min("to")
    )
    return (
        neighbours.filter(col("to") > col("node"))
        .select(col("to").alias("node"), least("least", "node").alias("to"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_totals(edges, ["node"], ["to"], least=F.min("to"))
    new_src = when(col("to") == col("least"), col("node")).otherwise(col("to"))
    return neighbours.select(new_src.alias("node"), col("least").alias("to")).distinct()


def _contract_partitions(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_in_memory):
                buffer.append(batch.slice(start, edges_in_memory))
                num_buffered += buffer[-1].num_rows
                if num_buffered >= edges_in_memory:
                    yield _contract_to_stars(pa.Table.from_batches(buffer))
                    buffer, num_buffered = [], 0
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    # Numerically close ids are often connected, so co-locate them in the same partition.
    partitioned_edges = edges.withColumn("area", shiftright("node", 10)).hint(
        "rebalance", "area"
    )
    return partitioned_edges.drop("area").mapInArrow(contract_batches, edges.schema)


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite a batch of edges so each node points to the minimum node of its local component."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = local_component_labels(*np.split(node_indices, 2), len(nodes))
    is_leaf = nodes != nodes[roots]
    return pa.record_batch([nodes[is_leaf], nodes[roots][is_leaf]], schema=edges.schema)


def local_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in `range(num_nodes)` with its component's minimum node, in memory."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
