"""Near-duplicate clustering of embeddings, using one HNSW graph per shard.

1. Identical vectors are deduplicated into one node. Nodes are hash-partitioned into shards by id,
   and a graph is built for each shard. Nodes joined by high-similarity edges form a local cluster
   (the `clump` column).
2. Every node queries every shard, with the beam width increased until recall against brute force
   meets the target. Candidates are recorded as cluster pairs, so a large group of near-duplicates
   need not fit in the beam and is never materialised as vector pairs.
3. Cosine similarities between candidate clusters are verified in double precision, which yields a
   link count per node and a spanning forest. A link only needs to be found in one direction.
4. The forests are merged into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, lit, size, struct

from orderweir.llm import arrays
from orderweir.llm.frames import salted_left_join
from orderweir.llm.small_world import MAX_DEGREE, HnswGraph
from orderweir.llm.vectors import (
    to_matrix,
    block_cross_search,
    hash_partition_id,
    filter_valid_vectors,
)
from orderweir.operators.components import connected_components, local_component_labels
from orderweir.operators.joins import with_group_totals
from orderweir.storage import materialize

FEWEST_SHARDS, FEWEST_BLOCKS = 4, 3
INITIAL_BEAM_WIDTH = 16
RECALL_SAMPLE_SIZE = 256
COSINE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class VectorDedupConfig:
    """Cosine similarity threshold and search settings for vector deduplication.

    `audit_recall` is the minimum recall that a shard's search must reach in one direction.
    `shard_components` bounds task memory. The default fits 32,768 vectors of 64 dimensions, or
    2,048 vectors of 1,024 dimensions.
    """

    threshold: float = 0.95
    audit_recall: float = 0.98
    shard_components: int = 1 << 21

    @property
    def loose(self) -> float:
        """The relaxed cosine threshold for candidate pairs, based on a slightly wider angle."""
        return math.cos(min(1.25 * math.acos(self.threshold), math.pi)) - 1e-4


def cluster_vector_duplicates(
    df: DataFrame,
    config: VectorDedupConfig = VectorDedupConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `n_links`, `component_id` and `kept` for each id.

    `component_id` is the minimum id in the component, and `kept` is true for that id. Every link
    meets the threshold. Only vectors of equal dimension that pass `filter_valid_vectors` are linked;
    any other id is a singleton component. Duplicate rows count once, and rows with a null id are
    dropped. Empty input returns no rows, and other columns are ignored.
    """
    valid_df = materialize(filter_valid_vectors(df, id_col, vector_col), "vectors")
    assignments = with_group_totals(
        valid_df, ["vector"], ["id"], node=F.min("id"), copies=count("*")
    )
    assignments = materialize(assignments, "vector-nodes")
    nodes = assignments.filter(col("id") == col("node")).drop("node")
    total_elements = nodes.agg(F.sum(size("vector"))).first()[0] or 0
    required_shards = math.ceil(total_elements / config.shard_components)
    num_shards = max(required_shards, FEWEST_SHARDS)
    num_blocks = max(required_shards, FEWEST_BLOCKS)

    graphs = materialize(_build_graphs(nodes, num_shards, config), "graphs")
    candidates = _find_candidate_pairs(graphs, num_blocks, num_shards, config)
    verified_df = materialize(
        _verify_pairs(candidates, graphs, config.threshold), "vector-links"
    )
    linked_df = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = linked_df.join(
        connected_components(verified_df, "node", "root"), "node"
    )

    clustered_df = salted_left_join(
        assignments.drop("vector"), linked_df, ["node"], ["id"]
    )
    n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
    component_id = coalesce("component", "node", "id")
    ids = df.select(col(id_col).cast("long").alias("id")).dropna().distinct()
    return ids.join(clustered_df, "id", "left").select(
        col("id").alias(id_col),
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_graphs(
    nodes: DataFrame, num_shards: int, config: VectorDedupConfig
) -> DataFrame:
    """Build an HNSW graph for each shard.

    Adds each node's index within the shard (`place`), its neighbours concatenated by layer (`links`)
    and its local cluster id (`clump`).
    """

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.take(
            np.argsort(arrays.mix64(shard["id"].to_numpy().astype(np.uint64)))
        )
        graph = HnswGraph.build(_l2_normalize(shard["vector"]).astype(np.float32))
        num_nodes = shard.num_rows
        base_layer = graph.layers[0]
        similarities = np.stack(
            [(graph.vectors * graph.vectors[dst]).sum(axis=1) for dst in base_layer.T],
            1,
        )
        src, slots = np.nonzero(similarities >= config.loose)
        links = [
            np.concatenate([layer[node] for layer in graph.layers if node < len(layer)])
            for node in range(num_nodes)
        ]
        cluster_ids = shard["id"].take(
            local_component_labels(src, base_layer[src, slots], num_nodes)
        )
        input_cols = {name: shard[name] for name in ("id", "copies", "vector")}
        return pa.table(
            input_cols
            | {"place": np.arange(num_nodes), "links": links, "clump": cluster_ids}
        )

    vector_type = nodes.schema["vector"].dataType.simpleString()
    schema = f"id long, copies long, vector {vector_type}, place long, links array<int>, clump long"
    sharded_df = nodes.withColumns(
        {"shard": hash_partition_id(num_shards).cast("int"), "dims": size("vector")}
    )
    by_shard = sharded_df.repartitionById(num_shards, "shard").groupBy("shard", "dims")
    return by_shard.applyInArrow(build_shard_graph, schema)


def _load_graph(shard: pa.Table) -> HnswGraph:
    adjacency = pc.list_flatten(shard["links"]).to_numpy().reshape(-1, MAX_DEGREE)
    layer_counts = pc.list_value_length(shard["links"]).to_numpy() // MAX_DEGREE
    offsets = arrays.lengths_to_offsets(layer_counts)[:-1]
    layers = [
        adjacency[offsets[layer_counts > level] + level]
        for level in range(layer_counts.max())
    ]
    return HnswGraph(_l2_normalize(shard["vector"]).astype(np.float32), layers)


def _find_candidate_pairs(
    graphs: DataFrame, num_blocks: int, num_shards: int, config: VectorDedupConfig
) -> DataFrame:
    """Return pairs of different clusters where a query from one matched a vector in the other."""

    def search_shard(query_block: pa.Table, shard: pa.Table) -> dict[str, np.ndarray]:
        shard = shard.sort_by("place")
        graph = _load_graph(shard)
        cluster_ids = shard["clump"].to_numpy()
        queries = _l2_normalize(query_block["vector"]).astype(np.float32)
        beam_width = tune_beam_width(graph, cluster_ids, queries, config)
        if beam_width is None:
            matches = _brute_force_pairs(queries, graph.vectors, config.loose)
        else:
            matches = [graph.within(queries, config.loose, beam_width)]
        query_clusters = query_block["clump"].to_numpy()
        pairs = [
            np.unique(np.sort([query_clusters[src], cluster_ids[dst]], axis=0), axis=1)
            for src, dst in matches
        ]
        return dict(zip(("one", "other"), np.hstack(pairs)))

    queries_df = graphs.select("id", "vector", "clump")
    candidates = block_cross_search(
        queries_df, graphs, num_blocks, num_shards, search_shard, "one long, other long"
    )
    return candidates.filter(col("one") != col("other")).distinct()


def tune_beam_width(
    graph: HnswGraph,
    cluster_ids: np.ndarray,
    queries: np.ndarray,
    config: VectorDedupConfig,
) -> int | None:
    """Return the smallest tested beam width meeting the recall target, or None to use brute force.

    Recall must pass on two query sets. One is a sample of the real queries. Few of those may have a
    match, so the other rotates the shard's own vectors by the threshold angle to produce worst-case
    matches.
    """
    rng = np.random.default_rng(0)
    sampled_queries = queries[rng.permutation(len(queries))[:RECALL_SAMPLE_SIZE]]
    base_vectors = graph.vectors[
        rng.integers(len(graph.vectors), size=RECALL_SAMPLE_SIZE)
    ]
    orthogonal = rng.standard_normal(base_vectors.shape, np.float32)
    orthogonal -= (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + 1e-9
    synthetic_queries = (
        config.threshold * base_vectors
        + math.sqrt(1 - config.threshold**2) * orthogonal
    )
    _, cluster_indices = np.unique(cluster_ids, return_inverse=True)

    def encode_pairs(query_indices: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.unique(query_indices * len(cluster_ids) + cluster_indices[nodes])

    beam_width = INITIAL_BEAM_WIDTH
    for probes in (synthetic_queries, sampled_queries):
        batches = _brute_force_pairs(probes, graph.vectors, config.threshold - 1e-5)
        ground_truth = np.concatenate([encode_pairs(*batch) for batch in batches])
        min_hits = config.audit_recall * len(ground_truth)
        while (
            np.isin(
                ground_truth,
                encode_pairs(*graph.within(probes, config.loose, beam_width)),
            ).sum()
            < min_hits
        ):
            if beam_width >= len(cluster_ids):
                return None
            beam_width += beam_width // 2
    return beam_width


def _brute_force_pairs(
    left: np.ndarray, right: np.ndarray, min_similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare all row pairs in bounded batches, yielding indices of those meeting `min_similarity`."""
    batch_size = max(1, COSINE_BATCH_SIZE // len(right))
    for start in range(0, len(left), batch_size):
        rows, columns = np.nonzero(
            left[start : start + batch_size] @ right.T >= min_similarity
        )
        yield start + rows, columns


def _verify_pairs(
    candidates: DataFrame, graphs: DataFrame, threshold: float
) -> DataFrame:
    """Verify links across each candidate pair and within each cluster.

    Each comparison returns a `node`'s verified `links` count and its `root` in the spanning forest.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _compute_links(left.values, right.values, threshold)
                for left, right in zip(*batch)
            ]
            if results:
                yield pa.record_batch(
                    list(np.hstack(results)), ["node", "links", "root"]
                )

    # A cluster never spans shards, so the shard size bounds the collected list.
    members = collect_list(struct("id", "copies", "vector"))
    clusters = graphs.groupBy("clump").agg(members.alias("members"))
    left_df = clusters.toDF("one", "ones")
    right_df = clusters.toDF("other", "others")
    inter_cluster_df = candidates.join(left_df, "one").join(right_df, "other")
    intra_cluster_df = clusters.filter(size("members") > 1).select("members", lit(None))
    pairs_df = inter_cluster_df.select("ones", "others").union(intra_cluster_df)
    return pairs_df.mapInArrow(verify_batches, "node long, links long, root long")


def _compute_links(
    left: pa.StructArray, right: pa.StructArray | None, threshold: float
) -> np.ndarray:
    """Compute link counts and roots between two clusters, or within `left` if `right` is None."""
    members = left if right is None else pa.concat_arrays([left, right])
    ids = members.field("id").to_numpy()
    copies = members.field("copies").to_numpy()
    vectors = _l2_normalize(members.field("vector"))
    right_offset = 0 if right is None else len(left)
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for rows, columns in _brute_force_pairs(
        vectors[: len(left)], vectors[right_offset:], threshold
    ):
        columns = columns + right_offset
        rows, columns = rows[rows < columns], columns[rows < columns]
        np.add.at(link_counts, rows, copies[columns])
        np.add.at(link_counts, columns, copies[rows])
        roots = local_component_labels(roots[rows], roots[columns], len(ids))[roots]
    return np.stack([ids, link_counts, ids[roots]])[:, link_counts > 0]
