"""Tests for nearest-neighbour search and embedding deduplication against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from orderweir.llm.neighbours import QuantizedTile, nearest_neighbours
from orderweir.llm.queries import embedding_neighbours
from orderweir.llm.small_world import HnswGraph
from orderweir.llm.vector_duplicates import (
    INITIAL_BEAM_WIDTH,
    VectorDedupConfig,
    tune_beam_width,
    cluster_vector_duplicates,
)
from tests.llm.corpus import stored, with_conflicting_columns
from tests.support import rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
]


def make_embeddings_df(spark, entries):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, entry)) for entry in entries], schema
    )
    return with_conflicting_columns(
        spark.createDataFrame(table), "id", "vector", "cell", "rank", "node"
    )


def make_edge_case_entries(vectors):
    """Return (id, vector) pairs plus a duplicate, a null id and invalid vectors (negative ids)."""
    entries = list(enumerate(vectors))
    invalid_entries = [(-1 - n, vector) for n, vector in enumerate(INVALID_VECTORS)]
    return [*entries, entries[0], (None, vectors[0]), *invalid_entries]


def assert_exact_neighbours(actual, vectors, query_ids, k):
    expected = []
    for query_id in sorted(query_ids):
        query = np.array(vectors[query_id])
        candidate_ids = [
            n for n, vec in vectors.items() if n != query_id and len(vec) == len(query)
        ]
        top_k = sorted((-(query * vectors[n]).sum(), n) for n in candidate_ids)[:k]
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_dot_product_bounds_hold_at_any_magnitude():
    rng = np.random.default_rng(1)
    left, right = rng.normal(size=(2, 200, 48)) * 10.0 ** rng.integers(
        -30, 30, (2, 200, 1)
    )
    lower, upper = QuantizedTile.of(np.arange(200), left).product_bounds(
        QuantizedTile.of(np.arange(200), right)
    )
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()


def test_sample_neighbours_match_brute_force(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in stored(sample_dir, "embeddings")
    }
    actual = rows(embedding_neighbours(spark, sample_dir))
    assert_exact_neighbours(actual, vectors, [n for n in vectors if n % 20 == 0], 20)


def test_neighbours_are_exact_with_ties_and_edge_cases_across_cells(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(1, 5, (600, 6)) * rng.choice([-1.0, 1.0], (600, 6))
    vectors[::3] = vectors[0]
    vectors = [*vectors.tolist(), [1.0, 2.0], [3.0, 4.0], [5.0]]
    embeddings_df = make_embeddings_df(spark, make_edge_case_entries(vectors))
    queries_df = embeddings_df.filter("vec_id IS NULL OR vec_id < 60 OR vec_id >= 600")
    actual = rows(nearest_neighbours(queries_df, embeddings_df, 5, cell_components=300))
    assert_exact_neighbours(
        actual, dict(enumerate(vectors)), [*range(60), 600, 601, 602], 5
    )


def test_degrees_and_components_match_brute_force_for_clusters_chains_and_edge_cases(
    spark,
):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1500, 32))
    near_dups = 3 * base[:300] + rng.normal(size=(300, 32))
    cluster = base[300] + 0.2 * rng.normal(size=(700, 32))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = rng.permutation(
        np.vstack([base, near_dups, cluster, chain, *[near_dups[:2]] * 200])
    )

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, roots = normalized @ normalized.T >= 0.95, np.arange(len(normalized))
    while (
        (new_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) != roots
    ).any():
        roots = new_roots
    expected = [(n, 0, n, True) for n in range(-len(INVALID_VECTORS), 0)]
    expected += [
        (n, adjacency[n].sum() - 1, root, root == n) for n, root in enumerate(roots)
    ]
    clusters_df = cluster_vector_duplicates(
        make_embeddings_df(spark, make_edge_case_entries(vectors.tolist()))
    )
    assert rows(clusters_df) == expected


def test_tuning_increases_beam_width_and_returns_none_for_broken_graph():
    vectors = np.random.default_rng(4).standard_normal((3000, 96), np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    high_recall_config = VectorDedupConfig(threshold=0.7, audit_recall=0.99)
    assert (
        tune_beam_width(
            HnswGraph.build(vectors), np.arange(3000), vectors, high_recall_config
        )
        > INITIAL_BEAM_WIDTH
    )

    broken_graph = HnswGraph.build(vectors[:50])
    broken_graph.layers[0][:] = np.arange(50)[:, None]
    assert (
        tune_beam_width(broken_graph, np.arange(50), vectors, VectorDedupConfig())
        is None
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    assert nearest_neighbours(empty_df, empty_df, 3).count() == 0
    assert cluster_vector_duplicates(empty_df).count() == 0
