"""Find nearest neighbours by inner product, using a block matrix join on 8-bit quantized vectors.

Each cell of the join multiplies tiles of quantized queries and candidates. The quantization
residuals bound each product's error, so only pairs that could be in a query's top k are rescored
from the original vectors and merged into its heap. The bound never prunes a true neighbour, so the
result is exact. Compute cost is O(queries * candidates); memory use does not grow with either.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, row_number, size

from orderweir.llm import arrays
from orderweir.llm.vectors import to_matrix, block_cross_search, filter_valid_vectors
from orderweir.storage import materialize

# Vector components per block or stripe: 65,536 vectors of dimension 64, or 4,096 of dimension 1,024.
CELL_COMPONENTS = 1 << 22
MAX_QUERIES_PER_BLOCK = 16_384
QUERY_TILE, CANDIDATE_TILE = 256, 4096
RESCORE_BATCH_COMPONENTS = 1 << 20


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_components: int = CELL_COMPONENTS,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, the id and `score` of each query's top `k` candidates.

    The score is the double-precision inner product, with ties broken by the smaller id. A query
    never matches its own id, and all candidates are returned if there are fewer than `k`.

    Both inputs pass through `filter_valid_vectors`, so duplicate rows count once. Vectors of
    different dimensions are not compared. If either input is empty, no rows are returned. Other
    columns are ignored.
    """
    inputs = [
        materialize(filter_valid_vectors(df, id_col, vector_col), "vectors")
        for df in (queries, candidates)
    ]
    (num_queries, query_components), (_, candidate_components) = (
        df.agg(count("*"), coalesce(F.sum(size("vector")), lit(1))).first()
        for df in inputs
    )
    num_blocks = math.ceil(
        max(query_components / cell_components, num_queries / MAX_QUERIES_PER_BLOCK)
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_stripes = math.ceil(
        max(candidate_components / cell_components, parallelism / num_blocks)
    )

    def search_cell(
        query_table: pa.Table, candidate_table: pa.Table
    ) -> dict[str, list]:
        return _top_k_in_cell(query_table, candidate_table, k)

    matches = block_cross_search(
        *inputs,
        num_blocks,
        num_stripes,
        search_cell,
        "query_id long, id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = matches.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    )
    return ranked.filter(col("rank") <= k)


@dataclass(frozen=True)
class QuantizedTile:
    """A tile of vectors with their 8-bit quantized `codes`.

    `codes * scales` approximates `vectors`, and `errors` bounds the L2 norm of each residual.
    """

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantizedTile:
        """Quantize using a per-vector scale. `errors` also covers floating-point rounding."""
        scales = np.abs(vectors).max(axis=1) / 127
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms = np.linalg.norm(scaled, axis=1) * scales
        errors = np.linalg.norm(scaled - codes, axis=1) * scales + 1e-9 * norms
        return cls(ids, vectors, codes, scales, errors, norms)

    def product_bounds(self, other: QuantizedTile) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each inner product, using Cauchy-Schwarz."""
        # BLAS has no integer matrix multiply, but floats represent these sums exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 1 << 24 else np.float64
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        estimates = products * np.outer(self.scales, other.scales)
        margins = np.stack(
            [self.lengths + self.errors, self.errors], axis=1
        ) @ np.stack([other.errors, other.lengths])
        return estimates - margins, estimates + margins


def _top_k_in_cell(
    query_table: pa.Table, candidate_table: pa.Table, k: int
) -> dict[str, list]:
    ids = candidate_table["id"].to_numpy()
    vectors = to_matrix(candidate_table["vector"])
    # Identical vectors tie, so keep only the first k, plus one in case the query is among them.
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    group_order = np.argsort(group_ids, kind="stable")
    eligible = np.sort(
        group_order[arrays.positions_in_runs(group_ids[group_order]) <= k]
    )
    candidates = _build_tiles(ids[eligible], vectors[eligible], CANDIDATE_TILE)

    matches = []
    for queries in _build_tiles(
        query_table["id"].to_numpy(), to_matrix(query_table["vector"]), QUERY_TILE
    ):
        heaps = [[] for _ in queries.ids]
        for tile in candidates:
            _update_top_k(queries, tile, heaps, k)
        for query_id, heap in zip(queries.ids.tolist(), heaps):
            matches += [(query_id, ~inverted_id, score) for score, inverted_id in heap]
    return {
        name: [row[i] for row in matches]
        for i, name in enumerate(("query_id", "id", "score"))
    }


def _build_tiles(
    ids: np.ndarray, vectors: np.ndarray, tile_size: int
) -> list[QuantizedTile]:
    starts = range(0, len(ids), tile_size)
    return [
        QuantizedTile.of(
            ids[start : start + tile_size], vectors[start : start + tile_size]
        )
        for start in starts
    ]


def _update_top_k(
    queries: QuantizedTile,
    candidates: QuantizedTile,
    heaps: list[list[tuple[float, int]]],
    k: int,
) -> None:
    """Rescore the pairs not pruned by the bounds and merge them into the top-k heaps."""
    lower_bounds, upper_bounds = queries.product_bounds(candidates)
    ids_differ = queries.ids[:, None] != candidates.ids
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    thresholds = np.maximum(
        thresholds, _kth_largest(np.where(ids_differ, lower_bounds, -np.inf), k)
    )
    rows, columns = np.nonzero(ids_differ & (upper_bounds >= thresholds[:, None]))

    scores = np.full(lower_bounds.shape, -np.inf)
    batch_size = max(1, RESCORE_BATCH_COMPONENTS // queries.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        row = rows[start : start + batch_size]
        column = columns[start : start + batch_size]
        scores[row, column] = (queries.vectors[row] * candidates.vectors[column]).sum(
            axis=1
        )

    meets_threshold = (
        scores[rows, columns] >= np.maximum(thresholds, _kth_largest(scores, k))[rows]
    )
    rows = rows[meets_threshold]
    columns = columns[meets_threshold]
    entries = zip(scores[rows, columns].tolist(), (~candidates.ids[columns]).tolist())
    for row, entry in zip(rows.tolist(), entries):
        (heapq.heappush if len(heaps[row]) < k else heapq.heappushpop)(
            heaps[row], entry
        )


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray | float:
    return np.partition(values, -k, axis=1)[:, -k] if values.shape[1] >= k else -np.inf
