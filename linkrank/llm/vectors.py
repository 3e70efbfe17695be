"""Near-duplicate embedding detection using Euclidean p-stable LSH (Datar et al., 2004).

Unit vectors with cosine similarity ``c`` have Euclidean distance ``sqrt(2 - 2c)``. Each hash table
projects them onto random Gaussian directions and quantizes each projection into cells. Vectors that
match in all cells of any table are candidates, verified by their exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from linkrank.llm import buckets
from linkrank.llm.words import splitmix64

# In multiples of the threshold distance. A pair at the threshold shares a cell 80% of the time.
_CELL_WIDTH = 4
_ROWS_PER_MATMUL = 1024
_ROUNDING_MARGIN = 1e-12


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    num_tables: int = 64,
    num_projections: int = 10,
    seed: int = 0,
    block_size: int = buckets.BLOCK_SIZE,
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Rows match if they have the same ``label`` and the cosine similarity of their ``embedding``s, in
    double precision, is at least ``threshold``. There are no false positives. Recall at the
    threshold is ``1 - (1 - 0.8 ** num_projections) ** num_tables``, by default 99.9%, and is higher
    for closer pairs. Each additional projection makes random collisions about four times rarer.
    The smallest id in each connected component is kept.

    A row matches nothing if its label is null or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths do not match. Repeated rows match like any
    other duplicates. A row with a null id is kept only if all ids in its group are null. Empty
    input returns no rows.
    """
    if num_tables < 1 or num_projections < 1 or not 0 < threshold < 1:
        raise ValueError(
            "tables and projections must be at least 1, and threshold in (0, 1)"
        )
    vector, label = col("vector"), col("label")
    is_valid = (
        label.isNotNull()
        & forall(vector, lambda x: F.abs(x) < math.inf)
        & exists(vector, lambda x: x != 0)
    )
    content_hash = struct(
        *[xxhash64(lit(salt), label, vector).alias(salt) for salt in "ab"]
    )
    rows = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
        label,
    ).withColumns(
        {
            "content": when(is_valid, content_hash),
            "scope": xxhash64(label, size(vector)),
        }
    )
    nodes = buckets.distinct_nodes(rows, "scope", "vector")
    index = _LshIndex(threshold, num_tables, num_projections, seed)
    keys = arrow_udf(index.keys, "array<bigint>")("scope", "vector")
    members = (
        buckets.find_buckets(nodes.select("node", "content", keys.alias("keys")))
        .join(nodes, "node")
        .select(
            "node",
            "copies",
            "buckets",
            "scope",
            vector,
            (8 * size(vector)).alias("bytes"),
        )
    )
    half_angle_index = replace(
        index, threshold=math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    )
    comparisons = buckets.compare_in_buckets(
        members, index.verify, half_angle_index.verify, block_size
    )
    return buckets.with_components(rows, nodes, comparisons).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _LshIndex:
    threshold: float
    tables: int
    projections: int
    seed: int

    def keys(self, scopes: pa.Array, vectors: pa.Array) -> pa.Array:
        """Compute each vector's bucket key in every hash table."""
        cell_width = _CELL_WIDTH * math.sqrt(2 - 2 * self.threshold)
        total_projections = self.tables * self.projections
        salts = splitmix64(np.arange(total_projections, dtype=np.uint64))
        keys = np.zeros((len(vectors), self.tables), np.uint64)
        for row_indices in _group_indices_by_value(
            pc.list_value_length(vectors).to_numpy()
        ):
            rng = np.random.default_rng(self.seed)
            shifts = rng.random(total_projections)
            directions = (
                rng.standard_normal((len(vectors[row_indices[0]]), total_projections))
                / cell_width
            )
            for batch_indices in np.array_split(
                row_indices, math.ceil(len(row_indices) / _ROWS_PER_MATMUL)
            ):
                matrix, norms = _to_scaled_matrix(vectors.take(batch_indices))
                cells = np.floor(matrix / norms[:, None] @ directions + shifts).astype(
                    np.int64
                )
                cell_hashes = splitmix64(cells.view(np.uint64) + salts)
                keys[batch_indices] = cell_hashes.reshape(
                    len(batch_indices), self.tables, -1
                ).sum(axis=2)
        scoped_keys = keys.view(np.int64) ^ scopes.to_numpy()[:, None]
        return pa.array(list(scoped_keys), pa.list_(pa.int64()))

    def verify(self, tile: pa.Table, candidate_mask: np.ndarray) -> np.ndarray:
        is_similar = np.zeros_like(candidate_mask)
        for row_indices in _group_indices_by_value(tile["scope"].to_numpy()):
            matrix, norms = _to_scaled_matrix(tile["vector"].take(row_indices))
            similarities = matrix @ matrix.T / np.outer(norms, norms)
            is_similar[np.ix_(row_indices, row_indices)] = (
                similarities >= self.threshold
            )
        return candidate_mask & is_similar


def _group_indices_by_value(values: np.ndarray) -> Iterator[np.ndarray]:
    return (np.flatnonzero(values == value) for value in np.unique(values))


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to avoid overflow."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix, np.linalg.norm(matrix, axis=1)
