import math

import numpy as np
import pytest

from linkrank.llm import queries, vectors
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support import assert_same_rows, create_df, rows, read_table_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def create_embeddings_df(spark, records):
    return with_conflicting_columns(create_df(spark, records, SCHEMA).repartition(3))


def make_vector_with_similarity(vector: np.ndarray, cosine: float, rng) -> list[float]:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ).tolist()


def brute_force_cosine_clusters(records: list[tuple]) -> list[tuple]:
    def normalize(vector) -> np.ndarray | None:
        values = np.array(vector or [], float)
        return (
            values / math.hypot(*values)
            if np.isfinite(values).all() and values.any()
            else None
        )

    unit_vectors = [
        None if label is None else normalize(vector) for _, vector, label in records
    ]

    def is_similar(a: int, b: int) -> bool:
        if (
            unit_vectors[a] is None
            or unit_vectors[b] is None
            or records[a][2] != records[b][2]
        ):
            return False
        return (
            len(unit_vectors[a]) == len(unit_vectors[b])
            and unit_vectors[a] @ unit_vectors[b] >= 0.98
        )

    clusters = brute_force_components([row[0] for row in records], is_similar)
    return [
        (row[0], n, canonical_id, row[0] == canonical_id)
        for row, (n, canonical_id) in zip(records, clusters)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_dense_cluster_and_edge_case_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centre = rng.standard_normal(16)
    records = [
        (n, make_vector_with_similarity(centre, 0.99, rng), 1) for n in range(50)
    ]
    records += [(50 + n, rng.standard_normal(16).tolist(), n % 2) for n in range(80)]
    records += [
        (200 + n, centre.tolist(), label)
        for n, label in enumerate([1, 1, 2, None, None])
    ]
    records += [
        (500 + n, make_vector_with_similarity(centre, 0.998, rng), 1)
        for n in range(100)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    edge_cases += [
        [3.0, 4.0],
        [3e300, 4e300],
        [3e-300, 4e-300],
        [3.0, 4.0, 0.0],
        [-3.0, -4.0],
    ]
    records += [(300 + n, vector, 7) for n, vector in enumerate(edge_cases)]
    records += [(None, [3.0, 4.1], 7), (None, [1.0], 7), *[(400, [1.0] * 5000, 7)] * 2]
    groups_df = vectors.embedding_groups(
        create_embeddings_df(spark, records), block_size=8
    )
    assert_same_rows(rows(groups_df), brute_force_cosine_clusters(records))


def test_detects_pairs_just_above_threshold_without_false_positives(spark):
    rng, records = np.random.default_rng(1), []
    for n, vector in enumerate(rng.standard_normal((600, 64))):
        similar_vector = make_vector_with_similarity(
            vector, 0.980001 if n < 300 else 0.979999, rng
        )
        records += [(2 * n, vector.tolist(), 0), (2 * n + 1, similar_vector, 0)]
    actual = rows(vectors.embedding_groups(create_embeddings_df(spark, records)))
    duplicate_ids = [vec_id for vec_id, *_, is_canonical in actual if not is_canonical]
    assert len(duplicate_ids) >= 297 and max(duplicate_ids) < 600


def test_embedding_duplicates_query_matches_brute_force(spark, small_dataset):
    records = [
        tuple(row.values()) for row in read_table_rows(small_dataset, "embeddings")
    ]
    assert_same_rows(
        rows(queries.embedding_duplicates(spark, small_dataset)),
        brute_force_cosine_clusters(records),
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(vectors.embedding_groups(create_embeddings_df(spark, []))) == []
