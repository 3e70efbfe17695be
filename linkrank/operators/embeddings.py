"""Low-dimensional page embeddings that place linked pages close together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, sequence, transform

from linkrank.functions.columns import deterministic_uniform
from linkrank.operators.edges import both_directions, page_ids
from linkrank.operators.pagerank import validate_iterations
from linkrank.plans.checkpoints import checkpoint, run_iterations
from linkrank.plans.links import lay_out

_SHARED_COORDINATE = 0.5


def page_embeddings(
    edges: DataFrame, dimensions: int = 32, iterations: int = 2, seed: int = 0
) -> DataFrame:
    """Compute each page's ``embedding`` as a unit vector of floats.

    Vectors are initialized randomly, and each iteration averages a page's vector with those of its
    neighbours (iterated random projection, as in FastRP). Neighbours are weighted by inverse degree
    so that hubs do not collapse all embeddings to a single point.

    The last coordinate is constant before normalization. A hub's unrelated neighbours cancel out in
    the other dimensions, leaving the hub on that axis and fairly close to every page.
    """
    validate_iterations(iterations, at_least=1)
    if dimensions < 2:
        raise ValueError(f"dimensions must be at least 2, got {dimensions}")
    vector_cols = [f"x{i}" for i in range(dimensions - 1)]
    weighted_means = [
        expr(f"sum({name} * share) / sum(share) AS {name}") for name in vector_cols
    ]
    pages = checkpoint(page_ids(edges))
    neighbours = both_directions(edges.select("src", "dst")).union(
        pages.select("id", "id")
    )
    with lay_out(neighbours, distinct=True) as links:

        def average_neighbours(vectors: DataFrame) -> DataFrame:
            messages = links.join(_l2_normalize(vectors, vector_cols)).withColumn(
                "share", links.share()
            )
            return messages.groupBy(col("dst").alias("id")).agg(*weighted_means)

        vectors = run_iterations(
            average_neighbours,
            _init_random_vectors(pages, vector_cols, seed),
            iterations,
        )
    embedding_cols = [*vector_cols, "shared"]
    normalized = _l2_normalize(
        vectors.withColumn("shared", lit(_SHARED_COORDINATE)), embedding_cols
    )
    return normalized.select(
        "id", array(embedding_cols).cast("array<float>").alias("embedding")
    )


def _init_random_vectors(
    pages: DataFrame, vector_cols: Sequence[str], seed: int
) -> DataFrame:
    dims = sequence(lit(1), lit(len(vector_cols)))
    vector = transform(
        dims, lambda dim: deterministic_uniform(col("id"), dim, lit(seed)) - 0.5
    )
    coordinates = [f"point[{i}] AS {name}" for i, name in enumerate(vector_cols)]
    return pages.withColumn("point", vector).selectExpr("id", *coordinates)


def _l2_normalize(vectors: DataFrame, vector_cols: Sequence[str]) -> DataFrame:
    norm = expr(f"sqrt({' + '.join(f'{name} * {name}' for name in vector_cols)})")
    normalized_exprs = [f"{name} / length AS {name}" for name in vector_cols]
    return vectors.withColumn("length", norm).selectExpr("id", *normalized_exprs)
