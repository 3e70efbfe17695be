"""Community detection and per-page triangle counting."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from linkrank.operators.edges import (
    both_directions,
    edge_ends,
    page_ids,
    unordered_pairs,
)
from linkrank.operators.numbering import number_pages
from linkrank.operators.pagerank import validate_iterations
from linkrank.plans.checkpoints import checkpoint, run_iterations
from linkrank.plans.ranges import NumberedGraph, PageRange, in_ranges, find_run_starts
from linkrank.plans.skew import lookup_join, lookup_join_endpoints

_ITERATIONS = 10


def label_propagation(edges: DataFrame, iterations: int = _ITERATIONS) -> DataFrame:
    """Compute each page's ``community`` and ``community_size`` by synchronous label propagation.

    Each page starts with its own id as its label, then adopts the most frequent label, breaking
    ties by the smallest. Its current label counts once, and a neighbour's counts once per distinct
    link in either direction. Labels are encoded as integers that preserve the order of the ids.
    """
    validate_iterations(iterations)
    graph = number_pages(edges)
    labels = checkpoint(
        propagate_labels(graph, graph.links, iterations).join(graph.names(), "id")
    )
    sizes = labels.groupBy("label").agg(count("*").alias("community_size"))
    communities = sizes.join(graph.names().toDF("label", "community"), "label")
    assignments = lookup_join(labels, communities, ["label"])
    return assignments.selectExpr("name AS id", "community", "community_size")


def propagate_labels(
    graph: NumberedGraph, pairs: DataFrame, iterations: int = _ITERATIONS
) -> DataFrame:
    """Run the :func:`label_propagation` loop over ``pairs``, returning ``id`` and ``label``."""
    neighbour_edges = both_directions(pairs.filter("src != dst").select("src", "dst"))
    neighbour_edges = neighbour_edges.union(page_ids(pairs).select("id", "id"))
    with in_ranges(graph, neighbour_edges, "id bigint, label bigint") as ranges:
        initial_messages = ranges.post(
            graph.pages.selectExpr("number AS id", "number AS label")
        )
        final_messages = run_iterations(
            lambda messages: ranges.step(
                messages, _most_frequent_labels, _most_frequent_hub_labels
            ),
            initial_messages,
            iterations,
        )
        return ranges.values(final_messages)


def _most_frequent_labels(pages: PageRange) -> list[np.ndarray]:
    labels = pages.known["label"].to_numpy()
    label_bound = labels.max() + 1
    page_label_keys, counts = np.unique(
        pages.owners * label_bound + labels[pages.neighbours], return_counts=True
    )
    page_indices, labels = np.divmod(page_label_keys, label_bound)
    run_starts = find_run_starts(page_indices)
    is_most_frequent = counts == np.maximum.reduceat(counts, run_starts)[page_indices]
    return [
        np.minimum.reduceat(np.where(is_most_frequent, labels, label_bound), run_starts)
    ]


def _most_frequent_hub_labels(votes: DataFrame) -> DataFrame:
    most_frequent = F.min(struct(-col("count"), "label"))["label"].alias("label")
    return votes.groupBy("id", "label").count().groupBy("id").agg(most_frequent)


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Compute each page's ``neighbours``, ``triangles`` and ``clustering``, ignoring direction.

    Each edge is stored under its lower-degree endpoint. This keeps hub adjacency lists short and
    bounds every list by ``sqrt(2 * E)``. Each triangle is found exactly once, by intersecting the
    lists of its two lowest-degree vertices. Wedges (pairs of a page's neighbours) are never
    enumerated.
    """
    is_not_self_loop = col("src") != col("dst")
    pairs = checkpoint(unordered_pairs(edges).select("src", "dst"))
    pages = checkpoint(
        edge_ends(pairs.withColumn("is_link", is_not_self_loop), "is_link")
        .groupBy("id")
        .agg(count_if("is_link").alias("neighbours"))
        .withColumn("number", monotonically_increasing_id())
    )
    neighbours = col("neighbours")
    triangles = coalesce("triangles", lit(0))
    max_triangles = neighbours.cast("double") * (neighbours - 1) / 2
    counts = _count_triangles_per_node(
        _degree_ordered_adjacency(pairs.filter(is_not_self_loop), pages)
    )
    return pages.join(counts, "number", "left").select(
        "id",
        "neighbours",
        triangles.alias("triangles"),
        when(neighbours > 1, triangles / max_triangles)
        .otherwise(0.0)
        .alias("clustering"),
    )


def _degree_ordered_adjacency(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each page number ``low`` with its higher-degree neighbours ``above``, by degree."""
    endpoints = [
        struct(
            col(f"{endpoint}_neighbours").alias("degree"),
            col(f"{endpoint}_number").alias("number"),
        )
        for endpoint in ("src", "dst")
    ]
    return checkpoint(
        lookup_join_endpoints(pairs, pages)
        .groupBy(least(*endpoints)["number"].alias("low"))
        .agg(sort_array(collect_list(greatest(*endpoints)))["number"].alias("above"))
    )


def _count_triangles_per_node(adjacency: DataFrame) -> DataFrame:
    """Count the ``triangles`` that contain each page ``number``."""
    neighbours_after_middle = F.slice("above", col("place") + 2, size("above")).alias(
        "above"
    )
    candidate_edges = (
        adjacency.select("*", posexplode("above").alias("place", "middle"))
        .filter(col("place") + 1 < size("above"))
        .select("low", "middle", neighbours_after_middle)
    )
    common_neighbours = lookup_join(
        candidate_edges, adjacency.toDF("middle", "above_middle"), ["middle"]
    ).select("low", "middle", array_intersect("above", "above_middle").alias("tops"))
    vertices = common_neighbours.select(
        size("tops").alias("found"),
        posexplode(concat(array("low", "middle"), "tops")).alias("corner", "number"),
    )
    partial_count = when(col("corner") < 2, col("found")).otherwise(1)
    return vertices.groupBy("number").agg(F.sum(partial_count).alias("triangles"))
