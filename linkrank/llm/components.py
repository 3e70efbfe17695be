"""Connected components of graphs with integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from linkrank.functions.columns import stack
from linkrank.llm.frames import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each edge must point from a ``node`` to a smaller ``parent``. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until the graph is a star forest. They never increase the edge
    count, and collapse a path in a logarithmic number of iterations.
    """
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.select("node", col("parent").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = stack([{"end": col("node"), "up": 1}, {"end": col("parent"), "up": 0}])
    is_inner = ((F.max("up") == 1) & (count("*") > 1)).alias("is_inner")
    return (
        edges.select(endpoints).groupBy("end").agg(is_inner).filter("is_inner").count()
        == 0
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_parents(edges).toDF("parent", "lowest"), "parent", "left")
    return materialize(
        joined.select("node", coalesce("lowest", "parent").alias("parent")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = edges.join(_min_parents(edges), "node")
    return materialize(
        joined.select(node.alias("node"), col("lowest").alias("parent")).distinct()
    )


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for an edge list local to one task."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
