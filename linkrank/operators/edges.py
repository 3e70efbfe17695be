"""Basic edge table transformations shared by the other operators."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    posexplode,
    struct,
)


def reverse(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    swapped = {"src": "dst", "dst": "src"}
    return edges.select(
        *[col(swapped.get(name, name)).alias(name) for name in edges.columns]
    )


def both_directions(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan."""
    extra_cols = [name for name in edges.columns if name not in ("src", "dst")]
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)), *extra_cols)


def edge_ends(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each edge into one row per endpoint, with its ``id`` and an ``is_source`` flag."""
    endpoints = edges.select(
        posexplode(array("src", "dst")).alias("end", "id"), *extra_cols
    )
    return endpoints.select("id", (col("end") == 0).alias("is_source"), *extra_cols)


def page_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct ``id`` values of all edge endpoints."""
    return edge_ends(edges).select("id").distinct()


def count_pairs(edges: DataFrame) -> DataFrame:
    """Count the ``links`` for each distinct (``src``, ``dst``) pair."""
    return edges.groupBy("src", "dst").agg(count("*").alias("links"))


def count_pairs_per_batch(edges: DataFrame) -> DataFrame:
    """Count pairs per Arrow batch to pre-aggregate heavily duplicated edges without a shuffle.

    Unlike :func:`count_pairs`, a pair may span several rows; sum ``links`` to get its total.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table(batch).group_by(["src", "dst"], use_threads=False)
            pair_counts = pairs.aggregate([([], "count_all")]).select(
                ["src", "dst", "count_all"]
            )
            yield from pair_counts.rename_columns(["src", "dst", "links"]).to_batches()

    endpoints = edges.select("src", "dst")
    return endpoints.mapInArrow(aggregate_batches, count_pairs(endpoints).schema)


def unordered_pairs(edges: DataFrame) -> DataFrame:
    """Deduplicate edges into pairs with ``src <= dst`` and ``forward`` and ``backward`` flags."""
    src, dst = col("src"), col("dst")
    pairs = edges.select(
        least(src, dst).alias("src"),
        greatest(src, dst).alias("dst"),
        (src <= dst).alias("forward"),
        (src >= dst).alias("backward"),
    )
    return pairs.groupBy("src", "dst").agg(
        F.max("forward").alias("forward"), F.max("backward").alias("backward")
    )
