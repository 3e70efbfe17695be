"""Graph representations for storage: adjacency lists by source or target, and weighted edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    flatten,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from linkrank.operators.edges import count_pairs
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.layout import BUCKET, with_bucket
from linkrank.plans.ordering import with_running_total
from linkrank.plans.skew import fan_out, lookup_join, profile_keys


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return each ``src`` with its sorted ``dsts``, including duplicates, and its ``out_degree``.

    A hot key's targets are counted and sorted across many tasks, and the final task only
    concatenates the chunks. The whole list must still fit in one row, so use :func:`outlink_chunks`
    beyond tens of millions of edges per source. Ranking depends on neither function.
    """
    edges = edges.select("src", "dst")
    profile = profile_keys(edges, ["src"])
    non_hot_edges = edges if profile.hot is None else profile.other_rows(edges)
    adjacency = non_hot_edges.groupBy("src").agg(
        sort_array(collect_list("dst")).alias("dsts")
    )
    if profile.hot is not None:
        chunks = outlink_chunks(profile.hot_rows(edges))
        adjacency = adjacency.union(
            chunks.groupBy("src").agg(_concat_in_order("chunk_no", "dsts"))
        )
    return adjacency.withColumn("out_degree", size("dsts").cast("long"))


def chunked_lists(
    pairs: DataFrame, key_col: str, member_col: str, chunk_size: int = 1000
) -> DataFrame:
    """Collect each key's members, each repeated ``links`` times, into sorted chunks.

    ``pairs`` must be unique on ``key_col`` and ``member_col``. Returns the key, a zero-based
    ``chunk_no``, the chunk's ``members`` and the key's ``total_members``. No task materializes a
    hot key's whole list or all repetitions of a member.
    """
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be at least 1, got {chunk_size}")
    runs = checkpoint(
        with_running_total(checkpoint(pairs), [key_col], [member_col], col("links"))
    )
    start = col("running_total") - col("links")
    stop = col("running_total")
    aligned_start = start - start % chunk_size
    chunk_start = aligned_start + col("offset")
    repeat_count = (
        least(stop, chunk_start + chunk_size) - greatest(start, chunk_start)
    ).cast("int")
    return (
        fan_out(runs, "offset", stop - aligned_start, chunk_size)
        .withColumn("members", array_repeat(member_col, repeat_count))
        .groupBy(key_col, (chunk_start / chunk_size).cast("int").alias("chunk_no"))
        .agg(
            _concat_in_order(member_col, "members"),
            F.max("group_total").alias("total_members"),
        )
    )


def outlink_chunks(edges: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Return chunked adjacency lists: each ``src`` with its ``dsts``, including duplicates."""
    chunks = chunked_lists(count_pairs(edges), "src", "dst", chunk_size)
    return chunks.withColumnsRenamed(
        {"members": "dsts", "total_members": "total_targets"}
    )


def backlink_chunks(edges: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Return chunked backlink lists: each ``dst`` with its distinct ``srcs``."""
    pairs = edges.select("src", "dst").distinct().withColumn("links", lit(1))
    chunks = chunked_lists(pairs, "dst", "src", chunk_size)
    return chunks.withColumnsRenamed(
        {"members": "srcs", "total_members": "total_sources"}
    )


def _concat_in_order(order_col: str, array_col: str) -> Column:
    return flatten(
        sort_array(collect_list(struct(order_col, array_col)))[array_col]
    ).alias(array_col)


def link_shares(edges: DataFrame, buckets: int | None = None) -> DataFrame:
    """Return distinct edges with ``links``, the source's ``out_degree`` and their ratio, ``share``.

    If ``buckets`` is set, also add the source's ``bucket``, hashed once per source.
    """
    pairs = checkpoint(count_pairs(edges))
    out_degrees = pairs.groupBy("src").agg(F.sum("links").alias("out_degree"))
    share = (col("links") / col("out_degree")).alias("share")
    columns = ["src", "dst", "links", "out_degree", share]
    if buckets is not None:
        out_degrees = with_bucket(out_degrees, "src", buckets)
        columns.append(BUCKET)
    return lookup_join(pairs, out_degrees, ["src"]).select(columns)
