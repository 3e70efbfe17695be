"""Degree counts and graph size and skew statistics. Partial aggregation handles skew from hubs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from linkrank.functions.buckets import bucket_of_hash, string_hash
from linkrank.operators.edges import count_pairs, edge_ends
from linkrank.plans.checkpoints import checkpoint_with_metrics


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``out_degree`` of each ``src``, including duplicate edges."""
    return edges.groupBy("src").agg(count("*").alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``out_degree`` and ``in_degree`` per page, including duplicates. Supports streaming."""
    is_source = col("is_source")
    return (
        edge_ends(edges)
        .groupBy("id")
        .agg(
            count_if(is_source).alias("out_degree"),
            count_if(~is_source).alias("in_degree"),
        )
    )


def page_profiles(edges: DataFrame) -> DataFrame:
    """Return each page's degrees with and without duplicate edges, and its ``kind``.

    A ``dead_end`` has no out-links, an ``orphan`` has no in-links, and other pages are ``linked``.
    """
    kind = (
        when(col("out_degree") == 0, "dead_end")
        .when(col("in_degree") == 0, "orphan")
        .otherwise("linked")
    )
    return _link_counts(edges).drop("self_links").withColumn("kind", kind)


def summarize(edges: DataFrame) -> DataFrame:
    """Return one row of summary statistics, all zero if the graph has no edges."""
    metrics = {
        "vertices": count("*"),
        "edges": F.sum("out_degree"),
        "distinct_edges": F.sum("distinct_targets"),
        "self_links": F.sum("self_links"),
        "dead_ends": count_if(col("out_degree") == 0),
        "orphans": count_if(col("in_degree") == 0),
        "max_out_degree": F.max("out_degree"),
        "max_in_degree": F.max("in_degree"),
    }
    return _link_counts(edges).agg(
        *[coalesce(metric, lit(0)).alias(name) for name, metric in metrics.items()]
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Count pages by in- and out-degree, along with the share that have at least that degree.

    The window runs over distinct degrees, and E edges produce at most about ``sqrt(2 * E)`` of them.
    """
    by_degree = _unpivot_degrees(degrees(edges)).groupBy("direction", "degree")
    direction_window = Window.partitionBy("direction")
    tail_count = F.sum("vertices").over(direction_window.orderBy(desc("degree")))
    return by_degree.agg(count("*").alias("vertices")).withColumn(
        "tail_share", tail_count / F.sum("vertices").over(direction_window)
    )


def heavy_hitters(edges: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return pages that are the source or target of at least ``min_share`` of all ``links``.

    Counts are exact: partial aggregation takes one pass, like a sketch, without approximation error.
    """
    page_degrees, metrics = checkpoint_with_metrics(
        degrees(edges), edges=F.sum("out_degree")
    )
    share = try_divide(col("degree"), lit(metrics["edges"] or 0))
    hubs = _unpivot_degrees(page_degrees).filter(share >= min_share)
    return hubs.select("direction", "id", col("degree").alias("links"))


def estimate_referrers(edges: DataFrame, precision: int = 12) -> DataFrame:
    """Return exact ``links`` and approximate distinct ``referrers`` counts for each ``dst``.

    Uses a single shuffle of HyperLogLog sketches with ``2 ** precision`` registers. At low
    cardinality a sketch stays sparse and nearly exact. Sources are hashed first because sketches
    ignore empty strings.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("src"), precision))
    return edges.groupBy("dst").agg(
        count("*").alias("links"), least(estimate, count("*")).alias("referrers")
    )


def bucket_balance(edges: DataFrame, bucket_counts: Sequence[int]) -> DataFrame:
    """Count sources and links per bucket, including empty ones, for each candidate ``bucket_count``."""
    if not bucket_counts or min(bucket_counts) < 1:
        raise ValueError(f"bucket counts must be at least 1, got {list(bucket_counts)}")
    bucket_count = explode(lit(sorted(set(bucket_counts)))).alias("bucket_count")
    hashed = (
        degrees(edges)
        .withColumn("hash", string_hash(col("id")))
        .select("*", bucket_count)
    )
    bucket = bucket_of_hash(col("hash"), col("bucket_count")).alias("bucket")
    all_buckets = explode(sequence(lit(0), col("bucket_count") - 1))
    candidates = edges.sparkSession.range(1, numPartitions=1).select(bucket_count)
    return (
        hashed.select("bucket_count", bucket, "out_degree", "in_degree")
        .union(candidates.select("bucket_count", all_buckets, lit(0), lit(0)))
        .groupBy("bucket_count", "bucket")
        .agg(
            count_if(col("out_degree") > 0).alias("sources"),
            F.sum("out_degree").alias("out_links"),
            F.sum("in_degree").alias("in_links"),
        )
    )


def _link_counts(edges: DataFrame) -> DataFrame:
    def sum_links_if(condition: Column) -> Column:
        return F.sum(when(condition, col("links")).otherwise(0))

    is_source = col("is_source")
    pairs = count_pairs(edges).withColumn("is_loop", col("src") == col("dst"))
    return (
        edge_ends(pairs, "links", "is_loop")
        .groupBy("id")
        .agg(
            sum_links_if(is_source).alias("out_degree"),
            sum_links_if(~is_source).alias("in_degree"),
            count_if(is_source).alias("distinct_targets"),
            count_if(~is_source).alias("distinct_sources"),
            sum_links_if(is_source & col("is_loop")).alias("self_links"),
        )
    )


def _unpivot_degrees(page_degrees: DataFrame) -> DataFrame:
    renamed = page_degrees.withColumnsRenamed({"in_degree": "in", "out_degree": "out"})
    return renamed.unpivot("id", ["in", "out"], "direction", "degree")
