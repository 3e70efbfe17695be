"""Balanced graph partitioning that co-locates linked pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from linkrank.operators.communities import propagate_labels
from linkrank.operators.degrees import degrees
from linkrank.operators.numbering import number_pages
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.ordering import with_positions
from linkrank.plans.skew import lookup_join_endpoints


def partition_graph(edges: DataFrame, parts: int) -> DataFrame:
    """Assign each page a ``part`` and count its distinct ``targets`` and same-part ``local_targets``.

    Pages are sorted by community and split into partitions whose sizes differ by at most one. Hubs
    whose degree exceeds the partition size would merge all communities, so community detection
    excludes them. This heuristic guarantees balanced partitions, but no particular link locality.
    """
    if parts < 1:
        raise ValueError(f"parts must be at least 1, got {parts}")
    graph = number_pages(edges)
    names = graph.names()
    links = graph.links.filter("src != dst").select("src", "dst")
    is_hub = col("in_degree") + col("out_degree") > graph.page_count / parts
    hubs = degrees(links).filter(is_hub).select("id", lit(True).alias("hub"))
    non_hub_links = lookup_join_endpoints(links, hubs, how="left").filter(
        "src_hub IS NULL AND dst_hub IS NULL"
    )
    communities = propagate_labels(graph, non_hub_links)
    ordered_pages = with_positions(
        names.select("id").join(communities, "id", "left"), [], ["label", "id"]
    )
    assignments = checkpoint(
        ordered_pages.selectExpr("id", f"int((position - 1) * {parts} div group_size)")
    )
    assignments = assignments.toDF("id", "part")
    by_source = lookup_join_endpoints(links, assignments).groupBy("src")
    counts = by_source.agg(count("*"), count_if(col("src_part") == col("dst_part")))
    page_stats = assignments.join(
        counts.toDF("id", "targets", "local_targets"), "id", "left"
    ).fillna(0)
    return page_stats.join(names, "id").selectExpr(
        "name AS id", "part", "targets", "local_targets"
    )
