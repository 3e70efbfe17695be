"""Graph connectivity: weakly and strongly connected components, rank traps and bow-tie structure.

All of them use min-label propagation: each page is assigned a number and is labelled with the
smallest number among the pages that reach it. A component is identified by its smallest id.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from linkrank.functions.columns import stack
from linkrank.operators.degrees import degrees
from linkrank.operators.edges import both_directions, count_pairs, edge_ends, page_ids
from linkrank.operators.keys import assign_surrogate_keys
from linkrank.operators.propagation import previous_column_name, propagate_min_labels
from linkrank.plans.checkpoints import as_scratch_table, checkpoint
from linkrank.plans.links import Links, lay_out
from linkrank.plans.skew import lookup_join, lookup_join_endpoints

_ANCESTOR = "ancestor"
_DESCENDANT = "descendant"
_ISLAND = "island"


def weak_components(edges: DataFrame) -> DataFrame:
    """Return each page's weakly connected ``component`` and its ``component_size``."""
    key_mapping, keyed_edges = assign_surrogate_keys(edges)
    with lay_out(both_directions(keyed_edges), distinct=True) as links:
        pages = _assign_node_numbers(links, F.max("out_weight")).withColumn(
            _ISLAND, col("number")
        )
        labels = propagate_min_labels(
            links, pages, {_ISLAND: col(_ISLAND)}, _take_shortcuts
        )
    members = labels.withColumnRenamed("id", "key").join(key_mapping, "key")
    return _label_components(checkpoint(members.select("id", _ISLAND)), [_ISLAND])


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each page's strongly connected ``component`` and its ``component_size``."""
    return _strong_components(checkpoint(edges.select("src", "dst").distinct()))


def _strong_components(pairs: DataFrame) -> DataFrame:
    """Compute the strongly connected components of distinct, checkpointed ``pairs``.

    Pages with zero in-degree or out-degree are trimmed first. A page whose smallest ancestor is
    also its smallest descendant is in that page's component. Other pages can share a component only
    if both labels match, so edges between pages with different labels are dropped, and the much
    smaller remaining graph is trimmed and labelled again.
    """
    ancestor = col(_ANCESTOR)
    descendant = col(_DESCENDANT)
    remaining_edges = _trim_edges(pairs.select("src", "dst"))
    phases = []
    while not phases or not remaining_edges.isEmpty():
        labels = _reachability_labels(remaining_edges, seed=len(phases))
        phases.append(labels.withColumn("phase", lit(len(phases))))
        unresolved_pages = labels.filter(ancestor != descendant).select(
            "id", _ANCESTOR, _DESCENDANT
        )
        same_label_edges = lookup_join_endpoints(
            remaining_edges, unresolved_pages
        ).filter(_endpoints_match(_ANCESTOR) & _endpoints_match(_DESCENDANT))
        remaining_edges = _trim_edges(checkpoint(same_label_edges.select("src", "dst")))
    resolved_pages = reduce(DataFrame.union, phases).filter(ancestor == descendant)
    components = _label_components(
        resolved_pages.select("id", "phase", _ANCESTOR), ["phase", _ANCESTOR]
    )
    return (
        page_ids(pairs)
        .join(components, "id", "left")
        .select(
            "id",
            coalesce("component", "id").alias("component"),
            coalesce("component_size", lit(1)).alias("component_size"),
        )
    )


def rank_traps(edges: DataFrame) -> DataFrame:
    """Find rank sinks: strongly connected components with internal edges but no outgoing ones."""
    pairs = checkpoint(count_pairs(edges))
    components = checkpoint(_strong_components(pairs))
    component_edges = lookup_join_endpoints(
        pairs, components.select("id", "component")
    ).select(
        col("src_component").alias("src"),
        col("dst_component").alias("dst"),
        _endpoints_match("component").alias("is_inner"),
        "links",
    )
    is_source = col("is_source")
    is_inner = col("is_inner")
    link_conditions = {
        "inner_links": is_source & is_inner,
        "leaving_links": is_source & ~is_inner,
        "entering_links": ~is_source & ~is_inner,
    }
    sink_components = (
        edge_ends(component_edges, "is_inner", "links")
        .groupBy("id")
        .agg(
            *[
                F.sum(col("links") * condition.cast("int")).alias(name)
                for name, condition in link_conditions.items()
            ]
        )
        .filter((col("inner_links") > 0) & (col("leaving_links") == 0))
    )
    return sink_components.join(components, "id").select(
        col("id").alias("trap"),
        col("component_size").alias("members"),
        "inner_links",
        "entering_links",
    )


def bow_tie_regions(edges: DataFrame) -> DataFrame:
    """Return each page's bow-tie ``region``.

    The ``core`` is the largest strongly connected component. Other pages are ``in`` if they reach
    the core, ``out`` if it reaches them, a ``tendril`` if they are only weakly connected to it, and
    otherwise ``disconnected``. A high-degree pivot is nearly always in the core, which a single
    labelling pass can verify. All strongly connected components are computed only as a fallback.
    """
    pairs = checkpoint(edges.select("src", "dst").distinct())
    labels = _reachability_labels(pairs, with_islands=True)
    pivot = _smallest_number(labels)
    if pivot is not None and not _is_in_largest_component(labels, pivot):
        core = (
            _strong_components(pairs)
            .orderBy(desc("component_size"), "component")
            .first()
        )
        labels = _reachability_labels(pairs, with_islands=True, first=core["component"])
        pivot = _smallest_number(labels)
    reachable_from_core = col(_ANCESTOR) == pivot
    reaches_core = col(_DESCENDANT) == pivot
    region = (
        when(reaches_core & reachable_from_core, "core")
        .when(reaches_core, "in")
        .when(reachable_from_core, "out")
        .when(col(_ISLAND) == pivot, "tendril")
        .otherwise("disconnected")
    )
    return labels.select("id", region.alias("region"))


def _smallest_number(labels: DataFrame) -> int | None:
    return labels.agg(F.min("number")).first()[0]


def _is_in_largest_component(labels: DataFrame, pivot: int) -> bool:
    """Check whether the pivot's label group is strictly larger than every other group.

    No component spans two label groups, so this proves that the pivot's component is the largest.
    """
    largest, *others = (
        labels.groupBy(_ANCESTOR, _DESCENDANT).count().sort(desc("count")).take(2)
    )
    contains_pivot = largest[_ANCESTOR] == largest[_DESCENDANT] == pivot
    return contains_pivot and all(other["count"] < largest["count"] for other in others)


def _endpoints_match(attribute: str) -> Column:
    return col(f"src_{attribute}") == col(f"dst_{attribute}")


def _trim_edges(pairs: DataFrame) -> DataFrame:
    """Drop self-loops and the edges of pages with zero in-degree or out-degree."""
    pairs = pairs.filter(col("src") != col("dst"))
    internal_pages = degrees(pairs).filter(
        (col("in_degree") > 0) & (col("out_degree") > 0)
    )
    return as_scratch_table(
        lookup_join_endpoints(pairs, internal_pages.select("id")).select("src", "dst")
    )


def _label_components(members: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the ``keys`` that identify a component with its smallest id and its size."""
    components = members.groupBy(*keys).agg(
        F.min("id").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(members, components, keys).select(
        "id", "component", "component_size"
    )


def _reachability_labels(
    pairs: DataFrame,
    seed: int = 0,
    with_islands: bool = False,
    first: str | None = None,
) -> DataFrame:
    """Return each page's ``number`` and its smallest ancestor and descendant numbers.

    The page ``first``, if given, is assigned the smallest number overall.
    """
    src, dst = col("src"), col("dst")
    bidirectional_edges = stack(
        [
            {"src": src, "dst": dst, "forward": 1, "backward": 0},
            {"src": dst, "dst": src, "forward": 0, "backward": 1},
        ]
    )
    messages = {
        _ANCESTOR: when(col("forward") > 0, col(_ANCESTOR)),
        _DESCENDANT: when(col("backward") > 0, col(_DESCENDANT)),
    }
    if with_islands:
        messages[_ISLAND] = col(_ISLAND)
    number = when(col("id") == first, -1).otherwise(col("number"))
    with lay_out(
        pairs.select(bidirectional_edges), weights=["forward", "backward"]
    ) as links:
        degree_product = F.max("out_forward").cast("double") * F.max("out_backward")
        pages = _assign_node_numbers(links, degree_product, seed)
        initial_labels = pages.withColumns(dict.fromkeys(["number", *messages], number))
        return propagate_min_labels(links, initial_labels, messages, _take_shortcuts)


def _assign_node_numbers(
    links: Links, degree_score: Column, seed: int = 0
) -> DataFrame:
    """Assign each source a unique ``number``: low for a high ``degree_score``, else pseudo-random.

    Low numbers on hubs make most labels converge early, and the random order keeps a long chain
    from being resolved one page at a time. Partitions are sorted separately and their numbers
    interleaved.
    """
    num_partitions = links.profile.partitions
    sorted_sources = (
        links.blocks.groupBy(col("src").alias("id"))
        .agg(floor(log1p(degree_score)).alias("magnitude"))
        .sortWithinPartitions(desc("magnitude"), xxhash64("id", lit(seed)))
    )
    partition_id = spark_partition_id()
    # The lower 33 bits of this id hold the row index within the partition.
    row_index = monotonically_increasing_id() % 2**33
    return checkpoint(
        sorted_sources.select(
            "id", (row_index * num_partitions + partition_id).alias("number")
        )
    )


def _take_shortcuts(state: DataFrame) -> DataFrame:
    """Apply pointer jumping: replace each label with the label of the page it points to.

    This is valid because reachability is transitive, and traverses a long chain in logarithmically
    many steps. Undirected reachability is also symmetric, so a page whose label decreased first
    propagates the new label to the page that its previous label pointed to.
    """
    if _ISLAND in state.columns:
        by_previous_label = state.groupBy(
            col(previous_column_name(_ISLAND)).alias("number")
        )
        with_updates = state.join(
            by_previous_label.agg(F.min(_ISLAND).alias("news")).hint("merge"),
            "number",
            "left",
        )
        state = checkpoint(
            with_updates.withColumn(_ISLAND, least(_ISLAND, "news")).drop("news")
        )
    label_cols = [
        label for label in (_ANCESTOR, _DESCENDANT, _ISLAND) if label in state.columns
    ]
    with_parent_labels = lookup_join_endpoints(
        state, state.select(col("number").alias("id"), *label_cols), label_cols
    )
    updated_state = with_parent_labels.withColumns(
        {label: col(f"{label}_{label}") for label in label_cols}
    )
    return as_scratch_table(updated_state.select(state.columns))
