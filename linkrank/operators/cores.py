"""K-core decomposition, which separates a graph's dense cores from its periphery."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, zeroifnull

from linkrank.operators.components import weak_components
from linkrank.operators.edges import both_directions
from linkrank.operators.numbering import number_pages
from linkrank.plans.checkpoints import as_scratch_table, checkpoint_with_metrics
from linkrank.plans.ranges import PageRange, in_ranges, spans
from linkrank.plans.skew import lookup_join, lookup_join_endpoints

# A shortcut requires connected components, and most graphs converge before that cost pays off.
_STEPS_PER_SHORTCUT = 30
# Maximum rounds of local decrements within a range before the ranges exchange messages again.
_DECREMENTS_PER_STEP = 64


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute each page's exact ``core_number``, ignoring direction, duplicates and self-links.

    Each estimate starts at the page's degree and is lowered to the largest k such that k neighbours
    have estimates of at least k, until convergence (Montresor et al., 2013). Within a page range,
    decrements propagate in the same step. Cascades along a chain take logarithmically many steps.
    """
    graph = number_pages(edges)
    pairs = both_directions(
        graph.links.filter("src != dst").select("src", "dst")
    ).distinct()
    pairs = as_scratch_table(pairs)
    with in_ranges(
        graph, pairs, "id bigint, k bigint", measure=_sum_core_numbers
    ) as ranges:
        messages, previous_metrics = (
            ranges.post(pairs.groupBy("src").count().toDF("id", "k")),
            None,
        )
        for step in count(1):
            messages = ranges.step(
                messages, _update_core_numbers, _update_hub_core_numbers
            )
            messages, metrics = checkpoint_with_metrics(messages, k=F.sum("measure"))
            if metrics == previous_metrics:
                break
            previous_metrics = metrics
            if step % _STEPS_PER_SHORTCUT == 0:
                messages = ranges.post(
                    _cascade_decrements(
                        pairs, as_scratch_table(ranges.values(messages))
                    )
                )
    cores = graph.names().join(ranges.values(messages), "id", "left")
    return cores.selectExpr("name AS id", "int(zeroifnull(k)) AS core_number")


def _sum_core_numbers(numbers: pa.Table) -> int:
    return int(numbers["k"].to_numpy().sum())


def _update_core_numbers(pages: PageRange) -> list[np.ndarray]:
    """Update every estimate in a range, then repeatedly revisit neighbours of decremented pages."""
    k = pages.known["k"].to_numpy().copy()
    key_base = k.max() + 1
    degrees = np.diff(pages.offsets)
    frontier = np.arange(len(pages.ids))
    local_index = np.full(len(k), -1)
    local_index[pages.pages] = frontier
    for _ in range(_DECREMENTS_PER_STEP):
        lengths = degrees[frontier]
        rows = pages.pages[frontier]
        owners = np.repeat(np.arange(len(frontier)), lengths)
        neighbours = pages.neighbours[spans(pages.offsets[frontier], lengths)]
        k_descending = owners * key_base - np.sort(owners * key_base - k[neighbours])
        h_index = np.bincount(
            owners[k_descending >= spans(1, lengths)], minlength=len(frontier)
        )
        decreased = h_index < k[rows]
        k[rows[decreased]] = h_index[decreased]
        affected = local_index[
            neighbours[decreased[owners] & (k[neighbours] > h_index[owners])]
        ]
        frontier = np.unique(affected[affected >= 0])
        if not len(frontier):
            break
    return [k[pages.pages]]


def _update_hub_core_numbers(neighbours: DataFrame) -> DataFrame:
    """Update each hub's estimate from a histogram of its neighbours' estimates.

    A graph with m edges has only about sqrt(m) distinct estimates, so even a hub has few rows.
    """
    cumulative_count = F.sum("count").over(Window.partitionBy("id").orderBy(desc("k")))
    candidates = (
        neighbours.groupBy("id", "k")
        .count()
        .select("id", least("k", cumulative_count).alias("k"))
    )
    return candidates.groupBy("id").agg(F.max("k").alias("k"))


def _cascade_decrements(pairs: DataFrame, numbers: DataFrame) -> DataFrame:
    """Decrement every equal-k connected component in which one decrement would cascade to all pages.

    A page is critical if at most k of its neighbours have an estimate of at least k. With exactly
    k, its estimate decreases as soon as one of them drops below k. With fewer, it always decreases.
    """
    critical_pages = as_scratch_table(
        lookup_join(pairs, numbers.toDF("src", "reached"), ["src"])
        .groupBy(col("dst").alias("id"), "reached")
        .count()
        .join(numbers, "id")
        .filter(col("reached") >= col("k"))
        .groupBy("id", "k")
        .agg((F.sum("count") - col("k")).alias("spare"))
        .filter(col("spare") <= 0)
    )
    critical_edges = lookup_join_endpoints(
        pairs, critical_pages.select("id", "k")
    ).filter("src_k = dst_k")
    components = as_scratch_table(
        weak_components(as_scratch_table(critical_edges.select("src", "dst")))
    )
    unstable_components = (
        components.join(critical_pages.filter(col("spare") < 0), "id")
        .select("component")
        .distinct()
    )
    decrements = lookup_join(components, unstable_components, ["component"]).select(
        "id", lit(1).alias("fall")
    )
    updated_k = (col("k") - zeroifnull("fall")).alias("k")
    return as_scratch_table(
        numbers.join(decrements, "id", "left").select("id", updated_k)
    )
