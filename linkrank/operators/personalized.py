"""Personalized PageRank computed for all source pages in parallel."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from linkrank.operators.numbering import number_pages
from linkrank.operators.pagerank import DAMPING
from linkrank.plans.checkpoints import checkpoint, run_iterations
from linkrank.plans.ordering import top_per_group
from linkrank.plans.ranges import (
    PageRange,
    to_list_arrays,
    flatten_lists,
    in_ranges,
    find_run_starts,
    spans,
)
from linkrank.plans.skew import lookup_join, lookup_join_endpoints

_TOP_K_SCHEMA = "id bigint, stops array<bigint>, scores array<double>"
_STOPS_PER_ROW = 16


def personalized_ranks(
    edges: DataFrame, count: int = 10, damping: float = DAMPING, tolerance: float = 0.05
) -> DataFrame:
    """Return the ``count`` other pages where a random walk from each ``src`` most likely stops.

    A walk continues with probability ``damping`` and always stops at a dead end. Each page keeps a
    top-k list of stops, and each iteration rebuilds it from its targets' lists, adding one hop.
    No probability threshold is applied, so a list is short only if fewer pages are reachable.

    ``score`` is an underestimate whose error is controlled by ``tolerance``. Iteration continues
    until the probability that a walk is still active is below half the tolerance. Each page retains
    at least ``1 / tolerance`` stops. Its probabilities sum to at most 1, so these include every stop
    whose probability is at least the tolerance.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must be between 0 and 1")
    list_size = max(count + 1, math.ceil(1 / tolerance))
    num_hops = max(count, math.floor(math.log(tolerance / 2, damping)))
    graph = number_pages(edges)
    stop_prob = when(col("is_source"), 1 - damping).otherwise(1.0)
    out_degrees = graph.links.groupBy("src").agg(F.sum("links").alias("out_degree"))
    transition_prob = damping * (col("links") / col("out_degree"))
    transitions = (
        lookup_join(graph.links, out_degrees, ["src"])
        .select(
            "src", "dst", transition_prob.alias("onward"), lit(0.0).alias("at_once")
        )
        .union(graph.pages.select("number", "number", lit(0.0), stop_prob))
    )
    initial_state = graph.pages.select("number", array("number"), array(stop_prob))
    update_fn = partial(_propagate_top_k, held=list_size)
    hub_update_fn = partial(_propagate_hub_top_k, held=list_size)
    with in_ranges(
        graph, transitions, _TOP_K_SCHEMA, load=math.ceil(list_size / _STOPS_PER_ROW)
    ) as ranges:
        messages = ranges.post(initial_state.toDF("id", "stops", "scores"))
        top_k_lists = ranges.values(
            run_iterations(
                lambda state: ranges.step(state, update_fn, hub_update_fn),
                messages,
                num_hops,
            )
        )
    non_self_stops = F.filter(
        arrays_zip("stops", "scores"), lambda entry: entry["stops"] != col("id")
    )
    top_stops = top_k_lists.select(
        "id", inline(F.slice(non_self_stops, 1, count))
    ).toDF("src", "dst", "score")
    with_names = lookup_join_endpoints(checkpoint(top_stops), graph.names())
    return with_names.selectExpr("src_name AS src", "dst_name AS id", "score")


def _propagate_top_k(pages: PageRange, held: int) -> list[pa.Array]:
    """Compute each page's top ``held`` stops and scores from its targets' lists, highest first."""
    (stops, offsets), (scores, _) = flatten_lists(pages.known["stops"]), flatten_lists(
        pages.known["scores"]
    )
    transition_probs = pages.links["onward"].to_numpy()
    key_base = max(stops.max(), pages.ids.max()) + 1
    stop_probs = np.add.reduceat(pages.links["at_once"].to_numpy(), pages.offsets[:-1])
    self_keys = np.arange(len(pages.ids)) * key_base + pages.ids
    batch_results = []
    for page_slice, links, lengths, entries in pages.entries(offsets):
        propagated_keys = (
            np.repeat(pages.owners[links] * key_base, lengths) + stops[entries]
        )
        keys = np.append(propagated_keys, self_keys[page_slice])
        probs = np.append(
            np.repeat(transition_probs[links], lengths) * scores[entries],
            stop_probs[page_slice],
        )
        order = np.argsort(keys, kind="stable")
        run_starts = find_run_starts(keys[order])
        run_ids = np.repeat(
            np.arange(len(run_starts)), np.diff(run_starts, append=len(keys))
        )
        sums = np.bincount(run_ids, probs[order])
        owners, stop_ids = np.divmod(keys[order[run_starts]], key_base)
        top_indices = _top_k_indices(owners - page_slice.start, sums, held)
        batch_results.append(
            (owners[top_indices], stop_ids[top_indices], sums[top_indices])
        )
    owners, *columns = map(np.concatenate, zip(*batch_results))
    return to_list_arrays(owners, len(pages.ids), *columns)


def _top_k_indices(owners: np.ndarray, scores: np.ndarray, held: int) -> np.ndarray:
    """Return the indices of each owner's top ``held`` positive scores, lowest index first on ties.

    A fast single-precision sort prunes nearly all other candidates before the exact sort.
    """
    approx_keys = (owners << 32) - scores.astype(np.float32).view(np.int32)
    counts = np.bincount(owners)
    cutoffs = np.sort(approx_keys)[
        np.cumsum(counts) - counts + np.minimum(counts, held) - 1
    ]
    candidates = np.flatnonzero((approx_keys <= cutoffs[owners]) & (scores > 0))
    candidates = candidates[np.lexsort((-scores[candidates], owners[candidates]))]
    return candidates[spans(0, np.bincount(owners[candidates])) < held]


def _propagate_hub_top_k(transitions: DataFrame, held: int) -> DataFrame:
    stops = array_append("stops", col("id"))
    scores = array_append(
        transform("scores", lambda s: col("onward") * s), col("at_once")
    )
    contributions = transitions.select("id", inline(arrays_zip(stops, scores))).toDF(
        "id", "stop", "score"
    )
    stop_scores = (
        contributions.filter("score > 0")
        .groupBy("id", "stop")
        .agg(F.sum("score").alias("score"))
    )
    return (
        top_per_group(stop_scores, ["id"], [desc("score"), "stop"], held)
        .groupBy("id")
        .agg(sort_array(collect_list(struct("place", "stop", "score"))).alias("best"))
        .selectExpr("id", "best.stop AS stops", "best.score AS scores")
    )
