"""Centrality measures other than PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    col,
    concat,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    length,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from linkrank.operators.edges import reverse
from linkrank.operators.pagerank import validate_iterations
from linkrank.plans.checkpoints import STEPS_PER_CHECKPOINT, checkpoint_with_metrics
from linkrank.plans.links import Links, lay_out
from linkrank.plans.relay import propagate_payloads

# In the DataSketches format, a sparse sketch is this header followed by a table of 4-byte slots.
_SPARSE_MARK, _HEADER_BYTES = b"\x03", 12
_FLAGS_PLACE, _COMPACT_FLAG = 6, b"\x08"


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Run Kleinberg's HITS on distinct edges. The ``hub`` and ``authority`` scores each sum to 1.

    The updates are linear, so normalizing periodically gives the same scores as normalizing after
    every iteration, and lets several iterations run as one job.
    """
    validate_iterations(iterations, at_least=1)
    edges = edges.select("src", "dst")
    with lay_out(edges, distinct=True) as outlinks, lay_out(
        reverse(edges), distinct=True
    ) as backlinks:
        hubs = outlinks.sources().withColumn("score", lit(1.0))
        for iteration in range(1, iterations + 1):
            authorities = _propagate_scores(outlinks, hubs)
            if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
                authorities = _normalize_scores(authorities)
            hubs = _propagate_scores(backlinks, authorities)
        hubs = _normalize_scores(hubs)
    scores = hubs.toDF("id", "hub").join(
        authorities.toDF("id", "authority"), "id", "full"
    )
    return scores.fillna(0.0)


def harmonic_centrality(edges: DataFrame, precision: int = 9) -> DataFrame:
    """Estimate each page's ``centrality``: the sum of 1/distance over the pages that reach it.

    Each page holds a HyperLogLog sketch of the pages within the current distance and merges in
    those of its in-links, until no estimate changes (HyperBall; Boldi and Vigna). A sketch takes
    ``2 ** precision`` bytes, and its standard error is about ``1 / sqrt(2 ** precision)``.
    """
    initial_state = _build_state(lit(1).cast("long"), lit(0), lit(0.0), lit(True))
    with lay_out(edges, distinct=True) as links:
        initial_sketches = (
            links.pages()
            .groupBy("id")
            .agg(hll_sketch_agg(xxhash64("id"), precision).alias("payload"))
            .withColumn("state", initial_state)
        )
        converged = propagate_payloads(
            links,
            initial_sketches,
            _rebuild_sketch,
            _merge_sketches,
            _advance_one_hop,
            1 << precision,
        )
    return converged.select("id", "state.centrality")


def _rebuild_sketch(sketch: Column) -> Column:
    """Reinsert a sparse sketch's items, as ``hll_union_agg`` does for a single input sketch.

    Item order affects the estimates of later unions, so this keeps them equal to the aggregate's.
    """
    slot_positions = sequence(lit(_HEADER_BYTES + 1), length(sketch), lit(4))
    slots = transform(slot_positions, lambda position: substring(sketch, position, 4))
    header = overlay(
        substring(sketch, 1, _HEADER_BYTES), lit(_COMPACT_FLAG), _FLAGS_PLACE
    )
    items = array_remove(slots, lit(bytes(4)))
    compact_sketch = aggregate(items, header, lambda acc, item: concat(acc, item))
    is_sparse = substring(sketch, 1, 1) == lit(_SPARSE_MARK)
    return when(is_sparse, _merge_sketches(compact_sketch, sketch)).otherwise(sketch)


def _merge_sketches(left: Column, right: Column) -> Column:
    return hll_union(left, right)


def _advance_one_hop(state: Column, sketch: Column) -> Column:
    reached = hll_sketch_estimate(sketch)
    distance = state["distance"] + 1
    newly_reached = reached - state["reached"]
    return _build_state(
        reached,
        distance,
        state["centrality"] + newly_reached / distance,
        newly_reached != 0,
    )


def _build_state(
    reached: Column, distance: Column, centrality: Column, is_sending: Column
) -> Column:
    return struct(
        reached.alias("reached"),
        distance.alias("distance"),
        centrality.alias("centrality"),
        is_sending.alias("is_sending"),
    )


def _propagate_scores(links: Links, scores: DataFrame) -> DataFrame:
    contributions = links.join(scores).select(col("dst").alias("id"), "score")
    return contributions.groupBy("id").agg(F.sum("score").alias("score"))


def _normalize_scores(scores: DataFrame) -> DataFrame:
    scores, totals = checkpoint_with_metrics(scores, score=F.sum("score"))
    return scores.withColumn("score", col("score") / lit(totals["score"]))
