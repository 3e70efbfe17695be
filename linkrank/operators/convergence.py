"""PageRank with per-iteration metrics: convergence checks, diagnostics and dangling-node handling."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from linkrank.operators.degrees import out_degrees
from linkrank.operators.pagerank import (
    DAMPING,
    EDGE_LIST_ITERATIONS,
    RESET_PROBABILITY,
    WIKI_ITERATIONS,
    Ranking,
    validate_iterations,
)
from linkrank.plans.checkpoints import (
    STEPS_PER_CHECKPOINT,
    checkpoint,
    checkpoint_with_metrics,
    run_iterations,
)
from linkrank.plans.links import (
    IS_OWN,
    WEIGHT,
    Links,
    lay_out,
    own_value,
    total_column_name,
)

# The residual rarely shrinks by more than this factor per iteration. This only controls how often
# convergence is checked and does not affect the result.
_TYPICAL_FASTEST_DECAY = 0.7


def rank_until_converged(
    edges: DataFrame, tolerance: float = 0.001, max_iterations: int = 100
) -> DataFrame:
    """Iterate until the ranked page set is stable and no relative change exceeds ``tolerance``.

    Each row has ``id``, ``rank``, the iteration count and whether the last iteration converged.
    Once an iteration converges, all later ones do too. While the residual is large, convergence is
    therefore checked only every few iterations, and a stride that overshoots is rerun step by step.
    """
    validate_iterations(max_iterations, at_least=1)
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    rank, previous = col("rank"), col("previous")
    scaled_change = coalesce(
        F.abs(rank - previous) / (tolerance * previous), lit(math.inf)
    )
    with lay_out(edges) as links:
        ranking = Ranking(links)
        tracking_step = _make_tracking_step(links, _damped)
        ranks, completed, residual = ranking.initial_ranks(), 0, math.inf
        max_stride = STEPS_PER_CHECKPOINT
        while residual > 1 and completed < max_iterations:
            estimated_steps = max(1, -math.log(residual, _TYPICAL_FASTEST_DECAY))
            stride = int(min(estimated_steps, max_stride, max_iterations - completed))
            next_ranks = ranks
            for _ in range(stride - 1):
                next_ranks = ranking.iterate(next_ranks)
            state, metrics = checkpoint_with_metrics(
                tracking_step(next_ranks), largest=F.max(scaled_change)
            )
            max_change = metrics["largest"] or 0.0
            if max_change <= 1 and stride > 1:
                max_stride = 1
            else:
                ranks, completed, residual = (
                    state.select("id", rank).dropna(),
                    completed + stride,
                    max_change,
                )
    return ranks.withColumns(
        {"rounds": lit(completed), "converged": lit(residual <= 1)}
    )


def trace_iterations(
    edges: DataFrame, iterations: int = EDGE_LIST_ITERATIONS
) -> DataFrame:
    """Return the ranked page count, total rank, dead-end rank and total change per iteration."""
    rank = coalesce("rank", lit(0.0))
    metrics = _iteration_history(edges, iterations).select(
        "iteration",
        col("rank").isNotNull().cast("long").alias("ranked_ids"),
        rank.alias("total_rank"),
        when(col("has_links"), 0.0).otherwise(rank).alias("dead_end_rank"),
        F.abs(rank - coalesce("previous", lit(0.0))).alias("total_change"),
    )
    metric_cols = metrics.columns[1:]
    iteration_range = edges.sparkSession.range(1, iterations + 1, numPartitions=1)
    zero_rows = iteration_range.select(
        col("id").cast("int"), *[lit(0) for _ in metric_cols]
    )
    return (
        metrics.union(zero_rows)
        .groupBy(col("iteration").alias("round_no"))
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )


def vanished_pages(
    edges: DataFrame, iterations: int = EDGE_LIST_ITERATIONS
) -> DataFrame:
    """Return each unranked page with the iteration that dropped it and its out-degree.

    A page stays ranked for as many iterations as there are edges in the longest walk ending at it.
    """
    validate_iterations(iterations, at_least=1)
    walk_length = col("walk")
    max_length = F.max(when(col(IS_OWN), walk_length).otherwise(walk_length + 1)).alias(
        "walk"
    )
    with lay_out(edges, distinct=True) as links:
        send = links.sender(lit(True))
        initial_state = links.sources().withColumn("walk", lit(0))
        walks = run_iterations(
            lambda state: send(state).groupBy("id").agg(max_length),
            initial_state,
            iterations,
        )
    return (
        walks.filter(walk_length < iterations)
        .join(out_degrees(edges).withColumnRenamed("src", "id"), "id", "left")
        .select("id", (walk_length + 1).alias("lost_in_round"), "out_degree")
        .fillna(0)
    )


def normalized_pagerank(
    edges: DataFrame, iterations: int = WIKI_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute standard PageRank over distinct edges, returning a probability for every page.

    The rank of dangling nodes (dead ends) is redistributed across all pages. Its total is observed
    while each iteration is checkpointed, which avoids a second pass or a join.
    """
    validate_iterations(iterations)
    rank = col("rank")
    is_dead_end = ~col("has_links")
    with lay_out(edges, distinct=True) as links:
        tracking_step = _make_tracking_step(
            links, lambda received: damping * zeroifnull(received)
        )
        pages, counts = checkpoint_with_metrics(
            links.pages(), pages=count("*"), dead_ends=count_if(is_dead_end)
        )
        uniform_rank = 1 / max(counts["pages"], 1)
        state = pages.withColumn("rank", lit(uniform_rank))
        dangling_mass = counts["dead_ends"] * uniform_rank
        for _ in range(iterations):
            base_rank = (1 - damping + damping * dangling_mass) * uniform_rank
            state, metrics = checkpoint_with_metrics(
                tracking_step(state.select("id", rank)).withColumn(
                    "rank", rank + base_rank
                ),
                stranded=F.sum(when(is_dead_end, rank)),
            )
            dangling_mass = metrics["stranded"] or 0.0
    return state.select("id", rank)


def _iteration_history(edges: DataFrame, iterations: int) -> DataFrame:
    """Return the union of the states after each iteration, tagged with ``iteration``."""
    validate_iterations(iterations, at_least=1)
    states = []
    with lay_out(edges) as links:
        ranks, tracking_step = Ranking(links).initial_ranks(), _make_tracking_step(
            links, _damped
        )
        for iteration in range(1, iterations + 1):
            states.append(
                checkpoint(tracking_step(ranks)).withColumn("iteration", lit(iteration))
            )
            ranks = states[-1].select("id", "rank").dropna()
    return reduce(DataFrame.union, states)


def _damped(received: Column) -> Column:
    return RESET_PROBABILITY + DAMPING * received


def _make_tracking_step(
    links: Links, update_rank: Callable[[Column], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Build a step function that also returns each page's ``previous`` rank and ``has_links`` flag.

    ``update_rank`` takes the sum of a page's contributions, which is null if the page received none
    and is about to be dropped.
    """
    send = links.sender(lit(True))
    is_own = col(IS_OWN)
    agg_exprs = [
        update_rank(F.sum(when(~is_own, col("rank") * links.share()))).alias("rank"),
        own_value("rank").alias("previous"),
        own_value(total_column_name(WEIGHT)).isNotNull().alias("has_links"),
    ]
    return lambda ranks: send(ranks).groupBy("id").agg(*agg_exprs)
