"""PageRank variants with custom initial ranks, multiple settings or multiple graphs.

Variants that need more than one ranking compute them as separate columns in a single loop.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from linkrank.functions.columns import stack
from linkrank.functions.times import week_end
from linkrank.operators.changes import latest_change, side_by_side
from linkrank.operators.pagerank import (
    EDGE_LIST_ITERATIONS,
    RESET_PROBABILITY,
    SCORES_PER_PASS,
    INITIAL_RANK,
    WIKI_ITERATIONS,
    Ranking,
    Score,
    validate_iterations,
)
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.links import lay_out


def rank_with_warm_start(
    edges: DataFrame, saved_ranks: DataFrame, iterations: int = WIKI_ITERATIONS
) -> DataFrame:
    """Run PageRank, initializing each source from ``saved_ranks`` where available."""
    score = Score(start=coalesce("saved_rank", lit(INITIAL_RANK)))
    attributes = saved_ranks.select("id", col("rank").alias("saved_rank"))
    with lay_out(edges) as links:
        return Ranking(links, [score], attributes).run(iterations)


def damping_sweep(
    edges: DataFrame,
    settings: Sequence[tuple[float, float]],
    initial_rank: float = INITIAL_RANK,
    iterations: int = EDGE_LIST_ITERATIONS,
) -> DataFrame:
    """Return ``reset``, ``damping``, ``id`` and ``rank`` for each ``(reset, damping)`` setting."""
    if not settings:
        raise ValueError("give at least one (reset, damping) setting")
    scores = [
        Score(f"rank_{i}", initial_rank, *setting) for i, setting in enumerate(settings)
    ]
    with lay_out(edges) as links:
        ranks = Ranking(links, scores).run(iterations)
    unpivot_expr = stack(
        {"reset": s.reset, "damping": s.damping, "rank": col(s.name)} for s in scores
    )
    return ranks.select("id", unpivot_expr).select("reset", "damping", "id", "rank")


def compute_trusted_shares(
    edges: DataFrame, trusted: DataFrame, iterations: int = EDGE_LIST_ITERATIONS
) -> DataFrame:
    """Compute each page's ``rank`` and the amount and share originating from ``trusted`` ids."""
    is_trusted = coalesce("is_trusted", lit(0))
    scores = [
        Score(),
        Score(
            "trusted_rank", INITIAL_RANK * is_trusted, RESET_PROBABILITY * is_trusted
        ),
    ]
    attributes = trusted.select("id").distinct().withColumn("is_trusted", lit(1))
    with lay_out(edges) as links:
        ranks = Ranking(links, scores, attributes).run(iterations)
    return ranks.withColumn("trusted_share", col("trusted_rank") / col("rank"))


def compute_rank_changes(
    old_edges: DataFrame, new_edges: DataFrame, iterations: int = EDGE_LIST_ITERATIONS
) -> DataFrame:
    """Compute each page's old and new rank, their ``ratio`` and an entered/left/both ``status``."""
    validate_iterations(iterations, at_least=1)
    scores = [
        Score("old_rank", weight="old_links"),
        Score("new_rank", weight="new_links"),
    ]
    with lay_out(
        side_by_side(old_edges, new_edges), weights=[s.weight for s in scores]
    ) as links:
        ranks = Ranking(links, scores).run(iterations)
    old, new = col("old_rank"), col("new_rank")
    status = when(old.isNull(), "entered").when(new.isNull(), "left").otherwise("both")
    ranked = ranks.filter(old.isNotNull() | new.isNotNull())
    return ranked.withColumns({"ratio": new / old, "status": status})


def compute_weekly_ranks(
    edges: DataFrame, valid_changes: DataFrame, iterations: int = WIKI_ITERATIONS
) -> DataFrame:
    """Compute ranks ``as_of`` the end of each UTC week that has a change in ``valid_changes``.

    Each weekly snapshot contains the distinct pairs whose latest change so far was an addition,
    plus those in ``edges`` that have not changed yet. Only the list of weeks (52 per year) is
    collected to the driver.
    """
    validate_iterations(iterations, at_least=1)
    week_ends = valid_changes.select(
        unix_micros(week_end(col("changed_at")))
    ).distinct()
    weeks = sorted(row[0] for row in week_ends.collect())
    batch_results = [
        _ranks_as_of(edges, valid_changes, cutoffs, iterations)
        for cutoffs in batched(weeks, SCORES_PER_PASS)
    ]
    if not batch_results:
        return edges.sparkSession.createDataFrame(
            [], "as_of timestamp, id string, rank double"
        )
    return reduce(DataFrame.union, batch_results)


def _ranks_as_of(
    edges: DataFrame, valid_changes: DataFrame, cutoffs: Sequence[int], iterations: int
) -> DataFrame:
    as_of = {
        f"link_{i}": timestamp_micros(lit(cutoff)) for i, cutoff in enumerate(cutoffs)
    }
    edge_states = valid_changes.groupBy("src", "dst").agg(
        *[
            latest_change(col("changed_at") < cutoff)["present"].alias(name)
            for name, cutoff in as_of.items()
        ]
    )
    snapshots = (
        edges.select("src", "dst", lit(True).alias("at_start"))
        .unionByName(edge_states, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(*[when(coalesce(F.max(n), F.max("at_start")), 1).alias(n) for n in as_of])
    )
    scores = [Score(f"rank_{name}", weight=name) for name in as_of]
    with lay_out(checkpoint(snapshots), weights=list(as_of)) as links:
        ranks = Ranking(links, scores).run(iterations)
    unpivot_expr = stack(
        {"as_of": as_of[s.weight], "rank": col(s.name)} for s in scores
    )
    return (
        ranks.select("id", unpivot_expr)
        .dropna(subset="rank")
        .select("as_of", "id", "rank")
    )
