"""Per-topic wiki metrics. ``topic_pages`` pairs each ``topic`` with a curated seed ``title``."""

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, when

from linkrank.functions.columns import stack
from linkrank.operators.pagerank import (
    DAMPING,
    RESET_PROBABILITY,
    SCORES_PER_PASS,
    WIKI_ITERATIONS,
    Ranking,
    Score,
    validate_iterations,
)
from linkrank.operators.propagation import propagate_min_labels
from linkrank.plans.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    run_iterations,
)
from linkrank.plans.links import Links, lay_out
from linkrank.plans.ordering import with_positions
from linkrank.plans.settings import choose_partition_count
from linkrank.plans.skew import lookup_join


class _Topic(NamedTuple):
    name: str
    pages: int


# The topics processed in one pass, keyed by column name.
_TopicBatch = Mapping[str, _Topic]


def compute_topic_ranks(
    edges: DataFrame, topic_pages: DataFrame, iterations: int = WIKI_ITERATIONS
) -> DataFrame:
    """Compute the topic-sensitive PageRank ``score`` of each page reached from a ``topic``.

    A topic's rank is initialized uniformly over its seed pages and resets only to them.
    """
    validate_iterations(iterations)
    with lay_out(edges) as links:
        seeds = _get_seed_pages(links, topic_pages)
        batch_results = [
            _rank_batch(links, seeds, batch, iterations)
            for batch in _iter_topic_batches(seeds)
        ]
    score = col("value").cast("double").alias("score")
    return _union_batches(edges.sparkSession, batch_results).select(
        "topic", "id", score
    )


def compute_click_depths(edges: DataFrame, topic_pages: DataFrame) -> DataFrame:
    """Compute the click ``depth`` and ``nearest`` seed of each page reachable from a topic's seeds.

    Both are encoded as one number, ``depth * pages + index``, with the seeds indexed by title.
    Taking the minimum selects the shortest path, with ties broken by the smallest seed title.
    """
    batch_results = []
    with lay_out(edges, distinct=True) as links:
        seeds = with_positions(_get_seed_pages(links, topic_pages), ["topic"], ["id"])
        seeds = checkpoint(
            seeds.select("topic", "id", (col("position") - 1).alias("index"))
        )
        for batch in _iter_topic_batches(seeds):
            initial_labels = _pivot_topics(
                seeds, batch, dict.fromkeys(batch, col("index"))
            )
            next_hop_exprs = {
                name: col(name) + topic.pages for name, topic in batch.items()
            }
            batch_results.append(
                _unpivot_topics(
                    propagate_min_labels(links, initial_labels, next_hop_exprs), batch
                )
            )
    depths = _union_batches(edges.sparkSession, batch_results).selectExpr(
        "topic", "id", "int(value div pages) AS depth", "value % pages AS index"
    )
    joined = lookup_join(
        depths, seeds.withColumnRenamed("id", "nearest"), ["topic", "index"]
    )
    return joined.select("topic", "id", "depth", "nearest")


def _get_seed_pages(links: Links, topic_pages: DataFrame) -> DataFrame:
    """Return the ``topic`` and ``id`` of each seed page that exists in the graph."""
    seeds = topic_pages.select("topic", lower("title").alias("id")).dropna().distinct()
    return checkpoint(seeds.join(links.pages().select("id").hint("merge"), "id"))


def _iter_topic_batches(seeds: DataFrame) -> Iterator[_TopicBatch]:
    """Yield batches of topics that share one pass over the links, with one column per topic."""
    sizes, metrics = checkpoint_with_metrics(
        seeds.groupBy("topic").count(), topics=count("*")
    )
    coalesced = sizes.coalesce(
        choose_partition_count(seeds.sparkSession, metrics["topics"], wanted=1)
    )
    topics = (_Topic(*row) for row in coalesced.toLocalIterator())
    for batch in batched(topics, SCORES_PER_PASS):
        yield {f"topic_{i}": topic for i, topic in enumerate(batch)}


def _pivot_topics(
    seeds: DataFrame, batch: _TopicBatch, values: Mapping[str, Column | float]
) -> DataFrame:
    topic = col("topic")
    columns = [
        F.max(when(topic == t.name, values[n])).alias(n) for n, t in batch.items()
    ]
    return (
        seeds.filter(topic.isin([t.name for t in batch.values()]))
        .groupBy("id")
        .agg(*columns)
    )


def _unpivot_topics(pages: DataFrame, batch: _TopicBatch) -> DataFrame:
    unpivot_expr = stack(
        {"topic": t.name, "pages": t.pages, "value": col(n)} for n, t in batch.items()
    )
    return pages.select("id", unpivot_expr).dropna(subset="value")


def _union_batches(spark: SparkSession, batch_results: list[DataFrame]) -> DataFrame:
    if not batch_results:
        return spark.createDataFrame(
            [], "id string, topic string, pages int, value bigint"
        )
    return reduce(DataFrame.union, batch_results)


def _rank_batch(
    links: Links, seeds: DataFrame, batch: _TopicBatch, iterations: int
) -> DataFrame:
    ranking = Ranking(links, [Score(name) for name in batch])
    initial_ranks = checkpoint(
        _pivot_topics(seeds, batch, {n: 1 / topic.pages for n, topic in batch.items()})
    )
    resets = initial_ranks.select(
        "id", *[(RESET_PROBABILITY * col(name)).alias(name) for name in batch]
    )
    damped = [(DAMPING * col(name)).alias(name) for name in batch]

    def update_ranks(ranks: DataFrame) -> DataFrame:
        contributions = ranking.contributions(ranks).select("id", *damped)
        return ranking.sum_contributions(contributions.union(resets))

    return _unpivot_topics(
        run_iterations(update_ranks, initial_ranks, iterations), batch
    )
