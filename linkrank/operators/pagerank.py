"""Fixed-iteration PageRank and its individual steps.

Every source is initialized to ``start``. In each iteration, ranked pages split their rank across
their out-edges, and each page with contributions gets ``reset + damping * received``. This differs
from standard PageRank: a page with no contributions is dropped and stops contributing, dangling
(dead-end) rank is not redistributed, duplicate edges and self-links count, and ranks are not
normalized.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType, StructField

from linkrank.plans.checkpoints import checkpoint, run_iterations
from linkrank.plans.links import WEIGHT, Links, lay_out

# Standard defaults. The reset probability is explicit because 1 - 0.85 != 0.15 in floating point.
INITIAL_RANK = 1.0
RESET_PROBABILITY = 0.15
DAMPING = 0.85
EDGE_LIST_ITERATIONS = 10
WIKI_ITERATIONS = 5

SCORES_PER_PASS = 16


@dataclass(frozen=True)
class Score:
    """Configuration for one rank column. Scores computed together share every join and shuffle.

    ``start`` and ``reset`` may be expressions over page attributes. Edges with a null ``weight``
    column are ignored for this score, and the score is null for pages it does not rank.
    """

    name: str = "rank"
    start: float | Column = INITIAL_RANK
    reset: float | Column = RESET_PROBABILITY
    damping: float = DAMPING
    weight: str = WEIGHT


class Ranking:
    """PageRank steps over prepared links. Rank DataFrames have ``id`` and one column per score.

    ``attributes`` has at most one row per ``id`` and provides the columns the scores reference.
    """

    def __init__(
        self,
        links: Links,
        scores: Sequence[Score] = (Score(),),
        attributes: DataFrame | None = None,
    ):
        self._links = links
        self._attributes = (
            None if attributes is None else checkpoint(attributes.repartition("id"))
        )
        self._resets_by_page = any(isinstance(score.reset, Column) for score in scores)
        self._page = col("id")
        self._ends = [col("src"), col("dst").alias("id")]
        self._starts = [lit(s.start).cast("double").alias(s.name) for s in scores]
        self._passed = [
            (col(s.name) * links.share(s.weight)).alias(s.name) for s in scores
        ]
        self._sums = [F.sum(s.name).alias(s.name) for s in scores]
        self._damped = [
            (s.reset + s.damping * col(s.name)).alias(s.name) for s in scores
        ]

    def run(self, iterations: int) -> DataFrame:
        """Run the given number of iterations and return the materialized ranks."""
        validate_iterations(iterations)
        return run_iterations(self.iterate, self.initial_ranks(), iterations)

    def initial_ranks(self) -> DataFrame:
        """Return the initial rank of every source. Target-only pages are not ranked yet."""
        return self._with_attributes(self._links.sources()).select(
            self._page, *self._starts
        )

    def iterate(self, ranks: DataFrame) -> DataFrame:
        """Build the query plan for one iteration."""
        return self.damp(self.sum_contributions(self.contributions(ranks)))

    def contributions(self, ranks: DataFrame) -> DataFrame:
        """Return each edge's contribution from a ranked ``src`` to the target page ``id``."""
        return self._links.join(ranks).select(*self._ends, *self._passed)

    def sum_contributions(self, contributions: DataFrame) -> DataFrame:
        """Sum the incoming contributions for each page."""
        return contributions.groupBy(self._page).agg(*self._sums)

    def damp(self, contribution_sums: DataFrame) -> DataFrame:
        """Compute new ranks by applying the damping factor and reset term to summed contributions."""
        pages = (
            self._with_attributes(contribution_sums)
            if self._resets_by_page
            else contribution_sums
        )
        return pages.select(self._page, *self._damped)

    def _with_attributes(self, pages: DataFrame) -> DataFrame:
        if self._attributes is None:
            return pages
        return pages.join(self._attributes.hint("merge"), "id", "left")


def pagerank(
    edges: DataFrame,
    iterations: int = EDGE_LIST_ITERATIONS,
    *,
    src: str = "src",
    dst: str = "dst",
    weight: str | None = None,
    start: float = INITIAL_RANK,
    reset: float = RESET_PROBABILITY,
    damping: float = DAMPING,
    num_partitions: int | None = None,
    storage_level: StorageLevel | None = None,
) -> DataFrame:
    """Run PageRank on any edge table and return a materialized DataFrame of ``id`` and ``rank``.

    ``src``, ``dst`` and ``weight`` are input column names. Ids are cast to strings. Edges with a null
    endpoint or without a positive, finite weight are dropped before degrees are counted. Zero
    iterations return the initial ranks. ``num_partitions`` and ``storage_level`` control how links
    are persisted (see :func:`linkrank.plans.links.lay_out`) and never affect the result.
    """
    validate_iterations(iterations)
    edges = edges.filter(col(src).isNotNull() & col(dst).isNotNull())
    endpoints = [_cast_to_src_key(edges, src), col(dst).cast("string").alias("dst")]
    if weight is None:
        valid_edges = edges.select(*endpoints)
    else:
        valid_edges = edges.select(*endpoints, col(weight).cast("double").alias(WEIGHT))
        valid_edges = valid_edges.filter(
            (col(WEIGHT) > 0) & (col(WEIGHT) < float("inf"))
        )
    with lay_out(
        valid_edges,
        weights=[] if weight is None else [WEIGHT],
        num_partitions=num_partitions,
        storage_level=storage_level,
    ) as links:
        return Ranking(links, [Score(start=start, reset=reset, damping=damping)]).run(
            iterations
        )


def _cast_to_src_key(edges: DataFrame, col_name: str) -> Column:
    """Convert a null-free column to the string key ``src``, skipping redundant conversions.

    If the optimizer removes a conversion, a checkpoint loses the links' partitioning by source and
    they are shuffled again.
    """
    if edges.select(col(col_name)).schema[0] == StructField(
        "src", StringType(), nullable=False
    ):
        return col(col_name)
    return coalesce(col(col_name).cast("string"), lit("")).alias("src")


def validate_iterations(iterations: int, at_least: int = 0) -> None:
    """Raise ``ValueError`` if ``iterations`` is less than ``at_least``."""
    if iterations < at_least:
        raise ValueError(f"iterations must be at least {at_least}, got {iterations}")
