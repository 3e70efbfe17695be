"""The static edge data of an iterative graph job, partitioned once and reused in all iterations.

Edges are grouped by source into adjacency blocks, which are never reshuffled. An iteration joins
one value per page to the blocks and aggregates by target. The result is co-partitioned with the
blocks, so an iteration costs a single shuffle of partial aggregates. Partial aggregation also
handles skew from pages with a very high in-degree.

Sizes are measured in bytes. A hot source (hub), one too large for a task, is salted across
partitions, and every long adjacency list is split into blocks of at most ``MAX_BLOCK_BYTES``. The
blocks are stored sorted and are always the streamed side of a join: a shuffle hash join if the
values are few and narrow, and a sort-merge join otherwise.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.settings import get_broadcast_threshold, fixed_partitioning
from linkrank.plans.skew import KeyProfile, profile_keys

WEIGHT = "weight"
IS_OWN = "is_own"
MAX_BLOCK_BYTES = 64 << 10


def total_column_name(weight_col: str) -> str:
    """Return the name of the column that sums ``weight_col`` over all edges of a source."""
    return f"out_{weight_col}"


@dataclass(frozen=True)
class Links:
    """Edges stored as adjacency blocks partitioned by source. Create with :func:`lay_out`.

    ``weights`` names the weight columns that the blocks store. If there are none, each stored edge
    has weight 1 and ``out_weight`` is the source's out-degree.
    """

    blocks: DataFrame
    profile: KeyProfile
    weights: Sequence[str]

    @property
    def is_small(self) -> bool:
        """Whether the measured size of the edges is within the session's broadcast threshold."""
        return self.profile.total_bytes <= get_broadcast_threshold(
            self.blocks.sparkSession
        )

    def sources(self) -> DataFrame:
        """Return the ``id`` of every page with an outgoing edge."""
        return self.blocks.select(col("src").alias("id")).distinct()

    def pages(self) -> DataFrame:
        """Return the ``id`` of every source or target page, with ``has_links`` set for sources."""
        targets = col("targets.dst" if self.weights else "targets")
        endpoints = self.blocks.select(posexplode(array_prepend(targets, col("src"))))
        return endpoints.groupBy(col("col").alias("id")).agg(
            (F.min("pos") == 0).alias("has_links")
        )

    def join(self, values: DataFrame) -> DataFrame:
        """Join each row of ``values`` to the outgoing edges of its ``id``, which must be unique.

        The result has ``src``, ``dst``, the weights, their totals and the non-id value columns.
        """
        joined = self._beside_blocks(values, "inner")
        return joined.select(*self._edge_columns, *_non_id_columns(values))

    def join_many(self, values: DataFrame) -> DataFrame:
        """Like :meth:`join`, but allow any number of rows per id without holding them in memory."""
        blocks = self.blocks.hint("broadcast" if self.is_small else "merge")
        joined = blocks.join(self._by_source(values), self.profile.salted_keys)
        return joined.select(*self._edge_columns, *_non_id_columns(values))

    def sender(self, is_sending: Column) -> Callable[[DataFrame], DataFrame]:
        """Build a variant of :meth:`join` for loops in which a page also needs its previous values.

        The returned function emits each row for its own ``id``, flagged ``is_own``, and if it
        satisfies ``is_sending``, for the ``id`` of each target as well. It reads the values once,
        so steps can be chained without the plan doubling. A hub gets its own row once per block.
        """
        targets = coalesce(when(is_sending, col("targets")), array())
        edges = self._unfold(array_prepend(targets, None))
        recipient_cols = [
            coalesce("dst", "src").alias("id"),
            col("dst").isNull().alias(IS_OWN),
        ]
        message_cols = [*recipient_cols, *map(col, self.weights), *self._totals]

        def send(values: DataFrame) -> DataFrame:
            exploded = self._beside_blocks(values, "right").select("*", edges)
            return exploded.select(*message_cols, *_non_id_columns(values))

        return send

    def weight(self, name: str = WEIGHT) -> Column:
        """Return the weight of a joined edge, or 1 if the edges are unweighted."""
        return col(name) if self.weights else lit(1)

    def share(self, name: str = WEIGHT) -> Column:
        """Return a joined edge's weight as a fraction of its source's total weight."""
        return self.weight(name) / col(total_column_name(name))

    def _beside_blocks(self, values: DataFrame, how: str) -> DataFrame:
        """Join ``values`` to the blocks, using a shuffle hash join if they fit in memory.

        A few numeric columns per page are no larger than the edges, whose size is already known.
        """
        dtypes = [values.schema[name].dataType for name in _non_id_columns(values)]
        is_narrow = all(
            isinstance(dtype, NumericType | BooleanType) for dtype in dtypes
        )
        strategy = (
            "shuffle_hash" if is_narrow and self.profile.fits_in_memory else "merge"
        )
        by_source = self._by_source(values).hint(strategy)
        return self.blocks.join(by_source, self.profile.salted_keys, how)

    def _by_source(self, values: DataFrame) -> DataFrame:
        return self.profile.replicate(values.withColumnRenamed("id", "src"))

    def _unfold(self, targets: Column) -> Column:
        return inline(targets) if self.weights else explode(targets).alias("dst")

    @cached_property
    def _edge_columns(self) -> list[Column]:
        return [col("src"), self._unfold(col("targets")), *self._totals]

    @cached_property
    def _totals(self) -> list[Column]:
        totals = [total_column_name(name) for name in self.weights or [WEIGHT]]
        if self.profile.hot is None:
            return [col(total) for total in totals]
        return [
            coalesce(_hub_column_name(total), total).alias(total) for total in totals
        ]


def own_value(name: str) -> Column:
    """Return an aggregate that selects a page's own value from :meth:`Links.sender` output."""
    return F.max(when(col(IS_OWN), col(name)))


@contextmanager
def lay_out(
    edges: DataFrame,
    *,
    weights: Sequence[str] = (),
    distinct: bool = False,
    num_partitions: int | None = None,
    storage_level: StorageLevel | None = None,
) -> Iterator[Links]:
    """Partition ``edges`` into adjacency blocks for a loop that runs inside the ``with`` block.

    Duplicate edges are summed unless ``distinct`` is set. With a ``storage_level`` the blocks are
    cached on the executors and unpersisted on exit; without one they are checkpointed. ``edges`` is
    profiled first, in one or two passes, so checkpoint it beforehand if it is more expensive than a
    filtered scan.
    """
    if distinct and weights:
        raise ValueError("distinct edges cannot carry weights")
    profile = profile_keys(edges, ["src"], num_partitions)
    with fixed_partitioning(edges.sparkSession, profile.partitions):
        if profile.hot is not None and not distinct:
            edges = _merge_duplicate_edges(edges, weights)
            weights = weights or [WEIGHT]
        adjacency = _group_by_source(edges, profile, weights, distinct)
        blocks = _split_into_blocks(adjacency, weights).sortWithinPartitions(
            *profile.salted_keys
        )
        with _persisted(blocks, storage_level) as persisted_blocks:
            yield Links(
                persisted_blocks,
                _with_hub_totals(profile, persisted_blocks, weights),
                weights,
            )


def _merge_duplicate_edges(edges: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Aggregate duplicates into one weighted edge, since hash-based salting cannot split them."""
    sums = [F.sum(name).alias(name) for name in weights] or [count("*").alias(WEIGHT)]
    return edges.groupBy("src", "dst").agg(*sums)


def _group_by_source(
    edges: DataFrame, profile: KeyProfile, weights: Sequence[str], distinct: bool
) -> DataFrame:
    salted = profile.spread(edges.select("src", "dst", *weights), by=["dst"])
    grouped = salted.groupBy(*profile.salted_keys)
    max_dst_bytes = F.max(octet_length(col("dst").cast("string"))).alias("longest")
    if weights:
        totals = [F.sum(name).alias(total_column_name(name)) for name in weights]
        targets = collect_list(struct("dst", *weights)).alias("targets")
        return grouped.agg(targets, max_dst_bytes, *totals)
    collect = collect_set if distinct else collect_list
    adjacency = grouped.agg(collect("dst").alias("targets"), max_dst_bytes)
    return adjacency.withColumn(total_column_name(WEIGHT), size("targets").cast("long"))


def _split_into_blocks(adjacency: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Split adjacency lists into blocks of at most ``MAX_BLOCK_BYTES``.

    Every block keeps its list's totals. A target larger than the limit gets a block of its own.
    """
    edge_bytes = col("longest") + 8 * (4 + len(weights))
    block_length = greatest((MAX_BLOCK_BYTES / edge_bytes).cast("int"), lit(1))
    return (
        adjacency.withColumn(
            "first", explode(sequence(lit(1), size("targets"), block_length))
        )
        .withColumn("targets", F.slice("targets", "first", block_length))
        .drop("first", "longest")
    )


@contextmanager
def _persisted(
    blocks: DataFrame, storage_level: StorageLevel | None
) -> Iterator[DataFrame]:
    if storage_level is None:
        yield checkpoint(blocks)
        return
    try:
        yield blocks.persist(storage_level)
    finally:
        blocks.unpersist()


def _with_hub_totals(
    profile: KeyProfile, blocks: DataFrame, weights: Sequence[str]
) -> KeyProfile:
    """Add each salted source's full totals to the profile, as its blocks hold only partial sums."""
    if profile.hot is None:
        return profile
    totals = [total_column_name(name) for name in weights or [WEIGHT]]
    sums = [F.sum(total).alias(_hub_column_name(total)) for total in totals]
    partial_totals = (
        profile.hot_rows(blocks).select(*profile.salted_keys, *totals).distinct()
    )
    return profile.noting(partial_totals.groupBy("src").agg(*sums))


def _hub_column_name(total_col: str) -> str:
    return f"_hub_{total_col}"


def _non_id_columns(values: DataFrame) -> list[str]:
    return [name for name in values.columns if name != "id"]
