"""Group near duplicates by shared blocking keys, without materializing candidate pairs as rows.

1. Rows with identical content are deduplicated into one *node*, so they are compared only once.
2. Nodes that share a key are assigned to a *bucket*. Keys with the same minimum content hash use
   one bucket, and a bucket is skipped if its members all share an earlier one. Near duplicates,
   which share most of their keys, are thus grouped about once rather than once per key.
3. A large bucket is split into blocks, and each pair of blocks is a *tile* of bounded size. Tiles
   are compared in separate tasks, and a pair is counted only in its first shared bucket.
4. A tile emits one row per linked node, with its link count and the smallest reachable node.

Bucket sizes are not capped. In a large bucket, all members within half the distance threshold of a
pivot form a *clique*: by the triangle inequality they all match, so their links are counted without
pairwise comparison. Many close variants therefore take linear time. Members that are neither that
close nor filtered out take quadratic time, as exact link counts require.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from linkrank.llm.components import find_local_roots, find_roots
from linkrank.llm.frames import materialize

BLOCK_SIZE = 512
_BLOCK_BYTES = 4 << 20
_LARGE_BUCKET_BLOCKS = 8
_RARE_TOKEN_THRESHOLD = 8
_TOKENS_PER_MATMUL = 2048

# Takes a tile's rows and a boolean matrix of candidate pairs; returns the mask of matching pairs.
Verifier = Callable[[pa.Table, np.ndarray], np.ndarray]


def distinct_nodes(rows: DataFrame, *kept: str) -> DataFrame:
    """Deduplicate rows by non-null ``content``, adding a ``node`` id, ``copies`` and ``first_id``.

    The ``kept`` columns are taken from an arbitrary duplicate.
    """
    aggregates = [F.min("id").alias("first_id"), count("*").alias("copies")]
    return materialize(
        rows.filter(col("content").isNotNull())
        .groupBy("content")
        .agg(*aggregates, *[first(name).alias(name) for name in kept])
        .withColumn("node", monotonically_increasing_id())
    )


def find_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``buckets`` and a ``shared_keys`` count for each ``node`` that shares any ``keys``."""
    key = explode("keys").alias("key")
    key_buckets = materialize(
        nodes.select(xxhash64("content").alias("holder"), "keys")
        .select("holder", key)
        .groupBy("key")
        .agg(F.min("holder").alias("bucket"), count("*").alias("holders"))
        .filter(col("holders") > 1)
        .drop("holders")
    )
    return (
        nodes.select("node", key)
        .join(key_buckets, "key")
        .groupBy("node")
        .agg(collect_set("bucket").alias("buckets"), count("*").alias("shared_keys"))
    )


def compare_in_buckets(
    members: DataFrame,
    verify: Verifier,
    verify_half_distance: Verifier,
    block_size: int,
) -> DataFrame:
    """Verify all pairs that share a bucket and return rows of ``node``, ``parent`` and ``links``.

    ``members`` must have ``node``, ``copies``, ``buckets``, the columns that ``verify`` reads, and
    their size in ``bytes``. ``verify_half_distance`` is the same check at half the distance.
    """
    if block_size < 1:
        raise ValueError(f"block_size must be at least 1, got {block_size}")
    members = materialize(members.withColumn("clique", lit(None).cast("long")))
    layout = _plan_bucket_layout(members, block_size)
    large_buckets = layout.filter(col("loose_blocks") > _LARGE_BUCKET_BLOCKS)
    if large_buckets.count() == 0:
        return _compare_tiles(members, layout, verify)
    cliques = _find_cliques(members, large_buckets, verify_half_distance)
    members = materialize(
        members.drop("clique").join(cliques.drop("copies"), "node", "left")
    )
    totals = cliques.groupBy("clique").agg(F.min("node"), F.sum("copies"))
    totals = materialize(totals.toDF("clique", "parent", "total"))
    clique_links = cliques.join(totals, "clique").selectExpr(
        "node", "parent", "total - copies AS links"
    )
    return _compare_tiles(
        members, _plan_bucket_layout(members, block_size), verify
    ).union(materialize(clique_links))


def with_components(rows: DataFrame, nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``rows``. Rows with null content are singletons."""
    edges = (
        matches.filter(col("parent") < col("node")).select("node", "parent").distinct()
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = materialize(
        nodes.join(degrees, "node", "left")
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        .filter(col("n_links") > 0)
        .join(find_roots(materialize(edges)), "node", "left")
        .select(
            "content", "first_id", "n_links", coalesce("root", "node").alias("root")
        )
    )
    component_ids = materialize(
        linked_nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labeled_nodes = materialize(
        linked_nodes.join(component_ids, "root").select(
            "content", "n_links", "component_id"
        )
    )
    return rows.join(labeled_nodes, "content", "left").withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": coalesce("component_id", "id"),
        }
    )


def _explode_buckets(members: DataFrame) -> DataFrame:
    return members.withColumn("bucket", explode("buckets"))


def _plan_bucket_layout(members: DataFrame, block_size: int) -> DataFrame:
    """Return the largest clique (``core``), block counts and a random ``pivot`` for each bucket.

    Buckets whose members all have the same earlier first bucket are redundant and are dropped.
    """
    fractional_blocks = greatest(count("*") / block_size, F.sum("bytes") / _BLOCK_BYTES)
    first_bucket = array_min("buckets")
    clique = col("clique")
    clique_stats = _explode_buckets(members).groupBy("bucket", clique)
    clique_stats = clique_stats.agg(
        ceil(fractional_blocks).alias("blocks"),
        F.min(first_bucket).alias("least_first"),
        F.max(first_bucket).alias("greatest_first"),
        F.min(xxhash64("node")).alias("pivot"),
    )
    core = F.max(when(clique.isNotNull(), struct("blocks", clique)))
    max_first_bucket = F.max("greatest_first")
    layout = clique_stats.groupBy("bucket").agg(
        (
            (F.min("least_first") == max_first_bucket)
            & (max_first_bucket < col("bucket"))
        ).alias("have_all_met"),
        core["clique"].alias("core"),
        zeroifnull(core["blocks"]).alias("core_blocks"),
        (F.sum("blocks") - zeroifnull(core["blocks"])).alias("loose_blocks"),
        F.min("pivot").alias("pivot"),
    )
    return materialize(layout.filter(~col("have_all_met")).drop("have_all_met"))


def _find_cliques(
    members: DataFrame, large_buckets: DataFrame, verify_half_distance: Verifier
) -> DataFrame:
    """Find cliques by comparing each member to the pivot of its largest bucket, block by block."""

    def filter_near_pivot(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_pivot", "descending")])
        candidates = np.zeros((len(block), len(block)), bool)
        candidates[0, 1:] = True
        neighbors = block.filter(verify_half_distance(block, candidates)[0])
        return pa.table(
            {
                "node": neighbors["node"],
                "copies": neighbors["copies"],
                "clique": neighbors["pivot"],
            }
        )

    n_blocks = col("loose_blocks")
    buckets_by_node = (
        _explode_buckets(members).join(large_buckets, "bucket").groupBy("node")
    )
    node_pivots = buckets_by_node.agg(
        F.max(struct(n_blocks, "pivot")).alias("best")
    ).select("node", "best.*")
    assigned_members = members.join(node_pivots, "node").withColumns(
        {"block": pmod(xxhash64("node"), n_blocks), "is_pivot": lit(False)}
    )
    pivots = (
        members.withColumn("pivot", xxhash64("node"))
        .join(
            large_buckets.groupBy("pivot").agg(F.max(n_blocks).alias("loose_blocks")),
            "pivot",
        )
        .withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn("is_pivot", lit(True))
    )
    pivot_blocks = assigned_members.unionByName(pivots).groupBy("pivot", "block")
    return materialize(
        pivot_blocks.applyInArrow(
            filter_near_pivot, "node bigint, copies bigint, clique bigint"
        )
    )


def _compare_tiles(
    members: DataFrame, layout: DataFrame, verify: Verifier
) -> DataFrame:
    """Compare each pair of blocks in a bucket, unless both belong to its core clique."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile.sort_by("node"), verify)

    non_core_blocks = col("loose_blocks")
    core_blocks = col("core_blocks")
    node_hash = xxhash64("node")
    in_core = col("clique") == col("core")
    block = when(in_core, non_core_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, non_core_blocks)
    )
    n_tiles = when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks)
    block_columns = ("block", "other")
    tiles = (
        _explode_buckets(members)
        .join(layout.filter(non_core_blocks > 0), "bucket")
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        # Group by one composite key, or Spark would reuse the join's partitioning by bucket.
        .withColumn(
            "tile", array("bucket", least(*block_columns), greatest(*block_columns))
        )
        .groupBy("tile")
    )
    return materialize(
        tiles.applyInArrow(compare, "node bigint, parent bigint, links bigint")
    )


def _compare_tile(tile: pa.Table, verify: Verifier) -> pa.Table:
    candidates = _candidate_pair_mask(tile)
    paired_indices = np.flatnonzero(candidates.any(axis=0) | candidates.any(axis=1))
    tile = tile.take(paired_indices)
    candidates = candidates[np.ix_(paired_indices, paired_indices)]
    matches = verify(tile, candidates) if len(tile) else candidates
    nodes = tile["node"].to_numpy()
    link_counts = (matches | matches.T) @ tile["copies"].to_numpy()
    parents = nodes[find_local_roots(len(nodes), *np.nonzero(matches))]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "parent": parents[has_links],
            "links": link_counts[has_links],
        }
    )


def _candidate_pair_mask(tile: pa.Table) -> np.ndarray:
    bucket, low_block, high_block = tile["tile"][0].as_py()
    node_buckets = [row.values.to_numpy() for row in tile["buckets"]]
    candidates = (
        pairwise_intersection_sizes([ids[ids < bucket] for ids in node_buckets]) == 0
    )
    cliques = pc.coalesce(tile["clique"], tile["node"]).to_numpy()
    candidates &= cliques[:, None] != cliques
    if low_block != high_block:
        blocks = tile["block"].to_numpy()
        candidates &= blocks[:, None] != blocks
    return np.triu(candidates, 1)


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix of the intersection sizes of sets ``i`` and ``j``, for ``i < j``.

    Rare tokens are counted pair by pair, and common tokens by matrix multiplication.
    """
    counts = np.zeros((len(sets), len(sets)), np.int32)
    tokens = np.concatenate(sets)
    if len(tokens) == 0:
        return counts
    order = np.argsort(tokens, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), [len(token_set) for token_set in sets])[
        order
    ]
    token_ids = _dense_ranks(tokens[order])
    is_common = np.bincount(token_ids)[token_ids] > _RARE_TOKEN_THRESHOLD
    rare_tokens = token_ids[~is_common]
    rare_set_ids = set_ids[~is_common]
    for offset in range(1, min(_RARE_TOKEN_THRESHOLD, len(sets))):
        match_indices = np.flatnonzero(rare_tokens[offset:] == rare_tokens[:-offset])
        flat_indices = (
            rare_set_ids[match_indices] * len(sets)
            + rare_set_ids[match_indices + offset]
        )
        np.add.at(counts.ravel(), flat_indices, np.int32(1))
    if is_common.any():
        common_tokens = _dense_ranks(token_ids[is_common])
        set_ids = set_ids[is_common]
        for start in range(0, common_tokens[-1] + 1, _TOKENS_PER_MATMUL):
            chunk = slice(
                *np.searchsorted(common_tokens, [start, start + _TOKENS_PER_MATMUL])
            )
            incidence = np.zeros(
                (len(sets), common_tokens[chunk][-1] - start + 1), np.float32
            )
            incidence[set_ids[chunk], common_tokens[chunk] - start] = 1
            counts += np.triu(incidence @ incidence.T, 1).astype(np.int32)
    return counts


def _dense_ranks(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sorted_values[1:] != sorted_values[:-1])])
