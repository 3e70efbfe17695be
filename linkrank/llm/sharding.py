"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), in built-in functions only.

Linked documents start in random shards of equal size. In each iteration they ask to move to the
shard that holds most of their neighbours, and every shard admits the greatest gains that fit its
capacity, counting those who leave it. Documents without links, which cut nothing wherever they go,
then fill all shards to the same level.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    crc32,
    floor,
    get,
    least,
    lit,
    log10,
    log2,
    map_from_entries,
    max_by,
    md5,
    octet_length,
    pmod,
    size,
    struct,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from linkrank.llm.frames import row_digest, materialize, unique_column_name
from linkrank.operators.edges import both_directions
from linkrank.plans.ordering import with_positions, with_running_total
from linkrank.sources.files import staged

ID_BYTES = 8
SLACK = 0.02
MAX_ITERATIONS = 12
# Requests are summed by origin, target and priority: at most shards² * 4 * 3 * 32 rows of totals.
_GAIN_CLASSES = 4
_CONTENTION_CLASSES = 3
_TIEBREAK_BUCKETS = 32


def shard_documents(
    documents: DataFrame,
    shards: int = 24,
    links: DataFrame | None = None,
    slack: float = SLACK,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Each row's ``shard`` and its ``slot`` there, both from 0 and the slots without gaps.

    Also returns ``doc_id``, the ``size`` (the text's UTF-8 bytes plus 8) and ``text_crc32``, to
    verify written shards by. ``links`` has ``src`` and ``dst`` ids; by default equal texts are
    linked. Shard sizes stay within ``slack`` of the mean, give or take one document, so a group too
    large for a shard is split.

    A null text has no bytes and equals no other. Linked rows of one id move together, rows without
    an id have no links, and links to unknown ids are ignored. Ties go by id, so reruns agree. Every
    row comes back, however long, and an empty table gives none.
    """
    return _assign_shards(
        documents, lit(0), shards, links, slack, max_iterations, seed
    ).drop("row")


def write_shards(
    documents: DataFrame,
    folder: str,
    shards: int = 24,
    links: DataFrame | None = None,
    slack: float = SLACK,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
) -> None:
    """Write all rows where :func:`shard_documents` puts them, to ``shard=N`` in a new ``folder``.

    The Parquet files of a shard follow each other in the order of ``slot``, and a large shard is
    written by many tasks. Earlier columns called ``shard`` or ``slot`` are replaced.
    """
    rows = documents.drop("shard", "slot")
    key = unique_column_name(documents, "row")
    with staged(documents.sparkSession, folder) as (draft,):
        places = _assign_shards(
            rows, row_digest(), shards, links, slack, max_iterations, seed
        )
        distinct = rows.withColumn(key, row_digest()).dropDuplicates([key])
        placed = materialize(
            distinct.join(places.select(col("row").alias(key), "shard", "slot"), key)
        )
        placed.drop(key).orderBy("shard", "slot").write.partitionBy("shard").parquet(
            draft
        )


def _assign_shards(
    documents: DataFrame,
    row: Column,
    shards: int,
    links: DataFrame | None,
    slack: float,
    max_iterations: int,
    seed: int,
) -> DataFrame:
    if shards < 1 or slack < 0 or max_iterations < 0:
        raise ValueError(
            "shards must be at least 1, and slack and max_iterations at least 0"
        )
    content = coalesce(col("text"), lit("")).cast("binary")
    rows = materialize(
        documents.select(
            col("doc_id").cast("long"),
            (octet_length(content).cast("long") + ID_BYTES).alias("size"),
            crc32(content).alias("text_crc32"),
            unhex(md5("text")).alias("digest"),
            row.alias("row"),
        )
    )
    links = (
        _build_duplicate_links(rows) if links is None else links.select("src", "dst")
    )
    edges = materialize(
        both_directions(links.filter(col("src") != col("dst"))).distinct()
    )
    linked = materialize(
        rows.groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
        .join(edges.groupBy("src").count().toDF("doc_id", "degree"), "doc_id")
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    capacity = math.ceil((1 + slack) * total / shards)
    start = materialize(_partition_by_capacity(linked, [1.0] * shards, seed))
    settled, loads = _propagate_shard_labels(
        start, edges, shards, capacity, max_iterations, seed
    )

    known = materialize(
        rows.drop("digest").join(settled.select("doc_id", "shard"), "doc_id", "left")
    )
    is_free = col("shard").isNull()
    filled = _partition_by_capacity(
        known.filter(is_free).drop("shard"),
        _compute_fill_capacities(loads, total),
        seed,
    )
    placed = materialize(known.filter(~is_free).unionByName(filled))
    return with_positions(
        placed, ["shard"], ["doc_id", "text_crc32", "size", "row"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (col("position") - 1).alias("slot"),
        "row",
    )


def _build_duplicate_links(rows: DataFrame) -> DataFrame:
    """A link from each copy of a text to its first one, which connects them without all pairs."""
    groups = rows.groupBy("digest").agg(
        F.min("doc_id").alias("dst"), F.count("*").alias("copies")
    )
    firsts = materialize(groups.filter(col("copies") > 1))
    return rows.join(firsts, "digest").select(col("doc_id").alias("src"), "dst")


def _partition_by_capacity(
    rows: DataFrame, room: Sequence[float], seed: int
) -> DataFrame:
    """Shuffle ``rows`` and cut them by bytes into a ``shard`` for each share of the ``room``."""
    cuts = lit([part / (sum(room) or 1) for part in accumulate(room)])
    order = [xxhash64("doc_id", lit(seed)), *rows.columns]
    middle = (col("running_total") - col("size") / 2) / col("group_total")
    shard = least(size(F.filter(cuts, lambda cut: cut <= middle)), lit(len(room) - 1))
    summed = with_running_total(rows, [], order, col("size"))
    return summed.select(*rows.columns, shard.alias("shard"))


def _compute_fill_capacities(loads: Sequence[int], total: int) -> list[float]:
    """What each shard takes if the remaining bytes raise the emptiest ones to one level."""
    free = total - sum(loads)
    level = min(
        (free + held) / count for count, held in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(level - load, 0.0) for load in loads]


def _propagate_shard_labels(
    state: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: int,
    iterations: int,
    seed: int,
) -> tuple[DataFrame, list[int]]:
    held = dict(state.groupBy("shard").agg(F.sum("size")).collect())
    loads = [held.get(shard, 0) for shard in range(shards)]
    idle = 0
    for iteration in range(iterations):
        wishes = materialize(_propose_moves(state, edges, iteration, seed))
        asking = wishes.filter(col("target").isNotNull()).groupBy(
            "priority", "shard", "target"
        )
        requests = asking.agg(F.sum("size").alias("size")).collect()
        due = [request for request in requests if request.priority is not None]
        cutoffs, loads = _compute_move_quotas(due, loads, capacity)
        moves = col("priority") >= get(lit(cutoffs), col("target"))
        shard = when(moves, col("target")).otherwise(col("shard"))
        state = wishes.select("doc_id", "size", "degree", shard.alias("shard"))
        idle = 0 if any(r.priority >= cutoffs[r.target] for r in due) else idle + 1
        if not requests or idle == 2:
            break
    return state, loads


def _propose_moves(
    state: DataFrame, edges: DataFrame, iteration: int, seed: int
) -> DataFrame:
    """The ``target`` shard that would cut fewer of a document's links, and its ``priority``.

    Two neighbours must not just swap places, so documents follow smaller ids in even iterations and
    greater ones in odd iterations. Out of turn their priority is null. Among equal gains, those who
    follow a hub come last, as its crowd may not fit into any shard.
    """
    preference = struct("votes", bitwise_not(col("guide").cast("long")))
    favourite = max_by(struct("shard", "votes", "guide", "crowd"), preference)
    tallies = (
        edges.join(state.select(col("doc_id").alias("dst"), "shard", "degree"), "dst")
        .groupBy(col("src").alias("doc_id"), "shard")
        .agg(F.count("*"), F.min("dst"), F.min("degree"))
        .toDF("doc_id", "shard", "votes", "guide", "crowd")
        .groupBy("doc_id")
        .agg(
            favourite.alias("best"),
            map_from_entries(collect_list(struct("shard", "votes"))).alias("votes"),
        )
    )
    gain = col("best.votes") - zeroifnull(try_element_at("votes", col("shard")))
    is_due = (col("best.guide") < col("doc_id")) == (iteration % 2 == 0)
    lot = pmod(xxhash64("doc_id", lit(iteration), lit(seed)), _TIEBREAK_BUCKETS)
    gain_class = least(floor(log2(gain)), lit(_GAIN_CLASSES - 1))
    crowd_class = least(floor(log10("best.crowd")), lit(_CONTENTION_CLASSES - 1))
    priority = (
        (gain_class + 1) * _CONTENTION_CLASSES - crowd_class
    ) * _TIEBREAK_BUCKETS + lot
    return state.join(tallies, "doc_id", "left").select(
        *state.columns,
        when(gain > 0, col("best.shard")).alias("target"),
        when((gain > 0) & is_due, priority).alias("priority"),
    )


def _compute_move_quotas(
    requests: Sequence[Row], loads: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Each shard's quota, as the lowest priority that it admits, and the loads that result.

    All requests are granted at first, so full shards can trade. An overfull shard then sends its
    least valuable arrivals back until all fit, which at worst restores the loads that there were.
    """
    limits = [max(capacity, load) for load in loads]
    after = list(loads)
    arrivals = [[] for _ in loads]
    cutoffs = [0] * len(loads)
    for request in sorted(requests, reverse=True):
        arrivals[request.target].append(request)
        after[request.target] += request.size
        after[request.shard] -= request.size
    unchecked = list(range(len(loads)))
    while unchecked:
        shard = unchecked.pop()
        queue = arrivals[shard]
        while after[shard] > limits[shard] or (
            queue and queue[-1].priority < cutoffs[shard]
        ):
            request = queue.pop()
            cutoffs[shard] = request.priority + 1
            after[shard] -= request.size
            after[request.shard] += request.size
            unchecked.append(request.shard)
    return cutoffs, after
