"""Iterative propagation of large but mergeable payloads, such as sketches, along links.

As with :meth:`Links.sender`, each partition pre-aggregates by page before the shuffle. The merged
payloads are then shuffled in compressed batches instead of rows, since the shuffle codec neither
encodes small numbers compactly nor has a large enough window to exploit similar payloads. Each
partition's pages are sharded by id range (the ``shelf`` column), and one shard is deserialized at
a time.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from linkrank.plans.checkpoints import checkpoint, iterate_until_converged
from linkrank.plans.links import Links
from linkrank.plans.ranges import to_list_arrays, find_run_starts, spans
from linkrank.plans.skew import KeyProfile

_MESSAGE_SCHEMA = "shelf int, is_active boolean, parcel binary"
_SHELF_BYTES = 32 << 20
_SAMPLES_PER_SHARD = 32
_PAYLOADS_PER_BATCH = 1 << 15


def propagate_payloads(
    links: Links,
    pages: DataFrame,
    begin: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    update: Callable[[Column, Column], Column],
    payload_bytes: int,
) -> DataFrame:
    """Iteratively merge each page's payload into those of its targets until no page is sending.

    ``pages`` has every ``id`` with a binary ``payload`` of up to about ``payload_bytes``, and a
    struct ``state`` with the field ``is_sending``. After each step, ``update`` computes a page's
    new state from its state and merged payload. Returns each ``id`` with its final ``state``.

    A partition applies ``begin`` to the first payload for a page and merges the rest in sender id
    order. The partial results are merged in partition order, so the output is deterministic even
    if ``merge`` is order-dependent.
    """
    profile = links.profile
    shards = _plan_shards(links, pages, payload_bytes)
    blocks = links.blocks.select(*profile.salted_keys, "targets").hint("merge")
    replicated = profile.replicate(pages.withColumnRenamed("id", "src"))
    id_type, state_type = (
        pages.schema[name].dataType.simpleString() for name in ("id", "state")
    )
    # The casts make every field nullable, to match the schemas that the tasks return.
    joined = replicated.join(blocks, profile.salted_keys, "left").withColumns(
        {
            "targets": col("targets").cast(f"array<{id_type}>"),
            "state": col("state").cast(state_type),
        }
    )
    initial = checkpoint(
        shards.place(shards.label(joined, "targets", "payload", "state"))
    )
    grouped_schema = f"id {id_type}, payloads array<binary>, state {state_type}"
    first = col("payloads")[0]
    rest = F.slice("payloads", 2, size("payloads"))

    def send(current: DataFrame) -> DataFrame:
        targets = coalesce(when(col("state.is_sending"), col("targets")), array())
        readers = array_prepend(targets, col("id")).alias("readers")
        grouped = current.select("id", readers, "payload", "state").mapInArrow(
            _route_to_readers, grouped_schema
        )
        merged = aggregate(rest, begin(first), merge)
        partials = grouped.select(
            col("id").alias("src"), merged.alias("payload"), "state"
        )
        sharded = shards.label(profile.replicate(partials), "payload", "state")
        messages = sharded.mapInArrow(_batch_messages, _MESSAGE_SCHEMA)
        return messages.withColumn("turn", monotonically_increasing_id())

    def receive(messages: DataFrame) -> DataFrame:
        shard_blocks = initial.select("shelf", "id", "targets").toDF(
            "shelf", "id", "targets"
        )
        cogrouped = shard_blocks.groupBy("shelf").cogroup(
            shards.place(messages).groupBy("shelf")
        )
        return cogrouped.applyInArrow(
            _join_messages_to_blocks, f"{grouped_schema}, targets array<{id_type}>"
        )

    def step(messages: DataFrame) -> DataFrame:
        current = receive(messages).withColumn("payload", aggregate(rest, first, merge))
        return send(current.withColumn("state", update(col("state"), col("payload"))))

    final_messages, _ = iterate_until_converged(step, send(initial), col("is_active"))
    return checkpoint(receive(final_messages).select("id", "state").distinct())


@dataclass(frozen=True)
class _ShardLayout:
    """Assigns rows to shards: id ranges, split at ``bounds``, within a partition of the links."""

    profile: KeyProfile
    bounds: list

    def label(self, rows: DataFrame, *kept: str) -> DataFrame:
        num_partitions = self.profile.partitions
        partition_id = pmod(F.hash(*self.profile.salted_keys), lit(num_partitions))
        shard_id = partition_id + num_partitions * _range_number(self.bounds, 0)
        return rows.select(shard_id.alias("shelf"), col("src").alias("id"), *kept)

    def place(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.profile.partitions, "shelf")


def _plan_shards(links: Links, pages: DataFrame, payload_bytes: int) -> _ShardLayout:
    num_payloads = links.blocks.agg(F.sum(size("targets") + 1)).first()[0] or 0
    num_shards = math.ceil(
        num_payloads * payload_bytes / links.profile.partitions / _SHELF_BYTES
    )
    if num_shards <= 1:
        return _ShardLayout(links.profile, [])
    sample = (
        pages.select("id")
        .dropna()
        .orderBy(xxhash64("id"))
        .take(num_shards * _SAMPLES_PER_SHARD)
    )
    ids = sorted(row["id"] for row in sample)
    return _ShardLayout(links.profile, ids[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD])


def _range_number(bounds: list, first: int) -> Column:
    if not bounds:
        return lit(first)
    mid = len(bounds) // 2
    lower = when(col("src") < lit(bounds[mid]), _range_number(bounds[:mid], first))
    return lower.otherwise(_range_number(bounds[mid + 1 :], first + mid + 1))


def _route_to_readers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group a partition's payloads by recipient page, attaching the state of its local pages.

    Long payload lists are split across rows.
    """
    if not (buffered := list(filter(len, batches))):
        return
    pages = pa.Table.from_batches(buffered)
    buffered.clear()
    payloads = pages["payload"].cast(pa.large_binary()).combine_chunks()
    pages = pages.drop_columns("payload")
    states = pages["state"].combine_chunks()
    id_order = pc.sort_indices(pages["id"]).to_numpy()
    reader_lists = pages["readers"].take(id_order)
    lengths = pc.list_value_length(reader_lists).to_numpy()
    readers = pc.list_flatten(reader_lists).combine_chunks().dictionary_encode("encode")
    ranks = pc.rank(readers.dictionary).to_numpy()[readers.indices.to_numpy()]
    order = np.argsort(ranks, kind="stable")
    senders = np.repeat(id_order.astype(np.int64), lengths)[order]
    self_indices = np.where(spans(0, lengths)[order] == 0, senders, -1)
    counts = np.diff(find_run_starts(ranks[order]), append=len(order))
    bounds = np.append(
        np.flatnonzero(spans(0, counts) % _PAYLOADS_PER_BATCH == 0), len(order)
    )
    for start, stop in pairwise(
        [*find_run_starts(bounds[:-1] // _PAYLOADS_PER_BATCH), len(bounds) - 1]
    ):
        batch_slice = slice(bounds[start], bounds[stop])
        offsets = bounds[start : stop + 1] - bounds[start]
        state_indices = np.maximum.reduceat(self_indices[batch_slice], offsets[:-1])
        batch_payloads = payloads.take(senders[batch_slice]).cast(pa.binary())
        yield pa.record_batch(
            {
                "id": readers.take(order[bounds[start:stop]]).dictionary_decode(),
                "payloads": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), batch_payloads
                ),
                "state": states.take(pa.array(state_indices, mask=state_indices < 0)),
            }
        )


def _batch_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _SHELF_BYTES:
            yield _serialize_messages(pa.concat_batches(buffered))
            buffered, buffered_bytes = [], 0
    if buffered:
        yield _serialize_messages(pa.concat_batches(buffered))


def _serialize_messages(letters: pa.RecordBatch) -> pa.RecordBatch:
    letters = letters.sort_by("shelf")
    starts = find_run_starts(letters["shelf"].to_numpy())
    is_active, serialized = [], []
    for start, stop in pairwise([*starts, len(letters)]):
        table = pa.table(letters[start:stop]).drop_columns("shelf")
        sink = pa.BufferOutputStream()
        pq.write_table(
            table,
            sink,
            compression="zstd",
            use_dictionary=False,
            write_statistics=False,
        )
        is_active.append(
            bool(pc.any(pc.struct_field(table["state"], "is_sending")).as_py())
        )
        serialized.append(sink.getvalue().to_pybytes())
    shard_ids = letters["shelf"].take(starts)
    return pa.record_batch(
        {"shelf": shard_ids, "is_active": is_active, "parcel": serialized}
    )


def _join_messages_to_blocks(blocks: pa.Table, messages: pa.Table) -> pa.Table:
    """Join each adjacency block in a shard to its page's incoming payloads and state."""
    buffers = (
        messages["parcel"][i].as_buffer()
        for i in np.argsort(messages["turn"].to_numpy())
    )
    received = pa.concat_tables(
        pq.ParquetFile(buf).read(use_threads=False) for buf in buffers
    )
    ids = pc.unique(blocks["id"])
    states = received.select(["id", "state"])
    states = states.filter(states["state"].is_valid())
    readers = pc.index_in(received["id"], ids).to_numpy()
    order = np.argsort(readers, kind="stable")
    [payload_lists] = to_list_arrays(
        readers[order], len(ids), received["payload"].combine_chunks().take(order)
    )
    return pa.table(
        {
            "id": blocks["id"],
            "payloads": payload_lists.take(pc.index_in(blocks["id"], ids)),
            "state": states["state"].take(pc.index_in(blocks["id"], states["id"])),
            "targets": blocks["targets"],
        }
    )
