"""Iterative jobs in which every page reads all its neighbours' values, with one id range per task.

Unlike sums, votes and lists cannot be partially aggregated, so a join would shuffle a row per link
and list entry in every step. Instead, the links stay partitioned by source range. Each range sends
every other range one compressed message with the deduplicated values that the recipient reads, so
a step is a single shuffle of these messages. Hubs, pages with too many neighbours for a task, fall
back to a join.

In a message, ``home`` is the destination range, ``sender`` the originating range, ``parcel`` the
serialized Arrow table, and ``note`` the name of a side output, if it is one.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkrank.plans import settings
from linkrank.plans.checkpoints import (
    as_scratch_table,
    checkpoint,
    checkpoint_with_metrics,
)

_MESSAGE_SCHEMA = "home int, sender int, note string, measure bigint, parcel binary"
_MESSAGE_ARROW_TYPES = {
    "home": pa.int32(),
    "sender": pa.int32(),
    "note": pa.string(),
    "measure": pa.int64(),
    "parcel": pa.binary(),
}
# Sentinel range id for values that hubs read. These messages are never collected in one task.
_HUB_RANGE_ID = -1
_ENTRIES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class NumberedGraph:
    """A graph whose pages are numbered in the order of their ids.

    ``pages`` has ``id``, ``number``, ``is_source`` and ``room``. ``room`` is the gap to the next
    number and exceeds the page's total degree, so equal-sized ranges hold roughly the same number
    of links. ``links`` has one row per ``src`` and ``dst`` number, with the count in ``links``.
    """

    pages: DataFrame
    links: DataFrame
    page_count: int
    span: int
    greatest_room: int

    def names(self) -> DataFrame:
        """Return each page's number as ``id``, with its original id as ``name``."""
        return self.pages.selectExpr("number AS id", "id AS name")


class PageRange:
    """The task-local view of one range in one step, in compressed sparse row (CSR) form.

    ``known`` has the values of the range's pages and of their neighbours. ``pages`` and
    ``neighbours`` (one entry per link) are row indices into it. The links of the n-th page lie
    between ``offsets[n]`` and ``offsets[n + 1]``, and have n in ``owners``. ``notes`` holds side
    outputs that are carried over to the next step.
    """

    def __init__(
        self, links: pa.Table, values: pa.Table, side_outputs: dict[str, pa.Table]
    ):
        self.links = links
        self.known = values
        self.notes = side_outputs
        sources = links["src"].to_numpy()
        self.neighbours = links["dst"].to_numpy()
        self.offsets = np.append(find_run_starts(sources), len(sources))
        self.pages = sources[self.offsets[:-1]]
        self.ids = values["id"].to_numpy()[self.pages]
        self.owners = np.repeat(np.arange(len(self.pages)), np.diff(self.offsets))

    def entries(
        self, list_offsets: np.ndarray, page_overhead: int = 1
    ) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
        """Iterate over the neighbours' lists, delimited by ``list_offsets``, in batches of pages.

        Yields the page slice, the link slice, the length of each link's list, and the indices of
        all those entries. Each page adds ``page_overhead`` entries to the batch size.
        """
        starts = list_offsets[self.neighbours]
        lengths = np.diff(list_offsets)[self.neighbours]
        page_sizes = np.add.reduceat(lengths, self.offsets[:-1]) + page_overhead
        batch_starts = find_run_starts(
            (np.cumsum(page_sizes) - page_sizes) // _ENTRIES_PER_BATCH
        )
        for start, stop in pairwise([*batch_starts, len(self.pages)]):
            links = slice(self.offsets[start], self.offsets[stop])
            yield slice(start, stop), links, lengths[links], spans(
                starts[links], lengths[links]
            )


@dataclass(frozen=True)
class RangePartitionedLinks:
    """Links range-partitioned by source. Create with :func:`in_ranges`.

    ``widest`` is the maximum number of pages whose values a single range reads.
    """

    layout: DataFrame
    hub_links: DataFrame | None
    count: int
    size: int
    widest: int
    schema: StructType
    measure: Callable[[pa.Table], int]

    def post(self, values: DataFrame) -> DataFrame:
        """Build the messages that route ``values`` (one row per page) to all their readers."""
        schema = to_arrow_schema(self.schema)
        measure = self.measure

        def build_messages(layout: pa.Table, rows: pa.Table) -> pa.Table:
            if not len(rows):
                return _to_message_table([])
            local_values = rows.select(schema.names).cast(schema).sort_by("id")
            return _to_message_table(
                list(
                    _route_values(
                        rows["home"][0].as_py(),
                        local_values,
                        measure(local_values),
                        layout,
                    )
                )
            )

        return self._beside_layout(
            values.withColumn("home", _range_id("id", self.size)), build_messages
        )

    def step(
        self,
        messages: DataFrame,
        update: Callable[[PageRange], list],
        update_hubs: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Run one step and return the outgoing messages.

        ``update`` computes the new columns of a range's pages. ``update_hubs`` does the same for
        hubs. It receives one row per hub link, with the hub's ``id``, the link's columns and the
        neighbour's values.
        """
        schema = to_arrow_schema(self.schema)
        measure = self.measure

        def update_range(layout: pa.Table, received: pa.Table) -> pa.Table:
            if not (layout_tables := _parse_side_outputs(layout)):
                return _to_message_table([])
            range_id = layout["home"][0].as_py()
            values = _look_up_values(layout_tables["ids"]["id"], received)
            page_range = PageRange(
                layout_tables["links"], values, _parse_side_outputs(received)
            )
            local_values = pa.table(
                [page_range.ids, *update(page_range)], schema.names
            ).cast(schema)
            side_outputs = [
                (range_id, range_id, name, 0, table)
                for name, table in page_range.notes.items()
            ]
            return _to_message_table(
                [
                    *_route_values(
                        range_id, local_values, measure(local_values), layout
                    ),
                    *side_outputs,
                ]
            )

        if self.hub_links is None:
            return self._beside_layout(messages, update_range)
        messages = checkpoint(messages)
        is_for_hubs = col("home") == _HUB_RANGE_ID
        dst_values = _messages_to_rows(
            messages.where(is_for_hubs), self.schema
        ).withColumnRenamed("id", "dst")
        joined = self.hub_links.join(dst_values.hint("merge"), "dst").withColumnRenamed(
            "src", "id"
        )
        hub_messages = self.post(checkpoint(update_hubs(joined)))
        return self._beside_layout(messages.where(~is_for_hubs), update_range).union(
            hub_messages
        )

    def values(self, messages: DataFrame) -> DataFrame:
        """Extract the values from ``messages``, one row per page."""
        return _messages_to_rows(_filter_self_messages(messages), self.schema)

    def _beside_layout(self, df: DataFrame, func: Callable) -> DataFrame:
        layout = self.layout.toDF(*self.layout.columns).groupBy("home")
        grouped = df.repartitionById(self.count, "home").groupBy("home")
        return layout.cogroup(grouped).applyInArrow(func, self.layout.schema)


@contextmanager
def in_ranges(
    graph: NumberedGraph,
    links: DataFrame,
    schema: str,
    *,
    load: int = 1,
    measure: Callable[[pa.Table], int] = len,
    split_hubs: bool = True,
) -> Iterator[RangePartitionedLinks]:
    """Range-partition ``links`` for a loop in which each ``src`` reads its ``dst`` values.

    Run the loop inside the ``with`` block. ``links`` use the page numbers of ``graph``, and every
    ``dst`` must also be a ``src``. The values follow ``schema``, which starts with ``id bigint``,
    and each counts as ``load`` rows when sizing partitions. The messages' ``measure`` column holds
    that function's result for each range's values. If ``split_hubs`` is false, every page stays in
    its range regardless of its degree.
    """
    spark = links.sparkSession
    num_ranges = settings.choose_partition_count(spark, graph.span * load)
    range_size = max(1, math.ceil(graph.span / num_ranges))
    capacity = settings.get_setting(spark, settings.MAX_PARTITION_ROWS) // (2 * load)
    hub_threshold = max(
        capacity, settings.get_setting(spark, settings.MIN_HOT_KEY_ROWS)
    )
    hubs = _find_hubs(graph, links, hub_threshold) if split_hubs else None
    hub_links = None
    if hubs is not None:
        hub_links = as_scratch_table(links.join(hubs, "src", "left_semi"))
        links = links.join(hubs, "src", "left_anti")
    with settings.fixed_partitioning(spark, num_ranges):
        partitioned = links.withColumn(
            "home", _range_id("src", range_size)
        ).repartitionById(num_ranges, "home")
        layout = partitioned.groupBy("home").applyInArrow(
            lambda rows: _build_range_layout(rows, range_size), _MESSAGE_SCHEMA
        )
        if hub_links is not None:
            hub_targets = (
                hub_links.select("dst")
                .distinct()
                .withColumn("home", _range_id("dst", range_size))
            )
            hub_requests = hub_targets.groupBy("home").applyInArrow(
                lambda rows: _to_message_table(
                    _build_value_requests(
                        _HUB_RANGE_ID, np.sort(rows["dst"].to_numpy()), range_size
                    )
                ),
                _MESSAGE_SCHEMA,
            )
            layout = layout.union(hub_requests)
        layout, metrics = checkpoint_with_metrics(
            layout.repartitionById(num_ranges, "home"), widest=F.max("measure")
        )
        max_pages_read = metrics["widest"] or 1
        yield RangePartitionedLinks(
            layout,
            hub_links,
            num_ranges,
            range_size,
            max_pages_read,
            StructType.fromDDL(schema),
            measure,
        )


def to_side_outputs(messages: DataFrame, name: str) -> DataFrame:
    """Convert each range's own values to a named side output, to union with other messages."""
    return _filter_self_messages(messages).withColumn("note", lit(name))


def read_side_output(messages: DataFrame, name: str, schema: str) -> DataFrame:
    """Return the rows of the side output ``name`` from all ranges."""
    return _messages_to_rows(messages.where(col("note") == name), schema)


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. ``keys`` must not be empty."""
    return np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``lists`` and the offsets that delimit each list."""
    combined = lists.chunk(0) if lists.num_chunks == 1 else lists.combine_chunks()
    return combined.values.to_numpy(), combined.offsets.to_numpy().astype(np.int64)


def to_list_arrays(
    list_indices: np.ndarray, num_lists: int, *columns: np.ndarray
) -> list[pa.Array]:
    """Split each column into ``num_lists`` lists, given the entries' sorted ``list_indices``."""
    offsets = np.searchsorted(list_indices, np.arange(num_lists + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, column) for column in columns]


def _range_id(page_col: str, range_size: int) -> Column:
    return expr(f"int({page_col} div {range_size})")


def _find_hubs(
    graph: NumberedGraph, links: DataFrame, threshold: int
) -> DataFrame | None:
    """Return the sources with more than ``threshold`` links, or None if there are none.

    There are only about as many hubs as ranges, so they can be broadcast.
    """
    if graph.greatest_room <= threshold:
        return None
    candidates = broadcast(
        graph.pages.where(col("room") > threshold).selectExpr("number AS src")
    )
    degrees = links.join(candidates, "src", "left_semi").groupBy("src").count()
    hubs, metrics = checkpoint_with_metrics(
        degrees.where(col("count") > threshold), rows=F.count("*")
    )
    return broadcast(hubs.select("src")) if metrics["rows"] else None


def _build_range_layout(rows: pa.Table, range_size: int) -> pa.Table:
    """Encode a range's links as indices into the ids it reads, and request the remote values."""
    range_id = rows["home"][0].as_py()
    endpoints = [rows[name].to_numpy() for name in ("src", "dst")]
    ids, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    src, dst = np.split(indices, 2)
    extra_cols = {
        name: rows[name]
        for name in rows.column_names
        if name not in ("home", "src", "dst")
    }
    links = pa.table(
        {"src": src.astype(np.int32), "dst": dst.astype(np.int32), **extra_cols}
    )
    layout_tables = {
        "links": links.take(np.argsort(src * len(ids) + dst)),
        "ids": pa.table({"id": ids}),
    }
    side_outputs = [
        (range_id, range_id, name, len(ids), table)
        for name, table in layout_tables.items()
    ]
    return _to_message_table(
        side_outputs + _build_value_requests(range_id, ids, range_size)
    )


def _build_value_requests(
    requester: int, ids: np.ndarray, range_size: int
) -> list[tuple]:
    ids_by_range = {
        int(chunk[0] // range_size): chunk
        for chunk in np.split(ids, find_run_starts(ids // range_size)[1:])
    }
    ids_by_range.pop(requester, None)
    return [
        (range_id, requester, None, 0, pa.table({"id": chunk}))
        for range_id, chunk in ids_by_range.items()
    ]


def _route_values(
    range_id: int, values: pa.Table, measure: int, layout: pa.Table
) -> Iterator[tuple]:
    """Yield a self-message with all ``values``, and the requested subset for each requester."""
    yield range_id, range_id, None, measure, values
    ids = values["id"].to_numpy()
    for requester, name, payload in zip(
        layout["sender"].to_pylist(), layout["note"], layout["parcel"]
    ):
        if not name.is_valid:
            requested_ids = _deserialize_table(payload)["id"].to_numpy()
            indices = np.minimum(np.searchsorted(ids, requested_ids), len(ids) - 1)
            yield requester, range_id, None, 0, values.take(
                indices[ids[indices] == requested_ids]
            )


def _look_up_values(ids: pa.ChunkedArray, messages: pa.Table) -> pa.Table:
    payloads = (
        payload
        for name, payload in zip(messages["note"], messages["parcel"])
        if not name.is_valid
    )
    values = pa.concat_tables(map(_deserialize_table, payloads)).combine_chunks()
    return values.take(pc.index_in(ids, values["id"]))


def _parse_side_outputs(messages: pa.Table) -> dict[str, pa.Table]:
    named_payloads = zip(messages["note"].to_pylist(), messages["parcel"])
    return {
        name: _deserialize_table(payload) for name, payload in named_payloads if name
    }


def _filter_self_messages(messages: DataFrame) -> DataFrame:
    return messages.where("home = sender AND note IS NULL")


def _messages_to_rows(messages: DataFrame, schema: StructType | str) -> DataFrame:
    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["parcel"]:
                yield from _deserialize_table(payload).to_batches()

    return messages.select("parcel").mapInArrow(deserialize, schema)


def _to_message_table(messages: list[tuple]) -> pa.Table:
    rows = [
        dict(zip(_MESSAGE_ARROW_TYPES, (*header, _serialize_table(table))))
        for *header, table in messages
    ]
    return pa.Table.from_pylist(rows, pa.schema(_MESSAGE_ARROW_TYPES))


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(parcel: pa.Scalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(parcel.as_buffer(), options=options).read_all()
