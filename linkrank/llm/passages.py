"""Substring deduplication with compact windows (Peng, Wang and Deng, 2023).

For a given hash function, a text's shingles form a Cartesian tree: the smallest hash is the root,
and the ranges to its left and right are the subtrees. Each node is a *compact window*: all
subsequences within its range that contain its centre have the same min-hash, its signature. Only
about ``2n / w`` of a text's ``n`` windows can contain a subsequence of ``w`` shingles, and only
those are built. Where the shared windows of two documents overlap for enough hash functions, the
two regions are fetched and compared exactly.

Each window is paired only with the earliest document that has its signature, so the number of
pairs is linear in the number of documents sharing a passage. Because that document may contain
only a fragment of the passage, the window is also paired with the earliest documents that match
its left and right *context*: half a minimum-length passage before and after its centre.

A second phase searches the remaining documents for words that are still uncovered. Each
minimum-length passage around such a word selects *probes*: a few rare shingles, at least one of
which any source must contain. Each probe is joined to progressively larger batches of the
documents that contain it, until its words are covered or no documents remain.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from linkrank.functions.columns import evaluate_once
from linkrank.llm.frames import (
    DOCUMENT_KEY_TYPE,
    broadcast_if_small,
    document_key,
    materialize,
    select_texts,
    sanitized_text,
)
from linkrank.llm.repeats import buckets_for, repeated_rows
from linkrank.llm.words import (
    Tokens,
    lengths_to_offsets,
    pack_uint32_lists,
    positions_within_lists,
    splitmix64,
    slice_batches,
    split_words,
    unpack_uint32_lists,
)
from linkrank.plans.ranges import find_run_starts

_LOW_32_MASK = np.uint64(2**32 - 1)
# Break ties between equal hashes by hashed position, to keep the tree of a repetitive text shallow.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_WORD_BYTES = 4
# Wildcard context assigned to every window.
_ANY_CONTEXT = 0
# Approximate number of source documents in a probe's first batch, and the growth factor per round.
_INITIAL_BATCH_SIZE = 8
_BATCH_GROWTH = 32
_STARTS_PER_BATCH = 4096

_WINDOW_SCHEMA = (
    "signature bigint, doc_id bigint, hash_no int, centre int, left int, right int, "
    "before int, after int"
)
_PASSAGE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("start", "end", "source_doc_id", "source_start", "source_end")
    ]
    + [("similarity", pa.float64())]
)
_PROBE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("place", "shingle", "holders")]
    + [("uncovered", pa.list_(pa.int32()))]
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match criteria and min-hash settings for the repeated passage search.

    A passage has at least ``min_words`` words, and its shingles of ``shingle_words`` words have a
    Jaccard similarity of at least ``threshold`` with its source's. It is found if any of the
    ``hashes`` min-hashes matches, regardless of the rest of the corpus; ``min_hashes`` must match
    for the earliest source to be verified in the first phase. An exact copy matches on all of them.
    With the defaults, a minimum-length passage at the threshold gets a match 99.8% of the time.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    min_hashes: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_hashes <= self.hashes
        ):
            raise ValueError(
                "need 1 <= shingle_words <= min_words and 1 <= min_hashes <= hashes"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError(f"threshold must be in (0, 1], got {self.threshold}")

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """Number of shingles two minimum-length passages must share to reach the threshold."""
        return max(
            1, math.ceil(2 * self.width * self.threshold / (1 + self.threshold) - 1e-9)
        )


def repeated_passages(
    documents: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Find passages that have an exact or near duplicate in a document with a smaller id.

    Returns ``doc_id``, ``start``, ``end``, ``source_doc_id``, ``source_start``, ``source_end`` and
    ``similarity``. Positions are zero-based word offsets, and ends are exclusive. Words are split
    on whitespace, with A-Z lower-cased. A passage may be listed with several sources.

    Repeats within one id are not reported. Rows with a null id or a null or short text have no
    passages, duplicate rows count once, and texts are never truncated.
    """
    return _find_passages(documents, config).select(
        "document.doc_id", *_PASSAGE_SCHEMA.names
    )


def remove_repeated_passages(
    documents: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove :func:`repeated_passages` from each row's ``text``, keeping first occurrences.

    Also returns ``doc_id``, ``n_removed_words``, ``source_doc_ids`` and ``passages``. Whitespace
    after a passage is removed with it. All other texts, including nulls, are returned unchanged.
    """
    grouped = _find_passages(documents, config).groupBy("document")
    passages_by_doc = materialize(
        grouped.agg(
            sort_array(collect_set(struct(_PASSAGE_SCHEMA.names))).alias("found")
        )
    )
    keyed_docs = documents.select(document_key().alias("document"), "text")
    affected_keys = broadcast_if_small(passages_by_doc.select("document"))
    strip_udf = arrow_udf(_strip_passages, "struct<text: string, words: bigint>")
    stripped_docs = (
        keyed_docs.join(affected_keys, "document", "left_semi")
        .join(passages_by_doc, "document")
        .withColumn("cut", strip_udf(sanitized_text(), "found"))
        .select(
            "document.doc_id",
            col("cut.words").alias("n_removed_words"),
            sort_array(array_distinct("found.source_doc_id")).alias("source_doc_ids"),
            col("found").alias("passages"),
            "cut.text",
        )
    )
    unchanged_docs = keyed_docs.join(affected_keys, "document", "left_anti")
    return stripped_docs.union(
        unchanged_docs.select("document.doc_id", lit(0), array(), array(), "text")
    )


def _find_passages(documents: DataFrame, config: PassageSearchConfig) -> DataFrame:
    texts = select_texts(documents).filter(col("doc_id").isNotNull())
    min_text_hash = F.min(document_key()["text_hash"]).alias("least_hash")
    text_bytes = F.sum(octet_length("text")).alias("size")
    doc_stats = materialize(texts.groupBy("doc_id").agg(min_text_hash, text_bytes))
    num_buckets = buckets_for(doc_stats.agg(F.sum("size")).first()[0] or 0)
    windows = _find_shared_windows(texts, num_buckets, config)
    sources = materialize(_find_source_windows(windows))
    candidates = _find_overlap_regions(
        _pair_windows_with_sources(windows, sources, config), config
    )
    passages = materialize(_verify_candidates(texts, materialize(candidates), config))
    spans = materialize(
        _collect_spans(windows, sources).join(doc_stats.drop("size"), "doc_id")
    )
    return reduce(
        DataFrame.union,
        _find_additional_passages(texts, spans, passages, num_buckets, config),
        passages,
    )


def compact_windows(hashes: Tokens, width: int) -> np.ndarray:
    """Return text index, start, centre and stop of Cartesian-tree nodes at least ``width`` wide.

    The trees of all texts are built together, level by level. Positions index ``hashes.values``.
    A node whose hash equals its parent's has the same min-hash over the parent's entire range.
    """
    positions = positions_within_lists(hashes.lengths).view(np.uint64)
    keys = np.append(
        hashes.values & ~_LOW_32_MASK | positions * _HASH_MULTIPLIER & _LOW_32_MASK,
        np.uint64(0),
    )
    text_idx = np.flatnonzero(hashes.lengths >= width)
    bounds = window_bounds = np.column_stack(
        [hashes.offsets[text_idx], hashes.offsets[text_idx + 1]]
    )
    parent_hashes = np.zeros(len(text_idx), np.uint64)
    levels = [np.empty((4, 0), np.int64)]
    while len(text_idx):
        min_keys = np.minimum.reduceat(keys[: bounds[-1, 1] + 1], bounds.ravel())[::2]
        centre = hashes.offsets[text_idx] + (
            min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK
        ).view(np.int64)
        window_bounds = np.where(
            (hashes.values[centre] == parent_hashes)[:, None], window_bounds, bounds
        )
        levels.append(
            np.stack([text_idx, window_bounds[:, 0], centre, window_bounds[:, 1]])
        )
        child_bounds = np.column_stack(
            [bounds[:, 0], centre, centre + 1, bounds[:, 1]]
        ).reshape(-1, 2)
        child_idx = np.flatnonzero(child_bounds[:, 1] - child_bounds[:, 0] >= width)
        parent_idx = child_idx // 2
        text_idx = text_idx[parent_idx]
        bounds = child_bounds[child_idx]
        window_bounds = window_bounds[parent_idx]
        parent_hashes = hashes.values[centre[parent_idx]]
    return np.concatenate(levels, axis=1)


def _find_shared_windows(
    texts: DataFrame, num_buckets: int, config: PassageSearchConfig
) -> DataFrame:
    """Return the windows whose signature occurs under more than one id."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from _window_rows(batch, config)

    shared_windows = repeated_rows(
        texts,
        generate_windows,
        _WINDOW_SCHEMA,
        "signature",
        num_buckets,
        revise=_prune_contexts,
    )
    return materialize(shared_windows)


def _window_rows(
    batch: pa.RecordBatch, config: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    shingles = split_words(batch["text"]).hashed().shingles(config.shingle_words)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles.values)])
    max_extent = config.width - 1
    context_width = config.width // 2
    for hash_no in range(config.hashes):
        hashes = Tokens(splitmix64(shingles.values, hash_no), shingles.offsets)
        text_idx, start, centre, stop = compact_windows(hashes, config.width)
        text_start = shingles.offsets[text_idx]
        text_end = shingles.offsets[text_idx + 1]
        int_columns = {
            "hash_no": np.full(len(text_idx), hash_no),
            "centre": centre - text_start,
            "left": np.minimum(centre - start, max_extent),
            "right": np.minimum(stop - 1 - centre, max_extent),
            "before": prefix_sums[centre]
            - prefix_sums[np.maximum(centre - context_width, text_start)],
            "after": prefix_sums[np.minimum(centre + 1 + context_width, text_end)]
            - prefix_sums[centre + 1],
        }
        yield pa.record_batch(
            {
                "signature": hashes.values[centre].view(np.int64),
                "doc_id": batch["doc_id"].take(text_idx),
                **{
                    name: values.astype(np.int32)
                    for name, values in int_columns.items()
                },
            }
        )


def _prune_contexts(windows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Replace contexts that add no source with the wildcard. Needs all windows of each signature.

    A context adds no source if only one id has it, or if its signature's first window has it.
    """
    doc_ids, left = windows["doc_id"], windows["left"]
    widest_first = -(left + windows["right"])
    order = np.lexsort(
        (left, windows["centre"], widest_first, doc_ids, windows["signature"])
    )
    is_first = np.zeros(len(order), bool)
    is_first[find_run_starts(windows["signature"][order])] = True
    contexts = np.column_stack([windows["before"], windows["after"]])
    keys = np.cumsum(is_first)[:, None] << 32 | contexts[order].view(np.uint32)
    _, first_idx, groups = np.unique(
        keys.ravel(), return_index=True, return_inverse=True
    )
    groups = groups.reshape(-1, 2)
    source_idx = first_idx[groups] // 2
    adds_source = np.zeros(len(first_idx), bool)
    adds_source[
        groups[
            ~is_first[source_idx] & (doc_ids[order[source_idx]] < doc_ids[order, None])
        ]
    ] = True
    contexts[order] = np.where(adds_source[groups], contexts[order], _ANY_CONTEXT)
    return {"before": contexts[:, 0], "after": contexts[:, 1]}


def _key_by_context(windows: DataFrame) -> DataFrame:
    context = explode(array_distinct(array(lit(_ANY_CONTEXT), "before", "after")))
    return windows.withColumn("context", context).drop("before", "after")


def _find_source_windows(windows: DataFrame) -> DataFrame:
    """Return the first window, ``source``, per ``signature`` and ``context`` shared across ids."""
    widest_first = -(col("left") + col("right"))
    earliest = F.min(
        struct("doc_id", widest_first.alias("order"), "centre", "left", "right")
    )
    return (
        _key_by_context(windows)
        .groupBy("signature", "context")
        .agg(earliest.alias("source"), F.max("doc_id").alias("last_id"))
        .filter(col("source.doc_id") < col("last_id"))
        .select(
            "signature", "context", col("source").dropFields("order").alias("source")
        )
    )


def _pair_windows_with_sources(
    windows: DataFrame, sources: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the start ranges of minimum-length passages that share a min-hash with a source."""
    centre = col("centre")
    return (
        _key_by_context(windows)
        .join(sources, ["signature", "context"])
        .select(
            "doc_id",
            col("source.doc_id").alias("source_doc_id"),
            "hash_no",
            (centre - least("left", "source.left")).alias("first"),
            (centre + least("right", "source.right") - config.width + 1).alias("last"),
            (col("source.centre") - centre).alias("shift"),
        )
        .filter((col("doc_id") > col("source_doc_id")) & (col("first") <= col("last")))
    )


def _find_overlap_regions(pairs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return each document pair's word ranges around all overlaps of ``min_hashes`` intervals.

    With starts and ends sorted separately, ``m`` intervals overlap wherever
    ``starts[i + m - 1] <= ends[i]``. Array sizes are bounded by the length of one text.
    """
    sorted_starts = sort_array("intervals.first")
    overlaps = zip_with(
        F.slice(sorted_starts, config.min_hashes, size("intervals")),
        sort_array("intervals.last"),
        lambda first, last: when(
            first <= last, struct(first.alias("a"), last.alias("b"))
        ),
    )
    start = array_min("overlaps.a") - config.min_words
    end = array_max("overlaps.b") + 2 * config.min_words
    return (
        # Most pairs share a single window by chance, so filter them out before collecting arrays.
        pairs.withColumn(
            "shared", count("*").over(Window.partitionBy("doc_id", "source_doc_id"))
        )
        .filter(col("shared") >= config.min_hashes)
        .groupBy("doc_id", "source_doc_id")
        .agg(
            collect_set(struct("hash_no", "first", "last")).alias("intervals"),
            F.min("shift").alias("least_shift"),
            F.max("shift").alias("greatest_shift"),
        )
        .withColumn("overlaps", evaluate_once(array_compact(overlaps)))
        .filter(size("overlaps") > 0)
        .select(
            "doc_id",
            greatest(start, lit(0)).alias("start"),
            end.alias("end"),
            "source_doc_id",
            greatest(start + col("least_shift"), lit(0)).alias("source_start"),
            (end + col("greatest_shift")).alias("source_end"),
        )
    )


def _collect_spans(windows: DataFrame, sources: DataFrame) -> DataFrame:
    """Collect each id's shared window ``spans``; ``later_spans`` are those with an earlier source.

    Each span is packed into a long, with the start in the high 32 bits and the end in the low 32.
    """
    start = col("centre") - col("left")
    end = col("centre") + col("right") + 1
    is_later = col("doc_id") > col("source.doc_id")
    later_span = when(col("is_later"), col("span"))
    return (
        windows.withColumn("span", shiftleft(start.cast("long"), 32) + end)
        .join(sources.filter(col("context") == _ANY_CONTEXT), "signature")
        .select("doc_id", "span", is_later.alias("is_later"))
        # An id's windows are spread over all partitions, so map-side aggregation would gain little.
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            collect_set("span").alias("spans"),
            collect_set(later_span).alias("later_spans"),
        )
    )


def _find_additional_passages(
    texts: DataFrame,
    spans: DataFrame,
    passages: DataFrame,
    num_buckets: int,
    config: PassageSearchConfig,
) -> Iterator[DataFrame]:
    """Yield matches for words not covered by ``passages``, one batch of source documents at a time.

    Sources are assigned to batches by a hash of their id, to avoid a sort for frequent shingles.
    """
    covered = materialize(_collect_covered_spans(passages))
    shingles = materialize(
        _shingles_in_windows(texts, spans, covered, num_buckets, config)
    )
    probes = materialize(
        _build_probes(shingles, spans.select("doc_id", "least_hash"), covered, config)
    )
    if probes.isEmpty():
        return
    probe_keys = materialize(probes.select("shingle", "holders").distinct())
    postings = materialize(
        shingles.join(broadcast_if_small(probe_keys), "shingle")
        .groupBy("shingle", "holders", col("doc_id").alias("source_doc_id"))
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
    )
    hash_rank = pmod(xxhash64("source_doc_id"), lit(2**32)) / 2**32 * col("holders")
    batch_start = 0
    batch_end = _INITIAL_BATCH_SIZE
    margin = 2 * config.min_words
    while not probes.isEmpty():
        candidates = materialize(
            probes.select("document.doc_id", "place", "shingle")
            .join(
                postings.filter((hash_rank >= batch_start) & (hash_rank < batch_end)),
                "shingle",
            )
            .filter(col("source_doc_id") < col("doc_id"))
            .groupBy("doc_id", "source_doc_id")
            .agg(
                greatest(F.min("place") - margin, lit(0)).alias("start"),
                (F.max("place") + margin).alias("end"),
                greatest(F.min("first") - margin, lit(0)).alias("source_start"),
                (F.max("last") + margin).alias("source_end"),
            )
        )
        passages = materialize(_verify_candidates(texts, candidates, config))
        yield passages
        batch_start = batch_end
        batch_end = batch_end * _BATCH_GROWTH
        probes = materialize(
            probes.filter(col("holders") > batch_start)
            .join(_collect_covered_spans(passages), "document", "left")
            .withColumn("uncovered", F.filter("uncovered", _is_uncovered))
            .filter(size("uncovered") > 0)
            .drop("covered")
        )


def _collect_covered_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy("document").agg(
        collect_set(array("start", "end")).alias("covered")
    )


def _is_uncovered(word: Column) -> Column:
    is_covered = exists("covered", lambda span: (span[0] <= word) & (word < span[1]))
    return ~coalesce(is_covered, lit(False))


def _shingles_in_windows(
    texts: DataFrame,
    spans: DataFrame,
    covered: DataFrame,
    num_buckets: int,
    config: PassageSearchConfig,
) -> DataFrame:
    """Return the shingles in shared windows; ``is_open`` marks those a new passage could contain.

    All occurrences of a shingle are returned, but only if it is open in a document after the first
    that contains it. Texts with the same id are distinguished by ``variant``, the XOR of the text's
    hash and the id's ``least_hash``. It is 0 for an id with one text, so it compresses well.
    """

    def generate_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_shingle_rows(batch, config) for batch in slice_batches(batches))

    schema = "doc_id bigint, variant bigint, place int, shingle bigint, is_open boolean"
    text_hash = document_key()["text_hash"]
    covered_by_text = map_from_entries(
        collect_list(struct("document.text_hash", "covered"))
    )
    texts_with_spans = (
        texts.join(broadcast_if_small(spans.select("doc_id")), "doc_id", "left_semi")
        .join(spans, "doc_id")
        .join(
            covered.groupBy("document.doc_id").agg(covered_by_text.alias("covered")),
            "doc_id",
            "left",
        )
        .withColumn("covered", try_element_at("covered", text_hash))
        .withColumn("variant", text_hash.bitwiseXOR(col("least_hash")))
    )
    return repeated_rows(
        texts_with_spans,
        generate_shingles,
        schema,
        "shingle",
        num_buckets,
        asking="is_open",
    )


def _shingle_rows(batch: pa.RecordBatch, config: PassageSearchConfig) -> pa.RecordBatch:
    shingles = split_words(batch["text"]).hashed().shingles(config.shingle_words)
    in_span, in_later_span = (
        _token_span_mask(shingles, text_idx, *np.divmod(spans.to_numpy(), 2**32))
        for text_idx, spans in (
            _flatten_lists(batch["spans"]),
            _flatten_lists(batch["later_spans"]),
        )
    )
    text_idx, covered = _flatten_lists(batch["covered"])
    start, end = covered.flatten().to_numpy().reshape(-1, 2).T
    at_text_end = end == shingles.lengths[text_idx] + config.shingle_words - 1
    interior_start = np.where(start > 0, start + config.width - 1, 0)
    in_covered_interior = _token_span_mask(
        shingles,
        text_idx,
        interior_start,
        np.where(at_text_end, end, end - config.min_words + 1),
    )
    shingle_idx = np.flatnonzero(in_span)
    row_idx = shingles.owners()[shingle_idx]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "variant": batch["variant"].take(row_idx),
            "place": (shingle_idx - shingles.offsets[row_idx]).astype(np.int32),
            "shingle": shingles.values[shingle_idx].view(np.int64),
            "is_open": (in_later_span & ~in_covered_interior)[shingle_idx],
        }
    )


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each element's row index and the flattened elements, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def _token_span_mask(
    tokens: Tokens, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``tokens`` inside any span, clipping each span to its text's end."""
    text_start = tokens.offsets[text_idx]
    text_end = tokens.offsets[text_idx + 1]
    span_ends = np.zeros(len(tokens.values) + 1, np.int64)
    np.maximum.at(
        span_ends,
        np.minimum(text_start + start, text_end),
        np.minimum(text_start + end, text_end),
    )
    return np.maximum.accumulate(span_ends[:-1]) > np.arange(len(tokens.values))


def _build_probes(
    shingles: DataFrame,
    min_text_hashes: DataFrame,
    covered: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Return each document's probes, their frequency (``holders``) and the words they may cover."""

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_idx, known_shingles = _flatten_lists(batch["known"])
            columns = np.stack([field.to_numpy() for field in known_shingles.flatten()])
            offsets = text_idx.searchsorted(np.arange(len(batch) + 1))
            row_idx = []
            probe_rows = []
            for row in _find_dense_texts(text_idx, columns[0], config).tolist():
                text_shingles = columns[:, offsets[row] : offsets[row + 1]]
                for probe in _select_text_probes(
                    text_shingles, batch["covered"][row].as_py(), config
                ):
                    row_idx.append(row)
                    probe_rows.append(probe)
            if probe_rows:
                probes = pa.RecordBatch.from_pylist(probe_rows, _PROBE_SCHEMA)
                yield probes.add_column(0, "document", batch["document"].take(row_idx))

    is_open_in_later_doc = F.min("doc_id") < F.max(when(col("is_open"), col("doc_id")))
    aggregates = F.min("doc_id").alias("first_id"), count("*").alias("holders")
    shingle_stats = materialize(
        shingles.groupBy("shingle")
        .agg(*aggregates, is_open_in_later_doc.alias("asked"))
        .filter("asked")
    )
    text_hash = col("variant").bitwiseXOR(col("least_hash")).alias("text_hash")
    shingles_by_doc = (
        shingles.filter("is_open")
        .join(broadcast_if_small(shingle_stats), "shingle")
        .filter(col("first_id") < col("doc_id"))
        .repartition("doc_id", "variant")
        .groupBy("doc_id", "variant")
        .agg(collect_set(struct("place", "shingle", "holders")).alias("known"))
        .filter(size("known") >= config.min_shared)
        .join(min_text_hashes, "doc_id")
        .select(struct("doc_id", text_hash).alias("document"), "known")
    )
    probe_fields = "place bigint, shingle bigint, holders bigint, uncovered array<int>"
    schema = f"document {DOCUMENT_KEY_TYPE}, {probe_fields}"
    return shingles_by_doc.join(covered, "document", "left").mapInArrow(
        select_probes, schema
    )


def _find_dense_texts(
    text_idx: np.ndarray, positions: np.ndarray, config: PassageSearchConfig
) -> np.ndarray:
    """Return indices of texts with at least ``min_shared`` positions within ``width`` shingles."""
    sorted_keys = np.sort(text_idx << 32 | positions)
    end_keys = sorted_keys[config.min_shared - 1 :]
    return np.unique(
        end_keys[end_keys - sorted_keys[: len(end_keys)] < config.width] >> 32
    )


def _select_text_probes(
    known_shingles: np.ndarray, covered: list | None, config: PassageSearchConfig
) -> Iterator[dict]:
    """Select probes from ``known_shingles``, a text's shingles that occur in an earlier document.

    A source must contain both endpoints of a minimum-length passage and ``min_shared`` of its
    shingles, so it has the rarer endpoint and one of the ``width - min_shared + 1`` rarest.
    """
    positions, values, counts = known_shingles
    shingles, frequencies = np.zeros((2, positions.max() + 1), np.int64)
    shingles[positions], frequencies[positions] = values, counts
    is_uncovered = ~_span_mask(covered, len(frequencies) + config.shingle_words - 1)
    starts = _find_candidate_starts(frequencies > 0, is_uncovered, config)
    first_start = {}
    last_start = {}
    for offset in range(0, len(starts), _STARTS_PER_BATCH):
        for pos, start in _rarest_shingle_positions(
            frequencies, starts[offset : offset + _STARTS_PER_BATCH], config
        ):
            first_start.setdefault(pos, start)
            last_start[pos] = start
    for pos, start in first_start.items():
        uncovered = (
            start
            + is_uncovered[start : last_start[pos] + config.min_words].nonzero()[0]
        )
        yield dict(
            zip(
                _PROBE_SCHEMA.names,
                (pos, shingles[pos], frequencies[pos], np.int32(uncovered)),
            )
        )


def _rarest_shingle_positions(
    frequencies: np.ndarray, starts: np.ndarray, config: PassageSearchConfig
) -> Iterator[tuple[int, int]]:
    """Return (probe position, passage start) pairs, in the order of ``starts``."""
    counts = frequencies[starts[:, None] + np.arange(config.width)]
    rarest = counts.argsort(axis=1, kind="stable")[
        :, : config.width - config.min_shared + 1
    ]
    rarest_counts = np.take_along_axis(counts, rarest, axis=1)
    is_selected = rarest_counts > 0
    use_endpoint = np.minimum(counts[:, 0], counts[:, -1]) <= rarest_counts.sum(axis=1)
    rarest[use_endpoint, 0] = np.where(
        counts[use_endpoint, 0] <= counts[use_endpoint, -1], 0, config.width - 1
    )
    is_selected[use_endpoint] = np.arange(rarest.shape[1]) == 0
    passage_starts = starts[is_selected.nonzero()[0]]
    return zip((passage_starts + rarest[is_selected]).tolist(), passage_starts.tolist())


def _span_mask(spans: list | None, length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    for start, end in spans or []:
        mask[start:end] = True
    return mask


def _find_candidate_starts(
    is_shared: np.ndarray, is_uncovered: np.ndarray, config: PassageSearchConfig
) -> np.ndarray:
    """Filter :func:`_dense_starts` to passages with both endpoints shared and an uncovered word."""
    starts = _dense_starts(is_shared, config)
    uncovered_cumsum = lengths_to_offsets(is_uncovered)
    shares_endpoints = is_shared[starts] & is_shared[starts + config.width - 1]
    return starts[
        shares_endpoints
        & (uncovered_cumsum[starts + config.min_words] > uncovered_cumsum[starts])
    ]


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Compare candidate regions, passing only those regions downstream as 32-bit word hashes."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "words"):
            matches_by_pair = _passages_by_pair(batch, config)
            row_idx = np.repeat(
                np.arange(len(batch)), [len(matches) for matches in matches_by_pair]
            )
            passages = pa.RecordBatch.from_pylist(
                [p for matches in matches_by_pair for p in matches], _PASSAGE_SCHEMA
            )
            yield passages.add_column(0, "document", batch["document"].take(row_idx))

    sides = posexplode(array("doc_id", "source_doc_id")).alias("side", "doc_id")
    role_flags = (F.min("side") == 0).alias("is_later"), (F.max("side") == 1).alias(
        "is_source"
    )
    doc_roles = materialize(candidates.select(sides).groupBy("doc_id").agg(*role_flags))
    # Both sides reuse this shuffle, so no copy of the texts is persisted beyond this step.
    candidate_texts = (
        texts.join(broadcast_if_small(doc_roles), "doc_id")
        .select(document_key().alias("document"), "is_later", "is_source", "text")
        .dropDuplicates(["document"])
    )
    source_id = col("document.doc_id").alias("source_doc_id")
    region_pairs = (
        candidates.join(
            _word_hashes_for_role(candidate_texts, "is_source").select(
                source_id, "words"
            ),
            "source_doc_id",
        )
        .withColumn("source_words", _slice_words("source_start", "source_end"))
        .drop("words")
        .join(
            _word_hashes_for_role(candidate_texts, "is_later").select(
                "document.doc_id", "*"
            ),
            "doc_id",
        )
        .withColumn("words", _slice_words("start", "end"))
    )
    bigint_fields = ", ".join(f"{name} bigint" for name in _PASSAGE_SCHEMA.names[:-1])
    schema = f"document {DOCUMENT_KEY_TYPE}, {bigint_fields}, similarity double"
    return region_pairs.mapInArrow(verify_batches, schema)


def _word_hashes_for_role(texts: DataFrame, role_col: str) -> DataFrame:
    """Return ``document`` and hashed ``words`` for the rows where ``role_col`` is true."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batch.filter(batch[role_col]) for batch in batches):
            words = split_words(chunk["text"]).hashed()
            hashes = pack_uint32_lists(words.values, words.offsets)
            yield pa.record_batch({"document": chunk["document"], "words": hashes})

    return texts.mapInArrow(hash_words, f"document {DOCUMENT_KEY_TYPE}, words binary")


def _slice_words(start_col: str, end_col: str) -> Column:
    length = col(end_col) - col(start_col)
    return substring("words", col(start_col) * _WORD_BYTES + 1, length * _WORD_BYTES)


def _passages_by_pair(
    batch: pa.RecordBatch, config: PassageSearchConfig
) -> list[list[dict]]:
    """Return the passages in each region pair, comparing only pairs that pass the prefilter."""
    target, source = (
        _build_shingles(batch[side], config) for side in ("words", "source_words")
    )
    row_idx = np.flatnonzero(_prefilter_pairs(target, source, config))
    pairs = (
        batch.select(["start", "source_doc_id", "source_start"])
        .take(row_idx)
        .to_pylist()
    )
    matches_by_pair = [[] for _ in range(len(batch))]
    for row, pair in zip(row_idx.tolist(), pairs):
        regions = (
            side.values[side.offsets[row] : side.offsets[row + 1]]
            for side in (target, source)
        )
        matches_by_pair[row] += _find_passages_in_pair(pair, *regions, config)
    return matches_by_pair


def _prefilter_pairs(
    target: Tokens, source: Tokens, config: PassageSearchConfig
) -> np.ndarray:
    """Flag pairs sharing enough shingles within ``width``. Collisions only add false positives."""
    num_slots = 16 << len(source.values).bit_length()
    row_idx = target.owners()
    source_bitmap = np.zeros(num_slots, bool)
    source_bitmap[
        (source.values.view(np.int64) + source.owners()) & (num_slots - 1)
    ] = True
    shared_idx = np.flatnonzero(
        source_bitmap[(target.values.view(np.int64) + row_idx) & (num_slots - 1)]
    )
    end_idx = shared_idx[config.min_shared - 1 :]
    dense_idx = end_idx[end_idx - shared_idx[: len(end_idx)] < config.width]
    has_min_length = np.minimum(target.lengths, source.lengths) >= config.width
    return has_min_length & (
        np.bincount(row_idx[dense_idx], minlength=len(has_min_length)) > 0
    )


def _find_passages_in_pair(
    pair: dict, target: np.ndarray, source: np.ndarray, config: PassageSearchConfig
) -> Iterator[dict]:
    """Yield a region pair's passages: full runs, then minimum-length ones over uncovered words."""
    sorted_source = np.sort(source)
    insert_idx = sorted_source.searchsorted(target)
    is_shared = sorted_source.take(insert_idx, mode="clip") == target
    tail_words = config.shingle_words - 1
    runs = _dense_runs(is_shared, config)
    matches, was_split = [], False
    while runs:
        run = runs.pop()
        start, stop = int(run[0]), int(run[-1]) + 1
        if stop - start < config.width:
            continue
        source_start, source_stop = _find_source_span(target[start:stop], source)
        similarity = _jaccard(target[start:stop], source[source_start:source_stop])
        if similarity >= config.threshold:
            matches.append((start, stop, source_start, source_stop, similarity))
        else:
            # The run combines separate parts of the source, so split it at the largest gap.
            if not was_split:
                source_order = source.argsort(kind="stable")
            shifts = source_order[insert_idx[run]] - run
            split_idx = (
                np.abs(shifts[1:] - shifts[:-1]) + run[1:] - run[:-1]
            ).argmax() + 1
            runs += run[:split_idx], run[split_idx:]
            was_split = True
    if was_split:
        is_uncovered = ~_span_mask(
            [(start, stop + tail_words) for start, stop, *_ in matches],
            len(target) + tail_words,
        )
        matches += _shortest_matches(target, source, is_shared, is_uncovered, config)
    for start, stop, source_start, source_stop, similarity in matches:
        yield {
            "start": pair["start"] + start,
            "end": pair["start"] + stop + tail_words,
            "source_doc_id": pair["source_doc_id"],
            "source_start": pair["source_start"] + source_start,
            "source_end": pair["source_start"] + source_stop + tail_words,
            "similarity": similarity,
        }


def _shortest_matches(
    target: np.ndarray,
    source: np.ndarray,
    is_shared: np.ndarray,
    is_uncovered: np.ndarray,
    config: PassageSearchConfig,
) -> Iterator[tuple]:
    """Yield the fewest minimum-length matches that cover as many uncovered words as possible."""
    starts = _find_candidate_starts(is_shared, is_uncovered, config).tolist()
    if not starts:
        return
    matches = []
    match_cache = {}
    source_positions = defaultdict(list)
    for pos, shingle in enumerate(source.tolist()):
        source_positions[shingle].append(pos)
    for start in starts:
        passage = target[start : start + config.width]
        if (cache_key := passage.tobytes()) not in match_cache:
            match_cache[cache_key] = _find_most_similar_span(
                passage.tolist(), source, source_positions
            )
        similarity, *source_span = match_cache[cache_key]
        if similarity >= config.threshold:
            matches.append((start, start + config.width, *source_span, similarity))
    covered_end = 0
    for match, next_start in zip(
        matches, [*(next_match[0] for next_match in matches[1:]), len(is_uncovered)]
    ):
        end = match[0] + config.min_words
        if is_uncovered[max(match[0], covered_end) : min(end, next_start)].any():
            covered_end = end
            yield match


def _find_most_similar_span(
    passage: list[int], source: np.ndarray, source_positions: dict[int, list[int]]
) -> tuple[float, int, int]:
    """Return the similarity, start and stop of the best source span with matching endpoints.

    Each matching start in ``source`` is tried with the two ends bracketing the passage's length.
    """
    end_positions = source_positions[passage[-1]]
    spans = {}
    for offset in (0, 1):
        for start in source_positions[passage[0]]:
            end_idx = bisect_left(end_positions, start + len(passage) - 1) - offset
            stop = end_positions[min(max(end_idx, 0), len(end_positions) - 1)] + 1
            spans[source[start:stop].tobytes()] = start, stop
    passage_shingles = set(passage)
    return max(
        (_set_jaccard(passage_shingles, set(source[a:b].tolist())), a, b)
        for a, b in spans.values()
    )


def _build_shingles(words: pa.Array, config: PassageSearchConfig) -> Tokens:
    hashes, offsets = unpack_uint32_lists(words)
    return Tokens(splitmix64(hashes.astype(np.uint64)), offsets).shingles(
        config.shingle_words
    )


def _dense_starts(is_shared: np.ndarray, config: PassageSearchConfig) -> np.ndarray:
    prefix_sums = lengths_to_offsets(is_shared)
    return (
        prefix_sums[config.width :] - prefix_sums[: -config.width] >= config.min_shared
    ).nonzero()[0]


def _dense_runs(is_shared: np.ndarray, config: PassageSearchConfig) -> list[np.ndarray]:
    """Merge contiguous passages meeting ``min_shared`` and return each run's shared positions."""
    width = config.width
    starts = _dense_starts(is_shared, config)
    if not len(starts):
        return []
    breaks = (starts[1:] - starts[:-1] > width).nonzero()[0] + 1
    run_bounds = (
        (starts[a], starts[b - 1])
        for a, b in pairwise([0, *breaks.tolist(), len(starts)])
    )
    return [
        first + is_shared[first : last + width].nonzero()[0]
        for first, last in run_bounds
    ]


def _find_source_span(passage: np.ndarray, source: np.ndarray) -> tuple[int, int]:
    """Return the ``source`` span with the same endpoints as ``passage`` and the closest length."""
    starts = (source == passage[0]).nonzero()[0]
    end_positions = (source == passage[-1]).nonzero()[0]
    if len(starts) == len(end_positions) == 1:
        return int(starts[0]), int(end_positions[0]) + 1
    expected_ends = starts + (len(passage) - 1)
    insert_idx = end_positions.searchsorted(expected_ends)
    nearest_ends = end_positions.take([insert_idx, insert_idx - 1], mode="clip")
    best_idx = np.abs(nearest_ends - expected_ends).argmin()
    return int(starts[best_idx % len(starts)]), int(nearest_ends.flat[best_idx]) + 1


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    if left.tobytes() == right.tobytes():
        return 1.0
    return _set_jaccard(set(left.tolist()), set(right.tolist()))


def _set_jaccard(left: set[int], right: set[int]) -> float:
    num_shared = len(left & right)
    return num_shared / (len(left) + len(right) - num_shared)


def _strip_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    def strip_row(row: int) -> dict:
        text = texts[row].as_py().encode()
        byte_offsets = np.append(split_words(texts.slice(row, 1)).starts - 1, len(text))
        segments, cursor, end, num_removed = [], 0, 0, 0
        for passage in passages[row].as_py():
            start = max(passage["start"], end)
            end = max(passage["end"], end)
            segments.append(text[cursor : byte_offsets[start]])
            cursor = byte_offsets[end]
            num_removed = num_removed + end - start
        return {"text": b"".join([*segments, text[cursor:]]), "words": num_removed}

    results = [strip_row(row) for row in range(len(texts))]
    return pa.array(results, pa.struct([("text", pa.string()), ("words", pa.int64())]))
