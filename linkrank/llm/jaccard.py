"""Exact Jaccard similarity join on word shingles, with prefix filtering under multiple orderings.

If two sets are similar enough, their prefixes overlap under *any* global token ordering. The first
ordering puts rare shingles first, and its prefixes generate the candidate pairs. Candidates must
also pass the prefix filter under additional pseudo-random orderings before their full sets are
compared (Rong et al., 2013). Orderings affect only performance and never cause false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from linkrank.llm.buckets import (
    BLOCK_SIZE,
    compare_in_buckets,
    distinct_nodes,
    find_buckets,
    pairwise_intersection_sizes,
    with_components,
)
from linkrank.llm.frames import (
    DOCUMENT_KEY_TYPE,
    broadcast_if_small,
    document_key,
    materialize,
    unique_column_name,
    sanitized_text,
)
from linkrank.llm.words import Tokens, splitmix64, slice_batches, split_words

# Number of hashed counters in each of the word and shingle sketches, regardless of corpus size.
_SKETCH_SIZE = 1 << 20
_SKETCH_BLOCKS = 128
# A token's top byte is its rank in the first ordering. Ranks from this value up are reserved for
# frequent shingles.
_HIGH_FREQUENCY_THRESHOLD = 200

_PROFILE_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, n_shingles bigint, content binary, "
    "keys array<bigint>, needed_keys bigint"
)


def jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_orderings: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Text is split on whitespace, with A-Z lowercased. Two rows are linked if their shingle sets,
    compared by 64-bit hashes, have an exact Jaccard similarity of at least ``threshold``.
    ``component_id`` is the smallest id in the row's connected component.

    A text shorter than ``shingle_words`` yields one shingle. A null or blank text yields none and
    matches nothing. Texts are never truncated. Duplicate rows are linked like any other identical
    texts, and a row with a null id gets its component's id, if any. Empty input returns no rows.
    """
    groups = _compute_groups(
        documents, shingle_words, threshold, n_orderings, block_size
    )
    return groups.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_orderings: int = 3,
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`jaccard_groups`, with all columns.

    Rows with the same id and text are deduplicated. A group with only null ids keeps one row per
    distinct text.
    """
    groups = _compute_groups(
        documents, shingle_words, threshold, n_orderings, BLOCK_SIZE
    )
    join_key = unique_column_name(documents, "document")
    representatives = groups.filter(col("id").eqNullSafe(col("component_id")))
    return (
        documents.withColumn(join_key, document_key())
        .join(
            representatives.select(col("document").alias(join_key)),
            join_key,
            "left_semi",
        )
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _compute_groups(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    n_orderings: int,
    block_size: int,
) -> DataFrame:
    if shingle_words < 1 or n_orderings < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words and orders must be at least 1, and threshold in (0, 1]"
        )
    texts = documents.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    frequencies = documents.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(texts, shingle_words)
    )
    join = _JaccardJoin(
        shingle_words, Fraction(threshold).limit_denominator(), n_orderings, frequencies
    )
    profiles = materialize(texts.mapInArrow(join.profiles, _PROFILE_SCHEMA))
    profiles = profiles.withColumn("id", col("document.doc_id"))
    nodes = distinct_nodes(profiles, "document", "keys", "needed_keys")
    candidate_nodes = materialize(
        find_buckets(nodes)
        .join(nodes, "node")
        .filter(col("shared_keys") >= col("needed_keys"))
        .select("document", "node", "copies", "buckets")
    )
    members = (
        texts.join(
            broadcast_if_small(candidate_nodes.select("document")),
            "document",
            "left_semi",
        )
        .dropDuplicates(["document"])
        .join(candidate_nodes, "document")
        .select(
            "node", "copies", "buckets", "text", octet_length("text").alias("bytes")
        )
    )
    half_distance_join = replace(join, threshold=(1 + join.threshold) / 2)
    matches = compare_in_buckets(
        members, join.verify, half_distance_join.verify, block_size
    )
    return with_components(profiles, nodes, matches)


def _build_frequency_sketch(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Build a 2 MB sketch of log-scaled word and shingle frequencies across all texts."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _SKETCH_SIZE), np.uint32)
        for batch in slice_batches(batches):
            words = split_words(batch["text"]).hashed()
            for counters, tokens in zip(counts, (words, words.shingles(shingle_words))):
                np.add.at(counters, _sketch_index(tokens.values), np.uint32(1))
        if counts.any():
            blocks = counts.reshape(_SKETCH_BLOCKS, -1)
            compressed = [pa.compress(block, "zstd", asbytes=True) for block in blocks]
            yield pa.record_batch(
                {"block": np.arange(_SKETCH_BLOCKS), "counts": compressed}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * _SKETCH_SIZE // _SKETCH_BLOCKS, np.int64)
        for batch in batches:
            for compressed in batch["counts"].to_pylist():
                totals += np.frombuffer(
                    pa.decompress(compressed, 4 * len(totals), "zstd"), np.uint32
                )
        yield pa.record_batch(
            {"block": batch["block"][:1], "counts": [totals.tobytes()]}
        )

    schema = "block bigint, counts binary"
    partial_counts = texts.select("text").mapInArrow(count_tokens, schema)
    totals = np.zeros((_SKETCH_BLOCKS, 2 * _SKETCH_SIZE // _SKETCH_BLOCKS), np.int64)
    for block, counts in (
        partial_counts.groupBy("block").applyInArrow(merge_counts, schema).collect()
    ):
        totals[block] = np.frombuffer(counts, np.int64)
    word_counts, shingle_counts = totals.reshape(2, _SKETCH_SIZE)
    noise_floor = np.median(shingle_counts)
    excess = (shingle_counts - noise_floor) / (4 + 4 * np.sqrt(noise_floor))
    return np.stack(
        [4 * np.log2(word_counts + 1), np.log2(np.maximum(2 * excess, 1))]
    ).astype(np.uint8)


def _sketch_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_SKETCH_SIZE - 1)


@dataclass(frozen=True)
class _JaccardJoin:
    shingle_words: int
    threshold: Fraction
    orders: int
    frequencies: Broadcast

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Return each text's distinct shingles, sorted by the first ordering.

        High-frequency shingles sort last. Among the rest, those made of rare words sort first.
        """
        word_levels, shingle_levels = self.frequencies.value
        words = split_words(texts).hashed()
        shingles = words.shingles(self.shingle_words)
        word_level_sums = Tokens(
            word_levels[_sketch_index(words.values)], words.offsets
        ).windows(self.shingle_words)
        level = shingle_levels[_sketch_index(shingles.values)]
        rank = np.where(
            level > 0,
            _HIGH_FREQUENCY_THRESHOLD + level,
            word_level_sums.values // self.shingle_words,
        )
        ranked = Tokens((rank << 56) | (shingles.values >> 8), shingles.offsets)
        return [_deduplicate_sorted(tokens) for tokens in ranked.lists()]

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def prefix_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of shared tokens that each prefix is sized to contain for a match.

        One is enough for correctness. More prunes documents that share only a line or a passage.
        """
        return 1 + (sizes * float(self.threshold * (1 - self.threshold) / 3)).astype(
            np.int64
        )

    def prefixes(self, sets: list[np.ndarray], ordering: int) -> list[np.ndarray]:
        sizes = _set_sizes(sets)
        lengths = sizes - self.least_overlap(sizes) + self.prefix_overlap(sizes)
        sorted_sets = (
            sets
            if ordering == 0
            else (np.sort(splitmix64(tokens, ordering)) for tokens in sets)
        )
        return [tokens[:length] for tokens, length in zip(sorted_sets, lengths)]

    def profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = self.sets(batch["text"])
            content_hashes = [
                xxhash.xxh3_128_digest(tokens) if len(tokens) else None
                for tokens in sets
            ]
            keys = [prefix.view(np.int64) for prefix in self.prefixes(sets, 0)]
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "n_shingles": _set_sizes(sets),
                    "content": pa.array(content_hashes, pa.binary()),
                    "keys": pa.array(keys, pa.list_(pa.int64())),
                    "needed_keys": self.prefix_overlap(
                        self.least_overlap(_set_sizes(sets))
                    ),
                }
            )

    def verify(self, tile: pa.Table, candidates: np.ndarray) -> np.ndarray:
        sets = self.sets(tile["text"])
        sizes = _set_sizes(sets)
        passes_size_filter = sizes[:, None] >= self.least_overlap(sizes)
        candidates = candidates & passes_size_filter & passes_size_filter.T
        min_prefix_overlap = np.minimum.outer(*[self.prefix_overlap(sizes)] * 2)
        for ordering in range(self.orders):
            candidates &= (
                pairwise_intersection_sizes(
                    self.prefixes(_clear_unpaired_sets(sets, candidates), ordering)
                )
                >= min_prefix_overlap
            )
        intersection = pairwise_intersection_sizes(
            _clear_unpaired_sets(sets, candidates)
        ).astype(np.int64)
        union = np.add.outer(sizes, sizes) - intersection
        return candidates & (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def _deduplicate_sorted(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])


def _set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64)


def _clear_unpaired_sets(
    sets: list[np.ndarray], candidates: np.ndarray
) -> list[np.ndarray]:
    """Return ``sets`` with an empty array for each set that is not in any candidate pair."""
    is_paired = candidates.any(axis=0) | candidates.any(axis=1)
    return [tokens if paired else tokens[:0] for tokens, paired in zip(sets, is_paired)]
