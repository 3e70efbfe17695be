"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Within each source, a prefix sum assigns every document an interval whose length is its expected
copy count. The intervals are shifted by a shared random offset, and a document is sampled once per
integer in its interval, giving the expected count rounded up or down. Because documents are sorted
by size, a source's sampled word count differs from its target by less than its longest document.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from linkrank.functions.columns import deterministic_uniform
from linkrank.llm.frames import (
    WORD_PATTERN,
    row_digest,
    materialize,
    unique_column_name,
    sanitized_text,
)
from linkrank.plans.ordering import with_positions, with_running_total
from linkrank.plans.skew import lookup_join

# A source-to-weight mapping (default 0), or a sequence cycled over the sorted sources, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# Decimal addition is exact, so interval boundaries do not depend on prefix sum partitioning.
_DECIMAL_TYPE = "decimal(18, 12)"


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` to sample for each row.

    Also returns ``doc_id``, ``source``, the ``size`` in words, and the source's ``source_size`` and
    ``target``. Allocates ``budget`` times the total word count across sources by weight. Each
    target is capped at ``max_copies`` times its source size, with the excess redistributed among
    the other sources by weight.

    Null is treated as its own source. Null or blank text has size 0 and is never sampled, and texts
    are never truncated. Duplicates and rows with a null ID are sampled like any other row. Ties in
    size are broken by a hash, so results are deterministic. Empty input returns no rows.
    """
    return _build_plan(documents, lit(0), weights, budget, max_copies, seed).drop("row")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, preserving all columns."""
    join_key = unique_column_name(documents, "row")
    copies_col = unique_column_name(documents, "copies")
    copy_counts = (
        _build_plan(documents, row_digest(), weights, budget, max_copies, seed)
        .filter(col("copies") > 0)
        .groupBy(col("row").alias(join_key))
        .agg(F.sum("copies").alias(copies_col))
    )
    return (
        documents.withColumn(join_key, row_digest())
        .dropDuplicates([join_key])
        .join(copy_counts, join_key)
        .withColumn(copies_col, explode(_split_count(col(copies_col))))
        .withColumn(copies_col, explode(sequence(lit(1), copies_col)))
        .drop(join_key, copies_col)
    )


def _split_count(count: Column, chunk_size: int = 65_536) -> Column:
    """Split ``count`` into chunks that sum to it, to avoid large arrays when replicating rows."""
    offsets = sequence(lit(0), count - 1, lit(chunk_size))
    return transform(offsets, lambda offset: least(count - offset, lit(chunk_size)))


def _build_plan(
    documents: DataFrame,
    row_key: Column,
    weights: Weights,
    budget: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in [*weight_values, budget]
    ):
        raise ValueError(
            "give at least one weight; weights and budget must be finite and >= 0"
        )
    if max_copies < 1:
        raise ValueError(f"max_copies must be at least 1, got {max_copies}")
    size = col("size")
    doc_sizes = materialize(
        documents.select(
            "doc_id",
            "source",
            coalesce(concat(lit("="), "source"), lit("")).alias("source_key"),
            regexp_count(sanitized_text(), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            row_key.alias("row"),
        )
    )
    rates = _compute_sampling_rates(
        _allocate_targets(doc_sizes, weights, budget, max_copies)
    )
    expected_copies = when(size > 0, col("rate")).otherwise(0).cast(_DECIMAL_TYPE)
    # Use one range-partitioned prefix sum over all sources to avoid summing each in a single task.
    sort_keys = [
        "source_key",
        size.desc(),
        xxhash64("doc_id", lit(seed)),
        "doc_id",
        "row",
    ]
    running_totals = with_running_total(
        lookup_join(doc_sizes, rates, ["source_key"]), [], sort_keys, expected_copies
    )
    offset = deterministic_uniform(col("source_key"), lit(seed)).cast(_DECIMAL_TYPE)
    interval_end = col("running_total") - col("source_start") + offset
    copies = (
        (floor(interval_end) - floor(interval_end - expected_copies))
        .cast("long")
        .alias("copies")
    )
    return running_totals.select(
        "doc_id", "source", "size", "source_size", "target", copies, "row"
    )


def _compute_sampling_rates(targets: DataFrame) -> DataFrame:
    """Compute each source's expected copies per document and its start offset in the prefix sum."""
    rate = zeroifnull(try_divide("target", "source_size")).cast(_DECIMAL_TYPE)
    source_copies = (col("rate") * col("documents").cast("decimal(16, 0)")).cast(
        "decimal(24, 12)"
    )
    running_totals = with_running_total(
        targets.withColumn("rate", rate), [], ["source_key"], source_copies
    )
    source_start = (col("running_total") - source_copies).alias("source_start")
    return running_totals.select(
        "source_key", "source_size", "target", "rate", source_start
    )


def _allocate_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing excess from capped sources."""
    aggregations = F.sum("size").alias("source_size"), count_if(col("size") > 0).alias(
        "documents"
    )
    sources = doc_sizes.groupBy("source_key", "source").agg(*aggregations)
    sources = materialize(_with_weights(sources, weights))
    weight = col("weight")
    word_cap = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= word_cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, word_cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            target = least(weight * words_per_weight, word_cap).alias("target")
            return sources.select("source_key", "source_size", "documents", target)
        words_per_weight = next_words_per_weight


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    ranked_sources = with_positions(sources, [], [asc_nulls_last("source")])
    return ranked_sources.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )
