"""Exact set-similarity joins on page links, without an all-pairs comparison.

Members are sorted by ascending frequency. Two sets with enough overlap must share one of their
rarest members (prefix filtering; Bayardo et al., Xiao et al.), so only prefixes are joined. A hub
that appears in most sets sorts last in each and generates no candidates. Most false positives are
pruned during candidate generation: small sets by a bitmap filter (Sandes et al.), and large ones by
their number of prefix matches. The remaining candidates are verified exactly. Identical sets are
deduplicated up front, represented by a single numeric id, and expanded again only in the output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.ordering import with_positions
from linkrank.plans.skew import fan_out, lookup_join, lookup_join_endpoints

# Sets that share a member are joined in salt buckets of about this size to mitigate skew.
_SLICE_SETS = 512
# Sets are compared in chunks of about this many members, so that no row holds a hub's whole set.
_CHUNK_MEMBERS = 4096
# Relaxes the filters slightly so that floating-point error cannot drop a valid candidate.
_ROUNDING_FACTOR = 1 - 1e-12
_BITMAP_COLUMNS = ["low_bits", "high_bits"]
# Extend the prefixes and require one more match for every this many members of required overlap.
_SHARED_PER_PREFIX_MATCH = 8


def find_cocited_pages(
    edges: DataFrame, min_jaccard: float = 0.25, min_shared: int = 3
) -> DataFrame:
    """Find pairs of pages with similar incoming links, using :func:`find_similar_sets`."""
    members = edges.select(col("dst").alias("id"), col("src").alias("member"))
    return find_similar_sets(members, min_jaccard, min_shared=min_shared)


def find_mirror_pages(
    edges: DataFrame, min_jaccard: float = 0.8, min_targets: int = 5
) -> DataFrame:
    """Find pairs of pages with nearly identical outgoing links, using :func:`find_similar_sets`."""
    members = edges.select(col("src").alias("id"), col("dst").alias("member"))
    return find_similar_sets(members, min_jaccard, min_size=min_targets)


def find_similar_sets(
    members: DataFrame, min_jaccard: float, min_shared: int = 1, min_size: int = 1
) -> DataFrame:
    """Return all pairs ``id_a < id_b`` of similar sets with their ``shared`` count and ``jaccard``.

    ``members`` pairs each ``id`` with a ``member`` of its set; duplicate rows are ignored.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, got {min_jaccard}"
        )
    members = checkpoint(members.select("id", "member").distinct())
    fingerprints = _twins(members, max(min_size, min_shared))
    unique_sets = checkpoint(
        fingerprints.filter("index = 0").withColumn(
            "code", monotonically_increasing_id()
        )
    )
    unique_set_members = lookup_join(
        members, unique_sets.select("id", "code", *_BITMAP_COLUMNS), ["id"]
    )
    ordered_members = _order_members_by_frequency(
        checkpoint(
            unique_set_members.selectExpr("code AS id", "member", *_BITMAP_COLUMNS)
        )
    )
    ordered_members = checkpoint(
        ordered_members.filter(col("frequency") > 1).drop("frequency")
    )
    candidates = _generate_candidate_pairs(ordered_members, min_jaccard, min_shared)
    shared = col("shared")
    jaccard = (shared / (col("small_size") + col("large_size") - shared)).alias(
        "jaccard"
    )
    similar_pairs = (
        _count_shared(candidates, ordered_members)
        .select("small", "large", shared, jaccard)
        .filter((shared >= min_shared) & (col("jaccard") >= min_jaccard))
    )
    identical_pairs = unique_sets.filter(col("twins") > 1).select(
        "code", "code", "size", lit(1.0)
    )
    return _expand_duplicate_sets(
        checkpoint(similar_pairs.union(identical_pairs)), unique_sets, fingerprints
    )


def _twins(members: DataFrame, min_size: int) -> DataFrame:
    """Fingerprint each set with at least ``min_size`` members to identify duplicates.

    ``kind`` is a 128-bit digest, ``twins`` is the number of sets with that digest, and ``index`` is
    the set's position among them. Each member is also hashed to one bit of the set's bitmap.
    """
    digest_parts = [bit_xor(xxhash64(lit(seed), "member")) for seed in range(2)]
    bit = f"int(pmod(xxhash64(member), {64 * len(_BITMAP_COLUMNS)}))"
    bitmap = [
        expr(f"bit_or(if({bit} div 64 = {word}, shiftleft(1L, {bit} % 64), 0L))")
        for word in range(len(_BITMAP_COLUMNS))
    ]
    sets = members.groupBy("id").agg(count("*"), concat_ws(" ", *digest_parts), *bitmap)
    sets = checkpoint(
        sets.toDF("id", "size", "kind", *_BITMAP_COLUMNS).filter(
            col("size") >= min_size
        )
    )
    columns = *sets.columns, "position - 1 AS index", "group_size AS twins"
    return checkpoint(with_positions(sets, ["kind"], ["id"]).selectExpr(*columns))


def _expand_duplicate_sets(
    pairs: DataFrame, unique_sets: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    """Expand pairs of deduplicated sets into all pairs of original ids, across many tasks."""
    sides = ["small", "large"]
    pairs = lookup_join_endpoints(
        pairs, unique_sets.selectExpr("code AS id", "kind", "twins"), sides
    )
    pairs = pairs.drop(*sides).withColumnsRenamed(
        {f"{side}_kind": side for side in sides}
    )
    for side in sides:
        pairs = fan_out(checkpoint(pairs), f"{side}_index", col(f"{side}_twins"))
    id_lookup = fingerprints.selectExpr("kind AS id", "index", "id AS name")
    distinct_pairs = pairs.filter("small != large OR small_index < large_index")
    return lookup_join_endpoints(
        distinct_pairs, id_lookup, sides, also_on=["index"]
    ).select(
        least("small_name", "large_name").alias("id_a"),
        greatest("small_name", "large_name").alias("id_b"),
        "shared",
        "jaccard",
    )


def _order_members_by_frequency(members: DataFrame) -> DataFrame:
    """Encode each member as a ``number``; add its ``frequency``, ``position`` and set ``size``."""
    frequencies = (
        members.groupBy("member")
        .agg(count("*").alias("frequency"))
        .withColumn("number", monotonically_increasing_id())
    )
    encoded = checkpoint(lookup_join(members, frequencies, ["member"]).drop("member"))
    ordered_members = with_positions(encoded, ["id"], ["frequency", "number"])
    return ordered_members.withColumnRenamed("group_size", "size")


def _generate_candidate_pairs(
    ordered_members: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Return the ``(small, large)`` set pairs that pass the prefix, size and bitmap filters.

    If two sets share n members, the k-th shared member is followed by at least n - k members in
    both. Each bit that differs between their bitmaps implies a member found in only one set.
    """

    def get_min_overlap(total_size: Column) -> Column:
        jaccard_bound = total_size * (
            _ROUNDING_FACTOR * min_jaccard / (1 + min_jaccard)
        )
        return greatest(ceil(jaccard_bound), lit(min_shared))

    def get_min_matches(overlap: Column) -> Column:
        return floor(overlap / _SHARED_PER_PREFIX_MATCH) + 1

    def build_prefixes(side: str, min_other_size: Column) -> DataFrame:
        remaining = size - col("position") + 1
        overlap = get_min_overlap(size + min_other_size)
        prefix = ordered_members.filter(remaining > overlap - get_min_matches(overlap))
        return prefix.select("number", "id", size, remaining, *_BITMAP_COLUMNS).toDF(
            "number",
            side,
            *[f"{side}_{column}" for column in ("size", "room", *_BITMAP_COLUMNS)],
        )

    size = col("size")
    small_size = col("small_size")
    large_size = col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    min_overlap = get_min_overlap(small_size + large_size)
    in_prefix = least("small_room", "large_room") > min_overlap - get_min_matches(
        min_overlap
    )
    hamming_distance = sum(
        expr(f"bit_count(small_{word} ^ large_{word})") for word in _BITMAP_COLUMNS
    )
    may_overlap = (small_size >= min_overlap) & (
        small_size + large_size - hamming_distance >= 2 * min_overlap
    )
    return (
        _salted_join(
            build_prefixes("small", size), build_prefixes("large", size * min_jaccard)
        )
        .filter(is_ordered & in_prefix & may_overlap)
        .groupBy("small", "large", "small_size", "large_size")
        .count()
        .filter(col("count") >= get_min_matches(min_overlap))
        .drop("count")
    )


def _salted_join(small: DataFrame, large: DataFrame) -> DataFrame:
    """Join on ``number``, salting hot keys in ``small`` to spread them across tasks."""
    salt_counts = small.groupBy("number").agg(
        ceil(count("*") / _SLICE_SETS).alias("slices")
    )
    hot_keys = checkpoint(salt_counts.filter("slices > 1"))
    num_salts = coalesce("slices", lit(1))
    salted = lookup_join(small, hot_keys, ["number"], "left").select(
        *small.columns, pmod(xxhash64("small"), num_salts).alias("slice")
    )
    replicated = lookup_join(large, hot_keys, ["number"], "left").select(
        *large.columns, explode(sequence(lit(0), num_salts - 1)).alias("slice")
    )
    return salted.join(replicated.hint("merge"), ["number", "slice"])


def _count_shared(candidates: DataFrame, ordered_members: DataFrame) -> DataFrame:
    """Add the exact number of ``shared`` members.

    Each set is hashed into a power-of-two number of chunks, so each chunk of the larger set can
    overlap only one chunk of the smaller.
    """

    def get_num_chunks(size_col: str) -> Column:
        return F.pow(2.0, ceil(log2(ceil(col(size_col) / _CHUNK_MEMBERS)))).cast("long")

    chunk = pmod(xxhash64("number"), get_num_chunks("size")).alias("chunk")
    sets = ordered_members.groupBy("id", chunk).agg(
        collect_list("number").alias("members")
    )
    chunk_pairs = candidates.withColumn(
        "large_chunk", explode(sequence(lit(0), get_num_chunks("large_size") - 1))
    ).withColumn("small_chunk", col("large_chunk") % get_num_chunks("small_size"))
    joined = lookup_join_endpoints(
        checkpoint(chunk_pairs), sets, ["small", "large"], also_on=["chunk"]
    )
    overlap = F.size(array_intersect("large_members", "small_members"))
    return joined.groupBy(*candidates.columns).agg(F.sum(overlap).alias("shared"))
