"""Skew-aware joins that keep partitions balanced when one key holds a large share of all rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
)

from linkrank.plans import settings
from linkrank.plans.checkpoints import checkpoint, checkpoint_with_metrics

SALT = "_slice"
_NUM_SALTS = "_slices"
_ROW_COUNT = "_rows"

# Use more salts per hot key than strictly needed, because several may hash to the same partition.
_SALT_MULTIPLIER = 8
_MAX_HOT_KEYS = 500_000
_BUCKETS = 4096
_REPEATS_PER_RUN = 2048
# Row count limits assume rows of up to this size. A larger row counts as multiple rows.
_ROW_BYTES = 128


@dataclass(frozen=True)
class KeyProfile:
    """A table's key distribution and the salting plan for its hot keys.

    A key is hot if it alone would fill more than half of an average partition, or of a task's
    memory. It must also hold more than a fixed share of all rows, so ``hot`` has a bounded row
    count regardless of table size or skew, and is safe to broadcast. If there are no hot keys,
    ``hot`` is ``None`` and salting is skipped.
    """

    keys: list[str]
    partitions: int
    fits_in_memory: bool
    total_bytes: int
    hot: DataFrame | None

    @property
    def salted_keys(self) -> list[str]:
        """The columns to group and join by after :meth:`spread` and :meth:`replicate`."""
        return self.keys if self.hot is None else [*self.keys, SALT]

    def spread(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Salt hot-key rows with a hash of ``by``, so that task retries are deterministic."""
        if self.hot is None:
            return df
        return self._with_slice(df, pmod(F.hash(*by), self._slice_count()))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt value."""
        if self.hot is None:
            return df
        return self._with_slice(df, explode(sequence(lit(0), self._slice_count() - 1)))

    def noting(self, attributes_df: DataFrame) -> "KeyProfile":
        """Return a profile whose salting also joins ``attributes_df`` onto hot-key rows."""
        return replace(
            self, hot=checkpoint(attributes_df.join(broadcast(self.hot), self.keys))
        )

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key. Requires ``hot`` to be set."""
        return df.join(broadcast(self.hot), self.keys, "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key. Requires ``hot`` to be set."""
        return df.join(broadcast(self.hot), self.keys, "left_anti")

    def _with_slice(self, df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(self.hot), self.keys, "left")
        attribute_cols = [
            name for name in self.hot.columns if name not in (*self.keys, _NUM_SALTS)
        ]
        return joined_df.select(*df.columns, *attribute_cols, salt.alias(SALT))

    @staticmethod
    def _slice_count() -> Column:
        return coalesce(_NUM_SALTS, lit(1))


def profile_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> KeyProfile:
    """Estimate the size of ``df`` and detect its hot keys, shuffling only partial aggregates.

    Rows are first counted per hash bucket. If a bucket is large enough to contain a hot key, a
    second pass counts its rows per key. Large rows are weighted by size, so a key with few but
    large rows can also be hot.
    """
    spark = df.sparkSession
    min_hot_rows = settings.get_setting(spark, settings.MIN_HOT_KEY_ROWS)
    row_count = col(_ROW_COUNT)
    size_bytes = F.sum(_estimate_row_bytes(df))
    weight = greatest(count("*"), floor(size_bytes / _ROW_BYTES)).alias(_ROW_COUNT)
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS))
    bucket_stats = df.groupBy(bucket).agg(weight, size_bytes.alias("_bytes")).collect()
    total_rows, total_bytes = (
        sum(row[name] for row in bucket_stats) for name in (_ROW_COUNT, "_bytes")
    )
    partitions = settings.choose_partition_count(spark, total_rows, num_partitions)
    avg_rows = total_rows / partitions
    max_rows = settings.get_setting(spark, settings.MAX_PARTITION_ROWS)
    threshold = max(
        min_hot_rows, min(avg_rows, max_rows) / 2, total_rows / _MAX_HOT_KEYS
    )
    num_salts = (
        ceil(row_count * _SALT_MULTIPLIER / threshold).cast("int").alias(_NUM_SALTS)
    )
    hot_keys_df = None
    if candidate_buckets := [
        row[0] for row in bucket_stats if row[_ROW_COUNT] > threshold
    ]:
        skewed_df = (
            df.filter(bucket.isin(candidate_buckets))
            .groupBy(*keys)
            .agg(weight)
            .filter(row_count > threshold)
        )
        skewed_df, metrics = checkpoint_with_metrics(
            skewed_df.select(*keys, num_salts), keys=count("*")
        )
        hot_keys_df = skewed_df if metrics["keys"] else None
    return KeyProfile(
        list(keys), partitions, avg_rows <= max_rows, total_bytes, hot_keys_df
    )


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``fact_df``, which may be heavily skewed, to a ``lookup_df`` with few rows per key.

    ``how`` is ``inner`` or ``left``. The lookup table is broadcast if its estimated size is within
    the session's broadcast threshold. Otherwise, the hot keys of ``fact_df`` are salted. Salting
    scans ``fact_df`` up to three times and gives identical rows the same salt, so the input should
    be deduplicated and cheap to recompute.
    """
    lookup_df, can_broadcast = _checkpoint_and_check_size(lookup_df)
    return _join_all(fact_df, [(lookup_df, list(on))], can_broadcast, how)


def lookup_join_endpoints(
    pairs_df: DataFrame,
    pages_df: DataFrame,
    endpoints: Sequence[str] = ("src", "dst"),
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join each endpoint of ``pairs_df`` to ``pages_df`` on ``id`` and any ``also_on`` keys.

    Uses the same strategy as :func:`lookup_join`. Columns of ``pages_df`` are prefixed with the
    endpoint name, so ``x`` becomes ``src_x`` and ``dst_x``.
    """
    pages_df, can_broadcast = _checkpoint_and_check_size(pages_df)
    lookups = [
        (
            pages_df.toDF(
                *[
                    endpoint if name == "id" else f"{endpoint}_{name}"
                    for name in pages_df.columns
                ]
            ),
            [endpoint, *[f"{endpoint}_{name}" for name in also_on]],
        )
        for endpoint in endpoints
    ]
    return _join_all(pairs_df, lookups, can_broadcast, how)


def fan_out(df: DataFrame, index_col: str, stop: Column, step: int = 1) -> DataFrame:
    """Explode each row into one row per ``index_col`` value in ``range(0, stop, step)``.

    ``stop`` must be positive. Rows with a large fan-out are first split into chunks that are
    repartitioned across all tasks. Other rows are not shuffled. ``df`` is scanned twice.
    """
    chunk_span = step * _REPEATS_PER_RUN
    chunk_start = col("_first")
    chunk_offsets = explode(sequence(lit(0), stop - 1, lit(chunk_span)))
    multi_chunk_df = df.filter(stop > chunk_span).withColumn("_first", chunk_offsets)
    single_chunk_df = df.filter(stop <= chunk_span).withColumn("_first", lit(0))
    indices = explode(
        sequence(chunk_start, least(chunk_start + chunk_span, stop) - 1, lit(step))
    )
    repartitioned_df = multi_chunk_df.repartition(*multi_chunk_df.columns)
    return (
        single_chunk_df.union(repartitioned_df)
        .withColumn(index_col, indices)
        .drop("_first")
    )


def _join_all(
    fact_df: DataFrame,
    lookups: Sequence[tuple[DataFrame, list[str]]],
    can_broadcast: bool,
    how: str,
) -> DataFrame:
    joined_df = fact_df
    for lookup_df, join_keys in lookups:
        if can_broadcast:
            joined_df = joined_df.join(broadcast(lookup_df), join_keys, how)
        else:
            profile = profile_keys(fact_df, join_keys)
            replicated_df = profile.replicate(lookup_df).hint("merge")
            salted_df = profile.spread(joined_df, by=fact_df.columns)
            joined_df = salted_df.join(replicated_df, profile.salted_keys, how).drop(
                SALT
            )
    return joined_df


def _checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed DataFrame and whether it is small enough to broadcast."""
    df, metrics = checkpoint_with_metrics(df, size=F.sum(_estimate_row_bytes(df)))
    return df, (metrics["size"] or 0) <= settings.get_broadcast_threshold(
        df.sparkSession
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(
        (_estimate_value_bytes(col(f.name), f.dataType) for f in df.schema), lit(8)
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate an upper bound on the bytes that a value occupies in a Spark row."""
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)).cast("long") + 16
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return coalesce(array_size(value), lit(0)).cast("long") * 9 + 24
    if isinstance(data_type, AtomicType):
        return lit(8)
    raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")
