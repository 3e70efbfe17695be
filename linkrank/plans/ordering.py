"""Row numbers and running totals that never sort a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from linkrank.plans.checkpoints import checkpoint, checkpoint_with_metrics
from linkrank.plans.settings import choose_partition_count
from linkrank.plans.skew import profile_keys

SortOrder = Sequence[Column | str]

_RANGE = "_range"


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number as ``place``.

    Spark applies the limit in every map task before the shuffle (``WindowGroupLimit``), so each
    task shuffles at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def with_ascending_numbers(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a unique, non-consecutive ``number`` that increases with ``order_by``.

    The result is checkpointed to keep the numbers stable.
    """
    return checkpoint(
        df.orderBy(*order_by).withColumn("number", monotonically_increasing_id())
    )


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``group_size``."""
    counted = with_running_total(df, keys, order_by, lit(1))
    return counted.withColumnsRenamed(
        {"running_total": "position", "group_total": "group_size"}
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, amount: Column
) -> DataFrame:
    """Add the ``running_total`` of ``amount`` up to and including each row, and ``group_total``.

    ``order_by`` must have no ties within a group, and ``keys`` must not be null. Without keys the
    whole DataFrame is one group. Regular keys use a window; hot keys are range-partitioned first.
    ``df`` is read more than once.
    """
    if not keys:
        df, metrics = checkpoint_with_metrics(df, rows=count("*"))
        num_ranges = choose_partition_count(df.sparkSession, metrics["rows"])
        return _running_total_by_ranges(df, keys, order_by, amount, num_ranges)
    profile = profile_keys(df, keys)
    if profile.hot is None:
        return _running_total_by_window(df, keys, order_by, amount)
    regular_df = _running_total_by_window(
        profile.other_rows(df), keys, order_by, amount
    )
    hot_df = _running_total_by_ranges(
        profile.hot_rows(df), keys, order_by, amount, profile.partitions
    )
    return regular_df.unionByName(hot_df)


def _running_total_by_window(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, amount: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "running_total": F.sum(amount).over(running_window),
            "group_total": F.sum(amount).over(full_window),
        }
    )


def _running_total_by_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    amount: Column,
    num_ranges: int,
) -> DataFrame:
    """Compute running totals per range partition, then add the subtotals of preceding ranges.

    The subtotals have at most one row per range plus one per hot key, so they can be broadcast.
    """
    range_keys = [*keys, _RANGE]
    ranged = df.repartitionByRange(num_ranges, *keys, *order_by)
    ranged = checkpoint(ranged.withColumn(_RANGE, spark_partition_id()))
    subtotal = col("_subtotal")
    subtotals = ranged.groupBy(*range_keys).agg(F.sum(amount).alias("_subtotal"))
    offsets = _running_total_by_window(subtotals, keys, [_RANGE], subtotal).select(
        *range_keys, (col("running_total") - subtotal).alias("_before"), "group_total"
    )
    partitioned = ranged.repartitionById(num_ranges, _RANGE)
    local_totals = _running_total_by_window(
        partitioned, range_keys, order_by, amount
    ).drop("group_total")
    running_total = (col("_before") + col("running_total")).alias("running_total")
    return local_totals.join(broadcast(offsets), range_keys).select(
        *df.columns, running_total, "group_total"
    )
