"""Session settings that the library reads, and those that it overrides while a job runs."""

import math
import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

MIN_PARTITION_ROWS = "spark.linkrank.minPartitionRows"
MAX_PARTITION_ROWS = "spark.linkrank.maxPartitionRows"
MAX_PARTITIONS = "spark.linkrank.maxPartitions"
MIN_HOT_KEY_ROWS = "spark.linkrank.minHotKeyRows"
KEEP_SNAPSHOTS = "spark.linkrank.keepSnapshots"

_DEFAULTS = {
    MIN_PARTITION_ROWS: 20_000,
    MAX_PARTITION_ROWS: 2_000_000,
    MAX_PARTITIONS: 40_000,
    MIN_HOT_KEY_ROWS: 20_000,
    KEEP_SNAPSHOTS: 0,
}

_session_locks: WeakKeyDictionary = WeakKeyDictionary()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the value of a library setting, or its default if unset."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def choose_partition_count(
    spark: SparkSession, num_rows: int, wanted: int | None = None
) -> int:
    """Choose a partition count for ``num_rows`` rows: at least ``wanted``, or else the default.

    The count increases until a partition fits in a task's memory. It is capped because shuffle
    overhead grows quadratically with the count; larger partitions then spill.
    """
    if wanted is not None and wanted < 1:
        raise ValueError(f"the partition count must be at least 1, got {wanted}")
    required_partitions = math.ceil(num_rows / get_setting(spark, MAX_PARTITION_ROWS))
    min_partitions = wanted or _default_partition_count(spark, num_rows)
    return max(
        min_partitions, min(required_partitions, get_setting(spark, MAX_PARTITIONS))
    )


def _default_partition_count(spark: SparkSession, num_rows: int) -> int:
    """Return one partition per core, or fewer for small inputs.

    If adaptive partition coalescing is disabled, use ``spark.sql.shuffle.partitions`` instead.
    """
    aqe_keys = [
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    ]
    if any(spark.conf.get(name).lower() == "false" for name in aqe_keys):
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_useful_partitions = math.ceil(num_rows / get_setting(spark, MIN_PARTITION_ROWS))
    return max(1, min(max_useful_partitions, spark.sparkContext.defaultParallelism))


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit.

    A per-session lock serializes threads, so that none restores another's temporary values.
    """
    with _session_locks.setdefault(spark, threading.RLock()):
        previous = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def fixed_partitioning(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Use the same partition count for every shuffle in a ``with`` block, for iterative jobs.

    One iteration's aggregate is then already co-partitioned for the next one's join. Adaptive query
    execution is disabled: it would lose that partitioning at each checkpoint, and sizes and hot
    keys have been profiled up front. Omitting stage ids from generated class names makes the
    classes identical across iterations, so they are compiled only once. The two-level aggregate
    hash map is disabled because it is meant for low-cardinality keys and only adds overhead with
    one key per page.
    """
    return overridden(
        spark,
        {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
        },
    )
