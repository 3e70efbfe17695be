import uuid
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from linkrank.plans.settings import overridden
from linkrank.streaming import aggregates
from tests.support import get_physical_plan, rows, utc

NOON = utc("2025-03-03 12:00")


def make_change_event(
    event_id, change_type="add", src="a", dst="b", offset_minutes=0, delay_hours=0.0
) -> tuple:
    """Build a synthetic link change event with an event time `offset_minutes` after noon."""
    changed_at = NOON + timedelta(minutes=offset_minutes)
    return (
        event_id,
        changed_at,
        changed_at + timedelta(hours=delay_hours),
        change_type,
        src,
        dst,
    )


def test_thin_copies_deduplicates_within_partitions_without_shuffle(spark):
    src_col = when(col("id") % 10_000 == 0, col("id").cast("string")).alias("src")
    deduplicated_df = aggregates.thin_copies(
        spark.range(20_000, numPartitions=2).select(src_col)
    )
    assert sorted(rows(deduplicated_df), key=repr) == [
        ("0",),
        ("10000",),
        (None,),
        (None,),
    ]
    assert "Exchange" not in get_physical_plan(deduplicated_df)
