"""Streaming aggregations over link changes for update mode. They also accept batch DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window

from linkrank.functions.columns import stack
from linkrank.functions.times import is_later_by_more_than, period_start
from linkrank.operators.changes import latest_change, usable_changes


def thin_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle or any state.

    Streaming ``dropDuplicates`` has no map-side combine, so a heavily duplicated key would
    otherwise send all of its rows to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def aggregate_link_states(changes: DataFrame) -> DataFrame:
    """Return each edited link's latest change, ``present`` flag and number of ``changes``.

    There is no watermark, because late changes must never be dropped. State therefore grows by
    one id per change.
    """
    return (
        thin_copies(usable_changes(changes))
        .dropDuplicates(["change_id"])
        .groupBy("src", "dst")
        .agg(latest_change().alias("latest"), count("*").alias("changes"))
        .select(
            "src",
            "dst",
            "latest.present",
            "latest.change_id",
            "latest.changed_at",
            "changes",
        )
    )


def aggregate_hourly_activity(
    changes: DataFrame, late_after_hours: int = 1
) -> DataFrame:
    """Count distinct additions, removals, edited pages and late arrivals per UTC hour.

    Streaming does not support exact distinct counts, so each change is expanded into two rows,
    keyed by change id and by edited page. Both are deduplicated in one step and then counted.
    Late changes always update their hour, regardless of the delay.
    """
    is_late = is_later_by_more_than(
        col("received_at"), col("changed_at"), late_after_hours
    )
    dedup_keys = stack(
        [
            {"is_change": True, "subject": col("change_id").cast("string")},
            {"is_change": False, "subject": col("src")},
        ]
    )
    is_change = col("is_change")
    present = col("present")
    hour_start = period_start(col("changed_at"), 60).alias("hour_start")
    return (
        usable_changes(changes)
        .select(hour_start, present, is_late.alias("is_late"), dedup_keys)
        .transform(thin_copies)
        .dropDuplicates(["hour_start", "is_change", "subject"])
        .groupBy("hour_start")
        .agg(
            count_if(is_change & present).alias("adds"),
            count_if(is_change & ~present).alias("removes"),
            count_if(~is_change).alias("pages_edited"),
            count_if(is_change & col("is_late")).alias("late_changes"),
        )
    )


def detect_inlink_bursts(
    changes: DataFrame, min_sources: int = 5, max_delay_hours: int = 24
) -> DataFrame:
    """Find pages that gain links from at least ``min_sources`` pages in a one-hour window.

    The window slides every 15 minutes. Additions that arrive more than ``max_delay_hours`` late
    are ignored, which lets a watermark bound the state. Input must arrive in ``received_at`` order.
    """
    changed_at = col("changed_at")
    received_at = col("received_at")
    is_too_late = is_later_by_more_than(received_at, changed_at, max_delay_hours)
    quarter_hour = period_start(changed_at, 15).alias("quarter")
    additions = thin_copies(
        usable_changes(changes)
        .filter(col("present") & ~is_too_late)
        .select(
            quarter_hour, "dst", "src", (changed_at <= received_at).alias("is_credible")
        )
    )
    # One far-future event time would advance a single watermark past windows that are still open.
    # Spark uses the minimum watermark, so a second one over rows with changed_at <= received_at
    # prevents this. The duplicates introduced by the union are removed by dropDuplicates.
    watermark_delay = f"{max_delay_hours + 1} hours"
    return (
        additions.withWatermark("quarter", watermark_delay)
        .union(
            additions.filter("is_credible").withWatermark("quarter", watermark_delay)
        )
        .select(window("quarter", "1 hour", "15 minutes"), "dst", "src")
        .dropDuplicates(["window", "dst", "src"])
        .groupBy("window", "dst")
        .agg(count("*").alias("sources"))
        .filter(col("sources") >= min_sources)
        .select(col("window.start").alias("window_start"), "dst", "sources")
    )
