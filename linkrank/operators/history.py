"""Link validity periods for point-in-time graph queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, ceil, col, lit, max_by, when

from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.ordering import with_positions

_EDGE_KEY_COLUMNS = ["src", "dst"]


def build_validity_periods(edges: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Build each pair's validity periods from an edge snapshot and its ``valid_changes``.

    ``period_no`` starts at 1. ``valid_from`` is null for links in the snapshot, and ``valid_to`` is
    null for open periods. The highest change id wins timestamp ties. No task has to hold all changes
    for a frequently edited pair, and unchanged links skip the sort.
    """
    present = col("present")
    order = [asc_nulls_first("changed_at")]
    latest_state = max_by("present", "change_id").alias("present")
    changes = checkpoint(
        valid_changes.groupBy(*_EDGE_KEY_COLUMNS, "changed_at").agg(latest_state)
    )
    changed_keys = (
        changes.select(_EDGE_KEY_COLUMNS).distinct().withColumn("is_edited", lit(True))
    )
    snapshot = checkpoint(
        edges.select(_EDGE_KEY_COLUMNS)
        .distinct()
        .join(changed_keys, _EDGE_KEY_COLUMNS, "left")
    )
    unchanged = snapshot.filter("is_edited IS NULL").selectExpr(
        *_EDGE_KEY_COLUMNS, "1 AS period_no"
    )
    initial_events = snapshot.filter("is_edited").selectExpr(
        *_EDGE_KEY_COLUMNS, "true AS present"
    )
    events = changes.unionByName(initial_events, allowMissingColumns=True)
    events = checkpoint(with_positions(checkpoint(events), _EDGE_KEY_COLUMNS, order))
    lagged = events.selectExpr(
        *_EDGE_KEY_COLUMNS, "position + 1 AS position", "present AS was_present"
    )
    transitions = events.join(lagged, [*_EDGE_KEY_COLUMNS, "position"], "left").fillna(
        {"was_present": False}
    )
    transitions = checkpoint(
        transitions.filter("present != was_present").select(
            *_EDGE_KEY_COLUMNS, "changed_at", present
        )
    )
    return (
        with_positions(transitions, _EDGE_KEY_COLUMNS, order)
        .groupBy(
            *_EDGE_KEY_COLUMNS, ceil(col("position") / 2).cast("int").alias("period_no")
        )
        .agg(
            F.max(when(present, col("changed_at"))).alias("valid_from"),
            F.max(when(~present, col("changed_at"))).alias("valid_to"),
        )
        .unionByName(unchanged, allowMissingColumns=True)
    )
