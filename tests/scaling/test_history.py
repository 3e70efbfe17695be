from linkrank.operators.history import build_validity_periods
from tests.scaling.traffic import LONG_TITLE_EDGES, LONG_TITLE_BYTES, shuffling
from tests.support import create_edges_df, create_df, rows, utc


def test_unchanged_links_are_shuffled_once(spark):
    removed_edge = LONG_TITLE_EDGES[0]
    removed_at = utc("2025-03-03")
    schema = "src string, dst string, changed_at timestamp, change_id bigint, present boolean"
    changes_df = create_df(spark, [(*removed_edge, removed_at, 1, False)], schema)
    with shuffling(spark) as shuffle_metrics:
        actual = rows(
            build_validity_periods(create_edges_df(spark, LONG_TITLE_EDGES), changes_df)
        )
    expected = [
        (*edge, 1, None, removed_at if edge == removed_edge else None)
        for edge in LONG_TITLE_EDGES
    ]
    assert sorted(actual) == sorted(expected)
    assert shuffle_metrics.bytes < 1.5 * LONG_TITLE_BYTES
