from linkrank.operators.personalized import personalized_ranks
from tests.scaling.traffic import LONG_TITLE_EDGES, LONG_TITLE_BYTES, shuffling
from tests.support import create_edges_df, rows


def test_walk_endpoint_lists_are_not_shuffled_per_link(spark):
    with shuffling(spark) as shuffle_metrics:
        actual = rows(
            personalized_ranks(
                create_edges_df(spark, LONG_TITLE_EDGES), count=3, damping=0.3
            )
        )
    assert len(actual) == 3 * len(dict(LONG_TITLE_EDGES))
    assert shuffle_metrics.bytes < 4 * LONG_TITLE_BYTES
