import pytest

from linkrank.operators.pagerank import pagerank
from linkrank.plans.checkpoints import as_scratch_table
from tests import brute_force
from tests.scaling.traffic import LONG_TITLE_EDGES, LONG_TITLE_BYTES, shuffling
from tests.support import create_edges_df, collect_as_dict


def test_pagerank_shuffles_materialized_edges_once(spark):
    materialized_edges = as_scratch_table(
        create_edges_df(spark, LONG_TITLE_EDGES).coalesce(1)
    )
    with shuffling(spark) as shuffle_metrics:
        actual = collect_as_dict(pagerank(materialized_edges, 1, num_partitions=2))
    assert actual == pytest.approx(brute_force.pagerank(LONG_TITLE_EDGES, 1))
    assert shuffle_metrics.bytes < 0.7 * LONG_TITLE_BYTES
