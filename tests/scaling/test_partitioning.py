import pytest
from linkrank.operators.partitioning import partition_graph
from linkrank.plans.skew import profile_keys
from tests import brute_force
from tests.scaling.traffic import LONG_TITLE_EDGES, LONG_TITLE_BYTES, shuffling
from tests.support import create_edges_df, rows


def test_titles_are_not_shuffled_with_partition_votes(spark):
    with shuffling(spark) as shuffle_metrics:
        actual = rows(partition_graph(create_edges_df(spark, LONG_TITLE_EDGES), 2))
    assert sorted(page for page, *_ in actual) == brute_force.pages(LONG_TITLE_EDGES)
    assert shuffle_metrics.bytes < 4 * LONG_TITLE_BYTES


def test_hot_key_detection_does_not_shuffle_all_keys(spark):
    pages = spark.range(50_000, numPartitions=2).selectExpr("string(id) AS id")
    with shuffling(spark) as shuffle_metrics:
        assert profile_keys(pages, ["id"]).hot is None
    assert shuffle_metrics.rows < 10_000
