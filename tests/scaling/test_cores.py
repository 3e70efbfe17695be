import pytest

from linkrank.operators.cores import core_numbers
from tests import brute_force
from tests.scaling.traffic import shuffling
from tests.support import create_edges_df, collect_as_dict, make_skewed_graph


def test_cascading_updates_on_grid_do_not_reshuffle_graph_per_page(spark):
    edges = [(f"{x} {y}", f"{x + 1} {y}") for x in range(23) for y in range(24)]
    edges += [(f"{x} {y}", f"{x} {y + 1}") for x in range(24) for y in range(23)]
    with shuffling(spark) as shuffle_metrics:
        actual = collect_as_dict(core_numbers(create_edges_df(spark, edges)))
    assert actual == brute_force.core_numbers(edges)
    assert shuffle_metrics.rows < 18 * len(edges)


@pytest.mark.usefixtures("as_if_large")
def test_core_numbers_match_brute_force_across_ranges_on_skewed_graph(spark):
    edges = make_skewed_graph()
    assert collect_as_dict(
        core_numbers(create_edges_df(spark, edges))
    ) == brute_force.core_numbers(edges)
