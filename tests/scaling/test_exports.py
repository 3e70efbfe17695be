from linkrank.jobs.exports import write_numbered_edges
from tests import brute_force
from tests.scaling.traffic import LONG_TITLE_EDGES, LONG_TITLE_BYTES, shuffling
from tests.support import create_edges_df, read_text


def test_titles_are_shuffled_only_to_assign_numeric_ids(spark, tmp_path):
    with shuffling(spark) as shuffle_metrics:
        write_numbered_edges(
            create_edges_df(spark, LONG_TITLE_EDGES), str(tmp_path / "out")
        )
    index_by_page = {
        page: n for n, page in enumerate(brute_force.pages(LONG_TITLE_EDGES))
    }
    expected_lines = [
        f"{index_by_page[src]}\t{index_by_page[dst]}" for src, dst in LONG_TITLE_EDGES
    ]
    assert read_text(tmp_path / "out" / "edges") == sorted(expected_lines)
    assert shuffle_metrics.bytes < 2.6 * LONG_TITLE_BYTES
