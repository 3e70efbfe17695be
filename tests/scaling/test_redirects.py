from linkrank.operators.redirects import follow_redirects
from linkrank.sources.tables import SCHEMAS
from tests.scaling.traffic import LONG_TITLE_EDGES, LONG_TITLE_BYTES, shuffling
from tests.support import create_edges_df, create_df, rows


def test_redirect_resolution_shuffles_links_once(spark):
    old_title = LONG_TITLE_EDGES[0][1]
    redirects_df = create_df(spark, [(old_title, "new")], SCHEMAS["wiki_redirects"])
    with shuffling(spark) as shuffle_metrics:
        actual = rows(
            follow_redirects(create_edges_df(spark, LONG_TITLE_EDGES), redirects_df)
        )
    assert sorted(actual) == sorted(
        (src, "new" if dst == old_title else dst, 1) for src, dst in LONG_TITLE_EDGES
    )
    assert shuffle_metrics.bytes < 1.3 * LONG_TITLE_BYTES
