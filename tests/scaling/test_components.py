from linkrank.operators import keys
from linkrank.operators.components import weak_components
from tests.scaling.traffic import LONG_TITLE_EDGES, LONG_TITLE_BYTES, shuffling
from tests.support import create_edges_df, collect_as_dict, rows, make_skewed_graph


def test_titles_are_not_shuffled_with_component_labels(spark):
    with shuffling(spark) as shuffle_metrics:
        actual = rows(weak_components(create_edges_df(spark, LONG_TITLE_EDGES)))
    assert {row[1:] for row in actual} == {(min(LONG_TITLE_EDGES)[0], 300)}
    assert shuffle_metrics.bytes < LONG_TITLE_BYTES


def test_surrogate_keys_are_unique_despite_hash_collisions(spark, monkeypatch):
    original_hash = keys._hashed
    monkeypatch.setattr(
        keys, "_hashed", lambda page, n: original_hash(page, n) % (25 << 3 * n)
    )
    pages, edges = keys.assign_surrogate_keys(
        create_edges_df(spark, make_skewed_graph())
    )
    id_by_key = collect_as_dict(pages.select("key", "id"))
    assert sorted(
        (id_by_key[src], id_by_key[dst]) for src, dst in rows(edges)
    ) == sorted(make_skewed_graph())
