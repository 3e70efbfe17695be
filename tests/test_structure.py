import random
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest

from linkrank.operators import (
    communities,
    components,
    hosts,
    redirects,
    similarity,
    topics,
)
from linkrank.operators.identities import merge_duplicate_urls
from linkrank.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    HUB,
    assert_same_rows,
    create_edges_df,
    create_df,
    collect_as_dict,
    rows,
    make_skewed_graph,
)

GRAPH = make_skewed_graph()


def make_chain(length: int, prefix: str = "p") -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{n:04d}" for n in range(length + 1)))


def compute_component_sizes(edges) -> dict:
    return {
        (p, min(c)): len(c) for p, c in brute_force.strong_components(edges).items()
    }


@pytest.mark.usefixtures("as_if_large")
class TestSkewedGraph:
    def test_weak_components(self, spark):
        actual = components.weak_components(create_edges_df(spark, GRAPH))
        assert collect_as_dict(actual) == compute_component_sizes(
            GRAPH + brute_force.reverse_edges(GRAPH)
        )

    def test_strong_components(self, spark):
        graph = GRAPH + [
            ("r3", "s1"),
            ("s1", "s2"),
            ("s2", "s1"),
            ("s2", "t1"),
            ("t1", "t1"),
        ]
        actual = components.strong_components(create_edges_df(spark, graph))
        assert collect_as_dict(actual) == compute_component_sizes(graph)

    def test_bow_tie_regions(self, spark):
        actual = collect_as_dict(
            components.bow_tie_regions(create_edges_df(spark, GRAPH))
        )
        assert actual == brute_force.bow_tie(GRAPH)
        assert len(set(actual.values())) == 5

    def test_communities(self, spark):
        labels = brute_force.communities(GRAPH, 3)
        sizes = Counter(labels.values())
        actual = communities.label_propagation(create_edges_df(spark, GRAPH), 3)
        assert collect_as_dict(actual) == {
            (page, label): sizes[label] for page, label in labels.items()
        }

    def test_triangles(self, spark):
        adjacency = brute_force.build_adjacency(
            GRAPH + brute_force.reverse_edges(GRAPH)
        )
        expected = []
        for page, neighbors in adjacency.items():
            is_closed = [
                b in adjacency[a] for a, b in combinations(neighbors - {page}, 2)
            ]
            clustering_coeff = sum(is_closed) / max(len(is_closed), 1)
            expected.append(
                (page, len(neighbors - {page}), sum(is_closed), clustering_coeff)
            )
        assert_same_rows(
            rows(communities.triangle_counts(create_edges_df(spark, GRAPH))), expected
        )

    def test_click_depths(self, spark):
        seeds_by_topic = {"x": ["1", "2", "c1"], "X": ["2", ""], "island": ["i2"]}
        topic_pages = [
            (topic, page.upper())
            for topic, pages in seeds_by_topic.items()
            for page in pages * 2
        ]
        adjacency = brute_force.build_adjacency(GRAPH)
        expected = {}
        for topic, seed in topic_pages:
            for page, depth in brute_force.shortest_distances(
                adjacency, seed.lower()
            ).items():
                candidate = depth, seed.lower()
                expected[topic, page] = min(
                    candidate, expected.get((topic, page), candidate)
                )
        topic_pages_df = create_df(
            spark, topic_pages + [(None, "1"), ("y", "nowhere")], SCHEMAS["topic_pages"]
        )
        actual = topics.compute_click_depths(
            create_edges_df(spark, GRAPH), topic_pages_df
        )
        assert_same_rows(
            rows(actual), [(*key, *nearest) for key, nearest in expected.items()]
        )

    def test_host_ranks_use_cross_host_links(self, spark):
        host_by_page = {
            p: f"site-{len(p) % 3}.test" for p in brute_force.pages(GRAPH) if p != "7"
        }
        urls = [
            (page, f"http://{host.upper()}:80/") for page, host in host_by_page.items()
        ] + [("7", None)]
        host_edges = [
            (host_by_page[a], host_by_page[b]) for a, b in GRAPH if "7" not in (a, b)
        ]
        cross_host_edges = [(a, b) for a, b in host_edges if a != b]
        urls_df = create_df(spark, urls, SCHEMAS["web_urls"])
        actual = hosts.rank_hosts(create_edges_df(spark, GRAPH), urls_df, 2)
        assert collect_as_dict(actual) == pytest.approx(
            brute_force.pagerank(cross_host_edges, 2), rel=1e-9
        )

    def test_merges_many_pages_with_the_same_url(self, spark):
        duplicate_ids = [str(n) for n in range(10, 45)]
        urls = [(page, "http://same.test/") for page in duplicate_ids]
        urls_df = create_df(
            spark, urls + [("1", ""), ("2", ""), ("3", None)], SCHEMAS["web_urls"]
        )
        merged_df = merge_duplicate_urls(create_edges_df(spark, GRAPH), urls_df)
        expected = Counter(
            tuple("10" if page in duplicate_ids else page for page in edge)
            for edge in GRAPH
        )
        assert collect_as_dict(merged_df.groupBy("src", "dst").sum("links")) == expected

    def test_redirects_resolve_to_final_target(self, spark):
        redirect_pairs = [
            ("HUB", "b"),
            ("hub", "A"),
            ("a", "End"),
            ("7", "7"),
            ("3", "File:x"),
        ]
        redirects_df = create_df(
            spark, redirect_pairs + [("end", None)], SCHEMAS["wiki_redirects"]
        )
        actual = Counter()
        for src, dst, link_count in rows(
            redirects.follow_redirects(create_edges_df(spark, GRAPH), redirects_df)
        ):
            actual[src, dst] += link_count
        expected_edges = [
            (src, "end" if dst == HUB else dst)
            for src, dst in GRAPH
            if dst not in ("7", "3")
        ]
        assert actual == Counter(expected_edges)


def test_weak_components_converges_quickly_on_long_path(spark, monkeypatch):
    shortcuts_spy = Mock(wraps=components._take_shortcuts)
    monkeypatch.setattr(components, "_take_shortcuts", shortcuts_spy)
    actual = components.weak_components(create_edges_df(spark, make_chain(3000)))
    assert set(rows(actual.drop("id"))) == {("p0000", 3001)}
    assert shortcuts_spy.call_count < 15


def test_long_cycle_is_one_strong_component(spark):
    graph = (
        make_chain(400)
        + [("p0400", "p0000"), ("p0007", "tail0000")]
        + make_chain(100, "tail")
    )
    assert collect_as_dict(
        components.strong_components(create_edges_df(spark, graph))
    ) == compute_component_sizes(graph)


def test_bow_tie_core_can_exclude_highest_degree_page(spark):
    graph = [(f"in{n}", "star") for n in range(9)] + [
        ("star", f"out{n}") for n in range(9)
    ]
    graph += [("y", "z"), ("z", "y"), ("b", "a"), ("a", "b"), ("a", "in0")]
    assert collect_as_dict(
        components.bow_tie_regions(create_edges_df(spark, graph))
    ) == brute_force.bow_tie(graph)


def test_rank_traps_have_internal_links_and_no_outgoing_links(spark):
    traps_df = components.rank_traps(
        create_edges_df(spark, "ab ba ac ac cd dc dc ae ff")
    )
    assert sorted(rows(traps_df)) == [("c", 2, 3, 2), ("f", 1, 1, 0)]


def test_resolves_long_redirect_chains_and_detects_cycles(spark):
    redirect_pairs = make_chain(600) + [
        ("x", "y"),
        ("y", "z"),
        ("z", "y"),
        ("self", "SELF"),
    ]
    actual = redirects.resolve_redirects(
        create_df(spark, redirect_pairs, SCHEMAS["wiki_redirects"])
    )
    expected = [(f"p{n:04d}", "p0600", 600 - n, False) for n in range(600)]
    expected += [(title, None, None, True) for title in ("x", "y", "z", "self")]
    assert_same_rows(rows(actual), expected)


def make_overlapping_sets() -> dict[str, set[str]]:
    """Generate noisy copies of base sets of widely varying sizes, most with two hubs added."""
    rng = random.Random(5)
    members = [f"m{n}" for n in range(60)] + [""]
    base_sets = [rng.sample(members, size) for size in (2, 3, 4, 6, 9, 17, 33)]
    return {
        f"set {n}": {
            m for m in [*rng.choice(base_sets), HUB, "index"] if rng.random() < 0.9
        }
        for n in range(50)
    }


@pytest.mark.parametrize("limits", [(0.25, 3, 1), (0.8, 1, 5), (1.0, 1, 1)])
def test_find_similar_sets_matches_brute_force(spark, limits):
    sets = make_overlapping_sets()
    sets |= {
        f"{name} twin {n}": sets[name] for name in list(sets)[::5] for n in range(3)
    }
    members_df = create_df(
        spark, [(k, m) for k in sets for m in sets[k]] * 2, "id string, member string"
    )
    actual = similarity.find_similar_sets(members_df, *limits)
    assert_same_rows(rows(actual), brute_force.similar_sets(sets, *limits))


@pytest.mark.usefixtures("as_if_large")
def test_slicing_and_chunking_preserve_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_SLICE_SETS", 3)
    monkeypatch.setattr(similarity, "_CHUNK_MEMBERS", 4)
    sets = make_overlapping_sets()
    actual = similarity.find_cocited_pages(
        create_edges_df(spark, [(m, k) for k in sets for m in sets[k]])
    )
    assert_same_rows(rows(actual), brute_force.similar_sets(sets, 0.25, 3))
