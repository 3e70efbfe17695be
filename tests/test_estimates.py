"""Test approximate and ML-based results against exact values or held-out data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkrank.operators import centrality, embeddings, personalized, spam
from linkrank.queries import profiles, reports
from linkrank.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    create_edges_df,
    create_df,
    collect_as_dict,
    rows,
    make_skewed_graph,
)

GRAPH = make_skewed_graph()


def test_approx_distinct_referrers_within_tolerance(spark, medium_dataset):
    edges = brute_force.wiki_edges(medium_dataset)
    link_counts = Counter(dst for _, dst in edges)
    referrer_counts = Counter(dst for _, dst in set(edges))
    actual = collect_as_dict(profiles.approx_distinct_referrers(spark, medium_dataset))
    assert set(actual) == set(link_counts.items())
    for (page, count), estimate in actual.items():
        assert 1 <= estimate <= count
        assert estimate == pytest.approx(referrer_counts[page], rel=0.05, abs=1)


def test_approx_rank_quantiles_within_tolerance(spark, medium_dataset):
    ranks = sorted(
        brute_force.pagerank(brute_force.wiki_edges(medium_dataset), 5).values()
    )
    actual = collect_as_dict(reports.approx_rank_quantiles(spark, medium_dataset))
    assert list(actual) == list(range(1, 100))
    for pct, rank in actual.items():
        positions = np.flatnonzero(np.isclose(ranks, rank, rtol=1e-9, atol=0)) + 1
        assert (
            np.abs(positions - pct * len(ranks) / 100).min() <= 0.001 * len(ranks) + 1
        )


def assert_close_centralities(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    assert all(actual[page] == 0 for page in expected if expected[page] == 0)
    relative_errors = [
        abs(actual[page] / expected[page] - 1) for page in expected if expected[page]
    ]
    assert np.quantile(relative_errors, 0.98) < 0.12


@pytest.mark.usefixtures("as_if_large")
def test_harmonic_centrality_within_tolerance_on_skewed_graph(spark):
    actual = collect_as_dict(
        centrality.harmonic_centrality(create_edges_df(spark, GRAPH))
    )
    assert_close_centralities(actual, brute_force.harmonic_centrality(GRAPH))


def assert_complete_top_k(actual: dict, edges, k: int) -> None:
    adjacency = brute_force.build_adjacency(edges)
    reachable_counts = {
        src: len(brute_force.shortest_distances(adjacency, src)) - 1
        for src in adjacency
    }
    assert Counter(src for src, _ in actual) == {
        s: min(k, n) for s, n in reachable_counts.items() if n
    }


def test_personalized_top_k_is_complete_for_hub_and_chain(spark):
    edges = [("s", "h"), *[("h", f"p{n}") for n in range(300)]]
    edges += [(f"p{n}", f"p{n}") for n in range(300)] + [
        (str(n), str(n + 1)) for n in range(14)
    ]
    actual = collect_as_dict(
        personalized.personalized_ranks(create_edges_df(spark, edges), damping=0.5)
    )
    assert_complete_top_k(actual, edges, 10)


def test_embeddings_are_independent_of_salting_and_row_order(spark, request):
    unsalted = collect_as_dict(
        embeddings.page_embeddings(create_edges_df(spark, GRAPH), 4, 2)
    )
    request.getfixturevalue("as_if_large")
    salted = collect_as_dict(
        embeddings.page_embeddings(create_edges_df(spark, GRAPH[::-1]), 4, 2)
    )
    assert sorted(salted) == brute_force.pages(GRAPH)
    assert all(
        salted[page] == pytest.approx(vector, abs=1e-6)
        for page, vector in unsalted.items()
    )


def test_spam_labels_require_majority_vote(spark):
    # Synthetic assessor votes.
    votes = {
        "a": [True, True, False],
        "b": [True, False, None],
        "c": [None],
        "d": [False, None],
    }
    vote_rows = [(page, "assessor", vote) for page in votes for vote in votes[page]]
    labels_df = spam.compute_majority_labels(
        create_df(spark, vote_rows, SCHEMAS["spam_labels"])
    )
    assert collect_as_dict(labels_df) == {"a": True, "d": False}


def test_page_label_does_not_leak_into_own_features(spark):
    labels_df = create_df(
        spark, [("a", True), ("x", False)], "id string, label boolean"
    )
    features_df = spam.build_link_features(
        create_edges_df(spark, "aa ab ba xx xy yx"), labels_df
    )
    nearby_spam = collect_as_dict(features_df.select("id", "nearby_spam"))
    assert nearby_spam["y"] < nearby_spam["a"] == nearby_spam["x"] < nearby_spam["b"]


def test_single_class_labels_yield_constant_spam_score(spark):
    labels_df = create_df(
        spark, [("a", False), ("elsewhere", True)], "id string, label boolean"
    )
    assert collect_as_dict(
        spam.compute_spam_scores(create_edges_df(spark, "ab"), labels_df)
    ) == {"a": 1 / 3, "b": 1 / 3}


def assert_complete_suggestions(actual: list[tuple], edges, k: int) -> None:
    adjacency = brute_force.build_adjacency(edges)
    all_targets = {dst for _, dst in edges}
    suggestions_by_src = {src: [] for src, _ in edges}
    for src, dst, position, score, *_ in sorted(actual, key=lambda row: row[2]):
        suggestions_by_src[src].append((dst, position, score))
    for src, suggestions in suggestions_by_src.items():
        candidates = all_targets - adjacency[src] - {src}
        targets, positions, scores = zip(*suggestions) if suggestions else ((), (), ())
        assert (
            len(candidates.intersection(targets))
            == len(targets)
            == min(k, len(candidates))
        )
        assert list(positions) == list(range(1, len(positions) + 1))
        assert list(scores) == sorted(scores, reverse=True)


def make_hub_graph() -> list[tuple[str, str]]:
    """Build a graph where 40 pages link to subsets of four overlapping hubs and popular pages."""
    rng = random.Random(0)
    hub_targets = [
        rng.sample(range(400), out_degree) for out_degree in (150, 190, 230, 270)
    ]
    edges = [
        (f"index{n}", f"t{t}") for n, targets in enumerate(hub_targets) for t in targets
    ]
    for n in range(40):
        edges += [(f"s{n}", f"index{i}") for i in rng.sample(range(4), n % 5)]
        edges += [(f"s{n}", f"t{t}") for t in range(30) if rng.random() < 0.8 / (t + 1)]
    return edges


def brute_force_link_scores(edges) -> dict[str, dict[str, float]]:
    """Fit weights for the two-hop path and reciprocity features, then score all candidate links."""
    outlinks = {
        page: targets - {page}
        for page, targets in brute_force.build_adjacency(edges).items()
    }
    inlinks = brute_force.build_adjacency(brute_force.reverse_edges(edges))
    sources = {src for src, _ in edges}
    two_hop = [
        (s, t, len(outlinks[m]) ** -0.5)
        for s in sources
        for m in outlinks[s]
        for t in outlinks[m]
    ]
    reciprocal = [
        (s, t, len(outlinks[t]) ** -0.5)
        for t in outlinks
        if inlinks[t]
        for s in outlinks[t] & sources
    ]
    scores = {
        s: {t: len(inlinks[t]) / len(sources) for t in inlinks if inlinks[t]}
        for s in sources
    }
    for features in (two_hop, reciprocal):
        weight = sum(x for s, t, x in features if t in outlinks[s]) / (
            sum(x * x for *_, x in features) or 1
        )
        for src, dst, value in features:
            scores[src][dst] += weight * value
    return {
        s: {t: v for t, v in scores[s].items() if t not in outlinks[s] | {s}}
        for s in sources
    }
