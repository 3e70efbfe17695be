from collections import Counter

import pytest
from pyspark import StorageLevel

from linkrank.operators import convergence, rank_reports, rank_variants, topics
from linkrank.operators.adjacency import link_shares
from linkrank.operators.pagerank import SCORES_PER_PASS, pagerank
from linkrank.plans import checkpoints
from linkrank.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    HUB,
    assert_same_rows,
    create_edges_df,
    create_df,
    collect_as_dict,
    simulate_executor_loss,
    rows,
    make_skewed_graph,
)

GRAPH = make_skewed_graph()


def close(ranks: dict):
    return pytest.approx(ranks, rel=1e-9)


@pytest.mark.parametrize(
    "edges, iterations, expected",
    [
        ("ab bc ca", 10, {"a": 1.0, "b": 1.0, "c": 1.0}),
        ("ab ac bc ca", 1, {"a": 1.0, "b": 0.575, "c": 1.425}),
        ("ab ac bc ca", 5, {"a": 1.1846890625, "b": 0.6534928516, "c": 1.1618180859}),
        ("ab bc cd", 0, {"a": 1.0, "b": 1.0, "c": 1.0}),
        ("ab bc cd", 3, {"d": 1.0}),
        ("ab bc cd", 4, {}),
        ("da ab ba", 10, {"a": 1.0, "b": 1.1968744043}),
        ("ab ba ac", 10, {"a": 0.4379217651, "b": 0.3387314883, "c": 0.3387314883}),
        ("ab ab ac ba ca", 1, {"a": 1.85, "b": 0.7166666667, "c": 0.4333333333}),
        ("aa ab ba", 10, {"a": 1.2981882733, "b": 0.7018117267}),
        ("", 2, {}),
    ],
)
def test_small_graphs_match_known_ranks(spark, edges, iterations, expected):
    assert collect_as_dict(
        pagerank(create_edges_df(spark, edges), iterations)
    ) == close(expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "options", [{}, {"num_partitions": 7}, {"storage_level": StorageLevel.MEMORY_ONLY}]
)
def test_ranks_are_independent_of_partitioning_and_caching(spark, options):
    ranks_df = pagerank(create_edges_df(spark, GRAPH), 6, **options)
    assert collect_as_dict(ranks_df) == close(brute_force.pagerank(GRAPH, 6))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("storage_level", [None, StorageLevel.MEMORY_ONLY])
def test_pagerank_recovers_from_executor_loss(spark, monkeypatch, storage_level):
    original_checkpoint = checkpoints.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(checkpoints, "checkpoint", checkpoint_with_executor_loss)
    ranks_df = pagerank(create_edges_df(spark, GRAPH), 7, storage_level=storage_level)
    assert collect_as_dict(ranks_df) == close(brute_force.pagerank(GRAPH, 7))


def test_duplicating_all_edges_preserves_ranks(spark):
    ranks_df = pagerank(
        create_edges_df(spark, GRAPH + GRAPH[::-1]),
        3,
        start=2.0,
        reset=0.3,
        damping=0.6,
    )
    assert collect_as_dict(ranks_df) == close(
        brute_force.pagerank(GRAPH, 3, 2.0, 0.3, 0.6)
    )


def test_pagerank_accepts_custom_columns_and_drops_invalid_edges(spark):
    invalid_edges = [(1, None, 1.0), (None, 2, 1.0)]
    invalid_edges += [(1, 3, w) for w in (0.0, -1.0, None, float("nan"), float("inf"))]
    edges_df = create_df(
        spark, [(1, 2, 3.0), (1, 1, 1.0), *invalid_edges], "dst int, src int, w double"
    )
    ranks_df = pagerank(edges_df, 1, src="dst", dst="src", weight="w")
    assert collect_as_dict(ranks_df) == close(
        {"1": 0.15 + 0.85 / 4, "2": 0.15 + 0.85 * 3 / 4}
    )


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_on_link_shares_matches_raw_edges(spark):
    ranks_df = pagerank(
        link_shares(create_edges_df(spark, GRAPH), buckets=30), 2, weight="share"
    )
    assert collect_as_dict(ranks_df) == close(brute_force.pagerank(GRAPH, 2))


@pytest.mark.parametrize("options", [{"iterations": -1}, {"num_partitions": 0}])
def test_invalid_options_are_rejected(spark, options):
    with pytest.raises(ValueError, match="at least"):
        pagerank(create_edges_df(spark, "ab"), **options)


@pytest.mark.usefixtures("as_if_large")
class TestVariantsAroundAHub:
    def test_warm_start_uses_saved_ranks_of_sources_only(self, spark):
        saved_ranks = {HUB: 9.0, "": 0.0, "dead end": 5.0, "gone": 3.0}
        saved_ranks_df = create_df(spark, saved_ranks.items(), "id string, rank double")
        ranks_df = rank_variants.rank_with_warm_start(
            create_edges_df(spark, GRAPH), saved_ranks_df, 2
        )
        assert collect_as_dict(ranks_df) == close(
            brute_force.pagerank(GRAPH, 2, lambda p: saved_ranks.get(p, 1.0))
        )

    def test_trusted_rank_starts_and_resets_on_trusted_pages(self, spark):
        trusted_ids = ["1", "1", "c1", "dead end", "unknown"]
        trusted_df = create_df(spark, zip(trusted_ids), "id string")
        shares_df = rank_variants.compute_trusted_shares(
            create_edges_df(spark, GRAPH), trusted_df, 2
        )
        ranks = brute_force.pagerank(GRAPH, 2)
        trusted_ranks = brute_force.pagerank(
            GRAPH, 2, trusted_ids.__contains__, lambda p: 0.15 * (p in trusted_ids)
        )
        assert_same_rows(
            rows(shares_df),
            [(p, r, trusted_ranks[p], trusted_ranks[p] / r) for p, r in ranks.items()],
        )

    def test_rank_changes_match_independent_runs(self, spark):
        new_edges = make_skewed_graph(seed=1, pages=70) + [(HUB, "new page")]
        changes_df = rank_variants.compute_rank_changes(
            create_edges_df(spark, GRAPH), create_edges_df(spark, new_edges), 3
        )
        old = brute_force.pagerank(GRAPH, 3)
        new = brute_force.pagerank(new_edges, 3)
        expected = [
            (p, old[p], new[p], new[p] / old[p], "both") for p in old.keys() & new
        ]
        expected += [(p, old[p], None, None, "left") for p in old.keys() - new]
        expected += [(p, None, new[p], None, "entered") for p in new.keys() - old]
        assert_same_rows(rows(changes_df), expected)

    def test_normalized_ranks_form_probability_distribution(self, spark):
        adjacency = brute_force.build_adjacency(GRAPH)
        expected = dict.fromkeys(adjacency, 1 / len(adjacency))
        for _ in range(2):
            previous = expected
            expected = dict.fromkeys(adjacency, 0.15 / len(adjacency))
            for page, rank in previous.items():
                for target in adjacency[page] or adjacency:
                    expected[target] += 0.85 * rank / len(adjacency[page] or adjacency)
        ranks = collect_as_dict(
            convergence.normalized_pagerank(create_edges_df(spark, GRAPH), 2)
        )
        assert ranks == close(expected)
        assert sum(ranks.values()) == pytest.approx(1.0)

    def test_contributions_sum_to_rank(self, spark):
        contributors_df = rank_reports.top_contributors(
            create_edges_df(spark, GRAPH), 2, count=100
        )
        ranks = Counter()
        for page, position, _, contribution, _ in rows(contributors_df):
            ranks[page] += 0.85 * contribution + 0.15 * (position == 1)
        assert ranks == close(brute_force.pagerank(GRAPH, 2))

    def test_tied_pages_share_position_and_percentile(self, spark):
        ranks = [
            (f"p{n}", 0.15 + n * 1e-12 if n < 150 else float(n)) for n in range(300)
        ]
        percentiles_df = rank_reports.with_percentiles(
            create_df(spark, ranks, "id string, rank double")
        )
        tied_rows = [(page, rank, 151, 50.0) for page, rank in ranks[:150]]
        untied_rows = [
            (page, rank, 300 - int(rank), (rank + 1) / 3) for page, rank in ranks[150:]
        ]
        assert_same_rows(rows(percentiles_df), tied_rows + untied_rows)


@pytest.mark.parametrize(
    "edges, outcome",
    [("ab ba", {(1, True)}), ("da ab ba", {(3, False)}), ("ab", set())],
)
def test_ranking_stops_at_convergence_or_max_iterations(spark, edges, outcome):
    ranks_df = convergence.rank_until_converged(
        create_edges_df(spark, edges), max_iterations=3
    )
    assert {row[2:] for row in rows(ranks_df)} == outcome


@pytest.mark.parametrize(
    "new, spearman", [([9.0, 5.0, 0.2], -1.0), ([1.0, 1.0, 1.0], None)]
)
def test_compare_rank_runs_computes_spearman_on_common_pages(spark, new, spearman):
    old_ranks_df = create_df(
        spark, zip("abcx", [1.0, 2.0, 3.0, 2.5]), "id string, rank double"
    )
    new_ranks_df = create_df(spark, zip("abc", new), "id string, rank double")
    assert_same_rows(
        rows(rank_reports.compare_rank_runs(old_ranks_df, new_ranks_df)),
        [(3, 1, 0, spearman)],
    )


def test_ranking_does_not_converge_while_pages_are_dropped(spark):
    ranks_df = convergence.rank_until_converged(create_edges_df(spark, "zz ab bc"))
    assert rows(ranks_df) == [("z", 1.0, 4, True)]


def test_trace_continues_after_all_pages_are_dropped(spark):
    trace_df = convergence.trace_iterations(create_edges_df(spark, "ab bc"), 4)
    expected = [(1, 2, 2.0, 1.0, 2.0), (2, 1, 1.0, 1.0, 1.0), (3, 0, 0.0, 0.0, 1.0)]
    assert_same_rows(rows(trace_df), [*expected, (4, 0, 0.0, 0.0, 0.0)])


def test_vanished_pages_reports_drop_iteration_along_chain(spark):
    dropped_df = convergence.vanished_pages(
        create_edges_df(spark, "ab ab bc cd ae zz"), 3
    )
    assert collect_as_dict(dropped_df) == {
        ("a", 1): 3,
        ("b", 2): 1,
        ("e", 2): 0,
        ("c", 3): 1,
    }


def test_topic_ranks_support_multiple_passes(spark):
    topic_names = [f"topic '{n}'" for n in range(SCORES_PER_PASS + 1)]
    topic_rows = [(name, "A") for name in topic_names] + [
        (None, "a"),
        ("x", None),
        ("x", "unknown"),
    ]
    topic_pages_df = create_df(spark, topic_rows, SCHEMAS["topic_pages"])
    scores_df = topics.compute_topic_ranks(
        create_edges_df(spark, "ab ca"), topic_pages_df, 2
    )
    expected = {
        (n, page): s
        for n in topic_names
        for page, s in [("a", 0.15), ("b", 0.85 * 0.15)]
    }
    assert collect_as_dict(scores_df) == close(expected)
