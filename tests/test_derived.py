"""Test link history, category rollups, core numbers and exports against hand-computed and brute-force results."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from linkrank.jobs import exports
from linkrank.operators import categories, cores, history
from linkrank.queries import structure, tables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_edges_df,
    create_df,
    collect_as_dict,
    read_text,
    rows,
    make_skewed_graph,
    utc,
)


def make_chain(prefix: str, length: int) -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{n}" for n in range(length)))


def test_validity_periods_ignore_no_op_changes(spark):
    days = [utc(f"2025-03-0{n + 1}") for n in range(4)]
    edits = [(0, 1, True), (1, 2, True), (1, 3, False), (2, 4, False), (3, 5, True)]
    changes = [
        ("a", "b", days[n], change_id, present) for n, change_id, present in edits
    ]
    schema = "src string, dst string, changed_at timestamp, change_id bigint, present boolean"
    changes_df = create_df(spark, [*changes, ("x", "y", days[0], 9, False)], schema)
    actual = rows(
        history.build_validity_periods(create_edges_df(spark, "ab ab"), changes_df)
    )
    assert_same_rows(
        actual, [("a", "b", 1, None, days[1]), ("a", "b", 2, days[3], None)]
    )


def test_rollup_deduplicates_members_across_paths_and_cycles(spark):
    a, b, c = "category:a", "category:b", "category:c"
    memberships = [(a, b), (b, a), (b, c), (a, "p"), (b, "p"), (c, "unranked")]
    ranks = create_df(spark, [("p", 2.0)], "id string, rank double")
    rollup_df = categories.roll_up(
        ranks, create_df(spark, memberships, "category string, id string")
    )
    assert_same_rows(rows(rollup_df), [(a, 2, 1, 2.0), (b, 2, 1, 2.0), (c, 0, 0, 0.0)])


@pytest.mark.usefixtures("as_if_large")
def test_rollup_handles_deep_hierarchy_with_cycle_and_skewed_category(spark):
    memberships = [
        *make_chain("category:", 20),
        ("category:12", "category:7"),
        ("category:3", "category:3"),
    ]
    memberships += [("category:19", f"p{n}") for n in range(90)] + [
        ("category:5", "p1")
    ]
    rank_by_page = {f"p{n}": n + 0.5 for n in range(80)} | {
        "category:9": 4.0,
        "unfiled": 1.0,
    }
    adjacency = brute_force.build_adjacency(memberships)
    expected = []
    for category in dict(memberships):
        descendants = {
            page
            for child in adjacency[category]
            for page in brute_force.shortest_distances(adjacency, child)
        }
        num_subcategories = sum(
            page.startswith("category:") for page in descendants - {category}
        )
        member_ranks = [
            rank_by_page[page] for page in descendants if page in rank_by_page
        ]
        expected.append(
            (category, num_subcategories, len(member_ranks), sum(member_ranks))
        )
    ranks = create_df(spark, rank_by_page.items(), "id string, rank double")
    rollup_df = categories.roll_up(
        ranks, create_df(spark, memberships, "category string, id string")
    )
    assert_same_rows(rows(rollup_df), expected)


def test_core_numbers_converge_on_long_chains_ladders_and_cycles(spark):
    ladder = [*make_chain("left", 150), *make_chain("right", 150)]
    ladder += [(f"left{n}", f"right{n}") for n in range(150)]
    cycle_with_tail = [
        *make_chain("ring", 100),
        ("ring99", "ring0"),
        ("ring0", "tail0"),
        *make_chain("tail", 3000),
    ]
    edges = [*make_skewed_graph(), *ladder, *cycle_with_tail]
    assert collect_as_dict(
        cores.core_numbers(create_edges_df(spark, edges))
    ) == brute_force.core_numbers(edges)


def test_core_numbers_query_matches_brute_force(spark, medium_dataset):
    expected = brute_force.core_numbers(brute_force.read_web_edges(medium_dataset))
    assert collect_as_dict(structure.core_numbers(spark, medium_dataset)) == expected


def test_triangle_with_tail_has_two_k_shells(spark):
    actual = collect_as_dict(
        cores.core_numbers(create_edges_df(spark, "ab ba bc ca cd de ef zz"))
    )
    assert actual == dict(zip("abcdefz", [2, 2, 2, 1, 1, 1, 0]))


def test_numbered_edges_preserve_duplicates_and_empty_id(spark, tmp_path):
    output_dir = tmp_path / "out"
    exports.write_numbered_edges(
        create_edges_df(spark, ["ba", "ba", ("", "b")]), str(output_dir)
    )
    assert read_text(output_dir / "edges") == ["0\t2", "2\t1", "2\t1"]
    actual = rows(exports.read_numbered_edges(spark, str(output_dir)))
    assert_same_rows(actual, [(0, 2, "", "b", 1), (2, 1, "b", "a", 2)])


def test_writes_interleaved_triangles_to_separately_readable_partitions(
    spark, tmp_path
):
    edges = create_edges_df(spark, "ac ce ea bd df fb ac bb")
    actual = rows(exports.write_partitioned_graph(edges, str(tmp_path / "out"), 2))
    assert_same_rows(actual, [(page, n % 2, 1, 1) for n, page in enumerate("abcdef")])
    assert spark.read.parquet(f"{tmp_path}/out/edges/part=1").count() == 4


def test_wiki_partitions_are_balanced_and_preserve_link_locality(spark, medium_dataset):
    edges = brute_force.wiki_edges(medium_dataset)
    adjacency = brute_force.build_adjacency(edges)
    assignments_df = tables.link_aware_partitioning(spark, medium_dataset)
    partitions = collect_as_dict(assignments_df.select("id", "part"))
    out_links = {
        page: adjacency.get(page, set()) - {page} for page in brute_force.pages(edges)
    }
    local_counts = {
        page: sum(partitions[dst] == partitions[page] for dst in dsts)
        for page, dsts in out_links.items()
    }
    assert_same_rows(
        rows(assignments_df),
        [
            (p, partitions[p], len(dsts), local_counts[p])
            for p, dsts in out_links.items()
        ],
    )
    assert max(Counter(partitions.values()).values()) == math.ceil(len(partitions) / 30)
    assert sum(local_counts.values()) >= 0.45 * sum(map(len, out_links.values()))
