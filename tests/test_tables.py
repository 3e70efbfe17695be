import pytest
from pyspark.errors import PySparkException
from linkrank.operators.adjacency import (
    adjacency_lists,
    backlink_chunks,
    link_shares,
    outlink_chunks,
)
from linkrank.operators.cleaning import edge_list_edges
from linkrank.sources.tables import write_bucketed_table, write_table
from tests import brute_force
from tests.support import (
    create_edges_df,
    create_lines_df,
    get_physical_plan,
    rows,
    make_skewed_graph,
)

COUNTS_SCHEMA = "id string, n int"


def test_write_table_distinguishes_empty_ids_from_null(spark, tmp_path):
    stored_df = write_table(
        create_edges_df(spark, [("", None)]), str(tmp_path / "edges")
    )
    assert rows(stored_df) == [("", None)]


def test_malformed_line_leaves_no_output_and_allows_retry(spark, tmp_path):
    edges_df = edge_list_edges(
        create_lines_df(spark, ["a\tb"] * 50 + ["cut off"]), strict=True
    )
    with pytest.raises(PySparkException, match="fewer than two fields"):
        write_table(edges_df, str(tmp_path / "edges"))
    assert not (tmp_path / "edges").exists()
    assert rows(write_table(create_edges_df(spark, "ab"), str(tmp_path / "edges"))) == [
        ("a", "b")
    ]


def test_bucket_can_be_read_independently(spark, tmp_path):
    links_df = link_shares(
        create_edges_df(spark, [("école", "a"), ("école", "a"), ("", "a")]), buckets=30
    )
    write_bucketed_table(links_df, str(tmp_path / "links"))
    assert rows(spark.read.parquet(f"{tmp_path}/links/bucket=22")) == [
        ("école", "a", 2, 2, 1.0)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_hub_backlinks_are_split_into_sorted_chunks(spark):
    graph = make_skewed_graph(pages=150)
    expected = [
        (page, start // 16, sorted(sources)[start : start + 16], len(sources))
        for page, sources in brute_force.build_adjacency(
            brute_force.reverse_edges(graph)
        ).items()
        for start in range(0, len(sources), 16)
    ]
    assert sorted(rows(backlink_chunks(create_edges_df(spark, graph), 16))) == expected


@pytest.mark.usefixtures("as_if_large")
def test_adjacency_lists_and_chunks_preserve_edges_of_skewed_graph(spark):
    graph = sorted(make_skewed_graph(pages=150))
    edges_df = create_edges_df(spark, graph[::-1])
    adjacency_rows = sorted(rows(adjacency_lists(edges_df)))
    chunks = sorted(rows(outlink_chunks(edges_df, 16)))
    assert [(src, dst) for src, dsts, _ in adjacency_rows for dst in dsts] == graph
    assert "Union" in get_physical_plan(adjacency_lists(edges_df))
    assert chunks == [
        (src, start // 16, dsts[start : start + 16], out_degree)
        for src, dsts, out_degree in adjacency_rows
        for start in range(0, out_degree, 16)
    ]
