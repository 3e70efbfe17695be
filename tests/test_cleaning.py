import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from linkrank.operators import audits, cleaning
from tests.support import (
    create_df,
    collect_as_dict,
    create_lines_df,
    get_physical_plan,
    rows,
)

MALFORMED = "malformed"

# Synthetic test cases: (input line, expected edge-list edge, expected wiki-dump edge).
LINES = [
    ("a\tb", ("a", "b"), ("a", "b")),
    ("A\tB", ("A", "B"), ("a", "b")),
    ("a\tb\t\t", ("a", "b"), ("a", "b")),
    ("a\tb\tc", ("a", "b"), None),
    ("a\t\tb", ("a", ""), None),
    ("\tb", ("", "b"), ("", "b")),
    (" a\tb ", (" a", "b "), (" a", "b ")),
    ("a\t", MALFORMED, None),
    ("a b", MALFORMED, None),
    ("\t", MALFORMED, None),
    ("", MALFORMED, None),
    ("# note", None, None),
    ("#a\tb", None, ("#a", "b")),
    (" #a\tb", (" #a", "b"), (" #a", "b")),
    ("a\tFile:X", ("a", "File:X"), None),
    ("a\tCategory:X", ("a", "Category:X"), None),
    ("Category:X\ta", ("Category:X", "a"), ("category:x", "a")),
    ("a\t\x85", ("a", "\x85"), ("a", "\x85")),
    ("a\tb\t\u2028", ("a", "b"), None),
    ("ÉCOLE\tΟΔΟΣ", ("ÉCOLE", "ΟΔΟΣ"), ("école", "οδος")),
    ("ΟΔΟΣ\tİ", ("ΟΔΟΣ", "İ"), ("οδος", "i\u0307")),
]


@pytest.fixture
def lines(spark):
    return create_lines_df(spark, [line for line, _, _ in LINES])


def enumerate_valid_edges(edges) -> list[tuple]:
    return [(n, *edge) for n, edge in enumerate(edges) if isinstance(edge, tuple)]


def test_edge_list_preserves_raw_ids(lines):
    assert rows(cleaning.edge_list_edges(lines)) == enumerate_valid_edges(
        edge for _, edge, _ in LINES
    )


def test_wiki_edges_returns_lowercased_article_links(lines):
    assert rows(cleaning.wiki_edges(lines)) == enumerate_valid_edges(
        edge for _, _, edge in LINES
    )


def test_malformed_lines_are_quarantined_unchanged(lines):
    expected = [(line,) for line, edge, _ in LINES if edge == MALFORMED]
    assert rows(cleaning.malformed_lines(lines).select("line")) == expected


@pytest.mark.parametrize("bad", [line for line, edge, _ in LINES if edge == MALFORMED])
def test_strict_parsing_raises_on_malformed_line_even_for_count(spark, bad):
    with pytest.raises(PySparkException, match="fewer than two fields"):
        cleaning.edge_list_edges(
            create_lines_df(spark, ["a\tb", bad]), strict=True
        ).count()


def test_strict_parsing_accepts_comments_without_tabs(spark):
    assert (
        cleaning.edge_list_edges(
            create_lines_df(spark, ["#", "a\tb"]), strict=True
        ).count()
        == 1
    )


def test_keep_categories_retains_category_links(spark):
    targets = [
        "Category:X",
        "CATEGORY:a: b",
        ":Category:X",
        "Category talk:X",
        "File:X",
        "b",
    ]
    dump_df = create_lines_df(spark, [f"a\t{target}" for target in targets])
    targets_df = cleaning.wiki_edges(dump_df, keep_categories=True).select("dst")
    assert rows(targets_df) == [("category:x",), ("category:a: b",), ("b",)]


def test_parses_only_plain_decimals_as_weights(spark):
    weight_by_suffix = {
        "": 1.0,
        "\t0.25": 0.25,
        "\t2\tx": 2.0,
        "\t0": 0.0,
        "\t\t3": 1.0,
        "\t1234567890": 1.0,
    }
    weight_by_suffix |= dict.fromkeys(
        ["\t-1", "\tNaN", "\t0,5", "\t 2", "\t2.", "\t2\u2028"], 1.0
    )
    edges = cleaning.weighted_edge_list_edges(
        create_lines_df(spark, [f"5\t7{suffix}" for suffix in weight_by_suffix])
    )
    assert rows(edges.select("weight")) == [
        (weight,) for weight in weight_by_suffix.values()
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("\t\t#:aAΣİ é\U0001f600\x85\u2028", max_size=8), min_size=100))
def test_parsing_matches_python_split_for_arbitrary_lines(spark, texts):
    raw_fields = [text.rstrip("\t").split("\t") for text in texts]
    lowercase_fields = [text.lower().rstrip("\t").split("\t") for text in texts]
    expected_web = [
        len(f) >= 2 and not f[0].startswith("#") and tuple(f[:2]) for f in raw_fields
    ]
    expected_wiki = [
        len(f) == 2 and ":" not in f[1] and tuple(f) for f in lowercase_fields
    ]
    assert rows(
        cleaning.edge_list_edges(create_lines_df(spark, texts))
    ) == enumerate_valid_edges(expected_web)
    assert rows(
        cleaning.wiki_edges(create_lines_df(spark, texts))
    ) == enumerate_valid_edges(expected_wiki)


def test_wiki_cleaning_avoids_shuffle_and_lowercases_each_title_once(
    spark, small_dataset
):
    dump_df = spark.read.parquet(f"{small_dataset}/wiki_link_lines.parquet")
    plan = get_physical_plan(
        cleaning.wiki_edges(dump_df).select("src", "dst").filter("src IS NOT NULL")
    )
    assert "Exchange" not in plan
    assert plan.count("lower(") == 2
    assert "ReadSchema: struct<line:string>" in plan


def test_problem_lines_are_classified(spark):
    crawl_df = create_lines_df(spark, ["\t\t", " ", "\tb", "a\t\tc", "a\tb", "#"])
    assert rows(audits.edge_list_problems(crawl_df).drop("line")) == [
        (0, "blank", True),
        (1, "one_field", True),
        (2, "empty_id", False),
        (3, "empty_id", False),
    ]


def test_every_wiki_line_has_one_outcome(spark):
    dump_df = create_df(
        spark, [("s", line) for line, _, _ in LINES], "shard string, line string"
    )
    assert rows(audits.wiki_line_outcomes(dump_df)) == [("s", 21, 5, 3, 1, 1, 11)]


def test_missing_pages_excludes_line_and_redirect_source_titles(spark):
    dump_df = create_lines_df(
        spark, ["a\tB", "a\tc", "a\td", "x\tD", "a\td", "b", "a\ta "]
    )
    redirects_df = create_df(spark, [("C", None)], "from_title string, to_title string")
    assert collect_as_dict(audits.missing_pages(dump_df, redirects_df)) == {
        ("d", 3): 2,
        ("a ", 1): 1,
    }
