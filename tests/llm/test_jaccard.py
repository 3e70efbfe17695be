import random
from fractions import Fraction

import pytest

from linkrank.llm import buckets, jaccard, queries
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    lowercase_ascii,
    brute_force_components,
    generate_text,
    shingles,
    split,
)
from tests.support import assert_same_rows, rows, read_table_rows


def brute_force_jaccard_clusters(
    corpus: list[tuple], width: int, threshold: str
) -> list[tuple]:
    sets = [shingles(split(lowercase_ascii(row[1])), width) for row in corpus]
    min_jaccard = Fraction(threshold)

    def is_similar(a: int, b: int) -> bool:
        overlap = len(sets[a] & sets[b])
        return overlap > 0 and overlap >= min_jaccard * (
            len(sets[a]) + len(sets[b]) - overlap
        )

    clusters = brute_force_components([row[0] for row in corpus], is_similar)
    return [
        (row[0], len(shingle_set), min_id, degree)
        for row, shingle_set, (degree, min_id) in zip(corpus, sets, clusters)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of borderline near-duplicates, a chain, shared headers and subsets."""
    rng = random.Random(0)
    base = generate_text(1, 120)
    header = generate_text(2, 60)
    texts = [
        replace_words(base, *rng.sample(range(120), n % 4), mark=f"v{n}x")
        for n in range(60)
    ]
    texts += [
        " ".join(generate_text(3, 260).split()[start : start + 200])
        for start in range(0, 60, 6)
    ]
    texts += [f"{header} {generate_text(100 + n, n)}" for n in range(30)]
    texts += [" ".join(generate_text(4, 40).split()[:n]) for n in range(1, 40)]
    texts += [
        base.upper(),
        base.replace(" ", "\n "),
        "two WORDS",
        "ho " * 9,
        "ho " * 50,
    ]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (500, replace_words(LONG_TEXT, 179_000)),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "width, threshold, orders", [(3, "0.9", 3), (5, "0.8", 1), (1, "0.5", 4)]
)
def test_degrees_and_clusters_match_brute_force(spark, width, threshold, orders):
    corpus = make_near_duplicate_corpus()
    clusters_df = jaccard.jaccard_groups(
        create_documents_df(spark, corpus), width, float(threshold), orders, 16
    )
    assert_same_rows(
        rows(clusters_df), brute_force_jaccard_clusters(corpus, width, threshold)
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    texts = [f"{generate_text(1, 300)} visitor {n}" for n in range(200)] + [
        generate_text(1, 300)
    ] * 3
    texts += [
        replace_words(generate_text(1, 300), *range(9, 9 * n, 9)) for n in range(4, 9)
    ]
    layouts = []
    original_compare = buckets._compare_tiles
    monkeypatch.setattr(
        buckets,
        "_compare_tiles",
        lambda *args: layouts.append(args[1]) or original_compare(*args),
    )
    clusters_df = jaccard.jaccard_groups(
        create_documents_df(spark, enumerate(texts)), 3, 0.9, block_size=8
    )
    assert_same_rows(
        rows(clusters_df),
        brute_force_jaccard_clusters(list(enumerate(texts)), 3, "0.9"),
    )
    assert max(rows(layouts[0].select("core_blocks", "loose_blocks"))) == (26, 1)


def test_dataset_clusters_match_brute_force(spark, small_dataset):
    corpus = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_dataset, "documents")
    ]
    actual = rows(queries.similar_documents(spark, small_dataset))
    assert_same_rows(actual, brute_force_jaccard_clusters(corpus, 3, "0.9"))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    docs_df = create_documents_df(
        spark, [(3, text), (2, replace_words(text, 90)), (None, text), *EDGE_CASE_ROWS]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, replace_words(text, 90), "web"), *set(EDGE_CASE_ROWS)]
    assert_same_rows(rows(deduplicated_df.select("doc_id", "text", "source")), expected)


def test_empty_input_returns_no_clusters(spark):
    assert rows(jaccard.jaccard_groups(create_documents_df(spark, []))) == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_groups(create_documents_df(spark, []), threshold=0)
