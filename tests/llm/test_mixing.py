import math
from collections import Counter

import pytest

from linkrank.llm import mixing, queries
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text, split
from tests.support import assert_same_rows, rows, read_table_rows

CORPUS = [
    (n, generate_text(n, 5 + n * 7 % 90), "hot" if n % 2 else f"s{n % 14}")
    for n in range(300)
]


def compute_redistributed_targets(
    sizes: Counter, weights: dict, budget: float = 1.0
) -> dict:
    capped = {}
    while True:
        remaining = budget * sizes.total() - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        shares = {
            s: remaining * weights[s] / (total_weight or 1)
            for s in sizes
            if s not in capped
        }
        if not (
            newly_capped := {
                s: 3.0 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
            }
        ):
            return capped | shares
        capped |= newly_capped


def assert_on_target(
    plan: list[tuple], corpus: list[tuple], weights=None, budget=1.0
) -> None:
    doc_sizes = [(doc_id, source, len(split(text))) for doc_id, text, source in corpus]
    assert_same_rows([row[:3] for row in plan], doc_sizes)
    sizes = Counter()
    for _, source, size in doc_sizes:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    default_weights = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }
    for source, target in compute_redistributed_targets(
        sizes, weights or default_weights, budget
    ).items():
        source_rows = [row[2:] for row in plan if row[1] == source]
        rate = target / (sizes[source] or 1)
        for size, source_size, actual_target, copies in source_rows:
            assert (source_size, actual_target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                math.floor(rate) <= copies <= math.ceil(rate) if size else copies == 0
            )
        assert abs(sum(row[0] * row[3] for row in source_rows) - target) <= max(
            row[0] for row in source_rows
        )


@pytest.mark.parametrize(
    "corpus", [CORPUS, CORPUS + EDGE_CASE_ROWS], ids=["plain", "odd"]
)
def test_plan_meets_targets_regardless_of_row_order_and_partitioning(
    spark, request, corpus
):
    plan = rows(mixing.plan_mix(create_documents_df(spark, corpus), (5, 2, 1)))
    assert_on_target(plan, corpus)
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        rows(mixing.plan_mix(create_documents_df(spark, corpus[::-1]), (5, 2, 1))), plan
    )


@pytest.mark.parametrize("budget", [0.3, 10.0])
def test_named_weights_exclude_unlisted_sources(spark, budget):
    corpus = [*CORPUS, (500, "no source", None)]
    weights = Counter({"hot": 1, "s2": 9, None: 1})
    plan = rows(
        mixing.plan_mix(create_documents_df(spark, corpus), dict(weights), budget)
    )
    assert_on_target(plan, corpus, weights, budget)


def test_mix_replicates_rows_according_to_plan(spark):
    docs_df = create_documents_df(spark, CORPUS + EDGE_CASE_ROWS + [CORPUS[1]] * 100)
    mix_df = mixing.mix_sources(docs_df, (5, 2, 1))
    expected_counts = Counter()
    for doc_id, source, size, *_, copies in rows(mixing.plan_mix(docs_df, (5, 2, 1))):
        expected_counts[doc_id, source, size] += copies
    actual = rows(mix_df)
    assert mix_df.columns == docs_df.columns and set(actual) <= set(rows(docs_df))
    assert (
        Counter((row[0], row[2], len(split(row[1]))) for row in actual)
        == expected_counts
    )


def test_dataset_mix_meets_targets(spark, medium_dataset):
    documents = read_table_rows(medium_dataset, "documents")
    corpus = [(row["doc_id"], row["text"], row["source"]) for row in documents]
    mix_df = queries.source_mix(spark, medium_dataset)
    plan_df = mix_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )
    assert_on_target(rows(plan_df), corpus)
    assert mix_df.filter("taken != copies * size").isEmpty()


def test_empty_or_blank_input_returns_empty_mix(spark):
    assert rows(mixing.plan_mix(create_documents_df(spark, []), (1,))) == []
    assert (
        rows(mixing.mix_sources(create_documents_df(spark, EDGE_CASE_ROWS[:3]), (1,)))
        == []
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weight"):
        mixing.plan_mix(create_documents_df(spark, []), (1, -1))
