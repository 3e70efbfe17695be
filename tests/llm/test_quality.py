from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import struct

from linkrank.llm import quality, queries
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text, split
from tests.support import (
    assert_same_rows,
    create_df,
    collect_as_dict,
    get_physical_plan,
    rows,
    read_table_rows,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_quality_metrics(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(words) < 10 or 100 * len(repeated) > 20 * len(words)


def test_quality_metrics_match_brute_force(spark):
    ngram = generate_text(1, 5)
    texts = [
        "a " * 5,
        "a " * 6,
        "a b " * 9,
        "x\n \nx\nx \n \nx\r\nX\nx",
        "<b>5% | $3</b> #*&",
    ]
    texts += [f"{ngram} {generate_text(2, n)} {ngram}" for n in (39, 40)] + [
        f"{ngram} {ngram.upper()}"
    ]
    corpus = [*enumerate(texts), *EDGE_CASE_ROWS]
    scored_df = quality.score_quality(create_documents_df(spark, corpus))
    expected = [(row[0], *brute_force_quality_metrics(row[1])) for row in corpus]
    assert_same_rows(
        rows(scored_df.select("doc_id", *COUNT_COLUMNS, "base_failed")), expected
    )
    for failed, score, kept in rows(scored_df.select("base_failed", "quality", "kept")):
        assert 0 <= score <= 1 and kept == (not failed and score >= 0.5)


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    y_true = np.where(rng.random(30_000) < 0.7, 1, -1)[:, None]
    accuracies = np.array(
        [[0.95, 0.9], [0.9, 0.7], [0.8, 0.85], [0.85, 0.95], [0.5, 0.5]]
    )
    is_correct = rng.random((len(y_true), 5)) < np.where(y_true == 1, *accuracies.T)
    votes = np.where(is_correct, y_true, -y_true) * (rng.random(is_correct.shape) < 0.8)
    schema = ", ".join(f"{name} int" for name in "abcde")
    model = quality.fit_label_model(create_df(spark, votes.tolist(), schema))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.array(list(model.accuracies.values())) == pytest.approx(
        accuracies, abs=0.02
    )
    cases_df = create_df(spark, [(1, 1, 0, 1, -1), (-1, 0, 0, -1, 1)], schema)
    (good_doc_score,), (bad_doc_score,) = rows(
        cases_df.select(model.posterior(struct(*"abcde")))
    )
    assert good_doc_score > 0.99 and bad_doc_score < 0.05


def test_predictions_agree_with_dataset_labels(spark, medium_dataset):
    results_by_id = {
        row[0]: row for row in rows(queries.quality_verdicts(spark, medium_dataset))
    }
    for row in read_table_rows(medium_dataset, "documents"):
        assert results_by_id[row["doc_id"]][1:7] == brute_force_quality_metrics(
            row["text"]
        )
    labels = read_table_rows(medium_dataset, "labels")
    bad, good = (
        [results_by_id[r["doc_id"]][7] for r in labels if r["quality"] == q]
        for q in (0, 1)
    )
    assert np.mean(good) > 0.9 and np.mean(bad) < 0.1


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 15 + n)) for n in range(200)]
    )
    assert all(
        collect_as_dict(
            quality.score_quality(docs_df).select("doc_id", "kept")
        ).values()
    )


def test_text_statistics_plan_has_no_python_udf_or_shuffle(spark, small_dataset):
    plan = get_physical_plan(
        quality.text_statistics(queries.read_table(spark, small_dataset))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_empty_input_returns_no_scores(spark):
    assert rows(quality.score_quality(create_documents_df(spark, []))) == []
