import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkrank.llm import queries, toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_as_dict,
    rows,
    read_table_rows,
)

# Synthetic insults, and a synthetic threat bigram whose individual words are non-toxic.
INSULTS = ["blorfing", "snarkle", "Grizzlewit"]
THREAT = "vanish now"


def create_labels_df(spark, labels):
    return create_df(spark, labels, "doc_id bigint, toxic int")


def generate_text_with_phrases(seed: int, phrases: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 100).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    insult_texts = [generate_text_with_phrases(n, INSULTS) for n in range(60)]
    threat_texts = [
        generate_text_with_phrases(100 + n, [THREAT] * 3) for n in range(60)
    ]
    near_duplicates = [
        replace_words(insult_texts[0], n % 100, mark=f"v{n}x") for n in range(300)
    ]
    clean_texts = [
        generate_text_with_phrases(1000 + n, ["vanish later", "even now"])
        for n in range(900)
    ]
    texts = [*insult_texts, *threat_texts, *near_duplicates, *clean_texts]
    labels = [(n, int(n < 420)) for n in range(len(texts))]
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, 0),
        (1, 1),
        (-5, 1),
        (-4, 0),
        (9001, 0),
        (77_777, 1),
    ]
    docs = create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    return toxicity.fit_toxicity(
        docs, create_labels_df(spark, labels + edge_case_labels)
    )


def test_detects_toxic_words_phrases_and_variants_in_unseen_text(spark, model):
    toxic_phrases = [
        INSULTS,
        [THREAT] * 4,
        ["BLORFINGLY", "snarkles!", "grizzlewitted", "snarkled"],
    ]
    texts = [
        generate_text_with_phrases(5000 + n, phrases)
        for n, phrases in enumerate(toxic_phrases)
    ]
    texts += [
        generate_text_with_phrases(6000 + n, ["vanish later", "even now"] * (n % 3))
        for n in range(100)
    ]
    texts.append(generate_text(0, 100))
    scores = collect_as_dict(
        toxicity.score_toxicity(create_documents_df(spark, enumerate(texts)), model)
    )
    assert [n for n in sorted(scores) if scores[n] >= toxicity.THRESHOLD] == [0, 1, 2]


def test_drops_long_text_with_toxic_suffix_and_keeps_edge_case_rows(spark, model):
    long_toxic_row = (
        1,
        f"{generate_text(7, 150_000)} {' '.join(generate_text_with_phrases(n, INSULTS * 20) for n in range(200))}",
    )
    docs = create_documents_df(spark, [*EDGE_CASE_ROWS, long_toxic_row])
    assert all(
        0 <= score <= 1 for _, score in rows(toxicity.score_toxicity(docs, model))
    )
    assert_same_rows(
        rows(toxicity.drop_toxic(docs, model)),
        rows(create_documents_df(spark, EDGE_CASE_ROWS)),
    )


@pytest.mark.parametrize("marked, score", [([], 0.5), ([(9001, 0), (9002, 0)], 0.25)])
def test_scores_are_constant_when_a_class_is_missing(spark, marked, score):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, create_labels_df(spark, marked))
    )
    assert_same_rows(rows(scored_df), [(row[0], score) for row in EDGE_CASE_ROWS])


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    fitted_model = toxicity.fit_toxicity(docs, create_labels_df(spark, [(1, 1)]))
    assert rows(toxicity.score_toxicity(docs, fitted_model)) == []


@pytest.mark.usefixtures("as_if_large")
def test_pruned_model_respects_max_ngrams(spark):
    docs = create_documents_df(
        spark,
        [(n, generate_text_with_phrases(n, INSULTS * (n % 2))) for n in range(200)],
    )
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(200)])
    pruned_model = toxicity.fit_toxicity(
        docs, labels_df, max_examples=150, max_ngrams=40
    )
    assert all(
        0 < len(pruned_model.tables.value[kind]) <= 40
        for kind in ("stems", "words", "bigrams")
    )
    scores = collect_as_dict(toxicity.score_toxicity(docs, pruned_model))
    assert all((score >= toxicity.THRESHOLD) == n % 2 for n, score in scores.items())


def test_predicts_held_out_labels_without_leakage(spark, medium_dataset, tmp_path):
    labels = read_table_rows(medium_dataset, "labels")
    held_out = [row for row in labels if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1]
    predictions = {
        row[0]: row for row in rows(queries.toxicity_scores(spark, medium_dataset))
    }
    clean_preds, toxic_preds = (
        [predictions[r["doc_id"]][3] for r in held_out if r["toxic"] == t]
        for t in (0, 1)
    )
    assert all(predictions[row["doc_id"]][1] == (row in held_out) for row in labels)
    assert np.mean(toxic_preds) > 0.5 and np.mean(clean_preds) < 0.02

    for row in held_out:
        row["toxic"] = 1 - row["toxic"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dataset}/documents.parquet")
    assert_same_rows(
        rows(queries.toxicity_scores(spark, str(tmp_path))), list(predictions.values())
    )
