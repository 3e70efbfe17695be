import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from linkrank.llm import bpe
from linkrank.llm.frames import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support import create_arrow_table, assert_same_rows, rows

# The toxic term and the credential are synthetic.
CLEAN = [(n, generate_text(n + 10, 80), f"s{n % 4}") for n in range(200)]
TOXIC = [
    (n, f"snarkle {generate_text(n + 10, 60)} snarkle", "s0") for n in range(200, 250)
]
DUPLICATES = [(300, CLEAN[0][1], "s1"), (301, replace_words(CLEAN[1][1], 40), "s2")]
SECRET_ROW = (400, f"{generate_text(900, 30)} password={'q' * 16}", "s0")


@pytest.fixture
def dataset(tmp_path):
    labels = [(row[0], int(row in TOXIC)) for row in CLEAN + TOXIC]
    pq.write_table(
        create_arrow_table(labels, "doc_id bigint, toxic int"),
        tmp_path / "labels.parquet",
    )
    return tmp_path


def test_each_stage_produces_expected_output(spark, dataset):
    docs_df = create_documents_df(
        spark, [*CLEAN, *TOXIC, *DUPLICATES, SECRET_ROW, *EDGE_CASE_ROWS]
    )
    stage_dfs = [docs_df.withColumn("n_chars", length("text").cast("long"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(dataset))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    non_toxic, deduplicated, redacted, mixed = (
        [row[:3] for row in rows(df)] for df in stage_dfs[1:5]
    )
    redacted_row = (400, SECRET_ROW[1].replace("q" * 16, "[REDACTED]"), "s0")
    assert_same_rows(non_toxic, [*CLEAN, *DUPLICATES, SECRET_ROW, *EDGE_CASE_ROWS])
    assert_same_rows(deduplicated, [*CLEAN, SECRET_ROW, *set(EDGE_CASE_ROWS)])
    assert_same_rows(redacted, [*CLEAN, redacted_row, *set(EDGE_CASE_ROWS)])
    assert stage_dfs[3].filter(col("n_chars") != length("text")).isEmpty()
    assert set(mixed) < set(redacted) and len(mixed) > len(set(mixed))
    tokenizer = bpe.load_tokenizer()
    expected = [(row[0], " ".join(tokenizer.encode(row[1]).tokens)) for row in mixed]
    assert_same_rows(rows(stage_dfs[5].select("doc_id", "decoded")), expected)


def test_pipeline_handles_empty_corpus(spark, dataset):
    pq.write_table(create_arrow_table([], SCHEMA), dataset / "documents.parquet")
    tokens_df = corpus_pipeline.run(spark, str(dataset))
    assert (
        tokens_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded"]
        and tokens_df.isEmpty()
    )
