"""Tests for operator execution: the CLI, physical plans and recovery from executor loss."""

import pytest

from linkrank.llm import frames, queries
from linkrank.llm.__main__ import main
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    get_physical_plan,
    rows,
)


@pytest.fixture
def steps(spark, monkeypatch) -> list[str]:
    """Capture each materialized step's physical plan and simulate executor loss after its write."""
    plans = []
    original_write = frames.as_scratch_table

    def write_with_executor_loss(df):
        plans.append(get_physical_plan(df))
        materialized_df = original_write(df)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(frames, "as_scratch_table", write_with_executor_loss)
    return plans


def test_cli_writes_query_result(spark, small_dataset, tmp_path):
    main(["license_report", small_dataset, str(tmp_path / "report")])
    output_df = spark.read.parquet(str(tmp_path / "report"))
    assert_same_rows(
        rows(output_df), rows(queries.license_report(spark, small_dataset))
    )


def test_clusters_are_unchanged_by_executor_loss_after_each_step(
    spark, small_dataset, request
):
    expected = rows(queries.similar_documents(spark, small_dataset))
    request.getfixturevalue("steps")
    assert_same_rows(rows(queries.similar_documents(spark, small_dataset)), expected)


@pytest.mark.usefixtures("as_if_large")
def test_bucket_comparisons_are_hash_partitioned_by_tile(spark, small_dataset, steps):
    queries.embedding_duplicates(spark, small_dataset)
    assert any("Exchange hashpartitioning(tile#" in plan for plan in steps)


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.source_mix, queries.document_shards]
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, small_dataset, steps, query):
    plans = "\n".join([get_physical_plan(query(spark, small_dataset)), *steps])
    assert not any(
        node in plans for node in ("Python", "Arrow", "Pandas", "Cartesian", "Nested")
    )


def test_keys_are_broadcast_only_within_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "_MAX_BROADCAST_KEYS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert (
        frames.broadcast_if_small(small_df) is not small_df
        and frames.broadcast_if_small(large_df) is large_df
    )
