import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from linkrank.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_same_rows, create_df, rows, read_table_rows


def assert_balanced(
    assignments: list[tuple], corpus: list[tuple], num_shards: int
) -> None:
    contents = [(row[0], (row[1] or "").encode()) for row in corpus]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in contents]
    assert_same_rows([row[:3] for row in assignments], expected)
    shard_bytes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, _, shard, slot in assignments:
        shard_bytes[shard] += size
        slots_by_shard[shard].append(slot)
    assert set(shard_bytes) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_bytes.values()) <= 1.02 * shard_bytes.total() / num_shards + max(
        row[1] for row in assignments
    )


def count_split_groups(assignments: list[tuple], corpus: list[tuple]) -> int:
    shard_by_doc = {row[0]: row[3] for row in assignments}
    shards_by_text = defaultdict(set)
    for doc_id, text, *_ in corpus:
        shards_by_text[text].add(shard_by_doc[doc_id])
    return sum(len(shards) > 1 for shards in shards_by_text.values())


def test_colocates_duplicates_up_to_shard_capacity_regardless_of_layout(spark, request):
    seeds = [0] * 200 + [1 + n // 3 for n in range(120)] + list(range(100, 380))
    corpus = [(n, generate_text(seed, 20)) for n, seed in enumerate(seeds)]
    assignments = rows(sharding.shard_documents(create_documents_df(spark, corpus), 6))
    assert_balanced(assignments, corpus, 6)
    assert count_split_groups(assignments, corpus) == 1
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        rows(sharding.shard_documents(create_documents_df(spark, corpus[::-1]), 6)),
        assignments,
    )


def test_swaps_between_full_shards_reduce_edge_cut(spark):
    rng = random.Random(0)
    corpus = [(n, f"{n:04}") for n in range(800)]
    pairs = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(800) for _ in range(5)
    ]
    links = create_df(spark, [*pairs, (1, None), (2, 5000)], "src bigint, dst bigint")

    def compute_edge_cut_ratio(iterations: int) -> float:
        docs = create_documents_df(spark, corpus)
        assignments = rows(
            sharding.shard_documents(docs, 4, links, max_iterations=iterations)
        )
        assert_balanced(assignments, corpus, 4)
        shard_by_doc = {row[0]: row[3] for row in assignments}
        return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in pairs) / len(pairs)

    assert compute_edge_cut_ratio(0) > 0.6 and compute_edge_cut_ratio(8) < 0.1


def test_assigns_slots_to_all_edge_case_rows(spark):
    assert_balanced(
        rows(sharding.shard_documents(create_documents_df(spark, EDGE_CASE_ROWS))),
        EDGE_CASE_ROWS,
        24,
    )


def test_writes_all_rows_in_slot_order(spark, tmp_path):
    corpus = [
        *[(n, generate_text(n % 30, 20), "web") for n in range(60)],
        *EDGE_CASE_ROWS[:7],
        *EDGE_CASE_ROWS[8:12],
    ]
    sharding.write_shards(
        create_documents_df(spark, corpus), str(tmp_path / "shards"), 3
    )
    written_rows = []
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert shard_rows and [row["slot"] for row in shard_rows] == list(
            range(len(shard_rows))
        )
        written_rows += [
            (row["doc_id"], row["text"], row["source"]) for row in shard_rows
        ]
    assert_same_rows(written_rows, corpus)


def test_document_shards_query_colocates_duplicates(spark, medium_dataset):
    corpus = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_dataset, "documents")
    ]
    assignments = rows(
        queries.document_shards(spark, medium_dataset).drop("law", "grown_shard")
    )
    assert_balanced(assignments, corpus, 24)
    assert count_split_groups(assignments, corpus) == 0


def test_empty_input_returns_no_rows(spark):
    assert rows(sharding.shard_documents(create_documents_df(spark, []))) == []


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="shards"):
        sharding.shard_documents(create_documents_df(spark, []), 0)
