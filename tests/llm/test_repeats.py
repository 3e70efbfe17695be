from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from linkrank.llm import passages, repeats
from linkrank.llm.words import splitmix64
from tests.llm.corpus import create_documents_df, generate_text
from tests.scaling.traffic import shuffling
from tests.support import create_df, rows

SCHEMA = "key bigint, doc_id bigint, is_open boolean"


@pytest.mark.parametrize("asking", [None, "is_open"])
def test_keeps_all_rows_for_keys_repeated_by_higher_doc_id(spark, asking):
    rng = np.random.default_rng(0)
    rows_by_key = defaultdict(list)
    keys = splitmix64(rng.integers(0, 2000, 2000).view(np.uint64)).view(np.int64)
    input_rows = [
        (key, int(rng.integers(-2, 2)), rng.random() < 0.5) for key in keys.tolist()
    ]
    for row in input_rows:
        rows_by_key[row[0]].append(row)
    expected = [
        row
        for group in rows_by_key.values()
        if any(
            doc_id > min(group)[1] and (is_open or not asking)
            for _, doc_id, is_open in group
        )
        for row in group
    ]
    df = create_df(spark, input_rows, SCHEMA).repartition(3)
    result_df = repeats.repeated_rows(df, iter, SCHEMA, "key", 7, asking)
    assert sorted(rows(result_df)) == sorted(expected)


def test_hot_key_is_distributed_across_buckets_without_losing_rows(spark):
    hot_key_rows = [(5, doc_id, True) for doc_id in range(1, 701)]
    batch = pa.record_batch({"key": [5] * 700, "doc_id": range(700)})
    assert (
        max(map(len, repeats._pack_by_bucket(batch, "key", 7)["key"].to_pylist()))
        <= 8 * 101
    )
    unskewed_df = create_df(spark, [(5, 0, False), (6, 0, True)], SCHEMA)
    df = create_df(spark, hot_key_rows, SCHEMA).union(unskewed_df)
    result_df = repeats.repeated_rows(df, iter, SCHEMA, "key", 7, "is_open")
    assert sorted(rows(result_df)) == [(5, 0, False), *hot_key_rows]


def test_small_integers_are_packed_into_fewer_bytes():
    keys = splitmix64(np.arange(1000, dtype=np.uint64)).view(np.int64)
    batch = pa.record_batch({"key": keys, "doc_id": range(1000), "variant": [0] * 1000})
    packed = repeats._pack_by_bucket(batch, "key", 7)
    sizes = [sum(map(len, packed[name].to_pylist())) for name in batch.schema.names]
    assert sizes == [8000, 2000, 1000]


def test_mixed_width_integers_round_trip_in_one_bucket(spark):
    ids = [0, 255, 256, 2**16, 2**32 - 1, 2**32, 2**63 - 1, -1, -(2**63)]
    input_rows = [(5, doc_id, doc_id % 2 == 0) for doc_id in ids]
    df = reduce(
        DataFrame.union,
        [create_df(spark, [row], SCHEMA).coalesce(1) for row in input_rows],
    )
    assert sorted(rows(repeats.repeated_rows(df, iter, SCHEMA, "key", 7))) == sorted(
        input_rows
    )


def test_unique_windows_are_not_shuffled_as_individual_rows(spark):
    # Synthetic texts with no shared words, plus one duplicate pair.
    texts = [" ".join(f"w{n}x{pos}" for pos in range(2000)) for n in range(50)]
    docs_df = create_documents_df(
        spark, enumerate([*texts, generate_text(1, 60), generate_text(1, 60)])
    )
    with shuffling(spark) as shuffle_metrics:
        matches = rows(passages.repeated_passages(docs_df))
    assert matches == [(51, 0, 60, 50, 0, 60, 1.0)]
    assert shuffle_metrics.rows < 2000
