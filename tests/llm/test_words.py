import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import buckets, components, words
from tests.llm.corpus import lowercase_ascii, split
from tests.support import create_df, collect_as_dict

TEXTS = st.lists(st.text("aAb é\n\t\x00\u00a0", max_size=60), max_size=6)


def assert_hashes_one_to_one(hashes: list, originals: list) -> None:
    assert len(hashes) == len(originals)
    assert len(set(hashes)) == len(set(originals)) == len(set(zip(hashes, originals)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_tokens_match(texts, width):
    shingles = words.split_words(pa.array(texts, pa.string())).hashed().shingles(width)
    expected = [
        [
            tuple(tokens[n : n + width])
            for n in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in (split(lowercase_ascii(text)) for text in texts)
    ]
    assert list(shingles.lengths) == [len(doc_shingles) for doc_shingles in expected]
    assert_hashes_one_to_one(shingles.values.tolist(), sum(expected, []))


def test_long_word_hashes_depend_on_all_blocks_and_their_order():
    blocks = ["a" * 8, "b" * 8, "c" * 8, "b" * 7, ""]
    long_words = ["x" * 8 + a + b + c for a in blocks for b in blocks for c in blocks]
    hashed = words.split_words(pa.array([" ".join(long_words)])).hashed()
    assert_hashes_one_to_one(hashed.values.tolist(), long_words)


@settings(deadline=None)
@given(TEXTS)
def test_slice_batches_preserves_all_rows(texts):
    batches = words.slice_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], size=40
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 12)), min_size=1, max_size=40))
def test_counts_shared_tokens_for_all_pairs(sets):
    actual = buckets.pairwise_intersection_sizes(
        [np.array(list(tokens), np.int64) for tokens in sets]
    )
    expected = [
        [len(a & b) * (i < j) for j, b in enumerate(sets)] for i, a in enumerate(sets)
    ]
    assert actual.tolist() == expected


def test_intersection_sizes_accumulate_across_matrix_products():
    actual = buckets.pairwise_intersection_sizes(
        [np.arange(n, 5000) for n in range(12)]
    )
    assert actual[0].tolist() == [0, *range(4999, 4988, -1)]


def test_finds_one_root_per_component_for_permuted_chain_and_star(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    pairs = [*zip(chain, chain[1:]), *[(99, leaf) for leaf in range(60, 99)]]
    expected = [0] * 60 + [60] * 40
    links = create_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node bigint, parent bigint"
    )
    assert collect_as_dict(components.find_roots(links)) == {
        n: r for n, r in enumerate(expected) if n != r
    }
    assert components.find_local_roots(100, *np.array(pairs).T).tolist() == expected
