from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import passages, queries
from linkrank.llm.words import Tokens, lengths_to_offsets, splitmix64
from linkrank.plans import checkpoints
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    lowercase_ascii,
    generate_text,
    shingles,
    split,
)
from tests.support import assert_same_rows, rows, read_table_rows


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 15), max_size=40), max_size=4), st.integers(1, 8)
)
def test_compact_windows_cover_every_long_subsequence_with_its_min_hash(texts, width):
    hashes = splitmix64(np.array(sum(texts, []), np.uint64))
    offsets = lengths_to_offsets([len(text) for text in texts])
    covered = {
        (first, last, hashes[centre])
        for _, start, centre, stop in passages.compact_windows(
            Tokens(hashes, offsets), width
        ).T
        for first in range(start, centre + 1)
        for last in range(max(centre, first + width - 1), stop)
    }
    assert covered == {
        (first, last, hashes[first : last + 1].min())
        for start, stop in zip(offsets, offsets[1:])
        for first in range(start, stop)
        for last in range(first + width - 1, stop)
    }


def find_exact_duplicate_positions(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Return each (doc_id, position) in a 50-word window that also occurs under a lower id."""
    first_doc_ids, duplicates = {}, set()
    for doc_id in sorted(texts):
        words = split(lowercase_ascii(texts[doc_id]))
        for start in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                duplicates.update((doc_id, pos) for pos in range(start, start + 50))
    return duplicates


def find_near_duplicate_pairs(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Return (doc_id, lower id) pairs that have 50-word windows with Jaccard similarity >= 0.8."""
    words = {doc_id: split(lowercase_ascii(text)) for doc_id, text in texts.items()}
    doc_shingles = {
        doc_id: shingles(doc_words, 5) for doc_id, doc_words in words.items()
    }

    def get_window_shingles(doc_id: int) -> list[set]:
        return [
            shingles(words[doc_id][n : n + 50], 5)
            for n in range(len(words[doc_id]) - 49)
        ]

    return {
        (doc_id, source_id)
        for source_id, doc_id in combinations(sorted(texts), 2)
        if doc_shingles[source_id] & doc_shingles[doc_id]
        and any(
            len(a & b) / len(a | b) >= 0.8
            for a, b in product(
                get_window_shingles(source_id), get_window_shingles(doc_id)
            )
        )
    }


def validate_and_get_covered_positions(
    matches: list[tuple], texts: dict[int, str]
) -> set[tuple[int, int]]:
    """Verify each match's similarity and return the (doc_id, position) pairs covered."""
    for doc_id, start, end, source_id, source_start, source_end, similarity in matches:
        doc_shingles = shingles(split(lowercase_ascii(texts[doc_id]))[start:end], 5)
        source_shingles = shingles(
            split(lowercase_ascii(texts[source_id]))[source_start:source_end], 5
        )
        assert source_id < doc_id and end - start >= 50
        assert (
            similarity
            == len(doc_shingles & source_shingles) / len(doc_shingles | source_shingles)
            >= 0.8
        )
    return {
        (doc_id, pos) for doc_id, start, end, *_ in matches for pos in range(start, end)
    }


def add_surrounding_text(passage: str, seed: int) -> str:
    prefix = generate_text(seed, seed % 37)
    suffix = generate_text(seed + 7000, seed % 23)
    return f"{prefix} open{seed} {passage} close{seed} {suffix}"


@pytest.mark.usefixtures("as_if_large")
def test_detects_only_duplicate_passages_that_meet_min_length(spark):
    cases = {
        "hot": [generate_text(1, 60)] * 60,
        "shortest": [generate_text(10 + n // 2, 50) for n in range(40)],
        "too short": [generate_text(40 + n // 2, 49) for n in range(20)],
        "edited": [
            replace_words(generate_text(60 + n // 2, 150), *[40, 100] * (n % 2))
            for n in range(20)
        ],
        "scrap first": [
            " ".join(generate_text(2, 52).split()[15:37]),
            generate_text(2, 52),
            generate_text(2, 52),
        ],
        "periodic": [f"{generate_text(3, 7)} " * 40] * 2,
    }
    doc_cases = [case for case, case_passages in cases.items() for _ in case_passages]
    texts = {
        n: add_surrounding_text(passage, 1000 + n)
        for n, passage in enumerate(sum(cases.values(), []))
    }
    matches = rows(
        passages.repeated_passages(create_documents_df(spark, texts.items()))
    )
    covered = validate_and_get_covered_positions(matches, texts)
    flagged = defaultdict(set)
    for doc_id, *_ in matches:
        flagged[doc_cases[doc_id]].add(doc_id)
    assert find_exact_duplicate_positions(texts) <= covered
    assert {case: len(ids) for case, ids in flagged.items()} == {
        "hot": 59,
        "shortest": 20,
        "edited": 10,
        "scrap first": 1,
        "periodic": 1,
    }
    assert sum(doc_cases[doc_id] == "edited" for doc_id, _ in covered) == 10 * 150


@pytest.mark.usefixtures("as_if_large")
def test_earlier_excerpts_do_not_mask_duplicate_passages(spark):
    input_passages = []
    for length in range(45, 50):
        words = generate_text(200 + length, 60).split()
        excerpts = [" ".join(words[:length]), " ".join(words[-length:])]
        input_passages += (
            excerpts * (150 if length == 49 else 1) + [" ".join(words)] * 4
        )
    texts = {
        n: add_surrounding_text(passage, 2000 + n)
        for n, passage in enumerate(input_passages)
    }
    matches = rows(
        passages.repeated_passages(create_documents_df(spark, texts.items()))
    )
    assert len(find_exact_duplicate_positions(texts)) == 5 * 3 * 60
    assert validate_and_get_covered_positions(
        matches, texts
    ) == find_exact_duplicate_positions(texts)


def test_detects_near_duplicates_whose_phrases_occur_in_earlier_documents(spark):
    originals = [generate_text(300 + n, 55) for n in range(100)]
    phrases = [
        f" {generate_text(500 + n, 4)} ".join(
            " ".join(text.split()[a : a + 10]) for a in starts
        )
        for n, text in enumerate(originals)
        for starts in (range(0, 50, 10), range(5, 50, 10))
    ]
    input_passages = (
        phrases + originals + [replace_words(text, 27) for text in originals]
    )
    texts = {
        n: add_surrounding_text(passage, 3000 + n)
        for n, passage in enumerate(input_passages)
    }
    matches = rows(
        passages.repeated_passages(create_documents_df(spark, texts.items()))
    )
    assert len(validate_and_get_covered_positions(matches, texts)) == 100 * 55
    assert {(row[0], row[3]) for row in matches} == find_near_duplicate_pairs(texts)


def test_removes_exact_duplicate_passages_from_dataset(spark, medium_dataset):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(medium_dataset, "documents")
    }
    result = rows(queries.deduplicated_passages(spark, medium_dataset))
    matches = [(row[0], *passage.values()) for row in result for passage in row[3]]
    covered = validate_and_get_covered_positions(matches, texts)
    assert find_exact_duplicate_positions(texts) <= covered and sorted(
        row[0] for row in result
    ) == sorted(texts)
    for doc_id, n_removed, _, _, text in result:
        words = split(texts[doc_id])
        assert split(text) == [
            word for n, word in enumerate(words) if (doc_id, n) not in covered
        ]
        assert n_removed == len(words) - len(split(text))


def test_preserves_edge_case_rows_and_matches_end_of_long_text(spark):
    suffix = " ".join(LONG_TEXT.split()[-60:])
    corpus = [
        *EDGE_CASE_ROWS,
        (2**62 + 1, f"Before\t{suffix}\n\nafter "),
        (None, suffix),
    ]
    result_df = passages.remove_repeated_passages(create_documents_df(spark, corpus))
    expected = [(row[0], 0, [], row[1]) for row in (*EDGE_CASE_ROWS, corpus[-1])]
    expected.append((2**62 + 1, 60, [2**62], "Before\tafter "))
    assert_same_rows(rows(result_df.drop("passages")), expected)


def test_empty_input_returns_no_passages(spark):
    assert rows(passages.remove_repeated_passages(create_documents_df(spark, []))) == []


def test_rejects_min_hashes_above_hash_count():
    with pytest.raises(ValueError, match="min_hashes"):
        passages.PassageSearchConfig(hashes=2, min_hashes=3)


def test_prefilter_keeps_only_pairs_with_enough_shared_shingles():
    config = passages.PassageSearchConfig()
    passage, unrelated = np.split(
        splitmix64(np.arange(2 * config.width, dtype=np.uint64)), 2
    )
    sources = [
        np.append(passage[:n], unrelated[n:])
        for n in (config.min_shared, 0, 5, config.width)
    ]
    offsets = lengths_to_offsets([config.width] * len(sources))
    doc_tokens = Tokens(np.tile(passage, 4), offsets)
    source_tokens = Tokens(np.concatenate(sources), offsets)
    assert passages._prefilter_pairs(doc_tokens, source_tokens, config).tolist() == [
        True,
        False,
        False,
        True,
    ]


def test_compared_texts_are_not_retained_in_shared_folder(spark, tmp_path, monkeypatch):
    # Synthetic texts where each pair shares only its final passage.
    texts = [
        " ".join([*(f"w{n}x{pos}" for pos in range(10_000)), generate_text(n // 2, 60)])
        for n in range(20)
    ]
    monkeypatch.setattr(checkpoints, "shared_folder", lambda _: str(tmp_path))
    matches = rows(
        passages.repeated_passages(create_documents_df(spark, enumerate(texts)))
    )
    span = (10_000, 10_060)
    assert sorted(matches) == [(n + 1, *span, n, *span, 1.0) for n in range(0, 20, 2)]
    retained_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert 0 < retained_bytes < sum(map(len, texts)) / 10


def test_deduplicates_every_row_sharing_a_doc_id_despite_earlier_excerpts(spark):
    originals = [generate_text(900 + n, 60) for n in range(3)]
    excerpts = [
        " ".join(text.split()[a:b])
        for text in originals
        for a, b in ((0, 47), (13, 60))
    ]
    earlier_docs = [
        (n, add_surrounding_text(text, 4000 + n))
        for n, text in enumerate(excerpts + originals)
    ]
    later_docs = [(99, f"{text} end{n}") for n, text in enumerate(originals)]
    result_df = passages.remove_repeated_passages(
        create_documents_df(spark, earlier_docs + later_docs)
    )
    modified_df = result_df.filter("n_removed_words > 0").drop("passages")
    assert_same_rows(
        rows(modified_df), [(99, 60, [6 + n], f"end{n}") for n in range(3)]
    )


def test_pruning_keeps_only_contexts_that_add_a_candidate_source():
    input_rows = [
        (7, 4, 30, 40),
        (7, 1, 10, 20),
        (7, 2, 10, 30),
        (7, 3, -5, 50),
        (7, 3, 50, 60),
    ]
    input_rows += [(7, 5, -5, 20), (8, 1, 70, 80), (8, 6, 40, 60)]
    signature, doc_id, before, after = np.array(input_rows, np.int32).T
    windows = dict.fromkeys(
        ("left", "centre", "right"), np.full(len(input_rows), 30, np.int32)
    )
    windows |= {
        "signature": signature,
        "doc_id": doc_id,
        "before": before,
        "after": after,
    }
    contexts = passages._prune_contexts(windows)
    assert contexts["before"].tolist() == [30, 0, 0, -5, 0, -5, 0, 0]
    assert contexts["after"].tolist() == [0, 0, 30, 0, 0, 0, 0, 0]
