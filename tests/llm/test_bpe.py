import hashlib
import struct

import pytest

from linkrank.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_same_rows, create_df, rows, read_table_rows

EDGE_CASE_TEXTS = [
    "It's 2024: we'll see <|endoftext|> and<|startoftext|>more <|ENDOFTEXT|> '",
    "a \u0301b \u1100 \u1161 ǅ ß ﬁ ½ 中文，テスト \u200b\u3000 \ufeff",
    "\u00a0",
    "\n trailing and leading \r\n",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


def tokenize_with_reference(tokenizer, text: str | None) -> tuple[int, bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return len(ids), struct.pack(f"<{len(ids)}I", *ids), decoded


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_common_words", [0, 300, 1_000_000])
def test_encode_and_decode_match_reference_for_any_max_common_words(
    spark, tokenizer, max_common_words
):
    corpus = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[(100 + n, generate_text(n % 3, 40)) for n in range(20)],
        *EDGE_CASE_ROWS,
    ]
    encoded_df = bpe.encode_texts(
        create_documents_df(spark, corpus), tokenizer, max_common_words
    )
    expected = [(row[0], *tokenize_with_reference(tokenizer, row[1])) for row in corpus]
    assert_same_rows(rows(bpe.decode_tokens(encoded_df, tokenizer)), expected)


def test_token_digests_match_reference(spark, tokenizer, small_dataset):
    expected = []
    for row in read_table_rows(small_dataset, "documents"):
        n_tokens, ids, decoded = tokenize_with_reference(tokenizer, row["text"])
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode()))
        expected.append((row["doc_id"], n_tokens, *digests))
    assert_same_rows(rows(queries.token_digests(spark, small_dataset)), expected)


def test_decode_skips_unknown_and_null_token_ids(spark, tokenizer):
    ids = struct.pack("<3I", 320, 4_000_000_000, 49407)
    encoded_df = create_df(
        spark, [(ids, "old"), (None, "old")], "token_ids binary, decoded string"
    )
    actual = rows(bpe.decode_tokens(encoded_df, tokenizer))
    assert_same_rows(actual, [(ids, "a</w> <|endoftext|>"), (None, "")])


def test_empty_input_returns_no_tokens(spark, tokenizer):
    assert (
        rows(bpe.encode_texts(create_documents_df(spark, []), tokenizer, decode=True))
        == []
    )


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        bpe.encode_texts(
            create_documents_df(spark, []), bpe.load_tokenizer("byte_bpe_50k.json")
        )
