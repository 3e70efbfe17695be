"""All credentials and account numbers in these tests are synthetic or published examples."""

import hashlib
import random
import re
import zlib

import pytest

from linkrank.llm import checksums, queries, secrets
from linkrank.llm.secret_rules import FORMAT_RULES, GENERIC_RULES
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, collect_as_dict, rows, read_table_rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def scan_without_prefilter(text: str | None) -> list[tuple]:
    matches = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


def encode_base_n(value: int, alphabet: str, length: int) -> str:
    return "".join(
        alphabet[value // len(alphabet) ** n % len(alphabet)]
        for n in reversed(range(length))
    )


def make_crc32_token(prefix: str) -> str:
    body = "MadeUp" * 5
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)


def wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum), checksums.BASE58, 111)


SECRETS_WITH_CHECKSUM = {
    "github": make_crc32_token("ghp_"),
    "npm": make_crc32_token("npm_"),
    "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    "nostr_key": "nsec1vl029mgpspedva04g90vltkh6fvh240zqtv9k0t9af8935ke9laqsnlfe5",
    "wallet_key": wallet_key(),
    "iban": "IBAN: GB82 WEST 1234 5698 7654 32",
    "card": "4111 1111 1111 1111",
}
SECRETS_WITHOUT_CHECKSUM = {
    "jwt": "eyJhbGciOiJIUzI1NiJ9.e30." + "X" * 43,
    "github_fine_grained": "github_pat_" + "X" * 82,
    "gitlab": "glpat-" + "X" * 20,
    "google_api": "AIza" + "X" * 35,
    "hugging_face": "hf_" + "X" * 34,
    "pypi": "pypi-AgE" + "X" * 60,
    "sendgrid": f"SG.{'X' * 22}.{'X' * 43}",
    "slack": "xoxb-0000000000-" + "X" * 24,
    "stripe": "sk_live_" + "X" * 24,
    "temporary_access": "ASIA" + "X" * 16,
    "authorization": "Authorization: Bearer " + "X" * 20,
    "url_password": "://user:madeup@",
    "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{'X' * 64}\n-----END RSA PRIVATE KEY-----",
}


def spans(secrets_df) -> list[tuple]:
    return [
        (doc_id, [tuple(s.values())[:3] for s in doc_spans])
        for doc_id, doc_spans in rows(secrets_df)
    ]


def test_prefilter_preserves_generic_matches(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "TOKEN",
        "to\u212aen",
        "ſecret",
        "secret",
        "passwd",
        "Api_Key",
        "apikey",
    ]
    fragments += [
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "\U0001f600",
        "İ",
        "AKIA",
        "akia",
        "X1" * 4,
    ]
    fragments += ["0f" * 4, "abcdef123456"]
    corpus = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(1500)
    ] + EDGE_CASE_ROWS
    corpus.append((5000, f"{LONG_TEXT} {'0' * 50_000}"))
    secrets_df = secrets.find_secrets(create_documents_df(spark, corpus), GENERIC_RULES)
    assert_same_rows(
        spans(secrets_df), [(row[0], scan_without_prefilter(row[1])) for row in corpus]
    )


def test_detects_all_formats_and_rejects_invalid_checksums(spark):
    samples = SECRETS_WITH_CHECKSUM | SECRETS_WITHOUT_CHECKSUM
    assert samples.keys() == {rule.kind for rule in FORMAT_RULES}
    texts = [
        *samples.values(),
        *[sample[:-1] + "7" for sample in SECRETS_WITH_CHECKSUM.values()],
    ]
    docs = create_documents_df(
        spark, [(n, f"é\U0001f600 {text} !") for n, text in enumerate(texts)]
    )
    expected = [[(kind, 3, 3 + len(sample))] for kind, sample in samples.items()]
    actual = spans(secrets.find_secrets(docs, FORMAT_RULES))
    assert_same_rows(
        actual, list(enumerate(expected + [[]] * len(SECRETS_WITH_CHECKSUM)))
    )


@pytest.mark.parametrize(
    "header", ["eyJ0eXAiOiJKV1QifQ", "eyJub3QganNvbg", "eyJ_____w"]
)
def test_rejects_jwt_header_without_algorithm(header):
    assert not checksums.has_jose_header(f"{header}.e30.x")


def test_redaction_masks_only_secret_values(spark):
    text = f'é token = "{"0f" * 20}" or {SECRETS_WITH_CHECKSUM["card"]}.'
    redacted = secrets.redact_secrets(
        create_documents_df(spark, [(1, text), *EDGE_CASE_ROWS]), mark="#"
    )
    expected = create_documents_df(spark, [(1, 'é token = "#" or #.'), *EDGE_CASE_ROWS])
    assert_same_rows(rows(redacted), rows(expected))


def test_secret_report_counts_and_hashes_generic_matches(spark, medium_dataset):
    report = queries.secret_report(spark, medium_dataset)
    reported_spans = collect_as_dict(report.select("doc_id", "spans"))
    expected = []
    for row in read_table_rows(medium_dataset, "documents"):
        doc_spans = [
            "{}:{}:{}".format(*span) for span in scan_without_prefilter(row["text"])
        ]
        counts = [
            sum(span.startswith(kind) for span in doc_spans)
            for kind, *_ in REFERENCE_RULES
        ]
        digest = hashlib.sha256(",".join(doc_spans).encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest))
        assert set(doc_spans) <= set(reported_spans[row["doc_id"]].split(","))
    assert_same_rows(rows(report.drop("spans")), expected)


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert rows(secrets.find_secrets(docs)) == rows(secrets.redact_secrets(docs)) == []
