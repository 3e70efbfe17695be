"""Detect license notices using prioritized regex rules.

Rules are prefiltered by keyword, so most texts skip regex matching entirely. Overlaps are then
resolved: a match is dropped if it overlaps a higher-priority match or is contained in one of equal
priority. For example, "Lesser General Public License v3" produces one LGPL detection and no GPL
detection.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_union,
    arrow_udf,
    sort_array,
    zeroifnull,
)

from linkrank.llm.frames import sanitized_text
from linkrank.llm.license_rules import BASE_RULES, STANDARD_RULES, LicenseRule
from linkrank.llm.words import PUNCTUATION_TABLE

_MATCHES_TYPE = (
    "array<struct<label: string, start: bigint, end: bigint, priority: bigint>>"
)
_NUMERIC_FIELDS = [(name, pa.int64()) for name in ("start", "end", "priority")]
_MATCHES_ARROW_TYPE = pa.list_(pa.struct([("label", pa.string()), *_NUMERIC_FIELDS]))
_SCAN_ARROW_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("base_phrases", _MATCHES_ARROW_TYPE),
        ("detections", _MATCHES_ARROW_TYPE),
    ]
)

_LicenseMatch = tuple[str, int, int, int]


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = STANDARD_RULES
) -> DataFrame:
    """Return license ``detections``, ``labels`` and a ``score`` for each row, without a shuffle.

    Also returns ``doc_id``, ``n_words`` and ``base_phrases``, all matches of three common license
    names. Their labels are kept even when a more specific detection overlaps them. Each match has
    a ``label``, a ``priority``, and zero-based ``start`` and exclusive ``end`` word offsets. The
    score is the highest priority divided by 100. Ties on span and priority go to the first rule.

    Null or empty text yields no words, no labels and a score of 0. Texts are never truncated. All
    rows are preserved, including duplicates and rows with a null ID. Empty input returns no rows.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner([*BASE_RULES, *rules])
        for texts in batches:
            encoded = texts.cast(pa.large_binary())
            yield pa.array(
                [scanner.scan(text.as_py()) for text in encoded], _SCAN_ARROW_TYPE
            )

    return_type = f"struct<n_words: bigint, base_phrases: {_MATCHES_TYPE}, detections: {_MATCHES_TYPE}>"
    scanned = documents.select(
        "doc_id", arrow_udf(scan_batches, return_type)(sanitized_text()).alias("scan")
    )
    return scanned.select("doc_id", "scan.*").withColumns(
        {
            "labels": sort_array(array_union("base_phrases.label", "detections.label")),
            "score": zeroifnull(array_max("detections.priority")) / 100,
        }
    )


class _LicenseScanner:
    def __init__(self, rules: Sequence[LicenseRule]) -> None:
        self.rules = rules
        self.patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self.gated = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.gated[keyword.encode()].append(rule_id)
        self.keywords = frozenset(self.gated)

    def scan(self, text: bytes) -> tuple[int, list[_LicenseMatch], list[_LicenseMatch]]:
        words = text.translate(PUNCTUATION_TABLE).split()
        candidate_ids = {
            rule_id
            for word in self.keywords.intersection(words)
            for rule_id in self.gated[word]
        }
        normalized_text = b" ".join([b"", *words, b""]) if candidate_ids else b""
        matches = [
            (rule_id, match)
            for rule_id in sorted(candidate_ids)
            for match in self._matches(rule_id, normalized_text)
        ]
        base_matches = [
            match for rule_id, match in matches if rule_id < len(BASE_RULES)
        ]
        detections = _resolve_overlaps([match for _, match in matches], len(words))
        return (
            len(words),
            sorted(base_matches, key=_match_span),
            sorted(detections, key=_match_span),
        )

    def _matches(self, rule_id: int, normalized_text: bytes) -> Iterator[_LicenseMatch]:
        rule = self.rules[rule_id]
        start = 0
        byte_offset = 0
        for match in self.patterns[rule_id].finditer(normalized_text):
            start = start + normalized_text.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            yield rule.label, start, start + match[0].count(b" "), rule.priority


def _match_span(match: _LicenseMatch) -> tuple[int, int]:
    return match[1:3]


def _resolve_overlaps(
    matches: list[_LicenseMatch], n_words: int
) -> Iterator[_LicenseMatch]:
    """Resolve overlaps greedily, preferring the highest-priority, then leftmost-longest match."""
    word_priorities = bytearray(n_words if matches else 0)
    for match in sorted(matches, key=lambda match: (-match[3], match[1], -match[2])):
        _, start, end, priority = match
        if (
            max(word_priorities[start:end]) <= priority
            and word_priorities[end - 1] < priority
        ):
            word_priorities[start:end] = bytes([priority]) * (end - start)
            yield match
