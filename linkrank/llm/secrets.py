"""Detect and redact credentials in three stages, each scanning far less text than the last.

An Aho-Corasick automaton first searches for all rules' keywords at once. Each rule's regex then
runs only at its own keyword hits, anchored at the hit. Finally, matches are validated against
their checksum if the format has one.
"""

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from linkrank.llm.frames import unique_column_name, sanitized_text
from linkrank.llm.secret_rules import STANDARD_RULES, SecretRule

_SPAN_TYPE = "struct<kind: string, start: bigint, end: bigint, value_start: bigint, value_end: bigint>"
_POSITION_FIELDS = ("start", "end", "value_start", "value_end")
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [("kind", pa.string()), *[(name, pa.int64()) for name in _POSITION_FIELDS]]
    )
)
_CHAR_CLASS_BY_BYTE = dict.fromkeys(b"0123456789abcdef", b"x") | dict.fromkeys(
    b" -", b"-"
)
_CHAR_CLASS_TABLE = b"".join(_CHAR_CLASS_BY_BYTE.get(byte, b".") for byte in range(256))


def find_secrets(
    documents_df: DataFrame, rules: Sequence[SecretRule] = STANDARD_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``secrets`` in a single pass with no shuffle.

    Each secret has a ``kind``, the ``start`` and ``end`` of the match, and the ``value_start`` and
    ``value_end`` of the secret value. Offsets are in code points and end-exclusive. Secrets are
    sorted by start, then by rule order. Matches of the same kind are leftmost and never overlap,
    even with a match that failed its length or checksum validation. Different kinds may overlap.

    Null or empty texts have no secrets, and long texts are never truncated. All rows are preserved,
    including duplicates and rows with a null id. Empty input produces empty output.
    """
    return documents_df.select("doc_id", _detect_secret_spans(rules).alias("secrets"))


def redact_secrets(
    documents_df: DataFrame,
    rules: Sequence[SecretRule] = STANDARD_RULES,
    mark: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret value that :func:`find_secrets` detects in ``text`` with ``mark``.

    All rows and columns are preserved. Overlapping values are merged into a single redaction. Texts
    without secrets, including nulls, are unchanged.
    """
    temp_col = unique_column_name(documents_df, "redacted")

    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.redacted(text.as_py(), mark) for text in texts], pa.string()
            )

    redacted_df = documents_df.withColumn(
        temp_col, arrow_udf(redact, "string")(sanitized_text())
    )
    return redacted_df.withColumn("text", coalesce(temp_col, "text")).drop(temp_col)


def _detect_secret_spans(rules: Sequence[SecretRule]) -> Column:
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py()) for text in texts], _SPANS_ARROW_TYPE
            )

    return arrow_udf(scan, f"array<{_SPAN_TYPE}>")(sanitized_text())


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.automata = [self._automaton(by_shape) for by_shape in (False, True)]

    def _automaton(self, by_shape: bool) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(self.rules):
            for keyword in rule.keywords if rule.by_shape == by_shape else ():
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (len(keyword), rule_idx)]
                )
        automaton.make_automaton()
        return automaton

    def _hits(self, text: str) -> list[tuple[int, int]]:
        """Return the sorted (start offset, rule index) pairs of all keyword hits.

        Both views use one byte per code point, so offsets line up with the original text.
        """
        ascii_bytes = text.encode("ascii", "replace")
        return sorted(
            (last_idx + 1 - length, rule_idx)
            for automaton, view in zip(
                self.automata,
                (ascii_bytes.lower(), ascii_bytes.translate(_CHAR_CLASS_TABLE)),
            )
            if len(automaton)
            for last_idx, matched_rules in automaton.iter(view.decode())
            for length, rule_idx in matched_rules
        )

    def spans(self, text: str) -> list[tuple[str, int, int, int, int]]:
        secret_spans = []
        resume_offsets = [0] * len(self.rules)
        for start, rule_idx in self._hits(text):
            if start < resume_offsets[rule_idx] or not (
                match := self.patterns[rule_idx].match(text, start)
            ):
                continue
            resume_offsets[rule_idx] = match.end()
            rule = self.rules[rule_idx]
            value_group = match.re.groupindex.get("value", 0)
            secret = match[value_group]
            if len(secret) >= rule.min_length and (
                rule.check is None or rule.check(secret)
            ):
                secret_spans.append(
                    (rule.kind, *match.span(), *match.span(value_group))
                )
        return secret_spans

    def redacted(self, text: str, mark: str) -> str | None:
        """Return ``text`` with its secrets replaced by ``mark``, or ``None`` if it has none."""
        parts, cursor = [], 0
        for start, end in sorted(span[3:] for span in self.spans(text)):
            if start >= cursor:
                parts += [text[cursor:start], mark]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None
