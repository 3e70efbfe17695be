import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import licenses, queries
from linkrank.llm.license_rules import BASE_RULES, STANDARD_RULES, LicenseRule
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    lowercase_ascii,
)
from tests.support import assert_same_rows, collect_as_dict, rows, read_table_rows

ALL_RULES = BASE_RULES + STANDARD_RULES
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

NOTICES = {
    "Released under the MIT\nLicense.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "GNU Lesser General Public License v3.0": ["lgpl-3.0"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "GPLv2+ or, at your option, MPL-2.0": ["gpl-2.0", "mpl-2.0"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "see https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "Redistribution and use in source and binary forms are permitted.": [
        "bsd-2-clause"
    ],
    "Redistribution and use in source and binary forms ... be used to endorse": [
        "bsd-3-clause"
    ],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "Ein Fahrer mit Lizenz; submit license plates; the Apache 2 server; summit licensed": [],
}


def find_base_rule_matches(text: str | None) -> tuple[int, list[tuple]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
    patterns = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (label, n)
        for n in range(len(words))
        for pattern, label in patterns
        if words[n : n + len(pattern)] == pattern
    ]
    return len(words), matches


def run_license_detection(spark, texts, *rules) -> list[list[str]]:
    scanned_df = licenses.scan_licenses(
        create_documents_df(spark, enumerate(texts)), *rules
    )
    labels_by_id = collect_as_dict(scanned_df.select("doc_id", "detections.label"))
    return [labels_by_id[n] for n in range(len(texts))]


def test_each_notice_gets_only_most_specific_label(spark):
    assert dict(zip(NOTICES, run_license_detection(spark, NOTICES))) == NOTICES


def test_overlapping_matches_are_resolved_by_priority_then_containment(spark):
    rules = [
        LicenseRule("long", ("b",), "a b c d", 10),
        LicenseRule("left", ("b",), "a b c", 20),
        LicenseRule("twin", ("b",), "a b c", 20),
        LicenseRule("inner", ("b",), "b c", 20),
        LicenseRule("right", ("c",), "c d", 20),
        LicenseRule("gated", ("absent",), "d", 90),
    ]
    assert run_license_detection(spark, ["a b c d", "b c"], rules) == [
        ["left", "right"],
        ["inner"],
    ]


@pytest.mark.parametrize("priority", sorted({rule.priority for rule in ALL_RULES}))
def test_every_match_contains_a_rule_keyword(priority):
    for rule in (rule for rule in ALL_RULES if rule.priority == priority):

        @settings(max_examples=12, deadline=None, database=None, derandomize=True)
        @given(st.from_regex(rule.pattern.replace(r"\S", "x"), fullmatch=True))
        def assert_contains_keyword(text):
            assert set(rule.keywords) & set(text.split(" ")), rule

        assert_contains_keyword()


def test_base_phrases_match_reference_in_edge_case_and_long_texts(spark):
    texts = ["MIT license mit_LICENSE", "Lesser General Public License", "émit license"]
    texts.append("mit\u00a0license")
    corpus = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (10, f"{LONG_TEXT} Apache-License 2.0"),
    ]
    scanned = rows(licenses.scan_licenses(create_documents_df(spark, corpus)))
    actual = [
        (i, n, [(m["label"], m["start"]) for m in base_matches])
        for i, n, base_matches, *_ in scanned
    ]
    assert_same_rows(
        actual, [(row[0], *find_base_rule_matches(row[1])) for row in corpus]
    )
    licenses_by_id = {row[0]: row[-2:] for row in scanned if row[-2:] != ([], 0.0)}
    assert licenses_by_id == {
        0: (["mit"], 0.6),
        1: (["gpl", "lgpl"], 0.6),
        10: (["apache", "apache-2.0"], 0.8),
    }


def test_license_report_lists_all_base_phrases(spark, medium_dataset):
    report = {
        row[0]: row[1:] for row in rows(queries.license_report(spark, medium_dataset))
    }
    for row in read_table_rows(medium_dataset, "documents"):
        n_words, matches = find_base_rule_matches(row["text"])
        starts = [n for _, n in matches] or [None]
        base_labels = sorted({label for label, _ in matches})
        *stats, labels, score = report[row["doc_id"]]
        assert stats == [
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(base_labels),
        ]
        assert set(base_labels) <= set(labels.split(",")) and bool(labels) == (
            0 < score <= 1
        )


def test_empty_input_returns_no_detections(spark):
    assert rows(licenses.scan_licenses(create_documents_df(spark, []))) == []
