"""Tests for the license detection rules, prefilter and overlap suppression."""

import re

import pytest

from forecourt.llm.licenses import (
    LicenseScanner,
    LicenseRule,
    parse_rules,
    scan_licenses,
)
from forecourt.llm.queries import BASE_PHRASES, license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import values

RULES = parse_rules()
SCANNER = LicenseScanner(RULES)
BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice."""
LICENSE_STATEMENT_CASES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "See https://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
    "License: GPL-2.0-or-later WITH Classpath-exception-2.0": [
        "gpl-2.0-or-later",
        "classpath-exception",
    ],
    "GNU Lesser General Public\n * License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "Dual-licensed: GPLv3 or MPL 2.0": ["gpl-3.0", "mpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd-4.0"],
    "http://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    BSD_LICENSE_TEXT: ["bsd-2-clause"],
    f"{BSD_LICENSE_TEXT} 3. The name of the author may not be used to endorse or promote products.": [
        "bsd-3-clause"
    ],
    "Tous droits réservés. All rights reserved.": ["all-rights-reserved"] * 2,
    "Er kam mit 0 Punkten. She took artistic license, and asked for a permit license for her Apache.": [],
}


def get_unsuppressed_labels(scanner, text):
    return [
        detection["label"]
        for detection in scanner.scan(text.encode())["detections"]
        if not detection["suppressed"]
    ]


@pytest.mark.parametrize(
    "text", LICENSE_STATEMENT_CASES, ids=range(len(LICENSE_STATEMENT_CASES))
)
def test_keeps_most_specific_label(text):
    assert get_unsuppressed_labels(SCANNER, text) == LICENSE_STATEMENT_CASES[text]


def test_prefilter_has_no_false_negatives():
    unfiltered_scanner = LicenseScanner(
        [
            LicenseRule(rule.label, ("always",), rule.pattern, rule.confidence)
            for rule in RULES
        ]
    )
    # Build texts from the words in each pattern alternative so that many rules are exercised.
    pattern_texts = [
        re.sub(r"\[(.).*?\]|\?:", r"\1", alternative)
        for rule in RULES
        for alternative in rule.pattern.split("|")
    ]
    matched_rules = set()
    for text in (
        f"{text} always".encode() for text in [*LICENSE_STATEMENT_CASES, *pattern_texts]
    ):
        assert SCANNER.scan(text) == unfiltered_scanner.scan(text)
        matched_rules.update(
            detection["rule"] for detection in SCANNER.scan(text)["detections"]
        )
    assert len(RULES) > 250 and len(matched_rules) > 150


def test_suppresses_only_matches_contained_in_earlier_rule_match():
    patterns = {
        "inner_first": "b",
        "outer": "a b c",
        "inner_last": "b c",
        "overlapping": "c d",
        "same_span": "a . c",
    }
    scanner = LicenseScanner(
        [
            LicenseRule(label, ("c",), pattern, 1.0)
            for label, pattern in patterns.items()
        ]
    )
    assert get_unsuppressed_labels(scanner, "a b c d") == [
        "outer",
        "inner_first",
        "overlapping",
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "word " * 150_000 + "WTFPL",
        "wtfpl " * 20_000,
        "wtfpl",
        "wtfpl",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None, *range(1, len(texts) - 2), 99, 99])
    )
    result_df = scan_licenses(docs).selectExpr(
        "doc_id", "n_words", "size(detections)", "get(detections, 0).first_word"
    )
    rows = values(
        result_df.toDF("doc_id", "n_words", "n", "first"),
        "doc_id",
        "n_words",
        "n",
        "first",
    )
    assert rows[:3] == [(doc_id, 0, 0, None) for doc_id in (None, 1, 2)]
    assert rows[-4:] == [
        (9, 150_001, 1, 150_000),
        (10, 20_000, 20_000, 0),
        (99, 1, 1, 0),
        (99, 1, 1, 0),
    ]
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_reports_every_base_phrase_occurrence(spark, sample, tmp_path):
    texts = [doc["text"] for doc in read_table_rows(sample, "documents")] + [
        *LICENSE_STATEMENT_CASES,
        None,
    ]
    texts += [
        "MIT_LICENSE mit\nlicense; émit license, mit license, mit licenses",
        "apache license " * 3,
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = license_findings(spark, str(tmp_path))

    for text, (_, *base_stats, labels, score) in zip(
        texts, values(result_df, *result_df.columns), strict=True
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        label_by_offset = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start : start + len(phrase.split())] == phrase.split()
        }
        offset_range = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        assert base_stats == [
            len(words),
            len(label_by_offset),
            *offset_range,
            ",".join(sorted(set(label_by_offset.values()))),
        ]
        assert set(label_by_offset.values()) <= set(labels.split(",")) and (
            0 < score <= 1
        ) == bool(labels)
