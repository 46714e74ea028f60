"""Tests for licence detection, using known examples and brute-force template matching."""

import random
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from meterlake.llm import license_templates, licenses, queries
from meterlake.llm.license_templates import LicenseTemplate
from meterlake.queries.inputs import table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, values

STANDARD_TEMPLATES = license_templates.standard_templates()
LICENSE_TEXTS = {
    template.license: template.text for template in reversed(STANDARD_TEMPLATES)
}


@pytest.fixture(scope="module")
def catalogue():
    return licenses.Catalogue(STANDARD_TEMPLATES, 0.8)


def detect_licenses(catalogue, text):
    return [match[0] for match in catalogue.scan(pa.array([text]))[-1][0]]


def test_query_detects_all_notices_without_false_positives(spark, sample_dir):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    result = queries.document_licenses(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    rows = result.join(table(spark, sample_dir, "documents"), "doc_id").collect()
    assert {row.license for row in rows} == {None, *license_by_phrase.values()}
    for row in rows:
        expected = {
            name
            for phrase, name in license_by_phrase.items()
            if phrase.lower() in row.text.lower()
        }
        assert {match.license for match in row.matches} == expected


@pytest.mark.parametrize(
    "name", ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "LGPL-2.1"]
)
def test_detects_reworded_license_in_wrapped_comment(catalogue, name):
    comment = textwrap.indent(
        textwrap.fill(replace_words(LICENSE_TEXTS[name], [9, 30]), 60), " * "
    )
    text = f"/* Copyright 2020 A. Made-Up Name.\n{comment}\n */\n{generate_text(name, 400)}"
    assert detect_licenses(catalogue, text) == [name]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("note that it was RELEASED under the mit licence some years ago", ["MIT"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        (
            "This work is licensed under the GNU General Public License, version 2.",
            ["GPL-2.0"],
        ),
        ("# SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        ("This work is licensed under the Made-Up License.", []),
        (
            "The ferry was licensed under the old rules, and all seats were reserved.",
            [],
        ),
    ],
)
def test_distinguishes_notices_by_license_name(catalogue, text, expected):
    assert detect_licenses(catalogue, text) == expected


def test_pruning_causes_no_false_negatives():
    def compute_dice_similarity(*texts):
        a, b = (Counter(zip(words, words[1:])) for words in map(str.split, texts))
        return 2 * (a & b).total() / (a.total() + b.total())

    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(2, 25))) for _ in range(530)]
    templates = [LicenseTemplate(text, "permissive", text) for text in texts[:30]]
    lines = texts[30:]
    matches = licenses.Catalogue(templates, 0.7).scan(pa.array(lines))[-1]
    assert 50 < sum(map(bool, matches)) < 450
    for line, line_matches in zip(lines, matches):
        assert (
            line_matches
            or max(
                compute_dice_similarity(line, template.text) for template in templates
            )
            < 0.7
        )
        for _, start, length, similarity in line_matches:
            passage = " ".join(line.split()[start : start + length])
            assert (
                0.7
                <= similarity
                == max(compute_dice_similarity(passage, t.text) for t in templates)
            )


def test_scan_reports_most_restrictive_license_and_handles_edge_cases(spark):
    multi_license_text = f"Released under the MIT License.\n{generate_text(1, 100_000)}\nAll rights reserved."
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, multi_license_text),
        (2, "all rights"),
        (3, "reserved"),
    ]
    scanned = licenses.scan(
        with_conflicting_columns(create_documents_df(spark, rows, partitions=1))
    )
    assert_columns_preserved(scanned, replaced=["license"])
    matches = [("MIT", 0, 5, 1.0), ("All-Rights-Reserved", 100_005, 3, 1.0)]
    assert values(scanned, "license", "category", "similarity", "matches") == [
        *[(None, None, 0.0, [])] * (len(rows) - 1),
        ("All-Rights-Reserved", "reserved", 1.0, matches),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=len)
def test_empty_input_or_null_text_has_no_matches(spark, rows):
    assert values(licenses.scan(create_documents_df(spark, rows)), "matches") == [
        ([],)
    ] * len(rows)
