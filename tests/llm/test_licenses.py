"""Tests for license template matching."""

import random
import re

import pytest

from panelcast.llm import queries
from panelcast.llm.license_templates import LICENSE_TEXTS, TEMPLATES, Template
from panelcast.llm.licenses import compile_template, scan_licenses
from panelcast.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, create_docs_df

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def run_license_scan(spark, texts, *templates):
    return sorted(
        scan_licenses(
            create_docs_df(spark, list(enumerate(texts))), *templates
        ).collect()
    )


def test_automaton_matches_equivalent_regex(spark):
    markup = (
        "<<beginOptional>>c<<endOptional>> a <<beginOptional>>b <<beginOptional>>c c<<endOptional>>"
        "<<endOptional>> <<var;name=x;words=1-3>> b a <<beginOptional>>a<<endOptional>>"
    )
    equivalent_regex = re.compile("c?a(b(cc)?)?.{1,3}baa?")
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcd", k=rng.randrange(30))) for _ in range(300)]
    result_rows = run_license_scan(
        spark, map(" ".join, texts), [Template("own", "own", markup)]
    )
    for text, row in zip(texts, result_rows, strict=True):
        offsets = range(len(text) + 1)
        matched_spans = [
            (a, b)
            for a in offsets
            for b in offsets
            if equivalent_regex.fullmatch(text[a:b])
        ]
        maximal_spans = [
            (a, b)
            for a, b in matched_spans
            if sum(c <= a and b <= d for c, d in matched_spans) == 1
        ]
        assert [(match.start, match.end) for match in row.matches] == maximal_spans


def test_license_match_requires_all_mandatory_text(spark):
    rendered = [
        re.sub("<<var;name=bullet.*?>>", "1.", template.markup)
        for template in LICENSE_TEXTS
    ]
    rendered = [
        re.sub("<<.*?>>", " ", re.sub("<<var.*?>>", "Some Body", text))
        for text in rendered
    ]
    altered = [text.replace(" and", " nor", 1) for text in rendered]
    result_rows = run_license_scan(spark, rendered + altered)
    expected = [[template.label] for template in LICENSE_TEXTS] + [[]] * len(altered)
    assert [row.labels for row in result_rows] == expected
    assert [round(row.score, 3) for row in result_rows] == [1] * len(rendered) + [
        0
    ] * len(altered)


def test_classifies_license_notices(spark):
    expected = {
        "Released under the MIT License.": ["mit"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "Licensed under CC BY-NC 4.0. ALL RIGHTS\nRESERVED": [
            "cc-by",
            "cc-by-nc-4.0",
            "reserved",
        ],
        "under the terms of the GNU General Public License, version 3": [
            "gpl",
            "gpl-3.0",
        ],
        "Studied at MIT, license in hand, under the Apache sky.": [],
        "cc": [],
        "by": [],
    }
    assert [row.labels for row in run_license_scan(spark, expected)] == list(
        expected.values()
    )


def test_edge_case_rows_and_empty_table_have_no_licenses(spark):
    result_rows = scan_licenses(
        create_docs_df(spark, EDGE_CASE_ROWS, scan=[1] * len(EDGE_CASE_ROWS))
    ).collect()
    assert to_multiset((*row[:3], row.score) for row in result_rows) == to_multiset(
        (*row, 1, 0) for row in EDGE_CASE_ROWS
    )
    assert run_license_scan(spark, []) == []


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<what>>",
        "<<var;name=x;words=0-2>> a",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        compile_template(markup, {})


def test_template_names_are_unique():
    assert len({template.name for template in TEMPLATES}) == len(TEMPLATES)


def test_query_reports_every_license_phrase(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.license_scan(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        lowercase_text = texts[row.doc_id].encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        labels_by_offset = {
            start: LICENSE_PHRASES[phrase]
            for start in range(len(words))
            for size in (2, 3)
            if (phrase := " ".join(words[start : start + size])) in LICENSE_PHRASES
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            ",".join(sorted({*labels_by_offset.values()})),
        )
        assert {*labels_by_offset.values()} <= {*row.labels.split(",")}
