"""Tests for license detection, using notices embedded in synthetic text."""

from itertools import product

import pytest

from smeltery.llm import licenses, queries
from smeltery.llm.license_templates import LICENSE_TEMPLATES
from smeltery.llm.text import Texts
from smeltery.sources.files import read_dataset
from tests.llm.corpus import (
    documents,
    replace_random_words,
    has_extras,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_rows_equal


def scan(texts, templates=LICENSE_TEMPLATES):
    index = licenses.TemplateIndex(templates, 0.8, licenses.COLLISION_PROBABILITY)
    return index.scan(Texts.of(texts)).to_pylist()


def test_each_template_matches_only_its_own_license_at_any_offset():
    cases = [
        (name, f"{prose(offset, offset)}\n{template.upper()} {prose(0, offset % 7)}")
        for name, templates in LICENSE_TEMPLATES.items()
        for template in templates
        for offset in range(0, 70, 3)
    ]
    for (name, text), notices in zip(cases, scan(text for _, text in cases)):
        assert [(n["license"], n["containment"]) for n in notices] == [(name, 1)], text


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.",
            ["CC-BY-NC-4.0", "MIT"],
        ),
        (
            "Licensed under the Apache License, Version 2.0 or the MIT License.",
            ["Apache-2.0"],
        ),
        ("Licensed under the MIT License. " * 3, ["MIT"] * 3),
        (
            "Licensed under the CC BY-NC 4.0. Licensed under CC BY 4.0",
            ["CC-BY-NC-4.0", "CC-BY-4.0"],
        ),
        ("All rights are yours, with no rights reserved.", []),
    ],
)
def test_adjacent_phrases_match_consistently_at_any_offset(text, expected):
    for notices in scan(f"{prose(offset, offset)} {text}" for offset in range(64)):
        assert [notice["license"] for notice in notices] == expected


def test_detects_every_pair_of_adjacent_notices():
    named_templates = [
        (name, text) for name, texts in LICENSE_TEMPLATES.items() for text in texts
    ]
    pairs = list(product(named_templates, repeat=2))
    texts = [f"{prose(n, n % 64)} {a}\n{b}" for n, ((_, a), (_, b)) in enumerate(pairs)]
    for ((first, _), (second, _)), text, notices in zip(pairs, texts, scan(texts)):
        matches = [(n["license"], n["containment"]) for n in notices]
        assert matches == [(first, 1), (second, 1)], text


def test_edited_long_notice_matches_only_above_containment_threshold():
    template = prose(1, 300)
    texts = [
        f"{prose(n, 17 * n)} {replace_random_words(template, 25, n)} {prose(-n)}"
        for n in range(2, 60)
    ]
    results = scan(
        [*texts, replace_random_words(template, 80, 0), template[:1000]],
        {"made-up": [template]},
    )
    assert all(
        len(notices) == 1 and 0.8 <= notices[0]["containment"] < 1
        for notices in results[:-2]
    )
    assert results[-2:] == [[], []]


def test_notices_report_byte_ranges_and_never_span_documents():
    text = "é “All rights\nreserved” all rights reserved"
    fragmented_text = f"rights reserved {prose(1)} all rights"
    first, *others = scan([text, "all rights", "reserved", fragmented_text])
    matched_texts = [
        text.encode()[notice["start"] : notice["end"]].decode() for notice in first
    ]
    assert matched_texts == ["All rights\nreserved", "all rights reserved"]
    assert others == [[], [], []]


@pytest.mark.parametrize("similarity", [0.15, 0.3, 0.6])
def test_band_count_is_minimal_for_target_collision_probability(similarity):
    num_bands = licenses.compute_band_count(similarity, 0.9999)
    miss_probability = 1 - similarity**licenses.BAND_ROWS
    assert miss_probability**num_bands <= 1e-4 < miss_probability ** (num_bands - 1)


@pytest.mark.parametrize("templates", [{}, {"short": ["word"]}])
def test_rejects_invalid_templates(templates):
    with pytest.raises(ValueError):
        scan([""], templates)


def test_ignores_edge_case_rows_and_detects_notice_at_end_of_document():
    rows = [
        *make_edge_case_rows(),
        (1, prose(1, 100_000) + " Released under the MIT License"),
    ]
    scanned_rows = licenses.scan_licenses(documents(rows)).collect()
    assert len(scanned_rows) == len(rows) and all(map(has_extras, scanned_rows))
    assert [(row.doc_id, row.licenses) for row in scanned_rows if row.notices] == [
        (1, ["MIT"])
    ]
    assert licenses.scan_licenses(documents([])).collect() == []


def test_query_matches_substring_search(spark, sample_tables):
    expected = {
        (row.doc_id, name)
        for row in read_dataset(spark, sample_tables, "documents").collect()
        for name, templates in LICENSE_TEMPLATES.items()
        if any(template.lower() in row.text.lower() for template in templates)
    }
    notices_df = queries.license_notices(spark, sample_tables).selectExpr(
        "doc_id", "inline(notices)"
    )
    assert expected
    assert_rows_equal(
        notices_df.where("containment = 1").select("doc_id", "license").distinct(),
        expected,
    )
