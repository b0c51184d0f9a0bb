"""Tests for license detection: winnowing and banded alignment against naive implementations, and full-text scans."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import license_templates
from claimloom.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from claimloom.llm.licenses import (
    LicenseSearchSettings,
    TemplateIndex,
    align,
    find_licenses,
    winnow,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


def get_license_matches(text: str) -> list[tuple]:
    (matches,) = (
        TemplateIndex(COMMON_TEMPLATES, LicenseSearchSettings())
        .scan(pa.array([text]))
        .to_pylist()
    )
    return [
        (match["license"], match["coverage"], text[match["start"] : match["end"]])
        for match in matches
    ]


def test_winnowing_selects_rightmost_minimum_hash_per_window():
    hashes = np.random.default_rng(1).integers(0, 5, 200, np.uint64)
    expected = {
        min(range(start, start + 4), key=lambda n: (hashes[n], -n))
        for start in range(197)
    }
    assert winnow(hashes, 4).tolist() == sorted(expected)


def test_full_width_band_matches_unbanded_alignment_score():
    random = Random(2)
    for _ in range(200):
        template = random.choices(range(4), k=12)
        words = random.choices(range(4), k=20)
        scores = np.zeros((13, 21), int)
        for i, j in np.ndindex(12, 20):
            match_score = 2 if template[i] == words[j] else -1
            scores[i + 1, j + 1] = max(
                0,
                scores[i, j] + match_score,
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
        assert align(template, words, -12, 20).score == scores.max()


def test_alignment_stays_within_band():
    template = [1, 2, 3, 4, 5, 6]
    words = [9, 1, 2, 3, 0, 0, 4, 5, 6]
    assert align(template, words, 0, 3) == (10, 6, 1, 9)
    assert align(template, words, 0, 2) == (6, 3, 1, 4)


def test_each_template_matches_only_its_own_license():
    random = Random(3)
    texts = [
        f"{generate_text(random, 30, 'bb')} {template.text} {generate_text(random, 30)}"
        for template in COMMON_TEMPLATES
    ]
    matches_per_doc = (
        TemplateIndex(COMMON_TEMPLATES, LicenseSearchSettings())
        .scan(pa.array(texts))
        .to_pylist()
    )
    assert [
        [(match["license"], match["coverage"]) for match in matches]
        for matches in matches_per_doc
    ] == [[(template.license, 1)] for template in COMMON_TEMPLATES]


def test_reports_coverage_and_span_of_edited_license_in_code_comment():
    edited_text = (
        license_templates.ISC.replace("any purpose", "all made up uses")
        .replace("hereby", "")
        .upper()
    )
    comment_body = "\n * ".join(edited_text.split("\n")).rstrip(".")
    assert get_license_matches(f"é\U0001f600 /* {comment_body}. */ code") == [
        ("ISC", pytest.approx(31 / 34), comment_body)
    ]


def test_short_templates_require_exact_match_and_report_every_occurrence():
    assert (
        get_license_matches(
            "The GNU General Public License, version 1, or CC BY-NC 9.0. Some rights reserved."
        )
        == []
    )
    assert (
        get_license_matches("© All rights reserved. " * 3)
        == [("LicenseRef-All-Rights-Reserved", 1, "All rights reserved")] * 3
    )
    assert get_license_matches(license_templates.MIT[:150]) == []


def test_handles_edge_case_duplicate_and_very_long_documents(spark):
    filler = generate_text(Random(4), 200_000, "bb")
    documents_df = add_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, f"{filler} CC BY-SA 4.0"]),
        "licenses",
    )
    matches_per_doc = [
        list(map(tuple, row.licenses))
        for row in collect_sorted_by_id(find_licenses(documents_df.union(documents_df)))
    ]
    assert (
        matches_per_doc
        == [[]] * 2 * len(EDGE_CASE_TEXTS)
        + [[("CC-BY-SA-4.0", 1, len(filler) + 1, len(filler) + 13)]] * 2
    )
    assert find_licenses(documents_df.limit(0)).isEmpty()


def test_custom_templates_break_ties_by_name_and_are_rejected_if_too_short(spark):
    documents_df = create_documents_df(spark, ["For house use only!"])
    tied_templates = [LicenseTemplate(name, "house use only") for name in "BA"]
    assert [
        tuple(match)
        for match in find_licenses(documents_df, tied_templates).first().licenses
    ] == [("A", 1, 4, 18)]
    with pytest.raises(ValueError):
        find_licenses(documents_df, [LicenseTemplate("C", "house use")])
