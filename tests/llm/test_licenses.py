"""Test detection of license texts and notices embedded in synthetic documents."""

import pytest

from countyworks.llm import jobs
from countyworks.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from countyworks.llm.licenses import scan_licenses
from tests.llm.made_up import generate_text, with_clashing_columns
from tests.support.compare import assert_same_rows, records, tuples
from tests.support.tables import read_rows

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
}


def render_template(template: LicenseTemplate) -> str:
    return template.text.replace("{", "").replace("}", "").rstrip("./")


def test_job_finds_notices_in_corpus(spark, data_root):
    location = str(data_root / "sf0.01")
    licenses_by_doc = dict(
        tuples(jobs.license_findings(spark, location), "doc_id", "licenses")
    )
    for row in read_rows(location, "documents"):
        assert licenses_by_doc[row["doc_id"]] == ",".join(
            name for name, notice in NOTICES.items() if notice in row["text"]
        )


def test_distinguishes_similar_templates(documents, dice):
    prefix = f"\U0001f600 {generate_text(dice, 50)}\n"
    scanned_df = scan_licenses(
        documents(
            [
                f"{prefix}{render_template(template)}. {generate_text(dice, 9)}"
                for template in DEFAULT_TEMPLATES
            ]
        )
    )
    expected = [
        (
            doc_id,
            template.license,
            template.form,
            1.0,
            len(prefix),
            len(prefix + render_template(template)),
        )
        for doc_id, template in enumerate(DEFAULT_TEMPLATES)
    ]
    assert_same_rows(scanned_df.selectExpr("doc_id", "inline(matches)"), expected)


def test_reports_coverage_of_edited_license_in_comment(documents):
    original_words = render_template(DEFAULT_TEMPLATES[0]).split()
    edited_words = [
        "# changed" if i % 10 == 5 else word for i, word in enumerate(original_words)
    ]
    full_doc, partial_doc = records(
        scan_licenses(
            documents(["\n * ".join(edited_words), " ".join(edited_words[:40])])
        ).orderBy("doc_id")
    )
    assert [(match["license"], match["coverage"]) for match in full_doc["matches"]] == [
        ("MIT", pytest.approx(0.9, abs=0.01))
    ]
    assert [
        (match["license"], match["coverage"]) for match in partial_doc["matches"]
    ] == [("MIT", pytest.approx(36 / 163))]
    assert (
        records(scan_licenses(documents([" ".join(edited_words[:32])])))[0]["matches"]
        == []
    )


@pytest.mark.parametrize(
    ("name", "rest", "coverage"),
    [
        ("MIT", "THE SOFTWARE IS", 87 / 163),
        ("ISC", "THE SOFTWARE IS", 34 / 112),
        ("BSD-2-Clause", "THIS SOFTWARE IS", 70 / 186),
    ],
)
def test_reports_partial_coverage_for_grant_without_warranty_disclaimer(
    documents, name, rest, coverage
):
    template = next(
        candidate for candidate in DEFAULT_TEMPLATES if candidate.license == name
    )
    grant = " ".join(render_template(template).split()).partition(f". {rest}")[0]
    matches_df = scan_licenses(documents([grant])).selectExpr("inline(matches)")
    assert tuples(matches_df) == [
        (name, "text", pytest.approx(coverage), 0, len(grant))
    ]


def test_unlicense_match_spans_full_text(documents):
    text = render_template(
        next(
            template
            for template in DEFAULT_TEMPLATES
            if template.license == "Unlicense"
        )
    )
    opening = text.partition(". In jurisdictions")[0]
    matches_df = scan_licenses(documents([text, opening])).selectExpr(
        "doc_id", "inline(matches)"
    )
    expected = [
        (0, "Unlicense", 1.0, len(text)),
        (1, "Unlicense", pytest.approx(0.23, abs=0.01), len(opening)),
    ]
    assert tuples(matches_df, "doc_id", "license", "coverage", "end") == expected


def test_handles_edge_case_rows_multiple_notices_and_near_misses(
    documents, odd_rows, dice
):
    multi_notice_text = f"{NOTICES['MIT']} {NOTICES['MIT']} {generate_text(dice, 30_000)} {NOTICES['GPL-3.0']} {NOTICES['MIT']}"
    rows = [
        *odd_rows,
        (1, multi_notice_text),
        (2, "Released under the Other License. All rights waived."),
    ]
    scanned_df = scan_licenses(with_clashing_columns(documents(rows))).select(
        "doc_id", "matches.license"
    )
    assert_same_rows(
        scanned_df,
        [
            (doc_id, ["MIT", "MIT", "GPL-3.0", "MIT"] if doc_id == 1 else [])
            for doc_id, _ in rows
        ],
    )


def test_handles_empty_input_and_rejects_short_templates(documents):
    assert scan_licenses(documents([])).count() == 0
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents([]), [LicenseTemplate("X", "notice", "too short")])
