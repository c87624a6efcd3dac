import random
import textwrap

import pyarrow.parquet as pq
import pytest

from staymart.llm.license_templates import Template, common_templates
from staymart.llm.licenses import CUE_PATTERN, LicenseScanner, scan_licenses
from tests.llm.corpora import (
    collect_and_verify,
    make_corpus,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(common_templates(), CUE_PATTERN, 0.7)


def wording(license):
    return max((t.wording for t in common_templates() if t.license == license), key=len)


@pytest.mark.parametrize("context", [0, 3, 300])
def test_identifies_each_template_unambiguously(scanner, context):
    rng = random.Random(context)
    for template in common_templates():
        notice = "\n# ".join(textwrap.wrap(" ".join(template.wording.split()), 70))
        (match,) = scanner.scan(
            f"{generate_text(rng, context)}\n{notice}\n{generate_text(rng, context)}"
        )
        assert (match.license, match.similarity) == (template.license, 1), template
        assert match.saved_bytes > 0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("RELEASED UNDER THE MIT LICENCE", ["MIT"]),
        ("Use it under the GPLv3 or under the MIT License.", ["GPL-3.0", "MIT"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("Licensed under the GNU General Public License, version 7.", []),
        ("This is not licensed under the MIT License.", []),
        ("They lost their driving license under the bridge, without permission.", []),
    ],
)
def test_matching_respects_license_names_versions_and_negation(scanner, text, expected):
    assert [match.license for match in scanner.scan(text)] == expected


@pytest.mark.parametrize(
    "notice, license",
    [
        ("Released under the MIT License.", "MIT"),
        ("All rights reserved.", "LicenseRef-All-Rights-Reserved"),
    ],
)
def test_detects_short_notice_regardless_of_saved_bytes(
    scanner, samples, notice, license
):
    texts = pq.read_table(f"{samples}/sf0.1/documents.parquet")["text"].drop_null()[
        :2_500
    ]
    for text in texts.to_pylist():
        matches = scanner.scan(f"{text[-400:]}\n{notice}")
        assert [match.license for match in matches][-1:] == [license], text[-400:]


def test_reports_missing_and_added_words(scanner):
    # A synthetic variant of the MIT license.
    text = (
        wording("MIT")
        .replace("sublicense, ", "")
        .replace("any person", "any friendly person")
    )
    (match,) = scanner.scan(text)
    assert (match.license, match.missing, match.added) == (
        "MIT",
        ["sublicense"],
        ["friendly"],
    )


def test_detects_all_notices_in_long_file(scanner):
    license_ids = [
        "MIT",
        "BSD-3-Clause",
        "GPL-2.0",
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "LGPL-3.0",
    ] * 3
    assert [
        match.license for match in scanner.scan("\n\n".join(map(wording, license_ids)))
    ] == license_ids


def test_edge_cases_have_no_notices_and_trailing_notice_has_correct_offsets(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(random.Random(1), 30_000) + " © All rights reserved."),
    ]
    for row in collect_and_verify(
        scan_licenses(make_corpus(spark, rows, "notices", "licenses")), rows
    ):
        matched_texts = [row.text[notice.start : notice.stop] for notice in row.notices]
        assert matched_texts == ["All rights reserved"] * (row.doc_id == 1)
        assert len(row.licenses) == len(matched_texts)


def test_supports_custom_templates_and_empty_input(spark):
    templates = [Template("House", "You have permission to read this aloud")]
    docs = make_corpus(spark, [(1, "You have permission to read this aloud!")])
    assert scan_licenses(docs, templates).first().licenses == ["House"]
    assert scan_licenses(make_corpus(spark, [])).collect() == []
