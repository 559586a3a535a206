"""Tests for the licence classifier on held-out notices."""

from __future__ import annotations

import pytest

from skipcast.llm.license_fitting import fit_license_model
from skipcast.llm.licenses import scan_licenses
from tests.llm import support
from tests.llm.support import make_edge_case_documents, random_text, table

# Synthetic test data. The copyright holders and the two unknown licences are fictional.
NOTICES = {
    "Copyright 2021 Example Ltd. This library is released under the MIT license.": "MIT",
    "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": "Apache",
    "Our plugin is distributed under the terms of the GNU General Public License v2.": "GPL",
    "The parser is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is released under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photo by a reader, licensed under CC BY-SA 3.0": "CC-BY-SA",
    "Figures are licensed under CC BY-NC 4.0 by their authors.": "CC-BY-NC",
    "The data set is licensed under CC BY 4.0.": "CC-BY",
    "(c) 2019 Example Press. All Rights Reserved.": "proprietary",
    "This work is licensed under the Frobnitz Community License.": "unknown",
    "Released under the Quux Public License, version 3.": "unknown",
    "She renewed her fishing license and reserved a boat.": "none",
    "Apache helicopters were shown to the general public.": "none",
    "Er fährt mit dem Zug und mit dem Rad.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    corpus = [(n, random_text(n, 30)) for n in range(50)] + [
        (50, "Released under the MIT License.")
    ] * 20
    return fit_license_model(
        support.with_conflicting_columns(
            table(spark, corpus + make_edge_case_documents())
        )
    )


def test_distinguishes_license_families_unknown_licenses_and_prose(spark, model):
    rows = [
        (n, f"{random_text(n, 40)}\n{notice}\n{random_text(-n, 40)}")
        for n, notice in enumerate(NOTICES)
    ]
    actual = scan_licenses(table(spark, rows), model).orderBy("doc_id").collect()
    assert dict(zip(NOTICES, (row.license for row in actual), strict=True)) == NOTICES
    for row in actual:
        if row.license in ("none", "unknown"):
            assert row.licenses == []
        else:
            assert row.license_probability >= 0.5 and row.template_similarity >= 0.8


def test_handles_multiple_notices_long_texts_and_edge_cases(spark, model):
    multi_license_text = f"All rights reserved.\n{random_text(1, 50_000)} Released under the MIT License. {random_text(2, 9)}"
    docs_df = table(
        spark,
        [
            *make_edge_case_documents(),
            (906, multi_license_text),
            (None, multi_license_text),
        ],
    )
    actual = scan_licenses(support.with_conflicting_columns(docs_df), model).collect()
    assert len(actual) == len(
        make_edge_case_documents()
    ) + 2 and support.preserves_conflicting_columns(actual)
    for row in actual:
        assert row.licenses == (
            ["MIT", "proprietary"] if row.text == multi_license_text else []
        )
        assert (
            (row.license == "none")
            == (row.license_probability is None)
            == (row.text != multi_license_text)
        )
