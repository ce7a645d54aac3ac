"""Tests for license detection on notices absent from the training set. The unknown licenses are fictional or rare."""

from dataclasses import replace

import pytest

from aquatally.llm.licenses import fit_license_model, scan_licenses
from aquatally.llm.notices import LICENSE_FAMILIES, generate_labelled_notices
from aquatally.llm.queries import read_table
from tests.llm.support import make_docs_df, generate_sentence
from tests.support import collect_sorted_rows, get_sample_data_dir

HELD_OUT = {
    "The code is open source under the MIT license.": "MIT",
    "// SPDX-License-Identifier: MIT": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "We ship it under a BSD 3-Clause License, like its parent.": "BSD",
    "Sources are covered by the Mozilla Public License 2.0": "MPL",
    "THIS PLUGIN COMES UNDER THE GNU GENERAL PUBLIC LICENSE V2 OR LATER": "GPL",
    "The library falls under the GNU Lesser General Public License.": "LGPL",
    "Our server is offered under the GNU Affero General Public License.": "AGPL",
    "Photo by A. Author, CC BY 2.0": "CC-BY",
    "Content is shared under CC BY-SA 3.0 unless otherwise noted.": "CC-BY-SA",
    "Reuse is allowed under a Creative Commons Attribution-NonCommercial licence.": "CC-BY-NC",
    "An open access article under the CC BY-NC-ND license.": "CC-BY-NC-ND",
    "Slides: CC BY-NC-SA 4.0": "CC-BY-NC-SA",
    "The data are released under CC0 1.0.": "public-domain",
    "Copyright 1999-2012 Acme Inc. All Rights Reserved.": "proprietary",
    "Released under the Sleepy Otter License.": "unknown",
    "This work is licensed under the Zope Public License, version 2.1.": "unknown",
    "Distributed under the terms of the Frobnitz Community License.": "unknown",
    "The Apache helicopter landed near the MIT campus.": None,
    "Human rights are not reserved for the few.": None,
    "The general asked the public to stay calm.": None,
    "She released a new version of the song.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(
        read_table(spark, get_sample_data_dir("sf0.001"), "documents")
    )


def detect_licenses(spark, model, texts):
    return dict(
        collect_sorted_rows(
            scan_licenses(make_docs_df(spark, enumerate(texts)), model),
            "text",
            "license",
        )
    )


def test_classifies_held_out_texts_as_family_unknown_or_null(spark, model):
    assert not HELD_OUT.keys() & {
        paragraph for _, paragraph, _ in generate_labelled_notices(LICENSE_FAMILIES)
    }
    assert detect_licenses(spark, model, HELD_OUT) == HELD_OUT


def test_family_requires_calibrated_confidence_and_template_match(spark, model):
    notice = "Released under the MIT License."
    wrong_template_model = replace(
        model, templates={**model.templates, "MIT": model.templates["BSD"]}
    )
    high_threshold_model = replace(model, min_confidence=1.1)
    actual = [
        detect_licenses(spark, variant, [notice])[notice]
        for variant in (model, wrong_template_model, high_threshold_model)
    ]
    assert actual == ["MIT", "unknown", "unknown"]
    assert 0.5 <= model.min_confidence < 1


def test_lists_all_notices_in_long_document_and_prefers_known_family(spark, model):
    text = "\n".join(
        [
            "Released under the Sleepy Otter License.",
            *[generate_sentence(1, 50)] * 4_000,
            *["License: MIT"] * 2,
        ]
    )
    result = scan_licenses(make_docs_df(spark, [(1, text)]), model)
    expected = ("MIT", ["MIT", "unknown"], [0, 4_001, 4_002])
    assert collect_sorted_rows(result, "license", "licenses", "notices.paragraph") == [
        expected
    ]


def test_fits_model_on_empty_corpus(spark):
    expected = {
        "All rights reserved.": "proprietary",
        "A plain sentence.": None,
        "": None,
        None: None,
    }
    assert (
        detect_licenses(spark, fit_license_model(make_docs_df(spark, [])), expected)
        == expected
    )


def test_detects_all_sample_notices_without_false_positives(spark, model):
    family_by_keyword = {
        "MIT Lic": "MIT",
        "Apache": "Apache",
        "GNU Gen": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    actual = collect_sorted_rows(
        scan_licenses(
            read_table(spark, get_sample_data_dir("sf0.01"), "documents"), model
        ),
        "text",
        "licenses",
    )
    assert actual == [
        (
            text,
            sorted(
                family
                for keyword, family in family_by_keyword.items()
                if keyword in text
            ),
        )
        for text, _ in actual
    ]
