"""Licence detection tests. The notices below are synthetic test data and do not apply to any work."""

import random
import re
import textwrap

import pytest

from pollferry.llm.licences import (
    classify_paragraphs,
    fit_licence_model,
    build_notice_examples,
    scan_licences,
)
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import get_executed_plan, collect_sorted_tuples

MIT = "Released under the MIT License."
RESERVED = "Copyright 2020 Acme Ltd. All rights reserved."

# None of these texts appears in the training examples.
HELD_OUT = {
    "This project is licensed under the MIT license; see the file COPYING.": "mit",
    'LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (the "License");': "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "The library is licensed under the GNU Lesser General Public License v2.1.": "lgpl",
    "Our server is licensed under the GNU Affero General Public License.": "agpl",
    "Photo by Jo, licensed under CC BY 4.0.": "cc-by",
    "Photo by Jo, licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Maps are licensed under CC BY-SA 3.0.": "cc-by-sa",
    "// Use of this source code is governed by a BSD-style license that can be found here.": "bsd",
    "# SPDX-License-Identifier: MPL-2.0 (whole folder)": "mpl",
    RESERVED: "proprietary",
    "He lost his fishing license last summer.": "unknown",
    "The general told the public that version 2 was late.": "unknown",
    "Apache helicopters flew over MIT.": "unknown",
    "Licensed under the Frobnitz Community License.": "unknown",
    "We reserved all the tables.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 20)}\n{MIT if doc_id % 3 else generate_text(rng, 9)}",
        )
        for doc_id in range(200)
    ]
    return fit_licence_model(
        build_notice_examples(make_documents_df(spark, [*rows, (None, None)]))
    )


def test_classifies_held_out_texts_by_family_or_as_unknown(spark, model):
    licences_df = scan_licences(
        make_documents_df(
            spark,
            [
                (doc_id, f"bake mino\n{text}\nrase")
                for doc_id, text in enumerate(HELD_OUT)
            ],
        ),
        model,
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop",
        get_executed_plan(licences_df),
    )
    actual = dict(collect_sorted_tuples(licences_df, "doc_id", "licence"))
    assert {text: actual[doc_id] for doc_id, text in enumerate(HELD_OUT)} == HELD_OUT


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    text = "Released\nunder the MIT\nLicense\n\nMozilla Public MPL"
    paragraphs_df = classify_paragraphs(
        make_documents_df(spark, [(1, text)]), model, separator="\n\n"
    )
    assert collect_sorted_tuples(paragraphs_df, "paragraph", "family", "confirmed") == [
        (0, "mit", True),
        (1, "mpl", False),
    ]


def test_line_wrapped_notice_is_confirmed_once(spark, model):
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    expected = {
        textwrap.fill(mpl, width, break_long_words=False): (["mpl"], 1)
        for width in (1, 20, 40, 70)
    }
    expected[textwrap.indent(textwrap.fill(mit, 30), " * ").replace("\n", "\r\n")] = (
        ["mit"],
        1,
    )
    expected[f"{textwrap.fill(mpl, 30)}\n{textwrap.fill(mit, 30)}\n{RESERVED}"] = (
        ["mit", "mpl", "proprietary"],
        3,
    )
    expected["They waived all rights\nbake mino\nand reserved a table"] = ([], 0)
    licences_df = scan_licences(make_documents_df(spark, enumerate(expected)), model)
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            licences_df, "doc_id", "families", "n_confirmed"
        )
    }
    assert {text: actual[doc_id] for doc_id, text in enumerate(expected)} == expected


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(0), 100_000)
    duplicate_row = (3, f"{MIT}\n{MIT}")
    rows = [
        (1, None),
        (2, ""),
        duplicate_row,
        duplicate_row,
        (4, f"{long_text} {MIT}"),
        (None, f"{MIT}\n{RESERVED}"),
    ]
    actual = collect_sorted_tuples(
        scan_licences(make_documents_df(spark, rows), model),
        "doc_id",
        "families",
        "n_confirmed",
        "probability",
    )
    assert [row[:3] for row in actual] == [
        (1, [], 0),
        (2, [], 0),
        (3, ["mit"], 2),
        (3, ["mit"], 2),
        (4, ["mit"], 1),
        (None, ["mit", "proprietary"], 2),
    ]
    assert [row[3] and 0.9 < row[3] <= 1 for row in actual] == [
        None,
        None,
        True,
        True,
        True,
        True,
    ]
