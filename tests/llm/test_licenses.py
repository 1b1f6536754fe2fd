"""Tests for license detection. Notices use real license text with fictional copyright holders."""

import re

import pytest

from spinledger.llm import queries
from spinledger.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, stored
from tests.support import get_executed_plan, collect_sorted_rows

BSD_HEADER = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = """ * 3. No name may be used to endorse or promote products derived from this
 *    software without specific prior written permission. */"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software.

The above copyright notice and this permission notice shall be included in all copies."""
GPL_NOTICE_TEMPLATE = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License."""

LICENSE_NOTICE_CASES = {
    BSD_HEADER
    + SOURCE_CLAUSE
    + BINARY
    + ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_HEADER + SOURCE_CLAUSE + BINARY: (["BSD-2-Clause"], "permissive"),
    BINARY + SOURCE_CLAUSE: ([], "none"),
    MIT: (["MIT"], "permissive"),
    GPL_NOTICE_TEMPLATE.format("", 2): (["GPL-2.0"], "copyleft"),
    GPL_NOTICE_TEMPLATE.format("Lesser ", 2.1): (["LGPL-2.1"], "weak_copyleft"),
    GPL_NOTICE_TEMPLATE.format("Affero ", 3): (["AGPL-3.0"], "copyleft"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "RELEASED UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "Distributed under Apache 2.0": (["Apache-2.0"], "permissive"),
    "Available under CC BY-NC-SA 4.0.": (["CC-BY-NC-SA-4.0"], "restricted"),
    "Licensed under a Creative Commons Attribution 4.0 License.": (
        ["CC-BY-4.0"],
        "permissive",
    ),
    "This is not licensed under the MIT License. I have a driving licence from MIT.": (
        [],
        "none",
    ),
    f"Released under the MIT License. {generate_text(1, 30_000)}\nAll rights reserved.": (
        ["LicenseRef-All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return sorted(
        scan_licenses(documents(spark, list(enumerate(LICENSE_NOTICE_CASES)))).collect()
    )


@pytest.mark.parametrize(
    ("number", "expected"), list(enumerate(LICENSE_NOTICE_CASES.values()))
)
def test_detects_license_notices(scanned, number, expected):
    assert (scanned[number].licenses, scanned[number].family) == expected


def test_sentence_ids_preserve_document_order(scanned):
    clauses = ["bsd_permission", "bsd_source", "bsd_binary"]
    assert scanned[1].sentence_ids == ["unknown", "rights_reserved", *clauses]


def test_handles_empty_input_edge_cases_and_duplicates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    actual = scan_licenses(
        documents(spark, EDGE_CASE_ROWS * 2 + [(None, None)])
    ).collect()
    assert [tuple(row)[1:] for row in actual] == [([], "none", [])] * 21


def test_sample_scan_matches_substring_search_without_shuffles_or_udfs(
    spark, sample_dir
):
    notice_by_license = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT",
    }
    expected = [
        (
            doc_id,
            ",".join(
                name for name, notice in notice_by_license.items() if notice in text
            ),
        )
        for doc_id, text in stored(sample_dir, "documents", "doc_id", "text")
    ]
    result_df = queries.license_scan(spark, str(sample_dir))
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == sorted(expected)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result_df))
