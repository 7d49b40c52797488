"""Tests for licence detection by sentence patterns and their order. Copyright holders are fictional."""

from callmeter.llm.licenses import KEYWORDS, SENTENCE_PATTERNS, scan_licenses
from callmeter.llm.queries import license_scan
from tests.compare import collect_rows
from tests.llm.samples import (
    documents,
    get_physical_plan,
    generate_random_text,
    read_input_rows,
)

BSD_GRANT = """ * Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Its name may not be used to endorse or promote products derived from
 *    this software without specific prior written permission.
"""
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy:\n\n"
)
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in it.\n"
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_HEADER = """# You can redistribute it and/or modify it under the terms of the
# GNU General Public License as published by the Free Software Foundation; either
# version 2 of the License, or (at your option) any later version."""

CASES = {
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_GRANT
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: ["LicenseRef-all-rights-reserved", "LicenseRef-unknown"],
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    GPL_HEADER: ["GPL-2.0-or-later"],
    "Released under GPLv3.": ["GPL-3.0-only"],
    "Distributed under the GNU Lesser General Public Licence, version 2.1.": [
        "LGPL-2.1-only"
    ],
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
    "Available under a Creative Commons Attribution-ShareAlike 4.0 licence.": [
        "CC-BY-SA-4.0"
    ],
    "RELEASED  UNDER THE MIT LICENSE\nLicensed under CC BY-NC 4.0": [
        "MIT",
        "CC-BY-NC-4.0",
    ],
    "Released under the MIT License. " * 3: ["MIT"],
    generate_random_text(1, 50_000) + " Released under the ISC license.": ["ISC"],
    "Licensed under the Frobnitz Terms.": ["LicenseRef-unknown"],
    "This is not licensed under the MIT License.": [],
    "I prefer the MIT License to the Apache License, Version 2.0.": [],
    "": [],
    None: [],
}


def test_detects_licenses_from_sentence_sequences(spark):
    scanned_df = scan_licenses(documents(spark, CASES))
    assert dict(collect_rows(scanned_df, "text", "licenses")) == CASES
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_supports_custom_sentence_patterns_and_rules(spark):
    scanned_df = scan_licenses(
        documents(
            spark, ["You may read it. Filler. You may not sell it.", "You may read it."]
        ),
        sentences=[("READ", "may read"), ("NO_SALE", "may not sell")],
        rules=[("Read-Only", "READ NO_SALE"), ("Open", "READ")],
        keywords=["may"],
    )
    assert collect_rows(scanned_df, "sentence_ids", "licenses") == [
        (["READ", "NO_SALE"], ["Read-Only"]),
        (["READ"], ["Open"]),
    ]


def test_every_sentence_pattern_contains_a_keyword():
    assert [
        name
        for name, pattern in SENTENCE_PATTERNS
        if not any(keyword in pattern for keyword in KEYWORDS)
    ] == []


def test_sample_corpus_matches_substring_search(spark, data_dir):
    license_by_notice = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "GNU General Public License, version 3.": "GPL-3.0-only",
        "Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "LicenseRef-all-rights-reserved",
    }
    actual = dict(collect_rows(license_scan(spark, data_dir), "doc_id", "licenses"))
    for row in read_input_rows(data_dir, "documents"):
        assert set(actual[row["doc_id"]]) == {
            license_by_notice[n] for n in license_by_notice if n in row["text"]
        }
