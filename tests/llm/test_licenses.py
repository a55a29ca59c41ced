"""All notices in these tests are synthetic, based on the wording of the public licences."""

from __future__ import annotations

import re

from lakewarden.llm import license_rules, queries
from lakewarden.llm.licenses import scan_licenses
from tests.llm.corpus import documents, make_edge_case_rows
from tests.plain_zone import read_rows
from tests.support import assert_rows_equal, get_physical_plan

RESERVED = "LicenseRef-All-Rights-Reserved"
UNKNOWN = "LicenseRef-Unknown"
COPYRIGHT_LINE = "Copyright (c) 2020 Ada Quill. All rights reserved.\n"
FILLER_TEXT = "Other words. " * 5
BSD_CLAUSES = [
    " * Redistribution and use in source and binary forms, with or without\n * modification, are"
    " permitted provided that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright notice.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. Neither the name of the holder may be used to endorse or promote products\n * derived"
    " from this software without specific prior written permission.\n",
]
ADVERTISING_CLAUSE = (
    " * All advertising materials mentioning features or use of this software say so.\n"
)
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it. ",
    "The above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the Software. ",
    "THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND.",
]
NOTICES = {
    COPYRIGHT_LINE + "".join(BSD_CLAUSES): (["BSD-3-Clause"], "permissive"),
    COPYRIGHT_LINE + "".join(BSD_CLAUSES[:3]): (["BSD-2-Clause"], "permissive"),
    "".join(BSD_CLAUSES[::-1]): ([UNKNOWN], "unknown"),
    BSD_CLAUSES[0]
    + BSD_CLAUSES[1]
    + FILLER_TEXT
    + BSD_CLAUSES[2]: ([UNKNOWN], "unknown"),
    COPYRIGHT_LINE + "".join(MIT): (["MIT"], "permissive"),
    MIT[0] + MIT[2]: (["MIT-0"], "permissive"),
    COPYRIGHT_LINE: ([RESERVED], "proprietary"),
    COPYRIGHT_LINE
    + FILLER_TEXT
    + "Released under the MIT licence": (["MIT", RESERVED], "proprietary"),
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
    "License as published by the Free Software Foundation; either version 2.1 of the License, or\n"
    "(at your option) any later version.": (["LGPL-2.1-or-later"], "copyleft"),
    "Distributed under the GPLv2": (["GPL-2.0-only"], "copyleft"),
    "// SPDX-License-Identifier: GPL-3.0-or-later": (["GPL-3.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: MIT OR Apache-2.0": (["Apache-2.0", "MIT"], "permissive"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": (
        ["CC-BY-NC-SA-4.0"],
        "non_commercial",
    ),
    "Available under CC BY 4.0": (["CC-BY-4.0"], "permissive"),
    "".join([*BSD_CLAUSES[:3], ADVERTISING_CLAUSE, BSD_CLAUSES[3]]): (
        ["BSD-4-Clause"],
        "permissive",
    ),
    "Released under the GNU Lesser General Public License v3.": (
        ["LGPL-3.0-only"],
        "copyleft",
    ),
    "Released under the GNU Affero General Public License v3.": (
        ["AGPL-3.0-only"],
        "copyleft",
    ),
    "SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "Licensed under the GPL.": (["LicenseRef-GPL-Unversioned"], "copyleft"),
    "Licensed under CC BY-NC.": (["LicenseRef-CC-BY-NC-Unversioned"], "non_commercial"),
    'name: quill\n  "license": "MIT",': (["MIT"], "permissive"),
    "Photo: Ada Quill, CC BY-ND 2.0": (["CC-BY-ND-2.0"], "no_derivatives"),
    "https://creativecommons.org/licenses/by-sa/4.0/": (["CC-BY-SA-4.0"], "copyleft"),
    "Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 A. Everyone is"
    " permitted to copy and distribute verbatim copies of this license document.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Permission is granted to anyone to use this software for any purpose. 1. The origin of this"
    " software must not be misrepresented. 2. Altered source versions must be plainly marked as"
    " such, and must not be misrepresented.": (["Zlib"], "permissive"),
    "© 2020 Ada Quill. Tous droits réservés.": ([RESERVED], "proprietary"),
    "Send me a cc by mail. The GPL is much discussed.": ([], "none"),
    "This poem is in the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    "Licensed under the Quill Community License.": ([UNKNOWN], "unknown"),
    "This is not licensed under the MIT License.": ([], "none"),
    "Er fährt mit Lizenz; a driving license gives rights.": ([], "none"),
}


def test_detects_licenses_by_sentence_content_and_order(spark):
    rows = [*make_edge_case_rows(), *enumerate(NOTICES)]
    scanned_df = scan_licenses(documents(spark, rows))
    expected = [
        (doc_id, "extra", *NOTICES.get(text, ([], "none"))) for doc_id, text in rows
    ]
    assert_rows_equal(
        scanned_df.select("doc_id", "row", "licenses", "license_category"), expected
    )


def test_detects_notice_at_end_of_long_text(spark):
    [row] = scan_licenses(
        documents(spark, [(1, "Words. " * 200_000 + COPYRIGHT_LINE)])
    ).collect()
    assert row.license_sentences == ["Copyright", "AllRightsReserved"]


def test_stated_licenses_query_detects_sample_licenses_without_python_udfs(
    spark, sample_dir
):
    license_by_phrase = {
        "GNU General Public License": "GPL-3.0-only",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "MIT License": "MIT",
        "All rights reserved": RESERVED,
    }
    expected = [
        (
            row["doc_id"],
            [
                name
                for phrase, name in license_by_phrase.items()
                if phrase in row["text"]
            ],
        )
        for row in read_rows(sample_dir, "documents")
    ]
    scanned_df = queries.stated_licenses(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned_df))
    assert_rows_equal(scanned_df.select("doc_id", "licenses"), expected)


def test_rules_reference_known_sentences_and_categorised_licenses():
    grant_sentences = (f"Under-{name}" for name in license_rules.LICENSE_NAME_PATTERNS)
    known_sentences = {
        *license_rules.SENTENCE_PATTERNS,
        *grant_sentences,
        license_rules.UNKNOWN_GRANT,
    }
    for rule in license_rules.RULES:
        assert set(re.findall("[^ ?|]+", rule.sentences)) <= known_sentences
        assert re.search("|".join(license_rules.CATEGORIES.values()), rule.license)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
