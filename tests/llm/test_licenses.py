"""Test license detection on realistic notices against hand-written expected results."""

from tallyhouse.llm.licenses import with_licenses
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_documents_with_ids,
    add_conflicting_columns,
)

BSD_TEMPLATE = """/* Copyright (c) 2001 Someone
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
 {}
 * THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES
"""
NO_ENDORSEMENT_CLAUSE = """* 3. No name may be used to endorse or promote products derived from this
 * software without specific prior written permission."""
MIT_GRANT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it. """
MIT_NOTICE = """The above copyright notice and this permission notice shall be included
# in all copies. """
GNU_HEADER_TEMPLATE = """GNU {} PUBLIC LICENSE
 Version {}

 Copyright (C) 2007 Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""
APACHE_TITLE = "Apache License\n Version 2.0, January 2004\n\n"
APACHE_TERMS = "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n\n"

LICENSE_CASES = [
    (BSD_TEMPLATE.format(""), ["BSD-2-Clause"]),
    (BSD_TEMPLATE.format(NO_ENDORSEMENT_CLAUSE), ["BSD-3-Clause"]),
    (MIT_GRANT + MIT_NOTICE, ["MIT"]),
    (MIT_NOTICE + MIT_GRANT, []),
    (MIT_GRANT + "This license ends on Sundays. " + MIT_NOTICE, []),
    ("no full stop\nReleased under the MIT Licence.\nmore", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
    ),
    (
        "You can modify it under the terms of the GNU Lesser General Public License as published\n"
        "by the Free Software Foundation; either version 2.1 of the License, or (at your option)\n"
        "any later version.",
        ["LGPL-2.1-or-later"],
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0. More.",
        ["MPL-2.0"],
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    (
        "Shared under a Creative Commons Attribution-ShareAlike 4.0 licence",
        ["CC-BY-SA-4.0"],
    ),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
    (
        "Released under GPLv3. Released under MIT. Released under MIT.",
        ["MIT", "GPL-3.0-only"],
    ),
    ("ALL RIGHTS\nRESERVED", ["LicenseRef-All-Rights-Reserved"]),
    ("This is not licensed under the MIT license.", []),
    ("It was released under mitigating circumstances.", []),
    ("filler. " * 200_000 + "Released under the ISC license", ["ISC"]),
    (
        "SPDX-License-Identifier: MIT OR Apache-2.0 OR Zlib",
        ["MIT", "Zlib", "Apache-2.0"],
    ),
    (
        "Dual licensed under GPLv2 or later and/or the MIT license.",
        ["MIT", "GPL-2.0-or-later"],
    ),
    ("Released under the MIT license and mitigated by ISC or Zlib staff.", ["MIT"]),
    ("This is not licensed under MIT or ISC.", []),
    ("Made available under the Open Database License.", ["ODbL-1.0"]),
    (GNU_HEADER_TEMPLATE.format("GENERAL", "3, 29 June 2007"), ["GPL-3.0-only"]),
    (
        GNU_HEADER_TEMPLATE.format("LESSER GENERAL", "3, 29 June 2007"),
        ["LGPL-3.0-only"],
    ),
    (
        GNU_HEADER_TEMPLATE.format("AFFERO GENERAL", "3, 19 November 2007"),
        ["AGPL-3.0-only"],
    ),
    (APACHE_TITLE + APACHE_TERMS, ["Apache-2.0"]),
    (APACHE_TERMS + APACHE_TITLE, []),
]


def test_detects_licenses_from_notices(spark):
    rows_by_id = collect_by_id(
        with_licenses(make_documents(spark, (text for text, _ in LICENSE_CASES))).drop(
            "text"
        )
    )
    assert [rows_by_id[n].licenses for n in range(len(LICENSE_CASES))] == [
        expected for _, expected in LICENSE_CASES
    ]
    assert rows_by_id[4].license_sentences == ["mit-grant", "unknown", "mit-notice"]
    assert [rows_by_id[n].license for n in (1, 4, 16)] == [
        "BSD-3-Clause",
        "NOASSERTION",
        "NONE",
    ]


def test_classifies_every_row(spark):
    rows = [(1, None), (None, ""), *[(2, "Released under MIT.")] * 2]
    docs_df = add_conflicting_columns(
        make_documents_with_ids(spark, rows), "license", "licenses", "license_sentences"
    )
    classified_df = with_licenses(docs_df)
    assert classified_df.columns == docs_df.columns
    assert [row.license for row in classified_df.collect()] == [
        "NONE",
        "NONE",
        "MIT",
        "MIT",
    ]
    assert with_licenses(docs_df.limit(0)).isEmpty()


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    with_licenses(spark.range(9).selectExpr("string(id) AS text")).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
