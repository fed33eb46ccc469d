"""Licence notices in made-up texts."""

from __future__ import annotations

import textwrap

from keyflow.llm import license_rules as lr

MIT = """Copyright 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


def test_notices(spark):
    s = lr.SENTENCES
    texts = {
        1: MIT,
        2: "Some text | here\nReleased under the MIT License.",
        3: f"{s['bsd-grant']}\n1. {s['bsd-source']}\n2. {s['bsd-binary']}\n",
        4: f"{s['bsd-grant']} {s['bsd-source']} {s['bsd-binary']} Between. {s['bsd-names']}",
        5: f"{s['bsd-source']} {s['bsd-grant']}",
        6: "The MIT License is mentioned here. All rights of way.",
        7: None,
        8: "",
        9: "x " * 100_000 + "\nALL   rights reserved!",
        10: "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.",
    }
    rows = [(i, t, "x") for i, t in texts.items()] + [(2, texts[2], "x")]
    got = lr.licensed_documents(spark.createDataFrame(rows, "doc_id long, text string, licences string")).collect()
    assert {r.doc_id: r.licences for r in got} == {
        1: ["MIT"],
        2: ["MIT"],
        3: ["BSD-2-Clause"],
        4: ["BSD-3-Clause"],
        5: [],
        9: ["All-Rights-Reserved"],
        10: ["Apache-2.0", "CC-BY-NC-4.0"],
    }
    assert len(got) == 8


def test_every_rule_plain_and_commented(spark):
    texts = []
    notices = lr.SENTENCES | {i: lr._TAG + names[0] for i, names in lr._TAGS.items()} | {i: f"This project is licensed under the {names[0]}." for i, names in lr.NAMES.items()}
    for licence, rule in lr.RULES:
        lines = ["Copyright 2024 Acme", "", *[line for i in rule for line in textwrap.wrap(notices[i], 60)]]
        for start, sign, end in [("", "", ""), ("", "# ", ""), ("/*\n", " * ", "\n */"), ("", "// ", ""), ("", "dnl ", "")]:
            texts.append((licence, start + "\n".join((sign + line).rstrip() for line in lines) + end))
    rows = [(i, text) for i, (_, text) in enumerate(texts)]
    got = {r.doc_id: r.licences for r in lr.licensed_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [text for i, (licence, text) in enumerate(texts) if licence not in got.get(i, [])] == []


def test_line_breaks_before_capitals_within_a_notice(spark):
    text = "Acme\nThis work is licensed under the GNU\nGeneral Public License, version 3.\nMore"
    got = lr.licensed_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got.licences == ["GPL-3.0-only"]


def test_usual_notices(spark):
    texts = {
        "MIT": "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.",
        "GPL-2.0-or-later": "Acme is free software; you can redistribute it and/or modify\nit under the terms of the GNU General"
        " Public License as published by\nthe Free Software Foundation; either version 2 of the License, or\n(at your option)"
        " any later version.\n",
        "AGPL-3.0-only": "The software is released under the GNU AGPLv3.",
        "LGPL-3.0-or-later": "Licensed under the LGPL v3 or later.",
        "BSL-1.0": "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)",
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"
        " of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
    }
    rows = list(enumerate(texts.values()))
    got = lr.licensed_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in got} == {i: [licence] for i, licence in enumerate(texts)}


def test_empty_table(spark):
    assert lr.licensed_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_any_holder_makes_three_clauses(spark):
    s = lr.SENTENCES
    two = f"{s['bsd-grant']}\n\n * {s['bsd-source']}\n * {s['bsd-binary']}\n"
    holders = ["Google Inc.", "the University of California, Berkeley", "Acme Ltd", "the <organization>", "J. Doe & Sons GmbH", "the copyright holder"]
    texts = [two + " * " + s["bsd-names"].replace("the copyright holder", h) for h in holders]
    rows = list(enumerate([*texts, f"{two}\n{texts[0]}"]))
    got = {r.doc_id: r.licences for r in lr.licensed_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: ["BSD-3-Clause"] for i in range(6)} | {6: ["BSD-2-Clause", "BSD-3-Clause"]}


def test_identifiers_and_creative_commons_names(spark):
    texts = {
        "// SPDX-License-Identifier: MIT\n#include <a.h>": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0\nimport os\n": ["GPL-2.0-only"],
        "/* SPDX-License-Identifier: GPL-3.0-or-later */": ["GPL-3.0-or-later"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": ["CC-BY-NC-SA-4.0"],
        "SPDX-License-Identifier: MIT-0\nx": None,
    }
    rows = list(enumerate(texts))
    got = {r.doc_id: r.licences for r in lr.licensed_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got.get(i) for i, _ in rows] == list(texts.values())
