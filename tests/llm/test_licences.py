"""Licence notices are found with their families, and other text is left alone."""

from recordflow.llm.licences import find_licences, train


def test_notices_and_other_text(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "// This work is licensed under the GNU General Public License, version 3.": "GPL",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD",
    }
    others = ["The public library is under new management.", "You may not use this door.", "word " * 20_000, "", "He has a licence to drive; the version I saw was new."]
    rows = [(i, f"first line\n{text}\nlast line") for i, text in enumerate([*notices, *others])] + [(90, None), (None, "Released under the MIT License.")]
    model = train(["first line", "some plain prose about nothing in particular"])
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {(row.doc_id, row.paragraph, row.family) for row in found} == {(i, 1, family) for i, family in enumerate(notices.values())} | {(None, 0, "MIT")}
    assert find_licences(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_tags_and_unlisted_families(spark):
    notices = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
        "SPDX-License-Identifier: Frobnicate-1.0": "unknown",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA",
        "This font is distributed under the Frobnicate Open Licence.": "unknown",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = find_licences(docs, train(["some plain prose about nothing in particular"])).collect()
    assert {row.doc_id: row.family for row in found} == dict(enumerate(notices.values()))


def test_a_wrapped_notice_is_one_paragraph(spark):
    wrapped = """int x;
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * Some other text follows here.
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
Released under the MIT License.
Licensed under the Mozilla Public License, version 2.0"""
    docs = spark.createDataFrame([(1, wrapped), (2, "of this software and"), (3, "the above copyright notice")], "doc_id long, text string")
    found = find_licences(docs, train(["some plain prose about nothing in particular"])).where("doc_id = 1").collect()
    assert [(row.paragraph, row.family) for row in found] == [(1, "GPL"), (7, "Apache-2.0"), (10, "MIT"), (11, "MPL-2.0")]
