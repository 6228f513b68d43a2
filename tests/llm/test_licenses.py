"""Tests for license notice detection and inheritance. All files and copyright holders are fictional."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from chartwork.llm import plans
from chartwork.llm.license_templates import ALL_RIGHTS_RESERVED
from chartwork.llm.licenses import find_notices, scan_licenses
from tests.llm.support import documents, generate_random_text, read_table_rows
from tests.support import create_df, rows_of

FILE_SCHEMA = "doc_id bigint, path string, text string"
MIT = "Released under the MIT License."
GPL = "SPDX-License-Identifier: GPL-3.0"
BSD_HEADER = """/* Copyright 2020 Nobody in Particular
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 *
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """ *
 * 3. Neither the name of Nobody nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""


def collect_license_names(df):
    return [
        names
        for _, names in rows_of(df.select("doc_id", find_notices("text")["license"]))
    ]


def test_detects_notices_in_corpus(spark, typical):
    license_by_notice = {
        MIT: "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    texts = [
        text
        for _, text in sorted(read_table_rows(typical, "documents", "doc_id", "text"))
    ]
    actual = collect_license_names(plans.read(spark, typical, "documents"))
    assert any(actual)
    assert actual == [
        [
            license_by_notice[line]
            for line in text.split("\n")
            if line in license_by_notice
        ]
        for text in texts
    ]


def test_detects_wrapped_headers_and_notices_at_end_of_long_text(spark):
    code = f"\n\n{generate_random_text(1, 300)}"
    texts = [
        BSD_HEADER + code,
        BSD_HEADER + BSD_THIRD_CLAUSE + code,
        f"{generate_random_text(2, 400_000)}\n# {MIT.upper()}",
    ]
    texts += [
        f"{MIT}\n{GPL}",
        "The license to drive was issued under the old rules.",
        None,
        "",
    ]
    expected = [
        ["BSD-2-Clause", ALL_RIGHTS_RESERVED],
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        ["MIT"],
        ["GPL-3.0", "MIT"],
    ]
    assert collect_license_names(documents(spark, enumerate(texts))) == [
        *expected,
        [],
        [],
        [],
    ]


def test_cosine_similarity_matches_tfidf_formula(spark):
    templates = [("A", "free for all all"), ("B", "free for none")]
    text = "free free for all others"

    def compute_tfidf(document):
        doc_freq = {
            word: sum(word in template.split() for _, template in templates)
            for word in document.split()
        }
        idf = {word: 1 + math.log(3 / (1 + count)) for word, count in doc_freq.items()}
        return {
            word: (1 + math.log(count)) * idf[word]
            for word, count in Counter(document.split()).items()
        }

    text_vector = compute_tfidf(text)
    template_vector = compute_tfidf(templates[0][1])
    dot_product = sum(
        weight * template_vector.get(word, 0) for word, weight in text_vector.items()
    )
    expected_cosine = (
        dot_product
        / math.hypot(*text_vector.values())
        / math.hypot(*template_vector.values())
    )
    (notice,) = (
        documents(spark, [(1, text)])
        .select(find_notices("text", templates, 0.1))
        .first()[0]
    )
    assert (notice.license, notice.cosine) == ("A", pytest.approx(expected_cosine))


def test_inherits_from_nearest_license_file(spark):
    cases = [
        ("p/LICENSE", MIT, "MIT", "p/LICENSE", "own"),
        ("p/a.py", "code", "MIT", "p/LICENSE", "inherited"),
        ("p/x/y/b.py", None, "MIT", "p/LICENSE", "inherited"),
        ("p/x/own.py", GPL, "GPL-3.0", "p/x/own.py", "own"),
        ("p/lib/COPYING.txt", GPL, "GPL-3.0", "p/lib/COPYING.txt", "own"),
        ("p/lib/license-mit", MIT, "MIT", "p/lib/license-mit", "own"),
        ("p/lib/deep/c.py", "", "GPL-3.0", "p/lib/COPYING.txt", "inherited"),
        ("p/library/d.py", "", "MIT", "p/LICENSE", "inherited"),
        ("p/odd/LICENSE", "Ask first.", "NOASSERTION", "p/odd/LICENSE", "own"),
        ("p/odd/e.py", "", "NOASSERTION", "p/odd/LICENSE", "inherited"),
        ("q/f.py", "", None, None, None),
        (None, MIT, "MIT", None, "own"),
        (None, None, None, None, None),
    ]
    files_df = create_df(
        spark, FILE_SCHEMA, [(doc_id, *row[:2]) for doc_id, row in enumerate(cases)]
    )
    actual = rows_of(scan_licenses(files_df), "doc_id license declared_in origin")
    assert actual == [(doc_id, *row[2:]) for doc_id, row in enumerate(cases)]


def test_handles_edge_case_rows(spark):
    files_df = create_df(
        spark,
        FILE_SCHEMA,
        [(1, "LICENSE", MIT)] * 2 + [(None, "a/b", ""), (None, "", "")],
    )
    result_df = scan_licenses(
        files_df.withColumns({name: lit(7) for name in ("directory", "license", "own")})
    )
    assert (
        rows_of(result_df, "doc_id license") == [(1, "MIT")] * 2 + [(None, "MIT")] * 2
    )
    assert scan_licenses(create_df(spark, FILE_SCHEMA, [])).isEmpty()
