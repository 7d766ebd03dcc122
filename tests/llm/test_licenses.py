import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.corpus import random_text
from tests.support import assert_same_rows, collect_sorted_rows
from wattshed.llm.license_templates import STOP_WORDS, ALL_RIGHTS_RESERVED, TEMPLATES
from wattshed.llm.licenses import UNKNOWN_LICENSE, scan_licenses

FILES_SCHEMA = "doc_id long, repo string, path string, text string"
LICENSE_BY_NOTICE = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}

# The copyright holder in this header is fictional.
GNU_HEADER = """/*
 * Copyright (C) 2020 Example Ltd. All rights reserved.
 *
 * This library is free software; you can redistribute it and/or modify it under the terms of the
 * GNU Lesser General Public License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */
int main() {}
"""


def detect_licenses(frame, texts, **options):
    rows = [(n, "repo", f"{n}.txt", text) for n, text in enumerate(texts)]
    scanned_df = scan_licenses(frame(rows, FILES_SCHEMA), **options)
    return [
        row[1:]
        for row in sorted(
            collect_sorted_rows(scanned_df, "doc_id", "license", "similarity")
        )
    ]


def test_detects_all_sample_notices_without_false_positives(frame, sample_texts):
    detections = detect_licenses(frame, sample_texts.values())
    assert any(name for name, _ in detections)
    for (name, _), text in zip(detections, sample_texts.values()):
        assert name in (
            {
                LICENSE_BY_NOTICE[notice]
                for notice in LICENSE_BY_NOTICE
                if notice in text
            }
            or {None}
        )


def test_detects_templates_headers_and_notices_in_long_documents(frame):
    cases = {
        **{template: name for name, template in TEMPLATES},
        GNU_HEADER: "LGPL-2.1",
        "# "
        + dict(TEMPLATES)["BSD-3-Clause"].replace(". ", ".\n#\n# ")
        + "\nimport os": "BSD-3-Clause",
        "# Licence: GPLv3\nimport os": "GPL-3.0",
        f"{random_text(40_000, 1)}\nReleased under the MIT License.\n{random_text(9, 2)}": "MIT",
        "The pub lost its license after the third offence.": None,
    }
    assert [name for name, _ in detect_licenses(frame, cases)] == list(cases.values())


def test_similarity_matches_reference_tfidf_cosine(frame):
    templates = [
        ("A", "red green blue licence"),
        ("B", "red red yellow licence"),
        ("C", "black"),
    ]
    texts = ["the red green license", "yellow red red red pink license", "license"]

    def count_terms(text):
        words = [
            word
            for word in re.findall(r"\w+", text.replace("licence", "license"))
            if word not in STOP_WORDS
        ]
        return Counter([*words, *pairwise(words)])

    def compute_tfidf(text):
        idf = {
            term: 1
            + math.log(4 / (1 + sum(term in count_terms(t) for _, t in templates)))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    for text, actual in zip(
        texts, detect_licenses(frame, texts, templates=templates, min_similarity=0)
    ):
        doc_vector = compute_tfidf(text)
        scores = {
            name: sum(
                doc_vector.get(term, 0) * w for term, w in compute_tfidf(t).items()
            )
            for name, t in templates
        }
        assert actual == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values()), abs=1e-6),
        )


def test_files_inherit_from_nearest_license_file_in_repo(frame):
    cases = [
        (1, "r", "LICENSE", "MIT License", "MIT", "license_file", 1),
        (
            2,
            "r",
            "lib/COPYING.txt",
            "GNU General Public License v2",
            "GPL-2.0",
            "license_file",
            2,
        ),
        (3, "r", "/lib//deep/er/a.c", None, "GPL-2.0", "inherited", 2),
        (3, "r", "/lib//deep/er/a.c", None, "GPL-2.0", "inherited", 2),
        (4, "r", "library/b.c", "", "MIT", "inherited", 1),
        (5, "r", "lib/c.c", "// SPDX-License-Identifier: ISC", "ISC", "notice", 5),
        (5, "r", "lib/c.c", "// SPDX-License-Identifier: ISC", "ISC", "notice", 5),
        (6, "r", "own/licence.md", "Ask us first.", UNKNOWN_LICENSE, "license_file", 6),
        (7, "r", "own/d.c", "", UNKNOWN_LICENSE, "inherited", 6),
        (8, "other", "lib/e.c", "", None, None, None),
        (9, "r", None, "", None, None, None),
        (10, None, "LICENSE-MIT", "MIT License", "MIT", "license_file", 10),
        (11, None, "LICENSE-ISC", "ISC License", "ISC", "license_file", 11),
        (None, None, "f.c", "", "ISC", "inherited", 11),
        *[
            (n, "r", f"lib/{n}.c", "", "GPL-2.0", "inherited", 2)
            for n in range(100, 500)
        ],
    ]
    scanned_df = scan_licenses(
        frame(
            [(*case[:4], "clash") for case in cases], f"{FILES_SCHEMA}, license string"
        )
    )
    actual = collect_sorted_rows(
        scanned_df, "doc_id", "license", "evidence", "evidence_doc_id"
    )
    assert_same_rows(actual, [(case[0], *case[4:]) for case in cases])


def test_empty_input(frame):
    assert scan_licenses(frame([], FILES_SCHEMA)).isEmpty()
