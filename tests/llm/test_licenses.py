"""Tests for licence detection. All repositories and notices are synthetic, except the published texts in ``license_files``."""

import math
import random
from collections import Counter
from pathlib import Path

import pytest

from drivelake.llm import joins, licenses
from drivelake.llm.license_templates import LICENSE_NOTICES, load_common_templates
from drivelake.llm.licenses import scan_licenses
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_text,
    table,
    with_conflicting_columns,
    words,
)

FILES_SCHEMA = "repo STRING, path STRING, text STRING"
TEMPLATES_SCHEMA = "license STRING, text STRING"

APACHE_HEADER = """# Copyright 2020 Made-Up Ltd. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at

print("hello")"""
GPL_2_HEADER = """/*
 * This program is free software; you can redistribute it and/or modify it under the terms of the
 * GNU General Public License as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 */"""
LICENSE_REFERENCE_HEADER = """// Copyright 2020 Made-Up Ltd. All rights reserved.
// Use of this source code is governed by a BSD-style
// license that can be found in the LICENSE file."""
CONFIDENTIAL_NOTICE = (
    "This code is confidential. You may not copy, publish or train on it."
)
MPL_HEADER = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""


def run_license_detection(spark, files, **options):
    """Scan each file in its own repository and return ``(license, similarity)`` keyed by ``(path, text)``."""
    files_df = table(
        spark, [(str(i), *file) for i, file in enumerate(files)], FILES_SCHEMA
    )
    results = scan_licenses(files_df, load_common_templates(spark), **options).collect()
    return {(row.path, row.text): (row.license, row.similarity) for row in results}


def test_prefers_file_header_then_nearest_license_file(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 4)
    bsd_text = f"Copyright (c) Nobody.\nAll rights reserved.\n\n{LICENSE_NOTICES['BSD-3-Clause'][1]}"
    inherited_mit = ("MIT", "inherited", "LICENSE")
    inherited_bsd = ("BSD-3-Clause", "inherited", "vendor/x/COPYING.txt")
    no_license = (None, "none", None)
    cases = [
        (
            ("a", "LICENSE", f"MIT License\n\n{LICENSE_NOTICES['MIT'][2]}"),
            ("MIT", "license_file", "LICENSE"),
        ),
        (
            ("a", "vendor/x/COPYING.txt", bsd_text),
            ("BSD-3-Clause", "license_file", "vendor/x/COPYING.txt"),
        ),
        (("a", "vendor/x/deep/er/y.c", "int y;"), inherited_bsd),
        (("a", "/vendor//x/./z.c", ""), inherited_bsd),
        (("a", "vendor/xy/w.c", None), inherited_mit),
        (("a", "src/main.py", APACHE_HEADER), ("Apache-2.0", "header", "src/main.py")),
        (
            ("a", "src/license.py", GPL_2_HEADER),
            ("GPL-2.0", "header", "src/license.py"),
        ),
        (
            ("a", "closed/LICENSE.md", CONFIDENTIAL_NOTICE),
            ("unknown", "license_file", "closed/LICENSE.md"),
        ),
        (
            ("a", "closed/deep/v.c", "int v;"),
            ("unknown", "inherited", "closed/LICENSE.md"),
        ),
        (
            ("a", "own/LICENSE", "All rights reserved."),
            ("LicenseRef-Proprietary", "license_file", "own/LICENSE"),
        ),
        (
            (
                "a",
                "t.c",
                "// All rights reserved.\n// SPDX-License-Identifier: EPL-2.0",
            ),
            ("unknown", "header", "t.c"),
        ),
        (
            ("a", "odd.c", "Distributed under the Made-Up Widget Licence"),
            ("unknown", "header", "odd.c"),
        ),
        (("a", "src/main.go", LICENSE_REFERENCE_HEADER), inherited_mit),
        (
            ("a", "src/talk.txt", "She lost her driving license under the old rules."),
            inherited_mit,
        ),
        (
            ("a", "src/talk.txt", "// SPDX-License-Identifier: MPL-2.0"),
            ("MPL-2.0", "header", "src/talk.txt"),
        ),
        (
            ("b", "long", f"{make_text(0, 50_000)}\nLICENSED UNDER CC BY-NC 4.0."),
            ("CC-BY-NC-4.0", "header", "long"),
        ),
        (("b", "vendor/x/y.c", "int y;"), no_license),
        (
            (None, "LICENSE", "Released under the MIT License."),
            ("MIT", "license_file", "LICENSE"),
        ),
        ((None, "y.c", "int y;"), no_license),
        (("a", None, "int y;"), no_license),
        (
            ("a", None, "All rights reserved."),
            ("LicenseRef-Proprietary", "header", None),
        ),
        *[(("a", f"many/{i % 9}/{i}.c", "x"), inherited_mit) for i in range(60)],
    ]
    cases += cases[:6]
    files_df = with_conflicting_columns(
        table(spark, [file for file, _ in cases], FILES_SCHEMA), "license", "folder"
    )
    actual = collect_and_check_passthrough(
        scan_licenses(files_df, load_common_templates(spark))
    )
    assert Counter(
        (row[:3], (row.license, row.basis, row.evidence_path)) for row in actual
    ) == Counter(cases)


def test_detects_notices_without_keywords_and_ignores_incidental_words(spark):
    cases = {
        ("a.c", f"{MPL_HEADER}\n\nint a;"): "MPL-2.0",
        ("a.md", "CC BY-NC 4.0"): "CC-BY-NC-4.0",
        ("a.md", f"{make_text(0, 200)}\nReleased under CC BY-NC 4.0."): "CC-BY-NC-4.0",
        (
            "a.md",
            "Creative Commons Attribution-NonCommercial 4.0 International",
        ): "CC-BY-NC-4.0",
        ("a.py", "# MIT License"): "MIT",
        ("a.py", "# Unlicense"): "Unlicense",
        ("LICENSE", "MIT"): "MIT",
        ("a.txt", "Mit oder ohne Zucker?\nMit."): None,
    }
    assert {
        file: name for file, (name, _) in run_license_detection(spark, cases).items()
    } == cases


def test_detects_published_licenses_in_license_files_and_headers(spark):
    cases = {}
    for path in (Path(__file__).parent / "license_files").iterdir():
        name, text = path.name.partition("_")[0], path.read_text(encoding="utf-8")
        cases[path.name, "LICENSE", "Released under the MIT License."] = (
            "MIT",
            "license_file",
        )
        cases[path.name, "vendor/LICENSE", text] = (name, "license_file")
        cases[path.name, "vendor/deep/a.c", "int a;"] = (name, "inherited")
        if name.startswith("BSD"):
            header = "".join(f"# {line}\n" for line in text.splitlines())
            cases[path.name, "b.py", f"{header}\n{make_text(0, 500)}"] = (
                name,
                "header",
            )
    actual = scan_licenses(
        table(spark, cases, FILES_SCHEMA), load_common_templates(spark)
    ).collect()
    assert {row[:3]: (row.license, row.basis) for row in actual} == cases


@pytest.mark.parametrize("min_similarity", [0.4, 0.75])
def test_passage_pruning_does_not_change_results(spark, monkeypatch, min_similarity):
    rng, files = random.Random(0), []
    for i, (_, text, _) in enumerate(load_common_templates(spark).collect() * 4):
        sampled_words = [word for word in text.split() if rng.random() < 0.7]
        files.append(
            (
                f"{i}.txt",
                f"{' '.join(sampled_words * rng.randint(1, 3))} {make_text(i, i % 3 + 1)}",
            )
        )
    actual = run_license_detection(spark, files, min_similarity=min_similarity)
    monkeypatch.setattr(licenses, "_within_reach", lambda passages, *_: passages)
    assert actual == run_license_detection(spark, files, min_similarity=min_similarity)
    assert {name is None for name, _ in actual.values()} == {True, False}


def test_uses_tf_idf_cosine_similarity_and_breaks_ties_by_name_descending(spark):
    templates_df = table(
        spark,
        [("A", "license one"), ("B", "license two"), (None, "license"), ("A", None)],
        TEMPLATES_SCHEMA,
    )
    files_df = table(
        spark,
        [("r", "1", "license one one other"), ("r", "2", "license one two")],
        FILES_SCHEMA,
    )
    results = scan_licenses(files_df, templates_df, min_similarity=0.5).collect()
    actual = {row.path: (row.license, round(row.similarity, 4)) for row in results}
    idf = 1.693147
    repeated_term_similarity = (1 + idf**3) / (
        (1 + idf**2) * (1 + idf**4 + idf**2)
    ) ** 0.5
    assert actual == {
        "1": ("A", round(repeated_term_similarity, 4)),
        "2": ("B", round(((1 + idf**2) / (1 + 2 * idf**2)) ** 0.5, 4)),
    }


def test_random_directory_trees_match_reference_tf_idf_and_inheritance(spark):
    rng, vocabulary = random.Random(0), words(0, 60)
    templates = [
        (name, " ".join(rng.choices(vocabulary, k=rng.randint(4, 14))))
        for name in "AABCDE"
    ]

    def make_line() -> str:
        sampled_terms = [
            term for term in rng.choice(templates)[1].split() if rng.random() < 0.7
        ]
        return " ".join(
            sampled_terms
            + rng.choices([*vocabulary, "unheard", "of"], k=rng.randint(1, 6))
        )

    def compute_tf_idf(text: str) -> dict[str, float]:
        counts = Counter(text.split())
        postings = {
            term: {
                name
                for name, template_text in templates
                if term in template_text.split()
            }
            for term in counts
        }
        return {
            term: (1 + math.log(n)) * (1 + math.log(5 / max(len(postings[term]), 1)))
            for term, n in counts.items()
        }

    def score_passage(passage: str, name: str, template_text: str) -> tuple:
        passage_vec = compute_tf_idf(passage)
        template_vec = compute_tf_idf(template_text)
        dot = sum(
            weight * template_vec.get(term, 0) for term, weight in passage_vec.items()
        )
        norm = math.hypot(*template_vec.values())
        similarity = round(dot / math.hypot(*passage_vec.values()) / norm, 6)
        return similarity, round(similarity * norm, 6), name

    def detect_notice(path: str, text: str) -> tuple | None:
        best_matches = [
            max(score_passage(passage, *template) for template in templates)
            for passage in (*text.split("\n"), text)
        ]
        candidates = [
            (weighted_score, similarity, name)
            for similarity, weighted_score, name in best_matches
            if similarity >= 0.75
        ]
        if candidates:
            return max(candidates)[2], pytest.approx(max(candidates)[1], abs=2e-6), path
        return ("unknown", None, path) if path.endswith("LICENSE") else None

    files = {}
    for i in range(300):
        path = [
            *rng.choices("xyz", k=rng.randint(0, 4)),
            "LICENSE" if i % 9 == 0 else f"{i}.c",
        ]
        files[rng.choice("pqrst"), "/".join(path)] = "\n".join(
            make_line() for _ in range(rng.randint(1, 2))
        )
    notices = {
        (repo, path): detect_notice(path, text) for (repo, path), text in files.items()
    }
    expected = {}
    for repo, path in files:
        ancestor_licenses = [
            "/".join([*path.split("/")[:depth], "LICENSE"])
            for depth in range(path.count("/"), -1, -1)
        ]
        expected[repo, path] = next(
            filter(None, (notices.get((repo, p)) for p in (path, *ancestor_licenses))),
            (None,) * 3,
        )
    files_df = table(
        spark, [(*file, text) for file, text in files.items()], FILES_SCHEMA
    )
    actual = scan_licenses(
        files_df, table(spark, templates, TEMPLATES_SCHEMA)
    ).collect()
    assert {
        row[:2]: (row.license, row.similarity, row.evidence_path) for row in actual
    } == expected
    assert {row.license for row in actual} == {*"ABCDE", "unknown", None} and len(
        {row.basis for row in actual}
    ) == 4


def test_handles_empty_inputs(spark):
    files_df = table(
        spark, [("r", "LICENSE", "Released under the MIT License.")], FILES_SCHEMA
    )
    assert [
        row.license
        for row in scan_licenses(files_df, table(spark, [], TEMPLATES_SCHEMA)).collect()
    ] == ["unknown"]
    assert not scan_licenses(
        table(spark, [], FILES_SCHEMA), load_common_templates(spark)
    ).collect()
