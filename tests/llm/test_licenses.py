"""Tests for license matching and inheritance. The repositories and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter

import pytest

from ridgepole.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, UNKNOWN
from ridgepole.llm.licenses import match_templates, scan_licenses
from tests.llm.samples import collect_by_key, generate_text, with_extra_columns

FILES_SCHEMA = "doc_id long, repository string, path string, text string"


def get_longest_template(license_id):
    return max((text for name, text in TEMPLATES if name == license_id), key=len)


def reference_cosine_similarities(passage, templates):
    def count_terms(text):
        return Counter(
            term.removesuffix(".0")
            for term in re.findall(r"[a-z]+|\d+(?:\.\d+)?", text.lower())
        )

    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, text in templates for term in count_terms(text)
        }
    )

    def compute_tfidf(text):
        idf = {
            term: 1 + math.log((1 + len(dict(templates))) / (1 + count))
            for term, count in doc_freq.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    passage_vector = compute_tfidf(passage)
    cosines = [
        (
            name,
            sum(
                w * passage_vector.get(term, 0)
                for term, w in compute_tfidf(text).items()
            ),
        )
        for name, text in templates
    ]
    return sorted((name, cosine) for name, cosine in cosines if cosine)


def test_cosine_similarities_match_reference(spark):
    passages = [
        "This work is licensed under the GNU General Public License, version 3.",
        get_longest_template("ISC") + " Jo Doe",
    ]
    actual = match_templates(
        spark.createDataFrame(enumerate(passages), "n int, passage string"),
        ["n"],
        TEMPLATES,
    )
    actual = sorted(actual.collect())
    expected = [
        (n, *match)
        for n, passage in enumerate(passages)
        for match in reference_cosine_similarities(passage, TEMPLATES)
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row.similarity for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-6
    )


def test_identifies_every_license_in_license_files_and_headers(spark, scratch):
    def make_source_with_header(text):
        comment = textwrap.indent(textwrap.fill(" ".join(text.split()), 90), " * ")
        return f"/*\n * Copyright 2024 Jo Doe\n *\n{comment}\n */\nint main() {{ return 0; }}"

    rows = [
        (n, str(n), "LICENSE", f"Copyright 2024 Jo Doe\n\n{text}")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    rows += [
        (-n - 1, "code", f"{n}.c", make_source_with_header(text))
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    results_by_id = collect_by_key(
        scan_licenses(spark.createDataFrame(rows, FILES_SCHEMA), scratch)
    )
    license_ids = [name for name, _ in TEMPLATES]
    assert [results_by_id[n].license for n in range(len(license_ids))] == license_ids
    assert [
        results_by_id[-n - 1].license for n in range(len(license_ids))
    ] == license_ids


def test_files_inherit_from_nearest_recognized_license_file(spark, scratch):
    gpl = "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n" + generate_text(
        1, 3000
    )
    mit = get_longest_template("MIT")
    rows = [
        (1, "a", "LICENSE", mit),
        (2, "a", "./src//main.py", generate_text(2)),
        (
            3,
            "a",
            "vendor/COPYING.txt",
            f"{gpl}\n\nUse with the GNU Affero General Public License, version 3.",
        ),
        (4, "a", "vendor/deep/er/x.c", None),
        (
            5,
            "a",
            "vendor/deep/LICENSE.md",
            "Ask us for a licence to keep bees on the roof of the building.",
        ),
        (6, "a", "vendor2/x.c", ""),
        (
            7,
            "a",
            "vendor/y.c",
            generate_text(3, 50_000) + "\n// SPDX-License-Identifier: Apache-2.0",
        ),
        (
            8,
            "a",
            "z.c",
            "# All rights reserved.\nx = 1\n# Licensed under the ISC License, see above.",
        ),
        (9, "b", "vendor/x.c", "You need a license to drive, and permission to park."),
        (10, "b", "secret.c", "Copyright Jo. All rights reserved."),
        (11, None, "LICENSE-MIT", "Released under the MIT License."),
        (12, None, "LICENSE-APACHE", "Licensed under the Apache License, Version 2.0."),
        (None, None, None, None),
        (2, "a", "./src//main.py", generate_text(2)),
    ]
    files_df = with_extra_columns(
        spark.createDataFrame(rows, FILES_SCHEMA), "license", "key", "folder", "own"
    )
    actual = (
        scan_licenses(files_df, scratch)
        .select("doc_id", "license", "origin", "license_path")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        [
            (1, "MIT", "license_file", "LICENSE"),
            (2, "MIT", "inherited", "LICENSE"),
            (2, "MIT", "inherited", "LICENSE"),
            (3, "GPL-3.0", "license_file", "vendor/COPYING.txt"),
            (4, "GPL-3.0", "inherited", "vendor/COPYING.txt"),
            (5, "GPL-3.0", "inherited", "vendor/COPYING.txt"),
            (6, "MIT", "inherited", "LICENSE"),
            (7, "Apache-2.0", "notice", "vendor/y.c"),
            (8, "ISC", "notice", "z.c"),
            (9, None, "none", None),
            (10, RIGHTS_RESERVED, "notice", "secret.c"),
            (11, "MIT", "license_file", "LICENSE-MIT"),
            (12, "Apache-2.0", "license_file", "LICENSE-APACHE"),
            (None, "Apache-2.0", "inherited", "LICENSE-APACHE"),
        ]
    )


def test_license_without_template_is_unknown_instead_of_matched_or_inherited(
    spark, scratch
):
    expected_by_notice = {
        "// SPDX-License-Identifier: EPL-1.0": UNKNOWN,
        "# SPDX-License-Identifier: Zlib\n\nAll rights reserved.": UNKNOWN,
        "Licensed under the Apache License, Version 1.1.": UNKNOWN,
        "Licensed under the Educational Community License, Version 2.0.": UNKNOWN,
        "Licensed under CC BY-NC 3.0.": UNKNOWN,
        "Licensed under the GNU General Public License, version 3.0.": "GPL-3.0",
        "Licensed under the Apache License 2": "Apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "x = 1": "MIT",
    }
    rows = [
        (n, "a", f"{n}.c", notice) for n, notice in enumerate(expected_by_notice)
    ] + [(-1, "a", "LICENSE", get_longest_template("MIT"))]
    rows += [
        (-2, "a", "vendor/LICENSE", "Eclipse Public License Version 2.0"),
        (-3, "a", "vendor/x.c", "x = 1"),
    ]
    results_by_id = collect_by_key(
        scan_licenses(spark.createDataFrame(rows, FILES_SCHEMA), scratch)
    )
    assert {
        notice: results_by_id[n].license for n, notice in enumerate(expected_by_notice)
    } == expected_by_notice
    assert (results_by_id[-3].license, results_by_id[-3].license_path) == (
        UNKNOWN,
        "vendor/LICENSE",
    )


def test_empty_input_returns_no_licenses(spark, scratch):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA), scratch).isEmpty()
