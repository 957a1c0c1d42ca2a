import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from leadloom.llm.license_templates import TEMPLATES
from leadloom.llm.licenses import scan_licenses
from tests.llm.support import make_dataframe, random_text, with_conflicting_columns
from tests.support import explain_plan

FILES_SCHEMA = "doc_id bigint, path string, text string"
GPL_LINE = "This work is licensed under the GNU General Public License, version 3."
GPL_OUTLINE = "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nUse with the GNU Affero General Public License."
BSD_TERMS = textwrap.fill(TEMPLATES["BSD-2-Clause"][-1])


def make_license_header(license_id: str, comment_prefix: str) -> str:
    return textwrap.indent(
        f"Copyright 2020 Someone\n{textwrap.fill(TEMPLATES[license_id][-1], 70)}",
        comment_prefix,
    )


# Synthetic source tree: path and text, followed by the expected license, origin and license path.
FILE_TREE = [
    (
        "p/LICENSE",
        textwrap.fill(TEMPLATES["MIT"][-1]),
        "MIT",
        "license_file",
        "p/LICENSE",
    ),
    ("p/readme", random_text(1, 50), "MIT", "inherited", "p/LICENSE"),
    ("/p//a/b/c/deep.py", None, "MIT", "inherited", "p/LICENSE"),
    (
        "p/a/own.py",
        f"{make_license_header('Apache-2.0', '# ')}\n{random_text(2, 500)}",
        "Apache-2.0",
        "notice",
        "p/a/own.py",
    ),
    (
        "p/a/own.c",
        f"{make_license_header('GPL-2.0', ' * ')}\nint x;",
        "GPL-2.0",
        "notice",
        "p/a/own.c",
    ),
    (
        "p/a/own.js",
        make_license_header("BSD-3-Clause", "// "),
        "BSD-3-Clause",
        "notice",
        "p/a/own.js",
    ),
    ("p/a/license.py", "check(driving_license)", "MIT", "inherited", "p/LICENSE"),
    (
        "p/long",
        f"{'# remark\n' * 30_000}{random_text(3, 100_000)}\n{GPL_LINE}",
        "GPL-3.0",
        "notice",
        "p/long",
    ),
    (
        "p/vendor/COPYING",
        TEMPLATES["LGPL-2.1"][-1],
        "LGPL-2.1",
        "license_file",
        "p/vendor/COPYING",
    ),
    (
        "p/vendor/LICENSE.md",
        TEMPLATES["MPL-2.0"][-1],
        "MPL-2.0",
        "license_file",
        "p/vendor/LICENSE.md",
    ),
    ("p/vendor/x/y", "", "LGPL-2.1", "inherited", "p/vendor/COPYING"),
    ("p/vendored/y", "", "MIT", "inherited", "p/LICENSE"),
    ("p/odd/licence.txt", None, "NOASSERTION", "license_file", "p/odd/licence.txt"),
    ("p/odd/z", "z", "NOASSERTION", "inherited", "p/odd/licence.txt"),
    (
        "r/LICENSE",
        f"All rights reserved.\n\n{BSD_TERMS}",
        "BSD-2-Clause",
        "license_file",
        "r/LICENSE",
    ),
    ("s/COPYING", GPL_OUTLINE, "GPL-3.0", "license_file", "s/COPYING"),
    ("q/free", random_text(4, 50), None, None, None),
    (
        "q/spdx",
        "// SPDX-License-Identifier: BSD-2-Clause",
        "BSD-2-Clause",
        "notice",
        "q/spdx",
    ),
    ("", "ALL RIGHTS RESERVED", "LicenseRef-Proprietary", "notice", ""),
    (None, "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "notice", None),
    (None, "nothing", None, None, None),
]


def best_cosine(text: str) -> float:
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[a-z0-9]+(?:\.\d+)*", text.lower())
        return Counter([*words, *pairwise(words)])

    doc_freq = Counter(
        term
        for texts in TEMPLATES.values()
        for term in set().union(*map(count_terms, texts))
    )

    def to_unit_tfidf(text: str) -> Counter:
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    query = to_unit_tfidf(text)
    templates = [to_unit_tfidf(text) for texts in TEMPLATES.values() for text in texts]
    return max(
        sum(weight * template[term] for term, weight in query.items())
        for template in templates
    )


def test_notices_take_precedence_and_other_files_inherit_nearest_license(large_spark):
    rows = [(doc_id, path, text) for doc_id, (path, text, *_) in enumerate(FILE_TREE)]
    files_df = make_dataframe(
        large_spark, FILES_SCHEMA, [*rows, rows[0], (None, "p/x", "x")]
    )
    result_df = scan_licenses(
        with_conflicting_columns(files_df, "license directory passages origin wording")
    )
    actual = result_df.collect()
    expected = [
        (doc_id, path, *license_fields)
        for doc_id, (path, _, *license_fields) in enumerate(FILE_TREE)
    ]
    expected += [expected[0], (None, "p/x", "MIT", "inherited", "p/LICENSE")]
    assert Counter(
        (*row[:3], row.origin, row.license_path) for row in actual
    ) == Counter(expected)
    similarity = {row.path: row.similarity for row in actual}
    assert (
        similarity["p/long"] == pytest.approx(best_cosine(GPL_LINE))
        and similarity["p/readme"] == 1
    )
    assert similarity["p/a/own.c"] == pytest.approx(
        best_cosine(make_license_header("GPL-2.0", ""))
    )
    assert "Python" not in explain_plan(result_df)


def test_multiline_headers_without_comment_prefixes_are_scored_as_one_passage(spark):
    # The headers and surrounding file contents are synthetic.
    layouts = [
        '"""\n{header}\n"""\n{rest}',
        "/* {header} */\n{rest}",
        "{rest}\n<!--\n{header}\n-->",
        "{rest}\n\n{header}\n\n{rest}",
        "{rest}\n{header}\n{rest}",
    ]
    rows = []
    for license_id in ("MIT", "BSD-2-Clause", "BSD-3-Clause"):
        clauses = re.split(
            r" (?=\d\. |The above|TH\w+ SOFTWARE IS)", TEMPLATES[license_id][-1]
        )
        header = "\n\n".join(
            [
                "Copyright 2020 Someone\nAll rights reserved.",
                *map(textwrap.fill, clauses),
            ]
        )
        rows += [
            (None, license_id, layout.format(header=header, rest=random_text(5, 600)))
            for layout in layouts
        ]
    actual = scan_licenses(make_dataframe(spark, FILES_SCHEMA, rows)).collect()
    assert Counter(row[1:5] for row in actual) == Counter(
        (license_id, license_id, 1, "notice") for _, license_id, _ in rows
    )


def test_detects_short_notice_among_other_comment_lines(spark):
    # The files and their copyright holder are fictional.
    texts = {
        "p/LICENSE": TEMPLATES["MIT"][-1],
        "p/a.c": "// Copyright 2020 Acme Inc.\n// SPDX-License-Identifier: GPL-2.0\nint x;",
        "p/b.c": "/*\n * SPDX-License-Identifier: MPL-2.0\n * Copyright Acme Inc.\n * All rights reserved.\n */",
        "q/c.py": "# Copyright (c) Acme Corporation.\r\n# Licensed under the MIT License.\r\n",
    }
    actual = scan_licenses(
        make_dataframe(spark, FILES_SCHEMA, [(None, *file) for file in texts.items()])
    ).collect()
    assert {row.path: row[2:5] for row in actual} == {
        "p/LICENSE": ("MIT", 1, "license_file"),
        "p/a.c": ("GPL-2.0", 1, "notice"),
        "p/b.c": ("MPL-2.0", 1, "notice"),
        "q/c.py": ("MIT", 1, "notice"),
    }


def test_detects_passage_just_above_similarity_threshold(spark):
    text = f"{TEMPLATES['MIT'][-1]} {' '.join(random_text(6, 100).split())}"
    actual = scan_licenses(
        make_dataframe(spark, FILES_SCHEMA, [(1, "a", text)]),
        min_similarity=best_cosine(text) - 1e-6,
    ).first()
    assert (actual.license, actual.similarity) == (
        "MIT",
        pytest.approx(best_cosine(text)),
    )


def test_handles_custom_templates_ties_and_root_license(spark):
    files_df = make_dataframe(
        spark,
        FILES_SCHEMA,
        [(1, "LICENSE", "house rules"), (2, "a/b", "text"), (3, None, "text")],
    )
    result_df = scan_licenses(
        files_df, {"Second": ["House rules."], "First": ["House rules!"]}
    )
    assert sorted((row.doc_id, row.license) for row in result_df.collect()) == [
        (1, "First"),
        (2, "First"),
        (3, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_dataframe(spark, FILES_SCHEMA, [])).collect() == []
