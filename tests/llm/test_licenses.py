"""Tests for licence matching against a dense cosine similarity reference, and inheritance in a synthetic source tree."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from ferrocast.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    STANDARD_TEXTS,
    UNRECOGNISED,
    load_license_texts,
    standard_templates,
)
from ferrocast.llm.license_windows import TemplateWindows
from ferrocast.llm.licenses import scan_licenses
from tests.llm.corpus import table, with_conflicting_columns

SCHEMA = "doc_id long, repo string, path string, text string"
REWORDED_NOTICE = (
    "This library is released under the terms of the Apache License version 2.0"
)


def make_licensed_source(spdx):
    lines = [
        "Copyright 2020 Someone. All rights reserved.",
        "",
        *STANDARD_TEXTS[spdx].splitlines(),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nprint('hello')\n"


# Repo, path and text, followed by the expected licence, origin and path of the file that declares it.
FILES = [
    ("a", "LICENSE", STANDARD_TEXTS["MIT"], "MIT", "license_file", "LICENSE"),
    ("a", "main.py", "print('hello')", "MIT", "inherited", "LICENSE"),
    ("a", "./src//deep/er/null.py", None, "MIT", "inherited", "LICENSE"),
    (
        "a",
        "lib/COPYING.txt",
        STANDARD_TEXTS["GPL-2.0"],
        "GPL-2.0",
        "license_file",
        "lib/COPYING.txt",
    ),
    (
        "a",
        "lib/LICENSE-notes",
        "Ask us.",
        UNRECOGNISED,
        "license_file",
        "lib/LICENSE-notes",
    ),
    ("a", "lib/x/empty.py", "", "GPL-2.0", "inherited", "lib/COPYING.txt"),
    (
        "a",
        "library/y.py",
        "We distribute the work over a licensed cluster.",
        "MIT",
        "inherited",
        "LICENSE",
    ),
    (
        "a",
        "lib/license.py",
        "def check(): pass",
        "GPL-2.0",
        "inherited",
        "lib/COPYING.txt",
    ),
    ("a", "own/licence.md", None, UNRECOGNISED, "license_file", "own/licence.md"),
    ("a", "own/z.py", "pass", UNRECOGNISED, "inherited", "own/licence.md"),
    ("a", "lib/reworded.c", REWORDED_NOTICE, "Apache-2.0", "notice", "lib/reworded.c"),
    (
        "a",
        "tag.c",
        "// SPDX-License-Identifier: LGPL-2.1\nint x;",
        "LGPL-2.1",
        "notice",
        "tag.c",
    ),
    (
        "a",
        "long",
        "filler words\n" * 100_000 + "Bye. Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "notice",
        "long",
    ),
    ("b", "main.py", "print('hello')", None, None, None),
    (
        "b",
        "closed.py",
        "Copyright 2020 Someone. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        "notice",
        "closed.py",
    ),
    ("a", None, "Released under the ISC License.", "ISC", "notice", None),
    ("a", None, None, None, None, None),
    (
        None,
        "LICENSE",
        "Apache License\nVersion 2.0, January 2004",
        "Apache-2.0",
        "license_file",
        "LICENSE",
    ),
    (None, "main.py", "pass", "Apache-2.0", "inherited", "LICENSE"),
    *(
        ("c", spdx, make_licensed_source(spdx), spdx, "notice", spdx)
        for spdx in STANDARD_TEXTS
        if spdx != "Unlicense"
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(doc_id, *file[:3]) for doc_id, file in enumerate(FILES)]
    files_df = table(spark, [*rows, rows[1], (None, *FILES[10][:3])], SCHEMA)
    return scan_licenses(
        with_conflicting_columns(files_df, "license", "file", "directory", "passages")
    ).collect()


def test_file_notice_overrides_license_inherited_from_nearest_directory(scanned):
    actual = Counter(
        (row.doc_id, row.license, row.origin, row.license_path) for row in scanned
    )
    expected = [(doc_id, *file[3:]) for doc_id, file in enumerate(FILES)]
    assert actual == Counter([*expected, expected[1], (None, *FILES[10][3:])])


def test_similarity_matches_max_dense_cosine(scanned):
    def count_terms(text):
        words = [
            word
            for word in re.findall(r"[a-z]+|\d+(?:\.\d+)?", text.lower())
            if word != "the"
        ]
        return Counter([*words, *pairwise(words)])

    templates = [count_terms(text) for _, text in standard_templates()]
    doc_freq = Counter(term for template in templates for term in template)

    def to_unit_tfidf(counts):
        idf = {
            term: 1 + math.log((1 + len(templates)) / (1 + doc_freq[term]))
            for term in counts
        }
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    notice_vector = to_unit_tfidf(count_terms(REWORDED_NOTICE))
    max_similarity = max(
        sum(
            weight * notice_vector.get(term, 0)
            for term, weight in to_unit_tfidf(template).items()
        )
        for template in templates
    )
    assert [row.similarity for row in scanned if row.doc_id == 10] == [
        pytest.approx(max_similarity)
    ]
    assert max_similarity < 0.99


def test_license_file_is_matched_on_full_text_and_inherited(spark):
    license_texts = load_license_texts()
    assert {
        "GPL-2.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "CC0-1.0",
        "GFDL-1.3",
    } <= license_texts.keys()
    # Synthetic edits of the real licence texts.
    edited_texts = [
        ("GPL-2.0", license_texts["GPL-2.0"].partition("END OF TERMS")[0]),
        ("LGPL-2.1", license_texts["LGPL-2.1"] + "\nThe icons:\nMIT License\n"),
        (
            "CC-BY-NC-4.0",
            license_texts["CC-BY-SA-4.0"].replace("ShareAlike", "NonCommercial"),
        ),
        (
            "AGPL-3.0",
            license_texts["GPL-3.0"].replace("GNU General", "GNU Affero General"),
        ),
    ]
    texts = [*license_texts.items(), *edited_texts]
    rows = [
        (doc_id, str(doc_id), *file)
        for doc_id, (_, text) in enumerate(texts)
        for file in [("COPYING", text), ("src/main.c", "int x;")]
    ]
    actual = Counter(
        scan_licenses(table(spark, rows, SCHEMA))
        .select("doc_id", "license", "origin")
        .collect()
    )
    origins = ("license_file", "inherited")
    assert actual == Counter(
        (doc_id, spdx, origin)
        for doc_id, (spdx, _) in enumerate(texts)
        for origin in origins
    )


def test_detects_notice_inside_longer_sentence(spark):
    # The notices, people and companies are fictional.
    filler = "and so on " * 200
    positive_cases = [
        ("This project is released under the MIT License.", "MIT"),
        ("Copyright 2020 Acme Inc, all rights reserved.", ALL_RIGHTS_RESERVED),
        ("Photo by Jane Doe, licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            "This source code is licensed under the MIT license found in the LICENSE file in the root directory.",
            "MIT",
        ),
        (
            "Copyright Acme Inc, all rights reserved, but this file is released under the ISC License by us.",
            "ISC",
        ),
        (f"{filler}(CC BY-NC-SA 3.0) {filler}", "CC-BY-NC-SA-3.0"),
        (f"{filler}under the GNU General Public License version 2 {filler}", "GPL-2.0"),
        (
            f"{filler}{' '.join(STANDARD_TEXTS['BSD-3-Clause'].lower().split())} {filler}",
            "BSD-3-Clause",
        ),
        (
            make_licensed_source("MPL-2.0")
            + "# An older tool that did this job came with the MIT License instead",
            "MPL-2.0",
        ),
    ]
    negative_cases = [
        "The driving license of the MIT student expired.",
        "The general public needs a license to fish here.",
    ]
    rows = [
        (doc_id, "a", str(doc_id), text)
        for doc_id, text in enumerate([*dict(positive_cases), *negative_cases])
    ]
    files_df = table(
        spark, [*rows, (-1, "a", "LICENSE", STANDARD_TEXTS["Apache-2.0"])], SCHEMA
    )
    actual = [
        (row.license, row.origin)
        for row in sorted(scan_licenses(files_df).collect())[1:]
    ]
    assert actual == [(spdx, "notice") for _, spdx in positive_cases] + [
        ("Apache-2.0", "inherited")
    ] * len(negative_cases)


@pytest.mark.parametrize("length", [1, 2, 5, 12])
def test_sliding_window_matches_max_dense_cosine(length):
    idf = {"a": 1.5, "a b": 2.0}
    vector = {"a": 0.6, "a b": 0.8}

    def cosine_similarity(words):
        counts = Counter([*words, *map(" ".join, pairwise(words))])
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 3.0)
            for term, count in counts.items()
        }
        return sum(
            weight * vector.get(term, 0) for term, weight in weights.items()
        ) / math.hypot(*weights.values())

    windows = TemplateWindows(idf, 3.0, {0: length}, {0: vector})
    rng = random.Random(0)
    for size in range(40):
        words = rng.choices("abc", k=size)
        max_similarity = max(
            (
                cosine_similarity(words[start : start + length])
                for start in range(size - length + 1)
            ),
            default=0,
        )
        assert windows.best_cosine(words, 0) == pytest.approx(max_similarity)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(
        table(spark, [], SCHEMA), [("Own", "Our own licence")]
    ).isEmpty()
