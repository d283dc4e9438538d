from __future__ import annotations

import math
import textwrap

import pytest
from pyspark.sql import functions as F

from rxsettle.llm import licences
from rxsettle.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from rxsettle.llm.licences import UNRECOGNISED, scan_licences
from tests.builders import create_dataframe, values
from tests.comparison import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, add_conflicting_columns

FILES_SCHEMA = "doc_id long, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def run_licence_scan(spark, files: list[tuple], **kwargs):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    return scan_licences(
        add_conflicting_columns(create_dataframe(spark, FILES_SCHEMA, rows)), **kwargs
    ).orderBy("doc_id")


def get_longest_template(licence: str) -> str:
    return " ".join(
        max((text for name, text in TEMPLATES if name == licence), key=len).split()
    )


def test_each_template_matches_its_own_licence(spark):
    result_df = run_licence_scan(
        spark, [(f"r/{n}/LICENSE", text) for n, (_, text) in enumerate(TEMPLATES)]
    )
    assert [(row.licence, row.cosine) for row in result_df.collect()] == [
        (licence, 1.0) for licence, _ in TEMPLATES
    ]
    assert "Python" not in get_executed_plan(result_df)


def test_detects_headers_and_notices_at_any_position(spark):
    def build_header(licence: str, comment_prefix: str) -> str:
        # The copyright holder is fictitious.
        lines = ["Copyright 2020 Example Ltd. All rights reserved.", ""]
        lines += textwrap.wrap(get_longest_template(licence))
        return "".join(f"{comment_prefix} {line}\n" for line in lines)

    cases = {
        build_header("BSD-3-Clause", "#") + "import os\n": "BSD-3-Clause",
        "/*\n" + build_header("BSD-2-Clause", " *") + " */\nint main;": "BSD-2-Clause",
        "package a\n\n" + build_header("GPL-2.0", "//") + "\nfunc b() {}": "GPL-2.0",
        f"{prose(0, 100_000)}\nThis code is released under the MIT licence": "MIT",
        f"{prose(1)}. Licensed under CC BY-NC 4.0. {prose(2)}": "CC-BY-NC-4.0",
        f"{prose(3)}\nAll rights reserved.": ALL_RIGHTS_RESERVED,
        f"{MIT} {APACHE}": "Apache-2.0",
        "He lost his driving license under the bridge. Ask for permission.": None,
    }
    result_df = run_licence_scan(spark, [("r/file", text) for text in cases])
    assert [row.licence for row in result_df.collect()] == list(cases.values())


def test_cosine_similarity_uses_tf_idf_vectors(spark):
    # "license" appears in both templates; every other unigram and bigram has weight 1.
    shared_idf = math.log(2) / math.log(3)
    expected = (shared_idf**2 + 2) / math.sqrt(
        (shared_idf**2 + 2) * (shared_idf**2 + 4)
    )
    templates = [("Red", "red license"), ("Blue", "blue license")]
    [row] = run_licence_scan(
        spark, [("r/a", "dark red license")], templates=templates
    ).collect()
    assert (row.licence, row.cosine) == ("Red", pytest.approx(expected, abs=1e-6))


def test_files_inherit_from_nearest_licence_file(spark, without_broadcasts):
    cases = {
        ("r/LICENSE", MIT): ("MIT", "own", "r/LICENSE"),
        ("r/a.py", APACHE): ("Apache-2.0", "own", "r/a.py"),
        ("r/b.py", None): ("MIT", "inherited", "r/LICENSE"),
        ("r/lib/COPYING.txt", APACHE): ("Apache-2.0", "own", "r/lib/COPYING.txt"),
        ("r/lib/LICENSE-MIT", MIT): ("MIT", "own", "r/lib/LICENSE-MIT"),
        ("/r//lib/./x/y/c.py", ""): ("Apache-2.0", "inherited", "r/lib/COPYING.txt"),
        ("r/library/license.py", "x = 1"): ("MIT", "inherited", "r/LICENSE"),
        ("r/vendor/LICENSE", "Ask first."): (UNRECOGNISED, "own", "r/vendor/LICENSE"),
        ("r/vendor/d.py", "y"): (UNRECOGNISED, "inherited", "r/vendor/LICENSE"),
        ("other/e.py", "z"): (None, "none", None),
        ("LICENSE", MIT): ("MIT", "own", "LICENSE"),
        ("loose", "z"): (None, "none", None),
        (None, "z"): (None, "none", None),
        (None, MIT): ("MIT", "own", None),
    }
    results = run_licence_scan(spark, list(cases)).collect()
    assert [(row.licence, row.origin, row.found_in) for row in results] == list(
        cases.values()
    )


def test_scan_preserves_edge_case_and_duplicate_rows(spark):
    rows = [
        *[(1, "r/LICENSE", MIT)] * 2,
        *((None, "r/same", text) for text in EDGE_CASE_TEXTS),
    ]
    assert values(
        scan_licences(create_dataframe(spark, FILES_SCHEMA, rows)), "licence"
    ) == ["MIT"] * len(rows)
    assert run_licence_scan(spark, []).collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="Odd"):
        run_licence_scan(spark, [], templates=[("Odd", "--- !!! ---")])


def test_matches_custom_template_with_arbitrary_wording(spark):
    result_df = run_licence_scan(
        spark, [("r/a", "Do as you please.")], templates=[("Odd", "do as you please")]
    )
    assert values(result_df, "licence") == ["Odd"]


def test_detects_notices_without_licence_keyword(spark):
    files = [
        ("r/LICENSE", MIT),
        ("r/a.txt", f"{prose(1)}. Released under CC BY-NC 4.0. {prose(2)}"),
        (
            "r/b.py",
            "# Creative Commons Attribution-NonCommercial 4.0 International\nimport os",
        ),
        ("r/data/LICENSE", "CC BY-NC 4.0"),
        ("r/data/c.txt", prose(3)),
    ]
    assert [row.licence for row in run_licence_scan(spark, files).collect()] == [
        "MIT",
        *["CC-BY-NC-4.0"] * 4,
    ]


@pytest.mark.parametrize("min_cosine", [0.3, 0.7])
def test_passage_prefilter_does_not_change_results(spark, monkeypatch, min_cosine):
    template_words = [text.split() for _, text in TEMPLATES[::3]]
    files = [
        ("r/file", f"{prose(n, 20)}\n{' '.join(words[word_slice])} {prose(n, n % 5)}")
        for n, words in enumerate(template_words)
        for word_slice in (slice(1, -1), slice(3, None), slice(-4, None), slice(6))
    ]
    prefiltered_results = run_licence_scan(
        spark, files, min_cosine=min_cosine
    ).collect()
    for method in ("has_cue", "may_match"):
        monkeypatch.setattr(
            licences._PassagePrefilter, method, lambda self, words: F.lit(True)
        )
    assert (
        prefiltered_results
        == run_licence_scan(spark, files, min_cosine=min_cosine).collect()
    )
