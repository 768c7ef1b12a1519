"""Tests for license detection and inheritance. All files and copyright holders are fictional."""

import textwrap

from orderweir.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from orderweir.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import rows

FILES_SCHEMA = "doc_id long, repository string, path string, text string"


def make_file_with_header(license_text):
    lines = [
        "Copyright 2021 Made-up Widgets",
        "",
        *textwrap.wrap(" ".join(license_text.split()), 100),
    ]
    return "".join(f"# {line}\r\n" for line in lines) + "\n" + prose(300, 1)


def test_detects_every_template_in_headers_without_false_positives(spark):
    cases = [
        (name, make_file_with_header(text))
        for name, texts in TEMPLATES.items()
        for text in texts
    ]
    cases += [
        (
            "MIT",
            f"{prose(200_000, 2)}\nLicenced under the MIT licence.\n{prose(10, 3)}",
        ),
        (
            "GPL-3.0",
            "All rights reserved.\n\nLicensed under the GNU General Public License v3.0",
        ),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.\n" * 20_000),
        (None, "She lost her driving licence and had no permission to park."),
        (None, "Licensed under the Made-up Widget License."),
    ]
    files = [(n, "repo", f"{n}.py", text) for n, (_, text) in enumerate(cases)]
    actual = rows(
        scan_licenses(spark.createDataFrame(files, FILES_SCHEMA)), "doc_id", "license"
    )
    assert actual == [(n, name) for n, (name, _) in enumerate(cases)]


def test_inherits_nearest_ancestor_license_including_edge_cases(spark):
    mit = TEMPLATES["MIT"][0]
    apache = TEMPLATES["Apache-2.0"][0]
    reserved = ALL_RIGHTS_RESERVED
    cases = [
        ((None, "a", None, ""), ("MIT", "inherited", "LICENSE")),
        ((1, "a", "LICENSE", mit), ("MIT", "own", "LICENSE")),
        ((2, "a", "src/deep/x.py", None), ("MIT", "inherited", "LICENSE")),
        ((2, "a", "src/deep/x.py", None), ("MIT", "inherited", "LICENSE")),
        ((3, "a", "lib/COPYING.txt", apache), ("Apache-2.0", "own", "lib/COPYING.txt")),
        ((4, "a", "lib/LICENSE-MIT", mit), ("MIT", "own", "lib/LICENSE-MIT")),
        (
            (5, "a", "./lib//in/y.py", "y"),
            ("Apache-2.0", "inherited", "lib/COPYING.txt"),
        ),
        ((6, "a", "library/license.py", "z"), ("MIT", "inherited", "LICENSE")),
        ((7, "a", "lib/z.py", "All rights reserved."), (reserved, "own", "lib/z.py")),
        (
            (8, "a", "odd/Licence", "Ask first."),
            (UNKNOWN_LICENSE, "own", "odd/Licence"),
        ),
        ((9, "a", "odd/w.py", "w"), (UNKNOWN_LICENSE, "inherited", "odd/Licence")),
        ((10, "b", "lib/y.py", "y"), (None, "none", None)),
        ((11, None, "LICENSE", apache), ("Apache-2.0", "own", "LICENSE")),
        ((12, None, "v.py", "v"), ("Apache-2.0", "inherited", "LICENSE")),
    ]
    files_df = spark.createDataFrame([file for file, _ in cases], FILES_SCHEMA)
    result_df = scan_licenses(
        with_conflicting_columns(files_df, "id", "folder", "license", "score")
    )
    expected = [(file[0], *license_info) for file, license_info in cases]
    assert rows(result_df, "doc_id", "license", "origin", "stated_in") == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).count() == 0
