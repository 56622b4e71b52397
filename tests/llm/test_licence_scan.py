import textwrap

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_other_columns,
    assert_rows,
    documents,
    prose,
    read_rows,
)
from tests.support import get_executed_plan
from tractwise.llm.licence_scan import scan_licences
from tractwise.llm.licence_templates import TEMPLATES
from tractwise.llm.queries import document_licences
from tractwise.sources.inputs import create_literal_df


def test_document_licences_match_brute_force(spark, corpus):
    report_df = document_licences(spark, corpus)
    assert_rows(
        report_df,
        brute_force.closest_licences(
            read_rows(corpus, "documents", "doc_id", "text"), TEMPLATES
        ),
    )
    assert "Python" not in get_executed_plan(report_df)


def test_detects_notices_in_lines_sentences_and_wrapped_comments(spark):
    header = textwrap.indent(
        textwrap.fill(next(text for name, text in TEMPLATES if name == "GPL-2.0"), 60),
        " * ",
    )
    cases = {
        f"{prose(1, 50)}\nLICENCED under the Apache Licence - Version 2.0\n{prose(2, 50)}": [
            "Apache-2.0"
        ],
        "A tool. Released under the MIT License. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        f"/* A tool.\n *\n{header}\n */\n{prose(4, 200)}": ["GPL-2.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "The dog is licensed, and sleeps under the MIT banner.": [],
    }
    rows = list(enumerate(cases))
    scanned_df = scan_licences(documents(spark, rows + rows))
    assert_rows(scanned_df.select("text", "licences"), [*cases.items(), *cases.items()])
    assert {row.dice for row in scanned_df.collect()} == {1.0, None}


def test_distinguishes_similar_licences(spark):
    def make_licence_text(name):
        # The copyright holder is fictitious.
        text = next(text for licence, text in TEMPLATES if licence == name).replace(
            "copyright holder", "Example Ltd"
        )
        return f"Copyright (c) 2020 Example Ltd\n\n{text.upper()}"

    cases = {
        make_licence_text("BSD-2-Clause"): ["BSD-2-Clause", "LicenseRef-BSD-Style"],
        make_licence_text("BSD-3-Clause"): ["BSD-3-Clause", "LicenseRef-BSD-Style"],
        f"{make_licence_text('BSD-3-Clause')}\n\n{prose(1, 500)}": [
            "LicenseRef-BSD-Style"
        ],
        "This work is licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Released under the GNU Lesser General Public License, version 2.1.": [
            "LGPL-2.1"
        ],
    }
    assert_rows(
        scan_licences(documents(spark, list(enumerate(cases)))).select(
            "text", "licences"
        ),
        cases.items(),
    )


def test_shuffle_join_with_custom_templates_handles_threshold_and_ties(
    spark, as_if_large
):
    rows = [
        ("B", "a b c"),
        ("A", "a b c"),
        ("A", "A, b c"),
        ("C", "word"),
        ("D", None),
        (None, "x y"),
    ]
    templates_df = create_literal_df(spark, rows, "licence string, text string")
    docs_df = documents(
        spark, [(1, "a b c d"), (2, "a b c d e"), (3, "word"), (4, "x y")]
    )
    scanned_df = scan_licences(docs_df, templates_df, broadcast_rows=0).select(
        "doc_id", "licence", "dice"
    )
    assert_rows(
        scanned_df, [(1, "A", 0.8), (2, None, None), (3, None, None), (4, None, None)]
    )
    assert_preserves_other_columns(
        lambda df: scan_licences(df, templates_df), docs_df, "words", "size", "passage"
    )
