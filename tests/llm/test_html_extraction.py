"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SCHEMAS,
    assert_preserves_other_columns,
    assert_rows,
    prose,
    read_rows,
)
from tractwise.llm.html_blocks import split_blocks
from tractwise.llm.html_extraction import extract_main_text
from tractwise.llm.queries import page_texts
from tractwise.sources.inputs import create_literal_df


def make_pages_df(spark, pages):
    return create_literal_df(
        spark, [(i, *page) for i, page in enumerate(pages)], SCHEMAS["pages"]
    ).repartition(3)


def extract_texts(spark, pages, **options):
    return [
        row.text
        for row in extract_main_text(make_pages_df(spark, pages), **options)
        .orderBy("page_id")
        .collect()
    ]


def make_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def test_page_texts_match_article_content(spark, corpus):
    expected = []
    for page_id, url, page_html in read_rows(corpus, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    report_df = page_texts(spark, corpus).drop("n_repeated_blocks", "n_marked_blocks")
    assert_rows(report_df, expected)
    assert (
        report_df.schema.simpleString()
        == "struct<page_id:bigint,url:string,text:string,n_chars:bigint>"
    )


@pytest.mark.parametrize("shard_passages", [2, 2048])
def test_removes_repeated_boilerplate_without_markup_hints(
    spark, as_if_large, shard_passages
):
    header = prose("top", 30)
    footer = prose("legal", 60)
    articles = [
        [prose(f"{page} {part}", 40) for part in range(3)] for page in range(12)
    ]
    bodies = [
        make_paragraphs(header, *article, f"{footer} page {i}") + "<div>Top</div>"
        for i, article in enumerate(articles)
    ]
    pages = [
        (f"https://Site.example:80/{i}", body) for i, body in enumerate(bodies[:-1])
    ]
    texts = extract_texts(
        spark,
        [*pages, ("http://other.example/", bodies[-1])],
        shard_passages=shard_passages,
    )
    assert texts[:-1] == ["\n\n".join(article) for article in articles[:-1]]
    assert texts[-1] == "\n\n".join([header, *articles[-1], f"{footer} page 11", "Top"])


def test_reprints_quotations_and_refrains_are_not_boilerplate(spark):
    story, quote, refrain, a, b, c, d = (prose(seed, 40) for seed in range(7))
    articles = [
        [story],
        [story],
        [f"{story} again"],
        [a, quote, b],
        [c, quote, d],
        [refrain, prose(9, 30), refrain],
    ]
    pages = [
        ("http://site.example/", make_paragraphs(*article)) for article in articles
    ]
    pages.append(
        (
            "http://site.example/",
            f"<article>{make_paragraphs(quote, prose(10, 30), story)}</article>",
        )
    )
    assert extract_texts(spark, pages) == [
        "\n\n".join(article) for article in [*articles, [quote, prose(10, 30), story]]
    ]


def test_removes_boilerplate_by_markup_and_handles_edge_case_pages(spark):
    long_text = prose("long", 50_000)
    cases = {
        """<html><head><title>T</title><style>p{}</style><script>s = "</p><p>x"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">Cookies</div>
        <div class="wrap with-sidebar"><main><article><header><h1>A &amp; B</h1></header>
        <p>One <b>bo</b>ld\n\t<a href="x>y">link</a><br>more<button>Like</button><p>&#84;wo &lt;p&gt;<!-- <p>no -->
        <div class="ad-slot">Buy</div><ul><li>x<li>y</ul><form><p>Sign up</p></form><p hidden>No</p>
        <section class="comments"><article><p>First!</p></article></section><footer>Tags</footer></article>
        <div>Outside</div></main><aside>Side</aside></div>
        <footer>End""": "A & B\n\nOne bold link more\n\nTwo <p>\n\nx\n\ny",
        "<form><div><a href=/>Home</a></div><article>In a form</article></form>": "In a form",
        "<nav>Only a menu</nav>": "",
        "plain 1 < 2": "plain 1 < 2",
        f"<![foo]><p>a&#{'9' * 5000};b<i": "a\ufffdb",
        f"<p>{long_text}": long_text,
        "": "",
        None: "",
    }
    assert extract_texts(spark, [(None, page) for page in [*cases, *cases]]) == [
        *cases.values(),
        *cases.values(),
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-='\" &#;x1\n",
                "<p>",
                "</p>",
                "<a ",
                "<script>",
                "<nav>",
                "&nbsp;",
                "<!--",
            ]
        )
    )
)
def test_any_string_splits_into_trimmed_blocks(parts):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in split_blocks("".join(parts))
    )


def test_preserves_other_columns(spark):
    assert_preserves_other_columns(
        extract_main_text,
        make_pages_df(spark, [("u", "<p>x")]),
        "page",
        "_repeats",
        "data",
    )
