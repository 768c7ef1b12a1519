"""Tests for main text extraction on the sample and on synthetic pages unseen in tree training."""

import html
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderweir.llm.decision_tree import Split, fit_tree
from orderweir.llm.html_blocks import text_blocks
from orderweir.llm.main_text import extract_main_text, train_block_tree
from orderweir.llm.queries import page_texts
from tests.llm.corpus import prose, stored, with_conflicting_columns
from tests.support import rows

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST = prose(60, 1)
SECOND = prose(45, 2)
CHATTER = prose(70, 3)
MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
)
BODY = f"<h1>A title here</h1><p>{FIRST}<p>{SECOND}"
EXPECTED_MAIN_TEXT = f"A title here {FIRST} {SECOND}"

LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}<footer>Tags</footer>"
    f"</article><section id=comments><article>{CHATTER}</article></section></main>",
    f'<body class="sidebar-left"><div id="cookieNotice">{CHATTER}</div><div class="has-sidebar">'
    f'<div class="entry-content">{BODY}<p class="ad-slot">Buy now</div><div>{CHATTER}</div></div>',
    f"<form><div class=menu>{MENU}</div><article>{BODY}<ul>{MENU}</ul></article>Log in</form>",
    f"<div><ul>{MENU}</ul></div><div>{BODY}</div><div><ul>{MENU}</ul></div><div>© Site</div>",
    f"<article>{BODY}<div hidden>{CHATTER}</div><form>Your name <input></form><aside>{CHATTER}",
    f"<main><article>{BODY}</article><div><p>{CHATTER}</div></main>",
    f"<div id=content><header><h1 class=post-title>A title here</h1></header><p>{FIRST}<p>{SECOND}",
]


def test_extracts_exact_article_text_from_sample(spark, sample_dir):
    expected = []
    for page in stored(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(page_texts(spark, sample_dir)) == sorted(expected)


def test_handles_unseen_layouts_and_edge_cases(spark):
    cases = [(layout, EXPECTED_MAIN_TEXT) for layout in LAYOUTS]
    cases += [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{CHATTER}</footer>", ""),
    ]
    cases += [("<article>" + f"<div><p>{FIRST}" * 10_000, " ".join([FIRST] * 10_000))]
    cases += [("<article><p>x</p><p>x</p></article>", "x x")]
    data = [(n, None, page) for n, (page, _) in enumerate(cases)] + [
        (None, "u", LAYOUTS[0])
    ] * 2
    pages_df = with_conflicting_columns(
        spark.createDataFrame(data, PAGES_SCHEMA), "text", "blocks", "page"
    )
    expected = [(None, "u", EXPECTED_MAIN_TEXT)] * 2 + [
        (n, None, text) for n, (_, text) in enumerate(cases)
    ]
    assert rows(extract_main_text(pages_df)) == expected
    assert extract_main_text(pages_df.limit(0), tree=True).count() == 0


def test_tree_learns_from_custom_labels(spark):
    training_data = [
        (f"<p>{prose(9, n)}</p><p><a>link {n}</a></p>", f"link {n}") for n in range(9)
    ]
    tree = train_block_tree(
        spark.createDataFrame(training_data, "html string, main_text string")
    )
    pages_df = spark.createDataFrame(
        [(1, "u", f"<p>{FIRST}</p><a>just this</a>")], PAGES_SCHEMA
    )
    assert rows(extract_main_text(pages_df, tree), "text") == [("just this",)]


def test_strips_markup_and_decodes_entities():
    page = (
        "<!DOCTYPE html><title>t</title><SCRIPT>var p = '</p>';</script><!-- <p>gone -->"
        "<p title='a > b'>un<b>bro</b>ken &amp;lt; &#x1F600;<br>1 < 2\n\t&eacute;</i></p><p>next <a"
    )
    assert [block[0] for block in text_blocks(page)] == [
        "unbroken &lt; 😀 1 < 2 é",
        "next",
    ]
    assert text_blocks(f"&#{'9' * 5000};")[0][0] == "�"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/='\" &;x", "<p", "<a", "</a>", "<li>", "<!--", "<script"])
    )
)
def test_malformed_html_yields_normalized_blocks(parts):
    for text, word_count, link_density, *_ in text_blocks("".join(parts)):
        assert (
            text.split(" ") == text.split()
            and word_count > 0
            and 0 <= link_density <= 1
        )


def test_tree_splits_at_class_boundary():
    features = np.array([[5.0, 1], [5, 2], [5, 4], [5, 6]])
    assert fit_tree(features, features[:, 1] > 3, 3, 1) == Split(1, 3.0, False, True)
