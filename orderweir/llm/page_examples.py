"""Synthetic labelled pages for training the default block classifier.

Pages are generated from common HTML fragments. Each fragment has a semantic tag, a class name or
neither, so that the classifier learns to use markup when available and to fall back on word counts
and links otherwise. The words themselves are never used as features.
"""

from __future__ import annotations

import random
import re

import pyarrow as pa

from orderweir.llm.html_blocks import text_blocks

_MAIN_WORD, _OTHER_WORD = "story", "other"

# In these templates, {3-9} is a placeholder for three to nine words.
_LINKS = "<ul>" + "<li><a href=/>{1-3}</a></li>" * 4 + "</ul>"
_TEASERS = "<ul>" + "<li><a href=/>{4-12}</a></li>" * 3 + "</ul>"
_BODY_PARTS = (
    *["<p>{20-160}</p>"] * 4,
    "<p>{10-60} <a href=/>{1-6}</a> {5-60}</p>",
    "<p>{15-40} <a href=/>{4-10}</a> {5-20} <a href=/>{1-6}</a></p>",
    "<h2>{1-8}</h2><p>{20-120}</p>",
    "<p>{25-90}</p><p>{1-18}</p><p>{25-90}</p>",
    "<blockquote>{15-50}</blockquote>",
)
# These are distinguishable from boilerplate only when the markup places them inside the article.
_SHORT_BODY_PARTS = (
    "<p>{1-4}</p><p>{1-12}</p><p>{1-4}</p>",
    "<ul><li>{1-9}</li><li>{1-9}</li><li>{2-6} <a href=/>{1-3}</a></li></ul>",
    "<p>{5-40}</p><p><a href=/>{2-9}</a></p><p>{5-40}</p>",
    "<table><tr><td>{1-2}</td><td>{1-2}</td></tr></table>",
)
# Boilerplate fragments as (tag, class name, content).
_HEADER_PARTS = (
    ("div class=notice", "cookie-notice", "{6-14} <a href=/>{1-2}</a>"),
    ("header", "header", "<a href=/>{1-3}</a><p>{2-7}</p>"),
    ("nav", "menu", _LINKS),
    ("div class=ad", "advert", "{2-10}"),
)
_FOOTER_PARTS = (
    ("aside", "sidebar", "<h3>{1-3}</h3>" + _TEASERS),
    ("form", "newsletter", "<p>{3-10}</p><button>{1-2}</button>"),
    ("footer", "footer", _LINKS + "<p>{3-14}</p>"),
)
_LONG_FOOTER_PARTS = (
    "<div id=comments><h3>{1-2}</h3><p>{5-90}</p><p>{20-150}</p><p>{5-90}</p></div>",
    "<aside><p>{20-80}</p></aside>",
)


def generate_example_pages(count: int = 400) -> pa.Table:
    """Generate a table of `html` pages and the expected `main_text` of each."""
    pages = [
        _generate_page_template(random.Random(seed), seed % 5) for seed in range(count)
    ]
    main_texts = [
        " ".join(text for text, *_ in text_blocks(page) if text.startswith(_MAIN_WORD))
        for page in pages
    ]
    return pa.table({"html": pages, "main_text": main_texts})


def _generate_page_template(rng: random.Random, style: int) -> str:
    wrapper = ("article", "div class=post", "main", "div", "div")[style]
    is_semantic = wrapper != "div"

    def render(template: str, word: str = _OTHER_WORD) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return " ".join([word] * rng.randint(*map(int, match.groups())))

        return re.sub(r"\{(\d+)-(\d+)\}", expand_placeholder, template)

    def wrap_in_tag(opening_tag: str, content: str) -> str:
        return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"

    def maybe_render(template: str, prob: float) -> str:
        return render(template) if rng.random() < prob else ""

    def render_boilerplate(parts: tuple[tuple[str, str, str], ...]) -> str:
        prob = rng.choice([0.1, 0.7, 1])
        return "".join(
            maybe_render(
                wrap_in_tag(rng.choice([tag, f"div class={name}", "div"]), content),
                prob,
            )
            for tag, name, content in rng.sample(parts, len(parts))
        )

    body_parts = _BODY_PARTS + _SHORT_BODY_PARTS * 2 * is_semantic
    body = "".join(
        render(part, _MAIN_WORD) + maybe_render("<div class=ad>{2-40}</div>", 0.08)
        for part in rng.choices(body_parts, k=rng.randint(1, 7))
    )
    body += maybe_render(_TEASERS, 0.3)
    title = render("<h1>{1-14}</h1>", _MAIN_WORD) * (rng.random() < 0.7)
    comments = maybe_render(
        "<div><p>{2-30}</p><p>{20-120}</p></div>", 0.6 * is_semantic
    )
    if wrapper in ("article", "div class=post") and rng.random() < 0.5:
        main = wrap_in_tag("main", title + wrap_in_tag(wrapper, body) + comments)
    else:
        main = wrap_in_tag(wrapper, title + body) + comments
    long_footer = "".join(maybe_render(part, 0.4) for part in _LONG_FOOTER_PARTS)
    return (
        render_boilerplate(_HEADER_PARTS)
        + main
        + long_footer
        + render_boilerplate(_FOOTER_PARTS)
    )
