"""Single-pass parser that splits HTML, including malformed markup, into a flat list of blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

BLOCK_TYPE = "struct<text:string,words:int,link_density:double,zone:int,is_heading:int>"

# Zones inferred from a block's enclosing elements, ranked from boilerplate (FURNITURE) to article.
FURNITURE, FORM, UNMARKED, CONTENT, ARTICLE = range(-2, 3)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
# Class names such as "has-sidebar" and "tag-cookies" describe a state or topic, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Class, id and role tokens that identify boilerplate, articles, content wrappers, and metadata
# elements that are named after an article but do not contain its body.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner bottom breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion foot footer gdpr legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = frozenset("content main".split())
_METADATA_NAMES = frozenset(
    "author byline caption date header image info meta tags title".split()
)


def text_blocks(html: str) -> list[tuple[str, int, float, int, int]]:
    """Return a page's text blocks in document order, as tuples matching `BLOCK_TYPE`.

    A block ends at a block-level tag or a zone change. Character references are decoded and
    whitespace is collapsed to single spaces. Scripts, styles and comments are dropped.
    """
    parser = _ParserState()
    parts = _MARKUP_PATTERN.split(html)
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        *(parts[offset::5] for offset in (2, 3, 4, 5))
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _ParserState:
    """Tracks parsed blocks and the stack of open elements, each paired with its parent's zone."""

    def __init__(self):
        self.blocks, self.texts, self.linked = [], [], 0
        self.stack = []
        self.depth = defaultdict(int)
        self.zone = UNMARKED
        self.in_heading = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
        self.texts.append(text)
        if self.depth["a"]:
            self.linked += len(text.split())

    def end_block(self) -> None:
        if self.texts:
            if words := "".join(self.texts).split():
                link_density = min(1.0, self.linked / len(words))
                block = (
                    " ".join(words),
                    len(words),
                    link_density,
                    self.zone,
                    int(self.in_heading),
                )
                self.blocks.append(block)
            self.texts, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _CLOSED_BY_SIBLING and self.stack and self.stack[-1][0] == tag:
            self.close(tag)
        if tag in _BLOCK_TAGS:
            self.close("p")
            self.in_heading = tag in _HEADINGS
        if tag == "br":
            self.texts.append(" ")
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self.stack.append((tag, self.zone))
            self.depth[tag] += 1
            self._enter(_classify_zone(tag, attributes, self.zone))

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self.in_heading = False
        while self.depth[tag]:
            closed_tag, parent_zone = self.stack.pop()
            self.depth[closed_tag] -= 1
            self._enter(parent_zone)
            if closed_tag == tag:
                break

    def _enter(self, zone: int) -> None:
        if zone != self.zone:
            self.end_block()
            self.zone = zone


def _classify_zone(tag: str, attributes: str, parent_zone: int) -> int:
    """Determine an element's zone from its tag, attributes and parent zone.

    Elements inside boilerplate remain boilerplate, except for `<main>`. Elements inside a form
    can still be content, since a form may wrap the whole page.
    """
    if tag == "main":
        return max(parent_zone, CONTENT)
    if parent_zone == FURNITURE or tag in _BOILERPLATE_TAGS:
        return FURNITURE
    tokens = (
        _attribute_tokens(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    if tokens is None or not tokens.isdisjoint(_BOILERPLATE_NAMES):
        return FURNITURE
    if tag not in _BLOCK_TAGS:
        return parent_zone
    if tag == "article":
        return ARTICLE
    if not tokens.isdisjoint(_ARTICLE_NAMES):
        return ARTICLE if tokens.isdisjoint(_METADATA_NAMES) else parent_zone
    if (tag == "header" or "header" in tokens) and parent_zone < CONTENT:
        return FURNITURE
    if tag == "form":
        return FORM
    return (
        parent_zone if tokens.isdisjoint(_CONTENT_NAMES) else max(parent_zone, CONTENT)
    )


def _attribute_tokens(attributes: str) -> set[str] | None:
    """Return the tokens in an element's class, id, role and itemprop, or None if it is hidden."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return None
    identifiers = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", identifiers)
        )
    }
