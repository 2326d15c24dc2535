"""Split an HTML page into blocks of visible text, each with its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by their role in text extraction. Any other tag starts a new block.
RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var math mi mn mo mrow msub msup mfrac".split()
)
NON_TEXT_TAGS = frozenset(
    "template svg canvas object video audio select button datalist".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog search".split())
ARTICLE_TAGS = frozenset(["article", "main"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords commonly found in class, id and role attributes.
BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager topbar toolbar skip
    header masthead banner footer foot contentinfo copyright colophon legal sidebar side aside rail complementary widget
    related recommended trending popular teaser tags share sharing social newsletter subscribe signup login search
    cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer byline meta
    ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion
    comment comments commentlist reply replies respond responses discussion disqus""".split()
)
ARTICLE_NAMES = frozenset("article main content post entry story prose".split())
# Boilerplate that may also wrap the article: a page-wide form, an unclosed header, or a layout with a sidebar.
FRAME_TAGS = frozenset(["form", "header"])
FRAME_NAMES = frozenset(["sidebar", "side", "rail"])

PLAIN, ARTICLE, FURNITURE, FRAME, UNSEEN = range(5)

# Every alternative matches up to its terminator or the end of input, so malformed markup still parses in linear time.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<raw>{RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/).*?(?:</(?P=raw)\b[^>]*+>?|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Names such as "has-sidebar" or "comments-open" describe an element's context or state rather than its role.
_QUALIFIED_NAME_RE = re.compile(
    r"(?<![a-z])(?:(?:has|with|no|tag|category)[-_]\S*|(?:comments|ads?)[-_](?:open|closed|enabled|disabled|free)\b)"
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with its ``kind`` classified from its own tag and attributes."""

    tag: str
    parent: Element | None
    depth: int
    kind: int = PLAIN


@dataclass(slots=True)
class Block:
    """A run of whitespace-normalized text. ``linked`` is the number of characters inside links."""

    text: str
    linked: int
    element: Element


def split_blocks(html: str) -> list[Block]:
    """Return the non-blank text blocks of a page in document order, with character references decoded."""
    parser = _PageParser()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    for match in _MARKUP_RE.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        _, is_end_tag, tag, attributes = match.groups()
        position = match.end()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    """Incremental parser for one page. Tolerates missing, extra and misnested end tags."""

    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._current = Element("body", None, 0)
        self._open = Counter()
        self._texts = []
        self._linked = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if self._current.kind != UNSEEN:
            text = (
                unescape(_OVERLONG_CHAR_REF_RE.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            self._linked += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self._blocks.append(
                Block(text, min(self._linked, len(text)), self._current)
            )
        self._texts, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._texts.append(" ")
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag in NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            return
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        is_inline = tag in INLINE_TAGS or tag in NON_TEXT_TAGS
        while not is_inline and (
            self._current.tag == "p"
            or self._current.tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_current()
        kind = (
            UNSEEN
            if self._current.kind == UNSEEN
            else _classify_element(tag, attributes)
        )
        if (
            is_inline
            and kind != UNSEEN
            and (self._open["pre"] or (kind < FURNITURE and not self._open[tag]))
        ):
            # Plain inline elements add no structure, and in <pre>, classes such as "comment" are syntax highlighting.
            return
        if kind != UNSEEN:
            self._end_block()
        self._current = Element(tag, self._current, self._current.depth + 1, kind)
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
            tag = self._current.tag
        if self._open[tag]:
            while self._close_current() != tag:
                pass
        elif tag in ("p", "br"):
            self._texts.append(" ")

    def finish(self) -> list[Block]:
        while self._current.parent:
            self._close_current()
        self._end_block()
        return self._blocks

    def _close_current(self) -> str:
        element = self._current
        if element.kind != UNSEEN:
            self._end_block()
            self._in_link = False
        self._current = element.parent
        self._open[element.tag] -= 1
        return element.tag


def _classify_element(tag: str, attributes: str) -> int:
    keywords = ()
    if attributes and (tag != "a" or "class" in attributes or "style" in attributes):
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(attributes)
        }
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
        ):
            return UNSEEN
        # Ignore the id of a heading, since it is an anchor generated from the heading text.
        attr_names = (
            ("class", "role", "itemprop")
            if tag in HEADING_TAGS
            else ("class", "id", "role", "itemprop")
        )
        if (
            attr_text := " ".join(attrs[name] for name in attr_names if name in attrs)
        ) and tag != "main":
            keywords = {
                word.lower()
                for word in _NAME_WORD_RE.findall(_QUALIFIED_NAME_RE.sub("", attr_text))
            }
    if tag in NON_TEXT_TAGS:
        return UNSEEN
    if (
        boilerplate_keywords := BOILERPLATE_NAMES.intersection(keywords)
    ) or tag in BOILERPLATE_TAGS:
        may_wrap_article = boilerplate_keywords <= FRAME_NAMES and (
            tag in FRAME_TAGS or tag not in BOILERPLATE_TAGS
        )
        return FRAME if may_wrap_article else FURNITURE
    return (
        ARTICLE
        if tag in ARTICLE_TAGS or not ARTICLE_NAMES.isdisjoint(keywords)
        else PLAIN
    )
