"""Extract ad fields from a single HTML page.

Stored pages are not well-formed XML, so Spark's ``xpath`` functions cannot parse them. This module
only locates elements and returns their text; everything else is done in Spark. It imports nothing
from the package, so it can be serialized and shipped to executors with the task.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache, lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple


class SiteLayout(NamedTuple):
    """CSS selectors for a site's fields. Supports tags, classes, IDs and descendant combinators."""

    base_url: str = "https://cars.example"
    card: str = ".car-item"
    type_year: str = ".cb1"
    year: str = "b"
    model_name: str = ".cb2 b"
    price: str = ".cb3 b"
    location: str = ".cb4 b"
    seller: str = ".cb7"
    anchor: str = "a"
    notes: str = "div.notes"
    spec: str = "div#mail_parent.row"
    spec_label: str = "label"
    spec_value: str = "span.inp"


# The HTML elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""(<(?:
        !--.*?(?:-->|\Z)
      | [/!?][^>]*+>?
      | [sS](?i:cript)(?=[\s>]){_TAG_REST}(?<!/)>.*?(?:</(?i:script)\s*>|\Z)
      | [sS](?i:tyle)(?=[\s>]){_TAG_REST}(?<!/)>.*?(?:</(?i:style)\s*>|\Z)
      | [a-zA-Z]{_TAG_REST}>?
    ))""",
    re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_START, _END, _EMPTY, _OTHER = range(4)
# Sentinel span for a missing element. It contains no text and no child elements.
_MISSING_SPAN = slice(-1, -1)


class _Tag(NamedTuple):
    kind: int
    name: str = ""
    marks: frozenset[str] = frozenset()


def _parse_attributes(raw_tag: str) -> dict[str, str]:
    return {
        key.lower(): unescape("".join(value))
        for key, *value in _ATTRIBUTE.findall(raw_tag)
    }


def _selector_tokens(selector: str) -> frozenset[str]:
    """Return the tag names, ``.classes`` and ``#ids`` in a selector."""
    return frozenset(selector.replace(".", " .").replace("#", " #").split())


def _join_text(text_nodes: list[str], separator: str = "") -> str:
    return separator.join(
        [text for node in text_nodes if (text := unescape(node).strip())]
    )


class _TagTree:
    """The nesting structure of a page's tags. An element is the span from its start tag to the tag that closes it."""

    def __init__(self, tags: tuple[_Tag, ...]):
        self._tags = tags
        self._ends = [
            pos if tag.kind == _EMPTY else len(tags) for pos, tag in enumerate(tags)
        ]
        self._starts = cache(self._find_starts)
        stack, open_counts = [], Counter()
        for pos, (kind, name, _) in enumerate(tags):
            if kind == _START:
                stack.append((pos, name))
                open_counts[name] += 1
            elif kind == _END and (depth := open_counts[name]):
                # An end tag also closes any unclosed descendants of its element.
                while open_counts[name] == depth:
                    start, closed_name = stack.pop()
                    self._ends[start] = pos
                    open_counts[closed_name] -= 1

    def all(self, selector: str) -> list[slice]:
        return [slice(pos, self._ends[pos]) for pos in self._starts(selector)]

    def first(self, selector: str, parent: slice) -> slice:
        starts = self._starts(selector)
        index = bisect_right(starts, parent.start)
        if index == len(starts) or starts[index] >= parent.stop:
            return _MISSING_SPAN
        return slice(starts[index], self._ends[starts[index]])

    def lead(self, element: slice) -> slice:
        """Return the part of an element that precedes its first child element."""
        children = (
            pos
            for pos in range(element.start + 1, element.stop)
            if self._tags[pos].kind in (_START, _EMPTY)
        )
        return slice(element.start, next(children, element.stop))

    def _find_starts(self, selector: str) -> list[int]:
        ancestor_selector, _, target_selector = selector.rpartition(" ")
        required_tokens = _selector_tokens(target_selector)
        matches = [
            pos for pos, tag in enumerate(self._tags) if required_tokens <= tag.marks
        ]
        if not ancestor_selector:
            return matches
        ancestor_starts = self._starts(ancestor_selector)
        max_ends = [0, *accumulate((self._ends[pos] for pos in ancestor_starts), max)]
        return [
            pos for pos in matches if max_ends[bisect_left(ancestor_starts, pos)] > pos
        ]


class PageParser:
    """Parser for one site's pages. Pages share templates, so results are cached per tag and per tag sequence."""

    def __init__(self, layout: SiteLayout):
        self._layout = layout
        self._wanted = _selector_tokens(" ".join(layout._replace(base_url="")))
        self._tag = lru_cache(2048)(self._read_tag)
        self._card_spans = lru_cache(512)(self._locate_cards)
        self._detail_spans = lru_cache(512)(self._locate_details)

    def cards(self, html: str) -> list[tuple]:
        """Return the position, type, year, title, price, location, seller and href of each card.

        A card is skipped if its heading starts with a tag instead of the type.
        """
        raw_tags, tags, text_nodes = self._split(html)
        cards = []
        for position, (heading, lead, *fields, seller, anchor) in enumerate(
            self._card_spans(tags), 1
        ):
            leading_text = [node for node in text_nodes[lead] if node]
            if leading_text or lead == heading:
                href = (
                    ""
                    if anchor == _MISSING_SPAN
                    else _parse_attributes(raw_tags[anchor.start]).get("href", "")
                )
                path = "/" if href.isspace() else href.strip()
                texts = (_join_text(text_nodes[field]) for field in fields)
                cards.append(
                    (
                        position,
                        _join_text(leading_text[:1]),
                        *texts,
                        _join_text(text_nodes[seller], " "),
                        path,
                    )
                )
        return cards

    def details(self, html: str) -> tuple[str, list[tuple[str, str]]]:
        """Return the notes text and label/value pairs of a detail page. A duplicate label keeps its last value."""
        _, tags, text_nodes = self._split(html)
        notes_span, spec_spans = self._detail_spans(tags)
        specs = {
            _join_text(text_nodes[label]): _join_text(text_nodes[value])
            for label, value in spec_spans
        }
        return _join_text(text_nodes[notes_span]), list(specs.items())

    def _split(self, html: str) -> tuple[list[str], tuple[_Tag, ...], list[str]]:
        """Tokenize HTML into raw tags, parsed tags, and the text that follows each tag."""
        tokens = _MARKUP.split(html)
        raw_tags = tokens[1::2]
        return raw_tags, tuple(map(self._tag, raw_tags)), tokens[2::2]

    def _read_tag(self, raw_tag: str) -> _Tag:
        name_match = _TAG_NAME.match(raw_tag)
        if not name_match or not raw_tag.endswith(">"):
            return _Tag(_OTHER)
        name = name_match[2].lower()
        if name_match[1] or name in ("script", "style"):
            return _Tag(_END if name_match[1] else _EMPTY, name)
        attributes = _parse_attributes(raw_tag)
        tokens = {
            name,
            "#" + attributes.get("id", ""),
            *("." + class_name for class_name in attributes.get("class", "").split()),
        }
        is_empty = name in VOID_ELEMENTS or _ATTRIBUTE.sub("a", raw_tag).endswith("/>")
        return _Tag(_EMPTY if is_empty else _START, name, self._wanted & tokens)

    def _locate_cards(self, tags: tuple[_Tag, ...]) -> list[list[slice]]:
        layout = self._layout
        tree = _TagTree(tags)
        cards = []
        selectors = (
            layout.model_name,
            layout.price,
            layout.location,
            layout.seller,
            layout.anchor,
        )
        for card in tree.all(layout.card):
            heading = tree.first(layout.type_year, card)
            year = tree.first(layout.year, heading)
            cards.append(
                [
                    heading,
                    tree.lead(heading),
                    year,
                    *(tree.first(selector, card) for selector in selectors),
                ]
            )
        return cards

    def _locate_details(
        self, tags: tuple[_Tag, ...]
    ) -> tuple[slice, list[list[slice]]]:
        layout, tree = self._layout, _TagTree(tags)
        selectors = (layout.spec_label, layout.spec_value)
        pairs = [
            [tree.first(selector, row) for selector in selectors]
            for row in tree.all(layout.spec)
        ]
        return next(iter(tree.all(layout.notes)), _MISSING_SPAN), [
            pair for pair in pairs if _MISSING_SPAN not in pair
        ]
