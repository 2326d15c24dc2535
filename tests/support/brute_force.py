"""Simple, unoptimized reference parsers for HTML pages and CSV files, implemented independently of the library's."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import timedelta
from html.parser import HTMLParser

from forecourt.functions.text import NULL_TOKENS
from forecourt.schemas import HEADERS
from forecourt.sources.markup import VOID_ELEMENTS
from tests.support.odd_tables import SITE_URL


class Element:
    def __init__(self, name: str, attributes: dict, ancestors: list[Element]):
        self.name = name
        self.attributes = attributes
        self.ancestors = ancestors
        self.classes = (attributes.get("class") or "").split()
        self.children: list[Element | str] = []

    def walk(self) -> Iterator[Element | str]:
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    def find(
        self, name: str = "", of_class: str = "", under_class: str = ""
    ) -> list[Element]:
        return [
            node
            for node in self.walk()
            if isinstance(node, Element)
            and name in ("", node.name)
            and of_class in ("", *node.classes)
            and (
                not under_class
                or any(under_class in ancestor.classes for ancestor in node.ancestors)
            )
        ]


class Document(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.root = Element("", {}, [])
        self.path = [self.root]
        self.in_text = False
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element, self.in_text = Element(tag, dict(attrs), list(self.path)), False
        self.path[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.path.append(element)

    def handle_endtag(self, tag):
        self.in_text = False
        depths = [
            depth for depth, element in enumerate(self.path) if element.name == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        if self.path[-1].name not in ("script", "style"):
            children = self.path[-1].children
            children.append((children.pop() if self.in_text else "") + data)
            self.in_text = True


def _get_first_text(elements: list[Element], separator: str = "") -> str:
    nodes = elements[0].walk() if elements else []
    return separator.join(
        node.strip() for node in nodes if isinstance(node, str) and node.strip()
    )


def extract_card_fields(html: str | None) -> list[tuple]:
    """Return (position, type, year, title, price, location, seller, href) for each listing card."""
    records = []
    for position, card in enumerate(Document(html).root.find(of_class="car-item"), 1):
        heading = next(iter(card.find(of_class="cb1")), Element("", {}, []))
        first_child = next(iter(heading.children), "")
        if isinstance(first_child, str):
            bold_texts = (
                _get_first_text(card.find("b", under_class=f"cb{box}"))
                for box in (2, 3, 4)
            )
            seller = _get_first_text(card.find(of_class="cb7"), " ")
            href = next(
                (anchor.attributes.get("href") or "" for anchor in card.find("a")), ""
            )
            href = href and (href.strip() or "/")
            records.append(
                (
                    position,
                    first_child.strip(),
                    _get_first_text(heading.find("b")),
                    *bold_texts,
                    seller,
                    href,
                )
            )
    return records


def extract_notes_text(html: str | None) -> str:
    return _get_first_text(Document(html).root.find("div", "notes"))


def extract_specs(html: str | None) -> dict[str, str]:
    rows = [
        row
        for row in Document(html).root.find("div", "row")
        if row.attributes.get("id") == "mail_parent"
    ]
    pairs = [(row.find("label"), row.find("span", "inp")) for row in rows]
    return {
        _get_first_text(labels): _get_first_text(spans)
        for labels, spans in pairs
        if labels and spans
    }


def notes(html: str | None) -> dict[str, str]:
    patterns = {
        "posted_raw": r"Đăng\s+ngày\s+(\d\d?/\d\d?/\d{4})",
        "views_raw": r"Xem\s+(\d+)\s+lượt",
    }
    text = extract_notes_text(html)
    return {
        name: next(iter(re.findall(pattern, text)), "")
        for name, pattern in patterns.items()
    }


def cards(page: dict) -> list[dict]:
    records = []
    for position, car_type, year, *texts, href in extract_card_fields(
        page["html"] if page["page_kind"] == "list" else ""
    ):
        is_relative = href and not href.startswith(("http://", "https://"))
        records.append(
            {
                "page_id": page["page_id"],
                "card_pos": position,
                "type_year": " - ".join([car_type, year]).strip(" -"),
            }
            | dict(zip(("model_name", "price_raw", "location", "seller"), texts))
            | {"link": f"{SITE_URL}/{href.removeprefix('/')}" if is_relative else href}
        )
    return records


def last_of_the_day(list_page: dict, fetches: list[dict]) -> dict | None:
    same_day_fetches = [
        page
        for page in fetches
        if page["fetched_at"].date() == list_page["fetched_at"].date()
    ]
    return max(same_day_fetches, key=lambda page: page["page_id"], default=None)


def next_in_ten_minutes(list_page: dict, fetches: list[dict]) -> dict | None:
    window_start = list_page["fetched_at"]
    fetches_in_window = [
        page
        for page in fetches
        if window_start <= page["fetched_at"] <= window_start + timedelta(minutes=10)
    ]
    return min(
        fetches_in_window,
        key=lambda page: (page["fetched_at"], page["page_id"]),
        default=None,
    )


def pair_cards_with_details(
    pages: list[dict], select_detail: Callable = last_of_the_day
) -> Iterator[tuple[dict, dict | None]]:
    """Yield each linked card with its batch date, paired with the fetch of that link chosen by ``select_detail``."""
    for page in pages:
        for card in cards(page):
            fetches = [
                candidate
                for candidate in pages
                if (candidate["page_kind"], candidate["url"])
                == ("detail", card["link"])
            ]
            if card["link"]:
                yield card | {"batch_date": page["fetched_at"].date()}, select_detail(
                    page, fetches
                )


def enrich_card(card: dict, detail: dict | None) -> dict:
    html = detail and detail["html"]
    specs = extract_specs(html)
    fallback_fields = card | notes(html)
    return card | {
        name: specs.get(header, fallback_fields.get(name, ""))
        for name, header in HEADERS.items()
    }


def parse_csv_records(content: str) -> list[list[str]] | None:
    """Parse CSV content character by character, returning the header and records, or None if it is malformed."""
    text = content.removeprefix("\ufeff") + "\n"
    records, cells, pos, line_start, cell_start, in_quotes = [], [""], 0, 0, 0, False
    while pos < len(text):
        lookahead = text[pos : pos + 2]
        token = lookahead if lookahead == ('""' if in_quotes else "\r\n") else text[pos]
        if token == '"' and (in_quotes or pos == cell_start):
            in_quotes = not in_quotes
        elif in_quotes or token not in (",", "\n", "\r\n"):
            cells[-1] += token[0]
        elif token == ",":
            cells, cell_start = [*cells, ""], pos + 1
        else:
            records += [cells] if text[line_start:pos].strip(" ") else []
            cells = [""]
            line_start = pos + len(token)
            cell_start = pos + len(token)
        pos += len(token)
    return (
        None
        if in_quotes or any(len(record) > len(records[0]) for record in records)
        else records
    )


def parse_file_sightings(file: dict) -> list[dict]:
    header, *records = parse_csv_records(file["content"]) or [[]]
    sightings = []
    for row_no, record in enumerate(records, 1):
        padded = record + [""] * len(header)
        cells = {
            name.strip(): "" if cell in NULL_TOKENS else cell
            for name, cell in [*zip(header, padded)][::-1]
        }
        source_metadata = {
            "file_id": file["file_id"],
            "row_no": row_no,
            "batch_date": file["batch_date"],
        }
        sightings.append(
            source_metadata
            | {column: cells.get(name, "") for column, name in HEADERS.items()}
        )
    return sightings
