"""Tests for the page parser, using the standard library's HTML parser as a reference. All markup is synthetic."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.sources.markup import PageParser, SiteLayout
from tests.support import brute_force
from tests.support.odd_tables import CARD_HTML_FRAGMENTS, DETAIL_HTML_FRAGMENTS

PAGE_READER = PageParser(SiteLayout())


def html_strategy(fragments):
    return st.lists(st.sampled_from(fragments), min_size=5, max_size=50).map("".join)


@settings(max_examples=500)
@given(html_strategy(CARD_HTML_FRAGMENTS), html_strategy(CARD_HTML_FRAGMENTS))
def test_cards_match_reference_on_malformed_html(prefix, inner_html):
    html = f'{prefix}<li class="car-item">{inner_html}'
    assert PAGE_READER.cards(html) == brute_force.extract_card_fields(html)


@settings(max_examples=500)
@given(html_strategy(DETAIL_HTML_FRAGMENTS), html_strategy(DETAIL_HTML_FRAGMENTS))
def test_details_match_reference_on_malformed_html(prefix, inner_html):
    html = f'{prefix}<div id="mail_parent" class="row">{inner_html}'
    assert PAGE_READER.details(html) == (
        brute_force.extract_notes_text(html),
        list(brute_force.extract_specs(html).items()),
    )


def test_card_with_heading_starting_with_tag_is_skipped_without_renumbering():
    html = '<p class="car-item"><i class="cb1"><b>2020</b></i></p><p class="car-item"><i class="cb1">Xe cũ</i></p>'
    assert PAGE_READER.cards(html) == [(2, "Xe cũ", "", "", "", "", "", "")]


def test_text_nodes_are_joined_without_spaces_except_in_contact_field():
    (card,) = PAGE_READER.cards(
        "<li class=car-item><p class=cb2><b>A <i> B</i></p><p class=cb7>C <br> <br>D"
    )
    assert (card[3], card[6]) == ("AB", "C D")


def test_truncated_page_keeps_parsed_content():
    row = '<div id="mail_parent" class="row"><label>Số cửa:</label><span class="inp">4'
    for suffix in ("", "</spa", '<b class="x', "<!-- 5", "<script>5"):
        assert PAGE_READER.details(row + suffix) == ("", [("Số cửa:", "4")])


def test_supports_custom_site_selectors():
    parser = PageParser(
        SiteLayout(card="tr.ad", model_name="td#title em", anchor="a.more")
    )
    (card,) = parser.cards(
        "<tr class=ad><a href=no></a><td id=title><em>Vela</em></td><a class=more href=yes></tr>"
    )
    assert (card[3], card[7]) == ("Vela", "yes")


def test_deep_nesting_and_unmatched_end_tags_parse_in_linear_time():
    start_time = time.perf_counter()
    notes, _ = PAGE_READER.details(
        "<p>" * 100_000 + "</i>" * 100_000 + '<div class="notes">end'
    )
    assert notes == "end"
    assert time.perf_counter() - start_time < 20


def test_whitespace_href_resolves_to_root_and_empty_href_stays_empty():
    html = "".join(
        f"<li class=car-item><a href='{href}'></a></li>"
        for href in (" \n", "", " xe-1 ")
    )
    assert [card[-1] for card in PageParser(SiteLayout()).cards(html)] == [
        "/",
        "",
        "xe-1",
    ]
