"""The page reader on awkward markup; all pages are made up for the test."""

from __future__ import annotations

from yieldlake.functions import html


def test_text_decodes_entities_and_collapses_white_space():
    doc = html.parse('<p id="x">  A&amp;B&nbsp;&nbsp;C\n<br> <b>D</b>  </p>')
    assert doc.by_id("x").text() == "A&B C D"


def test_script_markup_is_not_parsed_or_read():
    page = """<script>var s = "<h1 id='fund-name'>fake</h1>";</script><h1 id="fund-name">Real</h1>"""
    assert html.read_detail("r", "u", page)["name"] == "Real"


def test_classes_match_whole_tokens_at_any_depth():
    doc = html.parse('<div id="w"><div class="items"><span class="item-x">no</span>'
                     '<section><p class="a item b">yes</p></section></div></div>')
    assert [e.text() for e in doc.by_id("w").by_class("item")] == ["yes"]


def test_payout_rows_without_tbody_and_with_unclosed_cells():
    page = ('<table id="last-revenues--table"><thead><tr><th>h</th></tr></thead>'
            '<tr><td>15/07/20<td>x<td>R$ 1,00<td>x<td>R$ 0,50'
            '<tr><td>15/06/20<td>x<td>R$ 1,10</table>')
    rows = html.read_detail("r", "u", page)["payout_rows"]
    assert rows == [
        {"cells": 5, "date_text": "15/07/20", "price_text": "R$ 1,00", "amount_text": "R$ 0,50"},
        {"cells": 3, "date_text": "15/06/20", "price_text": "R$ 1,10", "amount_text": None},
    ]


def test_empty_and_garbled_pages_give_rows_not_errors():
    for page in ["", "<<<>>>", "<div id='informations--basic'><div class='item'>", "\x00�<table"]:
        row = html.read_detail("r", "u", page)
        assert row["run_id"] == "r" and isinstance(row["attributes"], list)


def test_listing_resolves_relative_links_and_marks_missing_parts():
    page = ('<div id="items-wrapper"><div class="item"><a href="../b11/"><span class="ticker">B11</span></a></div>'
            '<div class="item"><span class="ticker">C11</span></div></div>')
    got = html.read_listing("r", "https://x.example/lista/?pagina=2", page)
    assert got["readable"] and got["items"] == [
        {"ticker": "B11", "url": "https://x.example/b11/"},
        {"ticker": "C11", "url": None},
    ]
    assert html.read_listing("r", "u", None)["readable"] is False
