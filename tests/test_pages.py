"""Extraction and ingest of small captured pages, with damaged variants.

All pages here are made up for the test: the smallest markup that carries the
selectors the extractor reads.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from yieldlake import schemas
from yieldlake.operators import extract as X
from yieldlake.operators import normalize as N

RUN = "2020-08-10T10:00:00.000000"
BASE = "https://funds.example"

LISTING = """<div id="items-wrapper">
  <div class="item"><a href="/aaaa11/"><span class="ticker">AAAA11</span></a></div>
  <div class="item new"><a href="https://funds.example/yyyy11/"><span class="ticker">YYYY11</span></a></div>
</div>"""

DETAIL = """<h1 id="fund-name">Alfa Logística</h1>
<div id="informations--basic">
  <div class="item"><span class="title">Tipo do Fundo</span><span class="value">Tijolo: Galpões</span></div>
  <div class="item"><span class="title">Registro CVM</span><span class="value">05/03/2012</span></div>
  <div class="item"><span class="title">Número de Cotas</span><span class="value">12.000.000</span></div>
  <div class="item"><span class="title">Número de Cotistas</span><span class="value">45.210</span></div>
  <div class="item"><span class="title">Skipped: no value</span></div>
</div>
<div id="informations--extra"><p class="notas">A &amp; B</p><p class="taxas">0,6% a.a.</p></div>
<div id="informations--indexes">
  <div class="item"><span class="title">Dividend Yield</span><span class="value">0,70%</span></div>
  <div class="item"><span class="title">Último Rendimento</span><span class="value"><b>R$</b> 3,50</span></div>
  <div class="item"><span class="title">Patrimônio Líquido</span><span class="value">R$ 1,5 B</span></div>
  <div class="item"><span class="title">Valor Patrimonial por Cota</span><span class="value">R$&nbsp;125,00</span></div>
</div>
<div id="quotations--infos-wrapper">
  <div class="item"><span class="value">100,00</span></div>
  <div class="item"><span class="value">88,00</span></div>
</div>
<script>var x = "<div id='fund-name'>fake</div>";</script>
<table id="last-revenues--table"><thead><tr><th>a</th></tr></thead><tbody>
  <tr><td>15/07/20</td><td>x</td><td>R$ 99,00</td><td>x</td><td>R$ 3,50</td></tr>
  <tr><td>16/10/19</td><td>x</td><td>R$ 98,00</td><td>x</td><td>R$ 3,50</td></tr>
  <tr><td>15/10/19</td><td>x</td><td>R$ 97,00</td><td>x</td><td>R$ 3,50</td></tr>
</tbody></table>"""


def captures(spark, listing=LISTING, detail=DETAIL, extra=()):
    rows = [
        (RUN, "listing", f"{BASE}/lista/?pagina=1", listing),
        (RUN, "detail", f"{BASE}/aaaa11/", detail),
        (RUN, "detail", f"{BASE}/aaaa11/", detail),  # an exact repeat counts once
        *extra,
    ]
    return spark.createDataFrame(rows, schemas.CAPTURES)


def test_listing_resolves_links_and_keeps_order(spark):
    rows = X.listing_extract(captures(spark)).orderBy("position").collect()
    assert [(r.position, r.ticker, r.url) for r in rows] == [
        (0, "AAAA11", f"{BASE}/aaaa11/"), (1, "YYYY11", f"{BASE}/yyyy11/"),
    ]


def test_listing_pages_in_page_order(spark):
    page2 = '<div id="items-wrapper"><div class="item"><a href="/zzzz11/"><span class="ticker">ZZZZ11</span></a></div></div>'
    c = captures(spark, extra=[(RUN, "listing", f"{BASE}/lista/?pagina=10", page2)])
    rows = X.listing_extract(c).orderBy("position").collect()
    assert [r.ticker for r in rows] == ["AAAA11", "YYYY11", "ZZZZ11"]


def test_same_label_in_both_blocks_indexes_win(spark):
    twice = DETAIL.replace(
        '<div class="item"><span class="title">Dividend Yield</span>',
        '<div class="item"><span class="title">Número  de Cotas</span><span class="value">7</span></div>'
        '<div class="item"><span class="title">Dividend Yield</span>')
    piv = N.attribute_pivot(X.attributes_extract(X.parsed_details(captures(spark, detail=twice)))).collect()
    assert piv[0].shares_text == "7"


def test_item_without_ticker_empties_the_run(spark):
    broken = LISTING.replace('<span class="ticker">YYYY11</span>', "")
    assert X.listing_extract(captures(spark, listing=broken)).count() == 0
