"""The report tables on a small hand-built history whose answers are worked out by hand.

Runs R1 < R2 < R3; R3 holds only errors, so R2 is the latest run.  The as-of date is
2020-08-15, so the trailing cut-off is 2019-10-15 (excluded).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from yieldlake import schemas
from yieldlake.operators import metrics as M
from yieldlake.operators import summaries as S

R1, R2, R3 = "2020-08-01T10:00:00", "2020-08-10T10:00:00", "2020-08-14T10:00:00"
AS_OF = dt.date(2020, 8, 15)

# ticker, run, position, type, sector, price, book value, dividend yield, payouts
FUNDS = [
    ("AAAA11", R1, 0, "tijolo", "galpões", 90, 100, 0.90, [("2020-07-15", "9.00")]),
    ("AAAA11", R2, 0, "tijolo", "galpões", 100, 125, 0.70,
     [("2019-10-15", "3.50"), ("2019-10-16", "3.50"), ("2020-07-15", "3.50")]),
    ("BBBB11", R2, 1, "tijolo", "shoppings", 100, 0, 0.60, [("2020-03-15", "6.595")]),
    ("CCCC11", R2, 2, "papel", "", 100, 100, 1.005, [("2020-01-15", "6.75"), ("2020-02-15", "3.25")]),
    ("DDDD11", R2, 3, "tijolo", "desenvolvimento", 50, 100, 1.00, [("2020-05-15", "5.00")]),
    ("EEEE11", R2, 4, "fundodefundos", "", 80, 64, 0.50, [("2020-06-15", "3.00"), ("2020-09-15", "3.00")]),
    ("FFFF11", R2, 5, "tijolo", "galpões", 0, 100, 0.00, [("2020-06-15", "1.00")]),
    ("GGGG11", R2, 6, "tijolo", "galpões", 100, 100, 0.80, [("2019-12-15", "8.00")]),
    ("HHHH11", R2, 7, "papel", "", 100, 100, 0.00, [("2020-06-15", "0.00")]),
    ("IIII11", R2, 8, "tijolo", "outros", 100, 100, 0.00, []),
    ("JJJJ11", R2, 9, "tijolo", "galpões", 100, 110, 0.55, [("2020-04-15", "6.594")]),
    ("KKKK11", R2, 10, "papel", "", 100, 100, 0.90,
     [("2020-01-15", "2"), ("2020-02-15", "2"), ("2020-03-15", "5")]),
    ("LLLL11", R2, 11, "papel", "", 100, 100, 0.90,
     [("2020-01-15", "4"), ("2020-02-15", "4"), ("2020-03-15", "1")]),
]
ERRORS = [
    (1, R1, 1, "ZZZZ11", "missing_page"),
    (2, R2, 12, "YYYY11", "missing_page"),
    (3, R2, 13, "XXXX11", "missing_page"),
    (4, R2, 14, "WWWW11", "bad_number:net_assets"),
    (5, R3, 0, "AAAA11", "missing_page"),
]


@pytest.fixture(scope="module")
def history(spark):
    snaps, pays = [], []
    for i, (ticker, run, pos, ftype, sector, price, book, dy, payouts) in enumerate(FUNDS):
        sid = 100 + i
        ptb = None if book == 0 else price / book
        snaps.append((sid, run, pos, f"https://funds.example/{ticker.lower()}/", ticker, "n", ftype, sector,
                      dt.date(2012, 3, 5), 1000, 10, "notes", "fees", dy, 1.0, Decimal("1.00"),
                      float(book), float(price), ptb))
        for row_no, (day, amount) in enumerate(payouts):
            pays.append((sid, row_no, dt.date.fromisoformat(day), 100.0, Decimal(amount)))
    # A retried insert stored one payout twice: it must count once.
    pays.append(pays[1])
    s = spark.createDataFrame(snaps, schemas.SNAPSHOTS)
    p = spark.createDataFrame(pays, schemas.PAYOUTS)
    e = spark.createDataFrame(ERRORS, schemas.ERRORS)
    # Hand-typed tickers, made up for the test: mixed case, spaces, a tab and a no-break space.
    w = spark.createDataFrame([("aaaa11", "l", None), (" DDDD11 ", "l", None), ("gggg11", "l", None),
                               ("AAAA11", "other", None), ("\u00a0dddd11\t", "other", None)],
                              schemas.WATCHLIST)
    return s, p, e, w


def test_latest_metrics(history):
    s, p, _, _ = history
    rows = {r.ticker: r for r in M.latest_metrics(s, p, AS_OF).collect()}
    assert sorted(rows) == ["AAAA11", "BBBB11", "CCCC11", "DDDD11", "EEEE11", "JJJJ11", "KKKK11", "LLLL11"]
    expect = {
        "AAAA11": (0.70, 7.00, 3.50, 0.80, 0, 0),
        "BBBB11": (0.60, 6.60, 6.60, None, 0, 0),
        "CCCC11": (1.01, 10.00, 10.00, 1.00, 0.35, 0.35),
        "DDDD11": (1.00, 10.00, 10.00, 0.50, 0, 0),
        "EEEE11": (0.50, 7.50, 7.50, 1.25, 0, 0),
        "JJJJ11": (0.55, 6.59, 6.59, 0.91, 0, 0),
        "KKKK11": (0.90, 9.00, 9.00, 1.00, 0.666666666667, 0.333333333333),
        "LLLL11": (0.90, 9.00, 9.00, 1.00, 0.333333333333, 0.666666666667),
    }
    for t, (dy, ty, yy, ptb, up, down) in expect.items():
        r = rows[t]
        assert (r.dividend_yield, r.trailing_yield, r.year_yield) == (dy, ty, yy), t
        assert r.price_to_book == ptb, t
        assert r.swing_up == pytest.approx(up, abs=1e-12) and r.swing_down == pytest.approx(down, abs=1e-12), t


def test_screen_and_focus(history):
    s, p, _, _ = history
    picks = S.screen_focus_split(S.screen(M.latest_metrics(s, p, AS_OF))).collect()
    assert [(r.pick_rank, r.ticker, r.price_to_book, r.is_focus) for r in picks] == [
        (1, "AAAA11", 0.80, True), (2, "EEEE11", 1.25, False), (3, "BBBB11", None, True),
    ]


def test_summaries(history):
    s, p, e, _ = history
    m = M.latest_metrics(s, p, AS_OF)
    assert [tuple(r) for r in S.overall_summary(m).collect()] == [("Todos", 8, 0.77, 8.21, 7.77, 0.92)]
    sectors = S.sector_focus_split(S.sector_summary(m)).collect()
    assert [tuple(r) for r in sectors] == [
        ("papel", "", 3, 0.94, 9.33, 9.33, 1.00, False),
        ("tijolo", "galpões", 2, 0.63, 6.80, 5.05, 0.86, True),
        ("fundodefundos", "", 1, 0.50, 7.50, 7.50, 1.25, False),
        ("tijolo", "desenvolvimento", 1, 1.00, 10.00, 10.00, 0.50, False),
        ("tijolo", "shoppings", 1, 0.60, 6.60, 6.60, None, True),
    ]
    assert [tuple(r) for r in S.type_counts(s).collect()] == [("tijolo", 7), ("papel", 4), ("fundodefundos", 1)]
    assert [tuple(r) for r in S.error_summary(e, s).collect()] == [
        ("bad_number:net_assets", 1, "WWWW11"), ("missing_page", 2, "XXXX11 YYYY11"),
    ]


def test_watchlist_ignores_case_spaces_and_repeats(history):
    s, p, _, w = history
    rows = S.watchlist_funds(M.latest_metrics(s, p, AS_OF), w).collect()
    assert [r.ticker for r in rows] == ["AAAA11", "DDDD11"]


def test_empty_history(spark):
    s = spark.createDataFrame([], schemas.SNAPSHOTS)
    p = spark.createDataFrame([], schemas.PAYOUTS)
    m = M.latest_metrics(s, p, AS_OF)
    assert [tuple(r) for r in S.overall_summary(m).collect()] == [("Todos", 0, None, None, None, None)]
    assert S.screen(m).count() == 0 and S.sector_summary(m).count() == 0
