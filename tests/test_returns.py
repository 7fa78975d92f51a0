"""Returns and screen reasons: a history worked out by hand, and laws over the stored tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import sf_dir
from yieldlake import jobs, schemas
from yieldlake.operators import metrics as M
from yieldlake.operators import returns as R

RUNS = ["2020-01-10T08:00:00", "2020-02-10T08:00:00", "2020-03-10T08:00:00"]


def _history(spark):
    """AAA pays 10 a month on a price of 100, 110, 88; BBB pays 1 on 100, 90, 90."""
    prices = {"AAA11": [100.0, 110.0, 88.0], "BBB11": [100.0, 90.0, 90.0]}
    snaps, pays = [], []
    for at, (ticker, shown) in enumerate(prices.items()):
        for run, price in enumerate(shown):
            sid = 10 * at + run
            snaps.append((sid, RUNS[run], at, "u", ticker, None, "papel", "", None, 1, 1, None, None, 1.0, None, None, 1.0, price, price))
            amount = Decimal(10 if ticker == "AAA11" else 1)
            pays += [(sid, n, dt.date(2020, run + 1 - n, 5), 1.0, amount) for n in range(run + 1)]
    pays.append(pays[-1])  # stored twice by a retried insert
    return spark.createDataFrame(snaps, schemas.SNAPSHOTS), spark.createDataFrame(pays, schemas.PAYOUTS)


def test_total_return_adds_payouts_between_runs(spark):
    got = {r.ticker: r for r in R.fund_total_return(*_history(spark)).collect()}
    a = got["AAA11"]
    assert (a.first_run, a.last_run, a.runs) == (RUNS[0], RUNS[2], 3)
    assert a.price_growth == pytest.approx(0.88)
    assert a.total_growth == pytest.approx(1.2 * 98 / 110)
    assert a.deepest_fall == pytest.approx(98 / 110)


def test_backtest_compares_picks_with_all_funds(spark):
    s, p = _history(spark)
    first, second = sorted(R.screen_backtest(s, p, M.metrics_by_run(s, p)).collect())
    # In the first run AAA yields 10 percent and BBB 1 percent, so only AAA is picked.
    assert tuple(first)[:4] == (RUNS[0], RUNS[1], 1, 2)
    assert tuple(first)[4:] == pytest.approx((1.2, (1.2 + 0.91) / 2, 120, 50 * (1.2 + 0.91)))
    assert second.picks_value == pytest.approx(120 * 98 / 110)
    assert second.funds_growth == pytest.approx((98 / 110 + 91 / 90) / 2)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_funds_without_reasons_are_the_screens_picks(spark, sf):
    rows = jobs.screen_reasons(spark, sf_dir(sf)).collect()
    picks = {r.snapshot_id for r in jobs.screen(spark, sf_dir(sf)).collect()}
    assert {r.snapshot_id for r in rows if r.picked} == picks
    assert all(r.picked == (r.reasons == []) for r in rows)
    assert len(rows) == jobs.latest_run(spark, sf_dir(sf)).count()
