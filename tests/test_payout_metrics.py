"""Payout metrics, streaks, cuts and run reports on small histories worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.histories import RUNS, day, found, payouts, snapshots
from yieldlake import schemas
from yieldlake.operators import history as H
from yieldlake.operators import metrics as M

LATEST = RUNS[-1]  # 10 June 2020: ten months before it is 10 August 2019


@pytest.fixture(scope="module")
def stored(spark):
    s = snapshots(
        spark,
        {"ticker": "A", "run_id": RUNS[0], "price": 10.0, "book_value": 8.0},
        {"ticker": "A", "run_id": LATEST, "price": 40.0, "book_value": 0.0},
        {"ticker": "B", "run_id": LATEST, "price": 0.0, "book_value": 5.0},
        {"ticker": "C", "run_id": LATEST, "price": 5.0},
        {"ticker": "D", "run_id": LATEST, "price": None, "book_value": 5.0},
    )
    p = payouts(
        spark,
        (1, dt.date(2019, 8, 10), 1),  # on the cut-off date: too old
        (1, dt.date(2019, 8, 11), 2),
        (1, day(1), 3),
        (2, dt.date(2018, 1, 5), 12),
        (2, dt.date(2019, 12, 31), 2),
        (2, day(6), 4),
        (2, dt.date(2020, 12, 31), 6),  # after the run, and still counted
        (3, day(5), 1),
        (4, day(5), 0),
        (99, day(5), 7),  # no such snapshot
        (None, day(5), 7),
    )
    return s, p.union(p)  # every row is an exact repeat


def test_yields_divide_payouts_since_the_cut_off_by_the_price(stored):
    assert found(M.trailing_yield(*stored)) == [(1, 0.5), (2, 0.3), (4, 0.0)]
    assert found(M.year_yield(*stored)) == [(1, 0.3), (2, 0.25), (4, 0.0)]


def test_a_given_date_moves_the_cut_off_and_the_year(stored):
    assert found(M.trailing_yield(*stored, as_of="2019-12-31", months=1)) == [(1, 0.3), (2, 0.3), (4, 0.0)]
    assert found(M.year_yield(*stored, as_of="2019-12-31")) == [(1, 0.3), (2, 0.05)]


def test_swings_are_relative_to_the_mean_of_all_payouts(stored):
    got = found(M.payout_swing(stored[1]))
    assert [r[0] for r in got] == [1, 2, 3, 99]  # a mean of zero has no swing
    assert [x for r in got for x in r[1:]] == pytest.approx([0.5, 0.5, 1.0, 2 / 3, 0, 0, 0, 0])


def test_payouts_meet_the_snapshot_that_showed_them(stored):
    rows = found(M.snapshot_payout_join(*stored), "snapshot_id", "run_id", "ticker", "price", "row_no", "amount")
    assert len(rows) == 9
    assert rows[0] == (1, RUNS[0], "A", 10.0, 0, Decimal(1))
    assert rows[-1] == (4, LATEST, "C", 5.0, 8, Decimal(0))


def test_price_to_book_needs_both_values_and_a_book(stored):
    assert found(M.price_to_book(stored[0]), "snapshot_id", "price_to_book") == [(1, 1.25), (2, None), (3, 0.0), (4, None), (5, None)]


def test_streaks_count_months_with_a_positive_payout(spark):
    s = snapshots(spark, {"ticker": "A", "run_id": LATEST}, {"ticker": "B", "run_id": LATEST}, {"ticker": "A", "run_id": RUNS[0]})
    p = payouts(
        spark,
        (1, dt.date(2019, 11, 5), 1),
        (1, dt.date(2019, 12, 5), 1),
        (1, day(1), 1),
        (1, day(1, 20), 1),
        (1, day(2), 0),
        (1, day(4), 1),
        (3, day(5), 1),
    )
    assert found(H.payout_streaks(s, p)) == [(1, "A", 4, 3, day(4, 1)), (2, "B", 0, 0, None)]


def test_cuts_compare_the_newest_date_with_the_six_before(spark):
    s = snapshots(spark, *({"ticker": t, "run_id": LATEST} for t in "ABC"), {"ticker": "A", "run_id": RUNS[0]})
    month = [dt.date(2019, m, 5) for m in range(1, 9)]
    p = payouts(
        spark,
        (1, month[0], 100),  # the seventh before the newest
        *((1, d, 2) for d in month[1:7]),
        (1, month[3], 1),  # the greater amount of a date counts
        (1, month[7], 1),
        *((2, d, 10) for d in month[:6]),
        (2, month[6], 8),  # exactly four fifths is no cut
        *((3, d, 10) for d in month[:5]),
        (3, month[5], 1),  # only five before it
        *((4, d, 10) for d in month[:6]),
        (4, month[6], 1),  # an old run
    )
    assert found(H.payout_cuts(s, p)) == [(1, "A", month[7], 1.0, 2.0, 0.5)]


def test_yield_at_payment_covers_twelve_months_up_to_the_run(spark):
    s = snapshots(spark, {"ticker": "A", "run_id": LATEST}, {"ticker": "B", "run_id": LATEST})
    p = payouts(
        spark,
        (1, dt.date(2019, 6, 10), 5),
        (1, dt.date(2019, 6, 11), 1),
        (1, day(6, 10), 2),
        (1, day(6, 10), 3),
        (1, day(6, 11), 9),
        (2, day(6, 11), 9),
    )
    free = spark.createDataFrame([(1, 90, day(5), 0.0, Decimal(1))], schemas.PAYOUTS)
    ((sid, ticker, payments, rate),) = found(H.payout_yield_at_payment(s, p.union(p).union(free)))
    assert (sid, ticker, payments, rate) == (1, "A", 3, pytest.approx(60.0))


def test_calendar_counts_funds_rows_and_amounts_by_month(spark):
    s = snapshots(spark, {"ticker": "A", "run_id": LATEST}, {"ticker": "B", "run_id": LATEST}, {"ticker": "C", "run_id": RUNS[0]})
    p = payouts(spark, (1, day(5), 1), (1, day(5, 9), 2), (2, day(5), 3), (1, day(6), 4), (3, day(5), 50))
    assert found(H.payout_calendar(s, p.union(p))) == [(day(5, 1), 2, 3, Decimal(6)), (day(6, 1), 1, 1, Decimal(4))]


def test_the_stated_last_payout_is_checked_against_the_tables_first_row(spark):
    s = snapshots(
        spark,
        {"ticker": "A", "run_id": LATEST, "last_payout": 0.5},
        {"ticker": "B", "run_id": LATEST, "last_payout": 0.4},
        {"ticker": "C", "run_id": LATEST},
        {"ticker": "D", "run_id": LATEST, "last_payout": 0.5},
    )
    rows = [(i, n, day(5 - n), 10.0, Decimal("0.5") + n) for i in (1, 2, 3) for n in (0, 1)]
    got = found(H.last_payout_check(s, spark.createDataFrame(rows, schemas.PAYOUTS)), "snapshot_id", "shown_amount", "matches")
    assert got == [(1, Decimal("0.5"), True), (2, Decimal("0.5"), False), (3, Decimal("0.5"), None)]


def test_revisions_are_amounts_that_changed_between_runs(spark):
    s = snapshots(spark, *({"ticker": "A", "run_id": r} for r in RUNS[:3]))
    p = payouts(spark, (1, day(1), 1), (2, day(1), 3), (3, day(1), 2), (3, day(1), 1), (1, day(2), 5), (2, day(2), 5))
    got = found(H.payout_revisions(s, p), "ticker", "paid_on", "versions", "min_amount", "max_amount", "first_amount", "last_amount")
    assert got == [("A", day(1), 3, Decimal(1), Decimal(3), Decimal(1), Decimal(2))]


def test_events_show_the_latest_amount_after_one_shuffle_by_fund(spark):
    s = snapshots(spark, *[{"ticker": "A", "run_id": RUNS[i]} for i in (2, 0, 1, 1)], {"ticker": "B", "run_id": RUNS[0]})
    rows = [(1, day(1), 2), (1, day(1), 3), (2, day(1), 9), (3, day(1), 1), (4, day(1), 1), (3, day(2), 4), (4, day(2), 5), (5, day(1), 7), (99, day(1), 1), (None, day(1), 1)]
    events = H.payout_events(s, payouts(spark, *rows, *rows))
    assert found(events) == [
        ("A", day(1), Decimal(3), 10.0, RUNS[0], RUNS[2], 3),
        ("A", day(2), Decimal(5), 10.0, RUNS[1], RUNS[1], 1),
        ("B", day(1), Decimal(7), 10.0, RUNS[0], RUNS[0], 1),
    ]
    assert H.payout_events(s, payouts(spark, *rows))._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(ticker") == 1


def test_run_reports_count_failures_and_listing_changes(spark):
    s = snapshots(
        spark,
        {"ticker": "A", "run_id": RUNS[0]},
        {"ticker": "B", "run_id": RUNS[0], "position": 7},
        {"ticker": "A", "run_id": RUNS[2]},
    )
    failed = [(1, RUNS[1], 3, "A", "m"), (2, RUNS[1], 4, "C", "m"), (3, RUNS[2], 5, "C", "m"), (4, RUNS[3], 0, "A", "m"), (5, RUNS[3], 1, "A", "m")]
    e = spark.createDataFrame(failed, schemas.ERRORS)
    assert found(H.listing_changes(s, e), "run_id", "ticker", "change") == [
        (RUNS[1], "B", "delisted"),
        (RUNS[1], "C", "listed"),
        (RUNS[3], "C", "delisted"),
    ]
    assert found(H.recurring_errors(s, e), "ticker", "errors", "runs_failed", "first_error_run", "last_error_run", "longest_streak") == [
        ("A", 3, 2, RUNS[1], RUNS[3], 1),
        ("C", 2, 2, RUNS[1], RUNS[2], 2),
    ]
    p = payouts(spark, (1, day(1), 1), (2, day(1), 1), (3, day(1), 1))
    columns = ["run_id", "snapshots", "errors", "entries", "error_rate", "payouts", "max_position", "is_latest"]
    assert found(H.run_health(s, p.union(p), e), *columns) == [
        (RUNS[0], 2, 0, 2, 0.0, 2, 7, False),
        (RUNS[1], 0, 2, 2, 1.0, 0, 4, False),
        (RUNS[2], 1, 1, 2, 0.5, 1, 5, True),
        (RUNS[3], 0, 2, 2, 1.0, 0, 1, False),
    ]


def test_payouts_of_a_run_leave_out_other_snapshots_between_its_ids(spark):
    rows = [{"run_id": LATEST}, {"run_id": RUNS[0]}, {"run_id": LATEST}]
    latest = M.latest_run(snapshots(spark, *rows))
    shown = payouts(spark, (1, day(5), 1), (2, day(5), 2), (3, day(5), 3), (4, day(5), 4))
    assert found(M.payouts_of_run(shown, latest), "snapshot_id") == [(1,), (3,)]
