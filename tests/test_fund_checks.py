"""Repairs, price checks, payout steps, renames, versions, alarms and portfolios: small histories worked out by hand,
and the stored tables against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import sf_dir
from tests.histories import RUNS, day, found, payouts, snapshots
from yieldlake import jobs, schemas
from yieldlake.operators import portfolio, prices, renames, repair, steps, versions
from yieldlake.operators.history import payout_events
from yieldlake.plans import validate
from yieldlake.sources import tables as T
from yieldlake.streaming import alarms


def test_gaps_come_from_the_nearest_run_earlier_ones_first(spark):
    s = snapshots(
        spark,
        {"ticker": "A", "run_id": RUNS[0], "notes": "", "registered_on": dt.date(2020, 1, 10)},  # the run's own date
        {"ticker": "A", "run_id": RUNS[1], "name": "one", "notes": "old", "registered_on": dt.date(2001, 1, 1)},
        {"ticker": "A", "run_id": RUNS[2]},
        {"ticker": "A", "run_id": RUNS[3], "name": "two", "notes": "new"},
        {"ticker": "B", "run_id": RUNS[2], "notes": ""},
    )
    known = dt.date(2001, 1, 1)
    assert found(repair.filled_snapshots(s), "snapshot_id", "name", "notes", "registered_on") == [
        (1, "one", "old", known), (2, "one", "old", known), (3, "one", "old", known), (4, "two", "new", known), (5, None, "", None),
    ]


def test_a_table_unlike_two_others_of_its_fund_is_set_aside(spark):
    s = snapshots(spark, *[{"ticker": t, "run_id": RUNS[i]} for t in "AB" for i in range(3)])
    own = [(i, day(m), 1) for i in (1, 2) for m in (1, 2, 3)]
    foreign = [(3, day(1), 9), (3, day(2, 7), 9), (3, day(3, 7), 9)]  # one date of three is the fund's
    two = [(4, day(1), 1), (5, day(6), 1)]  # with one other table nothing is foreign
    p = payouts(spark, *own, *foreign, *two, (99, day(1), 1), (None, day(1), 1))
    p = p.unionByName(p.where("snapshot_id = 1"))  # stored twice
    tables = repair.payout_tables(s, p)
    assert found(repair.repair_summary(s, tables), "snapshot_id", "foreign_table", "payouts") == [
        (1, False, 3), (2, False, 3), (3, True, 0), (4, False, 1), (5, False, 1), (6, False, 0),
    ]
    assert sorted(r.snapshot_id for r in repair.kept_payouts(p, tables).collect()) == [1, 1, 1, 2, 2, 2, 4, 5]
    assert found(repair.set_aside(p, tables), "snapshot_id", "reason") == [(3, "foreign_table")] * 3 + [(99, "no_snapshot"), (None, "no_snapshot")]


def test_payout_tables_are_judged_after_one_shuffle_by_fund(spark):
    s = snapshots(spark, *[{"ticker": "A", "run_id": RUNS[i]} for i in range(3)])
    plan = repair.payout_tables(s, payouts(spark, (1, day(1), 1)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(ticker") == 1


def test_payments_meet_the_last_price_stored_by_their_day(spark):
    s = snapshots(
        spark,
        {"ticker": "A", "run_id": RUNS[1], "price": 8.0, "position": 1},
        {"ticker": "A", "run_id": RUNS[1], "price": 99.0, "position": 2},
        {"ticker": "A", "run_id": "2020-02-10T09:00:00", "price": 5.0},  # later on the same day
        {"ticker": "A", "run_id": RUNS[2], "price": 0.0},
        {"ticker": "B", "run_id": RUNS[0], "price": 1.0},
    )
    p = payouts(spark, (1, day(2, 9), 1), (1, day(2, 10), 1), (1, day(4, 10), 1))
    assert found(prices.payout_price_check(s, p)) == [
        ("A", day(2, 10), 10.0, "2020-02-10T09:00:00", 5.0, 0, 1.0),
        ("A", day(2, 9), 10.0, None, None, None, None),
        ("A", day(4, 10), 10.0, "2020-02-10T09:00:00", 5.0, 60, 1.0),
    ]


def plain_cutting(x: list[float]) -> list[int]:
    """The best of all cuttings, tried one by one."""
    n = len(x)
    price = 3 * sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (2 * (n - 1)) * math.log(n)
    spread = lambda part: sum((v - sum(part) / len(part)) ** 2 for v in part)
    options = []
    for count in range(n // 6):
        for cuts in combinations(range(6, n - 5), count):
            edges = [0, *cuts, n]
            if all(b - a >= 6 for a, b in zip(edges, edges[1:])):
                cost = sum(spread(x[a:b]) for a, b in zip(edges, edges[1:])) + count * price
                options.append((round(cost, 9), count, edges[:-1]))
    return min(options)[2]


def test_cuttings_equal_trying_all():
    numbers = np.random.default_rng(7)
    for levels in ([1, 3], [2, 2, 2], [1, 4, 1], [5, 5.5, 9], [1]):
        series = np.concatenate([level + numbers.normal(0, 0.3, numbers.integers(6, 9)) for level in levels]).round(3)
        series = np.r_[series, series[-3:]] if len(series) < 12 else series
        assert steps.cutting(series) == (plain_cutting(series.tolist()) if len(series) >= 12 else [0])
        assert steps.cutting(series * 7) == steps.cutting(series)
    assert steps.cutting(np.full(40, 0.1)) == [0]


def test_a_lasting_shift_is_told_from_a_single_payment(spark):
    dates = [dt.date(2018 + m // 12, m % 12 + 1, 5) for m in range(24)]
    shifted = [(1, d, "1" if i < 12 else "2") for i, d in enumerate(dates)]
    single = [(2, d, "9" if i == 12 else "1") for i, d in enumerate(dates)]
    skipped = [(3, d, "1" if i < 11 else "0") for i, d in enumerate(dates)]
    s = snapshots(spark, *[{"ticker": t, "run_id": RUNS[0]} for t in "ABC"])
    got = steps.payout_steps(payout_events(s, payouts(spark, *shifted, *single, *skipped)))
    assert found(got) == [("A", dates[12], 1.0, 2.0, 12)]


def test_renamed_funds_share_two_traits_and_follow_one_another(spark):
    new = {"run_id": RUNS[3], "shares": 7}
    s = snapshots(
        spark,
        {"ticker": "OLD", "run_id": RUNS[0], "name": "Fundo  Água ", "shares": 7, "notes": "x", "registered_on": dt.date(2001, 1, 1)},
        {"ticker": "KEEP", "run_id": RUNS[0], "name": "fundo água", "shares": 7},
        {"ticker": "KEEP", "run_id": RUNS[4], "name": "fundo água", "shares": 7},
        {**new, "ticker": "ALL", "name": " FUNDO ÁGUA", "notes": "X", "registered_on": dt.date(2001, 1, 1)},
        {**new, "ticker": "ACCENT", "name": "fundo agua", "notes": ""},
        {**new, "ticker": "TWO", "name": "fundo água"},
        {"ticker": "EARLY", "run_id": RUNS[1], "name": "fundo água", "shares": 7},
    )
    e = spark.createDataFrame([(1, RUNS[1], 0, "OLD", "m")], schemas.ERRORS)  # still listed, though unread
    assert found(renames.renamed_funds(s, e)) == sorted(
        [
            ("OLD", "ALL", RUNS[1], RUNS[3], ["name", "registered_on", "shares", "notes"]),
            ("OLD", "TWO", RUNS[1], RUNS[3], ["name", "shares"]),
            ("EARLY", "ALL", RUNS[1], RUNS[3], ["name", "shares"]),
            ("EARLY", "TWO", RUNS[1], RUNS[3], ["name", "shares"]),
        ],
        key=repr,
    )


def test_returning_data_open_a_new_version(spark):
    texts = ["a", "a", None, "a"]
    s = snapshots(spark, *[{"ticker": "A", "run_id": r, "fees": f} for r, f in zip(RUNS, texts)], {"ticker": "A", "run_id": RUNS[0], "position": 3, "fees": "z"})
    assert found(versions.fund_versions(s), "version", "first_run", "last_run", "runs", "is_current", "fees") == [
        (1, RUNS[0], RUNS[1], 2, False, "a"), (2, RUNS[2], RUNS[2], 1, False, None), (3, RUNS[3], RUNS[3], 1, True, "a"),
    ]


def plain_alarms(spark, root: str, limit: int) -> list[tuple]:
    runs = defaultdict(dict)
    for r in alarms.readings(T.snapshots(spark, root), T.errors(spark, root)).collect():
        runs[r.ticker][r.run_id] = r.read or runs[r.ticker].get(r.run_id, False)
    out = []
    for ticker, seen in runs.items():
        failed = []
        for run in [*sorted(seen), None]:
            if run is None or seen[run]:
                if len(failed) >= limit:
                    out.append((ticker, failed[0], failed[limit - 1], len(failed), run))
                failed = []
            else:
                failed.append(run)
    return sorted(out, key=repr)


@pytest.mark.parametrize("sf, limit", [("sf0.001", 1), ("sf0.01", 2)])
def test_alarms_are_the_same_in_any_order_and_across_a_stop(spark, scratch, sf, limit):
    root = sf_dir(sf)
    expected = plain_alarms(spark, root, limit)
    assert expected and found(jobs.fund_alarms(spark, root, limit)) == expected
    # Newest runs first, in two waves with a stop between them.
    s, e = T.snapshots(spark, root), T.errors(spark, root)
    middle = sorted(r.run_id for r in s.select("run_id").distinct().collect())[3]
    for wave in ("run_id > '{}'", "run_id <= '{}'"):
        for name, rows in (("fund_snapshots", s), ("fund_errors", e)):
            rows.where(wave.format(middle)).repartition(2).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        got = jobs.fund_alarms(spark, scratch, limit, work=f"{scratch}/work", files_per_trigger=1)
    assert found(got) == expected


def test_stakes_are_bought_once_and_followed(spark):
    s = snapshots(
        spark,
        {"ticker": "AAA11", "run_id": RUNS[0], "price": 10.0},
        {"ticker": "AAA11", "run_id": RUNS[1], "price": 20.0},
        {"ticker": "BBB11", "run_id": RUNS[2], "price": 50.0},
        {"ticker": "AAA11", "run_id": RUNS[3], "price": 0.0},
    )
    w = spark.createDataFrame(
        [(" aaa11", "x", day(1, 11)), ("AAA11", "x", day(6)), ("bbb11", "x", day(1)), ("bbb11", None, day(1)), ("none", "y", day(1))], schemas.WATCHLIST
    )
    events = spark.createDataFrame([("AAA11", day(2, 10), 9.0), ("AAA11", day(3, 10), 1.0), ("BBB11", day(4, 1), 3.0), ("BBB11", day(5), 9.0)], "ticker string, paid_on date, amount double")
    assert found(portfolio.watchlist_value(w, s, events)) == [
        ("x", RUNS[1], 1, 100.0, 100.0, 0.0), ("x", RUNS[2], 2, 200.0, 200.0, 5.0), ("x", RUNS[3], 2, 200.0, 200.0, 11.0),
    ]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_stored_tables_keep_the_laws(spark, sf):
    root = sf_dir(sf)
    events = {(r.ticker, r.paid_on) for r in jobs.payout_events(spark, root).select("ticker", "paid_on").collect()}
    checked = jobs.payout_price_check(spark, root).collect()
    assert {(r.ticker, r.paid_on) for r in checked} == events and len(checked) == len(events)
    repaired = jobs.history_repair(spark, root)
    assert repaired.count() == T.snapshots(spark, root).count()
    assert repaired.where("foreign_table").count() < 5
    table = jobs.fund_versions(spark, root)
    assert table.selectExpr("sum(runs)").first()[0] == T.snapshots(spark, root).select("ticker", "run_id").distinct().count()
    assert jobs.payout_steps(spark, root).where("payments < 6 or level_before <= 0").count() == 0
    assert jobs.watchlist_value(spark, root).where("value < 0 or received < 0").count() == 0


def test_only_snapshots_of_listed_funds_are_followed(spark):
    stored = snapshots(spark, {"ticker": "AAAA11", "run_id": RUNS[0]}, {"ticker": "BBBB11", "run_id": RUNS[0]}, {"ticker": "AAAA11", "run_id": RUNS[1]})
    typed = spark.createDataFrame([(" aaaa11",), ("AAAA11",), (None,), ("CCCC11",)], "ticker string")
    assert found(portfolio.followed(stored, typed), "snapshot_id") == [(1,), (3,)]


def test_a_scan_reduces_payouts_to_snapshots_before_it_looks_up_runs(spark):
    stored = snapshots(spark, {"run_id": RUNS[0]}, {"run_id": RUNS[1]}, {"run_id": RUNS[2]})
    shown = payouts(spark, (1, day(1), 1), (1, day(2), 1), (2, day(1), 1), (9, day(1), 1))
    scan = validate.history_scan(stored, shown, spark.createDataFrame([], schemas.ERRORS))
    assert ("fund_payouts", 4, 2, RUNS[0], RUNS[1]) in found(scan)
    assert re.search(r"Aggregate \[snapshot_id#\d+L?\]", scan._jdf.queryExecution().optimizedPlan().toString())
