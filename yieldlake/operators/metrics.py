"""Yield and payout-stability metrics of fund snapshots.

The stored history keeps one snapshot per fund and crawl run, and each snapshot carries
the whole payout table its page showed.  The same payment therefore appears once per
run; payouts are always attached to snapshots by ``snapshot_id``, never by ticker.

All three per-snapshot metrics (trailing yield, calendar-year yield, payout swing) come
from one aggregation of the payouts by ``snapshot_id``: two conditional sums plus sum,
count, max and min.  One shuffle by snapshot and payment date serves both steps before the
join: exact repeats (a retried insert) meet and are removed, and the rows are reduced to
one per snapshot and date.  It spreads the one snapshot that holds a large share of all
payouts over its dates, and at the join even that snapshot has one row per date at most.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlake.functions.numeric import percent2, ratio, round2
from yieldlake.functions.text import run_date

TRAILING_MONTHS = 10

PAYOUT_COLUMNS = ["snapshot_id", "row_no", "paid_on", "price_then", "amount"]


def latest_run_id(snapshots: DataFrame) -> Column:
    """Scalar subquery: the greatest run id among stored snapshots (binary text order)."""
    return snapshots.select(F.max("run_id")).scalar()


def latest_run(snapshots: DataFrame, run_id: Column | None = None) -> DataFrame:
    """Snapshots of the latest run.  A run that holds only errors never counts.

    Pass the ``latest_run_id`` column already used elsewhere in the same plan so that
    Spark evaluates the subquery once and reuses its result.
    """
    rid = latest_run_id(snapshots) if run_id is None else run_id
    return snapshots.where(F.col("run_id") == rid)


def as_of_column(
    snapshots: DataFrame, as_of: _dt.date | str | Column | None, run_id: Column | None = None
) -> Column:
    """The as-of date as a column: a literal, or the latest run's date by default."""
    if as_of is None:
        return run_date(latest_run_id(snapshots) if run_id is None else run_id)
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date")


def price_to_book(snapshots: DataFrame) -> DataFrame:
    """Add ``price_to_book`` = price / book value; NULL when book value is 0 or NULL."""
    return snapshots.withColumn("price_to_book", ratio(F.col("price"), F.col("book_value")))


def distinct_payouts(payouts: DataFrame) -> DataFrame:
    """Payout rows with a snapshot, exact repeats counted once."""
    spread = payouts.where(F.col("snapshot_id").isNotNull()).repartition("snapshot_id", "paid_on")
    return spread.dropDuplicates(PAYOUT_COLUMNS)


def snapshot_payout_join(snapshots: DataFrame, payouts: DataFrame) -> DataFrame:
    """Every distinct payout row with the run, ticker and price of the snapshot that showed it."""
    snaps = snapshots.select("snapshot_id", "run_id", "ticker", "price")
    return distinct_payouts(payouts).join(snaps, "snapshot_id", "inner").select(
        "snapshot_id", "run_id", "ticker", "price", "row_no", "paid_on", "price_then", "amount"
    )


def payout_stats(
    snapshots: DataFrame, payouts: DataFrame, as_of: Column, months: int = TRAILING_MONTHS
) -> DataFrame:
    """One row per snapshot of ``snapshots`` with payouts: the sums behind every metric.

    ``as_of`` is evaluated on the snapshot side, so it may be a literal or depend on
    the snapshot's own run (``run_date(col('run_id'))``).
    """
    snaps = snapshots.select("snapshot_id", as_of.alias("as_of"))
    by_date = distinct_payouts(payouts).groupBy("snapshot_id", "paid_on").agg(*_sums())
    p = by_date.join(snaps, "snapshot_id", "inner")
    cutoff = F.add_months(F.col("as_of"), -months)
    return p.groupBy("snapshot_id").agg(
        F.sum(F.when(F.col("paid_on") > cutoff, F.col("total"))).alias("trailing_sum"),
        F.sum(F.when(F.year("paid_on") == F.year("as_of"), F.col("total"))).alias("year_sum"),
        F.sum("total").alias("total"),
        F.sum("n").alias("n"),
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
    )


def payouts_of_run(payouts: DataFrame, run: DataFrame) -> DataFrame:
    """Payouts shown by the snapshots of one run.

    Where ids rise from run to run, their range already drops most other payouts in the
    scan.  The run's ids, one number per listed fund, then go to every task, so that no
    other run's payouts are shuffled, whatever the order of ids.
    """
    least, most = (run.select(f("snapshot_id")).scalar() for f in (F.min, F.max))
    near = payouts.where((F.col("snapshot_id") >= least) & (F.col("snapshot_id") <= most))
    return near.join(F.broadcast(run.select("snapshot_id")), "snapshot_id", "left_semi")


def _sums() -> list[Column]:
    return [
        F.sum("amount").alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    ]


def swings(stats: DataFrame) -> DataFrame:
    # Counts stay exact as decimals up to a million million rows.
    total, n = F.col("total"), F.col("n").cast("decimal(12,0)")
    up = ratio(F.col("max_amount") * n - total, total)
    down = ratio(total - F.col("min_amount") * n, total)
    return stats.withColumn("swing_up", up).withColumn("swing_down", down)


def trailing_yield(
    snapshots: DataFrame, payouts: DataFrame, as_of=None, months: int = TRAILING_MONTHS
) -> DataFrame:
    """Per snapshot with a non-zero price: payouts after ``as_of`` minus ``months`` over price."""
    a = as_of_column(snapshots, as_of)
    priced = snapshots.where(F.col("price").isNotNull() & (F.col("price") != 0))
    stats = payout_stats(priced, payouts, a, months).where(F.col("trailing_sum").isNotNull())
    return stats.join(priced.select("snapshot_id", "price"), "snapshot_id").select(
        "snapshot_id", ratio(F.col("trailing_sum"), F.col("price")).alias("trailing_yield")
    )


def year_yield(snapshots: DataFrame, payouts: DataFrame, as_of=None) -> DataFrame:
    """Per snapshot with a non-zero price: payouts dated in ``as_of``'s year over price."""
    a = as_of_column(snapshots, as_of)
    priced = snapshots.where(F.col("price").isNotNull() & (F.col("price") != 0))
    stats = payout_stats(priced, payouts, a).where(F.col("year_sum").isNotNull())
    return stats.join(priced.select("snapshot_id", "price"), "snapshot_id").select(
        "snapshot_id", ratio(F.col("year_sum"), F.col("price")).alias("year_yield")
    )


def payout_swing(payouts: DataFrame) -> DataFrame:
    """Per snapshot: (max - mean) / mean and (mean - min) / mean of its payouts; mean 0 absent."""
    stats = distinct_payouts(payouts).groupBy("snapshot_id").agg(*_sums())
    return swings(stats.where(F.col("total") != 0)).select("snapshot_id", "swing_up", "swing_down")


METRIC_COLUMNS = [
    "snapshot_id",
    "ticker",
    "fund_type",
    "sector",
    "price",
    "dividend_yield",
    "trailing_yield",
    "year_yield",
    "price_to_book",
    "swing_up",
    "swing_down",
    "url",
    "notes",
]


def metrics(
    snapshots: DataFrame, payouts: DataFrame, as_of: Column, months: int = TRAILING_MONTHS
) -> DataFrame:
    """Rounded metrics of every given snapshot that has all of them.

    A snapshot drops out for a zero or NULL price, no payout after the trailing cut-off,
    none in the as-of year, or a zero mean payout.
    """
    priced = snapshots.where(F.col("price").isNotNull() & (F.col("price") != 0))
    stats = payout_stats(priced, payouts, as_of, months).where(
        F.col("trailing_sum").isNotNull()
        & F.col("year_sum").isNotNull()
        & (F.col("total") != 0)
    )
    m = swings(stats).join(priced, "snapshot_id", "inner")
    return m.select(
        "snapshot_id",
        "run_id",
        "ticker",
        "fund_type",
        "sector",
        "price",
        round2(F.col("dividend_yield")).alias("dividend_yield"),
        percent2(ratio(F.col("trailing_sum"), F.col("price"))).alias("trailing_yield"),
        percent2(ratio(F.col("year_sum"), F.col("price"))).alias("year_yield"),
        round2(F.col("price_to_book")).alias("price_to_book"),
        "swing_up",
        "swing_down",
        "url",
        "notes",
    )


def latest_metrics(
    snapshots: DataFrame, payouts: DataFrame, as_of=None, months: int = TRAILING_MONTHS
) -> DataFrame:
    """The latest run's funds that have every metric, with rounded yields and price-to-book."""
    rid = latest_run_id(snapshots)
    a = as_of_column(snapshots, as_of, rid)
    latest = latest_run(snapshots, rid)
    return metrics(latest, payouts_of_run(payouts, latest), a, months).select(*METRIC_COLUMNS)


def metrics_by_run(snapshots: DataFrame, payouts: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """The latest-metrics rows of every run, each judged as of its own run date."""
    m = metrics(snapshots, payouts, run_date(F.col("run_id")), months)
    return m.select("run_id", *METRIC_COLUMNS)
