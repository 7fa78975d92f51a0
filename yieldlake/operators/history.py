"""Analyses across stored crawl runs: payout events, listing moves, run health, streaks.

Run order is binary text order of ``run_id``.  Where an analysis needs "the previous
run", runs are numbered on one row per run (the number of crawls, not of funds or
payouts), and everything else is an equi-join or a grouped aggregate, so no fund-level
data is ever gathered in one task.  Per-fund windows only run over values bounded by
the calendar (distinct months or payment dates of one snapshot) or by the number of
runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.numeric import snap
from yieldlake.operators.metrics import (
    PAYOUT_COLUMNS,
    as_of_column,
    distinct_payouts,
    latest_run,
    latest_run_id,
    payouts_of_run,
    snapshot_payout_join,
)
from yieldlake.operators.summaries import EXCLUDED_SECTORS, MAX_SWING, MIN_YIELD


def numbered_runs(run_ids: DataFrame) -> DataFrame:
    """Distinct runs with ``run_no`` (1-based, text order) and ``prev_run``.

    One row per crawl run; the unpartitioned window sees only these rows.
    """
    runs = run_ids.select("run_id").where(F.col("run_id").isNotNull()).distinct()
    w = Window.orderBy("run_id")
    return runs.select(
        "run_id", F.row_number().over(w).alias("run_no"), F.lag("run_id").over(w).alias("prev_run")
    )


def entries(snapshots: DataFrame, errors: DataFrame) -> DataFrame:
    """(run_id, ticker, position) of every stored snapshot and error."""
    cols = ["run_id", "ticker", "position"]
    return snapshots.select(*cols).unionByName(errors.select(*cols))


# Payout events -----------------------------------------------------------------------


def payout_events(snapshots: DataFrame, payouts: DataFrame) -> DataFrame:
    """One row per (ticker, payment date) with the amount of the latest run showing it.

    Repeated rows change none of the values, so each snapshot is reduced to one row per date
    before it meets its fund.  Runs travel as numbers, and one shuffle by fund and date
    serves both the step per run and the one over all runs.
    """
    numbers = F.broadcast(numbered_runs(snapshots).select("run_id", "run_no"))
    funds = snapshots.select("snapshot_id", "run_id", "ticker").join(numbers, "run_id", "left").drop("run_id")
    greatest = F.max(F.struct("amount", "price_then")).alias("shown")
    by_date = payouts.where(F.col("snapshot_id").isNotNull()).repartition("snapshot_id", "paid_on").groupBy("snapshot_id", "paid_on").agg(greatest)
    rows = by_date.select("snapshot_id", "paid_on", "shown.*").join(funds, "snapshot_id").drop("snapshot_id")
    by_run = rows.repartition("ticker", "paid_on").groupBy("ticker", "paid_on", "run_no").agg(greatest)
    events = by_run.groupBy("ticker", "paid_on").agg(
        F.max(F.struct("run_no", "shown")).alias("latest"), F.min("run_no").alias("first_no"), F.count("run_no").alias("runs")
    )
    # One text per run, in the order of the numbers.
    run_ids = snapshots.select(F.sort_array(F.collect_set("run_id"))).scalar()
    return events.select(
        "ticker",
        "paid_on",
        "latest.shown.amount",
        "latest.shown.price_then",
        F.get(run_ids, F.col("first_no") - 1).alias("first_run"),
        F.get(run_ids, F.col("latest.run_no") - 1).alias("last_run"),
        "runs",
    )


def payout_revisions(snapshots: DataFrame, payouts: DataFrame) -> DataFrame:
    """Payments shown with two or more distinct amounts across runs."""
    j = snapshot_payout_join(snapshots, payouts)
    out = j.groupBy("ticker", "paid_on").agg(
        F.countDistinct("amount").alias("versions"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.min(F.struct("run_id", "amount"))["amount"].alias("first_amount"),
        F.max(F.struct("run_id", "amount"))["amount"].alias("last_amount"),
    )
    return out.where(F.col("versions") >= 2)


def payout_dedup(payouts: DataFrame) -> DataFrame:
    """Each distinct payout row once, with the number of copies stored."""
    return payouts.groupBy(*PAYOUT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# Listing and run health ----------------------------------------------------------------


def listing_changes(snapshots: DataFrame, errors: DataFrame) -> DataFrame:
    """Tickers that entered ('listed') or left ('delisted') the listing between runs."""
    present = entries(snapshots, errors).select("run_id", "ticker").distinct()
    runs = numbered_runs(present)
    steps = runs.where(F.col("prev_run").isNotNull()).select("run_id", "prev_run")
    now = present.join(steps, "run_id", "inner")
    before = present.select(F.col("run_id").alias("prev_run"), "ticker")
    listed = now.join(before, ["prev_run", "ticker"], "left_anti").select(
        "run_id", "ticker", F.lit("listed").alias("change")
    )
    was = present.select(F.col("run_id").alias("prev_run"), "ticker").join(steps, "prev_run", "inner")
    delisted = was.join(present, ["run_id", "ticker"], "left_anti").select(
        "run_id", "ticker", F.lit("delisted").alias("change")
    )
    return listed.unionByName(delisted)


def run_health(snapshots: DataFrame, payouts: DataFrame, errors: DataFrame) -> DataFrame:
    """Per stored run: snapshots, errors, their error rate, payouts kept, last position."""
    s = snapshots.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.max("position").alias("s_max")
    )
    e = errors.groupBy("run_id").agg(F.count(F.lit(1)).alias("errors"), F.max("position").alias("e_max"))
    ids = snapshots.select("snapshot_id", F.col("run_id").alias("p_run"))
    p = (
        distinct_payouts(payouts)
        .join(ids, "snapshot_id", "inner")
        .groupBy(F.col("p_run").alias("run_id"))
        .agg(F.count(F.lit(1)).alias("payouts"))
    )
    runs = s.select("run_id").unionByName(e.select("run_id")).where(F.col("run_id").isNotNull()).distinct()
    out = runs.join(s, "run_id", "left").join(e, "run_id", "left").join(p, "run_id", "left")
    n_s, n_e = F.coalesce("snapshots", F.lit(0)), F.coalesce("errors", F.lit(0))
    return out.select(
        "run_id",
        n_s.alias("snapshots"),
        n_e.alias("errors"),
        (n_s + n_e).alias("entries"),
        F.try_divide(n_e.cast("double"), (n_s + n_e).cast("double")).alias("error_rate"),
        F.coalesce("payouts", F.lit(0)).alias("payouts"),
        F.greatest("s_max", "e_max").alias("max_position"),
        F.coalesce(F.col("run_id") == latest_run_id(snapshots), F.lit(False)).alias("is_latest"),
    )


def _longest_streak(flags: DataFrame, key: str, index: str) -> DataFrame:
    """Per ``key``: the longest run of consecutive ``index`` values (gaps and islands)."""
    w = Window.partitionBy(key).orderBy(index)
    islands = flags.select(key, (F.col(index) - F.row_number().over(w)).alias("__island"))
    return (
        islands.groupBy(key, "__island")
        .agg(F.count(F.lit(1)).alias("__len"))
        .groupBy(key)
        .agg(F.max("__len").alias("longest_streak"))
    )


def recurring_errors(snapshots: DataFrame, errors: DataFrame) -> DataFrame:
    """Per ticker that ever failed: failures, failing runs and the longest failing streak."""
    runs = numbered_runs(entries(snapshots, errors))
    e = errors.where(F.col("ticker").isNotNull())
    stats = e.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("errors"),
        F.countDistinct("run_id").alias("runs_failed"),
        F.min("run_id").alias("first_error_run"),
        F.max("run_id").alias("last_error_run"),
    )
    failed = e.select("ticker", "run_id").distinct().join(runs.select("run_id", "run_no"), "run_id")
    streaks = _longest_streak(failed.select("ticker", "run_no"), "ticker", "run_no")
    return stats.join(streaks, "ticker", "left").select(
        "ticker", "errors", "runs_failed", "first_error_run", "last_error_run",
        F.coalesce("longest_streak", F.lit(0)).cast("long").alias("longest_streak"),
    )


def duplicate_listings(snapshots: DataFrame, errors: DataFrame) -> DataFrame:
    """Tickers listed two or more times within one run, with their positions."""
    g = entries(snapshots, errors).groupBy("run_id", "ticker").agg(
        F.count(F.lit(1)).alias("entries"), F.array_sort(F.collect_list("position")).alias("positions")
    )
    return g.where(F.col("entries") >= 2)


# Per-fund snapshots across runs ----------------------------------------------------------


def holder_growth(snapshots: DataFrame) -> DataFrame:
    """Holders at each ticker's first and last stored run, and their growth."""
    first = F.min(F.struct("run_id", "position", "holders"))
    last = F.max(F.struct(F.col("run_id"), (-F.col("position")).alias("neg_pos"), F.col("holders")))
    g = snapshots.groupBy("ticker").agg(first.alias("f"), last.alias("l"))
    hf, hl = F.col("f.holders"), F.col("l.holders")
    return g.select(
        "ticker",
        F.col("f.run_id").alias("first_run"),
        F.col("l.run_id").alias("last_run"),
        hf.alias("holders_first"),
        hl.alias("holders_last"),
        (hl - hf).alias("growth"),
        (F.try_divide(hl.cast("double"), hf.cast("double")) - 1).alias("growth_ratio"),
    )


def latest_snapshot_per_ticker(snapshots: DataFrame) -> DataFrame:
    """Each ticker's snapshot in the latest run that lists it (least position)."""
    pick = F.max(
        F.struct(
            F.col("run_id"),
            (-F.col("position")).alias("neg_pos"),
            "snapshot_id",
            "price",
            "dividend_yield",
            "net_assets",
            "holders",
        )
    )
    g = snapshots.groupBy("ticker").agg(pick.alias("s"), F.countDistinct("run_id").alias("runs_seen"))
    return g.select(
        "ticker",
        F.col("s.snapshot_id").alias("snapshot_id"),
        F.col("s.run_id").alias("run_id"),
        F.col("s.price").alias("price"),
        F.col("s.dividend_yield").alias("dividend_yield"),
        F.col("s.net_assets").alias("net_assets"),
        F.col("s.holders").alias("holders"),
        "runs_seen",
    )


def first_row_per_ticker(snapshots: DataFrame, cols: list[str]) -> DataFrame:
    pick = F.min(F.struct("position", *cols))
    g = snapshots.groupBy("run_id", "ticker").agg(pick.alias("s"))
    return g.select("run_id", "ticker", *[F.col(f"s.{c}").alias(c) for c in cols])


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Price, holder and yield moves of each fund from the previous run to the latest."""
    latest = latest_run_id(snapshots)
    previous = snapshots.where(F.col("run_id") < latest).select(F.max("run_id")).scalar()
    cols = ["price", "holders", "dividend_yield"]
    after = first_row_per_ticker(snapshots.where(F.col("run_id") == latest), cols)
    before = first_row_per_ticker(snapshots.where(F.col("run_id") == previous), cols)
    b = before.select("ticker", *[F.col(c).alias(f"{c}_before") for c in cols])
    a = after.select("ticker", *[F.col(c).alias(f"{c}_after") for c in cols])
    j = b.join(a, "ticker", "inner")
    return j.select(
        "ticker",
        "price_before",
        "price_after",
        (F.try_divide(F.col("price_after"), F.col("price_before")) - 1).alias("price_change"),
        "holders_before",
        "holders_after",
        (F.col("holders_after") - F.col("holders_before")).alias("holders_change"),
        "dividend_yield_before",
        "dividend_yield_after",
    )


def fund_type_changes(snapshots: DataFrame) -> DataFrame:
    """Funds whose fund type or sector changed from one of their stored runs to the next.

    Each ticker's runs are the runs holding a snapshot of it, in text order, with the
    least-position row per run; the window runs per ticker over those runs only.
    """
    rows = first_row_per_ticker(snapshots, ["fund_type", "sector"])
    w = Window.partitionBy("ticker").orderBy("run_id")
    prev = rows.select(
        "ticker",
        "run_id",
        F.lag("run_id").over(w).alias("prev_run"),
        F.lag("fund_type").over(w).alias("fund_type_before"),
        F.lag("sector").over(w).alias("sector_before"),
        F.col("fund_type").alias("fund_type_after"),
        F.col("sector").alias("sector_after"),
    )
    changed = ~F.col("fund_type_before").eqNullSafe(F.col("fund_type_after")) | ~F.col(
        "sector_before"
    ).eqNullSafe(F.col("sector_after"))
    return prev.where(F.col("prev_run").isNotNull() & changed)


def sector_price_index(snapshots: DataFrame) -> DataFrame:
    """An equal-weight price index per (fund type, sector), chained run to run from 100.

    Constituents of run R are tickers carrying the pair with a non-zero price in both R
    and the previous run; the index moves by the mean of their price ratios.  The grid
    of (pair, run) rows is generated with ``sequence`` over run numbers, bounded by
    pairs x runs, and the chain is a running product over each pair's runs.
    """
    pair = ["fund_type", "sector"]
    runs = numbered_runs(snapshots)
    rows = first_row_per_ticker(snapshots, ["fund_type", "sector", "price"]).join(
        runs.select("run_id", "run_no"), "run_id"
    )
    priced = rows.where(F.col("price").isNotNull() & (F.col("price") != 0))
    prev = priced.select(
        "ticker", *pair, (F.col("run_no") + 1).alias("run_no"), F.col("price").alias("prev_price")
    )
    moves = (
        priced.join(prev, ["ticker", *pair, "run_no"], "inner")
        .groupBy(*pair, "run_no")
        .agg(
            F.avg(F.col("price") / F.col("prev_price")).alias("factor"),
            F.count(F.lit(1)).alias("constituents"),
        )
    )
    last_run = runs.select(F.max("run_no")).scalar()
    starts = rows.groupBy(*pair).agg(F.min("run_no").alias("first_no"))
    grid = starts.select(*pair, F.explode(F.sequence(F.col("first_no"), last_run)).alias("run_no"))
    g = grid.join(moves, [*pair, "run_no"], "left")
    chain = Window.partitionBy(*pair).orderBy("run_no").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("index_value", F.lit(100.0) * F.product(F.coalesce("factor", F.lit(1.0))).over(chain))
    return g.join(runs.select("run_id", "run_no"), "run_no").select(
        "run_id", *pair, "index_value", F.coalesce("constituents", F.lit(0)).alias("constituents")
    )


# Screens and payouts of the latest run ----------------------------------------------------


def passes_screen(
    min_yield: float = MIN_YIELD, max_swing: float = MAX_SWING, excluded=EXCLUDED_SECTORS
) -> Column:
    limit = F.lit(str(max_swing)).cast("decimal(28,12)")
    ok = (
        (F.col("trailing_yield") >= F.lit(float(min_yield)))
        & (snap(F.col("swing_up")) < limit)
        & (snap(F.col("swing_down")) < limit)
    )
    if excluded:
        ok = ok & ~F.col("sector").isin(list(excluded))
    return ok


def screen_history(metrics_by_run: DataFrame) -> DataFrame:
    """Per ticker: runs with metrics, runs passing the screen, last passing run."""
    m = metrics_by_run.withColumn("passed", passes_screen())
    passed_run = F.when(F.col("passed"), F.col("run_id"))
    return m.groupBy("ticker").agg(
        F.countDistinct("run_id").alias("runs_with_metrics"),
        F.countDistinct(passed_run).alias("runs_passed"),
        F.max(passed_run).alias("last_passed_run"),
    )


def screen_turnover(metrics_by_run: DataFrame) -> DataFrame:
    """Per run with metrics, the funds that entered or left the payout screen since the run before.

    Runs are those with metrics rows, in text order; a fund is a pick of a run when one
    of its rows there passes the screen.
    """
    runs = numbered_runs(metrics_by_run)
    steps = runs.where(F.col("prev_run").isNotNull()).select("run_id", "prev_run")
    picks = metrics_by_run.where(passes_screen()).select("run_id", "ticker").distinct()
    now = picks.join(steps, "run_id", "inner")
    before = picks.select(F.col("run_id").alias("prev_run"), "ticker")
    entered = now.join(before, ["prev_run", "ticker"], "left_anti").select(
        "run_id", "ticker", F.lit("entered").alias("change")
    )
    left = before.join(steps, "prev_run", "inner").join(picks, ["run_id", "ticker"], "left_anti").select(
        "run_id", "ticker", F.lit("left").alias("change")
    )
    return entered.unionByName(left)


def payout_calendar(snapshots: DataFrame, payouts: DataFrame) -> DataFrame:
    """Per payment month: latest-run funds paying, payout rows and the total paid.

    This and the payout reports below reduce the payouts to a few rows per snapshot
    before they meet the snapshots, so a snapshot with a large share of all payouts
    never fills one task.
    """
    latest = latest_run(snapshots).select("snapshot_id", "ticker")
    months = (
        distinct_payouts(payouts_of_run(payouts, latest))
        .groupBy("snapshot_id", F.trunc("paid_on", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    )
    return months.join(latest, "snapshot_id", "inner").groupBy("month").agg(
        F.countDistinct("ticker").alias("funds"),
        F.sum("n").alias("payouts"),
        F.sum("total").cast("decimal(38,8)").alias("total_amount"),
    )


def payout_streaks(snapshots: DataFrame, payouts: DataFrame) -> DataFrame:
    """Per latest-run snapshot: paid months, longest run of consecutive paid months."""
    latest = latest_run(snapshots).select("snapshot_id", "ticker")
    paid = payouts_of_run(payouts, latest).where(F.col("amount") > 0)
    months = paid.select(
        "snapshot_id",
        F.trunc("paid_on", "month").alias("month"),
        (F.year("paid_on") * 12 + F.month("paid_on")).alias("month_no"),
    ).distinct()
    stats = months.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("months_paid"), F.max("month").alias("last_paid_month")
    )
    streaks = _longest_streak(months.select("snapshot_id", "month_no"), "snapshot_id", "month_no")
    out = latest.join(stats, "snapshot_id", "left").join(streaks, "snapshot_id", "left")
    return out.select(
        "snapshot_id",
        "ticker",
        F.coalesce("months_paid", F.lit(0)).alias("months_paid"),
        F.coalesce("longest_streak", F.lit(0)).cast("long").alias("longest_streak"),
        "last_paid_month",
    )


def payout_cuts(snapshots: DataFrame, payouts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Latest-run funds whose newest payout fell below ``threshold`` x the six before it."""
    latest = latest_run(snapshots).select("snapshot_id", "ticker")
    by_date = payouts_of_run(payouts, latest).groupBy("snapshot_id", "paid_on").agg(F.max("amount").alias("amount"))
    dates = by_date.join(latest, "snapshot_id", "inner")
    w = Window.partitionBy("snapshot_id").orderBy(F.desc("paid_on"))
    top = dates.withColumn("k", F.row_number().over(w)).where(F.col("k") <= 7)
    g = top.groupBy("snapshot_id", "ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("k") == 1, F.col("paid_on"))).alias("last_paid_on"),
        F.max(F.when(F.col("k") == 1, F.col("amount"))).alias("last_amount"),
        F.sum(F.when(F.col("k") > 1, F.col("amount"))).alias("prior_sum"),
    )
    # Exact decimal test of last < threshold x (prior_sum / 6), with no division.
    cut = (
        (F.col("n") >= 7)
        & (F.col("prior_sum") > 0)
        & (F.col("last_amount") * F.lit(6) < F.lit(str(threshold)).cast("decimal(10,4)") * F.col("prior_sum"))
    )
    prior_mean = F.col("prior_sum").cast("double") / 6
    return g.where(cut).select(
        "snapshot_id",
        "ticker",
        "last_paid_on",
        F.col("last_amount").cast("double").alias("last_amount"),
        prior_mean.alias("prior_mean"),
        F.try_divide(F.col("last_amount").cast("double"), prior_mean).alias("ratio"),
    )


def payout_yield_at_payment(snapshots: DataFrame, payouts: DataFrame, as_of=None) -> DataFrame:
    """Per latest-run fund: 100 x sum of amount / price on each payment of the last 12 months."""
    a = as_of_column(snapshots, as_of)
    latest = latest_run(snapshots).select("snapshot_id", "ticker")
    recent = payouts_of_run(payouts, latest).where(
        (F.col("paid_on") > F.add_months(a, -12)) & (F.col("paid_on") <= a) & (F.col("price_then") != 0)
    )
    by_date = (
        distinct_payouts(recent)
        .groupBy("snapshot_id", "paid_on")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("double") / F.col("price_then")).alias("part"))
    )
    return by_date.join(latest, "snapshot_id", "inner").groupBy("snapshot_id", "ticker").agg(
        F.sum("n").alias("payments"), (F.lit(100.0) * F.sum("part")).alias("yield_at_payment")
    )


def last_payout_check(snapshots: DataFrame, payouts: DataFrame) -> DataFrame:
    """Whether each latest-run snapshot's stated last payout equals its newest table row."""
    latest = latest_run(snapshots).select("snapshot_id", "ticker", "last_payout")
    newest = payouts_of_run(payouts, latest).where(F.col("row_no") == 0)
    shown = newest.groupBy("snapshot_id").agg(F.max("amount").alias("shown_amount"))
    g = shown.join(latest, "snapshot_id", "inner")
    stated = F.round(F.col("last_payout").try_cast("decimal(30,12)"), 8)
    return g.select(
        "snapshot_id",
        "ticker",
        "last_payout",
        "shown_amount",
        F.when(F.col("last_payout").isNotNull(), F.coalesce(stated == F.col("shown_amount"), F.lit(False))).alias(
            "matches"
        ),
    )


def fee_changes(fees: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Changes of a fund's stated fee text from one run that states it to the next.

    Runs without a text for the fund are passed over, so a failed page hides no change.
    A fund listed twice in a run counts with its first position.
    """
    columns = ["run_id", "ticker", "position", "fees"]
    stated = fees.select(*columns).unionByName(snapshots.select(*columns)).where(F.col("fees").isNotNull())
    by_run = stated.groupBy("ticker", "run_id").agg(F.min(F.struct("position", "fees"))["fees"].alias("fees_after"))
    w = Window.partitionBy("ticker").orderBy("run_id")
    before = by_run.withColumns(
        {"previous_run": F.lag("run_id").over(w), "fees_before": F.lag("fees_after").over(w)}
    )
    changed = before.where(F.col("fees_before") != F.col("fees_after"))
    return changed.select("ticker", "run_id", "previous_run", "fees_before", "fees_after")
