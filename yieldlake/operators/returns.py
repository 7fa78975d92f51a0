"""What holders earned, how the payout screen did, and why it leaves a fund out.

Growth from one run to a later one is the later price plus the payouts in between, over the
earlier price.  Payouts come from the later snapshot's own table and are summed per
date before they meet the snapshots.  Windows see one row per run, or per run of one fund.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.numeric import percent2, ratio, snap
from yieldlake.functions.text import run_date
from yieldlake.operators.history import first_row_per_ticker, numbered_runs, passes_screen
from yieldlake.operators.metrics import as_of_column, distinct_payouts, latest_run, latest_run_id, payout_stats, payouts_of_run, swings
from yieldlake.operators.summaries import EXCLUDED_SECTORS, MAX_SWING, MIN_YIELD


def with_growth(steps: DataFrame, payouts: DataFrame) -> DataFrame:
    """``steps`` with ``growth`` since the earlier run.

    A step has ``snapshot_id``, ``run_id`` and ``price`` of the later snapshot, and
    ``earlier_run`` and ``earlier_price``; without an earlier run its growth is NULL.
    """
    by_date = distinct_payouts(payouts).groupBy("snapshot_id", "paid_on").agg(F.sum("amount").alias("amount"))
    span = steps.select("snapshot_id", run_date(F.col("earlier_run")).alias("since"), run_date(F.col("run_id")).alias("until"))
    between = (F.col("paid_on") > F.col("since")) & (F.col("paid_on") <= F.col("until"))
    paid = by_date.join(span, "snapshot_id").where(between).groupBy("snapshot_id").agg(F.sum("amount").cast("double").alias("paid"))
    value = F.col("price") + F.coalesce("paid", F.lit(0.0))
    return steps.join(paid, "snapshot_id", "left").withColumn("growth", ratio(value, F.col("earlier_price"))).drop("paid")


def fund_total_return(snapshots: DataFrame, payouts: DataFrame) -> DataFrame:
    """Per fund: price growth, growth with payouts, and the deepest fall over its priced runs."""
    rows = first_row_per_ticker(snapshots.where("price > 0"), ["snapshot_id", "price"])
    by_run = Window.partitionBy("ticker").orderBy("run_id")
    steps = rows.withColumns({"earlier_run": F.lag("run_id").over(by_run), "earlier_price": F.lag("price").over(by_run)})
    so_far = by_run.rowsBetween(Window.unboundedPreceding, 0)
    growth = F.coalesce("growth", F.lit(1.0))
    valued = with_growth(steps, payouts).withColumn("value", F.product(growth).over(so_far))
    fallen = valued.withColumn("left", F.col("value") / F.max("value").over(so_far))
    return fallen.groupBy("ticker").agg(
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count(F.lit(1)).alias("runs"),
        (F.max_by("price", "run_id") / F.min_by("price", "run_id")).alias("price_growth"),
        F.max_by("value", "run_id").alias("total_growth"),
        F.min("left").alias("deepest_fall"),
    )


def screen_backtest(snapshots: DataFrame, payouts: DataFrame, metrics_by_run: DataFrame) -> DataFrame:
    """Per run but the last: growth until the next run of the screen's picks and of all funds with metrics."""
    runs = numbered_runs(snapshots).where("prev_run is not null").select(F.col("prev_run").alias("earlier_run"), "run_id")
    rows = first_row_per_ticker(snapshots, ["snapshot_id", "price"])
    judged = metrics_by_run.select("snapshot_id", F.coalesce(passes_screen(), F.lit(False)).alias("picked"))
    before = rows.join(judged, "snapshot_id").select(
        F.col("run_id").alias("earlier_run"), "ticker", F.col("price").alias("earlier_price"), "picked"
    )
    steps = before.join(runs, "earlier_run").join(rows.where("price > 0"), ["run_id", "ticker"])
    picked = F.when(F.col("picked"), F.col("growth"))
    grown = with_growth(steps, payouts).groupBy("earlier_run").agg(
        F.count(picked).alias("picks"), F.count("growth").alias("funds"),
        F.avg(picked).alias("picks_growth"), F.avg("growth").alias("funds_growth"),
    )
    so_far = Window.orderBy("earlier_run").rowsBetween(Window.unboundedPreceding, 0)
    value = lambda growth: 100 * F.product(F.coalesce(growth, F.lit(1.0))).over(so_far)
    return runs.join(grown, "earlier_run", "left").select(
        F.col("earlier_run").alias("run_id"),
        F.col("run_id").alias("next_run"),
        F.coalesce("picks", F.lit(0)).cast("long").alias("picks"),
        F.coalesce("funds", F.lit(0)).cast("long").alias("funds"),
        "picks_growth",
        "funds_growth",
        value("picks_growth").alias("picks_value"),
        value("funds_growth").alias("funds_value"),
    )


def screen_reasons(
    snapshots: DataFrame, payouts: DataFrame, as_of=None, min_yield: float = MIN_YIELD,
    max_swing: float = MAX_SWING, excluded: Sequence[str] = EXCLUDED_SECTORS,
) -> DataFrame:
    """Every latest-run snapshot with all the reasons that keep it out of the payout screen."""
    run = latest_run_id(snapshots)
    latest = latest_run(snapshots, run)
    stats = swings(payout_stats(latest, payouts_of_run(payouts, latest), as_of_column(snapshots, as_of, run)))
    priced = F.coalesce(F.col("price") != 0, F.lit(False))
    paid = F.coalesce(F.col("total") != 0, F.lit(False))
    limit = F.lit(str(max_swing)).cast("decimal(28,12)")
    fails = lambda passing: ~F.coalesce(passing, F.lit(False))
    reasons: dict[str, Column] = {
        "no_price": ~priced,
        "no_recent_payout": F.col("trailing_sum").isNull(),
        "no_year_payout": F.col("year_sum").isNull(),
        "no_mean_payout": ~paid,
        "excluded_sector": fails(~F.col("sector").isin(list(excluded))) if excluded else F.lit(False),
        "low_yield": priced & F.col("trailing_sum").isNotNull() & fails(percent2(ratio(F.col("trailing_sum"), F.col("price"))) >= float(min_yield)),
        "swing_up": paid & fails(snap(F.col("swing_up")) < limit),
        "swing_down": paid & fails(snap(F.col("swing_down")) < limit),
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(code)) for code, applies in reasons.items()]))
    return latest.join(stats, "snapshot_id", "left").withColumn("reasons", found).select(
        "snapshot_id", "ticker", (F.size("reasons") == 0).alias("picked"), "reasons"
    )
