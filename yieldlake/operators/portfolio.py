"""Watchlists followed as portfolios of equal stakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.text import run_date
from yieldlake.operators.prices import stored_prices
from yieldlake.operators.summaries import normalize_ticker

STAKE = 100.0


def followed(snapshots: DataFrame, watchlist: DataFrame) -> DataFrame:
    """All snapshots of the funds on any list."""
    typed = watchlist.select(normalize_ticker(F.col("ticker")).alias("typed")).distinct()
    return snapshots.join(F.broadcast(typed), F.lower("ticker") == F.col("typed"), "left_semi")


def purchases(watchlist: DataFrame, prices: DataFrame) -> DataFrame:
    """What each list holds: units bought for one stake at the first stored price from the day the fund was added."""
    entries = watchlist.where("list_name is not null and added_on is not null")
    entries = entries.groupBy("list_name", normalize_ticker(F.col("ticker")).alias("typed")).agg(F.min("added_on").alias("added_on"))
    # One row per distinct hand-typed entry.
    offers = prices.withColumn("typed", F.lower("ticker")).join(F.broadcast(entries), "typed").where("day >= added_on")
    first = F.min(F.struct("run_id", "day", "price"))
    bought = offers.groupBy("list_name", "ticker").agg(first.alias("first"))
    return bought.select("list_name", "ticker", F.col("first.run_id").alias("bought_in"), F.col("first.day").alias("bought_on"), (STAKE / F.col("first.price")).alias("units"))


def watchlist_value(watchlist: DataFrame, snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Per list and run since its first purchase: funds held, money put in, their worth, and payouts received.

    A fund without a price in a run is worth its newest one before.  ``events`` has one payment per ``ticker`` and ``paid_on``;
    those after the day of purchase count.  Timelines run per list or holding, over runs and payment dates.
    """
    prices = stored_prices(snapshots)
    held = purchases(watchlist, prices)
    # The runs are one short text per crawl.
    runs = snapshots.select(F.array_sort(F.collect_set("run_id"))).scalar()
    so_far = lambda *key: Window.partitionBy(*key).rowsBetween(Window.unboundedPreceding, 0)

    since = held.select("*", F.explode(runs).alias("run_id")).where("run_id >= bought_in")
    priced = since.join(prices.select("ticker", "run_id", "price"), ["ticker", "run_id"], "left")
    priced = priced.withColumn("price", F.last("price", ignorenulls=True).over(so_far("list_name", "ticker").orderBy("run_id")))
    worth = priced.groupBy("list_name", "run_id").agg(F.count("*").alias("funds"), F.sum(F.col("units") * F.col("price")).alias("value"))

    paid = events.join(held, "ticker").where("paid_on > bought_on").groupBy("list_name", F.col("paid_on").alias("day"))
    paid = paid.agg(F.sum(F.col("units") * F.col("amount").cast("double")).alias("paid"))
    timeline = worth.withColumn("day", run_date(F.col("run_id"))).unionByName(paid, allowMissingColumns=True)
    # Payments of a run's own day come before it, as they have no run.
    received = F.coalesce(F.sum("paid").over(so_far("list_name").orderBy("day", F.asc_nulls_first("run_id"))), F.lit(0.0))
    return timeline.withColumn("received", received).where("run_id is not null").select(
        "list_name", "run_id", "funds", (STAKE * F.col("funds")).alias("invested"), "value", "received"
    )
