"""Prices as of a date: what was the last stored price of a fund when something happened?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.text import run_date
from yieldlake.operators.history import payout_events


def as_of_join(rows: DataFrame, known: DataFrame, key: str, day: str, values: list[str]) -> DataFrame:
    """``rows`` with the ``values`` of the newest row of ``known`` for their key, dated no later than they are.

    Rows without one get nulls.  Of several on one day, the greatest by ``values`` counts.
    Both sides are put on one timeline per key, so no row meets more than its
    predecessor; pairs are never formed.  A key's timeline must fit one task.
    """
    found = F.struct(*values)
    asking = rows.withColumn("__asks", F.lit(True))
    telling = known.select(key, day, F.lit(False).alias("__asks"), found.alias("__known"))
    timeline = asking.unionByName(telling, allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(day, "__asks", "__known").rowsBetween(Window.unboundedPreceding, 0)
    answered = timeline.withColumn("__known", F.last("__known", ignorenulls=True).over(so_far)).where("__asks")
    return answered.select(*rows.columns, *[F.col(f"__known.{v}").alias(v) for v in values])


def stored_prices(snapshots: DataFrame) -> DataFrame:
    """One price above 0 per ticker and run, that of the first listed snapshot, with the run's date as ``day``."""
    first = F.min(F.struct("position", "snapshot_id", "price"))["price"]
    prices = snapshots.where("price > 0").groupBy("ticker", "run_id").agg(first.alias("price"))
    return prices.withColumn("day", run_date(F.col("run_id")))


def payout_price_check(snapshots: DataFrame, payouts: DataFrame) -> DataFrame:
    """Every payment's share price beside the fund's last stored price by that date.

    ``gap`` is the first over the second, less one; ``days`` is the age of the stored price.
    A fund's timeline holds one row per payment date and one per run.
    """
    events = payout_events(snapshots, payouts).select("ticker", F.col("paid_on").alias("day"), "price_then")
    prices = stored_prices(snapshots).withColumn("run_day", F.col("day"))
    found = as_of_join(events, prices, "ticker", "day", ["run_id", "price", "run_day"])
    return found.select(
        "ticker", F.col("day").alias("paid_on"), "price_then", "run_id", "price",
        F.datediff("day", "run_day").alias("days"),
        (F.col("price_then") / F.col("price") - 1).alias("gap"),
    )
