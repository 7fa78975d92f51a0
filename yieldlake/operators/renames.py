"""Funds that left the site and came back under a new ticker."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlake.functions.text import run_date
from yieldlake.operators.history import entries

TRAITS = ["name", "registered_on", "shares", "notes"]
AGREEING = 2


def _plain(c: str) -> Column:
    """A text without regard to case and white space; null if nothing is left."""
    text = F.lower(F.regexp_replace(F.regexp_replace(c, r"(?U)\s+", " "), "^ | $", ""))
    return F.when(text != "", text)


def _blocked(funds: DataFrame, side: str) -> DataFrame:
    """One row per fund and pair of traits that it has, keyed by the values of both."""
    pairs = [
        F.when(
            F.col(f"{side}.{a}").isNotNull() & F.col(f"{side}.{b}").isNotNull(),
            F.struct(F.array(F.lit(a), F.lit(b)).alias("both"), F.xxhash64(F.lit(a + b), f"{side}.{a}", f"{side}.{b}").alias("key")),
        )
        for a, b in combinations(TRAITS, AGREEING)
    ]
    return funds.withColumn("pair", F.explode(F.array_compact(F.array(*pairs)))).select("*", "pair.*").drop("pair")


def renamed_funds(snapshots: DataFrame, errors: DataFrame) -> DataFrame:
    """Pairs of tickers that share two traits or more, the new one first listed after the old one's last run.

    Traits are compared between the old ticker's last snapshot and the new one's first.
    Only tickers that left, or that came later, can be in a pair, which leaves out most.  The
    rest meet by the values of two traits at once, so nearly every meeting is a result; one
    that shares more traits counts where its first two meet.
    """
    listed = entries(snapshots, errors).groupBy("ticker").agg(F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
    earliest, latest = (entries(snapshots, errors).select(f("run_id")).scalar() for f in (F.min, F.max))
    dated = F.col("registered_on") != run_date(F.col("run_id"))
    traits = F.struct(
        _plain("name").alias("name"),
        F.when(dated, F.col("registered_on")).alias("registered_on"),
        "shares",
        # Notes can be long; equal digests stand for equal notes.
        F.sha2(_plain("notes"), 256).alias("notes"),
    )
    place = F.struct("run_id", "position", "snapshot_id")
    backwards = F.struct("run_id", -F.col("position"), -F.col("snapshot_id"))
    shown = snapshots.groupBy("ticker").agg(F.max_by(traits, backwards).alias("old"), F.min_by(traits, place).alias("new"))
    funds = listed.join(shown, "ticker")
    old = _blocked(funds.where(F.col("last_run") < latest).select(F.col("ticker").alias("old_ticker"), "last_run", "old"), "old")
    new = _blocked(funds.where(F.col("first_run") > earliest).select(F.col("ticker").alias("new_ticker"), "first_run", "new"), "new")
    agree = F.array_compact(F.array(*[F.when(F.col(f"old.{t}") == F.col(f"new.{t}"), F.lit(t)) for t in TRAITS]))
    met = old.join(new, ["key", "both"]).where("first_run > last_run").withColumn("traits", agree)
    return met.where(F.slice("traits", 1, AGREEING) == F.col("both")).select("old_ticker", "new_ticker", "last_run", "first_run", "traits")
