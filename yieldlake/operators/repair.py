"""Repairing the stored history: gaps are filled from a fund's other runs, foreign payout tables set aside.

A page now and then lacks a fund's name or notes, or shows the payout table of another fund or
of the whole site.  Every run stores a fund's data again, so its other runs tell both.
Windows run per ticker over its snapshots, one per run it was listed in.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.text import run_date
from yieldlake.operators.metrics import PAYOUT_COLUMNS, distinct_payouts
from yieldlake.sources.store import materialize

#: A table can only be called foreign beside this many others of its fund.
OTHERS = 2


def filled_snapshots(snapshots: DataFrame) -> DataFrame:
    """All snapshots, with missing names, notes and registration dates taken from the fund's nearest run.

    An earlier run counts before a later one.  A registration date equal to the run's own
    date stands in for an unreadable one, so it counts as missing.  Only ids are sorted per
    fund, to find the snapshot that fills a gap; long notes move where one is filled.
    """
    missing = {
        "name": F.col("name").isNull(),
        "registered_on": F.col("registered_on").eqNullSafe(run_date(F.col("run_id"))) | F.col("registered_on").isNull(),
        "notes": F.coalesce("notes", F.lit("")) == "",
    }
    order = Window.partitionBy("ticker").orderBy("run_id", "position", "snapshot_id")
    so_far, from_here = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)

    def nearest(name: str) -> Column:
        there = F.when(~F.col(name), F.col("snapshot_id"))
        return F.when(F.col(name), F.coalesce(F.last(there, True).over(so_far), F.first(there, True).over(from_here)))

    flags = snapshots.select("ticker", "run_id", "position", "snapshot_id", *[gone.alias(name) for name, gone in missing.items()])
    sources = flags.select("snapshot_id", F.create_map(*[c for name in missing for c in (F.lit(name), nearest(name))]).alias("sources"))
    found = sources.select("snapshot_id", F.explode("sources").alias("gap", "source"))
    # Written, so that Spark knows how few they are and needn't shuffle all snapshots to find them.
    gaps = materialize(found.where("source is not null"), "gaps")
    givers = snapshots.join(gaps.select(F.col("source").alias("snapshot_id")), "snapshot_id", "left_semi")
    values = gaps.join(givers.select(F.col("snapshot_id").alias("source"), *missing), "source").groupBy("snapshot_id").agg(
        *[F.max(F.when(F.col("gap") == name, F.col(name))).alias(f"{name}_found") for name in missing]
    )
    incomplete = reduce(or_, missing.values())
    filled = snapshots.where(incomplete).join(values, "snapshot_id", "left")
    filled = filled.withColumns({name: F.coalesce(f"{name}_found", name) for name in missing}).select(*snapshots.columns)
    return snapshots.where(~incomplete).unionByName(filled)


def payout_tables(snapshots: DataFrame, payouts: DataFrame) -> DataFrame:
    """Per snapshot id with payouts: its number of distinct rows, and whether the table is foreign.

    It is if the fund has two other tables or more, and they hold fewer than half of its payment dates;
    NULL if no such snapshot is stored.  Rows are reduced to one per snapshot and date before they meet,
    so a table of a hundred thousand rows weighs no more than its dates.  Then one shuffle by
    fund serves every step.
    """
    dates = distinct_payouts(payouts).groupBy("snapshot_id", "paid_on").agg(F.count("*").alias("rows"))
    dates = dates.join(snapshots.select("snapshot_id", "ticker"), "snapshot_id", "left")
    # Tables without a snapshot stand alone, however many they are.
    fund = ["ticker", "stray"]
    dates = dates.withColumn("stray", F.when(F.col("ticker").isNull(), F.col("snapshot_id"))).repartition(*fund)
    shared = F.count("*").over(Window.partitionBy(*fund, "paid_on")) > 1
    tables = dates.withColumn("shared", shared).groupBy(*fund, "snapshot_id").agg(
        F.sum("rows").alias("payouts"), F.count("*").alias("dates"), F.count_if("shared").alias("shared")
    )
    siblings = F.count("*").over(Window.partitionBy(*fund)) - 1
    foreign = (siblings >= OTHERS) & (2 * F.col("shared") < F.col("dates"))
    return tables.select("snapshot_id", "payouts", F.when(F.col("stray").isNull(), foreign).alias("foreign_table"))


def left_out(tables: DataFrame) -> DataFrame:
    """The foreign tables and those without a snapshot."""
    return tables.where("foreign_table is null or foreign_table")


def kept_payouts(payouts: DataFrame, tables: DataFrame) -> DataFrame:
    """Each distinct payout row of a snapshot's own table.  ``tables`` needs only those left out."""
    return distinct_payouts(payouts).join(left_out(tables), "snapshot_id", "left_anti").select(*PAYOUT_COLUMNS)


def set_aside(payouts: DataFrame, tables: DataFrame) -> DataFrame:
    """The other payout rows, as stored, with the ``reason``: ``foreign_table`` or ``no_snapshot``."""
    reason = F.when(F.col("foreign_table"), "foreign_table").otherwise("no_snapshot")
    known = payouts.join(left_out(tables).select("snapshot_id", reason.alias("reason")), "snapshot_id")
    return known.select(*PAYOUT_COLUMNS, "reason").unionByName(
        payouts.where(F.col("snapshot_id").isNull()).select(*PAYOUT_COLUMNS, F.lit("no_snapshot").alias("reason"))
    )


def repair_summary(filled: DataFrame, tables: DataFrame) -> DataFrame:
    """One row per snapshot: its repaired values, whether its payout table was foreign, and the payouts kept."""
    foreign = F.coalesce("foreign_table", F.lit(False))
    return filled.join(tables, "snapshot_id", "left").select(
        "snapshot_id", "run_id", "ticker", "name", "registered_on", "notes",
        foreign.alias("foreign_table"),
        F.when(foreign, 0).otherwise(F.coalesce("payouts", F.lit(0))).cast("long").alias("payouts"),
    )
