"""Checks of the stored history against its declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlake import schemas


def _any_null(cols: list[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _extra_copies(df: DataFrame, cols: list[str], non_null: bool = False) -> DataFrame:
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    if non_null:
        g = g.where(F.col(cols[0]).isNotNull())
    return g.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("violations"))


def orphan_payouts(payouts: DataFrame, snapshots: DataFrame) -> DataFrame:
    ids = snapshots.select("snapshot_id").where(F.col("snapshot_id").isNotNull()).distinct()
    return payouts.join(ids, "snapshot_id", "left_anti")


def offending_payouts(payouts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Payout rows breaking a rule: required NULLs, orphans, and copies beyond the first."""
    cols = schemas.PAYOUTS.fieldNames()
    nulls = payouts.where(_any_null(["paid_on", "price_then", "amount"]))
    orphans = orphan_payouts(payouts, snapshots)
    copies = payouts.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    extra = copies.select(*cols, F.explode(F.sequence(F.lit(2), F.col("__n"))).alias("__copy")).select(*cols)
    tagged = [
        nulls.withColumn("rule", F.lit("null_required")),
        orphans.select(*cols).withColumn("rule", F.lit("orphan")),
        extra.withColumn("rule", F.lit("repeated_row")),
    ]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def history_validate(snapshots: DataFrame, payouts: DataFrame, errors: DataFrame) -> DataFrame:
    """One row per (table, rule) with the number of offending rows, zero included."""
    def count(df: DataFrame, table: str, rule: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
        )

    def copies(df: DataFrame, cols: list[str], table: str, rule: str, non_null: bool) -> DataFrame:
        return _extra_copies(df, cols, non_null).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("violations").cast("long")
        )

    parts = [
        count(snapshots.where(_any_null(["run_id", "url", "ticker", "fund_type", "sector", "shares", "holders"])),
              "fund_snapshots", "null_required"),
        copies(snapshots, ["snapshot_id"], "fund_snapshots", "duplicate_id", True),
        count(payouts.where(_any_null(["paid_on", "price_then", "amount"])), "fund_payouts", "null_required"),
        count(orphan_payouts(payouts, snapshots), "fund_payouts", "orphan"),
        copies(payouts, schemas.PAYOUTS.fieldNames(), "fund_payouts", "repeated_row", False),
        count(errors.where(_any_null(["run_id", "ticker", "message"])), "fund_errors", "null_required"),
        copies(errors, ["error_id"], "fund_errors", "duplicate_id", True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_scan(snapshots: DataFrame, payouts: DataFrame, errors: DataFrame) -> DataFrame:
    """Per stored table: rows, distinct runs and the first and last run id.

    Payouts are reduced to their snapshots before these tell the run, and runs to one row
    each before they are compared, so no task holds more than ids.
    """
    shown = payouts.select("snapshot_id").distinct().join(snapshots.select("snapshot_id", "run_id"), "snapshot_id")
    parts = []
    for name, df, runs_of in [
        ("fund_snapshots", snapshots, snapshots.select("run_id")),
        ("fund_payouts", payouts, shown.select("run_id")),
        ("fund_errors", errors, errors.select("run_id")),
    ]:
        rows = df.select(F.count(F.lit(1))).scalar()
        parts.append(
            runs_of.distinct().agg(
                F.countDistinct("run_id").alias("runs"),
                F.min("run_id").alias("first_run"),
                F.max("run_id").alias("last_run"),
            ).select(F.lit(name).alias("table_name"), rows.alias("row_count"), "runs", "first_run", "last_run")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
