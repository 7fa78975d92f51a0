"""Report tables over the latest run: summaries, the payout screen and the watchlist."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlake.functions.numeric import mean2, snap
from yieldlake.functions.ranking import row_numbers
from yieldlake.operators.metrics import latest_run, latest_run_id

FOCUS_SECTORS = ("galpões", "shoppings", "outros")
EXCLUDED_SECTORS = ("desenvolvimento",)
MIN_YIELD = 6.6
MAX_SWING = 0.35
TOP_K = 5

AVERAGES = ["avg_dividend_yield", "avg_trailing_yield", "avg_year_yield", "avg_price_to_book"]


def averages():
    """Means of the four rounded metrics, each taken to 12 places and rounded to 2."""
    return [
        mean2(F.col("dividend_yield")).alias("avg_dividend_yield"),
        mean2(F.col("trailing_yield")).alias("avg_trailing_yield"),
        mean2(F.col("year_yield")).alias("avg_year_yield"),
        mean2(F.col("price_to_book")).alias("avg_price_to_book"),
    ]


def error_counts(errors: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per error message of the latest run (by snapshots): count and sorted ticker list."""
    latest = errors.where(F.col("run_id") == latest_run_id(snapshots))
    return latest.groupBy("message").agg(
        F.count(F.lit(1)).alias("funds"),
        F.expr("listagg(ticker, ' ') WITHIN GROUP (ORDER BY ticker)").alias("tickers"),
    )


def error_summary(errors: DataFrame, snapshots: DataFrame) -> DataFrame:
    return error_counts(errors, snapshots).orderBy("message")


def type_counts(snapshots: DataFrame) -> DataFrame:
    """Stored funds of the latest run per fund type, funds without metrics included."""
    return (
        latest_run(snapshots)
        .groupBy("fund_type")
        .agg(F.count(F.lit(1)).alias("funds"))
        .orderBy(F.desc("funds"), "fund_type")
    )


def overall_summary(metrics: DataFrame, label: str = "Todos") -> DataFrame:
    """Exactly one row: the count and the means of the rounded metrics."""
    return metrics.agg(F.count(F.lit(1)).alias("funds"), *averages()).select(
        F.lit(label).alias("label"), "funds", *AVERAGES
    )


def sector_summary(metrics: DataFrame) -> DataFrame:
    """Per (fund type, sector): funds with metrics and the means of their rounded metrics."""
    return (
        metrics.groupBy("fund_type", "sector")
        .agg(F.count(F.lit(1)).alias("funds"), *averages())
        .orderBy(F.desc("funds"), "fund_type", "sector")
    )


def mark_focus(df: DataFrame, focus: Iterable[str] = FOCUS_SECTORS) -> DataFrame:
    """Add ``is_focus``: the sector is one of ``focus`` (exact match, accents and case count)."""
    focus = list(focus)
    flag = F.col("sector").isin(focus) if focus else F.lit(False)
    return df.withColumn("is_focus", F.coalesce(flag, F.lit(False)))


def sector_focus_split(sectors: DataFrame, focus: Iterable[str] = FOCUS_SECTORS) -> DataFrame:
    return mark_focus(sectors, focus).orderBy(F.desc("funds"), "fund_type", "sector")


PICK_COLUMNS = [
    "pick_rank",
    "snapshot_id",
    "ticker",
    "fund_type",
    "sector",
    "price",
    "dividend_yield",
    "trailing_yield",
    "year_yield",
    "price_to_book",
    "url",
    "notes",
]
def pick_order():
    """Cheapest to book first (NULLs last), then ticker, then snapshot id."""
    return [F.asc_nulls_last("price_to_book"), F.col("ticker"), F.col("snapshot_id")]


def screen(
    metrics: DataFrame,
    min_yield: float = MIN_YIELD,
    max_swing: float = MAX_SWING,
    excluded: Sequence[str] = EXCLUDED_SECTORS,
) -> DataFrame:
    """Funds with a high, steady payout outside excluded sectors, cheapest to book first."""
    picks = row_numbers(screened(metrics, min_yield, max_swing, excluded), pick_order(), "pick_rank")
    return picks.select(*PICK_COLUMNS).orderBy("pick_rank")


def screened(
    metrics: DataFrame,
    min_yield: float = MIN_YIELD,
    max_swing: float = MAX_SWING,
    excluded: Sequence[str] = EXCLUDED_SECTORS,
) -> DataFrame:
    """The metrics rows passing the screen, unnumbered."""
    limit = F.lit(str(max_swing)).cast("decimal(28,12)")
    keep = (
        (F.col("trailing_yield") >= F.lit(float(min_yield)))
        & (snap(F.col("swing_up")) < limit)
        & (snap(F.col("swing_down")) < limit)
    )
    if excluded:
        keep = keep & ~F.col("sector").isin(list(excluded))
    return metrics.where(keep)


def screen_focus_split(picks: DataFrame, focus: Iterable[str] = FOCUS_SECTORS) -> DataFrame:
    return mark_focus(picks, focus).orderBy("pick_rank")


def normalize_ticker(c):
    """Lower-case a hand-typed ticker and trim white space (tabs, no-break spaces) at both ends."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def watched(metrics: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Latest metrics of followed funds, whatever the case or spacing of the typed ticker."""
    keys = watchlist.select(normalize_ticker(F.col("ticker")).alias("watch_key")).where(
        F.col("watch_key").isNotNull()
    )
    out = metrics.join(keys, F.lower(metrics["ticker"]) == keys["watch_key"], "left_semi")
    return out.select(*[c for c in PICK_COLUMNS if c != "pick_rank"])


def watchlist_funds(metrics: DataFrame, watchlist: DataFrame) -> DataFrame:
    return watched(metrics, watchlist).orderBy("ticker", "snapshot_id")


def sector_yield_rank(metrics: DataFrame) -> DataFrame:
    """Competition rank of trailing yield within (fund type, sector); ties share a rank.

    Ranks are computed on one row per distinct (pair, yield), which rounding to cents
    bounds, and joined back, so a sector holding most funds is not ranked in one task.
    """
    pair = ["fund_type", "sector"]
    values = metrics.groupBy(*pair, "trailing_yield").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy(*pair).orderBy(F.desc_nulls_last("trailing_yield")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*pair)
    ranks = values.select(
        F.col("fund_type").alias("__ft"),
        F.col("sector").alias("__sec"),
        F.col("trailing_yield").alias("__ty"),
        (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).cast("int").alias("yield_rank"),
        F.sum("n").over(whole).cast("long").alias("funds_in_sector"),
    )
    cond = (
        F.col("fund_type").eqNullSafe(F.col("__ft"))
        & F.col("sector").eqNullSafe(F.col("__sec"))
        & F.col("trailing_yield").eqNullSafe(F.col("__ty"))
    )
    out = metrics.join(ranks, cond, "inner")
    return out.select(
        "snapshot_id", "ticker", "fund_type", "sector", "trailing_yield", "yield_rank", "funds_in_sector"
    )


def top_yield_per_sector(metrics: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best trailing yields per (fund type, sector); ties at the boundary kept."""
    return sector_yield_rank(metrics).where(F.col("yield_rank") <= k)


def sector_net_assets(snapshots: DataFrame) -> DataFrame:
    """Net assets and holders per (fund type, sector) of the latest run, with asset share."""
    latest = latest_run(snapshots)
    total = latest.select(F.sum("net_assets").cast("double")).scalar()
    return (
        latest.groupBy("fund_type", "sector")
        .agg(
            F.count(F.lit(1)).alias("funds"),
            F.sum("net_assets").cast("decimal(38,2)").alias("net_assets"),
            F.sum("holders").alias("holders"),
        )
        .withColumn("asset_share", F.try_divide(F.col("net_assets").cast("double"), total))
    )


def registration_cohorts(snapshots: DataFrame) -> DataFrame:
    """Latest-run funds and their net assets per year of registration."""
    return (
        latest_run(snapshots)
        .groupBy(F.year("registered_on").alias("registered_year"))
        .agg(
            F.count(F.lit(1)).alias("funds"),
            F.sum("net_assets").cast("decimal(38,2)").alias("net_assets"),
        )
    )


def sector_yield_history(metrics_by_run: DataFrame) -> DataFrame:
    """Per run and (fund type, sector): funds with metrics and their mean rounded yields."""
    return metrics_by_run.groupBy("run_id", "fund_type", "sector").agg(
        F.count(F.lit(1)).alias("funds"),
        mean2(F.col("trailing_yield")).alias("avg_trailing_yield"),
        mean2(F.col("year_yield")).alias("avg_year_yield"),
    )
