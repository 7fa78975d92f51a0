"""Approximate answers for questions that only need an estimate at scale.

* Distinct funds per run use HyperLogLog (``approx_count_distinct``), one small sketch
  per run merged across tasks, instead of a shuffle of every (run, ticker).
* Price-to-book quartiles use Spark's Greenwald-Khanna summaries
  (``percentile_approx``), whose rank error is bounded by n / accuracy.
* Frequent payment dates need no sketch: dates are bounded by the calendar, so an
  exact count per date combines map-side into at most one row per date and task,
  which is already as cheap as a frequency sketch and returns exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlake.operators.history import entries

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10 000


def approx_funds_by_run(snapshots: DataFrame, errors: DataFrame, rsd: float = 0.01) -> DataFrame:
    e = entries(snapshots, errors).where(F.col("run_id").isNotNull())
    return e.groupBy("run_id").agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("approx_funds")
    )


def approx_sector_book_quantiles(snapshots: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    s = snapshots.where(F.col("price_to_book").isNotNull())
    q = F.percentile_approx("price_to_book", [0.25, 0.5, 0.75], accuracy)
    g = s.groupBy("fund_type", "sector").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(
        "fund_type", "sector", "n",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def approx_frequent_paydays(payouts: DataFrame, support: float = 0.002) -> DataFrame:
    """Payment dates carrying at least ``support`` of all payout rows, with their counts."""
    total = payouts.select(F.count(F.lit(1))).scalar()
    counts = payouts.groupBy("paid_on").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(support) * total).select(
        "paid_on", F.col("rows").cast("double").alias("approx_rows")
    )
