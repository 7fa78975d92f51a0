"""The sectioned report equals its source queries, section by section and in order."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from yieldlake import jobs


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_sections_equal_their_source_queries(spark):
    root = sf_dir("sf0.01")
    report = jobs.report_sections(spark, root).collect()
    by_section = {}
    for r in report:
        by_section.setdefault(r.section, []).append(r)
    for rows in by_section.values():
        assert [r.seq for r in rows] == list(range(1, len(rows) + 1))

    def section(name, cols):
        return [tuple(r[c] for c in cols) for r in by_section.get(name, [])]

    cols = ["message", "funds", "tickers"]
    assert section("errors", cols) == _rows(jobs.error_summary(spark, root), cols)
    cols = ["label", "funds", "avg_dividend_yield", "avg_trailing_yield", "avg_year_yield", "avg_price_to_book"]
    assert section("overall", cols) == _rows(jobs.overall_summary(spark, root), cols)
    cols = ["fund_type", "sector", "funds", "avg_dividend_yield", "avg_trailing_yield", "avg_year_yield",
            "avg_price_to_book", "is_focus"]
    sectors = jobs.sector_focus_split(spark, root)
    assert section("focus_sectors", cols) == _rows(sectors.where(F.col("is_focus")), cols)
    assert section("other_sectors", cols) == _rows(sectors.where(~F.col("is_focus")), cols)
    cols = ["snapshot_id", "ticker", "fund_type", "sector", "price", "dividend_yield", "trailing_yield",
            "year_yield", "price_to_book", "url", "notes", "is_focus"]
    picks = jobs.screen_focus_split(spark, root)
    assert section("focus_picks", cols) == _rows(picks.where(F.col("is_focus")).orderBy("pick_rank"), cols)
    assert section("other_picks", cols) == _rows(picks.where(~F.col("is_focus")).orderBy("pick_rank"), cols)
    cols = cols[:-1]
    assert section("watchlist", cols) == _rows(jobs.watchlist_funds(spark, root), cols)
    assert len(by_section.get("overall", [])) == 1
