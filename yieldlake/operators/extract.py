"""Extraction of captured crawl pages into listing entries and raw page fields.

A crawl run reads the fund listing (split over numbered listing pages) and then each
listed fund's page.  ``captures`` holds those pages as (run_id, kind, url, html).
Each page is read exactly once, by ``functions.html`` inside ``mapInArrow``; exact
repeats of a capture are removed after reading, on the small parsed rows, so raw HTML
is never shuffled.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from yieldlake import schemas
from yieldlake.functions import html
from yieldlake.functions.html import detail_batches, listing_batches

# The page reader travels with each task, so executors need only pyarrow installed.
cloudpickle.register_pickle_by_value(html)


def spread(pages: DataFrame) -> DataFrame:
    """Deal pages evenly over as many tasks as the session shuffles to.

    Reading a page's markup costs far more than moving it, and captured pages come in
    few large splits, so they are spread by (run_id, url) before they are parsed.
    """
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.repartition(tasks, "run_id", "url")


def parsed_details(captures: DataFrame) -> DataFrame:
    """One row per distinct (run_id, url) detail page with HTML: every field it offers."""
    pages = spread(
        captures.where((F.col("kind") == "detail") & F.col("html").isNotNull()).select("run_id", "url", "html")
    )
    arrow_schema = to_arrow_schema(schemas.PARSED_DETAIL)
    parsed = pages.mapInArrow(
        lambda it: detail_batches(it, arrow_schema), schemas.PARSED_DETAIL
    )
    return parsed.dropDuplicates(["run_id", "url"])


def _page_number(url):
    return F.regexp_extract(url, r"pagina=([0-9]+)", 1).try_cast("bigint")


def listing_pages(captures: DataFrame) -> DataFrame:
    """One row per distinct listing page: its items, and whether it spoils its run."""
    pages = spread(captures.where(F.col("kind") == "listing").select("run_id", "url", "html"))
    arrow_schema = to_arrow_schema(schemas.PARSED_LISTING)
    parsed = pages.mapInArrow(
        lambda it: listing_batches(it, arrow_schema), schemas.PARSED_LISTING
    ).dropDuplicates(["run_id", "url"])
    incomplete = F.exists("items", lambda i: i["ticker"].isNull() | i["url"].isNull())
    return parsed.select(
        "run_id",
        "url",
        _page_number(F.col("url")).alias("page_no"),
        "items",
        (~F.col("readable") | incomplete).alias("spoiled"),
    )


def listing_extract(captures: DataFrame) -> DataFrame:
    """Ordered (ticker, link) entries of each run's listing, 0-based ``position``.

    Pages are ordered by their page number; a run with a missing page or an item
    lacking a ticker or link has no entries.  The window that assigns page offsets
    runs on one row per listing page, never on the items themselves.
    """
    pages = listing_pages(captures)
    in_run = Window.partitionBy("run_id").orderBy(F.asc_nulls_first("page_no"), "url")
    before = in_run.rowsBetween(Window.unboundedPreceding, -1)
    whole_run = Window.partitionBy("run_id")
    pages = pages.select(
        "run_id",
        "items",
        F.coalesce(F.sum(F.size("items")).over(before), F.lit(0)).alias("offset"),
        F.max(F.col("spoiled").cast("int")).over(whole_run).alias("run_spoiled"),
    ).where(F.col("run_spoiled") == 0)
    entries = pages.select("run_id", "offset", F.posexplode("items").alias("i", "item"))
    return entries.select(
        "run_id",
        (F.col("offset") + F.col("i")).cast("int").alias("position"),
        F.col("item.ticker").alias("ticker"),
        F.col("item.url").alias("url"),
    )


def detail_availability(captures: DataFrame) -> DataFrame:
    """Distinct (run_id, url) of detail captures that hold HTML."""
    return (
        captures.where((F.col("kind") == "detail") & F.col("html").isNotNull())
        .select("run_id", "url")
        .distinct()
    )


def listing_detail_join(entries: DataFrame, available: DataFrame) -> DataFrame:
    """Each listing entry with ``has_page``: a detail page with HTML exists for it."""
    pages = available.select("run_id", "url", F.lit(True).alias("has_page"))
    return entries.join(pages, ["run_id", "url"], "left").select(
        "run_id", "position", "ticker", "url", F.coalesce("has_page", F.lit(False)).alias("has_page")
    )


def attributes_extract(details: DataFrame) -> DataFrame:
    """Label/value pairs of the basic and index blocks of pages that have both blocks."""
    return details.where(F.col("has_basic") & F.col("has_indexes")).select(
        "run_id", "url", "attributes"
    )


def profile_extract(details: DataFrame) -> DataFrame:
    """Name, notes, fees and current price text of each page."""
    return details.select("run_id", "url", "name", "notes", "fees", "price_text")


def payout_rows_extract(details: DataFrame) -> DataFrame:
    """Raw cells 0, 2 and 4 of each payout-table row, one row per table row."""
    rows = details.where(F.col("has_payout_table")).select(
        "run_id", "url", F.posexplode("payout_rows").alias("row_no", "row")
    )
    return rows.select(
        "run_id",
        "url",
        F.col("row_no").cast("int").alias("row_no"),
        F.col("row.cells").alias("cells"),
        F.col("row.date_text").alias("date_text"),
        F.col("row.price_text").alias("price_text"),
        F.col("row.amount_text").alias("amount_text"),
    )
