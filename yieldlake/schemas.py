"""Declared schemas of the stored tables and of captured pages.

Tables are always read with these schemas, never inferred, so a file written with a
different type fails loudly instead of changing results quietly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CAPTURES = StructType(
    [
        StructField("run_id", StringType()),
        StructField("kind", StringType()),
        StructField("url", StringType()),
        StructField("html", StringType()),
    ]
)

SNAPSHOTS = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("run_id", StringType()),
        StructField("position", IntegerType()),
        StructField("url", StringType()),
        StructField("ticker", StringType()),
        StructField("name", StringType()),
        StructField("fund_type", StringType()),
        StructField("sector", StringType()),
        StructField("registered_on", DateType()),
        StructField("shares", LongType()),
        StructField("holders", LongType()),
        StructField("notes", StringType()),
        StructField("fees", StringType()),
        StructField("dividend_yield", DoubleType()),
        StructField("last_payout", DoubleType()),
        StructField("net_assets", DecimalType(20, 2)),
        StructField("book_value", DoubleType()),
        StructField("price", DoubleType()),
        StructField("price_to_book", DoubleType()),
    ]
)

PAYOUTS = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("row_no", IntegerType()),
        StructField("paid_on", DateType()),
        StructField("price_then", DoubleType()),
        StructField("amount", DecimalType(18, 8)),
    ]
)

ERRORS = StructType(
    [
        StructField("error_id", LongType()),
        StructField("run_id", StringType()),
        StructField("position", IntegerType()),
        StructField("ticker", StringType()),
        StructField("message", StringType()),
    ]
)

WATCHLIST = StructType(
    [
        StructField("ticker", StringType()),
        StructField("list_name", StringType()),
        StructField("added_on", DateType()),
    ]
)

# Fee texts of runs older than those in fund_snapshots.
FEES = StructType(
    [
        StructField("fee_id", LongType()),
        StructField("run_id", StringType()),
        StructField("position", IntegerType()),
        StructField("ticker", StringType()),
        StructField("fees", StringType()),
    ]
)

TABLES = {
    "fund_fees": FEES,
    "captures": CAPTURES,
    "fund_snapshots": SNAPSHOTS,
    "fund_payouts": PAYOUTS,
    "fund_errors": ERRORS,
    "watchlist": WATCHLIST,
}

# Output of the one-pass reader of a detail page (functions.html.parse_detail).
ATTRIBUTE = StructType([StructField("label", StringType()), StructField("value", StringType())])
PAYOUT_ROW = StructType(
    [
        StructField("cells", IntegerType()),
        StructField("date_text", StringType()),
        StructField("price_text", StringType()),
        StructField("amount_text", StringType()),
    ]
)
PARSED_DETAIL = StructType(
    [
        StructField("run_id", StringType()),
        StructField("url", StringType()),
        StructField("has_basic", BooleanType()),
        StructField("has_indexes", BooleanType()),
        StructField("attributes", ArrayType(ATTRIBUTE)),
        StructField("name", StringType()),
        StructField("has_extra", BooleanType()),
        StructField("notes", StringType()),
        StructField("fees", StringType()),
        StructField("has_quotations", BooleanType()),
        StructField("has_quotation_item", BooleanType()),
        StructField("price_text", StringType()),
        StructField("has_payout_table", BooleanType()),
        StructField("payout_rows", ArrayType(PAYOUT_ROW)),
    ]
)

# Output of the reader of a listing page (functions.html.parse_listing).
LISTING_ITEM = StructType(
    [StructField("ticker", StringType()), StructField("url", StringType())]
)
PARSED_LISTING = StructType(
    [
        StructField("run_id", StringType()),
        StructField("url", StringType()),
        StructField("readable", BooleanType()),
        StructField("items", ArrayType(LISTING_ITEM)),
    ]
)
