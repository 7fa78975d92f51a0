"""Normalisation of extracted page fields into typed fund values.

Every job here is a projection over the parsed pages (no shuffle): label spelling is
normalised with ``transform``, the eight known labels are picked with ``filter``, and
texts are read by the built-in expressions of ``functions.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlake.functions import text as X

# Output column and the normalised page label it is read from.
LABELS = [
    ("category_text", "tipodofundo"),
    ("registration_text", "registrocvm"),
    ("shares_text", "númerodecotas"),
    ("holders_text", "númerodecotistas"),
    ("dividend_yield_text", "dividendyield"),
    ("last_payout_text", "últimorendimento"),
    ("net_assets_text", "patrimôniolíquido"),
    ("book_value_text", "valorpatrimonialporcota"),
]
LABEL_COLUMNS = [name for name, _ in LABELS]


def _label_is(label: str):
    return lambda pair: pair["k"] == F.lit(label)


def pick_labels(df: DataFrame, attributes: str = "attributes") -> DataFrame:
    """Add the eight label columns: the value of the last pair with that label, else NULL."""
    keyed = F.transform(
        attributes, lambda a: F.struct(X.normalize_label(a["label"]).alias("k"), a["value"].alias("v"))
    )
    cols = [
        F.try_element_at(F.filter(keyed, _label_is(lbl)), F.lit(-1))["v"].alias(name)
        for name, lbl in LABELS
    ]
    return df.select("*", *cols)


def attribute_pivot(attributes: DataFrame) -> DataFrame:
    return pick_labels(attributes).select("run_id", "url", *LABEL_COLUMNS)


def normalize_counts(pivot: DataFrame) -> DataFrame:
    return pivot.select(
        "run_id",
        "url",
        X.parse_count(F.col("shares_text")).alias("shares"),
        X.parse_count(F.col("holders_text")).alias("holders"),
    )


AMOUNT_TEXTS = [
    ("price", "price_text"),
    ("dividend_yield", "dividend_yield_text"),
    ("last_payout", "last_payout_text"),
    ("net_assets", "net_assets_text"),
    ("book_value", "book_value_text"),
]


def normalize_amounts(pivot: DataFrame, profile: DataFrame) -> DataFrame:
    joined = pivot.join(profile.select("run_id", "url", "price_text"), ["run_id", "url"], "left")
    return joined.select(
        "run_id", "url", *[X.parse_amount(F.col(src)).alias(out) for out, src in AMOUNT_TEXTS]
    )


def split_category(pivot: DataFrame) -> DataFrame:
    c = F.col("category_text")
    return pivot.select(
        "run_id", "url", X.category_type(c).alias("fund_type"), X.category_sector(c).alias("sector")
    )


def normalize_registration(pivot: DataFrame) -> DataFrame:
    return pivot.select(
        "run_id",
        "url",
        X.parse_registration(F.col("registration_text"), F.col("run_id")).alias("registered_on"),
    )


def normalize_payout_dates(payout_rows: DataFrame) -> DataFrame:
    return payout_rows.select(
        "run_id", "url", "row_no", X.parse_payout_date(F.col("date_text")).alias("paid_on")
    )
