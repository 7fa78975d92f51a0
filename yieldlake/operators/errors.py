"""Stable codes for stored error texts, and failure counts by code.

Stored messages are exception texts with variable pieces (browser versions, the bad
value), so grouping by message splits one kind of failure into many rows.  Each
message gets the code of the first rule it meets; substrings are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (code, substrings) in the order the rules apply; 'missing_label' is the
# one-quoted-word rule and is checked in its place between the others.
SUBSTRING_RULES = [
    ("timeout", ["Timed out", "timeout:"]),
    ("missing_element", ["no such element"]),
    ("missing_label", None),
    ("bad_number", ["could not convert string to float", "invalid literal for int()"]),
    ("bad_date", ["does not match format", "unconverted data remains", "out of range for month"]),
    ("short_row", ["list index out of range"]),
    ("fetch_failed", ["net::ERR_"]),
]
QUOTED_WORD = r"^'[^'\s]+'$"


def error_code(message: Column) -> Column:
    trimmed = F.regexp_replace(message, r"^\s+|\s+$", "")
    code = None
    for name, needles in SUBSTRING_RULES:
        if needles is None:
            cond = trimmed.rlike(QUOTED_WORD)
        else:
            cond = F.lit(False)
            for needle in needles:
                cond = cond | message.contains(needle)
        code = F.when(cond, F.lit(name)) if code is None else code.when(cond, F.lit(name))
    return code.otherwise(F.lit("other"))


def error_codes(errors: DataFrame) -> DataFrame:
    return errors.select("error_id", "run_id", "ticker", error_code(F.col("message")).alias("code"))


def error_code_summary(errors: DataFrame) -> DataFrame:
    return (
        error_codes(errors)
        .groupBy("run_id", "code")
        .agg(F.count(F.lit(1)).alias("errors"), F.countDistinct("ticker").alias("tickers"))
    )
