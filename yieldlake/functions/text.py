"""Column expressions that read the Brazilian number and date texts of fund pages.

All are built-in Spark expressions guarded by a shape test and ``try_`` casts, so an
unreadable value becomes NULL (and, where it matters, an error code) instead of
failing the job under ANSI mode.  They also work inside ``transform`` on arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# An optional sign directly followed by digits with at most one '.', or '.' then
# digits; then optionally spaces and one upper-case scale letter.
AMOUNT_SHAPE = r"^([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)) *([BM]?)$"
COUNT_SHAPE = r"^[+-]?[0-9]+$"
SHORT_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
LONG_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def run_date(run_id: Column) -> Column:
    """The calendar date of a run: the first ten characters of its ISO id."""
    return F.try_to_date(F.substring(run_id, 1, 10), "yyyy-MM-dd")


def normalize_label(c: Column) -> Column:
    """Page label without U+0020 spaces, lower-cased; accents kept."""
    return F.lower(F.replace(c, F.lit(" "), F.lit("")))


def parse_count(c: Column) -> Column:
    """'1.234.567' -> 1234567 as bigint; NULL for anything but an optional sign and digits."""
    s = F.trim(F.replace(c, F.lit("."), F.lit("")))
    return F.when(s.rlike(COUNT_SHAPE), s.try_cast("bigint"))


def _amount_parts(c: Column) -> tuple[Column, Column]:
    """The digits of an amount as text, NULL unless it has the amount shape, and its scale letter."""
    s = F.replace(F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit("%"), F.lit("")), F.lit("R$"), F.lit(""))
    s = F.trim(F.translate(s, ",", "."))
    number = F.when(s.rlike(AMOUNT_SHAPE), F.regexp_extract(s, AMOUNT_SHAPE, 1))
    return number, F.regexp_extract(s, AMOUNT_SHAPE, 2)


def parse_amount(c: Column) -> Column:
    """Brazilian money or percent text of any length as a double: 'R$ 1,5 B' -> 1.5e9, '0,65%' -> 0.65."""
    number, suffix = _amount_parts(c)
    scale = F.when(suffix == "B", F.lit(1e9)).when(suffix == "M", F.lit(1e6)).otherwise(F.lit(1.0))
    return number.try_cast("double") * scale


def parse_amount_decimal(c: Column, places: int, precision: int) -> Column:
    """The same reading kept exact and rounded half away from zero to ``places``."""
    number, suffix = _amount_parts(c)
    number = number.try_cast("decimal(38,12)")
    scaled = (
        F.when(suffix == "B", F.try_multiply(number, F.lit(1_000_000_000)))
        .when(suffix == "M", F.try_multiply(number, F.lit(1_000_000)))
        .otherwise(number)
    )
    return F.round(scaled, places).try_cast(f"decimal({precision},{places})")


def parse_payout_date(c: Column) -> Column:
    """'d/M/yy' date; years 69-99 are 1969-1999 and 00-68 are 2000-2068; else NULL."""
    d = F.when(c.rlike(SHORT_DATE_SHAPE), F.try_to_date(c, "d/M/yy"))
    return F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)


def parse_registration(c: Column, run_id: Column) -> Column:
    """'d/M/yyyy' date when real, else the run's date; never NULL for a dated run."""
    d = F.when(c.rlike(LONG_DATE_SHAPE), F.try_to_date(c, "d/M/yyyy"))
    return F.coalesce(d, run_date(run_id))


def category_type(c: Column) -> Column:
    """First ':' part of the category text, without spaces, lower-cased."""
    return normalize_label(F.split_part(c, F.lit(":"), F.lit(1)))


def category_sector(c: Column) -> Column:
    """Second ':' part, without spaces, lower-cased; '' when there is none."""
    parts = F.split(c, ":")
    second = normalize_label(F.try_element_at(parts, F.lit(2)))
    return F.when(c.isNotNull(), F.coalesce(second, F.lit("")))
