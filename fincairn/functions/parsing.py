"""Column expressions that read the text the extractors deliver.

Money and dates arrive as text.  These helpers turn them into typed columns
with built-in Spark expressions only, so they stay inside whole-stage code
generation and never raise on dirty input (ANSI mode is on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fincairn.functions.columns import as_col

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# Accepted money text after trimming and removing thousands commas:
# optional minus, digits, then optionally a point and one or two digits.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"
# Accepted date text: ISO yyyy-MM-dd, or M/D/yyyy with one- or two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def money(col: str | Column) -> Column:
    """Money text → decimal(18,2); null for empty, ``N/A`` or malformed text."""
    cleaned = F.regexp_replace(F.trim(as_col(col)), ",", "")
    return F.when(cleaned.rlike(MONEY_PATTERN), cleaned.try_cast(MONEY_TYPE))


def money_state(col: str | Column) -> Column:
    """Classify money text as ``converted``, ``empty`` or ``rejected``."""
    raw = as_col(col)
    trimmed = F.trim(raw)
    return (
        F.when(raw.isNull() | (trimmed == ""), F.lit("empty"))
        .when(money(raw).isNotNull(), F.lit("converted"))
        .otherwise(F.lit("rejected"))
    )


def text_date(col: str | Column) -> Column:
    """Date text in ``yyyy-MM-dd`` or ``M/D/yyyy`` → date; null otherwise."""
    c = as_col(col)
    return (
        F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))
    )


def iso_date(col: str | Column) -> Column:
    """Strict ISO date text → date; null otherwise."""
    c = as_col(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def total(col: str | Column) -> Column:
    """Exact decimal sum widened to decimal(38,2); null when no value."""
    return F.sum(as_col(col)).cast(TOTAL_TYPE)


def total_or_zero(col: str | Column) -> Column:
    """Exact decimal sum widened to decimal(38,2); zero when no value."""
    return F.coalesce(F.sum(as_col(col)), F.lit(0)).cast(TOTAL_TYPE)


def round_half_up(col: str | Column, scale: int = 1) -> Column:
    """Round half up on the decimal value and return a double."""
    return F.round(as_col(col), scale).cast("double")


def percent(numerator: str | Column, denominator: str | Column, scale: int = 1) -> Column:
    """``numerator * 100 / denominator`` rounded half up; null when the denominator is 0."""
    num = as_col(numerator).cast("decimal(38,6)")
    den = as_col(denominator).cast("decimal(38,6)")
    return F.when(
        den != 0, F.round(F.try_divide(num * F.lit(100), den), scale).cast("double")
    )
