"""Column expressions used across the etl.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none of them is a Python UDF.  Parsing
uses the ``try_`` forms so that bad input gives NULL under ANSI mode instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailstar.schema import MISSING_TEXT, MISSING_TOKENS

# Whole text is month/day/year with one- or two-digit month and day and a four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
# Plain signed decimal with an optional exponent, optionally padded with spaces.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"
# ISO calendar day as written by the staging CSV.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the whole text equals a missing-value token (exact match), else the text."""
    c = col(c)
    return F.when(~c.isin(list(tokens)), c)


def parse_mdy_date(c: str | Column) -> Column:
    """Calendar day named by ``M/d/yyyy`` text; anything else, or a day that does not exist, is NULL."""
    c = col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def in_date_range(d: str | Column, first_year: int, last_year: int) -> Column:
    """The date when its year lies in ``[first_year, last_year]``, else NULL."""
    d = col(d)
    return F.when(F.year(d).between(first_year, last_year), d)


def parse_iso_date(c: str | Column) -> Column:
    """Calendar day named by ``yyyy-MM-dd`` text, else NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_decimal(c: str | Column, precision: int = 18, scale: int = 4) -> Column:
    """Value of a plain decimal text rounded to ``scale`` places; other text, or overflow, is NULL.

    Thousands separators, currency and percent signs, decimal commas and words do
    not match the pattern and give NULL.
    """
    c = col(c)
    return F.when(
        c.rlike(DECIMAL_PATTERN),
        F.trim(c).try_cast(f"decimal({precision},{scale})"),
    )


def truncate_to_int(c: str | Column) -> Column:
    """Decimal truncated toward zero to an int; NULL when NULL or out of the int range."""
    return col(c).try_cast("int")


def warehouse_text(c: str | Column) -> Column:
    """Text as the warehouse stores it: a missing value becomes the text ``'nan'``."""
    return F.coalesce(col(c).cast("string"), F.lit(MISSING_TEXT))


def weekday_name(d: str | Column) -> Column:
    """Full English day name with a capital initial, e.g. ``Thursday``."""
    return F.date_format(col(d), "EEEE")


def calendar_age_days(end: str | Column, start: str | Column) -> Column:
    """Calendar age from ``start`` to ``end`` in days, counting a month as 30 days and a year as 365.25.

    The span is split into whole years, months and days the way a calendar
    ``age`` does: borrow a month when the later day-of-month is smaller, and
    then the borrowed month's length is the length of the earlier date's month.
    Negative when ``end`` precedes ``start``; NULL when either is NULL.
    """
    a, b = col(start), col(end)
    lo, hi = F.least(a, b), F.greatest(a, b)
    borrow = F.when(F.dayofmonth(hi) < F.dayofmonth(lo), F.lit(1)).otherwise(F.lit(0))
    months = (
        (F.year(hi) - F.year(lo)) * 12 + F.month(hi) - F.month(lo) - borrow
    )
    days = F.dayofmonth(hi) - F.dayofmonth(lo) + borrow * F.dayofmonth(F.last_day(lo))
    age = (
        F.floor(months / F.lit(12)).cast("double") * F.lit(365.25).cast("double")
        + F.pmod(months, F.lit(12)).cast("double") * F.lit(30.0).cast("double")
        + days.cast("double")
    )
    signed = F.when(b < a, -age).otherwise(age)
    return F.when(a.isNotNull() & b.isNotNull(), signed)


def month_label(year: str | Column, month: str | Column) -> Column:
    """``YYYY-MM`` label of a calendar month."""
    return F.format_string("%d-%02d", col(year), col(month))


def chart_value(c: str | Column) -> Column:
    """Number as a double for a chart; NULL becomes 0.0."""
    return F.coalesce(col(c).cast("double"), F.lit(0.0))
