"""Strict text parsers shared by every job.

Vendor files carry numbers and dates as text. Each parser accepts one exact
form and returns NULL for anything else, so a malformed field never fails a
job and never turns into a wrong value (Spark's plain cast would accept forms
such as ``1.5d`` or ``Infinity``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction), white space around them. No exponent, no decimal comma, no NaN or infinity.
DECIMAL_PATTERN = "^[ \t\n\r]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)[ \t\n\r]*$"
YYYYMMDD_PATTERN = "^[0-9]{8}$"
DAY_MONTH_YEAR_PATTERN = "^[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}$"
MONTH_DAY_YEAR_PATTERN = "^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$"

# Patterns hold no backslash or quote, so they can sit in SQL text unescaped.


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parsed(c: str | Column, trim: bool, pattern: str, sql_value: str, col_value) -> Column:
    """``value`` where the (optionally trimmed) text matches ``pattern``, else NULL.

    A column name is turned into one SQL expression (a single call into the
    JVM); a Column is composed operator by operator.
    """
    if isinstance(c, str):
        t = f"trim(BOTH ' \t\n\r' FROM `{c}`)" if trim else f"`{c}`"
        return F.expr(f"CASE WHEN {t} RLIKE '{pattern}' THEN {sql_value.format(t=t)} END")
    t = F.trim(c, F.lit(" \t\n\r")) if trim else c
    return F.when(t.rlike(pattern), col_value(t))


def parse_decimal(c: str | Column) -> Column:
    """Decimal text, white space around it ignored, as a double; NULL for empty, NULL or malformed text."""
    return _parsed(c, False, DECIMAL_PATTERN, "try_cast({t} AS DOUBLE)", lambda t: t.try_cast("double"))


def parse_yyyymmdd(c: str | Column) -> Column:
    """Exactly eight digits naming a real calendar date, else NULL.

    The date is cast from its ISO form, which costs a fraction of reading it by a format.
    """
    t = _col(c)
    iso = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    return F.when((F.length(t) == 8) & t.rlike(YYYYMMDD_PATTERN), iso.try_cast("date"))


def parse_day_month_year(c: str | Column) -> Column:
    """``d.M.yyyy`` with one- or two-digit day and month, else NULL."""
    return _parsed(c, True, DAY_MONTH_YEAR_PATTERN, "try_to_date({t}, 'd.M.yyyy')",
                   lambda t: F.try_to_date(t, "d.M.yyyy"))


def parse_month_day_year(c: str | Column) -> Column:
    """English ``MMM d, yyyy`` (``Dec 31, 2019``), else NULL."""
    return _parsed(c, True, MONTH_DAY_YEAR_PATTERN, "try_to_date({t}, 'MMM d, yyyy')",
                   lambda t: F.try_to_date(t, "MMM d, yyyy"))


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def is_finite(c: str | Column) -> Column:
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
