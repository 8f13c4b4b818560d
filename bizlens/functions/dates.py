"""Time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"


def parse_utc_text(c: str | Column) -> Column:
    """Instant of a ``yyyy-MM-dd HH:mm:ss UTC`` string; NULL if malformed or an
    impossible calendar value (month 13, hour 25, 30 February)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(UTC_TEXT_PATTERN),
                  F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss z")))


def utc_date_of_text(c: str | Column, parsed: Column) -> Column:
    """UTC calendar date of a ``yyyy-MM-dd HH:mm:ss UTC`` string that parsed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(parsed.isNotNull(), F.to_date(F.substring(col, 1, 10)))


def month_start(date_col: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date_col, "month")


def month_name(date_col: Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(date_col, "MMMM")
