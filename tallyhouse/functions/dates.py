"""Date keys, validity bounds and strict date parsing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END_DATE = date(9999, 12, 31)
"""Sentinel ``valid_until`` value for the current version of a record."""

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def date_key(day: Column | str) -> Column:
    """Convert a date column to an integer yyyyMMdd key, preserving nulls."""
    return to_month_key(day) * 100 + F.dayofmonth(day)


def to_month_key(day: Column | str) -> Column:
    """Convert a date column to an integer yyyyMM key, preserving nulls."""
    return F.year(day) * 100 + F.month(day)


def date_key_to_date(date_id: Column | str) -> Column:
    """Convert a yyyyMMdd key column to a date, preserving nulls."""
    date_id = F.col(date_id) if isinstance(date_id, str) else date_id
    return F.make_date(
        (date_id / 10000).cast("int"),
        date_key_to_month_key(date_id) % 100,
        date_id % 100,
    )


def date_key_to_month_key(date_id: Column | str) -> Column:
    """Convert a yyyyMMdd key column to a yyyyMM key, preserving nulls."""
    return F.try_divide(date_id, F.lit(100)).cast("int")


def to_date_id(day: date) -> int:
    """Convert a Python date to a yyyyMMdd key, matching :func:`date_key`."""
    return day.year * 10000 + day.month * 100 + day.day


def from_date_id(date_id: int) -> date:
    """Convert a yyyyMMdd key to a Python date."""
    return date(date_id // 10000, date_id // 100 % 100, date_id % 100)


def parse_date(text: Column) -> Column:
    """Parse a strict year-month-day string with optional zero padding, returning null for anything else.

    A plain cast would also accept trailing text, surrounding whitespace and a bare year.
    """
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_unreadable_date(text: Column) -> Column:
    """Return whether ``text`` is non-null and rejected by :func:`parse_date`, including empty strings."""
    return text.isNotNull() & parse_date(text).isNull()
