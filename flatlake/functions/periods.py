"""Parsing and arithmetic of the two period grains: months and days.

Months arrive as ``yyyy-MM`` text and days as ``yyyy-MM-dd`` text. Feeds are
dirty, so parsers return NULL for anything that is not a real period instead of
failing the job (Spark 4 runs with ANSI mode on).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lenient month: four-digit year, '-', month 1-12 in one or two digits.
LOOSE_MONTH = r"^[0-9]{4}-(0?[1-9]|1[0-2])\z"
# A strict month text: two-digit month 01-12.
STRICT_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# A strict day text.
STRICT_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_month(text: Column) -> Column:
    """First day of the month for ``yyyy-M`` or ``yyyy-MM`` text, else NULL.

    ``'2019-5'`` gives 2019-05-01; ``'2020/07'``, ``''`` and ``'2023-13'`` give NULL.
    """
    year, month = F.substring(text, 1, 4).try_cast("int"), F.substring(text, 6, 2).try_cast("int")
    return F.when(text.rlike(LOOSE_MONTH), F.make_date(year, month, F.lit(1)))


def is_strict_month(text: Column) -> Column:
    """True when the text is a ``yyyy-MM`` month with a two-digit month 01-12."""
    return F.coalesce(text.rlike(STRICT_MONTH), F.lit(False))


def parse_day(text: Column) -> Column:
    """The date of ``yyyy-MM-dd`` text (surrounding spaces ignored) if it is a
    real calendar day, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(STRICT_DAY), F.try_to_date(t, "yyyy-MM-dd"))


def month_text(d: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(d, "yyyy-MM")


def day_text(d: Column) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return F.date_format(d, "yyyy-MM-dd")


def month_start(value: str | dt.date | dt.datetime) -> dt.date:
    """First day of the month holding ``value`` (an ISO date or timestamp text)."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return dt.date(value.year, value.month, 1)


def as_timestamp(value: str | dt.date | dt.datetime) -> dt.datetime:
    """The instant of an ``as_of`` parameter (text, date or datetime), in UTC.

    The result is timezone-aware, so it denotes the same instant whatever the
    session or process time zone is.
    """
    if isinstance(value, dt.datetime):
        ts = value
    elif isinstance(value, dt.date):
        ts = dt.datetime(value.year, value.month, value.day)
    else:
        ts = dt.datetime.fromisoformat(value)
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def months_between_whole(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")
