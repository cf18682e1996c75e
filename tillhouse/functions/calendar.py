"""Calendar expressions for the date dimension and monthly grouping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_start(d: Column | str) -> Column:
    """First day of the month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "MM")


def date_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date; null for a null date."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def week_of_year_sunday(d: Column | str) -> Column:
    """Week number with weeks starting on Sunday, 0 before the first Sunday.

    This is ``%U`` of strftime; ISO ``weekofyear`` differs on about half the days.
    """
    d = F.col(d) if isinstance(d, str) else d
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def day_name(d: Column | str) -> Column:
    return F.date_format(F.col(d) if isinstance(d, str) else d, "EEEE")


def month_name(d: Column | str) -> Column:
    return F.date_format(F.col(d) if isinstance(d, str) else d, "MMMM")


def text_range_prefilter(c: Column | str, start: dt.date, end: dt.date) -> Column:
    """A pushable superset filter for ISO date *text* in [start, end].

    Every text that parses to a date in range starts with that date's
    ``yyyy-MM-dd``, so it sorts between the start text and the text of the
    day after the end. Parquet min/max statistics can then skip row groups
    before any parsing happens.
    """
    c = F.col(c) if isinstance(c, str) else c
    after_end = (end + dt.timedelta(days=1)).isoformat()
    return (c >= F.lit(start.isoformat())) & (c < F.lit(after_end))
