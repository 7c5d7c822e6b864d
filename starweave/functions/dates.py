"""Calendar expressions.

The calendar dimension has one row per day of a fixed span; its ``TimeKey``
is the number of days since the first day, and the sentinel row (key -1,
9999-12-31) stands for unknown or out-of-span dates.  Because the key is
arithmetic, a fact row's date key is computed from the date itself rather than
looked up with a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The span the calendar covers, and the sentinel row's key and date.
CALENDAR_START = dt.date(1996, 1, 1)
CALENDAR_END = dt.date(1998, 12, 31)
UNKNOWN_DATE_KEY = -1
UNKNOWN_DATE = dt.date(9999, 12, 31)


def date_key(ts: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """TimeKey of the date part of a timestamp; -1 when NULL or outside the calendar."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    inside = d.between(F.lit(start), F.lit(end))
    return (
        F.when(inside, F.datediff(d, F.lit(start)))
        .otherwise(F.lit(UNKNOWN_DATE_KEY))
        .cast("int")
    )


def date_of_key(key: Column | str, start: dt.date = CALENDAR_START) -> Column:
    """The calendar date of a TimeKey; NULL for the unknown date."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k != UNKNOWN_DATE_KEY, F.date_add(F.lit(start), k))


def week_of_year_us(d: Column) -> Column:
    """Week number with weeks starting on Sunday and 1 January in week 1 (1 to 54)."""
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("smallint")


def day_name(d: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name."""
    return F.date_format(d, "MMMM")
