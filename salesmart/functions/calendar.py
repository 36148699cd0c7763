"""Calendar expressions over a date column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """yyyyMMdd integer key of a date; NULL for a NULL date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_day_of_week(d: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(d)) + 1).cast("int")


def month_index(d: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1): consecutive months differ by 1."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def in_year(d: Column | str, year: int) -> Column:
    """Half-open range test for one calendar year.

    Written as a range rather than ``year(d) = y`` so that the predicate is
    pushed into the Parquet scan.
    """
    d = _col(d)
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))
