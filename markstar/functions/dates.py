"""Calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(c) -> Column:
    """ISO day of week: 1 = Monday ... 7 = Sunday."""
    return F.weekday(_col(c)) + 1


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def years_before(day: dt.date, years: int) -> dt.date:
    """The same calendar day ``years`` earlier (29 February falls back to the 28th)."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)
