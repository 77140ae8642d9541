"""Calendar labels and day arithmetic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_week(day) -> Column:
    """``%Y-%W`` label: Monday-based weeks, days before the first Monday are 00.

    Week number = (day_of_year + 6 - weekday) div 7 with Monday as weekday 0,
    which is not the ISO week of ``weekofyear``.
    """
    d = _col(day)
    week_no = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7))
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), week_no.cast("int")))


def month_label(day) -> Column:
    """``yyyy-MM`` acquisition cohort label."""
    return F.date_format(_col(day), "yyyy-MM")


def month_index(day) -> Column:
    """Months since year 0, for month offsets between two days."""
    d = _col(day)
    return F.year(d) * F.lit(12) + F.month(d)


def snapshot_day(as_of) -> Column:
    """A run's snapshot label: the day before the run date."""
    return F.date_sub(_col(as_of), 1)


def to_date_value(value) -> _dt.date:
    """A run date given as text or date, resolved once on the driver."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value).strip())


def date_lit(value) -> Column:
    """A run date as a literal, or a date column passed through."""
    if isinstance(value, Column):
        return value
    return F.lit(to_date_value(value))
