"""Dates, periods and month-ends.

A *period* is the integer ``yyyyMM`` of a month; its *cut* is the month's last
day.  Instants are stored in UTC; business dates are the local day, by default
UTC-5 (the lender's zone has no daylight saving time).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditflow.functions.common import as_col

# Offset of the local business day from UTC, in hours.
LOCAL_UTC_OFFSET_HOURS = -5

# Month names used in Spanish-language reports, January first.
SPANISH_MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio",
                  "agosto", "septiembre", "octubre", "noviembre", "diciembre"]


def local_date(ts, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Local business date of a UTC instant (null stays null)."""
    c = as_col(ts)
    return F.to_date(c + F.expr(f"INTERVAL {int(offset_hours)} HOURS"))


def period_of(d) -> Column:
    """``yyyyMM`` integer of a date."""
    c = as_col(d)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def month_start(d) -> Column:
    return F.trunc(as_col(d), "MM")


def month_end(d) -> Column:
    return F.last_day(as_col(d))


def period_start(period) -> Column:
    """First day of the month of a ``yyyyMM`` integer."""
    p = as_col(period)
    return F.make_date(F.floor(p / 100).cast("int"), (p % 100).cast("int"), F.lit(1))


def period_cut(period) -> Column:
    """Month-end of a ``yyyyMM`` integer."""
    return F.last_day(period_start(period))


def add_periods(period, months: int) -> Column:
    """``yyyyMM`` shifted by a number of months."""
    return period_of(F.add_months(period_start(period), months))


def previous_cut(d) -> Column:
    """Month-end before the month of ``d``."""
    return F.date_sub(F.trunc(as_col(d), "MM"), 1)


def latest_cut_on_or_before(d) -> Column:
    """Period of the latest month-end that is on or before date ``d``."""
    c = as_col(d)
    return F.when(c == F.last_day(c), period_of(c)).otherwise(period_of(previous_cut(c)))


def spanish_month(d) -> Column:
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.element_at(names, F.month(as_col(d)))


def working_day_number(day, holidays=()) -> Column:
    """Running number of the last working day up to ``day``: Monday to Friday except ``holidays`` (dates).

    The working days after one date up to another are the difference of their numbers."""
    days = F.unix_date(as_col(day)) + 3  # from Monday, 1969-12-29
    number = F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))
    for holiday in {h for h in holidays if h.weekday() < 5}:
        number = number - (as_col(day) >= F.lit(holiday)).cast("int")
    return number.cast("int")
