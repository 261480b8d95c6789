"""Date and time expressions: durations, ages and calendar parts.

Timestamps are instants; the helpers that cut them into days and hours do so
in UTC by arithmetic on epoch seconds, so results do not change with the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Day lengths of the two age rules: trip age uses 365-day years, signup age
# uses 365.25-day years. Neither is calendar age.
TRIP_AGE_YEAR_DAYS = 365.0
SIGNUP_AGE_YEAR_DAYS = 365.25


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str) -> dt.date:
    """A Python date from a date or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of an instant, 0-23."""
    seconds = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes between two instants.

    Each end is cut to whole epoch seconds first; the difference in seconds
    is divided by 60 and rounded with halves away from zero (150 s -> 3,
    -30 s -> -1). Negative and zero durations are kept.
    """
    seconds = F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    return F.round(seconds / 60.0, 0).cast("double")


def whole_years(start: Column | str, end: Column | str, year_days: float) -> Column:
    """``floor(days from start to end / year_days)`` as an int."""
    days = F.datediff(_col(end), _col(start))
    return F.floor(days / F.lit(float(year_days))).cast("int")


def age_as_of(birthday: Column | str, as_of: dt.date | str) -> Column:
    """Age in whole 365-day years on the given date."""
    return whole_years(birthday, F.lit(as_date(as_of)), TRIP_AGE_YEAR_DAYS)


def age_at_event(birthday: Column | str, event: Column | str) -> Column:
    """Age in whole 365.25-day years on the event date."""
    return whole_years(birthday, event, SIGNUP_AGE_YEAR_DAYS)


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd``."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name(d: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(d), "EEEE")


def day_of_week(d: Column | str) -> Column:
    """Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(_col(d))


def iso_day_of_week(d: Column | str) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def weekday_flag(d: Column | str) -> Column:
    """``Y`` Monday to Friday, else ``N``."""
    return F.when(F.weekday(_col(d)) < 5, F.lit("Y")).otherwise(F.lit("N"))


def month_end_flag(d: Column | str) -> Column:
    """``Y`` on the last day of a month, else ``N``."""
    c = _col(d)
    return F.when(c == F.last_day(c), F.lit("Y")).otherwise(F.lit("N"))


def fiscal_year(d: Column | str, start_month: int) -> Column:
    """Year in which the fiscal year starting in ``start_month`` ends."""
    shift = (13 - start_month) % 12
    return F.year(F.add_months(_col(d), shift)).cast("int")


def fiscal_month(d: Column | str, start_month: int) -> Column:
    """Position 1-12 of the month within a fiscal year starting in ``start_month``."""
    return (F.pmod(F.month(_col(d)) - start_month, F.lit(12)) + 1).cast("int")
