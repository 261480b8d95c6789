"""The generated calendar dimension: one row per day between two dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions import temporal as T

# Bounds of the published calendar, both inclusive.
CALENDAR_START = dt.date(2013, 2, 1)
CALENDAR_END = dt.date(2022, 2, 1)

# Calendars longer than this are not broadcast to every task.
MAX_BROADCAST_DAYS = 200_000


def calendar_days(start: dt.date | str, end: dt.date | str) -> int:
    """Number of days in the calendar, both ends included."""
    s, e = T.as_date(start), T.as_date(end)
    if e < s:
        raise ValueError(f"calendar end {e} is before its start {s}")
    return (e - s).days + 1


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One ``calendar_date`` row per day from ``start`` to ``end`` inclusive."""
    n = calendar_days(start, end)
    s = T.as_date(start)
    return spark.range(0, n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("calendar_date"))


def build_calendar(
    spark: SparkSession, start: dt.date | str = CALENDAR_START, end: dt.date | str = CALENDAR_END
) -> DataFrame:
    """The 18-column calendar, one row per day, in date order.

    Fiscal years are named by the year in which they end: October-September
    and July-June.
    """
    d = F.col("calendar_date")
    return date_spine(spark, start, end).select(
        T.date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).alias("year"),
        T.month_name(d).alias("month_name"),
        F.month(d).alias("month"),
        T.day_name(d).alias("day_name"),
        T.day_of_week(d).alias("day_of_week"),
        T.iso_day_of_week(d).alias("iso_day_of_week"),
        T.weekday_flag(d).alias("is_weekday"),
        F.dayofmonth(d).alias("day_of_month"),
        T.month_end_flag(d).alias("is_month_end"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"),
        F.quarter(d).alias("quarter"),
        T.fiscal_year(d, 10).alias("fiscal_year_oct"),
        T.fiscal_month(d, 10).alias("fiscal_month_oct"),
        T.fiscal_year(d, 7).alias("fiscal_year_jul"),
        T.fiscal_month(d, 7).alias("fiscal_month_jul"),
    )


class Calendar:
    """A calendar frame together with its bounds and its proven row count.

    The row count is known from the bounds without running a job, which is
    what allows the calendar to be broadcast safely.
    """

    def __init__(self, frame: DataFrame, start: dt.date | str, end: dt.date | str):
        self.frame = frame
        self.start = T.as_date(start)
        self.end = T.as_date(end)
        self.days = calendar_days(self.start, self.end)

    @classmethod
    def generate(
        cls, spark: SparkSession, start: dt.date | str = CALENDAR_START, end: dt.date | str = CALENDAR_END
    ) -> "Calendar":
        return cls(build_calendar(spark, start, end), start, end)

    def lookup(self, *columns: str) -> DataFrame:
        """``calendar_date`` plus the given columns, broadcast when the size bound allows."""
        cols = self.frame.select("calendar_date", *columns)
        return F.broadcast(cols) if self.days <= MAX_BROADCAST_DAYS else cols

    def contains(self, d: Column) -> Column:
        """Predicate: the date lies within the calendar bounds."""
        return d.between(F.lit(self.start), F.lit(self.end))

    def position(self, d: Column) -> Column:
        """``before``, ``inside``, ``after`` or ``no_date`` for a date column."""
        return (
            F.when(d.isNull(), F.lit("no_date"))
            .when(d < F.lit(self.start), F.lit("before"))
            .when(d > F.lit(self.end), F.lit("after"))
            .otherwise(F.lit("inside"))
        )
