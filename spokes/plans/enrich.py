"""Facts joined to the calendar (and payments to riders) for reporting.

The calendar is a dimension of a few thousand rows whose size is known from
its bounds, so it is broadcast; the fact is never shuffled for this join.
Rows dated outside the calendar, or with no date, are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokes import schemas
from spokes.functions.temporal import age_at_event, utc_date, utc_hour
from spokes.plans.calendar import Calendar

TRIP_CALENDAR_COLUMNS = ("day_of_week", "day_name")
PAYMENT_CALENDAR_COLUMNS = ("year", "quarter", "month", "month_name")


def _with_calendar(df: DataFrame, date_col: str, calendar: Calendar, columns: Sequence[str]) -> DataFrame:
    """Inner join with the broadcast calendar; it alone drops undated and out-of-range rows.

    No separate range filter is added: Spark would push it below the
    projection and evaluate the date expression once more per row.
    """
    lookup = calendar.lookup(*columns)
    joined = df.join(lookup, df[date_col] == lookup["calendar_date"], "inner")
    return joined.drop(lookup["calendar_date"])


def enrich_trips(trips: DataFrame, calendar: Calendar, extra: Sequence[str] = ()) -> DataFrame:
    """Typed trips plus start date, weekday number and name, and start hour.

    Only trips whose UTC start date lies in the calendar are kept; every
    gold column is kept unchanged and repeated rows stay repeated. ``extra``
    names more calendar columns to attach (for example ``is_weekday``).
    """
    columns = tuple(TRIP_CALENDAR_COLUMNS) + tuple(c for c in extra if c not in TRIP_CALENDAR_COLUMNS)
    dated = trips.withColumn("start_date", utc_date("started_at"))
    joined = _with_calendar(dated, "start_date", calendar, columns)
    return joined.select(
        *schemas.GOLD_TRIP_COLUMNS,
        "start_date",
        *TRIP_CALENDAR_COLUMNS,
        utc_hour("started_at").alias("start_hour"),
        *[c for c in columns if c not in TRIP_CALENDAR_COLUMNS],
    )


def enrich_payments(
    payments: DataFrame, calendar: Calendar, riders: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Payments plus calendar parts and the paired rider's age at account start.

    A payment is kept once per rider row with its ``rider_id`` (exact text)
    and only if its date lies in the calendar. ``age_at_account_start`` uses
    365.25-day years; ``is_member`` is the paired rider row's flag.
    """
    columns = tuple(PAYMENT_CALENDAR_COLUMNS) + tuple(c for c in extra if c not in PAYMENT_CALENDAR_COLUMNS)
    dated = _with_calendar(payments, "payment_date", calendar, columns)
    accounts = riders.select(
        "rider_id",
        age_at_event("birthday_date", "account_start_date").alias("age_at_account_start"),
        "is_member",
    )
    joined = dated.join(accounts, on="rider_id", how="inner")
    return joined.select(
        *schemas.PAYMENT_COLUMNS,
        *PAYMENT_CALENDAR_COLUMNS,
        "age_at_account_start",
        "is_member",
        *[c for c in columns if c not in PAYMENT_CALENDAR_COLUMNS],
    )
