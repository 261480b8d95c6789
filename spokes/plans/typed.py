"""Typed ("gold") tables built from the raw text exports.

Typing removes no rows. Trips are the one exception by design: a trip is
kept once per rider row of the same ``rider_id``, so trips of unknown or
missing riders are dropped and a rider listed twice doubles its trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes import schemas
from spokes.functions.temporal import age_as_of, duration_minutes
from spokes.operators.columns import cast_columns

# Date at which rider ages are taken unless the caller passes another: the
# day after the last ride of the export period.
DEFAULT_AS_OF = dt.date(2022, 7, 1)


def type_riders(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Rider dimension: dates and membership typed, names and address untouched."""
    return cast_columns(raw.select(*schemas.RIDER_COLUMNS), schemas.RIDER_TYPES, strict)


def type_payments(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Payment fact: date typed, amount as exact ``decimal(12,2)`` money."""
    return cast_columns(raw.select(*schemas.PAYMENT_COLUMNS), schemas.PAYMENT_TYPES, strict)


def type_stations(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Station dimension: coordinates as doubles."""
    return cast_columns(raw.select(*schemas.STATION_COLUMNS), schemas.STATION_TYPES, strict)


def type_trip_times(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Trip rows with start and end read as UTC instants; no rider join."""
    return cast_columns(raw.select(*schemas.TRIP_COLUMNS), schemas.TRIP_TYPES, strict)


def build_trips(
    raw_trips: DataFrame,
    riders: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Trip fact: typed times, whole-minute duration and rider age on ``as_of``.

    ``riders`` is the typed rider table. The inner join on ``rider_id``
    drops trips whose rider is null or unknown and repeats a trip for every
    rider row that shares its id. Spark picks the join strategy: a rider
    table under the broadcast threshold is broadcast at run time, a larger
    one is shuffled, and adaptive execution splits a skewed rider partition.

    The join key is derived from ``rider_id``. Grouping by rider afterwards
    then has an exchange of its own, behind a partial aggregate. If it reused
    the join's partitioning, Spark could not split a busy rider's partition.
    """
    key = F.concat(F.lit("r"), F.col("rider_id"))
    trips = type_trip_times(raw_trips, strict).withColumn("_rider", key)
    birthdays = riders.select(key.alias("_rider"), "birthday_date")
    joined = trips.join(birthdays, on="_rider", how="inner")
    return joined.select(
        *[F.col(c) for c in schemas.TRIP_COLUMNS],
        duration_minutes("started_at", "ended_at").alias("trip_duration_min"),
        age_as_of("birthday_date", as_of).alias("rider_age"),
    )
