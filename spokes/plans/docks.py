"""Docks on the map: trip distances, the public trip files, and the departures to expect."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions.temporal import as_date, utc_date
from spokes.plans.typed import type_riders, type_stations, type_trip_times
from spokes.plans.warehouse import GOLD, Warehouse, with_start_month
from spokes.sources.storage import current_generation

EARTH_RADIUS_KM = 6371.0
OPEN_TRIPS = "open_trips"

#: Days that a forecast covers, and days of departures that it learns a dock's level and week from.
FORECAST_DAYS, LEVEL_DAYS, WEEK_DAYS = 28, 28, 84
#: Departures on a weekday that a dock needs before its own week counts as much as that of all docks.
WEEK_PRIOR = 200.0


def great_circle_km(lat: str, long: str, other_lat: str, other_long: str) -> Column:
    """Distance of two points in degrees on a sphere with the Earth's radius, the same both ways."""
    half = [F.pow(F.sin(F.radians(F.abs(F.col(a) - F.col(b))) / 2), 2) for a, b in ((lat, other_lat), (long, other_long))]
    chord = half[0] + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half[1]
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def dock_positions(stations: DataFrame) -> DataFrame:
    """The position of each dock whose usable rows all agree on it: station_id, lat and long.

    A row is usable if both coordinates are in range and not 0, which stands for a missing one.
    """
    usable = stations.filter("station_lat between -90 and 90 and station_long between -180 and 180 and station_lat != 0 and station_long != 0")
    ends = [f(name).alias(f"{kind}_{name}") for name in ("station_lat", "station_long") for kind, f in (("low", F.min), ("high", F.max))]
    agreed = usable.groupBy("station_id").agg(*ends).filter("low_station_lat = high_station_lat and low_station_long = high_station_long")
    return agreed.select("station_id", F.col("low_station_lat").alias("lat"), F.col("low_station_long").alias("long"))


def trip_distances(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Typed trips with the distance between their docks and the mean speed over it.

    The distance is null if a dock or its position is unknown. The speed is null
    too then, and if the trip has no positive duration.
    """
    positions = dock_positions(stations)
    for end in ("start", "end"):
        named = positions.select(*[F.col(c).alias(f"{end}_{c}") for c in positions.columns])
        trips = trips.join(named, f"{end}_station_id", "left")
    distance = great_circle_km("start_lat", "start_long", "end_lat", "end_long")
    speed = F.when(F.col("trip_duration_min") > 0, F.col("distance_km") / F.col("trip_duration_min") * 60)
    kept = ["trip_id", "rideable_type", "start_station_id", "end_station_id", "trip_duration_min"]
    return trips.select(*kept, distance.alias("distance_km")).withColumn("speed_kmh", speed)


def open_trips(raw_trips: DataFrame, raw_riders: DataFrame, raw_stations: DataFrame) -> DataFrame:
    """Trips for the public: docks with name and position, the rider only as member or casual.

    Each different trip row of a known rider with a valid start has one row. A
    dock listed more than once gives the first row by name, latitude and
    longitude. A rider counts as a member if any of their rows says so.
    """
    member = F.coalesce(F.bool_or("is_member"), F.lit(False))
    riders = type_riders(raw_riders).groupBy("rider_id").agg(F.when(member, "Member").otherwise("Casual").alias("relation_type"))
    trips = type_trip_times(raw_trips.distinct()).filter("started_at is not null").join(riders, "rider_id").drop("rider_id")
    fields = ["station_name", "station_lat", "station_long"]
    order = F.struct(*[x for name in fields for x in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    docks = type_stations(raw_stations).groupBy("station_id").agg(F.min(order).alias("dock"))
    for end in ("start", "end"):
        named = docks.select(F.col("station_id").alias(f"{end}_station_id"), *[F.col(f"dock.{name}").alias(f"{end}_{name}") for name in fields])
        trips = trips.join(named, f"{end}_station_id", "left")
    ends = [F.col(f"{end}_{old}").alias(f"{end}_{new}") for end in ("start", "end") for old, new in (("station_id", "station_id"), ("station_name", "station_name"), ("station_lat", "lat"), ("station_long", "long"))]
    return trips.select("trip_id", "rideable_type", "started_at", "ended_at", *ends, "relation_type")


def publish_open_trips(warehouse: Warehouse, trips: DataFrame, months: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Write the public trips in a folder for each start year and month; returns the stored table.

    Without ``months`` all months are published anew. With (year, month) pairs,
    only those are replaced in the files as they stand.
    """
    by_month = with_start_month(trips).hint("rebalance", F.col("start_year"), F.col("start_month"))
    folders = ["start_year", "start_month"]
    path = current_generation(warehouse.spark, warehouse.table_dir(GOLD, OPEN_TRIPS)) if months else None
    if path is None:
        path = warehouse.publish(by_month, GOLD, OPEN_TRIPS, partition_by=folders)
    else:
        wanted = F.struct(*folders).isin([F.struct(F.lit(year), F.lit(month)) for year, month in months])
        by_month.filter(wanted).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)
    return warehouse.load(path, by_month.schema).select(*trips.columns)


def forecast_departures(trips: DataFrame, first_day: dt.date | str) -> DataFrame:
    """Expected departures of each dock on each of the 28 days from ``first_day`` on.

    Only trips started before that day count. A dock's level is its mean over the
    last four weeks, times the change of all docks between the halves of these
    weeks: half of what that trend would give. Its week is the share of each weekday in the departures of
    the last twelve weeks, drawn towards the week of all docks where it has few.
    """
    first = as_date(first_day)
    age = F.datediff(F.lit(first), "day")
    past = trips.select(F.col("start_station_id").alias("station_id"), utc_date("started_at").alias("day")).filter((F.col("day") < F.lit(first)) & F.col("station_id").isNotNull())
    counts = past.groupBy("station_id", F.when(age <= WEEK_DAYS, F.weekday("day")).alias("weekday")).agg(
        F.count("*").alias("n"), F.count_if(age <= LEVEL_DAYS).alias("recent")
    )
    levels = counts.groupBy("station_id").agg((F.sum("recent") / LEVEL_DAYS).alias("level"), F.sum(F.when(F.col("weekday").isNotNull(), F.col("n"))).alias("total"))
    week = counts.filter("weekday is not null").groupBy("weekday").agg(F.sum("n").alias("all"))
    # seven rows at most
    shares = {row["weekday"]: row["all"] for row in week.collect()}
    whole = sum(shares.values()) or 1
    half = LEVEL_DAYS // 2
    trend = past.filter(age <= LEVEL_DAYS).agg(F.count_if(age <= half).alias("late"), F.count_if(age > half).alias("early")).first()
    change = (trend["late"] + half) / (trend["early"] + half)
    days = [first + dt.timedelta(days=k) for k in range(FORECAST_DAYS)]
    ahead = F.explode(F.array(*[F.struct(F.lit(day).alias("day"), F.lit(day.weekday()).alias("weekday"), F.lit(shares.get(day.weekday(), 0) / whole if shares else 1 / 7).alias("share")) for day in days]))
    rows = levels.select("*", ahead.alias("ahead")).select("station_id", "level", "total", "ahead.*")
    own = counts.filter("weekday is not null").select("station_id", "weekday", "n")
    prior = 7 * WEEK_PRIOR
    share = (F.coalesce("n", F.lit(0)) + prior * F.col("share")) / (F.coalesce("total", F.lit(0)) + prior)
    return rows.join(own, ["station_id", "weekday"], "left").select("station_id", "day", (F.col("level") * change * 7 * share).alias("predicted_departures"))
