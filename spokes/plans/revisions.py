"""How reported figures changed while late and corrected trips came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes import schemas
from spokes.functions.temporal import duration_minutes, utc_date
from spokes.operators.columns import cast_columns
from spokes.plans.calendar import Calendar

EXPORT = "export"


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def trip_versions(raw_trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every state of each trip at the end of a month, with the months in which it held.

    ``since`` is the month of delivery (0 for the export) and ``until`` the month
    in which a newer record replaced it, or null. Months count from year 0.
    """
    fields = [c for c in schemas.TRIP_COLUMNS if c != "trip_id"]
    month = _month_number(utc_date(schemas.DELIVERED_AT))
    newest = deliveries.groupBy("trip_id", month.alias("since")).agg(F.max(F.struct(schemas.DELIVERED_AT, *fields)).alias("trip"))
    replaced = F.lead("since").over(Window.partitionBy("trip_id").orderBy("since"))
    later = newest.select("trip_id", *[F.col(f"trip.{c}") for c in fields], "since", replaced.alias("until"))
    first = deliveries.groupBy("trip_id").agg(F.min(month).alias("until"))
    exported = raw_trips.select(*schemas.TRIP_COLUMNS).distinct().withColumn("since", F.lit(0)).join(first, "trip_id", "left")
    return exported.unionByName(later)


def ride_time_revisions(raw_trips: DataFrame, deliveries: DataFrame, raw_riders: DataFrame, calendar: Calendar) -> DataFrame:
    """The monthly ride report as it stood after the export and after each month with deliveries.

    ``known_by`` is ``export`` or the month of delivery, ``YYYY-MM``. A report made
    in a month leaves out the months after it. Each trip state is counted once, when it comes and when
    it is replaced, so the work doesn't grow with the number of reports.
    """
    day = utc_date("started_at")
    trips = cast_columns(trip_versions(raw_trips, deliveries), schemas.TRIP_TYPES).filter(calendar.contains(day))
    changes = F.explode(F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign"))))
    minutes = F.coalesce(duration_minutes("started_at", "ended_at"), F.lit(0.0))
    states = trips.select("rider_id", "trip_id", _month_number(day).alias("start_month"), minutes.alias("minutes"), changes.alias("x")).filter("x.month is not null")
    # Trips are folded by rider before they meet the rider rows, each of which counts them once.
    by_rider = states.groupBy("rider_id", "start_month", F.col("x.month").alias("changed")).agg(
        F.sum("x.sign").alias("rows"), F.sum(F.when(F.col("trip_id").isNotNull(), F.col("x.sign")).otherwise(0)).alias("trips"), F.sum(F.col("x.sign") * F.col("minutes")).alias("minutes")
    )
    listed = raw_riders.groupBy("rider_id").agg(F.count("*").alias("listed"))
    measures = ["rows", "trips", "minutes"]
    steps = by_rider.join(listed, "rider_id").groupBy("start_month", "changed").agg(*[F.sum(F.col(c) * F.col("listed")).alias(c) for c in measures])
    known = deliveries.agg(F.collect_set(_month_number(utc_date(schemas.DELIVERED_AT))).alias("months")).select(F.array_union(F.array(F.lit(0)), "months"))
    reports = steps.withColumn("known", known.scalar()).withColumn("known", F.explode("known")).filter("known >= changed")
    year = F.floor(F.col("known") / 12)
    label = F.when(F.col("known") == 0, EXPORT).otherwise(F.format_string("%04d-%02d", year, F.col("known") % 12 + 1))
    figures = reports.filter("known = 0 or start_month <= known").groupBy("known", "start_month").agg(*[F.sum(c).alias(c) for c in measures])
    return figures.filter("rows > 0").select(
        label.alias("known_by"),
        F.floor(F.col("start_month") / 12).cast("int").alias("year"),
        (F.col("start_month") % 12 + 1).cast("int").alias("month"),
        F.col("trips").alias("trip_count"),
        F.col("minutes").alias("total_minutes"),
    )
