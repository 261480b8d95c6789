"""Journeys: rides that a rider takes in close succession, changing bikes on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.temporal import utc_date
from spokes.plans.typed import type_trip_times

GAP_MINUTES = 30


def _merged_spans(spans: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Add ``opened``: the start of the run of close spans that a span belongs to.

    Spans have ``begin`` and ``finish``. One opens a new run if it begins more
    than the gap after the latest finish so far.
    """
    order = Window.partitionBy(*keys).orderBy("begin")
    latest = F.max("finish").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.lag("latest").over(order)
    gap = F.expr(f"interval {int(gap_minutes)} minutes")
    opens = before.isNull() | (F.col("begin") > before + gap)
    marked = spans.withColumn("latest", latest).withColumn("opens", F.when(opens, F.col("begin")))
    return marked.withColumn("opened", F.last("opens", ignorenulls=True).over(order)).drop("latest", "opens")


def rider_journeys(raw_trips: DataFrame, raw_riders: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per journey of a known rider, with its true origin and destination.

    A trip belongs to the current journey if it starts no later than the gap
    after the latest end in it so far. Trips without both times, or that end
    before they start, are left out, and exact repeats count once. Equal starts
    and equal ends go to the smallest trip id, then to the smallest dock.

    Trips are first joined into runs within each day. Only these runs are then
    joined over the days of a rider, so that a very busy rider's trips spread
    over tasks. Trips are dealt out once, by rider and day: journeys within a day,
    which are nearly all, are measured where their trips lie. Repeats change no
    minimum, maximum or distinct count, so they need no step of their own.
    """
    known = raw_riders.select("rider_id").distinct()
    day = ["rider_id", "day"]
    trips = type_trip_times(raw_trips).filter("rider_id is not null and ended_at >= started_at").drop("rideable_type")
    trips = trips.withColumn("day", utc_date("started_at")).filter("day is not null").repartition(*day)
    spans = trips.withColumns({"begin": F.col("started_at"), "finish": F.col("ended_at")})
    daily = _merged_spans(spans, day, gap_minutes)
    runs = daily.groupBy(*day, F.col("opened").alias("begin")).agg(F.max("finish").alias("finish"))
    journeys = _merged_spans(runs.join(known, "rider_id", "left_semi"), ["rider_id"], gap_minutes)
    whole = Window.partitionBy("rider_id", "opened")
    place = F.struct(F.col("opened").alias("journey_start"), (F.min("day").over(whole) < F.max("day").over(whole)).alias("overnight"))
    journeys = journeys.select(*day, F.struct("begin", place.alias("journey")).alias("run")).repartition(*day)
    journeys = journeys.groupBy(*day).agg(F.map_from_entries(F.collect_list("run")).alias("journeys"))
    placed = daily.join(journeys, day).withColumn("journey", F.col("journeys")[F.col("opened")]).select("*", "journey.*")

    def first_dock(order: F.Column, dock: str) -> F.Column:
        return F.min(F.struct(order.alias("at"), F.col("trip_id"), F.col(dock).isNull().alias("empty"), F.col(dock).alias("dock")))["dock"]

    def measured(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "journey_start").agg(
            F.max("ended_at").alias("journey_end"),
            F.count_distinct("trip_id").alias("trip_count"),
            first_dock(F.col("started_at"), "start_station_id").alias("start_station_id"),
            first_dock(-F.unix_micros("ended_at"), "end_station_id").alias("end_station_id"),
        )

    return measured(placed.filter("not overnight"), *day).drop("day").unionByName(measured(placed.filter("overnight"), "rider_id"))
