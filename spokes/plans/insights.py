"""Operational views of the trip fact: dock flows, duration bins, sketches.

All are single aggregates over the typed trips with no calendar filter
unless stated; partial aggregation folds the busiest dock map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.numeric import total
from spokes.functions.temporal import utc_date, utc_hour

HISTOGRAM_BIN_MINUTES = 5
HISTOGRAM_LAST_BIN = 120

# log2 of the register count of the distinct-count sketch (Apache DataSketches
# HLL). At 2^14 registers the relative standard error is about 0.8%, and small
# groups are counted in the sketch's list mode, which is practically exact.
DISTINCT_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: str) -> F.Column:
    """Estimated number of distinct non-null values, as a double.

    The sketch is built per task and merged across tasks, so no group's
    values are ever gathered in one place. Sketches pass over empty text, so
    each value gets a letter in front.
    """
    value = F.concat(F.lit("v"), F.col(col).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, DISTINCT_LG_K)).cast("double")


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net bikes gained per station and UTC day.

    Each trip contributes a departure at its start dock and day and an
    arrival at its end dock and day; both are stacked and summed in one
    aggregate.
    """
    moves = trips.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    utc_date("started_at").alias("day"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    utc_date("ended_at").alias("day"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ).alias("m")
    ).select("m.*")
    agg = (
        moves.filter(F.col("station_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("station_id", "day")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    )
    return agg.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def station_hourly_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net bikes per dock, UTC day and hour, with the day's running balance.

    ``running_net`` adds up ``net_flow`` over the hours of the same dock and
    day, so a dispatcher can see when a dock runs empty or full. The window
    runs over the hourly aggregate, at most 24 rows per dock and day.
    """
    moves = trips.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    utc_date("started_at").alias("day"),
                    utc_hour("started_at").alias("hour"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    utc_date("ended_at").alias("day"),
                    utc_hour("ended_at").alias("hour"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ).alias("m")
    ).select("m.*")
    hourly = (
        moves.filter(F.col("station_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("station_id", "day", "hour")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    )
    day_so_far = (
        Window.partitionBy("station_id", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    )
    return hourly.withColumn("running_net", F.sum("net_flow").over(day_so_far).cast("bigint"))


def duration_bin(minutes: F.Column) -> F.Column:
    """Five-minute bin start; all negative trips in -5, two hours or more in 120."""
    b = (F.floor(minutes / HISTOGRAM_BIN_MINUTES) * HISTOGRAM_BIN_MINUTES).cast("int")
    return (
        F.when(minutes < 0, F.lit(-HISTOGRAM_BIN_MINUTES))
        .when(minutes >= HISTOGRAM_LAST_BIN, F.lit(HISTOGRAM_LAST_BIN))
        .otherwise(b)
    )


def trip_duration_histogram(trips: DataFrame) -> DataFrame:
    """Trips per five-minute duration bin."""
    d = F.col("trip_duration_min")
    return (
        trips.filter(d.isNotNull())
        .groupBy(duration_bin(d).alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("bin_start")
    )


def station_flows(trips: DataFrame) -> DataFrame:
    """Trips and minutes for every (start, end) station pair present."""
    pairs = trips.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    return pairs.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trip_count"), total("trip_duration_min").alias("total_minutes")
    )


def approx_active_riders_by_month(trips: DataFrame) -> DataFrame:
    """Estimated distinct riders per UTC start month (HLL sketch)."""
    dated = trips.filter(F.col("started_at").isNotNull()).withColumn("_d", utc_date("started_at"))
    return dated.groupBy(F.year("_d").alias("year"), F.month("_d").alias("month")).agg(
        distinct_estimate("rider_id").alias("active_riders")
    )


def approx_distinct_riders_by_station(trips: DataFrame) -> DataFrame:
    """Estimated distinct riders and exact trips per start station."""
    return (
        trips.filter(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id")
        .agg(
            distinct_estimate("rider_id").alias("distinct_riders"),
            F.count(F.lit(1)).alias("trip_count"),
        )
    )


def approx_median_minutes_by_weekday(trips_enriched: DataFrame) -> DataFrame:
    """Approximate median trip duration per weekday (Greenwald-Khanna sketch)."""
    d = F.col("trip_duration_min")
    return (
        trips_enriched.filter(d.isNotNull())
        .groupBy("day_of_week")
        .agg(F.percentile_approx(d, 0.5, QUANTILE_ACCURACY).cast("double").alias("median_minutes"))
        .orderBy("day_of_week")
    )
