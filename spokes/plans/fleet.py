"""Fleet size: how many bikes are out at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.temporal import SECONDS_PER_DAY
from spokes.plans.typed import type_trip_times

DAY_MICROS = SECONDS_PER_DAY * 1_000_000


def _day_number(micros: Column) -> Column:
    """Whole days since the epoch, exact for every timestamp."""
    return ((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int")


def bikes_in_use_by_day(raw_trips: DataFrame) -> DataFrame:
    """The most bikes out at one moment of each UTC day, when that was first so, and all hours of use.

    A bike is out from its start up to, but not including, its end. All rows of a
    trip id are one bike, so repeats and differing versions never count twice.
    Rows without both times, or that end before or when they start, don't count.

    Rides are cut at midnight first. Each bike and each day can then be worked out
    alone, and a day's window holds one row for each different moment in it.
    """
    times = type_trip_times(raw_trips).select("trip_id", F.unix_micros("started_at").alias("begin"), F.unix_micros("ended_at").alias("finish"))
    days = F.explode(F.sequence(_day_number(F.col("begin")), _day_number(F.col("finish") - 1)))
    midnight = F.col("day").cast("long") * DAY_MICROS
    pieces = times.filter("finish > begin").withColumn("day", days).select(
        "trip_id", "day", F.greatest("begin", midnight).alias("begin"), F.least("finish", midnight + DAY_MICROS).alias("finish")
    )
    # what a piece adds to the pieces of the same bike that begin before it
    earlier = Window.partitionBy("trip_id", "day").orderBy("begin", "finish").rowsBetween(Window.unboundedPreceding, -1)
    unseen = pieces.distinct().withColumn("begin", F.greatest("begin", F.max("finish").over(earlier))).filter("finish > begin")
    changes = F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("finish").alias("at"), F.lit(-1).alias("change"))))
    moments = unseen.select("day", changes.alias("x")).groupBy("day", "x.at").agg(F.sum("x.change").alias("change"))
    out = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    # every start counts against its time and every end for it, so their sum is the time between
    since_midnight = F.col("at") - midnight
    return moments.withColumn("out", out).groupBy("day").agg(
        F.max(F.struct("out", (-F.col("at")).alias("before"))).alias("peak"), F.sum(-F.col("change") * since_midnight).alias("used")
    ).select(
        F.date_from_unix_date("day").alias("day"),
        F.col("peak.out").alias("peak_bikes"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
        (F.col("used") / 3_600_000_000).alias("bike_hours"),
    )
