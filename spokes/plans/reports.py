"""Usage and revenue reports over the enriched facts.

Each report is one lazy plan: pruned scan, broadcast calendar join, partial
aggregate, one exchange on the group key, final aggregate. Labels such as
the weekday name are grouped together with their key instead of being
joined back. Results stay distributed until the caller acts on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions.numeric import (
    membership_label,
    minutes_to_hours,
    money_total,
    round_half_even,
    safe_ratio,
    thousands_label,
)
from spokes.operators.aggregates import minutes_by, revenue_by, ride_time, share_of_total
from spokes.operators.ordering import sort_ascending, sort_by_measure, top_k

TOP_STATIONS = 10

# ---------------------------------------------------------------- ride time


def ride_time_by_weekday(trips_enriched: DataFrame) -> DataFrame:
    """Minutes, trips and mean minutes per weekday, Sunday first."""
    agg = ride_time(trips_enriched, ["day_of_week", "day_name"])
    return sort_ascending(agg, "day_of_week")


def ride_time_by_hour(trips_enriched: DataFrame) -> DataFrame:
    """Minutes, trips and mean minutes per start hour; a trip counts in its start hour."""
    return sort_ascending(ride_time(trips_enriched, ["start_hour"]), "start_hour")


def ride_time_by_weekday_hour(trips_enriched: DataFrame) -> DataFrame:
    """Minutes, trips and mean minutes per weekday and start hour."""
    agg = ride_time(trips_enriched, ["day_of_week", "start_hour"])
    return sort_ascending(agg, "day_of_week", "start_hour")


def ride_time_by_weekday_flag(trips_enriched: DataFrame) -> DataFrame:
    """Weekdays (``Y``) against weekends (``N``); needs the calendar's ``is_weekday``."""
    return sort_ascending(ride_time(trips_enriched, ["is_weekday"]), "is_weekday")


def ride_time_by_year_month(trips_enriched: DataFrame) -> DataFrame:
    """Monthly series of minutes, trips and mean minutes by start date."""
    dated = trips_enriched.withColumns(
        {"year": F.year("start_date"), "month": F.month("start_date")}
    )
    return sort_ascending(ride_time(dated, ["year", "month"]), "year", "month")


def ride_time_by_rideable_type(trips_enriched: DataFrame) -> DataFrame:
    """Minutes, trips and mean minutes per bike type as stored; null types dropped."""
    return sort_ascending(ride_time(trips_enriched, ["rideable_type"]), "rideable_type")


def top_start_stations(trips_enriched: DataFrame, k: int = TOP_STATIONS) -> DataFrame:
    """The k start stations with the most ride time, ties by station id."""
    agg = minutes_by(trips_enriched, ["start_station_id"])
    top = top_k(agg, "total_minutes", k, "start_station_id")
    return top.select(
        "start_station_id", "total_minutes", minutes_to_hours("total_minutes", 2).alias("total_hours")
    )


def top_start_stations_named(
    trips_enriched: DataFrame, stations: DataFrame, k: int = TOP_STATIONS
) -> DataFrame:
    """``top_start_stations`` with the sorted distinct names each id has in the station list.

    The names are looked up for the k winners only, after the ranking.
    """
    top = top_start_stations(trips_enriched, k)
    names = (
        stations.filter(F.col("station_name").isNotNull())
        .groupBy("station_id")
        .agg(F.array_sort(F.collect_set("station_name")).alias("station_names"))
    )
    joined = top.join(names, top["start_station_id"] == names["station_id"], "left")
    out = joined.select(
        "start_station_id",
        F.coalesce(F.col("station_names"), F.array().cast("array<string>")).alias("station_names"),
        "total_minutes",
        "total_hours",
    )
    return sort_by_measure(out, "total_minutes", "start_station_id")


def ride_time_by_age(trips_enriched: DataFrame) -> DataFrame:
    """Minutes and hours for every rider age, largest total first."""
    agg = minutes_by(trips_enriched, ["rider_age"])
    out = agg.withColumn("total_hours", minutes_to_hours("total_minutes", 2))
    return sort_by_measure(out, "total_minutes", "rider_age")


def membership_measures(trips_enriched: DataFrame, riders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trip minutes and counts per rider and ``keys``, paired with each rider row's label.

    Pairing a trip with every rider row of its id only repeats additive
    measures, so trips are first folded per rider and key and only then
    joined to the riders, and the join compares two aggregates. The partial
    aggregate before the exchange folds most of a busy rider's trips.
    """
    per_rider = trips_enriched.groupBy("rider_id", *keys).agg(
        F.sum("trip_duration_min").alias("_minutes"), F.count("trip_id").alias("_trips")
    )
    paired = per_rider.join(riders.select("rider_id", "is_member"), on="rider_id", how="inner")
    return paired.withColumn("relation_type", membership_label("is_member"))


def _minutes_of_pairs() -> Column:
    return F.coalesce(F.sum("_minutes"), F.lit(0.0)).cast("double").alias("total_minutes")


def _trips_of_pairs() -> Column:
    return F.coalesce(F.sum("_trips"), F.lit(0)).cast("bigint").alias("trip_count")


def ride_time_by_membership(trips_enriched: DataFrame, riders: DataFrame) -> DataFrame:
    """Members against casual riders: minutes, whole hours and share of the hours."""
    agg = membership_measures(trips_enriched, riders, []).groupBy("relation_type").agg(_minutes_of_pairs())
    hours = agg.withColumn("total_hours", minutes_to_hours("total_minutes", 0))
    out = share_of_total(hours, "total_hours", "share_pct", 2)
    return sort_by_measure(out, "total_minutes", "relation_type")


def ride_time_by_membership_weekday(trips_enriched: DataFrame, riders: DataFrame) -> DataFrame:
    """Members against casual riders per weekday: minutes, trips and mean minutes."""
    paired = membership_measures(trips_enriched, riders, ["day_of_week"])
    agg = paired.groupBy("relation_type", "day_of_week").agg(_minutes_of_pairs(), _trips_of_pairs())
    out = agg.withColumn("avg_minutes", round_half_even(safe_ratio("total_minutes", "trip_count"), 2))
    return sort_ascending(out, "relation_type", "day_of_week")


def membership_share_by_year_month(trips_enriched: DataFrame, riders: DataFrame) -> DataFrame:
    """Members' percentage of ride minutes in each month of start date."""
    dated = trips_enriched.withColumns({"year": F.year("start_date"), "month": F.month("start_date")})
    paired = membership_measures(dated, riders, ["year", "month"])
    member = F.col("is_member").eqNullSafe(F.lit(True))
    minutes = F.col("_minutes")
    agg = paired.groupBy("year", "month").agg(
        F.coalesce(F.sum(F.when(member, minutes)), F.lit(0.0)).cast("double").alias("member_minutes"),
        F.coalesce(F.sum(F.when(~member, minutes)), F.lit(0.0)).cast("double").alias("casual_minutes"),
    )
    share = round_half_even(
        safe_ratio(F.col("member_minutes") * 100.0, F.col("member_minutes") + F.col("casual_minutes")), 2
    )
    return sort_ascending(agg.withColumn("member_share_pct", share), "year", "month")


# ---------------------------------------------------------------- revenue


def revenue_by_month(payments_enriched: DataFrame) -> DataFrame:
    """Revenue per month number, all years pooled, January first."""
    return sort_ascending(revenue_by(payments_enriched, ["month", "month_name"], places=2), "month")


def revenue_month_labels(payments_enriched: DataFrame) -> DataFrame:
    """``revenue_by_month`` with a thousands-separated two-decimal label."""
    monthly = revenue_by_month(payments_enriched)
    return monthly.withColumn("revenue_label", thousands_label("revenue", 2)).select(
        "month", "month_name", "revenue", "revenue_label"
    )


def revenue_by_quarter(payments_enriched: DataFrame) -> DataFrame:
    """Revenue per quarter, all years pooled."""
    return sort_ascending(revenue_by(payments_enriched, ["quarter"], places=2), "quarter")


def revenue_by_year(payments_enriched: DataFrame) -> DataFrame:
    """Revenue per calendar year."""
    return sort_ascending(revenue_by(payments_enriched, ["year"], places=2), "year")


def revenue_by_year_month(payments_enriched: DataFrame) -> DataFrame:
    """Monthly revenue series, years kept apart."""
    return sort_ascending(revenue_by(payments_enriched, ["year", "month"], places=2), "year", "month")


def revenue_by_signup_age(payments_enriched: DataFrame) -> DataFrame:
    """Revenue by age at account start, in whole units of money, largest first."""
    agg = revenue_by(payments_enriched, ["age_at_account_start"], places=0)
    return sort_by_measure(agg, "revenue", "age_at_account_start")


def revenue_by_membership(payments_enriched: DataFrame) -> DataFrame:
    """Revenue and payment count of members against casual riders."""
    labelled = payments_enriched.withColumn("relation_type", membership_label("is_member"))
    agg = labelled.groupBy("relation_type").agg(
        round_half_even(money_total("payment_amount"), 2).alias("revenue"),
        F.count("payment_id").alias("payment_count"),
    )
    return sort_by_measure(agg, "revenue", "relation_type")


def revenue_by_fiscal_year(payments_enriched: DataFrame) -> DataFrame:
    """Revenue per fiscal year of both fiscal calendars (``OCT`` and ``JUL``).

    Needs the calendar's ``fiscal_year_oct`` and ``fiscal_year_jul``. Each
    payment is emitted once per fiscal calendar and the two are summed in
    one aggregate.
    """
    both = payments_enriched.select(
        "payment_amount",
        F.explode(
            F.array(
                F.struct(F.lit("OCT").alias("fiscal_calendar"), F.col("fiscal_year_oct").alias("fiscal_year")),
                F.struct(F.lit("JUL").alias("fiscal_calendar"), F.col("fiscal_year_jul").alias("fiscal_year")),
            )
        ).alias("fy"),
    ).select("payment_amount", "fy.fiscal_calendar", "fy.fiscal_year")
    agg = revenue_by(both, ["fiscal_calendar", "fiscal_year"], places=2)
    return sort_ascending(agg, "fiscal_calendar", "fiscal_year")


def revenue_by_iso_week(payments_enriched: DataFrame) -> DataFrame:
    """Revenue per calendar year and ISO week; needs the calendar's ``iso_week``."""
    return sort_ascending(revenue_by(payments_enriched, ["year", "iso_week"], places=2), "year", "iso_week")
