"""Runnable jobs: each reads the raw exports in ``source_dir`` and returns a DataFrame.

``source_dir`` holds ``riders_raw``, ``payments_raw``, ``stations_raw``,
``trips_raw``, ``trips_late`` and ``rider_updates`` as Parquet. Jobs that
publish tables write under ``warehouse_dir`` (default: a ``spokes`` folder
in ``spark.sql.warehouse.dir``) and return the stored copy. Times are read
as UTC; rider ages are taken on ``as_of``; the calendar spans ``start`` to
``end`` inclusive. Nothing is collected: the caller decides how to act.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spokes import schemas
from spokes.operators.ordering import first_rows
from spokes.operators.versions import merge_deliveries
from spokes.plans import docks, fleet, history, insights, journeys, lapse, propensity, quality, refresh, reports, revisions
from spokes.plans import riders as rider_plans
from spokes.plans.calendar import CALENDAR_END, CALENDAR_START, Calendar, build_calendar
from spokes.plans.enrich import enrich_payments, enrich_trips
from spokes.plans.typed import DEFAULT_AS_OF, build_trips, type_payments, type_riders, type_stations
from spokes.plans.warehouse import (
    build_warehouse_with_quarantine,
    BRONZE,
    GOLD,
    QUARANTINE,
    Warehouse,
    build_warehouse as build_warehouse_tables,
    land_bronze,
    publish_trips_by_month as publish_by_month,
    run_report_suite,
)
from spokes.sources.changes import apply_deliveries
from spokes.sources.exports import RawExports

Date = dt.date | str

# Four weeks before the export period ends, so that a forecast can be compared with what came.
FIRST_FORECAST_DAY = dt.date(2022, 6, 3)
# The last quarter of the export period, for the same reason.
FIRST_LAPSE_DAY = dt.date(2022, 4, 1)


class Sources:
    """Lazily typed views of one export folder, shared by the jobs below."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF,
                 start: Date = CALENDAR_START, end: Date = CALENDAR_END):
        self.spark = spark
        self.exports = RawExports(spark, source_dir)
        self.as_of = as_of
        self.start = start
        self.end = end

    @property
    def calendar(self) -> Calendar:
        return Calendar.generate(self.spark, self.start, self.end)

    def riders(self) -> DataFrame:
        return type_riders(self.exports.riders())

    def payments(self) -> DataFrame:
        return type_payments(self.exports.payments())

    def stations(self) -> DataFrame:
        return type_stations(self.exports.stations())

    def trips(self) -> DataFrame:
        return build_trips(self.exports.trips(), self.riders(), self.as_of)

    def trips_enriched(self, *extra: str) -> DataFrame:
        return enrich_trips(self.trips(), self.calendar, extra)

    def payments_enriched(self, *extra: str) -> DataFrame:
        return enrich_payments(self.payments(), self.calendar, self.riders(), extra)

    def raw_exports(self) -> dict[str, DataFrame]:
        return {
            "riders_raw": self.exports.riders(),
            "payments_raw": self.exports.payments(),
            "stations_raw": self.exports.stations(),
            "trips_raw": self.exports.trips(),
        }


# ------------------------------------------------------------ warehouse


def build_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                    as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Full refresh of the warehouse; one ``(table_name, row_count)`` row per table."""
    return build_warehouse_tables(spark, RawExports(spark, source_dir), warehouse_dir, as_of)


def build_warehouse_from_csv(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                             as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Full refresh from headerless ``riders_raw.csv``, ``trips_raw.csv`` and so on.

    Lines of the wrong width go to quarantine tables. Returns ``(table_name,
    row_count, rejected_count)`` per table.
    """
    return build_warehouse_with_quarantine(spark, RawExports(spark, source_dir, "csv"), warehouse_dir, as_of)


def report_suite(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                 as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the warehouse, then publish the ten reports from its tables."""
    build_warehouse_tables(spark, RawExports(spark, source_dir), warehouse_dir, as_of)
    return run_report_suite(spark, warehouse_dir)


def _bronze(spark: SparkSession, source_dir: str, kind: str, warehouse_dir: str | None) -> DataFrame:
    return land_bronze(Warehouse(spark, warehouse_dir), RawExports(spark, source_dir), kind)


def bronze_riders(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Land the rider export as a new raw snapshot and return it."""
    return _bronze(spark, source_dir, "riders", warehouse_dir)


def bronze_payments(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Land the payment export as a new raw snapshot and return it."""
    return _bronze(spark, source_dir, "payments", warehouse_dir)


def bronze_stations(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Land the dock list as a new raw snapshot and return it."""
    return _bronze(spark, source_dir, "stations", warehouse_dir)


def bronze_trips(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Land the trip export as a new raw snapshot and return it."""
    return _bronze(spark, source_dir, "trips", warehouse_dir)


def gold_riders(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish the typed rider table and return the stored copy."""
    return Warehouse(spark, warehouse_dir).publish_and_read(Sources(spark, source_dir).riders(), GOLD, "dim_riders")


def gold_payments(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish the typed payment table and return the stored copy."""
    return Warehouse(spark, warehouse_dir).publish_and_read(
        Sources(spark, source_dir).payments(), GOLD, "fact_payments"
    )


def gold_stations(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish the typed station table and return the stored copy."""
    return Warehouse(spark, warehouse_dir).publish_and_read(
        Sources(spark, source_dir).stations(), GOLD, "dim_stations"
    )


def gold_trips(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
               as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Publish the typed trip table (known riders only) and return the stored copy."""
    return Warehouse(spark, warehouse_dir).publish_and_read(
        Sources(spark, source_dir, as_of).trips(), GOLD, "fact_trips"
    )


def calendar_dates(spark: SparkSession, source_dir: str, start: Date = CALENDAR_START,
                   end: Date = CALENDAR_END) -> DataFrame:
    """The generated calendar dimension (``source_dir`` is not read)."""
    return build_calendar(spark, start, end)


def publish_trips_by_month(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                           as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Publish typed trips partitioned by start year and month and return the stored table."""
    return publish_by_month(Warehouse(spark, warehouse_dir), Sources(spark, source_dir, as_of).trips())


def trips_enriched(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Typed trips dated within the calendar, with weekday and start hour."""
    return Sources(spark, source_dir, as_of).trips_enriched()


def payments_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments within the calendar and of known riders, with calendar parts and signup age."""
    return Sources(spark, source_dir).payments_enriched()


def preview_trips(spark: SparkSession, source_dir: str, n: int = 20, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """The first ``n`` typed trips by start time, in a total order."""
    order = ["started_at", "trip_id", "ended_at"] + [
        c for c in schemas.GOLD_TRIP_COLUMNS if c not in ("started_at", "trip_id", "ended_at")
    ]
    return first_rows(Sources(spark, source_dir, as_of).trips(), n, order)


def dedupe_raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip export with exact repeats removed."""
    return quality.dedupe_rows(RawExports(spark, source_dir).trips())


# ------------------------------------------------------------ rider months


def rider_month_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount paid per rider and month."""
    return rider_plans.rider_month_payments(Sources(spark, source_dir).payments())


def rider_month_trips(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Trips and minutes per rider and start month."""
    return rider_plans.rider_month_trips(Sources(spark, source_dir, as_of).trips())


def _rider_months(spark: SparkSession, source_dir: str, as_of: Date) -> tuple[DataFrame, DataFrame]:
    s = Sources(spark, source_dir, as_of)
    return rider_plans.rider_month_payments(s.payments()), rider_plans.rider_month_trips(s.trips())


def rider_month_economics(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, trips, minutes and unit rates per rider-month with both payments and trips."""
    return rider_plans.rider_month_economics(*_rider_months(spark, source_dir, as_of))


def paid_months_without_rides(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Rider-months with payments but no trips."""
    return rider_plans.paid_months_without_rides(*_rider_months(spark, source_dir, as_of))


def ridden_months_without_payment(spark: SparkSession, source_dir: str,
                                  as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Rider-months with trips but no payments."""
    return rider_plans.ridden_months_without_payment(*_rider_months(spark, source_dir, as_of))


def rider_totals(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Lifetime revenue, trips and minutes per rider."""
    s = Sources(spark, source_dir, as_of)
    return rider_plans.rider_totals(s.payments(), s.trips())


def top_riders_by_revenue(spark: SparkSession, source_dir: str, k: int = rider_plans.TOP_RIDERS) -> DataFrame:
    """The riders who paid the most in total, ranked."""
    return rider_plans.top_riders_by_revenue(Sources(spark, source_dir).payments(), k)


def riders_by_signup_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """New accounts and new members per month of account start."""
    return rider_plans.riders_by_signup_month(Sources(spark, source_dir).riders())


# ------------------------------------------------------------ ride-time reports


def ride_time_by_weekday(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Minutes, trips and mean minutes per day of the week."""
    return reports.ride_time_by_weekday(Sources(spark, source_dir, as_of).trips_enriched())


def ride_time_by_hour(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Minutes, trips and mean minutes per start hour."""
    return reports.ride_time_by_hour(Sources(spark, source_dir, as_of).trips_enriched())


def ride_time_by_weekday_hour(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Minutes, trips and mean minutes per weekday and start hour."""
    return reports.ride_time_by_weekday_hour(Sources(spark, source_dir, as_of).trips_enriched())


def ride_time_by_weekday_flag(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Weekday against weekend riding."""
    return reports.ride_time_by_weekday_flag(Sources(spark, source_dir, as_of).trips_enriched("is_weekday"))


def ride_time_by_year_month(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly trips and ride minutes."""
    return reports.ride_time_by_year_month(Sources(spark, source_dir, as_of).trips_enriched())


def ride_time_by_rideable_type(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Trips and ride minutes per bike type."""
    return reports.ride_time_by_rideable_type(Sources(spark, source_dir, as_of).trips_enriched())


def top_start_stations(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """The ten start stations with the most ride time."""
    return reports.top_start_stations(Sources(spark, source_dir, as_of).trips_enriched())


def top_start_stations_named(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """The ten start stations with the most ride time, with their listed names."""
    s = Sources(spark, source_dir, as_of)
    return reports.top_start_stations_named(s.trips_enriched(), s.stations())


def ride_time_by_age(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Ride time for every rider age."""
    return reports.ride_time_by_age(Sources(spark, source_dir, as_of).trips_enriched())


def ride_time_by_membership(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Ride time of members against casual riders."""
    s = Sources(spark, source_dir, as_of)
    return reports.ride_time_by_membership(s.trips_enriched(), s.riders())


def ride_time_by_membership_weekday(spark: SparkSession, source_dir: str,
                                    as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Members against casual riders by day of week."""
    s = Sources(spark, source_dir, as_of)
    return reports.ride_time_by_membership_weekday(s.trips_enriched(), s.riders())


def membership_share_by_year_month(spark: SparkSession, source_dir: str,
                                   as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Members' share of ride time per month."""
    s = Sources(spark, source_dir, as_of)
    return reports.membership_share_by_year_month(s.trips_enriched(), s.riders())


def ride_time_reconciliation(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Check that the weekday and hour reports cover the same trips and minutes."""
    enriched = Sources(spark, source_dir, as_of).trips_enriched()
    return quality.reconcile_ride_time(reports.ride_time_by_weekday(enriched), reports.ride_time_by_hour(enriched))


# ------------------------------------------------------------ revenue reports


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar month, all years pooled."""
    return reports.revenue_by_month(Sources(spark, source_dir).payments_enriched())


def revenue_month_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with a display label."""
    return reports.revenue_month_labels(Sources(spark, source_dir).payments_enriched())


def revenue_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar quarter, all years pooled."""
    return reports.revenue_by_quarter(Sources(spark, source_dir).payments_enriched())


def revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar year."""
    return reports.revenue_by_year(Sources(spark, source_dir).payments_enriched())


def revenue_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, years kept apart."""
    return reports.revenue_by_year_month(Sources(spark, source_dir).payments_enriched())


def revenue_by_signup_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by the rider's age at account start."""
    return reports.revenue_by_signup_age(Sources(spark, source_dir).payments_enriched())


def revenue_by_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue from members against casual riders."""
    return reports.revenue_by_membership(Sources(spark, source_dir).payments_enriched())


def revenue_by_fiscal_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per fiscal year, October-September and July-June."""
    enriched = Sources(spark, source_dir).payments_enriched("fiscal_year_oct", "fiscal_year_jul")
    return reports.revenue_by_fiscal_year(enriched)


def revenue_by_iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar year and ISO week."""
    return reports.revenue_by_iso_week(Sources(spark, source_dir).payments_enriched("iso_week"))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that month, quarter and year revenue add up to the enriched payments."""
    enriched = Sources(spark, source_dir).payments_enriched()
    return quality.reconcile_revenue(
        reports.revenue_by_month(enriched),
        reports.revenue_by_quarter(enriched),
        reports.revenue_by_year(enriched),
        enriched,
    )


# ------------------------------------------------------------ data quality


def cast_failures(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Filled raw values that typing turns into null; published as a quarantine table."""
    failures = quality.cast_failures(Sources(spark, source_dir).raw_exports())
    return Warehouse(spark, warehouse_dir).publish_and_read(failures, QUARANTINE, "cast_failures")


def orphan_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips dropped because their rider is missing or unknown."""
    ex = RawExports(spark, source_dir)
    return quality.orphan_trips(ex.trips(), ex.riders())


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed payments the revenue reports drop, with the first reason."""
    s = Sources(spark, source_dir)
    return quality.orphan_payments(s.payments(), s.riders(), s.calendar)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys repeated within each raw export, with their number of versions."""
    return quality.duplicate_keys(Sources(spark, source_dir).raw_exports())


def calendar_misses(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Typed trips and payments before, inside or after the calendar, or undated."""
    s = Sources(spark, source_dir, as_of)
    return quality.calendar_misses(s.trips(), s.payments(), s.calendar)


def unknown_station_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Docks used by trips but missing from the station list."""
    ex = RawExports(spark, source_dir)
    return quality.unknown_station_trips(ex.trips(), ex.stations())


def negative_duration_trips(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Typed trips that end before they start."""
    return quality.negative_duration_trips(Sources(spark, source_dir, as_of).trips())


# ------------------------------------------------------------ late data


def merge_late_trips(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge late and corrected trip records into the stored trip table, latest delivery winning.

    The trip export is landed as the stored raw trip table, and the deliveries
    are written beside it as changes. Merging them again changes nothing.
    """
    ex = RawExports(spark, source_dir)
    wh = Warehouse(spark, warehouse_dir)
    land_bronze(wh, ex, "trips")
    return apply_deliveries(spark, wh.table_dir(BRONZE, "trips"), ex.late_trips(), "trip_id", schemas.DELIVERED_AT)


def upsert_rider_updates(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Apply full-image rider updates to the stored rider table, newest update winning.

    The rider export is landed as the stored raw rider table and the updates are
    written beside it as changes; riders new in the updates are added.
    """
    ex = RawExports(spark, source_dir)
    wh = Warehouse(spark, warehouse_dir)
    land_bronze(wh, ex, "riders")
    return apply_deliveries(spark, wh.table_dir(BRONZE, "riders"), ex.rider_updates(), "rider_id", schemas.UPDATED_AT)


def refresh_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                      as_of: Date = DEFAULT_AS_OF, build: bool = True) -> DataFrame:
    """Bring the stored riders and trips up to date with both change feeds; returns the trips.

    The warehouse is built from the exports first. With ``build=False`` the
    feeds are applied to the tables as earlier runs left them.
    """
    ex = RawExports(spark, source_dir)
    if build:
        build_warehouse_tables(spark, ex, warehouse_dir, as_of)
    return refresh.refresh_warehouse(Warehouse(spark, warehouse_dir), ex.late_trips(), ex.rider_updates(), as_of)


def rider_history(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store every state of each rider account with the time it held, and return the table."""
    ex = RawExports(spark, source_dir)
    wh = Warehouse(spark, warehouse_dir)
    history.start_history(wh, ex.riders())
    history.extend_history(wh, ex.rider_updates())
    return history.read_history(wh)


def trips_with_rider_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip with the membership and age its rider had when it started."""
    ex = RawExports(spark, source_dir)
    return history.trips_with_rider_state(ex.trips(), history.rider_states(ex.riders(), ex.rider_updates()))


def late_delivery_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late late-trip records arrive, and how many are new rides, per month of delivery."""
    ex = RawExports(spark, source_dir)
    return quality.late_delivery_lag(ex.trips(), ex.late_trips())


def ride_time_by_weekday_merged(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """The weekday report after late and corrected trips are merged into the export."""
    s = Sources(spark, source_dir, as_of)
    merged = merge_deliveries(s.exports.trips(), s.exports.late_trips(), "trip_id", schemas.DELIVERED_AT)
    trips = build_trips(merged.drop(schemas.DELIVERED_AT), s.riders(), as_of)
    return reports.ride_time_by_weekday(enrich_trips(trips, s.calendar))


def ride_time_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly ride report as it stood at the export and after each month of late deliveries."""
    s = Sources(spark, source_dir)
    return revisions.ride_time_revisions(s.exports.trips(), s.exports.late_trips(), s.exports.riders(), s.calendar)


# ------------------------------------------------------------ journeys and docks


def rider_journeys(spark: SparkSession, source_dir: str, gap_minutes: int = journeys.GAP_MINUTES) -> DataFrame:
    """Rides in close succession joined into journeys, with their true origin and destination."""
    ex = RawExports(spark, source_dir)
    return journeys.rider_journeys(ex.trips(), ex.riders(), gap_minutes)


def trip_distances(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """How far apart the docks of each trip lie, and how fast it was."""
    s = Sources(spark, source_dir, as_of)
    return docks.trip_distances(s.trips(), s.stations())


def publish_open_trips(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish the trips without personal data, in monthly folders, and return the stored table."""
    ex = RawExports(spark, source_dir)
    return docks.publish_open_trips(Warehouse(spark, warehouse_dir), docks.open_trips(ex.trips(), ex.riders(), ex.stations()))


def forecast_station_demand(spark: SparkSession, source_dir: str, first_day: Date = FIRST_FORECAST_DAY) -> DataFrame:
    """Expected departures per dock and day over the four weeks from ``first_day`` on."""
    return docks.forecast_departures(Sources(spark, source_dir).trips(), first_day)


def bikes_in_use_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most bikes out at once on each day, when that was, and the hours of use."""
    return fleet.bikes_in_use_by_day(RawExports(spark, source_dir).trips())


# ------------------------------------------------------------ operational views


def station_daily_net_flow(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Departures, arrivals and net bikes gained per dock and day."""
    return insights.station_daily_net_flow(Sources(spark, source_dir, as_of).trips())


def station_hourly_balance(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Departures, arrivals, net bikes and the day's running balance per dock and hour."""
    return insights.station_hourly_balance(Sources(spark, source_dir, as_of).trips())


def rider_cohort_retention(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each month's new accounts riding 1, 3, 6 and 12 months later."""
    s = Sources(spark, source_dir, as_of)
    return rider_plans.rider_cohort_retention(s.riders(), s.trips())


def trip_duration_histogram(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Trips per five-minute duration bin."""
    return insights.trip_duration_histogram(Sources(spark, source_dir, as_of).trips())


def station_flows(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Trips and minutes per start and end dock pair."""
    return insights.station_flows(Sources(spark, source_dir, as_of).trips())


def approx_active_riders_by_month(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct riders per month."""
    return insights.approx_active_riders_by_month(Sources(spark, source_dir, as_of).trips())


def approx_distinct_riders_by_station(spark: SparkSession, source_dir: str,
                                      as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct riders and exact trips per start dock."""
    return insights.approx_distinct_riders_by_station(Sources(spark, source_dir, as_of).trips())


def approx_median_minutes_by_weekday(spark: SparkSession, source_dir: str,
                                     as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median trip minutes per weekday."""
    return insights.approx_median_minutes_by_weekday(Sources(spark, source_dir, as_of).trips_enriched())


def membership_propensity(spark: SparkSession, source_dir: str, as_of: Date = DEFAULT_AS_OF) -> DataFrame:
    """Casual riders scored by how much their riding resembles members'."""
    s = Sources(spark, source_dir, as_of)
    return propensity.membership_propensity(s.trips(), s.payments(), s.riders())


def lapse_risk(spark: SparkSession, source_dir: str, first_day: Date = FIRST_LAPSE_DAY) -> DataFrame:
    """Each rider's probability of taking no trip in the 90 days from ``first_day`` on."""
    return lapse.lapse_risk(Sources(spark, source_dir).trips(), first_day)
