"""Hand-checked results on a few invented rows, read through the CSV loader.

The riders, payments, docks and trips below are made up for the test. They
plant the cases that are easy to get wrong: halves in both rounding rules,
the two age formulas, a malformed birthday, a null station, a missing end
time, an unknown rider, and a month with payments but no rides.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from spokes import schemas
from spokes.plans import insights, quality, reports, riders as rider_plans
from spokes.plans.calendar import Calendar
from spokes.plans.enrich import enrich_payments, enrich_trips
from spokes.plans.typed import build_trips, type_payments, type_riders, type_stations
from spokes.sources.exports import read_raw_csv

AS_OF = dt.date(2021, 2, 26)

# Made-up riders for the test.
RIDERS = """\
1,Ana,Ruiz,"12 Elm St, Apt 3",1991-03-01,2021-02-26,,True
2,Bo,Chen,4 Oak Ave,2001-03-01,2019-03-01,2021-06-01,False
3,Cy,Okafor,9 Pine Rd,not-a-date,2020-01-01,,
"""
PAYMENTS = """\
p1,2021-01-01,9.00,1
p2,2021-02-01,9.00,1
p3,2021-02-01,1.00,2
p4,2021-02-15,3.50,3
p5,2022-03-01,9.00,1
p6,2021-02-01,5.00,9
"""
STATIONS = """\
A,North Pier,41.881032,-87.624084
B,West Park,41.9,-87.7
C,Depot,n/a,
"""
TRIPS = """\
t1,classic,2021-02-01 08:00:00,2021-02-01 08:02:30,A,B,1
t2,classic,2021-02-07 23:50:00,2021-02-08 00:47:00,A,C,1
t3,electric,2021-02-01 08:30:00,2021-02-01 08:38:00,B,A,2
t4,docked,2021-02-02 09:00:00,2021-02-02 09:00:29,,A,3
t5,electric,2021-03-01 09:00:00,2021-03-01 08:59:30,B,B,2
t6,electric,2021-03-01 10:00:00,,B,,2
t7,classic,2022-03-05 12:00:00,2022-03-05 12:10:00,A,B,1
t8,classic,2021-02-01 08:00:00,2021-02-01 08:05:00,A,B,9
t9,docked,2021-02-03 17:00:00,2021-02-03 18:30:00,C,A,1
"""


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder: Path = tmp_path_factory.mktemp("csv")
    files = {"riders": RIDERS, "payments": PAYMENTS, "stations": STATIONS, "trips": TRIPS}
    for name, text in files.items():
        (folder / name).mkdir()
        (folder / name / "part.csv").write_text(text)
    read = {
        name: read_raw_csv(spark, str(folder / name), cols)
        for name, cols in (
            ("riders", schemas.RIDER_COLUMNS),
            ("payments", schemas.PAYMENT_COLUMNS),
            ("stations", schemas.STATION_COLUMNS),
            ("trips", schemas.TRIP_COLUMNS),
        )
    }
    riders = type_riders(read["riders"])
    trips = build_trips(read["trips"], riders, AS_OF)
    calendar = Calendar.generate(spark, "2013-02-01", "2022-02-01")
    payments = type_payments(read["payments"])
    return {
        "riders": riders,
        "payments": payments,
        "stations": type_stations(read["stations"]),
        "trips": trips,
        "trips_enriched": enrich_trips(trips, calendar),
        "payments_enriched": enrich_payments(payments, calendar, riders),
        "calendar": calendar,
    }


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_csv_keeps_quoted_commas_and_nulls(tables):
    r = {x["rider_id"]: x for x in tables["riders"].collect()}
    assert r["1"]["rider_address"] == "12 Elm St, Apt 3"
    assert r["3"]["birthday_date"] is None and r["3"]["is_member"] is None
    assert r["1"]["account_end_date"] is None


def test_station_coordinates(tables):
    s = {x["station_id"]: x for x in tables["stations"].collect()}
    assert s["A"]["station_lat"] == pytest.approx(41.881032)
    assert s["C"]["station_lat"] is None and s["C"]["station_long"] is None


def test_gold_trips_minutes_and_ages(tables):
    got = {t: (m, a) for t, m, a in rows(tables["trips"], "trip_id", "trip_duration_min", "rider_age")}
    assert got == {
        "t1": (3.0, 30),
        "t2": (57.0, 30),
        "t3": (8.0, 20),
        "t4": (0.0, None),
        "t5": (-1.0, 20),
        "t6": (None, 20),
        "t7": (10.0, 30),
        "t9": (90.0, 30),
    }


def test_ride_time_by_weekday(tables):
    got = rows(reports.ride_time_by_weekday(tables["trips_enriched"]),
               "day_of_week", "day_name", "total_minutes", "trip_count", "avg_minutes")
    assert got == [(1, "Sunday", 57, 1, 57.0), (2, "Monday", 10, 4, 2.5),
                   (3, "Tuesday", 0, 1, 0.0), (4, "Wednesday", 90, 1, 90.0)]


def test_ride_time_by_hour(tables):
    got = rows(reports.ride_time_by_hour(tables["trips_enriched"]),
               "start_hour", "total_minutes", "trip_count", "avg_minutes")
    assert got == [(8, 11, 2, 5.5), (9, -1, 2, -0.5), (10, 0, 1, 0.0), (17, 90, 1, 90.0), (23, 57, 1, 57.0)]


def test_top_start_stations(tables):
    got = rows(reports.top_start_stations(tables["trips_enriched"]), "start_station_id", "total_minutes", "total_hours")
    assert got == [("C", 90, 1.5), ("A", 60, 1.0), ("B", 7, 0.12)]


def test_top_start_stations_named(tables):
    got = rows(reports.top_start_stations_named(tables["trips_enriched"], tables["stations"]),
               "start_station_id", "station_names")
    assert got == [("C", ["Depot"]), ("A", ["North Pier"]), ("B", ["West Park"])]


def test_ride_time_by_age(tables):
    got = rows(reports.ride_time_by_age(tables["trips_enriched"]), "rider_age", "total_minutes", "total_hours")
    assert got == [(30, 150, 2.5), (20, 7, 0.12)]


def test_ride_time_by_membership(tables):
    got = rows(reports.ride_time_by_membership(tables["trips_enriched"], tables["riders"]),
               "relation_type", "total_minutes", "total_hours", "share_pct")
    assert got == [("Member", 150, 2, 100.0), ("Casual", 7, 0, 0.0)]


def test_revenue_reports(tables):
    pe = tables["payments_enriched"]
    assert rows(reports.revenue_by_month(pe), "month", "month_name", "revenue") == [
        (1, "January", 9.0), (2, "February", 13.5)]
    assert rows(reports.revenue_by_quarter(pe), "quarter", "revenue") == [(1, 22.5)]
    assert rows(reports.revenue_by_year(pe), "year", "revenue") == [(2021, 22.5)]
    assert rows(reports.revenue_by_signup_age(pe), "age_at_account_start", "revenue") == [(29, 18), (17, 1)]


def test_rider_month_economics(tables):
    paid = rider_plans.rider_month_payments(tables["payments"])
    rides = rider_plans.rider_month_trips(tables["trips"])
    got = sorted(rows(rider_plans.rider_month_economics(paid, rides), "rider_id", "year", "month", "revenue",
                      "trip_count", "total_minutes", "money_per_trip", "money_per_minute"))
    assert got == [("1", 2021, 2, 9.0, 3, 150, 3.0, 0.06), ("1", 2022, 3, 9.0, 1, 10, 9.0, 0.9),
                   ("2", 2021, 2, 1.0, 1, 8, 1.0, 0.12), ("3", 2021, 2, 3.5, 1, 0, 3.5, None)]
    # January 2021 was paid for but not ridden, so it is not paired with February's rides.
    alone = rows(rider_plans.paid_months_without_rides(paid, rides), "rider_id", "year", "month")
    assert ("1", 2021, 1) in alone


CALENDAR_CASES = {
    dt.date(2013, 2, 1): (6, 5, "N", 32, 5, 1, 2013, 5, 2013, 8),
    dt.date(2020, 2, 29): (7, 6, "Y", 60, 9, 1, 2020, 5, 2020, 8),
    dt.date(2021, 1, 3): (1, 7, "N", 3, 53, 1, 2021, 4, 2021, 7),
    dt.date(2021, 6, 30): (4, 3, "Y", 181, 26, 2, 2021, 9, 2021, 12),
    dt.date(2021, 7, 1): (5, 4, "N", 182, 26, 3, 2021, 10, 2022, 1),
    dt.date(2021, 10, 1): (6, 5, "N", 274, 39, 4, 2022, 1, 2022, 4),
}


def test_calendar_values(tables):
    cols = ("day_of_week", "iso_day_of_week", "is_month_end", "day_of_year", "iso_week", "quarter",
            "fiscal_year_oct", "fiscal_month_oct", "fiscal_year_jul", "fiscal_month_jul")
    cal = tables["calendar"].frame
    got = {r["calendar_date"]: tuple(r[c] for c in cols)
           for r in cal.filter(cal.calendar_date.isin(list(CALENDAR_CASES))).collect()}
    assert got == CALENDAR_CASES
    assert cal.count() == 3288


def test_ride_time_by_rideable_type(tables):
    got = rows(reports.ride_time_by_rideable_type(tables["trips_enriched"]),
               "rideable_type", "total_minutes", "trip_count", "avg_minutes")
    assert got == [("classic", 60, 2, 30.0), ("docked", 90, 2, 45.0), ("electric", 7, 3, 2.33)]


def test_ride_time_by_year_month(tables):
    got = rows(reports.ride_time_by_year_month(tables["trips_enriched"]),
               "year", "month", "total_minutes", "trip_count", "avg_minutes")
    assert got == [(2021, 2, 158, 5, 31.6), (2021, 3, -1, 2, -0.5)]


def test_ride_time_by_membership_weekday(tables):
    got = rows(reports.ride_time_by_membership_weekday(tables["trips_enriched"], tables["riders"]),
               "relation_type", "day_of_week", "total_minutes", "trip_count", "avg_minutes")
    assert got == [("Casual", 2, 7, 3, 2.33), ("Casual", 3, 0, 1, 0.0),
                   ("Member", 1, 57, 1, 57.0), ("Member", 2, 3, 1, 3.0), ("Member", 4, 90, 1, 90.0)]


def test_membership_share_by_year_month(tables):
    got = rows(reports.membership_share_by_year_month(tables["trips_enriched"], tables["riders"]),
               "year", "month", "member_minutes", "casual_minutes", "member_share_pct")
    assert got == [(2021, 2, 150, 8, 94.94), (2021, 3, 0, -1, 0.0)]


def test_ride_time_reconciliation(tables):
    enriched = tables["trips_enriched"]
    by_weekday, by_hour = reports.ride_time_by_weekday(enriched), reports.ride_time_by_hour(enriched)
    assert quality.reconcile_ride_time(by_weekday, by_hour).collect() == [(157.0, 157.0, 7, 7, True)]
    missing = by_hour.filter("start_hour != 17")
    assert quality.reconcile_ride_time(by_weekday, missing).collect() == [(157.0, 67.0, 7, 6, False)]
    none = quality.reconcile_ride_time(by_weekday.limit(0), by_hour.limit(0)).collect()
    assert none == [(0.0, 0.0, 0, 0, True)]


def test_rider_totals(tables):
    got = rows(rider_plans.rider_totals(tables["payments"], tables["trips"]), "rider_id", "revenue", "trip_count", "total_minutes")
    assert sorted(got) == [("1", 27, 4, 160), ("2", 1, 3, 7), ("3", 3.5, 1, 0), ("9", 5, 0, 0)]


def test_riders_by_signup_month(tables):
    got = rows(rider_plans.riders_by_signup_month(tables["riders"]), "year", "month", "rider_count", "member_count")
    assert sorted(got) == [(2019, 3, 1, 0), (2020, 1, 1, 0), (2021, 2, 1, 1)]


def test_station_flows(tables):
    got = rows(insights.station_flows(tables["trips"]), "start_station_id", "end_station_id", "trip_count", "total_minutes")
    assert sorted(got) == [("A", "B", 2, 13), ("A", "C", 1, 57), ("B", "A", 1, 8), ("B", "B", 1, -1), ("C", "A", 1, 90)]


def test_revenue_by_membership(tables):
    got = rows(reports.revenue_by_membership(tables["payments_enriched"]), "relation_type", "revenue", "payment_count")
    assert got == [("Member", 18.0, 2), ("Casual", 4.5, 2)]


def test_rows_that_reports_leave_out_or_count_below_zero(tables):
    orphans = quality.orphan_payments(tables["payments"], tables["riders"], tables["calendar"])
    assert sorted(rows(orphans, "payment_id", "reason")) == [("p5", "outside_calendar"), ("p6", "unknown_rider")]
    assert rows(quality.negative_duration_trips(tables["trips"]), "trip_id", "trip_duration_min") == [("t5", -1.0)]
