"""Bikes in use, revised reports and lapse risk on a few trips made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from spokes import schemas
from spokes.functions.parsing import parse_utc_timestamp
from spokes.plans.calendar import Calendar
from spokes.plans.fleet import bikes_in_use_by_day
from spokes.plans.lapse import UNKNOWN_RISK, lapse_risk
from spokes.plans.revisions import ride_time_revisions
from spokes.plans.typed import build_trips, type_riders

TRIP = ", ".join(f"{name} string" for name in schemas.TRIP_COLUMNS)


def _trip(name, start, end, rider="1"):
    return (name, "bike", start, end, "A", "B", rider)


def _riders(spark, *ids):
    columns = ", ".join(f"{name} string" for name in schemas.RIDER_COLUMNS)
    place = schemas.RIDER_COLUMNS.index("rider_id")
    return spark.createDataFrame([tuple(x if k == place else None for k in range(len(schemas.RIDER_COLUMNS))) for x in ids], columns)


def test_bikes_in_use_count_each_bike_once_and_cut_rides_at_midnight(spark):
    rows = [
        _trip("a", "2021-06-01 23:00:00", "2021-06-03 01:00:00"),
        _trip("b", "2021-06-01 10:00:00", "2021-06-01 11:00:00"),
        _trip("b", "2021-06-01 10:00:00", "2021-06-01 11:00:00"),  # a repeat
        _trip("b", "2021-06-01 10:30:00", "2021-06-01 11:30:00"),  # another version
        _trip("c", "2021-06-01 11:30:00", "2021-06-01 12:00:00"),  # starts as b ends
        _trip("d", "2021-06-03 00:30:00.5", "2021-06-03 00:45:00.5", None),
        _trip("e", "2021-06-03 00:40:00", "2021-06-03 00:40:00"),
        _trip("f", "2021-06-03 00:40:00", "2021-06-03 00:20:00"),
        _trip("g", "2021-06-03 00:40:00", None),
    ]
    got = bikes_in_use_by_day(spark.createDataFrame(rows, TRIP)).selectExpr("day", "peak_bikes", "unix_micros(peak_at) / 1e6 AS at", "bike_hours").orderBy("day").collect()
    at = [dt.datetime(2021, 6, 1, 10), dt.datetime(2021, 6, 2), dt.datetime(2021, 6, 3, 0, 30, 0, 500_000)]
    want = [(1, 3.0), (1, 24.0), (2, 1.25)]
    assert [tuple(row) for row in got] == [
        (when.date(), bikes, when.replace(tzinfo=dt.timezone.utc).timestamp(), pytest.approx(hours)) for when, (bikes, hours) in zip(at, want, strict=True)
    ]
    assert bikes_in_use_by_day(spark.createDataFrame([], TRIP)).collect() == []


def test_revisions_follow_each_correction_from_its_delivery_on(spark):
    june, july = "2021-06-30 10:00:00", "2021-07-01 10:00:00"
    trips = [_trip("a", june, "2021-06-30 10:10:00"), _trip("a", june, "2021-06-30 10:10:00"), _trip("b", june, None, "2"), _trip("x", june, june, "unknown")]
    moved = (*_trip("a", july, "2021-07-01 10:20:00"), "2021-08-02 00:00:00")
    late = [
        (*_trip("c", june, "2021-06-30 10:05:00"), "2021-07-31 23:59:59"),
        moved,
        moved,
        (*_trip("a", june, "2021-06-30 11:00:00"), "2021-08-01 00:00:00"),  # older than the move
        (*_trip("z", july, july), "2021-06-30 12:00:00"),  # starts after the month it is known in
    ]
    deliveries = spark.createDataFrame(late, f"{TRIP}, {schemas.DELIVERED_AT} string").withColumn(schemas.DELIVERED_AT, parse_utc_timestamp(schemas.DELIVERED_AT))
    calendar = Calendar.generate(spark, "2021-01-01", "2021-12-31")

    def report(rows):
        found = ride_time_revisions(spark.createDataFrame(trips, TRIP), rows, _riders(spark, "1", "2", "2"), calendar)
        return sorted(tuple(row) for row in found.collect())

    # rider 2 is listed twice, so trip b counts twice
    export = ("export", 2021, 6, 3, 10.0)
    assert report(deliveries) == [
        ("2021-06", 2021, 6, 3, 10.0), ("2021-07", 2021, 6, 4, 15.0), ("2021-07", 2021, 7, 1, 0.0),
        ("2021-08", 2021, 6, 3, 5.0), ("2021-08", 2021, 7, 2, 20.0), export,
    ]
    assert report(deliveries.limit(0)) == [export]


def test_lapse_risk_learns_from_earlier_trips_only(spark):
    first = dt.date(2022, 4, 1)

    def risks(*rides):
        rows = [_trip(f"{rider}-{day}", f"{day} 08:00:00", None, rider) for rider, day in rides]
        riders = type_riders(_riders(spark, *{rider for rider, _ in rides}))
        return {row["rider_id"]: row["lapse_risk"] for row in lapse_risk(build_trips(spark.createDataFrame(rows, TRIP), riders), first).collect()}

    months = [dt.date(2020 + k // 12, k % 12 + 1, 5) for k in range(27)]
    steady = [(f"s{k}", day) for k in range(12) for day in months]
    gone = [(f"g{k}", dt.date(2020, 3, 5 + k)) for k in range(12)]
    got = risks(*steady, *gone)
    assert len(got) == 24 and all(0 <= risk <= 1 for risk in got.values())
    assert max(got[f"s{k}"] for k in range(12)) < 0.2 < 0.8 < min(got[f"g{k}"] for k in range(12))
    later = risks(*steady, *gone, ("g0", first), ("new", dt.date(2022, 5, 1)))
    assert later == pytest.approx(got)
    for one_kind in (steady, gone):
        assert all(0 <= risk <= 1 for risk in risks(*one_kind).values())
    assert risks(("1", dt.date(2022, 3, 31))) == {"1": UNKNOWN_RISK}
