"""Journeys, distances, public trips and forecasts on a few trips made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from spokes import jobs, schemas
from spokes.plans import docks
from spokes.plans.journeys import rider_journeys
from spokes.plans.typed import build_trips, type_riders, type_stations
from spokes.plans.warehouse import Warehouse


def _time(day, clock):
    return f"2021-06-{day:02d} {clock}"


def _trips(spark, *rows):
    return spark.createDataFrame([(name, "bike", start, end, a, b, rider) for name, start, end, a, b, rider in rows], schemas.RAW_TRIPS)


@pytest.fixture()
def riders(spark):
    rows = [(name, "Ann", "Made-Up", None, "1990-01-01", None, None, member) for name, member in (("1", "True"), ("1", "False"), ("2", None), ("2", None))]
    return spark.createDataFrame(rows, schemas.RAW_RIDERS)


@pytest.fixture()
def stations(spark):
    rows = [("A", "Pier", "0.5", "10"), ("B", "Park", "0.5", "11"), ("B", "Old Park", "0.5", "11"), ("C", "Mill", "1", "1"), ("C", None, "2", "1"), ("D", "Depot", "0.0", "5"), ("D", None, "n/a", None)]
    return spark.createDataFrame(rows, schemas.RAW_STATIONS)


def test_journeys_go_on_over_overlaps_gaps_and_midnight(spark, riders):
    trips = _trips(
        spark,
        ("t1", _time(1, "08:00:00"), _time(1, "10:00:00"), "A", "B", "1"),
        ("t1", _time(1, "08:00:00"), _time(1, "10:00:00"), "A", "B", "1"),
        ("t2", _time(1, "08:10:00"), _time(1, "08:20:00"), "B", "C", "1"),
        ("t3", _time(1, "10:30:00"), _time(1, "10:40:00"), "C", None, "1"),
        ("t4", _time(1, "11:10:01"), _time(1, "11:20:00"), "D", "D", "1"),
        ("t5", _time(1, "23:50:00"), _time(2, "00:10:00"), "A", "B", "1"),
        ("t7", _time(2, "00:40:00"), _time(3, "00:00:00"), "C", "E", "1"),
        ("t6", _time(2, "00:40:00"), _time(3, "00:00:00"), "C", "D", "1"),
        ("t8", _time(3, "00:30:00"), _time(3, "00:31:00"), "F", "G", "1"),
        ("t9", _time(3, "00:30:00"), _time(3, "00:29:00"), "F", "G", "2"),
        ("t10", _time(3, "00:30:00"), _time(3, "00:31:00"), "F", "G", "9"),
        ("t11", "N/A", _time(3, "00:31:00"), "F", "G", "2"),
        ("t13", _time(5, "09:00:00"), _time(5, "09:10:00"), "B", "X", "2"),
        ("t12", _time(5, "09:00:00"), _time(5, "09:10:00"), "C", "Y", "2"),
    )
    got = sorted(tuple(row) for row in rider_journeys(trips, riders).collect())

    def june(day, hour, minute, second=0):
        return dt.datetime(2021, 6, day, hour, minute, second)

    assert got == [
        ("1", june(1, 8, 0), june(1, 10, 40), 3, "A", None),
        ("1", june(1, 11, 10, 1), june(1, 11, 20), 1, "D", "D"),
        ("1", june(1, 23, 50), june(3, 0, 31), 4, "A", "G"),
        ("2", june(5, 9, 0), june(5, 9, 10), 2, "C", "Y"),
    ]


def test_distance_is_the_same_both_ways_and_unknown_without_one_position(spark, riders, stations):
    ends = [("A", "B"), ("B", "A"), ("A", "A"), ("A", "C"), ("D", "A"), (None, "A"), ("Z", "A")]
    trips = _trips(spark, *((f"t{k}", _time(1, "08:00:00"), _time(1, "08:30:00"), a, b, "2") for k, (a, b) in enumerate(ends)))
    typed = build_trips(trips, type_riders(riders.distinct()))
    got = [(row.distance_km, row.speed_kmh) for row in docks.trip_distances(typed, type_stations(stations)).orderBy("trip_id").collect()]
    assert got[0] == got[1] == (pytest.approx(111.1907, abs=1e-3), pytest.approx(222.3814, abs=1e-3))
    assert got[2:] == [(0.0, 0.0), *[(None, None)] * 4]


def test_open_trips_name_no_rider_and_months_can_be_replaced(spark, riders, stations, scratch):
    trips = _trips(
        spark, ("t1", "2021-05-31 23:59:59", None, "B", "D", "1"), ("t1", "2021-05-31 23:59:59", None, "B", "D", "1"), ("t2", _time(1, "00:00:00"), None, None, "C", "2")
    )
    warehouse = Warehouse(spark, scratch)
    public = docks.open_trips(trips, riders, stations)
    got = {row["trip_id"]: row for row in docks.publish_open_trips(warehouse, public).collect()}
    assert "rider_id" not in public.columns and len(got) == 2
    assert [got["t1"][c] for c in ("start_station_name", "start_lat", "end_station_name", "end_long", "relation_type")] == ["Old Park", 0.5, "Depot", 5.0, "Member"]
    assert [got["t2"][c] for c in ("start_station_name", "end_station_name", "end_lat", "relation_type")] == [None, "Mill", 1.0, "Casual"]
    again = docks.publish_open_trips(warehouse, public.withColumn("rideable_type", public.trip_id), months=[(2021, 6)])
    assert sorted((row["trip_id"], row["rideable_type"]) for row in again.collect()) == [("t1", "bike"), ("t2", "t2")]


def test_forecast_uses_earlier_trips_only(spark, riders):
    first = dt.date(2021, 6, 29)
    early = [(f"t{day}", _time(day, "08:00:00"), None, "A", "B", "2") for day in range(1, 29)]
    old = [("old", "2021-01-01 08:00:00", None, "Z", "B", "2")]
    late = [("late", _time(29, "00:00:00"), None, "B", "A", "2")]

    def forecast(*rows):
        trips = build_trips(_trips(spark, *rows), type_riders(riders.distinct()).filter("rider_id = '2'"))
        return sorted(tuple(row) for row in docks.forecast_departures(trips, first).collect())

    got = forecast(*early, *old)
    assert got == forecast(*early, *old, *late)
    assert [(row[0], row[1]) for row in got] == [(dock, first + dt.timedelta(days=k)) for dock in ("A", "Z") for k in range(28)]
    assert all(row[2] == pytest.approx(1.0) for row in got[:28]) and all(row[2] == 0 for row in got[28:])
    assert forecast(*late) == []


def test_journeys_shuffle_only_the_columns_they_need(spark, sf_small):
    plan = jobs.rider_journeys(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan
    assert not [line for line in plan.splitlines() if "rideable_type" in line and "Relation" not in line]
