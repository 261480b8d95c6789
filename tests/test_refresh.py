"""Incremental upkeep: change parts, the rider history and the refreshed warehouse, however feeds arrive.

Riders and trips are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokes import jobs, schemas
from spokes.plans import history
from spokes.plans.refresh import refresh_warehouse
from spokes.plans.typed import type_riders
from spokes.plans.warehouse import GOLD, Warehouse
from spokes.sources.changes import change_rows, compact, has_changes, read_changed
from spokes.sources.exports import RawExports
from spokes.sources.storage import current_generation, publish, register_table


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def _rider(rider_id, birthday, member, updated=None):
    row = (rider_id, "Ann", "Made-Up", "1 Test St", birthday, "2020-01-01", None, member)
    return row if updated is None else (*row, updated)


def _at(day, hour=0):
    return dt.datetime(2021, 6, day, hour)


def test_newest_part_of_a_key_replaces_its_rows(spark, scratch):
    frame = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], "k string, v int")
    publish(frame, scratch)
    change_rows(spark.createDataFrame([("a", 7), ("d", 8), ("d", 9)], frame.schema), scratch)
    keys = spark.createDataFrame([("b",), ("d",)], "k string")
    change_rows(spark.createDataFrame([("d", 10)], frame.schema), scratch, removed=keys)
    want = sorted([("a", 7), ("c", 4), ("d", 10), (None, 5)], key=repr)
    assert rows(read_changed(spark, scratch, "k", frame.schema)) == want
    compact(spark, scratch, "k", frame.schema)
    assert not has_changes(spark, scratch)
    assert rows(read_changed(spark, scratch, "k", frame.schema)) == want


def test_history_is_the_same_in_any_order_and_writes_only_news(spark, scratch):
    riders = spark.createDataFrame(
        [_rider("1", "1990-01-01", "True"), _rider("1", "1990-01-01", "True"), _rider("1", "1991-01-01", "False"), _rider("2", None, "True")],
        schemas.RAW_RIDERS,
    )
    updates = [_rider("1", "1990-01-01", "False", _at(3)), _rider("1", "1990-01-01", "True", _at(9)), _rider("3", None, "x", _at(5)), _rider("1", "1990-01-01", "False", _at(6))]
    frames = [spark.createDataFrame([row, row], schemas.RAW_RIDER_UPDATES) for row in updates]
    want = rows(history.rider_states(riders, frames[0].unionByName(frames[1]).unionByName(frames[2]).unionByName(frames[3])))
    times = [(row[0], row[8], row[9], row[10]) for row in want]
    assert sorted(times, key=repr) == sorted(
        [("1", None, _at(3), False), ("1", None, _at(3), False), ("1", _at(3), _at(6), False), ("1", _at(6), _at(9), False),
         ("1", _at(9), None, True), ("2", None, None, True), ("3", _at(5), None, True)], key=repr,
    )
    wh = Warehouse(spark, scratch)
    history.start_history(wh, riders)
    for k in (1, 3, 0, 2, 1):
        history.extend_history(wh, frames[k])
    assert rows(history.read_history(wh)) == want


def test_trips_keep_the_state_of_their_time(spark):
    riders = spark.createDataFrame([_rider("1", "2000-06-02", "True")], schemas.RAW_RIDERS)
    early = [_rider("1", "2000-06-02", "False", _at(10))]
    trips = spark.createDataFrame(
        [("t1", "bike", "2021-06-09 23:59:59", "2021-06-10 00:09:59", "A", "B", "1"), ("t2", "bike", "2021-06-10 00:00:00", None, "A", "B", "1"),
         ("t3", "bike", "N/A", None, "A", "B", "1"), ("t4", "bike", "2021-06-10 00:00:00", None, "A", "B", "9"), ("t5", "bike", "2021-06-10 00:00:00", None, "A", "B", None)],
        schemas.RAW_TRIPS,
    )

    def found(updates):
        states = history.rider_states(riders, spark.createDataFrame(updates, schemas.RAW_RIDER_UPDATES))
        return rows(history.trips_with_rider_state(trips, states))

    want = [("t1", _at(9, 23).replace(minute=59, second=59), "1", True, 21, 10.0), ("t2", _at(10), "1", False, 21, None)]
    assert found(early) == want
    assert found([*early, _rider("1", "1950-01-01", "True", _at(11))]) == want


@pytest.fixture()
def built(spark, odd, scratch):
    jobs.build_warehouse(spark, odd, scratch)
    return Warehouse(spark, scratch)


def test_refresh_in_parts_equals_one_refresh(spark, odd, built, scratch):
    ex = RawExports(spark, odd)
    want = rows(jobs.refresh_warehouse(spark, odd, f"{scratch}/other"))
    half = F.pmod(F.xxhash64("delivered_at"), F.lit(2))
    part = F.pmod(F.xxhash64("updated_at"), F.lit(2))
    refresh_warehouse(built, ex.late_trips().filter(half == 1), ex.rider_updates().filter(part == 0), fold=False)
    refresh_warehouse(built, ex.late_trips().filter(half == 0), ex.rider_updates().filter(part == 1))
    assert rows(built.read(GOLD, "fact_trips")) == want
    folder = built.table_dir(GOLD, "fact_trips")
    generation = current_generation(spark, folder)
    again = refresh_warehouse(built, ex.late_trips(), ex.rider_updates())
    assert rows(again) == want and rows(spark.table("fact_trips")) == want
    assert current_generation(spark, folder) == generation, "a refresh without news wrote the table anew"
    riders = jobs.upsert_rider_updates(spark, odd, f"{scratch}/riders").drop("updated_at")
    assert rows(built.read(GOLD, "dim_riders")) == rows(type_riders(riders))


def test_a_name_is_repointed_without_being_dropped(spark, scratch, monkeypatch):
    one, other = (publish(spark.range(n), f"{scratch}/t") for n in (3, 5))
    register_table(spark, "spokes_repointed", one)
    monkeypatch.setattr(type(spark.catalog), "createTable", lambda *args, **kwargs: pytest.fail("the name was created anew"))
    register_table(spark, "spokes_repointed", other)
    assert spark.table("spokes_repointed").count() == 5
