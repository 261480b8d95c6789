"""Finding the rows that changes touch, on small tables made up for the test."""

from __future__ import annotations

from spokes.sources.changes import keys_with_several_rows, rows_of_touched_keys, with_several_rows

ROWS = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("c", "y"), ("d", "z"), (None, "x")]


def _rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


def test_only_keys_on_several_rows_are_looked_at_for_repeats(spark, scratch):
    table = spark.createDataFrame(ROWS, "trip_id string, rider_id string")
    several = keys_with_several_rows(table, "trip_id", scratch)
    assert several.count() == 2
    assert _rows(with_several_rows(table, "trip_id", several)) == [("b", "x"), ("b", "y"), ("c", "y"), ("c", "y")]


def test_a_touched_key_brings_all_its_rows(spark, scratch):
    table = spark.createDataFrame(ROWS, "trip_id string, rider_id string")
    touching = spark.createDataFrame([("x",)], "rider_id string")
    assert _rows(rows_of_touched_keys(table, "trip_id", touching, scratch)) == [("a", "x"), ("b", "x"), ("b", "y")]
